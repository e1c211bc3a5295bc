"""Dataset profiles: what each column of a batch of raw rows may hold.

A profile is a JSON file whose columns become rules, one class for each kind of value. A rule
takes the options that it has a field for, so a new option is a new field, and a new dataset is a
new file. :mod:`dropwise.operators.clean` turns the rules into column expressions.
"""
from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass, field, fields, replace
from datetime import date
from decimal import Decimal
from functools import cache, cached_property
from pathlib import Path
from typing import Any, ClassVar

FOLDER = Path(__file__).parent / "profiles"


class ProfileError(ValueError):
    """A profile cannot be used; the message says why."""


def _option(read: Callable[[Any], Any], default: Any = None) -> Any:
    """A field that is read from the JSON option of its name."""
    return field(default=default, metadata={"read": read})


def _condition(option: dict) -> tuple[str, tuple[str, ...]]:
    return option["column"], tuple(option["values"])


@dataclass(frozen=True, kw_only=True)
class ColumnRule:
    """What holds for a column of any kind. ``fill`` replaces a missing optional value; where
    another column has one of the ``expected_when`` values, a missing one counts as an issue."""

    type: ClassVar[str]
    spark_type: ClassVar[str]
    unreadable: ClassVar[str] = "cannot be read"
    # options of some kinds of columns, as if not given for the others
    case: ClassVar[str | None] = None
    allowed: ClassVar[tuple[str, ...]] = ()
    pattern: ClassVar[str | None] = None
    pattern_hint: ClassVar[str | None] = None
    min: ClassVar[Any] = None
    max: ClassVar[Any] = None
    name: str = _option(str, "")
    required: bool = _option(bool, False)
    fill: str | None = _option(str)
    expected_when: tuple[str, tuple[str, ...]] | None = _option(_condition)


@dataclass(frozen=True, kw_only=True)
class TextRule(ColumnRule):
    type = "string"
    spark_type = "string"
    case: str | None = _option(str)
    allowed: tuple[str, ...] = _option(tuple, ())
    synonyms: tuple[tuple[str, str], ...] = _option(lambda pairs: tuple(pairs.items()), ())
    pattern: str | None = _option(str)
    pattern_hint: str | None = _option(str)


@dataclass(frozen=True, kw_only=True)
class DecimalRule(ColumnRule):
    type = "decimal"
    spark_type = "decimal(12,2)"
    unreadable = "is not a number"
    min: Decimal | None = _option(lambda bound: Decimal(str(bound)))
    max: Decimal | None = _option(lambda bound: Decimal(str(bound)))


@dataclass(frozen=True, kw_only=True)
class IntegerRule(DecimalRule):
    type = "integer"
    spark_type = "int"
    unreadable = "is not a whole number"


@dataclass(frozen=True, kw_only=True)
class DateRule(ColumnRule):
    type = "date"
    spark_type = "date"
    unreadable = "is not a valid date"
    min: date | None = _option(date.fromisoformat)
    formats: tuple[str, ...] = _option(tuple, ("%Y-%m-%d",))
    not_future: bool = _option(bool, False)


RULES = {rule.type: rule for rule in (TextRule, IntegerRule, DecimalRule, DateRule)}


def column_rule(options: dict) -> ColumnRule:
    """The rule for one column of the JSON file."""
    rule = RULES.get(options.get("type"))
    if rule is None:
        raise ProfileError(f"{options.get('name')}: the type must be one of {', '.join(RULES)}")
    return rule(**{f.name: f.metadata["read"](options[f.name]) for f in fields(rule) if options.get(f.name) is not None})


@dataclass(frozen=True)
class DatasetProfile:
    """The rules of a dataset. ``roles`` says which column plays a part that jobs rely on."""

    name: str
    key: str
    columns: tuple[ColumnRule, ...]
    roles: dict[str, str] = field(default_factory=dict, hash=False, compare=False)
    sla_days: int = 0
    title: str = ""

    def __post_init__(self) -> None:
        conditions = [c.expected_when[0] for c in self.columns if c.expected_when]
        unknown = {self.key, *self.roles.values(), *conditions} - set(self.column_names)
        if unknown or len(self.rules) < len(self.columns):
            raise ProfileError(f"{self.name}: " + (f"no such columns: {sorted(unknown)}" if unknown else "a column name is used twice"))

    @cached_property
    def rules(self) -> dict[str, ColumnRule]:
        return {rule.name: rule for rule in self.columns}

    @cached_property
    def column_names(self) -> list[str]:
        return list(self.rules)

    @cached_property
    def required_columns(self) -> list[str]:
        return [name for name, rule in self.rules.items() if rule.required]

    def role(self, part: str) -> str:
        return self.roles[part]

    def with_synonyms(self, synonyms: dict[str, dict[str, str]]) -> DatasetProfile:
        """The same rules with more synonyms, given by column."""
        rules = tuple(replace(rule, synonyms=(*rule.synonyms, *synonyms[rule.name].items())) if rule.name in synonyms else rule for rule in self.columns)
        return replace(self, columns=rules)

    def only(self, *names: str) -> DatasetProfile:
        """The rules of some columns, each on its own: for jobs that clean nothing else."""
        rules = tuple(replace(self.rules[name], expected_when=None) for name in names)
        return DatasetProfile(self.name, names[0], rules, {part: name for part, name in self.roles.items() if name in names}, self.sla_days)


@cache
def load_profile(source: str = "operations_orders") -> DatasetProfile:
    """A profile by the name of a supplied one, or by the path of a JSON file."""
    path = Path(source) if source.endswith(".json") else FOLDER / f"{source}.json"
    try:
        content = json.loads(path.read_text(encoding="utf-8"))
    except OSError as error:
        raise ProfileError(f"cannot read the profile {path}") from error
    rules = tuple(map(column_rule, content.pop("columns")))
    return DatasetProfile(columns=rules, **{f.name: content[f.name] for f in fields(DatasetProfile) if f.name in content})
