"""Multi-format date parsing as Column expressions."""
from __future__ import annotations

import re
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# The range of dates the cleaned data can hold (that of nanosecond timestamps); dates
# outside it count as unparseable.
DATE_LOW = date(1677, 9, 22)
DATE_HIGH = date(2262, 4, 10)

# strptime directive -> (Spark datetime pattern, full-match guard)
_DIRECTIVES = {
    "%Y": ("yyyy", r"[0-9]{4}"),
    "%m": ("M", r"[0-9]{1,2}"),
    "%d": ("d", r"[0-9]{1,2}"),
    "%b": ("MMM", r"[A-Za-z]{3}"),
}


def compile_format(fmt: str) -> tuple[str, str]:
    """strptime-style format -> (Spark pattern, anchored guard regex).

    The guard pins the widths strptime accepts (one or two digit day and month, four
    digit year, three letter month) before Spark's parser sees the text."""
    pattern, guard, i = [], [], 0
    while i < len(fmt):
        d = fmt[i:i + 2]
        if d in _DIRECTIVES:
            p, g = _DIRECTIVES[d]
            pattern.append(p)
            guard.append(g)
            i += 2
        else:
            ch = fmt[i]
            pattern.append(f"'{ch}'" if ch.isalpha() else ch)
            guard.append(re.escape(ch))
            i += 1
    return "".join(pattern), "^" + "".join(guard) + "$"


def _reordered(text: Column, fmt: str) -> Column:
    """Date of text that passed the guard of a format of numbers: casting year-month-day is much
    quicker than parsing by a pattern."""
    if fmt == "%Y-%m-%d":
        return text.try_cast("date")
    order = sorted(("%Y", "%m", "%d"), key=fmt.index)
    number = lambda directive: F.regexp_extract(text, r"([0-9]+)[^0-9]+([0-9]+)[^0-9]+([0-9]+)", order.index(directive) + 1)
    return F.concat_ws("-", number("%Y"), number("%m"), number("%d")).try_cast("date")


def parse_with(text: Column, fmt: str) -> Column:
    """Date of text in one format, or null (also null outside DATE_LOW..DATE_HIGH)."""
    pattern, guard = compile_format(fmt)
    d = F.when(text.rlike(guard), _reordered(text, fmt) if "%b" not in fmt else F.try_to_date(text, pattern))
    return F.when(d.between(F.lit(DATE_LOW), F.lit(DATE_HIGH)), d)


def parse_first(text: Column, formats) -> tuple[Column, Column]:
    """(date, index of the first format that parses) for text, nulls when none does.

    A format is only tried where those before it fail."""
    attempts = [parse_with(text, f) for f in formats]
    index = F.when(attempts[0].isNotNull(), 0)
    for i, attempt in enumerate(attempts[1:], 1):
        index = index.when(attempt.isNotNull(), i)
    return F.coalesce(*attempts), index


def month_label(month: Column) -> Column:
    """'2026-10' -> 'Oct 2026'."""
    return F.date_format(F.to_date(F.concat(month, F.lit("-01")), "yyyy-MM-dd"), "MMM yyyy")
