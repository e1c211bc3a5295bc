"""Repair of conversations whose turns were lost, repeated, cut off or given to the wrong role.

A sound conversation has an optional system turn, then user and assistant in turn. The cheapest
edits that make one sound are found by Hirschberg's divide and conquer over four states: nothing yet,
a system turn, a user turn, an assistant turn. The costs of reaching each state from the front and of
finishing from it meet in the middle of the conversation; the best crossing splits it, and both halves
are solved in the same way. Where crossings cost the same, the one whose edits come first in the
alphabet is taken. This needs one letter for each turn in memory; texts only pass through.
"""
from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DELETE, RENAME, INSERT, CUT_OFF = 4, 3, 3, 3
"""What it costs to delete a turn, give it another role, insert an empty one, and keep one that is cut off."""
NEXT = (2, 2, 3, 2)
"""The state after the turn that each state expects: a user's, or an assistant's after a user's."""
ROLES = {2: "user", 3: "assistant"}
FINISHED = (0, 3)
NEVER = 1 << 60
WHITE_SPACE = " \t\n\x0b\x0c\r"


def _moves(kind: str) -> list[list[tuple[int, str]]]:
    """For each pair of states, the least cost of a turn of this kind between them, and its edits.

    Kinds are the role's initial (x: no known one), in capitals if the turn is cut off; "-" has to be
    deleted, and "$" stands for the end. Empty turns are inserted before the turn itself."""
    table = [[(NEVER, "")] * 4 for _ in range(4)]
    for begin in range(4):
        state = begin
        for inserted in range(4):
            ways = []
            if kind == "$":
                ways += [(state, 0, "")] * (state in FINISHED)
            else:
                ways.append((state, DELETE, "D"))
                if kind != "-":
                    extra, role = CUT_OFF * kind.isupper(), kind.lower()
                    ways.append((NEXT[state], extra + RENAME, "R"))
                    if role == "s" and state == 0:
                        ways.append((1, extra, "K"))
                    if role == ROLES[NEXT[state]][0]:
                        ways.append((NEXT[state], extra, "K"))
            for end, cost, edit in ways:
                table[begin][end] = min(table[begin][end], (cost + INSERT * inserted, "I" * inserted + edit))
            state = NEXT[state]
    return table


MOVES = {kind: _moves(kind) for kind in "suaxSUAX-$"}


def _forward(kinds: str, begin: int) -> list[tuple[int, int]]:
    """For each state, the least cost of reaching it, and the place of its edits in the alphabet among all four."""
    reached = [(0 if state == begin else NEVER, 0) for state in range(4)]
    for kind in kinds:
        moves = MOVES[kind]
        best = [min((cost + moves[a][b][0], place, moves[a][b][1]) for a, (cost, place) in enumerate(reached)) for b in range(4)]
        order = sorted(range(4), key=lambda b: best[b][1:])
        reached = [(best[b][0], order.index(b)) for b in range(4)]
    return reached


def _backward(kinds: str, end: int) -> list[int]:
    """For each state, the least cost of getting from it to ``end``."""
    left = [0 if state == end else NEVER for state in range(4)]
    for kind in reversed(kinds):
        left = [min(cost + after for (cost, _), after in zip(row, left)) for row in MOVES[kind]]
    return left


def _edits(kinds: str, begin: int, end: int) -> Iterator[str]:
    if len(kinds) == 1:
        yield MOVES[kinds][begin][end][1]
        return
    middle = len(kinds) // 2
    front, rear = _forward(kinds[:middle], begin), _backward(kinds[middle:], end)
    crossing = min(range(4), key=lambda state: (front[state][0] + rear[state], front[state][1]))
    yield from _edits(kinds[:middle], begin, crossing)
    yield from _edits(kinds[middle:], crossing, end)


def cheapest_edits(kinds: str) -> tuple[int, str]:
    """The least cost of making a conversation sound, and the edits: Keep, Rename, Delete, Insert."""
    kinds += "$"
    cost, _, end = min((*reached, state) for state, reached in enumerate(_forward(kinds, 0)))
    return cost, "".join(_edits(kinds, 0, end))


_short_edits = lru_cache(maxsize=100_000)(cheapest_edits)


class _Conversation:
    """What is known of a conversation before its texts pass by."""

    def __init__(self, conv_id: int, turns: Iterable[tuple]):
        self.conv_id, kinds, seen = conv_id, [], set()
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal, before, numbers = 0, None, [None, None, 0]
        for _, _, turn, initial, digest, is_blank, is_ended, _, _ in turns:
            if turn is not None and turn != numbers[1]:
                numbers = [turn if numbers[0] is None else numbers[0], turn, numbers[2] + 1]
            fault = "blank" if is_blank else "duplicate" if digest in seen else "truncated" if not is_ended else ""
            seen.add(digest)
            if fault:
                self.faults[fault] += 1
            kind = initial if initial in ("s", "u", "a") else "x"
            self.illegal += before is not None and before + kind not in ("su", "ua", "au")
            before = kind
            kinds.append("-" if fault in ("blank", "duplicate") else kind.upper() if fault else kind)
        self.gaps = 0 if numbers[0] is None else numbers[1] - numbers[0] + 1 - numbers[2]
        self.cost, self.edits = (_short_edits if len(kinds) <= 32 else cheapest_edits)("".join(kinds))

    def repaired(self, turns: Iterator[tuple]) -> Iterator[tuple[str, int | None, str, str]]:
        """The edit, turn, role and text of every turn that is left or new, in order."""
        state = 0
        for edit in self.edits:
            row = next(turns) if edit != "I" else (None,) * 9
            if edit == "D":
                continue
            system = edit == "K" and state == 0 and row[3] == "s"
            state = 1 if system else NEXT[state]
            yield edit, row[2], row[7] if edit == "K" else ROLES[state], row[8] or ""


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[_Conversation, Iterator[tuple]]]:
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    for conv_id, own in groupby(rows, itemgetter(0)):
        passes = groupby(own, itemgetter(1))
        conversation = _Conversation(conv_id, next(passes)[1])
        yield conversation, conversation.repaired(next(passes)[1])


def _in_order(turns: DataFrame) -> DataFrame:
    """The turns of each conversation one after the other, twice: first without their texts."""
    role, text = (F.coalesce(name, F.lit(" ")) for name in ("role", "text"))
    trimmed = F.rtrim(text, F.lit(WHITE_SPACE))
    with_text = lambda value: F.when(F.col("pass") == 1, value)
    rows = turns.select(
        F.col("conv_id").cast("long"), F.explode(F.array(F.lit(0), F.lit(1))).alias("pass"), F.col("turn").cast("long"),
        F.left(role, F.lit(1)).alias("initial"), F.unhex(F.md5(F.concat(F.length(role).cast("string"), role, text))).alias("digest"),
        (trimmed == "").alias("is_blank"), F.right(trimmed, F.lit(1)).isin(".", "!", "?").alias("is_ended"), role.alias("role"), text.alias("text"))
    rows = rows.withColumns({"role": with_text(F.col("role")), "text": with_text(F.col("text"))})
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "pass", "turn", "initial", "digest")


def _batches(rows: Iterator[tuple], names: list[str], types: list[pa.DataType], size: int = 1000) -> Iterator[pa.RecordBatch]:
    while part := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*part), types)], names=names)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The turns of repaired conversations, from ``turns`` (conv_id, turn, role, text; other columns are ignored).

    Returns conv_id, place (from 0), edit ("K" kept, "R" given another role, "I" inserted), turn (null
    for inserted ones), role and text. Turns are taken by number, those without one first; of one number,
    by role and then in a fixed order. A null role or text counts as one space. Blank turns and those that
    repeat an earlier role and text are deleted. A conversation of any length passes through as a stream."""
    names = ["conv_id", "place", "edit", "turn", "role", "text"]

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((c.conv_id, place, *row) for c, left in _read(batches) for place, row in enumerate(left))
        yield from _batches(rows, names, [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string()])

    return _in_order(turns).mapInArrow(repair, "conv_id long, place long, edit string, turn long, role string, text string")


def repair_reports(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation and how it is repaired, from the turns as in :func:`repaired_turns`.

    Returns conv_id; gaps (missing numbers between the first and the last turn); blank, duplicate and
    truncated (turns by their first fault); illegal (neighbours whose roles don't follow each other); cost
    and audit (the edits' initials in order); and repaired_sha256, over the lines role:text of the result."""
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for c, left in _read(batches):
                digest = hashlib.sha256()
                for place, (_, _, role, text) in enumerate(left):
                    digest.update(f"{chr(10) * (place > 0)}{role}:{text}".encode())
                yield c.conv_id, c.gaps, *c.faults.values(), c.illegal, c.cost, c.edits, digest.hexdigest()

        yield from _batches(rows(), ["conv_id", *counts, "audit", "repaired_sha256"], [pa.int64()] * 7 + [pa.string()] * 2)

    return _in_order(turns).mapInArrow(report, f"conv_id long, {', '.join(f'{c} long' for c in counts)}, audit string, repaired_sha256 string")
