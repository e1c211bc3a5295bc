"""Repair of conversations against a search of all edits, on made-up turns."""
import hashlib
import heapq
import itertools
import re

import pytest

from dropwise.llm.turn_repair import cheapest_edits, repair_reports, repaired_turns


def all_edits(kinds):
    """The cheapest edits, and of these the first in the alphabet, by trying edits in order of cost."""
    heap = [(0, "", "", 0)]
    while heap:
        cost, audit, roles, place = heapq.heappop(heap)
        if place == len(kinds) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit
        if not re.fullmatch("s?(ua)*u?", roles) or len(roles) > 2 * len(kinds) + 2:
            continue
        for role in "ua":
            heapq.heappush(heap, (cost + 3, audit + "I", roles + role, place))
        if place < len(kinds):
            kind = kinds[place]
            heapq.heappush(heap, (cost + 4, audit + "D", roles, place + 1))
            if kind != "-":
                extra = 3 * kind.isupper()
                heapq.heappush(heap, (cost + extra, audit + "K", roles + kind.lower(), place + 1))
                for role in "ua":
                    heapq.heappush(heap, (cost + extra + 3, audit + "R", roles + role, place + 1))


@pytest.mark.parametrize("length", range(5))
def test_edits_equal_a_full_search(length):
    for kinds in itertools.product("suaxUA-", repeat=length):
        assert cheapest_edits("".join(kinds)) == all_edits("".join(kinds))


def test_longer_conversations():
    for kinds in ("suauauuaS-aUxaa", "aaaaaaaaaa", "uuuuuuuuu", "ususususu", "sUAxx--uaAUua"):
        assert cheapest_edits(kinds) == all_edits(kinds)
    assert cheapest_edits("ua" * 50_000) == (0, "K" * 100_000)


SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING, cost STRING"


def test_reports_and_turns(spark):
    # made-up conversations with deliberate faults
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 2, "assistant", "Because. "), (1, 5, "user", "And how"),
            (2, None, None, None), (2, 3, "user", "Hi!"), (2, 3, "user", "Hi!"), (2, 4, "user", " \n"),
            (3, None, "assistant", "Yes."), (4, 7, "user", "漢字?"), (4, 8, "assistant", "x" * 300_000 + ".")]
    frame = spark.createDataFrame([(*r, "mine") for r in rows], SCHEMA)
    reports = {r.conv_id: r for r in repair_reports(frame).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert [tuple(reports[k])[1:8] for k in (1, 2, 3, 4)] == [
        (2, 0, 0, 1, 0, 4, "KKKD"), (0, 2, 1, 0, 3, 15, "DKDDI"), (0, 0, 0, 0, 0, 3, "IK"), (0, 0, 0, 0, 0, 0, "KK")]
    assert reports[1].repaired_sha256 == digest("system:Be brief.\nuser:Why?\nassistant:Because. ")
    assert reports[2].repaired_sha256 == digest("user:Hi!\nassistant:") and reports[3].repaired_sha256 == digest("user:\nassistant:Yes.")
    turns = sorted((r.conv_id, r.place, r.edit, r.turn, r.role, r.text[:9]) for r in repaired_turns(frame.where("conv_id < 4")).collect())
    assert turns == [(1, 0, "K", 0, "system", "Be brief."), (1, 1, "K", 1, "user", "Why?"), (1, 2, "K", 2, "assistant", "Because. "),
                     (2, 0, "K", 3, "user", "Hi!"), (2, 1, "I", None, "assistant", ""),
                     (3, 0, "I", None, "user", ""), (3, 1, "K", None, "assistant", "Yes.")]
    empty = spark.createDataFrame([], SCHEMA)
    assert repair_reports(empty).isEmpty() and repaired_turns(empty).isEmpty()
