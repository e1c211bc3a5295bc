"""Whole exports, late pages, clean-up plans, late-delivery estimates and profile drafts, on made-up rows."""
import csv
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from dropwise.plans.cleanup import run_actions
from dropwise.plans.delivery_risk import late_probabilities
from dropwise.plans.full_export import export_all
from dropwise.plans.profile_draft import draft_columns, profile_text, write_text
from dropwise.profile import load_profile
from dropwise.sources import tables


@pytest.fixture()
def ranges(spark):
    """Small frames keep several partitions, as large ones would."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_export_files_hold_every_order_once(spark, small, scratch, ranges):
    orders = tables.loaded_orders(spark, small)
    files = sorted(export_all(orders, f"{scratch}/all", 100).collect(), key=lambda f: f.file_no)
    ids = [r.order_id for r in orders.orderBy("order_date", "order_id").collect()]
    written = []
    for file in files:
        (path,) = Path(f"{scratch}/all/orders/file_no={file.file_no}").glob("*.csv")
        rows = list(csv.DictReader(path.open(encoding="utf-8")))
        assert (len(rows), rows[0]["order_id"], rows[-1]["order_id"]) == (file.orders, file.first_order_id, file.last_order_id)
        assert file.first_position == len(written) + 1 and (file.orders == 100 or file is files[-1])
        written += [r["order_id"] for r in rows]
    assert written == ids


def test_only_runs_that_nobody_sees_are_removed(spark):
    day = lambda n: datetime(2026, 5, n)
    # batch 1: completed, completed again, failed; batch 2: cut off long ago, then just queued; batch 3: its event came twice
    log = [(1, 1, day(1), "QUEUED"), (2, 1, day(1), "COMPLETED"), (3, 1, day(2), "QUEUED"), (4, 1, day(3), "COMPLETED"), (5, 1, day(4), "QUEUED"),
           (6, 1, day(4), "FAILED"), (7, 2, day(5), "QUEUED"), (8, 2, day(5), "PROCESSING"), (9, 2, day(19), "QUEUED"),
           (10, 3, day(20), "QUEUED"), (10, 3, day(20), "QUEUED"), (11, 4, day(20), "PROCESSING")]
    events = spark.createDataFrame([(*e, None, None) for e in log], "event_id BIGINT, batch_id BIGINT, event_at TIMESTAMP, status STRING, stage STRING, message STRING")
    assert {r.run_id: r.action for r in run_actions(events).collect()} == {1: "remove", 3: "keep", 5: "remove", 7: "remove", 9: "wait", 10: "wait"}
    assert run_actions(events.limit(0)).count() == 0


def test_late_deliveries_are_foreseen_where_they_were_frequent_lately(spark):
    cutoff = date(2026, 10, 1)
    row = lambda n, region, days, late: (str(n), region, None if n % 7 else "Town", cutoff - timedelta(days), late)
    past = [row(n, region, 1 + n % 200, (region == "East" and n % 200 < 30) or n % 10 == 0) for n in range(2000) for region in ("East", "West")]
    new = [("e", "East", "Town", cutoff, None), ("w", "West", "Town", cutoff, True), ("x", None, "Unseen", cutoff, False)]
    schema = "order_id STRING, region STRING, city STRING, order_date DATE, sla_breached BOOLEAN"
    found = {r.order_id: r.late_probability for r in late_probabilities(spark.createDataFrame(past + new, schema)).collect()}
    assert found.keys() == {"e", "w", "x"} and found["e"] > 0.6 and found["w"] < 0.2 < found["x"] < 0.6
    assert {r.late_probability for r in late_probabilities(spark.createDataFrame(new, schema)).collect()} == {0.5}


def test_drafted_profile_can_be_loaded(spark, scratch):
    rows = [(f"id{n}", ("Red", "red ", "BLUE")[n % 3], str(n % 7), f"{n}.5", "2026-01-02" if n % 50 else "soon", None, None if n % 2 else "a  b") for n in range(200)]
    columns = ["code", "colour", "size", "price", "day", "nothing", "half"]
    lines = spark.createDataFrame(rows, ", ".join(f"{c} STRING" for c in columns))
    draft = draft_columns(lines, columns)
    found = {r.column_name: tuple(r)[1:] for r in draft.collect()}
    assert found == {"code": (200, 200, "string", True, True, None), "colour": (200, 2, "string", True, False, ["BLUE", "Red"]),
                     "size": (200, 7, "integer", True, False, None), "price": (200, 200, "decimal", True, True, None),
                     "day": (200, 2, "date", True, False, None), "nothing": (0, 0, "string", False, False, None),
                     "half": (100, 1, "string", False, False, ["a b"])}
    write_text(spark, profile_text(draft, "parts", columns), f"{scratch}/parts.json")
    profile = load_profile(f"{scratch}/parts.json")
    assert profile.key == "code" and profile.rules["colour"].allowed == ("BLUE", "Red") and profile.rules["day"].type == "date"
    assert {r.present for r in draft_columns(lines.limit(0), columns).collect()} == {0}
