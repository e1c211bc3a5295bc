"""Dashboard figures and insight rules against plain-Python computations over the stored
orders (exact decimals, half-up percentages, half-even change rates)."""
import calendar
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from dropwise.plans import analytics as A
from dropwise.sources import tables


def half_up(x, places=2):
    return float(Decimal(x).quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP))


def pct(part, whole):
    return half_up(Decimal(100 * part) / Decimal(whole)) if whole else 0.0


@pytest.fixture(params=["small", "odd"])
def orders(request, spark):
    folder = request.getfixturevalue(request.param)
    return folder, [r.asDict() for r in tables.loaded_orders(spark, folder).collect()]


def test_kpis(spark, orders):
    folder, rows = orders
    got = A.kpis(spark, folder).first().asDict()
    n = len(rows)
    rev = sum(r["revenue"] for r in rows)
    days = [r["delivery_days"] for r in rows
            if r["status"] in ("Delivered", "Returned") and r["delivery_days"] is not None]
    measured = [r for r in rows if r["sla_breached"] is not None]
    assert got["orders"] == n and got["revenue"] == rev
    assert got["units"] == sum(r["quantity"] for r in rows)
    assert got["avg_order_value"] == half_up(rev / n)
    assert got["delivered_pct"] == pct(sum(r["status"] == "Delivered" for r in rows), n)
    assert got["cancel_return_pct"] == pct(
        sum(r["status"] in ("Cancelled", "Returned") for r in rows), n)
    assert got["avg_delivery_days"] == (half_up(Decimal(sum(days)) / len(days)) if days else None)
    assert got["sla_breach_pct"] == (
        pct(sum(r["sla_breached"] for r in measured), len(measured)) if measured else None)


def test_sla_by_region_and_late_regions(spark, orders):
    folder, rows = orders
    by = defaultdict(list)
    for r in rows:
        by[r["region"]].append(r)
    want = {}
    for region, rs in by.items():
        m = [r for r in rs if r["sla_breached"] is not None]
        b = sum(r["sla_breached"] for r in m)
        d = [r["delivery_days"] for r in rs if r["delivery_days"] is not None]
        avg = half_up(Decimal(sum(d)) / len(d)) if d and sum(d) != 0 else None
        want[region] = (len(m), b, pct(b, len(m)), avg)
    got = {r["region"]: (r["delivered"], r["breached"], r["breach_pct"], r["avg_delivery_days"])
           for r in A.sla_by_region(spark, folder).collect()}
    assert got == want
    late = [(r["region"], r["rank"], r["over_limit"]) for r in
            A.late_regions(spark, folder).orderBy("rank").collect()]
    order = sorted([k for k, v in want.items() if v[0] > 0], key=lambda k: (-want[k][2], k))
    assert late == [(k, i + 1, want[k][2] > 10) for i, k in enumerate(order)]


def _months(rows):
    rev = defaultdict(Decimal)
    for r in rows:
        rev[r["order_month"]] += r["revenue"]
    months = sorted(rev)
    mx = max(r["order_date"] for r in rows)
    last = months[-1]
    y, m = map(int, last.split("-"))
    if (mx.year, mx.month) == (y, m) and mx.day < calendar.monthrange(y, m)[1] - 3:
        months = months[:-1]
    return months, rev
