"""Month and money labels; the dashboard bundle against the
single queries."""
import pytest
from pyspark.sql import functions as F

from dropwise.functions.dates import month_label
from dropwise.plans import analytics as A
from dropwise.plans import dashboard as D


@pytest.mark.parametrize("amount, label", [
    (0.0, "₹0"), (1.5, "₹2"), (2.5, "₹2"), (26749.5, "₹26,750"), (99999.4, "₹99,999"), (100000.0, "₹1.0 L"),
    (125000.0, "₹1.2 L"), (9876543.0, "₹98.8 L"), (10000000.0, "₹1.00 Cr"), (1234567890.12, "₹123.46 Cr")])
def test_money_label(spark, amount, label):
    assert spark.range(1).select(A.money_label(F.lit(amount))).first()[0] == label


def test_month_label(spark):
    got = [r[0] for r in spark.createDataFrame([("2026-10",), ("2025-01",)], "m string")
           .select(month_label(F.col("m"))).collect()]
    assert got == ["Oct 2026", "Jan 2025"]


def test_dashboard_bundle_matches_queries(spark, small):
    bundle = D.dashboard(spark, small)
    assert bundle["kpis"].collect() == A.kpis(spark, small).collect()
    assert sorted(bundle["by_category"].collect()) == sorted(A.revenue_by_category(spark, small).collect())
    assert sorted(bundle["by_status"].collect()) == sorted(A.count_by_status(spark, small).collect())
    assert sorted(bundle["top_cities"].collect()) == sorted(A.top_cities(spark, small).collect())
    assert sorted(bundle["sla_by_region"].collect()) == sorted(A.sla_by_region(spark, small).collect())
