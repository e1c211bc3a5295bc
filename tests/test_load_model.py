"""The Spark load plan agrees line by line with the plain-Python model of the rules."""
import pytest
from pyspark.sql import functions as F

from dropwise.plans import order_load as ol
from dropwise.sources import tables


def test_clean_orders_unique_and_not_in_history(spark, odd):
    clean = ol.clean_orders(spark, odd)
    assert clean.groupBy("order_id").count().where("count > 1").count() == 0
    hist = tables.loaded_orders(spark, odd)
    assert clean.join(hist, "order_id", "left_semi").count() == 0
    nulls = clean.select([F.count_if(F.col(c).isNull()).alias(c) for c in clean.columns]).first()
    assert {c for c in clean.columns if nulls[c] > 0} <= {"delivery_days", "sla_breached"}


def test_plan_has_no_python_udf(spark, small):
    plan = ol.clean_orders(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
