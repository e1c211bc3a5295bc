"""Scalar rules on small rows built here, odd values included."""
import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from dropwise.functions import dates as D
from dropwise.functions import numbers as N
from dropwise.functions import text as T
from dropwise.session import HEAVY_PROJECTIONS, heavy_projections


def _one(spark, values, fn, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_trim_and_missing(spark):
    vals = ["  x ", "\tx\u00a0", "\u3000y\u2003", "N/A", " null ", "--", "?", "", None, "x y"]
    assert _one(spark, vals, T.trim_ws) == [v.strip() if v is not None else None for v in vals]
    assert _one(spark, vals, T.is_missing) == [
        False, False, False, True, True, True, True, True, True, False]


def test_runs_of_white_space_become_one_space(spark):
    vals = ["Tea Pot", "Tea  Pot", "Tea\tPot", "Thé\u00a0vert", "茶\u3000 壺", "a\u200bb", "x\n", "", None]
    assert _one(spark, vals, T.collapse_ws) == [v if v is None else re.sub(r"\s+", " ", v) for v in vals]


def test_title_and_proper_case(spark):
    vals = ["basmati RICE 5KG", "home & kitchen", "port  halden", "(x) y", "ÜBER straße"]
    assert _one(spark, vals, T.smart_title) == [
        "Basmati Rice 5kg", "Home & Kitchen", "Port Halden", "(x) Y", "Über Straße"]
    assert _one(spark, ["Mumbai", "MUMBAI", "mumbai", "123", "iPhone", "東京"], T.is_proper_case) == [
        True, False, False, False, True, True]


def test_number_grammar(spark):
    vals = ["1", "+5", ".5", "1e3", "2.0", "inf", "-Infinity", "5d", "0x10", "1_000", "1 000",
            "12.5.0", "5.", ""]
    assert _one(spark, vals, N.is_number) == [True, True, True, True, True, True, True,
                                             False, False, False, False, False, False, False]


@pytest.mark.parametrize("text,expected", [("2.675", 2.67), ("0.125", 0.12), ("1.005", 1.0),
                                           ("2.665", 2.67), ("1.015", 1.01), ("10", 10.0)])
def test_round_half_even_exact(spark, text, expected):
    got = _one(spark, [text], lambda c: N.round_half_even(c.cast("double"), 2))[0]
    assert got == expected == round(float(text), 2)


def test_prices_round_their_product(spark):
    texts = {"2.675": "2.68", "2.665": "2.66", "1.005": "1.00", "0.125": "0.12", "1000000": "1000000.00", "0.01": "0.01"}
    got = _one(spark, list(texts), lambda c: N.rounded_amount(c.cast("double")).cast("string"))
    assert got == list(texts.values())


def test_dates(spark):
    fmts = ["%Y-%m-%d", "%d/%m/%Y", "%d-%b-%Y"]
    vals = ["2026-3-5", "05/03/2026", "15-sep-2026", "31/02/2026", "05/03/26", "15-Sept-2026",
            "2026-03-05 10:22", "2026-003-05", "0001-01-01"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    v, i = D.parse_first(F.col("v"), fmts)
    got = [(r[0], r[1]) for r in df.select(v, i).collect()]
    assert got == [(date(2026, 3, 5), 0), (date(2026, 3, 5), 1), (date(2026, 9, 15), 2),
                   (None, None), (None, None), (None, None), (None, None), (None, None),
                   (None, None)]


def test_safe_names_and_headers(spark):
    names = ["../../shared/north-ops.csv", "C:\\data\\Été.CSV", "   ", "a" * 130 + ".csv"]
    assert _one(spark, names, T.safe_file_name) == [
        "north-ops.csv", "_t_.CSV", "upload.csv", "a" * 120]
    heads = ["Order ID", "\ufeffOrder-Date", " Unit  Price ", "delivery - days"]
    assert _one(spark, heads, T.normalize_header) == [
        "order_id", "order_date", "unit_price", "delivery_days"]


def test_trim_takes_white_space_of_any_kind_off_both_ends(spark):
    ends = ["", *T.ALL_WS, "é", "~", "!", "\x7f", "\u200b"]
    texts = [a + core + b for a in ends for b in ends for core in ("", "x", "a \u3000 b")]
    df = spark.createDataFrame([(t,) for t in texts], "v STRING").select("v", T.trim_ws(F.col("v")).alias("t"))
    assert [r for r in df.collect() if r["t"] != r["v"].strip()] == []


def test_settings_for_heavy_projections_end_with_their_block(spark):
    settings = lambda: {name: spark.conf.get(name) for name in HEAVY_PROJECTIONS}
    before = settings()
    with pytest.raises(ValueError), heavy_projections(spark):
        assert settings() == HEAVY_PROJECTIONS != before
        raise ValueError
    assert settings() == before
