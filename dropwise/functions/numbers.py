"""Numeric parsing and rounding as Column expressions."""
from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dropwise.functions.text import trim_ws

# Numbers as typed by people: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent; or inf / infinity in any case.
NUMBER_RE = r"^[+-]?(?:[0-9]+(?:\.[0-9]+)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"
INFINITY_RE = r"(?i)^[+-]?(?:inf|infinity)$"

CURRENCIES = ("rs.", "rs", "inr", "₹", "$")
"""What may stand before an amount, in any case; a marker precedes those that it begins with."""

_INF = float("inf")


def is_number(text: Column) -> Column:
    return text.rlike(NUMBER_RE) | text.rlike(INFINITY_RE)


def amount_text(text: Column) -> Column:
    """A trimmed amount without its currency marker and thousands commas."""
    lower, size = F.lower(text), F.lit(0)
    for marker in reversed(CURRENCIES):
        size = F.when(lower.startswith(marker), len(marker)).otherwise(size)
    bare = trim_ws(F.replace(F.substring(text, size + 1, F.length(text)), F.lit(","), F.lit("")))
    return F.when(text.rlike(r"^[0-9.]++\z"), text).otherwise(bare)


def is_finite(x: Column) -> Column:
    return (x < F.lit(_INF)) & (x > F.lit(-_INF))


def round_half_even(x: Column, places: int) -> Column:
    """Round a double to ``places`` decimals, half to even, on its exact binary value.

    ``x * 10^places`` is rounded by the FPU; the product's rounding error is recovered
    exactly with Dekker's two-product split, so a product that lands exactly on .5 only
    because of that rounding is sent to the side the exact value is on (2.675 -> 2.67,
    like Python's ``round``). Returns a double."""
    s = float(10 ** places)
    p = x * F.lit(s)
    c = x * F.lit(134217729.0)          # 2^27 + 1: Veltkamp split of x
    hi = c - (c - x)
    lo = x - hi
    err = (hi * F.lit(s) - p) + lo * F.lit(s)
    fl = F.floor(p).cast("double")
    half = (p - fl) == F.lit(0.5)
    r = (F.when(half & (err < 0), fl)
         .when(half & (err > 0), fl + F.lit(1.0))
         .otherwise(F.rint(p)))
    return F.when(is_finite(x), r / F.lit(s)).otherwise(x)


def rounded_amount(x: Column, places: int = 2, precision: int = 12) -> Column:
    """A double as ``DECIMAL(precision, places)``: multiplied as a double, then rounded half to even.

    So 2.675, which lies just below its text, gives 2.68, as its product is exactly 267.5."""
    return (F.rint(x * F.lit(float(10 ** places))).cast("decimal(38,0)") / F.lit(10 ** places)).cast(f"decimal({precision},{places})")


def pct_half_up(part: Column, whole: Column, places: int = 2, zero=0.0) -> Column:
    """100 * part / whole in exact decimal arithmetic, rounded half-up to ``places``,
    as a double; ``zero`` (a Python value or None) when whole is 0 or null."""
    # DECIMAL(24,0) / DECIMAL(20,0) keeps 14 fraction digits, so the half-up rounding
    # below sees the exact quotient's digits.
    ratio = (F.lit(100).cast("decimal(3,0)") * part.cast("decimal(20,0)")
             / whole.cast("decimal(20,0)"))
    val = F.round(ratio, places).cast("double")
    return F.when(F.coalesce(whole, F.lit(0)) != 0, val).otherwise(F.lit(zero).cast("double"))
