"""Text cleaning as Column expressions: Unicode trim, missing tokens, case tests, title case."""
from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.isspace() sees it: Unicode White_Space plus the ASCII
# information separators U+001C..U+001F.
WS = r"[\s\x{1c}-\x{1f}]"
_RUNS = rf"(?U){WS}+"
ALL_WS = "".join(ch for ch in map(chr, range(0x110000)) if ch.isspace())

# Words of common characters, none of them white space, with single spaces between them.
_WORD = r"[!-~\x{a1}-\x{167f}\x{3001}-\x{10ffff}]++"
_SINGLE_SPACED = rf"^{_WORD}(?: {_WORD})*+\z"

# Values that mean "no value" once trimmed, compared lower-cased.
NULL_TOKENS = ("na", "n/a", "null", "none", "nan", "-", "--", "?")


def trim_ws(c: Column) -> Column:
    """Strip leading and trailing Unicode white space (plain ``trim`` only strips U+0020).

    Most text begins and ends with a visible ASCII character, which is much quicker to see."""
    bare = c.between("!", "~") & F.substring(c, -1, 1).between("!", "~")
    return F.when(bare, c).otherwise(F.trim(c, F.lit(ALL_WS)))


def is_null_token(t: Column) -> Column:
    """Trimmed text that is one of the null words in any case. Only short text is looked at closely."""
    return (F.octet_length(t) <= max(map(len, NULL_TOKENS))) & F.lower(t).isin(*NULL_TOKENS)


def collapse_ws(c: Column) -> Column:
    """Replace every inner run of white space by one space.

    Most text has single spaces only, which is quicker to see than to replace."""
    return F.when(c.rlike(_SINGLE_SPACED), c).otherwise(F.regexp_replace(c, _RUNS, " "))


def is_missing(raw: Column) -> Column:
    """Null, blank after trimming, or one of the null words in any case."""
    t = trim_ws(raw)
    return raw.isNull() | (t == "") | is_null_token(t)


def ws_fixed(raw: Column) -> Column:
    """Present and trimming changed the text."""
    return ~is_missing(raw) & (trim_ws(raw) != raw)


def has_letter(c: Column) -> Column:
    return c.rlike(r"\p{L}")


def is_proper_case(c: Column) -> Column:
    """Has a letter and is neither all lower case nor all upper case.

    A string is "all lower" when it has a cased character and lower-casing leaves it
    unchanged; likewise for upper case."""
    cased = F.lower(c) != F.upper(c)
    all_lower = cased & (F.lower(c) == c)
    all_upper = cased & (F.upper(c) == c)
    return has_letter(c) & ~all_lower & ~all_upper


def smart_title(c: Column) -> Column:
    """Per space-separated word: first character upper-cased and the rest lower-cased when
    the word starts with a letter, else the whole word lower-cased ('5KG' -> '5kg').

    ``initcap`` lower-cases the string and title-cases the first character of each word;
    title-casing a digit or symbol leaves it as is, which gives exactly this rule on text
    whose white space is already collapsed to single spaces."""
    return F.initcap(collapse_ws(c))


def safe_file_name(name: Column, max_len: int = 120, default: str = "upload.csv") -> Column:
    """Base name only (after the last '/' or '\\'), trimmed, every character outside
    ``A-Za-z0-9._ -`` replaced by '_', first ``max_len`` characters, default when empty."""
    base = F.regexp_extract(name, r"([^/\\]*)$", 1)
    cleaned = F.substring(F.regexp_replace(trim_ws(base), r"[^A-Za-z0-9._ \-]", "_"), 1, max_len)
    return F.when(F.coalesce(cleaned, F.lit("")) == "", F.lit(default)).otherwise(cleaned)


def normalize_header(c: Column) -> Column:
    """Header name as matched against a profile: trimmed, byte-order mark removed,
    lower-cased, runs of white space or hyphens turned into one '_'."""
    t = F.regexp_replace(trim_ws(c), "^﻿+", "")
    return F.regexp_replace(F.lower(t), r"(?U)[\s\x{1c}-\x{1f}\-]+", "_")
