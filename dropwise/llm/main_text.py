"""Main text of web pages: the best-scoring run of words between tags.

A page is read as a sequence of words, which score positive, and tags, which score negative. One
linear scan finds the contiguous run with the highest sum, as in the maximum subarray problem.
The scores are log-likelihood ratios counted on labelled pages: those whose own markup names the
main text, with an ``article`` element. Elements that never hold main text (menus, forms,
adverts, scripts, reader comments and the like) are passed over, within the run as well.
"""
from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropwise.llm.frames import read_table

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(script|style|textarea|title)\b.*?(?:</\1\s*>|\Z)"""
                   r"""|<(/?)([a-zA-Z][a-zA-Z0-9]*)((?:"[^"]*"|'[^']*'|[^'">])*)>|<[/!?a-zA-Z][^>]*(?:>|\Z)|[^<]+|<""", re.S | re.I)
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
BLOCKS = frozenset("article aside blockquote body dd div dl dt figcaption figure footer form h1 h2 h3 h4 h5 h6 head header "
                   "hr html li main nav ol p pre section table tbody td th thead tr ul".split())
PASSED_OVER = frozenset("aside button dialog footer form head iframe nav noscript select svg template".split())
"""Elements without main text; so are headers outside articles and elements with a telling name."""
_NAME = (r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|menu|modal|nav|navbar|navigation|newsletter|"
         r"notice|popup|promo|related|share|sidebar|social|sponsor\w*|subscribe|widget)")
_PART = (r"(?:area|articles|bar|block|bottom|box|buttons?|container|entry|form|icons|inner|items?|links?|list|main|page|posts?|primary|"
         r"secondary|section|signup|site|slot|top|wrapper)")
TELLING = re.compile(rf"""(?<![\w-])(?:class|id|role)\s*=\s*["']?(?:[^"'>]*\s)?(?:{_PART}[-_]+)*{_NAME}(?:[-_]+(?:{_NAME}|{_PART}))*(?=["'\s>]|$)""", re.I)
"""A whole name that tells, such as "sidebar" or "cookie-notice". Names like "has-sidebar" describe what is beside the text."""
FRAMES = frozenset("html body main article".split())
"""Elements that hold the main text whatever they are called, but for articles within articles, which may be comments."""
_CELL, _ROW, _GROUP = frozenset(("td", "th")), frozenset(("tr",)), frozenset(("thead", "tbody", "tfoot"))
_LISTS, _TABLE = frozenset(("ul", "ol", "menu")), frozenset(("table",))
CLOSES = {
    "li": (frozenset(("li",)), _LISTS), "option": (frozenset(("option",)), frozenset(("select",))),
    **dict.fromkeys(("dt", "dd"), (frozenset(("dt", "dd")), frozenset(("dl",)))), **dict.fromkeys(_CELL, (_CELL, _TABLE)),
    "tr": (_CELL | _ROW, _TABLE), **dict.fromkeys(_GROUP, (_CELL | _ROW | _GROUP, _TABLE)),
}
"""Open elements that end where one of this name begins, and the elements within which that holds."""
ENDS_PARAGRAPH = frozenset("address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header "
                           "hr li main menu nav ol p pre section table ul dt dd td th tr".split())
_PARAGRAPH, _AROUND_PARAGRAPH = frozenset(("p",)), frozenset("button caption table td th".split())
LEAST_WORD, MOST_WORD = 0.5, 1.0
LEAST_TAG, MOST_TAG, MOST_FRAME = 0.05, 0.2, 10.0
"""Bounds of a word's score and of what a tag, or a tag of FRAMES, takes off, whatever was counted.

A heading or list item of one word outweighs the few tags between it and the rest of the text."""


def _known(tag: str) -> str:
    return tag if tag in INLINE or tag in BLOCKS else "other"


def _tokens(html: str) -> Iterator[tuple[str, str, bool]]:
    """Texts (kind "") and tags of a page outside passed-over elements, with whether they lie in an article.

    The tags of an article itself count as outside."""
    open_tags: list[tuple[str, bool]] = []
    count: Counter[str] = Counter()
    hidden = 0

    def close(depth: int) -> None:
        nonlocal hidden
        while len(open_tags) > depth:
            name, hides = open_tags.pop()
            hidden -= hides
            count[name] -= 1

    def end_before(names: frozenset[str], around: frozenset[str]) -> None:
        """End the open elements of these names, as HTML lets them go without an end tag."""
        if not any(count[name] for name in names):
            return
        outermost = None
        for depth in range(len(open_tags) - 1, -1, -1):
            if open_tags[depth][0] in around:
                break
            if open_tags[depth][0] in names:
                outermost = depth
                if len(names) == 1:
                    break
        if outermost is not None:
            close(outermost)

    for token in TOKEN.finditer(html):
        raw, closes, tag = token[0], token[2], (token[3] or "").lower()
        if not tag:
            if token[1] is None and (raw[0] != "<" or raw == "<"):
                if not hidden:
                    yield "", raw, count["article"] > 0
            continue
        if closes:
            if count[tag]:
                if not hidden:
                    yield tag, "/", count["article"] > 0 and tag != "article"
                depth = len(open_tags) - 1
                while open_tags[depth][0] != tag:
                    depth -= 1
                close(depth)
            continue
        if tag in ENDS_PARAGRAPH:
            end_before(_PARAGRAPH, _AROUND_PARAGRAPH)
        if tag in CLOSES:
            end_before(*CLOSES[tag])
        articles = count["article"]
        hides = tag in PASSED_OVER or (tag == "header" and not articles) or (
            (tag not in FRAMES or (tag == "article" and articles > 0)) and TELLING.search(token[4]) is not None)
        if tag not in EMPTY:
            open_tags.append((tag, hides))
            hidden += hides
            count[tag] += 1
        if not hidden:
            yield tag, "", count["article"] > 0 and tag != "article"


def tag_counts(pages: DataFrame) -> DataFrame:
    """How often words ("") and tags lie inside and outside of ``article`` in pages (html) that have one.

    Passed-over elements don't count, as their tags say nothing about the text that is left."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, list[int]] = {}
        for batch in batches:
            for html in batch["html"]:
                for tag, text, inside in _tokens(html):
                    totals.setdefault(_known(tag) if tag else "", [0, 0])[not inside] += 1 if tag else len(text.split())
        yield pd.DataFrame([(k, *v) for k, v in totals.items()], columns=["tag", "inside", "outside"])

    labelled = pages.select("html").where(F.lower("html").contains("<article"))
    return (labelled.mapInPandas(count, "tag string, inside long, outside long")
            .groupBy("tag").agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside")))


def learn_scores(pages: DataFrame) -> dict[str, float]:
    """The score of a word ("") and of each tag; the least ones where no page is labelled.

    One occurrence, shared out as all tokens are, is added to each count, so that a tag without
    evidence is neutral."""
    counts = {tag: (inside, outside) for tag, inside, outside in tag_counts(pages).collect()}  # a row for each known tag
    total = [sum(c[k] for c in counts.values()) + 1 for k in (0, 1)]
    ratio = lambda i, o: math.log((i / total[0] + 1 / sum(total)) / (o / total[1] + 1 / sum(total)))
    scores = {tag: max(-MOST_FRAME if tag in FRAMES else -MOST_TAG, min(-LEAST_TAG, ratio(*c))) for tag, c in counts.items()}
    return scores | {"": max(LEAST_WORD, min(MOST_WORD, ratio(*counts.get("", (0, 0)))))}


def extract(html: str | None, scores: dict[str, float]) -> str:
    """The main text of one page: its blocks in order, one a line, with single spaces.

    Within an article tags take off the least, as the page itself says that its parts belong together."""
    tokens = list(_tokens(html or ""))
    best, total, start, region = 0.0, 0.0, 0, (0, 0)
    for place, (tag, text, inside) in enumerate(tokens):
        total += scores[""] * len(text.split()) if not tag else -LEAST_TAG if inside else scores.get(_known(tag), -LEAST_TAG)
        if total <= 0:
            total, start = 0.0, place + 1
        elif total > best:
            best, region = total, (start, place + 1)
    parts = ["\0" if tag and tag not in INLINE else " " if tag == "br" else "" if tag else text.replace("\0", " ")
             for tag, text, _ in tokens[slice(*region)]]
    blocks = (" ".join(unescape(block).split()) for block in "".join(parts).split("\0"))
    return "\n".join(block for block in blocks if block)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add the main text of each page (html) as column ``text``, replacing one of that name.

    Null and empty pages, and pages without words, give an empty text. Scores come from all pages."""
    scores = learn_scores(pages)

    @F.pandas_udf("string")
    def main_text(html: pd.Series) -> pd.Series:
        return html.map(lambda page: extract(page, scores))

    return pages.withColumn("text", main_text("html"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    return (extract_main_text(read_table(spark, folder, "pages", "page_id", "url", "html"))
            .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars")))
