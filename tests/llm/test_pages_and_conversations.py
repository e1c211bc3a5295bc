"""Main text, archives and preference examples on made-up pages and conversations."""
import base64
import hashlib
import time
import zlib
from pathlib import Path

from pyspark.sql import functions as F

from dropwise.llm import warc
from dropwise.llm.main_text import extract, extract_main_text
from dropwise.llm.preferences import format_preferences

PAGE = """<html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body><nav><a href="/">Home page of this site</a></nav>
<div class="cookie-notice"><p>We use cookies and many words to say so, again and again.</p></div>
<article><h1>A &amp; B</h1><p>First   paragraph with <b>bold</b> words<br>and a break.</p><!-- <p>hidden</p> -->
<aside>Read this as well, dear reader</aside><p title="a > b">Second one, 1 &lt; 2.</p><section id="comments"><p>Nice article!</p></section></article>
<footer>All rights reserved by somebody</footer></body></html>"""


def test_main_text_leaves_out_everything_else(spark):
    rows = [(1, PAGE), (2, None), (3, ""), (4, "<p></p>"), (5, "just words without any tag"), (6, PAGE[:PAGE.index(" 2.</p>")]), (7, PAGE)]
    pages = extract_main_text(spark.createDataFrame([(*r, "old") for r in rows], "page_id BIGINT, html STRING, text STRING"))
    text = {r.page_id: r.text for r in pages.collect()}
    whole = "A & B\nFirst paragraph with bold words and a break.\nSecond one, 1 < 2."
    assert text == {1: whole, 2: "", 3: "", 4: "", 5: "just words without any tag", 6: whole[:-3], 7: whole}


def test_menus_do_not_cost_articles_their_lists_and_links(spark):
    menu = "<nav><div><ul>" + '<li><a href="/">Go</a></li>' * 50 + "</ul></div></nav>"
    inner = '<h1>Title</h1><div><p>Some plain words.</p><p>See <a href="/x">there</a></p><ul><li>one</li><li><a href="/y">two</a></li></ul></div>'
    frames = ["<article>{}</article>", "<article>{}</article><div>Imprint</div>", "<div>{}</div>"]
    plain = "<article><p>" + "word " * 300 + "</p></article>"
    rows = [(i, f"<html><body>{menu}{frame.format(inner)}</body></html>") for i, frame in enumerate(frames)]
    rows += [(i, f"<html><body>{menu}{plain}</body></html>") for i in range(3, 200)]
    pages = extract_main_text(spark.createDataFrame(rows, "page_id BIGINT, html STRING")).where("page_id < 3")
    assert {r.page_id: r.text for r in pages.collect()} == dict.fromkeys(range(3), "Title\nSome plain words.\nSee there\none\ntwo")


def test_names_that_only_mention_a_sidebar_hide_nothing():
    scores = {"": 1.0}
    for frame in ('div class="post has-sidebar"', "div class='entry comments-open'", 'div id="content-sidebar-wrap"', 'article class="share"',
                  'main id="nav"', 'html class="menu"'):
        assert extract(f"<{frame}><p>The whole text.</p></{frame.split()[0]}>", scores) == "The whole text."
    for hidden in ('div class="wide sidebar"', "ul id=nav", 'div class="site-footer"', 'section class="comments-area"', 'p class="ad"'):
        assert extract(f"<p>Text.</p><{hidden}>Not this</{hidden.split()[0]}>", scores) == "Text."
    assert extract('<article>Text.<article class="comment">Nice!</article></article>', scores) == "Text."


def test_elements_without_an_end_tag_end_where_the_next_begins():
    scores = {"": 1.0}
    assert extract('<article><p class="notice">Cookie note<p>First real paragraph.<p>Second one.</article>', scores) == "First real paragraph.\nSecond one."
    assert extract('<article><ul><li class="share">Share<li>One<ul><li>Inner</ul><li>Two</ul></article>', scores) == "One\nInner\nTwo"
    assert extract('<article><dl><dt class="ad">Buy<dd>This<dt>That</dl><table><tr><td class="ad">No<td>Yes<tr><th>Head</table>', scores) == "This\nThat\nYes\nHead"
    assert extract('<article><div class="ad"><p>Buy<p>Now</div>Text<table><tr><td><p>A<td>B</table>', scores) == "Text\nA\nB"


def test_long_pages_take_linear_time():
    started = time.perf_counter()
    for tags in ("<p>word", "<b>word</i>", "<div>word</p>", "<li>word", "<td>word<p>"):
        assert extract(f"<article>{tags * 20_000}", {"": 1.0}).count("word") == 20_000
    assert time.perf_counter() - started < 5


def test_best_run_lies_between_costly_tags():
    scores = {"": 1.0, "div": -3.0, "p": -0.1}
    assert extract("<div>a b</div><div><p>c d e f</p><p>g h</p></div><div>i</div>", scores) == "c d e f\ng h"


def test_archives_return_what_was_written(spark, scratch):
    htmls = ["<p>one</p>", "<p>one</p>", None, "", "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\nb\r\n\r\n", "ü漢\n", "<p>one</p>", "x" * 200_000]
    rows = [(i, None if i == 5 else f"http://example.org/{i}#part", html) for i, html in enumerate(htmls)]
    warc.write_archives(spark.createDataFrame(rows, "page_id BIGINT, url STRING, html STRING"), f"{scratch}/warc")
    captures = {c.capture_id: c for c in warc.assemble_captures(warc.read_records(spark, f"{scratch}/warc")).collect()}
    assert len(captures) == len(rows)
    for i, url, html in rows:
        capture, payload = captures[f"<urn:capture:{i}>"], (html or "").encode()
        last = max(k for k, other in enumerate(htmls) if (other or "") == (html or ""))
        assert capture.response.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (capture.response.record_type, capture.response.refers_to) == (("response", None) if i == last else ("revisit", f"<urn:capture:{last}>"))
        assert capture.response.payload == (payload if i == last else b"") and capture.response.target_uri == url
        assert capture.request.concurrent_to == capture.metadata.concurrent_to == capture.capture_id
        assert capture.request.http_header == f"GET /{'' if url is None else i} HTTP/1.1\r\nHost: {'' if url is None else 'example.org'}"


def test_every_record_is_a_gzip_member(spark, scratch):
    rows = [(i, f"http://example.org/{i}", "word " * i * 1000, "mine") for i in range(1, 8)]
    warc.write_archives(spark.createDataFrame(rows, "page_id BIGINT, url STRING, html STRING, records STRING").coalesce(2), f"{scratch}/warc")
    members = []
    for path in Path(f"{scratch}/warc").glob("part-*"):
        rest = path.read_bytes()
        while rest:
            member = zlib.decompressobj(31)
            members.append(member.decompress(rest))
            assert member.eof
            rest = member.unused_data
    assert len(members) == 3 * len(rows)
    assert all(m.startswith(b"WARC/1.1\r\n") and m.endswith(b"\r\n\r\n") for m in members)


def test_payloads_are_measured_as_read(spark, scratch):
    rows = [(1, "http://example.org/", "same"), (2, None, "same"), (3, "http://example.org/", "other")]
    pages = spark.createDataFrame(rows, "page_id BIGINT, url STRING, html STRING")
    warc.write_archives(pages, f"{scratch}/warc")
    damaged = warc.read_records(spark, f"{scratch}/warc").withColumn(
        "payload", F.when(F.col("record_id") == "<urn:capture:2>", F.lit("sam").cast("binary")).otherwise(F.col("payload")))
    found = {c.capture_id[13:-1]: (c.payload_bytes, c.intact) for c in warc.captured_payloads(damaged).collect()}
    assert found == {"1": (3, False), "2": (3, False), "3": (5, True)}
    warc.write_archives(pages.limit(0), f"{scratch}/empty")
    assert warc.captured_payloads(warc.read_records(spark, f"{scratch}/empty")).count() == 0


def test_records_without_a_response_stay(spark):
    record = {name.split()[0]: None for name in warc.RECORD.split(", ")}
    rows = [record | {"record_id": "q", "record_type": "request", "concurrent_to": "gone"}, record | {"record_id": "m", "record_type": "metadata"}]
    found = warc.assemble_captures(spark.createDataFrame([tuple(r.values()) for r in rows], warc.RECORD)).collect()
    assert {(c.capture_id, c.response) for c in found} == {("gone", None), ("m", None)}


def test_shared_turns_become_the_prompt(spark):
    # made-up conversations
    ask, answer, thanks = (0, "user", "Why?"), (1, "assistant", "Because."), (2, "user", "Thanks")
    pairs = {1: ([ask, answer, thanks], [ask, (1, "assistant", "No idea.")]), 2: ([ask, answer], [ask, answer]), 3: ([ask, answer], []),
             4: ([(5, None, None), (9, "assistant", "Yes")], [(5, "user", ""), (9, "assistant", "No")]), 5: ([ask, ask, answer], [ask])}
    rows = [(pair, side == 0, *turn) for pair, sides in pairs.items() for side, turns in enumerate(sides) for turn in turns]
    found = {r.pair_id: r for r in format_preferences(spark.createDataFrame(
        rows, "pair_id INT, preferred BOOLEAN, turn INT, role STRING, text STRING")).collect()}
    assert {i: r.shared_turns for i, r in found.items()} == {1: 1, 2: 2, 3: 0, 4: 1, 5: 1}
    assert found[1].prompt == "<|im_start|>user\nWhy?<|im_end|>\n"
    assert [tuple(s) for s in found[1].chosen] == [("<|im_start|>assistant\n", False), ("Because.<|im_end|>\n", True),
                                                   ("<|im_start|>user\n", False), ("Thanks<|im_end|>\n", False)]
    assert [s.text for s in found[1].rejected if s.train] == ["No idea.<|im_end|>\n"]
    assert found[2].chosen == found[2].rejected == found[3].rejected == found[5].rejected == []
