"""Page operators on small made-up pages."""

import base64
import hashlib
import random
import re
import time

import numpy as np
import pytest

from scoutbook.llm import html_text, warc
from scoutbook.llm.tables import ship_package

PAGE = """<html><head><title>x</title><script>"</p>"</script></head><body><nav><ul><li><a href=/a>Home</a><li><a href=/b>News</a></ul></nav>
<div class="cookie-notice">We use cookies</div><article class="post"><h1>A &amp; B</h1><p>First   part
of it<br>goes on<p>Second <b>bold</b> part &copy; here, long enough to read.</article>
<section id="comments"><div class="comment"><p>Nice one</p></div></section><footer>Legal</footer></body></html>"""


@pytest.fixture(scope="module")
def pages(spark):
    ship_package(spark)
    rows = [(5, "http://a/ b", PAGE), (3, None, PAGE), (7, "http://c", None), (8, "http://d", ""), (9, "http://e", "plain <"),
            (10, "http://f", "<p>" + "long text " * 50_000),
            # Pages that hold the bytes between records, alone and in a row.
            (11, "http://g", f"<p>{warc.SEPARATOR}</p>"), (12, "http://h", f"{warc.SEPARATOR * 3}é{warc.SEPARATOR[:5]}{warc.SEPARATOR}")]
    return spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, digest string")


def test_main_text(pages):
    got = {r.page_id: r.text for r in html_text.extract_text(pages).collect()}
    assert got[5] == got[3] == "A & B\n\nFirst part of it goes on\n\nSecond bold part © here, long enough to read."
    assert got[7] == got[8] == ""
    assert html_text.extract_text(pages.limit(0)).count() == 0


def test_formulas_stay_in_their_sentence():
    nodes = html_text.parse("<article><p>Here <math><mrow><mi>a</mi><mo>=</mo><msup><mi>b</mi><mn>2</mn></msup></mrow></math> holds.</p></article>")
    assert html_text.kept_text(nodes, html_text.left_out(nodes, np.full(len(nodes), -3.0))) == "Here a=b2 holds."


def plain(page):
    """All text of a page, by the parser alone."""
    nodes = html_text.parse(page)
    return html_text.kept_text(nodes, html_text.left_out(nodes, np.full(len(nodes), -3.0)))


@pytest.mark.parametrize("page, text", [
    ("<head><title>t</title><body><p>No end of head</p>", "No end of head"),
    ("<head><meta a=b><p>No head end, no body</p>", "No head end, no body"),
    ("<head><title>t</title>Bare words", "Bare words"),
    ("<head><noscript><img src=x>Switch scripts on</noscript><style>p{}</style></head><p>One</p>", "One"),
    ("<p><a title=it's href=x>It's</a> here, isn't it</p>", "It's here, isn't it"),
    ('<p><a href="x"">Two</a> <a href="a>b">quotes</a> <b c="d>open</b></p>', "Two quotes open"),
    ("<p>A <ruby>b<rt>c</rt></ruby> <nobr>d e</nobr> <my-note>f</my-note> g</p>", "A bc d e f g"),
    ("<p>One</i> two</div> three<p>four<ul><li>five<li>six</ul><b>seven<div>eight</b></div>nine", "One two three\n\nfour\n\nfive\n\nsix\n\nseven\n\neight\n\nnine"),
    ("<table><tr><td>a<td>b<tr><td>c</table><dl><dt>d<dd>e<dt>f</dl>", "a\n\nb\n\nc\n\nd\n\ne\n\nf")])
def test_broken_and_unusual_markup_keeps_its_text(page, text):
    assert plain(page) == text


@pytest.mark.parametrize("page", ["<b>" * 20_000 + "</i>" * 20_000 + "end", "<b>" * 20_000 + "<div></div>" * 20_000 + "end",
                                  "<i><div>" + "<b>" * 20_000 + "</i>" * 20_000 + "end", "<div>" * 20_000 + "</p>" * 20_000 + "end",
                                  "<a =\"" * 20_000, "<p a='b" * 20_000 + "end"])
def test_many_unmatched_tags_take_no_longer_than_others(page):
    start = time.process_time()
    html_text.parse(page)
    assert time.process_time() - start < 2


def test_no_given_article_is_lost(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/sf0.1/pages.parquet").select("page_id", "html").collect()
    texts = html_text.main_texts([r["html"] or "" for r in rows], html_text.fit_model())
    for row, text in zip(rows, texts):
        article = re.search(r"<article.*?</article>", row["html"] or "", re.S)
        assert text or not article or not re.sub(r"<[^>]*>", "", article[0]).strip(), row["page_id"]


def test_model_tells_held_out_parts():
    model, pick = html_text.fit_model(), random.Random(99)
    right = total = 0
    for _ in range(150):
        rows, labels = html_text.labelled_nodes(html_text.training_page(pick))
        right += ((model.score(rows) > 0) == (labels > 0.5)).sum()
        total += len(labels)
    assert right > 0.96 * total


def test_archive_round_trip(spark, pages, scratch):
    warc.write_archive(pages, f"{scratch}/warc")
    rows = {r.page_id: r for r in warc.read_archive(spark, f"{scratch}/warc").collect()}
    html = {r.page_id: (r.html or "").encode() for r in pages.collect()}
    assert set(rows) == set(html)
    for i, payload in html.items():
        first = min(k for k, p in html.items() if p == payload)
        assert rows[i].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert rows[i].payload_bytes == len(payload)
        if first == i:
            assert rows[i].record_type == "response" and rows[i].refers_to is None and rows[i].payload == payload
        else:
            assert rows[i].record_type == "revisit" and rows[i].refers_to == first and rows[i].payload is None
    record = warc.record(1, "http://a", b"x", None, "2026-04-01T00:00:00Z").decode()
    assert {"WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length"} <= {line.split(": ")[0] for line in record.split("\r\n")}
    warc.write_archive(pages.limit(0), f"{scratch}/empty")
    assert warc.read_archive(spark, f"{scratch}/empty").count() == 0
