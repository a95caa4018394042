"""Web archives by round trip, and main text by known layouts."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os

import numpy as np
import pytest

from hydroframe.llm import blocks, main_text, warc

PAGES = [(3, "http://a.example/x y", "<p>é</p>"), (1, None, "<p>é</p>"), (2, "u", None), (5, "u", ""), (4, "u", "x" * 300_000),
         (None, "u", "<p>é</p>"), (1, "u", "<p>é</p>"), (9, "u", "a\r\n\r\nb")]


def _write(spark, tmp_path, rows, **options):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_pages(pages, str(tmp_path / "archives"), **options)
    return str(tmp_path / "archives")


def test_archive_round_trip(spark, tmp_path):
    path = _write(spark, tmp_path, PAGES)
    rows = spark.read.format("warc").load(path).collect()
    assert len(rows) == len(PAGES) and all(f.endswith(".warc.gz") for f in os.listdir(path) if not f.startswith("."))
    held = {r.payload.decode() for r in rows if r.record_type == "response"}
    assert held == {html or "" for _, _, html in PAGES}
    assert sum(r.record_type == "response" for r in rows) == len(held)
    for row in rows:
        if row.record_type == "response":
            assert row.payload_digest == "sha1:" + base64.b32encode(hashlib.sha1(bytes(row.payload)).digest()).decode()
            assert row.payload_bytes == len(row.payload)
    first = {r.payload_digest: r.record_id for r in rows if r.record_type == "response"}
    assert all(r.refers_to == first[r.payload_digest] for r in rows if r.record_type == "revisit")
    assert first[next(r.payload_digest for r in rows if r.record_id == "<urn:page:3>")] == "<urn:page:1>"


def test_small_payloads_do_not_revisit(spark, tmp_path):
    path = _write(spark, tmp_path, PAGES, least_bytes=5)
    rows = spark.read.format("warc").load(path).where("record_type = 'response'").collect()
    assert sorted(r.record_id for r in rows if not r.payload) == ["<urn:page:2>", "<urn:page:5>"]


def test_conditions_reach_the_reader(spark, tmp_path):
    path = _write(spark, tmp_path, PAGES)
    found = spark.read.format("warc").option("payload", "false").load(path).where("record_id = '<urn:page:4>'")
    assert [(r.payload_bytes, r.payload) for r in found.collect()] == [(300_000, None)]


def test_archives_of_other_writers(spark, tmp_path):
    record = b"WARC/1.0\r\nWARC-Type: %s\r\nWARC-Record-ID: <x:%d>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    with open(tmp_path / "a.warc.gz", "wb") as out:
        out.writelines(gzip.compress(record % (kind, i)) for i, kind in enumerate([b"warcinfo", b"resource", b"metadata"]))
    found = spark.read.format("warc").load(str(tmp_path)).where("record_type <> 'warcinfo'").collect()
    assert [(r.record_type, bytes(r.payload)) for r in found] == [("resource", b"hello"), ("metadata", b"hello")]


@pytest.fixture(scope="module")
def labeller():
    return main_text.train_labeller([])


def test_blocks_of_broken_markup():
    page = "<title>t</title><nav><a href=x>Home</a></nav><p>One &amp; two<br>three<p>four <b>five<script>var x='</p>';</script></b><li>six"
    assert [b.text for b in blocks.read_blocks(page)] == ["Home", "One & two three", "four five", "six"]
    assert blocks.read_blocks(None) == [] == blocks.read_blocks("<!-- x -->")


def test_formulas_and_drawings_stay_in_their_sentence():
    page = """<p>Flow is <math><semantics><mrow><mi>Q</mi><mo>=</mo><mi>v</mi><mi>A</mi></mrow><annotation>Q=vA</annotation></semantics></math>
      at <svg><title>icon</title><metadata><rdf:RDF>x</rdf:RDF></metadata><path d="M0"/></svg>the gauge.</p>
      <svg><g><text>Upper</text><text>Lower</text></g></svg><p>End"""
    assert [b.text for b in blocks.read_blocks(page)] == ["Flow is Q=vA at the gauge.", "Upper Lower", "End"]


def test_every_word_of_a_long_block_counts():
    words = [f"w{i % 40}" for i in range(100)]
    found = main_text._block_vector(blocks.Block(" ".join(words), ("<p>",), 0))[main_text.PATH_SIZE:][:main_text.WORD_SIZE]
    assert np.allclose(found, np.mean([main_text._hashed(w, main_text.WORD_SIZE) for w in words], axis=0), atol=1e-5)


def test_labels_of_unseen_layouts(labeller):
    rng, right, total = np.random.default_rng(1234), 0, 0
    for _ in range(200):
        page, labels = blocks.invented_page(["Snow melts late in the high valleys.", "The gauge stood still."], rng)
        own = blocks.read_blocks(page)
        kept = labeller.predict([np.array([main_text._block_vector(b) for b in own])])[0]
        right, total = right + (kept == np.array(labels)).sum(), total + len(labels)
    assert right >= 0.98 * total


def test_article_without_its_surroundings(labeller):
    page = """<html><head><style>p{}</style></head><body><header class="site-header"><a href="/">The Valley Post</a></header>
      <nav><ul><li><a href="/n">News</a></li><li><a href="/s">Sport</a></li></ul></nav>
      <article><h1>Flood passes</h1><p>The river  rose&nbsp;again.</p><div class="ad">Buy boots now</div><p>It fell by night.</p></article>
      <section class="comments"><p>Great read!</p><p>Reply</p></section><footer>All rights reserved</footer></body></html>"""
    assert main_text.extract(labeller, [page, None, "", "<nav>Home</nav>"])[:3] == [
        "Flood passes\n\nThe river rose again.\n\nIt fell by night.", "", ""]
