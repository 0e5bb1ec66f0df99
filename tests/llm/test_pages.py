"""Operators over web pages, against plain Python on made-up pages."""

import gzip
import io
import os
import time

import numpy as np
import pytest

import brute_force as plain
from marginscope.llm import extraction, urls, warc

PAGES = [
    (1, "https://WWW.Example.net/en/a?x=1", "<p>same</p>"),
    (2, "http://shop.example.com/de/b#top", "<p>same</p>"),
    (3, None, None),
    (4, "no scheme", ""),
    (5, "ftp://example.net", "<p>Grüße 🙂</p>\r\n\r\nWARC/1.1\r\n\r\n"),
    (6, "https://example.org/fr/?q=a://b", "x" * 3_000_000),
    (9, "http://net/", "<p>same</p>"),
]
RULES = (urls.SiteRule("net/", "block"), urls.SiteRule("example.net/en/", "allow"))


@pytest.fixture(scope="module")
def pages(spark):
    rows = [(i, u, h, "x") for i, u, h in PAGES]
    return spark.createDataFrame(rows, "page_id long, url string, html string, verdict string").repartition(2)


def test_archives_return_what_was_written(spark, pages, workdir):
    folder = os.path.join(workdir, "archive")
    warc.archive(pages, folder)
    got = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in warc.archived_pages(spark, folder).collect()}
    assert got == plain.archived([(i, h) for i, _, h in PAGES])
    stored = spark.read.format("warc").load(folder)
    texts = {r.target_uri: r.payload.decode() for r in stored.filter("record_type = 'response' and target_uri like 'ftp%'").collect()}
    assert texts == {PAGES[4][1]: PAGES[4][2]}
    assert stored.filter("record_type = 'revisit'").count() == 3
    bare = spark.read.format("warc").option("payload", "false").load(folder)
    assert bare.filter("payload is not null").count() == 0 and bare.count() == len(PAGES)
    empty = os.path.join(workdir, "empty")
    warc.archive(pages.limit(0), empty)
    assert warc.archived_pages(spark, empty).collect() == []


def test_pages_that_share_an_id_keep_their_payloads(spark, workdir):
    rows = [(1, "a", "<p>one</p>"), (1, "b", "<p>two</p>"), (2, "c", "<p>one</p>"), (None, "d", "<p>one</p>"), (None, "e", "<p>five</p>")]
    folder = os.path.join(workdir, "archive")
    warc.archive(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    stored = {r.target_uri: (r.record_type, r.refers_to, r.payload) for r in spark.read.format("warc").load(folder).collect()}
    assert stored.pop("a") == ("revisit", "<urn:page:2>", None)
    assert stored == {u: ("response", None, bytearray(h.encode())) for _, u, h in rows[1:]}


def test_heads_are_read_without_payloads():
    row = {"record_id": "<urn:a:1>", "record_type": "response", "payload": b"\r\n\r\nfirst" * 300_000}
    records = [row, row | {"payload": None}, row | {"payload": b"x"}]
    data = b"".join(map(warc.record_bytes, records))

    class Counted(io.BytesIO):
        read_bytes = 0

        def read(self, size=-1):
            part = super().read(size)
            self.read_bytes += len(part)
            return part

    for archive in (data, gzip.compress(data)):
        raw = Counted(archive)
        lengths = [(r["payload_length"], r["payload"]) for r in warc.read_records(raw, lambda r: True, payload=False)]
        assert lengths == [(len(r["payload"] or b""), None) for r in records]
        assert raw.read_bytes < 1_200_000  # of 2.7 million, uncompressed
        assert [r["payload"] for r in warc.read_records(io.BytesIO(archive), lambda r: True)] == [r["payload"] or b"" for r in records]


def test_unwanted_records_are_passed_over():
    row = {"record_id": "<urn:a:1>", "record_type": "response", "payload": b"first" * 500_000}
    data = warc.record_bytes(row) + warc.record_bytes(row | {"record_id": "<urn:a:2>", "payload": b"second"})
    wanted = lambda r: r["record_id"] == "<urn:a:2>"
    for archive in (data, gzip.compress(data)):
        assert [r["payload"] for r in warc.read_records(io.BytesIO(archive), wanted)] == [b"second"]


def test_sites_and_rules(pages):
    got = {r.page_id: r for r in urls.judge(pages, RULES).collect()}
    assert {i: (r.host, r.path) for i, r in got.items()} == {i: plain.site(u) for i, u, _ in PAGES}
    assert {i: r.rule for i, r in got.items()} == {1: "example.net/en/", 2: None, 3: None, 4: None, 5: None, 6: None, 9: "net/"}
    assert got[1].verdict == "allow" and got[9].verdict == "block" and got[3].verdict == "allow"
    assert urls.judge(pages.limit(0), RULES).collect() == []


def test_models_tell_unseen_urls_apart(spark):
    good = [f"https://news{i % 50}.example.org/story/{i}" for i in range(600)]
    bad = [f"https://casino-bonus{i % 50}.example.com/win-cash/{i}" for i in range(600)]
    new = ["https://news7.site.test/story/5", "https://casino-bonus7.site.test/win-cash/5"]
    table = spark.createDataFrame(list(enumerate(good + bad + new)), "page_id long, url string")
    rules = (urls.SiteRule("example.org/", "allow"), urls.SiteRule("example.com/", "block"))
    verdicts = {r.page_id: r.verdict for r in urls.judge(table, rules).filter("rule is null").collect()}
    assert verdicts == {1200: "allow", 1201: "block"}


def test_models_read_the_query_and_the_fragment(spark):
    good = [f"https://a{i % 50}.example.org/page?{i}" for i in range(600)]
    bad = [f"https://a{i % 50}.example.com/page{'?#'[i % 2]}win-casino-cash={i}" for i in range(600)]
    new = ["https://a7.site.test/page?5", "https://a7.site.test/page?win-casino-cash=5", "https://a7.site.test/page#win-casino-cash=5"]
    table = spark.createDataFrame(list(enumerate(good + bad + new)), "page_id long, url string")
    rules = (urls.SiteRule("example.org/", "allow"), urls.SiteRule("example.com/", "block"))
    verdicts = {r.page_id: r.verdict for r in urls.judge(table, rules).filter("rule is null").collect()}
    assert verdicts == {1200: "allow", 1201: "block", 1202: "block"}


def test_every_context_has_its_own_count(spark):
    rng = np.random.default_rng(2)
    made = lambda site: [f"https://{site}/" + "".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz0123456789"), 30)) for _ in range(1500)]
    good, bad, new = made("a.example.org"), made("a.example.com"), made("a.site.test")
    table = spark.createDataFrame(list(enumerate(good + bad + new)), "page_id long, url string")
    rules = (urls.SiteRule("example.org/", "allow"), urls.SiteRule("example.com/", "block"))
    got = {r.page_id: r.margin for r in urls.judge(table, rules).collect()}
    assert got == pytest.approx(dict(enumerate(plain.url_margins(good, bad, new).values())), abs=1e-9)


def test_main_text_of_pages(spark):
    story = " ".join(["A long sentence about the harbour and its old ships."] * 4)
    menu = "".join(f'<li><a href="/{k}">Section {k}</a></li>' for k in range(8))
    page = (
        f"<html><head><title>T</title><style>p{{}}</style></head><body><nav><ul>{menu}</ul></nav>"
        f'<div class="cookie-notice">We use cookies.</div><script>var a = "<p>no</p>";</script>'
        f"<article><h1>Ships &amp; harbour</h1><p>{story}<p>Short.</p>\n<p>Two\n lines &lt;b&gt;</p></article>"
        f'<aside>Related</aside><section id="comments"><p>{story}</p></section><form>Search</form><footer>Imprint</footer></body></html>'
    )
    plainer = f"<div><ul>{menu}</ul></div><div><p>{story}</p><p>{story}</p></div><div><a href='/'>Home</a></div>"
    rows = spark.createDataFrame([(1, "u", page), (2, None, plainer), (3, "u", None), (4, "u", "<nav>x"), (5, "u", "<p")], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in extraction.extract(rows).collect()}
    assert got[1] == f"Ships & harbour\n\n{story}\n\nShort.\n\nTwo lines <b>"
    assert got[2] == f"{story}\n\n{story}"
    assert got[3] == "" and got[4] == ""
    assert extraction.extract(rows.limit(0)).collect() == []


def test_wrappers_named_after_boilerplate_keep_the_text():
    tree = extraction.train()
    story = " ".join(["A long sentence about the harbour and its old ships."] * 4)
    other = story.replace("harbour", "lighthouse")
    aside = f'<div class="sidebar"><p>{other}</p></div>'
    related = f'<div class="related-posts"><article><p>{other[:100]}</p></article></div>'
    for page in (
        f'<div class="content-sidebar-wrap"><main><p>{story}</p></main>{aside}</div>',
        f'<div class="site has-sidebar"><article><p>{story}</p></article>{aside}{related}</div>',
        f'<div class="site has-sidebar"><div><p>{story}</p><p>{story}</p></div>{aside}</div>',
        f'<main class="has-sidebar"><p>{story}</p>{aside}</main>',
        f'<article class="post comments-open"><p>{story}</p></article><div id="comments" class="comments-area"><p>{other}</p><p>{other}</p></div>',
        f'<div><p>{story}</p></div><div id="comments" class="comments-area"><p>{other}</p><p>{other}</p></div>',
    ):
        text = extraction.main_text(page, tree)
        assert set(text.split("\n\n")) == {story}, page
    assert extraction.main_text(f"<nav><main>{story}</main></nav>", tree) == ""


def test_names_that_only_hold_a_marked_word_keep_their_text():
    tree = extraction.train()
    story = " ".join(["A long sentence about the harbour and its old ships."] * 4)
    page = f'<article><p>{story}</p><div class="share-price"><p>It rose by 3 pence.</p></div><section id="related-work"><p>Others sailed before.</p></section><div class="share-buttons"><p>Tell your friends</p></div></article>'
    assert extraction.main_text(page, tree) == f"{story}\n\nIt rose by 3 pence.\n\nOthers sailed before."


def test_short_texts_stay():
    tree = extraction.train()
    menu = "".join(f'<li><a href="/{k}">Section {k}</a></li>' for k in range(8))
    assert extraction.main_text("<p>Hello world.</p>", tree) == "Hello world."
    assert extraction.main_text(f"<ul>{menu}</ul><h1>Old ships</h1><p>They sail.</p>", tree) == "Old ships\n\nThey sail."
    assert extraction.main_text(f"<h3>Sections</h3><ul>{menu}</ul><div>Ships sail by on most days of the week.</div>", tree) == "Ships sail by on most days of the week."


def test_neighbours_decide_about_short_and_linked_lines():
    """Every kind of line, next to every kind of neighbour."""
    kinds = {"long": "Ships sail by on most days of the week and some of the nights too.", "short": "They sail.", "link": "<a href='/x'>Read this</a>"}
    tree = extraction.train()
    for before in kinds.values():
        for after in kinds.values():
            for line in ("long", "short"):
                page = f"<p>{before}</p><p>{kinds[line]}</p><p>{after}</p>"
                label = line == "short" and before == after == kinds["link"]
                assert (kinds[line] in extraction.main_text(page, tree).split("\n\n")) != label, page
                article = extraction.main_text(f"<article>{page}</article>", tree)
                assert article.count("\n\n") == 2, page


def test_broken_pages_take_linear_time():
    tree, story = extraction.train(), "Ships sail by on most days of the week."
    deep = 50_000
    started = time.perf_counter()
    assert extraction.main_text('<div class="ad">' * deep + story, tree) == ""
    assert extraction.main_text("<div>" * deep + story + "</section></div>" * deep, tree) == story
    assert time.perf_counter() - started < 20
