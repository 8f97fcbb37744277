"""Page reading rules on pages built by the tests."""

import datetime as dt

import pytest

from tunetap.functions.html_meta import read_page
from tunetap.operators.pages import page_lookup, parse_pages
from tunetap.schemas import TRACK_PAGES_SCHEMA
from tests import brute_force as ref

PROPS = ["og:title", "audio:artist_name", "og:type", "og:description", "music:duration"]

CASES = [
    ("<title>A &amp;\n   B</title>", "A & B", [None] * 5),
    ("<html><head></head><body>no title</body></html>", "", [None] * 5),
    ('<meta property="og:title" content="first"><meta property="og:title" content="second">', "", ["first", None, None, None, None]),
    ("<META CONTENT='a &amp; b' PROPERTY=og:title>", "", ["a & b", None, None, None, None]),
    ('<meta name="og:title" content="x">', "", [None] * 5),
    ('<meta property="og:type">', "", [None, None, "", None, None]),
    ('<!-- <title>decoy</title><meta property="og:title" content="decoy"> --><title>Real</title>', "Real", [None] * 5),
    ('<script>var s = "<title>decoy</title><meta property=\\"og:type\\" content=\\"x\\">";</script><meta property=" OG:TYPE " content=" music.song ">', "", [None, None, " music.song ", None, None]),
    ("<title>T &quot;q&quot; &#39;s&#39; &am &amp</title>", "T \"q\" 's' &am &", [None] * 5),
    ('<title>x <b>y</b></title><title>second</title>', "x <b>y</b>", [None] * 5),
    ('<meta property="music:duration" content=" 215"><meta property="audio:artist_name" content="Ann">', "", [None, "Ann", None, None, " 215"]),
    ("", "", [None] * 5),
]


@pytest.mark.parametrize("page,title,values", CASES)
def test_read_page(page, title, values):
    assert read_page(page, PROPS) == (title, values)
    assert ref.read_page(page, PROPS) == (title, values)


def test_failed_fetches_and_latest(spark):
    t0, t1 = dt.datetime(2026, 5, 4), dt.datetime(2026, 5, 5)
    url = "https://open.soundshelf.example/track/a"
    rows = [
        (1, url, t0, 200, "text/html", "<title>Old</title>"),
        (2, url, t1, 429, "text/html", None),
        (3, url + "b", t0, 200, "application/json", "<title>No</title>"),
        (4, url + "c", t0, 200, "TEXT/PLAIN; charset=utf-8", ""),
        (5, url + "d", t0, None, None, None),
        (6, url + "e", t1, 200, "application/rss+xml", '<title>Feed</title><meta property="music:duration" content="+7">'),
    ]
    pages = spark.createDataFrame(rows, TRACK_PAGES_SCHEMA)
    titles = {r.fetch_id: r.main_title for r in parse_pages(pages, include_failed=True).collect()}
    assert titles == {1: "Old", 2: None, 3: None, 4: "", 5: None, 6: "Feed"}
    lookup = {r.url: (r.main_title, r.duration) for r in page_lookup(pages).collect()}
    assert lookup == {url: (None, 0), url + "b": (None, 0), url + "c": ("", 0), url + "d": (None, 0), url + "e": ("Feed", 7)}
