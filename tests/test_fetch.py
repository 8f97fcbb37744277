"""Page fetching with an injected fetcher: no network is used."""

import collections

from tunetap.operators.fetch import allowed, live_fetches
from tunetap.operators.page_source import LivePages

HOST = "open.soundshelf.example"


def test_allowed_hosts():
    assert allowed(f"https://{HOST}/track/a?si=1")
    assert allowed(f"https://OPEN.SOUNDSHELF.EXAMPLE/track/a")
    assert not allowed(f"http://{HOST}/track/a")
    assert not allowed("https://open-soundshelf-example/track/a")
    assert not allowed(f"https://{HOST}.mirror.example/track/a")
    assert not allowed("https://[bad/track")
    assert not allowed(None)


def test_each_distinct_link_is_fetched_once(spark, tmp_path):
    log = tmp_path / "calls.txt"

    def fake_fetch(url):
        with open(log, "a") as fh:
            fh.write(url + "\n")
        if url.endswith("/fail"):
            raise OSError("made-up timeout")
        return f"<title>{url[-1]}</title>"

    urls = [f"https://{HOST}/track/a"] * 5 + [f"https://{HOST}/track/b", f"https://{HOST}/fail",
                                               "https://open-soundshelf-example/x", None]
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    got = {r.url: r.html for r in live_fetches(df, fake_fetch, HOST).collect()}
    calls = collections.Counter(open(log).read().split())
    assert all(n == 1 for n in calls.values())
    assert set(calls) == {f"https://{HOST}/track/a", f"https://{HOST}/track/b", f"https://{HOST}/fail"}
    assert got[f"https://{HOST}/track/a"] == "<title>a</title>"
    assert got[f"https://{HOST}/fail"] is None
    assert got["https://open-soundshelf-example/x"] is None


def test_live_pages_parse_like_stored_pages(spark):
    def fake_fetch(url):
        return '<title>T &amp; U</title><meta property="og:type" content="music.song"><meta property="music:duration" content="99">'

    df = spark.createDataFrame([(f"https://{HOST}/track/a",), (f"https://{HOST}/track/a",)], "url string")
    rows = LivePages(fake_fetch).for_links(df).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.main_title, r.type, r.duration, r.song_title) == ("T & U", "music.song", 99, None)
