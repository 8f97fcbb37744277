"""Every batch report against a brute-force computation over the same small tables."""

import collections
import os

import pyarrow.parquet as pq
import pytest

from tunetap.plans import links, pages, records
from tests import brute_force as ref

SCALES = os.environ.get("REPORT_SCALES", "sf0.01,odd").split(",")


def tables_dir(data_root, scale):
    return os.path.join(data_root, scale)


def rows(path, name):
    return pq.read_table(os.path.join(path, f"{name}.parquet")).to_pylist()


def decoded(rec):
    v = rec["value"]
    return None if v is None else v.decode("utf-8", "replace")


def as_set(df, cols):
    return collections.Counter(tuple(r[c] for c in cols) for r in df.collect())


def expected_lookup(path):
    fetches = rows(path, "track_pages")
    latest = {}
    for f in fetches:
        k = (f["fetched_at"], f["fetch_id"])
        if f["url"] not in latest or k > latest[f["url"]][0]:
            latest[f["url"]] = (k, f)
    props = ["og:title", ref.ARTIST, "og:type", "og:description", "music:duration"]
    out = {}
    for url, (_, f) in latest.items():
        if ref.fetch_ok(f["status"], f["content_type"], f["html"]):
            title, vals = ref.read_page(f["html"], props)
            out[url] = (title, *vals[:4], ref.strict_int(vals[4]), vals[4])
        else:
            out[url] = (None,) * 5 + (0, None)
    return out, latest


@pytest.fixture(scope="module", params=SCALES)
def scale(request, data_root):
    return tables_dir(data_root, request.param)


def test_post_and_user_fields(spark, scale):
    want = collections.Counter()
    for rec in rows(scale, "topic_records"):
        f = ref.post_fields(decoded(rec))
        want[(rec["partition"], rec["offset"], f["tweet_id"], f["language"], f["text_status"], f["timestamp_ms"],
              f["device"], f["user"], f["user_id"], f["follower"], f["location"], f["first_bad"], f["good_fields"])] += 1
    p = records.post_fields(spark, scale)
    u = records.user_fields(spark, scale)
    s = records.fail_stop_fields(spark, scale)
    joined = p.join(u, ["partition", "offset"]).join(s, ["partition", "offset"])
    cols = ["partition", "offset", "tweet_id", "language", "text_status", "timestamp_ms", "device", "user", "user_id",
            "follower", "location", "first_bad", "good_fields"]
    assert as_set(joined, cols) == want


def test_device_name(spark, scale):
    want = collections.Counter()
    for rec in rows(scale, "topic_records"):
        f = ref.post_fields(decoded(rec))
        if f["source"] is not None:
            want[(rec["partition"], rec["offset"], f["source"], ref.device(f["source"]))] += 1
    assert as_set(records.device_name(spark, scale), ["partition", "offset", "source", "device"]) == want


def test_links(spark, scale):
    want_c, want_l = collections.Counter(), collections.Counter()
    for rec in rows(scale, "topic_records"):
        m = decoded(rec)
        for i, c in enumerate(ref.candidates(m), 1):
            want_c[(rec["partition"], rec["offset"], i, c)] += 1
        want_l[(rec["partition"], rec["offset"], ref.longest(m))] += 1
    assert as_set(records.link_candidates(spark, scale), ["partition", "offset", "pos", "candidate"]) == want_c
    assert as_set(records.longest_link(spark, scale), ["partition", "offset", "url"]) == want_l
    counts = collections.Counter(u for (_, _, u) in want_l.elements() if u is not None)
    assert as_set(links.links_to_fetch(spark, scale), ["url", "records"]) == collections.Counter(counts.items())
    fetchable = {(u, u[8:].split("/")[0].split("?")[0].split("#")[0].lower()) for u in counts}
    got = as_set(links.fetchable_links(spark, scale), ["url", "host", "fetchable"])
    assert got == collections.Counter((u, h, h == ref.HOST) for u, h in fetchable)


def test_pages(spark, scale):
    fetches = rows(scale, "track_pages")
    props = ["og:title", ref.ARTIST, "og:type", "og:description", "music:duration"]
    want_t, want_m = collections.Counter(), collections.Counter()
    for f in fetches:
        ok = ref.fetch_ok(f["status"], f["content_type"], f["html"])
        title, vals = ref.read_page(f["html"], props) if ok else (None, None)
        want_t[(f["fetch_id"], title)] += 1
        if ok:
            for p, v in zip(props, vals):
                want_m[(f["fetch_id"], p, v)] += 1
    assert as_set(pages.page_title(spark, scale), ["fetch_id", "title"]) == want_t
    assert as_set(pages.meta_property(spark, scale), ["fetch_id", "property", "value"]) == want_m
    lookup, latest = expected_lookup(scale)
    got = as_set(pages.page_metadata(spark, scale),
                 ["url", "main_title", "song_title", "artist", "type", "description", "duration_text"])
    assert got == collections.Counter((u, *v[:5], v[6]) for u, v in lookup.items())
    got = as_set(pages.track_duration(spark, scale), ["url", "duration"])
    assert got == collections.Counter((u, v[5]) for u, v in lookup.items())
    got = as_set(pages.latest_page_per_url(spark, scale), ["fetch_id", "url", "status"])
    assert got == collections.Counter((f["fetch_id"], u, f["status"]) for u, (_, f) in latest.items())


def test_clean_posts_and_enrichment(spark, scale):
    lookup, latest = expected_lookup(scale)
    want, want_e, want_u = collections.Counter(), collections.Counter(), collections.Counter()
    for rec in rows(scale, "topic_records"):
        m = decoded(rec)
        f = ref.post_fields(m)
        url = ref.longest(m)
        page = lookup.get(url, (None,) * 5 + (0, None)) if url else (None,) * 5 + (0, None)
        key = (rec["partition"], rec["offset"])
        want[key + (f["tweet_id"], f["language"], f["text_status"], f["timestamp_ms"], f["device"], f["user"],
                    f["user_id"], f["follower"], f["location"], url) + page[:6]] += 1
        want_e[key + (url,) + page[:6]] += 1
        if url is not None and page[0] is None:
            if url in latest:
                want_u[key + (url, "failed", latest[url][1]["status"])] += 1
            else:
                want_u[key + (url, "not_fetched", None)] += 1
    cols = ["partition", "offset", "tweet_id", "language", "text_status", "timestamp_ms", "device", "user", "user_id",
            "follower", "location", "url", "main_title", "song_title", "artist", "type", "description", "duration"]
    assert as_set(records.clean_posts(spark, scale), cols) == want
    ecols = ["partition", "offset", "url", "main_title", "song_title", "artist", "type", "description", "duration"]
    assert as_set(links.link_enrichment(spark, scale), ecols) == want_e
    ucols = ["partition", "offset", "url", "reason", "status"]
    assert as_set(links.unresolved_links(spark, scale), ucols) == want_u


def test_subscribe_and_decode(spark, scale):
    recs = rows(scale, "topic_records")
    got = as_set(records.topic_subscribe(spark, scale), ["partition", "offset", "value"])
    assert got == collections.Counter((r["partition"], r["offset"], r["value"]) for r in recs if r["topic"] == "social.posts.music")
    got = as_set(records.value_decode(spark, scale), ["partition", "offset", "message"])
    assert got == collections.Counter((r["partition"], r["offset"], decoded(r)) for r in recs)


def test_page_fetch(spark, scale):
    _, latest = expected_lookup(scale)
    urls = {ref.longest(decoded(r)) for r in rows(scale, "topic_records")} - {None}
    want = collections.Counter()
    for u in urls:
        f = latest.get(u, (None, None))[1]
        ok = f is not None and ref.fetch_ok(f["status"], f["content_type"], f["html"])
        want[(u, f["html"] if ok else None)] += 1
    assert as_set(links.page_fetch(spark, scale), ["url", "html"]) == want
