import collections
import datetime as dt
import os
import re

import pyarrow.parquet as pq

from tunetap.plans import insights, records


def clean_rows(spark, folder):
    return records.clean_posts(spark, folder).collect()


def day_of(ms):
    if ms is None or not ms.isdigit() or len(ms) > 18:
        return None
    return dt.datetime.fromtimestamp(int(ms) / 1000, dt.timezone.utc).date()


def test_top_tracks_and_device_share(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    rows = clean_rows(spark, folder)
    per = collections.Counter((day_of(r.timestamp_ms), r.url) for r in rows if r.url and day_of(r.timestamp_ms))
    by_day = collections.defaultdict(list)
    for (day, url), n in per.items():
        by_day[day].append((-n, url))
    want = set()
    for day, items in by_day.items():
        for rank, (neg, url) in enumerate(sorted(items)[:3], 1):
            want.add((day, rank, url, -neg))
    got = {(r.day, r.rank, r.url, r.posts) for r in insights.top_linked_tracks(spark, folder, k=3).collect()}
    assert got == want

    dev = collections.Counter((day_of(r.timestamp_ms), r.device) for r in rows if day_of(r.timestamp_ms))
    totals = collections.Counter()
    for (day, _), n in dev.items():
        totals[day] += n
    got = {(r.day, r.device): (r.posts, round(r.share, 9)) for r in insights.device_share(spark, folder).collect()}
    assert got == {k: (n, round(n / totals[k[0]], 9)) for k, n in dev.items()}


def test_late_posts(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    rec = {(r["partition"], r["offset"]): r["timestamp"] for r in pq.read_table(os.path.join(folder, "topic_records.parquet")).to_pylist()}
    want = set()
    for r in clean_rows(spark, folder):
        ms = r.timestamp_ms
        if ms is None or not ms.isdigit() or len(ms) > 18:
            continue
        lag = int(rec[(r.partition, r.offset)].timestamp() * 1000) - int(ms)
        if lag > 3_600_000:
            want.add((r.partition, r.offset, lag))
    got = {(r.partition, r.offset, r.lag_ms) for r in insights.late_posts(spark, folder).collect()}
    assert got == want and want


def test_days_do_not_depend_on_the_session_time_zone(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    utc = {(r.day, r.device, r.posts) for r in insights.device_share(spark, folder).collect()}
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    try:
        shifted = {(r.day, r.device, r.posts) for r in insights.device_share(spark, folder).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert shifted == utc


def test_language_counts_and_hot_accounts(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    rows = clean_rows(spark, folder)
    want = collections.Counter()
    for r in rows:
        ms = r.timestamp_ms
        if ms is None or not ms.isdigit() or len(ms) > 18:
            continue
        hour = dt.datetime.fromtimestamp(int(ms) // 3_600_000 * 3600, dt.timezone.utc).replace(tzinfo=None)
        want[(hour, r.language)] += 1
    got = {(r.hour, r.language): r.posts for r in insights.post_language_counts(spark, folder).collect()}
    assert got == dict(want)

    per = collections.defaultdict(collections.Counter)
    for r in rows:
        if r.user_id is not None and r.url is not None:
            per[r.user_id][r.url] += 1
    want = {}
    for user, links in per.items():
        total = sum(links.values())
        if total >= 5:
            top_url, top_n = sorted(links.items(), key=lambda kv: (-kv[1], kv[0]))[0]
            want[user] = (total, len(links), top_url, top_n)
    got = {r.user_id: (r.linked_posts, r.distinct_links, r.top_link, r.top_link_posts)
           for r in insights.hot_link_accounts(spark, folder, min_posts=5).collect()}
    assert got == want and want


def test_link_first_seen(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    want = {}
    for r in records.clean_posts(spark, folder).where("url is not null").collect():
        times, users = want.setdefault(r["url"], ([], set()))
        if r["timestamp_ms"] and re.fullmatch("[0-9]+", r["timestamp_ms"]):
            times.append((int(r["timestamp_ms"]), r["tweet_id"]))
        users |= {r["user_id"]} - {None}
    found = insights.link_first_seen(spark, folder).selectExpr("*", "unix_millis(first_at) a", "unix_millis(last_at) b").collect()
    assert len(found) == len(want)
    for r in found:
        times, users = want[r["url"]]
        first, last = (min(times), max(times)) if times else ((None, None),) * 2
        assert ((r["a"], r["first_tweet_id"]), (r["b"], r["last_tweet_id"]), r["accounts"]) == (first, last, len(users))
