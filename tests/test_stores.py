"""Counts, purges, the posts table and flat archives on small inputs built by the tests.

The posts below are made up for the tests.
"""

import collections
import datetime as dt
import glob
import json
import os
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import StreamingQueryException

from tests.test_streaming import HOST, MESSAGES, counter, pages_df, post, write_log
from tunetap.operators import daily_posts
from tunetap.operators.page_source import StoredPages
from tunetap.schemas import CLEAN_COLUMNS
from tunetap.sinks import archive, clean_table
from tunetap.sources import topic
from tunetap.streaming import append, track_counts

HOUR = 3_600_000
START = 1777874400000  # a full hour


def notice(i):
    return json.dumps({"delete": {"status": {"id_str": str(i), "user_id_str": "1"}}})


def at(i, millis, **extra):
    return post(i, timestamp_ms=str(millis), **extra)


COUNTED = [at(i, START + i * HOUR // 4) for i in range(20)]
UNCOUNTED = [at(50, "x"), at(51, ""), at(52, 253402300800000), post(53, link=False), '{"limit":{"track":3}}', None,
             post(54, link=False, entities={"urls": [{"expanded_url": f"https://{HOST}/album/a1"}]})]


def plain_counts(messages):
    seen = set()
    for m in messages:
        doc = json.loads(m)
        millis = int(doc["timestamp_ms"])
        hour = dt.datetime.fromtimestamp(millis // HOUR * HOUR / 1000)
        seen.add((hour, doc["entities"]["urls"][0]["expanded_url"].split("/")[-1], doc["id_str"]))
    return collections.Counter((hour, item) for hour, item, _ in seen)


@pytest.mark.parametrize("batches", [1, 4])
def test_late_and_repeated_posts_count_once_in_their_own_hour(spark, scratch_dir, batches):
    again = COUNTED[:7] + [at(3, START + 9 * HOUR)]  # delivered again, once with another event time
    messages = COUNTED + UNCOUNTED + again
    random.Random(batches).shuffle(messages)
    log, counts, ckpt = (os.path.join(scratch_dir, p) for p in ("log", "counts", "ckpt"))
    for i in range(batches):
        write_log(spark, log, i, messages[i::batches], start_offset=100 * i)
        stream = topic.decode(topic.log_stream(spark, os.path.join(log, "*"), max_files_per_trigger=1))
        track_counts.start(stream, counts, ckpt, trigger={"availableNow": True}).awaitTermination()  # restarts each time
    got = {(r["hour"], r["item_id"]): r["posts"] for r in track_counts.read_counts(spark, counts).collect()}
    assert got == plain_counts(COUNTED + again)


def test_a_batch_that_failed_is_not_counted_twice(spark, scratch_dir, monkeypatch):
    log, counts, ckpt = (os.path.join(scratch_dir, p) for p in ("log", "counts", "ckpt"))
    for i in range(2):
        write_log(spark, log, i, COUNTED[i::2] + COUNTED[:3], start_offset=100 * i)

    def run():
        stream = topic.decode(topic.log_stream(spark, os.path.join(log, "*"), max_files_per_trigger=1))
        track_counts.start(stream, counts, ckpt, trigger={"availableNow": True}).awaitTermination()

    folder = track_counts.batch_folder
    blocked = os.path.join(scratch_dir, "file")
    open(blocked, "w").close()
    monkeypatch.setattr(track_counts, "batch_folder", lambda root, n: folder(root, n) if n == 0 else f"{blocked}/x")
    with pytest.raises(StreamingQueryException):
        run()
    monkeypatch.setattr(track_counts, "batch_folder", folder)
    run()
    got = {(r["hour"], r["item_id"]): r["posts"] for r in track_counts.read_counts(spark, counts).collect()}
    assert got == plain_counts(COUNTED)


def files_of(*roots):
    return {p: open(p, "rb").read() for root in roots for p in glob.glob(f"{root}/*[0-9t]/part-*")}


PURGED = {("1", 1, 2, 2), ("4", 2, 1, 1), ("8", 1, 1, 1), ("99", 1, 0, 0)}


def stored(spark, raw, clean):
    return counter(archive.read_archive(spark, raw), ["batch_id", "tweet"]), counter(clean_table.read_batches(spark, clean), [*CLEAN_COLUMNS, "batch_millis"])


def without_named(before):
    raw, clean = before
    gone = {post(i) for i in (1, 4, 8)}
    at = CLEAN_COLUMNS.index("tweet_id")
    return (collections.Counter({k: n for k, n in raw.items() if k[1] not in gone}),
            collections.Counter({k: n for k, n in clean.items() if k[at] not in ("1", "4", "8")}))


def test_one_row_per_post_from_its_latest_delivery(spark, scratch_dir):
    t = dt.datetime(2026, 5, 4, 12)
    rows = [(t, 0, i, m) for i, m in enumerate(MESSAGES)]
    rows += [(t, 1, 0, post(1, text="later partition")), (t, 1, 1, post(2, text="later offset", timestamp_ms="007")), (t, 1, 0, post(2, text="x")),
             (t + dt.timedelta(1), 0, 0, post(3, text="later time", timestamp_ms="soon")), (t, 5, 5, post(3, text="x"))]
    records = spark.createDataFrame(rows, "timestamp timestamp, partition int, offset long, message string").repartition(3)
    path = os.path.join(scratch_dir, "posts")
    pages = StoredPages(pages_df(spark))
    written = []
    for _ in range(2):
        daily_posts.write_table(daily_posts.posts_by_day(records, pages.lookup), path)
        written.append(counter(daily_posts.read_table(spark, path), ["event_day", *CLEAN_COLUMNS]))
    assert written[0] == written[1]
    found = {r["tweet_id"]: r for r in daily_posts.read_table(spark, path).collect()}
    assert sorted(found) == sorted(str(i) for i in range(9)) and sum(written[0].values()) == 9
    assert [found[i]["text_status"] for i in "0123"] == ["now playing", "later partition", "later offset", "later time"]
    assert (found["2"]["event_day"], found["3"]["event_day"], found["4"]["event_day"]) == (dt.date(1970, 1, 1), None, dt.date(2026, 5, 4))
    assert found["3"]["main_title"] == "Zero" and found["3"]["duration"] == 200
    assert sorted(os.path.basename(p) for p in glob.glob(f"{path}/event_day=*")) == [
        "event_day=1970-01-01", "event_day=2026-05-04", "event_day=__HIVE_DEFAULT_PARTITION__"]


def test_a_flat_archive_is_continued(spark, scratch_dir):
    folder, log, ckpt = (os.path.join(scratch_dir, p) for p in ("archive", "log", "ckpt"))
    old = [" x ", "", None, post(1), post(1)]
    archive.append_rows(spark.createDataFrame([(m,) for m in old], "tweet string").coalesce(1), folder)
    files = {p: open(p, "rb").read() for p in glob.glob(f"{folder}/part-*")}
    for i, batch in enumerate([MESSAGES[:5], [], MESSAGES[5:]]):
        write_log(spark, log, i, batch, start_offset=10 * i)

    def run(after_write=None):
        stream = topic.decode(topic.log_stream(spark, os.path.join(log, "*"), max_files_per_trigger=1))
        append.start(stream, folder, ckpt, trigger={"availableNow": True}, after_write=after_write).awaitTermination()

    def fail(batch_id):
        if batch_id == 2:
            raise RuntimeError("made-up failure after the write")

    with pytest.raises(StreamingQueryException):
        run(fail)
    run()
    got = counter(archive.read_archive(spark, folder), ["tweet"])
    assert got == collections.Counter((m,) for m in old + MESSAGES + MESSAGES[5:])  # the failed batch twice, none missing
    now = glob.glob(f"{folder}/part-*")
    assert all(open(p, "rb").read() == content for p, content in files.items()) and len(now) == len(files) + 3
    assert not glob.glob(f"{folder}/_spark_metadata") and archive.read_archive(spark, folder).where(F.col("batch_id").isNotNull()).count() == 0
