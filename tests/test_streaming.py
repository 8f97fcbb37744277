"""The consumer and producer on small topic logs and landing folders built by the tests.

The posts below are made up for the tests.
"""

import collections
import datetime as dt
import json
import os

import pytest

from tunetap.operators.clean import clean_rows
from tunetap.operators.page_source import StoredPages
from tunetap.schemas import CLEAN_COLUMNS, RECORD_SCHEMA, TRACK_PAGES_SCHEMA
from tunetap.sources import topic
from tunetap.streaming import producer

HOST = "open.soundshelf.example"


def post(i, text="now playing", link=True, **extra):
    doc = {
        "id_str": str(i),
        "lang": "en",
        "text": text,
        "timestamp_ms": str(1777876472248 + i),
        "source": '<a href="https://app.example" rel="nofollow">App</a>',
        "user": {"screen_name": f"u{i}", "id_str": str(100 + i), "followers_count": i, "location": "Lima"},
    }
    if link:
        doc["entities"] = {"urls": [{"expanded_url": f"https://{HOST}/track/t{i % 3}"}]}
    doc.update(extra)
    return json.dumps(doc).replace("/", "\\/")


MESSAGES = [post(i) for i in range(9)] + [
    post(1),  # a repeated message at a later offset
    '{"limit":{"track":3}}',
    '{"id_str":"x"',  # cut off
    None,
]


def pages_df(spark):
    t = dt.datetime(2026, 5, 4)
    rows = [
        (1, f"https://{HOST}/track/t0", t, 200, "text/html", '<title>Zero</title><meta property="og:title" content="Song 0"><meta property="music:duration" content="200">'),
        (2, f"https://{HOST}/track/t1", t, 404, "text/html", None),
    ]
    return spark.createDataFrame(rows, TRACK_PAGES_SCHEMA)


def write_log(spark, log_dir, chunk, messages, start_offset=0, partition=0):
    t = dt.datetime(2026, 5, 4, 12)
    rows = [
        (None, None if m is None else m.encode("utf-8"), "social.posts.music", partition, start_offset + i, t, 0)
        for i, m in enumerate(messages)
    ]
    spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.parquet(os.path.join(log_dir, f"{chunk:04d}"))


def counter(df, cols):
    return collections.Counter(tuple(r[c] for c in cols) for r in df.collect())


def expected_clean(spark, messages, pages):
    batch = spark.createDataFrame([(m,) for m in messages], "message string")
    return counter(clean_rows(batch, pages.lookup), CLEAN_COLUMNS)


class FailOnce:
    def __init__(self):
        self.failed = False

    def __call__(self, batch_id):
        if batch_id == 1 and not self.failed:
            self.failed = True
            raise RuntimeError("made-up failure between the two writes")


def land(path, name, lines, when):
    full = os.path.join(path, name)
    os.makedirs(os.path.dirname(full), exist_ok=True)
    with open(full, "w", encoding="utf-8", newline="") as fh:
        fh.write("".join(line + "\n" for line in lines))
    os.utime(full, (when, when))


def test_producer_publishes_matching_messages_once(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    land(landing, "f1.jsonl", [post(1, "#NowPlaying this"), "", post(2, "nothing here", link=False)], 1_000)
    land(landing, "f2.jsonl", [post(3, "listening to it"), post(3, "listening to it")], 2_000)
    out = os.path.join(scratch_dir, "topic")
    ckpt = os.path.join(scratch_dir, "ckpt")
    q = producer.start(spark, landing, ["nowplaying", "listening to"], None, ckpt, trigger={"availableNow": True},
                       log_dir=out)
    q.awaitTermination()
    land(landing, "f3.jsonl", [post(4, "nowplaying")], 3_000)
    q = producer.start(spark, landing, ["nowplaying", "listening to"], None, ckpt, trigger={"availableNow": True},
                       log_dir=out)
    q.awaitTermination()
    got = counter(producer.read_log(spark, out), ["file_name", "line_no", "topic", "key", "value"])
    want = collections.Counter([
        ("f1.jsonl", 1, "social.posts.music", None, post(1, "#NowPlaying this").encode()),
        ("f2.jsonl", 1, "social.posts.music", None, post(3, "listening to it").encode()),
        ("f2.jsonl", 2, "social.posts.music", None, post(3, "listening to it").encode()),
        ("f3.jsonl", 1, "social.posts.music", None, post(4, "nowplaying").encode()),
    ])
    assert got == want


def test_large_batch_lookup_slices_are_released(spark, monkeypatch):
    import tunetap.operators.page_source as ps

    pages = StoredPages(pages_df(spark))
    monkeypatch.setattr(pages, "_small", False)
    urls = spark.createDataFrame([(f"https://{HOST}/track/t0",), (None,)], "url string")
    piece = pages.for_links(urls, rows_at_most=ps.BROADCAST_MAX_ROWS + 1)
    assert [r.url for r in piece.collect()] == [f"https://{HOST}/track/t0"]
    assert len(pages._slices) == 1
    pages.done_with(pages.lookup)
    assert len(pages._slices) == 1
    pages.done_with(piece)
    assert pages._slices == []
    small = pages.for_links(urls, rows_at_most=10)
    assert [r.url for r in small.collect()] == [f"https://{HOST}/track/t0"]
