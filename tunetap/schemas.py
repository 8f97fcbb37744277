"""Schemas of the records, tables and sinks the engine reads and writes."""

from __future__ import annotations

from pyspark.sql import types as T

# Spark's Kafka record layout; the producer never sets a key.
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# The raw archive: one untouched message per row.
RAW_SCHEMA = T.StructType([T.StructField("tweet", T.StringType())])

# The clean table, in stored (alphabetical) column order.  follower and duration are never null.
CLEAN_COLUMNS = [
    "artist",
    "description",
    "device",
    "duration",
    "follower",
    "language",
    "location",
    "main_title",
    "song_title",
    "text_status",
    "timestamp_ms",
    "tweet_id",
    "type",
    "url",
    "user",
    "user_id",
]
_INT_COLUMNS = {"duration", "follower"}
CLEAN_SCHEMA = T.StructType(
    [
        T.StructField(c, T.IntegerType() if c in _INT_COLUMNS else T.StringType(), c not in _INT_COLUMNS)
        for c in CLEAN_COLUMNS
    ]
)

# Post and author columns read from the message JSON, in fail-stop read order.
POST_COLUMNS = ["tweet_id", "language", "text_status", "timestamp_ms", "device"]
USER_COLUMNS = ["user", "user_id", "follower", "location"]
# Page columns joined by link.
PAGE_COLUMNS = ["main_title", "song_title", "artist", "type", "description", "duration"]

# The stored fetch table that stands in for live page requests.
TRACK_PAGES_SCHEMA = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("html", T.StringType()),
    ]
)

# Parsed page values of one fetch.
PARSED_PAGE_SCHEMA = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("main_title", T.StringType()),
        T.StructField("song_title", T.StringType()),
        T.StructField("artist", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("duration_text", T.StringType()),
    ]
)
