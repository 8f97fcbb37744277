"""Reports over the clean rows: what the feed links to, from which apps, and how late it comes.

They follow the extraction rules of the clean rows; only those that show page data join the pages.  Event time is the post's ``timestamp_ms`` string; rows whose string is not a
whole number of milliseconds up to the year 9999 have no event time and are left out of per-day reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tunetap.functions.times import event_day, event_millis
from tunetap.operators.clean import post_rows
from tunetap.operators.filters import keep_rows
from tunetap.operators.posts import with_post_fields
from tunetap.plans import records
from tunetap.session import spread_for_parsing
from tunetap.sources import topic

TOP_TRACKS = 10
LATE_AFTER_MS = 3_600_000


def _event_millis() -> F.Column:
    return event_millis(F.col("timestamp_ms"))


def _posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post fields and link of every record, for reports that need nothing of the linked page."""
    return post_rows(records.messages(spark, tables_dir))


def _event_day() -> F.Column:
    """UTC day of the event time, whatever the session time zone."""
    return event_day(F.col("timestamp_ms"))


def top_linked_tracks(spark: SparkSession, tables_dir: str, k: int = TOP_TRACKS) -> DataFrame:
    """Per UTC day of event time, the ``k`` links carried by the most posts, with their page
    title and artist; ties go to the smaller url.

    Counts are combined map-side per (day, link) in a hash aggregate; the per-day ranking keeps only ``k`` rows per
    day in each task before rows meet, so a day with very many links is no hot spot.
    """
    clean = records.clean_posts(spark, tables_dir)
    dated = clean.select(_event_day().alias("day"), "url", "main_title", "artist")
    linked = keep_rows(dated, F.col("url").isNotNull() & F.col("day").isNotNull())
    # Title and artist come from the link's page, so grouping by them adds no groups.
    counts = linked.groupBy("day", "url", "main_title", "artist").agg(F.count(F.lit(1)).alias("posts"))
    ranked = counts.withColumn(
        "rank", F.row_number().over(Window.partitionBy("day").orderBy(F.desc("posts"), "url"))
    )
    return ranked.where(F.col("rank") <= k).select(
        "day", F.col("rank").cast("int").alias("rank"), "url", "posts", "main_title", "artist"
    )


def device_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day of event time and device (null when the source had no anchor), the posts
    and their share of the day's posts."""
    clean = _posts(spark, tables_dir)
    days = keep_rows(clean.select(_event_day().alias("day"), "device"), F.col("day").isNotNull())
    counts = days.groupBy("day", "device").agg(F.count(F.lit(1)).alias("posts"))
    total = F.sum("posts").over(Window.partitionBy("day"))
    return counts.select("day", "device", "posts", (F.col("posts") / total).alias("share"))


def late_posts(spark: SparkSession, tables_dir: str, late_after_ms: int = LATE_AFTER_MS) -> DataFrame:
    """Records whose topic timestamp is more than ``late_after_ms`` after the post's event
    time: partition, offset, tweet_id, timestamp_ms, record_time and lag_ms.  The record's
    timestamp travels with its message, so no join is needed."""
    recs = spread_for_parsing(records.records(spark, tables_dir))
    msgs = topic.decode(recs, keep=["partition", "offset", "timestamp"])
    posts = with_post_fields(msgs).select(
        "partition", "offset", "tweet_id", "timestamp_ms", F.col("timestamp").alias("record_time")
    )
    timed = posts.withColumn("lag_ms", F.unix_millis(F.col("record_time")) - _event_millis())
    return keep_rows(timed, F.col("lag_ms") > late_after_ms)


def post_language_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per UTC hour of event time (``hour``, an instant) and language (null when the
    fail-stop rule left none)."""
    clean = _posts(spark, tables_dir)
    hours = F.floor(_event_millis() / F.lit(3_600_000)) * F.lit(3_600_000)
    dated = keep_rows(clean.select(hours.alias("__h"), "language"), F.col("__h").isNotNull())
    counts = dated.groupBy("__h", "language").agg(F.count(F.lit(1)).alias("posts"))
    return counts.select(F.timestamp_millis(F.col("__h").cast("bigint")).alias("hour"), "language", "posts")


HOT_ACCOUNT_MIN_POSTS = 20


def hot_link_accounts(spark: SparkSession, tables_dir: str, min_posts: int = HOT_ACCOUNT_MIN_POSTS) -> DataFrame:
    """Accounts with at least ``min_posts`` linked posts and how much those posts concentrate on
    one link: user_id, linked_posts, distinct_links, top_link (ties to the smaller url),
    top_link_posts and top_share.

    Posts are counted per (account, link) map-side first, so an automated account holding a large
    share of all posts reaches the per-account step as a handful of rows.
    """
    clean = _posts(spark, tables_dir)
    linked = keep_rows(clean.select("user_id", "url"), F.col("user_id").isNotNull() & F.col("url").isNotNull())
    per_link = linked.groupBy("user_id", "url").agg(F.count(F.lit(1)).alias("n"))
    # The top link is the smallest of (-posts, url): most posts, then the smaller url.
    per_account = per_link.groupBy("user_id").agg(
        F.sum("n").alias("linked_posts"),
        F.count(F.lit(1)).alias("distinct_links"),
        F.max("n").alias("top_link_posts"),
        F.min_by(F.col("url"), F.struct(-F.col("n"), F.col("url"))).alias("top_link"),
    )
    out = per_account.where(F.col("linked_posts") >= min_posts)
    return out.select(
        "user_id", "linked_posts", "distinct_links", "top_link", "top_link_posts",
        (F.col("top_link_posts") / F.col("linked_posts")).alias("top_share"),
    )


def link_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per link, the first and the latest post that carries it and how many accounts shared it.

    Among posts of equal time the first takes the smallest id and the latest the greatest.  Links
    whose posts have no event time keep null times and ids.
    """
    posts = _posts(spark, tables_dir).select("url", "tweet_id", "user_id", _event_millis().alias("millis"))
    timed = F.when(F.col("millis").isNotNull(), F.struct("millis", "tweet_id"))
    ends = keep_rows(posts, F.col("url").isNotNull()).groupBy("url").agg(
        F.min(timed).alias("first"), F.max(timed).alias("last"), F.count_distinct("user_id").alias("accounts")
    )
    return ends.select(
        "url",
        F.timestamp_millis("first.millis").alias("first_at"), F.col("first.tweet_id").alias("first_tweet_id"),
        F.timestamp_millis("last.millis").alias("last_at"), F.col("last.tweet_id").alias("last_tweet_id"),
        "accounts",
    )
