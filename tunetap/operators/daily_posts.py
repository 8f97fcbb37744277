"""The posts table for analysis: one row per post, stored by the day of its event time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from tunetap.config import DEFAULT_SITE, SiteConfig
from tunetap.functions.times import event_day
from tunetap.operators.clean import finish, post_rows
from tunetap.operators.filters import keep_rows
from tunetap.schemas import CLEAN_COLUMNS, CLEAN_SCHEMA, PAGE_COLUMNS

DAILY_SCHEMA = T.StructType([*CLEAN_SCHEMA, T.StructField("event_day", T.DateType())])
# What decides between several deliveries of one post: the greatest wins.
DELIVERY_ORDER = ["timestamp", "partition", "offset"]


def latest_posts(records: DataFrame, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """One row per post id: the clean columns of its latest delivery, without the page's.

    ``records`` has the message and the columns of ``DELIVERY_ORDER``.  Deliveries are reduced in each
    task before they meet, so a post delivered very often is no hot spot.  Records without a post id
    (notices, invalid and null messages) are left out.
    """
    posts = keep_rows(post_rows(records, keys=DELIVERY_ORDER, site=site), F.col("tweet_id").isNotNull())
    own = [c for c in CLEAN_COLUMNS if c not in PAGE_COLUMNS and c != "tweet_id"]
    latest = posts.groupBy("tweet_id").agg(F.max_by(F.struct(*own), F.struct(*DELIVERY_ORDER)).alias("post"))
    return latest.select("tweet_id", "post.*")


def posts_by_day(records: DataFrame, lookup: DataFrame, site: SiteConfig = DEFAULT_SITE, hot=None) -> DataFrame:
    """The 16 clean columns and ``event_day`` of every post; the day is null without a usable event time.

    Posts are reduced to one row each before their pages are joined.  ``hot`` is as in
    :func:`tunetap.operators.clean.enrich`.
    """
    clean = finish(latest_posts(records, site), lookup, hot=hot)
    return clean.withColumn("event_day", event_day(F.col("timestamp_ms")))


def write_table(posts: DataFrame, path: str) -> None:
    """Write the whole table, one folder per event day, in place of what ``path`` held before.

    A rerun therefore gives the same table.  A post may move to another day when a later delivery
    corrects its event time, so single days are never replaced on their own.  Large days are split over several tasks.
    """
    dealt = posts.select(*DAILY_SCHEMA.names).hint("rebalance", "event_day")
    writer = dealt.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy("event_day").parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The stored table; conditions on ``event_day`` read only the days they name."""
    return spark.read.schema(DAILY_SCHEMA).parquet(path)
