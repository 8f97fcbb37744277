"""Per-record reports over the topic's records: decoding, post and author fields, links and the
clean row."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, functions as F

from tunetap.config import DEFAULT_SITE, DEFAULT_TOPIC, SiteConfig
from tunetap.functions.device import device_name as device_of
from tunetap.functions.links import link_candidates as candidates_of
from tunetap.operators.clean import clean_rows, post_link, sample_hot_links
from tunetap.operators.daily_posts import DELIVERY_ORDER
from tunetap.operators.filters import keep_rows
from tunetap.operators.pages import page_lookup
from tunetap.operators.posts import with_post_fields
from tunetap.operators.reposts import missing_posts
from tunetap.plans.tables import table
from tunetap.session import materialize, spread_for_parsing
from tunetap.sources import topic

# DuckDB SQL for topic_subscribe over the tables as views: every record of the topic, as stored.
TOPIC_SUBSCRIBE_SQL = """
SELECT "partition", "offset", "timestamp", "value"
FROM topic_records
WHERE topic = 'social.posts.music'
"""

KEYS = ["partition", "offset"]


def records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "topic_records")


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """partition, offset, message: every record's value decoded as UTF-8, spread over the
    cluster before per-message parsing."""
    return topic.decode(spread_for_parsing(records(spark, tables_dir)))


def topic_subscribe(spark: SparkSession, tables_dir: str, topic_name: str = DEFAULT_TOPIC) -> DataFrame:
    """Every record of the topic, from every partition, values as stored."""
    subscribed = topic.subscribe(records(spark, tables_dir), topic_name)
    return subscribed.select("partition", "offset", "timestamp", "value")


def value_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's message string."""
    return messages(spark, tables_dir)


def post_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post id, language, text, event-time string and device under the fail-stop rule."""
    df = with_post_fields(messages(spark, tables_dir))
    return df.select(*KEYS, "tweet_id", "language", "text_status", "timestamp_ms", "device")


def user_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Author screen name, id, follower count and location, continuing the fail-stop chain."""
    df = with_post_fields(messages(spark, tables_dir))
    return df.select(*KEYS, "user", "user_id", "follower", "location")


def fail_stop_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first field that failed in read order, and how many fields were good before it."""
    df = with_post_fields(messages(spark, tables_dir))
    return df.select(*KEYS, "first_bad", "good_fields")


def device_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The app name cut from each valid message's source string."""
    df = with_post_fields(messages(spark, tables_dir), keep_source=True).select(*KEYS, "source")
    df = keep_rows(df, F.col("source").isNotNull())
    return df.select(*KEYS, "source", device_of(F.col("source")).alias("device"))


def link_candidates(spark: SparkSession, tables_dir: str, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """Every music-site link candidate of each message, in order found."""
    df = messages(spark, tables_dir)
    found = df.select(*KEYS, F.posexplode(candidates_of(F.col("message"), site.host)).alias("p", "candidate"))
    return found.select(*KEYS, (F.col("p") + 1).cast("int").alias("pos"), "candidate")


def longest_link(spark: SparkSession, tables_dir: str, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """The chosen link of each record, null without candidates."""
    df = messages(spark, tables_dir)
    return df.select(*KEYS, post_link("message", site).alias("url"))


def recover_reposted_posts(spark: SparkSession, tables_dir: str, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """Posts that no record delivers but that reposts carry in full."""
    recs = topic.decode(spread_for_parsing(records(spark, tables_dir)), keep=DELIVERY_ORDER)
    return missing_posts(recs, site)


def lookup(spark: SparkSession, tables_dir: str, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """The materialized page lookup of the stored fetches."""
    return materialize(page_lookup(table(spark, tables_dir, "track_pages"), site))


def clean_posts(spark: SparkSession, tables_dir: str, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """The 16-column clean row of every record, keyed by partition and offset."""
    msgs = messages(spark, tables_dir)
    hot = partial(sample_hot_links, msgs, site=site)
    return clean_rows(msgs, lookup(spark, tables_dir, site), keys=KEYS, site=site, hot=hot)
