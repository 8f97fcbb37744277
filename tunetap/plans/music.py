"""Reports on the music that posts share and on the accounts that share it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tunetap.config import DEFAULT_SITE, SiteConfig
from tunetap.functions.items import item_id, track_id
from tunetap.functions.times import event_millis
from tunetap.operators import catalog, plays
from tunetap.operators.clean import post_rows
from tunetap.operators.influence import influence
from tunetap.operators.posts import with_strings
from tunetap.operators.related import related_items
from tunetap.plans.records import messages
from tunetap.plans.tables import table
from tunetap.session import materialize


def _posts(spark: SparkSession, tables_dir: str, site: SiteConfig) -> DataFrame:
    """url, tweet_id and user_id of every record, computed once: filters on them would parse messages again."""
    return materialize(post_rows(messages(spark, tables_dir), site=site).select("url", "tweet_id", "user_id"))


def music_catalog(spark: SparkSession, tables_dir: str, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """Every track, album, playlist or artist that posts link to: how widely it is shared, and what its page says."""
    return catalog.music_catalog(_posts(spark, tables_dir, site), table(spark, tables_dir, "track_pages"), site)


def related_tracks(spark: SparkSession, tables_dir: str, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """For each track, the ten other tracks that largely the same accounts share."""
    posts = _posts(spark, tables_dir, site)
    return related_items(posts.select(track_id(F.col("url"), site.host).alias("item_id"), "user_id"))


def _plays(spark: SparkSession, tables_dir: str, site: SiteConfig) -> DataFrame:
    """url, user_id and event time in milliseconds of every record, computed once."""
    posts = post_rows(messages(spark, tables_dir), site=site)
    return materialize(posts.select("url", "user_id", event_millis(F.col("timestamp_ms")).alias("millis")))


def listening_sessions(spark: SparkSession, tables_dir: str, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """When each account listened, from its posts of tracks: sessions without a break of over 30 minutes."""
    posts = _plays(spark, tables_dir, site)
    return plays.sessions(posts.select("user_id", track_id(F.col("url"), site.host).alias("item_id"), "millis"))


def coordinated_accounts(spark: SparkSession, tables_dir: str, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """Accounts that share at least two items within 30 minutes of the same other account, in groups."""
    posts = _plays(spark, tables_dir, site)
    # A kind and an id name an item together.
    item = F.concat_ws("/", catalog.item_kind(F.col("url"), site.host), item_id(F.col("url"), site.host))
    return plays.coordinated(posts.select("user_id", F.nullif(item, F.lit("")).alias("item_id"), "millis"))


def repost_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every account that reposts or is reposted, scored by who reposts it, directly and through others."""
    paths = {"post": "$.id_str", "reposter": "$.user.id_str", "author": "$.retweeted_status.user.id_str"}
    found = materialize(with_strings(messages(spark, tables_dir), paths).select(*paths))
    return influence(found.dropna().distinct())
