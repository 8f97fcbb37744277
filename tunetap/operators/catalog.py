"""The catalog of shared music: one row per track, album, playlist or artist."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tunetap.config import DEFAULT_SITE, SiteConfig
from tunetap.functions.items import item_id, item_kind
from tunetap.operators.pages import fetch_succeeded, parse_pages, with_duration

ITEM = ["kind", "item_id"]


def with_item(df: DataFrame, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """Rows whose ``url`` names an item, with its kind and item_id."""
    named = df.withColumns({"kind": item_kind(F.col("url"), site.host), "item_id": item_id(F.col("url"), site.host)})
    return named.where("kind is not null")


def item_pages(pages: DataFrame, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """kind, item_id, song_title, artist and duration of each item, from its latest succeeded fetch.

    Links that differ only in share token or language prefix lead to one page, so fetches of all of them
    count.  The latest is chosen on narrow columns; only the chosen pages are parsed.
    """
    fetched = with_item(pages.where(fetch_succeeded(pages)), site)
    latest = fetched.groupBy(*ITEM).agg(F.max(F.struct("fetched_at", "fetch_id")).alias("last"))
    latest = latest.select(*ITEM, F.col("last.fetch_id").alias("fetch_id"))
    chosen = parse_pages(pages.join(latest.select("fetch_id"), "fetch_id", "left_semi"), site)
    return with_duration(latest.join(chosen, "fetch_id")).select(*ITEM, "song_title", "artist", "duration")


def music_catalog(posts: DataFrame, pages: DataFrame, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """One row per item that ``posts`` (url, tweet_id, user_id) link to.

    links, posts and accounts are the distinct urls, post ids and account ids of its rows.  An item
    without a succeeded fetch has no title and artist and a duration of 0.  Distinct values are found
    by item and value first, so an item shared very often is spread over tasks.
    """
    counts = with_item(posts, site).groupBy(*ITEM).agg(
        F.count_distinct("url").alias("links"), F.count_distinct("tweet_id").alias("posts"), F.count_distinct("user_id").alias("accounts"))
    found = counts.join(item_pages(pages, site), ITEM, "left")
    return found.select(*ITEM, "song_title", "artist", F.coalesce("duration", F.lit(0)).alias("duration"), "links", "posts", "accounts")
