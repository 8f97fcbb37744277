"""The clean post row: post, author and device fields, the chosen link and its page metadata."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tunetap.config import DEFAULT_SITE, SiteConfig
from tunetap.functions.links import link_candidates_sql, longest_link_sql
from tunetap.functions.sql import ident
from tunetap.operators.joins import HOT_SAMPLE_FRACTION, hot_keys, left_join_unique
from tunetap.operators.posts import with_post_fields
from tunetap.schemas import CLEAN_COLUMNS, PAGE_COLUMNS


def post_link_sql(message: str, site: SiteConfig = DEFAULT_SITE) -> str:
    """SQL text of the link of the message column named ``message``."""
    return longest_link_sql(link_candidates_sql(ident(message), site.host))


def post_link(message: Column | str, site: SiteConfig = DEFAULT_SITE) -> Column:
    """The message's longest music-site link with ``https://`` in front, or null.  ``message``
    is a column name or a column."""
    if isinstance(message, str):
        return F.expr(post_link_sql(message, site))
    from tunetap.functions.links import link_candidates, longest_link

    return longest_link(link_candidates(message, site.host))


def with_link(df: DataFrame, message: str = "message", site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """Add ``url``, the link the clean row is enriched by."""
    return df.withColumn("url", post_link(message, site))


def enrich(posts: DataFrame, lookup: DataFrame, keys: list[str], hot=None,
           lookup_rows_at_most: int | None = None) -> DataFrame:
    """Left-join each post's url to the page lookup (one row per url); every post is kept once.

    A null url, or a url without a lookup row, gives null page columns and duration 0.  ``hot``
    lists links to salt, or is a function giving them when the join is shuffled.
    """
    joined = left_join_unique(posts, lookup, "url", hot=hot, salt_by=keys or None,
                              right_rows_at_most=lookup_rows_at_most)
    return joined.withColumn("duration", F.coalesce(F.col("duration"), F.lit(0)))


def sample_hot_links(source: DataFrame, message: str = "message", site: SiteConfig = DEFAULT_SITE,
                     fraction: float = HOT_SAMPLE_FRACTION) -> list:
    """Links carried by a large share of messages, estimated from a sample of ``source``.

    Sampling comes before link extraction, so only sampled messages are scanned.
    """
    sampled = source.sample(fraction=fraction, seed=29)
    if "url" in source.columns:
        sampled = sampled.select("url")
    else:
        sampled = sampled.select(post_link(message, site).alias("url"))
    return hot_keys(sampled, "url")


def post_rows(df: DataFrame, message: str = "message", keys: list[str] | None = None,
              site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """``keys`` plus the clean columns that come from the message itself (everything but the
    page columns), with ``url``.  An existing ``url`` column is taken as the message's link."""
    keys = list(keys or [])
    posts = with_post_fields(df, message)
    if "url" not in df.columns:
        posts = with_link(posts, message, site)
    return posts.select(*keys, *[c for c in CLEAN_COLUMNS if c not in PAGE_COLUMNS])


def clean_rows(df: DataFrame, lookup: DataFrame, message: str = "message", keys: list[str] | None = None,
               site: SiteConfig = DEFAULT_SITE, hot=None, lookup_rows_at_most: int | None = None) -> DataFrame:
    """One clean row per input row: ``keys`` columns then the 16 clean columns.

    ``lookup`` is the materialized page lookup (url plus the six page columns).  The message is
    parsed and reduced to short fields before the join, so only those fields are shuffled.  An
    existing ``url`` column is taken as the message's link.
    """
    return finish(post_rows(df, message, keys, site), lookup, keys, hot, lookup_rows_at_most)


def finish(posts: DataFrame, lookup: DataFrame, keys: list[str] | None = None, hot=None,
           lookup_rows_at_most: int | None = None) -> DataFrame:
    """Enrich :func:`post_rows` output into ``keys`` plus the 16 clean columns."""
    keys = list(keys or [])
    return enrich(posts, lookup, keys, hot, lookup_rows_at_most).select(*keys, *CLEAN_COLUMNS)
