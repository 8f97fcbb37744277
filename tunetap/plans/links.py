"""Link reports: the fetch work list, which links may be fetched, the page of each link, the
enrichment join and the links left without metadata."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, functions as F

from tunetap.config import DEFAULT_SITE, SiteConfig
from tunetap.functions.links import has_link, link_host
from tunetap.operators import pages as P
from tunetap.operators.clean import enrich, post_link, sample_hot_links
from tunetap.operators.fetch import stored_fetches
from tunetap.operators.joins import left_join_unique
from tunetap.plans.records import KEYS, lookup, messages
from tunetap.plans.tables import table


def record_links(spark: SparkSession, tables_dir: str, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """partition, offset, url of every record."""
    return messages(spark, tables_dir).select(*KEYS, post_link("message", site).alias("url"))


def linked_records(spark: SparkSession, tables_dir: str, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """partition, offset, url of the records that carry a link.  Records without one are
    dropped by the candidate pattern on the raw message, before any link is extracted."""
    msgs = messages(spark, tables_dir).where(has_link(F.col("message"), site.host))
    return msgs.select(*KEYS, post_link("message", site).alias("url"))


def links_to_fetch(spark: SparkSession, tables_dir: str, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """Each distinct non-null link with the number of records carrying it.  The count is
    combined map-side, so a link carried by a third of all records is no hot spot."""
    links = linked_records(spark, tables_dir, site)
    return links.groupBy("url").agg(F.count(F.lit(1)).alias("records"))


def fetchable_links(spark: SparkSession, tables_dir: str, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """Whether each distinct link may be fetched: an https link whose host is the music host."""
    urls = linked_records(spark, tables_dir, site).select("url").distinct()
    host = link_host(F.col("url"))
    return urls.select("url", host.alias("host"), F.coalesce(host == site.host.lower(), F.lit(False)).alias("fetchable"))


def page_fetch(spark: SparkSession, tables_dir: str, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """The page body of each distinct post link from its latest stored fetch; null when that
    fetch failed or the link was never fetched."""
    urls = linked_records(spark, tables_dir, site).select("url").distinct()
    return stored_fetches(urls, table(spark, tables_dir, "track_pages"))


def link_enrichment(spark: SparkSession, tables_dir: str, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """Each record's link left-joined to its page metadata; every record kept exactly once."""
    msgs = messages(spark, tables_dir)
    links = msgs.select(*KEYS, post_link("message", site).alias("url"))
    out = enrich(links, lookup(spark, tables_dir, site), KEYS, partial(sample_hot_links, msgs, site=site))
    return out.select(*KEYS, "url", "main_title", "song_title", "artist", "type", "description", "duration")


def unresolved_links(spark: SparkSession, tables_dir: str, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """Records whose link got no page metadata, with the reason and the latest fetch's status."""
    pages = table(spark, tables_dir, "track_pages")
    latest = P.latest_fetch_per_url(pages.select("fetch_id", "url", "fetched_at", "status"))
    ok = pages.select("fetch_id", P.fetch_succeeded(pages).alias("ok"))
    state = latest.join(ok, "fetch_id").select("url", "ok", "status")
    links = linked_records(spark, tables_dir, site)
    hot = partial(sample_hot_links, messages(spark, tables_dir), site=site)
    joined = left_join_unique(links, state, "url", hot=hot, salt_by=KEYS)
    joined = joined.where(~F.coalesce(F.col("ok"), F.lit(False)))
    reason = F.when(F.col("ok").isNull(), F.lit("not_fetched")).otherwise(F.lit("failed"))
    return joined.select(*KEYS, "url", reason.alias("reason"), "status")
