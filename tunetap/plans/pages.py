"""Reports over the stored page fetches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tunetap.config import DEFAULT_SITE, SiteConfig
from tunetap.operators import pages as P
from tunetap.plans.tables import table


# DuckDB SQL for latest_page_per_url: the latest fetch of each url, ties broken by fetch id.
LATEST_PAGE_PER_URL_SQL = """
SELECT fetch_id, url, fetched_at, status
FROM (
    SELECT fetch_id, url, fetched_at, status,
           row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) AS rn
    FROM track_pages
)
WHERE rn = 1
"""

def track_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "track_pages")


def latest_page_per_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One fetch per link: the latest, whatever its outcome."""
    pages = track_pages(spark, tables_dir).select("fetch_id", "url", "fetched_at", "status")
    return P.latest_fetch_per_url(pages)


def page_title(spark: SparkSession, tables_dir: str, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """Each fetch's page title; null for a failed fetch."""
    parsed = P.parse_pages(track_pages(spark, tables_dir), site, include_failed=True)
    return parsed.select("fetch_id", F.col("main_title").alias("title"))


def meta_property(spark: SparkSession, tables_dir: str, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """For each succeeded fetch and each job property, the first matching meta content."""
    parsed = P.parse_pages(track_pages(spark, tables_dir), site)
    pairs = F.array(
        *[F.struct(F.lit(prop).alias("property"), F.col(col).alias("value")) for col, prop in site.page_properties()]
    )
    return parsed.select("fetch_id", F.inline(pairs))


def page_metadata(spark: SparkSession, tables_dir: str, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """Each link's latest page as title, song title, artist, type, description and duration text."""
    return P.page_metadata(track_pages(spark, tables_dir), site)


def track_duration(spark: SparkSession, tables_dir: str, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """Each link's duration as an int, 0 on any failure."""
    return P.with_duration(P.page_metadata(track_pages(spark, tables_dir), site)).select("url", "duration")
