"""Where a batch's page metadata comes from: the stored fetch table or live requests.

Either way each distinct link of the batch is looked up once per batch.  Live fetches are
materialized, so a retry or a second use in the batch never repeats a request.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, functions as F

from tunetap.config import DEFAULT_SITE, SiteConfig
from tunetap.functions.numbers import parse_int_strict
from tunetap.operators.fetch import live_fetches
from tunetap.operators.joins import BROADCAST_MAX_ROWS, row_count_at_most
from tunetap.operators.pages import page_lookup, parse_pages
from tunetap.session import materialize

LOOKUP_COLUMNS = ["url", "main_title", "song_title", "artist", "type", "description", "duration"]


class StoredPages:
    """Page metadata from the stored fetches (latest fetch per link), computed once."""

    def __init__(self, pages: DataFrame, site: SiteConfig = DEFAULT_SITE):
        # Written once (lineage cut), and kept in memory too since every batch reads it.
        self._lookup = materialize(page_lookup(pages, site)).persist()
        # Checked once: a lookup that fits a broadcast is handed to every batch whole.
        self._small = row_count_at_most(self._lookup, BROADCAST_MAX_ROWS)
        self._slices: list[DataFrame] = []

    @property
    def lookup(self) -> DataFrame:
        return self._lookup

    def release(self) -> None:
        """Drop the in-memory copy of the lookup once no query needs it."""
        self._lookup.unpersist()

    def for_links(self, urls: DataFrame, rows_at_most: int | None = None) -> DataFrame:
        """Lookup rows covering the given links.  The whole lookup when it was small enough to
        broadcast; otherwise, with a proven bound on the link rows that fits a
        broadcast, the distinct links are broadcast into a scan of the lookup; otherwise they are
        joined by shuffle."""
        if self._small:
            return F.broadcast(self._lookup)
        urls = urls.select("url").where(F.col("url").isNotNull()).distinct()
        if rows_at_most is not None and rows_at_most <= BROADCAST_MAX_ROWS:
            return self._lookup.join(F.broadcast(urls), "url", "left_semi")
        # A large batch: the slice is counted before the join, so compute it once.
        piece = materialize(self._lookup.join(urls, "url", "left_semi"))
        self._slices.append(piece)
        return piece

    def done_with(self, lookup: DataFrame) -> None:
        """Release a per-batch slice made by :meth:`for_links`; the shared lookup stays."""
        if any(lookup is p for p in self._slices):
            self._slices = [p for p in self._slices if p is not lookup]
            lookup.unpersist()


class LivePages:
    """Page metadata fetched live: one request per distinct link per batch (see
    ``tunetap.operators.fetch``), parsed by the same page reader as stored pages."""

    def __init__(self, fetch: Callable[[str], str | None] | None = None, site: SiteConfig = DEFAULT_SITE,
                 partitions: int | None = None):
        self._fetch = fetch
        self._site = site
        self._partitions = partitions

    def for_links(self, urls: DataFrame, rows_at_most: int | None = None) -> DataFrame:
        fetched = live_fetches(urls, self._fetch, self._site.host, self._partitions)
        answers = fetched.select(
            "url", F.when(F.col("html").isNotNull(), 200).alias("status"), F.lit("text/html").alias("content_type"), "html"
        )
        parsed = parse_pages(answers, self._site, spread=False, include_failed=True, key="url")
        out = parsed.withColumn("duration", parse_int_strict(F.col("duration_text")))
        return materialize(out.select(*LOOKUP_COLUMNS))

    def done_with(self, lookup: DataFrame) -> None:
        """Release a batch's fetched pages once its clean rows are written."""
        lookup.unpersist()
