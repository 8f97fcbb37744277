"""Stored page fetches: success rule, latest fetch per link, parsed title and meta values.

HTML never crosses a shuffle here.  Pages are parsed where they are scanned (one Arrow batch at a
time in Python workers), and only the few short parsed strings move on to be reduced per link.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F, types as T

from tunetap.config import DEFAULT_SITE, SiteConfig
from tunetap.functions.html_meta import read_page
from tunetap.functions.numbers import parse_int_strict
from tunetap.session import spread_for_parsing

META_COLUMNS = ["song_title", "artist", "type", "description", "duration_text"]


def content_type_ok(content_type: Column) -> Column:
    """An HTML-parseable media type: text/*, application/xml, application/xhtml+xml or any +xml
    type, read without parameters and ignoring case."""
    base = F.lower(F.trim(F.split(content_type, ";").getItem(0)))
    return (
        base.startswith("text/")
        | base.isin("application/xml", "application/xhtml+xml")
        | base.rlike(r"\A[^/\s]+/[^/\s]*\+xml\z")
    )


def fetch_succeeded(pages: DataFrame) -> Column:
    """A fetch succeeded when it got status 200, a parseable content type and a body."""
    return F.coalesce(
        (F.col("status") == 200) & content_type_ok(F.col("content_type")) & F.col("html").isNotNull(),
        F.lit(False),
    )


def latest_fetch_per_url(pages: DataFrame) -> DataFrame:
    """One row per exact url: the fetch with the greatest fetched_at, then the greatest fetch_id.

    Only narrow columns are aggregated, with a partial (map-side) max first, so a link fetched
    very often cannot overload one task.
    """
    latest = F.max(F.struct("fetched_at", "fetch_id", "status")).alias("m")
    return pages.groupBy("url").agg(latest).select(
        F.col("m.fetch_id").alias("fetch_id"),
        "url",
        F.col("m.fetched_at").alias("fetched_at"),
        F.col("m.status").alias("status"),
    )


def parse_pages(pages: DataFrame, site: SiteConfig = DEFAULT_SITE, spread: bool = True,
                include_failed: bool = False, key: str = "fetch_id") -> DataFrame:
    """Title and meta values of every succeeded fetch: the ``key`` column, main_title, and one column per
    page property (song_title, artist, type, description, duration_text).

    Failed fetches are dropped, or kept with null values when ``include_failed``.
    """
    props = site.page_properties()
    columns = [c for c, _ in props]
    names = [p for _, p in props]
    schema = T.StructType(
        [T.StructField(key, pages.schema[key].dataType), T.StructField("main_title", T.StringType())]
        + [T.StructField(c, T.StringType()) for c in columns]
    )

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            titles, values = [], [[] for _ in columns]
            for ok, page in zip(batch["ok"], batch["html"]):
                if ok:
                    title, found = read_page(page, names)
                else:
                    title, found = None, [None] * len(columns)
                titles.append(title)
                for slot, value in zip(values, found):
                    slot.append(value)
            out = {key: batch[key], "main_title": titles}
            out.update(dict(zip(columns, values)))
            yield pd.DataFrame(out)

    ok = fetch_succeeded(pages)
    if include_failed:
        staged = pages.select(key, ok.alias("ok"), F.when(ok, F.col("html")).alias("html"))
    else:
        staged = pages.where(ok).select(key, F.lit(True).alias("ok"), "html")
    if spread:
        staged = spread_for_parsing(staged)
    return staged.mapInPandas(parse, schema)


def page_metadata(pages: DataFrame, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """One row per distinct url: its latest fetch's title and meta values, nulls when that fetch
    failed.  Columns: url, main_title, song_title, artist, type, description, duration_text."""
    parsed = parse_pages(pages, site)
    latest = latest_fetch_per_url(pages.select("fetch_id", "url", "fetched_at", "status"))
    cols = ["main_title"] + [c for c, _ in site.page_properties()]
    return latest.join(parsed, "fetch_id", "left").select("url", *cols)


def with_duration(meta: DataFrame) -> DataFrame:
    """Add duration: duration_text as a strict int, 0 on any failure."""
    return meta.withColumn("duration", parse_int_strict(F.col("duration_text")))


def page_lookup(pages: DataFrame, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """The enrichment side: url plus the six page columns of the clean row, one row per url."""
    return with_duration(page_metadata(pages, site)).select(
        "url", "main_title", "song_title", "artist", "type", "description", "duration"
    )
