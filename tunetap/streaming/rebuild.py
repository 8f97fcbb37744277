"""Recompute the clean table from the raw archive, for instance after a rule change, without
reading the topic."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, functions as F

from tunetap.config import DEFAULT_SITE, SiteConfig
from tunetap.operators.clean import clean_rows, sample_hot_links
from tunetap.sinks import archive, clean_table


def rebuild(spark: SparkSession, raw_root: str, lookup: DataFrame, out_path: str,
            site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """Clean every archived message (all batch folders) and write a fresh clean table at
    ``out_path``; returns the table read back."""
    raw = archive.read_archive(spark, raw_root).select(F.col("tweet").alias("message"))
    hot = partial(sample_hot_links, raw, site=site)
    clean_table.write_table(clean_rows(raw, lookup, site=site, hot=hot), out_path)
    return spark.read.parquet(out_path)
