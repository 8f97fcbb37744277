"""Reading the input tables of a tables folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tunetap.session import apply_recommended


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` of ``tables_dir``."""
    apply_recommended(spark)
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))
