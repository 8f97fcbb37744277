"""The clean table: one Parquet folder ``<root>/<millis>.parquet`` per non-empty batch.

``millis`` is the batch's processing time in epoch milliseconds, which stays the same when a
failed batch is replayed, so the replay overwrites its own folder.  The folders are not
``key=value`` directories, so they are read back with a recursive file listing and the batch time
is taken from each file's path.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from tunetap.schemas import CLEAN_COLUMNS, CLEAN_SCHEMA
from tunetap.sinks.archive import _exists


def batch_folder(root: str, millis: int) -> str:
    return os.path.join(root, f"{millis}.parquet")


def write_batch(clean: DataFrame, root: str, millis: int) -> None:
    """Write one batch's clean rows (the 16 stored columns) to its own folder."""
    clean.select(*CLEAN_COLUMNS).write.mode("overwrite").parquet(batch_folder(root, millis))


def write_table(clean: DataFrame, path: str) -> None:
    """Write a whole clean table (the 16 stored columns) to ``path``."""
    clean.select(*CLEAN_COLUMNS).write.mode("overwrite").parquet(path)


def read_batches(spark: SparkSession, root: str) -> DataFrame:
    """Every stored clean row with ``batch_millis`` from its folder name, plus the data file's path
    as ``data_file``."""
    if not _exists(spark, root):
        empty = spark.createDataFrame([], CLEAN_SCHEMA)
        return empty.withColumn("batch_millis", F.lit(None).cast("bigint")).withColumn("data_file", F.lit(None).cast("string"))
    return read_folders(spark, root, [root])


def read_folders(spark: SparkSession, root: str, folders: list[str]) -> DataFrame:
    """As :func:`read_batches`, from the given batch folders of ``root`` only."""
    if not folders:
        return read_batches(spark, os.path.join(root, "_none"))
    df = (
        spark.read.schema(CLEAN_SCHEMA)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .parquet(*folders)
    )
    path = F.col("_metadata.file_path")
    millis = F.regexp_extract(path, r"/([0-9]+)\.parquet/[^/]*\z", 1)
    return (
        df.withColumn("data_file", path)
        .withColumn("batch_millis", F.when(millis != "", millis.cast("bigint")))
        .where(F.col("batch_millis").isNotNull())
        .select(*CLEAN_COLUMNS, "batch_millis", "data_file")
    )
