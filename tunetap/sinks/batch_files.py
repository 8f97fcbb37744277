"""What batches left in the two sinks, by folder and file rather than by row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tunetap.sinks import batch_log


def data_files(spark: SparkSession, root: str, suffix: str) -> DataFrame:
    """folder, data_files: how many files ending in ``suffix`` each batch folder under ``root`` holds.

    Files without rows count too.  Only names are read.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", f"*{suffix}")
        .load(root)
    )
    folder = F.element_at(F.split("path", "/"), -2)
    return files.groupBy(folder.alias("folder")).agg(F.count(F.lit(1)).cast("int").alias("data_files"))


def batch_folders(spark: SparkSession, root: str) -> DataFrame:
    """folder: the name of every batch folder or stray file right under ``root``, empty ones included."""
    path = spark._jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []
    return spark.createDataFrame([(n,) for n in names if not n.startswith(("_", "."))], "folder string")


def unlogged_folders(spark: SparkSession, raw_root: str, clean_root: str) -> DataFrame:
    """sink, folder: what lies in a sink without a logged batch, which always has rows.

    After a clean stop there is none; a failed batch may leave some until it is replayed.
    """
    log = batch_log.read_log(spark, clean_root)
    raw = batch_folders(spark, raw_root).join(
        log.select(F.format_string("batch_id=%d", "batch_id").alias("folder")), "folder", "left_anti")
    clean = batch_folders(spark, clean_root).join(
        log.select(F.format_string("%d.parquet", "batch_millis").alias("folder")), "folder", "left_anti")
    return raw.select(F.lit("raw").alias("sink"), "folder").union(clean.select(F.lit("clean").alias("sink"), "folder"))
