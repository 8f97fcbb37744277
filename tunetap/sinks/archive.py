"""The raw archive: each non-empty batch's messages, unchanged, as Avro rows ``tweet STRING``.

Batch ``n`` is written to ``<root>/batch_id=<n>/`` in overwrite mode, so a replayed batch replaces
exactly its own output and earlier batches are never touched.  Reading the root discovers the
``batch_id`` column and prunes by it.

Older archives have a flat layout, with all files in the root; they can be continued by appending and are
read by the same function.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from tunetap.schemas import RAW_SCHEMA

_AVRO_CLASS = "org.apache.spark.sql.avro.AvroFileFormat"


_formats: dict[str, str] = {}


def avro_format(spark: SparkSession) -> str:
    """The Avro source name: the short name when it is registered, else the built-in class.

    It is looked up once per application, since a consumer asks for it in every batch.
    """
    application = spark.sparkContext.applicationId
    if application not in _formats:
        _formats[application] = _find_format(spark)
    return _formats[application]


def _find_format(spark: SparkSession) -> str:
    jvm = spark._jvm
    try:
        jvm.org.apache.spark.sql.execution.datasources.DataSource.lookupDataSource(
            "avro", spark._jsparkSession.sessionState().conf()
        )
        return "avro"
    except Exception:
        return _AVRO_CLASS


def batch_folder(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch_id={batch_id}")


def write_batch(raw: DataFrame, root: str, batch_id: int) -> None:
    """Write one batch's ``tweet`` rows to its own folder, replacing an earlier attempt."""
    raw.select("tweet").write.format(avro_format(raw.sparkSession)).mode("overwrite").save(batch_folder(root, batch_id))


def append_rows(raw: DataFrame, folder: str) -> None:
    """Append ``tweet`` rows to an archive in the flat layout, as new files beside those already there."""
    raw.select("tweet").write.format(avro_format(raw.sparkSession)).mode("append").save(folder)


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """Every archived row with its batch_id; empty when nothing was archived yet."""
    if not _exists(spark, root):
        return spark.createDataFrame([], RAW_SCHEMA).withColumn("batch_id", F.lit(None).cast("bigint"))
    df = spark.read.format(avro_format(spark)).schema(RAW_SCHEMA).load(root)
    if "batch_id" not in df.columns:
        df = df.withColumn("batch_id", F.lit(None).cast("bigint"))
    return df.withColumn("batch_id", F.col("batch_id").cast("bigint"))


def _exists(spark: SparkSession, path: str) -> bool:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return False
    return any(not s.getPath().getName().startswith(("_", ".")) for s in fs.listStatus(jpath))
