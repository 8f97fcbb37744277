"""Topic records: subscribe, decode and publish shapes.

The production path is Spark's Kafka source and sink.  A topic log exported as files with the
same record layout (for example a retained copy of the topic) reads through the same functions,
so every downstream transform is shared.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from tunetap.config import DEFAULT_TOPIC
from tunetap.functions.text import decode_utf8
from tunetap.schemas import RECORD_SCHEMA


def kafka_stream(spark: SparkSession, servers: str, topic: str = DEFAULT_TOPIC,
                 starting_offsets: str = "latest", max_offsets_per_trigger: int | None = None,
                 options: dict | None = None) -> DataFrame:
    """Stream every partition of ``topic``; a first start without a checkpoint begins at
    ``starting_offsets`` and a restart continues from the checkpointed offsets."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", "true")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def subscribe(records: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Records of one topic, every partition, values untouched."""
    return records.where(F.col("topic") == topic)


def decode(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``message``: each record's value as UTF-8 text (invalid sequences replaced, null kept)."""
    keep = keep if keep is not None else ["partition", "offset"]
    return records.select(*keep, decode_utf8(F.col("value")).alias("message"))


def as_records(messages: DataFrame, message: str = "message", topic: str = DEFAULT_TOPIC,
               keep: list[str] | None = None) -> DataFrame:
    """Publish shape of each message: topic, a null key and the message as UTF-8 bytes."""
    keep = keep or []
    return messages.select(
        *keep,
        F.lit(topic).alias("topic"),
        F.lit(None).cast("binary").alias("key"),
        F.encode(F.col(message), "UTF-8").alias("value"),
    )


def log_stream(spark: SparkSession, log_dir: str, starting_offsets: str = "earliest",
               checkpoint: str | None = None, max_files_per_trigger: int | None = None,
               topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Stream the records of ``topic`` from a log stored as Parquet files with the record layout.

    New files appended to ``log_dir`` are new records.  ``starting_offsets='latest'`` starts after
    the newest offset of each partition present at the first start: those end offsets are saved
    under ``checkpoint`` (required then) and reused on every restart, like a consumer's committed
    position.
    """
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = subscribe(reader.parquet(log_dir), topic)
    if starting_offsets == "earliest":
        return stream
    if starting_offsets != "latest":
        raise ValueError("starting_offsets must be 'earliest' or 'latest'")
    if not checkpoint:
        raise ValueError("a checkpoint is required to start at the latest offsets")
    ends = _start_offsets(spark, log_dir, checkpoint, topic)
    cond = F.lit(False)
    for part, end in ends.items():
        cond = cond | ((F.col("partition") == int(part)) & (F.col("offset") <= end))
    # Partitions created after the first start begin at their first record.
    return stream.where(~cond)


def _start_offsets(spark: SparkSession, log_dir: str, checkpoint: str, topic: str) -> dict:
    path = os.path.join(checkpoint, "start_offsets.json")
    fs_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = fs_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(fs_path):
        stream = fs.open(fs_path)
        try:
            text = spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return json.loads(text)
    try:
        current = subscribe(spark.read.schema(RECORD_SCHEMA).parquet(log_dir), topic)
        rows = current.groupBy("partition").agg(F.max("offset").alias("end")).collect()
        ends = {str(r["partition"]): int(r["end"]) for r in rows}
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
            raise
        ends = {}
    out = fs.create(fs_path, False)
    try:
        out.write(bytearray(json.dumps(ends, sort_keys=True), "utf-8"))
    finally:
        out.close()
    return ends
