"""The producer: stream landed feed files, drop blank lines, keep messages that mention a
tracked term and publish each one, unchanged and without a key, to the topic.

The Kafka sink is at-least-once: a failed send fails the query, which resumes from its
checkpoint, so after a failure records may repeat but never go missing.  Each record carries its
source line (``file_name``, ``line_no``) as headers.  The checkpoint also remembers which landed
files were processed, so a restart reads only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from tunetap.config import DEFAULT_SITE, DEFAULT_TOPIC, DEFAULT_TRIGGER_INTERVAL, SiteConfig
from tunetap.operators import keywords
from tunetap.session import apply_recommended
from tunetap.sources import feed, topic


def publishable(lines: DataFrame, terms: list[str], topic_name: str = DEFAULT_TOPIC,
                site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """Topic records for the message lines that mention ``terms``: file_name, line_no, topic,
    key (null), value (the message as UTF-8 bytes) and headers naming the source line."""
    msgs = feed.messages(lines).select("file_name", "line_no", F.col("line").alias("message"))
    kept = keywords.keyword_filter(msgs, terms, site=site)
    records = topic.as_records(kept, topic=topic_name, keep=["file_name", "line_no"])
    headers = F.array(
        F.struct(F.lit("file_name").alias("key"), F.encode(F.col("file_name"), "UTF-8").alias("value")),
        F.struct(F.lit("line_no").alias("key"), F.encode(F.col("line_no").cast("string"), "UTF-8").alias("value")),
    )
    return records.withColumn("headers", headers)


def start(spark: SparkSession, landing: str, terms: list[str], servers: str | None, checkpoint: str,
          topic_name: str = DEFAULT_TOPIC, trigger: dict | None = None, site: SiteConfig = DEFAULT_SITE,
          log_dir: str | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the producer over the landing folder.

    With ``servers`` the records go to Kafka; with ``log_dir`` instead they are appended, with the
    same columns, to a Parquet topic log (exactly once per batch through the file sink's log).
    """
    apply_recommended(spark)
    lines = feed.stream_feed_lines(spark, landing, max_files_per_trigger)
    records = publishable(lines, terms, topic_name, site)
    if servers:
        out = (
            records.select("topic", "key", "value", "headers")
            .writeStream.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("topic", topic_name)
        )
    elif log_dir:
        out = records.writeStream.format("parquet").option("path", log_dir)
    else:
        raise ValueError("give servers for Kafka or log_dir for a topic log")
    out = out.option("checkpointLocation", checkpoint)
    out = out.trigger(**(trigger or {"processingTime": DEFAULT_TRIGGER_INTERVAL}))
    return out.start()


def read_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """The records a producer appended to a topic log."""
    return spark.read.parquet(log_dir)
