"""Live counts of posts per track and hour.

A post counts in the hour of its own event time, however late it arrives, and once, however often and
however late it is delivered again.  So nothing may be forgotten: the stream has no watermark, and its
state holds one key (hour, track id and post id, about 60 bytes) for every post ever counted.  It grows
with the number of distinct posts, about 60 GB for a billion, spread over the shuffle partitions of the
first start.  State of that size belongs on disk, where the recommended session settings put it.

Each batch stores how many posts it saw first, per track and hour, in a folder of its own; the counts are
the sums over all folders.  A batch that is run again after a failure starts from the state before it and
replaces its folder, so nothing counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from tunetap.config import DEFAULT_SITE, DEFAULT_TRIGGER_INTERVAL, SiteConfig
from tunetap.functions.items import track_id
from tunetap.functions.times import event_hour
from tunetap.operators.clean import post_rows
from tunetap.operators.filters import keep_rows
from tunetap.session import apply_recommended
from tunetap.sinks.archive import _exists, batch_folder

COUNTS_SCHEMA = "hour timestamp, item_id string, posts bigint, batch_id bigint"


def track_posts(messages: DataFrame, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """hour, item_id and tweet_id of every message that is a post with an event time and links a track."""
    posts = post_rows(messages, site=site).select(
        event_hour(F.col("timestamp_ms")).alias("hour"), track_id(F.col("url"), site.host).alias("item_id"), "tweet_id"
    )
    return keep_rows(posts, F.col("hour").isNotNull() & F.col("item_id").isNotNull() & F.col("tweet_id").isNotNull())


def start(messages: DataFrame, root: str, checkpoint: str, trigger: dict | None = None,
          site: SiteConfig = DEFAULT_SITE) -> StreamingQuery:
    """Count the posts of a streaming frame with a ``message`` column into ``root``.

    ``trigger`` is as in :func:`tunetap.streaming.consumer.start`.  A restart on the same ``checkpoint``
    continues with all posts counted so far known.
    """
    apply_recommended(messages.sparkSession)

    def store(first_seen: DataFrame, batch_id: int) -> None:
        counts = first_seen.groupBy("hour", "item_id").agg(F.count(F.lit(1)).alias("posts")).persist()
        try:
            if not counts.isEmpty():
                counts.coalesce(1).write.mode("overwrite").parquet(batch_folder(root, batch_id))
        finally:
            counts.unpersist()

    first_seen = track_posts(messages, site).dropDuplicates(["hour", "item_id", "tweet_id"])
    stream = first_seen.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
    return stream.trigger(**(trigger or {"processingTime": DEFAULT_TRIGGER_INTERVAL})).start()


def read_counts(spark: SparkSession, root: str) -> DataFrame:
    """hour, item_id and posts so far; may be read while the stream runs."""
    if not _exists(spark, root):
        return spark.createDataFrame([], COUNTS_SCHEMA).drop("batch_id")
    stored = spark.read.schema(COUNTS_SCHEMA).parquet(root)
    return stored.groupBy("hour", "item_id").agg(F.sum("posts").alias("posts"))
