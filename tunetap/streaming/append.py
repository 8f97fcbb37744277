"""Continue a raw archive in the flat layout: every batch's messages as Avro files in one folder.

Files have names of their own and are only added, so those already there stay as they are.  Delivery is
at least once: a batch that fails after its files were written is written again after the restart.  (The
``batch_id=<n>`` layout of the consumer stores each message once; see ``tunetap.sinks.archive``.)
Spark's own file sink is no choice here, because readers of a folder with its log see no other files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.streaming import StreamingQuery

from tunetap.config import DEFAULT_FILES_PER_BATCH, DEFAULT_TRIGGER_INTERVAL
from tunetap.sinks import archive


def start(messages: DataFrame, folder: str, checkpoint: str, trigger: dict | None = None,
          files_per_batch: int = DEFAULT_FILES_PER_BATCH, after_write: Callable[[int], None] | None = None) -> StreamingQuery:
    """Append the ``message`` column of a streaming frame to the archive in ``folder``, unchanged.

    A batch without messages writes nothing.  ``trigger`` is as in :func:`tunetap.streaming.consumer.start`;
    ``after_write`` is called with the batch id after each write (for metrics or fault injection).
    """

    def append(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # so that the test below doesn't read the source again
        try:
            if not batch.isEmpty():
                archive.append_rows(batch.coalesce(files_per_batch), folder)
        finally:
            batch.unpersist()
        if after_write is not None:
            after_write(batch_id)

    stream = messages.select(F.col("message").alias("tweet")).writeStream.foreachBatch(append)
    stream = stream.option("checkpointLocation", checkpoint)
    return stream.trigger(**(trigger or {"processingTime": DEFAULT_TRIGGER_INTERVAL})).start()
