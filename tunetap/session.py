"""Session helpers: recommended settings and reliable materialization."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed for, applied only where the session leaves them unset: AQE
# re-plans joins and coalesces small shuffles at run time; Arrow batches stay small because page
# bodies can be large; streaming state that may outgrow memory is kept on disk.  No result depends
# on the session time zone.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def apply_recommended(spark: SparkSession) -> SparkSession:
    """Set every recommended setting that the session does not set already."""
    conf = spark.conf
    for key, value in RECOMMENDED_CONF.items():
        if conf.get(key, None) is None:
            conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    sc = spark.sparkContext
    return sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once for reuse.

    With a checkpoint folder configured the result is written there and its lineage cut, so a lost
    executor costs a re-read rather than a recomputation; otherwise it is persisted in memory and
    on disk.
    """
    spark = df.sparkSession
    folder = checkpoint_dir(spark)
    if folder:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(folder)
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def spread_for_parsing(df: DataFrame) -> DataFrame:
    """Give CPU-heavy parsing at least the cluster's parallelism.

    Large inputs already arrive in many scan partitions and are left alone; a table stored as a
    few big row groups is spread round-robin first.
    """
    want = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < want:
        return df.repartition(want)
    return df
