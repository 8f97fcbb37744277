"""Removing deleted posts from the raw archive and the clean table.

The feed sends a notice for every post its author deleted.  A purge finds the posts that the archived
notices name and rewrites the batches that hold them, in both stores, without these posts.

Nothing is replaced before everything that stays has been written a second time, next to the archive in
``<raw root>/_purges/<run>/``.  Then a plan is stored there, each batch is overwritten from its copy, and
the purge is marked as done.  A purge that fails before the plan has changed nothing; one that fails
after it is finished by the next purge, which overwrites all its batches again from the copies.

The consumer may go on writing new batches meanwhile.  A batch that it runs again after a failure
brings its posts back, until the next purge.
"""

from __future__ import annotations

import json
import os
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, functions as F

from tunetap.operators.joins import left_join_unique
from tunetap.operators.posts import with_strings
from tunetap.schemas import CLEAN_COLUMNS, CLEAN_SCHEMA
from tunetap.session import materialize
from tunetap.sinks import archive, clean_table

# Batches of one store that are overwritten at the same time.
AT_ONCE = 8

_PATHS = {"tweet_id": "$.id_str", "deleted": "$.delete.status.id_str"}


def purge_deleted_posts(spark: SparkSession, raw_root: str, clean_root: str,
                        after_raw: Callable[[], None] | None = None) -> DataFrame:
    """Remove every post that an archived delete notice names from both stores.

    Returns one row per named post: tweet_id, notices (messages naming it), raw_removed and clean_removed
    (rows removed, 0 for a post that was not stored).  What an interrupted purge removed counts too when
    this one finishes it.  Batches without named posts keep their files.  ``after_raw`` is called between
    the two stores (for metrics or fault injection).
    """
    purges = os.path.join(raw_root, "_purges")
    finished = [run for run in _unfinished(spark, purges)]
    for run in finished:
        _replace(spark, run, raw_root, clean_root, after_raw)

    run = os.path.join(purges, str(time.time_ns()))
    raw = with_strings(archive.read_archive(spark, raw_root), _PATHS, "tweet")
    raw = materialize(raw.select("batch_id", "tweet_id", "deleted"))
    named = raw.where("deleted is not null").groupBy(F.col("deleted").alias("tweet_id"))
    named = materialize(named.agg(F.count(F.lit(1)).alias("notices")))
    clean = clean_table.read_batches(spark, clean_root).select(F.col("batch_millis").alias("batch_id"), "tweet_id")
    # Rows are counted per post and batch first, so a post stored very often is no hot spot.
    hits = [
        materialize(rows.where("tweet_id is not null").groupBy("tweet_id", "batch_id").count().join(named, "tweet_id", "left_semi"))
        for rows in (raw, clean)
    ]
    batches = [[r[0] for r in found.select("batch_id").distinct().collect()] for found in hits]

    report = named
    for name, found in zip(("raw_removed", "clean_removed"), hits):
        report = report.join(found.groupBy("tweet_id").agg(F.sum("count").alias(name)), "tweet_id", "left")
    report.fillna(0).write.parquet(os.path.join(run, "report"))
    if any(batches):
        _copy_rest(spark, run, raw_root, clean_root, named, batches)
        _write_text(spark, os.path.join(run, "plan.json"), json.dumps({"raw": batches[0], "clean": batches[1]}))
        _replace(spark, run, raw_root, clean_root, after_raw)
        for copy in ("raw", "clean"):  # made above, and no longer needed
            path, fs = _path(spark, os.path.join(run, copy))
            fs.delete(path, True)

    found = spark.read.parquet(os.path.join(run, "report"))
    for earlier in finished:
        past = spark.read.parquet(os.path.join(earlier, "report")).select(
            "tweet_id", F.col("raw_removed").alias("__raw"), F.col("clean_removed").alias("__clean"))
        found = found.join(past, "tweet_id", "left").select(
            "tweet_id", "notices", (F.col("raw_removed") + F.coalesce("__raw", F.lit(0))).alias("raw_removed"),
            (F.col("clean_removed") + F.coalesce("__clean", F.lit(0))).alias("clean_removed"))
    return found


def _copy_rest(spark: SparkSession, run: str, raw_root: str, clean_root: str, named: DataFrame, batches: list[list[int]]) -> None:
    """Write all rows that stay in the given batches into the run's folder, by batch."""
    gone = named.select("tweet_id", F.lit(True).alias("__gone"))

    def rest(rows: DataFrame) -> DataFrame:
        return left_join_unique(rows, gone, "tweet_id").where("__gone is null").hint("rebalance", "batch_id")

    raw = archive.read_archive(spark, raw_root).where(F.col("batch_id").isin(batches[0]))
    raw = rest(with_strings(raw, {"tweet_id": _PATHS["tweet_id"]}, "tweet")).select("tweet", "batch_id")
    raw.write.partitionBy("batch_id").format(archive.avro_format(spark)).save(os.path.join(run, "raw"))
    folders = [clean_table.batch_folder(clean_root, n) for n in batches[1]]
    clean = clean_table.read_folders(spark, clean_root, folders).withColumnRenamed("batch_millis", "batch_id")
    rest(clean).select(*CLEAN_COLUMNS, "batch_id").write.partitionBy("batch_id").parquet(os.path.join(run, "clean"))


def _replace(spark: SparkSession, run: str, raw_root: str, clean_root: str, after_raw: Callable[[], None] | None) -> None:
    """Overwrite the planned batches from their copies; may be repeated."""
    plan = json.loads(spark.read.text(os.path.join(run, "plan.json"), wholetext=True).first()[0])

    def raw(batch: int) -> None:
        archive.write_batch(archive.read_archive(spark, archive.batch_folder(os.path.join(run, "raw"), batch)), raw_root, batch)

    def clean(batch: int) -> None:
        copy = archive.batch_folder(os.path.join(run, "clean"), batch)
        stays = archive._exists(spark, copy)  # a batch may have held nothing but named posts
        rows = spark.read.schema(CLEAN_SCHEMA).parquet(copy) if stays else spark.createDataFrame([], CLEAN_SCHEMA)
        clean_table.write_batch(rows, clean_root, batch)

    with ThreadPoolExecutor(AT_ONCE) as pool:
        list(pool.map(raw, plan["raw"]))
        if after_raw is not None:
            after_raw()
        list(pool.map(clean, plan["clean"]))
    _write_text(spark, os.path.join(run, "done"), "done\n")


def _unfinished(spark: SparkSession, purges: str) -> list[str]:
    """Runs with a plan that was not carried out to the end, oldest first."""
    path, fs = _path(spark, purges)
    names = sorted(s.getPath().getName() for s in fs.listStatus(path)) if fs.exists(path) else []
    runs = [os.path.join(purges, name) for name in names]
    return [r for r in runs if fs.exists(_path(spark, f"{r}/plan.json")[0]) and not fs.exists(_path(spark, f"{r}/done")[0])]


def _path(spark: SparkSession, name: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(name)
    return path, path.getFileSystem(spark._jsc.hadoopConfiguration())


def _write_text(spark: SparkSession, name: str, text: str) -> None:
    path, fs = _path(spark, name)
    out = fs.create(path, True)
    try:
        out.write(bytearray(text, "utf-8"))
    finally:
        out.close()
