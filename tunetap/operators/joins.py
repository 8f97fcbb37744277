"""A many-to-one left join that survives hot keys.

The right side holds at most one row per key.  When it is provably small (a row count checked
before use) it is broadcast and the left side is never shuffled.  Otherwise both sides are shuffled
on the key, and the hottest keys of the left side, found from a sample, are salted: their left rows
spread over ``salt_buckets`` sub-keys and their right rows are copied to each sub-key, so no task
receives a key that may hold a third of all rows.  Every left row is kept exactly once; the sample
only picks which keys to salt.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, functions as F

# Right sides up to this many rows are broadcast after a counted check.  A stream does so in every batch,
# and each time all of these rows pass through the Spark driver.
BROADCAST_MAX_ROWS = 20_000
# Hot-key detection: how many keys at most, and the share of sampled rows a key needs.
HOT_MAX_KEYS = 256
HOT_MIN_SHARE = 0.001
# A key must be seen at least this often in the sample to count as hot.
HOT_MIN_SAMPLED = 10
HOT_SAMPLE_FRACTION = 0.01
SALT_BUCKETS = 64


def row_count_at_most(df: DataFrame, limit: int) -> bool:
    """True when ``df`` has at most ``limit`` rows; reads no more than limit + 1 of them."""
    return df.limit(limit + 1).count() <= limit


def hot_keys(sampled_keys: DataFrame, key: str, max_keys: int = HOT_MAX_KEYS,
             min_share: float = HOT_MIN_SHARE) -> list:
    """Keys holding at least ``min_share`` of the rows of an already sampled key column.

    At most ``max_keys`` keys are returned, so what reaches the Spark driver is bounded.
    """
    keys = sampled_keys.select(key).where(F.col(key).isNotNull())
    counts = keys.groupBy(key).count().persist()
    try:
        total = counts.agg(F.sum("count")).first()[0] or 0
        need = max(HOT_MIN_SAMPLED, int(total * min_share))
        top = counts.where(F.col("count") >= need).orderBy(F.desc("count"), key).limit(max_keys)
        return [r[0] for r in top.collect()]
    finally:
        counts.unpersist()


def left_join_unique(left: DataFrame, right: DataFrame, key: str, hot: list | Callable[[], list] | None = None,
                     salt_by: list[str] | None = None,
                     broadcast_max_rows: int = BROADCAST_MAX_ROWS,
                     salt_buckets: int = SALT_BUCKETS, right_rows_at_most: int | None = None) -> DataFrame:
    """``left`` left-outer-joined to ``right`` on ``key``; ``right`` has at most one row per key.

    ``right`` is counted before it is used, so callers should hand in a materialized frame, or
    state a proven bound on its rows in ``right_rows_at_most``.  ``hot`` lists keys to salt on
    the shuffle path, or is a function giving them, called only when that path is taken.
    ``salt_by`` names left columns that
    spread a key's rows deterministically (all left columns when omitted).
    """
    if right_rows_at_most is not None and right_rows_at_most <= broadcast_max_rows:
        return left.join(F.broadcast(right), key, "left")
    if row_count_at_most(right, broadcast_max_rows):
        return left.join(F.broadcast(right), key, "left")
    if callable(hot):
        hot = hot()
    hot = hot or []
    spread = salt_by or left.columns
    salted_left = left.withColumn(
        "__salt",
        # Rows without a key match nothing, so they can go anywhere.
        F.when(F.col(key).isNull() | F.col(key).isin(hot), F.pmod(F.xxhash64(*spread), F.lit(salt_buckets))).otherwise(0),
    )
    copies = F.when(F.col(key).isin(hot), F.sequence(F.lit(0), F.lit(salt_buckets - 1))).otherwise(
        F.array(F.lit(0))
    )
    salted_right = right.withColumn("__salt", F.explode(copies))
    return salted_left.join(salted_right, [key, "__salt"], "left").drop("__salt")
