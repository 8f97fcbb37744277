"""Who shares what at which time: listening sessions, and accounts that act together.

Both questions ask which events lie at most a given gap apart.  Time is cut into slots as wide as the
gap.  Events in one slot are always close enough, so the first and last event of a slot say all that
its neighbours need to know.  Posts are therefore reduced to slots in each task before they meet, and
no account or item is too busy for that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tunetap.operators.components import connected
from tunetap.session import materialize

GAP_MILLIS = 30 * 60_000
MIN_MEETINGS = 2
# Accounts of one item and slot that one task compares with all others there.
ACCOUNTS_PER_TASK = 1000


def _slots(plays: DataFrame, gap: int) -> DataFrame:
    """user_id, item_id, slot, the first and last time in it and the number of distinct times."""
    known = plays.where("user_id is not null and item_id is not null and millis is not null")
    keys = ["user_id", "item_id", F.floor(F.col("millis") / F.lit(gap)).alias("slot")]
    return known.groupBy(*keys).agg(F.min("millis").alias("first"), F.max("millis").alias("last"), F.count_distinct("millis").alias("plays"))


def sessions(plays: DataFrame, gap: int = GAP_MILLIS) -> DataFrame:
    """Sessions of each account: plays that follow each other by at most ``gap`` milliseconds.

    ``plays`` has user_id, item_id and millis; rows with a null and repeated rows don't matter.  Returns
    user_id, started_at, ended_at, ``plays`` and ``tracks``, the distinct items.  An account reaches a
    task as one row per slot, however often it posts.
    """
    held = materialize(_slots(plays, gap))
    slots = held.groupBy("user_id", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    in_time = Window.partitionBy("user_id").orderBy("slot")
    begins = F.coalesce(F.col("first") - F.lag("last").over(in_time) > gap, F.lit(True))
    placed = slots.withColumn("begin", F.when(begins, F.col("first"))).withColumn("started", F.max("begin").over(in_time))
    found = held.join(placed.select("user_id", "slot", "started"), ["user_id", "slot"]).groupBy("user_id", "started").agg(
        F.max("last").alias("ended"), F.sum("plays").alias("plays"), F.count_distinct("item_id").alias("tracks"))
    return found.select("user_id", F.timestamp_millis("started").alias("started_at"), F.timestamp_millis("ended").alias("ended_at"), "plays", "tracks")


def _meetings(held: DataFrame, gap: int) -> DataFrame:
    """a, b and item_id, once each, where accounts a < b have times at most ``gap`` apart.

    Times that close lie in one slot or in neighbouring ones.  A slot with very many accounts is dealt
    over tasks; its work still grows with the square of their number.
    """
    sizes = held.groupBy("item_id", "slot").agg(F.ceil(F.count(F.lit(1)) / ACCOUNTS_PER_TASK).cast("int").alias("cells"))
    one = held.join(sizes, ["item_id", "slot"]).select(
        "item_id", "slot", F.pmod(F.xxhash64("user_id"), "cells").cast("int").alias("cell"), F.col("user_id").alias("u"), F.col("last").alias("u_last"))
    other = held.select("item_id", F.col("user_id").alias("v"), F.col("first").alias("v_first"), F.col("slot").alias("v_slot"),
                        F.explode(F.array(F.col("slot"), F.col("slot") - 1)).alias("slot"))
    other = other.join(sizes, ["item_id", "slot"]).withColumn("cell", F.explode(F.sequence(F.lit(0), F.col("cells") - 1)))
    together = F.when(F.col("v_slot") == F.col("slot"), F.col("u") < F.col("v")).otherwise(
        (F.col("u") != F.col("v")) & (F.col("v_first") - F.col("u_last") <= gap))
    met = one.join(other, ["item_id", "slot", "cell"]).where(together)
    return met.select(F.least("u", "v").alias("a"), F.greatest("u", "v").alias("b"), "item_id").distinct()


def coordinated(plays: DataFrame, gap: int = GAP_MILLIS, min_meetings: int = MIN_MEETINGS) -> DataFrame:
    """Accounts that keep sharing the same items at nearly the same time as others.

    ``plays`` is as for :func:`sessions`.  Two accounts meet on an item if they have times for it at most
    ``gap`` milliseconds apart, and are tied if they meet on at least ``min_meetings`` items.  Returns a
    row per tied account: user_id, group_id (the smallest account that ties lead to), ``partners`` (the
    accounts tied to it) and ``items`` (those on which it meets one of them).

    Accounts with fewer items can't be tied and are left out first.
    """
    slots = materialize(_slots(plays, gap).drop("plays"))
    busy = slots.groupBy("user_id").agg(F.count_distinct("item_id").alias("items")).where(F.col("items") >= min_meetings)
    held = materialize(slots.join(busy.select("user_id"), "user_id", "left_semi"))
    shared = F.count(F.lit(1)).over(Window.partitionBy("a", "b"))
    tied = materialize(_meetings(held, gap).withColumn("shared", shared).where(F.col("shared") >= min_meetings).drop("shared"))
    sides = tied.select(F.explode(F.array(F.struct(F.col("a").alias("user_id"), F.col("b").alias("partner")),
                                          F.struct(F.col("b").alias("user_id"), F.col("a").alias("partner")))).alias("side"), "item_id")
    counts = sides.groupBy("side.user_id").agg(F.count_distinct("side.partner").alias("partners"), F.count_distinct("item_id").alias("items"))
    groups = connected(tied.select("a", "b").distinct()).select(F.col("node").alias("user_id"), F.col("component").alias("group_id"))
    return groups.join(counts, "user_id").select("user_id", "group_id", "partners", "items")
