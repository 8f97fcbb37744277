"""Influence of accounts, by who reposts them, directly and through others.

Each account passes 85 % of its score on to the accounts it reposted, by their shares of its reposts; the
rest, and all of the score of accounts that reposted nobody, is spread evenly over all accounts.

What is spread evenly only scales all scores alike.  So a score is 1 plus what comes in by reposts, added
up along ever longer chains and divided by the sum over all accounts at the end.  Accounts that no
chain of the present length reaches drop out, so after a few steps only those on and behind circles remain.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from tunetap.operators.joins import row_count_at_most
from tunetap.session import materialize

PASSED_ON = 0.85
# Largest relative error of any score.
TOLERANCE = 1e-4
# Steps between two looks at what is left.
STEPS = 4
# Up to this many pairs of accounts are broadcast in every step; more are joined by shuffle.
BROADCAST_EDGES = 5_000


def influence(reposts: DataFrame, passed_on: float = PASSED_ON, tolerance: float = TOLERANCE) -> DataFrame:
    """Score every account in ``reposts`` (one row per repost: reposter and author).

    Returns user_id, reposts (of which it is the author) and score; scores add up to 1 and each is within
    a relative ``tolerance`` of the exact one.  Rows with a null, and reposts of oneself, don't count.

    All chains longer than those added so far bring in at most passed_on / (1 - passed_on) times the
    sum of the last step.  No score is below 1 before the division, so the steps end when this is
    at most half the tolerance: half for a score itself, half for the sum it is divided by.
    """
    found = reposts.select("reposter", "author").where("reposter <> author")
    edges = materialize(found.groupBy("reposter", "author").agg(F.count(F.lit(1)).alias("n")))
    made = edges.groupBy("reposter").agg(F.sum("n").alias("made"))
    edges_out = materialize(edges.join(made, "reposter").select("reposter", "author", (F.col("n") / F.col("made") * passed_on).alias("share")))
    small = row_count_at_most(edges_out, BROADCAST_EDGES)
    # Without the hint, Spark would broadcast whichever side is small enough, again in every step.
    edges_out = F.broadcast(edges_out) if small else edges_out.hint("shuffle_hash")
    received = edges.groupBy(F.col("author").alias("user_id")).agg(F.sum("n").alias("reposts"))
    accounts = materialize(
        received.union(edges.select(F.col("reposter").alias("user_id"), F.lit(0).cast("bigint").alias("reposts")))
        .groupBy("user_id").agg(F.sum("reposts").alias("reposts"))
    )

    step = accounts.select("user_id", F.lit(1.0).alias("score"))
    steps = [step]
    while True:
        parts = []
        for number in range(STEPS):
            step = step.join(edges_out, F.col("user_id") == F.col("reposter")).groupBy(F.col("author").alias("user_id")).agg(
                F.sum(F.col("score") * F.col("share")).alias("score"))
            parts.append(step.select("user_id", "score", F.lit(number).alias("step")))
        held = materialize(reduce(DataFrame.union, parts))
        steps.append(held.select("user_id", "score"))
        step = held.where(F.col("step") == STEPS - 1).select("user_id", "score")
        left = step.agg(F.sum("score")).first()[0] or 0.0
        if left * passed_on / (1 - passed_on) <= tolerance / 2:
            break
    scores = materialize(reduce(DataFrame.union, steps).groupBy("user_id").agg(F.sum("score").alias("score")))
    total = scores.agg(F.sum("score")).first()[0] or 1.0
    return accounts.join(scores, "user_id").select("user_id", "reposts", (F.col("score") / total).alias("score"))
