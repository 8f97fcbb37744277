"""Related items: those shared by largely the same accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tunetap.session import materialize

RELATED = 10
MIN_COMMON = 2
# Items of one account that one task pairs with all others of that account.
ITEMS_PER_TASK = 1000


def related_items(shares: DataFrame, k: int = RELATED, min_common: int = MIN_COMMON) -> DataFrame:
    """The ``k`` items most similar to each item, by the accounts that shared them.

    ``shares`` has item_id and user_id; rows with a null and repeated rows don't matter.  Two items are
    related when at least ``min_common`` accounts shared both; their similarity is that number divided
    by the number of accounts that shared at least one.  Returns item_id, rank, related_id, common and
    similarity.  Equal similarities go by the greater ``common``, then by the smaller id.

    Accounts are an inverted index over items: only items that meet in an account are compared.  Items
    with fewer than ``min_common`` accounts can't be related to any and are left out first.  An account
    with very many items is dealt over tasks; its work still grows with the square of their number.
    """
    shares = materialize(shares.select("item_id", "user_id").where("item_id is not null and user_id is not null").distinct())
    sizes = shares.groupBy("item_id").agg(F.count(F.lit(1)).alias("accounts")).where(F.col("accounts") >= min_common)
    held = materialize(shares.join(sizes, "item_id"))
    loads = held.groupBy("user_id").agg(F.ceil(F.count(F.lit(1)) / ITEMS_PER_TASK).cast("int").alias("cells"))
    held = held.join(loads, "user_id")
    one = held.select("user_id", F.col("item_id").alias("a"), F.col("accounts").alias("a_accounts"),
                      F.pmod(F.xxhash64("item_id"), "cells").cast("int").alias("cell"))
    other = held.select("user_id", F.col("item_id").alias("b"), F.col("accounts").alias("b_accounts"),
                        F.explode(F.sequence(F.lit(0), F.col("cells") - 1)).alias("cell"))
    pairs = one.join(other, ["user_id", "cell"]).where("a < b").groupBy("a", "b", "a_accounts", "b_accounts")
    pairs = pairs.agg(F.count(F.lit(1)).alias("common")).where(F.col("common") >= min_common)
    similarity = F.col("common") / (F.col("a_accounts") + F.col("b_accounts") - F.col("common"))
    both = pairs.select(F.explode(F.array(F.struct(F.col("a").alias("item_id"), F.col("b").alias("related_id")),
                                          F.struct(F.col("b").alias("item_id"), F.col("a").alias("related_id")))).alias("p"),
                        "common", similarity.alias("similarity"))
    best_first = Window.partitionBy("item_id").orderBy(F.desc("similarity"), F.desc("common"), "related_id")
    # The limit on the rank is applied in each task before the rows of an item meet.
    ranked = both.select("p.*", "common", "similarity").withColumn("rank", F.row_number().over(best_first))
    return ranked.where(F.col("rank") <= k).select("item_id", "rank", "related_id", "common", "similarity")
