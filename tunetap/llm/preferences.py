"""Preference data for training: a prompt that two conversations share, and the two ways they go on.

Column functions only, so that everything runs inside Spark's own engine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Marks around a turn. Where a text holds one itself, it is written with spaces inside.
START, END = "<|im_start|>", "<|im_end|>"


def _plain(column: str, missing: str = "") -> Column:
    return F.regexp_replace(F.coalesce(column, F.lit(missing)), r"<\|(im_start|im_end)\|>", "<| $1 |>")


def _role() -> Column:
    """The role on one line and without marks, so that it can't end its own turn or begin another."""
    return F.regexp_replace(_plain("role", "user"), r"[\r\n]+", " ")


def _rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(F.lit(START), t["role"], F.lit("\n"), t["text"], F.lit(END + "\n"))), "")


def _masked(turns: Column) -> Column:
    """The rendered turns in parts (text, learn): only what the assistant writes is learned from."""
    parts = F.transform(turns, lambda t: F.array(
        F.struct(F.concat(F.lit(START), t["role"], F.lit("\n")).alias("text"), F.lit(False).alias("learn")),
        F.struct(F.concat(t["text"], F.lit(END)).alias("text"), (t["role"] == "assistant").alias("learn")),
        F.struct(F.lit("\n").alias("text"), F.lit(False).alias("learn")),
    ))
    return F.flatten(parts)


def _told(side: bool) -> Column:
    """The turns of one side in their order."""
    said = F.array_sort(F.collect_set(F.when(F.col("chosen") == side, F.col("said"))))
    return F.transform(said, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))


def _rest(side: str) -> Column:
    return F.slice(side, F.col("same") + 1, F.greatest(F.size(side) - F.col("same"), F.lit(0)))


def format_preferences(turns: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """Format pairs of conversations, given as rows of (id, chosen, turn, role, text).

    `chosen` tells the preferred conversation from the rejected one. Returns per id: `prompt`, the
    longest run of equal first turns, rendered once; `n_prompt_turns`; `chosen` and `rejected`,
    the remaining turns as parts (text, learn) whose texts joined are the completion; and `differ`,
    false for equal conversations, which hold no preference to learn from.

    Repeated rows count once. Turns with the same number follow each other by role and text, those
    without a number come last. A null role is the user's, a null text is empty. Equal conversations
    have empty completions, as has a side without turns. Rows without an id or a side are ignored.
    A conversation becomes one row, so it must fit into a task's memory.
    """
    known = turns.where(F.col(id_column).isNotNull() & F.col("chosen").isNotNull()).select(
        F.col(id_column).alias("id"), "chosen",
        F.struct(
            F.col("turn").isNull().alias("unplaced"), "turn",
            _role().alias("role"), _plain("text").alias("text"),
        ).alias("said"),
    )
    both = known.groupBy("id").agg(_told(True).alias("good"), _told(False).alias("bad"))
    differ = F.array_position(F.zip_with("good", "bad", lambda a, b: a.eqNullSafe(b)), False)
    both = both.withColumns({"differ": differ > 0, "same": F.when(differ > 0, differ - 1).otherwise(F.size("good")).cast("int")})
    return both.select(
        F.col("id").alias(id_column), _rendered(F.slice("good", F.lit(1), F.col("same"))).alias("prompt"),
        F.col("same").alias("n_prompt_turns"), _masked(_rest("good")).alias("chosen"), _masked(_rest("bad")).alias("rejected"),
        F.coalesce(F.col("differ"), F.lit(False)).alias("differ"),
    )
