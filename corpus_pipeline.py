"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables folder) and returns the documents it keeps, the last one the
packed pieces. Whoever runs the stages writes each result as Parquet and hands it to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunetap.llm import queries
from tunetap.llm.fertility import poor_rows_removed
from tunetap.llm.ngram_join import ngram_components
from tunetap.llm.tables import materialize
from tunetap.llm.toxicity import toxic_rows_removed
from tunetap.llm.vocabularies import tokenizer_file


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents with a toxicity of 0.7 or more. Documents without text stay."""
    return toxic_rows_removed(docs, queries.document_lexicon(spark, folder), 0.7)


def drop_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that the quality rules reject, those without text among them."""
    return poor_rows_removed(docs, tokenizer_file(queries.RANKS))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest id.

    Documents without an id are in no group and stay. Of rows that repeat an id one stays.
    """
    groups = ngram_components(docs).where("doc_id = component_id").select("doc_id").distinct()
    kept = docs.where("doc_id is not null").join(groups, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.union(docs.where("doc_id is null"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the tokens of all documents into sequences of 2048: one row per piece, with its token ids."""
    return queries.pack_tokens(docs)


STAGES = [("toxicity", drop_toxic), ("quality", drop_poor), ("near copies", drop_near_copies), ("packing", pack)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a tables folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
