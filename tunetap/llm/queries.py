"""The operators applied to whole tables of a folder: one function of (spark, tables folder) each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetap.llm import (
    bilinear_lm, byte_bpe, fertility, ngram_join, packing, token_store, tokenizer_alignment, toxicity, unigram_counts,
    vector_join, warc, whitening,
)
from tunetap.llm.tables import materialize, shared_folder
from tunetap.llm.vocabularies import byte_bpe_encoder, tokenizer_file, word_encoder
from tunetap.session import apply_recommended

#: The vocabulary that documents are packed and encoded with, and the id after each packed document.
RANKS, END_OF_TEXT = "byte_bpe_50k.tiktoken", 1


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def fold_of(column: str, folds: int) -> Column:
    """A fixed fold from 0 to folds - 1 for each id; rows without an id are in fold 0."""
    return F.coalesce(F.crc32(F.col(column).cast("string")) % folds, F.lit(0))


def document_lexicon(spark: SparkSession, folder: str) -> toxicity.Lexicon:
    """The lexicon learned from labelled documents, without those of fold 1 of 3."""
    labels = read(spark, folder, "labels").where(fold_of("doc_id", 3) != 1)
    return toxicity.learn(toxicity.labelled_texts(read(spark, folder, "documents"), labels))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, with those held out from learning marked."""
    found = toxicity.toxicity(read(spark, folder, "documents"), document_lexicon(spark, folder))
    return found.select(
        "doc_id", (fold_of("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "n_hits", "n_words"
    )


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose five-word shingles are at least 80 % the same."""
    return ngram_join.ngram_components(read(spark, folder, "documents"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page into web archives in the shared folder, read them back and list the records."""
    archives = warc.write_archives(read(spark, folder, "pages"), shared_folder(spark, "archives"))
    found = warc.read_archives(archives)
    whole = F.col("payload").isNotNull()  # what was stored is measured again, what was not is as its record says
    return found.select(
        "page_id", F.when(whole, F.length("payload")).otherwise(F.col("payload_bytes")).cast("long").alias("payload_bytes"),
        F.when(whole, F.sha1("payload")).otherwise(F.col("payload_digest")).alias("payload_digest"), "record_type", "refers_to",
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens in sequences of 2048, with a checksum of each piece's ids."""
    return pack_tokens(read(spark, folder, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def pack_tokens(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences of 2048 tokens; `ids` holds each piece's as little-endian unsigned 32-bit integers."""
    path = tokenizer_file(RANKS)
    return packing.pack(docs, lambda: byte_bpe_encoder(path, END_OF_TEXT))


def document_word_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a word model learned from nine of ten folds."""
    docs = read(spark, folder, "documents").withColumn("learn", fold_of("doc_id", 10) != 0)
    found = bilinear_lm.word_scores(docs, "learn")
    return found.select("doc_id", (fold_of("doc_id", 10) == 0).alias("held_out"), *found.columns[1:])


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level BPE ids of every document and the text decoded from them, as digests."""
    path = tokenizer_file(RANKS)
    found = byte_bpe.decode(byte_bpe.encode(read(spark, folder, "documents"), path), path)
    return found.select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition counts, tokenizer fit and verdict for every document."""
    return fertility.fertility(read(spark, folder, "documents"), tokenizer_file(RANKS))


def document_unigram_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and unigram tokens of every document."""
    return unigram_counts.token_counts(read(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


def embedding_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all embeddings with the same label and a cosine of at least 0.93."""
    return vector_join.near_vectors(read(spark, folder, "embeddings"))


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Store every document's token ids, then look all documents up by their id; a checksum stands for the ids."""
    docs, path = read(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json")
    store = token_store.write_store(docs, lambda: word_encoder(path, END_OF_TEXT), shared_folder(spark, "token-store"), 49_408)
    found = store.find(docs.select("doc_id").distinct(), "doc_id")
    return found.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def whitened_embeddings(spark: SparkSession, folder: str, components: int = 32) -> DataFrame:
    """Every usable embedding along the principal components of all, in steps of 1/64, and how far the result is from white."""
    found = read(spark, folder, "embeddings").where(whitening.usable("embedding"))
    steps = F.transform("embedding", lambda c: F.floor(64 * c.cast("double")) + 1_000_000)
    found = found.select("vec_id", steps.alias("steps"))
    by = whitening.fit(found, components, "steps")
    sums = F.lit([int(s) for s in by.sums]).cast("array<long>")
    off = F.zip_with("steps", sums, lambda x, s: by.count * x - s)
    deviation = F.aggregate(off, F.lit(0).cast("long"), lambda total, d: total + d * d)
    white = materialize(whitening.whiten(found.withColumn("deviation", deviation), by, "steps").drop("steps"), "whitened")
    error = whitening.fit(white, vector_column="whitened").distance_from_white()
    explained = F.lit([float(v) / by.total for v in by.variances]).cast("array<double>")
    return white.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(by.count).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, "at").alias("explained"), F.lit(error).alias("identity_error"),
    )


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies correspond in every document, and how common these links are in all."""
    apply_recommended(spark)  # small Arrow batches: a row holds several times its text
    ranks, pieces = tokenizer_file(RANKS), tokenizer_file("piece_bpe_32k.model")
    found = tokenizer_alignment.align(
        read(spark, folder, "documents"), lambda: tokenizer_alignment.byte_level(ranks), lambda: tokenizer_alignment.pieces(pieces)
    )
    sizes = {name: (F.length(c) / 4).cast("long") for name, c in {"n_a": "a", "n_b": "b", "n_groups": "a_sizes"}.items()}
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    found = materialize(found.withColumns({**sizes, "groups_sha256": digest}).drop("groups"), "aligned-tokens", "zstd")
    return tokenizer_alignment.link_counts(found, ["doc_id", *sizes, "groups_sha256"])
