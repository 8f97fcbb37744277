"""Quality rules: repetition counts, and how well a public vocabulary fits a text.

Text that a tokenizer was made for gives long, varied tokens. Shouting, symbol noise and lists give
short or monotonous ones. A text is rejected when its characters per token lie far outside what
texts of the same language and a similar length have, when far more of its tokens are mere parts of
a character, or when the entropy of its tokens is far lower. Where few texts are of the same
language and length, all lengths of the language are the measure, and for a rare language fixed
limits of its script.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunetap.llm import words
from tunetap.llm.tables import materialize, rows, slices
from tunetap.llm.vocabularies import byte_bpe_encoder, ranks

#: Measures of a text that have rejection bands.
BANDED = ("chars_per_token", "fallback_share", "token_entropy")
#: Bands reach this many interquartile ranges beyond the quartiles.
REACH = 3.0
#: Smallest interquartile range that counts. A few emoji or foreign words must not reject a text of a
#: language that has no tokens for parts of characters otherwise.
LEAST_RANGE = {"chars_per_token": 0.01, "fallback_share": 0.05, "token_entropy": 0.01}
#: Fewer texts make no band of their own.
LEAST_TEXTS = 50
#: Limits for rare languages: Latin letters, other alphabets, and scripts with three bytes a letter. They
#: are wide, since the languages of a script differ. Entropy counts from what `usual_entropy` gives.
LOWEST = {"chars_per_token": (1.0, 0.5, 0.3), "fallback_share": (0.0, 0.0, 0.0), "token_entropy": (-1.7, -2.2, -3.2)}
HIGHEST = {"chars_per_token": (8.0, 4.0, 4.0), "fallback_share": (0.7, 1.0, 1.0), "token_entropy": (9.0, 9.0, 9.0)}
#: Kinds and lengths whose bands are sent to all executors, 10 MB at most; more are joined by a shuffle.
BROADCAST_BANDS = 100_000

_COUNTS = pa.schema([(n, pa.int64()) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "script_group", "n_tokens")])
_FIT = pa.schema([(n, pa.float64()) for n in BANDED])
_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
#: First bytes of letters by group of scripts; E2 begins punctuation.
_LETTERS = np.zeros((3, 256), bool)
_LETTERS[0, [*range(65, 91), *range(97, 123), *range(0xC3, 0xCB)]] = True
_LETTERS[1, 0xCD:0xE0] = True
_LETTERS[2, [0xE0, 0xE1, *range(0xE3, 0xEE)]] = True


def _sums(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Sums of `values` between consecutive `edges`."""
    total = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    return total[edges[1:]] - total[edges[:-1]]


def _repeated(owner: np.ndarray, hashes: np.ndarray):
    """For (owner, hash) pairs: is it found twice or more, and is it a later copy?"""
    keys = words.mix(owner.astype(np.uint64) + np.uint64(1)) ^ hashes
    _, first, at, count = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    later = np.ones(len(keys), bool)
    later[first] = False
    return count[at] > 1, later


def text_counts(texts: pa.Array) -> list[np.ndarray]:
    """Per text: words, code points in words, symbols, repeated lines, words in repeated five-word windows, and the group of scripts in `LOWEST`."""
    found = words.split(texts)
    raw, first, n = found.raw, found.first, len(texts)
    shown = ((raw & 0xC0) != 0x80) & ~words._SPACE[raw]

    # Lines begin with a text and after each line feed, and end at the next one or with the text.
    breaks = np.flatnonzero(raw == 10)
    starts = np.union1d(breaks + 1, found.offsets[:-1])
    starts = starts[starts < len(raw)]
    owner = np.searchsorted(found.offsets, starts, "right") - 1
    ends = np.minimum(np.append(breaks, len(raw))[np.searchsorted(breaks, starts)], found.offsets[owner + 1])
    worded = np.searchsorted(found.start, ends) > np.searchsorted(found.start, starts)
    starts, ends, owner = starts[worded], ends[worded], owner[worded]
    later = _repeated(owner, words.span_hashes(raw, starts, ends))[1]

    owner_of_word = np.repeat(np.arange(n), np.diff(first))
    grams = words.windows(found.hashes(lower=False), 5)
    inside = np.flatnonzero(owner_of_word[: len(grams)] == owner_of_word[4:]) if len(grams) else np.empty(0, int)
    twice = inside[_repeated(owner_of_word[inside], grams[inside])[0]]
    step = np.zeros(len(found.start) + 5, np.int64)
    np.add.at(step, twice, 1)
    np.add.at(step, twice + 5, -1)
    covered = np.cumsum(step)[: len(found.start)] > 0
    return [
        np.diff(first), _sums(shown, found.offsets), _sums(_SYMBOLS[raw], found.offsets),
        np.bincount(owner[later], minlength=n), _sums(covered, first),
        np.argmax([_sums(letters[raw], found.offsets) for letters in _LETTERS], axis=0),
    ]


def token_fit(texts: list[str], encode, partial: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Tokens per text, and the measures in `BANDED`. `partial` marks ids that are parts of a character."""
    ids = [encode(t) for t in texts]
    count = np.array([len(x) for x in ids])
    flat = np.concatenate(ids).astype(np.int64) if ids else np.empty(0, np.int64)
    owner = np.repeat(np.arange(len(texts)), count)
    pairs, seen = np.unique(owner * len(partial) + flat, return_counts=True)
    some = np.maximum(count, 1)
    spread = np.bincount(pairs // len(partial), seen * np.log2(seen), minlength=len(texts))
    fallback = np.bincount(owner, partial[flat], minlength=len(texts)) / some
    return count, [np.array([len(t) for t in texts]) / some, fallback, np.log2(some) - spread / some]


def measure(docs: DataFrame, ranks_path: str, text_column: str = "text") -> DataFrame:
    """Add the counts and measures of each whole text to the columns of `docs`. A null text has none of anything."""
    held = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_bpe_encoder(ranks_path)
        vocabulary = ranks(ranks_path)
        partial = np.zeros(max(vocabulary.values()) + 1, bool)
        for token, rank in vocabulary.items():
            partial[rank] = token.decode("utf-8", "replace").count("�") > 0
        for batch in batches:
            for part in slices(batch, text_column):
                text = part.column(text_column)
                count, fit = token_fit([t or "" for t in text.to_pylist()], encode, partial)
                added = [*rows(_COUNTS, *text_counts(text), count).columns, *rows(_FIT, *fit).columns]
                yield pa.RecordBatch.from_arrays([*part.columns, *added], [*held, *_COUNTS.names, *_FIT.names])

    schema = [f"`{n}` {t}" for n, t in docs.dtypes] + [f"{n} long" for n in _COUNTS.names] + [f"{n} double" for n in BANDED]
    return docs.mapInArrow(run, ", ".join(schema))


def base_failed() -> Column:
    """Too few words, or over a fifth of them in repeated windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def usual_entropy(n_tokens: Column) -> Column:
    """About the entropy of a sound text's tokens: log2 of their number if few, levelling off at 7.2 bits."""
    return F.pow(7.2**-4 + F.pow(F.log2(F.greatest(n_tokens, F.lit(2))), F.lit(-4.0)), F.lit(-0.25))


def judge(measured: DataFrame, kind: str | None = "lang") -> DataFrame:
    """Add `base_failed` and `kept` to a measured table that is read twice (write it first).

    The bands come from all texts that pass the base rule, by column `kind` (a language or script;
    null is a kind of its own) and by length, in powers of two of the token count. A kind and length
    with fewer than `LEAST_TEXTS` texts takes the band of the whole kind, and a kind with fewer the
    limits of its script. Bands are wider for texts shorter than those they come from.
    """
    table = measured.withColumns({
        "base_failed": base_failed(),
        "band kind": F.coalesce(F.col(kind).cast("string"), F.lit("")) if kind else F.lit(""),
        "band size": F.floor(F.log2(F.greatest("n_tokens", F.lit(1)))),
    })
    keys = ["band kind", "band size"]
    measures = {c: F.col(c) for c in BANDED} | {"token_entropy": F.col("token_entropy") - usual_entropy(F.col("n_tokens"))}
    band = F.struct(
        F.count("*").alias("texts"), F.percentile_approx("n_tokens", 0.5, 1000).alias("length"),
        *[F.percentile_approx(x, [0.25, 0.75], 1000).alias(c) for c, x in measures.items()],
    )
    sound = table.where(~F.col("base_failed"))
    own, whole = sound.groupBy(*keys).agg(band.alias("own")), sound.groupBy("band kind").agg(band.alias("whole"))
    enough = F.when(F.col("own.texts") >= LEAST_TEXTS, F.col("own")).when(F.col("whole.texts") >= LEAST_TEXTS, F.col("whole"))
    bands = own.join(whole, "band kind").select(*keys, enough.alias("band of text")).checkpoint()
    if bands.count() <= BROADCAST_BANDS:
        bands = F.broadcast(bands)
    # Means over n tokens scatter with 1 / sqrt(n).
    wider = F.sqrt(F.greatest(F.lit(1.0), F.col("band of text.length") / F.greatest("n_tokens", F.lit(1))))
    inside = F.lit(True)
    for c, x in measures.items():
        low, high = F.col(f"band of text.{c}")[0], F.col(f"band of text.{c}")[1]
        room = REACH * wider * F.greatest(high - low, F.lit(LEAST_RANGE[c]))
        lowest, highest = (F.array(*map(F.lit, limits[c]))[F.col("script_group")] for limits in (LOWEST, HIGHEST))
        if c != "fallback_share":
            inside = inside & (x >= F.coalesce(low - room, lowest))
        if c != "token_entropy":
            inside = inside & (x <= F.coalesce(high + room, highest))
    out = table.join(bands, keys, "left").withColumn("kept", ~F.col("base_failed") & inside)
    return out.select(*[c for c in table.columns if c not in keys], "kept")


def poor_rows_removed(docs: DataFrame, ranks_path: str, text_column: str = "text", kind: str = "lang") -> DataFrame:
    """The rows of `docs`, unchanged, that the quality rules keep.

    A null text has no words and goes; repeated rows are judged each for itself. Columns of any name
    pass through: they are numbered while the measures stand beside them. Names must differ by more than case.
    """
    numbered = docs.toDF(*(f"column {i}" for i in range(len(docs.columns))))
    held = dict(zip(docs.columns, numbered.columns, strict=True))
    measured = materialize(measure(numbered, ranks_path, held[text_column]), "measured-texts")
    return judge(measured, held.get(kind)).where("kept").select(*numbered.columns).toDF(*docs.columns)


def fertility(docs: DataFrame, ranks_path: str, id_column: str = "doc_id", text_column: str = "text", kind: str | None = "lang") -> DataFrame:
    """Measure and judge every text: one row per row of `docs` with the id, all counts, measures and `kept`."""
    some = docs.select(F.col(id_column), F.col(text_column).alias("text"), (F.col(kind) if kind else F.lit("")).alias("kind"))
    return judge(materialize(measure(some, ranks_path).drop("text"), "text-measures"), "kind").drop("kind", "script_group")
