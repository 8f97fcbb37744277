"""A log-bilinear language model over word classes, trained by noise-contrastive estimation.

Frequent words are classes of their own; the others share classes by their last letters. Two earlier
words predict a class: the sum of their context vectors, multiplied with every class vector, gives
the class's logarithmic odds. Inside a class a word has its share of the class's smoothed count, so
that the probabilities of all words, one unknown word per class included, add up to one.

Counts cover all training texts. The words outside a bounded list of frequent ones are counted by a
shuffle of their own, never in one place.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunetap.llm import words
from tunetap.llm.tables import materialize, rows, slices, whole_groups

#: Words that are classes of their own, classes of the other words, and length of the vectors.
SINGLE, SHARED, WIDTH = 500, 128, 16
#: Most frequent words at most whose counts every task holds.
LISTED = 250_000
#: Noise classes per batch, shares of the texts that passes take in turn, and passes. With as many
#: passes as shares, each text is learned from once.
NOISE, STRIDE, PASSES = 64, 2, 2
#: Added to every count.
EXTRA = 0.1

END, START = SINGLE + SHARED, SINGLE + SHARED + 1
CLASSES = SINGLE + SHARED + 1  # what can follow: words and the end of the text

_PARTS = pa.schema([("k", pa.int64()), ("n", pa.float64())])
_RARE = pa.schema([("word", pa.int64()), ("class", pa.int32()), ("text_key", pa.int64()), ("uses", pa.int64()), ("learned", pa.int64())])
_SCORES = pa.schema([("n_tokens", pa.int64()), ("n_listed", pa.int64()), ("listed_logs", pa.float64()), ("context_logs", pa.float64())])


@dataclass
class Vectors:
    """Two context vectors and one target vector per class, and the classes' own log odds."""

    near: np.ndarray
    far: np.ndarray
    target: np.ndarray
    odds: np.ndarray

    @classmethod
    def fresh(cls, counts: np.ndarray) -> Vectors:
        """Small random vectors, and odds that give each class its share of `counts`."""
        make = np.random.default_rng(11)
        return cls(*(make.normal(0, 0.1, (n, WIDTH)) for n in (CLASSES + 1, CLASSES + 1, CLASSES)), np.log((counts + 1) / (counts + 1).sum()))

    def flat(self) -> np.ndarray:
        return np.concatenate([self.near.ravel(), self.far.ravel(), self.target.ravel(), self.odds])

    @classmethod
    def from_flat(cls, x: np.ndarray) -> Vectors:
        a, b = (CLASSES + 1) * WIDTH, CLASSES * WIDTH
        return cls(x[:a].reshape(-1, WIDTH), x[a : 2 * a].reshape(-1, WIDTH), x[2 * a : 2 * a + b].reshape(-1, WIDTH), x[2 * a + b :])

    def log_odds(self, near: np.ndarray, far: np.ndarray) -> np.ndarray:
        """Natural logarithms of every class's odds, one row per context."""
        return (self.near[near] + self.far[far]) @ self.target.T + self.odds

    def log_sums(self, near: np.ndarray, far: np.ndarray) -> np.ndarray:
        """The logarithm of what the odds of all classes add up to, one per context."""
        odds = self.log_odds(near, far)
        most = odds.max(axis=1, keepdims=True)
        return most[:, 0] + np.log(np.exp(odds - most).sum(axis=1))

    def log_probabilities(self, near: np.ndarray, far: np.ndarray) -> np.ndarray:
        """Normalised natural log probabilities of every class, one row per context."""
        return self.log_odds(near, far) - self.log_sums(near, far)[:, None]


def learn_batches(model: Vectors, near, far, target, noise: np.ndarray, seed: int, size: int = 512) -> Vectors:
    """One pass of noise-contrastive estimation: tell the class that follows from `NOISE` drawn ones."""
    draw = np.random.default_rng(seed)
    order = draw.permutation(len(target))
    near, far, target = near[order], far[order], target[order]
    log_noise = np.log(noise * NOISE).astype(np.float32)
    edges = np.cumsum(noise)[:-1]
    x = model.flat().astype(np.float32)
    held = Vectors.from_flat(x)  # views of x, so that one step changes them all
    past = np.full_like(x, 1e-3)
    to_far, to_target, to_odds = np.cumsum([held.near.size, held.far.size, held.target.size])
    for at in range(0, len(target), size):
        a, b, c = near[at : at + size], far[at : at + size], target[at : at + size]
        drawn = np.searchsorted(edges, draw.random(NOISE), "right")
        context = held.near[a] + held.far[b]
        of_true, of_drawn = held.target[c], held.target[drawn]
        true = 1 / (1 + np.exp(-np.clip((context * of_true).sum(1) + held.odds[c] - log_noise[c], -30, 30))) - 1
        false = 1 / (1 + np.exp(-np.clip(context @ of_drawn.T + (held.odds - log_noise)[drawn], -30, 30)))
        to_context = true[:, None] * of_true + false @ of_drawn
        places = np.concatenate((a * WIDTH, b * WIDTH + to_far, c * WIDTH + to_target, drawn * WIDTH + to_target))
        slopes = np.concatenate((to_context, to_context, true[:, None] * context, false.T @ context))
        slope = np.bincount((places[:, None] + np.arange(WIDTH)).ravel(), slopes.ravel(), minlength=len(x)).astype(np.float32)
        slope[to_odds:] = np.bincount(np.concatenate((c, drawn)), np.concatenate((true, false.sum(0))), minlength=CLASSES)
        slope /= len(a)
        past += slope * slope
        x -= np.float32(0.1) * slope / np.sqrt(past)
    return Vectors.from_flat(x.astype(np.float64))


@dataclass
class Listed:
    """The listed words by hash, ascending, with their classes and counts."""

    hashes: np.ndarray
    classes: np.ndarray
    counts: np.ndarray

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Places in the list; -1 for other words."""
        if not len(self.hashes):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, at, -1)


def endings(found: words.Words) -> np.ndarray:
    """The shared class of each word, from its last two bytes, with A-Z as a-z."""
    low = np.where((found.raw >= 65) & (found.raw <= 90), found.raw + 32, found.raw).astype(np.int64)
    last = low[found.end - 1]
    return SINGLE + (last * 31 + np.where(found.end - found.start > 1, low[found.end - 2], 0)) % SHARED


def contexts(found: words.Words, kinds: np.ndarray):
    """Classes of all tokens of all texts, ends included, and those one and two tokens before."""
    places = found.first[1:]
    target = np.insert(kinds, places, END)
    begins = found.first[:-1] + np.arange(len(places))
    near = np.concatenate(([START], target[:-1]))
    far = np.concatenate(([START, START], target[:-2]))[: len(target)]
    near[begins] = START
    far[begins] = START
    second = begins[np.diff(found.first) > 0] + 1
    far[second] = START
    return near, far, target


def _listed(texts: DataFrame) -> Listed:
    """The most frequent words of all texts, at most `LISTED`, and how often the texts hold each.

    Words that are equally frequent are all listed or all left out.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 4 << 20):
                found = words.split(part.column("text"))
                hashes, first, seen = np.unique(found.hashes(), return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(endings(found)[first]), pa.array(seen)], ["k", "class", "n"])

    seen = texts.select("text").mapInArrow(count, "k long, class long, n long").groupBy("k", "class").agg(F.sum("n").alias("n"))
    seen = materialize(seen, "word-counts")
    # How many words are how frequent tells where the list ends, so that only listed words reach the Spark driver.
    sizes = seen.groupBy("n").agg(F.count("*").alias("words")).toPandas().sort_values("n", ascending=False)
    fits = sizes["n"][sizes["words"].cumsum() <= LISTED]
    top = seen.where(F.col("n") >= int(fits.min() if len(fits) else 2**62)).toPandas().sort_values(["n", "k"], ascending=[False, True])
    classes = top["class"].to_numpy(np.int64).copy()
    classes[:SINGLE] = np.arange(min(SINGLE, len(top)))
    hashes = top["k"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    return Listed(hashes[order], classes[order], top["n"].to_numpy(np.int64)[order])


def _kinds(found: words.Words, table: Listed) -> tuple[np.ndarray, np.ndarray]:
    """Places in the list and classes of all words."""
    at = table.find(found.hashes())
    return at, np.where(at < 0, endings(found), table.classes[at] if len(table.classes) else 0)


def _train(learned: DataFrame, listed, start: Vectors, shares: np.ndarray) -> Vectors:
    """Train on every partition from the same start, and average; each pass takes the next of `STRIDE` shares of the texts."""
    model, spark = start, learned.sparkSession
    for turn in range(PASSES):
        held = spark.sparkContext.broadcast(model.flat())

        def fit(batches: Iterator[pa.RecordBatch], held=held) -> Iterator[pa.RecordBatch]:
            local, seen = Vectors.from_flat(held.value), 0
            for batch in batches:
                seen += batch.num_rows
                for part in slices(batch, "text"):
                    found = words.split(part.column("text"))
                    local = learn_batches(local, *contexts(found, _kinds(found, listed.value)[1]), shares, seen)
            if seen:
                x = local.flat()
                yield rows(_PARTS, np.arange(len(x) + 1), np.append(x, 1.0) * seen)

        share = learned.where(F.pmod("text_key", F.lit(STRIDE)) == turn % STRIDE)  # by the text, as rows may come in another order
        mean = share.select("text").mapInArrow(fit, "k long, n double").groupBy("k").agg(F.sum("n").alias("n")).toPandas()
        if len(mean):
            x = mean.sort_values("k")["n"].to_numpy()
            model = Vectors.from_flat(x[:-1] / x[-1])
    return model


def _rare(texts: DataFrame, listed) -> DataFrame:
    """Words outside the list: uses per text, and how many of these are learned from."""

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = words.split(part.column("text"))
                hashes = found.hashes()
                other = np.flatnonzero(listed.value.find(hashes) < 0)
                owner = np.repeat(np.arange(part.num_rows), np.diff(found.first))[other]
                order = np.lexsort((hashes[other], owner))
                word, owner, kind = hashes[other][order], owner[order], endings(found)[other][order]
                new = np.ones(len(word), bool)
                new[1:] = (word[1:] != word[:-1]) | (owner[1:] != owner[:-1])
                at = np.flatnonzero(new)
                uses, owner = np.diff(np.append(at, len(word))), owner[at]
                learned = uses * np.array(part.column("learn").to_pylist(), np.int64)[owner]
                yield rows(_RARE, word[at].view(np.int64), kind[at], part.column("text_key").to_numpy()[owner], uses, learned)

    return texts.select("text", "text_key", "learn").mapInArrow(post, "word long, class int, text_key long, uses long, learned long")


def word_scores(
    docs: DataFrame, learn: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Score every whole text with a model learned from the rows where the boolean column `learn` is true.

    Words are separated by ASCII white space, A-Z count as a-z, and an end follows each text.
    Returns per row the id column, `n_tokens`, `n_known` (tokens that learned texts hold),
    `train_tokens`, `base_score` (log10 probability by smoothed word counts alone) and `score` (the
    model's log10 probability). A null text is an empty one; a null in `learn` is false. Without
    learned texts all words are unknown.
    """
    spark = docs.sparkSession
    texts = docs.select(
        F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn")
    ).withColumn("text_key", F.xxhash64("text"))
    learned = texts.where("learn")
    table, n_texts = _listed(learned), learned.count()
    listed = spark.sparkContext.broadcast(table)

    # Rare words meet by word: what each use adds to its text, and what each class holds.
    rare = _rare(texts, listed).repartition("word").sortWithinPartitions("word")
    summed = materialize(_rare_sums(rare), "rare-words")
    classes = summed.where("text_key is null").groupBy("class").agg(F.sum("tokens").alias("tokens"), F.sum("words").alias("words")).collect()
    tokens = np.bincount(table.classes, table.counts, minlength=CLASSES)
    kinds = np.bincount(table.classes, table.counts > 0, minlength=CLASSES)
    for r in classes:
        tokens[r["class"]] += r["tokens"]
        kinds[r["class"]] += r["words"]
    tokens[END], kinds[END] = n_texts, n_texts > 0
    total, distinct = int(tokens.sum()), int(kinds.sum())
    inside = np.log10(tokens + EXTRA * (kinds + 1))  # what a class's words are shares of

    shares = (tokens + 1) / (tokens + 1).sum()
    model = _train(learned, listed, Vectors.fresh(tokens), shares)
    model = Vectors.from_flat(model.flat().astype(np.float32))  # as it was trained, and twice as fast
    scored = _scored(texts, listed, spark.sparkContext.broadcast((model, inside, np.log10(n_texts + EXTRA))))
    rare_sums = summed.where("text_key is not null").groupBy("text_key").agg(F.sum("log_counts").alias("logs"), F.sum("known").alias("known"))
    copies = texts.groupBy("text_key").agg(F.count("*").alias("copies"))
    rare_sums = rare_sums.join(copies, "text_key").select("text_key", (F.col("logs") / F.col("copies")).alias("logs"), (F.col("known") / F.col("copies")).alias("known"))
    out = scored.join(rare_sums, "text_key", "left")
    logs = F.col("listed_logs") + F.coalesce("logs", F.lit(0.0))
    return out.select(
        F.col("id").alias(id_column), "n_tokens", (F.col("n_listed") + F.round(F.coalesce("known", F.lit(0)))).cast("long").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * float(np.log10(total + EXTRA * (distinct + 1)))).alias("base_score"), (logs + F.col("context_logs")).alias("score"),
    )


def _rare_sums(rare: DataFrame) -> DataFrame:
    """From uses sorted by word: sums per text (log_counts, known) and, where text_key is null, per class (tokens, words)."""
    names = ["text_key", "log_counts", "known", "class", "tokens", "words"]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def done(part: pa.Table) -> pa.RecordBatch:
            word, kind, key, uses, learned = (part.column(c).to_numpy() for c in _RARE.names)
            start = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
            count = np.add.reduceat(learned, start)
            each = np.repeat(count, np.diff(np.append(start, len(word))))
            keys, at = np.unique(key, return_inverse=True)
            logs, known = np.bincount(at, uses * np.log10(each + EXTRA)), np.bincount(at, uses * (each > 0)).astype(np.int64)
            kinds, of = np.unique(kind[start], return_inverse=True)
            tokens, seen = np.bincount(of, count).astype(np.int64), np.bincount(of, count > 0).astype(np.int64)
            none, some = pa.nulls, len(kinds)
            return pa.RecordBatch.from_arrays([
                pa.concat_arrays([pa.array(keys), none(some, pa.int64())]), pa.concat_arrays([pa.array(logs), none(some, pa.float64())]),
                pa.concat_arrays([pa.array(known), none(some, pa.int64())]), pa.concat_arrays([none(len(keys), pa.int32()), pa.array(kinds, pa.int32())]),
                pa.concat_arrays([none(len(keys), pa.int64()), pa.array(tokens)]), pa.concat_arrays([none(len(keys), pa.int64()), pa.array(seen)]),
            ], names)

        yield from map(done, whole_groups(batches, "word"))

    return rare.mapInArrow(add, "text_key long, log_counts double, known long, class int, tokens long, words long")


def _scored(texts: DataFrame, listed, fitted) -> DataFrame:
    """Per text: tokens, listed tokens that are known, their summed log counts, and the rest of the log10 probability."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, (model, inside, end) = listed.value, fitted.value
        sums = np.full((CLASSES + 1) ** 2, np.nan)  # of the contexts met so far
        for batch in batches:
            for part in slices(batch, "text"):
                found = words.split(part.column("text"))
                at, kinds = _kinds(found, table)
                n = part.num_rows
                owner = np.repeat(np.arange(n), np.diff(found.first))
                counts = np.where(at < 0, 0, table.counts[at] if len(table.counts) else 0)
                logs = np.bincount(owner, np.where(at < 0, 0.0, np.log10(counts + EXTRA)), minlength=n) + end
                known = np.bincount(owner, counts > 0, minlength=n).astype(np.int64) + (end > np.log10(0.5))
                near, far, target = contexts(found, kinds)
                which = near * (CLASSES + 1) + far
                new = np.unique(which[np.isnan(sums[which])])
                for k in range(0, len(new), 4096):
                    some = new[k : k + 4096]
                    sums[some] = model.log_sums(some // (CLASSES + 1), some % (CLASSES + 1))
                chosen = np.einsum("ij,ij->i", model.near[near] + model.far[far], model.target[target]) + model.odds[target] - sums[which]
                rest = np.bincount(np.repeat(np.arange(n), np.diff(found.first) + 1), chosen / np.log(10) - inside[target], minlength=n)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("text_key"), *rows(_SCORES, np.diff(found.first) + 1, known, logs, rest).columns],
                    ["id", "text_key", *_SCORES.names],
                )

    kind = dict(texts.dtypes)["id"]
    return texts.select("id", "text_key", "text").mapInArrow(score, f"id {kind}, text_key long, n_tokens long, n_listed long, listed_logs double, context_logs double")
