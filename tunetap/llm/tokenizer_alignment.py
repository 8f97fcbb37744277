"""Which tokens of two vocabularies stand for the same text.

Two tokenizers cut a text at different bytes. Where tokens of both end at the same byte lies a shared
cut. An interval of the text is divided at a shared cut near its middle, found by bisection, and both
halves are treated likewise; an interval without one inside is a group, whose tokens belong together.

No token of these vocabularies reaches from a word over the space behind it, so the space between two
words is a shared cut wherever it occurs. Texts are divided there first, and each distinct word is
encoded and divided once. All intervals of many words are divided at the same time.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tunetap.llm.tables import materialize, slices
from tunetap.llm.vocabularies import _encoding, ranks

#: Most frequent id pairs whose counts every task holds. The others are looked up by a join; any number gives the same result.
LISTED = 500_000
#: Id pairs that a task gathers before it passes on their counts.
GATHERED = 1_000_000


#: Bytes of words whose groups a task remembers.
REMEMBERED = 128 << 20

_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")


@dataclass
class Vocabulary:
    """`encode` gives the token ids of words, each with a space in front; `tokens` are the bytes of each id."""

    encode: Callable[[list[str]], list[list[int]]]
    tokens: list[bytes]


@cache
def byte_level(path: str) -> Vocabulary:
    """A byte-level BPE vocabulary in a file of ranks."""
    found, encode = ranks(path), _encoding(path).encode_ordinary
    tokens = [b""] * (max(found.values()) + 1)
    for token, rank in found.items():
        tokens[rank] = token
    return Vocabulary(lambda words: [encode(" " + w) for w in words], tokens)


@cache
def pieces(path: str) -> Vocabulary:
    """A sentencepiece vocabulary, which puts the space in front itself."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)

    def content(piece: str) -> bytes:
        if re.search("[^▁]▁", piece):
            raise ValueError(f"the piece {piece!r} reaches over the end of a word")
        byte = re.fullmatch("<0x([0-9A-F]{2})>", piece)
        return bytes([int(byte[1], 16)]) if byte else piece.replace("▁", " ").encode()

    return Vocabulary(lambda words: model.encode(words, num_threads=1), [content(model.id_to_piece(i)) for i in range(len(model))])


def shared_groups(a: np.ndarray, b: np.ndarray, intervals: np.ndarray) -> np.ndarray:
    """Divide intervals of two token sequences at their shared cuts.

    `a` and `b` hold the ascending byte positions at which tokens end. Rows of `intervals` are (first
    and behind the last token of `a`, the same of `b`) over equal bytes. Returns such rows for the groups, in order.
    """
    groups = []
    while len(intervals):
        first, last, _, _ = intervals.T
        middle = (first + last) // 2 - 1
        cut, at = np.full(len(intervals), -1), np.zeros(len(intervals), np.int64)
        left = np.flatnonzero((last - first > 1) & (intervals[:, 3] - intervals[:, 2] > 1))
        step = 0
        while len(left):  # look at the middle token's end, then ever further away on both sides
            place = middle[left] + (step + 1) // 2 * (1 if step % 2 else -1)
            inside = (place >= first[left]) & (place < last[left] - 1)
            place = np.where(inside, place, first[left])
            found = np.searchsorted(b, a[place])
            shared = inside & (b[found] == a[place])
            cut[left[shared]], at[left[shared]] = place[shared] + 1, found[shared] + 1
            step += 1
            left = left[~shared & ((step + 1) // 2 <= (last - first)[left] // 2 + 1)]
        whole = cut < 0
        groups.append(intervals[whole])
        rest, cut, at = intervals[~whole], cut[~whole], at[~whole]
        halves = np.stack((rest[:, 0], cut, rest[:, 2], at), 1), np.stack((cut, rest[:, 1], at, rest[:, 3]), 1)
        intervals = np.concatenate(halves)
    found = np.concatenate([np.zeros((0, 4), np.int64), *groups])
    return found[np.argsort(found[:, 0])]


def _shown(decimals: np.ndarray, a: np.ndarray, b: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """The ids of all groups in order, as decimals with the mark behind each: a comma, a bar after `a`'s last, a semicolon after `b`'s."""
    out = np.empty(len(a) + len(b), decimals.dtype)
    of_a, of_b = (np.repeat(np.arange(len(groups)), groups[:, i + 1] - groups[:, i]) for i in (0, 2))
    mark_a, mark_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    mark_a[groups[:, 1] - 1], mark_b[groups[:, 3] - 1] = 1, 2
    out[np.arange(len(a)) + groups[of_a, 2]] = decimals[mark_a, a]
    out[np.arange(len(b)) + groups[of_b, 1]] = decimals[mark_b, b]
    return out


def word_groups(words: list[str], sides: tuple[Vocabulary, Vocabulary], decimals: np.ndarray) -> Iterator[tuple[bytes, ...] | None]:
    """For each word the five values that `align` returns for a text; None if tokens don't give the word back."""
    ids = [v.encode(words) for v in sides]
    whole = [b" " + w.encode() for w in words]
    for v, side in zip(sides, ids, strict=True):
        whole = [w if b"".join(map(v.tokens.__getitem__, x)) == w else None for w, x in zip(whole, side, strict=True)]
    ids = [[x if w else [] for x, w in zip(side, whole, strict=True)] for side in ids]
    firsts = [np.cumsum([0, *map(len, side)]) for side in ids]
    ids = [np.array(list(chain.from_iterable(side)), np.int64) for side in ids]
    ends = [np.cumsum(np.array([len(t) for t in v.tokens])[x]) for v, x in zip(sides, ids, strict=True)]
    bounds = np.stack((firsts[0][:-1], firsts[0][1:], firsts[1][:-1], firsts[1][1:]), 1)
    groups = shared_groups(*ends, bounds[bounds[:, 0] < bounds[:, 1]])
    own = np.searchsorted(groups[:, 0], firsts[0])
    shown = _shown(decimals, *ids, groups)
    parts = [(x.astype("<u4").tobytes(), 4 * cuts) for x, cuts in zip(ids, firsts, strict=True)]
    parts += [((groups[:, i + 1] - groups[:, i]).astype("<u4").tobytes(), 4 * own) for i in (0, 2)]
    parts.append((shown.tobytes(), shown.itemsize * (firsts[0] + firsts[1])))
    cut = [[raw[i:j] for i, j in pairwise(cuts.tolist())] for raw, cuts in parts]
    cut[4] = [x.replace(b"\0", b"") for x in cut[4]]
    return (found if w else None for w, found in zip(whole, zip(*cut, strict=True), strict=True))


def align(
    texts: DataFrame, one: Callable[[], Vocabulary], other: Callable[[], Vocabulary], id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Token ids of every whole text in two vocabularies, and the groups of tokens that belong together.

    Returns the id column, `a` and `b` (ids, little-endian unsigned 32-bit), `a_sizes` and `b_sizes` (the
    same kind of numbers: how many tokens each group takes), and `groups`, the same as text: the decimal
    ids of each group, as in `a1,a2|b1;a3|b2,b3`. `one` and `other` are called in each task. Texts that are
    null or empty, or whose bytes the tokens don't give back with a space in front, have no tokens. Rows
    with equal or null ids stay apart.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides = one(), other()
        decimals = np.array([[f"{i}{mark}" for i in range(max(len(v.tokens) for v in sides))] for mark in ",|;"], "S")
        known, held, none = {}, 0, (b"",) * 5
        for batch in batches:
            for part in slices(batch, "text"):
                found = [_BETWEEN_WORDS.split(text) if text else [] for text in part.column("text").to_pylist()]
                if held > REMEMBERED:
                    known.clear()
                    held = 0
                new = [*set().union(*found).difference(known)]
                known.update(zip(new, word_groups(new, sides, decimals), strict=True))
                held += sum(map(len, new)) * 12 + 400 * len(new)  # about what the objects and their entries take
                columns = []
                for words in found:
                    groups = [known[w] for w in words]
                    columns.append([b"".join(x) for x in zip(*groups, strict=True)] if groups and None not in groups else none)
                *numbers, shown = zip(*columns, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), *(pa.array(c, pa.binary()) for c in numbers), pa.array([x[:-1] for x in shown], pa.binary()).cast(pa.string())],
                    ["id", "a", "b", "a_sizes", "b_sizes", "groups"],
                )

    found = texts.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = found.schema["id"].dataType.simpleString()
    return found.mapInArrow(cut, f"id {kind}, a binary, b binary, a_sizes binary, b_sizes binary, groups string").withColumnRenamed("id", id_column)


@dataclass
class Links:
    """All pairs of tokens that share a group, as `pair` (id of a * 2**32 + id of b) and `owner`, their text's row."""

    pair: np.ndarray
    owner: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> Links:
        a, b, n, m = (np.frombuffer(b"".join(batch.column(c).to_pylist()), "<u4").astype(np.int64) for c in ("a", "b", "a_sizes", "b_sizes"))
        groups = pa.compute.binary_length(batch.column("a_sizes")).to_numpy() // 4
        per = n * m
        group = np.repeat(np.arange(len(per)), per)
        inside = np.arange(len(group)) - np.repeat(np.cumsum(per) - per, per)
        first, second = (np.cumsum(n) - n)[group] + inside // m[group], (np.cumsum(m) - m)[group] + inside % m[group]
        return cls(a[first] << 32 | b[second], np.repeat(np.arange(len(groups)), groups)[group])

    def distinct(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Owner, pair and number of uses of the pairs of each text, each once."""
        order = np.lexsort((self.pair, self.owner))
        pair, owner = self.pair[order], self.owner[order]
        first = np.flatnonzero(np.concatenate(([True], (pair[1:] != pair[:-1]) | (owner[1:] != owner[:-1])))[: len(pair)])
        return owner[first], pair[first], np.diff(np.append(first, len(pair)))


def pair_counts(aligned: DataFrame) -> DataFrame:
    """`pair`, `texts` (in how many rows of `align` it is linked) and `best`, whether no other pair of its first id has more."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, texts, size = [], [], 0

        def merged():
            found, at = np.unique(np.concatenate(pairs), return_inverse=True)
            return found, np.bincount(at, np.concatenate(texts)).astype(np.int64)

        for batch in batches:
            for part in slices(batch, "a"):
                found, seen = np.unique(Links.of(part).distinct()[1], return_counts=True)
                pairs.append(found)
                texts.append(seen)
                size += len(found)
                if size > GATHERED:
                    pairs, texts = ([x] for x in merged())
                    size = len(pairs[0])
                    if 2 * size > GATHERED:
                        yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(texts[0])], ["pair", "texts"])
                        pairs, texts, size = [], [], 0
        if pairs:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in merged()], ["pair", "texts"])

    counts = aligned.select("a", "b", "a_sizes", "b_sizes").mapInArrow(count, "pair long, texts long").groupBy("pair").agg(F.sum("texts").alias("texts"))
    counts = materialize(counts, "token-pairs")
    first = F.shiftright("pair", 32)
    most = counts.groupBy(first.alias("first")).agg(F.max("texts").alias("most"))  # at most one row per id of the vocabulary
    return counts.join(F.broadcast(most), first == F.col("first")).select("pair", "texts", (F.col("texts") == F.col("most")).alias("best"))


def link_counts(aligned: DataFrame, keep: list[str]) -> DataFrame:
    """For every row of `align`: the columns `keep`, `n_links`, `n_best` and `count_sum`.

    A link joins two tokens of one group. Its count is the number of texts that hold a link of the same
    two ids; `count_sum` adds up the counts of all links, `n_best` counts those whose count is the highest
    of their first id. `aligned` is read twice, so it should be stored.
    """
    spark = aligned.sparkSession
    counts = materialize(pair_counts(aligned), "token-pair-counts")
    top = counts.orderBy(F.desc("texts"), "pair").limit(LISTED).toPandas().sort_values("pair")
    listed = spark.sparkContext.broadcast([top[c].to_numpy() for c in ("pair", "texts", "best")])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, texts, best = listed.value
        for batch in batches:
            for part in slices(batch, "a"):
                owner, pair, uses = Links.of(part).distinct()
                at = np.minimum(np.searchsorted(known, pair), max(len(known) - 1, 0))
                there = known[at] == pair if len(known) else np.zeros(len(pair), bool)
                sums = [np.bincount(owner, uses, part.num_rows)]
                sums += [np.bincount(owner[there], uses[there] * column[at[there]], part.num_rows) for column in (best, texts)]
                cuts = np.searchsorted(owner[~there], np.arange(part.num_rows + 1)).astype(np.int32)
                others = [pa.ListArray.from_arrays(cuts, pa.array(x[~there].astype(np.int64))) for x in (pair, uses)]
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in keep), *(pa.array(x.astype(np.int64)) for x in sums), *others],
                    [*keep, "n_links", "listed_best", "listed_sum", "pairs", "uses"],
                )

    sums = StructType.fromDDL("n_links long, listed_best long, listed_sum long, pairs array<long>, uses array<long>")
    schema = StructType([*aligned.select(*keep).schema, *sums])
    found = aligned.select(*keep, *(c for c in ("a", "b", "a_sizes", "b_sizes") if c not in keep)).mapInArrow(add, schema)
    found = materialize(found.withColumn("row", F.monotonically_increasing_id()), "token-links")

    # Pairs outside the list are rare, so no pair of the join below has many rows.
    rare = found.where("size(pairs) > 0").select("row", F.inline(F.arrays_zip("pairs", "uses"))).withColumnRenamed("pairs", "pair")
    rare = rare.join(counts, "pair").groupBy("row").agg(
        F.sum(F.col("uses") * F.col("best").cast("int")).alias("rare_best"), F.sum(F.col("uses") * F.col("texts")).alias("rare_sum")
    )
    total = [(F.col(f"listed_{c}") + F.coalesce(f"rare_{c}", F.lit(0))).alias(name) for c, name in (("best", "n_best"), ("sum", "count_sum"))]
    return found.join(rare, "row", "left").select(*keep, "n_links", *total)
