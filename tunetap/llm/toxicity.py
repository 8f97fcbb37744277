"""Toxicity of texts from a weighted lexicon, matched by Aho-Corasick.

Texts are folded first, so that look-alike letters, digits that stand for letters and invisible
characters don't hide a word. The lexicon holds word beginnings and whole words with weights, and
phrases in which they are harmless. Weights, phrases and the final curve are learned from a
bounded number of labelled texts.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunetap.llm import words
from tunetap.llm.tables import rows, slices

#: Cyrillic and Greek letters that look like Latin ones.
LOOK_ALIKES = {
    "а": "a", "в": "b", "с": "c", "ԁ": "d", "е": "e", "һ": "h", "і": "i", "ј": "j", "к": "k", "м": "m", "о": "o",
    "р": "p", "ѕ": "s", "т": "t", "у": "y", "х": "x", "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o",
    "ρ": "p", "τ": "t", "υ": "u", "χ": "x", "ı": "i",
}
#: Digits and signs that stand for letters. L and I share a sign, so both fold to I.
STAND_INS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "l": "i"}
#: Lengths of the word beginnings that can enter the lexicon.
STEMS = range(4, 9)

_MEASURES = pa.schema([("score", pa.float64()), ("weight", pa.float64()), ("n_hits", pa.int64()), ("n_words", pa.int64())])
_WORDS = pa.schema([("feature", pa.string()), ("toxic", pa.int64()), ("clean", pa.int64())])


class _Folds(dict):
    """What each character becomes, worked out where it is first met; an empty string drops it."""

    def __missing__(self, code: int) -> str:
        c = chr(code)
        plain = unicodedata.normalize("NFKC", c)
        if unicodedata.category(c) in ("Cf", "Mn", "Me"):
            folded = ""
        elif c in STAND_INS or unicodedata.category(c)[0] in "LN" or (len(plain) == 1 and plain.isalnum()):
            parts = [LOOK_ALIKES.get(p, p) for p in plain.lower() if unicodedata.category(p) != "Mn"]
            folded = "".join(STAND_INS.get(p, p) for p in parts)
        else:
            folded = " "
        self[code] = folded
        return folded


class _Bare(dict):
    """The folded letter below the accents of each character; characters without accents stay."""

    def __missing__(self, code: int) -> str:
        base, *marks = unicodedata.normalize("NFD", chr(code))
        found = LOOK_ALIKES.get(base, base)
        self[code] = STAND_INS.get(found, found) if marks and all(unicodedata.category(m) == "Mn" for m in marks) else chr(code)
        return self[code]


_FOLDS, _BARE = _Folds(), _Bare()


def fold(text: str) -> str:
    """Lower case; look-alikes, styled letters and stand-ins as Latin letters, all else but letters and digits as a space."""
    return f" {unicodedata.normalize('NFC', text).translate(_FOLDS)} "


@dataclass
class Lexicon:
    """Weights of folded terms (a leading space is the start of a word, a trailing one its end),
    phrases that excuse a term inside them, and the curve from hits to a score."""

    weights: dict[str, float]
    exceptions: list[str] = field(default_factory=list)
    curve: tuple[float, float, float] = (-4.0, 3.0, 0.5)

    @cached_property
    def automaton(self) -> ahocorasick.Automaton | None:
        """The matcher of all terms and phrases, built where it is first used."""
        found = ahocorasick.Automaton()
        for term, weight in self.weights.items():
            found.add_word(term, (len(term), weight))
        for phrase in self.exceptions:
            found.add_word(phrase, (len(phrase), None))
        if not len(found):
            return None
        found.make_automaton()
        return found

    def score(self, text: str | None) -> tuple[float, float, int, int]:
        """Score of a text, summed weight of its hits, their number, and its words."""
        found = hits(self.automaton, fold(text)) if text else []
        count = len(text.split()) if text else 0
        weight = sum(h[2] for h in found)
        base, total, dense = self.curve
        signals = total * math.log1p(weight) + dense * math.log1p(100 * weight / max(count, 1))
        return 1 / (1 + math.exp(-base - signals)), weight, len(found), count


def hits(automaton: ahocorasick.Automaton | None, folded: str) -> list[tuple[int, int, float]]:
    """Start, end and weight of each lexicon term in a folded text that no exception phrase covers.

    Terms are found as they are and below accents, each place once: accents tell words apart, but
    they must not hide one.
    """
    forms = {folded, folded.translate(_BARE)} if automaton else ()
    found = {(end + 1 - n, end + 1, weight) for form in forms for end, (n, weight) in automaton.iter(form)}
    # From the last end to the first, a term is covered if a phrase met so far starts no later.
    kept, covered = [], len(folded)
    for start, end, weight in sorted(found, key=lambda h: (-h[1], h[2] is not None, h[0])):
        if weight is None:
            covered = min(covered, start)
        elif start < covered:
            kept.append((start, end, weight))
    return kept[::-1]


def _signals(weight, count):
    """The two inputs of the curve: the summed weight, and the same per 100 words."""
    return np.log1p(weight), np.log1p(100 * np.asarray(weight) / np.maximum(count, 1))


def _counted(docs: DataFrame, features) -> DataFrame:
    """In how many toxic and clean texts each feature occurs; `features(text)` gives a text's own."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = {0: Counter(), 1: Counter()}
        for part in (part for batch in batches for part in slices(batch, "text")):
            for text, toxic in zip(part.column("text").to_pylist(), part.column("toxic").to_pylist(), strict=True):
                seen[toxic].update(features(fold(text)))
        names = list(seen[0] | seen[1])
        yield rows(_WORDS, names, [seen[1][n] for n in names], [seen[0][n] for n in names])

    counts = docs.mapInArrow(count, "feature string, toxic long, clean long")
    return counts.groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def _stems(folded: str) -> set[str]:
    found = set(folded.split())
    return {f" {w[:n]}" for w in found for n in STEMS if len(w) >= n} | {f" {w} " for w in found}


def learn(labelled: DataFrame, support: float = 0.01, least: int = 4) -> Lexicon:
    """Learn a lexicon from `labelled` (text, toxic 0 or 1), a table of bounded size.

    A term needs `least` toxic texts and the share `support` of them. Its weight is the logarithm
    of how much more often toxic texts hold it than clean ones. Near copies of a text count once:
    of texts with the same smallest window of five words only one is read.
    """

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = words.split(part.column("text"))
                grams = words.windows(found.hashes(), 5)
                marks = [int(grams[a:b].min() >> np.uint64(1)) if b > a else 0 for a, b in zip(found.first[:-1], np.minimum(found.first[1:], len(grams)), strict=True)]
                yield pa.RecordBatch.from_arrays([part.column("text"), part.column("toxic"), pa.array(marks, pa.int64())], ["text", "toxic", "mark"])

    texts = labelled.where("text is not null and toxic in (0, 1)").select("text", F.col("toxic").cast("int").alias("toxic"))
    texts = texts.mapInArrow(mark, "text string, toxic int, mark long").dropDuplicates(["toxic", "mark"]).drop("mark").checkpoint()
    sizes = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    bad, good = sizes.get(1, 0), sizes.get(0, 0)
    if not bad or not good:
        return Lexicon({})
    odds = F.log((F.col("toxic") + 0.5) / (bad + 1.0)) - F.log((F.col("clean") + 0.5) / (good + 1.0))
    known = _counted(texts, _stems).where(F.col("toxic") >= max(least, support * bad)).withColumn("weight", odds).where("weight > 3")
    weights: dict[str, float] = {}
    covered = {r["feature"]: (r["toxic"], r["weight"]) for r in known.orderBy(F.desc("weight"), "feature").limit(20_000).collect()}
    for term in sorted(covered, key=len):  # the shortest beginning that is as telling as a longer one stands for it
        above = max((weights[term[:n]] for n in range(STEMS[0] + 1, len(term)) if term[:n] in weights), default=0.0)
        if covered[term][1] > above + 1:
            weights[term] = covered[term][1]

    terms = Lexicon(weights)

    def phrases(folded: str) -> set[str]:
        found = set()
        flat = " " + " ".join(folded.split()) + " "
        for a, b, _ in hits(terms.automaton, flat):
            end = flat.index(" ", b - 1) if b < len(flat) else len(flat) - 1
            before, after = flat.rfind(" ", 0, a), flat.find(" ", end + 1)
            found |= {flat[before : end + 1]} if before >= 0 and a else set()
            found |= {flat[a : after + 1]} if after > 0 else set()
        return found

    harmless = _counted(texts, phrases).where(f"clean >= {least} and clean > 20 * toxic").orderBy(F.desc("clean"), "feature").limit(5_000)
    lexicon = Lexicon(weights, [r["feature"] for r in harmless.collect()])
    seen = _measured(texts, lexicon).select("toxic", "weight", "n_words").toPandas()
    lexicon.curve = _curve(*_signals(seen["weight"], seen["n_words"]), seen["toxic"].to_numpy(float))
    return lexicon


def _curve(total, dense, toxic) -> tuple[float, float, float]:
    """Logistic regression by Newton steps with a little shrinkage."""
    x = np.stack([np.ones(len(toxic)), total, dense], axis=1)
    w = np.zeros(3)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - toxic) + 0.05 * w
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(3), slope)
    return tuple(w.tolist())


def _measured(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """`docs` without the text, with its `score`, `weight`, the summed weight of its hits, `n_hits` and `n_words`."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch, "text")):
            kept = [n for n in part.schema.names if n != "text"]
            found = rows(_MEASURES, *zip(*map(lexicon.score, part.column("text").to_pylist()), strict=True))
            yield pa.RecordBatch.from_arrays([*(part.column(n) for n in kept), *found.columns], [*kept, *_MEASURES.names])

    schema = ", ".join(f"`{n}` {t}" for n, t in docs.dtypes if n != "text")
    return docs.mapInArrow(measure, f"{schema}, score double, weight double, n_hits long, n_words long")


def toxicity(docs: DataFrame, lexicon: Lexicon, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every text: the id column, `score` from 0 to 1, `n_hits` and `n_words`.

    The score rises with the summed weight of the lexicon terms in the whole text, and with that
    sum per 100 words. A null or empty text scores like one without hits. Row order, repeated ids
    and null ids make no difference: each row of `docs` gives one row.
    """
    found = _measured(docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")), lexicon)
    return found.select(F.col("id").alias(id_column), "score", "n_hits", "n_words")


def toxic_rows_removed(docs: DataFrame, lexicon: Lexicon, limit: float, text_column: str = "text") -> DataFrame:
    """The rows of `docs`, unchanged, whose text scores below `limit`.

    A null or empty text has no hits and stays; repeated rows are judged each for itself.
    """

    def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch, text_column)):
            kept = [lexicon.score(text)[0] < limit for text in part.column(text_column).to_pylist()]
            yield part.filter(pa.array(kept, pa.bool_()))

    return docs.mapInArrow(sift, docs.schema)


def labelled_texts(docs: DataFrame, labels: DataFrame, bound: int = 20_000) -> DataFrame:
    """Texts with their label (text, toxic) for at most `bound` ids, spread evenly by a hash of the id."""
    some = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    some = some.orderBy(F.xxhash64("doc_id"), "doc_id").limit(bound)
    return docs.select("doc_id", "text").join(F.broadcast(some), "doc_id").select("text", "toxic")
