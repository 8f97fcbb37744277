"""Token counts under a unigram tokenizer, by dynamic programming over a trie of the distinct words.

The best segmentation of a word extends that of its beginnings. So the distinct words of a batch are
put in order, which is a walk over their trie: what two neighbours begin with alike keeps its scores,
and only the rest is computed. Each word's end holds the number of its tokens.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunetap.llm.tables import rows, slices

#: Distinct words whose counts a task remembers; the memory is emptied when full.
REMEMBERED = 1_000_000
#: What marks the start of a word in the vocabulary.
MARK = "▁"

_TOKENS = pa.schema([("id", pa.int64()), ("n_words", pa.int64()), ("n_tokens", pa.int64())])


@cache
def piece_scores(model_path: str) -> tuple[dict[str, float], float]:
    """Log probabilities of a vocabulary's pieces, and of a byte that stands for a part of a character.

    The pieces are listed from the most to the least frequent, and by Zipf's law the k-th has a
    probability in proportion to 1 / k. Bytes rank last.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    size = model.get_piece_size()
    plain = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    plain.sort(key=model.get_score, reverse=True)
    total = math.log(sum(1 / k for k in range(1, size + 1)))
    return {model.id_to_piece(i): -math.log(k) - total for k, i in enumerate(plain, 1)}, -math.log(size) - total


def trie_counts(distinct: list[str], pieces: dict[str, float], byte: float) -> dict[str, int]:
    """The number of tokens in the likeliest segmentation of each word; of equally likely ones, the one whose last piece is longest."""
    longest = max(map(len, pieces), default=1)
    best, count, before = [0.0], [0], ""
    out = {}
    for word in sorted(distinct):
        path = MARK + word
        shared = 0
        for a, b in zip(path, before, strict=False):
            if a != b:
                break
            shared += 1
        del best[shared + 1 :], count[shared + 1 :]
        for end in range(shared + 1, len(path) + 1):
            size = len(path[end - 1].encode())
            top, tokens = best[end - 1] + size * byte, count[end - 1] + size
            for start in range(end - 1, max(-1, end - longest - 1), -1):
                score = pieces.get(path[start:end])
                if score is not None and score + best[start] >= top:
                    top, tokens = score + best[start], count[start] + 1
            best.append(top)
            count.append(tokens)
        before = path
        out[word] = count[-1]
    return out


@cache
def _remembered(model_path: str) -> dict[str, int]:
    return {}


def token_counts(docs: DataFrame, model_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Count the words and unigram tokens of every whole text: the id column, `n_words`, `n_tokens`.

    Words are separated by ASCII white space, which gives no tokens of its own. A null or empty text
    has none. Each row of `docs` gives one row, whatever its id.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, byte = piece_scores(model_path)
        known = _remembered(model_path)
        for batch in batches:
            for part in slices(batch, "text", 16 << 20):
                # Encoded text, since bytes split at ASCII white space alone.
                texts = [(t or "").encode().split() for t in part.column("text").to_pylist()]
                new = set(chain.from_iterable(texts)).difference(known)
                if len(known) + len(new) > REMEMBERED:
                    known.clear()
                    new = set(chain.from_iterable(texts))
                known.update((w.encode(), n) for w, n in trie_counts([w.decode() for w in new], pieces, byte).items())
                yield rows(_TOKENS, part.column("id"), [len(t) for t in texts], [sum(map(known.__getitem__, t)) for t in texts])

    found = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).mapInArrow(run, "id long, n_words long, n_tokens long")
    return found.withColumnRenamed("id", id_column)
