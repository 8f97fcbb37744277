"""Byte-level BPE by longest matches and backtracking, with the exact merges of the rank order.

A token sequence is what BPE gives if each two neighbours are what BPE gives for their joined
bytes. So the encoder walks over the longest vocabulary matches, which Aho-Corasick finds for all
positions at once, and steps back to a shorter match only where two neighbours don't go together.
Bytes are mapped to the characters of Latin-1, one each, since the automaton reads strings.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunetap.llm.tables import rows, slices
from tunetap.llm.vocabularies import PIECE_PATTERN, ranks

#: Distinct pieces whose ids a task remembers; the memory is emptied when full.
REMEMBERED = 1_000_000

_ENCODED = pa.schema([("id", pa.int64()), ("ids", pa.binary())])


class ByteBPE:
    """Encoder and decoder for a vocabulary of token bytes and ranks."""

    def __init__(self, vocabulary: dict[bytes, int]):
        self.bytes_of = {rank: token for token, rank in vocabulary.items()}
        self.rank = {token.decode("latin-1"): rank for token, rank in vocabulary.items()}
        self.automaton = ahocorasick.Automaton()
        for token, rank in self.rank.items():
            self.automaton.add_word(token, (len(token), rank))
        self.automaton.make_automaton()
        self.text = {rank: token for token, rank in self.rank.items()}
        self.fits: dict[tuple[int, int], bool] = {}
        self.merged: dict[tuple[int, int], int] = {}
        self.halves: dict[int, tuple[int, int] | None] = {}
        for rank in sorted(self.text):
            self.halves[rank] = self._split(rank)
            if self.halves[rank]:
                self.merged[self.halves[rank]] = rank
        self.fits.clear()  # while merges were missing, some answers were too kind
        self.pieces: dict[str, bytes] = {}
        self.find = regex.compile(PIECE_PATTERN).findall

    def _split(self, rank: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes this one; None for single bytes."""
        token = self.text[rank]
        for cut in range(len(token) - 1, 0, -1):
            left, right = self.rank.get(token[:cut]), self.rank.get(token[cut:])
            if left is not None and right is not None and left < rank and right < rank and self._compatible(left, right):
                return left, right
        return None

    def _compatible(self, left: int, right: int) -> bool:
        """Would BPE leave these two neighbours apart? It would not if an earlier merge joined them at their border."""
        limit = 1 << 62
        while True:
            if self.merged.get((left, right), limit) < limit:
                return False
            if left > right:  # undo the later merge first
                limit, halves = left, self.halves[left]
                if not halves:
                    limit, halves = right + 1, self.halves[right]
                    if not halves:
                        return True
                    right = halves[0]
                else:
                    left = halves[1]
            else:
                limit, halves = right + 1, self.halves[right]
                if not halves:
                    limit, halves = left, self.halves[left]
                    if not halves:
                        return True
                    left = halves[1]
                else:
                    right = halves[0]

    def _shorter(self, text: str, start: int, length: int) -> int:
        """Length of the next shorter token at `start`; 0 if there is none."""
        for n in range(length - 1, 0, -1):
            if text[start : start + n] in self.rank:
                return n
        return 0

    def encode_piece(self, piece: str) -> list[int]:
        """Token ids of one piece, given as Latin-1 characters."""
        whole = self.rank.get(piece)
        if whole is not None:
            return [whole]
        longest = [0] * len(piece)
        for end, (n, _) in self.automaton.iter(piece):
            longest[end - n + 1] = n  # ends only grow, so the last one is the longest
        ids: list[int] = []
        starts: list[int] = []
        dead = set()  # positions from which no way leads to the end
        at, n = 0, longest[0]
        while at < len(piece):
            while n:
                token = self.rank[piece[at : at + n]]
                if at + n not in dead:
                    pair = (ids[-1], token) if ids else None
                    good = pair is None or self.fits.get(pair)
                    if good is None:
                        if len(self.fits) >= REMEMBERED:
                            self.fits.clear()
                        good = self.fits[pair] = self._compatible(*pair)
                    if good:
                        break
                n = self._shorter(piece, at, n)
            if n:
                ids.append(token)
                starts.append(at)
                at += n
                n = longest[at] if at < len(piece) else 0
            else:
                dead.add(at)
                n = self._shorter(piece, starts[-1], at - starts[-1])
                at = starts.pop()
                ids.pop()
        return ids

    def encode(self, text: str) -> bytes:
        """Token ids of a text as little-endian unsigned 32-bit integers."""
        known = self.pieces
        found = self.find(text)
        for piece in found:
            if piece not in known:
                if len(known) >= REMEMBERED:
                    known = self.pieces = {p: known[p] for p in found if p in known}
                known[piece] = array("I", self.encode_piece(piece.encode().decode("latin-1"))).tobytes()
        return b"".join([known[piece] for piece in found])

    def decode(self, ids: bytes) -> bytes:
        """The bytes of encoded ids."""
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@cache
def coder_of(ranks_path: str) -> ByteBPE:
    """One coder per Python process and vocabulary; later tasks go on with the pieces it remembers."""
    return ByteBPE(ranks(ranks_path))


def encode(docs: DataFrame, ranks_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every whole text: the id column and `ids`, little-endian unsigned 32-bit integers.

    A null text is encoded as an empty one. Each row of `docs` gives one row, whatever its id.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = coder_of(ranks_path)
        for batch in batches:
            for part in slices(batch, "text"):
                yield rows(_ENCODED, part.column("id"), [coder.encode(text or "") for text in part.column("text").to_pylist()])

    found = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).mapInArrow(run, "id long, ids binary")
    return found.withColumnRenamed("id", id_column)


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Replace column `ids` by `decoded`, the bytes that the ids stand for."""
    names = encoded.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = coder_of(ranks_path)
        for batch in batches:
            for part in slices(batch, "ids"):
                ids = part.column("ids").to_pylist()
                decoded = [coder.decode(x or b"") for x in ids]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(decoded, pa.binary())], [*names, "decoded"])

    schema = ", ".join(f"`{n}` {t}" for n, t in encoded.dtypes)
    return encoded.mapInArrow(run, f"{schema}, decoded binary")
