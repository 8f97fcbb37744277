"""Packing of tokenised texts into sequences of a fixed length, in bounded space."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunetap.llm.tables import rows, slices

_PIECES = pa.schema([
    ("id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
])

Piece = tuple[int | None, int, np.ndarray, int]  # id, start, token ids, tokens of the whole text


class Packer:
    """Best-fit packing with at most `windows` open sequences of `length` tokens.

    `add` and `finish` yield closed sequences as lists of pieces. A text is cut into whole
    sequences first; its rest goes to the open window that it fills best. If it fits in none and
    no more window may be opened, the fullest one takes as much of it as it holds and is emitted.
    At the end the open windows are merged, and what remains of the last one is cut into
    sequences whose lengths are powers of two, which need no padding.
    """

    def __init__(self, length: int, windows: int):
        self.length, self.windows = length, windows
        self.open: list[tuple[int, list[Piece]]] = []  # free tokens, pieces

    def _place(self, piece: Piece) -> Iterator[list[Piece]]:
        name, start, ids, total = piece
        while len(ids):
            fits = [i for i, (free, _) in enumerate(self.open) if free >= len(ids)]
            if fits:
                at = min(fits, key=lambda i: self.open[i][0])
            elif len(self.open) < self.windows:
                at = len(self.open)
                self.open.append((self.length, []))
            else:
                at = min(range(len(self.open)), key=lambda i: self.open[i][0])
            free, pieces = self.open[at]
            taken = min(free, len(ids))
            pieces.append((name, start, ids[:taken], total))
            self.open[at] = (free - taken, pieces)
            start, ids = start + taken, ids[taken:]
            if free == taken:
                yield self.open.pop(at)[1]

    def add(self, name: int | None, ids: np.ndarray) -> Iterator[list[Piece]]:
        whole = len(ids) - len(ids) % self.length
        for start in range(0, whole, self.length):
            yield [(name, start, ids[start : start + self.length], len(ids))]
        yield from self._place((name, whole, ids[whole:], len(ids)))

    def finish(self) -> Iterator[list[Piece]]:
        left = [piece for _, pieces in sorted(self.open, key=lambda w: w[0]) for piece in pieces]
        self.open, self.windows = [], 1
        for piece in left:
            yield from self._place(piece)
        for free, pieces in self.open:
            size = 1 << (self.length - free).bit_length()
            out: list[Piece] = []
            room = 0
            for name, start, ids, total in pieces:
                while len(ids):
                    while not room:
                        size >>= 1
                        room = size & (self.length - free)
                    taken = min(room, len(ids))
                    out.append((name, start, ids[:taken], total))
                    start, ids, room = start + taken, ids[taken:], room - taken
                    if not room:
                        yield out
                        out = []


def pack(
    docs: DataFrame, encoder: Callable[[], Callable[[str], np.ndarray]], length: int = 2048, windows: int = 32,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Pack the token ids of every text into sequences of at most `length` tokens.

    `encoder` is called once per task and returns the function from a text to its token ids
    (unsigned 32-bit). Returns one row per piece of a text: the id column, `start` and `length` in
    the text's ids, `ids` (little-endian), `doc_tokens`, `sequence_id` and `offset` in the sequence.

    Every partition packs its own rows, so nothing is shuffled. All but at most a dozen sequences of
    a partition are full. A null text counts as an empty one, rows with equal or null ids are packed
    apart, and a text without ids gives no row.
    """

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer = encoder(), Packer(length, windows)
        number, held, size = TaskContext.get().partitionId() << 40, [], 0

        def closed():
            for batch in batches:
                for part in slices(batch, "text"):
                    for name, text in zip(part.column("id").to_pylist(), part.column("text").to_pylist(), strict=True):
                        yield from packer.add(name, encode(text or ""))
            yield from packer.finish()

        for sequence in closed():
            offset = 0
            for name, start, ids, total in sequence:
                held.append((name, start, len(ids), ids.tobytes(), total, number, offset))
                offset += len(ids)
            number, size = number + 1, size + offset
            if size > 1 << 20:
                yield rows(_PIECES, *zip(*held, strict=True))
                held, size = [], 0
        if held:
            yield rows(_PIECES, *zip(*held, strict=True))

    found = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).mapInArrow(
        fill, "id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    )
    return found.withColumnRenamed("id", id_column)
