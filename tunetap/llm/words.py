"""Words of many texts at once: positions and 64-bit hashes by numpy, without a Python loop per word.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return. Hashes are rolling polynomials over a fixed random table, so equal words have equal hashes
in every task, and different words share one with a chance of about 2**-64.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_TABLE = np.random.default_rng(20_260_504).integers(1, 2**63, 256, dtype=np.uint64)
_LOWER = _TABLE.copy()
_LOWER[65:91] = _TABLE[97:123]
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every bit depends on all others."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _power(base: int, n: int) -> np.ndarray:
    held = _powers.get(base)
    if held is None or len(held) < n:
        size = 1 << max(16, (n - 1).bit_length())
        held = np.ones(size, np.uint64)
        done = 1
        while done < size:
            held[done : 2 * done] = held[:done] * np.uint64(pow(base, done, 2**64))
            done *= 2
        _powers[base] = held
    return held[:n]


def span_hashes(raw: np.ndarray, start: np.ndarray, end: np.ndarray, lower: bool = False) -> np.ndarray:
    """A hash of the bytes from each `start` to its `end`; with `lower`, A-Z count as a-z."""
    n = len(raw)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum((_LOWER if lower else _TABLE)[raw] * _power(_BASE, n), out=total[1:])
    return mix((total[end] - total[start]) * _power(pow(_BASE, -1, 2**64), n + 1)[start])


@dataclass
class Words:
    """Words of a column of texts: `start` and `end` are byte positions in `raw`; those of text i
    are the words `first[i]` to `first[i + 1]`, its bytes `offsets[i]` to `offsets[i + 1]`."""

    raw: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def hashes(self, lower: bool = True) -> np.ndarray:
        """One hash per word; with `lower`, A-Z count as a-z."""
        return span_hashes(self.raw, self.start, self.end, lower)


def split(texts: pa.Array) -> Words:
    """Find the words of every text; null counts as empty."""
    texts = texts.cast(pa.large_string())
    texts = pa.compute.fill_null(texts, "") if texts.null_count else texts
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.empty(0, np.uint8)
    offsets = offsets - offsets[0]
    word = ~_SPACE[raw]
    begins, ends = word.copy(), word.copy()
    begins[1:] &= ~word[:-1]
    ends[:-1] &= ~word[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(raw))]
    begins[cuts] = word[cuts]
    ends[cuts - 1] = word[cuts - 1]
    start = np.flatnonzero(begins)
    return Words(raw, offsets, start, np.flatnonzero(ends) + 1, np.searchsorted(start, offsets))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each window of `size` consecutive words; the order of the words counts."""
    n = max(0, len(hashes) - size + 1)
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out = out * np.uint64(_BASE) + hashes[i : i + n]
    return mix(out)
