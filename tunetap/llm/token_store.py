"""Token ids of many texts in flat binary files, found by key in constant time.

Texts are ordered by key and dealt over shards. A shard holds nothing but ids, one text after
another, and behind them where each text ends. Indexes map keys to places in the shards: a minimal
perfect hash gives every key of an index a slot of its own without storing the key, and a
fingerprint in the slot tells keys of the store from others.

    <folder>/ids/*.ids        ids, then one 64-bit end per text
    <folder>/keys/*.mph       indexes, each over the keys whose hashes fall in its part
    <folder>/shards, parts    Parquet tables of the files that belong to the store
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetap.llm.tables import rows, slices, whole_groups
from tunetap.llm.words import mix

#: Keys per index, which one task holds while it builds or searches it.
INDEX_KEYS = 1 << 20

_PLACES = np.dtype([("fingerprint", "<u4"), ("shard", "<u4"), ("place", "<u4"), ("copies", "<u4")])
_STORED = pa.schema([
    ("hash", pa.int64()), ("shard", pa.int64()), ("place", pa.int64()), ("copies", pa.int64()),
    ("path", pa.string()), ("tokens", pa.int64()),
])
_FILES = pa.schema([("part", pa.int64()), ("path", pa.string())])


@dataclass
class PerfectHash:
    """A minimal perfect hash over distinct 64-bit values, in about four bits a value.

    Each level is a bit map twice as large as the number of values that reach it. A value that meets
    no other one at its bit stays there; the rest go on to the next level. A value's slot is the
    number of bits set before its own.
    """

    sizes: np.ndarray
    bits: np.ndarray
    before: np.ndarray

    @staticmethod
    def _places(values: np.ndarray, level: int, size: int) -> np.ndarray:
        return mix(values + np.uint64(level * 0x9E3779B97F4A7C15 % 2**64)) % np.uint64(size)

    @classmethod
    def build(cls, values: np.ndarray) -> PerfectHash:
        sizes, maps = [], []
        while len(values):
            size = 64 * (len(values) // 32 + 1)
            at = cls._places(values, len(sizes), size)
            alone = np.bincount(at.astype(np.int64), minlength=size) == 1
            sizes.append(size)
            maps.append(np.packbits(alone, bitorder="little").view("<u8"))
            values = values[~alone[at]]
        bits = np.concatenate([np.empty(0, "<u8"), *maps])
        return cls(np.array(sizes, "<u8"), bits, (np.cumsum(np.bitwise_count(bits), dtype="<u4") - np.bitwise_count(bits)).astype("<u4"))

    def slots(self, values: np.ndarray) -> np.ndarray:
        """The slot of each value; values that were not built in have any slot or -1."""
        out = np.full(len(values), -1)
        left, first = np.arange(len(values)), 0
        for level, size in enumerate(self.sizes.tolist()):
            at = self._places(values[left], level, size)
            word, bit = first + (at >> np.uint64(6)).astype(np.int64), at & np.uint64(63)
            here = (self.bits[word] >> bit & np.uint64(1)).astype(bool)
            below = self.bits[word] & ((np.uint64(1) << bit) - np.uint64(1))
            out[left[here]] = (self.before[word] + np.bitwise_count(below))[here]
            left, first = left[~here], first + size // 64
        return out


def fingerprints(values: np.ndarray) -> np.ndarray:
    """32 bits of each value that its slot doesn't depend on."""
    return (mix(~values) >> np.uint64(32)).astype("<u4")


def _new_file(folder: str, kind: str, number: int) -> tuple[fs.FileSystem, str, str]:
    """A file that no other attempt at the same task writes: its file system, path there and full path."""
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(f"{path}/{kind}", recursive=True)
    name = f"{kind}/{number:06d}-{uuid.uuid4().hex[:8]}.{'mph' if kind == 'keys' else 'ids'}"
    return store, f"{path}/{name}", f"{folder}/{name}"


@dataclass
class TokenStore:
    """A store in `folder`; `key_type` is the Spark type of its keys."""

    spark: SparkSession
    folder: str

    def shards(self) -> DataFrame:
        """shard, path, texts, tokens and `start`, the number of ids in all shards before it."""
        return self.spark.read.parquet(f"{self.folder}/shards")

    def find(self, keys: DataFrame, key_column: str) -> DataFrame:
        """Ids of the texts stored under the keys in `key_column`.

        Returns the key column, `start` (ids of all texts before it), `n_tokens` and `ids`
        (little-endian unsigned 32-bit). A key that was stored several times gives a row for each
        text, one that was not stored none, and a null finds the texts without a key. Keys other than
        whole numbers are told apart by 64-bit hashes, and of 2**32 keys that are not in the store
        about one is taken for another.
        """
        files = {r["part"]: r["path"] for r in self.spark.read.parquet(f"{self.folder}/parts").collect()}
        shards = {r["shard"]: (r["path"], r["start"], r["width"]) for r in self.shards().collect()}
        parts = max(len(files), 1)
        asked = keys.select(F.col(key_column).alias("key"), F.xxhash64(key_column).alias("hash"))
        asked = asked.withColumn("part", F.pmod("hash", F.lit(parts)))
        key_type = asked.schema["key"].dataType.simpleString()

        def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held, index, entries = None, None, None
            for batch in batches:
                part = batch.column("part").to_numpy()
                cuts = np.flatnonzero(np.diff(part)) + 1
                for a, b in zip([0, *cuts], [*cuts, len(part)], strict=True):
                    if a == b or part[a] not in files:
                        continue
                    if part[a] != held:
                        held, (index, entries) = part[a], _read_index(files[part[a]])
                    some = batch.slice(a, b - a)
                    values = some.column("hash").to_numpy().view(np.uint64)
                    slot = index.slots(values)
                    there = np.flatnonzero((slot >= 0) & (entries["fingerprint"][slot] == fingerprints(values)))
                    found = entries[slot[there]]
                    yield pa.RecordBatch.from_arrays(
                        [some.column("key").take(pa.array(there)), *(pa.array(found[c].astype(np.int64)) for c in ("shard", "place", "copies"))],
                        ["key", "shard", "place", "copies"],
                    )

        def ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held = None
            for batch in batches:
                out, size = [], 0
                numbers = zip(*(batch.column(c).to_pylist() for c in ("shard", "place", "copies")), strict=True)
                for row, (shard, place, copies) in enumerate(numbers):
                    if shard != held:
                        held, (path, base, width) = shard, shards[shard]
                        source, ends = _open_shard(path, width)
                    for at in range(place, place + copies):
                        begin, end = int(ends[at]), int(ends[at + 1])
                        source.seek(begin * width)
                        stored = np.frombuffer(source.read((end - begin) * width), f"<u{width}")
                        out.append((row, base + begin, len(stored), stored.astype("<u4").tobytes()))
                        size += len(out[-1][3])
                        if size > 4 << 20:
                            yield _found(batch, out)
                            out, size = [], 0
                if out:
                    yield _found(batch, out)

        by_part = asked.repartition(parts, "part").sortWithinPartitions("part")
        placed = by_part.mapInArrow(places, f"key {key_type}, shard long, place long, copies long")
        by_shard = placed.repartition(max(len(shards), 1), "shard").sortWithinPartitions("shard", "place")
        found = by_shard.mapInArrow(ids, f"key {key_type}, start long, n_tokens long, ids binary")
        return found.withColumnRenamed("key", key_column)


def _found(batch: pa.RecordBatch, out: list) -> pa.RecordBatch:
    row, start, n, ids = zip(*out, strict=True)
    return pa.RecordBatch.from_arrays(
        [batch.column("key").take(pa.array(row)), pa.array(start), pa.array(n), pa.array(ids, pa.binary())], ["key", "start", "n_tokens", "ids"]
    )


def _open_shard(path: str, width: int) -> tuple[io.BufferedReader, np.ndarray]:
    """A shard's ids as a stream, and where each text begins, with the end of the last one."""
    store, inner = fs.FileSystem.from_uri(path)
    source = io.BufferedReader(store.open_input_file(inner), 1 << 20)
    source.seek(-8, io.SEEK_END)
    texts = int.from_bytes(source.read(8), "little")
    source.seek(-8 * (texts + 1), io.SEEK_END)
    return source, np.concatenate(([0], np.frombuffer(source.read(8 * texts), "<i8")))


def _read_index(path: str) -> tuple[PerfectHash, np.ndarray]:
    store, inner = fs.FileSystem.from_uri(path)
    with store.open_input_stream(inner) as source:
        levels, words, keys = np.frombuffer(source.read(24), "<u8").tolist()
        kinds = (("<u8", levels), ("<u8", words), ("<u4", words), (_PLACES, keys))
        *index, entries = (np.frombuffer(source.read(n * np.dtype(kind).itemsize), kind) for kind, n in kinds)
    return PerfectHash(*index), entries


def write_store(
    texts: DataFrame, encoder: Callable[[], Callable[[list[bytes]], list[bytes]]], folder: str, ids_below: int = 1 << 32,
    key_column: str = "doc_id", text_column: str = "text",
) -> TokenStore:
    """Encode every text and write the ids into `folder`, a new one that all executors share, in ascending order of keys.

    `encoder` is called once per task and returns the function from texts in UTF-8 to their token
    ids (little-endian unsigned 32-bit), all less than `ids_below`. A null text is an empty one. Texts
    with equal keys are stored one after another; those without a key come first. Other columns are
    ignored. A task that is run again writes a new file, and only files of finished tasks are listed.
    """
    spark, width = texts.sparkSession, 2 if ids_below <= 1 << 16 else 4

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, shard, out = encoder(), TaskContext.get().partitionId(), None
        ends, tokens, last = [], 0, None  # `last` is the key seen last: hash, place, copies
        for batch in batches:
            for part in slices(batch, "text"):
                done = []
                for value, ids in zip(part.column("hash").to_pylist(), encode(part.column("text").to_pylist()), strict=True):
                    if out is None:
                        store, inner, path = _new_file(folder, "ids", shard)
                        out = store.open_output_stream(inner)
                    out.write(ids if width == 4 else np.frombuffer(ids, "<u4").astype("<u2").tobytes())
                    if last and last[0] == value:
                        last[2] += 1
                    else:
                        done += [last] if last else []
                        last = [value, len(ends), 1]
                    tokens += len(ids) // 4
                    ends.append(tokens)
                if done:
                    value, place, copies = zip(*done, strict=True)
                    yield rows(_STORED, value, [shard] * len(done), place, copies, pa.nulls(len(done), pa.string()), pa.nulls(len(done), pa.int64()))
        if out is not None:
            out.write(np.array([*ends, len(ends)], "<i8").tobytes())
            out.close()
            yield rows(_STORED, [last[0], None], [shard] * 2, [last[1], None], [last[2], len(ends)], [None, path], [None, tokens])

    ordered = texts.select(
        F.col(key_column).alias("key"), F.encode(F.coalesce(F.col(text_column), F.lit("")), "UTF-8").alias("text")
    ).repartitionByRange("key").sortWithinPartitions("key", "text")
    stored = ordered.select(F.xxhash64("key").alias("hash"), "text").mapInArrow(
        write, "hash long, shard long, place long, copies long, path string, tokens long"
    )
    stored.write.parquet(f"{folder}/stored")
    stored = spark.read.schema(stored.schema).parquet(f"{folder}/stored")

    # One row per shard: few enough to be added up in one place.
    shards, start = [], 0
    for r in stored.where("path is not null").orderBy("shard").collect():
        shards.append((r["shard"], r["path"], r["copies"], r["tokens"], start, width))
        start += r["tokens"]
    spark.createDataFrame(shards, "shard long, path string, texts long, tokens long, start long, width int").write.parquet(f"{folder}/shards")
    keys = stored.where("path is null")
    _write_indexes(keys, folder, -(-keys.count() // INDEX_KEYS))
    return TokenStore(spark, folder)


def _write_indexes(keys: DataFrame, folder: str, parts: int) -> None:
    """Build the index of every part and list them in the store's table of parts."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "part"):
            part = table.column("part").to_numpy()
            for number in np.unique(part):
                values, shard, place, copies = (table.column(c).to_numpy()[part == number] for c in ("hash", "shard", "place", "copies"))
                values = values.view(np.uint64)
                if len(np.unique(values)) < len(values):
                    raise ValueError("two keys have the same 64-bit hash; store the texts under whole numbers")
                index, entries = PerfectHash.build(values), np.empty(len(values), _PLACES)
                slot = index.slots(values)
                for name, column in zip(_PLACES.names, (fingerprints(values), shard, place, copies), strict=True):
                    entries[name][slot] = column
                store, inner, path = _new_file(folder, "keys", number)
                with store.open_output_stream(inner) as out:
                    out.write(np.array([len(index.sizes), len(index.bits), len(entries)], "<u8").tobytes())
                    for column in (index.sizes, index.bits, index.before, entries):
                        out.write(column.tobytes())
                yield rows(_FILES, [number], [path])

    dealt = keys.withColumn("part", F.pmod("hash", F.lit(max(parts, 1)))).drop("path", "tokens")
    dealt = dealt.repartition(max(parts, 1), "part").sortWithinPartitions("part")
    dealt.mapInArrow(build, "part long, path string").write.parquet(f"{folder}/parts")
