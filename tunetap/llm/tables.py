"""Intermediate tables in the folder that all executors share, and helpers for Arrow batches."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession

#: Text handled at once inside a task; bounds the numpy buffers beside it.
SLICE_BYTES = 1 << 20


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder under `spark.checkpoint.dir`, which driver and executors must share."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        held = spark.sparkContext._jsc.sc().getCheckpointDir()
        if held.isEmpty():
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = held.get()
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """Write `frame` as Parquet in the shared folder and read it back.

    Later steps start from the files, so a lost executor costs no earlier work and what a step
    decided stays decided. The folder is left to whoever owns `spark.checkpoint.dir`.
    """
    spark = frame.sparkSession
    path = shared_folder(spark, name)
    frame.write.parquet(path, compression=compression)
    return spark.read.schema(frame.schema).parquet(path)


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose `column` holds about `limit` bytes; a longer row stands alone."""
    start = size = 0
    for i, n in enumerate(pa.compute.binary_length(batch.column(column)).to_pylist()):
        if i > start and size + (n or 0) > limit:
            yield batch.slice(start, i - start)
            start, size = i, 0
        size += n or 0
    if start < batch.num_rows:
        yield batch.slice(start)


def rows(schema: pa.Schema, *columns) -> pa.RecordBatch:
    """A record batch from sequences or numpy arrays in the order of the schema."""
    return pa.RecordBatch.from_arrays(
        [c if isinstance(c, pa.Array) else pa.array(c, type=f.type) for c, f in zip(columns, schema, strict=True)],
        schema=schema,
    )


def grouped(batches, *keys: str) -> Iterator[pa.Table]:
    """Rows of one key after another, from batches sorted by `keys`; a group may span batches."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k) for k in keys]
        change = np.zeros(batch.num_rows - 1, bool)
        for c in columns:
            c = c.to_numpy(zero_copy_only=False)
            change |= c[1:] != c[:-1]
        cuts = [0, *(np.flatnonzero(change) + 1).tolist(), batch.num_rows]
        if held and last != [c[0].as_py() for c in columns]:
            yield pa.Table.from_batches(held)
            held = []
        for a, b in zip(cuts[:-2], cuts[1:-1], strict=True):
            yield pa.Table.from_batches([*held, batch.slice(a, b - a)])
            held = []
        held.append(batch.slice(cuts[-2]))
        last = [c[-1].as_py() for c in columns]
    if held:
        yield pa.Table.from_batches(held)


def arrays(column: pa.ChunkedArray | pa.Array, kind=np.uint64) -> list[np.ndarray]:
    """The numpy arrays that a binary column holds, without copying them."""
    return [np.frombuffer(x.as_buffer(), kind) for x in column]


def whole_groups(batches, key: str) -> Iterator[pa.Table]:
    """Batches sorted by `key`, cut so that no group of equal keys spans two tables."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))  # the last group may go on in the next batch
        if cut or (held and held[-1].column(key)[0].as_py() != keys[0]):
            table = pa.Table.from_batches([*held, batch.slice(0, cut)])
            if table.num_rows:
                yield table
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)
