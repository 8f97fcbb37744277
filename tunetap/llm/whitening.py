"""Whitening of vectors by the principal components of their covariance.

The covariance is summed up where the vectors lie. Its eigenvectors are computed in single precision
and corrected in double precision by matrix products alone (Ogita and Aishima): each turn measures how
far the vectors are from being orthonormal and from making the matrix diagonal, and removes both errors
at once. Eigenvalues that lie too close together for that are solved again within their own subspace.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Turns of correction; the error of each is about the square of the one before.
TURNS = 12
#: Components with a smaller share of the variance are rounding errors of a direction without any.
LEAST_SHARE = 1e-12


def refined_eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and its eigenvectors as columns, to double precision."""
    size = np.abs(matrix).max(initial=0.0)
    if not size:
        return np.zeros(len(matrix)), np.eye(len(matrix))
    a = matrix / size
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.float64)
    for _ in range(TURNS):
        off, product = (m / 2 + m.T / 2 for m in (np.eye(len(a)) - x.T @ x, x.T @ a @ x))  # exactly symmetric, or small gaps spoil the angles
        values = np.diag(product) / (1 - np.diag(off))
        near = 2 * (np.linalg.norm(product - np.diag(values), 2) + np.linalg.norm(a, 2) * np.linalg.norm(off, 2))
        gap = values - values[:, None]
        apart = np.abs(gap) > near
        change = np.where(apart, (product + values * off) / np.where(apart, gap, 1), off / 2)
        x = x + x @ change
        if np.abs(change).max() < 1e-15 * len(a):
            break
        x = _solve_clusters(a, x, near)
    x = x + x @ (np.eye(len(a)) - x.T @ x) / 2  # what the last turn left of not being orthonormal
    values = np.einsum("ij,ij->j", x, a @ x)
    order = np.argsort(-values, kind="stable")
    return values[order] * size, x[:, order]


def _solve_clusters(a: np.ndarray, x: np.ndarray, near: float) -> np.ndarray:
    """Turn the eigenvectors of eigenvalues that are up to `near` apart so that they make `a` diagonal."""
    values = np.einsum("ij,ij->j", x, a @ x)
    order = np.argsort(values)
    x = x.copy()
    for some in np.split(order, np.flatnonzero(np.diff(values[order]) > near) + 1):
        if len(some) > 1:
            basis = np.linalg.qr(x[:, some])[0]
            centre = values[some].mean()
            inner = basis.T @ (a @ basis - centre * basis)  # small numbers, so that small gaps show
            x[:, some] = basis @ np.linalg.eigh((inner + inner.T) / 2)[1]
    return x


@dataclass
class Whitening:
    """What a set of vectors is whitened by: `count` vectors with the per-dimension `sums`, and the
    `variances` along the `axes` (columns), falling; `total` is the variance in all directions."""

    count: int
    sums: np.ndarray
    variances: np.ndarray
    axes: np.ndarray
    total: float
    covariance: np.ndarray

    def distance_from_white(self) -> float:
        """The largest absolute difference between the vectors' covariance and the identity; 0 without vectors."""
        return float(np.abs(self.covariance - np.eye(len(self.covariance))).max(initial=0.0))


def usable(vector: str) -> Column:
    """Whether a vector is there and holds finite numbers only."""
    return F.coalesce(F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False))), F.lit(False)) & (F.size(vector) > 0)


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length as rows, in the precision they are stored in."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _sums(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """How many vectors have the most frequent length (the greatest of several), and their sums.

    Sums of whole numbers are exact.
    """
    kind = vectors.schema["vector"].dataType.elementType.simpleString()
    kind = "long" if kind in ("tinyint", "smallint", "int", "bigint") else "double"

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {}
        for batch in batches:
            column = batch.column("vector")
            lengths = pa.compute.list_value_length(column)
            for size in pa.compute.unique(lengths).to_pylist():
                x = _matrix(column.filter(pa.compute.equal(lengths, size)))
                have = held.setdefault(size, [0, 0])
                have[0] += len(x)
                have[1] = have[1] + x.sum(0, dtype=np.int64 if kind == "long" else np.float64)
        for size, (n, total) in held.items():
            yield pa.RecordBatch.from_arrays([pa.array([size] * size), pa.array(range(size)), pa.array([n] * size), pa.array(total)], ["size", "i", "n", "total"])

    found = vectors.select("vector").mapInArrow(add, f"size long, i long, n long, total {kind}")
    by_size = found.groupBy("size", "i").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).toPandas()
    if not len(by_size):
        return 0, np.zeros(0)
    n, size = max(zip(by_size["n"], by_size["size"], strict=True))
    return int(n), by_size[by_size["size"] == size].sort_values("i")["total"].to_numpy()


def covariance(vectors: DataFrame, count: int, sums: np.ndarray) -> np.ndarray:
    """The covariance, divided by `count`, of the vectors in column `vector`, each centred before it is multiplied."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            x = (_matrix(batch.column("vector")) * count - sums) / count
            total = total + x.T @ x
        if np.ndim(total):
            yield _rows_of(range(len(total)), total)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, line in zip(batch.column("i").to_pylist(), _matrix(batch.column("line")), strict=True):
                held[i] = held.get(i, 0) + line
        if held:
            yield _rows_of(held, np.array(list(held.values())))

    schema = "i int, line array<double>"
    lines = vectors.select("vector").mapInArrow(multiply, schema).repartition("i").mapInArrow(add, schema)
    found = dict(lines.collect())  # one row per dimension
    return np.array([found[i] for i in range(len(sums))]) / count


def _rows_of(numbers, matrix: np.ndarray) -> pa.RecordBatch:
    lines = pa.ListArray.from_arrays(np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32), matrix.ravel())
    return pa.RecordBatch.from_arrays([pa.array(numbers, pa.int32()), lines], ["i", "line"])


def fit(vectors: DataFrame, components: int | None = None, vector_column: str = "embedding") -> Whitening:
    """Find the `components` directions in which all usable vectors vary most (all directions by default).

    Vectors that are null or empty, or that hold null or non-finite numbers, are left out; so are those
    whose length is not the most frequent one. Directions without variance are no components, so
    equal vectors, a single one or none at all have no component.
    """
    found = vectors.where(usable(vector_column)).select(F.col(vector_column).alias("vector"))
    count, sums = _sums(found)
    if not count:
        return Whitening(0, sums, np.zeros(0), np.zeros((0, 0)), 0.0, np.zeros((0, 0)))
    matrix = covariance(found.where(F.size("vector") == len(sums)), count, sums)
    total = float(np.trace(matrix))
    values, axes = refined_eigenvectors(matrix)
    wanted = np.flatnonzero(values > LEAST_SHARE * total)[:components]
    return Whitening(count, sums, values[wanted], axes[:, wanted], total, matrix)


def whiten(vectors: DataFrame, by: Whitening, vector_column: str = "embedding") -> DataFrame:
    """Add `whitened`, an array with one number per component, to every vector that `fit` would use.

    Over the vectors that `by` was fitted on, the numbers have mean 0 and variance 1 and don't
    correlate. Other rows are left out. An existing column `whitened` is replaced.
    """
    other = [c for c in vectors.columns if c.lower() != "whitened"]
    scaled = by.axes / np.sqrt(by.variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = (_matrix(batch.column(vector_column)) * by.count - by.sums) / by.count @ scaled
            lists = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1], x.ravel())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in other), lists], [*other, "whitened"])

    found = vectors.where(usable(vector_column) & (F.size(vector_column) == len(by.sums))).select(*other)
    schema = found.withColumn("whitened", F.array().cast("array<double>")).schema
    return found.mapInArrow(project, schema)
