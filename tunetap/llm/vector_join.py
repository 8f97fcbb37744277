"""Near copies among vectors by an epsilon grid order join.

Vectors of length one with a cosine of at least c lie within sqrt(2 - 2c) of each other. They are
projected on their leading principal directions, put into a grid of cells that wide, and sorted by
cell. The sorted sequence is cut into blocks. Pairs of blocks whose projections are provably too far
apart are left out before anything moves; the others are joined by halving both intervals again and
again, leaving out distant halves in the same way. What is left is compared exactly, as products of
small matrices. How much can be left out depends on the vectors: much if they form clusters, hardly
anything if they fill the sphere evenly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunetap.llm.tables import grouped, materialize, rows
from tunetap.operators.components import connected

#: Principal directions of the grid, and vectors from which they are found. Any directions give the same links.
DIRECTIONS, SAMPLE = 16, 10_000
#: Vectors in a block, which one task holds twice, and in an interval that is compared at once.
BLOCK, LEAF = 8192, 512

_FOUND = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("links", pa.int64())])


def principal_directions(sample: np.ndarray, count: int = DIRECTIONS) -> np.ndarray:
    """The directions in which the sampled vectors vary most, as columns."""
    if not len(sample):
        return np.zeros((0, 0))
    _, _, turned = np.linalg.svd(sample - sample.mean(axis=0), full_matrices=False)
    return turned[:count].T


def unit(vectors: list) -> np.ndarray:
    """Vectors as rows of length one in double precision."""
    found = np.array(vectors, np.float64)
    found /= np.abs(found).max(axis=1, keepdims=True)  # so that squares neither vanish nor overflow
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def interval_pairs(one: np.ndarray, other: np.ndarray, reach: float, same: bool) -> Iterator[tuple[slice, slice]]:
    """Pairs of intervals of two sequences of projected vectors that may hold vectors within `reach`.

    With `same` both are one sequence, and every pair of intervals comes once.
    """
    todo = [(0, len(one), 0, len(other))]
    while todo:
        a, b, c, d = todo.pop()
        if a >= b or c >= d or (same and c < a):
            continue
        gap = np.maximum(one[a:b].min(0) - other[c:d].max(0), other[c:d].min(0) - one[a:b].max(0))
        if (np.maximum(gap, 0) ** 2).sum() > reach * reach:
            continue
        if max(b - a, d - c) <= LEAF:
            yield slice(a, b), slice(c, d)
        elif same and (a, b) == (c, d):
            m = (a + b) // 2
            todo += [(a, m, a, m), (a, m, m, b), (m, b, m, b)]
        elif b - a >= d - c:
            m = (a + b) // 2
            todo += [(a, m, c, d), (m, b, c, d)]
        else:
            m = (c + d) // 2
            todo += [(a, b, c, m), (a, b, m, d)]


def block_links(one, other, cosine: float, axes: np.ndarray, same: bool):
    """Link counts and a spanning forest between two blocks, each given as (names, copies, unit vectors).

    Returns the numbers of linked vectors per row of each block, and edges of names.
    """
    (names, copies, x), (names2, copies2, y) = one, other
    reach = np.sqrt(max(0.0, 2 - 2 * cosine)) + 1e-9
    counts, counts2 = np.zeros(len(x), np.int64), np.zeros(len(y), np.int64)
    root = np.arange(len(x) + (0 if same else len(y)))
    shift = 0 if same else len(x)
    edges = []

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for p, q in interval_pairs(x @ axes, y @ axes, reach, same):
        near = x[p] @ y[q].T >= cosine
        if same and p == q:
            near = np.triu(near, 1)
        if not near.any():
            continue
        counts[p] += near @ copies2[q]
        counts2[q] += copies[p] @ near
        for i in np.flatnonzero(near.any(axis=1)):
            mine = top(p.start + i)
            hits = np.flatnonzero(near[i]) + q.start + shift
            for j in hits[root[hits] != mine].tolist():
                if (its := top(j)) != mine:
                    root[its] = mine
                    edges.append((names[p.start + i], (names if same else names2)[j - shift]))
    return (counts + counts2, None, edges) if same else (counts, counts2, edges)


def close_blocks(blocks: DataFrame, reach: float) -> DataFrame:
    """Pairs of blocks (g, size, one, other) that may hold vectors within `reach` of each other.

    `blocks` has a row per vector: its group `g`, `size`, `block` and `place`, its projections. The
    boxes around the projections of two blocks are as far apart as their nearest corners. Few or
    short vectors have fewer directions; the missing ones are null and add no distance.
    """
    box = [f(F.get("place", F.lit(i))).alias(f"{n}{i}") for i in range(DIRECTIONS) for f, n in ((F.min, "low"), (F.max, "high"))]
    boxes = blocks.groupBy("g", "size", "block").agg(*box)
    apart = F.lit(0.0)
    for i in range(DIRECTIONS):
        gap = F.greatest(F.lit(0.0), F.col(f"p.low{i}") - F.col(f"q.high{i}"), F.col(f"q.low{i}") - F.col(f"p.high{i}"))
        apart = apart + gap * gap
    close = (F.col("p.block") <= F.col("q.block")) & (apart <= (reach + 1e-9) ** 2)
    same_kind = (F.col("p.g") == F.col("q.g")) & (F.col("p.size") == F.col("q.size"))
    pairs = boxes.alias("p").join(boxes.alias("q"), same_kind & close)
    return pairs.select("p.g", "p.size", F.col("p.block").alias("one"), F.col("q.block").alias("other"))


def near_vectors(
    vectors: DataFrame, cosine: float = 0.93, id_column: str = "vec_id", vector_column: str = "embedding", group_column: str = "label"
) -> DataFrame:
    """Link vectors of equal group whose cosine is at least `cosine`, in double precision.

    Returns one row per row of `vectors`: the id column, `n_links`, how many other vectors it links
    with, `component_id`, the smallest id reachable by links, and `kept`, whether that is its own.

    Vectors that are null, zero or of length 0, that hold null or non-finite numbers, or have no
    group link with nothing, nor do vectors of different lengths. Equal vectors are compared once
    and counted as often as they occur. Rows that repeat an id count as vectors of their own.
    """
    spark = vectors.sparkSession
    table = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("v"), F.col(group_column).alias("g"))
    sound = F.col("g").isNotNull() & F.exists("v", lambda x: x != 0) & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    keyed = table.withColumn("node", F.when(F.coalesce(sound, F.lit(False)), F.xxhash64("g", F.size("v"), "v")))
    nodes = keyed.where("node is not null").groupBy("node").agg(F.count("*").alias("copies"), F.min("id").alias("least"), F.first("g").alias("g"), F.first("v").alias("v"))
    nodes = materialize(nodes, "vectors")

    sizes = [r[0] for r in nodes.select(F.size("v")).distinct().limit(1000).collect()]
    total = nodes.count()
    axes = {}
    for size in sizes:
        some = nodes.where(F.size("v") == size).select("v").sample(min(1.0, SAMPLE / total), seed=7).limit(2 * SAMPLE).toPandas()["v"]
        axes[size] = principal_directions(unit(some.tolist())) if len(some) else np.eye(size)[:, :DIRECTIONS]
    width = float(np.sqrt(2 - 2 * cosine)) or 1e-6

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = []
            for v in batch.column("v").to_pylist():
                turned = axes.get(len(v), np.eye(len(v))[:, :DIRECTIONS])
                places.append((unit([v]) @ turned)[0].tolist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(places, pa.list_(pa.float64()))], [*batch.schema.names, "place"])

    schema = ", ".join(f"{n} {t}" for n, t in nodes.dtypes)
    placed = nodes.mapInArrow(place, f"{schema}, place array<double>").withColumn("size", F.size("v"))
    placed = placed.withColumn("cell", F.transform("place", lambda x: F.floor(x / width)))
    order = ["g", "size", "cell", "node"]
    # The place in the sorted sequence, as a partition and a position in it, gives the block.
    ranged = placed.repartitionByRange(*order).sortWithinPartitions(*order)
    numbered = ranged.withColumn("block", F.shiftright(F.monotonically_increasing_id(), BLOCK.bit_length() - 1))
    blocks = materialize(numbered.select("g", "size", "block", "place", "node", "copies", "v"), "vector-blocks")
    sides = close_blocks(blocks, width).withColumn("block", F.explode(F.array_distinct(F.array("one", "other"))))
    dealt = sides.join(blocks.drop("place"), ["g", "size", "block"]).withColumn("pair", F.xxhash64("g", "size", "one", "other"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in grouped(batches, "pair"):
            block = group.column("block").to_numpy()
            names, copies = group.column("node").to_numpy(), group.column("copies").to_numpy()
            x = unit(group.column("v").to_pylist())
            turned = axes.get(x.shape[1], np.eye(x.shape[1])[:, :DIRECTIONS])
            first = block == block[0]
            one, other = ((names[m], copies[m], x[m]) for m in (first, ~first))
            same = bool(first.all())
            counts, counts2, edges = block_links(one, one if same else other, cosine, turned, same)
            for held, found in ((one, counts), (other, counts2)):
                if found is not None and found.any():
                    hit = np.flatnonzero(found)
                    yield rows(_FOUND, held[0][hit], pa.nulls(len(hit), pa.int64()), found[hit])
            if edges:
                a, b = np.array(edges, np.int64).T
                yield rows(_FOUND, a, b, pa.nulls(len(a), pa.int64()))

    compared = dealt.select("pair", "block", "node", "copies", "v").repartition("pair").sortWithinPartitions("pair", "block", "node")
    found = compared.mapInArrow(compare, "a long, b long, links long").checkpoint()
    links = found.where("b is null").groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    labels = connected(found.where("b is not null").select("a", "b"))
    known = nodes.select("node", "copies", "least").join(links, "node", "left").join(labels, "node", "left")
    known = known.withColumn("part", F.coalesce("component", "node"))
    least = known.groupBy("part").agg(F.min("least").alias("component_id"))
    known = known.join(least, "part").select("node", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    out = keyed.select("id", "node").join(known, "node", "left")
    part = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return out.select(
        F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), part.alias("component_id"),
        F.coalesce(part == F.col("id"), F.lit(True)).alias("kept"),
    )
