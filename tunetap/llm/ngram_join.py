"""Similarity join of texts on their word n-grams by prefix trees.

Every text becomes a set of n-gram hashes. A bounded sample gives a global order, rare n-grams
first, in which two sets of the wanted Jaccard similarity always share one of their leading
n-grams. Only sets that share such an n-gram with a set of similar size are joined: groups of them
are stored in prefix trees, which are walked for each set with one running overlap per shared
path. A tree reports a spanning forest of its links, so a group of g copies gives g - 1 edges and
not g * g pairs. A second pass compares the sets that share a leading n-gram and are still in
different components, so no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunetap.llm import words
from tunetap.llm.tables import arrays, grouped, materialize, rows, slices, whole_groups
from tunetap.operators.components import connected

#: Bits of a small set's sketch; larger sets have at least one bit for each n-gram.
SKETCH_BITS = 1024
#: Sets whose sketches are compared in one task, about; larger groups are dealt over several.
SKETCH_SETS = 8192
#: Sets in one prefix tree; larger groups are dealt over several trees that share one set.
TREE_SETS = 1000
#: Rows (group, set, tree) that are sent to all executors, 10 MB at most; more are joined by a shuffle.
BROADCAST_ROWS = 400_000
#: Bits of the table that tells which documents' sets are needed.
ID_BITS = 1 << 21

_SETS = pa.schema([("id", pa.int64()), ("n", pa.int64()), ("set", pa.int64()), ("sketch", pa.binary()), ("lead", pa.binary())])
_POSTINGS = pa.schema([("gram", pa.int64()), ("n", pa.int64()), ("set", pa.int64())])
_GRAMS = pa.schema([("id", pa.int64()), ("set", pa.int64()), ("grams", pa.binary())])
_GROUPS = pa.schema([("grp", pa.int64()), ("set", pa.int64()), ("part", pa.int64())])
_MEMBERS = pa.schema([*_GROUPS, ("id", pa.int64()), ("wide", pa.bool_())])
_EDGES = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def gram_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The distinct n-gram hashes of each text, ascending. A shorter text is one n-gram, one without words none."""
    found = words.split(texts)
    hashes = found.hashes()
    grams = words.windows(hashes, size)
    out = []
    for low, high in zip(found.first[:-1], found.first[1:], strict=True):
        if high - low >= size:
            out.append(np.unique(grams[low : high - size + 1]))
        else:
            out.append(words.windows(hashes[low:high], high - low) if high > low else grams[:0])
    return out


def set_key(grams: np.ndarray) -> int:
    """A 64-bit name of a set: equal sets have equal names."""
    total = np.array([grams.sum(dtype=np.uint64), np.bitwise_xor.reduce(grams), len(grams)], np.uint64)
    return int(words.windows(total, 3).view(np.int64)[0])


def parity_sketch(grams: np.ndarray) -> bytes:
    """Bits that tell whether an odd number of n-grams falls on them.

    The sketches of two sets differ in at most as many bits as the sets do in n-grams.
    """
    bits = max(SKETCH_BITS, 1 << max(0, len(grams) - 1).bit_length())
    return np.packbits((np.bincount((grams % np.uint64(bits)).astype(np.int64), minlength=bits) & 1).astype(bool)).tobytes()


def folded(sketch: np.ndarray, length: int) -> np.ndarray:
    """The sketch that the same set would have with fewer bits."""
    while len(sketch) > length:
        sketch = sketch[: len(sketch) // 2] ^ sketch[len(sketch) // 2 :]
    return sketch


def least_difference(one: np.ndarray, other: np.ndarray) -> int:
    """In how many n-grams two sets differ at least, by their sketches."""
    length = min(len(one), len(other))
    return int(np.bitwise_count(folded(one, length) ^ folded(other, length)).sum())


def may_link(n: np.ndarray, parts: np.ndarray, sketches: list[np.ndarray], percent: int) -> np.ndarray:
    """Which sets of a group may be similar to one of another part, by their sizes and sketches."""
    short = np.stack([folded(s, SKETCH_BITS // 64) for s in sketches])
    found = np.zeros(len(n), bool)
    for start in range(0, len(n), 64):
        left = np.flatnonzero(~found)  # most copies are found by the first sets of their group
        one = np.arange(start, min(start + 64, len(n)))
        for other in np.array_split(left, len(left) // 4096 + 1):
            room = n[one][:, None] + n[other] - 2 * least_overlap(n[one][:, None], n[other], percent)
            near = np.bitwise_count(short[one][:, None] ^ short[other]).sum(axis=2, dtype=np.int64) <= room
            near &= (parts[one][:, None] != parts[other]) & (100 * np.minimum(n[one][:, None], n[other]) >= percent * np.maximum(n[one][:, None], n[other]))
            for i, j in zip(*np.nonzero(near), strict=True):
                a, b = one[i], other[j]
                if not (found[a] and found[b]) and least_difference(sketches[a], sketches[b]) <= room[i, j]:
                    found[a] = found[b] = True
    return found


def least_overlap(a, b, percent: int):
    """The smallest intersection of sets of sizes a and b with 100 * intersection >= percent * union."""
    return -(-percent * (a + b) // (100 + percent))


def tree_links(keys: np.ndarray, parts: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """A spanning forest of the links between `sets`, found in a prefix tree; sets of equal part are connected already.

    The sets, sorted, are the leaves of the tree in order; `shared[i]` is the depth at which leaf i
    leaves the path of leaf i - 1. For each set the tree is walked with the running overlap along
    the current path, which leaves below a node share. A leaf is passed over if the overlap so far
    and the remaining lengths can't reach the wanted one, or if both sets are already connected.
    """
    order = sorted(range(len(sets)), key=lambda i: sets[i].astype(">u8").tobytes())
    sets, keys = [sets[i] for i in order], [int(keys[i]) for i in order]
    shared = [0]
    for a, b in zip(sets, sets[1:], strict=False):
        n = min(len(a), len(b))
        differ = np.flatnonzero(a[:n] != b[:n])
        shared.append(int(differ[0]) if len(differ) else n)
    first = {}
    root = [first.setdefault(int(parts[k]), i) for i, k in enumerate(order)]

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    links = []
    for i, probe in enumerate(sets):
        running, path, valid = np.zeros(1, np.int64), probe, 0  # overlap after each step of `path`
        mine = top(i)
        for j in range(i + 1, len(sets)):
            valid = min(valid, shared[j]) if j > i + 1 else 0
            leaf = sets[j]
            need = least_overlap(len(probe), len(leaf), percent)
            if need > min(len(probe), len(leaf)) or top(j) == mine:
                continue
            if valid:
                left = len(probe) - int(np.searchsorted(probe, path[valid - 1], "right"))
                if running[valid] + min(left, len(leaf) - valid) < need:
                    continue
            rest = leaf[valid:]
            at = np.minimum(np.searchsorted(probe, rest), len(probe) - 1)
            running = np.concatenate((running[: valid + 1], running[valid] + np.cumsum(probe[at] == rest)))
            path, valid = leaf, len(leaf)
            if running[-1] >= need:
                links.append((keys[i], keys[j]))
                root[top(j)] = mine = top(i)
    return links


def common_grams(docs: DataFrame, size: int, sample: int) -> tuple[np.ndarray, np.ndarray]:
    """N-grams that several of about `sample` texts hold, ascending, and in how many: the most frequent 200,000.

    They only decide which n-grams of a set lead; no text is left out of the join.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [s for batch in batches for part in slices(batch, "text") for s in gram_sets(part.column("text"), size)]
        grams, seen = np.unique(np.concatenate([np.empty(0, np.uint64), *held]), return_counts=True)
        yield rows(_EDGES, grams[seen > 1].view(np.int64), seen[seen > 1])

    total = docs.count()
    some = docs.sample(min(1.0, sample / max(total, 1)), seed=7).select("text").repartition(max(1, sample // 2500))
    seen = some.mapInArrow(count, "a long, b long").groupBy("a").agg(F.sum("b").alias("b")).where("b > 2")
    top = seen.orderBy(F.desc("b"), "a").limit(200_000).toPandas()
    grams, seen = top["a"].to_numpy(np.int64).view(np.uint64), top["b"].to_numpy(np.int64)
    order = np.argsort(grams)
    return grams[order], seen[order]


def _described(docs: DataFrame, size: int, percent: int, common) -> DataFrame:
    """Per text: size and name of its set, its parity sketch and its leading n-grams."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, seen = common.value
        for batch in batches:
            for part in slices(batch, "text"):
                sets = gram_sets(part.column("text"), size)
                leads = []
                for s in sets:
                    lead = len(s) - (-(-percent * len(s) // 100)) + 1 if len(s) else 0
                    if len(frequent) and len(s):
                        at = np.minimum(np.searchsorted(frequent, s), len(frequent) - 1)
                        rank = np.where(frequent[at] == s, seen[at], 0)
                        s = s[np.argsort(rank, kind="stable")]
                    leads.append(s[:lead].tobytes())
                yield rows(
                    _SETS, part.column("id"), [len(s) for s in sets], [set_key(s) if len(s) else None for s in sets],
                    [parity_sketch(s) for s in sets], leads,
                )

    return docs.mapInArrow(describe, "id long, n long, set long, sketch binary, lead binary")


def _shared_leads(sets: DataFrame, percent: int) -> DataFrame:
    """Leading n-grams that a set shares with another one of similar size: gram, n, set."""

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, once = np.unique(batch.column("set").to_numpy(), return_index=True)
            batch = batch.take(pa.array(once))
            leads = arrays(batch.column("lead"), np.int64)
            each = [len(x) for x in leads]
            yield rows(
                _POSTINGS, np.concatenate(leads), np.repeat(batch.column("n").to_numpy(), each),
                np.repeat(batch.column("set").to_numpy(), each),
            )

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((3, 0), np.int64)  # the last row, and whether the row before is its partner
        before = False
        for batch in batches:
            now = np.concatenate((held, np.stack([batch.column(c).to_numpy() for c in _POSTINGS.names])), axis=1)
            again = np.zeros(now.shape[1], bool)
            again[1:] = (now[0, 1:] == now[0, :-1]) & (now[2, 1:] == now[2, :-1])
            now = now[:, ~again]
            if not now.shape[1]:
                continue
            near = (now[0, 1:] == now[0, :-1]) & (100 * now[1, :-1] >= percent * now[1, 1:])
            met = np.concatenate(([before], near)) | np.concatenate((near, [False]))
            held, before = now[:, -1:], bool(met[-1])
            yield rows(_POSTINGS, *now[:, :-1][:, met[:-1]])
        if before:
            yield rows(_POSTINGS, *held)

    postings = sets.where("n > 0").select("set", "n", "lead").mapInArrow(post, "gram long, n long, set long")
    return postings.repartition("gram").sortWithinPartitions("gram", "n", "set").mapInArrow(meet, postings.schema)


def _grams_of(docs: DataFrame, leaders: DataFrame, size: int) -> DataFrame:
    """The whole n-gram sets (id, set, grams) of the documents with the ids in `leaders`, and of others.

    Ids are looked up in a table of `ID_BITS` hash bits, so that no text has to be shuffled. What
    else falls on a marked bit is built in vain; a join by id and set leaves it out.
    """
    bit = F.pmod(F.xxhash64("id"), F.lit(ID_BITS)).cast("int").alias("bit")
    marked = np.zeros(ID_BITS, bool)
    marked[leaders.select(bit).distinct().toPandas()["bit"]] = True
    held = docs.sparkSession.sparkContext.broadcast(np.packbits(marked))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked, seen = np.unpackbits(held.value).astype(bool), set()
        for batch in batches:
            for part in slices(batch.filter(pa.array(marked[batch.column("bit").to_numpy()])), "text"):
                new = []
                for i, s in zip(part.column("id").to_pylist(), gram_sets(part.column("text"), size), strict=True):
                    if len(s) and (key := (i, set_key(s))) not in seen:  # rows may repeat
                        seen.add(key)
                        new.append((*key, s.tobytes()))
                if new:
                    yield rows(_GRAMS, *zip(*new, strict=True))

    return docs.where("id is not null").select("id", "text", bit).mapInArrow(build, "id long, set long, grams binary")


def _cells(groups: DataFrame, whole: bool) -> DataFrame:
    """Deal groups of over `SKETCH_SETS` sets over cells; adds `cell`, and `outer` where `whole` deals a group.

    With `whole`, any two sets in different parts meet in a cell. The largest part and the sets outside
    it, marked `outer`, are cut into blocks, and each block of outer sets meets every other block. Else
    each set is in one cell, and what that misses is left to a pass with `whole`.
    """
    def blocks(n):
        return F.ceil(n / SKETCH_SETS).cast("int")

    def block(n):
        return F.pmod(F.xxhash64("set"), n).cast("int")

    if whole:
        sizes = groups.groupBy("grp", "part").agg(F.count("*").alias("n")).groupBy("grp")
        sizes = sizes.agg(F.sum("n").alias("many"), F.max(F.struct("n", "part")).alias("most"))
        inner, outer = blocks(F.col("most.n")), blocks(F.col("many") - F.col("most.n"))
        outside, own = F.col("part") != F.col("most.part"), block(outer)
        with_inner = F.transform(F.sequence(F.lit(0), inner - 1), lambda i: i * outer + own)
        with_outer = F.transform(F.sequence(F.lit(0), outer - 1), lambda k: (inner + F.least(k, own)) * outer + F.greatest(k, own))
        first = block(inner) * outer
        cells = F.when(outside, F.concat(with_inner, with_outer)).otherwise(F.sequence(first, first + outer - 1))
    else:
        sizes = groups.groupBy("grp").agg(F.count("*").alias("many"))
        outside, cells = F.lit(None).cast("boolean"), F.array(block(blocks(F.col("many"))))
    large = F.broadcast(sizes.where(F.col("many") > SKETCH_SETS))  # few, as each has many rows
    cell = F.explode(F.when(F.col("many").isNull(), F.array(F.lit(0))).otherwise(cells))
    return groups.join(large, "grp", "left").select("grp", "set", "part", outside.alias("outer"), cell.alias("cell"))


def _close_groups(groups: DataFrame, sets: DataFrame, percent: int, whole: bool) -> DataFrame:
    """The rows (grp, set, part) whose set may be similar to one of its group in another part.

    Adds `id`, the one document that stands for the set, and `wide`, which marks the sets that every
    tree of a large group needs: with `whole`, all outside the group's largest part, so that no link
    is missed, else one of each cell, which ties the trees.
    """

    def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in grouped(batches, "grp", "cell"):
            if group.num_rows < 2:
                continue
            parts = group.column("part").to_numpy()
            kept = np.flatnonzero(may_link(group.column("n").to_numpy(), parts, arrays(group.column("sketch")), percent))
            if not len(kept):
                continue
            if not whole:
                wide = np.arange(len(kept)) == 0
            elif group.column("outer")[0].is_valid:
                wide = group.column("outer").to_numpy()[kept].astype(bool)
            else:
                _, at, many = np.unique(parts[kept], return_inverse=True, return_counts=True)
                wide = at != many.argmax()
            yield rows(_MEMBERS, *(group.column(c).to_numpy()[kept] for c in ("grp", "set", "part", "id")), wide)

    known = _cells(groups, whole).join(sets, "set").select("grp", "cell", "set", "part", "outer", "id", "n", "sketch")
    known = known.repartition("grp", "cell").sortWithinPartitions("grp", "cell", "n", "set")
    found = known.mapInArrow(sift, "grp long, set long, part long, id long, wide boolean")
    return found.distinct() if whole else found  # outer sets are in several cells


def _tree_edges(groups: DataFrame, grams: DataFrame, percent: int) -> DataFrame:
    """Links between the sets of each group (columns grp, set, part, id, wide) that are in different parts.

    A large group is dealt over several trees; sets marked `wide` are in each of them.
    """
    large = groups.groupBy("grp").agg(F.count("*").alias("many")).where(F.col("many") > TREE_SETS)
    trees = F.ceil(F.coalesce("many", F.lit(1)) / TREE_SETS).cast("int")
    own = F.array(F.pmod(F.xxhash64("set"), trees).cast("int"))
    tree = F.explode(F.when(F.col("wide"), F.sequence(F.lit(0), trees - 1)).otherwise(own))
    dealt = groups.join(large, "grp", "left").select("grp", "set", "part", "id", tree.alias("tree")).checkpoint()
    if dealt.count() <= BROADCAST_ROWS:
        dealt = F.broadcast(dealt)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in grouped(batches, "grp", "tree"):
            keys, once = np.unique(group.column("set").to_numpy(), return_index=True)
            if len(keys) > 1:
                group = group.take(pa.array(once))
                found = tree_links(keys, group.column("part").to_numpy(), arrays(group.column("grams")), percent)
                if found:
                    yield rows(_EDGES, *np.array(found, np.int64).T)

    joined = dealt.join(grams, ["id", "set"]).select("grp", "tree", "set", "part", "grams")
    return joined.repartition("grp", "tree").sortWithinPartitions("grp", "tree").mapInArrow(link, "a long, b long")


def _open_groups(shared: DataFrame, labels: DataFrame) -> DataFrame:
    """Groups (grp, set, part) of sets that share a leading n-gram but are not all in one part.

    N-grams that the same sets share give one group.
    """

    def mixed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "gram"):
            gram, keys, parts = (table.column(c).to_numpy() for c in ("gram", "set", "part"))
            start = np.flatnonzero(np.concatenate(([True], gram[1:] != gram[:-1])))
            open_ = np.minimum.reduceat(parts, start) != np.maximum.reduceat(parts, start)
            names = np.add.reduceat(words.mix(keys.view(np.uint64)), start).view(np.int64)
            each = np.diff(np.append(start, len(gram)))
            kept = np.repeat(open_, each)
            yield rows(_GROUPS, np.repeat(names, each)[kept], keys[kept], parts[kept])

    parts = shared.join(labels.select(F.col("node").alias("set"), F.col("component").alias("part")), "set", "left")
    parts = parts.select("gram", "set", F.coalesce("part", "set").alias("part")).repartition("gram").sortWithinPartitions("gram")
    return parts.mapInArrow(mixed, "grp long, set long, part long").distinct()


def _links_within(groups: DataFrame, named: DataFrame, docs: DataFrame, size: int, percent: int, whole: bool) -> DataFrame:
    """Links between sets of a group (grp, set, part), found by sketches and confirmed in trees."""
    close = materialize(_close_groups(groups, named, percent, whole), "ngram-close")
    return _tree_edges(close, _grams_of(docs, close, size), percent)


def ngram_components(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", size: int = 5, percent: int = 80, order_sample: int = 10_000
) -> DataFrame:
    """Group texts whose sets of word n-grams are similar.

    Words are separated by ASCII white space, and A-Z count as a-z. Two texts link when
    100 * |intersection| >= percent * |union|. Returns one row per row of `docs`: the id column,
    `n_shingles` and `component_id`, the smallest id reachable by links.

    A text of fewer than `size` words is one n-gram; a null or empty one has none and links with
    nothing. Rows that repeat an id keep one row each and share the id's component. A row without
    an id links with nothing and has a null component. `order_sample` bounds the texts from which
    the order of the n-grams is taken; it changes the work, never the result.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    common = spark.sparkContext.broadcast(common_grams(docs, size, order_sample))
    sets = materialize(_described(docs, size, percent, common), "ngram-sets")
    known = sets.where("id is not null")
    shared = materialize(_shared_leads(known, percent), "ngram-leads")

    named = known.where("n > 0").groupBy("set").agg(F.min("id").alias("id"), F.first("n").alias("n"), F.first("sketch").alias("sketch"))
    named = materialize(named, "ngram-names")

    # Every set meets others at two of its shared n-grams, the smallest and the largest.
    met = shared.groupBy("set").agg(F.array_distinct(F.array(F.min("gram"), F.max("gram"))).alias("grps"))
    groups = met.select("set", F.explode("grps").alias("grp"), F.col("set").alias("part"))
    edges = materialize(_links_within(groups, named, docs, size, percent, whole=False), "ngram-links")

    # Then all that share a leading n-gram and still are in different components.
    edges = edges.union(_links_within(_open_groups(shared, connected(edges)), named, docs, size, percent, whole=True))

    # Sets stand for the documents that hold them; an id with several texts ties their sets together.
    several = known.where("n > 0").groupBy("id").agg(F.min("set").alias("a"), F.max("set").alias("b")).where("a <> b")
    if not several.isEmpty():
        tied = known.where("n > 0").join(several.select("id", "a"), "id").select("a", F.col("set").alias("b"))
        edges = edges.union(tied)
    labels = connected(edges)
    part = named.join(labels, named["set"] == labels["node"], "left").select(
        "set", "id", F.coalesce("component", "set").alias("part")
    )
    least = part.groupBy("part").agg(F.min("id").alias("component_id"))
    found = part.join(least, "part").select("set", "component_id")
    out = sets.select("id", "n", "set").join(found, "set", "left")
    return out.select(
        F.col("id").alias(id_column), F.col("n").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"),
    )
