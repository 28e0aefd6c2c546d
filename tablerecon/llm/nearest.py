"""Exact search for the vectors with the highest inner products, in an M-tree.

Inner products become distances by one more component: with M the largest norm,
a stored vector x gets sqrt(M^2 - |x|^2) and a query q gets 0, and then
|q - x|^2 = |q|^2 + M^2 - 2 q.x. In that metric the tree has two levels of
routing vectors. Each node has a covering radius, and each entry its distance to
its parent. Leaves are cut into pages, which are rows of a table.

A group of queries visits pages in the order of their smallest possible
distance. The triangle inequality rules out pages by their radius, and single
vectors by their stored distance to the leaf's centre, before any product is
computed. Only what can't be better than the hits so far is left out, so the
result is exact.

Components are turned into floor(scale * x). Vectors that are null or have null
or non-finite components take no part; shorter vectors count as padded with
zeros. Rows with one id are versions of one vector: none is a hit of a query with
that id, and each can be a hit of others. Scores are exact below 2**53. The routing vectors come from a sample of
about ``SAMPLE`` vectors; all vectors are indexed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablerecon.llm.stored import stored

SAMPLE = 4096
#: Routing vectors on the first level, and below each of them.
FANOUT = 12
#: Vectors on a page, and queries in a group, about.
PAGE, GROUP = 1024, 128


@dataclass(frozen=True)
class Tree:
    inner: np.ndarray
    leaves: np.ndarray  # in the order of their parents
    parent: np.ndarray
    to_parent: np.ndarray
    norm: float

    def raised(self, vectors: np.ndarray, stored_side: bool) -> np.ndarray:
        """Vectors with the component that makes inner products distances."""
        rest = np.sqrt(np.maximum(self.norm**2 - (vectors**2).sum(axis=1), 0)) if stored_side else np.zeros(len(vectors))
        return np.column_stack([vectors, rest])

    def descend(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Leaf of each point and the distance to its centre."""
        inner = distances(points, self.inner).argmin(axis=1)
        to_leaves = np.where(self.parent == inner[:, None], distances(points, self.leaves), np.inf)
        leaf = to_leaves.argmin(axis=1)
        return leaf, to_leaves[np.arange(len(points)), leaf]


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T, 0))


def _spread(points: np.ndarray, n: int) -> np.ndarray:
    """Up to n of the points, each the farthest from those before it."""
    chosen = [0]
    apart = distances(points, points[:1])[:, 0]
    while len(chosen) < n and apart.max() > 1e-6:
        chosen.append(int(apart.argmax()))
        apart = np.minimum(apart, distances(points, points[chosen[-1:]])[:, 0])
    return points[chosen]


def _grow(sample: np.ndarray, norm: float) -> Tree:
    bare = Tree(sample, sample, np.zeros(0, int), np.zeros(0), norm)
    points = bare.raised(sample, True)
    inner = _spread(points, FANOUT)
    nearest = distances(points, inner).argmin(axis=1)
    below = [_spread(points[nearest == k], FANOUT) for k in range(len(inner))]
    parent = np.repeat(np.arange(len(inner)), [len(x) for x in below])
    leaves = np.concatenate(below)
    return Tree(inner, leaves, parent, np.sqrt(((leaves - inner[parent]) ** 2).sum(axis=1)), norm)


def _scaled(vector: Column | str, scale: float) -> Column:
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """A list column as one row for each list, padded with zeros."""
    out = np.zeros((len(column), width))
    sizes = np.diff(column.offsets.to_numpy())
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return out


def _place(tree: Tree, width: int, stored_side: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column(1), width)
            leaf, far = tree.descend(tree.raised(vectors, stored_side)) if len(batch) else (np.empty(0, int), np.empty(0))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([v.tobytes() for v in vectors], pa.binary()), pa.array(leaf), pa.array(far)], names=["id", "vector", "leaf", "far"])

    return run


def _bounds(tree: Tree, radius: np.ndarray):
    """For each group of queries, every leaf and the least distance that one of its vectors can have."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group, queries in zip(batch.column(0).to_pylist(), batch.column(1)):
                points = tree.raised(np.frombuffer(b"".join(queries.values.field("vector").to_pylist())).reshape(len(queries), -1), False)
                least = np.maximum(distances(points, tree.leaves) - radius, 0).min(axis=0)
                held = np.flatnonzero(radius >= 0)
                yield pa.RecordBatch.from_arrays([pa.array([group] * len(held), pa.int64()), pa.array(held), pa.array(least[held])], names=["group", "leaf", "least"])

    return run


def _highest(reach: np.ndarray, least: np.ndarray) -> np.ndarray:
    """The highest score at a distance of ``least`` or more, with room for rounding; reach is |q|^2 + M^2."""
    return (reach - least**2) / 2 * (1 + 1e-9) + 1


def _search(tree: Tree, radius: np.ndarray, top: int):
    """Groups with their pages, nearest first, to the best hits of each query."""

    def hits(queries: pa.Array, best: list) -> pa.RecordBatch:
        rows = [(q, k + 1, int(i), int(s)) for q, (scores, ids) in zip(queries.field("id").to_pylist(), best) for k, (s, i) in enumerate(zip(scores, ids))]
        return pa.RecordBatch.from_arrays([pa.array([r[c] for r in rows], pa.int32() if c == 1 else pa.int64()) for c in range(4)], names=["query_id", "rank", "vec_id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, queries, best = None, None, []
        for batch in batches:
            for k in range(len(batch)):
                group, leaf = batch.column("group")[k].as_py(), batch.column("leaf")[k].as_py()
                if group != current:
                    if current is not None:
                        yield hits(queries, best)
                    current, queries = group, batch.column("queries")[k].values
                    own = queries.field("id").to_numpy()
                    vectors = np.frombuffer(b"".join(queries.field("vector").to_pylist())).reshape(len(own), -1)
                    best = [(np.empty(0), np.empty(0, np.int64))] * len(own)
                    to_leaf = distances(tree.raised(vectors, False), tree.leaves)
                    limit = np.full(len(own), -np.inf)
                    reach = (vectors**2).sum(axis=1) + tree.norm**2
                near = np.flatnonzero(_highest(reach, np.maximum(to_leaf[:, leaf] - radius[leaf], 0)) >= limit)
                if not len(near):
                    continue
                entries = batch.column("entries")[k].values
                ids, far = entries.field("id").to_numpy(), entries.field("far").to_numpy()
                open_ = _highest(reach[near, None], to_leaf[near, leaf][:, None] - far) >= limit[near, None]
                used = np.flatnonzero(open_.any(axis=0))
                if not len(used):
                    continue
                data = np.frombuffer(b"".join(entries.field("vector").take(pa.array(used)).to_pylist())).reshape(len(used), -1)
                scores = vectors[near] @ data.T
                for q, row in zip(near, scores):
                    good = (row >= limit[q]) & (ids[used] != own[q])
                    s, i = np.concatenate([best[q][0], row[good]]), np.concatenate([best[q][1], ids[used][good]])
                    order = np.lexsort((i, -s))[:top]
                    best[q] = (s[order], i[order])
                    if len(order) == top:
                        limit[q] = s[order[-1]]
        if current is not None:
            yield hits(queries, best)

    return run


def _grouped(rows: DataFrame, size: int, name: str) -> DataFrame:
    """Rows of a leaf dealt at random to lists of about ``size``."""
    parts = rows.groupBy("leaf").agg(F.ceil(F.count("*") / size).alias("parts"))
    dealt = rows.join(F.broadcast(parts), "leaf").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")))  # a row for each leaf
    return dealt.groupBy("leaf", "part").agg(F.collect_list(F.struct("id", "vector", "far")).alias(name))


def top_products(vectors: DataFrame, queries: DataFrame, top: int = 5, scale: float = 256, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``top`` highest inner products of each query with all vectors but its own.

    ``queries`` are rows of the same kind; ids tell which vector is a query's
    own. Returns query_id, rank (from 1), vec_id and score; ties go to smaller ids.
    """
    none = {"query_id": "long", "rank": "int", "vec_id": "long", "score": "long"}
    kinds = ", ".join(f"{k} {v}" for k, v in none.items())
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = lambda df: df.where(F.col(vector_col).isNotNull() & F.forall(vector_col, finite)).select(F.col(id_col).cast("long").alias("id"), _scaled(vector_col, scale).alias("vector"))
    rows = usable(vectors)
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    width = F.max(F.size("vector"))
    found = rows.agg(F.count("*").alias("n"), F.max(norm).alias("norm"), width.alias("width")).first()
    asked = usable(queries)
    if not found["n"] or not found["width"]:
        return vectors.sparkSession.createDataFrame([], kinds)
    width = max(found["width"], asked.agg(width).first()[0] or 0)
    share = min(1.0, SAMPLE / found["n"])
    chosen = rows.where(F.pmod(F.xxhash64("id"), F.lit(1_000_003)) <= int(share * 1_000_003)).toArrow()
    chosen = chosen.sort_by("id") if len(chosen) else rows.limit(1).toArrow()
    tree = _grow(_matrix(chosen["vector"].combine_chunks(), width), found["norm"])

    entry = "id long, vector binary, leaf long, far double"
    indexed = stored(rows.mapInArrow(_place(tree, width, True), entry), "nearest-index")
    radius = np.full(len(tree.leaves), -1.0)
    for r in indexed.groupBy("leaf").agg(F.max("far").alias("far")).collect():  # a row for each leaf
        radius[r["leaf"]] = r["far"] + 1e-6 * (1 + tree.norm)
    pages = stored(_grouped(indexed, PAGE, "entries"), "nearest-pages")
    groups = _grouped(asked.mapInArrow(_place(tree, width, False), entry), GROUP, "queries")
    groups = stored(groups.select(F.monotonically_increasing_id().alias("group"), "queries"), "nearest-queries")
    visits = groups.mapInArrow(_bounds(tree, radius), "group long, leaf long, least double")
    return (
        visits.join(pages, "leaf")
        .join(groups, "group")
        .repartition("group")
        .sortWithinPartitions("group", "least")
        .select("group", "leaf", "queries", "entries")
        .mapInArrow(_search(tree, radius, top), kinds)
    )
