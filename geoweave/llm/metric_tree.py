"""Exact search for the vectors with the largest inner products, by metric trees.

Vectors are rounded to integers, so that every score is exact.  One more
coordinate gives all vectors of a tree the same length; the nearest vectors are
then those with the largest inner products.  Each tree (an M-tree) holds a
bounded number of vectors in pages.  An entry of an inner page has a pivot, the
radius that covers what lies below it, and its distance to the pivot above; an
entry of a leaf has its own distance to the pivot above.  A query opens pages
best first and, by the triangle inequality, skips entries that can't reach its
results so far, mostly before their distance is computed.

Vectors that are null or hold a null, infinite or undefined component take no part;
shorter vectors end in zeros.  Equal vectors are one entry with many ids.  Ties go to
the smaller id; a query's own id is never among its results.

Trees hold the vectors whose products fit into 64 bits.  Longer ones are compared
with every query beside them: a product in floating point, with a bound on its error,
leaves few pairs to be multiplied exactly.  A score beyond 64 bits is given as the
largest or smallest number of 64 bits.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoweave.session import stored
from geoweave.sources.tables import read_table

SCALE, NEAREST = 256, 5

#: Vectors in a tree, entries in a page, and queries sent to the executors at once.
TREE, PAGE, BLOCK = 16_384, 512, 5_000


#: Squared length of the longest vector in a tree: no product of two such vectors passes 64 bits.
LONGEST = 2.0 ** 62


def rounded(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Vectors of the rows that take part, rounded down to multiples of 1 / SCALE, and these rows' numbers."""
    flat = column.flatten()
    sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes)
    values = pc.fill_null(flat.cast(pa.float64()), np.nan).to_numpy(zero_copy_only=False)
    wrong = np.concatenate([[0], np.cumsum(~np.isfinite(values))])
    good = np.flatnonzero((wrong[ends] == wrong[ends - sizes]) & column.is_valid().to_numpy(zero_copy_only=False))
    with np.errstate(invalid="ignore", over="ignore"):
        values = np.where(np.abs(values) < 2 ** 52, np.floor(values * SCALE) / SCALE, values)
    out = np.zeros((len(good), int(sizes.max(initial=0))))
    for row, k in enumerate(good.tolist()):
        out[row, :sizes[k]] = values[ends[k] - sizes[k]:ends[k]]
    return out, good


def fits(vectors: np.ndarray) -> np.ndarray:
    """Vectors that a tree can hold."""
    with np.errstate(over="ignore"):
        return ((vectors * SCALE) ** 2).sum(axis=1) < LONGEST


def whole(vectors: np.ndarray) -> np.ndarray:
    return (vectors * SCALE).astype(np.int64)


def _product(a: np.ndarray, b: np.ndarray) -> int:
    """The exact product of two vectors of multiples of 1 / SCALE, in integers."""
    (x, y) = ([int(v) * SCALE if abs(v) >= 2 ** 52 else int(v * SCALE) for v in vector.tolist()] for vector in (a, b))
    return sum(v * w for v, w in zip(x, y))


def compare(own: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, count: int) -> Iterator[tuple[int, int, int]]:
    """(query's id, id, score) of the ``count`` best vectors for each query, whatever their size."""
    width = min(queries.shape[1], vectors.shape[1])
    queries, vectors = queries[:, :width], vectors[:, :width]
    if not len(vectors) or not len(queries):
        return
    queries_by, vectors_by = (np.maximum(np.abs(v).max(axis=1, initial=0), np.finfo(float).tiny) for v in (queries, vectors))
    # Scaled to lengths near one, products can't overflow.
    scaled = vectors / vectors_by.max()
    error = 4 * (width + 2) * np.finfo(float).eps * np.sqrt(width) * np.linalg.norm(scaled, axis=1) + 1e-300
    for name, query, by in zip(own.tolist(), queries, queries_by.tolist()):
        about = scaled @ (query / by)
        about[ids == name] = -np.inf
        least = np.partition(about - error, -count)[-count] if len(about) > count else -np.inf
        close = np.flatnonzero((about + error >= least) & (ids != name))
        best = sorted((-_product(query, vectors[k]), int(ids[k])) for k in close.tolist())[:count]
        yield from ((name, found, max(-(1 << 63), min((1 << 63) - 1, -score))) for score, found in best)


@dataclass
class Node:
    """A page: pivots or vectors, with radii (0 in a leaf), distances to the pivot above, and pages below."""

    rows: np.ndarray
    radius: np.ndarray
    to_parent: np.ndarray
    below: list[Node] = field(default_factory=list)


class Tree:
    """An M-tree over distinct integer vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.vectors, group = np.unique(vectors[order], axis=0, return_inverse=True)
        by_vector = np.argsort(group, kind="stable")
        self.ids = ids[order][by_vector]
        self.first = np.searchsorted(group[by_vector], np.arange(len(self.vectors) + 1))
        lengths = (self.vectors ** 2).sum(1)
        self.most = int(lengths.max())
        self.places = np.concatenate([self.vectors, np.sqrt(self.most - lengths)[:, None]], axis=1).astype(float)
        self.root = self._page(np.arange(len(self.vectors)), None, np.random.default_rng(0))

    def _page(self, rows: np.ndarray, above: int | None, rng: np.random.Generator) -> Node:
        to_parent = np.zeros(len(rows)) if above is None else self._apart(rows, above)
        if len(rows) <= PAGE:
            return Node(rows, np.zeros(len(rows)), to_parent)
        pivots = rng.choice(rows, min(PAGE, 1 + len(rows) // (PAGE // 2)), replace=False)
        near = np.argmin(np.stack([self._apart(rows, p) for p in pivots]), axis=0)
        groups = [(p, rows[near == k]) for k, p in enumerate(pivots) if (near == k).any()]
        pivots = np.array([p for p, _ in groups])
        return Node(pivots, np.array([self._apart(own, p).max() for p, own in groups]),
                    np.zeros(len(pivots)) if above is None else self._apart(pivots, above),
                    [self._page(own, p, rng) for p, own in groups])

    def _apart(self, rows: np.ndarray, row: int) -> np.ndarray:
        return np.sqrt(((self.places[rows] - self.places[row]) ** 2).sum(1))

    def search(self, own: int, query: np.ndarray, count: int) -> list[tuple[int, int]]:
        """The ``count`` best (score, id), best first."""
        width = self.vectors.shape[1]
        query = np.pad(query, (0, max(0, width - len(query))))[:width]
        base = self.most + int((query ** 2).sum())
        slack = 1e-6 * (1 + np.sqrt(base))  # far above rounding errors
        best: list[tuple[int, int]] = []  # a heap of (score, -id): the worst result first
        reach = np.inf
        pages = [(0.0, 0, self.root, None)]
        opened = 0
        while pages and pages[0][0] <= reach:
            _, _, page, from_parent = heapq.heappop(pages)
            rows, radius, below = page.rows, page.radius, np.arange(len(page.rows))
            if from_parent is not None and reach < np.inf:
                below = np.flatnonzero(np.abs(from_parent - page.to_parent) - radius <= reach)
                rows, radius = rows[below], radius[below]
            scores = self.vectors[rows] @ query
            if page.below:
                away = np.sqrt(base - 2 * scores)
                for k, distance, least in zip(below.tolist(), away.tolist(), np.maximum(away - radius, 0).tolist()):
                    if least <= reach:
                        opened += 1
                        heapq.heappush(pages, (least, opened, page.below[k], distance))
                continue
            for k in np.argsort(-scores, kind="stable").tolist():
                score = int(scores[k])
                if len(best) == count and score < best[0][0]:
                    break
                at = self.first[rows[k]]
                for found in self.ids[at:min(at + count + 1, self.first[rows[k] + 1])].tolist():
                    if found != own:
                        (heapq.heappush if len(best) < count else heapq.heappushpop)(best, (score, -found))
            if len(best) == count:
                reach = np.sqrt(max(0, base - 2 * best[0][0])) + slack
        return [(score, -found) for score, found in sorted(best, reverse=True)]


def nearest(vectors: DataFrame, queries: DataFrame, *, key: str = "vec_id", vector: str = "embedding",
            count: int = NEAREST) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query the ``count`` rows with the largest inner products.

    Queries are sent to the executors in blocks; each task searches the vectors
    that it reads, tree by tree, and the best results over all trees remain.
    """
    spark = vectors.sparkSession
    rows = vectors.filter(F.col(key).isNotNull()).select(F.col(key).cast("bigint").alias("id"), F.col(vector).alias("v"))
    found = None
    for ids, values in _blocks(queries.select(F.col(key).cast("bigint").alias("id"), F.col(vector).alias("v"))):
        sent = spark.sparkContext.broadcast((ids, values))
        part = stored(rows.mapInArrow(_searcher(sent, count), "query_id bigint, vec_id bigint, score bigint"), "nearest")
        sent.destroy()
        found = part if found is None else found.unionByName(part)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count).select(
        "query_id", "rank", "vec_id", "score")


def _searcher(sent, count: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, queries = sent.value
        for batch in batches:
            for at in range(0, batch.num_rows, TREE):
                part = batch.slice(at, TREE)
                vectors, good = rounded(part.column("v"))
                if not len(good) or not vectors.shape[1]:
                    continue
                names, small, asked = part.column("id").to_numpy()[good], fits(vectors), fits(queries)
                rows = [*compare(ids, queries, names[~small], vectors[~small], count),
                        *compare(ids[~asked], queries[~asked], names[small], vectors[small], count)]
                if small.any():
                    tree = Tree(names[small], whole(vectors[small]))
                    rows += [(own, vec, score) for own, query in zip(ids[asked].tolist(), whole(queries[asked]))
                             for score, vec in tree.search(own, query, count)]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)],
                                                     names=["query_id", "vec_id", "score"])
    return run


def _blocks(queries: DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and rounded vectors of the queries that take part, at most BLOCK at a time."""
    rows, any_yet = [], False
    for row in queries.filter("id is not null").toLocalIterator():
        rows.append(row)
        if len(rows) == BLOCK:
            yield _together(rows)
            rows, any_yet = [], True
    if rows or not any_yet:
        yield _together(rows)


def _together(rows: list) -> tuple[np.ndarray, np.ndarray]:
    vectors, good = rounded(pa.array([r["v"] for r in rows], pa.list_(pa.float64())))
    ids, first = np.unique(np.array([r["id"] for r in rows], np.int64)[good], return_index=True)
    return ids, vectors[first]


def most_similar(spark: SparkSession, base: str) -> DataFrame:
    """For every fiftieth vector, the five others with the largest inner products."""
    vectors = read_table(spark, base, "embeddings")
    return nearest(vectors, vectors.filter("vec_id % 50 = 0"))
