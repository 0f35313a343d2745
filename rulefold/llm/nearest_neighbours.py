"""Nearest neighbours by inner product: stable projections, kd-trees and a chi-square stopping test.

Vectors are first lifted to a common length by one more coordinate, so that the largest
inner product is the smallest distance. A Gaussian projection to ``PROJECTED`` dimensions is
stable: the squared projected distance over the squared true one is chi-square distributed,
whatever the data. A search therefore goes through kd-tree cells by projected distance and
verifies their vectors on all coordinates. It ends when the next cell is so far off that a
vector closer than the current k-th best would have been met before with probability
``SURE``.

The upper part of the tree is fitted on a bounded sample and splits all vectors into blocks
that one task can hold. A query searches its own block first. The distance it finds there
rules out most other blocks, and the remaining ones are searched next. Queries travel to the
vectors: a task reads a block's vectors once and then searches them for one batch of queries
after the other, with one matrix product for all queries that look into the same leaf. Equal
vectors are searched once, however many rows share them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rulefold.session import shared_root

PROJECTED, SURE = 8, 0.98
# vectors per block, vectors per leaf of a block's own tree, and queries searched in one go
BLOCK, LEAF, QUERIES = 4096, 256, 2000
# the upper tree is fitted on at most this many vectors
SAMPLE = 20_000


def stop_ratio(dimensions: int = PROJECTED, sure: float = SURE) -> float:
    """The chi-square quantile at ``sure`` for an even number of dimensions."""
    low, high = 0.0, 1000.0
    while high - low > 1e-9:
        x = (low + high) / 2
        term = total = 1.0
        for i in range(1, dimensions // 2):
            term *= x / 2 / i
            total += term
        low, high = (x, high) if 1 - np.exp(-x / 2) * total < sure else (low, x)
    return high


class Projection:
    """Lifts vectors to length ``reach`` and projects them; queries keep their length."""

    def __init__(self, dimensions: int, reach: float):
        self.matrix = np.random.default_rng(7).standard_normal((dimensions + 1, PROJECTED))
        self.reach = reach

    def points(self, x: np.ndarray) -> np.ndarray:
        lift = np.sqrt(np.maximum(self.reach ** 2 - (x * x).sum(axis=1), 0))
        return x @ self.matrix[:-1] + lift[:, None] * self.matrix[-1]

    def queries(self, x: np.ndarray) -> np.ndarray:
        return x @ self.matrix[:-1]


def _halve(points: np.ndarray, rows: np.ndarray) -> tuple[int, np.ndarray, np.ndarray, float]:
    """Split rows at the median of the widest dimension."""
    part = points[rows]
    axis = int((part.max(axis=0) - part.min(axis=0)).argmax())
    order = part[:, axis].argsort(kind="stable")
    middle = len(rows) // 2
    return axis, rows[order[:middle]], rows[order[middle:]], float(part[order[middle], axis])


class Blocks:
    """The upper tree: splits in heap order, and each leaf's box."""

    def __init__(self, sample: np.ndarray, levels: int):
        self.levels = levels
        self.axis, self.cut = np.zeros((1 << levels) - 1, np.int64), np.zeros((1 << levels) - 1)
        nodes = [(np.arange(len(sample)), np.full(PROJECTED, -np.inf), np.full(PROJECTED, np.inf))]
        for at in range((1 << levels) - 1):
            rows, low, high = nodes[at]
            axis, left, right, cut = _halve(sample, rows)
            self.axis[at], self.cut[at] = axis, cut
            left_high, right_low = high.copy(), low.copy()
            left_high[axis] = right_low[axis] = cut
            nodes += [(left, low, left_high), (right, right_low, high)]
        leaves = nodes[-(1 << levels):]
        self.low, self.high = np.array([n[1] for n in leaves]), np.array([n[2] for n in leaves])

    def of(self, points: np.ndarray) -> np.ndarray:
        at = np.zeros(len(points), np.int64)
        for _ in range(self.levels):
            at = 2 * at + 1 + (points[np.arange(len(points)), self.axis[at]] >= self.cut[at])
        return at - len(self.axis)


def _gaps(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance of every point (rows) to every box (columns)."""
    out = np.zeros((len(points), len(low)))
    for at, bottom, top in zip(points.T, low.T, high.T):
        off = np.maximum(np.maximum(bottom - at[:, None], at[:, None] - top), 0)
        out += off * off
    return out


def _matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


class Tree:
    """The vectors of one block, in leaves of a kd-tree over their projections."""

    def __init__(self, x: np.ndarray, projection: Projection):
        points, leaves = projection.points(x), [np.arange(len(x))]
        while len(leaves[0]) > LEAF:
            leaves = [half for rows in leaves for half in _halve(points, rows)[1:3]]
        self.projection, self.rows = projection, np.concatenate(leaves)
        self.x, points = x[self.rows], points[self.rows]
        self.starts = np.cumsum([0] + [len(rows) for rows in leaves])
        self.low = np.minimum.reduceat(points, self.starts[:-1])
        self.high = np.maximum.reduceat(points, self.starts[:-1])

    def search(self, queries: np.ndarray, bounds: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query number, row of x, inner product) of each query's k best vectors that reach its bound.

        In each turn every query that may still find something looks into its next nearest leaf.
        """
        gaps, ratio = _gaps(self.projection.queries(queries), self.low, self.high), stop_ratio()
        order = gaps.argsort(axis=1)
        far = (queries * queries).sum(axis=1) + self.projection.reach ** 2
        width = int(np.diff(self.starts).max())
        best, found = np.full((len(queries), k), -np.inf), np.zeros((len(queries), k), np.int64)
        reached, going = bounds.copy(), np.arange(len(queries))
        for turn in range(len(self.low)):
            leaf = order[going, turn]
            near = gaps[going, leaf] <= ratio * np.maximum(far[going] - 2 * reached[going], 0)
            going, leaf = going[near], leaf[near]
            if not len(going):
                break
            scores = np.full((len(going), width), -np.inf)
            for one in np.unique(leaf):
                who, start, end = np.flatnonzero(leaf == one), self.starts[one], self.starts[one + 1]
                scores[who, :end - start] = queries[going[who]] @ self.x[start:end].T
            scores = np.hstack((best[going], scores))
            places = np.hstack((found[going], self.starts[leaf][:, None] + np.arange(width)))
            top = np.argpartition(-scores, k - 1, axis=1)[:, :k]
            best[going], found[going] = np.take_along_axis(scores, top, 1), np.take_along_axis(places, top, 1)
            reached[going] = np.maximum(reached[going], best[going].min(axis=1))
        who, place = np.nonzero(best > -np.inf)
        rows = found[who, place]
        # a matrix product rounds by its shape; sums along rows depend on the two vectors alone
        exact = (self.x[rows] * queries[who]).sum(axis=1)
        good = exact >= bounds[who]
        return who[good], self.rows[rows[good]], exact[good]


def nearest_neighbours(vectors: DataFrame, is_query, k: int = 20, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, id, score): for each query row its k nearest other rows, from rank 1.

    ``is_query`` is a condition on the rows. Nearness is the inner product in double
    precision; equal scores are ranked by id. With fewer than k other rows all are
    returned. Vectors that are null, empty, all zero or hold null or non-finite values take
    no part, nor do rows without id. Repeated rows are candidates of their own, but a
    query never finds a row with its own id. All vectors must have the same length.
    """
    spark = vectors.sparkSession
    shared_root(spark)
    v = F.col("vector")
    sound = F.forall(v, lambda e: e.isNotNull() & ~F.isnan(e) & (F.abs(e) < float("inf")))
    rows = (vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
                           is_query.alias("asks"))
            .where(sound & F.exists(v, lambda e: e != 0) & F.col("id").isNotNull()))
    distinct = rows.groupBy("vector").agg(F.min("id").alias("point"), F.max("asks").alias("asks")).checkpoint()
    placed = rows.join(distinct.select("vector", "point"), "vector").select("id", "point", "asks").checkpoint()
    facts = distinct.agg(F.count(F.lit(1)), F.sqrt(F.max(F.aggregate(v, F.lit(0.0), lambda a, e: a + e * e))),
                         F.max(F.size(v))).first()
    points, reach, dimensions = facts[0], facts[1] or 0.0, facts[2] or 1
    projection = Projection(dimensions, reach)
    sample = distinct.select("vector").orderBy(F.xxhash64("vector")).limit(SAMPLE).toArrow().column(0).to_pylist()
    levels = max(int(min(points / BLOCK, len(sample) / 16)), 1).bit_length() - 1
    blocks = Blocks(projection.points(np.array(sample, float).reshape(-1, dimensions)), levels)
    # beyond what the sample can split, blocks are cut into slices by hash
    slices = -(-points // (4 * BLOCK << levels)) or 1
    kind = rows.schema["id"].dataType.simpleString()

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = blocks.of(projection.points(_matrix(batch["vector"], dimensions)))
            yield pa.record_batch([batch["vector"], batch["point"], pa.array(block)], ["vector", "point", "block"])

    def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The blocks that a query still has to search, or the one it lies in if it has no bound yet."""
        for whole in batches:
            for start in range(0, len(whole), QUERIES):
                batch = whole.slice(start, QUERIES)
                x, bounds = _matrix(batch["vector"], dimensions), batch["bound"].to_numpy(zero_copy_only=False)
                asked = projection.queries(x)
                own = blocks.of(asked)[:, None] == np.arange(len(blocks.low))
                far = np.maximum((x * x).sum(axis=1) + reach ** 2 - 2 * bounds, 0)
                near = _gaps(asked, blocks.low, blocks.high) <= stop_ratio() * far[:, None]
                open_blocks = np.where(np.isnan(bounds)[:, None], own, near & ~own)
                ends = np.concatenate(([0], open_blocks.sum(axis=1).cumsum()))
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.nonzero(open_blocks)[1]))
                yield pa.record_batch([batch["vector"], batch["point"], batch["bound"], lists],
                                      ["vector", "point", "bound", "blocks"])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Cell by cell, first its vectors and then the queries that visit it."""
        cell, held, tree, ids = None, [], None, None
        for batch in batches:
            runs = 2 * batch["cell"].to_numpy() + batch["visits"].to_numpy(zero_copy_only=False)
            edges = np.flatnonzero(np.diff(runs, prepend=-1))
            for start, end in zip(edges, [*edges[1:], len(runs)]):
                if runs[start] // 2 != cell:
                    cell, held, tree = runs[start] // 2, [], None
                if runs[start] % 2 == 0:
                    held.append(batch.slice(start, end - start))
                    continue
                if not held:
                    continue
                if tree is None:
                    tree = Tree(np.concatenate([_matrix(b["vector"], dimensions) for b in held]), projection)
                    ids = pa.concat_arrays([b["point"] for b in held])
                for at in range(start, end, QUERIES):
                    asking = batch.slice(at, min(QUERIES, end - at))
                    bounds = asking["bound"].fill_null(-np.inf).to_numpy(zero_copy_only=False)
                    who, found, scores = tree.search(_matrix(asking["vector"], dimensions), bounds, k + 1)
                    yield pa.record_batch([asking["point"].take(pa.array(who)), ids.take(pa.array(found)),
                                           pa.array(scores)], ["query", "point", "score"])

    placed_vectors = (distinct.select("vector", "point")
                      .mapInArrow(assign, f"vector array<double>, point {kind}, block long")
                      .select("vector", "point", F.lit(None).cast("double").alias("bound"), F.lit(False).alias("visits"),
                              (F.col("block") * slices + F.pmod(F.xxhash64("point"), F.lit(slices))).alias("cell")))

    def searched(queries: DataFrame) -> DataFrame:
        sent = (queries.mapInArrow(visits, f"vector array<double>, point {kind}, bound double, blocks array<bigint>")
                .withColumn("block", F.explode("blocks"))
                .withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))))
                .select("vector", "point", "bound", F.lit(True).alias("visits"),
                        (F.col("block") * slices + F.col("slice")).alias("cell")))
        return (placed_vectors.union(sent).repartition("cell").sortWithinPartitions("cell", "visits")
                .mapInArrow(find, f"query {kind}, point {kind}, score double"))

    queries = distinct.where("asks").select("vector", "point", F.lit(None).cast("double").alias("bound"))
    first = searched(queries).checkpoint()
    by_score = Window.partitionBy("query").orderBy(F.desc("score"), "point")
    reached = (first.withColumn("place", F.row_number().over(by_score)).where(F.col("place") == k + 1)
               .select(F.col("query").alias("point"), F.col("score").alias("bound")))
    # a query whose own block held too few vectors goes on without a bound
    again = queries.drop("bound").join(reached, "point", "left").select(
        "vector", "point", F.coalesce("bound", F.lit(float("-inf"))).alias("bound"))
    best = (first.union(searched(again)).withColumn("place", F.row_number().over(by_score))
            .where(F.col("place") <= k + 1).drop("place"))

    # rows of each vector: k + 1 are enough for any query
    per_point = Window.partitionBy("point").orderBy("id")
    sharing = (placed.select("id", "point").withColumn("place", F.row_number().over(per_point))
               .where(F.col("place") <= k + 1).drop("place"))
    asked = placed.where("asks").select(F.col("id").alias("query_id"), F.col("point").alias("query")).distinct()
    ranks = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (asked.join(best, "query").join(sharing, "point").where("id != query_id")
            .withColumn("rank", F.row_number().over(ranks)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
