"""Whitening of embeddings, with covariances from exact sums of squares only.

Components are put on a grid of whole numbers and centred on the whole number below
their mean. Spark then adds up the squares of each centred dimension and of the sum of
each two dimensions, without rounding. By polarisation these squares hold all
covariances: 2 cov(a, b) = var(a + b) - var(a) - var(b). What the mean has after the
decimal point is taken off in whole numbers too, so large means cost no precision.
Only one number for each pair of dimensions reaches the driver, which takes the
eigenvectors of the assembled matrix.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulefold.llm.vectors import grid, is_sound

STEPS = 64


@dataclass
class Whitening:
    """What whitening needs: grid values are centred on ``centre + rest / rows`` and projected by ``matrix``."""

    rows: int
    centre: np.ndarray
    rest: np.ndarray
    matrix: np.ndarray
    explained: list[float]


def _sound(vectors: DataFrame, vector_col: str) -> DataFrame:
    return vectors.select(F.col(vector_col).alias("vector")).where(is_sound(F.col("vector")))


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        x = grid(batch.column("vector"), STEPS)
        yield pa.RecordBatch.from_pydict({
            "a": np.arange(x.shape[1]), "total": x.sum(axis=0), "rows": np.full(x.shape[1], len(x))})


def fit_whitening(vectors: DataFrame, components: int = 32, vector_col: str = "embedding") -> Whitening:
    """Learn up to ``components`` directions from all vectors, by falling variance.

    Vectors that are null, empty or hold null or non-finite values take no part. The
    others must have the same length. Directions without variance are left out, so a
    table whose vectors are all equal, or an empty one, gives none.
    """
    sound = _sound(vectors, vector_col)
    sums = sorted(sound.mapInArrow(_add_up, "a long, total long, rows long")
                  .groupBy("a").agg(F.sum("total"), F.sum("rows")).collect())
    if not sums:
        return Whitening(0, np.zeros(0, np.int64), np.zeros(0), np.zeros((0, 0)), [])
    rows, size = sums[0][2], len(sums)
    centre = np.array([total // rows for _, total, _ in sums])
    rest = [total % rows for _, total, _ in sums]

    def squares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.ascontiguousarray((grid(batch.column("vector"), STEPS) - centre).T)
            # so many vectors at once that their squares can't outgrow a long
            step = (1 << 62) // (4 * int(np.abs(x).max(initial=1)) ** 2)
            for first in range(0, len(batch), step):
                part = x[:, first:first + step]
                for a in range(size):
                    both = part[a:] + part[a]
                    both[0] = part[a]  # the dimension by itself
                    yield pa.RecordBatch.from_pydict({
                        "a": np.full(size - a, a), "b": np.arange(a, size), "total": np.einsum("ij,ij->i", both, both)})

    pairs = (sound.mapInArrow(squares, "a long, b long, total long")
             .groupBy("a", "b").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect())
    # rows^2 times the variance of each dimension, and of each sum of two
    spread = {(a, b): rows * int(total) - (rest[a] + (rest[b] if a != b else 0)) ** 2 for a, b, total in pairs}
    covariance = np.zeros((size, size))
    for (a, b), both in spread.items():
        twice = 2 * both if a == b else both - spread[a, a] - spread[b, b]
        covariance[a, b] = covariance[b, a] = twice / (2 * rows * rows)
    values, directions = np.linalg.eigh(covariance)
    values, directions = values[::-1][:components], directions[:, ::-1][:, :components]
    varied = values > size * np.finfo(float).eps * max(values[0], 0)
    return Whitening(rows, centre, np.array(rest) / rows, directions[:, varied] / np.sqrt(values[varied]),
                     (values[varied] / np.trace(covariance)).tolist())


def whiten(vectors: DataFrame, model: Whitening, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(id, deviation, whitened): each vector in uncorrelated coordinates of variance 1.

    ``deviation`` is the squared distance to the mean on the grid, times the square of
    the number of rows, as an exact whole number; it is null where it outgrows a long.
    Vectors that took no part in fitting have no row here. Repeated rows and rows
    without id keep a row each.
    """
    rows, rest = model.rows, np.rint(model.rest * model.rows).astype(np.int64)
    own = int(sum(r * r for r in rest.tolist()))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = grid(batch.column("vector"), STEPS) - model.centre
            squares, mixed = np.einsum("ij,ij->i", x, x).tolist(), (x @ rest).tolist()
            exact = [rows * rows * s - 2 * rows * m + own for s, m in zip(squares, mixed)]
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), pa.array([e if e < 1 << 63 else None for e in exact], pa.int64()),
                pa.array(list((x - model.rest) @ model.matrix), pa.list_(pa.float64()))],
                ["id", "deviation", "whitened"])

    chosen = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).where(
        is_sound(F.col("vector")))
    kind = chosen.schema["id"].dataType.simpleString()
    return chosen.mapInArrow(project, f"id {kind}, deviation long, whitened array<double>").withColumnRenamed(
        "id", id_col)


def identity_error(whitened: DataFrame, column: str = "whitened") -> float:
    """The largest difference between the covariance matrix of whitened vectors and the identity."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = batch.column(0).flatten().to_numpy(zero_copy_only=False)
            x = flat.reshape(len(batch), -1 if len(flat) else 0)
            a, b = np.triu_indices(x.shape[1])
            yield pa.RecordBatch.from_pydict({"a": a, "b": b, "total": (x.T @ x)[a, b], "rows": np.full(len(a), len(x))})

    found = (whitened.select(column).mapInArrow(products, "a long, b long, total double, rows long")
             .groupBy("a", "b").agg((F.sum("total") / F.sum("rows")).alias("mean")).collect())
    return max((abs(mean - (a == b)) for a, b, mean in found), default=0.0)
