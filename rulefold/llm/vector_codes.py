"""Vector compression: each vector becomes a few bytes, one codebook entry for each of its parts.

Codebooks are fitted by Lloyd's rounds on a grid of whole numbers, so every distance and
mean is exact and results don't depend on how rows are spread. Each row keeps its parts'
entries and distances from round to round. If a part's entry didn't move, its distance
still holds and no other unmoved entry can have come closer: the part is compared with
the moved entries only. A part whose entry moved is compared with all. As codebooks
settle, few entries move and rounds get cheap.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulefold.llm.vectors import grid, is_sound
from rulefold.session import drop_run_folder, run_folder

STEPS, PARTS, ENTRIES, ROUNDS = 1024, 4, 256, 4


def distances(x: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of ``x`` to all entries, exact for whole numbers."""
    # float products are exact as long as no sum passes 2^53
    most = max(np.abs(x).max(initial=0), np.abs(entries).max(initial=0))
    if 4 * x.shape[1] * int(most) ** 2 < 1 << 53:
        x, entries = x.astype(float), entries.astype(float)
    found = (x * x).sum(axis=1)[:, None] - 2 * (x @ entries.T) + (entries * entries).sum(axis=1)
    return found.astype(np.int64)


def assign(x: np.ndarray, entries: np.ndarray, moved: np.ndarray, codes: np.ndarray,
           errors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's nearest entry, the lower one of equals, and its distance.

    ``codes`` and ``errors`` are those from before the entries marked in ``moved`` moved.
    """
    codes, errors = codes.copy(), errors.copy()
    active, lost = np.flatnonzero(moved), moved[codes]
    for rows, candidates in ((np.flatnonzero(lost), np.arange(len(entries))), (np.flatnonzero(~lost), active)):
        if not len(rows) or not len(candidates):
            continue
        found = distances(x[rows], entries[candidates])
        at = found.argmin(axis=1)
        best, code = found[np.arange(len(rows)), at], candidates[at]
        better = lost[rows] | (best < errors[rows]) | ((best == errors[rows]) & (code < codes[rows]))
        codes[rows[better]], errors[rows[better]] = code[better], best[better]
    return codes, errors


def _lists(rows: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], pa.array(rows.ravel()))


def _assigner(entries: np.ndarray, moved: np.ndarray):
    parts = len(entries)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = grid(batch.column("vector"), STEPS).reshape(len(batch), parts, -1)
            codes, errors = (batch.column(c).flatten().to_numpy().reshape(len(batch), parts)
                             for c in ("codes", "errors"))
            found = [assign(x[:, p], entries[p], moved[p], codes[:, p], errors[:, p]) for p in range(parts)]
            codes, errors = (np.stack(f, axis=1) for f in zip(*found))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("id", "label", "vector")), _lists(codes), _lists(errors)],
                ["id", "label", "vector", "codes", "errors"])
    return run


def _member_sums(shape: tuple[int, int, int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, uses = np.zeros(shape, np.int64), np.zeros(shape[:2], np.int64)
        for batch in batches:
            x = grid(batch.column("vector"), STEPS).reshape(len(batch), shape[0], shape[2])
            codes = batch.column("codes").flatten().to_numpy().reshape(len(batch), shape[0])
            for p in range(shape[0]):
                np.add.at(sums[p], codes[:, p], x[:, p])
                uses[p] += np.bincount(codes[:, p], minlength=shape[1])
        part, entry = np.nonzero(uses)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part), pa.array(entry), pa.array(uses[part, entry]), _lists(sums[part, entry])],
            ["part", "entry", "uses", "sums"])
    return run


def compress(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
             parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """(id, label, codes, error) of every vector, and the codebooks as [part, entry, position] on the grid.

    A vector is cut into ``parts`` equal parts. Each part's codebook starts as that part of
    the vectors with the smallest ids (equal ids by vector, missing ids last), so fewer
    than ``entries`` vectors give shorter codebooks. ``codes`` holds the nearest entry of
    each part and ``error`` the squared distances summed over the parts. Vectors that are
    null, empty or hold null or non-finite values are left out. The others must have the
    same length, a multiple of ``parts``. Repeated rows are coded alike. An empty table
    gives an empty result and empty codebooks.
    """
    spark = vectors.sparkSession
    state = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"),
                           F.col(vector_col).alias("vector")).where(is_sound(F.col("vector")))
    first = state.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).select("vector").toArrow()
    start = grid(first.column(0).combine_chunks(), STEPS)
    if start.shape[1] % parts:
        raise ValueError(f"vectors of {start.shape[1]} components can't be cut into {parts} equal parts")
    books = start.reshape(len(start), parts, start.shape[1] // parts).transpose(1, 0, 2).copy()
    moved = np.ones(books.shape[:2], dtype=bool)
    state = state.withColumn("codes", F.array_repeat(F.lit(0).cast("bigint"), parts)).withColumn(
        "errors", F.col("codes"))
    layout, path = state.schema, None
    for turn in range(rounds + 1 if len(start) else 0):
        before, path = path, run_folder(spark, "vector-codes")
        state.mapInArrow(_assigner(books, moved), layout).write.parquet(path)
        state = spark.read.parquet(path)
        if before:
            drop_run_folder(spark, before)
        if turn == rounds:
            break
        members = state.select("vector", "codes").mapInArrow(
            _member_sums(books.shape), "part long, entry long, uses long, sums array<bigint>")
        sums = members.groupBy("part", "entry").agg(
            F.sum("uses").alias("uses"), F.array(*[F.sum(F.col("sums")[i]) for i in range(books.shape[2])]).alias("sums"))
        means = books.copy()
        for part, entry, uses, total in sums.collect():
            means[part, entry] = np.array(total) // uses
        moved, books = (means != books).any(axis=2), means
    error = F.aggregate("errors", F.lit(0).cast("bigint"), lambda a, e: a + e)
    return state.select(F.col("id").alias(id_col), F.col("label").alias(label_col), "codes", error.alias("error")), books
