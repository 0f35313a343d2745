"""Vector compression and whitening against plain numpy versions, on vectors made up for these tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from rulefold.llm import jobs, vector_codes, whitening

LAYOUT = "vec_id long, embedding array<double>, label int, codes string, rows int"


@pytest.fixture(scope="module")
def vectors():
    """Correlated vectors far from zero, with repeated rows, repeated ids and rows that can't take part."""
    rng = np.random.default_rng(3)
    x = rng.normal(size=(400, 8)) @ rng.normal(size=(8, 8)) + 40
    x[50:80] = x[49]
    rows = [(int(i), v.tolist(), None if i % 9 == 0 else int(i % 3), "x", 1) for i, v in enumerate(x)]
    odd = [None, [], [None] + [1.0] * 7, [float("nan")] * 8, [float("inf")] * 8]
    return rows + rows[:5] + [(1000 + i, v, None, None, None) for i, v in enumerate(odd)], np.concatenate([x, x[:5]])


def plain_codes(x, parts, entries, rounds):
    grid = np.floor(1024 * x).astype(int).reshape(len(x), parts, -1)
    books = grid[:entries].copy()
    for turn in range(rounds + 1):
        gaps = ((grid[:, None] - books[None]) ** 2).sum(axis=3)
        codes, errors = gaps.argmin(axis=1), gaps.min(axis=1)
        if turn == rounds:
            return codes, errors.sum(axis=1), books.transpose(1, 0, 2)
        for p in range(parts):
            for k in set(codes[:, p]):
                books[k, p] = grid[codes[:, p] == k, p].sum(axis=0) // (codes[:, p] == k).sum()


def test_codes_equal_full_rescans(spark, vectors):
    rows, x = vectors
    order = np.argsort([r[0] for r in rows[:len(x)]], kind="stable")
    codes, errors, books = plain_codes(x[order], parts=4, entries=30, rounds=4)
    coded, found = vector_codes.compress(spark.createDataFrame(rows, LAYOUT).repartition(3), entries=30)
    assert found.tolist() == books.tolist()
    got = sorted((r["vec_id"], r["codes"], r["error"]) for r in coded.collect())
    assert got == sorted((rows[i][0], c, e) for i, c, e in zip(order, codes.tolist(), errors.tolist()))


def test_assignment_prefers_the_lower_of_equally_near_entries():
    x = np.array([[0], [10], [10]])
    entries = np.array([[5], [-5], [15]])
    # the first row's entry 1 stayed, entry 0 moved as near; the others' entry 0 moved away
    codes, errors = vector_codes.assign(
        x, entries, np.array([True, False, False]), np.array([1, 0, 0]), np.array([25, 0, 0]))
    assert codes.tolist() == [0, 0, 0] and errors.tolist() == [25, 25, 25]


def test_distances_stay_exact_for_large_values():
    x, entries = np.array([[(1 << 24) - 1] * 64]), np.array([[-(1 << 24)] * 64])
    assert vector_codes.distances(x, entries).tolist() == [[64 * ((1 << 25) - 1) ** 2]]


def test_whitening_equals_plain_covariances(spark, vectors):
    rows, x = vectors
    grid = np.floor(64 * x)
    centred = grid - grid.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(x))
    expected = centred @ directions[:, ::-1] / np.sqrt(values[::-1])
    df = spark.createDataFrame(rows, LAYOUT).repartition(3)
    model = whitening.fit_whitening(df)
    assert model.rows == len(x)
    assert np.allclose(model.explained, values[::-1] / values.sum())
    white = whitening.whiten(df, model)
    got = {r["vec_id"]: r for r in white.collect()}
    exact = ((len(x) * grid - grid.sum(axis=0)) ** 2).sum(axis=1)
    for (vec_id, *_), coordinates, deviation in zip(rows, expected, exact):
        assert np.allclose(np.abs(got[vec_id]["whitened"]), np.abs(coordinates), atol=1e-6)
        assert got[vec_id]["deviation"] == int(deviation)
    assert white.count() == len(x)
    assert whitening.identity_error(white) < 1e-9


def test_directions_without_variance_are_left_out(spark):
    flat = spark.createDataFrame([(i, [float(i), 2.0 * i, 7.0]) for i in range(20)], "vec_id long, embedding array<float>")
    model = whitening.fit_whitening(flat)
    assert len(model.explained) == 1 and abs(model.explained[0] - 1) < 1e-12
    same = flat.withColumn("embedding", F.array(F.lit(1.0), F.lit(2.0)))
    assert whitening.fit_whitening(same).explained == []
    assert [r["whitened"] for r in whitening.whiten(same, whitening.fit_whitening(same)).collect()] == [[]] * 20


def test_jobs_on_empty_tables_and_tables_of_unusable_vectors(spark, scratch, vectors):
    for name, rows in (("none", []), ("unusable", vectors[0][-5:])):
        spark.createDataFrame(rows, LAYOUT).write.parquet(f"{scratch}/{name}/embeddings.parquet")
        assert jobs.compressed_vectors(spark, f"{scratch}/{name}").count() == 0
        assert jobs.whitened_vectors(spark, f"{scratch}/{name}").count() == 0


def test_label_errors_count_rows_without_label_together(spark, scratch, vectors):
    spark.createDataFrame(vectors[0], LAYOUT).write.parquet(f"{scratch}/embeddings.parquet")
    found = jobs.compressed_vectors(spark, scratch).collect()
    labels, errors = {r[0]: r[2] for r in vectors[0]}, {}
    for r in found:
        errors[labels[r["vec_id"]]] = errors.get(labels[r["vec_id"]], 0) + r["error"]
    assert None in errors and all(r["label_error"] == errors[labels[r["vec_id"]]] for r in found)
