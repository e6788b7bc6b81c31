"""Whitening against plain matrix algebra."""

import numpy as np
import pytest

from tidemark.llm import whitening


def test_refined_vectors_with_clustered_values():
    """Values that single precision can't tell apart, equal ones included."""
    rng = np.random.default_rng(3)
    base, _ = np.linalg.qr(rng.normal(size=(24, 24)))
    values = np.sort(np.concatenate([1 + np.arange(6) * 1e-9, [5.0, 5.0, 5.0], rng.uniform(2, 4, 15)]))[::-1]
    matrix = (base * values) @ base.T
    matrix = (matrix + matrix.T) / 2
    _, start = np.linalg.eigh(matrix.astype(np.float32))
    found, vectors = whitening.refine(matrix, start)
    assert np.abs(found - values).max() < 1e-14 * 5
    assert np.abs(vectors.T @ vectors - np.eye(24)).max() < 1e-15 * 4
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-14
    # Where values are apart by 1e-9, vectors are right to the precision that the matrix itself gives them.
    assert np.abs(np.abs(np.sum(vectors[:, -6:] * base[:, np.argsort(-np.diag(base.T @ matrix @ base))][:, -6:], axis=0)) - 1).max() < 1e-6


def test_whitened_rows(spark):
    rng = np.random.default_rng(1)
    x = rng.integers(-9, 9, (80, 5)) @ rng.integers(-3, 4, (5, 5)) + 1_000_000
    rows = [(i, v) for i, v in enumerate(x.tolist())] + [(100, x[0].tolist()), (101, None), (102, []), (103, [1, 2])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    model = whitening.fit_whitening(table, 3)
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    near = distinct - sums / n
    values, axes = np.linalg.eigh(near.T @ near / n)
    expected = (x - sums / n) @ axes[:, :-4:-1] / np.sqrt(values[:-4:-1])
    found = whitening.whiten(table, model).toPandas()
    assert len(found) == 81 * 3 and model.rows == n and model.identity_error < 1e-12
    for row in found[found.vec_id < 100].itertuples():
        assert abs(row.whitened) == pytest.approx(abs(expected[row.vec_id, row.component - 1]), abs=1e-9)
        assert int(row.deviation) == ((n * x[row.vec_id] - sums) ** 2).sum()
        assert row.explained == pytest.approx(values[-row.component] / values.sum())


def test_tables_without_components(spark):
    table = spark.createDataFrame([(1, [3, 4]), (2, [3, 4])], "vec_id long, vector array<long>")
    for rows in (table, table.limit(0)):
        assert whitening.whiten(rows, whitening.fit_whitening(rows, 4)).count() == 0
    line = spark.createDataFrame([(i, [i, 2 * i, 1 << 50]) for i in range(6)], "vec_id long, vector array<long>")
    model = whitening.fit_whitening(line, 4)
    assert len(model.values) == 1 and whitening.whiten(line, model).count() == 6


def test_deviation_beyond_64_bits(spark):
    table = spark.createDataFrame([(1, [1 << 40, 0]), (2, [0, 5]), (3, [7, 0])], "vec_id long, vector array<long>")
    found = whitening.whiten(table, whitening.fit_whitening(table, 1)).collect()
    sums = [(1 << 40) + 7, 5]
    assert {int(r.deviation) for r in found} == {sum((3 * a - s) ** 2 for a, s in zip(v, sums)) for v in ([1 << 40, 0], [0, 5], [7, 0])}
