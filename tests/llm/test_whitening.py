"""Whitening against a dense eigenvalue routine and exact whole-number arithmetic."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

from corpuslog.llm import whitening as W


def check_components(matrix, count):
    values, vectors = W.leading_components(matrix, count)
    want = np.linalg.eigvalsh(matrix)[::-1][: len(values)]
    size = want[0]
    assert np.allclose(values, want, rtol=0, atol=1e-13 * len(matrix) * size)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-12 * len(matrix) * size)
    return values


def test_components_of_symmetric_matrices():
    random = np.random.default_rng(7)
    for size in (1, 2, 3, 17, 64):
        rows = random.standard_normal((200, size)) * np.geomspace(1, 1e-3, size)
        assert len(check_components(rows.T @ rows, 8)) == min(8, size)
    turned = np.linalg.qr(random.standard_normal((30, 30)))[0]
    equal = np.array([5.0] * 4 + [5 - 1e-12, 3, 3, 3, 1] + [0.5] * 21)
    check_components((turned * equal) @ turned.T, 8)
    check_components(np.diag([2.0] * 6), 8)
    assert len(check_components(np.diag([4.0, 0, 1, 0]), 8)) == 2


def by_plain_arithmetic(vectors, scale, shift):
    numbers = [[math.floor(scale * c) + shift for c in v] for v in vectors]
    n, sums = len(numbers), [sum(column) for column in zip(*numbers)]
    centred = np.array(numbers, float) - np.array(sums) / n
    deviations = [sum((n * x - s) ** 2 for x, s in zip(row, sums)) for row in numbers]
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    return deviations, centred @ axes[:, ::-1], values[::-1]


def compare(rows, ids, vectors, components, scale, shift):
    deviations, along, values = by_plain_arithmetic(vectors, scale, shift)
    places = {doc: k for k, doc in enumerate(ids)}
    found = np.zeros((len(ids), components))
    assert len(rows) == len(ids) * components
    for r in rows:
        assert r.deviation == deviations[places[r.vec_id]] and r.n == len(ids) and r.identity_error < 1e-9
        assert r.explained == pytest.approx(values[r.component - 1] / values.sum(), rel=1e-9)
        found[places[r.vec_id], r.component - 1] = r.whitened
    want = along[:, :components] / np.sqrt(values[:components])
    assert np.allclose(found * np.sign((found * want).sum(axis=0)), want, atol=1e-7)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stored_embeddings(spark, folder):
    table = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], folder, "embeddings.parquet"))
    usable = [r for r in table.collect() if r.embedding and all(c is not None and math.isfinite(c) for c in r.embedding)]
    rows = W.whiten(table, 8, 1024.0, 100_000).collect()
    compare(rows, [r.vec_id for r in usable], [r.embedding for r in usable], 8, 1024.0, 100_000)


SCHEMA = "vec_id long, embedding array<double>, n string, id string"


def test_rows_that_take_no_part_and_very_large_entries(spark):
    random = np.random.default_rng(2)
    vectors = [[float(c) for c in v] for v in random.standard_normal((40, 3)) * 1e8]
    odd = [None, [], [1.0, None, 2.0], [1.0, math.nan, 2.0], [math.inf, 0.0, 0.0], [1.0, 2.0]]
    table = spark.createDataFrame([(k, v, "", "") for k, v in enumerate(vectors + odd)], SCHEMA)
    compare(W.whiten(table, 8).collect(), list(range(40)), vectors, 3, 1024.0, 0)


def test_equal_vectors_single_ones_and_no_rows(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0], "", ""), (1, [1.0, 2.0], "", ""), (None, [1.0, 2.0], "", "")], SCHEMA)
    assert W.whiten(table).collect() == [] and W.whiten(table.limit(0)).collect() == []
    more = table.unionByName(spark.createDataFrame([(None, [1.0, 6.0], "", "")], SCHEMA))
    rows = W.whiten(more).collect()
    assert len(rows) == 4 and {r.component for r in rows} == {1} and {r.explained for r in rows} == {1.0}
