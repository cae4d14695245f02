"""Whitening against numpy's own eigenvectors, and exact sums against Python's integers."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderguard.llm import jobs, whitening
from orderguard.llm.eigen import leading_eigenvectors
from orderguard.session import work_dir

SCHEMA = "vec_id long, embedding array<float>, whitened string"


@pytest.mark.parametrize("kind", ["plain", "clusters", "equal", "diagonal", "zero", "one"])
def test_eigenvectors_solve_the_matrix(kind):
    draw = np.random.default_rng(2)
    n = 1 if kind == "one" else 30
    values = {"clusters": np.repeat([5.0, 5.0 + 1e-9, 2.0], 10), "equal": np.ones(n), "zero": np.zeros(n)}.get(kind, draw.random(n) * 100)
    axes = np.eye(n) if kind == "diagonal" else np.linalg.qr(draw.standard_normal((n, n)))[0]
    matrix = axes @ np.diag(values) @ axes.T
    found, vectors = leading_eigenvectors(matrix, 8)
    k = min(8, n)
    assert np.allclose(found, np.sort(values)[::-1][:k], atol=1e-12)
    assert np.allclose(vectors.T @ vectors, np.eye(k), atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-11)


def test_job_equals_whole_matrix_computation(spark):
    draw = np.random.default_rng(3)
    data = (draw.standard_normal((400, 12)) * np.linspace(0.1, 2, 12)).astype(np.float32)
    rows = [(k, [float(c) for c in v], "x") for k, v in enumerate(data)]
    odd = [(900, None, "x"), (901, [float("nan")] * 12, "x"), (902, [float("-inf")] + [0.0] * 11, "x"), (903, [None] + [0.0] * 11, "x"), (3, rows[3][1], None)]
    folder = work_dir(spark, "test-embeddings")
    spark.createDataFrame(rows + odd, SCHEMA).repartition(6).write.parquet(f"{folder}/embeddings.parquet")
    got = jobs.whitened_embeddings(spark, folder).collect()

    data = np.vstack([data, data[3:4]])
    x = [[math.floor(1024 * float(c)) + 100000 for c in v] for v in data]
    n, sums = len(x), [sum(column) for column in zip(*x)]
    deviation = [sum((n * c - s) ** 2 for c, s in zip(v, sums)) for v in x]
    centred = np.array(x) - np.array(sums) / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1][:8], vectors[:, ::-1][:, :8]
    want = centred @ vectors / np.sqrt(values)
    assert len(got) == 8 * n and {r.n for r in got} == {n} and len({r.identity_error for r in got}) == 1
    assert 0 <= got[0].identity_error < 1e-9
    signs = {r.component: np.sign(r.whitened * want[0, r.component - 1]) for r in got if r.vec_id == 0}
    for r in got:
        assert r.deviation == deviation[r.vec_id]
        assert abs(r.whitened * signs[r.component] - want[r.vec_id, r.component - 1]) < 1e-8
        assert abs(r.explained - values[r.component - 1] / np.trace(centred.T @ centred / n)) < 1e-9


def test_odd_tables(spark):
    for rows, count in [([], 0), ([(1, None, "x")], 0), ([(1, [1.0, 2.0], "x")] * 3, 3), ([(1, [], "x")], 1)]:
        table = spark.createDataFrame(rows, SCHEMA)
        model = whitening.fit_whitening(whitening.usable_vectors(table).select("embedding"))
        answer = whitening.whiten(table, model)
        assert answer.columns == ["vec_id", "whitened", "deviation"]
        assert [len(r.whitened) for r in answer.collect()] == [0] * count  # no variance, no component
    uneven = spark.createDataFrame([(1, [1.0], "x"), (2, [1.0, 2.0], "x")], SCHEMA).coalesce(1).select("embedding")
    with pytest.raises(Exception, match="one length"):
        whitening.fit_whitening(uneven)
    table = spark.createDataFrame([(1, [1.0, 3.0], "x"), (2, [3.0, 3.0], "x")], SCHEMA)
    model = whitening.fit_whitening(table.select("embedding"))
    assert len(model["variances"]) == 1
    assert whitening.whiten(table, model).select(F.abs(F.get("whitened", F.lit(0))).alias("w")).distinct().first().w == pytest.approx(1)
