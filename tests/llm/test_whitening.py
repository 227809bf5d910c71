from __future__ import annotations

import math

import numpy as np
import pytest

from strata.llm.whitening import summed_products, whiten, whitened_embeddings


def plain(vectors: dict, components: int = 16):
    """Whitened values by the textbook: centre the distinct grid vectors, then eigh."""
    grid = {k: [math.floor(64 * float(c)) + 1_000_000 for c in v] for k, v in vectors.items()}
    fit = sorted(set(map(tuple, grid.values())))
    n, sums = len(fit), [sum(column) for column in zip(*fit, strict=True)]
    centred = np.array([[(n * x - s) / n for x, s in zip(v, sums, strict=True)] for v in fit])
    variances, directions = np.linalg.eigh(centred.T @ centred / n)
    order = np.argsort(-variances)[:components]
    values = {k: np.array([(n * x - s) / n for x, s in zip(v, sums, strict=True)]) @ directions[:, order] / np.sqrt(variances[order]) for k, v in grid.items()}
    deviation = {k: sum((n * x - s) ** 2 for x, s in zip(v, sums, strict=True)) for k, v in grid.items()}
    return n, values, deviation, variances[order] / variances.sum()


def compare(rows, vectors, components):
    n, values, deviation, explained = plain(vectors, components)
    got = {(r.vec_id, r.component): r for r in rows}
    assert len(got) == len(rows) == len(vectors) * len(explained)
    for c in range(len(explained)):
        ours = np.array([got[k, c + 1].whitened for k in vectors])
        theirs = np.array([values[k][c] for k in vectors])
        sign = np.sign(ours @ theirs)
        assert np.allclose(ours, sign * theirs, atol=1e-6)
        assert got[next(iter(vectors)), c + 1].explained == pytest.approx(explained[c], rel=1e-9)
    assert all(r.n == n and r.deviation == deviation[r.vec_id] and r.identity_error < 1e-9 for r in rows)


@pytest.mark.parametrize("spread", [3, 1 << 35])
def test_products_are_exact(spread):
    vectors = np.random.default_rng(1).integers(-spread, spread, (200, 5)) + 10**6
    sums, products = summed_products(vectors)
    exact = vectors.astype(object)
    assert (sums == exact.sum(axis=0)).all() and (products == exact.T @ exact).all()


def test_odd_vectors(spark):
    rng = np.random.default_rng(5)
    vectors = {i: (rng.normal(size=6) * [9, 5, 3, 2, 1, 0.5] + 70_000).tolist() for i in range(90)}
    vectors |= {100 + i: vectors[0] for i in range(40)}  # copies weigh once
    rows = [(i, v, 1, "x") for i, v in vectors.items()]
    rows += [(900, None, 1, "x"), (901, [1.0, None, 0, 0, 0, 0], 1, "x"), (902, [float("nan")] * 6, 1, None)]
    rows += [(903, [float("inf"), 0, 0, 0, 0, 0], 1, "x"), (904, [1.0], None, "x"), (905, [], 1, "x")]
    rows = [(i, v and [None if c is None else float(c) for c in v], n, x) for i, v, n, x in rows]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, n int, key string").repartition(4)
    compare(whiten(table, "vec_id", "embedding", 4).collect(), vectors, 4)
    assert whiten(table.where("vec_id >= 900 AND vec_id < 904"), "vec_id", "embedding").count() == 0
    assert whiten(table.where("vec_id >= 100"), "vec_id", "embedding").count() == 0  # one vector has no variance
    flat = table.where("vec_id IN (1, 2, 3)")  # three points span a plane
    assert {r.component for r in whiten(flat, "vec_id", "embedding").collect()} == {1, 2}
    assert whiten(flat.unionByName(flat), "vec_id", "embedding").count() == 12


def test_every_embedding(spark, sf001):
    vectors = {r.vec_id: r.embedding for r in spark.read.parquet(f"{sf001}/embeddings.parquet").collect() if r.embedding}
    compare(whitened_embeddings(spark, sf001).collect(), vectors, 16)
