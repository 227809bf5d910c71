from __future__ import annotations

from itertools import product

import numpy as np

from strata.llm.lattice import near_embeddings, near_vectors, nearest_e8


def brute(rows, threshold=0.98):
    """Links and smallest reachable key by comparing all pairs."""
    usable = {}
    for key, vector, label in rows:
        if label is not None and vector and None not in vector and np.isfinite(vector).all() and any(vector):
            usable.setdefault((label, len(vector)), []).append((key, np.asarray(vector, dtype=float)))
    links, least = {r[0]: 0 for r in rows}, {r[0]: r[0] for r in rows}
    for members in usable.values():
        keys = np.array([k for k, _ in members])
        unit = np.stack([v / np.linalg.norm(v) for _, v in members])
        near = unit @ unit.T >= threshold
        np.fill_diagonal(near, True)
        low = keys.copy()
        while True:
            new = np.where(near, low, keys.max()).min(axis=1)
            if (new == low).all():
                break
            low = new
        for key, n, least_key in zip(keys, near.sum(axis=1) - 1, low, strict=True):
            links[key], least[key] = int(n), int(least_key)
    return links, least


def test_nearest_point_beats_all_points_around():
    points = np.random.default_rng(1).uniform(-0.5, 0.5, (200, 8))
    around = [p for p in product((-1, 0, 1), repeat=8) if sum(p) % 2 == 0]
    around += [p for p in product((-0.5, 0.5), repeat=8) if sum(p) % 2 == 0]
    distances = ((points[:, None] - np.array(around)) ** 2).sum(axis=2)
    own = ((points - nearest_e8(points) / 2) ** 2).sum(axis=1)
    np.testing.assert_allclose(own, distances.min(axis=1))


def test_links_equal_comparing_all_pairs_with_odd_rows(spark):
    rng = np.random.default_rng(4)
    rows = []
    for centre in rng.normal(size=(60, 16)):
        for _ in range(rng.integers(1, 6)):
            rows.append((len(rows), [float(x) for x in centre + rng.normal(size=16) * 0.08], int(rng.integers(0, 2))))
    copy = rows[3][1]
    rows += [(500 + i, copy, 1) for i in range(50)]
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.0] * 16, [None] + copy[1:], [nan] + copy[1:], [inf] + copy[1:], copy[:5], [2 * x for x in copy]]
    rows += [(600 + i, v, 1) for i, v in enumerate(odd)] + [(700, copy, None), (701, copy, None)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(3)
    got = near_vectors(df, "vec_id", "embedding", "label").collect()
    links, least = brute(rows)
    assert len(got) == len(rows)
    assert {r.vec_id: r.n_links for r in got} == links
    assert {r.vec_id: r.component_id for r in got} == least
    assert near_vectors(df.where("vec_id < 0"), "vec_id", "embedding", "label").count() == 0


def test_query_equals_comparing_all_pairs(spark, sf001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/embeddings.parquet").collect()]
    links, _ = brute(rows)
    assert {r.vec_id: r.n_links for r in near_embeddings(spark, sf001).collect()} == links
