"""Centroid clustering against a version that compares everything."""

import hashlib

import numpy as np
import pytest

from termindex.llm.clustering import cluster_vectors, loosening


def _plain(rows, clusters, rounds, size, scale):
    x = {k: np.floor(scale * np.array(v)).astype(int) for k, v in rows}
    first = sorted(x, key=lambda k: hashlib.sha256(f"1:{k}".encode()).hexdigest())[:clusters]
    centres = [x[k] for k in first]
    for step in range(rounds + 1):
        apart = {k: [int(((v - c) ** 2).sum()) for c in centres] for k, v in x.items()}
        own = {k: d.index(min(d)) for k, d in apart.items()}
        if step < rounds:
            members = [[x[k] for k in x if own[k] == c] for c in range(len(centres))]
            centres = [np.sum(m, 0) // len(m) if m else c for m, c in zip(members, centres)]
    inertia = [sum(apart[k][c] for k in x if own[k] == c) for c in range(len(centres))]
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    return {(k, own[k], apart[k][own[k]], inertia[own[k]], sum(inertia), digest[own[k]]) for k in x}


@pytest.mark.parametrize(("clusters", "rounds", "spread"), [(16, 3, 0.3), (5, 8, 0.05), (40, 2, 1.0), (1, 2, 1.0)])
def test_clusters(spark, clusters, rounds, spread):
    draw = np.random.default_rng(8)
    middles = draw.normal(size=(12, 8))
    rows = [(k, (middles[k % 12] + spread * draw.normal(size=8)).round(2).tolist()) for k in range(900)]
    rows += [(k + 900, rows[k % 3][1]) for k in range(100)]
    odd = [(2000, None), (2001, [float("nan")] * 8), (2002, [None] * 8), (2003, []), (2004, [1.0] * 7), (None, [1.0] * 8)]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, embedding array<double>, cluster string").repartition(5)
    found = cluster_vectors(table, clusters, rounds, 8).collect()
    assert {tuple(r)[:6] for r in found} == _plain(rows, clusters, rounds, 8, 64)
    if spread < 0.1:
        assert sum(r.scanned for r in found) < len(found) / 4


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.5, 1.0]), (2, [0.5, 1.0]), (2, [0.5, 1.0])], "vec_id long, embedding array<double>")
    found = cluster_vectors(table, size=2).collect()
    assert [(r.cluster, r.distance, r.inertia) for r in found] == [(0, 0, 0)] * 3
    assert cluster_vectors(table.limit(0), size=2).collect() == []


def test_bounds_hold_and_are_less_than_the_whole_drift():
    draw = np.random.default_rng(9)
    tighter = 0
    for _ in range(300):
        old = draw.normal(size=(6, 4)) * 10
        new = old + draw.normal(size=(6, 4)) * draw.choice([0, 0.1, 5])
        radius = draw.uniform(0, 8, size=6)
        loosened = loosening(old, new, radius)
        for k in range(6):
            ways = draw.normal(size=(200, 4))
            x = old[k] + ways / np.linalg.norm(ways, axis=1)[:, None] * radius[k] * draw.uniform(size=(200, 1)) ** 0.2
            nearer = [np.linalg.norm(x - old[j], axis=1) - np.linalg.norm(x - new[j], axis=1) for j in range(6) if j != k]
            assert np.max(nearer) <= loosened[k]
            tighter += loosened[k] < 0.95 * np.delete(np.linalg.norm(old - new, axis=1), k).max()
    assert tighter > 500
