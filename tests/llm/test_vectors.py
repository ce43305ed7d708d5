"""Clusters and near neighbours of small made-up vectors, against brute force."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskframe.llm import vector_clusters, vector_forest

ODD = [(900, None, "x"), (901, [1.0, None, 0.0, 0.0], "x"), (902, [float("nan")] * 4, "x"), (903, [float("inf"), 0.0, 0.0, 0.0], "x"), (904, [], "x")]
SCHEMA = "vec_id long, embedding array<double>, cluster string"


def brute_clusters(rows: dict[int, list[int]], clusters: int, rounds: int, seed: int) -> dict[int, tuple]:
    """k-means in whole numbers, vector by vector."""
    draw = sorted(rows, key=lambda k: hashlib.sha256(f"{seed}:{k}".encode()).hexdigest())
    centroids = [rows[k] for k in draw[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        members = {}
        for v in rows.values():
            members.setdefault(nearest(v)[1], []).append(v)
        centroids = [[sum(x) // len(members[k]) for x in zip(*members[k])] if k in members else c for k, c in enumerate(centroids)]
    found = {k: nearest(v) for k, v in rows.items()}
    spread = lambda c: sum(d for d, k in found.values() if c in (None, k))
    digest = lambda c: hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest()
    return {k: (c, d, spread(c), spread(None), digest(c)) for k, (d, c) in found.items()}


@pytest.mark.parametrize("clusters, rounds", [(7, 5), (1, 2), (200, 3)])
def test_clusters_equal_brute_force(spark, clusters, rounds):
    r = np.random.default_rng(5)
    values = {k: (r.integers(-40, 40, 4) / 32 + 3 * (k % 5 == 0)).tolist() for k in range(120)}
    values |= {k: values[3] for k in range(120, 150)}  # copies: ties between equal centroids
    vectors = spark.createDataFrame([(k, v, "x") for k, v in values.items()] + ODD + [(905, [1.0], "x")], SCHEMA).repartition(5)
    found = vector_clusters.cluster_vectors(vectors, clusters, rounds, width=4, pivots=3).collect()
    whole = {k: [int(np.floor(256 * x)) for x in v] for k, v in values.items()}
    assert {r[0]: tuple(r[1:]) for r in found} == brute_clusters(whole, clusters, rounds, 2)


def test_no_vectors_give_no_clusters(spark):
    for rows in ([], ODD):
        assert vector_clusters.cluster_vectors(spark.createDataFrame(rows, SCHEMA), width=4).count() == 0


def test_bounds_save_distances():
    r = np.random.default_rng(0)
    centres = r.integers(-5000, 5000, (30, 8))
    vectors = centres[r.integers(0, 30, 2000)] + r.integers(-20, 20, (2000, 8))
    pivots = vector_clusters.choose_pivots(centres, 6)
    cluster, squares, measured = vector_clusters.assign(vectors, vector_clusters.pivot_distances(vectors, pivots), centres, pivots)
    every = ((vectors[:, None] - centres[None]) ** 2).sum(axis=2)
    assert (cluster == every.argmin(axis=1)).all() and (squares == every.min(axis=1)).all()
    assert measured < every.size / 5


def test_near_neighbours_are_found(spark, monkeypatch):
    """Vectors of very different lengths around a few centres; leaves are dealt to several tasks."""
    monkeypatch.setattr(vector_forest, "TILE_ROWS", 100)
    monkeypatch.setattr(vector_forest, "TILE_QUERIES", 8)
    r = np.random.default_rng(2)
    centres = r.normal(size=(12, 4))
    values = centres[r.integers(0, 12, 1500)] * r.uniform(0.2, 3, (1500, 1)) + r.normal(size=(1500, 4)) / 5
    rows = [(k, v.tolist(), "x") for k, v in enumerate(values)]
    vectors = spark.createDataFrame(rows + rows[:3] + ODD + [(905, [0.0] * 4, "x"), (None, [1.0] * 4, "x")], SCHEMA).repartition(5)
    found = vector_forest.near_neighbours(vectors, F.col("vec_id") % 20 == 0, k=5, fit_rows=800, leaf_rows=60).collect()
    by_query = {}
    for row in sorted(found):
        by_query.setdefault(row.query_id, []).append(row)
    assert sorted(by_query) == list(range(0, 1500, 20))
    hits = 0
    for q, rows in by_query.items():
        scores = values @ values[q]
        scores[q] = -np.inf
        assert [row["rank"] for row in rows] == [1, 2, 3, 4, 5]
        assert [row.vec_id for row in rows] == sorted([row.vec_id for row in rows], key=lambda k: (-scores[k], k))
        assert np.allclose([row.score for row in rows], [scores[row.vec_id] for row in rows], rtol=0, atol=1e-12)
        hits += len({row.vec_id for row in rows} & set(np.argsort(-scores)[:5].tolist()))
    assert hits / (5 * len(by_query)) >= 0.9


def test_equal_vectors_rank_by_id(spark):
    """Few vectors, most of them equal, and one of another width."""
    rows = [(k, [0.1, 0.7, 0.3], "x") for k in range(30, 0, -1)] + [(50, [0.9, 0.9, 0.9], "x"), (60, [1.0], "x")]
    found = vector_forest.near_neighbours(spark.createDataFrame(rows, SCHEMA), F.col("vec_id").isin(2, 60), k=4).collect()
    assert [(row.query_id, row["rank"], row.vec_id) for row in sorted(found)] == [(2, 1, 50), (2, 2, 1), (2, 3, 3), (2, 4, 4)]
    assert vector_forest.near_neighbours(spark.createDataFrame(ODD, SCHEMA), F.lit(True)).count() == 0
