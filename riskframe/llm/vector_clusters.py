"""Centroid clustering of integer vectors that skips most distances with a table of fixed pivots.

The distance of every vector to a few pivots is computed once and stored beside it.  In each round the
centroids are measured against the same pivots: by the triangle inequality, the largest difference
between the two sets of pivot distances is a lower bound for the distance between vector and centroid.
Only centroids whose bound does not exceed the best distance known so far get an exact one.

Vectors stay where they are stored.  A round returns one row of sums per task and cluster.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.session import reliable_checkpoint

#: Room for rounding errors in the bounds, as a share of the distances involved.
SLACK = 1e-9
_ROWS = 8192
_FACTS = "cluster_inertia long, inertia long, centroid_sha256 string"


def _squares(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    apart = vectors - point
    return np.einsum("ij,ij->i", apart, apart)


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Euclidean distances, a column per pivot."""
    return np.sqrt(np.stack([_squares(vectors, p) for p in pivots], axis=1).astype(np.float64))


def choose_pivots(points: np.ndarray, n: int) -> np.ndarray:
    """Up to ``n`` of the ``points``, each the farthest from those chosen before it."""
    chosen = [0]
    nearest = _squares(points, points[0])
    while len(chosen) < n and nearest.max() > 0:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, _squares(points, points[chosen[-1]]))
    return points[chosen]


def assign(vectors: np.ndarray, stored: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """The nearest centroid of every vector, its squared distance, and how many exact distances that took.

    ``stored`` holds the vectors' distances to the pivots.  Ties go to the smaller number.
    """
    ours = pivot_distances(centroids, pivots)
    bounds = np.zeros((len(vectors), len(centroids)))
    for p in range(ours.shape[1]):
        np.maximum(bounds, np.abs(stored[:, p, None] - ours[None, :, p]), out=bounds)
    bounds -= SLACK * (1 + stored.max(axis=1, initial=0)[:, None] + ours.max())
    first = bounds.argmin(axis=1)
    apart = vectors - centroids[first]
    best, cluster, measured = np.einsum("ij,ij->i", apart, apart), first, len(vectors)
    reach = np.sqrt(best.astype(np.float64))
    for c in np.argsort(bounds.mean(axis=0), kind="stable") if len(vectors) else ():
        rows = np.flatnonzero((bounds[:, c] <= reach) & (first != c))
        squares = _squares(vectors[rows], centroids[c])
        better = (squares < best[rows]) | ((squares == best[rows]) & (c < cluster[rows]))
        rows, squares = rows[better], squares[better]
        best[rows], cluster[rows], reach[rows] = squares, c, np.sqrt(squares.astype(np.float64))
        measured += len(better)
    return cluster, best, measured


def _matrix(column: pa.Array, dtype: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype, copy=False).reshape(len(column), -1)


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low in range(0, batch.num_rows, _ROWS):
            yield batch.slice(low, _ROWS)


def _measure(batches: Iterator[pa.RecordBatch], pivots: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Adds the pivot distances to every row."""
    for batch in _pieces(batches):
        distances = pivot_distances(_matrix(batch.column("vector"), np.int64), pivots)
        lists = pa.ListArray.from_arrays(np.arange(0, distances.size + 1, distances.shape[1], dtype=np.int32), distances.ravel())
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("vector"), lists], ["id", "vector", "distances"])


def _sums(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, pivots: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One row per cluster that the task has vectors of: their number and componentwise sum."""
    counts, sums = np.zeros(len(centroids), dtype=np.int64), np.zeros(centroids.shape, dtype=np.int64)
    for batch in _pieces(batches):
        vectors = _matrix(batch.column("vector"), np.int64)
        cluster, _, _ = assign(vectors, _matrix(batch.column("distances"), np.float64), centroids, pivots)
        order = np.argsort(cluster, kind="stable")
        present, starts = np.unique(cluster[order], return_index=True)
        if len(present):
            counts[present] += np.diff(np.append(starts, len(order)))
            sums[present] += np.add.reduceat(vectors[order], starts, axis=0)
    full = np.flatnonzero(counts)
    yield pa.RecordBatch.from_pydict({"cluster": full.astype(np.int32), "n": counts[full], "sums": pa.array(sums[full].tolist(), pa.list_(pa.int64()))})


def _nearest(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, pivots: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in _pieces(batches):
        vectors = _matrix(batch.column("vector"), np.int64)
        cluster, squares, _ = assign(vectors, _matrix(batch.column("distances"), np.float64), centroids, pivots)
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(cluster.astype(np.int32)), pa.array(squares)], ["id", "cluster", "distance"])


def whole_vectors(vector: Column, width: int, scale: float) -> tuple[Column, Column]:
    """Whether ``vector`` has ``width`` finite components, and its components as ``floor(scale * x)``."""
    usable = (F.size(vector) == width) & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce(usable, F.lit(False)), F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def cluster_vectors(
    vectors: DataFrame, clusters: int = 40, rounds: int = 5, seed: int = 2, width: int = 64, scale: float = 256.0,
    pivots: int = 12, id_column: str = "vec_id", vector_column: str = "embedding",
) -> DataFrame:
    """Assigns every vector to one of ``clusters`` centroids after ``rounds`` of moving them.

    Components count as ``floor(scale * x)``, so all distances are exact whole numbers, the same on every
    run and partitioning; they must stay below 2^63.  The centroids start as the vectors whose
    SHA-256 of ``seed:id`` comes first, fewer if there are fewer vectors.  A round assigns every vector to
    the nearest centroid (ties: the smaller number) and moves each centroid to the floor of its vectors'
    mean; a centroid without vectors stays.

    Returns ``id_column``, ``cluster``, ``distance`` (squared), ``cluster_inertia``, ``inertia`` (distances summed
    over the cluster and over all) and ``centroid_sha256`` (of the final components, joined by commas).
    Vectors that are null, of another width, or hold null or non-finite components are left out.
    Repeated rows are clustered one by one; a row without an id is assigned, but can start a cluster only
    where ids run out.  An empty table gives an empty result.  Other columns are ignored.
    """
    usable, whole = whole_vectors(F.col(vector_column), width, scale)
    rows = vectors.where(usable).select(F.col(id_column).cast("long").alias("id"), whole.alias("vector"))
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    starts = rows.orderBy(draw.asc_nulls_last(), "vector").limit(clusters).collect()
    centroids = np.array([r.vector for r in starts], dtype=np.int64).reshape(-1, width)
    if not starts:
        return vectors.sparkSession.createDataFrame([], f"{id_column} long, cluster int, distance long, {_FACTS}")
    table = choose_pivots(centroids, pivots)
    rows = reliable_checkpoint(rows.mapInArrow(lambda b: _measure(b, table), "id long, vector array<long>, distances array<double>"))
    for _ in range(rounds):
        partial = rows.mapInArrow(lambda b, c=centroids: _sums(b, c, table), "cluster int, n long, sums array<long>")
        totals = partial.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums")[i]) for i in range(width)]).alias("sums"))
        moved = centroids.copy()
        for r in totals.collect():
            moved[r.cluster] = [s // r.n for s in r.sums]
        if np.array_equal(moved, centroids):
            break
        centroids = moved
    found = reliable_checkpoint(rows.mapInArrow(lambda b: _nearest(b, centroids, table), "id long, cluster int, distance long"))
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    inertia = {r.cluster: r.inertia for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    facts = [(c, inertia[c], sum(inertia.values()), digests[c]) for c in inertia]
    facts = vectors.sparkSession.createDataFrame(facts, f"cluster int, {_FACTS}")
    return found.join(F.broadcast(facts), "cluster").select(
        F.col("id").alias(id_column), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def embedding_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cluster of every embedding among forty, its distance from the centroid and the spread of the cluster."""
    return cluster_vectors(spark.read.parquet(f"{base_dir}/embeddings.parquet"))
