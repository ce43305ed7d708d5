"""Exact top-k search by inner product with the threshold algorithm.

Vectors are packed into blocks that hold, for every dimension, the rows in order of their value.
A search reads these lists from both ends in growing steps and scores each row when it first
appears.  No unseen row can beat the sum of the values last read, weighted by the query, so a query
stops once that bound falls below its k-th best score.

Blocks of queries meet blocks of vectors in a grid, each pair once, and only the k best of every
pair are compared further.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Rows of a block; part of a result's sort key, so blocks never hold more.  And queries scored at once.
BLOCK, QUERIES = 4096, 512
_NONE = np.iinfo(np.int64).min
_BLOCKS = "part int, width int, ids binary, matrix binary"


def _pack(batches: Iterator[pa.RecordBatch], scale: float, rows: int, parts: int) -> Iterator[pa.RecordBatch]:
    """Blocks of vectors of equal width, in id order, with components ``floor(scale * x)``."""
    number = 0
    for batch in batches:
        vectors = batch.column("vector")
        sizes = pc.list_value_length(vectors).fill_null(0).to_numpy()
        flat = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
        starts = np.cumsum(sizes) - sizes
        usable = sizes > 0
        usable[np.repeat(np.arange(len(sizes)), sizes)[~np.isfinite(flat)]] = False
        ids = batch.column("id").to_numpy()
        for width in np.unique(sizes[usable]).tolist():
            chosen = np.flatnonzero(usable & (sizes == width))
            chosen = chosen[np.argsort(ids[chosen], kind="stable")]
            for low in range(0, len(chosen), rows):
                some = chosen[low : low + rows]
                matrix = np.floor(scale * flat[starts[some][:, None] + np.arange(width)])
                number += 1
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([int(ids[some[0]] + number) % parts], pa.int32()), "width": pa.array([width], pa.int32()),
                    "ids": [ids[some].tobytes()], "matrix": [matrix.tobytes()],
                })


def best_in_block(queries: np.ndarray, own: np.ndarray, matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and scores of the ``k`` best rows of ``matrix`` per query, row -1 where there are fewer.

    ``own`` names a row that each query leaves out, or -1.  Ties go to the earlier row.
    """
    n = len(matrix)
    order = np.argsort(matrix, axis=0, kind="stable")
    lists = np.take_along_axis(matrix, order, axis=0)
    rising, falling = np.minimum(queries, 0), np.maximum(queries, 0)
    best = np.full((len(queries), k), _NONE)
    active, seen, depth = np.arange(len(queries)), np.zeros(n, dtype=bool), 0
    while depth < n and len(active):
        to = min(n, max(16, 2 * depth))
        reached = np.zeros(n, dtype=bool)
        reached[order[depth:to].ravel()] = True
        reached[order[n - to : n - depth].ravel()] = True
        rows = np.flatnonzero(reached & ~seen)
        seen |= reached
        keys = (queries[active] @ matrix[rows].T).astype(np.int64) * BLOCK + (BLOCK - 1 - rows)
        keys[own[active][:, None] == rows] = _NONE
        keys = np.concatenate([best[active], keys], axis=1)
        best[active] = np.partition(keys, keys.shape[1] - k, axis=1)[:, -k:]
        bound = rising[active] @ lists[to - 1] + falling[active] @ lists[n - to]
        worst = best[active].min(axis=1)
        active = active[(worst == _NONE) | (bound >= worst // BLOCK)]
        depth = to
    found = best != _NONE
    return np.where(found, BLOCK - 1 - best % BLOCK, -1), np.where(found, best // BLOCK, 0)


def _search(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for pair in batch.to_pylist():
            width = pair["width"]
            ids, asking = np.frombuffer(pair["ids"], dtype=np.int64), np.frombuffer(pair["query_ids"], dtype=np.int64)
            matrix = np.frombuffer(pair["matrix"]).reshape(-1, width)
            queries = np.frombuffer(pair["queries"]).reshape(-1, width)
            at = np.minimum(np.searchsorted(ids, asking), len(ids) - 1)
            own = np.where(ids[at] == asking, at, -1)
            for low in range(0, len(asking), QUERIES):
                some = slice(low, low + QUERIES)
                rows, scores = best_in_block(queries[some], own[some], matrix, k)
                found = rows >= 0
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(asking[some], k)[found.ravel()]), pa.array(ids[rows[found]]), pa.array(scores[found])],
                    ["query_id", "vec_id", "score"],
                )


def top_matches(
    vectors: DataFrame, is_query: Column, k: int = 5, scale: float = 256.0, id_column: str = "vec_id", vector_column: str = "embedding",
) -> DataFrame:
    """The ``k`` rows with the highest inner product for every row that fulfils ``is_query``.

    Components count as ``floor(scale * x)``, so scores are whole numbers and equal everywhere; they
    are exact while they stay below 2^40.  Ties go to the smaller id, and a query never finds its own
    id.  Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.  Vectors that are null, empty
    or hold null or non-finite components take no part, nor do rows without an id; vectors are
    compared with those of their own width.  Ids are expected once.  Other columns are ignored.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"), is_query.alias("asks"))
    rows = rows.where("id IS NOT NULL")
    total, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    parts, query_parts = total // (2 * BLOCK) + 1, asking // BLOCK + 1
    blocks = rows.select("id", "vector").mapInArrow(partial(_pack, scale=scale, rows=BLOCK, parts=parts), _BLOCKS)
    questions = rows.where("asks").select("id", "vector").repartition(query_parts).mapInArrow(
        partial(_pack, scale=scale, rows=BLOCK, parts=query_parts), _BLOCKS
    ).select(F.col("part").alias("query_part"), "width", F.col("ids").alias("query_ids"), F.col("matrix").alias("queries"))
    # A copy of the queries per part is far more than the planner expects of so few rows: never broadcast them.
    asked = questions.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))).hint("merge")
    grid = blocks.withColumn("query_part", F.explode(F.sequence(F.lit(0), F.lit(query_parts - 1)))).join(
        asked, ["part", "query_part", "width"]
    )
    found = grid.mapInArrow(partial(_search, k=k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five best matches among all embeddings for every fiftieth one."""
    return top_matches(spark.read.parquet(f"{base_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
