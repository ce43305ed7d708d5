"""Approximate nearest neighbours by inner product with a forest of random-projection trees.

A tree halves the vectors again and again, each time at the median of their projections onto the line
between two of them.  Trees are fitted on a bounded sample; every vector then gets its leaf in every tree.  A query
keeps one priority queue for all trees: it holds the branches not taken so far by how far the query lies
from them, and the nearest is followed next.  Vectors in the leaves reached are scored exactly.

How many leaves a query visits is measured, not guessed: sampled vectors search the sample, and
the smallest number that finds the wished share of their true neighbours is used.  Embeddings in clusters need few
leaves, vectors without any structure most of them.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.session import reliable_checkpoint

#: Rows and queries that are compared at a time; fuller leaves are dealt to several tasks.
TILE_ROWS, TILE_QUERIES = 65536, 16384
#: Rows a leaf should hold, and sampled rows it needs for its medians to mean something.
LEAF_ROWS, LEAF_SAMPLE = 512, 16
_SCORES = 1 << 21
_MATCHES = "query_id long, vec_id long, score double"


@dataclass
class Forest:
    """Complete binary trees: node ``k`` of a tree has the children ``2k + 1`` and ``2k + 2``, leaves come last.

    ``planes`` (tree, node, component) and ``cuts`` (tree, node) hold the splits.  Vectors get one more
    component that brings them all to the norm ``longest``, so the nearest one has the largest inner product.
    """

    planes: np.ndarray
    cuts: np.ndarray
    longest: float
    visits: int = 1

    def lift(self, vectors: np.ndarray) -> np.ndarray:
        missing = self.longest**2 - np.einsum("ij,ij->i", vectors, vectors)
        return np.column_stack([vectors, np.sqrt(np.maximum(missing, 0))])

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of every vector in every tree, numbered through all trees."""
        points, nodes = self.lift(vectors), self.cuts.shape[1]
        found = np.zeros((len(points), len(self.cuts)), dtype=np.int32)
        for tree, (planes, cuts) in enumerate(zip(self.planes, self.cuts)):
            node = np.zeros(len(points), dtype=np.int64)
            while nodes and len(node) and node[0] < nodes:
                node = 2 * node + 1 + (np.einsum("ij,ij->i", points, planes[node]) > cuts[node])
            found[:, tree] = tree * (nodes + 1) + node - nodes
        return found

    def nearest_leaves(self, queries: np.ndarray, most: int) -> list[list[int]]:
        """Up to ``most`` leaves per query over all trees, the most promising first."""
        trees, nodes = self.cuts.shape
        gaps = np.einsum("ij,tnj->itn", queries, self.planes[:, :, :-1], optimize=True) - self.cuts
        out = []
        for gap in gaps.tolist():
            queue, found = [(0.0, tree, 0) for tree in range(trees)], []
            while queue and len(found) < most:
                far, tree, node = heapq.heappop(queue)
                while node < nodes:
                    apart = gap[tree][node]
                    right = apart > 0
                    heapq.heappush(queue, (far + apart * apart, tree, 2 * node + 2 - right))
                    node = 2 * node + 1 + right
                found.append(tree * (nodes + 1) + node - nodes)
            out.append(found)
        return out


def fit_forest(sample: np.ndarray, trees: int, depth: int, seed: int) -> Forest:
    """Trees of ``2 ** depth`` leaves whose splits halve the ``sample``."""
    r = np.random.default_rng(seed)
    nodes = 2**depth - 1
    longest = float(np.sqrt(np.einsum("ij,ij->i", sample, sample).max()))
    forest = Forest(np.zeros((trees, nodes, sample.shape[1] + 1)), np.zeros((trees, nodes)), longest)
    points = forest.lift(sample)
    for tree in range(trees):
        members = {0: np.arange(len(points))}
        for node in range(nodes):
            rows = members.pop(node)
            line = r.normal(size=points.shape[1])
            if len(rows):
                a, b = points[r.choice(rows, 2)]
                line = a - b if np.any(a != b) else line
            forest.planes[tree, node] = line / np.linalg.norm(line)
            along = points[rows] @ forest.planes[tree, node]
            forest.cuts[tree, node] = np.median(along) if len(rows) else 0.0
            right = along > forest.cuts[tree, node]
            members[2 * node + 1], members[2 * node + 2] = rows[~right], rows[right]
    return forest


def visits_needed(forest: Forest, sample: np.ndarray, k: int, recall: float, tries: int = 256) -> int:
    """Leaves to visit so that vectors of the ``sample`` find the share ``recall`` of their ``k`` nearest in it."""
    trees, leaves = forest.cuts.shape[0], forest.cuts.shape[1] + 1
    asking = np.unique(np.linspace(0, len(sample) - 1, tries).astype(int))
    scores = sample[asking] @ sample.T
    scores[np.arange(len(asking)), asking] = -np.inf
    k = min(k, len(sample) - 1)
    if k < 1:
        return trees * leaves
    true = np.argpartition(scores, len(sample) - k, axis=1)[:, -k:]
    order = np.array(forest.nearest_leaves(sample[asking], trees * leaves))
    place = np.argsort(order, axis=1)
    reached = place[np.arange(len(asking))[:, None, None], forest.leaves(sample)[true]].min(axis=2)
    return int(np.quantile(reached, recall, method="higher")) + 1


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _with_leaves(batches: Iterator[pa.RecordBatch], forest: Forest) -> Iterator[pa.RecordBatch]:
    """Adds the leaf that each vector lies in, for every tree."""
    for batch in batches:
        for low in range(0, batch.num_rows, 8192):
            part = batch.slice(low, 8192)
            leaves = forest.leaves(_matrix(part.column("vector")))
            lists = pa.ListArray.from_arrays(np.arange(0, leaves.size + 1, leaves.shape[1], dtype=np.int32), leaves.ravel())
            yield pa.RecordBatch.from_arrays([*part.columns, lists], ["id", "vector", "leaves"])


def _with_visits(batches: Iterator[pa.RecordBatch], forest: Forest, tiles: dict[int, int]) -> Iterator[pa.RecordBatch]:
    """A row for every query and tile that it visits, with the leaves to look at there."""
    for batch in batches:
        for low in range(0, batch.num_rows, 256):
            part = batch.slice(low, 256)
            row, tile, leaves = [], [], []
            for number, found in enumerate(forest.nearest_leaves(_matrix(part.column("vector")), forest.visits)):
                here = {}
                for leaf in found:
                    if leaf in tiles:
                        here.setdefault(tiles[leaf], []).append(leaf)
                row += [number] * len(here)
                tile += here.keys()
                leaves += here.values()
            part = part.take(pa.array(row, pa.int32()))
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(tile, pa.int32()), pa.array(leaves, pa.list_(pa.int32()))], ["id", "vector", "tile", "leaves"])


def deal_leaves(counts: dict[int, int], leaves: int, most: int) -> dict[int, int]:
    """Gives every leaf its tile: neighbours in a tree of ``leaves`` share one while it has up to ``most`` rows."""
    tiles, tile, full, last = {}, -1, 0, -1
    for leaf in sorted(counts):
        if leaf // leaves != last or full + counts[leaf] > most:
            tile, full, last = tile + 1, 0, leaf // leaves
        tiles[leaf] = tile
        full += counts[leaf]
    return tiles


def best_rows(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query, row and score of the ``k`` best rows per query that reach its ``least`` score; ties to the smaller id.

    A query leaves out its own id.  A matrix product picks the rows that can be among the best.  Their scores are
    then summed component by component, so that a pair scores the same wherever it is compared.
    """
    found = []
    slack = 1e-12 * np.sqrt(np.einsum("ij,ij->i", queries, queries) * np.einsum("ij,ij->i", rows, rows).max(initial=0))
    step = max(1, _SCORES // max(1, len(rows)))
    for low in range(0, len(queries), step):
        some = slice(low, low + step)
        scores = queries[some] @ rows.T
        scores[query_ids[some, None] == ids] = -np.inf
        worst = np.partition(scores, len(ids) - k, axis=1)[:, len(ids) - k] if len(ids) > k else least[some]
        query, row = np.nonzero((scores >= (np.maximum(worst, least[some]) - slack[some])[:, None]) & (scores > -np.inf))
        query += low
        exact = np.zeros(len(query))
        for c in range(rows.shape[1]):
            exact += queries[query, c] * rows[row, c]
        order = np.lexsort((ids[row], -exact, query))
        query, row, exact = query[order], row[order], exact[order]
        best = np.arange(len(query)) - np.searchsorted(query, query) < k
        found.append((query[best], row[best], exact[best]))
    return tuple(np.concatenate(x) for x in zip(*found))


def search_tile(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """The ``k`` best rows of a tile for every query, leaf by leaf; later leaves must beat what is known."""
    if not rows.num_rows or not queries.num_rows:
        return pa.table([pa.array([], t) for t in (pa.int64(), pa.int64(), pa.float64())], names=["query_id", "vec_id", "score"])
    ids, asking = (x.column("id").to_numpy() for x in (rows, queries))
    points, vectors, leaf_of = _matrix(queries.column("vector")), _matrix(rows.column("vector")), rows.column("leaf").to_numpy()
    lists = queries.column("leaves").combine_chunks()
    visitor = np.repeat(np.arange(len(asking)), lists.value_lengths().to_numpy())
    visited = lists.flatten().to_numpy()
    by_leaf, by_visit = np.argsort(leaf_of, kind="stable"), np.argsort(visited, kind="stable")
    known, found = np.full((len(asking), k), -np.inf), []
    for leaf in np.intersect1d(leaf_of, visited):
        here = by_leaf[slice(*np.searchsorted(leaf_of, [leaf, leaf + 1], sorter=by_leaf))]
        who = visitor[by_visit[slice(*np.searchsorted(visited, [leaf, leaf + 1], sorter=by_visit))]]
        query, row, score = best_rows(points[who], asking[who], vectors[here], ids[here], k, known[who].min(axis=1))
        latest = np.full((len(who), k), -np.inf)
        latest[query, np.arange(len(query)) - np.searchsorted(query, query)] = score
        known[who] = np.partition(np.concatenate([known[who], latest], axis=1), k, axis=1)[:, k:]
        found.append((who[query], ids[here[row]], score))
    none = (np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64), np.empty(0))
    query, row, score = (np.concatenate(x) for x in zip(none, *found))
    order = np.lexsort((row, -score, query))
    order = order[np.arange(len(order)) - np.searchsorted(query[order], query[order]) < k]
    return pa.table({"query_id": asking[query[order]], "vec_id": row[order], "score": score[order]})


def _search_width(rows: DataFrame, total: int, k: int, recall: float, trees: int, fit_rows: int, leaf_rows: int, seed: int) -> DataFrame:
    """Candidates of all queries among ``rows`` (``id``, ``vector`` of one width, ``asks``)."""
    share = F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1 << 30)) < int(min(1.0, fit_rows / total) * (1 << 30)) + 1
    sample = _matrix(rows.where(share).select("vector").limit(2 * fit_rows).toArrow().column("vector"))
    if not len(sample):
        sample = _matrix(rows.select("vector").limit(fit_rows).toArrow().column("vector"))
    deepest = max(0, int(np.log2(max(1, len(sample) / LEAF_SAMPLE))))
    forest = fit_forest(sample, trees, min(deepest, max(3, round(np.log2(total / leaf_rows)))), seed)
    # The k nearest of all rows lie about as near as this many of the sample.
    forest.visits = visits_needed(forest, sample, int(np.ceil(k * len(sample) / total)), recall)
    vectors = rows.select("id", F.col("vector").cast("array<double>").alias("vector"), "asks")
    placed = vectors.select("id", "vector").mapInArrow(lambda b: _with_leaves(b, forest), "id long, vector array<double>, leaves array<int>")
    placed = reliable_checkpoint(placed).withColumn("leaf", F.explode("leaves")).drop("leaves")
    # One row per leaf of the forest.
    counts = dict(map(tuple, placed.groupBy("leaf").count().collect()))
    tiles = deal_leaves(counts, forest.cuts.shape[1] + 1, TILE_ROWS)
    visits = "id long, vector array<double>, tile int, leaves array<int>"
    asked = reliable_checkpoint(vectors.where("asks").select("id", "vector").mapInArrow(lambda b: _with_visits(b, forest, tiles), visits))
    # A tile holds one leaf or up to TILE_ROWS rows; a fuller leaf is dealt in parts, and so are many queries.
    table = [(leaf, tile, -(-counts[leaf] // TILE_ROWS)) for leaf, tile in tiles.items()]
    table = rows.sparkSession.createDataFrame(table, "leaf int, tile int, row_parts int")
    crowds = asked.groupBy("tile").agg(F.ceil(F.count("*") / TILE_QUERIES).cast("int").alias("query_parts"))
    parts = F.broadcast(reliable_checkpoint(table.join(crowds, "tile")))

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        side = side.withColumn(own, F.pmod(F.xxhash64("id"), F.col(f"{own}s")).cast("int"))
        return side.withColumn(other, F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1))).drop("row_parts", "query_parts")

    stored = dealt(placed.join(parts, "leaf"), "row_part", "query_part")
    asked = dealt(asked.join(parts.groupBy("tile").agg(F.max("row_parts").alias("row_parts"), F.max("query_parts").alias("query_parts")), "tile"), "query_part", "row_part")
    key = ["tile", "row_part", "query_part"]
    return asked.groupBy(*key).cogroup(stored.groupBy(*key)).applyInArrow(lambda q, r: search_tile(q, r, k), _MATCHES)


def near_neighbours(
    vectors: DataFrame, is_query: Column, k: int = 20, recall: float = 0.96, trees: int = 4, fit_rows: int = 32768,
    leaf_rows: int = LEAF_ROWS, seed: int = 7, id_column: str = "vec_id", vector_column: str = "embedding",
) -> DataFrame:
    """About the ``k`` rows with the highest inner product for every row that fulfils ``is_query``.

    ``recall`` is the share of true neighbours to find, as measured on the sample.  The trees are fitted on
    about ``fit_rows`` vectors chosen by a hash of their id (at most twice as many), and all vectors are indexed.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the inner product in double precision.
    Ties go to the smaller id, and a query never finds its own id.  Vectors that are null, zero or hold null or
    non-finite components take no part, nor do rows without an id; vectors are compared with those of their own width.
    Repeated rows count once.  An empty table gives an empty result.  Other columns are ignored.
    """
    vector = F.col(vector_column)
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = vectors.where(usable & F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("id"), vector.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks")
    )
    found = vectors.sparkSession.createDataFrame([], _MATCHES)
    for width, total in rows.groupBy(F.size("vector")).count().collect():
        found = found.union(_search_width(rows.where(F.size("vector") == width), total, k, recall, trees, fit_rows, leaf_rows, seed))
    # A row found in several trees has the same score in each, so the same rank.
    rank = F.dense_rank().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).dropDuplicates(["query_id", "rank"]).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty nearest embeddings of every twentieth one."""
    return near_neighbours(spark.read.parquet(f"{base_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
