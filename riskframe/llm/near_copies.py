"""Near-duplicate documents by MinHash signatures and an inverted join on their coordinates.

A document is the set of its word shingles.  Its signature holds, for each of ``COORDINATES`` hash
orders, the smallest shingle.  Two documents whose shingles agree to a share *s* agree in a
coordinate with chance *s*, so pairs at the wanted similarity almost surely agree in at least
``MATCHES`` of them.  Such a pair must then share one of the ``COORDINATES - MATCHES + 1`` rarest
coordinate values of either document, and only those are posted.

Documents posted under one value meet in the group of that value's smallest document.  Groups are
handled in tiles of bounded size.  First the collisions of whole signatures are counted, and only
documents with a partner above the threshold go on.  Then their full shingle sets are compared, and
a tile returns a forest of links, never all pairs.  Documents with equal shingle sets are one document throughout.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.id_filter import join_listed
from riskframe.llm.word_arrays import Words, gram_hashes, mix, split_words, text_blocks
from riskframe.session import reliable_checkpoint

#: At similarity 0.8 a pair agrees in fewer than 10 of 24 coordinates once in 150,000 times.
COORDINATES, MATCHES = 24, 10
#: Counters that estimate how common a coordinate value is: a table of this many rows at most.
CELLS = 1 << 18
#: Most documents of one side of a tile.
TILE = 512

_FACTORS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(words: Words, size: int) -> Iterator[np.ndarray]:
    """Per text the sorted distinct hashes of its runs of ``size`` words, or of the whole shorter text."""
    hashes = words.hashes()
    grams = gram_hashes(hashes, size)
    for low, high in zip(words.firsts[:-1].tolist(), words.firsts[1:].tolist()):
        if high - low >= size:
            yield np.unique(grams[low : high - size + 1])
        else:
            yield gram_hashes(hashes[low:high], high - low) if high > low else grams[:0]


def _signature(shingles: np.ndarray) -> np.ndarray:
    out = np.full(COORDINATES, np.iinfo(np.uint64).max, dtype=np.uint64)
    for low in range(0, len(shingles), 1 << 14):
        np.minimum(out, (shingles[low : low + (1 << 14), None] * _FACTORS).min(axis=0), out=out)
    return out


def _sketch(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches, "text"):
        n, sums, signatures = [], [], []
        for s in shingle_sets(split_words(block.column("text"), lower=True), size):
            n.append(len(s))
            sums.append((s.sum(dtype=np.uint64), mix(s).sum(dtype=np.uint64)))
            signatures.append(_signature(s) if len(s) else np.zeros(COORDINATES, dtype=np.uint64))
        a, b = np.array(sums, dtype=np.uint64).reshape(-1, 2).view(np.int64).T
        keys = mix(np.array(signatures, dtype=np.uint64).reshape(-1, COORDINATES) + np.arange(COORDINATES, dtype=np.uint64))
        flat = pa.array(keys.view(np.int64).ravel())
        yield pa.RecordBatch.from_arrays(
            [block.column("id"), pa.array(n, pa.int64()), pa.array(a), pa.array(b),
             pa.ListArray.from_arrays(np.arange(0, len(flat) + 1, COORDINATES, dtype=np.int32), flat)],
            ["id", "n", "a", "b", "keys"],
        )


def _post(batches: Iterator[pa.RecordBatch], common: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Each document under its rarest coordinate values; all documents order values alike."""
    prefix = COORDINATES - MATCHES + 1
    for batch in batches:
        keys = batch.column("keys").flatten().to_numpy().reshape(-1, COORDINATES)
        order = np.lexsort((keys, common[keys & (CELLS - 1)]), axis=1)[:, :prefix]
        ids = np.repeat(batch.column("id").to_numpy(), prefix)
        yield pa.RecordBatch.from_arrays([pa.array(np.take_along_axis(keys, order, 1).ravel()), pa.array(ids)], ["key", "id"])


def _by_hub(tile: pa.Table) -> list[np.ndarray]:
    """The rows of each group in a tile, in id order."""
    hubs = tile.column("hub").to_numpy()
    order = np.lexsort((tile.column("id").to_numpy(), hubs))
    return np.split(order, np.flatnonzero(np.diff(hubs[order])) + 1)


def _colliding(tile: pa.Table) -> pa.Table:
    """The members of a tile that agree with another member of their group in ``MATCHES`` coordinates."""
    tile = tile.combine_chunks()
    keys = tile.column("keys").chunk(0).flatten().to_numpy().reshape(-1, COORDINATES)
    kept = []
    for group in _by_hub(tile):
        own = keys[group]
        matches = np.zeros((len(group), len(group)), dtype=np.int8)
        for column in own.T:
            matches += column[:, None] == column
        np.fill_diagonal(matches, 0)
        kept.append(group[matches.max(axis=1) >= MATCHES])
    return tile.drop_columns(["keys"]).take(np.concatenate(kept))


def _deal(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """A row per tile of each document, with its shingle set."""
    for block in text_blocks(batches, "text", 1 << 20):
        sets = [s.tobytes() for s in shingle_sets(split_words(block.column("text"), lower=True), size)]
        tiles = block.column("tiles")
        rows = pc.list_parent_indices(tiles)
        flat = tiles.flatten()
        yield pa.RecordBatch.from_arrays(
            [*(flat.field(k) for k in range(4)), block.column("id").take(rows), pa.array(sets, pa.binary()).take(rows)],
            ["cell", "hub", "low", "high", "id", "shingles"],
        )


def _linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which pairs of sets share at least ``percent`` of their union: exact, by counting."""
    n = len(sets)
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    values, places, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(n), sizes)
    shared = counts[places] > 1
    renumbered = np.cumsum(counts > 1) - 1
    places, owner = renumbered[places[shared]], owner[shared]
    order = np.argsort(places, kind="stable")
    places, owner = places[order], owner[order]
    both = np.zeros((n, n), dtype=np.float64)
    width = 4096
    for low in range(0, int(places[-1]) + 1 if len(places) else 0, width):
        i, j = np.searchsorted(places, (low, low + width))
        has = np.zeros((n, width), dtype=np.float32)
        has[owner[i:j], places[i:j] - low] = 1
        both += has @ has.T
    union = sizes[:, None] + sizes - both
    return 100 * both >= percent * union


def _forest(linked: np.ndarray) -> np.ndarray:
    """For each member the smallest member that it reaches."""
    labels = np.arange(len(linked))
    while True:
        new = np.minimum(labels, np.where(linked, labels, len(labels)).min(axis=1))
        new = new[new]
        if (new == labels).all():
            return labels
        labels = new


def _compare(tile: pa.Table, percent: int) -> pa.Table:
    ids, blobs = tile.column("id").to_numpy(), tile.column("shingles").combine_chunks()
    members, roots = [], []
    for group in _by_hub(tile):
        sets = [np.frombuffer(blobs[int(i)].as_buffer(), dtype=np.uint64) for i in group]
        root = _forest(_linked(sets, percent))
        moved = root != np.arange(len(group))
        members.append(ids[group[moved]])
        roots.append(ids[group[root[moved]]])
    return pa.table({"u": np.concatenate(members), "v": np.concatenate(roots)})


def connected(edges: DataFrame) -> DataFrame:
    """Smallest reachable id per id, from edges ``u > v``: columns ``id``, ``root``.

    Alternates two steps until nothing moves: every node hangs its larger neighbours, then its
    smaller ones, below the smallest.  The edges become stars around the smallest ids.
    """
    edges = reliable_checkpoint(edges.where("u > v").distinct())
    state = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        edges = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        hung = edges.join(least, "u")
        edges = reliable_checkpoint(
            hung.select("v", "m").where("v > m").union(least.select("u", "m")).toDF("u", "v").distinct()
        )
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("root"))
        state = now


def near_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """Groups documents whose sets of ``words``-word shingles agree to ``percent`` of their union.

    Returns ``doc_id``, ``n_shingles`` (set size), ``component_id`` (smallest id reachable over
    links, itself included) and ``kept`` (whether the document is that smallest one) for every
    row.  Text is split at ASCII white space with A–Z lower-cased; a text of fewer words is one
    shingle.  Null, empty and blank texts have no shingles and stay alone.  Rows without an id are
    left out, as no link can name them; repeated rows are repeated in the result.  Other columns
    are ignored.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where("id IS NOT NULL")
    sketches = reliable_checkpoint(
        texts.mapInArrow(partial(_sketch, size=words), "id long, n long, a long, b long, keys array<long>")
    )
    same = ["n", "a", "b"]
    distinct = reliable_checkpoint(
        sketches.where("n > 0").groupBy(*same).agg(F.min("id").alias("id"), F.min_by("keys", "id").alias("keys"))
    )
    roots = connected(_links(texts, distinct, words, percent))
    leaders = distinct.select(*same, F.col("id").alias("leader")).join(
        roots.withColumnRenamed("id", "leader"), "leader", "left"
    )
    leaders = leaders.select(*same, F.coalesce("root", "leader").alias("root"))
    return (
        sketches.drop("keys")
        .join(leaders, same, "left")
        .select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), F.coalesce("root", "id").alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def _links(texts: DataFrame, distinct: DataFrame, words: int, percent: int) -> DataFrame:
    """Enough confirmed links ``u > v`` between different sets to connect all that are linked."""
    keys = distinct.select(F.explode("keys").alias("key"))
    counted = keys.groupBy(F.col("key").bitwiseAND(F.lit(CELLS - 1)).alias("cell")).count().toArrow()
    common = np.zeros(CELLS, dtype=np.int64)
    common[counted.column("cell").to_numpy()] = counted.column("count").to_numpy()
    posts = distinct.select("id", "keys").mapInArrow(partial(_post, common=common), "key long, id long")
    hubs = posts.groupBy("key").agg(F.min("id").alias("hub"), F.count("*").alias("n")).where("n > 1").drop("n")
    members = reliable_checkpoint(posts.join(hubs, "key").select("hub", "id").distinct())
    sizes = members.groupBy("hub").agg(F.count("*").alias("size")).where("size > 1")
    small = max(1, (members.count() + TILE // 2 - 1) // (TILE // 2))
    parts = F.ceil(F.col("size") / TILE).cast("int")
    part, other = F.pmod(F.xxhash64("id"), "parts").cast("int"), F.col("other")
    whole = F.col("parts") == 1
    tiled = (
        members.join(sizes, "hub")
        .select("hub", "id", parts.alias("parts"))
        .select("*", part.alias("part"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
        .select(
            F.when(whole, F.pmod(F.xxhash64("hub"), F.lit(small))).otherwise(-1 - F.col("hub")).alias("cell"),
            "hub",
            F.least("part", other).alias("low"),
            F.greatest("part", other).alias("high"),
            "id",
        )
        .join(distinct.select("id", "keys"), "id")
    )
    colliding = tiled.groupBy("cell", "low", "high").applyInArrow(_colliding, "id long, cell long, hub long, low int, high int")
    tiles = colliding.groupBy("id").agg(F.collect_list(F.struct("cell", "hub", "low", "high")).alias("tiles"))
    dealt = join_listed(texts, reliable_checkpoint(tiles), "id").mapInArrow(
        partial(_deal, size=words), "cell long, hub long, low int, high int, id long, shingles binary"
    )

    def compare(tile: pa.Table) -> pa.Table:
        return _compare(tile, percent)

    return dealt.groupBy("cell", "low", "high").applyInArrow(compare, "u long, v long")


def near_copy_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-copy groups of all documents on shingles of four words."""
    return near_copies(spark.read.parquet(f"{base_dir}/documents.parquet"), words=4)
