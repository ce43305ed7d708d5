"""Removal of passages that stand word for word elsewhere in the corpus.

Every document is cut into reference blocks of half a window, end to end.  Any full window of words
covers at least one whole block, so a window that occurs twice holds, in both places, a run of words
that is a reference block of the other place.  The work goes in two rounds over documents dealt into
groups of bounded size:

1. each group sends the hashes of all its rolling block-length runs, marked where they are reference
   blocks; for every hash it learns whether a block elsewhere matches;
2. windows around such anchors are extended to full length: their hashes are compared, and the first
   place of each keeps its words.

A group sends each distinct hash once, however often it occurs, so a passage found in a third of all
documents weighs no more than others.  The answers are one bit per hash, in the order sent.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.word_arrays import gram_hashes, mix, split_words

#: Bytes of text in a group; hashes are dealt into as many buckets as there are groups.
GROUP_BYTES = 8 << 20
_ANCHOR_BITS = np.uint64(30)


def _runs_inside(firsts: np.ndarray, size: int, n: int) -> np.ndarray:
    """Whether the run of ``size`` words from each word stays in its text."""
    inside = np.zeros(n + 1, dtype=np.int8)
    counts = np.diff(firsts)
    full = counts >= size
    np.add.at(inside, firsts[:-1][full], 1)
    np.add.at(inside, firsts[1:][full] - size + 1, -1)
    return np.cumsum(inside[:n], dtype=np.int8).astype(bool)


class _Group:
    """The words of a group's documents in id order, and the hashes of their runs."""

    def __init__(self, docs: pa.Table, window: int, buckets: int):
        self.docs = docs.sort_by("id").combine_chunks()
        text = self.docs.column("text")
        self.words = split_words(text.chunk(0) if text.num_chunks else pa.array([], pa.string()))
        self.hashes = self.words.hashes()
        self.window, self.block, self.buckets = window, window // 2, np.uint64(buckets)

    def anchors(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rolling runs of block length: their first words, keys, and whether they are reference blocks.

        A key is the bucket and a short hash, which together tell blocks apart well enough to
        choose the windows to extend.
        """
        firsts, n = self.words.firsts, len(self.hashes)
        at = np.flatnonzero(_runs_inside(firsts, self.block, n))
        grams = gram_hashes(self.hashes, self.block)[at] if len(at) else np.empty(0, dtype=np.uint64)
        keys = (((grams >> np.uint64(32)) % self.buckets) << _ANCHOR_BITS) | (grams & np.uint64((1 << 30) - 1))
        aligned = (at - np.repeat(firsts[:-1], np.diff(firsts))[at]) % self.block == 0
        return at, keys, aligned

    def sent_anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Distinct keys in order, each with two marks: a reference block, and more than one place."""
        _, keys, aligned = self.anchors()
        both = np.sort((keys << np.uint64(1)) | aligned)
        keys = both >> np.uint64(1)
        last = np.flatnonzero(np.append(keys[1:] != keys[:-1], len(keys) > 0)) if len(keys) else np.empty(0, dtype=int)
        many = np.diff(last, prepend=-1) > 1
        return keys[last], ((both[last] & np.uint64(1)) << np.uint64(1)) | many

    def windows(self, anchored: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Full windows around anchors: their first words, hashes and buckets."""
        at, keys, _ = self.anchors()
        sent, _ = self.sent_anchors()
        hit = sent[anchored]
        found = np.zeros(len(self.hashes) + 1, dtype=np.int64)
        if len(hit) and len(keys):
            place = np.minimum(np.searchsorted(hit, keys), len(hit) - 1)
            found[at[hit[place] == keys] + 1] = 1
        found = np.cumsum(found)
        inside = np.flatnonzero(_runs_inside(self.words.firsts, self.window, len(self.hashes)))
        inside = inside[found[inside + self.window - self.block + 1] > found[inside]]
        if not len(inside):
            return inside, np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.uint64)
        bucket = gram_hashes(mix(self.hashes), self.window)[inside] % self.buckets
        return inside, gram_hashes(self.hashes, self.window)[inside], bucket

    def sent_windows(self, anchored: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Windows, the order that sorts them by bucket and hash, and the places in it where a new one begins."""
        at, hashes, buckets = self.windows(anchored)
        order = np.lexsort((hashes, buckets))
        hashes, buckets = hashes[order], buckets[order]
        new = np.ones(len(order), dtype=bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (buckets[1:] != buckets[:-1])
        return at, order, new, buckets

    def kept(self, anchored: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Per word whether it stays.  ``first`` tells of each window sent whether its first place is here."""
        at, order, new, _ = self.sent_windows(anchored)
        stays = np.zeros(len(order), dtype=bool)
        stays[np.flatnonzero(new)] = first
        repeated = at[order[~stays]]
        cover = np.zeros(len(self.hashes) + 1, dtype=np.int64)
        cover[repeated] += 1
        cover[repeated + self.window] -= 1  # windows of one text start at different words
        return np.cumsum(cover[:-1]) == 0


def _by_bucket(group: int, buckets: np.ndarray, *columns: np.ndarray) -> pa.Table:
    """One row per bucket, holding its stretch of every column as bytes."""
    cuts = np.flatnonzero(np.diff(buckets)) + 1
    starts = [0, *cuts.tolist()] if len(buckets) else []
    ends = [*cuts.tolist(), len(buckets)] if len(buckets) else []
    blobs = [pa.array([c[i:j].tobytes() for i, j in zip(starts, ends)], pa.binary()) for c in columns]
    n = len(starts)
    return pa.table(
        [pa.array(buckets[starts].astype(np.int64) if n else [], pa.int64()), pa.array([group] * n, pa.int64()), *blobs],
        names=["bucket", "g", *("hashes", "ids")[: len(columns)]],
    )


def _answers(table: pa.Table, kind: int, lengths: list[int], bits: np.ndarray) -> pa.Table:
    parts = np.split(bits, np.cumsum(lengths)[:-1])
    return pa.table({
        "g": table.column("g"), "kind": pa.array([kind] * len(parts), pa.int32()), "bucket": table.column("bucket"),
        "n": pa.array(lengths, pa.int64()), "bits": pa.array([np.packbits(p).tobytes() for p in parts], pa.binary()),
    })


def _received(answers: pa.Table, kind: int) -> np.ndarray:
    rows = sorted((r["bucket"], r["n"], r["bits"]) for r in answers.to_pylist() if r["kind"] == kind)
    bits = [np.unpackbits(np.frombuffer(b, dtype=np.uint8), count=n) for _, n, b in rows]
    return np.concatenate(bits).astype(bool) if bits else np.empty(0, dtype=bool)


def _arrays(table: pa.Table, column: str, kind: type) -> list[np.ndarray]:
    return [np.frombuffer(b.as_buffer(), dtype=kind) for b in table.column(column)]


def _match_anchors(table: pa.Table) -> pa.Table:
    """A key is an anchor if some place of it is a reference block and it has another place."""
    parts = _arrays(table, "hashes", np.uint32)
    sent = np.concatenate(parts)
    order = np.argsort(sent, kind="stable")
    ordered = sent[order]
    keys = ordered >> np.uint32(2)
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    sizes = np.diff(starts, append=len(keys))
    marks = np.bitwise_or.reduceat(ordered & np.uint32(3), starts)
    hit = (marks >= 2) & ((sizes > 1) | (marks == 3))
    bits = np.empty(len(sent), dtype=bool)
    bits[order] = np.repeat(hit, sizes)
    return _answers(table, 0, [len(p) for p in parts], bits)


def _match_windows(table: pa.Table) -> pa.Table:
    """The smallest document id that holds a window has its first place."""
    parts = _arrays(table, "hashes", np.uint64)
    hashes, ids = np.concatenate(parts), np.concatenate(_arrays(table, "ids", np.int64))
    order = np.lexsort((ids, hashes))
    hashes = hashes[order]
    bits = np.empty(len(order), dtype=bool)
    bits[order] = np.append(True, hashes[1:] != hashes[:-1])
    return _answers(table, 1, [len(p) for p in parts], bits)


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = 20) -> DataFrame:
    """Removes every word covered by a run of ``window`` words that also starts earlier in the corpus.

    Earlier means in a document with a smaller id, or earlier in the same document; of rows that
    share an id, one counts as the first.  Runs are judged on the texts as they come.  Returns per
    row ``doc_id``, ``n_words``, ``n_removed`` and ``kept`` (remaining words joined by one space).
    Words are separated by ASCII white space and compared exactly.  A null text has no words; texts
    shorter than ``window`` keep all.  Rows without an id are left out.  Other columns are ignored.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where("id IS NOT NULL")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = size // GROUP_BYTES + 1
    dealt = texts.withColumn("g", F.pmod(F.xxhash64("id"), F.lit(buckets)))

    def probe(key: tuple, group: pa.Table) -> pa.Table:
        keys, marks = _Group(group, window, buckets).sent_anchors()
        sent = ((keys & np.uint64((1 << 30) - 1)) << np.uint64(2)) | marks
        return _by_bucket(key[0].as_py(), keys >> _ANCHOR_BITS, sent.astype(np.uint32))

    def extend(key: tuple, group: pa.Table, answers: pa.Table) -> pa.Table:
        own = _Group(group, window, buckets)
        at, order, new, by = own.sent_windows(_received(answers, 0))
        chosen = order[new]
        hashes = gram_hashes(own.hashes, window)[at[chosen]] if len(chosen) else np.empty(0, dtype=np.uint64)
        ids = own.docs.column("id").to_numpy()[np.searchsorted(own.words.firsts, at[chosen], side="right") - 1]
        return _by_bucket(key[0].as_py(), by[new], hashes, ids)

    def remove(key: tuple, group: pa.Table, answers: pa.Table) -> pa.Table:
        own = _Group(group, window, buckets)
        stays = own.kept(_received(answers, 0), _received(answers, 1))
        firsts = own.words.firsts.tolist()
        removed = np.concatenate([[0], np.cumsum(~stays)])[firsts]
        kept = []
        for text, i, j in zip(own.docs.column("text"), firsts, firsts[1:]):
            kept.append(b" ".join(compress((text.as_py() or "").encode().split(), stays[i:j].tolist())).decode())
        return pa.table({
            "doc_id": own.docs.column("id"), "n_words": pa.array(np.diff(firsts), pa.int64()),
            "n_removed": pa.array(np.diff(removed), pa.int64()), "kept": pa.array(kept, pa.string()),
        })

    answer = "g long, kind int, bucket long, n long, bits binary"
    anchors = (
        dealt.groupBy("g").applyInArrow(probe, "bucket long, g long, hashes binary")
        .groupBy("bucket").applyInArrow(_match_anchors, answer)
    )
    firsts = (
        dealt.groupBy("g").cogroup(anchors.groupBy("g")).applyInArrow(extend, "bucket long, g long, hashes binary, ids binary")
        .groupBy("bucket").applyInArrow(_match_windows, answer)
    )
    return dealt.groupBy("g").cogroup(anchors.union(firsts).groupBy("g")).applyInArrow(
        remove, "doc_id long, n_words long, n_removed long, kept string"
    )


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document once passages of 20 words found earlier are gone, as a digest."""
    cleaned = remove_repeats(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
