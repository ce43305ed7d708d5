"""Benchmark items found inside training documents.

The benchmark is indexed for BM25, and every passage of every document is a query against it.  A
passage matters only if it reaches a share of the score that the item gives itself.  Two bounds
skip nearly all work without missing a match, in the manner of block-max WAND:

* an item's least telling words together stay below its threshold, so a passage must hold one of the
  others, its pivot words;
* items lie in blocks that know the highest weight of each word, and a block is opened only if the
  passage's words could lift one of its items over the lowest threshold.

What is left is scored exactly, and a match must then repeat word runs of both the item's question and its
answer.

Items too short for that are searched as exact word sequences.  Of script without spaces, every character is a word.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.word_arrays import ALPHANUMERIC, Words, cut_unspaced, gram_hashes, split_words, text_blocks
from riskframe.session import reliable_checkpoint

#: Share of an item's own score that a passage must reach, and of its word runs that must be repeated.
SCORE_SHARE, OVERLAP = 0.6, 0.5
#: Words of a run, and the fewest words of an item that is searched by score: shorter ones must occur word for word.
RUN, SHORTEST = 3, 8
#: Items of a block, and of an index; a larger benchmark is searched index by index.
BLOCK, INDEX_ITEMS = 64, 8192
_K1, _B = 1.2, 0.75
_FILTER = np.uint64((1 << 20) - 1)


@dataclass
class Index:
    ids: np.ndarray
    words: np.ndarray  # sorted hashes; a word's number is its place
    terms: list[np.ndarray]  # per item the numbers of its words, and their weights
    weights: list[np.ndarray]
    thresholds: np.ndarray
    pivots: tuple[np.ndarray, np.ndarray]  # word numbers in order, and the item each is a pivot of
    ceilings: np.ndarray  # highest weight by word and block
    questions: list[np.ndarray]  # hashes of word runs
    answers: list[np.ndarray]
    longest: int


@dataclass
class Phrases:
    """Items of one length: the hashes of their word sequences in order, their ids, and their first words."""

    size: int
    hashes: np.ndarray
    ids: np.ndarray
    openings: np.ndarray  # whether some item's first word has this filter value

    def find(self, words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of a text and the id of an item for every place where the item stands."""
        at = np.flatnonzero(self.openings[hashes & _FILTER])
        after = np.searchsorted(words.firsts, at, side="right")
        inside = at + self.size <= words.firsts[after]
        at, texts = at[inside], after[inside] - 1
        if not len(at):
            return texts, self.ids[:0]
        found = gram_hashes(hashes[at[:, None] + np.arange(self.size)].ravel(), self.size)[:: self.size]
        low, high = (np.searchsorted(self.hashes, found, side=s) for s in ("left", "right"))
        counts = high - low
        hits = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        return np.repeat(texts, counts), self.ids[hits]


def _split(texts: pa.Array) -> Words:
    return cut_unspaced(split_words(texts, ALPHANUMERIC, lower=True))


def build_phrases(ids: Sequence[int], texts: Sequence[str | None]) -> list[Phrases]:
    """The items of fewer than ``SHORTEST`` words, by length."""
    words = _split(pa.array(texts, pa.string()))
    hashes, counts, out = words.hashes(), words.counts(), []
    for size in range(1, SHORTEST):
        chosen = np.flatnonzero(counts == size)
        if len(chosen):
            firsts = words.firsts[chosen]
            own = gram_hashes(hashes[firsts[:, None] + np.arange(size)].ravel(), size)[::size]
            openings = np.zeros(int(_FILTER) + 1, dtype=bool)
            openings[hashes[firsts] & _FILTER] = True
            order = np.argsort(own)
            out.append(Phrases(size, own[order], np.asarray(ids, dtype=np.int64)[chosen][order], openings))
    return out


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct words of every item that is searched by score, and the item's length beside its first one."""
    for block in text_blocks(batches, "text"):
        words = _split(block.column("text"))
        hashes, parts, lengths = words.hashes().view(np.int64), [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for a, b in zip(words.firsts, words.firsts[1:]):
            if b - a >= SHORTEST:
                parts.append(np.unique(hashes[a:b]))
                lengths.append(np.where(np.arange(len(parts[-1])) == 0, b - a, 0))
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(parts)), pa.array(np.concatenate(lengths))], ["word", "length"])


@dataclass
class BenchmarkFacts:
    """What an item's weights depend on besides the item; the same for all parts of a benchmark."""

    items: int
    mean_length: float
    longest: int


def build_index(ids: Sequence[int], texts: Sequence[str | None], facts: BenchmarkFacts, known: np.ndarray, documents: np.ndarray) -> Index | None:
    """Indexes items by their words; the last third of an item's words counts as its answer.

    ``known`` holds the hashes of at least all these items' words in order, ``documents`` the items of the whole
    benchmark that have each.
    """
    split = _split(pa.array(texts, pa.string()))
    hashes = split.hashes()
    items = [(i, hashes[a:b]) for i, a, b in zip(ids, split.firsts, split.firsts[1:]) if b - a >= SHORTEST]
    if not items:
        return None
    words = np.unique(np.concatenate([h for _, h in items]))
    documents = documents[np.searchsorted(known, words)]
    rarity = np.log(1 + (facts.items - documents + 0.5) / (documents + 0.5))
    mean = facts.mean_length
    terms, weights, pivots = [], [], []
    ceilings = np.zeros((len(words), -(-len(items) // BLOCK)), dtype=np.float32)
    for k, (_, h) in enumerate(items):
        own, counts = np.unique(h, return_counts=True)
        term = np.searchsorted(words, own)
        weight = rarity[term] * counts * (_K1 + 1) / (counts + _K1 * (1 - _B + _B * len(h) / mean))
        order = np.argsort(weight, kind="stable")
        below = np.cumsum(weight[order]) < SCORE_SHARE * weight.sum() * (1 - 1e-9)
        pivots += [(t, k) for t in term[order[~below]].tolist()]
        terms.append(term)
        weights.append(weight)
        ceilings[term, k // BLOCK] = np.maximum(ceilings[term, k // BLOCK], weight * (1 + 1e-6))
    cuts = [max(RUN, len(h) - len(h) // 3) for _, h in items]
    pairs = np.array(sorted(pivots), dtype=np.int64)
    return Index(
        np.array([i for i, _ in items], dtype=np.int64), words, terms, weights,
        np.array([SCORE_SHARE * w.sum() for w in weights]) * (1 - 1e-9), (pairs[:, 0], pairs[:, 1]), ceilings,
        [np.unique(gram_hashes(h[:c], RUN)) for (_, h), c in zip(items, cuts)],
        [np.unique(gram_hashes(h[c - RUN + 1 :], RUN)) for (_, h), c in zip(items, cuts)],
        facts.longest,
    )


def search(index: Index, hashes: np.ndarray, at: np.ndarray, numbers: np.ndarray) -> dict[int, tuple[float, float, float]]:
    """Items that a text repeats: score, question overlap and answer overlap of the best passage.

    ``at`` and ``numbers`` are the places and numbers of the text's words that the index knows.  Passages are
    twice as long as the longest item and overlap by half, so any item lies whole in one.
    """
    low, high = (np.searchsorted(index.pivots[0], numbers, side=s) for s in ("left", "right"))
    counts = high - low
    hits = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    tile = np.repeat(at // index.longest, counts)
    items = index.pivots[1][hits]
    pairs = np.unique(np.concatenate([tile, np.maximum(tile - 1, 0)]) * len(index.ids) + np.tile(items, 2))
    passages, items = pairs // len(index.ids), pairs % len(index.ids)
    found: dict[int, tuple[float, float, float]] = {}
    has = np.zeros(len(index.words), dtype=bool)
    lowest = np.minimum.reduceat(index.thresholds, np.arange(0, len(index.ids), BLOCK))
    cuts = np.flatnonzero(np.diff(passages, prepend=-1))
    for i, j in zip(cuts.tolist(), [*cuts[1:].tolist(), len(passages)]):
        start = int(passages[i]) * index.longest
        a, b = np.searchsorted(at, (start, start + 2 * index.longest))
        own = np.unique(numbers[a:b])
        open_ = index.ceilings[own].sum(axis=0) >= lowest
        has[own] = True
        runs = None
        for item in items[i:j][open_[items[i:j] // BLOCK]].tolist():
            score = float(index.weights[item][has[index.terms[item]]].sum())
            if score < index.thresholds[item]:
                continue
            runs = gram_hashes(hashes[start : start + 2 * index.longest], RUN) if runs is None else runs
            question, answer = (float(np.isin(part[item], runs).mean()) for part in (index.questions, index.answers))
            if min(question, answer) >= OVERLAP:
                found[item] = max(found.get(item, (0.0, 0.0, 0.0)), (score, question, answer))
        has[own] = False
    return found


def _scan(batches: Iterator[pa.RecordBatch], index: Index | None, phrases: list[Phrases]) -> Iterator[pa.RecordBatch]:
    if index is not None:
        known = np.zeros(int(_FILTER) + 1, dtype=bool)
        known[index.words & _FILTER] = True
        pivot = np.zeros(len(index.words), dtype=bool)
        pivot[index.pivots[0]] = True

    def scored(words: Words, hashes: np.ndarray) -> Iterator[tuple]:
        at = np.flatnonzero(known[hashes & _FILTER])
        numbers = np.minimum(np.searchsorted(index.words, hashes[at]), len(index.words) - 1)
        same = index.words[numbers] == hashes[at]
        at, numbers = at[same], numbers[same]
        cuts = np.searchsorted(at, words.firsts)
        telling = np.concatenate([[0], np.cumsum(pivot[numbers])])[cuts]
        for text in np.flatnonzero(np.diff(telling)).tolist():
            i, j = cuts[text], cuts[text + 1]
            a, b = words.firsts[text], words.firsts[text + 1]
            for item, values in search(index, hashes[a:b], at[i:j] - a, numbers[i:j]).items():
                yield text, index.ids[item], *values

    for block in text_blocks(batches, "text"):
        words = _split(block.column("text"))
        hashes = words.hashes()
        rows = [] if index is None else list(scored(words, hashes))
        for phrase in phrases:
            rows += [(text, item, None, 1.0, 1.0) for text, item in sorted(set(zip(*(x.tolist() for x in phrase.find(words, hashes)))))]
        texts, ids, *values = zip(*rows) if rows else ([],) * 5
        yield pa.RecordBatch.from_arrays(
            [block.column("doc_id").take(pa.array(texts, pa.int64())), pa.array(ids, pa.int64()), *(pa.array(v, pa.float64()) for v in values)],
            ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"],
        )


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item (``item_id``, ``text``) that it repeats.

    Columns: ``doc_id``, ``item_id``, the BM25 ``score`` of the best passage, and the shares of the
    question's and answer's word runs found in it.  Words are compared without punctuation and with A–Z
    lower-cased.  Items shorter than ``SHORTEST`` words, single words too, match where they stand word for word, and
    have no score.  Null and empty texts and items match nothing.  An index holds at most ``INDEX_ITEMS`` items and goes to every
    task; a larger benchmark takes several passes over the documents.  Word rarity, mean length and passage length are those of
    the whole benchmark, so a match doesn't depend on how its items are dealt.
    """
    items = benchmark.where("item_id IS NOT NULL").select(F.col("item_id").cast("long").alias("item_id"), "text")
    parts = items.count() // INDEX_ITEMS + 1
    schema = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"
    found = docs.sparkSession.createDataFrame([], schema)
    items = items.withColumn("part", F.pmod(F.xxhash64("item_id"), F.lit(parts)))
    counts = items.select("text").mapInArrow(_item_words, "word long, length long").groupBy("word").agg(
        F.count("*").alias("items"), F.sum("length").alias("length"), F.count_if(F.col("length") > 0).alias("firsts"), F.max("length").alias("longest")
    )
    counts = reliable_checkpoint(counts)
    n, length, longest = counts.agg(F.sum("firsts"), F.sum("length"), F.max("longest")).first()
    facts = BenchmarkFacts(n or 0, (length or 0) / max(1, n or 0), longest or 0)
    for part in range(parts):
        own = items.where(F.col("part") == part)
        rows = own.orderBy("item_id").toArrow()
        columns = rows.column("item_id").to_pylist(), rows.column("text").to_pylist()
        words = own.select("text").mapInArrow(_item_words, "word long, length long").select("word").distinct()
        known = counts.join(words, "word").select("word", "items").toArrow()
        hashes = known.column("word").to_numpy().view(np.uint64)
        order = np.argsort(hashes)
        index = build_index(*columns, facts, hashes[order], known.column("items").to_numpy()[order])
        phrases = build_phrases(*columns)
        if index is None and not phrases:
            continue
        matches = docs.select("doc_id", "text").mapInArrow(partial(_scan, index=index, phrases=phrases), schema)
        found = matches if parts == 1 else found.union(matches)
    return found


def leaked_benchmark_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark items repeated in any document."""
    return find_leaks(spark.read.parquet(f"{base_dir}/documents.parquet"), spark.read.parquet(f"{base_dir}/benchmark.parquet"))
