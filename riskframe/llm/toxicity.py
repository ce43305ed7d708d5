"""Toxic passages by maximum-scoring segments.

Every word has a score: the log-odds of meeting it in toxic rather than clean labelled texts,
smoothed by a Dirichlet prior from the whole corpus.  Script without spaces counts by overlapping
character pairs, each taken as a word.  Words without significant odds cost a little.
A linear scan finds all segments of a text whose sum cannot be raised by growing or shrinking them.
Chance alone produces high sums in long texts; extreme-value statistics tell how many segments
as high a clean text of that length would hold, and that number decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.scalars import uniform_hash
from riskframe.llm.quality import held_out
from riskframe.llm.word_arrays import ALPHANUMERIC, Words, cut_unspaced, split_words, text_blocks

#: Whole words are hashed into a table of this size.
TERMS = 1 << 20
#: Prior texts of each term: as many for every term, and a part dealt by how common it is in the corpus.
FLAT_PRIOR, CORPUS_PRIOR = 1.0, 100.0
#: Likelihood ratio (twice the logarithm) against even odds that a term needs, and the cost of any other word.
SIGNIFICANT, COST = 12.0, 0.5
#: About this many labelled rows are used to learn the odds and to calibrate the scores.
FIT_ROWS = 50_000


def _split(texts: pa.Array) -> Words:
    return cut_unspaced(split_words(texts, ALPHANUMERIC, lower=True), pairs=True)


def _terms(words: Words) -> np.ndarray:
    return (words.hashes() % np.uint64(TERMS)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts per term: all, labelled clean and labelled toxic, once for the whole partition."""
    totals = np.zeros((3, TERMS), dtype=np.int64)
    for block in text_blocks(batches, "text"):
        words = _split(block.column("text"))
        once = np.unique(words.text_of() * TERMS + _terms(words))
        terms, labels = once % TERMS, block.column("label").fill_null(-1).to_numpy()[once // TERMS]
        for row, chosen in enumerate((terms, terms[labels == 0], terms[labels == 1])):
            totals[row] += np.bincount(chosen, minlength=TERMS)
    found = np.flatnonzero(totals[0])
    yield pa.RecordBatch.from_arrays([pa.array(found), *(pa.array(t[found]) for t in totals)], ["term", "texts", "clean", "toxic"])


#: The score of every text where no labels tell toxic from clean.
UNLEARNED = 0.25


@dataclass
class ToxicityModel:
    """``scores`` per term; ``decay`` and ``rate`` of high sums in clean text; ``slope`` and ``lift`` of the calibration.

    ``silent`` is the score of texts without any toxic word.
    """

    scores: np.ndarray
    decay: float
    rate: float = 1.0
    slope: float = 1.0
    lift: float = 0.0
    silent: float = 0.5

    def surprise(self, best: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Minus the logarithm of how many segments of at least ``best`` a clean text holds."""
        return self.decay * best - np.log(self.rate * np.maximum(words, 1))

    def probability(self, best: np.ndarray, words: np.ndarray) -> np.ndarray:
        curve = 1 / (1 + np.exp(-np.clip(self.slope * self.surprise(best, words) + self.lift, -30, 30)))
        return np.where(best > 0, curve, self.silent)


def term_scores(texts: np.ndarray, clean: np.ndarray, toxic: np.ndarray) -> ToxicityModel:
    """Log-odds with an informative prior, and the decay of chance sums under the clean mix of terms.

    The prior holds the usual share of toxic texts, so a term seen once or twice stays near even odds.
    """
    seen = toxic + clean
    usual = min(max(toxic.sum() / max(1, seen.sum()), 1e-6), 1 - 1e-6)
    prior = FLAT_PRIOR + CORPUS_PRIOR * texts / max(1, texts.sum())
    bad, good = toxic + prior * usual, clean + prior * (1 - usual)
    odds = np.log(bad / good) - np.log(usual / (1 - usual))
    ratio = sum(
        2 * n * np.log(np.maximum(n, 1) / np.maximum(seen * part, 1e-9)) for n, part in ((toxic, usual), (clean, 1 - usual))
    )
    scores = np.where((ratio > SIGNIFICANT) & (odds > 0), odds, -COST)
    share = good / good.sum()
    low, high = 0.0, 20.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if (share * np.exp(middle * scores)).sum() < 1 else (low, middle)
    return ToxicityModel(scores.astype(np.float32), max(low, 1e-3))


def best_segments(places: np.ndarray, gains: np.ndarray, before: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first word, last word, sum) of one text.

    ``places`` and ``gains`` are the words with positive scores, ``before`` the running sum ahead of each.
    """
    found: list[list] = []
    for place, gain, left in zip(places.tolist(), gains.tolist(), before.tolist()):
        new, k = [place, place, left, left + gain], len(found) - 1
        while True:
            # Each segment knows the nearest earlier one that starts lower, so the search skips those between.
            while k >= 0 and found[k][2] >= new[2]:
                k = found[k][4]
            if k < 0 or found[k][3] >= new[3]:
                found.append([*new, k])
                break
            new, link = [found[k][0], new[1], found[k][2], new[3]], found[k][4]
            del found[k:]
            k = link
    return [(first, last, right - left) for first, last, left, right, _ in found]


def _scan(batches: Iterator[pa.RecordBatch], model: ToxicityModel, expected: float) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches, "text"):
        words = _split(block.column("text"))
        gains = model.scores[_terms(words)].astype(np.float64)
        positive = np.flatnonzero(gains > 0)
        before = np.cumsum(gains)[positive] - gains[positive]
        cuts = np.searchsorted(positive, words.firsts)
        counts, best, passages = words.counts(), np.zeros(block.num_rows), [[] for _ in range(block.num_rows)]
        for text in np.flatnonzero(np.diff(cuts)).tolist():
            i, j = cuts[text], cuts[text + 1]
            segments = best_segments(positive[i:j] - words.firsts[text], gains[positive[i:j]], before[i:j])
            best[text] = max(s for *_, s in segments)
            surprise = model.surprise(np.array([s for *_, s in segments]), counts[text])
            passages[text] = [
                {"first_word": a, "last_word": b, "sum": s} for (a, b, s), x in zip(segments, surprise) if x > -np.log(expected)
            ]
        kind = pa.list_(pa.struct([("first_word", pa.int64()), ("last_word", pa.int64()), ("sum", pa.float64())]))
        yield pa.RecordBatch.from_arrays(
            [block.column("doc_id"), pa.array(counts, pa.int64()), pa.array(best),
             pa.array(model.probability(best, counts)), pa.array(passages, kind)],
            ["doc_id", "n_words", "best", "score", "passages"],
        )


def find_toxic_passages(docs: DataFrame, model: ToxicityModel, expected: float = 0.01) -> DataFrame:
    """Per row ``doc_id``, ``n_words``, ``best`` (highest segment sum), ``score`` (0 to 1) and ``passages``.

    ``passages`` lists the segments of which a clean text of that length would hold fewer than
    ``expected``, by their first and last word.  Null and empty texts have none and get the score of a
    text without any toxic word.  Repeated rows are repeated; other columns are ignored.
    """
    return docs.select("doc_id", "text").mapInArrow(
        partial(_scan, model=model, expected=expected),
        "doc_id long, n_words long, best double, score double, passages array<struct<first_word:long,last_word:long,sum:double>>",
    )


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> ToxicityModel:
    """Learns term scores from ``labels`` (``doc_id``, ``label`` 0 or 1) and the terms of the whole corpus.

    About ``rows`` labelled documents take part, chosen by a hash of the id, so their labels can go
    to every task.  Of labelled documents with the same text, one counts towards the odds.  Without labels of
    both kinds nothing is known to be toxic, and every score is ``UNLEARNED``.
    """
    docs = docs.select("doc_id", "text")
    labels = labels.where("doc_id IS NOT NULL AND label IN (0, 1)").select("doc_id", F.col("label").cast("int").alias("label"))
    share = min(1.0, rows / max(1, labels.count()))
    chosen = labels.where(uniform_hash(0, "doc_id") < share)
    hashed = docs.join(F.broadcast(chosen), "doc_id").select("doc_id", "label", F.xxhash64("text").alias("text_hash"))
    single = hashed.groupBy("text_hash", "label").agg(F.min("doc_id").alias("doc_id")).drop("text_hash")
    counted = (
        docs.join(F.broadcast(single), "doc_id", "left").select("text", "label")
        .mapInArrow(_count, "term long, texts long, clean long, toxic long")
        .groupBy("term").agg(*(F.sum(c).alias(c) for c in ("texts", "clean", "toxic"))).toArrow()
    )
    tables = np.zeros((3, TERMS))
    for row, name in enumerate(("texts", "clean", "toxic")):
        tables[row, counted.column("term").to_numpy()] = counted.column(name).to_numpy()
    model = term_scores(*tables)
    sample = find_toxic_passages(docs.join(F.broadcast(chosen), "doc_id", "left_semi"), model)
    seen = sample.join(F.broadcast(chosen), "doc_id").select("label", "best", "n_words").toPandas()
    return _calibrated(model, seen["best"].to_numpy(), seen["n_words"].to_numpy(), seen["label"].to_numpy())


def _calibrated(model: ToxicityModel, best: np.ndarray, words: np.ndarray, labels: np.ndarray) -> ToxicityModel:
    """Sets the rate by the mean surprise of clean texts, then fits a logistic curve on the surprise."""
    if len(np.unique(labels)) < 2:
        return ToxicityModel(model.scores, model.decay, 1.0, 0.0, float(np.log(UNLEARNED / (1 - UNLEARNED))), UNLEARNED)
    rate = float(np.exp((model.surprise(best, words)[labels == 0]).mean() - np.euler_gamma))
    model = ToxicityModel(model.scores, model.decay, rate)
    x = np.column_stack([model.surprise(best, words), np.ones(len(best))])
    curve, ridge = np.zeros(2), np.diag([1e-3, 1e-3])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (labels - p) - ridge @ curve)
        curve += np.clip(step, -2, 2)
    silent = labels[best == 0]
    return ToxicityModel(model.scores, model.decay, rate, *map(float, curve), min(0.49, (silent.sum() + 0.1) / (len(silent) + 1)))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones outside the held-out fifth."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    labels = spark.read.parquet(f"{base_dir}/labels.parquet").where(~held_out(5, 0))
    model = fit_toxicity(docs, labels.select("doc_id", F.col("toxic").alias("label")))
    return find_toxic_passages(docs, model).select(
        "doc_id", held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
