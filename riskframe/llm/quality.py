"""Quality scores for documents by a factorisation machine.

A document is described by its hashed words, the mix of bytes it is made of, a few measures of its
structure and numeric metadata.  The machine weighs every feature and every pair of features, the
latter through short factors per feature.  With the identity
``sum of x_i x_j v_i v_j over pairs = ((sum of x_i v_i)^2 - sum of x_i^2 v_i^2) / 2`` a text is scored in
time linear in its features.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.scalars import uniform_hash
from riskframe.llm.word_arrays import split_words, text_blocks

WORD_FEATURES, BYTE_FEATURES, SHAPE_FEATURES = 4096, 129, 6
#: About this many labelled rows are used to fit a machine.
FIT_ROWS = 12_000
_ROWS = 256


def describe(block: pa.RecordBatch, metadata: Sequence[str]) -> np.ndarray:
    """One row of features per text.  Word counts have length one in all, shares add up to one."""
    words = split_words(block.column("text"), lower=True)
    n, counts = block.num_rows, words.counts()
    texts = words.text_of()
    out = np.zeros((n, WORD_FEATURES + BYTE_FEATURES + SHAPE_FEATURES + len(metadata)), dtype=np.float32)
    hashed = (words.hashes() % np.uint64(WORD_FEATURES)).astype(np.int64)
    tally = np.bincount(texts * WORD_FEATURES + hashed, minlength=n * WORD_FEATURES).reshape(n, -1)
    out[:, :WORD_FEATURES] = tally / np.maximum(1, np.sqrt((tally.astype(np.float64) ** 2).sum(axis=1)))[:, None]
    shares = out[:, WORD_FEATURES : WORD_FEATURES + BYTE_FEATURES]
    lengths = words.ends - words.starts
    shape = out[:, WORD_FEATURES + BYTE_FEATURES :]
    for row, text in enumerate(block.column("text")):
        raw = np.frombuffer((text.as_py() or "").encode(), dtype=np.uint8)
        if len(raw):
            found = np.bincount(raw, minlength=256) / len(raw)
            shares[row, :128], shares[row, 128] = np.sqrt(found[:128]), np.sqrt(found[128:].sum())
    full = np.maximum(1, counts)
    size = np.bincount(texts, lengths, minlength=n)
    shape[:, 0] = np.log1p(counts) / 10
    shape[:, 1] = size / full / 10
    shape[:, 2] = np.sqrt(np.maximum(0, np.bincount(texts, lengths.astype(np.float64) ** 2, minlength=n) / full - (size / full) ** 2)) / 10
    shape[:, 3] = (tally > 0).sum(axis=1) / full
    shape[:, 4] = tally.max(axis=1, initial=0) / full
    shape[:, 5] = 1
    for k, name in enumerate(metadata):
        values = block.column(name).cast(pa.float64()).fill_null(0).to_numpy()
        shape[:, SHAPE_FEATURES + k] = np.log1p(np.clip(np.nan_to_num(values), 0, 1e12)) / 10
    return out


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches, "text"):
        for low in range(0, block.num_rows, _ROWS):
            yield block.slice(low, _ROWS)


@dataclass
class FactorisationMachine:
    weights: np.ndarray
    factors: np.ndarray

    def raw(self, x: np.ndarray) -> np.ndarray:
        pairs = (x @ self.factors) ** 2 - (x * x) @ (self.factors * self.factors)
        return x @ self.weights + pairs.sum(axis=1) / 2

    def scores(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.raw(x).astype(np.float64), -30, 30)))


def fit_machine(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, width: int, factors: int = 8, steps: int = 500, seed: int = 1) -> FactorisationMachine:
    """Fits to sparse rows (positions, values) by stochastic gradient descent with adaptive steps."""
    random = np.random.default_rng(seed)
    if not rows:
        return FactorisationMachine(np.zeros(width, np.float32), np.zeros((width, factors), np.float32))
    machine = FactorisationMachine(np.zeros(width, np.float32), random.normal(0, 0.05, (width, factors)).astype(np.float32))
    params = [machine.weights, machine.factors]
    means, squares, step = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params], 0
    batches = max(1, len(rows) // _ROWS)
    for _ in range(-(-steps // batches)):
        for batch in np.array_split(random.permutation(len(rows)), batches):
            x = np.zeros((len(batch), width), dtype=np.float32)
            for i, row in enumerate(batch):
                x[i, rows[row][0]] = rows[row][1]
            error = ((machine.scores(x) - labels[batch]) / max(1, len(batch))).astype(np.float32)
            sums = x @ machine.factors
            gradients = [
                x.T @ error + 1e-5 * machine.weights,
                x.T @ (error[:, None] * sums) - ((x * x).T @ error)[:, None] * machine.factors + 1e-4 * machine.factors,
            ]
            step += 1
            for p, g, mean, square in zip(params, gradients, means, squares):
                mean += 0.1 * (g - mean)
                square += 0.001 * (g * g - square)
                p -= 0.01 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return machine


def _sparse(batches: Iterator[pa.RecordBatch], metadata: Sequence[str]) -> Iterator[pa.RecordBatch]:
    for block in _slices(batches):
        x = describe(block, metadata)
        places = [np.flatnonzero(row).astype(np.int32) for row in x]
        yield pa.RecordBatch.from_arrays(
            [block.column("label"), pa.array([p.tobytes() for p in places], pa.binary()),
             pa.array([row[p].tobytes() for row, p in zip(x, places)], pa.binary())],
            ["label", "places", "values"],
        )


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS, metadata: Sequence[str] = ("n_chars",)) -> FactorisationMachine:
    """Fits on about ``rows`` rows of ``labels`` (``doc_id``, ``label`` 0 or 1), chosen by a hash of the id.

    The labelled texts are turned into sparse features where they lie, and only those come to the
    driver, so its memory is bounded by ``rows``.  Without usable labels every score is a half.
    """
    labels = labels.where("doc_id IS NOT NULL AND label IN (0, 1)").select("doc_id", F.col("label").cast("double").alias("label"))
    share = min(1.0, rows / max(1, labels.count()))
    chosen = labels.where(uniform_hash(0, "doc_id") < share)
    sample = docs.select("doc_id", "text", *metadata).join(F.broadcast(chosen), "doc_id")
    found = sample.mapInArrow(partial(_sparse, metadata=tuple(metadata)), "label double, places binary, values binary").toArrow()
    width = WORD_FEATURES + BYTE_FEATURES + SHAPE_FEATURES + len(metadata)
    sparse = sorted(
        (p, v, y) for y, p, v in zip(*(found.column(c).to_pylist() for c in ("label", "places", "values")))
    )
    return fit_machine(
        [(np.frombuffer(p, np.int32), np.frombuffer(v, np.float32)) for p, v, _ in sparse],
        np.array([y for *_, y in sparse]), width,
    )


def _score(batches: Iterator[pa.RecordBatch], machine: FactorisationMachine, metadata: Sequence[str]) -> Iterator[pa.RecordBatch]:
    for block in _slices(batches):
        yield pa.RecordBatch.from_arrays(
            [block.column("row"), pa.array(machine.scores(describe(block, metadata)))], ["row", "score"]
        )


def score_quality(docs: DataFrame, machine: FactorisationMachine, keep: Sequence[str], metadata: Sequence[str] = ("n_chars",)) -> DataFrame:
    """The columns ``keep`` of every row with its ``score`` from 0 (poor) to 1 (good).

    Null texts are scored like empty ones, null metadata like 0.  Repeated rows get equal scores.  A
    column of ``docs`` named ``score`` is replaced.
    """
    rows = docs.select(F.struct(*[c for c in keep if c != "score"]).alias("row"), "text", *metadata)
    row_type = rows.schema["row"].dataType.simpleString()
    scored = rows.mapInArrow(partial(_score, machine=machine, metadata=tuple(metadata)), f"row {row_type}, score double")
    return scored.select("row.*", "score")


def held_out(parts: int, part: int) -> Column:
    """Whether a document belongs to the part of ids that no model may learn from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document, learned from the labelled ones outside the held-out quarter."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    labels = spark.read.parquet(f"{base_dir}/labels.parquet").where(~held_out(4, 2))
    machine = fit_quality(docs, labels.select("doc_id", F.col("quality").alias("label")))
    return score_quality(docs, machine, ["doc_id"]).select(
        "doc_id", held_out(4, 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )
