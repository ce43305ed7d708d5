"""Prepares a corpus for training: good, distinct, uncontaminated documents, mixed and sharded.

``run`` applies ``STAGES`` in order.  What a stage returns is written as Parquet, and the next one reads
that.  Every stage takes the session, the documents (``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``)
and the folder with the other tables.

All stages accept nulls in any column, empty texts and empty tables, and pass further columns on.  Ids are
expected once: rows that share one are kept or removed together.  Rows without an id are never removed as copies or leaks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.benchmark_leaks import find_leaks
from riskframe.llm.id_filter import drop_listed
from riskframe.llm.near_copies import near_copies
from riskframe.llm.quality import fit_quality, held_out, score_quality
from riskframe.llm.shards import assign_shards
from riskframe.llm.source_mix import mix_sources
from riskframe.session import reliable_checkpoint

#: Documents scored lower are rejected.
LEAST_QUALITY = 0.5
SHARDS = 16


def keep_good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Removes documents that the quality classifier rejects; without labels it rejects none.

    It never learns from the held-out labels.  Null texts are judged like empty ones.
    """
    labels = spark.read.parquet(f"{base_dir}/labels.parquet").where(~held_out(4, 2))
    machine = fit_quality(docs, labels.select("doc_id", F.col("quality").alias("label")))
    # The documents may have a column of the same name as the score.
    own = docs.withColumnsRenamed({c: f"own_{c}" for c in docs.columns if c not in ("text", "n_chars")})
    good = score_quality(own, machine, own.columns).where(F.col("score") >= LEAST_QUALITY)
    return good.select(*[F.col(c).alias(name) for c, name in zip(own.columns, docs.columns)])


def keep_distinct(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keeps one document of each near-copy group: the one with the smallest id.  Texts without words have no copies."""
    copies = near_copies(docs).where(~F.col("kept")).select("doc_id")
    return drop_listed(docs, reliable_checkpoint(copies), "doc_id")


def keep_unleaked(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Removes documents that repeat a benchmark item; null and empty texts and items match nothing."""
    leaks = find_leaks(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet")).select("doc_id").distinct()
    return drop_listed(docs, reliable_checkpoint(leaks), "doc_id")


def mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Takes documents as often as their source's weight asks for: a row per copy, none for those left out."""
    copies = mix_sources(docs).select("doc_id", "copies").distinct()
    rows = docs.select("doc_id", F.struct(*docs.columns).alias("row"))
    taken = rows.join(copies, "doc_id", "left").withColumn("copies", F.coalesce("copies", F.lit(1)))
    return taken.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def shard(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Adds the shard of every row and its place there; shards are contiguous and of equal bytes."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("quality", keep_good),
    ("near copies", keep_distinct),
    ("benchmark leaks", keep_unleaked),
    ("source mix", mix),
    ("shards", shard),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = reliable_checkpoint(stage(spark, docs, base_dir))
    return docs
