"""Contiguous shards of nearly equal byte size.

Rows are range-partitioned by id.  Every slice reports its bytes and rows once, the running totals
of the slices give each slice its offset, and equal cuts of the whole byte range decide the shard
of a row.  The only tables brought together are one row per slice and one per shard.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.session import reliable_checkpoint


def _running(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the slice's number and, per row, the bytes and rows before it in the slice."""
    part, before, place = TaskContext.get().partitionId(), 0, 0
    for batch in batches:
        sizes = batch.column("size").to_numpy()
        ends = np.cumsum(sizes) + before
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(np.full(len(sizes), part, dtype=np.int32)), pa.array(ends - sizes),
             pa.array(np.arange(place, place + len(sizes)))],
            [*batch.schema.names, "slice", "before", "place"],
        )
        before, place = int(ends[-1]) if len(ends) else before, place + len(sizes)


def assign_shards(
    docs: DataFrame, shards: int = 16, columns: Sequence[str] | None = None, id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """All rows of ``docs`` with ``columns`` (default: all), ``size``, ``shard`` and ``slot``.

    Without the text among ``columns``, only a few bytes a row are moved.

    ``size`` is the text's UTF-8 bytes plus one (null: none plus one), ``shard`` runs from 0 in id
    order, and ``slot`` numbers the rows of a shard from 0 without gaps.  A row belongs to the shard
    that holds its middle byte, so a shard misses its equal part by less than one row at either
    end; a row larger than a shard can leave neighbours empty.  Rows without an id come first;
    repeated rows each have a place.  Columns named ``size``, ``shard`` or ``slot`` are replaced.
    """
    size = F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long") + 1
    rest = [c for c in columns or docs.columns if c not in ("size", "shard", "slot")]
    rows = docs.select(F.col(id_column).alias("id"), size.alias("size"), F.struct(*rest).alias("row"))
    width = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(width, "id", F.xxhash64("row")).sortWithinPartitions("id")
    running = T.StructType([
        *ordered.schema.fields, T.StructField("slice", T.IntegerType()), T.StructField("before", T.LongType()),
        T.StructField("place", T.LongType()),
    ])
    sliced = reliable_checkpoint(ordered.mapInArrow(_running, running))
    earlier = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = (
        sliced.groupBy("slice").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
        .select(
            "slice",
            F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"),
            F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"),
            F.sum("bytes").over(Window.partitionBy()).alias("total"),
        )
    )
    middle = F.col("bytes_before") + F.col("before") + F.col("size") / 2
    placed = sliced.join(F.broadcast(slices), "slice").select(
        "row", "size",
        F.floor(middle * shards / F.col("total")).cast("int").alias("shard"),
        (F.col("rows_before") + F.col("place")).alias("place"),
    )
    firsts = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(F.broadcast(firsts), "shard").select(
        "row.*", "size", "shard", (F.col("place") - F.col("first")).alias("slot")
    )


def shard_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shard and place of every document, with a checksum of its text."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    placed = assign_shards(docs.select("doc_id", "text", checksum.alias("text_crc32")), columns=["doc_id", "text_crc32"])
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
