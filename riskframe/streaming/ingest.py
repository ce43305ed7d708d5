"""Continuous ingestion of arriving transaction files into one de-duplicated table.

Files are read as a Structured Streaming file source with a declared schema,
so new files are picked up as they land and progress is saved in the stream's
checkpoint.  Each micro-batch is merged with ``foreachBatch``:

* copies inside the batch collapse on ``TransactionID``;
* ids already stored are removed with an anti-join against the table, reading
  only the ``day_index`` partitions the batch touches (a copy of a transaction
  always carries the same time, hence the same partition);
* the rest is appended, partitioned by ``day_index``.

The merge is idempotent: if a stop lands after a batch was written but before
its progress was saved, the replayed batch finds its ids stored and adds
nothing.  No watermark is used, so late rows of any age are kept, and no
de-duplication state grows inside the stream.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.sources import tables as tb

ID, SPLIT, LABEL = tb.ID, tb.SPLIT, tb.LABEL
INGEST_COLUMNS = (ID, SPLIT, LABEL, tb.TIME, tb.AMOUNT, tb.PRODUCT, "card1", "day_index")


#: Files of each source read in one batch.
MOST_FILES = 1000


def arriving_files(folder: str, pattern: str) -> str:
    """The path of all files of ``folder`` that fit ``pattern``, and of tables stored as folders of files.

    A file stream takes a plain path for a folder; the braces make a single file's name a pattern, too.
    """
    return f"{folder.rstrip('/')}/{{{pattern}}}"


def transaction_stream(spark: SparkSession, sources: Mapping[str, tuple[str, str]], max_files: int = MOST_FILES) -> DataFrame:
    """One streaming DataFrame over the train and test file sources.

    ``sources`` maps a split to ``(folder, file glob)``; see :func:`arriving_files`.
    """
    parts = []
    for split, (folder, pattern) in sources.items():
        schema = tb.SCHEMAS[tb.TRANSACTION_TABLES[split]]
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(arriving_files(folder, pattern))
        if LABEL not in stream.columns:
            stream = stream.withColumn(LABEL, F.lit(None).cast("long"))
        parts.append(
            stream.select(
                ID,
                F.lit(split).alias(SPLIT),
                LABEL,
                tb.TIME,
                F.nanvl(F.col(tb.AMOUNT), F.lit(None).cast("double")).alias(tb.AMOUNT),
                tb.PRODUCT,
                "card1",
                F.floor(F.col(tb.TIME) / 86400).cast("long").alias("day_index"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _stored(spark: SparkSession, table_dir: str) -> DataFrame | None:
    try:
        return spark.read.parquet(table_dir)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def merge_batch(batch: DataFrame, table_dir: str, finish: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Append the batch's new transactions to the table (idempotent).

    ``finish`` makes the stored rows of the new transactions; they must keep the id and ``day_index``.
    """
    spark = batch.sparkSession
    rows = batch.dropDuplicates([ID])
    stored = _stored(spark, table_dir)
    if stored is not None:
        # The days a batch touches are few; only those partitions are read.
        days = [r[0] for r in rows.select("day_index").distinct().collect()]
        if not days:
            return
        known = stored.where(F.col("day_index").isin(days)).select(ID, "day_index")
        rows = rows.join(known, [ID, "day_index"], "left_anti")
    rows = finish(rows) if finish else rows.select(*INGEST_COLUMNS)
    # Days stay together, so that a batch doesn't write a file per task and day; large days are split.
    rows.hint("rebalance", "day_index").write.mode("append").partitionBy("day_index").parquet(table_dir)


def run_ingest(
    spark: SparkSession,
    sources: Mapping[str, tuple[str, str]],
    table_dir: str,
    checkpoint: str,
    max_files: int = MOST_FILES,
) -> None:
    """Process every file available now, resuming from ``checkpoint``, then stop."""
    stream = transaction_stream(spark, sources, max_files)
    query = (
        stream.writeStream.foreachBatch(lambda df, _id: merge_batch(df, table_dir))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_ingested(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.parquet(table_dir).select(*INGEST_COLUMNS)


def ingest_transactions_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream both transaction files into the de-duplicated table."""
    from riskframe.session import output_dir

    root = out_dir or output_dir(spark, "ingest")
    sources = {
        split: (base_dir, f"{name}.parquet") for split, name in tb.TRANSACTION_TABLES.items()
    }
    run_ingest(spark, sources, f"{root}/table", f"{root}/checkpoint")
    return read_ingested(spark, f"{root}/table")
