"""Loading: the combined transaction table written once for the other jobs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.calendar import offset_to_timestamp
from riskframe.session import output_dir, reliable_checkpoint
from riskframe.sources import tables as tb
from riskframe.sources.csv_texts import parse_csv_texts

log = logging.getLogger(__name__)
ID, SPLIT, LABEL = tb.ID, tb.SPLIT, tb.LABEL


def with_identity(txn: DataFrame, ident: DataFrame, split: str) -> DataFrame:
    """Distinct transactions of one split with the attributes of their identity record, if any."""
    matched = ident.join(txn.select(ID), ID, "left_semi").withColumn("has_identity", F.lit(True))
    joined = txn.join(matched, ID, "left").withColumn(SPLIT, F.lit(split))
    return joined.withColumn("has_identity", F.coalesce(F.col("has_identity"), F.lit(False)))


def combined_transactions(spark: SparkSession, base_dir: str) -> tuple[DataFrame, int]:
    """Both transaction files with declared schemas, de-duplicated, NaN → NULL, each split
    left-joined to its own identity rows.  Also returns the number of identity rows dropped
    because their transaction is absent."""
    parts, orphans = [], 0
    for split, name in tb.TRANSACTION_TABLES.items():
        txn = tb.nan_to_null(tb.dedupe(tb.read_table(spark, base_dir, name, declared=True)))
        ident = tb.nan_to_null(tb.dedupe(tb.read_table(spark, base_dir, tb.IDENTITY_TABLES[split], declared=True)))
        orphans += ident.join(txn.select(ID), ID, "left_anti").count()
        parts.append(with_identity(txn, ident, split))
    combined = parts[0].unionByName(parts[1], allowMissingColumns=True)
    return combined, orphans


def write_combined(combined: DataFrame, table_dir: str) -> None:
    combined.write.mode("errorifexists").partitionBy(SPLIT).parquet(table_dir)


def load_transactions(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """Write the combined table (all source columns, partitioned by split) and return its
    narrow view, read back from storage."""
    target = table_dir or output_dir(spark, "transactions")
    combined, orphans = combined_transactions(spark, base_dir)
    log.info("dropped %d identity rows without a transaction", orphans)
    write_combined(combined, target)
    stored = spark.read.parquet(target)
    return stored.select(
        F.col(ID).cast("long"),
        SPLIT,
        F.col(LABEL).cast("long"),
        offset_to_timestamp(tb.TIME).alias("ts"),
        F.col(tb.TIME).cast("long"),
        tb.AMOUNT,
        tb.PRODUCT,
        F.col("card1").cast("long"),
        "has_identity",
        "DeviceType",
        "id_31",
        "DeviceInfo",
    )


def load_transactions_csv(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The combined table out of whole CSV files, as they were sent.

    Refused records go to ``quarantine`` with their file, line and reason; the accepted ones, each
    transaction once, go to ``transactions`` with all source columns.  Returns a narrow view of the latter.
    """
    target = out_dir or output_dir(spark, "csv_transactions")
    files = spark.read.parquet(tb.table_path(base_dir, "csv_files"))

    def accepted(source: str) -> DataFrame:
        texts = files.where(F.col("source") == source)
        # Saved: both the quarantine and the accepted rows read it.
        records = reliable_checkpoint(parse_csv_texts(texts, tb.SCHEMAS[source], ID))
        refused = records.where("reason is not null").select("file_id", "record", "reason")
        refused.write.mode("errorifexists").parquet(f"{target}/quarantine/source={source}")
        return tb.dedupe(records.where("reason is null").drop("file_id", "record", "reason"))

    parts = [
        with_identity(accepted(name), accepted(tb.IDENTITY_TABLES[split]), split)
        for split, name in tb.TRANSACTION_TABLES.items()
    ]
    write_combined(parts[0].unionByName(parts[1], allowMissingColumns=True), f"{target}/transactions")
    return spark.read.parquet(f"{target}/transactions").select(
        ID, SPLIT, LABEL, tb.TIME, tb.AMOUNT, tb.PRODUCT, "card1", "P_emaildomain", "D3", "V126",
        "has_identity", "DeviceType", "id_31", "DeviceInfo",
    )


def null_sum_per_split_all_columns(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Missing values of every transaction and identity column per split.

    Writes a joined table per split that carries each count as ``<column>_null_sum``.
    """
    target, found = out_dir or output_dir(spark, "null_sums"), []
    for split, name in tb.TRANSACTION_TABLES.items():
        joined = tb.load_clean(spark, base_dir, name).join(tb.load_clean(spark, base_dir, tb.IDENTITY_TABLES[split]), ID, "left")
        counts = joined.agg(F.count(F.lit(1)).alias("rows"), *(F.count(c).alias(c) for c in joined.columns)).first().asDict()
        missing = {c: counts["rows"] - counts[c] for c in joined.columns}
        joined.withColumns({f"{c}_null_sum": F.lit(n).cast("long") for c, n in missing.items()}).write.parquet(f"{target}/{split}")
        found += [(split, c, n, counts["rows"]) for c, n in missing.items()]
    return spark.createDataFrame(found, "split string, feature string, null_sum long, row_count long")
