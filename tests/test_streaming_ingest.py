"""Ingestion resumes after stops without losing or repeating transactions."""

import tempfile

from pyspark.sql import functions as F

from riskframe.sources import tables as tb
from riskframe.streaming import ingest


def test_restart_gives_the_same_table(spark, data_root):
    base = str(data_root / "sf0.001")
    landing = tempfile.mkdtemp(prefix="landing-")
    out = tempfile.mkdtemp(prefix="ingested-")
    train = spark.read.parquet(tb.table_path(base, "train_transaction"))
    test = spark.read.parquet(tb.table_path(base, "test_transaction"))
    ids = sorted(r[0] for r in train.select("TransactionID").distinct().collect())
    cut = ids[len(ids) // 2]
    # Arrival: the newer half first, then the older half with copies of already-read rows.
    first = train.where(F.col("TransactionID") >= cut)
    second = train.where(F.col("TransactionID") < cut).unionByName(first.limit(25))
    sources = {"train": (landing, "train-*.parquet"), "test": (landing, "test-*.parquet")}
    table, ckpt = f"{out}/table", f"{out}/checkpoint"

    first.coalesce(1).write.parquet(f"{landing}/stage1")
    _move_in(landing, "stage1", "train-1.parquet")
    ingest.run_ingest(spark, sources, table, ckpt)
    n1 = spark.read.parquet(table).count()

    second.coalesce(1).write.parquet(f"{landing}/stage2")
    _move_in(landing, "stage2", "train-2.parquet")
    test.coalesce(1).write.parquet(f"{landing}/stage3")
    _move_in(landing, "stage3", "test-1.parquet")
    ingest.run_ingest(spark, sources, table, ckpt)
    ingest.run_ingest(spark, sources, table, ckpt)

    got = ingest.read_ingested(spark, table)
    expected = train.select("TransactionID").distinct().count() + test.select("TransactionID").distinct().count()
    assert n1 == first.select("TransactionID").distinct().count()
    assert got.count() == expected
    assert got.select("TransactionID").distinct().count() == expected
    assert got.where("split = 'test' AND isFraud IS NOT NULL").count() == 0
    bad = got.where(F.col("day_index") != F.floor(F.col("TransactionDT") / 86400)).count()
    assert bad == 0


def test_tables_stored_as_folders_are_read(spark, data_root):
    base = tempfile.mkdtemp(prefix="folders-")
    for name in tb.TRANSACTION_TABLES.values():
        spark.read.parquet(tb.table_path(str(data_root / "sf0.001"), name)).repartition(3).write.parquet(f"{base}/{name}.parquet")
    got = ingest.ingest_transactions_stream(spark, base)
    expected = tb.transaction_pair(spark, base, [tb.TIME])
    assert got.count() == expected.count() > 0
    assert got.join(expected, ["TransactionID", "split", "TransactionDT"]).count() == expected.count()


def _move_in(landing: str, staged: str, name: str) -> None:
    """Publish the single part file of a staged folder under its final name (an atomic rename)."""
    import glob
    import os

    part = glob.glob(f"{landing}/{staged}/part-*.parquet")[0]
    os.rename(part, f"{landing}/{name}")
