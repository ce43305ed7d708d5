"""The stored score table and metrics on small made-up scores."""

import tempfile

import pandas as pd
import pytest
from riskframe.operators.sampling import downsample_by_bucket
from riskframe.plans.io_jobs import null_sum_per_split_all_columns

SCORES = "run_name string, TransactionID long, isFraud double"


def test_balancing_does_not_shuffle_rows_by_bucket(spark):
    rows = spark.range(20_000).selectExpr("id AS TransactionID", "id % 3 AS day", "CAST(id % 20 = 0 AS long) AS isFraud")
    balanced = downsample_by_bucket(rows, "day")
    plan = balanced._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "hashpartitioning(day" not in plan.split("BroadcastExchange")[0]
    counts = {(r.day, r.isFraud): r["count"] for r in balanced.groupBy("day", "isFraud").count().collect()}
    assert all(counts[d, 0] == counts[d, 1] for d in range(3))


def test_null_sums_match_pandas_and_are_written(spark, data_root):
    base, out = str(data_root / "sf0.001"), tempfile.mkdtemp(prefix="nulls-") + "/tables"
    found = {(r.split, r.feature): (r.null_sum, r.row_count) for r in null_sum_per_split_all_columns(spark, base, out).collect()}
    for split in ("train", "test"):
        rows, identity = (pd.read_parquet(f"{base}/{split}_{kind}.parquet").drop_duplicates("TransactionID") for kind in ("transaction", "identity"))
        joined = rows.merge(identity, on="TransactionID", how="left")
        assert {f: n for (s, f), n in found.items() if s == split} == {c: (int(joined[c].isna().sum()), len(joined)) for c in joined}
        assert spark.read.parquet(f"{out}/{split}").first()["dist2_null_sum"] == int(joined["dist2"].isna().sum())
