"""Plan checks: row work stays in the JVM and column selections reach the Parquet scan."""

import pytest

from riskframe.plans import feature_jobs, sampling_jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, data_root):
    df = feature_jobs.amount_cents(spark, str(data_root / "sf0.001"))
    text = plan_text(df)
    assert "ReadSchema: struct<TransactionID:bigint,TransactionAmt:double>" in text


def test_top_three_per_card_limits_before_shuffle(spark, data_root):
    df = sampling_jobs.first_rows_per_card(spark, str(data_root / "sf0.001"))
    assert "WindowGroupLimit" in plan_text(df)
