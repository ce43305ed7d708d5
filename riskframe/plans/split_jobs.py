"""Validation split jobs over the labelled train transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions import calendar as cal
from riskframe.operators import splits as sp
from riskframe.sources import tables as tb

ID = tb.ID


def random_holdout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exactly 70% of train rows, at random, become a local 'test' set."""
    train = tb.train_rows(spark, base_dir, [])
    return sp.random_holdout(train, 0.7).select(ID, "role")


def month_holdout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Months 1–6 fit; later month numbers (December) validate."""
    train = cal.with_calendar(tb.train_rows(spark, base_dir, [tb.TIME]), parts=("month",), ts_name=None)
    return sp.month_holdout(train, "month", 6).select(ID, F.col("month").cast("int").alias("month"), "role")


def bucket_holdout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Day of month cut at 70% of the distinct days present."""
    train = cal.with_calendar(tb.train_rows(spark, base_dir, [tb.TIME]), parts=("day",), ts_name=None)
    return sp.bucket_holdout(train, "day", 0.7).select(ID, F.col("day").cast("int").alias("day"), "cut", "role")


def _fold_rows(spark: SparkSession, base_dir: str, bounds) -> DataFrame:
    train = tb.train_rows(spark, base_dir, [tb.TIME])
    ranked, n = sp.time_positions(train)
    return sp.assign_folds(ranked, bounds(n)).select(ID, "fold", "role")


def expanding_folds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five time-ordered folds with a growing training window."""
    return _fold_rows(spark, base_dir, lambda n: sp.expanding_bounds(n, 5))


def rolling_folds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five folds with a fixed training window (n div 3), a one-row gap and n div 12 test rows."""
    return _fold_rows(
        spark, base_dir, lambda n: sp.rolling_bounds(n, train_size=n // 3, k=5, test_size=n // 12, delay=1)
    )


def fixed_step_folds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expanding folds whose cuts advance by n div 20 rows."""
    return _fold_rows(
        spark, base_dir, lambda n: sp.fixed_step_bounds(n, step=n // 20, k=5, test_size=n // 20)
    )


def blocked_folds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five disjoint time blocks, each 80% train then 20% test."""
    return _fold_rows(spark, base_dir, lambda n: sp.blocked_bounds(n, 5))


def blocked_folds_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five-block folds inside each day (TransactionDT div 86400)."""
    train = tb.train_rows(spark, base_dir, [tb.TIME]).withColumn(
        "day_index", F.floor(F.col(tb.TIME) / 86400).cast("long")
    )
    return sp.blocked_folds_per_group(train, "day_index").select(ID, "day_index", "fold", "role")
