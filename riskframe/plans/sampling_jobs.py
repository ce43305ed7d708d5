"""Class-balance jobs over the labelled train transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions import calendar as cal
from riskframe.operators import aggregates as ag
from riskframe.operators import sampling as sm
from riskframe.operators.ordering import first_rows_per_group, mirror_column
from riskframe.session import reliable_checkpoint
from riskframe.sources import tables as tb

ID, LABEL = tb.ID, tb.LABEL


def _train(spark: SparkSession, base_dir: str, columns: list[str]) -> DataFrame:
    """Distinct train rows, saved because samplers read them several times."""
    return reliable_checkpoint(tb.train_rows(spark, base_dir, columns))


def _train_with_buckets(spark: SparkSession, base_dir: str, extra: list[str] | None = None) -> DataFrame:
    return cal.with_calendar(_train(spark, base_dir, [LABEL, tb.TIME, *(extra or [])]), parts=cal.BUCKETS, ts_name=None)


def positive_class_weight(spark: SparkSession, base_dir: str) -> DataFrame:
    """Positives, negatives and the N ÷ P weight for fraud rows."""
    return ag.positive_class_weight(tb.train_rows(spark, base_dir, [LABEL]))


def fraud_ratio_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frauds, non-frauds, 100·P ÷ N and eligibility for every day of month in train."""
    train = _train_with_buckets(spark, base_dir)
    out = ag.class_ratio_by_bucket(train, "day")
    return out.select(F.col("day").cast("int").alias("day"), "positives", "negatives", "ratio", "eligible")


def _downsample(spark: SparkSession, base_dir: str, bucket: str) -> DataFrame:
    train = _train_with_buckets(spark, base_dir)
    out = sm.downsample_by_bucket(train, bucket)
    return out.select(ID, F.col(bucket).cast("int").alias("bucket"), LABEL)


def downsample_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Balanced per day of month: all frauds and as many random non-frauds."""
    return _downsample(spark, base_dir, "day")


def downsample_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Balanced per hour of day: all frauds and as many random non-frauds."""
    return _downsample(spark, base_dir, "hour")


def downsample_by_weekday(spark: SparkSession, base_dir: str) -> DataFrame:
    """Balanced per day of week: all frauds and as many random non-frauds."""
    return _downsample(spark, base_dir, "dow")


def downsample_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Balanced per month number: all frauds and as many random non-frauds."""
    return _downsample(spark, base_dir, "month")


def downsample_global(spark: SparkSession, base_dir: str) -> DataFrame:
    """All frauds and round(0.5·N) non-fraud draws with replacement."""
    train = _train(spark, base_dir, [LABEL])
    return sm.downsample_global(train, 0.5).select(ID, sm.DRAW, LABEL)


def downsample_by_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per product: all frauds and as many non-fraud draws with replacement."""
    train = _train(spark, base_dir, [LABEL, tb.PRODUCT])
    return sm.downsample_by_segment(train, tb.PRODUCT).select(ID, sm.DRAW, tb.PRODUCT, LABEL)


def upsample_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """All rows plus N fraud draws per eligible hour."""
    train = _train_with_buckets(spark, base_dir)
    out = sm.upsample_by_bucket(train, "hour")
    return out.select(ID, sm.DRAW, F.col("hour").cast("int").alias("hour"), LABEL)


def upsample_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """All rows plus round(1.5·P) fraud draws per eligible day."""
    train = _train_with_buckets(spark, base_dir)
    out = sm.upsample_by_bucket(train, "day", percentage=50)
    return out.select(ID, sm.DRAW, F.col("day").cast("int").alias("day"), LABEL)


def upsample_global(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-frauds once and N fraud draws in place of the frauds."""
    train = _train(spark, base_dir, [LABEL])
    return sm.upsample_global(train).select(ID, sm.DRAW, LABEL)


def upsample_then_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """Global up-sample, then a random half of its rows."""
    train = _train(spark, base_dir, [LABEL])
    return sm.upsample_then_sample(train, 0.5).select(ID, sm.DRAW, LABEL)


def downsample_all_buckets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Union of the day, hour, weekday and month balanced samples, each transaction once."""
    train = _train_with_buckets(spark, base_dir)
    return sm.downsample_all_buckets(train).select(ID, LABEL)


def upsample_then_downsample(spark: SparkSession, base_dir: str) -> DataFrame:
    """Up-sample frauds per day at 50 percent, then balance each day by down-sampling."""
    train = _train_with_buckets(spark, base_dir)
    up = sm.upsample_by_bucket(train, "day", percentage=50)
    out = sm.downsample_by_bucket(up, "day", row_key=(ID, sm.DRAW))
    return out.select(ID, sm.DRAW, F.col("day").cast("int").alias("day"), LABEL)


def augment_reversed_positives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fraud copies with mirrored amounts added, repeats dropped, then balanced per day."""
    train = _train_with_buckets(spark, base_dir, [tb.AMOUNT])
    out = sm.augment_reversed_positives(train, "day")
    return out.select(ID, "is_copy", tb.AMOUNT, F.col("day").cast("int").alias("day"), LABEL)


def first_rows_per_card(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first three train transactions (by id) of every card1."""
    train = tb.train_rows(spark, base_dir, ["card1", LABEL])
    out = first_rows_per_group(train, "card1", [ID], 3)
    return out.select(ID, "card1", F.col("rn").cast("int").alias("rn"), LABEL)


def reverse_amounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The i-th train row in id order takes the amount of the i-th row from the end."""
    train = tb.train_rows(spark, base_dir, [LABEL, tb.AMOUNT])
    out = mirror_column(train, tb.AMOUNT, ID)
    return out.select(ID, LABEL, tb.AMOUNT, F.col("original_TransactionAmt").alias("original_amount"))


def balanced_product_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """After day-of-month balancing of train: rows, frauds, identity coverage, card1
    frequency sum and label variance per product."""
    train = _train_with_buckets(spark, base_dir, [tb.PRODUCT, "card1"])
    kept = sm.downsample_by_bucket(train, "day").select(ID, LABEL, tb.PRODUCT, "card1")
    test = tb.test_rows(spark, base_dir, ["card1"]).select("card1")
    pool = kept.select("card1").unionByName(test)
    freq = pool.where(F.col("card1").isNotNull()).groupBy("card1").agg(F.count(F.lit(1)).alias("_rf_fq"))
    ident = tb.load_clean(spark, base_dir, tb.IDENTITY_TABLES["train"], []).select(ID).withColumn("_rf_has", F.lit(1))
    rows = kept.join(freq, "card1", "left").join(ident, ID, "left")
    return rows.groupBy(tb.PRODUCT).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(LABEL) == 1).alias("positives"),
        F.count(F.col("_rf_has")).alias("with_identity"),
        F.coalesce(F.sum("_rf_fq"), F.lit(0)).cast("long").alias("card1_fq_sum"),
        F.var_samp(F.col(LABEL).cast("double")).alias("label_var"),
    )
