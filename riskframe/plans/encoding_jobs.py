"""Categorical encoding and group-statistic jobs over train and test transactions.

Statistics are fitted on the scope each job names (train, each split, or both
pooled) and joined back by value; one row per distinct transaction comes out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.functions.calendar import offset_to_timestamp
from riskframe.functions.scalars import fill_sentinel, fractional_part
from riskframe.operators import aggregates as ag
from riskframe.operators import encoders as en
from riskframe.operators.columns import HIGH_SPREAD_V
from riskframe.operators.lookups import attach
from riskframe.operators.ranking import with_position
from riskframe.session import output_dir, reliable_checkpoint
from riskframe.sources import tables as tb

ID, SPLIT, LABEL = tb.ID, tb.SPLIT, tb.LABEL


def target_variance_by_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train label variance of each row's card1, card2 and addr1 group."""
    keys = ["card1", "card2", "addr1"]
    pair = tb.transaction_pair(spark, base_dir, [LABEL, *keys])
    out = pair
    for k in keys:
        out = ag.group_stat(out, [k], LABEL, "var", f"{k}_target_var", fit_rows=pair.where(F.col(SPLIT) == "train"))
    return out.select(ID, SPLIT, *[f"{k}_target_var" for k in keys])


def group_stat_per_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and sample standard deviation of the amount per card1, within each split."""
    pair = tb.transaction_pair(spark, base_dir, ["card1", tb.AMOUNT])
    out = ag.group_stat_per_split(pair, "card1", tb.AMOUNT, ["mean", "std"])
    return out.select(ID, SPLIT, "card1_TransactionAmt_mean", "card1_TransactionAmt_std")


def amount_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Overlap flag, pooled amount variances per card code and holder, and the log amount."""
    cols = [tb.AMOUNT, "card1", "card2", "card3", "card4", "card5"]
    pair = tb.transaction_pair(spark, base_dir, cols)
    out = ag.amount_features(pair)
    return out.select(
        ID,
        SPLIT,
        tb.AMOUNT,
        "TransactionAmt_check",
        "card1_TransactionAmt_var",
        "card2_TransactionAmt_var",
        "card3_TransactionAmt_var",
        "card5_TransactionAmt_var",
        "uid_TransactionAmt_var",
    )


def amount_overlap_flag(spark: SparkSession, base_dir: str) -> DataFrame:
    """1 when the exact amount also occurs in the other split."""
    pair = tb.transaction_pair(spark, base_dir, [tb.AMOUNT])
    return ag.overlap_flag(pair, tb.AMOUNT).select(ID, SPLIT, "TransactionAmt_check")


def geo_match_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    """Issuer-combination frequency and the share of it sharing the billing country."""
    pair = tb.transaction_pair(spark, base_dir, ["card3", "card5", "addr2"])
    return ag.geo_match_ratio(pair).select(ID, SPLIT, "bank_type", "address_match")


def null_count_feature(spark: SparkSession, base_dir: str) -> DataFrame:
    """The split's missing-value count of dist1, D2 and M4 on every row."""
    cols = ["dist1", "D2", "M4"]
    pair = tb.transaction_pair(spark, base_dir, cols)
    return ag.null_count_feature(pair, cols).select(ID, SPLIT, *[f"{c}_null_sum" for c in cols])


def value_share_feature(spark: SparkSession, base_dir: str) -> DataFrame:
    """The split's share of rows with V1, V2, V3 equal to one, on every row."""
    cols = ["V1", "V2", "V3"]
    pair = tb.transaction_pair(spark, base_dir, cols)
    return ag.value_share_feature(pair, cols, 1).select(ID, SPLIT, *[f"{c}_sum" for c in cols])


def frequency_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pooled frequency of card1, addr1 and P_emaildomain."""
    cols = ["card1", "addr1", "P_emaildomain"]
    pair = tb.transaction_pair(spark, base_dir, cols)
    return en.frequency_encode(pair, cols).select(ID, SPLIT, *[f"{c}_fq_enc" for c in cols])


def label_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    """card4, P_emaildomain and M4 replaced by their text-order rank over both tables."""
    cols = ["card4", "P_emaildomain", "M4"]
    pair = tb.transaction_pair(spark, base_dir, cols)
    return en.label_encode(pair, cols).select(ID, SPLIT, *cols)


def stable_category_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Codes kept only for values common in train with a train share in (0.1, 0.4)."""
    cols = ["card1", "addr1", "P_emaildomain", "card4"]
    pair = tb.transaction_pair(spark, base_dir, cols)
    return en.stable_category_encode(pair, cols).select(ID, SPLIT, *cols)


def target_encode_smooth(spark: SparkSession, base_dir: str) -> DataFrame:
    """card1 and P_emaildomain replaced by their smoothed train fraud rate (s = 10)."""
    cols = ["card1", "P_emaildomain"]
    pair = tb.transaction_pair(spark, base_dir, [LABEL, *cols])
    return en.target_encode_smooth(pair, cols, LABEL, 10.0).select(ID, SPLIT, *cols)


def target_encode_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train fraud rate of card1 and addr1, defaulting to the overall rate."""
    cols = ["card1", "addr1"]
    pair = tb.transaction_pair(spark, base_dir, [LABEL, *cols])
    return en.target_encode_mean(pair, cols, LABEL, alpha=0.0).select(
        ID, SPLIT, *[f"mean_{LABEL}_{c}" for c in cols]
    )


def target_encode_kfold(spark: SparkSession, base_dir: str) -> DataFrame:
    """Out-of-fold fraud rate of card1 over five label-stratified random folds."""
    pair = tb.transaction_pair(spark, base_dir, [LABEL, "card1"])
    return en.target_encode_kfold(pair, "card1", LABEL, k=5).select(ID, SPLIT, "fold", f"mean_{LABEL}_card1")


def target_encode_sigmoid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size-weighted blend of each category's train fraud rate with the overall rate."""
    cols = ["card1", "addr1"]
    pair = tb.transaction_pair(spark, base_dir, [LABEL, *cols])
    return en.target_encode_sigmoid(pair, cols, LABEL).select(ID, SPLIT, *[f"{c}_mean" for c in cols])


def target_encode_expanding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fraud rate of earlier same-card1 rows in a seeded shuffle of train."""
    pair = tb.transaction_pair(spark, base_dir, [LABEL, "card1"])
    return en.target_encode_expanding(pair, "card1", LABEL).select(ID, SPLIT, "position", f"mean_{LABEL}_card1")


HOLDER = ["card1", "card2", "card3", "card4"]
HOUR, DAY, WEEK = 3600, 86400, 604800


def card_velocity_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often and for how much a transaction's card holder paid in the hour, day and week before.

    Time is cut into weeks, and every row also serves as past for the week after its own.  So a
    window holds two weeks of one holder, not a busy holder's whole history; the last payment before
    those comes from a table of weekly maxima.
    """
    pair = tb.transaction_pair(spark, base_dir, [*HOLDER, tb.TIME, tb.AMOUNT])
    rows = pair.select(ID, SPLIT, *HOLDER, tb.AMOUNT, F.col(tb.TIME).alias("at"), F.floor(F.col(tb.TIME) / WEEK).alias("own"))
    seen = rows.withColumn("week", F.explode(F.array("own", F.col("own") + 1)))
    past = lambda seconds: Window.partitionBy(*HOLDER, "week").orderBy("at").rangeBetween(seconds, -1)
    count = lambda seconds: F.count(F.lit(1)).over(past(-seconds))
    amount = lambda seconds: F.coalesce(F.sum(tb.AMOUNT).over(past(-seconds)), F.lit(0.0))
    recent = seen.select(
        "*",
        count(HOUR).alias("count_1h"), count(DAY).alias("count_1d"), count(WEEK).alias("count_7d"),
        amount(DAY).alias("amount_1d"), amount(WEEK).alias("amount_7d"),
        F.max("at").over(past(Window.unboundedPreceding)).alias("latest"),
    ).where(F.col("week") == F.col("own"))
    weeks = seen.groupBy(*HOLDER, "week").agg(F.max(F.when(F.col("own") == F.col("week"), F.col("at"))).alias("last"))
    earlier = Window.partitionBy(*HOLDER).orderBy("week").rowsBetween(Window.unboundedPreceding, -1)
    weeks = weeks.select(*HOLDER, "week", F.max("last").over(earlier).alias("before"))
    return attach(recent, weeks, [*HOLDER, "week"], null_safe=True).select(
        ID, SPLIT, "count_1h", "count_1d", "count_7d", "amount_1d", "amount_7d",
        (F.col("at") - F.coalesce("latest", "before")).alias("seconds_since_last"),
    )


HOLDER = ["card1", "card2", "card3", "card4"]


def cents_and_time_crosses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cents features: how common a card holder is, how its cents vary, and how fraud goes with cents
    of a product or a day of month.  A holder is the four card columns; a missing one is a value too."""
    pair = tb.transaction_pair(spark, base_dir, [LABEL, tb.TIME, tb.AMOUNT, tb.PRODUCT, *HOLDER])
    rows = reliable_checkpoint(pair.select(
        ID, SPLIT, LABEL, tb.PRODUCT, *HOLDER,
        fractional_part(tb.AMOUNT).alias("cents"),
        F.dayofmonth(offset_to_timestamp(tb.TIME)).alias("day"),
    ))
    in_train = F.col(SPLIT) == "train"
    # Missing outside train, which the variance skips.
    fraud = F.when(in_train, F.col(LABEL))
    holders = rows.groupBy(*HOLDER).agg(F.count(F.lit(1)).alias("uid_fq_enc"), F.var_samp("cents").alias("uid_cents_var"))
    lookups = [
        (HOLDER, with_position(holders, HOLDER, name="uid_code")),
        (["card1"], rows.groupBy("card1").agg(F.var_samp("cents").alias("card1_cents_var"))),
        (["cents"], rows.groupBy("cents").agg(F.bool_or(in_train).alias("trained"), F.bool_or(~in_train).alias("tested"))),
        ([tb.PRODUCT, "cents"], rows.groupBy(tb.PRODUCT, "cents").agg(F.var_samp(fraud).alias("product_cents_target_var"))),
        (["day", "cents"], rows.groupBy("day", "cents").agg(
            F.var_samp(fraud).alias("day_cents_target_var"), F.count(F.lit(1)).alias("day_cents_fq_enc"))),
    ]
    out = rows
    for keys, lookup in lookups:
        out = attach(out, lookup, keys, null_safe=True)
    return out.select(
        ID, SPLIT, "uid_fq_enc", "uid_code",
        F.when(in_train, F.col("tested")).otherwise(F.col("trained")).cast("int").alias("cents_check"),
        "card1_cents_var", "uid_cents_var", "product_cents_target_var", "day_cents_target_var", "day_cents_fq_enc",
    )


def product_value_crosses(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """How often each V, C and D value occurs within its product, and each V value at all.

    Missing values count as a value.  The table with all columns is written; a few of them are returned.
    """
    target = out_dir or output_dir(spark, "product_value_crosses")
    known = tb.read_table(spark, base_dir, tb.TRANSACTION_TABLES["train"]).columns
    spread = [c for c in HIGH_SPREAD_V if c in known]
    columns = spread + tb.numbered("C", 1, 14) + tb.numbered("D", 1, 15)
    pair = tb.transaction_pair(spark, base_dir, [tb.PRODUCT, *columns])
    rows = reliable_checkpoint(fill_sentinel(pair, exclude=[ID, SPLIT]))
    en.cross_frequencies(rows, columns, tb.PRODUCT, spread, [ID, SPLIT]).write.mode("errorifexists").parquet(target)
    shown = ("V126", "V306", "C1", "C13", "D1", "D3")
    crossed = [f"{c}_{tb.PRODUCT}_fq_enc" for c in shown]
    return spark.read.parquet(target).select(ID, SPLIT, crossed[0], crossed[1], "V126_fractional_fq_enc", *crossed[2:])
