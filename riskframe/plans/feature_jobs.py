"""Row-level feature jobs over the transaction tables.

Each job takes ``(spark, base_dir)``, where ``base_dir`` holds the Parquet
tables, and returns a DataFrame; nothing is collected except one-row
statistics (means, scales, quartiles) that become literals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions import calendar as cal
from riskframe.functions import scalars as sc
from riskframe.functions import tokens as tk
from riskframe.operators import aggregates as ag
from riskframe.operators.columns import HIGH_SPREAD_V, melt
from riskframe.operators.quantiles import exact_quantiles
from riskframe.sources import tables as tb

ID, SPLIT = tb.ID, tb.SPLIT


def calendar_parts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Timestamp (origin + seconds, zone-less) and its year, month, weekday, hour and day."""
    pair = tb.transaction_pair(spark, base_dir, [tb.TIME])
    return cal.with_calendar(pair).select(ID, SPLIT, "ts", "year", "month", "dow", "hour", "day")


def shifted_weekday_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekday and hour straight from the seconds offset, without a calendar."""
    pair = tb.transaction_pair(spark, base_dir, [tb.TIME])
    return pair.select(
        ID, SPLIT, cal.shifted_weekday(tb.TIME).alias("weekday"), cal.hour_from_offset(tb.TIME).alias("hour")
    )


def cyclical_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sine/cosine pairs of day of month, hour and weekday with the scripts' fixed periods."""
    pair = cal.with_calendar(tb.transaction_pair(spark, base_dir, [tb.TIME]), parts=("day", "hour", "dow"), ts_name=None)
    enc = cal.cyclical_encode(pair, cal.SCRIPT_PERIODS)
    return enc.select(ID, SPLIT, "day_sin", "day_cos", "hour_sin", "hour_cos", "dow_sin", "dow_cos")


def amount_cents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The amount's fractional part (sign kept), rounded half-even to 6 decimals."""
    pair = tb.transaction_pair(spark, base_dir, [tb.AMOUNT])
    return pair.select(ID, SPLIT, sc.fractional_part(tb.AMOUNT).alias("TransactionAmt_fractional"))




def shifted_log_v_full(spark: SparkSession, base_dir: str) -> DataFrame:
    """All transaction columns, with the high-spread V columns filled with −999 and logged at 1000."""
    pair = tb.transaction_pair(spark, base_dir)
    present = [c for c in HIGH_SPREAD_V if c in pair.columns]
    filled = sc.fill_sentinel(pair.select(ID, SPLIT, *present), exclude=[ID, SPLIT])
    logged = filled.withColumns({c: sc.shifted_log(c, 1000.0) for c in present})
    others = [c for c in pair.columns if c not in present]
    return pair.select(*others).join(logged, [ID, SPLIT])


def shifted_log_v(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fill the high-spread V columns with −999, then ln(1000 + x); missing becomes 0."""
    pair = tb.transaction_pair(spark, base_dir, HIGH_SPREAD_V)
    present = [c for c in HIGH_SPREAD_V if c in pair.columns]
    filled = sc.fill_sentinel(pair, exclude=[ID, SPLIT])
    logged = filled.withColumns({c: sc.shifted_log(c, 1000.0) for c in present})
    return logged.select(ID, SPLIT, "V96", "V126", "V279", "V306", "V321")


def presence_indicator(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per selected column, 1 when the transaction has a value there, else 0."""
    cols = ["dist1", "D2", "M4", "R_emaildomain"]
    pair = tb.transaction_pair(spark, base_dir, cols)
    return pair.select(ID, SPLIT, *[sc.presence_indicator(c).alias(f"{c}_nan_indicator") for c in cols])


def product_cents_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product × cents as one category and its pooled frequency."""
    from riskframe.operators.encoders import frequency_encode

    pair = tb.transaction_pair(spark, base_dir, [tb.PRODUCT, tb.AMOUNT])
    keyed = pair.withColumn("ProductCD_cents", sc.cross_key(tb.PRODUCT, sc.fractional_part(tb.AMOUNT)))
    enc = frequency_encode(keyed, ["ProductCD_cents"])
    return enc.select(ID, SPLIT, "ProductCD_cents", "ProductCD_cents_fq_enc")


def fill_sentinel_full(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every transaction column with missing values replaced by −999 (text '-999')."""
    pair = tb.transaction_pair(spark, base_dir)
    return sc.fill_sentinel(pair, exclude=[ID, tb.LABEL, SPLIT])


FILL_SHOWN = ["card2", "card4", "dist1", "D1", "D3", "M4", "V20", "P_emaildomain"]


def fill_sentinel(spark: SparkSession, base_dir: str) -> DataFrame:
    """A few columns of the filled transaction tables, one per kind of column."""
    return fill_sentinel_full(spark, base_dir).select(ID, SPLIT, *FILL_SHOWN)


def null_infinities_full(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every transaction column with ±infinity and NaN in double columns made NULL."""
    pair = tb.transaction_pair(spark, base_dir)
    return sc.null_non_finite(pair)


INFINITY_SHOWN = [tb.AMOUNT, "D3", "dist1", "V126"]


def null_infinities(spark: SparkSession, base_dir: str) -> DataFrame:
    """A few double columns of the transaction tables without non-finite values."""
    return null_infinities_full(spark, base_dir).select(ID, SPLIT, *INFINITY_SHOWN)


def impute_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing day deltas filled with the column's train mean."""
    cols = tb.numbered("D", 1, 15)
    train = tb.train_rows(spark, base_dir, cols)
    means = train.agg(*[F.avg(c).alias(c) for c in cols]).first()
    return train.select(ID, *[F.coalesce(F.col(c), F.lit(means[c]).cast("double")).alias(c) for c in cols])


def column_modes(df: DataFrame, columns: list[str]) -> DataFrame:
    """``(feature, mode)``: most frequent non-NULL value per column; the smallest wins a tie.

    One unpivot and a count per (column, value), partially aggregated.
    """
    long = melt(df.select(*[F.col(c).cast("string").alias(c) for c in columns]), [], columns)
    counts = long.where(F.col("value").isNotNull()).groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("feature").agg(F.min_by("value", F.struct((-F.col("n")).alias("k"), F.col("value"))).alias("mode"))


def impute_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing match flags filled with each column's most frequent train value."""
    cols = tb.numbered("M", 1, 9)
    train = tb.train_rows(spark, base_dir, cols)
    modes = {r["feature"]: r["mode"] for r in column_modes(train, cols).collect()}
    return train.select(ID, *[F.coalesce(F.col(c), F.lit(modes.get(c))).alias(c) for c in cols])


def null_iqr_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Amount and distance values outside the train interquartile fences become NULL."""
    cols = [tb.AMOUNT, "dist1"]
    train = tb.train_rows(spark, base_dir, cols)
    out = {}
    for c in cols:
        q25, q75 = exact_quantiles(train, c, [0.25, 0.75])
        if q25 is None:
            out[c] = F.col(c)
            continue
        iqr = q75 - q25
        lo, hi = q25 - 1.5 * iqr, q75 + 1.5 * iqr
        out[c] = F.when((F.col(c) >= lo) & (F.col(c) <= hi), F.col(c))
    return train.select(ID, *[out[c].alias(c) for c in cols])


def null_rare_card_values(spark: SparkSession, base_dir: str, min_entries: int = 10) -> DataFrame:
    """card1 values seen at most ``min_entries`` times in train become NULL in both tables."""
    pair = tb.transaction_pair(spark, base_dir, ["card1"])
    return ag.null_rare(pair, "card1", min_entries).select(ID, SPLIT, "card1")


def family_columns(df: DataFrame, prefix: str) -> list[str]:
    return tb.columns_like(df, prefix, digits=True)


def row_sum_by_family(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per row, sums of present values across the C, D and V column families."""
    schema = tb.read_table(spark, base_dir, tb.TRANSACTION_TABLES["train"])
    families = {p: family_columns(schema, p) for p in ("C", "D", "V")}
    pair = tb.transaction_pair(spark, base_dir, [c for cols in families.values() for c in cols])
    return pair.select(ID, SPLIT, *[sc.row_sum(cols).alias(f"{p}_sum") for p, cols in families.items()])


def row_normalize(spark: SparkSession, base_dir: str) -> DataFrame:
    """C1, C2, C13 divided by 1000 plus the row's L2 norm of the three."""
    cols = ["C1", "C2", "C13"]
    pair = tb.transaction_pair(spark, base_dir, cols)
    return sc.row_normalize(pair, cols).select(ID, SPLIT, *cols)


def add_noise(spark: SparkSession, base_dir: str, level: float = 0.01, seed: int = 42) -> DataFrame:
    """Train amounts times (1 + level · z), z standard normal per transaction."""
    train = tb.train_rows(spark, base_dir, [tb.AMOUNT])
    return train.select(
        ID, tb.AMOUNT, sc.add_noise(tb.AMOUNT, level, seed, ID).alias("TransactionAmt_noisy")
    )


def browser_device_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """First three single-space tokens of the browser and device texts."""
    ident = tb.identity_pair(spark, base_dir, ["id_31", "DeviceInfo"])
    out = tk.split_tokens_fixed(ident)
    return out.select(
        ID,
        SPLIT,
        "id_31_browser_name",
        "id_31_browser_name_or_version",
        "id_31_browser_version",
        "DeviceInfo_name",
        "DeviceInfo_version",
        "DeviceInfo_Build",
    )


def split_tokens_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every token of the trimmed browser and device texts, one row each."""
    ident = tb.identity_pair(spark, base_dir, ["id_31", "DeviceInfo"])
    return tk.split_tokens_long(ident, ["id_31", "DeviceInfo"], keep=[ID, SPLIT])


def zscore_by_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Amount, C1 and D1 standardised within each split."""
    cols = [tb.AMOUNT, "C1", "D1"]
    pair = tb.transaction_pair(spark, base_dir, cols)
    return ag.zscore_per_split(pair, cols).select(ID, SPLIT, *cols)


def center_by_group(spark: SparkSession, base_dir: str) -> DataFrame:
    """card1 and addr1 minus the mean time of rows sharing the code, within each split."""
    pair = tb.transaction_pair(spark, base_dir, ["card1", "addr1", tb.TIME])
    out = ag.center_by_group(pair, ["card1", "addr1"], of=tb.TIME)
    return out.select(ID, SPLIT, F.col("card1").cast("double").alias("card1"), F.col("addr1").cast("double").alias("addr1"))


def max_abs_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    """C1, C2, C13 divided by their largest absolute train value, on both tables."""
    cols = ["C1", "C2", "C13"]
    pair = tb.transaction_pair(spark, base_dir, cols)
    scales = ag.max_abs_scales(pair.where(F.col(SPLIT) == "train"), cols)
    return ag.max_abs_scale(pair, scales).select(ID, SPLIT, *cols)


def pca_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train rows with all of C1…C14 projected on their top three principal components."""
    cols = tb.numbered("C", 1, 14)
    train = tb.train_rows(spark, base_dir, cols).dropna(subset=cols)
    return ag.pca_project(train, cols, 3).select(ID, "0_", "1_", "2_")


def pairwise_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Interaction features: products of each pair of C1, C2, C13 and D1, originals kept once."""
    cols = ["C1", "C2", "C13", "D1"]
    pair = tb.transaction_pair(spark, base_dir, cols)
    out = sc.pairwise_products(pair, cols)
    return out.select(ID, SPLIT, *cols, *[c for c in out.columns if " " in c])
