"""Group statistics attached to rows, per-split column statistics and scalers.

Per-key statistics are ``groupBy`` + left join (partial aggregation before the
shuffle, skew handled by adaptive joins).  Per-split or whole-table statistics
have a fixed, tiny number of rows (one per split) and are either joined with a
broadcast or read as scalars.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.operators.lookups import attach

SPLIT = "split"

# Statistic names accepted by the group-statistic encoders, as Spark aggregates.
AGGREGATES = {
    "mean": F.avg,
    "var": F.var_samp,
    "std": F.stddev_samp,
    "sum": F.sum,
    "min": F.min,
    "max": F.max,
    "median": F.median,
    "count": F.count,
    "nunique": F.count_distinct,
}


def _agg(op: str, c: str) -> Column:
    if op not in AGGREGATES:
        raise ValueError(f"unknown statistic {op!r}; choose from {sorted(AGGREGATES)}")
    return AGGREGATES[op](F.col(c))


def group_stat(
    df: DataFrame,
    keys: Sequence[str],
    target: str,
    op: str,
    name: str,
    fit_rows: DataFrame | None = None,
    null_safe: bool = False,
    skip_null_keys: bool = True,
) -> DataFrame:
    """Attach ``op(target)`` of the row's key group, fitted on ``fit_rows`` (default: ``df``)."""
    src = fit_rows if fit_rows is not None else df
    if skip_null_keys:
        for k in keys:
            src = src.where(F.col(k).isNotNull())
    table = src.groupBy(*keys).agg(_agg(op, target).alias(name))
    return attach(df, table, keys, null_safe=null_safe)


def group_stat_train(df: DataFrame, keys: Sequence[str], target: str, op: str, suffix: str | None = None) -> DataFrame:
    """``<key>_target_<op>`` fitted on train rows, applied to all rows; NULL or unseen key → NULL."""
    out = df
    for k in keys:
        name = suffix or f"{k}_target_{op}"
        out = group_stat(out, [k], target, op, name, fit_rows=df.where(F.col(SPLIT) == "train"))
    return out


def group_stat_per_split(df: DataFrame, key: str, target: str, ops: Sequence[str]) -> DataFrame:
    """``<key>_<target>_<op>`` computed within each split."""
    table = (
        df.where(F.col(key).isNotNull())
        .groupBy(SPLIT, key)
        .agg(*[_agg(op, target).alias(f"{key}_{target}_{op}") for op in ops])
    )
    return attach(df, table, [SPLIT, key])


def overlap_flag(df: DataFrame, column: str, name: str | None = None) -> DataFrame:
    """``<col>_check`` = 1 when the value also occurs in the other split; NULL matches NULL."""
    name = name or f"{column}_check"
    seen = df.groupBy(column).agg(
        F.max(F.when(F.col(SPLIT) == "train", 1).otherwise(0)).alias("_rf_in_train"),
        F.max(F.when(F.col(SPLIT) == "test", 1).otherwise(0)).alias("_rf_in_test"),
    )
    flag = F.when(F.col(SPLIT) == "train", F.col("_rf_in_test")).otherwise(F.col("_rf_in_train"))
    return (
        attach(df, seen, [column], null_safe=True)
        .withColumn(name, flag.cast("int"))
        .drop("_rf_in_train", "_rf_in_test")
    )


def amount_features(
    df: DataFrame,
    amount: str = "TransactionAmt",
    card_keys: Sequence[str] = ("card1", "card2", "card3", "card5"),
    holder_parts: Sequence[str] = ("card1", "card2", "card3", "card4"),
    holder_name: str = "uid",
) -> DataFrame:
    """Overlap flag, pooled sample variance of the amount per card column and per card holder,
    then the amount replaced by ln(1 + amount)."""
    out = overlap_flag(df, amount)
    for k in card_keys:
        out = group_stat(out, [k], amount, "var", f"{k}_{amount}_var")
    # The holder is the tuple of card parts; a NULL part is a value of its own.
    holder = (
        df.groupBy(*holder_parts).agg(F.var_samp(amount).alias(f"{holder_name}_{amount}_var"))
    )
    out = attach(out, holder, list(holder_parts), null_safe=True)
    return out.withColumn(amount, F.log1p(F.col(amount)))


def null_rare(df: DataFrame, column: str, min_entries: int = 10) -> DataFrame:
    """Values of ``column`` seen at most ``min_entries`` times in train become NULL in both splits."""
    counts = (
        df.where((F.col(SPLIT) == "train") & F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("_rf_n"))
        .where(F.col("_rf_n") > min_entries)
        .select(column, F.lit(True).alias("_rf_keep"))
    )
    return df.join(counts, column, "left").withColumn(column, F.when(F.col("_rf_keep"), F.col(column))).drop("_rf_keep")


def geo_match_ratio(df: DataFrame) -> DataFrame:
    """``bank_type`` = rows sharing (card3, card5); ``address_match`` = rows sharing
    (card3, card5, addr2) ÷ bank_type.  NULL when a key part is missing."""
    bank = (
        df.where(F.col("card3").isNotNull() & F.col("card5").isNotNull())
        .groupBy("card3", "card5")
        .agg(F.count(F.lit(1)).alias("bank_type"))
    )
    addr = (
        df.where(F.col("card3").isNotNull() & F.col("card5").isNotNull() & F.col("addr2").isNotNull())
        .groupBy("card3", "card5", "addr2")
        .agg(F.count(F.lit(1)).alias("_rf_addr"))
    )
    out = attach(attach(df, bank, ["card3", "card5"]), addr, ["card3", "card5", "addr2"])
    return out.withColumn("address_match", F.try_divide(F.col("_rf_addr"), F.col("bank_type"))).drop("_rf_addr")


def _per_split(df: DataFrame, aggs: list[Column]) -> DataFrame:
    """Statistics with one row per split (a bounded table, broadcast back)."""
    table = df.groupBy(SPLIT).agg(*aggs)
    return df.join(F.broadcast(table), SPLIT, "left")


def null_count_feature(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``<col>_null_sum``: the split's number of missing values in the column, on every row."""
    return _per_split(df, [F.count_if(F.col(c).isNull()).alias(f"{c}_null_sum") for c in columns])


def value_share_feature(df: DataFrame, columns: Sequence[str], value: float = 1) -> DataFrame:
    """``<col>_sum`` = value × rows equal to value ÷ all rows of the split, on every row."""
    n = F.count(F.lit(1))
    return _per_split(
        df,
        [(F.lit(float(int(value))) * F.count_if(F.col(c) == value) / n).alias(f"{c}_sum") for c in columns],
    )


def positive_class_weight(train: DataFrame, label: str = "isFraud") -> DataFrame:
    """One row: positives, negatives and N ÷ P (NULL when there are no positives)."""
    return train.agg(
        F.count_if(F.col(label) == 1).alias("positives"),
        F.count_if(F.col(label) == 0).alias("negatives"),
    ).withColumn("weight", F.try_divide(F.col("negatives").cast("double"), F.col("positives")))


def class_ratio_by_bucket(df: DataFrame, bucket: str, label: str = "isFraud") -> DataFrame:
    """Positives, negatives, 100·P ÷ N (0 when N = 0) and eligibility for every integer bucket
    from the smallest to the largest present, empty buckets included."""
    counts = df.groupBy(bucket).agg(
        F.count_if(F.col(label) == 1).alias("positives"),
        F.count_if(F.col(label) == 0).alias("negatives"),
    )
    span = df.agg(F.min(bucket).alias("lo"), F.max(bucket).alias("hi"))
    every = span.select(F.explode(F.sequence("lo", "hi")).alias(bucket))
    out = every.join(counts, bucket, "left").fillna(0, ["positives", "negatives"])
    ratio = F.when(F.col("negatives") == 0, F.lit(0.0)).otherwise(
        F.lit(100.0) * F.col("positives") / F.col("negatives")
    )
    eligible = (F.col("positives") > 0) & (F.col("positives") < F.col("negatives"))
    return out.select(bucket, "positives", "negatives", ratio.alias("ratio"), eligible.alias("eligible"))


def zscore_per_split(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """In place: (x − mean) ÷ sample sd within each split; NULL when sd is NULL or 0."""
    aggs = []
    for c in columns:
        aggs += [F.avg(c).alias(f"_rf_m_{c}"), F.stddev_samp(c).alias(f"_rf_s_{c}")]
    out = _per_split(df, aggs)
    return out.withColumns(
        {
            c: F.when(F.col(f"_rf_s_{c}") != 0, (F.col(c) - F.col(f"_rf_m_{c}")) / F.col(f"_rf_s_{c}"))
            for c in columns
        }
    ).drop(*[f"_rf_{p}_{c}" for c in columns for p in ("m", "s")])


def center_by_group(df: DataFrame, columns: Sequence[str], of: str = "TransactionDT") -> DataFrame:
    """In place: c − mean(``of``) over the split's rows with the same value of c."""
    out = df
    for c in columns:
        table = (
            df.where(F.col(c).isNotNull())
            .groupBy(SPLIT, c)
            .agg(F.avg(of).alias("_rf_mean"))
        )
        out = attach(out, table, [SPLIT, c]).withColumn(c, F.col(c) - F.col("_rf_mean")).drop("_rf_mean")
    return out


def max_abs_scales(fit_rows: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Largest absolute value of each column (one aggregate; scalars only)."""
    row = fit_rows.agg(*[F.max(F.abs(F.col(c))).alias(c) for c in columns]).first()
    return {c: row[c] for c in columns}


def max_abs_scale(df: DataFrame, scales: dict[str, float | None]) -> DataFrame:
    """x ÷ scale; unchanged where the scale is 0 or unknown."""
    return df.withColumns(
        {c: (F.col(c) / F.lit(m)) if m else F.col(c).cast("double") for c, m in scales.items()}
    )


def principal_components(df: DataFrame, columns: Sequence[str], k: int) -> tuple[np.ndarray, np.ndarray]:
    """Means and the top ``k`` eigenvectors of the sample covariance (one aggregate).

    Each component is signed so its largest-magnitude entry (first on a tie) is
    positive.  Only the d × d covariance reaches the driver.
    """
    cols = list(columns)
    d = len(cols)
    aggs = [F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)]
    for i in range(d):
        for j in range(i, d):
            aggs.append(F.covar_samp(cols[i], cols[j]).alias(f"c{i}_{j}"))
    row = df.agg(*aggs).first()
    means = np.array([row[f"m{i}"] for i in range(d)], dtype=float)
    cov = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            cov[i, j] = cov[j, i] = row[f"c{i}_{j}"]
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1][:k]
    comps = vectors[:, order]
    for j in range(comps.shape[1]):
        big = int(np.argmax(np.abs(comps[:, j])))
        if comps[big, j] < 0:
            comps[:, j] = -comps[:, j]
    return means, comps


def pca_project(df: DataFrame, columns: Sequence[str], k: int, names: Sequence[str] | None = None) -> DataFrame:
    """Centred (unscaled) projection on the top ``k`` components, as plain column arithmetic."""
    means, comps = principal_components(df, columns, k)
    names = list(names or [f"{j}_" for j in range(k)])
    out = {}
    for j in range(k):
        expr = None
        for i, c in enumerate(columns):
            term = (F.col(c) - F.lit(float(means[i]))) * F.lit(float(comps[i, j]))
            expr = term if expr is None else expr + term
        out[names[j]] = expr
    return df.withColumns(out)
