"""Profiling, correlation and drift-screening jobs over the transaction tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.functions import scalars as sc
from riskframe.operators import selection as se
from riskframe.operators.columns import melt
from riskframe.operators.ordering import ecdf_by_class as ecdf_table
from riskframe.operators.ranking import running_sum
from riskframe.plans.features import CATEGORICAL
from riskframe.session import output_dir, reliable_checkpoint
from riskframe.sources import tables as tb

ID, LABEL, SPLIT = tb.ID, tb.LABEL, tb.SPLIT
COUNTS = tb.numbered("C", 1, 14)
DELTAS = tb.numbered("D", 1, 15)


def _numeric_columns(df: DataFrame) -> list[tuple[str, str]]:
    out = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.LongType):
            out.append((f.name, "bigint"))
        elif isinstance(f.dataType, T.DoubleType):
            out.append((f.name, "double"))
    return out


def downcast_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Narrowest integer type enclosing each bigint column's observed range (one aggregate)."""
    train = tb.train_rows(spark, base_dir)
    cols = _numeric_columns(train)
    stats = train.agg(
        *[F.min(F.col(c).cast("double")).alias(f"lo_{c}") for c, _ in cols],
        *[F.max(F.col(c).cast("double")).alias(f"hi_{c}") for c, _ in cols],
    )
    long = stats.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("feature"),
                        F.lit(t).alias("source_type"),
                        F.col(f"lo_{c}").alias("min_value"),
                        F.col(f"hi_{c}").alias("max_value"),
                    )
                    for c, t in cols
                ]
            )
        )
    )
    lo, hi = F.col("min_value"), F.col("max_value")

    def fits(a: int, b: int):
        return (lo > a) & (hi < b)

    target = (
        F.when(F.col("source_type") == "double", F.lit("double"))
        .when(lo.isNull(), F.lit("bigint"))
        .when(fits(-128, 127), F.lit("tinyint"))
        .when(fits(-32768, 32767), F.lit("smallint"))
        .when(fits(-2147483648, 2147483647), F.lit("int"))
        .otherwise(F.lit("bigint"))
    )
    return long.withColumn("target_type", target)


def drop_sparse_rows(spark: SparkSession, base_dir: str, threshold: int = 120) -> DataFrame:
    """Train rows with at least ``threshold`` present values across all their columns."""
    train = tb.train_rows(spark, base_dir)
    present = sum((F.col(c).isNotNull().cast("int") for c in train.columns), F.lit(0))
    return train.select(ID, present.cast("int").alias("non_null")).where(F.col("non_null") >= threshold)


def cardinality_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct values (NULL counted) of each shared column in train and test, and the gap."""
    train, test = tb.train_rows(spark, base_dir), tb.test_rows(spark, base_dir)
    cols = [c for c in train.columns if c in test.columns and c != LABEL]
    return se.cardinality_gap(train, test, cols)


def binary_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numeric train columns whose present values are all 0 or 1."""
    train = tb.train_rows(spark, base_dir)
    return se.binary_columns(train, [c for c, _ in _numeric_columns(train)])


def degenerate_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns nearly empty or nearly constant in train or in test (threshold 0.90)."""
    train, test = (tb.nan_to_null(tb.read_table(spark, base_dir, name)) for name in tb.TRANSACTION_TABLES.values())
    cols = [c for c in train.columns if c in test.columns and c != LABEL]
    return se.degenerate_columns(train, test, cols, 0.90, key=ID)


def rank_by_cardinality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Categorical columns of train plus identity, ranked by distinct non-NULL values."""
    txn_cols = tb.read_table(spark, base_dir, tb.TRANSACTION_TABLES["train"]).columns
    id_cols = tb.read_table(spark, base_dir, tb.IDENTITY_TABLES["train"]).columns
    train = tb.train_rows(spark, base_dir, [c for c in CATEGORICAL if c in txn_cols])
    ident = tb.load_clean(spark, base_dir, tb.IDENTITY_TABLES["train"], [c for c in CATEGORICAL if c in id_cols])
    joined = train.join(ident, ID, "left")
    cols = [c for c in CATEGORICAL if c in joined.columns]
    return se.rank_by_cardinality(joined, cols).select("feature", "nunique", F.col("rank").cast("int"))


def pearson_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson r of every pair of C and D columns over rows where both are present."""
    train = tb.train_rows(spark, base_dir, COUNTS + DELTAS)
    return se.pair_moments(train, COUNTS + DELTAS).select("feature_a", "feature_b", "n", "r")


def spearman_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rank correlations of C1…C14 and the label after filling missing values with −999."""
    cols = COUNTS + [LABEL]
    train = sc.fill_sentinel(tb.train_rows(spark, base_dir, cols), exclude=[ID])
    return se.spearman_matrix(train, cols)


def top_correlations(spark: SparkSession, base_dir: str, n: int = 150) -> DataFrame:
    """The ``n`` most strongly correlated C/D column pairs (a top-k report)."""
    from pyspark.sql import Window

    train = tb.train_rows(spark, base_dir, COUNTS + DELTAS)
    pairs = se.pair_moments(train, COUNTS + DELTAS).where(F.col("r").isNotNull())
    top = pairs.orderBy(F.abs("r").desc(), "ia", "ib").limit(n)
    w = Window.orderBy(F.abs("r").desc(), "ia", "ib")
    return top.withColumn("rank", F.row_number().over(w)).select("feature_a", "feature_b", "r", "rank")


def high_correlation_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """C/D columns with |r| above 0.95 against any earlier column."""
    train = tb.train_rows(spark, base_dir, COUNTS + DELTAS)
    return se.high_correlation_columns(se.pair_moments(train, COUNTS + DELTAS), COUNTS + DELTAS, 0.95)


def correlation_group_prune(spark: SparkSession, base_dir: str) -> DataFrame:
    """Correlation groups among C1…C14 and the label; all but the first of each group flagged."""
    cols = COUNTS + [LABEL]
    train = tb.train_rows(spark, base_dir, cols)
    return se.correlation_group_prune(train, cols, 0.9, protect=[LABEL])


def _filled_train(spark: SparkSession, base_dir: str, cols: list[str]) -> DataFrame:
    return sc.fill_sentinel(tb.train_rows(spark, base_dir, [LABEL, *cols]), exclude=[ID, LABEL])


def anova_percentile(spark: SparkSession, base_dir: str) -> DataFrame:
    """ANOVA F of C and D columns against the label; the top 10% selected."""
    cols = COUNTS + DELTAS
    return se.anova_percentile(_filled_train(spark, base_dir, cols), cols, 10)


def anova_then_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top half by ANOVA F, then correlation-group pruning among the survivors."""
    cols = COUNTS + DELTAS
    train = _filled_train(spark, base_dir, cols)
    scores = se.anova_f(train, cols, LABEL)
    chosen = se.percentile_select([s[1] for s in scores], 50)
    survivors = [c for (c, *_), ok in zip(scores, chosen) if ok]
    flags = {}
    if survivors:
        pruned = se.correlation_group_prune(train, survivors, 0.9).collect()
        flags = {r["feature"]: r["flagged"] for r in pruned}
    rows = [(c, f, c in flags and not flags[c]) for (c, f, _, _) in scores]
    return spark.createDataFrame(rows, "feature string, f_score double, kept boolean")


def abs_diff_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """D columns whose id-order-paired train/test differences are largest."""
    train, test = tb.train_rows(spark, base_dir, DELTAS), tb.test_rows(spark, base_dir, DELTAS)
    return se.abs_diff_drift(train, test, DELTAS)


def ks_drift(spark: SparkSession, base_dir: str, ln_p_limit: float = -745.0) -> DataFrame:
    """Two-sample KS test of each D column (missing filled with −999), flagged when decisive."""
    train = sc.fill_sentinel(tb.train_rows(spark, base_dir, DELTAS), exclude=[ID])
    test = sc.fill_sentinel(tb.test_rows(spark, base_dir, DELTAS), exclude=[ID])
    ks = se.ks_two_sample(train, test, DELTAS)
    return ks.select("feature", "ks_d", "ln_p", (F.col("ln_p") < ln_p_limit).alias("flagged"))


def drop_flagged_columns(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes both transaction tables without the columns that a screen flags, and tells which and why.

    The screens are :func:`degenerate_columns`, :func:`correlation_group_prune` and :func:`ks_drift`.
    The id and the label always stay.
    """
    target = out_dir or output_dir(spark, "screened")
    reports = {"degenerate": degenerate_columns, "correlated": correlation_group_prune, "drifted": ks_drift}
    # Column names only: bounded by the tables' width.
    flagged = {why: {r["feature"] for r in job(spark, base_dir).where("flagged").collect()} for why, job in reports.items()}
    dropped = set().union(*flagged.values()) - {ID, LABEL}
    rows = []
    for split, name in tb.TRANSACTION_TABLES.items():
        source = tb.dedupe(tb.read_table(spark, base_dir, name))
        source.drop(*dropped).write.mode("errorifexists").parquet(f"{target}/{name}")
        stored = tb.nan_to_null(spark.read.parquet(f"{target}/{name}"))
        present = stored.agg(*[F.count(c).alias(c) for c in stored.columns]).first().asDict()
        rows += [(split, c, *(c in names for names in flagged.values()), c in dropped, present.get(c)) for c in source.columns]
    return spark.createDataFrame(
        rows, "split string, feature string, degenerate boolean, correlated boolean, drifted boolean, dropped boolean, non_null long"
    )


def drift_report(spark: SparkSession, base_dir: str, ln_p_limit: float = -745.0) -> DataFrame:
    """KS-flagged V columns with their per-class empirical distributions on train."""
    train_cols = tb.read_table(spark, base_dir, tb.TRANSACTION_TABLES["train"]).columns
    test_cols = tb.read_table(spark, base_dir, tb.TRANSACTION_TABLES["test"]).columns
    v_cols = [c for c in train_cols if c.startswith("V") and c[1:].isdigit() and c in test_cols]
    train = reliable_checkpoint(tb.train_rows(spark, base_dir, [LABEL, *v_cols]))
    test = tb.test_rows(spark, base_dir, v_cols)
    ks = reliable_checkpoint(se.ks_two_sample(train, test, v_cols).where(F.col("ln_p") < ln_p_limit))
    # Flagged column names only (bounded by the schema width).
    flagged = [r["feature"] for r in ks.select("feature").collect()]
    long = (
        melt(train.select(LABEL, *[F.col(c).cast("double").alias(c) for c in flagged or v_cols[:1]]), [LABEL], flagged or v_cols[:1])
        .where(F.col("feature").isin(*flagged) if flagged else F.lit(False))
    )
    class_rows = train.groupBy(LABEL).agg(F.count(F.lit(1)).alias("_rf_rows"))
    total = train.count()
    nonnull = long.where(F.col("value").isNotNull())
    per_class = nonnull.groupBy("feature", LABEL).agg(F.count(F.lit(1)).alias("_rf_nn"))
    counts = nonnull.groupBy("feature", LABEL, "value").agg(F.count(F.lit(1)).alias("_rf_cnt"))
    cum = running_sum(counts, ["feature", LABEL], ["value"], ["_rf_cnt"], prefix="_rf_cum")
    return (
        cum.join(per_class, ["feature", LABEL])
        .join(F.broadcast(class_rows), LABEL)
        .join(ks.select("feature", "ks_d", "ln_p"), "feature")
        .select(
            "feature",
            LABEL,
            "value",
            (F.col("_rf_cum_rf_cnt") / F.col("_rf_nn")).alias("ecdf"),
            (F.col("_rf_rows") / F.lit(float(total))).alias("class_share"),
            "ks_d",
            "ln_p",
        )
    )


def ecdf_by_class(spark: SparkSession, base_dir: str) -> DataFrame:
    """Empirical distribution of train amounts for fraud and non-fraud rows."""
    train = tb.train_rows(spark, base_dir, [LABEL, tb.AMOUNT])
    return ecdf_table(train, tb.AMOUNT, LABEL)
