"""Column profiling and feature screening.

Row-scale work (counts per value, pairwise moments, class moments) runs as
Spark aggregates with partial aggregation before the shuffle.  Only per-column
results — a few numbers per feature, or a d × d correlation matrix — reach the
driver, where the screening rules that walk columns in order are applied.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.operators.columns import UNPIVOT_WIDTH, melt, stack_values
from riskframe.operators.lookups import attach_counted
from riskframe.operators.ranking import running_sum, with_position
from riskframe.session import reliable_checkpoint

SPLIT = "split"


# ---------------------------------------------------------------------------
# Value-count profiles


_NUMERIC_KINDS = ("bigint", "int", "smallint", "tinyint", "double", "float")


def value_counts_long(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """``(by…, feature, value, cnt)``: rows per exact value (NULL kept) of every column.

    One unpivot and one aggregate per type family (numbers as doubles, text as
    text) instead of a pass per column; values become text only after the
    aggregation, on the distinct values.
    """
    kinds = dict(df.dtypes)
    numeric = [c for c in columns if kinds[c] in _NUMERIC_KINDS]
    text = [c for c in columns if c not in numeric]
    parts = []
    for group, kind in ((numeric, "double"), (text, "string")):
        if not group:
            continue
        cast = df.select(*by, *[F.col(c).cast(kind).alias(c) for c in group])
        long = melt(cast, list(by), list(group))
        counts = long.groupBy(*by, "feature", "value").agg(F.count(F.lit(1)).alias("cnt"))
        parts.append(counts.withColumn("value", F.col("value").cast("string")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def split_value_counts(train: DataFrame, test: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(split, feature, value, cnt)`` over train and test stacked."""
    pooled = train.select(*columns).withColumn(SPLIT, F.lit("train")).unionByName(
        test.select(*columns).withColumn(SPLIT, F.lit("test"))
    )
    return value_counts_long(pooled, columns, by=[SPLIT])


def gap_from_counts(counts: DataFrame) -> DataFrame:
    """Distinct values per feature in train and in test, and the gap, from split value counts."""
    per = counts.groupBy("feature").agg(
        F.count_if(F.col(SPLIT) == "train").alias("train_nunique"),
        F.count_if(F.col(SPLIT) == "test").alias("test_nunique"),
    )
    return per.withColumn("gap", F.abs(F.col("train_nunique") - F.col("test_nunique")))


def degenerate_from_counts(counts: DataFrame, threshold: float = 0.90) -> DataFrame:
    """Per feature, whether in either split it has ≤ 1 distinct value, a NULL share above the
    threshold, or a top value (NULL counted) above the threshold."""
    per = counts.groupBy(SPLIT, "feature").agg(
        F.count_if(F.col("value").isNotNull()).alias("nunique"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("cnt"))), F.lit(0)).alias("nulls"),
        F.max("cnt").alias("top"),
        F.sum("cnt").alias("n"),
    )
    bad = (
        (F.col("nunique") <= 1)
        | (F.col("nulls") / F.col("n") > threshold)
        | (F.col("top") / F.col("n") > threshold)
    )
    return per.groupBy("feature").agg(F.bool_or(bad).alias("flagged"))


def cardinality_gap(train: DataFrame, test: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct values (NULL counted as a value) per column in train and test, and the gap."""
    return gap_from_counts(split_value_counts(train, test, columns))


def _distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows whose first column, a key, wasn't there before; without the key."""
    seen: set = set()
    for batch in batches:
        new = []
        for i, key in enumerate(batch.column(0).to_pylist()):
            if key not in seen:
                seen.add(key)
                new.append(i)
        rows = batch.select(batch.schema.names[1:])
        yield rows if len(new) == len(batch) else rows.take(pa.array(new, pa.int64()))


def _leading_distinct_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _leading_values(_distinct(batches))


def _leading_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per column of a batch: its rows, present values and top value with its ``hits``.

    ``lead`` of these are left when unequal values cancel out in pairs.  Any other value has ``unsure`` hits at most.
    """
    for batch in batches:
        found = []
        for name, column in zip(batch.schema.names, batch.columns):
            # Adding zero turns -0.0 into 0.0.
            values = pc.add(column, 0.0) if pa.types.is_floating(column.type) else column
            counts = pc.value_counts(values.drop_null())
            present = len(column) - column.null_count
            hits, value = 0, None
            if present:
                at = int(np.argmax(counts.field("counts").to_numpy()))
                hits, value = counts.field("counts")[at].as_py(), str(counts.field("values")[at].as_py())
            found.append((name, value, len(column), present, hits, max(2 * hits - present, present % 2), min(hits, present - hits)))
        if len(batch):
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*found)], schema=_LEADS)


_LEADS = pa.schema([
    ("feature", pa.string()), ("value", pa.string()), *[(c, pa.int64()) for c in ("rows", "present", "hits", "lead", "unsure")],
])


def degenerate_columns(
    train: DataFrame, test: DataFrame, columns: Sequence[str], threshold: float = 0.90, key: str | None = None
) -> DataFrame:
    """Flag columns that, in either table, have ≤ 1 distinct value, a NULL share above the
    threshold, or a top value (NULL counted) above the threshold.

    A value that holds more than half of the present ones is still in the lead when unequal values cancel out in
    pairs, batch by batch.  So from a threshold of one half on, one pass over the rows names the only
    candidate per table and column, and bounds how often it occurs.  It is counted in a second pass
    only where these bounds don't decide.  Lower thresholds use full value counts.

    Where rows may repeat, ``key`` names a column whose equal values mark copies of one row, which count once.  Copies
    meet in one task and are told by their key alone; comparing whole wide rows would cost more than all the rest.
    """
    t, cols = float(threshold), list(columns)
    if t < 0.5:
        train, test = (train, test) if key is None else (train.dropDuplicates([key]), test.dropDuplicates([key]))
        return degenerate_from_counts(split_value_counts(train, test, cols), t)
    spark, flags, sides = train.sparkSession, dict.fromkeys(cols, False), {"train": train, "test": test}
    types = [dict(side.dtypes) for side in sides.values()]
    kinds = {c: "double" if all(of[c] in _NUMERIC_KINDS for of in types) else "string" for c in cols}
    leads = None
    for name, side in sides.items():
        schema = "feature string, value string, rows long, present long, hits long, lead long, unsure long"
        rows = [F.col(c).cast(kind).alias(c) for c, kind in kinds.items()]
        if key is None:
            part = side.select(*rows).mapInArrow(_leading_values, schema)
        else:
            part = side.repartition(key).select(F.col(key).alias("_rf_key"), *rows).mapInArrow(_leading_distinct_values, schema)
        part = part.withColumn(SPLIT, F.lit(name))
        leads = part if leads is None else leads.unionByName(part)
    sums = [F.sum(c).alias(c) for c in ("rows", "present", "hits", "lead", "unsure")]
    per = leads.groupBy(SPLIT, "feature", "value").agg(*sums).groupBy(SPLIT, "feature").agg(
        F.sum("rows").alias("rows"), F.sum("present").alias("present"), F.sum("unsure").alias("unsure"),
        F.max_by(F.struct("value", "hits", F.col("unsure").alias("own")), "lead").alias("top"),
    )
    open_questions: dict[str, list] = {}
    # One row per table and column.
    for r in per.collect():
        least, most = r.top.hits, r.top.hits + r.unsure - r.top.own
        if r.present == 0 or (r.rows - r.present) / r.rows > t or least == r.present or least / r.rows > t:
            flags[r.feature] = True
        elif most >= r.present or most / r.rows > t:
            open_questions.setdefault(r[SPLIT], []).append(r)
    for name, asked in open_questions.items():
        same = [F.count_if(F.col(r.feature).cast(kinds[r.feature]) == F.lit(r.top.value).cast(kinds[r.feature])) for r in asked]
        side = sides[name]
        if key is not None:
            side = side.select(*{key, *[r.feature for r in asked]}).distinct()
        counts = side.agg(*same).first()
        for r, n in zip(asked, counts):
            flags[r.feature] |= n == r.present or n / r.rows > t
    return spark.createDataFrame(list(flags.items()), "feature string, flagged boolean")


def binary_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Numeric columns with at least one value, every value 0 or 1 (one wide aggregate)."""
    aggs = []
    for c in columns:
        aggs.append(F.count(c).alias(f"n_{c}"))
        aggs.append(F.count_if(F.col(c).isNotNull() & ~F.col(c).isin(0, 1)).alias(f"o_{c}"))
    stats = df.agg(*aggs)
    long = stats.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("feature"), F.col(f"n_{c}").alias("n"), F.col(f"o_{c}").alias("o"))
                    for c in columns
                ]
            )
        ).alias("s")
    ).select("s.*")
    return long.where((F.col("n") > 0) & (F.col("o") == 0)).select("feature")


def rank_by_cardinality(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct non-NULL values per column, ranked descending (ties by name)."""
    counts = value_counts_long(df, columns)
    per = counts.groupBy("feature").agg(F.count_if(F.col("value").isNotNull()).alias("nunique"))
    # One row per column: a bounded table.
    from pyspark.sql import Window

    w = Window.orderBy(F.col("nunique").desc(), F.col("feature").asc())
    return per.withColumn("rank", F.row_number().over(w))


# ---------------------------------------------------------------------------
# Correlations


def _moments_of(df: DataFrame, cols: Sequence[str], wanted: Sequence[tuple[int, int]]) -> DataFrame:
    """``ia``, ``ib``, ``n`` and ``r`` of single pairs: each row is expanded into the ``wanted`` ones."""
    pairs = [
        F.struct(
            F.lit(i).alias("ia"),
            F.lit(j).alias("ib"),
            F.col(cols[i]).cast("double").alias("x"),
            F.col(cols[j]).cast("double").alias("y"),
        )
        for i, j in wanted
    ]
    # Pairs in groups, as in ``melt``, so each expansion compiles to native code.
    width = UNPIVOT_WIDTH
    parts = [df.select(F.inline(F.array(*pairs[k : k + width]))) for k in range(0, len(pairs), width)]
    long = parts[0]
    for p in parts[1:]:
        long = long.unionByName(p)
    both = F.col("x").isNotNull() & F.col("y").isNotNull()
    stats = long.groupBy("ia", "ib").agg(
        F.regr_count("y", "x").alias("n"),
        F.regr_sxx("y", "x").alias("sxx"),
        F.regr_syy("y", "x").alias("syy"),
        F.regr_sxy("y", "x").alias("sxy"),
        # Exact constancy test: the moment sums can leave rounding noise.
        (F.min(F.when(both, F.col("x"))) < F.max(F.when(both, F.col("x")))).alias("vx"),
        (F.min(F.when(both, F.col("y"))) < F.max(F.when(both, F.col("y")))).alias("vy"),
    )
    r = F.when(
        (F.col("n") >= 2) & F.col("vx") & F.col("vy") & (F.col("sxx") > 0) & (F.col("syy") > 0),
        F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy")),
    )
    # Clamp rounding overshoot; infinite values have no correlation.
    clamped = F.when(F.isnan(r), None).when(r > 1.0, F.lit(1.0)).when(r < -1.0, F.lit(-1.0)).otherwise(r)
    return stats.select("ia", "ib", F.col("n").cast("long").alias("n"), clamped.alias("r"))


#: A variance below this share of the mean square may be rounding noise.
NOISE = 1e-6


def pair_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per unordered column pair (in column order): ``n`` rows where both are present and Pearson ``r`` over them.

    r is NULL with fewer than two rows, a constant side or infinite values.  One matrix product over all rows gives every pair's
    sums: a row holds the standardised values with 0 for missing ones, flags of presence, and squares.
    Pairs whose variance may be rounding noise, or that meet infinite values, are computed one by one.
    """
    cols = list(columns)
    rows = reliable_checkpoint(df.select(*[F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(cols)]))
    names = rows.columns
    finite = {c: F.when(F.abs(c) < float("inf"), F.col(c)) for c in names}
    facts = rows.agg(
        *[F.avg(x).alias(f"m_{c}") for c, x in finite.items()], *[F.stddev_pop(x).alias(f"s_{c}") for c, x in finite.items()],
        *[F.count_if(F.col(c).isNotNull() & x.isNull()).alias(f"odd_{c}") for c, x in finite.items()],
    ).first()
    z = [F.coalesce((x - (facts[f"m_{c}"] or 0.0)) / (facts[f"s_{c}"] or 1.0), F.lit(0.0)) for c, x in finite.items()]
    present = [F.col(c).isNotNull().cast("double") for c in names]
    vectors = rows.select(array_to_vector(F.array(*z, *present, *[x * x for x in z])).alias("row"))
    found, d = [], len(cols)
    if rows.isEmpty():
        sums = np.zeros((3 * d, 3 * d))
    else:
        sums = RowMatrix(MLUtils.convertVectorColumnsFromML(vectors, "row")).computeGramianMatrix().toArray()
    n, total, square, product = sums[d : 2 * d, d : 2 * d], sums[:d, d : 2 * d], sums[2 * d :, d : 2 * d], sums[:d, :d]
    single = []
    for i in range(d):
        for j in range(i + 1, d):
            k = n[i, j]
            if k < 2:
                found.append((i, j, int(k), None))
                continue
            spread = [square[i, j] - total[i, j] ** 2 / k, square[j, i] - total[j, i] ** 2 / k]
            if spread[0] <= NOISE * square[i, j] or spread[1] <= NOISE * square[j, i] or facts[f"odd_c{i}"] or facts[f"odd_c{j}"]:
                single.append((i, j))
                continue
            r = (product[i, j] - total[i, j] * total[j, i] / k) / math.sqrt(spread[0] * spread[1])
            found.append((i, j, int(k), float(min(1.0, max(-1.0, r)))))
    out = df.sparkSession.createDataFrame(found, "ia int, ib int, n long, r double")
    if single:
        out = out.unionByName(_moments_of(rows, names, single))
    texts = F.array(*[F.lit(c) for c in cols])
    return out.select(F.get(texts, "ia").alias("feature_a"), F.get(texts, "ib").alias("feature_b"), "ia", "ib", "n", "r")


def correlation_matrix(pairs: DataFrame, columns: Sequence[str]) -> np.ndarray:
    """The d × d matrix of r from :func:`pair_moments` (NaN where undefined, 1 on the diagonal
    for non-constant columns).  d² numbers reach the driver."""
    d = len(columns)
    m = np.full((d, d), np.nan)
    for row in pairs.select("ia", "ib", "r").collect():
        if row["r"] is not None:
            m[row["ia"], row["ib"]] = m[row["ib"], row["ia"]] = row["r"]
    return m


def constant_columns(df: DataFrame, columns: Sequence[str]) -> set[str]:
    """Columns with fewer than two distinct non-NULL values (one aggregate)."""
    row = df.agg(
        *[(F.min(c).eqNullSafe(F.max(c)) | F.max(c).isNull()).alias(c) for c in columns]
    ).first()
    return {c for c in columns if row[c]}


def high_correlation_columns(pairs: DataFrame, columns: Sequence[str], threshold: float = 0.95) -> DataFrame:
    """Per column: the largest |r| with any earlier column, flagged above the threshold."""
    spark = pairs.sparkSession
    order = spark.createDataFrame([(c, i) for i, c in enumerate(columns)], "feature string, idx int")
    best = pairs.groupBy(F.col("feature_b").alias("feature")).agg(F.max(F.abs("r")).alias("max_abs_r"))
    return (
        order.join(best, "feature", "left")
        .select("feature", "max_abs_r", F.coalesce(F.col("max_abs_r") > threshold, F.lit(False)).alias("flagged"))
    )


def correlation_group_prune(
    df: DataFrame, columns: Sequence[str], threshold: float = 0.9, protect: Sequence[str] = ()
) -> DataFrame:
    """Report ``(feature, flagged)`` of :func:`correlation_groups` over the columns' Pearson matrix."""
    cols = list(columns)
    matrix = correlation_matrix(pair_moments(df, cols), cols)
    constants = constant_columns(df, cols)
    for i, c in enumerate(cols):
        if c in constants:
            matrix[i, :] = np.nan
            matrix[:, i] = np.nan
    flags = _groups_with_constants(matrix, cols, threshold, protect, constants)
    return df.sparkSession.createDataFrame(
        [(c, flags[c]) for c in cols], "feature string, flagged boolean"
    )


def _groups_with_constants(matrix, cols, threshold, protect, constants) -> dict[str, bool]:
    d = len(cols)
    kept: set[int] = set()
    for j in range(d):
        if any((not math.isnan(matrix[i, j])) and matrix[i, j] >= threshold for i in range(j)):
            continue
        group = [
            i
            for i in range(d)
            if (i == j and cols[j] not in constants)
            or (i != j and not math.isnan(matrix[i, j]) and abs(matrix[i, j]) >= threshold)
        ]
        if group:
            kept.add(min(group))
    return {c: (i not in kept and c not in protect) for i, c in enumerate(cols)}


# ---------------------------------------------------------------------------
# Class separation (one-way ANOVA F)


def anova_f(df: DataFrame, columns: Sequence[str], label: str = "isFraud") -> list[tuple[str, float | None, int, int]]:
    """One-way ANOVA F of each column across label classes: ``(feature, F, df_between, df_within)``.

    One grouped aggregate (a row per class) feeds the formula.
    """
    aggs = [F.count(F.lit(1)).alias("_n")]
    for c in columns:
        aggs += [F.avg(c).alias(f"m_{c}"), F.var_pop(c).alias(f"v_{c}")]
    classes = df.groupBy(label).agg(*aggs).collect()
    n_total = sum(r["_n"] for r in classes)
    k = len(classes)
    df_b, df_w = k - 1, n_total - k
    out = []
    for c in columns:
        if n_total == 0:
            out.append((c, None, df_b, df_w))
            continue
        grand = sum(r["_n"] * (r[f"m_{c}"] or 0.0) for r in classes) / n_total
        ssb = sum(r["_n"] * ((r[f"m_{c}"] or 0.0) - grand) ** 2 for r in classes)
        ssw = sum(r["_n"] * (r[f"v_{c}"] or 0.0) for r in classes)
        f = None
        if df_b > 0 and df_w > 0 and ssw > 0:
            f = (ssb / df_b) / (ssw / df_w)
        out.append((c, f, df_b, df_w))
    return out


def percentile_select(scores: Sequence[float | None], percent: float) -> list[bool]:
    """Keep scores above the (100 − p)th percentile (linear interpolation over defined scores);
    scores equal to it fill up, in column order, to floor(features · p / 100)."""
    defined = [s for s in scores if s is not None]
    if not defined:
        return [False] * len(scores)
    q = float(np.percentile(np.array(defined), 100 - percent))
    chosen = [s is not None and s > q for s in scores]
    cap = int(len(scores) * percent / 100)
    for i, s in enumerate(scores):
        if sum(chosen) >= cap:
            break
        if s is not None and s == q and not chosen[i]:
            chosen[i] = True
    return chosen


def anova_percentile(df: DataFrame, columns: Sequence[str], percent: float, label: str = "isFraud") -> DataFrame:
    scores = anova_f(df, columns, label)
    chosen = percentile_select([s[1] for s in scores], percent)
    rows = [(c, f, int(b), int(w), ch) for (c, f, b, w), ch in zip(scores, chosen)]
    return df.sparkSession.createDataFrame(
        rows, "feature string, f_score double, df_between bigint, df_within bigint, selected boolean"
    )


# ---------------------------------------------------------------------------
# Drift between train and test


def ks_two_sample(train: DataFrame, test: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Two-sample Kolmogorov–Smirnov distance per column, NULLs skipped.

    Counts per (feature, value) for each side, one segmented running sum per
    side, and the largest gap between the two distribution functions.
    ``ln_p = min(0, ln 2 − 2·D²·n·m / (n + m))`` is the asymptotic bound.
    """
    def long(df: DataFrame, side: str) -> DataFrame:
        return (
            melt(df.select(*[F.col(c).cast("double").alias(c) for c in columns]), [], list(columns))
            .where(F.col("value").isNotNull())
            .withColumn("side", F.lit(side))
        )

    both = long(train, "a").unionByName(long(test, "b"))
    counts = both.groupBy("feature", "value").agg(
        F.count_if(F.col("side") == "a").alias("ca"), F.count_if(F.col("side") == "b").alias("cb")
    )
    totals = counts.groupBy("feature").agg(F.sum("ca").alias("n"), F.sum("cb").alias("m"))
    cum = running_sum(counts, ["feature"], ["value"], ["ca", "cb"], prefix="cum_")
    gaps = cum.join(totals, "feature").select(
        "feature",
        "n",
        "m",
        F.abs(F.try_divide(F.col("cum_ca"), F.col("n")) - F.try_divide(F.col("cum_cb"), F.col("m"))).alias("gap"),
    )
    stat = gaps.groupBy("feature").agg(F.max("gap").alias("ks_d"), F.first("n").alias("n"), F.first("m").alias("m"))
    ln_p = F.least(
        F.lit(0.0),
        F.lit(math.log(2.0)) - F.lit(2.0) * F.col("ks_d") * F.col("ks_d") * F.col("n") * F.col("m") / (F.col("n") + F.col("m")),
    )
    return stat.select("feature", "ks_d", ln_p.alias("ln_p"), "n", "m")


def abs_diff_drift(train: DataFrame, test: DataFrame, columns: Sequence[str], order_by: str = "TransactionID") -> DataFrame:
    """Sum of |train − test| per column over rows paired by position; min-max scaled; flagged
    when the scaled value reaches the mean of all scaled values."""
    a = with_position(train.select(order_by, *columns), [order_by], name="_rf_pos")
    b = with_position(test.select(order_by, *columns), [order_by], name="_rf_pos")
    a = a.select("_rf_pos", *[F.col(c).alias(f"a_{c}") for c in columns])
    b = b.select("_rf_pos", *[F.col(c).alias(f"b_{c}") for c in columns])
    paired = a.join(b, "_rf_pos")
    row = paired.agg(
        *[F.coalesce(F.sum(F.abs(F.col(f"a_{c}") - F.col(f"b_{c}"))), F.lit(0.0)).alias(c) for c in columns]
    ).first()
    sums = [float(row[c]) for c in columns]
    lo, hi = min(sums), max(sums)
    scaled = [0.0 if hi == lo else (s - lo) / (hi - lo) for s in sums]
    mean = sum(scaled) / len(scaled)
    rows = [(c, s, sc, sc >= mean) for c, s, sc in zip(columns, sums, scaled)]
    return train.sparkSession.createDataFrame(
        rows, "feature string, abs_diff double, scaled double, flagged boolean"
    )


def average_ranks(df: DataFrame, columns: Sequence[str], id_col: str) -> DataFrame:
    """``id_col`` and each column's 1-based rank, ties sharing the average of theirs.  Needs NULL-free input.

    Ranks come from the counts of distinct values, so a value that most rows share is no burden to a task.
    """
    cols = list(columns)
    long = stack_values(df, [id_col], cols)
    counts = long.groupBy("place", "value").agg(F.count(F.lit(1)).alias("ties"))
    ranked = running_sum(counts, ["place"], ["value"], ["ties"], prefix="upto_")
    ranks = reliable_checkpoint(ranked.select("place", "value", "ties", (F.col("upto_ties") - (F.col("ties") - 1) / 2).alias("rank")))
    found = attach_counted(long, ranks, ["place", "value"], "ties", df.count())
    wide = found.groupBy(id_col).agg(F.array_sort(F.collect_list(F.struct("place", "rank"))).alias("ranks"))
    return wide.select(id_col, *[F.col("ranks")[i]["rank"].alias(c) for i, c in enumerate(cols)])


def spearman_matrix(df: DataFrame, columns: Sequence[str], id_col: str = "TransactionID") -> DataFrame:
    """Rank correlation (average ranks for ties) of every column pair, NULL for a constant side.

    Needs NULL-free columns and a unique ``id_col``.
    """
    ranks = average_ranks(reliable_checkpoint(df.select(id_col, *columns)), columns, id_col)
    return pair_moments(ranks, columns).select("feature_a", "feature_b", F.col("r").alias("rho"))
