"""Categorical encoders: counts, text-order codes and fraud-rate (target) encodings.

All take one pooled frame with a ``split`` column (``train``/``test``) and a
label that is NULL on test rows.  Statistics are fitted with ``groupBy`` on the
rows of the chosen scope and joined back by value; the label never leaves the
executors.  Scalars such as the overall fraud rate are single aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.scalars import standard_normal
from riskframe.operators.columns import melt, stack_values
from riskframe.operators.dictionaries import look_up, small_features
from riskframe.operators.lookups import COMMON_SHARE, attach
from riskframe.operators.ranking import running_sum, with_group_position, with_position
from riskframe.session import reliable_checkpoint

SPLIT = "split"


def _train(df: DataFrame, split_col: str = SPLIT) -> DataFrame:
    return df.where(F.col(split_col) == "train")


def prior_rate(df: DataFrame, label: str, split_col: str = SPLIT) -> float | None:
    """Mean label over train rows (one aggregate)."""
    row = _train(df, split_col).agg(F.avg(F.col(label).cast("double")).alias("p")).first()
    return None if row is None else row["p"]


def frequency_encode(df: DataFrame, columns: Sequence[str], suffix: str = "_fq_enc") -> DataFrame:
    """``<col><suffix>``: rows of the whole frame sharing the value; NULL for a NULL value."""
    out = df
    for c in columns:
        counts = (
            df.where(F.col(c).isNotNull())
            .groupBy(c)
            .agg(F.count(F.lit(1)).alias(f"{c}{suffix}"))
        )
        out = attach(out, counts, [c])
    return out


def category_text(c: str | Column, null_text: str = "nan") -> Column:
    """The value as text, a NULL written as ``null_text`` (whole doubles keep their ``.0``)."""
    x = F.col(c) if isinstance(c, str) else c
    return F.coalesce(x.cast("string"), F.lit(null_text))


def text_codes(df: DataFrame, column: str, name: str = "code") -> DataFrame:
    """Distinct texts of ``column`` (NULL as 'nan') with their 0-based binary-order rank."""
    texts = df.select(category_text(column).alias("_rf_text")).distinct()
    return with_position(texts, ["_rf_text"], name=name)


def label_encode(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each column by the rank of its text among all texts of the frame."""
    out = df
    for c in columns:
        codes = text_codes(df, c, name="_rf_code")
        out = (
            out.withColumn("_rf_text", category_text(c))
            .join(codes, "_rf_text", "left")
            .withColumn(c, F.col("_rf_code").cast("int"))
            .drop("_rf_text", "_rf_code")
        )
    return out


def stable_category_encode(
    df: DataFrame,
    columns: Sequence[str],
    min_train: int = 100,
    share_low: float = 0.1,
    share_high: float = 0.4,
    split_col: str = SPLIT,
) -> DataFrame:
    """Text-order code + 1 for values common in train whose train share lies in a band, else 0.

    Train and test counts come from one grouped pass (NULL is a value of its own).
    """
    out = df
    for c in columns:
        counts = df.groupBy(c).agg(
            F.count_if(F.col(split_col) == "train").alias("_rf_t"),
            F.count_if(F.col(split_col) == "test").alias("_rf_s"),
        )
        codes = text_codes(df, c, name="_rf_code")
        share = F.col("_rf_t") / (F.col("_rf_t") + F.col("_rf_s"))
        keep = (F.col("_rf_t") > min_train) & (share > share_low) & (share < share_high)
        lookup = (
            counts.withColumn("_rf_text", category_text(c))
            .join(codes, "_rf_text")
            .select(c, F.when(keep, F.col("_rf_code") + 1).otherwise(0).cast("int").alias("_rf_enc"))
        )
        out = attach(out, lookup, [c], null_safe=True).withColumn(c, F.col("_rf_enc")).drop("_rf_enc")
    return out


def rate_table(train: DataFrame, column: str, label: str) -> DataFrame:
    """Per non-NULL value: ``_rf_n`` rows and ``_rf_s`` label sum."""
    return (
        train.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("_rf_n"), F.sum(F.col(label).cast("double")).alias("_rf_s"))
    )


def target_encode_smooth(
    df: DataFrame, columns: Sequence[str], label: str, smoothing: float = 10.0, split_col: str = SPLIT
) -> DataFrame:
    """In place: (n·m + s·prior) / (n + s) from train; unseen → prior; NULL stays NULL."""
    prior = prior_rate(df, label, split_col)
    out = df
    for c in columns:
        table = rate_table(_train(df, split_col), c, label).select(
            c,
            ((F.col("_rf_s") + F.lit(smoothing) * F.lit(prior)) / (F.col("_rf_n") + F.lit(smoothing))).alias(
                "_rf_enc"
            ),
        )
        out = (
            attach(out, table, [c])
            .withColumn(c, F.when(F.col(c).isNull(), F.lit(None)).otherwise(F.coalesce("_rf_enc", F.lit(prior))))
            .drop("_rf_enc")
        )
    return out


def target_encode_mean(
    df: DataFrame,
    columns: Sequence[str],
    label: str,
    alpha: float = 0.0,
    split_col: str = SPLIT,
    noise_std: float = 0.0,
    noise_mean: float = 0.0,
    seed: int = 0,
    id_col: str = "TransactionID",
) -> DataFrame:
    """``mean_<label>_<col>`` = (n·m + α·prior) / (n + α); NULL or unseen → prior.

    Optional additive Gaussian noise on train rows only.
    """
    prior = prior_rate(df, label, split_col)
    out = df
    for c in columns:
        name = f"mean_{label}_{c}"
        table = rate_table(_train(df, split_col), c, label).select(
            c, ((F.col("_rf_s") + F.lit(alpha * (prior or 0.0))) / (F.col("_rf_n") + F.lit(alpha))).alias(name)
        )
        out = attach(out, table, [c]).withColumn(name, F.coalesce(F.col(name), F.lit(prior)))
        if noise_std:
            noisy = F.col(name) + F.lit(noise_mean) + F.lit(noise_std) * standard_normal(seed, id_col)
            out = out.withColumn(name, F.when(F.col(split_col) == "train", noisy).otherwise(F.col(name)))
    return out


def target_encode_sigmoid(
    df: DataFrame,
    columns: Sequence[str],
    label: str,
    min_samples_leaf: float = 1.0,
    smoothing: float = 1.0,
    split_col: str = SPLIT,
) -> DataFrame:
    """``<col>_mean`` = prior·(1 − w) + m·w with w = 1 / (1 + exp(−(n − min_samples_leaf) / smoothing))."""
    prior = prior_rate(df, label, split_col)
    out = df
    for c in columns:
        name = f"{c}_mean"
        w = F.lit(1.0) / (F.lit(1.0) + F.exp(-(F.col("_rf_n") - F.lit(min_samples_leaf)) / F.lit(smoothing)))
        m = F.col("_rf_s") / F.col("_rf_n")
        table = rate_table(_train(df, split_col), c, label).select(
            c, (F.lit(prior) * (F.lit(1.0) - w) + m * w).alias(name)
        )
        out = attach(out, table, [c]).withColumn(name, F.coalesce(F.col(name), F.lit(prior)))
    return out


def stratified_folds(
    train: DataFrame, label: str, k: int, seed: int, id_col: str = "TransactionID", name: str = "fold"
) -> DataFrame:
    """Random label-stratified folds 0..k−1: within a class, fold sizes differ by at most one."""
    keyed = train.withColumn("_rf_h", F.xxhash64(F.lit(seed), F.col(id_col)))
    ranked = with_group_position(keyed, [label], ["_rf_h", id_col], name="_rf_rank")
    return ranked.withColumn(name, F.pmod(F.col("_rf_rank"), F.lit(k)).cast("int")).drop("_rf_h", "_rf_rank")


def target_encode_kfold(
    df: DataFrame,
    column: str,
    label: str,
    k: int = 5,
    seed: int = 42,
    split_col: str = SPLIT,
    id_col: str = "TransactionID",
) -> DataFrame:
    """Out-of-fold ``mean_<label>_<col>``: a train row sees only other folds' rows.

    Totals per value minus totals per (value, fold); test rows get the all-train
    rate; no rows or a NULL value → prior.  Adds ``fold`` (NULL on test).
    """
    name = f"mean_{label}_{column}"
    prior = prior_rate(df, label, split_col)
    train = stratified_folds(_train(df, split_col), label, k, seed, id_col)
    test = df.where(F.col(split_col) != "train").withColumn("fold", F.lit(None).cast("int"))
    rows = train.unionByName(test)
    totals = rate_table(train, column, label).withColumnsRenamed({"_rf_n": "_rf_tn", "_rf_s": "_rf_ts"})
    per_fold = (
        train.where(F.col(column).isNotNull())
        .groupBy(column, "fold")
        .agg(F.count(F.lit(1)).alias("_rf_fn"), F.sum(F.col(label).cast("double")).alias("_rf_fs"))
    )
    out = attach(rows, totals, [column]).join(per_fold, [column, "fold"], "left")
    n_oof = F.col("_rf_tn") - F.coalesce(F.col("_rf_fn"), F.lit(0))
    s_oof = F.col("_rf_ts") - F.coalesce(F.col("_rf_fs"), F.lit(0.0))
    is_train = F.col(split_col) == "train"
    value = (
        F.when(F.col(column).isNull() | F.col("_rf_tn").isNull(), F.lit(prior))
        .when(is_train & (n_oof > 0), s_oof / n_oof)
        .when(is_train, F.lit(prior))
        .otherwise(F.col("_rf_ts") / F.col("_rf_tn"))
    )
    return out.withColumn(name, value).drop("_rf_tn", "_rf_ts", "_rf_fn", "_rf_fs")


def target_encode_expanding(
    df: DataFrame,
    column: str,
    label: str,
    seed: int = 42,
    split_col: str = SPLIT,
    id_col: str = "TransactionID",
) -> DataFrame:
    """``mean_<label>_<col>``: a train row sees the rows before it in a random order.

    ``position`` is the row's place in a seeded permutation of train (NULL on
    test).  Running sums per value are segmented scans, so a hot value is
    spread over many tasks.  No earlier row or a NULL value → prior; test rows
    get the all-train rate or prior.
    """
    name = f"mean_{label}_{column}"
    prior = prior_rate(df, label, split_col)
    train = _train(df, split_col).withColumn("_rf_h", F.xxhash64(F.lit(seed), F.col(id_col)))
    train = with_position(train, ["_rf_h", id_col], name="position").drop("_rf_h")
    train = train.withColumns({"_rf_y": F.col(label).cast("double"), "_rf_one": F.lit(1)})
    keyed = train.where(F.col(column).isNotNull())
    sums = running_sum(keyed, [column], ["position"], ["_rf_y", "_rf_one"], prefix="_rf_cum")
    n_before = F.col("_rf_cum_rf_one") - 1
    s_before = F.col("_rf_cum_rf_y") - F.col("_rf_y")
    encoded = sums.withColumn(name, F.when(n_before > 0, s_before / n_before).otherwise(F.lit(prior)))
    encoded = encoded.drop("_rf_cum_rf_one", "_rf_cum_rf_y")
    null_keys = train.where(F.col(column).isNull()).withColumn(name, F.lit(prior).cast("double"))
    train_out = encoded.unionByName(null_keys).drop("_rf_y", "_rf_one")
    full = rate_table(_train(df, split_col), column, label).select(
        column, (F.col("_rf_s") / F.col("_rf_n")).alias(name)
    )
    test = (
        attach(df.where(F.col(split_col) != "train"), full, [column])
        .withColumn(name, F.coalesce(F.col(name), F.lit(prior)))
        .withColumn("position", F.lit(None).cast("long"))
    )
    return train_out.unionByName(test)


def encode_categoricals(
    df: DataFrame,
    columns: Sequence[str],
    label: str,
    variance_for: Sequence[str] = (),
    id_col: str = "TransactionID",
    split_col: str = SPLIT,
) -> DataFrame:
    """Adds ``<col>_fq_enc``, ``<col>_code`` and ``<col>_target_var`` to the rows: how many rows share the value, its
    place in text order, and the variance of the label over the train rows that share it (for ``variance_for``).

    NULL has a code, as the text 'nan', but no frequency or variance.  All columns are counted in one pass.  Those
    with few values are looked up inside each row; only for the others a row per column and id is joined.
    ``df`` is read several times.
    """
    cols = list(columns)
    values = df.select(id_col, split_col, F.col(label).cast("double").alias("_rf_y"), *[F.col(c).cast("string").alias(c) for c in cols])
    counted = melt(values, [split_col, "_rf_y"], cols).groupBy("feature", "value").agg(
        F.count(F.lit(1)).alias("n"), F.var_samp(F.when(F.col(split_col) == "train", F.col("_rf_y"))).alias("variance")
    )
    stats = reliable_checkpoint(counted)
    small = small_features(dict(map(tuple, stats.groupBy("feature").count().collect())))
    found: dict[str, dict] = {c: {} for c in cols if c in small}
    for feature, value, n, variance in stats.where(F.col("feature").isin(*small)).collect() if small else ():
        found[feature][value] = (n, variance if feature in variance_for else None)
    dictionaries = {}
    for c, entries in found.items():
        codes = {text: code for code, text in enumerate(sorted({"nan" if v is None else v for v in entries}))}
        dictionaries[c] = {v: (n, codes[v], variance) for v, (n, variance) in entries.items() if v is not None}
        dictionaries[c][None] = (None, codes.get("nan"), None)
    out = look_up(df, dictionaries, ("fq_enc", "code", "target_var"), ("long", "int", "double"))
    large = [c for c in cols if c not in found]
    if large:
        rest = stats.where(F.col("feature").isin(*large))
        out = out.join(_joined_encodings(values.select(id_col, *large), rest, large, variance_for, id_col), id_col, "left")
    return out.drop(*[f"{c}_target_var" for c in cols if c not in variance_for])


def _joined_encodings(values: DataFrame, stats: DataFrame, cols: Sequence[str], variance_for: Sequence[str], id_col: str) -> DataFrame:
    """The encodings of columns with many values, a row per id: one join of (id, feature, value), then one grouping by id."""
    stats = stats.withColumn("_rf_text", F.coalesce(F.col("value"), F.lit("nan")))
    codes = with_group_position(stats.select("feature", "_rf_text").distinct(), ["feature"], ["_rf_text"], name="_rf_code")
    present = F.col("value").isNotNull()
    lookup = stats.join(codes, ["feature", "_rf_text"]).select(
        F.col("feature").alias("_rf_f"),
        F.col("value").alias("_rf_v"),
        F.when(present, F.col("n")).alias("fq_enc"),
        F.col("_rf_code").cast("int").alias("code"),
        F.when(present & F.col("feature").isin(*variance_for), F.col("variance")).alias("target_var"),
    )
    same = [F.col("feature") == F.col("_rf_f"), F.col("value").eqNullSafe(F.col("_rf_v"))]
    joined = melt(values, [id_col], cols).join(lookup, same).select(id_col, "feature", "fq_enc", "code", "target_var")
    # Every id has one entry per column.
    names, place = ("fq_enc", "code", "target_var"), {c: i for i, c in enumerate(sorted(cols))}
    wide = joined.groupBy(id_col).agg(F.array_sort(F.collect_list(F.struct("feature", *names))).alias("found"))
    return wide.select(id_col, *[F.col("found")[place[c]][name].alias(f"{c}_{name}") for name in names for c in cols])


def cross_frequencies(df: DataFrame, columns: Sequence[str], cross: str, alone: Sequence[str], ids: Sequence[str]) -> DataFrame:
    """How many rows share a row's value of each column, together with its value of ``cross``.

    Returns ``ids``, ``<c>_<cross>_fq_enc`` for all ``columns`` and ``<c>_fractional_fq_enc`` (whatever
    ``cross`` is) for those in ``alone``.  ``df`` is read several times and must hold no NULL there.

    Columns with few values, and common values of the others, are looked up inside each row.  A value that occurs
    once counts 1.  Only rare values are shuffled, and only those that repeat are joined to their rows by id.
    """
    cols = list(columns)
    pairs = reliable_checkpoint(stack_values(df, [cross], cols).groupBy("place", "value", cross).agg(F.count(F.lit(1)).alias("both")))
    table = reliable_checkpoint(pairs.join(pairs.groupBy("place", "value").agg(F.sum("both").alias("single")), ["place", "value"]))
    small = small_features({cols[place]: n for place, n in table.groupBy("place").count().collect()})
    large, total = [c for c in cols if c not in small], df.count()

    def key(value: Column) -> Column:
        # 0 and -0 are equal, but their texts differ.
        return F.concat_ws("|", F.when(value == 0, 0.0).otherwise(value.cast("double")).cast("string"), F.col(cross))

    dictionaries: dict[str, dict] = {c: {None: (1, 1)} for c in cols}
    common = F.col("both") > total * COMMON_SHARE
    known = table.where(common | F.col("place").isin([cols.index(c) for c in small]))
    for place, text, both, single in known.select("place", key(F.col("value")), "both", "single").collect():
        dictionaries[cols[place]][text] = (both, single)
    out = look_up(df.select(*ids, *[key(F.col(c)).alias(c) for c in cols]), dictionaries, ("both", "single"), ("long", "long")).drop(*cols)
    if large:
        keys, place = ["place", "value", cross], F.array_position(F.array(*[F.lit(cols.index(c)) for c in large]), F.col("place")) - 1
        rest = table.withColumn("place", place.cast("int")).where("place >= 0")
        rare = stack_values(df, [*ids, cross], large).join(F.broadcast(rest.where(common).select(*keys)), keys, "left_anti")
        found = rare.join(rest.where(~common & (F.col("single") > 1)), keys)
        entry = F.struct("place", F.struct("both", "single"))
        out = attach(out, found.groupBy(*ids).agg(F.map_from_entries(F.collect_list(entry)).alias("counts")), ids, null_safe=True)
        out = out.withColumns({
            f"{c}_{name}": F.coalesce(F.col("counts")[i][name], F.col(f"{c}_{name}")) for i, c in enumerate(large) for name in ("both", "single")
        })
    return out.select(
        *ids,
        *[F.col(f"{c}_both").alias(f"{c}_{cross}_fq_enc") for c in cols],
        *[F.col(f"{c}_single").alias(f"{c}_fractional_fq_enc") for c in cols if c in alone],
    )
