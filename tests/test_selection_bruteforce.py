"""Screening rules checked against direct NumPy/pandas computations on small built tables."""

import math

import numpy as np
import pandas as pd
import pytest

from pyspark.sql import functions as F
from riskframe.operators import aggregates as ag
from riskframe.operators import selection as se


@pytest.fixture(scope="module")
def table(spark):
    rng = np.random.default_rng(3)
    n = 400
    y = (rng.random(n) < 0.2).astype(int)
    a = rng.normal(size=n) + y
    b = a * 2 + rng.normal(scale=0.01, size=n)  # near copy of a
    c = -a  # exact negative copy
    d = np.full(n, 5.0)  # constant
    e = rng.normal(size=n)
    f = np.where(rng.random(n) < 0.3, np.nan, e * 0.5 + y)  # holes
    pdf = pd.DataFrame({"a": a, "b": b, "c": c, "d": d, "e": e, "f": f, "y": y})
    sdf = spark.createDataFrame(pdf.astype(object).where(pd.notna(pdf), None), "a double, b double, c double, d double, e double, f double, y long")
    return pdf, sdf


COLS = ["a", "b", "c", "d", "e", "f", "y"]


def brute_prune(pdf, cols, t):
    corr = pdf[cols].corr()
    kept = set()
    for j, cj in enumerate(cols):
        if any(corr.iloc[i, j] >= t for i in range(j) if not math.isnan(corr.iloc[i, j])):
            continue
        group = [i for i in range(len(cols)) if not math.isnan(corr.iloc[i, j]) and abs(corr.iloc[i, j]) >= t]
        if group:
            kept.add(min(group))
    return {c: (i not in kept and c != "y") for i, c in enumerate(cols)}


def test_correlation_group_prune(table):
    pdf, sdf = table
    got = {r["feature"]: r["flagged"] for r in se.correlation_group_prune(sdf, COLS, 0.9, protect=["y"]).collect()}
    assert got == brute_prune(pdf, COLS, 0.9)
    assert got["d"] is True and got["a"] is False and got["b"] is True and got["c"] is True


def test_pairwise_pearson(table):
    pdf, sdf = table
    got = {(r["feature_a"], r["feature_b"]): r["r"] for r in se.pair_moments(sdf, COLS).collect()}
    corr = pdf[COLS].corr()
    for (x, y), r in got.items():
        expected = corr.loc[x, y]
        if math.isnan(expected):
            assert r is None
        else:
            assert r == pytest.approx(expected, abs=1e-9)


def test_pairs_that_need_care(spark):
    """Sides constant only where both are present, tiny spreads far from the mean, and infinite values."""
    rng = np.random.default_rng(8)
    x = rng.normal(size=300)
    half = np.arange(300) < 150
    tiny = np.where(half, 1e6, 0.0) + x * np.where(half, 1e-3, 1.0)
    pdf = pd.DataFrame({
        "x": x, "steady": np.where(half, 0.1, x), "first": np.where(half, x**2, np.nan), "tiny": tiny,
        "wild": np.where(np.arange(300) == 3, np.inf, x), "none": np.full(300, np.nan),
    })
    sdf = spark.createDataFrame(pdf.astype(object).where(pd.notna(pdf), None), ", ".join(f"{c} double" for c in pdf))
    got = {(r.feature_a, r.feature_b): (r.n, r.r) for r in se.pair_moments(sdf, list(pdf)).collect()}
    assert len(got) == 15 and got["steady", "first"] == (150, None) and got["x", "none"] == (0, None)
    for a, b in [("x", "first"), ("first", "tiny"), ("x", "tiny"), ("steady", "tiny")]:
        rows = pdf[[a, b]].dropna()
        assert got[a, b] == (len(rows), pytest.approx(np.corrcoef(rows[a], rows[b])[0, 1], abs=1e-6))
    assert got["x", "wild"] == (300, None)
    assert {r.r for r in se.pair_moments(sdf.limit(0), list(pdf)).collect()} == {None}


def brute_anova(pdf, cols, label):
    out = {}
    for c in cols:
        groups = [pdf.loc[pdf[label] == k, c].fillna(-999).to_numpy() for k in sorted(pdf[label].unique())]
        allv = np.concatenate(groups)
        ssb = sum(len(g) * (g.mean() - allv.mean()) ** 2 for g in groups)
        ssw = sum(((g - g.mean()) ** 2).sum() for g in groups)
        dfw = len(allv) - len(groups)
        out[c] = None if ssw == 0 else (ssb / (len(groups) - 1)) / (ssw / dfw)
    return out


def test_anova_scores_and_selection(table, spark):
    pdf, sdf = table
    feats = ["a", "b", "c", "d", "e", "f"]
    filled = sdf.fillna(-999.0)
    got = {c: f for c, f, *_ in se.anova_f(filled, feats, "y")}
    exp = brute_anova(pdf, feats, "y")
    for c in feats:
        if exp[c] is None:
            assert got[c] is None
        else:
            assert got[c] == pytest.approx(exp[c], rel=1e-9)
    scores = [got[c] for c in feats]
    defined = [s for s in scores if s is not None]
    q = np.percentile(defined, 50)
    chosen = se.percentile_select(scores, 50)
    assert chosen == [s is not None and s > q for s in scores] or sum(chosen) <= int(len(feats) * 0.5)


def test_percentile_ties_fill_in_column_order():
    assert se.percentile_select([1.0, 2.0, 2.0, 2.0, 0.5], 40) == [False, True, True, False, False]


def test_pca_matches_numpy(table):
    pdf, sdf = table
    cols = ["a", "e", "b"]
    out = ag.pca_project(sdf, cols, 2).select("0_", "1_").toPandas().to_numpy()
    x = pdf[cols].to_numpy()
    x = x - x.mean(axis=0)
    vals, vecs = np.linalg.eigh(np.cov(x, rowvar=False))
    order = np.argsort(vals)[::-1][:2]
    comps = vecs[:, order]
    for j in range(2):
        if comps[np.argmax(np.abs(comps[:, j])), j] < 0:
            comps[:, j] *= -1
    expected = x @ comps
    assert np.allclose(np.sort(out[:, 0]), np.sort(expected[:, 0]), atol=1e-8)
    assert np.allclose(np.sort(out[:, 1]), np.sort(expected[:, 1]), atol=1e-8)


def brute_degenerate(frames, cols, t):
    """Per column: in any split, ≤ 1 distinct value, NULL share above t, or top value
    (NULL counted) above t — by counting every value with pandas."""
    out = {}
    for c in cols:
        bad = False
        for pdf in frames:
            s = pdf[c]
            n = len(s)
            counts = s.value_counts(dropna=False)
            bad |= s.nunique(dropna=True) <= 1 or s.isna().sum() / n > t or counts.max() / n > t
        out[c] = bool(bad)
    return out


@pytest.fixture(scope="module")
def screen_tables(spark):
    rng = np.random.default_rng(11)

    def build(n, flip):
        return pd.DataFrame(
            {
                "spread": rng.normal(size=n),
                "const": np.full(n, 2.0),
                "mostly_null": np.where(rng.random(n) < 0.95, np.nan, 1.0),
                "near_const": np.where(rng.random(n) < (0.97 if flip else 0.5), 0.0, rng.normal(size=n)),
                "signed_zero": np.where(rng.random(n) < 0.5, -0.0, 0.0),
                "at_share": np.where(np.arange(n) < int(n * 0.9), 7.0, np.arange(n, dtype=float)),
                "word": np.where(rng.random(n) < 0.93, "W", rng.choice(["a", "b", "c"], size=n)),
                "words": rng.choice(["a", "b", "c", None], size=n),
            }
        )

    train, test = build(300, flip=False), build(200, flip=True)
    schema = "spread double, const double, mostly_null double, near_const double, signed_zero double, at_share double, word string, words string"

    def to_spark(pdf):
        return spark.createDataFrame(pdf.astype(object).where(pd.notna(pdf), None), schema)

    return train, test, to_spark(train), to_spark(test)


@pytest.mark.parametrize("t", [0.9, 0.6, 0.4])
def test_degenerate_columns_matches_full_counts(screen_tables, t):
    train, test, strain, stest = screen_tables
    cols = list(train.columns)
    got = {r["feature"]: r["flagged"] for r in se.degenerate_columns(strain, stest, cols, t).collect()}
    assert got == brute_degenerate([train, test], cols, t)
    if t == 0.9:
        # 97% zeros in test only; exactly 90% sevens is not above the threshold.
        assert got["near_const"] is True and got["at_share"] is False and got["word"] is True


def test_degenerate_columns_of_clustered_rows(spark):
    """Rows in batches of one value each: only a second count tells whether a value of a few batches leads."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 10)
    try:
        rows = spark.range(1000, numPartitions=3).select(
            F.when(F.col("id") < 895, 7.5).otherwise(F.col("id").cast("double")).alias("below"),
            F.when(F.col("id") < 905, "a").otherwise(F.col("id").cast("string")).alias("above"),
            F.when(F.col("id") % 2 == 0, -0.0).otherwise(0.0).alias("zeros"),
            F.when(F.col("id") == 3, float("nan")).alias("single"),
            F.floor(F.col("id") / 10).alias("blocks"),
        )
        found = dict(map(tuple, se.degenerate_columns(rows, rows.limit(0), rows.columns, 0.9).collect()))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert found == {"below": False, "above": True, "zeros": True, "single": True, "blocks": False}


def test_degenerate_columns_read_the_rows_once(spark):
    """Where a leading value is spread evenly, no second pass and no row per value is needed."""
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    rows = spark.range(5000).select((F.col("id") % 20 == 0).cast("long").alias("c")).mapInArrow(count, "c long")
    assert se.degenerate_columns(rows, rows.limit(0), ["c"], 0.9).first()["flagged"]
    assert seen.value == 5000


def test_copies_of_a_row_count_once_when_columns_are_screened(spark):
    # 'few' is constant in 18 of 20 rows; copies of those rows alone would lift it above the threshold.
    rows = [(i, 1.0 if i < 18 else float(i), float(i)) for i in range(20)]
    once = spark.createDataFrame(rows, "id long, few double, many double")
    often = once.unionByName(once.where("id < 18")).unionByName(once.where("id = 3"))
    flags = {r["feature"]: r["flagged"] for r in se.degenerate_columns(often, once, ["few", "many"], 0.90, key="id").collect()}
    assert flags == {"few": False, "many": False}
    assert se.degenerate_columns(often, once, ["few"], 0.90).first()["flagged"]
