"""Laws of the rebalancing, split and fold jobs on the smallest scale."""

import math

import pytest
from pyspark.sql import functions as F

from riskframe.plans import encoding_jobs, sampling_jobs, split_jobs
from riskframe.sources import tables as tb


@pytest.fixture(scope="module")
def base(data_root):
    return str(data_root / "sf0.001")


def per_bucket(df, bucket):
    out = {}
    for r in df.groupBy(bucket, "isFraud").count().collect():
        out.setdefault(r[bucket], {})[r["isFraud"]] = r["count"]
    return out


@pytest.mark.parametrize("name", ["downsample_by_day", "downsample_by_hour", "downsample_by_weekday", "downsample_by_month"])
def test_downsample_laws(spark, base, name):
    df = getattr(sampling_jobs, name)(spark, base)
    assert df.count() == df.select("TransactionID").distinct().count()
    for counts in per_bucket(df, "bucket").values():
        assert counts.get(1, 0) == counts.get(0, 0) > 0


def test_upsample_by_day_laws(spark, base):
    df = sampling_jobs.upsample_by_day(spark, base)
    assert df.count() == df.select("TransactionID", "draw").distinct().count()
    orig = df.where("draw = 0")
    train = tb.train_rows(spark, base, ["isFraud"])
    assert orig.count() == train.count()
    before = per_bucket(orig, "day")
    after = per_bucket(df, "day")
    for day, c in before.items():
        p, n = c.get(1, 0), c.get(0, 0)
        extra = round(1.5 * p) if 0 < p < n else 0
        assert after[day].get(1, 0) == p + extra


def test_global_sampler_sizes(spark, base):
    train = tb.train_rows(spark, base, ["isFraud"])
    p = train.where("isFraud = 1").count()
    n = train.where("isFraud = 0").count()
    down = sampling_jobs.downsample_global(spark, base)
    assert down.where("draw = 0").count() == p and down.where("draw > 0").count() == round(0.5 * n)
    up = sampling_jobs.upsample_global(spark, base)
    assert up.where("isFraud = 0").count() == n and up.where("isFraud = 1").count() == n
    half = sampling_jobs.upsample_then_sample(spark, base)
    assert half.count() == n
    assert half.where("isFraud = 0").groupBy("TransactionID").count().where("count > 1").count() == 0


def test_product_sampler(spark, base):
    df = sampling_jobs.downsample_by_product(spark, base)
    train = tb.train_rows(spark, base, ["isFraud", tb.PRODUCT])
    negatives = {r[0]: r[1] for r in train.where("isFraud = 0").groupBy(tb.PRODUCT).count().collect()}
    per = df.groupBy(tb.PRODUCT).agg(
        F.count_if(F.col("draw") == 0).alias("p"), F.count_if(F.col("draw") > 0).alias("d")
    )
    for r in per.collect():
        assert r["d"] == (r["p"] if negatives.get(r[tb.PRODUCT], 0) > 0 else 0)
    assert df.where("draw = 0").count() == df.where("draw = 0").select("TransactionID").distinct().count()


def test_random_holdout_size(spark, base):
    df = split_jobs.random_holdout(spark, base)
    n = df.count()
    assert df.where("role = 'test'").count() == round(0.7 * n)


@pytest.mark.parametrize("name", ["expanding_folds", "rolling_folds", "fixed_step_folds", "blocked_folds"])
def test_train_precedes_test(spark, base, name):
    folds = getattr(split_jobs, name)(spark, base)
    times = tb.train_rows(spark, base, [tb.TIME]).select("TransactionID", tb.TIME)
    stats = (
        folds.join(times, "TransactionID")
        .groupBy("fold")
        .agg(
            F.max(F.when(F.col("role") == "train", F.struct(tb.TIME, "TransactionID"))).alias("last_train"),
            F.min(F.when(F.col("role") == "test", F.struct(tb.TIME, "TransactionID"))).alias("first_test"),
        )
        .collect()
    )
    assert stats
    for r in stats:
        assert r["last_train"] is None or r["first_test"] is None or tuple(r["last_train"]) < tuple(r["first_test"])


def test_kfold_strata(spark, base):
    df = encoding_jobs.target_encode_kfold(spark, base).where("split = 'train'")
    labels = tb.train_rows(spark, base, ["isFraud"]).select("TransactionID", "isFraud")
    sizes = df.join(labels, "TransactionID").groupBy("isFraud", "fold").count().collect()
    for label in (0, 1):
        counts = [r["count"] for r in sizes if r["isFraud"] == label]
        assert max(counts) - min(counts) <= 1


def test_expanding_positions_are_a_permutation(spark, base):
    df = encoding_jobs.target_encode_expanding(spark, base).where("split = 'train'")
    n = df.count()
    row = df.agg(F.min("position"), F.max("position"), F.count_distinct("position")).first()
    assert (row[0], row[1], row[2]) == (0, n - 1, n)
    assert not math.isnan(df.agg(F.avg("mean_isFraud_card1")).first()[0])


def test_union_of_buckets_equals_its_parts(spark, base):
    """Each balanced sample salts the seed, so the union is more than any of them."""
    from riskframe.operators import sampling as sm

    train = sampling_jobs._train_with_buckets(spark, base)
    parts = [
        {r[0] for r in sm.downsample_by_bucket(train, b, seed=sm.SEED_DOWN + 1000 * (i + 1)).select("TransactionID").collect()}
        for i, b in enumerate(("day", "hour", "dow", "month"))
    ]
    got = [r[0] for r in sampling_jobs.downsample_all_buckets(spark, base).select("TransactionID").collect()]
    assert sorted(got) == sorted(set().union(*parts)) and all(len(p) < len(got) for p in parts)


def test_mirrored_frauds_are_balanced(spark, base):
    out = sampling_jobs.augment_reversed_positives(spark, base)
    train = {r[0]: (r[1], r[2]) for r in tb.train_rows(spark, base, ["isFraud", tb.AMOUNT]).select("TransactionID", "isFraud", tb.AMOUNT).collect()}
    frauds = sorted(k for k, (label, _) in train.items() if label == 1)
    mirrored = {k: train[m][1] for k, m in zip(frauds, reversed(frauds))}
    rows = out.collect()
    assert len({(r.TransactionID, r.is_copy) for r in rows}) == len(rows) and any(r.is_copy for r in rows)
    for r in rows:
        assert r.TransactionAmt == (mirrored if r.is_copy else {k: a for k, (_, a) in train.items()})[r.TransactionID]
        assert not r.is_copy or (r.isFraud == 1 and r.TransactionAmt != train[r.TransactionID][1])
    for counts in per_bucket(out, "day").values():
        assert counts.get(1, 0) == counts.get(0, 0) > 0


@pytest.mark.parametrize("wanted", [1, 700, 90_000])
def test_draws_are_uniform_and_exact(spark, wanted):
    """Ninety thousand draws of 300 rows draw each row in several parts; a group without rows gives none."""
    from riskframe.operators import sampling as sm

    pool = spark.range(300).select(F.col("id").alias("TransactionID"), (F.col("id") % 3).alias("g")).where("g < 2").repartition(7)
    totals = spark.createDataFrame([(0, wanted, 100), (1, 0, 100), (2, 5, 0)], "g long, _rf_d long, _rf_size long")
    drawn = sm.draw_with_replacement(pool, ["g"], totals, seed=4)
    assert sorted(r.draw for r in drawn.collect()) == list(range(1, wanted + 1))
    counts = [r["count"] for r in drawn.groupBy("TransactionID").count().collect()]
    mean = wanted / 100
    spread = sum((c - mean) ** 2 for c in counts + [0] * (100 - len(counts))) / mean
    assert drawn.where("g != 0").count() == 0 and (wanted == 1 or 50 < spread < 160)
    again = sm.draw_with_replacement(pool.repartition(2), ["g"], totals, seed=4)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, drawn.collect()))
