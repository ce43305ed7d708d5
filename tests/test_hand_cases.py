"""Small hand-worked cases: NULLs, ties, unseen keys, strict thresholds."""

import math

import pytest
from pyspark.sql import functions as F

from riskframe.functions import calendar as cal
from riskframe.functions import scalars as sc
from riskframe.operators import aggregates as ag
from riskframe.operators import encoders as en
from riskframe.operators import sampling as sm
from riskframe.operators.quantiles import exact_quantiles


@pytest.fixture()
def keyed(spark):
    # Train (key, y): (a,1) (a,0) (a,1) (b,0) (NULL,0); test keys a, z, NULL.  Prior 0.4.
    rows = [
        (1, "train", "a", 1), (2, "train", "a", 0), (3, "train", "a", 1), (4, "train", "b", 0), (5, "train", None, 0),
        (6, "test", "a", None), (7, "test", "z", None), (8, "test", None, None),
    ]
    return spark.createDataFrame(rows, "TransactionID long, split string, key string, y int")


def by_id(df, col):
    return {r["TransactionID"]: r[col] for r in df.select("TransactionID", col).collect()}


def test_frequency_encode(keyed):
    out = by_id(en.frequency_encode(keyed, ["key"]), "key_fq_enc")
    assert (out[1], out[4], out[7], out[8]) == (4, 1, 1, None)


def test_label_encode_null_is_nan_text(keyed):
    out = by_id(en.label_encode(keyed, ["key"]), "key")
    assert (out[1], out[4], out[7], out[8]) == (0, 1, 3, 2)


def test_target_encode_mean_alpha(keyed):
    out = by_id(en.target_encode_mean(keyed, ["key"], "y", alpha=2), "mean_y_key")
    assert out[6] == pytest.approx(0.56)
    assert out[4] == pytest.approx(0.266667, abs=1e-6)
    assert out[7] == pytest.approx(0.4) and out[8] == pytest.approx(0.4)


def test_target_encode_sigmoid_defaults(keyed):
    out = by_id(en.target_encode_sigmoid(keyed, ["key"], "y"), "key_mean")
    assert out[1] == pytest.approx(0.634879, abs=1e-6)
    assert out[4] == pytest.approx(0.2)
    assert out[7] == pytest.approx(0.4) and out[8] == pytest.approx(0.4)


def test_group_variance_train(keyed):
    out = by_id(ag.group_stat_train(keyed, ["key"], "y", "var"), "key_target_var")
    assert out[1] == pytest.approx(1 / 3) and out[4] is None and out[7] is None and out[8] is None


def test_target_encode_smooth_keeps_null(keyed):
    out = by_id(en.target_encode_smooth(keyed, ["key"], "y", 10.0), "key")
    assert out[8] is None and out[7] == pytest.approx(0.4)
    assert out[1] == pytest.approx((2 + 10 * 0.4) / 13)


def test_kfold_never_uses_own_fold(keyed, spark):
    rows = [(i, "train", "k" if i % 2 else "j", i % 3 == 0) for i in range(1, 41)]
    df = spark.createDataFrame([(a, b, c, int(d)) for a, b, c, d in rows], "TransactionID long, split string, key string, y int")
    out = en.target_encode_kfold(df, "key", "y", k=5).collect()
    folds = {r["TransactionID"]: r["fold"] for r in out}
    for r in out:
        others = [x for x in rows if folds[x[0]] != r["fold"] and x[2] == ("k" if r["TransactionID"] % 2 else "j")]
        expected = sum(int(x[3]) for x in others) / len(others)
        assert r["mean_y_key"] == pytest.approx(expected)


def test_expanding_encoder_uses_only_earlier_rows(spark):
    rows = [(i, "train", "k", int(i % 3 == 0)) for i in range(1, 31)]
    df = spark.createDataFrame(rows, "TransactionID long, split string, key string, y int")
    out = sorted(en.target_encode_expanding(df, "key", "y").collect(), key=lambda r: r["position"])
    prior = sum(r[3] for r in rows) / len(rows)
    labels = {r[0]: r[3] for r in rows}
    seen = []
    for r in out:
        expected = sum(seen) / len(seen) if seen else prior
        assert r["mean_y_key"] == pytest.approx(expected)
        seen.append(labels[r["TransactionID"]])


@pytest.fixture()
def buckets(spark):
    # Bucket 1: 3 positives, 10 negatives; bucket 2: 0 and 4; bucket 3: 2 and 2.
    rows, i = [], 0
    for bucket, p, n in ((1, 3, 10), (2, 0, 4), (3, 2, 2)):
        for label, count in ((1, p), (0, n)):
            for _ in range(count):
                i += 1
                rows.append((i, bucket, label))
    return spark.createDataFrame(rows, "TransactionID long, bucket int, isFraud int")


def counts(df):
    return {(r["bucket"], r["isFraud"]): r["count"] for r in df.groupBy("bucket", "isFraud").count().collect()}


def test_class_ratio(buckets):
    out = {r["bucket"]: (r["ratio"], r["eligible"]) for r in ag.class_ratio_by_bucket(buckets, "bucket").collect()}
    assert out == {1: (30.0, True), 2: (0.0, False), 3: (100.0, False)}


def test_downsample_by_bucket(buckets):
    assert counts(sm.downsample_by_bucket(buckets, "bucket")) == {(1, 1): 3, (1, 0): 3}


def test_downsample_stable_under_repartition(buckets):
    a = sorted(r[0] for r in sm.downsample_by_bucket(buckets, "bucket").select("TransactionID").collect())
    b = sorted(r[0] for r in sm.downsample_by_bucket(buckets.repartition(5), "bucket").select("TransactionID").collect())
    assert a == b


def test_upsample_by_hour_rule(buckets):
    out = counts(sm.upsample_by_bucket(buckets, "bucket"))
    assert out == {(1, 1): 13, (1, 0): 10, (2, 0): 4, (3, 1): 2, (3, 0): 2}


def test_upsample_by_day_half_even(buckets):
    out = counts(sm.upsample_by_bucket(buckets, "bucket", percentage=50))
    assert out[(1, 1)] == 7


def test_upsample_then_downsample(buckets):
    up = sm.upsample_by_bucket(buckets, "bucket", percentage=50)
    out = counts(sm.downsample_by_bucket(up, "bucket", row_key=("TransactionID", "draw")))
    assert out == {(1, 1): 7, (1, 0): 7}


def test_global_samplers(buckets):
    down = sm.downsample_global(buckets, 0.5)
    assert down.where("isFraud = 1").count() == 5 and down.where("draw > 0").count() == 8
    up = sm.upsample_global(buckets)
    assert up.where("isFraud = 1").count() == 16 and up.where("isFraud = 0").count() == 16
    half = sm.upsample_then_sample(buckets, 0.5)
    assert half.count() == 16 and half.select("TransactionID", "draw").distinct().count() == 16


def test_calendar_and_offsets(spark):
    df = spark.createDataFrame([(86400,), (0,)], "TransactionDT long")
    row = cal.with_calendar(df).where("TransactionDT = 86400").first()
    assert (str(row["ts"]), row["dow"], row["hour"]) == ("2017-12-02 00:00:00", 5, 0)
    zero = df.where("TransactionDT = 0").select(cal.shifted_weekday("TransactionDT").alias("w")).first()["w"]
    assert zero == 6


def test_scalars(spark):
    df = spark.createDataFrame([(-2.75, 3.0, 4.0)], "x double, a double, b double")
    assert df.select(sc.fractional_part("x")).first()[0] == pytest.approx(-0.75)
    out = sc.row_normalize(df, ["a", "b"]).first()
    assert (out["a"], out["b"]) == (pytest.approx(3 / 1005), pytest.approx(4 / 1005))
    assert df.select(sc.shifted_log(F.lit(-1000.0), 1000.0)).first()[0] is None


def test_quartile_fences(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 4, 100)], "v double")
    q25, q75 = exact_quantiles(df, "v", [0.25, 0.75])
    assert (q25 - 1.5 * (q75 - q25), q75 + 1.5 * (q75 - q25)) == (-1.0, 7.0)


def test_add_noise_is_gaussian_and_repeatable(spark):
    df = spark.range(20000).withColumn("amt", F.lit(100.0))
    z = df.select(((sc.add_noise("amt", 0.01, 7, "id") / F.col("amt") - 1) / 0.01).alias("z"))
    stats = z.agg(F.avg("z"), F.stddev("z"), F.avg((F.abs("z") > 1.96).cast("double"))).first()
    assert abs(stats[0]) < 4 / math.sqrt(20000)
    assert abs(stats[1] - 1) < 0.05 and abs(stats[2] - 0.05) < 0.01
    again = df.repartition(7).select(sc.add_noise("amt", 0.01, 7, "id").alias("n"), "id")
    first = dict(df.select("id", sc.add_noise("amt", 0.01, 7, "id")).collect())
    assert all(first[r["id"]] == r["n"] for r in again.collect())


def test_ks_distance(spark):
    a = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 4)], "x double")
    b = spark.createDataFrame([(float(v),) for v in (3, 4, 5, 6)], "x double")
    from riskframe.operators.selection import ks_two_sample

    row = ks_two_sample(a, b, ["x"]).first()
    assert row["ks_d"] == pytest.approx(0.5)
    assert row["ln_p"] == pytest.approx(min(0.0, math.log(2) - 2 * 0.25 * 16 / 8))


def test_flag_smallest_is_exact_even_when_bounds_miss(spark):
    from riskframe.operators.ranking import flag_smallest

    # A skewed "uniform" column: every row has u = 0.5, so the band bounds miss and
    # the group is ranked in full.
    rows = spark.range(10000).select(F.col("id"), F.lit(0).alias("g"), F.lit(0.5).alias("u"))
    k = spark.createDataFrame([(0, 100)], "g int, k long")
    flagged = flag_smallest(rows, ["g"], ["u", "id"], k, "k", "u").where("_rf_keep")
    assert sorted(r["id"] for r in flagged.collect()) == list(range(100))
    # Uniform values: the band path picks exactly the k smallest.
    uni = spark.range(10000).select("id", F.lit(0).alias("g"), sc.uniform_hash(5, "id").alias("u"))
    got = sorted(r["id"] for r in flag_smallest(uni, ["g"], ["u", "id"], k, "k", "u").where("_rf_keep").collect())
    expected = sorted(r["id"] for r in uni.orderBy("u", "id").limit(100).collect())
    assert got == expected
