"""A stored fraud model scores arriving transactions once each, whatever their order, batches and restarts."""

import tempfile

import pytest
from pyspark.sql import functions as F
from riskframe.sources import tables as tb
from riskframe.streaming import scoring as sc
from tests.test_streaming_ingest import _move_in

NUMBERS, CATEGORIES = (tb.AMOUNT, "C1", "V40"), (tb.PRODUCT, "card1", "DeviceType")
SOURCES = {"valid": "train_transaction", "test": "test_transaction"}


@pytest.fixture(scope="module")
def fitted(spark, data_root):
    base = str(data_root / "sf0.001")
    identity = tb.identity_pair(spark, base, sc.IDENTITY).drop("split").dropDuplicates(["TransactionID"]).cache()
    train = tb.train_rows(spark, base)
    path = tempfile.mkdtemp(prefix="scorer-") + "/fit"
    sc.fit_scorer(train.where(F.col(tb.TIME) < sc.FITTED_BEFORE).join(identity, "TransactionID", "left"), path, NUMBERS, CATEGORIES)
    return path, identity, train.where(F.col(tb.TIME) >= sc.FITTED_BEFORE), spark.read.parquet(tb.table_path(base, "test_transaction"))


def arrive(spark, landing, identity, path, out, progress):
    sources = {split: (table, landing, f"{split}-*.parquet") for split, table in SOURCES.items()}
    sc.run_scoring(sc.arriving_transactions(spark, sources), identity, path, f"{out}/scores", f"{out}/{progress}")
    return {r.TransactionID: (r.split, r.probability, r.prediction) for r in spark.read.parquet(f"{out}/scores").collect()}


def test_restarts_and_order_change_nothing(spark, fitted):
    path, identity, later, test = fitted
    # A row of made-up extremes: everything that may be missing is, and the product was never seen.
    odd = test.limit(1).select(*[
        F.lit(1).cast("long").alias(c) if c == "TransactionID" else F.lit("?").alias(c) if c == tb.PRODUCT
        else F.col(c) if c in (tb.TIME, tb.AMOUNT, "card1") else F.lit(None).cast(t).alias(c) for c, t in test.dtypes
    ])
    landing, out = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="scores-")
    first = later.where("TransactionID % 2 = 0")
    steps = [
        [("valid-1", first)],
        [("valid-2", later.where("TransactionID % 2 = 1").unionByName(first.limit(20))), ("test-1", test.unionByName(odd))],
        [],
    ]
    for number, files in enumerate(steps):
        for name, rows in files:
            rows.coalesce(1).write.parquet(f"{landing}/{name}-staged")
            _move_in(landing, f"{name}-staged", f"{name}.parquet")
        # The last run has lost its progress and reads everything again.
        got = arrive(spark, landing, identity, path, out, "progress" if number < 2 else "new-progress")
    assert spark.read.parquet(f"{out}/scores").count() == len(got)

    scorer = sc.load_scorer(spark, path)
    rows = later.drop("isFraud").withColumn("split", F.lit("valid")).unionByName(test.unionByName(odd).withColumn("split", F.lit("test")))
    expected = scorer.score(rows.dropDuplicates(["TransactionID"]).join(identity, "TransactionID", "left"), ["TransactionID", "split"]).collect()
    assert got.keys() == {r.TransactionID for r in expected}
    for r in expected:
        split, probability, prediction = got[r.TransactionID]
        assert (split, prediction) == (r.split, r.prediction) and probability == pytest.approx(r.probability) and 0 <= probability <= 1


def test_tables_stored_as_folders_arrive(spark, fitted):
    path, identity, _, test = fitted
    landing = tempfile.mkdtemp(prefix="landing-")
    test.repartition(2).write.parquet(f"{landing}/test-1.parquet")
    got = arrive(spark, landing, identity, path, tempfile.mkdtemp(prefix="scores-"), "progress")
    assert len(got) == test.select("TransactionID").distinct().count() > 0


def test_one_class_scores_the_overall_rate(spark, fitted):
    _, identity, later, _ = fitted
    path = tempfile.mkdtemp(prefix="scorer-") + "/fit"
    rows = later.join(identity, "TransactionID", "left")
    sc.fit_scorer(rows.where("isFraud = 0"), path, NUMBERS, CATEGORIES)
    assert {(r.probability, r.prediction) for r in sc.load_scorer(spark, path).score(rows, ["TransactionID"]).collect()} == {(0.0, 0)}


def test_rates_are_smoothed(spark):
    rows = spark.createDataFrame([(1, "a"), (0, "a"), (0, "b"), (0, None)], "isFraud long, x string")
    rates = sc.fit_rates(rows, ["x"], tempfile.mkdtemp(prefix="rates-") + "/x")
    found = rates.apply(spark.createDataFrame([("a",), ("b",), ("c",), (None,)], "x string"), ["x"]).collect()
    assert [r.x_rate for r in found] == pytest.approx([3.5 / 12, 2.5 / 11, 0.25, 0.25])
