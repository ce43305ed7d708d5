"""Column families and schema helpers."""

import tempfile

from riskframe.operators import columns as co


def test_prefix_selection_skips_device_for_day_deltas(spark):
    df = spark.createDataFrame([(1, 2, 3, "x", 4)], "D1 int, D12 int, dist1 int, DeviceInfo string, C1 int")
    assert co.select_by_prefix(df, ["D", "C"]) == ["D1", "D12", "C1"]
    assert co.select_by_prefix(df, ["Device"]) == ["DeviceInfo"]


def test_roles(spark):
    df = spark.createDataFrame([(1, "a", 2.0, 3.0, "b")], "card1 int, card4 string, V96 double, id_01 double, id_31 string")
    assert co.select_by_role(df, "cards") == ["card1", "card4"]
    assert co.select_by_role(df, "high_spread_v") == ["V96"]
    assert co.select_by_role(df, "numeric_ids") == ["id_01"]
    assert "id_31" in co.select_by_role(df, "categorical")


def test_union_distinct_and_csv_round_trip(spark):
    a = spark.createDataFrame([(1, None), (2, "x")], "TransactionID long, v string")
    b = spark.createDataFrame([(1, None), (3, "y")], "TransactionID long, v string")
    u = co.union_distinct(a, b)
    assert u.count() == 3
    path = tempfile.mkdtemp(prefix="csv-") + "/t"
    u.write.option("header", True).csv(path)
    back = co.read_csv(spark, path, u.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, u.collect()), key=str)
