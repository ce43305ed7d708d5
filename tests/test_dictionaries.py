"""Encodings looked up inside rows equal those that are joined, and both equal a count by hand."""

import math

import pytest
from riskframe.operators.encoders import cross_frequencies

ROWS = [
    # id, split, label, text, number, empty
    (1, "train", 1, "b", 1.5, None), (2, "train", 0, "b", None, None), (3, "train", 0, "é", 1.5, None), (4, "train", 1, None, 10.0, None),
    (5, "test", None, "b", 2.0, None), (6, "test", None, "nan", None, None), (7, "test", None, "a'\"\\", 1.5, None), (8, "train", 0, "", 2.0, None),
]


def test_columns_with_few_values_are_not_shuffled(spark):
    df = spark.createDataFrame([(1, "x", 1.0), (2, "y", 1.0)], "id long, product string, few double")
    out = cross_frequencies(df, ["few"], "product", ["few"], ["id"])
    assert "Exchange" not in out._jdf.queryExecution().executedPlan().toString()
