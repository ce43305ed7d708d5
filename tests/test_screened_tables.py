"""Flagged columns leave both tables; everything else stays as it was."""

import pytest

from riskframe.plans.profile_jobs import degenerate_columns, drop_flagged_columns
from riskframe.sources import tables as tb


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_flagged_columns_leave_both_tables(spark, data_root, tmp_path, scale):
    base, target = str(data_root / scale), str(tmp_path / "out")
    rows = drop_flagged_columns(spark, base, target).collect()
    flagged = {r["feature"] for r in degenerate_columns(spark, base).where("flagged").collect()}
    assert flagged and flagged == {r["feature"] for r in rows if r["degenerate"]}
    for split, name in tb.TRANSACTION_TABLES.items():
        source, stored = tb.read_table(spark, base, name).distinct(), spark.read.parquet(f"{target}/{name}")
        mine = {r["feature"]: r for r in rows if r["split"] == split}
        assert list(mine) == source.columns
        assert stored.columns == [c for c in source.columns if not mine[c]["dropped"]]
        assert all(r["dropped"] == (r["non_null"] is None) for r in mine.values())
        assert all(r["dropped"] == (r["degenerate"] or r["correlated"] or r["drifted"]) for r in mine.values())
        assert stored.exceptAll(source.select(*stored.columns)).isEmpty() and stored.count() == source.count()
        assert mine["D3"]["dropped"] or mine["D3"]["non_null"] == source.where("D3 is not null and not isnan(D3)").count()
