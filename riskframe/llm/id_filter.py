"""Joins of long texts with a short list of ids that leave the other texts where they lie.

Ids are hashed into a fixed number of cells.  The cells that hold listed ids are a table of bounded
size, so it can go to every task and tell nearly all other texts apart before anything is shuffled.
With more listed ids than cells the filter lets all texts pass, and the join alone decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CELLS = 1 << 19


def _cell(column: Column) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(CELLS)).cast("int")


def _split(rows: DataFrame, ids: DataFrame, column: str, how: str) -> DataFrame:
    cells = ids.select(_cell(F.col(column)).alias("_cell")).distinct()
    return rows.join(F.broadcast(cells), rows[column].isNotNull() & (_cell(rows[column]) == cells["_cell"]), how)


def join_listed(rows: DataFrame, listed: DataFrame, column: str) -> DataFrame:
    """Inner join of ``rows`` with the much shorter ``listed`` on ``column``."""
    return _split(rows, listed, column, "left_semi").join(listed, column)


def drop_listed(rows: DataFrame, listed: DataFrame, column: str) -> DataFrame:
    """The ``rows`` whose ``column`` is not in ``listed``; nulls stay."""
    listed = listed.select(column)
    passed = _split(rows, listed, column, "left_anti")
    return passed.unionByName(_split(rows, listed, column, "left_semi").join(listed, column, "left_anti"))
