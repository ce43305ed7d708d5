"""Fit-then-apply lookups: a statistic per key, joined back to the rows.

A fitted lookup is a DataFrame keyed by the value(s); it can be as large as the
data (one row per card or per card holder), so it is never collected or forced
into a broadcast.  Adaptive execution broadcasts it when it turns out small and
splits a hot key on the row side of the join when it is large.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.session import reliable_checkpoint


def attach(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    null_safe: bool = False,
) -> DataFrame:
    """Left-join ``lookup`` on ``keys``; with ``null_safe`` a NULL key matches a NULL key."""
    keys = list(keys)
    if not null_safe:
        return df.join(lookup, keys, "left")
    renamed = lookup.select(
        *[F.col(k).alias(f"_rf_k_{k}") for k in keys],
        *[c for c in lookup.columns if c not in keys],
    )
    cond = [df[k].eqNullSafe(renamed[f"_rf_k_{k}"]) for k in keys]
    return df.join(renamed, cond, "left").drop(*[f"_rf_k_{k}" for k in keys])


def broadcast_small(table: DataFrame, most_rows: int = 10_000) -> DataFrame:
    """Marks a saved table for broadcasting if it is small by count; a larger one is joined by shuffling."""
    return F.broadcast(table) if table.limit(most_rows + 1).count() <= most_rows else table


def small_table(table: DataFrame, most_rows: int = 10_000) -> DataFrame:
    """Computes a table of expected few rows: up to ``most_rows`` become part of the plan and are broadcast, more are saved."""
    rows = table.limit(most_rows + 1).collect()
    if len(rows) <= most_rows:
        return F.broadcast(table.sparkSession.createDataFrame(rows, table.schema))
    return reliable_checkpoint(table)


def with_facts(df: DataFrame, facts: DataFrame, groups: Sequence[str], how: str = "inner") -> DataFrame:
    """Adds what ``facts`` tells about each row's group; NULL is a group of its own.

    Without groups ``facts`` has at most one row, which is added as constants.
    """
    if groups:
        renamed = facts.withColumnsRenamed({g: f"_rf_g_{g}" for g in groups})
        same = [F.col(g).eqNullSafe(F.col(f"_rf_g_{g}")) for g in groups]
        return df.join(renamed, same, how).drop(*[f"_rf_g_{g}" for g in groups])
    row = facts.first()
    df = df if row or how == "left" else df.limit(0)
    return df.withColumns({f.name: F.lit(row[f.name] if row else None).cast(f.dataType) for f in facts.schema.fields})


#: A key is common when it holds more than this share of the rows, so 1,000 keys at most are.
COMMON_SHARE = 0.001


def attach_counted(rows: DataFrame, table: DataFrame, keys: Sequence[str], count: str, total: int) -> DataFrame:
    """Inner join with a saved table of one row per key, whose ``count`` tells how many rows have the key.

    ``total`` is the number of rows, or rows per column where several columns were stacked.  Common keys are
    few whatever the data's size: they are broadcast, and their rows stay where they are.  Only rows of
    rare keys are shuffled, so that no task gets a hot key.  Keys must not be NULL.
    """
    common = F.col(count) > total * COMMON_SHARE
    hot = F.broadcast(table.where(common))
    rare = rows.join(F.broadcast(table.where(common).select(*keys)), list(keys), "left_anti")
    return rows.join(hot, list(keys)).unionByName(rare.join(table.where(~common), list(keys)))


def value_counts(df: DataFrame, keys: Sequence[str], name: str, skip_null: bool = True) -> DataFrame:
    """Rows per key value; NULL keys are dropped unless ``skip_null`` is False."""
    src = df
    if skip_null:
        for k in keys:
            src = src.where(F.col(k).isNotNull())
    return src.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
