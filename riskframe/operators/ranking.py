"""Distributed positions and running sums.

Spark's ``row_number().over(Window.orderBy(...))`` without a partition key
pulls every row into one task.  These helpers give the same numbers on any
data size:

* the rows are range-partitioned on the (unique) order key, so even a value
  holding a third of the rows is spread over many tasks;
* each task numbers or sums its own sorted slice;
* a table with one row per slice (or per slice and group) carries the
  running offsets, which are added back with a join.

The slice layout comes from sampling, so the numbered slices are saved with a
reliable checkpoint before the offsets are taken: both sides of the final join
then see the same slices, and a lost executor does not re-sample.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.operators.lookups import broadcast_small, small_table, with_facts
from riskframe.session import reliable_checkpoint

_LOCAL_BITS = 33
_PART = "_rf_part"
_LOCAL = "_rf_local"


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def with_position(
    df: DataFrame,
    order_by: Sequence[str | Column],
    name: str = "position",
    slices: int | None = None,
) -> DataFrame:
    """Add the 0-based place of each row in the total order ``order_by``.

    ``order_by`` must not tie (end it with a unique id).  Plain column names
    are expected so the key can be range-partitioned.
    """
    keys = _cols(order_by)
    # Without a number the shuffle width holds, and adaptive execution joins small neighbours.
    ranged = df.repartitionByRange(slices, *keys) if slices else df.repartitionByRange(*keys)
    numbered = (
        ranged
        .sortWithinPartitions(*keys)
        .withColumn("_rf_mid", F.monotonically_increasing_id())
    )
    numbered = reliable_checkpoint(numbered)
    numbered = numbered.withColumns(
        {
            _PART: F.shiftright(F.col("_rf_mid"), _LOCAL_BITS),
            _LOCAL: F.col("_rf_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)),
        }
    ).drop("_rf_mid")
    # One row per slice: small by construction.
    sizes = numbered.groupBy(_PART).agg(F.count(F.lit(1)).alias("_rf_n"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        _PART, F.coalesce(F.sum("_rf_n").over(before), F.lit(0)).alias("_rf_offset")
    )
    return (
        numbered.join(F.broadcast(offsets), _PART)
        .withColumn(name, F.col("_rf_offset") + F.col(_LOCAL))
        .drop(_PART, _LOCAL, "_rf_offset")
    )


def with_group_position(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str | Column],
    name: str = "position",
    size_name: str | None = None,
) -> DataFrame:
    """Add the 0-based place of each row within its group, in ``order_by`` order.

    Unlike a window partitioned by the group, a hot group is numbered by many
    tasks.  ``size_name`` optionally adds the group's row count.
    """
    ranked = with_position(df, [*group_by, *order_by], name="_rf_global")
    starts = ranked.groupBy(*group_by).agg(
        F.min("_rf_global").alias("_rf_start"), F.count(F.lit(1)).alias("_rf_size")
    )
    starts = starts.select(
        *[F.col(g).alias(f"_rf_g_{g}") for g in group_by], "_rf_start", "_rf_size"
    )
    starts = broadcast_small(reliable_checkpoint(starts))
    cond = [F.col(g).eqNullSafe(F.col(f"_rf_g_{g}")) for g in group_by]
    out = ranked.join(starts, cond).drop(*[f"_rf_g_{g}" for g in group_by])
    out = out.withColumn(name, F.col("_rf_global") - F.col("_rf_start"))
    if size_name:
        out = out.withColumnRenamed("_rf_size", size_name)
    return out.drop("_rf_global", "_rf_start", "_rf_size")


def running_sum(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    values: Sequence[str],
    prefix: str = "cum_",
    descending: bool = False,
) -> DataFrame:
    """Add inclusive running sums of ``values`` within each group, in ``order_by`` order.

    ``(group_by, order_by)`` must be unique.  A segmented scan: slices sum
    locally, a small table of slice totals per group gives the offsets.
    """
    order_cols = [F.col(c).desc() if descending else F.col(c).asc() for c in order_by]
    keys = [F.col(g).asc() for g in group_by] + order_cols
    sliced = df.repartitionByRange(*keys).withColumn(_PART, F.spark_partition_id())
    local = Window.partitionBy(_PART, *group_by).orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    sliced = sliced.withColumns({f"_rf_l_{v}": F.sum(v).over(local) for v in values})
    sliced = reliable_checkpoint(sliced)
    totals = sliced.groupBy(_PART, *group_by).agg(*[F.sum(v).alias(f"_rf_t_{v}") for v in values])
    earlier = Window.partitionBy(*group_by).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        F.col(_PART).alias("_rf_opart"),
        *[F.col(g).alias(f"_rf_g_{g}") for g in group_by],
        *[F.coalesce(F.sum(f"_rf_t_{v}").over(earlier), F.lit(0)).alias(f"_rf_o_{v}") for v in values],
    )
    cond = [F.col(_PART) == F.col("_rf_opart")] + [
        F.col(g).eqNullSafe(F.col(f"_rf_g_{g}")) for g in group_by
    ]
    joined = sliced.join(offsets, cond)
    out_cols = [F.col(c) for c in df.columns] + [
        (F.col(f"_rf_l_{v}") + F.col(f"_rf_o_{v}")).alias(f"{prefix}{v}") for v in values
    ]
    return joined.select(*out_cols)


#: Ranges of equal width that a uniform number is counted in.
CELLS = 4096


def flag_smallest(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    how_many: DataFrame,
    k_col: str,
    u_col: str,
    name: str = "_rf_keep",
) -> DataFrame:
    """Flag, in each group, the ``k`` rows first in ``order_by`` order, without moving or sorting the rows.

    ``order_by`` starts with ``u_col``, a uniform number in [0, 1) (a seeded hash), and ends with a unique key; ``how_many``
    holds ``k_col`` per group, or in a single row without groups.  A histogram of the uniform numbers tells which of
    its cells holds the ``k``-th row, and only the rows of that cell are ranked.  The ``k``-th row's own
    values are then the bound that every row is compared with.
    """
    groups, order = list(group_by), list(order_by)
    # Read twice below: save only what decides.
    narrow = reliable_checkpoint(df.select(*groups, *order)).withColumn("_rf_cell", F.floor(F.col(u_col) * CELLS))
    group = Window.partitionBy(*groups)
    cells = narrow.groupBy(*groups, "_rf_cell").agg(F.count(F.lit(1)).alias("_rf_n"))
    cells = cells.withColumns({"_rf_upto": F.sum("_rf_n").over(group.orderBy("_rf_cell")), "_rf_all": F.sum("_rf_n").over(group)})
    cells = with_facts(cells, how_many.select(*groups, F.col(k_col).alias("_rf_k")), groups)
    k, before = F.least("_rf_k", "_rf_all"), F.col("_rf_upto") - F.col("_rf_n")
    edge = small_table(cells.where((F.col("_rf_upto") >= k) & (before < k)).select(*groups, "_rf_cell", (k - before).alias("_rf_left")))
    ranked = narrow.join(edge, [*groups, "_rf_cell"]).withColumn("_rf_rank", F.row_number().over(group.orderBy(*order)))
    lasts = [F.col(c).alias(f"_rf_last_{i}") for i, c in enumerate(order)]
    last = small_table(ranked.where(F.col("_rf_rank") == F.col("_rf_left")).select(*groups, *lasts))
    within = F.struct(*order) <= F.struct(*[F.col(f"_rf_last_{i}").alias(c) for i, c in enumerate(order)])
    return with_facts(df, last, groups, "left").withColumn(name, F.coalesce(within, F.lit(False))).select(*df.columns, name)


def hash_rank(df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], name: str, cells: int = CELLS) -> DataFrame:
    """Adds each row's place from 1 within its group, in ``order_by`` order, which starts with a uniform number in [0, 1).

    Rows are dealt by group and cell of the uniform number, so a hot group is numbered by many tasks.  There are few groups, such as
    calendar parts; the table of cells is broadcast if its rows are.  ``df`` is read twice.
    """
    groups = list(group_by)
    df = df.withColumn("_rf_cell", F.floor(F.col(order_by[0]) * cells))
    sizes = df.groupBy(*groups, "_rf_cell").agg(F.count(F.lit(1)).alias("_rf_n"))
    before = F.sum("_rf_n").over(Window.partitionBy(*groups).orderBy("_rf_cell")) - F.col("_rf_n")
    starts = small_table(sizes.select(*groups, "_rf_cell", before.alias("_rf_before")))
    place = F.row_number().over(Window.partitionBy(*groups, "_rf_cell").orderBy(*order_by))
    placed = with_facts(df.withColumn("_rf_place", place), starts, [*groups, "_rf_cell"])
    return placed.withColumn(name, F.col("_rf_before") + F.col("_rf_place")).drop("_rf_cell", "_rf_place", "_rf_before")
