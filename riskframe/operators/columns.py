"""Column families, projections and schema changes.

Roles follow names: derived columns keep their parent's prefix, so a family
selected by prefix also picks up its encodings.  Names are resolved from
``df.columns`` in Python (``colRegex`` ignores case, so ``D.*`` would also
match ``day`` and ``dist1``).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Name prefixes of the categorical and numeric families the feature scripts use.
CATEGORICAL_PREFIXES = ("ProductCD", "card", "addr", "P_", "R_", "M", "Device", "id_31_")
CATEGORICAL_IDS = tuple(f"id_{i}" for i in range(12, 39))
NUMERIC_PREFIXES = ("D", "V", "C", "TransactionAmt", "dist")
NUMERIC_IDS = tuple(f"id_{i:02d}" for i in range(0, 12))
HIGH_SPREAD_V = tuple(f"V{i}" for i in (*range(96, 138), *range(279, 322)))


def select_by_prefix(df: DataFrame, prefixes: Sequence[str]) -> list[str]:
    """Columns starting with each prefix (case-sensitive), in prefix order, each once.

    A prefix that matches a day delta (``D1`` … ``D16``) does not pick ``Device*``.
    """
    out: list[str] = []
    for p in prefixes:
        for c in df.columns:
            if not c.startswith(p) or c in out:
                continue
            if p.startswith("D") and c.startswith("Device") and not p.startswith("Dev"):
                continue
            out.append(c)
    return out


def select_by_role(df: DataFrame, role: str) -> list[str]:
    """A named family present in ``df``: categorical, numeric, numeric ids, cards or high-spread V."""
    cols = df.columns
    if role == "categorical":
        return [c for c in cols if c.startswith(CATEGORICAL_PREFIXES) or c in CATEGORICAL_IDS]
    if role == "numeric":
        return [
            c
            for c in cols
            if (c.startswith(NUMERIC_PREFIXES) and not c.startswith("Device") or c in NUMERIC_IDS)
        ]
    if role == "numeric_ids":
        return [c for c in cols if c in NUMERIC_IDS]
    if role == "cards":
        return [c for c in (f"card{i}" for i in range(1, 7)) if c in cols]
    if role == "high_spread_v":
        return [c for c in HIGH_SPREAD_V if c in cols]
    raise ValueError(f"unknown role {role!r}")


def drop_flagged(df: DataFrame, report: DataFrame, flag: str = "flagged", name: str = "feature") -> DataFrame:
    """Drop the columns a screening report flags (only column names reach the driver)."""
    names = [r[name] for r in report.where(F.col(flag)).select(name).collect()]
    return df.drop(*names)


def cast_numeric(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Cast features to double; with ANSI mode, text that is not a number raises."""
    return df.withColumns({c: F.col(c).cast("double") for c in columns})


def apply_downcast(df: DataFrame, report: DataFrame) -> DataFrame:
    """Cast integer columns to the narrowest type of a downcast report."""
    targets = {
        r["feature"]: r["target_type"]
        for r in report.where(F.col("target_type") != F.col("source_type")).collect()
    }
    return df.withColumns({c: F.col(c).cast(t) for c, t in targets.items() if c in df.columns})


# Columns per unpivot step.  One unpivot over a few hundred columns produces
# generated code too large to compile, and Spark then interprets it row by row.
UNPIVOT_WIDTH = 48


def melt(
    df: DataFrame,
    ids: Sequence[str],
    columns: Sequence[str],
    name: str = "feature",
    value: str = "value",
    width: int = UNPIVOT_WIDTH,
) -> DataFrame:
    """Long form ``(ids…, name, value)`` of ``columns``, which must share one type.

    Wide column lists are unpivoted in groups of ``width`` and the groups are
    stacked.  Each group reads only its own columns from a columnar scan, and a
    shuffle below ``df`` (a de-duplication, say) is planned once and reused.
    """
    cols = list(columns)
    if not cols:
        raise ValueError("no columns to unpivot")
    parts = [
        df.select(*ids, *cols[i : i + width]).unpivot(list(ids), cols[i : i + width], name, value)
        for i in range(0, len(cols), width)
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stack_values(df: DataFrame, ids: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """``(ids…, place, value)``: a row per number column, ``place`` being its position in ``columns``."""
    return df.select(*ids, F.posexplode(F.array(*[F.col(c).cast("double") for c in columns])).alias("place", "value"))


def union_distinct(*frames: DataFrame) -> DataFrame:
    """Union by column name, then whole-row de-duplication (NULLs compare equal)."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out.distinct()


def read_csv(spark, path: str, schema: T.StructType | None = None, columns: Sequence[str] | None = None) -> DataFrame:
    """A headered CSV file, with a declared schema (or inferred types) and an optional column subset."""
    reader = spark.read.option("header", True)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    df = reader.csv(path)
    return df.select(*columns) if columns else df
