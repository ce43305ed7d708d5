"""Time features derived from ``TransactionDT`` (whole seconds after an origin).

Timestamps are zone-less (``TIMESTAMP_NTZ``), so no result depends on the
session time zone.  The default origin is midnight of 2017-12-01.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_ORIGIN = "2017-12-01 00:00:00"

# Periods the model scripts use for sine/cosine encoding: the largest value
# of each part (so hour 0 and 23 coincide, as do Monday and Sunday).
SCRIPT_PERIODS = {"day": 31, "hour": 23, "dow": 6}

BUCKETS = ("month", "dow", "day", "hour")


def offset_to_timestamp(seconds: str | Column, origin: str = DEFAULT_ORIGIN) -> Column:
    secs = F.col(seconds) if isinstance(seconds, str) else seconds
    return F.timestamp_add("SECOND", secs, F.lit(origin).cast("timestamp_ntz"))


def calendar_part(ts: Column, part: str) -> Column:
    """One calendar part of a timestamp: year, month, dow (Monday 0), hour or day of month."""
    if part == "year":
        return F.year(ts)
    if part == "month":
        return F.month(ts)
    if part == "dow":
        return F.weekday(ts)
    if part == "hour":
        return F.hour(ts)
    if part == "day":
        return F.dayofmonth(ts)
    raise ValueError(f"unknown calendar part {part!r}")


def with_calendar(
    df: DataFrame,
    time_col: str = "TransactionDT",
    parts: tuple[str, ...] = ("year", "month", "dow", "hour", "day"),
    ts_name: str | None = "ts",
    origin: str = DEFAULT_ORIGIN,
) -> DataFrame:
    """Add the timestamp (optional) and the requested calendar parts."""
    ts = offset_to_timestamp(time_col, origin)
    cols = {p: calendar_part(ts, p) for p in parts}
    if ts_name:
        cols = {ts_name: ts, **cols}
    return df.withColumns(cols)


def shifted_weekday(seconds: str | Column, offset: int = 0) -> Column:
    """floor(s / 86400 − 1 + offset) mod 7, never negative."""
    s = F.col(seconds) if isinstance(seconds, str) else seconds
    return F.pmod(F.floor(s / F.lit(86400.0) - 1 + offset), F.lit(7)).cast("int")


def hour_from_offset(seconds: str | Column) -> Column:
    """floor(s / 3600) mod 24, never negative."""
    s = F.col(seconds) if isinstance(seconds, str) else seconds
    return F.pmod(F.floor(s / F.lit(3600.0)), F.lit(24)).cast("int")


def cyclical_encode(df: DataFrame, periods: dict[str, float]) -> DataFrame:
    """Add ``<col>_sin`` and ``<col>_cos`` of 2πx / period for each column."""
    out = {}
    for c, period in periods.items():
        angle = F.col(c) * F.lit(2 * math.pi / period)
        out[f"{c}_sin"] = F.sin(angle)
        out[f"{c}_cos"] = F.cos(angle)
    return df.withColumns(out)
