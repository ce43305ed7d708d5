"""Row-wise column functions: all built-in expressions, kept inside codegen."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SENTINEL = -999


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fractional_part(c: str | Column, decimals: int = 6) -> Column:
    """x minus its integer part toward zero (keeps the sign), rounded half-even."""
    x = _c(c)
    return F.bround(x - F.when(x >= 0, F.floor(x)).otherwise(F.ceil(x)), decimals)


def shifted_log(c: str | Column, displacement: float) -> Column:
    """ln(displacement + x); NULL where the argument is not positive."""
    arg = _c(c) + F.lit(displacement)
    return F.when(arg > 0, F.log(arg))


def presence_indicator(c: str | Column) -> Column:
    """1 when the value is present, 0 when missing (NaN counts as missing)."""
    x = _c(c)
    return F.when(x.isNull(), 0).otherwise(1).cast("int")


def quoted(c: str) -> str:
    """The column's name as SQL text."""
    return "`" + c.replace("`", "``") + "`"


def is_missing(c: str, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.col(c).isNull() | F.isnan(F.col(c))
    return F.col(c).isNull()


def null_non_finite(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """+∞, −∞ and NaN become NULL in every (or the given) double column."""
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    targets = [
        c
        for c in (columns or df.columns)
        if isinstance(types.get(c), (T.DoubleType, T.FloatType))
    ]
    # One parsed expression per column: tables have hundreds.
    return df.withColumns({c: F.expr(f"if(abs({quoted(c)}) < double('infinity'), {quoted(c)}, NULL)") for c in targets})


def fill_sentinel(df: DataFrame, exclude: Sequence[str] = (), value: int = SENTINEL) -> DataFrame:
    """Missing (NULL or NaN) → ``value`` in numeric columns and its text in string columns.

    Numeric columns keep their type.
    """
    out = {}
    for f in df.schema.fields:
        name = quoted(f.name)
        if f.name in exclude:
            continue
        if isinstance(f.dataType, T.StringType):
            out[f.name] = F.expr(f"coalesce({name}, '{value}')")
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            kind = f.dataType.simpleString()
            out[f.name] = F.expr(f"if({name} IS NULL OR isnan({name}), CAST({value} AS {kind}), {name})")
        elif isinstance(f.dataType, T.NumericType):
            out[f.name] = F.expr(f"coalesce({name}, CAST({value} AS {f.dataType.simpleString()}))")
    return df.withColumns(out)


def row_sum(columns: Sequence[str]) -> Column:
    """Sum of the row's present values; 0 when none is present."""
    if not columns:
        return F.lit(0.0)
    terms = [F.coalesce(F.when(~F.isnan(F.col(c)), F.col(c)), F.lit(0.0)) for c in columns]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total.cast("double")


def row_normalize(df: DataFrame, columns: Sequence[str], damping: float = 1000.0) -> DataFrame:
    """x / (damping + the row's L2 norm); one missing value blanks all chosen columns."""
    squares = [F.col(c) * F.col(c) for c in columns]
    total = squares[0]
    for s in squares[1:]:
        total = total + s
    norm = F.sqrt(total)
    any_missing = F.lit(False)
    for c in columns:
        any_missing = any_missing | F.col(c).isNull() | F.isnan(F.col(c))
    return df.withColumns(
        {c: F.when(~any_missing, F.col(c) / (F.lit(damping) + norm)) for c in columns}
    )


def uniform_hash(seed: int, *cols: str | Column) -> Column:
    """A uniform number in [0, 1) from a 64-bit hash of the seed and the key.

    Depends only on the values, never on partitioning or row order.
    """
    h = F.xxhash64(F.lit(seed), *[_c(c) for c in cols])
    # Keep the top 53 bits, the precision of a double.
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(1 << 53))


def standard_normal(seed: int, *cols: str | Column) -> Column:
    """A standard normal draw per key by Box–Muller on two independent hash uniforms."""
    u1 = uniform_hash(seed, *cols)
    u2 = uniform_hash(seed + 7919, *cols)
    # 1 - u1 lies in (0, 1], so the log is finite.
    return F.sqrt(F.lit(-2.0) * F.log(F.lit(1.0) - u1)) * F.cos(F.lit(2 * math.pi) * u2)


def add_noise(c: str | Column, level: float, seed: int, *key: str | Column) -> Column:
    """x · (1 + level · z) with z a standard normal draw tied to ``key``."""
    return _c(c) * (F.lit(1.0) + F.lit(level) * standard_normal(seed, *key))


def add_offset_noise(c: str | Column, mean: float, std: float, seed: int, *key: str | Column) -> Column:
    """x + mean + std · z, the encoders' additive form."""
    return _c(c) + F.lit(mean) + F.lit(std) * standard_normal(seed, *key)


def cross_key(*parts: str | Column) -> Column:
    """One text key from several values; NULL parts are marked so they never equal text.

    Each part is escaped, so ("1", "23") and ("12", "3") stay apart.
    """
    pieces = []
    for p in parts:
        x = _c(p)
        text = x.cast("string")
        escaped = F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("|"), F.lit("\\|"))
        pieces.append(F.when(x.isNull(), F.lit("\\N")).otherwise(F.concat(F.lit("="), escaped)))
    return F.concat_ws("|", *pieces)


def fixed_text(c: str | Column, decimals: int = 6) -> Column:
    """Text of a number with a fixed number of decimals (no exponent form)."""
    return F.format_number(_c(c), decimals)


def pairwise_products(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add the product of every pair of distinct columns, named ``"a b"`` (no squares, no bias)."""
    cols = list(columns)
    return df.withColumns(
        {f"{a} {b}": F.col(a) * F.col(b) for i, a in enumerate(cols) for b in cols[i + 1:]}
    )
