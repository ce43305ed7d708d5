"""Records out of whole CSV texts, read with a declared schema.

Each text starts with its own header, so two texts of one kind may order their
columns differently.  The header is read once per text into the place of every
declared column; the lines are then parsed by Spark's own CSV expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_CSV = {"quote": '"', "escape": '"', "columnNameOfCorruptRecord": "bad"}
_WHOLE = r"^[+-]?\d{1,18}(\.0*)?$"
_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def _fields(line: str | Column, width: int) -> Column:
    """The line's fields as texts, or NULL when it has more or fewer than ``width``."""
    schema = ", ".join([*(f"f{i} string" for i in range(width)), "bad string"])
    parsed = F.from_csv(line, schema, _CSV)
    return F.transform(F.array(parsed), lambda s: F.when(
        s["bad"].isNull(), F.array(*[s[f"f{i}"] for i in range(width)])))[0]


def _given(value: Column) -> Column:
    return value.isNotNull() & (F.lower(value) != "nan")


def parse_csv_texts(texts: DataFrame, schema: T.StructType, key: str, file_id: str = "file_id", content: str = "content") -> DataFrame:
    """One row per record: ``schema``'s columns, the file, the line's text and ``reason``.

    ``reason`` is NULL for a good record; else it tells why the record is refused as a whole: a header that
    lacks a declared column, a wrong number of fields, a value that doesn't fit its type, or no ``key``.
    Empty fields are NULL, as is ``nan`` in number columns; other text stays as it is.  Records must not
    run over several lines.
    """
    kinds = {
        "whole": [f.name for f in schema if isinstance(f.dataType, T.LongType)],
        "number": [f.name for f in schema if isinstance(f.dataType, T.DoubleType)],
        "text": [f.name for f in schema if isinstance(f.dataType, T.StringType)],
    }
    if sum(map(len, kinds.values())) != len(schema):
        raise ValueError("only bigint, double and string columns can be read")
    lines = texts.select(file_id, F.split(content, r"\r\n|\n|\r").alias("lines"))
    headed = lines.select(file_id, "lines", _fields(F.col("lines")[0], len(schema)).alias("header"))
    placed = headed.select(file_id, "lines", *[
        F.transform(F.array(*map(F.lit, names)).cast("array<string>"),
                    lambda name: F.array_position("header", name).cast("int")).alias(kind)
        for kind, names in kinds.items()
    ])
    records = placed.select(file_id, *kinds, F.explode(F.slice("lines", 2, F.greatest(F.size("lines"), F.lit(1)))).alias("record"))
    split = records.where("record != ''").withColumn("fields", _fields("record", len(schema)))
    raw = split.withColumn("headed", F.coalesce(F.forall(F.concat(*kinds), lambda place: place > 0), F.lit(False)))
    raw = raw.withColumns({k: F.transform(k, lambda place: F.get("fields", place - 1)) for k in kinds})
    misfit = F.exists("whole", lambda v: _given(v) & ~v.rlike(_WHOLE)) | F.exists("number", lambda v: _given(v) & ~v.rlike(_NUMBER))
    checked = raw.withColumn(
        "reason",
        F.when(~F.col("headed"), "header").when(F.col("fields").isNull(), "field count").when(misfit, "value type"),
    )
    typed = checked.withColumns({
        "whole": F.transform("whole", lambda v: F.when(v.rlike(_WHOLE), F.substring_index(v, ".", 1).try_cast("long"))),
        "number": F.transform("number", lambda v: F.when(v.rlike(_NUMBER), v.try_cast("double"))),
    })
    values = {name: F.get(kind, F.lit(i)).alias(name) for kind, names in kinds.items() for i, name in enumerate(names)}
    rows = typed.select(*[values[f.name] for f in schema], file_id, "record", "reason")
    return rows.withColumn("reason", F.when(F.col("reason").isNull() & F.col(key).isNull(), "no key").otherwise(F.col("reason")))
