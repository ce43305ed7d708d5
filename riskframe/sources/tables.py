"""Reading the transaction, identity and score tables.

Every reader returns plain DataFrames; nothing is collected.  Exact repeated
rows are collapsed after column pruning; the tables guarantee that rows
sharing a ``TransactionID`` (or ``(run_name, TransactionID)`` for scores) are
copies, so one row per key remains.  Floating-point NaN is
turned into SQL NULL on entry, so "missing" has one meaning everywhere.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ID = "TransactionID"
LABEL = "isFraud"
TIME = "TransactionDT"
AMOUNT = "TransactionAmt"
PRODUCT = "ProductCD"
SPLIT = "split"

TRANSACTION_TABLES = {"train": "train_transaction", "test": "test_transaction"}
IDENTITY_TABLES = {"train": "train_identity", "test": "test_identity"}
RUN_SCORES = "run_scores"

# Column layout of the transaction files: the V ranges present in the data.
V_RANGES = ((1, 40), (96, 137), (279, 321))


def _transaction_fields(with_label: bool) -> list[T.StructField]:
    fields = [T.StructField(ID, T.LongType())]
    if with_label:
        fields.append(T.StructField(LABEL, T.LongType()))
    fields += [
        T.StructField(TIME, T.LongType()),
        T.StructField(AMOUNT, T.DoubleType()),
        T.StructField(PRODUCT, T.StringType()),
        T.StructField("card1", T.LongType()),
        T.StructField("card2", T.DoubleType()),
        T.StructField("card3", T.DoubleType()),
        T.StructField("card4", T.StringType()),
        T.StructField("card5", T.DoubleType()),
        T.StructField("card6", T.StringType()),
        T.StructField("addr1", T.DoubleType()),
        T.StructField("addr2", T.DoubleType()),
        T.StructField("dist1", T.DoubleType()),
        T.StructField("dist2", T.DoubleType()),
        T.StructField("P_emaildomain", T.StringType()),
        T.StructField("R_emaildomain", T.StringType()),
    ]
    fields += [T.StructField(f"C{i}", T.DoubleType()) for i in range(1, 15)]
    fields += [T.StructField(f"D{i}", T.DoubleType()) for i in range(1, 16)]
    fields += [T.StructField(f"M{i}", T.StringType()) for i in range(1, 10)]
    for lo, hi in V_RANGES:
        fields += [T.StructField(f"V{i}", T.DoubleType()) for i in range(lo, hi + 1)]
    return fields


# Identity columns: which id_ columns hold text; the rest are numeric codes.
IDENTITY_TEXT_IDS = {12, 15, 16, 23, 27, 28, 29, 30, 31, 33, 34, 35, 36, 37, 38}


def _identity_fields() -> list[T.StructField]:
    fields = [T.StructField(ID, T.LongType())]
    for i in range(1, 39):
        kind = T.StringType() if i in IDENTITY_TEXT_IDS else T.DoubleType()
        fields.append(T.StructField(f"id_{i:02d}", kind))
    fields += [
        T.StructField("DeviceType", T.StringType()),
        T.StructField("DeviceInfo", T.StringType()),
    ]
    return fields


TRAIN_TRANSACTION_SCHEMA = T.StructType(_transaction_fields(with_label=True))
TEST_TRANSACTION_SCHEMA = T.StructType(_transaction_fields(with_label=False))
IDENTITY_SCHEMA = T.StructType(_identity_fields())
RUN_SCORES_SCHEMA = T.StructType(
    [
        T.StructField("run_name", T.StringType()),
        T.StructField(ID, T.LongType()),
        T.StructField(LABEL, T.DoubleType()),
    ]
)

SCHEMAS = {
    "train_transaction": TRAIN_TRANSACTION_SCHEMA,
    "test_transaction": TEST_TRANSACTION_SCHEMA,
    "train_identity": IDENTITY_SCHEMA,
    "test_identity": IDENTITY_SCHEMA,
    RUN_SCORES: RUN_SCORES_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, declared: bool = False) -> DataFrame:
    """Read one Parquet table; ``declared`` applies the library's schema instead of the file's."""
    reader = spark.read
    if declared and name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))


def nan_to_null(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Replace floating-point NaN by NULL in the given (default: all) float/double columns."""
    floating = {
        f.name: f.dataType
        for f in df.schema.fields
        if isinstance(f.dataType, (T.DoubleType, T.FloatType))
    }
    targets = [c for c in (columns if columns is not None else floating) if c in floating]
    if not targets:
        return df
    return df.withColumns({c: F.expr(f"nanvl(`{c}`, CAST(NULL AS {floating[c].simpleString()}))") for c in targets})


def dedupe(df: DataFrame, key: Sequence[str] = (ID,)) -> DataFrame:
    """Collapse exact repeated rows.

    The tables guarantee that rows equal in ``key`` are copies, so this leaves
    one row per key.  Rows are hash-partitioned on ``key`` (a cheap hash of one
    or two columns), which already brings copies together, so the whole-row
    ``distinct`` after it needs no second shuffle; the result stays partitioned
    by ``key`` and joins on it reuse that layout.  ``key`` must be among the
    columns.
    """
    missing = [k for k in key if k not in df.columns]
    if missing:
        raise ValueError(f"key columns {missing} are not selected")
    return df.repartition(*key).distinct()


def load_clean(
    spark: SparkSession,
    base_dir: str,
    name: str,
    columns: Sequence[str] | None = None,
    key: Sequence[str] = (ID,),
    only: DataFrame | None = None,
) -> DataFrame:
    """Read a table, keep ``columns`` and the rows whose key is in ``only`` (pruned before the shuffle), de-duplicate, NaN → NULL."""
    df = read_table(spark, base_dir, name)
    if only is not None:
        df = df.join(only, list(key), "left_semi")
    if columns is not None:
        keep = list(dict.fromkeys([*key, *columns]))
        df = df.select(*[c for c in keep if c in df.columns])
    return nan_to_null(dedupe(df, key))


def train_rows(
    spark: SparkSession, base_dir: str, columns: Sequence[str] | None = None, only: DataFrame | None = None
) -> DataFrame:
    return load_clean(spark, base_dir, TRANSACTION_TABLES["train"], columns, only=only)


def test_rows(spark: SparkSession, base_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    return load_clean(spark, base_dir, TRANSACTION_TABLES["test"], columns)


def transaction_pair(
    spark: SparkSession, base_dir: str, columns: Sequence[str] | None = None, only_train: DataFrame | None = None
) -> DataFrame:
    """Distinct train and test transactions stacked, tagged by a ``split`` column.

    Test rows carry a NULL label.  Ids of the two files never overlap.  ``only_train`` holds the ids of the train rows wanted.
    """
    train = train_rows(spark, base_dir, columns, only_train).withColumn(SPLIT, F.lit("train"))
    test = test_rows(spark, base_dir, columns).withColumn(SPLIT, F.lit("test"))
    if LABEL in train.columns and LABEL not in test.columns:
        test = test.withColumn(LABEL, F.lit(None).cast(train.schema[LABEL].dataType))
    return train.unionByName(test, allowMissingColumns=True)


def identity_pair(spark: SparkSession, base_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    train = load_clean(spark, base_dir, IDENTITY_TABLES["train"], columns).withColumn(SPLIT, F.lit("train"))
    test = load_clean(spark, base_dir, IDENTITY_TABLES["test"], columns).withColumn(SPLIT, F.lit("test"))
    return train.unionByName(test, allowMissingColumns=True)


def run_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Earlier runs' test scores, one row per (run_name, TransactionID)."""
    return load_clean(spark, base_dir, RUN_SCORES, key=("run_name", ID))


def columns_like(df: DataFrame, prefix: str, digits: bool = True) -> list[str]:
    """Columns named ``prefix`` followed by digits (``D1`` … but not ``Device*``), in schema order."""
    out = []
    for c in df.columns:
        rest = c[len(prefix):]
        if c.startswith(prefix) and (rest.isdigit() if digits else True):
            out.append(c)
    return out


def numbered(prefix: str, lo: int, hi: int) -> list[str]:
    return [f"{prefix}{i}" for i in range(lo, hi + 1)]


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c
