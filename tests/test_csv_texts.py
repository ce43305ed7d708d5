"""CSV texts become typed records; refused ones carry a reason.  The file texts here are made up for the test."""

from pyspark.sql import types as T

from riskframe.plans.io_jobs import load_transactions_csv
from riskframe.sources.csv_texts import parse_csv_texts

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("x", T.DoubleType()), T.StructField("word", T.StringType())])


def parse(spark, *texts):
    files = spark.createDataFrame(list(enumerate(texts)), "file_id long, content string")
    return parse_csv_texts(files, SCHEMA, "id").orderBy("file_id", "record").collect()


def test_columns_go_by_name_and_line_ends_do_not_matter(spark):
    rows = parse(spark, "id,x,word\n1,2,a\n", "word,id,x\r\na,1,2.0")
    assert [(r["id"], r["x"], r["word"], r["reason"]) for r in rows] == [(1, 2.0, "a", None)] * 2


def test_quotes_blanks_and_missing_values(spark):
    rows = parse(spark, 'id,x,word\n1,nan," say ""a, b"" "\n2,,nan\n3,-1e3,\n')
    assert [(r["id"], r["x"], r["word"], r["reason"]) for r in rows] == [
        (1, None, ' say "a, b" ', None), (2, None, "nan", None), (3, -1000.0, None, None)]


def test_bad_records_are_refused_whole(spark):
    rows = parse(spark, "id,x,word\n1,2 units,a\n2,3\n3,4,a,b\n4.5,1,a\n,1,a\n", "id,y,word\n1,2,a", "", "id,x,word", None)
    assert [(r["file_id"], r["record"], r["reason"]) for r in rows] == [
        (0, ",1,a", "no key"), (0, "1,2 units,a", "value type"), (0, "2,3", "field count"),
        (0, "3,4,a,b", "field count"), (0, "4.5,1,a", "value type"), (1, "1,2,a", "header")]


def test_combined_table_and_quarantine(spark, data_root, tmp_path):
    import csv
    import io

    base = str(data_root / "sf0.001")
    wanted, units = {}, 0
    for f in spark.read.parquet(f"{base}/csv_files.parquet").where("source like '%transaction'").collect():
        head, *records = csv.reader(io.StringIO(f["content"], newline=""))
        for r in records:
            row = dict(zip(head, r))
            if len(r) != len(head) or "units" in row["TransactionAmt"]:
                units += 1
            else:
                wanted[int(row["TransactionID"])] = (f["source"][:-12], float(row["TransactionAmt"]), row["P_emaildomain"] or None)
    out = load_transactions_csv(spark, base, str(tmp_path / "out")).collect()
    assert len(out) == len(wanted)
    assert {r["TransactionID"]: (r["split"], r["TransactionAmt"], r["P_emaildomain"]) for r in out} == wanted
    assert any(r["has_identity"] for r in out)
    assert spark.read.parquet(str(tmp_path / "out" / "quarantine")).count() == units
