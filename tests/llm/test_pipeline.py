"""Every stage of the corpus pipeline on small invented tables with odd rows."""

import random
import tempfile
from collections import Counter

import pytest

import corpus_pipeline as cp

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string"


@pytest.fixture(scope="module")
def tables(spark):
    r = random.Random(3)
    good = lambda n=60: " ".join("".join(r.choice("aeioubdlmnrst") for _ in range(r.choice([3, 5, 7]))) for _ in range(n))
    item = good(24)
    texts = {k: good() for k in range(60)}
    texts |= {k: "$$$ !!! 0000 %%% " * 12 for k in range(60, 120)}  # junk, labelled poor
    texts |= {200: texts[3] + " end", 201: texts[3], 202: good(30) + " " + item + " " + good(20), 203: None, 204: "", 205: good(5000)}
    rows = [(k, t, None if k % 7 == 0 else "en", r.choice(["a", "b", None]), None if k % 5 == 0 else len(t or ""), "own") for k, t in texts.items()]
    base = tempfile.mkdtemp(prefix="corpus-")
    docs = spark.createDataFrame(rows + [(None, texts[5], None, None, None, None)], SCHEMA)
    docs.write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame([(k, int(k < 60), 0) for k in range(120)], "doc_id long, quality int, toxic int").write.parquet(f"{base}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None), (3, "")], "item_id long, text string").write.parquet(f"{base}/benchmark.parquet")
    return base, spark.read.parquet(f"{base}/documents.parquet"), {row[0]: tuple(row) for row in rows}


def ids(df):
    return Counter(row.doc_id for row in df.collect())


def test_poor_documents_go_and_rows_stay_whole(spark, tables):
    base, docs, rows = tables
    kept = {row.doc_id: tuple(row) for row in cp.keep_good(spark, docs, base).collect()}
    assert set(range(60)) <= kept.keys() and not set(range(60, 120)) & kept.keys()
    assert all(kept[k] == rows[k] for k in kept if k is not None)


def test_one_of_each_group_of_copies_stays(spark, tables):
    base, docs, _ = tables
    kept = ids(cp.keep_distinct(spark, docs, base))
    assert kept[3] == 1 and not kept[200] and not kept[201] and kept[60] == 1 and not kept[61]
    assert kept[203] == kept[204] == kept[None] == 1 and all(kept[k] for k in range(60))


def test_documents_with_benchmark_items_go(spark, tables):
    base, docs, rows = tables
    assert set(rows) - set(ids(cp.keep_unleaked(spark, docs, base))) == {202}


def test_mix_and_shards_keep_columns(spark, tables):
    base, docs, rows = tables
    mixed = cp.mix(spark, docs, base)
    assert mixed.columns == docs.columns and all(row.doc_id is None or tuple(row) == rows[row.doc_id] for row in mixed.collect())
    shards = cp.shard(spark, docs, base)
    assert ids(shards) == ids(docs) and set(docs.columns) <= set(shards.columns)


@pytest.mark.parametrize("name, stage", cp.STAGES)
def test_empty_documents_stay_empty(spark, tables, name, stage):
    base, docs, _ = tables
    assert stage(spark, docs.limit(0), base).count() == 0


def test_whole_run(spark, tables):
    base, _, _ = tables
    out = ids(cp.run(spark, base))
    assert out and not set(out) & {*range(60, 120), 200, 201, 202}
