"""Search, classifiers and token counts on small made-up rows with odd cases."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from riskframe.llm import quality, token_counts, toxicity, vector_search
from riskframe.llm.word_arrays import ALPHANUMERIC, cut_unspaced, split_words


def test_top_matches(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK", 64)
    monkeypatch.setattr(vector_search, "QUERIES", 4)
    r = np.random.default_rng(1)
    values = [[float(x) for x in row] for row in r.integers(-3, 4, (150, 6)) / 4]
    rows = [(k, v, "x") for k, v in enumerate(values)]
    rows += [(200, None, "x"), (201, [1.0, None, 0.0, 0.0, 0.0, 0.0], "x"), (202, [float("nan")] * 6, "x"), (203, [1.0], "x"), (210, [], "x")]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string").repartition(4)
    whole = np.floor(256 * np.array(values)).astype(int)
    expected = []
    for q in range(0, 150, 10):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(150), -scores)) if i != q][:5]
        expected += [(q, k + 1, int(i), int(scores[i])) for k, i in enumerate(best)]
    found = vector_search.top_matches(vectors, F.col("vec_id") % 10 == 0).collect()
    assert sorted(map(tuple, found)) == expected
    assert vector_search.top_matches(vectors.limit(0), F.lit(True)).count() == 0


def test_copied_queries_are_not_broadcast(spark):
    vectors = spark.range(3000).select(F.col("id").alias("vec_id"), F.array(F.sin("id"), F.cos("id")).alias("embedding"))
    found = vector_search.top_matches(vectors, F.col("vec_id") % 3 == 0)
    assert len(found.collect()) == 5000
    assert "BroadcastHashJoin" not in found._jdf.queryExecution().executedPlan().toString()


def labelled(spark, mark: str, n: int = 400):
    """Invented texts; every fourth one holds ``mark``, and its label is 1."""
    r = random.Random(3)
    text = lambda k: " ".join([r.choice(["sun", "moon", "tree", "lake", "road"]) + r.choice("abcdefg") for _ in range(30)] + [mark] * (k % 4 == 0))
    rows = [(k, text(k), None if k % 9 == 0 else 100) for k in range(n)] + [(n, None, None), (n + 1, "", -5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    labels = docs.where("doc_id % 2 = 0").select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("label"))
    return docs, labels


def test_quality_learns_words(spark):
    docs, labels = labelled(spark, "excellent")
    machine = quality.fit_quality(docs, labels)
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, machine, ["doc_id"]).collect()}
    assert len(scores) == 402 and all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[k] > 0.5) == (k % 4 == 0) for k in range(1, 400)]) > 0.95
    unlearned = quality.fit_quality(docs, labels.limit(0))
    assert quality.score_quality(docs.limit(0), unlearned, ["doc_id"]).count() == 0


def test_pair_scores_equal_their_definition():
    r = np.random.default_rng(0)
    machine = quality.FactorisationMachine(r.normal(size=7), r.normal(size=(7, 3)))
    x = r.normal(size=(4, 7))
    pairs = [sum(row[i] * row[j] * machine.factors[i] @ machine.factors[j] for i in range(7) for j in range(i)) for row in x]
    assert np.allclose(machine.raw(x), x @ machine.weights + pairs)


def test_toxicity_finds_passages(spark):
    docs, labels = labelled(spark, "vile wretch")
    model = toxicity.fit_toxicity(docs, labels)
    rows = {r.doc_id: r for r in toxicity.find_toxic_passages(docs, model).collect()}
    assert all((rows[k].score > 0.5) == (k % 4 == 0) for k in range(400))
    assert [(p.first_word, p.last_word) for p in rows[4].passages] == [(30, 31)]
    assert rows[400].passages == [] and rows[400].score < 0.5 and rows[401].n_words == 0


def test_toxicity_reads_whole_words_and_unspaced_script(spark):
    """Made-up texts: clean and toxic ones differ only in a word's ending, or far inside unspaced script."""
    r = random.Random(8)
    signs = lambda n: "".join(r.choice("天地人山水火木金土日月星") for _ in range(n))
    spaced = lambda k: " ".join([r.choice(["sun", "moon", "tree"]) for _ in range(20)] + ["worthless" if k % 4 == 0 else "worth"])
    unspaced = lambda k: signs(20) + ("坏蛋" if k % 4 == 0 else "好友") + "。" + signs(9)
    for text in (spaced, unspaced):
        docs = spark.createDataFrame([(k, text(k)) for k in range(400)], "doc_id long, text string")
        labels = docs.where("doc_id % 2 = 0").select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("label"))
        rows = toxicity.find_toxic_passages(docs, toxicity.fit_toxicity(docs, labels)).collect()
        assert all((row.score > 0.5) == (row.doc_id % 4 == 0) for row in rows)


def test_unspaced_script_is_cut():
    texts = pa.array(["ab天地人c 山", None, "水。火", "é naïve", "x𠀀𠀁", "–"])
    for pairs, expected in (
        (False, [["ab", "天", "地", "人", "c", "山"], [], ["水", "火"], ["é", "naïve"], ["x", "𠀀", "𠀁"], ["–"]]),
        (True, [["ab", "天地", "地人", "c", "山"], [], ["水", "火"], ["é", "naïve"], ["x", "𠀀𠀁"], ["–"]]),
    ):
        words = cut_unspaced(split_words(texts, ALPHANUMERIC), pairs)
        found = [words.data[a:b].tobytes().decode() for a, b in zip(words.starts, words.ends)]
        assert [found[a:b] for a, b in zip(words.firsts, words.firsts[1:])] == expected


def test_segments_are_maximal():
    """Every segment found must be the best of the words between its neighbours, by brute force."""
    r = random.Random(4)
    for _ in range(200):
        gains = [r.choice([-2.0, -1.0, 1.0, 3.0]) for _ in range(12)]
        sums = np.concatenate([[0], np.cumsum(gains)])
        places = np.array([k for k, g in enumerate(gains) if g > 0], dtype=int)
        found = toxicity.best_segments(places, np.array([gains[k] for k in places]), sums[places])

        def split(a, b):
            options = [(sums[j] - sums[i], i - j, i, j) for i in range(a, b) for j in range(i + 1, b + 1)]
            score, _, i, j = max(options, default=(0, 0, 0, 0))
            return [] if score <= 0 else [*split(a, i), (i, j - 1, score), *split(j, b)]

        assert sum(s for *_, s in found) == sum(s for *_, s in split(0, 12))
        assert max((s for *_, s in found), default=0) == max((s for *_, s in split(0, 12)), default=0)


def test_edited_counts_equal_full_counts(spark):
    r = random.Random(6)
    tokens = token_counts.encoding(token_counts.default_ranks())
    pieces = ["", " ", "'", "s", " a", "\n\n", "é 12", " some words" * 80, None]
    rows = []
    for k in range(40):
        text = "".join(r.choice(["it's", " word", "  ", "\n", " 12", ".", " naïve"]) for _ in range(r.choice([0, 5, 900])))
        edits = [(r.randint(-2, len(text) + 5), r.choice([0, 1, 30, 2000]), r.choice(pieces)) for _ in range(4)]
        rows.append((k, text, [*edits, (None, 1, "x"), None]))
    rows.append((99, None, None))
    docs = spark.createDataFrame(rows, f"doc_id long, text string, edits {token_counts.EDITS}")
    for row in token_counts.recount_edited(token_counts.count_tokens(docs)).collect():
        _, text, edits = next(x for x in rows if x[0] == row.doc_id)
        text = text or ""
        for start, removed, inserted in [e for e in edits or [] if e and e[0] is not None]:
            start = min(max(start, 0), len(text))
            text = text[:start] + (inserted or "") + text[start + removed :]
        assert row.text == text and row.n_tokens == len(tokens.encode_ordinary(text))
