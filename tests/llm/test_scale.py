"""Results that must not depend on a benchmark's size, on missing labels or on a text's length.  All texts are invented."""

import random
import time

import numpy as np
from pyspark.sql import functions as F

from riskframe.llm import benchmark_leaks, quality, token_counts, toxicity


def test_benchmark_in_parts_gives_the_same_scores(spark, monkeypatch):
    r = random.Random(12)
    words = [f"w{k}" for k in range(300)]
    items = [(k, " ".join(r.choice(words[: r.choice([20, 300])]) for _ in range(r.choice([3, 12, 40])))) for k in range(60)] + [(60, None), (61, "")]
    docs = []
    for k in range(80):
        own = (items[k % 60][1]).split()
        kept = [w if r.random() < 0.93 else "else" for w in own]
        docs.append((k, " ".join([r.choice(words) for _ in range(50)] + kept + [r.choice(words) for _ in range(r.choice([0, 90]))])))
    texts, benchmark = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    whole = {tuple(m) for m in benchmark_leaks.find_leaks(texts, benchmark).collect()}
    monkeypatch.setattr(benchmark_leaks, "INDEX_ITEMS", 9)
    assert {tuple(m) for m in benchmark_leaks.find_leaks(texts, benchmark).collect()} == whole
    assert len(whole) > 40 and any(score is None for _, _, score, *_ in whole)


def test_nothing_is_condemned_without_labels(spark):
    docs = spark.createDataFrame([(1, "some text", 9), (2, None, None), (3, "", 0)], "doc_id long, text string, n_chars long")
    none = spark.createDataFrame([(9, None), (None, 1)], "doc_id long, label int")
    good = quality.score_quality(docs, quality.fit_quality(docs, none), ["doc_id"]).collect()
    assert {row.score for row in good} == {0.5}
    for labels in (none, docs.select("doc_id", F.lit(0).alias("label"))):
        found = toxicity.find_toxic_passages(docs, toxicity.fit_toxicity(docs, labels)).collect()
        assert all(row.score < 0.5 for row in found) and len(found) == 3


def test_many_lone_toxic_words_take_linear_time():
    places = np.arange(0, 300_000, 3)
    gains = np.full(len(places), 1.0)
    began = time.perf_counter()
    found = toxicity.best_segments(places, gains, -np.arange(len(places), dtype=float))
    assert len(found) == len(places) and time.perf_counter() - began < 2
    rising = toxicity.best_segments(places, gains, np.arange(len(places), dtype=float) * 0.5)
    assert [(a, b) for a, b, _ in rising] == [(0, int(places[-1]))]


def test_edits_of_unspaced_text_encode_little():
    """Made-up text: Chinese sentences, numbers between commas, and words between apostrophes."""
    r = random.Random(2)
    tokens = token_counts.encoding(token_counts.default_ranks())
    signs = lambda n: "".join(r.choice("天地人山水火木金土日月星") for _ in range(n))
    for piece in (lambda: signs(r.randint(3, 30)) + r.choice("，。！"), lambda: f"{r.randint(0, 10**6)},", lambda: r.choice(["it's", "'s", "o'", "9th", "…x", "'re"])):
        text = "".join(piece() for _ in range(4000))
        tree = token_counts.TokenTree.of(text, tokens)
        for _ in range(30):
            start, removed, inserted = r.randrange(len(text)), r.choice([0, 1, 7, 600]), r.choice(["", "'", "s", "7", "山", " ", ", "])
            text, encoded = tree.edit(text, start, removed, inserted, tokens)
            assert encoded < 4000 and tree.sums[1, 1] == len(tokens.encode_ordinary(text))
