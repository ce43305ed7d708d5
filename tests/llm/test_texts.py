"""Operators on texts against plain Python on small made-up documents with odd rows."""

import random
import re

import pytest

from riskframe.llm import licenses, near_copies, repeated_passages, shards, source_mix
from riskframe.llm.benchmark_leaks import find_leaks

DOCS = "doc_id long, text string, source string, id long, size string, copies int"


def corpus(seed: int = 5) -> list[tuple]:
    """Invented documents: near and exact copies, shared passages, repeated lines, nulls, blanks, long words."""
    r = random.Random(seed)
    word = lambda: "".join(r.choice("abcdeé") for _ in range(r.randint(1, 4)))
    texts = [" ".join(word() for _ in range(r.randint(1, 90))) for _ in range(60)]
    shared = " ".join(word() for _ in range(30))
    for k in range(12):
        words = texts[k].split()
        words[r.randrange(len(words))] = "changed"
        texts.append(" ".join(words).upper() if k % 3 == 0 else "\n".join(words))
    texts += [f"{texts[k]} {shared} {texts[k + 1]}" for k in range(20, 26)] + texts[:5] + ["x y z " * 40] * 3
    texts += [None, "", " \t\n", "one", "One", "q" * 5000, shared]
    return [(3 * k + 1, t, r.choice(["a", "b", None, "c"]), k, "x", 9) for k, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), DOCS).repartition(5)


def shingles(text, size):
    words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "").encode().split()
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if len(words) >= size else {tuple(words)} - {()}


def test_near_copies(docs):
    sets = {row[0]: shingles(row[1], 4) for row in corpus()}
    root = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if j < i and sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                low, high = sorted((root[i], root[j]))
                root = {k: low if v == high else v for k, v in root.items()}
    found = near_copies.near_copies(docs, words=4).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in found} == {
        (i, len(s), root[i], root[i] == i) for i, s in sets.items()
    }


def test_large_near_copy_group_is_tiled(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "TILE", 8)
    base = [f"w{k}" for k in range(80)]
    rows = [(k, " ".join([*base[: k % 79], f"new{k}", *base[k % 79 + 1 :]])) for k in range(60)]
    found = near_copies.near_copies(spark.createDataFrame(rows, "doc_id long, text string"), words=3).collect()
    assert {r.component_id for r in found} == {0} and sum(r.kept for r in found) == 1


def test_repeated_passages(docs, monkeypatch):
    monkeypatch.setattr(repeated_passages, "GROUP_BYTES", 2000)
    seen, expected = set(), {}
    for i, text, *_ in corpus():
        words = (text or "").encode().split()
        keep = [True] * len(words)
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            if window in seen:
                keep[k : k + 20] = [False] * 20
            seen.add(window)
        expected[i] = (len(words), keep.count(False), b" ".join(w for w, k in zip(words, keep) if k).decode())
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in repeated_passages.remove_repeats(docs).collect()}
    assert found == expected and any(n for _, n, _ in expected.values())


def test_shards_are_contiguous_and_even(docs):
    rows = sorted(shards.assign_shards(docs, 4).collect(), key=lambda r: r.doc_id)
    assert [r.size for r in rows] == [len((t or "").encode()) + 1 for _, t, *_ in corpus()]
    assert [r.shard for r in rows] == sorted(r.shard for r in rows)
    for s in range(4):
        part = [r for r in rows if r.shard == s]
        assert [r.slot for r in part] == list(range(len(part)))
        assert abs(sum(r.size for r in part) - sum(r.size for r in rows) / 4) <= max(r.size for r in rows)


def test_source_mix_keeps_targets(docs):
    rows = source_mix.mix_sources(docs).collect()
    sizes = {i: len((t or "").encode().split()) for i, t, *_ in corpus()}
    source = {i: s for i, _, s, *_ in corpus()}
    assert {r.doc_id: r.size for r in rows} == sizes and all(0 <= r.copies <= 3 for r in rows)
    weights, total = {"a": 5, "b": 2, "c": 1, None: 5}, sum(sizes.values())
    for name, weight in weights.items():
        part = [r for r in rows if source[r.doc_id] == name]
        own = sum(r.size for r in part)
        if all(3 * sum(sizes[i] for i in sizes if source[i] == s) >= total * w / 13 for s, w in weights.items()):
            assert part[0].target == pytest.approx(total * weight / 13)
        assert part[0].source_size == own and part[0].target <= 3 * own + 1e-6
        assert abs(sum(r.size * r.copies for r in part) - part[0].target) <= max(r.size for r in part)
    assert sorted(rows) == sorted(source_mix.mix_sources(docs.repartition(2)).collect())


def test_targets_stop_at_three_times_a_source(spark):
    rows = [(k, "w " * 10, "a" if k == 0 else "b") for k in range(20)]
    mixed = source_mix.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {(r.source_size, round(r.target, 6)) for r in mixed} == {(10, 30.0), (190, 170.0)}


def test_licenses(spark):
    rows = [
        (1, "Use it under the MIT License, please. Under the  MIT license!"), (2, "Apache License, Version 2.0 and CC-BY-NC"),
        (3, "licensed under the GNU General Public License v3"), (4, "mit der Lizenz"), (5, None), (6, ""),
        (7, "SPDX-License-Identifier: MPL-2.0"), (8, "All rights reserved."),
    ]
    found = {r.doc_id: r for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    certain = lambda i: [(d.label, d.first_word) for d in found[i].detections if d.certain]
    assert certain(1) == [("mit", 2), ("mit", 7)] and certain(2) == [("apache-2", 0), ("cc-by-nc", 6)]
    assert {d.label for d in found[3].detections} == {"gpl-3"} and {d.label for d in found[7].detections} == {"mpl-2"}
    assert {d.label for d in found[8].detections} == {"proprietary"}
    assert found[4].detections == found[5].detections == found[6].detections == [] and found[5].n_words == 0
    assert len(licenses.build_rules()) > 200


def test_license_texts_without_a_name():
    rules = licenses.build_rules()
    labels = lambda text: {d["label"] for d in licenses.detect(re.findall("[a-z0-9]+", text.lower()), rules)}
    forms = """Copyright (c) 2001 A. Writer. All rights reserved. Redistribution and use in source and binary forms, with or without
        modification, are permitted provided that the following conditions are met: 1. Redistributions of source code must retain the
        above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce
        the above copyright notice in the documentation and/or other materials provided with the distribution. """
    advert = "3. All advertising materials mentioning features or use of this software must display this acknowledgement. "
    names = "Neither the name of the author nor the names of contributors may be used to endorse or promote products derived from this software. "
    end = "THIS SOFTWARE IS PROVIDED BY THE AUTHOR AS IS."
    gnu = "you can redistribute it under the terms of the GNU {} as published by the Free Software Foundation; either version {} of the License"
    for text, label in [
        (forms[:140], "bsd"), (forms + end, "bsd-2-clause"), (forms + names + end, "bsd-3-clause"), (forms + advert + names + end, "bsd-4-clause"),
        ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files", "mit"),
        ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided", "isc"),
        ("you may not use this file except in compliance with the License.", "apache-2"),
        (gnu.format("General Public License", 2), "gpl-2"), (gnu.format("Lesser General Public License", "2.1"), "lgpl-2"),
        (gnu.format("Affero General Public License", 3), "agpl-3"),
        ("This is free and unencumbered software released into the public domain.", "unlicense"),
        ("Altered source versions must be plainly marked as such", "zlib"),
        ("Expat license", "mit"), ("Internet Systems Consortium license", "isc"), ("conditions of the GPL", "gpl"), ("released under GPL2", "gpl-2"),
        ("All rights reserved.", "proprietary"),
    ]:
        assert labels(text) == {label}, text


def test_benchmark_leaks(spark, docs):
    r = random.Random(2)
    items = [(k, " ".join("".join(r.choice("klmnop") for _ in range(4)) for _ in range(20 + k))) for k in range(9)]
    planted = [(900, f"before {items[3][1]} after"), (901, items[5][1].upper().replace(" ", ", ")), (902, items[4][1][:40]), (903, None)]
    texts = docs.select("doc_id", "text").union(spark.createDataFrame(planted, "doc_id long, text string"))
    benchmark = spark.createDataFrame([*items, (50, None), (51, "too short"), (None, "x " * 20)], "item_id long, text string")
    assert sorted((m.doc_id, m.item_id) for m in find_leaks(texts, benchmark).collect()) == [(900, 3), (901, 5)]
    assert find_leaks(texts, benchmark.limit(0)).count() == 0


def test_short_and_unspaced_benchmark_items(spark):
    items = [(1, "Capital of Peru? Lima"), (2, "水の沸点は何度ですか。百度です"), (3, "two words"), (4, "capital of peru lima"), (5, "山"), (6, "?!")]
    docs = [(1, "The capital of Peru: Lima."), (2, "capital of Peru"), (3, "問題。水の沸点は何度ですか。百度です。次"), (4, "ends with two"),
            (5, "words two, words; two words"), (6, None), (7, "火山")]
    found = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((m.doc_id, m.item_id) for m in found.collect()) == [(1, 1), (1, 4), (3, 2), (5, 3), (7, 5)]


def test_empty_tables(spark, docs):
    none = docs.where("doc_id < 0")
    assert near_copies.near_copies(none).count() == 0
    assert repeated_passages.remove_repeats(none).count() == 0
    assert shards.assign_shards(none).count() == 0
    assert source_mix.mix_sources(none).count() == 0
    assert licenses.scan_licenses(none).count() == 0
