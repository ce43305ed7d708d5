"""License statements in documents, by ordered signature rules.

A rule is a pattern over lower-case words with a label, a rank and the words it cannot do without.
A document is searched only if it holds such words, and only by the rules whose words it has.  Where
detections overlap, one that lies inside another of equal or higher rank is dropped.
Names are found by how texts state them, and license texts without a name by their characteristic sentences.
A few exact phrases are certain marks of a license; their places are always reported.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.word_arrays import ALPHANUMERIC, split_words, text_blocks

#: Phrases that settle a label by themselves.
CERTAIN = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Label, a word the name always has, how texts write the name, and its short identifier in words.
LICENSES = [
    ("mit", "mit|expat", "(?:the )?(?:mit|expat)(?: x11)?", "mit"),
    ("apache-1", "apache", "apache(?: software)?(?: license)?(?: version)? 1(?: [01])?", "apache 1 [01]"),
    ("apache-2", "apache|apache2|apachev2", "apache(?: software)?(?: license)?(?: version| v)? ?v?2(?: 0)?", "apache 2 0"),
    ("bsd-2-clause", "bsd", "(?:simplified|freebsd|2 clause|two clause) bsd|bsd 2 clause", "bsd 2 clause"),
    ("bsd-3-clause", "bsd", "(?:new|modified|revised|3 clause|three clause) bsd|bsd 3 clause", "bsd 3 clause"),
    ("bsd-4-clause", "bsd", "(?:original|4 clause|four clause) bsd|bsd 4 clause", "bsd 4 clause"),
    ("bsd", "bsd", "bsd(?: style)?", "bsd"),
    ("isc", "isc|consortium", "isc|internet systems consortium", "isc"),
    ("gpl-2", "general|gpl|gpl2|gplv2", "(?:gnu )?(?:general public license|gpl)(?: version| v)? ?v?2(?: 0)?|gplv2", "gpl 2 0(?: only| or later)?"),
    ("gpl-3", "general|gpl|gpl3|gplv3", "(?:gnu )?(?:general public license|gpl)(?: version| v)? ?v?3(?: 0)?|gplv3", "gpl 3 0(?: only| or later)?"),
    ("gpl", "general|gpl", "(?:gnu )?(?:general public license|gpl)", "gpl"),
    ("lgpl-2", "lesser|library|lgpl|lgpl2|lgplv2", "(?:gnu )?(?:(?:lesser|library) general public license|lgpl)(?: version| v)? ?v?2(?: [01])?|lgplv2", "lgpl 2 [01](?: only| or later)?"),
    ("lgpl-3", "lesser|lgpl|lgpl3|lgplv3", "(?:gnu )?(?:lesser general public license|lgpl)(?: version| v)? ?v?3(?: 0)?|lgplv3", "lgpl 3 0(?: only| or later)?"),
    ("lgpl", "lesser|library|lgpl", "(?:gnu )?(?:(?:lesser|library) general public license|lgpl)", "lgpl"),
    ("agpl-3", "affero|agpl|agpl3|agplv3", "(?:gnu )?(?:affero general public license|agpl)(?:(?: version| v)? ?v?3(?: 0)?)?|agplv3", "agpl 3 0(?: only| or later)?"),
    ("gfdl", "documentation|gfdl", "(?:gnu )?free documentation license|gfdl", "gfdl 1 [123]"),
    ("mpl-1", "mozilla|mpl|mpl1", "(?:mozilla public license|mpl)(?: version| v)? ?1(?: [01])?", "mpl 1 [01]"),
    ("mpl-2", "mozilla|mpl|mpl2", "(?:mozilla public license|mpl)(?: version| v)? ?2(?: 0)?", "mpl 2 0"),
    ("epl-1", "eclipse|epl|epl1", "(?:eclipse public license|epl)(?: version| v)? ?1(?: 0)?", "epl 1 0"),
    ("epl-2", "eclipse|epl|epl2", "(?:eclipse public license|epl)(?: version| v)? ?2(?: 0)?", "epl 2 0"),
    ("cddl", "development|cddl", "common development and distribution license|cddl", "cddl 1 [01]"),
    ("cpl", "common|cpl", "common public license|cpl", "cpl 1 0"),
    ("artistic", "artistic", "(?:perl )?artistic(?: license)?(?: 2 0)?", "artistic [12] 0"),
    ("zlib", "zlib", "zlib(?: libpng)?", "zlib"),
    ("boost", "boost|bsl", "boost software(?: license)?", "bsl 1 0"),
    ("unlicense", "unlicense", "unlicense", "unlicense"),
    ("wtfpl", "wtfpl", "wtfpl", "wtfpl"),
    ("python", "python|psf", "(?:python software foundation|psf)", "(?:psf|python) 2 0"),
    ("postgresql", "postgresql", "postgresql", "postgresql"),
    ("openssl", "openssl", "openssl", "openssl"),
    ("ncsa", "ncsa", "(?:university of illinois )?ncsa(?: open source)?", "ncsa"),
    ("ofl", "font|ofl", "(?:sil )?open font license|ofl", "ofl 1 1"),
    ("eupl", "eupl|union", "european union public licen[sc]e|eupl", "eupl 1 [12]"),
    ("odbl", "database|odbl", "open database license|odbl", "odbl 1 0"),
    ("pddl", "dedication|pddl", "public domain dedication and license|pddl", "pddl 1 0"),
    ("cc0", "cc0|zero", "cc0|creative commons zero", "cc0 1 0"),
    ("cc-by", "cc|commons", "(?:cc|creative commons) (?:by|attribution)", "cc by [1234] [05]"),
    ("cc-by-sa", "cc|commons", "(?:cc|creative commons) (?:by|attribution) (?:sa|share ?alike)", "cc by sa [1234] [05]"),
    ("cc-by-nd", "cc|commons", "(?:cc|creative commons) (?:by|attribution) (?:nd|no ?deriv(?:ative)?s)", "cc by nd [1234] [05]"),
    ("cc-by-nc", "cc|commons", "(?:cc|creative commons) (?:by|attribution) (?:nc|non ?commercial)", "cc by nc [1234] [05]"),
    ("cc-by-nc-sa", "cc|commons", "(?:cc|creative commons) (?:by|attribution) (?:nc|non ?commercial) (?:sa|share ?alike)", "cc by nc sa [1234] [05]"),
    ("cc-by-nc-nd", "cc|commons", "(?:cc|creative commons) (?:by|attribution) (?:nc|non ?commercial) (?:nd|no ?deriv(?:ative)?s)", "cc by nc nd [1234] [05]"),
]

#: How a statement is phrased around a name: rank, confidence, a word it needs, and the pattern.
PHRASINGS = [
    (5, 1.0, "spdx", "spdx licen[sc]e identifier {short}"),
    (4, 0.95, "licensed|licenced|released|distributed|available|published|provided", "(?:licen[sc]ed|released|distributed|available|published|provided) under (?:the )?(?:terms of )?(?:the )?(?:{name})(?: licen[sc]e)?"),
    (3, 0.9, "terms|conditions", "(?:terms|conditions) of (?:the )?(?:{name})(?: licen[sc]e)?"),
    (3, 0.85, "license|licence", "licen[sc]e (?:is |type )?(?:the )?(?:{name})"),
    (2, 0.8, "license|licence", "(?:{name}) licen[sc]e"),
    (2, 0.8, "copyright", "(?:{name}) copyright|copyright (?:\\w+ ){{0,6}}(?:{name})"),
]

#: Statements without a license's name.
UNNAMED = [
    ("public-domain", 3, 0.8, "domain", "(?:in|into|to) the public domain"),
    ("public-domain", 2, 0.6, "dedicated", "dedicated to the public"),
    ("proprietary", 3, 0.8, "reserved", "all rights reserved"),
    ("proprietary", 3, 0.8, "confidential", "(?:proprietary and confidential|confidential and proprietary)"),
    ("proprietary", 2, 0.6, "permission", "(?:no part|reproduction) (?:\\w+ ){0,12}without (?:prior |written )*permission"),
]


_GRANT = "permission is hereby granted free of charge to any person obtaining a copy of"
_FORMS = "redistribution and use in source and binary forms"
_ENDORSE = "endorse or promote products derived from"
_GNU = "under the terms of (?:version {v}(?: [^ ]+){{0,3}}? of )?the gnu {name}(?: [^ ]+){{0,3}}? as published by the free software foundation(?: [^ ]+){{0,2}}? version {v}"

#: Sentences of the license texts and of the notices they ask for: label, rank, a word they always have, and the
#: pattern.  A text that holds another license's sentence ranks higher and spans it.
TEXTS = [
    ("mit", 6, "obtaining", f"{_GRANT} this software and associated documentation"),
    ("ncsa", 7, "obtaining", f"{_GRANT} this software and associated documentation(?: [^ ]+){{1,4}}? to deal with the software"),
    ("ofl", 6, "obtaining", f"{_GRANT} the font software"),
    ("boost", 6, "obtaining", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software"),
    ("isc", 6, "granted", "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted"),
    ("0bsd", 7, "granted", "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted the software is"),
    ("postgresql", 7, "granted", "permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted"),
    ("hpnd", 6, "granted", "permission to use copy modify (?:and )?distribute (?:and sell )?this software and its documentation for any purpose (?:and )?(?:without fee )?is hereby granted"),
    ("bsd", 6, "redistribution", _FORMS),
    ("bsd-2-clause", 7, "redistribution", f"{_FORMS}(?: (?!endorse|advertising)[^ ]+){{30,120}}? this software is provided by"),
    ("bsd-3-clause", 8, "redistribution", f"{_FORMS}(?: (?!advertising)[^ ]+){{30,200}}? {_ENDORSE}"),
    ("bsd-4-clause", 9, "redistribution", f"{_FORMS}(?: [^ ]+){{30,120}}? advertising materials(?: [^ ]+){{1,120}}? {_ENDORSE}"),
    ("apache-1", 10, "redistribution", f"{_FORMS}(?: [^ ]+){{30,160}}? developed by the apache (?:software foundation|group)(?: [^ ]+){{1,120}}? {_ENDORSE}"),
    ("openssl", 10, "redistribution", f"{_FORMS}(?: [^ ]+){{30,160}}? developed by the openssl project(?: [^ ]+){{1,120}}? {_ENDORSE}"),
    ("apache-2", 6, "compliance", "you may not use this file except in compliance with the license"),
    ("apache-2", 6, "contributor", "each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable"),
    *[
        (label, 6, "published", _GNU.format(name=name, v=version))
        for label, name, version in (
            ("gpl-2", "general public license", "2"), ("gpl-3", "general public license", "3"),
            ("lgpl-2", "(?:lesser|library) general public license", "2"), ("lgpl-3", "lesser general public license", "3"),
            ("agpl-3", "affero general public license", "3"),
        )
    ],
    ("gpl-2", 6, "applies", "this general public license applies to most of the free software foundation s software"),
    ("gpl-2", 6, "applies", "this license applies to any program or other work which contains a notice placed by the copyright holder saying it may be distributed under the terms of this general public license"),
    ("gpl-3", 6, "copyleft", "the gnu general public license is a free copyleft license"),
    ("agpl-3", 6, "copyleft", "the gnu affero general public license is a free copyleft license"),
    ("lgpl-2", 6, "applies", "the (?:lesser|library) general public license applies to some specially designated"),
    ("lgpl-3", 6, "incorporates", "this version of the gnu lesser general public license incorporates the terms and conditions of version 3 of the gnu general public license"),
    ("gfdl", 6, "document", "permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license"),
    ("mpl-1", 6, "contents", "the contents of this file are subject to the mozilla public license version 1(?: [01])?"),
    ("mpl-2", 6, "form", "this source code form is subject to the terms of the mozilla public license v(?:ersion)? 2(?: 0)?"),
    ("epl-1", 6, "accompanying", "the accompanying materials are made available under the terms of the eclipse public license v(?:ersion)? ?1(?: 0)?"),
    ("epl-2", 6, "accompanying", "the accompanying materials are made available under the terms of the eclipse public license v?(?:ersion)? ?2(?: 0)?"),
    ("cddl", 6, "contents", "the contents of this file are subject to the terms of the common development and distribution license"),
    ("cpl", 6, "accompanying", "the accompanying program is provided under the terms of this common public license"),
    ("artistic", 6, "semblance", "the copyright holder maintains some semblance of artistic control"),
    ("artistic", 6, "establishes", "this license establishes the terms under which a given free software package may be copied"),
    ("zlib", 6, "misrepresented", "the origin of this software must not be misrepresented"),
    ("zlib", 6, "altered", "altered source versions must be plainly marked as such"),
    ("unlicense", 6, "unencumbered", "this is free and unencumbered software(?: released into the public domain)?"),
    ("wtfpl", 6, "fuck", "you just do what the fuck you want to"),
    ("python", 6, "licensee", "psf (?:hereby grants licensee|is making python(?: [^ ]+){0,3}? available to licensee)"),
    ("cc0", 6, "affirmer", "affirmer hereby overtly fully permanently irrevocably and unconditionally waives"),
    ("cc0", 6, "deed", "the person who associated a work with this deed has dedicated the work to the public domain"),
    ("odbl", 6, "database", "is a license agreement intended to allow users to freely share modify and use this database"),
    ("pddl", 6, "document", "is a document intended to allow you to freely share modify and use this work for any purpose"),
    *[
        (label, 6, "commons", f"bound by the terms and conditions of this creative commons attribution{name} [1234] [05]")
        for label, name in (
            ("cc-by", ""), ("cc-by-sa", " share ?alike"), ("cc-by-nd", " no ?derivatives"), ("cc-by-nc", " non ?commercial"),
            ("cc-by-nc-sa", " non ?commercial share ?alike"), ("cc-by-nc-nd", " non ?commercial no ?derivatives"),
        )
    ],
]
#: A license text often follows this line, which then reserves nothing.
_RESERVED = "(?:all rights reserved (?:[^ ]+ ){0,12}?)?"


@dataclass(frozen=True)
class Rule:
    label: str
    rank: int
    confidence: float
    needs: tuple[frozenset[str], ...]
    pattern: re.Pattern


def build_rules() -> list[Rule]:
    """Every phrasing of every license, the sentences of license texts, and the unnamed statements; highest rank first."""
    rules = [
        Rule(label, rank, sure, (frozenset(word.split("|")), frozenset(needs.split("|"))),
             re.compile(r"\b(?:" + phrase.format(name=name, short=short) + r")\b"))
        for label, word, name, short in LICENSES
        for rank, sure, needs, phrase in PHRASINGS
    ]
    rules += [
        Rule(label, rank, sure, (frozenset(needs.split("|")),), re.compile(rf"\b{phrase}\b"))
        for label, rank, sure, needs, phrase in UNNAMED
    ]
    rules += [
        Rule(label, rank, 0.95, (frozenset([word]),), re.compile(rf"\b{_RESERVED}{sentence}\b")) for label, rank, word, sentence in TEXTS
    ]
    return sorted(rules, key=lambda r: -r.rank)


def detect(words: list[str], rules: list[Rule]) -> list[dict]:
    """Detections in a text of lower-case words: certain phrases first, then what the rules leave standing."""
    text, has = " ".join(words), set(words)
    starts = np.cumsum([0] + [len(w) + 1 for w in words])
    place = lambda at: int(np.searchsorted(starts, at, side="right")) - 1
    found = []
    padded = f" {text} "
    for phrase, label in CERTAIN.items():
        at = padded.find(f" {phrase} ")
        while at >= 0:
            found.append({"label": label, "first_word": place(at), "last_word": place(at) + phrase.count(" "), "confidence": 1.0, "certain": True})
            at = padded.find(f" {phrase} ", at + 1)
    hits = [
        (rule.rank, *match.span(), rule)
        for rule in rules
        if all(not has.isdisjoint(words_) for words_ in rule.needs)
        for match in rule.pattern.finditer(text)
    ]
    standing: list[tuple] = []
    for rank, low, high, rule in sorted(hits, key=lambda h: (-h[0], h[1] - h[2], h[1], h[3].label)):
        if not any(a <= low and high <= b for _, a, b, _ in standing):
            standing.append((rank, low, high, rule))
    for _, low, high, rule in sorted(standing, key=lambda h: h[1:3]):
        found.append({"label": rule.label, "first_word": place(low), "last_word": place(high - 1), "confidence": rule.confidence, "certain": False})
    return found


def telling_words(rules: list[Rule]) -> set[str]:
    """Words of which every detection holds at least one: a text without them needs no search."""
    return set().union(*(r.needs[-1] for r in rules), (max(phrase.split(), key=len) for phrase in CERTAIN))


_DETECTIONS = pa.list_(pa.struct([
    ("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("confidence", pa.float64()), ("certain", pa.bool_()),
]))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rules = build_rules()
    marks = split_words(pa.array([" ".join(sorted(telling_words(rules)))])).hashes()
    for block in text_blocks(batches, "text"):
        words = split_words(block.column("text"), ALPHANUMERIC, lower=True)
        hits = np.unique(words.text_of()[np.isin(words.hashes(), marks)])
        found = [[] for _ in range(block.num_rows)]
        for text in hits.tolist():
            i, j = words.firsts[text], words.firsts[text + 1]
            starts, ends = (words.starts[i:j] - words.starts[i]).tolist(), (words.ends[i:j] - words.starts[i]).tolist()
            raw = words.data[words.starts[i] : words.ends[j - 1]].tobytes()
            found[text] = detect([raw[a:b].decode() for a, b in zip(starts, ends)], rules)
        yield pa.RecordBatch.from_arrays(
            [block.column("doc_id"), pa.array(words.counts(), pa.int64()), pa.array(found, _DETECTIONS)], ["doc_id", "n_words", "detections"]
        )


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Per row ``doc_id``, ``n_words`` and ``detections``: label, first and last word, confidence, certain.

    Words are runs of digits, letters and characters beyond ASCII, with A–Z lower-cased.  Null and
    empty texts have no words and no detections.  Repeated rows are repeated; other columns are ignored.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _scan, "doc_id long, n_words long, "
        "detections array<struct<label:string,first_word:long,last_word:long,confidence:double,certain:boolean>>",
    )


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """License labels of every document, and where its certain phrases stand."""
    certain = F.filter("detections", lambda d: d["certain"])
    labels = lambda found: F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda d: d["label"]))), ",")
    starts = F.transform(certain, lambda d: d["first_word"])
    return scan_licenses(spark.read.parquet(f"{base_dir}/documents.parquet")).select(
        "doc_id", "n_words", F.size(certain).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(certain).alias("base_labels"), labels(F.col("detections")).alias("labels"),
        F.coalesce(F.array_max(F.transform("detections", lambda d: d["confidence"])), F.lit(0.0)).alias("score"),
    )
