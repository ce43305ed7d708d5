"""What text filters remove in every order, against a document-by-document count on made-up texts."""

import itertools
import random
import re

from pyspark.sql import functions as F

from riskframe.llm import filter_audit


def brute_audit(docs, labels):
    ids, failed, parts = [], {}, {}
    for doc_id, text, lang, _ in docs:
        text = text or ""
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
        failed[doc_id] = {
            letter for letter, fails in {
                "A": len(words) < 100,
                "B": 100 * len(set(words)) < 80 * len(words),
                "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
                "D": bool(re.search("[#$%&*|]", text)),
                "E": any((t or "") == text and i < doc_id for i, t, *_ in docs),
            }.items() if fails
        }
        parts.setdefault(lang or "", []).append(doc_id)
    marks = {i: (q == 1, t == 1) for i, q, t in labels}
    out = {}
    for part, ids in parts.items():
        orders = ["".join(p) for p in itertools.permutations("ABCDE")]
        removed = lambda order, k: [i for i in ids if order[k] in failed[i] and not failed[i] & set(order[:k])]
        shapley = {f: sum(len(removed(o, o.index(f))) for o in orders) for f in "ABCDE"}
        for order in orders:
            for k, f in enumerate(order):
                gone = removed(order, k)
                out[part, order, k + 1] = (
                    sum(not failed[i] & set(order[: k + 1]) for i in ids), len(gone),
                    sum(f in failed[i] for i in ids) - len(gone), sum(failed[i] == {f} for i in ids),
                    sum(marks.get(i, (0, 0))[0] for i in gone), sum(marks.get(i, (0, 0))[1] for i in gone), shapley[f],
                )
    return out


def test_every_order_equals_brute_force(spark):
    r = random.Random(1)
    docs = []
    for k in range(90):
        words = [r.choice(["sun", "Moon", "LAKE", "é", "x#"][: r.choice([2, 3, 5])]) + str(r.randint(0, r.choice([5, 5000]))) for _ in range(r.choice([3, 99, 100, 180]))]
        text = r.choice([" ", "\n", "\t  "]).join(words)
        docs.append((k, r.choice([text, text, docs[k // 2][1] if k else None, None, ""]), r.choice(["en", "de", None]), "x"))
    labels = [(k, r.choice([0, 1, None]), r.choice([0, 1])) for k in range(0, 90, 2)] + [(500, 1, 1)]
    documents = spark.createDataFrame(docs, "doc_id long, text string, lang string, part string").repartition(4)
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    cells = filter_audit.document_masks(documents, marks, filter_audit.text_filters(F.col("text")), "E")
    found = filter_audit.audit_orders(cells, "ABCDE").collect()
    assert {tuple(row[:3]): tuple(row[3:]) for row in found} == brute_audit(docs, labels) and len(found) == 3 * 600


def test_no_documents_no_rows(spark):
    documents = spark.createDataFrame([], "doc_id long, text string, lang string")
    marks = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    cells = filter_audit.document_masks(documents, marks, filter_audit.text_filters(F.col("text")), "E")
    assert filter_audit.audit_orders(cells, "ABCDE").count() == 0
