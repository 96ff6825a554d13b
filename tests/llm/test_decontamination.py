"""Decontamination against a brute-force search for every window."""

from __future__ import annotations

import hashlib
import re

from grantflow.llm.decontamination import contamination, without_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def brute_force(docs, items):
    out = {}
    for doc_id, text in docs:
        doc, hit, found = words(text), set(), set()
        for item_id, item in items:
            w = words(item)
            size = min(13, len(w))
            for a in range(len(w) - size + 1) if w else []:
                for i in range(len(doc) - size + 1):
                    if doc[i:i + size] == w[a:a + size]:
                        hit.update(range(i, i + size))
                        if item_id is not None:
                            found.add(str(item_id))
        names = ",".join(sorted(found))
        out[doc_id] = (len(doc), len(hit), len(found), hashlib.sha256(names.encode()).hexdigest(),
                       bool(hit) and 20 * len(hit) >= len(doc))
    return out


def test_matches_brute_force(spark, prose):
    items = [(1, prose(30, 1)), (2, prose(13, 2)), (10, "Short item HERE!"), (3, None), (4, ""), (5, prose(30, 1)),
             (6, prose(40, 3)), (7, "one"), (None, prose(20, 4)), (8, "again " * 20)]
    leak = prose(30, 1)
    docs = [(0, leak), (1, prose(400, 9) + " " + " ".join(leak.split()[4:17]) + " " + prose(50, 10)),
            (2, prose(50, 11) + " " + " ".join(leak.split()[4:16]) + " " + prose(5, 12)), (3, None), (4, " \n "),
            (5, "a short, ITEM here; short item here"), (6, prose(20, 4) + "\n" + prose(13, 2).upper()), (7, "One one ONE"),
            (8, "again " * 15 + "x"), (9, "again " * 12), (10, prose(3000, 13) + " " + prose(40, 3)), (11, leak), (12, "é one")]
    got = contamination(spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, key string"),
                        spark.createDataFrame([(i, t, 0) for i, t in items], "item_id long, text string, doc_id int"))
    assert {r["doc_id"]: tuple(r)[1:] for r in got.collect()} == brute_force(docs, items)


def test_filter_keeps_clean_rows_and_columns(spark, prose):
    docs = spark.createDataFrame([(1, prose(30, 1), "a"), (2, prose(30, 2), None), (None, "x", "b"), (3, None, "c")],
                                 "doc_id long, text string, size string")
    items = spark.createDataFrame([(1, prose(30, 1))], "item_id long, text string")
    assert sorted(r["size"] or "" for r in without_contaminated(docs, items).collect()) == ["", "b", "c"]
    assert without_contaminated(docs, items.limit(0)).count() == 4
    assert contamination(docs.limit(0), items).count() == 0
