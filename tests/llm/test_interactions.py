from __future__ import annotations

import re
from itertools import permutations

from made_texts import prose

from quiver.llm import interactions


def failed(rows, row):
    text = row["text"] or ""
    words = re.findall("[^\x20\x09-\x0D]+", text)
    copy = any((r["text"] or "") == text and None not in (r["doc_id"], row["doc_id"]) and r["doc_id"] < row["doc_id"] for r in rows)
    tests = (len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), re.search("[#$%&*|]", text), copy)
    return {f for f, bad in zip("ABCDE", tests) if bad}


def by_hand(rows, labels):
    out, removed = {}, {}
    for part in {r["source"] or "" for r in rows}:
        docs = [(failed(rows, r), *labels.get(r["doc_id"], (0, 0))) for r in rows if (r["source"] or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = docs
            for step, f in enumerate(order, 1):
                gone = [d for d in left if f in d[0]]
                left = [d for d in left if f not in d[0]]
                removed[part, f] = removed.get((part, f), 0) + len(gone)
                out[part, order, step] = [len(left), len(gone), sum(f in d[0] for d in docs) - len(gone), sum(d[0] == {f} for d in docs),
                                          sum(d[1] == 1 for d in gone), sum(d[2] == 1 for d in gone)]
    return {k: (*v, removed[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def test_every_order_matches_filtering_one_by_one(spark, scratch, make_docs):
    long = [prose(i, 230) for i in range(6)]
    texts = [*long, long[0], long[1].upper(), long[1].upper(), " ".join(["again"] * 300), "a " * 300 + "#", "short | text", *["a copy of many"] * 40,
             long[2] + " $", "\n" + long[3] + "\t", "XY" + "z" * 98, "XYZ" + "z" * 97, prose(9, 200), prose(9, 199)]
    docs = make_docs(texts)
    docs = docs.withColumn("source", interactions.F.expr("if(doc_id % 3 = 0, 'other', source)")).withColumn("failed", docs.lang).withColumn("n", docs.lang)
    marks = [(i, i % 2, int(i % 5 == 0)) for i in range(0, 60, 2)] + [(4, 1, 0), (900, 1, 1), (7, None, None)]
    labels = spark.createDataFrame(marks, "doc_id long, quality int, toxic int")
    docs.write.parquet(f"{scratch}/documents.parquet")
    labels.write.parquet(f"{scratch}/labels.parquet")
    best = {}
    for i, quality, toxic in marks:
        old = best.get(i, (0, 0))
        best[i] = max(old[0], quality or 0), max(old[1], toxic or 0)
    rows = interactions.filter_audit(spark, scratch).collect()
    got = {(r["part"], r["filter_order"], r["step"]): tuple(r)[3:] for r in rows}
    assert len(rows) == len(got) and got == by_hand(docs.collect(), best)
    assert interactions.filter_orders(interactions.failure_combinations(docs.limit(0), labels)).count() == 0
