from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from made_texts import prose

from quiver.llm import neighbours, quality
from quiver.llm.text import find_words

COMMON = "the of and people often found small places where many things could change after some years with little notice".split()


def test_counts_of_a_text():
    texts = ["é b c d e\nx  #|\n\nx  #|\né b c d e f", None, "a " * 7, "\n\n"]
    got = quality.text_counts(find_words(pa.array(texts)))
    assert {k: v.tolist() for k, v in got.items()} == {
        "n_words": [15, 0, 7, 0], "word_chars": [17, 0, 7, 0], "n_symbols": [4, 0, 0, 0], "n_dup_lines": [1, 0, 0, 0], "n_repeat_words": [10, 0, 7, 0]}


def test_probabilities_add_up():
    codes, n = np.unique(np.random.default_rng(1).integers(0, 5, 4000) * 64**3 + np.random.default_rng(2).integers(0, 9, 4000) * 65, return_counts=True)
    p = np.exp(quality.kneser_ney(codes, n.astype(np.float32)).astype(np.float64)).reshape(-1, 64)
    assert np.allclose(p.sum(1), 1, atol=0.02)
    assert p.ravel()[codes[n.argmax()]] > 10 / 64


def test_odd_texts_leave_and_clean_ones_stay(make_docs):
    clean = [prose(i, 300) for i in range(150)]
    odd = [" ".join("".join(chr(97 + (ord(c) * 7 + i) % 26) + "%" for c in w) for w in prose(i, 300).split()) for i in range(6)]
    docs = make_docs(clean + odd + ["too short", "again and again it says so " * 30])
    kept = quality.keep_good(docs)
    ids = [r["doc_id"] for r in kept.collect()]
    assert kept.columns == docs.columns and not {*range(150, 158), 900, 901, 902, None} & set(ids)
    assert len(set(ids) & set(range(150))) >= 147
    assert quality.keep_good(docs.limit(0)).count() == 0


def test_neighbours_learn_held_out_labels(spark, data_root):
    folder = f"{data_root}/sf0.1"
    got = neighbours.quality_scores(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").filter("held_out").toPandas()
    assert len(got) > 500 and (got.predicted == got.quality).mean() > 0.97 and got.score.between(0, 1).all()


def test_neighbours_score_every_row(spark, make_docs):
    docs = make_docs([prose(i, 60) for i in range(8)] + ["# | " * 50] * 4)
    labels = spark.createDataFrame([(i, int(i < 8)) for i in range(12)] + [(3, None), (77, 1)], "doc_id long, quality int")
    got = neighbours.score(docs.withColumn("score", docs.lang), neighbours.fit(docs, labels)).toPandas()
    assert len(got) == docs.count() and got.score.notna().all() and "lang" in got
    assert got[got.doc_id.between(8, 11)].score.max() < got[got.doc_id < 8].score.min()


def test_neighbours_without_documents_or_labels(spark, scratch, make_docs):
    docs = make_docs(["a text", "another"])
    labels = spark.createDataFrame([(0, None), (77, 1)], "doc_id long, quality int")
    for name, rows, n in (("none", docs.limit(0), 0), ("unlabelled", docs, docs.count())):
        rows.write.parquet(f"{scratch}/{name}/documents.parquet")
        labels.write.parquet(f"{scratch}/{name}/labels.parquet")
        got = neighbours.quality_scores(spark, f"{scratch}/{name}").collect()
        assert len(got) == n and {(r["score"], r["predicted"]) for r in got} <= {(0.5, 0)}


def test_neighbours_tell_texts_apart_by_their_words(spark, make_docs):
    def text(i, topic):  # made up: both kinds are written alike and differ in some of their words only
        rng = random.Random(i)
        words = [rng.choice(topic if rng.random() < 0.3 else COMMON) for _ in range(120)]
        return " ".join(" ".join(words[j: j + 10]).capitalize() + "." for j in range(0, 120, 10))

    good, spam = "river stone theory winter museum letter".split(), "casino bonus jackpot viagra wagers payday".split()
    docs = make_docs([text(i, spam if i % 2 else good) for i in range(120)], odd=False)
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(80)], "doc_id long, quality int")
    got = neighbours.score(docs, neighbours.fit(docs, labels)).filter("doc_id >= 80").toPandas()
    assert ((got.score >= neighbours.GOOD) == (got.doc_id % 2 == 0)).mean() > 0.95
