"""Every corpus job on whole folders: small tables with odd rows, against plain Python, and empty ones."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import corpus_pipeline
import pytest
from made_texts import prose

from quiver.llm import decontaminate, html, interactions, middle, neighbours, packing, quality, secrets, simhash, substrings, trie, urls, warc

PASSAGE = prose(70, 60)
ITEM = prose(71, 30)
TEXTS = [*(prose(i, 120) for i in range(12)), prose(3, 120), f"{prose(20, 50)}\n{PASSAGE} {prose(21, 50)}", f"{PASSAGE}  {prose(22, 80)}",
         f"{prose(23, 60)} {ITEM} {prose(24, 60)}", f"{prose(25, 60)} token = abcdef123456 AKIAABCDEFGHIJKL {prose(26, 40)}", "short text", "é " * 50]
JOBS = {substrings.deduplicated_documents: "documents", packing.packed_sequences: None, html.page_texts: "pages", warc.archived_pages: "pages",
        urls.url_verdicts: "pages", quality.quality_verdicts: "documents", neighbours.quality_scores: "documents", secrets.secret_spans: "documents",
        simhash.simhash_components: "documents", decontaminate.benchmark_leaks: None, interactions.filter_audit: None,
        trie.encoded_documents: "documents", middle.middle_filled_documents: "documents", corpus_pipeline.run: None}


@pytest.fixture(scope="module")
def folders(spark, make_docs, tmp_path_factory):
    tables = {
        "documents": make_docs(TEXTS),
        "benchmark": spark.createDataFrame([(1, ITEM), (2, None), (3, prose(72, 20))], "item_id long, text string"),
        "labels": spark.createDataFrame([(i, i % 2, 0) for i in range(12)] + [(0, None, None)], "doc_id long, quality int, toxic int"),
        "pages": spark.createDataFrame([(i, f"http://a.org/{i}", f"<nav>menu</nav><article><p>{t}</p></article>") for i, t in enumerate(TEXTS)]
                                       + [(900, None, None), (901, "", ""), (902, "no url", "<")], "page_id long, url string, html string")}
    full, empty = (str(tmp_path_factory.mktemp(name)) for name in ("full", "empty"))
    for name, table in tables.items():
        table.write.parquet(f"{full}/{name}.parquet")
        table.limit(0).write.parquet(f"{empty}/{name}.parquet")
    return full, empty


@pytest.mark.parametrize("job", JOBS, ids=lambda job: f"{job.__module__.rsplit('.', 1)[-1]}.{job.__name__}")
def test_whole_and_empty_tables(spark, folders, job):
    full, empty = folders
    found = job(spark, full).collect()
    if table := JOBS[job]:
        key = "page_id" if table == "pages" else "doc_id"
        assert Counter(r[key] for r in found) == Counter(r[0] for r in spark.read.parquet(f"{full}/{table}.parquet").select(key).collect())
    assert found and job(spark, empty).count() == 0


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_repeated_passages_are_removed_as_by_hand(spark, folders):
    docs = [(r["doc_id"], re.findall("[^\x20\x09-\x0D]+", r["text"] or "")) for r in spark.read.parquet(f"{folders[0]}/documents.parquet").collect()]
    seen = Counter(tuple(w[i: i + 35]) for _, w in docs for i in range(len(w) - 34))
    want = []
    for doc_id, words in docs:
        gone = {j for i in range(len(words) - 34) if seen[tuple(words[i: i + 35])] > 1 for j in range(i, i + 35)}
        want.append((doc_id or -1, len(words), len(gone), sha(" ".join(w for i, w in enumerate(words) if i not in gone))))
    got = substrings.deduplicated_documents(spark, folders[0]).collect()
    assert sorted((r["doc_id"] or -1, r["n_words"], r["n_removed"], r["kept_sha256"]) for r in got) == sorted(want)


def test_secret_digests_are_those_of_the_plain_expressions(spark, folders):
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{folders[0]}/documents.parquet").collect()}
    for r in secrets.secret_spans(spark, folders[0]).collect():
        text = texts[r["doc_id"]]
        spans = [("assign", *m.span()) for m in re.finditer(r"token = [a-z0-9]{8,}", text)] + [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]{12,}", text)]
        assert r["base_sha256"] == sha(",".join(f"{k}:{a}:{b}" for k, a, b in sorted(spans, key=lambda s: s[1])))
        assert (r["n_assign"], r["n_access"], r["n_hex"]) == (len(spans) // 2, len(spans) // 2, 0)


def test_the_pipeline_packs_clean_documents_once(spark, folders):
    packed = {r["doc_id"] for r in corpus_pipeline.run(spark, folders[0]).collect()}
    assert {0, 1, 2, 4, 5} <= packed and not packed & {15, 17, 900, 901, 902} and len(packed & {3, 12}) == 1
