from __future__ import annotations

import hashlib
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from made_texts import prose
from tokenizers import Tokenizer

from quiver.llm import trie

TEXTS = ["", " ", "a", "Don't  stop\n\n NOW 123 it's", "éÉ é ß İ ΑΣ Σ", "<|endoftext|>a <|startoftext|>", "<|endoftext", "a</w> b", "\x1c a\x1db\x85c\xa0d e　f",
         "😂😂😂😂😂😂😂😂😂 aaaaaaaaaaaaaaaaa", "界面 мир " * 3, "x" * 3000 + " " + "ab" * 900, prose(1, 300)]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], trie.VOCABULARY)


@pytest.fixture(scope="module")
def library(path):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def ids_of(library, text):
    return library.encode(text, add_special_tokens=False).ids


def test_ids_are_the_tokenizer_librarys(path, library):
    got = trie.load(path).encode(TEXTS)
    for text, ids in zip(TEXTS, got):
        assert list(memoryview(ids).cast("I")) == ids_of(library, text), text[:80]


@settings(max_examples=400, deadline=None)
@given(texts=st.lists(st.text(st.one_of(st.sampled_from("aeinrstTHE'sdl \n"), st.characters(codec="utf-8"))), max_size=5))
def test_ids_of_any_text(path, library, texts):
    for text, ids in zip(texts, trie.load(path).encode(texts)):
        assert list(memoryview(ids).cast("I")) == ids_of(library, text), repr(text)


def test_shared_prefixes_are_worked_out_once(path):
    encoder = trie.TrieEncoder(path)
    asked, stands = [], encoder.stands
    encoder.stands = lambda before, token: asked.append((before, token)) or stands(before, token)
    alone = []
    for word in ("international", "internationals", "internationally"):
        encoder.encode_words([word])
        alone.append(len(asked))
    encoder.encode_words(["internationals", "internationally", "international"])
    assert len(asked) - alone[-1] < alone[-1] / 2


def test_forgotten_words_are_learnt_again(path, library, monkeypatch):
    monkeypatch.setattr(trie, "REMEMBERED", 50)
    encoder = trie.TrieEncoder(path)
    for i in range(30):
        texts = [prose(i % 4, 20 + 9 * (i % 7)), "the " + prose(i, 5)]
        assert [list(memoryview(ids).cast("I")) for ids in encoder.encode(texts)] == [ids_of(library, t) for t in texts]


def test_documents_and_their_digests(spark, scratch, make_docs, library):
    docs = make_docs(TEXTS).withColumnRenamed("lang", "ids").withColumnRenamed("source", "decoded")
    docs.write.parquet(f"{scratch}/documents.parquet")
    rows = trie.encoded_documents(spark, scratch).collect()
    texts = sorted((r["doc_id"] is None, r["doc_id"] or 0, r["text"] or "") for r in docs.collect())
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert len(rows) == len(texts)
    for row, (_, _, text) in zip(sorted(rows, key=lambda r: (r["doc_id"] is None, r["doc_id"] or 0)), texts):
        ids = ids_of(library, text)
        assert tuple(row)[1:] == (len(ids), digest(" ".join(map(str, ids))), digest(library.decode(ids, skip_special_tokens=False)))
    assert trie.decode(trie.encode(docs.limit(0))).count() == 0


def test_unknown_ids_and_missing_lists_decode_to_null(spark):
    rows = spark.createDataFrame([(1, [0, 99_999_999]), (2, None), (3, []), (4, [-1]), (5, [0, None])], "n int, ids array<int>")
    assert {r["n"]: r["decoded"] for r in trie.decode(rows).collect()} == {1: None, 2: None, 3: "", 4: None, 5: None}
