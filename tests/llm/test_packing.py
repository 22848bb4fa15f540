from __future__ import annotations

import os
import zlib

import numpy as np
from made_texts import prose
from tokenizers import Tokenizer as Reference

from quiver.llm import packing


def test_ids_are_the_tokenizer_librarys():
    folder = os.environ["TOKENIZER_DIR"]
    reference, own = Reference.from_file(os.path.join(folder, "byte_bpe_50k.json")), packing.Tokenizer(folder)
    for text in ["", " ", "  a", "a  b", "a \n b", "a\n \n b", "x   ", "it's 12 éa\t z\n\n\n  q", "a\xa0 b", "<|endoftext|> a", "a  <|endoftext|><|endoftext|>b <|endoftext|", prose(1, 200)]:
        assert np.frombuffer(own.ids(text), "<u4").tolist() == reference.encode(text, add_special_tokens=False).ids, repr(text)


def test_sequences_hold_every_piece_without_gaps(make_docs):
    docs = make_docs([prose(i, 40 * i) for i in range(40)] + [prose(77, 9000)])
    rows = packing.pack_documents(docs).toPandas()
    tokenizer = packing.Tokenizer(os.environ["TOKENIZER_DIR"])
    for doc_id, text in {(r["doc_id"], r["text"]) for r in docs.collect() if r["doc_id"] != 0 and r["doc_id"] is not None}:
        ids, own = tokenizer.ids(text or "") + bytes(4), rows[rows.doc_id == doc_id].sort_values("piece")
        assert own.start.tolist() == [0, *own.length.cumsum()[:-1]] and 4 * own.length.sum() == len(ids)
        assert (own.length[1:] == packing.SEQUENCE).all() and own.ids_crc32.tolist() == [
            zlib.crc32(ids[4 * a: 4 * (a + n)]) for a, n in zip(own.start, own.length)]
    assert (rows.doc_id == 0).sum() == 2 and rows.doc_id.isna().sum() == 1
    rows = rows.sort_values(["sequence_id", "offset"])
    ends = rows.groupby("sequence_id").length.cumsum()
    assert (ends - rows.length == rows.offset).all() and ends.max() <= packing.SEQUENCE
    assert rows.sequence_id.nunique() <= rows.length.sum() / packing.SEQUENCE * 1.05 + 1
    assert packing.pack_documents(docs.limit(0)).count() == 0


def test_the_fullest_sequence_closes_first():
    bins = packing.BestFit(10, 2)
    assert [bins.put(n) for n in (6, 7, 8)] == [(0, 0), (1, 0), (2, 0)]  # the third closes at once
    assert [bins.put(n) for n in (2, 4)] == [(1, 7), (0, 6)]
