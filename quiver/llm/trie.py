"""Byte-pair encoding of whole corpora through a trie of distinct words, and decoding.

The encoding of a word's beginning is the beginning of some word's encoding,
so one token says how each prefix ends: the only one that the merges leave
unmerged beside the token before it. The new words of an Arrow batch make a
trie; a walk in depth finds that last token for every node once, however many
words share it, and a word's ids are read back from its leaf.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterable
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quiver.llm.text import chunks

VOCABULARY = "word_bpe_49k.json"
END = "</w>"
#: Runs of characters other than Unicode white space; no token reaches beyond one.
_RUN = re.compile("[^\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
#: Bytes of text whose new words share a trie.
CHUNK = 1 << 21
#: A Python worker remembers the ids of so many distinct runs, and of as many seen before those.
REMEMBERED = 250_000


class TrieEncoder:
    """Ids of texts by the vocabulary, merges and text rules of a tokenizer file."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        with open(path, encoding="utf-8") as f:
            model = json.load(f)["model"]
        rules = Tokenizer.from_file(path)
        self.normalize, self.split = rules.normalizer.normalize_str, rules.pre_tokenizer.pre_tokenize_str
        self.special = {t.content: i for i, t in rules.get_added_tokens_decoder().items()}
        self.special_split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")").split
        self.vocab: dict[str, int] = model["vocab"]
        if lacking := {c + end for c in ByteLevel.alphabet() for end in ("", END)} - self.vocab.keys():
            raise ValueError(f"{path} has no token for {sorted(lacking)}")
        self.ranks = {tuple(m if isinstance(m, list) else m.split(" ")): i for i, m in enumerate(model["merges"])}
        self.made = {a + b: (rank, a, b) for (a, b), rank in self.ranks.items()}
        self.longest = max(map(len, self.vocab))
        self.stands = lru_cache(1 << 18)(self._stands)
        self.known: dict[str, bytes] = {}
        self.before: dict[str, bytes] = {}

    def _stands(self, before: str, token: str) -> bool:
        """Whether merging leaves ``token`` as it is behind the token ``before``.

        Undoes the merges of both, the latest first, and looks for a merge of
        the two neighbours at their border that would have come before. Of
        equal merges the left one comes first.
        """
        until, same_too = len(self.ranks), False
        while True:
            rank = self.ranks.get((before, token))
            if rank is not None and (rank < until or same_too and rank == until):
                return False
            left, right = self.made.get(before), self.made.get(token)
            if left and (not right or left[0] > right[0]):
                (until, _, before), same_too = left, False
            elif right:
                (until, token, _), same_too = right, True
            else:
                return True

    def encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        """The ids of distinct words, by one walk through their trie.

        The trie is the sorted words: each adds the nodes behind the prefix
        that it shares with the word before, which is a walk in depth.
        """
        ids, before = {}, ""
        tokens: list[str] = []  # for each prefix of the word, its last token and where that begins
        starts: list[int] = []
        vocab, stands, longest = self.vocab, self.stands, self.longest
        for word in sorted(words):
            shared = next((i for i, (a, b) in enumerate(zip(before[:-1], word[:-1])) if a != b), min(len(before), len(word)) - 1)
            del tokens[max(0, shared):], starts[max(0, shared):]
            for end in range(len(tokens) + 1, len(word) + 1):
                start = max(0, end - longest)
                token = word[start: end] if end < len(word) else word[start:] + END
                while token not in vocab or start and not stands(tokens[start - 1], token):
                    start, token = start + 1, token[1:]
                tokens.append(token)
                starts.append(start)
            at, found = len(word), []
            while at:
                found.append(vocab[tokens[at - 1]])
                at = starts[at - 1]
            ids[word] = array("I", found[::-1]).tobytes()
            before = word
        return ids

    def _words(self, run: str) -> list[str]:
        """The words of a run without white space, in the characters that stand for bytes."""
        if run.isascii() and run.isalpha():
            return [run.lower()]
        return [word for word, _ in self.split(self.normalize(run))]

    def _learn(self, runs: set[str]) -> None:
        """Work out the ids of all ``runs`` and remember them."""
        words = {run: self._words(run) for run in runs - self.before.keys()}
        self.known |= {run: self.before[run] for run in runs & self.before.keys()}
        # A plain word is a run of its own, so its ids may be known.
        every = {word for of in words.values() for word in of}
        ids = {word: self.known[word] for word in every if word.isascii() and word in self.known}
        ids |= self.encode_words(every - ids.keys())
        self.known |= {run: b"".join([ids[word] for word in of]) for run, of in words.items()}

    def _plain(self, texts: list[str]) -> list[bytes]:
        """Ids of texts without special tokens."""
        runs = [_RUN.findall(text) for text in texts]
        every = set().union(*runs)
        new = every - self.known.keys()
        if len(self.known) + len(new) > REMEMBERED:
            self.known, self.before, new = {}, self.known, every
        self._learn(new)
        known = self.known
        return [b"".join([known[run] for run in text]) for text in runs]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, as unsigned 32-bit integers in a row."""
        parts = [self.special_split(text) for text in texts]
        ids = iter(self._plain([part for text in parts for part in text[::2]]))
        special = {token: array("I", [i]).tobytes() for token, i in self.special.items()}
        return [b"".join([special[part] if i % 2 else next(ids) for i, part in enumerate(text)]) for text in parts]


@lru_cache(4)
def load(path: str) -> TrieEncoder:
    """One encoder per Python worker and file."""
    return TrieEncoder(path)


@lru_cache(4)
def token_table(path: str) -> pa.Array:
    """The token of every id, special ones included; NULL where there is none."""
    with open(path, encoding="utf-8") as f:
        rules = json.load(f)
    tokens = {i: t for t, i in rules["model"]["vocab"].items()} | {t["id"]: t["content"] for t in rules["added_tokens"]}
    return pa.array([tokens.get(i) for i in range(max(tokens) + 1)], pa.string())


def _path(tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)


def _with_column(df: DataFrame, name: str, kind: T.DataType, slices, make) -> DataFrame:
    """``df`` with column ``name`` made by ``make`` from ``slices`` of each Arrow batch; another one of that name is replaced."""
    keep = [c for c in df.columns if c != name]

    def run(batches):
        for batch in batches:
            for part in slices(batch):
                yield pa.RecordBatch.from_arrays([*part.columns, make(part)], [*keep, name])

    return df.select(*keep).mapInArrow(run, T.StructType([*[df.schema[c] for c in keep], T.StructField(name, kind)]))


def encode(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``docs`` with ``ids ARRAY<INT>``, the token ids of each whole text; another column ``ids`` is replaced.

    NULL and empty texts have no ids. A special token written in a text gets
    its own id. ``tokenizer_dir`` defaults to the environment variable
    ``TOKENIZER_DIR``.
    """
    path = _path(tokenizer_dir)

    def make(part: pa.RecordBatch) -> pa.Array:
        ids = load(path).encode(pc.fill_null(part.column("text"), "").to_pylist())
        ends = np.cumsum([0, *map(len, ids)]) // 4
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))

    return _with_column(docs, "ids", T.ArrayType(T.IntegerType()), partial(chunks, limit=CHUNK), make)


def decode(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``docs`` with ``decoded``: the tokens of ``ids``, special ones included, joined by spaces.

    No ids give an empty text; NULL, and an id that the vocabulary lacks, give
    NULL. Another column ``decoded`` is replaced.
    """
    path = _path(tokenizer_dir)

    def few(batch: pa.RecordBatch):
        return (batch.slice(at, 256) for at in range(0, batch.num_rows, 256))

    def make(part: pa.RecordBatch) -> pa.Array:
        ids, table = part.column("ids"), token_table(path)
        flat = ids.flatten()
        flat = pc.if_else(pc.and_(pc.greater_equal(flat, 0), pc.less(flat, len(table))), flat, None)
        sizes = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
        lists = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes)], pa.int32()), table.take(flat))
        return pc.if_else(ids.is_valid(), pc.binary_join(lists, " "), None)

    return _with_column(docs, "decoded", T.StringType(), few, make)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tokens of each document, with digests of its ids and of the text decoded from them."""
    docs = decode(encode(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")).drop("text"))
    return docs.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))
