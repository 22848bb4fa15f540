"""Tokenize documents and pack them into training sequences by bounded-space best fit."""

from __future__ import annotations

import base64
import os
import re
import zlib
from array import array

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from quiver.session import materialize

SEQUENCE = 2048
SEPARATOR = 0
#: The vocabulary's one special token, which stands for itself in a text, and its id.
SPECIAL, SPECIAL_ID = "<|endoftext|>", 50256
#: Open sequences that a packing task keeps; the fullest closes first.
OPEN_BINS = 8192
#: One packing task gets about so many pieces.
PIECES_PER_TASK = 50_000
#: Byte-level BPE splits a text by this pattern, then merges bytes inside each part.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_ODD_SPACES = re.compile(r"\s \s|\s \Z")
_loaded: dict[str, "Tokenizer"] = {}


class _Ids(dict):
    """Token ids of text parts as bytes, remembered up to a bound."""

    def __init__(self, encode, before: str, most: int = 300_000):
        self.encode, self.before, self.most = encode, before, most

    def __missing__(self, part: str) -> bytes:
        if len(self) >= self.most:
            self.clear()
        ids = self[part] = array("I", self.encode(self.before + part)).tobytes()
        return ids


class Tokenizer:
    """Byte-level BPE from a rank file; ids come as little-endian unsigned 32-bit bytes.

    The pattern always splits before a single space that follows a word, so
    the parts between such spaces are encoded once each and remembered.
    A special token written in a text gets its own id, as the tokenizers
    library gives it.
    """

    def __init__(self, folder: str):
        import tiktoken

        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as f:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
        self.encode = tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.first, self.spaced = _Ids(self.encode, "", 50_000), _Ids(self.encode, " ")

    @classmethod
    def load(cls, folder: str) -> "Tokenizer":
        """One tokenizer per Python worker and folder."""
        if folder not in _loaded:
            _loaded[folder] = cls(folder)
        return _loaded[folder]

    def ids(self, text: str) -> bytes:
        if SPECIAL in text:
            return array("I", [SPECIAL_ID]).tobytes().join(map(self._plain_ids, text.split(SPECIAL)))
        return self._plain_ids(text)

    def _plain_ids(self, text: str) -> bytes:
        if _ODD_SPACES.search(text):
            return array("I", self.encode(text)).tobytes()
        first, *rest = text.split(" ")
        return self.first[first] + b"".join(map(self.spaced.__getitem__, rest))


def token_pieces(docs: DataFrame, tokenizer_dir: str, size: int = SEQUENCE, with_ids: bool = False) -> DataFrame:
    """One row per piece: ``doc_id, piece, start, length, ids_crc32`` and, if asked for, ``ids`` as bytes.

    A document is its ids and a closing separator id. Only documents longer
    than ``size`` are cut, so that all pieces but the first are full. A NULL
    or empty text is the separator alone.
    """
    names = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids

    def run(batches):
        tokenizer, end = Tokenizer.load(tokenizer_dir), array("I", [SEPARATOR]).tobytes()
        for batch in batches:
            out = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = tokenizer.ids(text.as_py() or "") + end
                n = len(ids) // 4
                stops = range((n - 1) % size + 1, n + 1, size)
                for piece, stop in enumerate(stops):
                    start = max(0, stop - size) if piece else 0
                    part = ids[4 * start: 4 * stop]
                    out.append((doc_id, piece, start, stop - start, zlib.crc32(part), part)[: len(names)])
            yield pa.RecordBatch.from_pylist([dict(zip(names, x)) for x in out], schema=arrow)

    id_type = docs.schema["doc_id"].dataType
    arrow = pa.schema([("doc_id", to_arrow_type(id_type)), ("piece", pa.int32()), ("start", pa.int64()),
                       ("length", pa.int64()), ("ids_crc32", pa.int64()), ("ids", pa.binary())][: len(names)])
    schema = f"doc_id {id_type.simpleString()}, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    return docs.select("doc_id", "text").mapInArrow(run, schema)


class BestFit:
    """Online best fit with a fixed number of open bins, held in a bitset keyed by free space."""

    def __init__(self, size: int, most: int):
        self.size, self.most = size, most
        self.free, self.levels = 0, [[] for _ in range(size + 1)]
        self.open = self.made = 0

    def put(self, length: int) -> tuple[int, int]:
        """Place one piece: the bin's number and the offset in it."""
        fits = self.free >> length
        if fits:
            space = (fits & -fits).bit_length() - 1 + length
            number = self._take(space)
        else:
            number, space = self.made, self.size
            self.made += 1
        if left := space - length:
            self.levels[left].append(number)
            self.free |= 1 << left
            self.open += 1
            if self.open > self.most:
                self._take((self.free & -self.free).bit_length() - 1)
        return number, self.size - space

    def _take(self, space: int) -> int:
        number = self.levels[space].pop()
        self.open -= 1
        if not self.levels[space]:
            self.free &= ~(1 << space)
        return number


def pack(pieces: DataFrame, size: int = SEQUENCE, open_bins: int = OPEN_BINS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: no sequence is longer than ``size`` or has a gap.

    Pieces are dealt to tasks by a hash; each task packs its own sequences,
    taking the pieces of an Arrow batch longest first. Sorted input makes a
    task that is run again give the same sequences.
    """
    tasks = max(1, pieces.count() // PIECES_PER_TASK)

    def run(batches):
        bins, base = BestFit(size, open_bins), TaskContext.get().partitionId() << 40
        for batch in batches:
            lengths = batch.column("length").to_numpy()
            at = np.zeros((2, len(lengths)), np.int64)
            for i in np.argsort(-lengths, kind="stable").tolist():
                at[:, i] = bins.put(int(lengths[i]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(at[0] + base), pa.array(at[1])],
                                             [*batch.schema.names, "sequence_id", "offset"])

    key = F.xxhash64("doc_id", "piece", "start", "ids_crc32")
    dealt = pieces.repartition(tasks, key).sortWithinPartitions(key, "doc_id", "piece")
    return dealt.mapInArrow(run, pieces.schema.add("sequence_id", "long").add("offset", "long"))


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack whole documents into sequences of at most ``SEQUENCE`` tokens; an empty table gives no row.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    return pack(materialize(token_pieces(docs, tokenizer_dir or os.environ["TOKENIZER_DIR"])))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as pieces of packed sequences: where each piece starts in its document and in its sequence."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
