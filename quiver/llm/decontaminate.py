"""Find benchmark items that leaked into documents, also when words were changed, dropped or added."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from quiver.llm.text import _BYTE, Words, chunks, find_words, mix, span_hashes

#: An item has leaked where some passage of a document is at least so similar: 1 - word edits / words of the item.
SIMILARITY = 0.8
#: Independent random walks per WORDS_PER_WALKS words, and samples taken from each; a sample is SAMPLE steps of the walk.
WALKS, WORDS_PER_WALKS, SAMPLES, SAMPLE = 8, 30, 24, 2
#: Items that are searched for at once; their index is broadcast.
ITEMS_PER_BLOCK = 20_000
#: Bytes of text that are searched at once.
CHUNK = 1 << 20
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def folded_hashes(words: Words) -> np.ndarray:
    """Hashes of the words, A-Z lower-cased."""
    return span_hashes(_BYTE[_LOWER[words.data]], words.start, words.end)


def edits_allowed(length: np.ndarray) -> np.ndarray:
    return np.floor((1 - SIMILARITY) * length + 1e-9).astype(np.int64)


def walks_for(length: np.ndarray) -> np.ndarray:
    """Random walks that find nearly every leak of items so long, all edits allowed; longer items need more."""
    return WALKS * -(-length // WORDS_PER_WALKS)


def walk_keys(values: np.ndarray, start: np.ndarray, end: np.ndarray, length: np.ndarray, walks: int) -> np.ndarray:
    """Hash keys of windows of ``length`` words from ``start``, one row per sample.

    A random walk reads a window: at each step it writes the current word and
    moves on or not, by a random bit of step and word. Windows that differ in
    few edits fall into step again, so their walks agree on many steps (edit
    distance becomes Hamming distance). A key is a few sampled steps of one
    walk. Words from ``end`` on read as 0.
    """
    shares = np.random.default_rng(11).random((walks, SAMPLES, SAMPLE))
    keys = np.zeros((walks, SAMPLES, len(start)), np.uint64)
    if not len(start):
        return keys
    steps, walk = int(1.9 * length.max()) + 1, np.arange(walks)[:, None]
    most = max(1, 500_000 // (steps * walks))
    for part in range(0, len(start), most):
        at, stop, size = (x[part: part + most] for x in (start, end, length))
        written, place = np.zeros((steps, walks, len(at)), np.uint64), np.repeat(at[None], walks, axis=0)
        for step in range(steps):
            word = written[step] = np.where(place < stop, values[np.minimum(place, len(values) - 1)], 0)
            place += (mix(word + (1000 * walk + step + 1).astype(np.uint64)) & np.uint64(1)).astype(np.int64)
        for sample in range(SAMPLES):
            for i in range(SAMPLE):
                step = (1.9 * shares[:, sample, i, None] * size).astype(np.int64)
                keys[:, sample, part: part + most] += mix(written[step, walk, np.arange(len(at))] + np.uint64(i + 1))
    return keys.reshape(walks * SAMPLES, -1)


def edit_distance(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """The fewest word edits that turn ``item`` into any part of ``passage``, and where the first such part ends."""
    steps = np.arange(len(passage) + 1)
    row = np.zeros(len(passage) + 1, np.int64)
    for word in item:
        best = np.minimum(row + 1, np.concatenate(([row[0] + 1], row[:-1] + (passage != word))))
        row = np.minimum.accumulate(best - steps) + steps
    return int(row.min()), int(row.argmin())


@dataclass
class Items:
    """An index of benchmark items: their word hashes and seeds (runs of up to 3 words).

    Each edit of an item breaks at most as many of its runs as a run has
    words, so a passage near enough keeps ``needed`` of them, all shifted by
    about the same distance.
    """

    ids: list
    words: list[np.ndarray]
    runs: dict[int, tuple] = field(init=False)
    length: np.ndarray = field(init=False)
    edits: np.ndarray = field(init=False)
    needed: np.ndarray = field(init=False)
    flat: np.ndarray = field(init=False)
    first: np.ndarray = field(init=False)

    def __post_init__(self):
        length = np.array([len(w) for w in self.words], np.int64)
        edits = edits_allowed(length)
        run = np.clip((length - edits) // (edits + 1), 1, 3)
        self.length, self.edits = length, edits
        self.needed = np.maximum(1, length - run + 1 - run * edits)
        flat, first = np.concatenate([np.zeros(0, np.uint64), *self.words]), np.concatenate(([0], np.cumsum(length)))
        self.flat, self.first, self.runs = flat, first, {}
        for q in np.unique(run).tolist():
            of = np.flatnonzero(run == q)
            item = np.repeat(of, length[of] - q + 1)
            offset = np.concatenate([np.arange(length[i] - q + 1) for i in of])
            seed = span_hashes(flat, first[item] + offset, first[item] + offset + q)
            order = np.argsort(seed, kind="stable")
            known = np.zeros(1 << 22, bool)
            known[(seed >> np.uint64(42)).astype(np.int64)] = True
            self.runs[q] = seed[order], item[order], offset[order], known

    def _alike(self, values: np.ndarray, item: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Whether the item-sized window at each ``start`` shares a walk key with its item."""
        alike, walks = np.zeros(len(item), bool), walks_for(self.length[item])
        for n in np.unique(walks).tolist():
            of = np.flatnonzero(walks == n)
            i, length = item[of], self.length[item[of]]
            window = walk_keys(values, start[of], end[of], length, n)
            alike[of] = (window == walk_keys(self.flat, self.first[i], self.first[i] + length, length, n)).any(0)
        return alike

    def find(self, words: Words) -> list[tuple[int, int, int, int]]:
        """``(text, item, first word, edits)`` of every leaked item, once per text at its best passage."""
        values, out = folded_hashes(words), {}
        for q, (seeds, items, offsets, known) in self.runs.items():
            at = np.arange(max(0, len(values) - q + 1))
            seed = span_hashes(values, at, at + q)
            at = at[known[(seed >> np.uint64(42)).astype(np.int64)]]
            low, high = (np.searchsorted(seeds, seed[at], side) for side in ("left", "right"))
            n = high - low
            at, entry = np.repeat(at, n), np.repeat(low, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            item, start = items[entry], at - offsets[entry]
            order = np.lexsort((start, item))
            item, start, at = item[order], start[order], at[order]
            last = np.arange(len(item)) + self.needed[item] - 1
            inside = last < len(item)
            last = np.minimum(last, len(item) - 1)
            close = inside & (item[last] == item) & (start[last] - start <= self.edits[item])
            item, start, at = item[close], start[close], at[close]
            text = np.searchsorted(words.first, at, "right") - 1
            start = np.clip(start, words.first[text], words.first[text + 1] - 1)
            _, one = np.unique(mix(start.astype(np.uint64) * np.uint64(len(self.ids) + 1) + item.astype(np.uint64)), return_index=True)
            item, start, text = item[one], start[one], text[one]
            for j in np.flatnonzero(self._alike(values, item, start, words.first[text + 1])).tolist():
                t, i = int(text[j]), int(item[j])
                if out.get((t, i), (0, 1))[1] == 0:
                    continue
                allowed = int(self.edits[i])
                a = max(int(words.first[t]), int(start[j]) - allowed)
                b = min(int(words.first[t + 1]), int(start[j]) + int(self.length[i]) + allowed)
                edits, _ = edit_distance(self.words[i], values[a:b])
                if edits <= allowed and edits < out.get((t, i), (0, allowed + 1))[1]:
                    out[t, i] = int(start[j] - words.first[t]), edits
        return sorted((t, i, *x) for (t, i), x in out.items())


def item_blocks(benchmark: DataFrame) -> list[Items]:
    """The items of ``benchmark(item_id, text)`` in blocks of bounded size; items without a word are left out."""
    rows = benchmark.select("item_id", "text").distinct()
    n = -(-rows.count() // ITEMS_PER_BLOCK)
    out = []
    for k in range(n):
        block = rows.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == k).toArrow()
        text = block.column("text").combine_chunks()
        words = find_words(text.chunk(0) if isinstance(text, pa.ChunkedArray) else text)
        values = folded_hashes(words)
        parts = [values[a:b] for a, b in zip(words.first[:-1], words.first[1:])]
        ids = block.column("item_id").to_pylist()
        full = [i for i, p in enumerate(parts) if len(p)]
        if full:
            out.append(Items([ids[i] for i in full], [parts[i] for i in full]))
    return out


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, first_word, edits, similarity``: each benchmark item that a document holds.

    Whole texts are searched. A passage counts from a similarity of
    ``SIMILARITY`` on. Every such passage keeps a run of the item's words, so
    only windows at such runs are hashed; windows that share a key with the
    item are compared exactly. Documents without a leak have no row.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, item_id {benchmark.schema['item_id'].dataType.simpleString()}, first_word long, edits int, similarity double"
    item_type = to_arrow_type(benchmark.schema["item_id"].dataType)
    found = docs.sparkSession.createDataFrame([], schema)
    for block in item_blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def run(batches, shared=shared):
            items = shared.value
            for batch in batches:
                for part in chunks(batch, limit=CHUNK):
                    rows = items.find(find_words(part.column("text")))
                    ids = part.column("doc_id")
                    yield pa.RecordBatch.from_arrays([
                        ids.take(pa.array([r[0] for r in rows], pa.int64())), pa.array([items.ids[r[1]] for r in rows], item_type),
                        pa.array([r[2] for r in rows], pa.int64()), pa.array([r[3] for r in rows], pa.int32()),
                        pa.array([1 - r[3] / len(items.words[r[1]]) for r in rows], pa.float64())],
                        ["doc_id", "item_id", "first_word", "edits", "similarity"])

        found = found.unionByName(docs.select("doc_id", "text").mapInArrow(run, schema))
    return found


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that leaked into a document."""
    return find_leaks(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    for block in item_blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def run(batches, shared=shared):
            for batch in batches:
                for part in chunks(batch, limit=CHUNK):
                    clean = np.ones(part.num_rows, bool)
                    clean[[r[0] for r in shared.value.find(find_words(part.column("text")))]] = False
                    yield part.filter(pa.array(clean))

        docs = docs.mapInArrow(run, docs.schema)
    return docs
