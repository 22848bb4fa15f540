"""Score document quality by the labels of the nearest documents in a latent-semantic space.

The space is spanned by the words and short character runs of texts, weighted
by how rare they are among all documents. How a text is written (its
punctuation, capitals and repetitions) adds terms of its own.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quiver.llm.quality import text_counts
from quiver.llm.text import _BYTE, Words, chunks, find_words, mix, span_hashes, word_hashes

#: Labelled documents to learn from, at most so many of each label; labelled rows beyond are not read.
SAMPLE_PER_LABEL = 1500
DIMENSIONS = 32
NEIGHBOURS = 25
#: Texts that are compared with all labelled vectors in one matrix product.
BLOCK = 512
#: Words and character runs are hashed to so many terms; WIDTH of them at a time are held as a full matrix.
BUCKETS, WIDTH = 1 << 16, 1 << 10
#: From this score on a document counts as good.
GOOD = 0.7


def _classes() -> np.ndarray:
    out = np.full(256, 14)
    out[ord("a"): ord("z") + 1], out[ord("A"): ord("Z") + 1], out[ord("0"): ord("9") + 1] = 0, 1, 2
    out[128:] = 0
    for i, c in enumerate(b" \n.,|#$%&*!"):
        out[c] = 3 + i
    return out


_CLASS = _classes().astype(np.int64)
SHAPES = 16**3
MARKS = 4
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"): ord("Z") + 1] += 32
_LETTER = np.isin(np.arange(256), [*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)])


def word_terms(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``text, term, times`` of the distinct terms of each text, by text.

    Terms are hashes of words without punctuation or capitals, and of runs of
    three characters, which also serve scripts without spaces.
    """
    data, n = _LOWER[words.data], len(words.text_start) - 1
    of = np.repeat(np.arange(n), np.diff(words.text_start))
    letter = _LETTER[data]
    joined = letter[1:] & letter[:-1] & (of[1:] == of[:-1])
    start = np.flatnonzero(letter & ~np.concatenate(([False], joined))[: len(data)])
    end = np.flatnonzero(letter & ~np.concatenate((joined, [False]))[: len(data)]) + 1
    points = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    first, after = points[:-3], points[3:]
    inside = of[first] == of[after - 1]
    first, after = first[inside], after[inside]
    values = _BYTE[data]
    hashes = np.concatenate((span_hashes(values, start, end), mix(span_hashes(values, first, after) + np.uint64(1))))
    keys, times = np.unique(np.concatenate((of[start], of[first])) * BUCKETS + (hashes >> np.uint64(48)).astype(np.int64), return_counts=True)
    return keys // BUCKETS, keys % BUCKETS, times


def rarities(docs: DataFrame) -> np.ndarray:
    """The inverse document frequency of every term over all texts of ``docs``."""
    def run(batches):
        seen = np.zeros(BUCKETS + 1, np.int64)  # the last entry counts texts
        for b in batches:
            for part in chunks(b):
                text, term, _ = word_terms(find_words(part.column("text")))
                seen[:BUCKETS] += np.bincount(term, minlength=BUCKETS)
                seen[BUCKETS] += len(np.unique(text))
        found = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), pa.array(seen[found])], ["term", "n"])

    total = docs.select("text").mapInArrow(run, "term int, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    n = np.zeros(BUCKETS + 1)
    n[total.term] = total.n
    return np.log((n[BUCKETS] + 1) / (n[:BUCKETS] + 1)).astype(np.float32)


def weigh(found: tuple[np.ndarray, np.ndarray, np.ndarray], rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``text, term, weight`` from ``text, term, times``; the weights of a text have length 1."""
    text, term, times = found
    weight = (1 + np.log(times)) * rarity[term]
    length = np.sqrt(np.bincount(text, weight**2))
    return text, term, (weight / np.maximum(length[text], 1e-9)).astype(np.float32)


def style_terms(words: Words) -> np.ndarray:
    """One row of term weights per text: runs of three character shapes, and how much of it repeats.

    A text without a character has a row of zeros.
    """
    n, bounds = len(words.first) - 1, words.text_start
    shape = _CLASS[words.data]
    runs = shape[:-2] * 256 + shape[1:-1] * 16 + shape[2:] if len(shape) > 2 else np.zeros(0, np.int64)
    text = np.repeat(np.arange(n), np.diff(bounds))
    inside = text[:-2] == text[2:] if len(text) > 2 else np.zeros(0, bool)
    found = np.bincount(text[: len(runs)][inside] * SHAPES + runs[inside], minlength=n * SHAPES).reshape(n, SHAPES)
    length = np.maximum(1, np.diff(bounds))[:, None]
    out = np.zeros((n, SHAPES + MARKS), np.float32)
    out[:, :SHAPES] = np.sqrt(found / length)
    counts, total = text_counts(words), np.maximum(1, words.counts)
    hashes, of = word_hashes(words), words.text_of()
    twice = of[1:][(hashes[1:] == hashes[:-1]) & (of[1:] == of[:-1])] if len(of) else of
    out[:, SHAPES] = counts["n_repeat_words"] / total
    out[:, SHAPES + 1] = np.bincount(twice, minlength=n) / total
    out[:, SHAPES + 2] = counts["n_symbols"] / total
    out[:, SHAPES + 3] = words.counts > 0
    out[:, SHAPES:] *= (1, 1, .5, .3)
    return out


@dataclass
class Model:
    """Labelled documents as unit vectors of a latent-semantic space, with what turns terms into such vectors."""

    rarity: np.ndarray
    centre: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, rarity: np.ndarray, found: tuple[np.ndarray, np.ndarray, np.ndarray], style: np.ndarray, labels: np.ndarray, share: float) -> "Model":
        """Singular vectors of the labelled documents' terms; ``share`` is the part of all labelled rows with label 1."""
        text, term, weight = found
        middle = np.zeros(BUCKETS + style.shape[1], np.float32)

        def blocks():
            """The terms' columns, less their means."""
            for at in range(0, len(middle), WIDTH):
                if at < BUCKETS:
                    here = np.flatnonzero((term >= at) & (term < at + WIDTH))
                    block = np.zeros((len(labels), WIDTH), np.float32)
                    block[text[here], term[here] - at] = weight[here]
                else:
                    block = style[:, at - BUCKETS: at - BUCKETS + WIDTH].astype(np.float32)
                middle[at: at + WIDTH] = block.mean(0)
                block -= middle[at: at + WIDTH]
                yield block

        alike = np.zeros((len(labels), len(labels)), np.float32)
        for block in blocks():
            alike += block @ block.T
        spread, left = np.linalg.eigh(alike)
        del alike
        left = left[:, -DIMENSIONS:][:, spread[-DIMENSIONS:] > 1e-6].copy()
        axes = np.concatenate([block.T @ left for block in blocks()])
        axes /= np.maximum(np.linalg.norm(axes, axis=0), 1e-9)
        centre = middle @ axes
        mine = labels.mean()
        weights = np.where(labels == 1, share / max(mine, 1e-9), (1 - share) / max(1 - mine, 1e-9)).astype(np.float32)
        model = cls(rarity, centre, axes, np.zeros(0), labels.astype(np.float32), weights)
        ends = np.searchsorted(text, np.arange(0, len(labels) + BLOCK, BLOCK))
        model.vectors = np.concatenate([
            model.place((text[i:j] - k * BLOCK, term[i:j], weight[i:j]), style[k * BLOCK: (k + 1) * BLOCK].astype(np.float32))
            for k, (i, j) in enumerate(zip(ends, ends[1:]))])
        return model

    def place(self, found: tuple[np.ndarray, np.ndarray, np.ndarray], style: np.ndarray) -> np.ndarray:
        """The unit vector of each text."""
        text, term, weight = found
        vectors = style @ self.axes[BUCKETS:] - self.centre
        if len(text):
            first = np.flatnonzero(np.diff(text, prepend=-1))
            vectors[text[first]] += np.add.reduceat(self.axes[term] * weight[:, None], first)
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)

    def scores(self, column: pa.Array) -> np.ndarray:
        """The label-1 share of each text's nearest labelled documents, weighted by cosine."""
        words = find_words(column)
        vectors = self.place(weigh(word_terms(words), self.rarity), style_terms(words))
        k = min(NEIGHBOURS, len(self.labels))
        out = []
        for at in range(0, len(vectors), BLOCK):
            cosine = vectors[at: at + BLOCK] @ self.vectors.T
            near = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
            vote = np.maximum(np.take_along_axis(cosine, near, 1), 1e-6) * self.weights[near]
            out.append((vote * self.labels[near]).sum(1) / vote.sum(1))
        return np.concatenate(out) if out else np.zeros(0)


def fit(docs: DataFrame, labels: DataFrame) -> Model | None:
    """Learn from ``labels(doc_id, quality)`` of ``docs``: a fixed choice of at most ``SAMPLE_PER_LABEL`` rows a label.

    Labels other than 0 and 1 are ignored. Without labelled documents there is
    no model (None).
    """
    known = labels.filter("quality in (0, 1)").select("doc_id", "quality").distinct()
    share = known.agg(F.avg("quality")).first()[0]
    order = F.xxhash64("doc_id", "quality")
    parts = [known.filter(F.col("quality") == q).orderBy(order, "doc_id").limit(SAMPLE_PER_LABEL) for q in (0, 1)]
    chosen = docs.select("doc_id", "text").join(F.broadcast(parts[0].unionByName(parts[1])), "doc_id")

    rarity = rarities(docs)

    def run(batches):
        for b in batches:
            for part in chunks(b):
                words = find_words(part.column("text"))
                text, term, weight = weigh(word_terms(words), rarity)
                ends = np.searchsorted(text, np.arange(part.num_rows + 1))
                spans = list(zip(ends, ends[1:]))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").cast(pa.string()), part.column("quality").cast(pa.int32()),
                     pa.array([term[i:j].astype(np.uint16).tobytes() for i, j in spans], pa.binary()),
                     pa.array([weight[i:j].astype(np.float16).tobytes() for i, j in spans], pa.binary()),
                     pa.array([r.astype(np.float16).tobytes() for r in style_terms(words)], pa.binary())], ["doc_id", "quality", "term", "weight", "style"])

    table = chosen.mapInArrow(run, "doc_id string, quality int, term binary, weight binary, style binary").toPandas()
    if not len(table):
        return None
    table = table.sort_values(["doc_id", "quality", "term", "style"])
    found = (np.repeat(np.arange(len(table), dtype=np.int32), table.term.map(len) // 2), np.frombuffer(b"".join(table.term), np.uint16),
             np.frombuffer(b"".join(table.weight), np.float16))
    style, quality = np.frombuffer(b"".join(table["style"]), np.float16).reshape(len(table), -1), table.quality.to_numpy()
    del table
    return Model.fit(rarity, found, style, quality, share)


def score(docs: DataFrame, model: Model | None) -> DataFrame:
    """``docs`` with ``text`` replaced by ``score``, from 0 to 1; NULL and empty texts are scored like any other.

    Without a model every score is 0.5.
    """
    keep = [c for c in docs.columns if c not in ("text", "score")]
    if model is None:
        return docs.select(*keep, F.lit(0.5).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for b in batches:
            for part in chunks(b):
                scores = shared.value.scores(part.column("text"))
                yield pa.RecordBatch.from_arrays([part.column(c) for c in keep] + [pa.array(scores, pa.float64())], [*keep, "score"])

    schema = T.StructType([docs.schema[c] for c in keep] + [T.StructField("score", T.DoubleType())])
    return docs.mapInArrow(run, schema)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document; a quarter of all ids is held out from learning."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").filter(~held_out)
    scored = score(docs, fit(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
