"""Quality rules for documents: counts over whole texts, and perplexity bands per language.

The language model counts n-grams of characters rather than words: a model of
words grows with the corpus and could be neither broadcast nor joined to every
word of it cheaply, whereas here a language has at most ``64 ** ORDER``
n-grams. Characters are UTF-8 bytes in 64 classes, so that it needs no
alphabet per language.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quiver.llm.text import _BYTE, Words, chunks, find_words, mix, span_hashes, windows, word_hashes
from quiver.session import materialize

ORDER = 4
MIN_WORDS = 10
#: A text fails if over so many percent of its words stand in repeated 5-word windows.
MAX_REPEATED = 20
#: Half the width of a language's band: robust standard deviations for the text's length, and a fixed part.
BAND, BAND_FLOOR = 4.0, 0.02
#: n-grams in a block of a text; a text's score is the median of its blocks.
BLOCK = 128
#: A language with fewer documents than this is judged by the base rules alone.
MIN_DOCS = 100
#: n-gram codes that a counting task gathers before it sorts and counts them.
COUNT_AT = 4_000_000

_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))


def _classes() -> np.ndarray:
    out = np.arange(256) % 28 + 36  # bytes of letters beyond ASCII
    out[:128] = 35
    for i in range(26):
        out[ord("a") + i] = out[ord("A") + i] = i + 1
    out[ord("0"): ord("9") + 1] = 27
    for i, c in enumerate(b" \n.,'\"-"):
        out[c] = 28 + i
    out[[9, 11, 12, 13]] = 28
    return out.astype(np.uint8)


_CLASS = _classes()
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _later_equals(text: np.ndarray, value: np.ndarray) -> np.ndarray:
    """For each (text, value), how many there are equal to it."""
    _, which, n = np.unique(mix(value + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_inverse=True, return_counts=True)
    return n[which]


def text_counts(words: Words) -> dict[str, np.ndarray]:
    """The base counts of every text."""
    data, bounds, texts = words.data, words.text_start, len(words.first) - 1

    def per_text(flags):
        total = np.concatenate(([0], np.cumsum(flags)))
        return total[bounds[1:]] - total[bounds[:-1]]

    points = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    sizes = np.concatenate(([0], np.cumsum(points[words.end] - points[words.start])))

    cuts = np.union1d(np.flatnonzero(data == 10) + 1, bounds)
    start, end = cuts[:-1], cuts[1:] - (data[cuts[1:] - 1] == 10)
    if len(start):
        has_word = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
        start, end = start[has_word], end[has_word]
    line_text = np.searchsorted(bounds, start, "right") - 1
    line_keys = mix(span_hashes(_BYTE[data], start, end) + line_text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, first = np.unique(line_keys, return_index=True)
    repeated = np.bincount(line_text, minlength=texts) - np.bincount(line_text[first], minlength=texts)

    covered = np.zeros(len(words.start) + 1, np.int64)
    at = windows(words, 5)
    if len(at):
        again = at[_later_equals(words.text_of()[at], span_hashes(word_hashes(words), at, at + 5)) > 1]
        np.add.at(covered, again, 1)
        np.add.at(covered, again + 5, -1)
    inside = np.concatenate(([0], np.cumsum(np.cumsum(covered)[:-1] > 0)))
    of = lambda total: total[words.first[1:]] - total[words.first[:-1]]
    return dict(zip(COUNTS, (words.counts, of(sizes), per_text(_SYMBOL[data]), repeated, of(inside))))


def grams(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all character n-grams within a text, and the first code of each text (one more entry than texts)."""
    c = _CLASS[data].astype(np.uint32)
    codes = np.zeros(max(0, len(c) - ORDER + 1), np.uint32)
    for i in range(ORDER):
        codes = codes << np.uint32(6) | c[i: len(c) - ORDER + 1 + i]
    at = np.arange(len(codes))
    inside = at + ORDER <= np.repeat(bounds[1:], np.diff(bounds))[: len(codes)]
    return codes[inside], np.searchsorted(at[inside], bounds)


def count_grams(docs: DataFrame) -> DataFrame:
    """``lang, gram, n``: how often each character n-gram occurs in all texts of a language."""
    def run(batches):
        held: dict = {}

        def counted(lang):
            values, n = np.unique(np.concatenate(held.pop(lang)), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array([lang] * len(values), pa.string()), pa.array(values.astype(np.int32)),
                                               pa.array(n.astype(np.int64))], ["lang", "gram", "n"])

        for batch in batches:
            for part in chunks(batch):
                words = find_words(part.column("text"))
                codes, first = grams(words.data, words.text_start)
                langs = part.column("lang").to_pylist()
                for lang in set(langs):
                    held.setdefault(lang, []).extend(codes[first[i]: first[i + 1]] for i, x in enumerate(langs) if x == lang)
                while sum(map(len, (x for v in held.values() for x in v))) > COUNT_AT:
                    yield counted(max(held, key=lambda k: sum(map(len, held[k]))))
        for lang in list(held):
            yield counted(lang)

    found = docs.select("text", "lang").mapInArrow(run, "lang string, gram int, n long")
    return found.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def _discounts(n: np.ndarray) -> np.ndarray:
    """Modified Kneser-Ney discounts of counts 0, 1, 2 and 3 or more, from how many n-grams occur 1 to 4 times."""
    one, two, three, four = np.bincount(np.minimum(n, 5).astype(np.int64), minlength=6)[1:5].clip(1)
    y = one / (one + 2 * two)
    return np.clip([0, 1 - 2 * y * two / one, 2 - 3 * y * three / two, 3 - 4 * y * four / three], [0, .1, .1, .1], [0, .9, 1.8, 2.7])


def kneser_ney(codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Log-probabilities of all ``64 ** ORDER`` n-grams by interpolated modified Kneser-Ney.

    ``codes`` are the seen n-grams, sorted, ``counts`` how often each occurs.
    Lower orders count distinct left neighbours.
    """
    levels = [(codes.astype(np.int64), counts)]
    for order in range(ORDER - 1, 0, -1):
        levels.append(np.unique(levels[-1][0] & (64**order - 1), return_counts=True))
    p = np.full(64, 1 / 64, np.float32)
    for order, (seen, n) in enumerate(reversed(levels), 1):
        cut, before = _discounts(n)[np.minimum(n, 3).astype(np.int64)], seen >> 6
        total = np.bincount(before, n, minlength=64 ** (order - 1))
        left = np.bincount(before, cut, minlength=len(total))
        share = np.where(total > 0, left / np.maximum(total, 1), 1).astype(np.float32)
        share = share.reshape(-1, max(1, len(share) // 64), 1)
        more = ((n - cut) / total[before]).astype(np.float32)
        level = np.empty((len(share), p.size), np.float16 if order == ORDER else np.float32)
        ends = np.searchsorted(seen, np.arange(len(share) + 1) * p.size)
        for row, part, a, b in zip(level, share, ends, ends[1:]):  # by first character, to hold one full table only
            values = (part * p.reshape(-1, 64)).ravel()
            values[seen[a:b] % p.size] += more[a:b]
            row[:] = np.log(values) if order == ORDER else values
        p = level.ravel()
    return p


def typical_surprise(logs: np.ndarray) -> float:
    """The median over blocks of a text of their mean negative log-probability.

    A quoted passage in another language raises the mean of a good text, but
    not this; a text that is odd throughout is odd in each block.
    """
    at = np.arange(0, len(logs), BLOCK)
    return -float(np.median(np.add.reduceat(logs, at, dtype=np.float64) / np.diff(np.append(at, len(logs)))))


def score(docs: DataFrame, model: DataFrame, keep: list[str], text: str = "text", lang: str = "lang") -> DataFrame:
    """Columns ``keep`` of ``docs`` with the base counts, ``base_failed``, ``surprise`` (the logarithm of the perplexity) and ``n_grams``.

    The model goes to the tasks as sorted arrays, at most ``64 ** ORDER``
    entries a language, and becomes a lookup table there.
    """
    arrays = {}
    for of, rows in model.toPandas().groupby("lang", dropna=False):
        rows = rows.sort_values("gram")
        arrays[None if of != of else of] = rows.gram.to_numpy(np.uint32), rows.n.to_numpy(np.float32)
    shared = docs.sparkSession.sparkContext.broadcast(arrays)
    names = [*COUNTS, "n_grams", "surprise"]

    def run(batches):
        tables: dict = {}
        for batch in batches:
            for part in chunks(batch, text):
                words = find_words(part.column(text))
                counts = text_counts(words)
                codes, first = grams(words.data, words.text_start)
                counts["n_grams"] = np.diff(first)
                surprise = np.full(part.num_rows, np.nan)
                for i, of in enumerate(part.column(lang).to_pylist()):
                    if first[i] < first[i + 1]:
                        if of not in tables:
                            tables[of] = kneser_ney(*shared.value[of])
                        surprise[i] = typical_surprise(tables[of][codes[first[i]: first[i + 1]]])
                columns = [pa.array(counts[c].astype(np.int64)) for c in names[:-1]]
                yield pa.RecordBatch.from_arrays([part.column(c) for c in keep] + columns + [pa.array(surprise, from_pandas=True)], keep + names)

    schema = T.StructType([docs.schema[c] for c in keep] + T.StructType.fromDDL(", ".join(f"{c} long" for c in names[:-1]) + ", surprise double").fields)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    return docs.mapInArrow(run, schema).withColumn("base_failed", failed)


def perplexity_bands(scores: DataFrame) -> DataFrame:
    """``lang, middle, spread`` of the surprise over the distinct scores of each language with ``MIN_DOCS`` of them.

    A text's surprise scatters with one over the root of its length, so
    ``spread`` is that of a text of one n-gram. Copies count once.
    """
    seen = scores.filter("not base_failed and surprise is not null").select("lang", "surprise", "n_grams").distinct()
    middle = seen.groupBy("lang").agg(F.percentile_approx("surprise", 0.5, 10_000).alias("middle"), F.count("*").alias("n"))
    middle = middle.filter(F.col("n") >= MIN_DOCS).select(F.col("lang").alias("of"), "middle")
    off = seen.join(F.broadcast(middle), F.col("lang").eqNullSafe(F.col("of")))
    q = F.percentile_approx((F.col("surprise") - F.col("middle")) * F.sqrt("n_grams"), [0.15, 0.85], 10_000)
    return off.groupBy("lang").agg(F.first("middle").alias("middle"), ((q[1] - q[0]) / 2.073).alias("spread"))


def judge(scores: DataFrame, bands: DataFrame, lang: str = "lang") -> DataFrame:
    """``scores`` with ``kept``: the base rules hold and the perplexity lies in the band of the text's language."""
    bands = F.broadcast(bands.select(F.col("lang").alias("band_of"), "middle", "spread"))
    joined = scores.join(bands, F.col(lang).eqNullSafe(F.col("band_of")), "left")
    reach = F.lit(BAND) * F.col("spread") / F.sqrt("n_grams") + BAND_FLOOR
    inside = F.coalesce(F.abs(F.col("surprise") - F.col("middle")) <= reach, F.lit(True))
    return joined.withColumn("kept", ~F.col("base_failed") & inside).drop("band_of", "middle", "spread")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, base verdict, perplexity and final verdict of every document; a NULL text has no word and fails."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    scores = materialize(score(docs, materialize(count_grams(docs)), ["doc_id", "lang"]))
    return judge(scores, materialize(perplexity_bands(scores))).select(
        "doc_id", *COUNTS, "base_failed", "kept", F.exp("surprise").alias("perplexity"))


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass all quality rules, unchanged. Texts are scored twice rather than shuffled."""
    model = materialize(count_grams(docs))
    bands = materialize(perplexity_bands(materialize(score(docs.select("text", "lang"), model, ["lang"]))))
    numbered = docs.toDF(*(f"column{i}" for i in range(len(docs.columns))))  # no name of a score among them
    text, lang = (numbered.columns[docs.columns.index(c)] for c in ("text", "lang"))
    kept = judge(score(numbered, model, numbered.columns, text, lang), bands, lang).filter("kept")
    return kept.select(*numbered.columns).toDF(*docs.columns)
