"""Reorder documents for fill-in-the-middle training: a cut-out middle is moved behind its prefix and suffix.

Texts are cut between units: a word with the white space before it, or the
white space that ends a text. Cuts are found on the UTF-8 bytes of a whole
Arrow batch, eight at a time as unsigned 64-bit words: arithmetic marks the
last byte of each unit, bit counts number the marks, a search over their sums
finds the word that holds a wanted mark, and more arithmetic its byte.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quiver.llm.text import chunks, text_bytes

#: Marks before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
ADDED = ("n", "form", "prefix_chars", "middle_chars", "output")
_ONES, _HIGH = np.uint64(0x0101010101010101), np.uint64(0x8080808080808080)
_7, _8, _56, _64 = (np.uint64(n) for n in (7, 8, 56, 64))


class Marks:
    """Marked bytes of a buffer: the high bit of each marked byte is set in ``words``."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.upto = np.cumsum(np.bitwise_count(words), dtype=np.int64)

    def before(self, at: np.ndarray) -> np.ndarray:
        """How many marks lie in the first ``at`` bytes."""
        word, byte = at // 8, (at % 8).astype(np.uint64)
        part = self.words[word] & ((np.uint64(1) << (_8 * byte)) - np.uint64(1))
        return np.where(word > 0, self.upto[word - 1], 0) + np.bitwise_count(part)

    def after(self, number: np.ndarray) -> np.ndarray:
        """The position just behind the mark of each ``number``, counted from 1; 0 for number 0."""
        word = np.searchsorted(self.upto, number)
        wanted = (number - np.where(word > 0, self.upto[word - 1], 0)).astype(np.uint64)
        counts = (self.words[word] >> _7) * _ONES  # each byte: marks up to and with it
        reached = ((counts | _HIGH) - wanted * _ONES) & _HIGH
        return np.where(number > 0, 8 * word + 8 - np.bitwise_count(reached) + 1, 0)


def unit_marks(data: np.ndarray, offsets: np.ndarray) -> tuple[Marks, Marks]:
    """Marks of the last byte of every unit and of the first byte of every character of several texts."""
    padded = np.zeros(len(data) // 8 * 8 + 16, np.uint8)
    padded[: len(data)] = data
    x = padded.view("<u8")
    low = x & ~_HIGH
    blank = ~((low ^ (_ONES * np.uint64(0x20))) + ~_HIGH)  # a space
    blank |= (low + _ONES * np.uint64(0x80 - 0x09)) & ~(low + _ONES * np.uint64(0x80 - 0x0E))  # 9 to 13
    blank &= ~x & _HIGH
    following = blank >> _8
    following[:-1] |= blank[1:] << _56
    ends = ~blank & following
    last = offsets[1:][np.diff(offsets) > 0] - 1
    np.bitwise_or.at(ends, last // 8, np.uint64(0x80) << (_8 * (last % 8).astype(np.uint64)))
    return Marks(ends), Marks(~(x & ~(x << np.uint64(1))) & _HIGH)


def cut_units(texts: pa.Array, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per text its number of units ``n``, and the characters before and between its two cuts.

    The cuts lie behind the smaller and the larger of ``first % (n + 1)`` and
    ``second % (n + 1)`` units.
    """
    data, offsets = text_bytes(texts)
    ends, letters = unit_marks(data, offsets)
    seen = ends.before(offsets)
    n = np.diff(seen)
    cuts = np.sort([first % (n + 1), second % (n + 1)], axis=0)
    start = letters.before(offsets[:-1])
    at = [letters.before(np.where(k > 0, ends.after(seen[:-1] + k), offsets[:-1])) for k in cuts]
    return n, at[0] - start, at[1] - at[0]


def fill_in_middle(docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first: int = 80) -> DataFrame:
    """``docs`` with ``n, form, prefix_chars, middle_chars, output``; columns with these names are replaced.

    A hash of ``seed`` and doc_id (NULL: of ``seed`` alone) decides, so equal
    ids get equal cuts. ``percent`` of the documents are reordered, of these
    ``suffix_first`` percent with the suffix in front (form ``spm``), the
    others with the prefix in front (``psm``). The rest keep their text (form
    ``plain``, no character counts), as do empty and NULL texts, which give an
    empty output, and texts that hold one of the marks.
    """
    keep = [c for c in docs.columns if c not in ADDED]
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = F.array(*[F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)])

    def run(batches):
        for batch in batches:
            for part in chunks(batch):
                draw = part.column("draws").flatten().to_numpy().reshape(-1, 4)
                cuts = cut_units(part.column("text"), draw[:, 0], draw[:, 1])
                yield pa.RecordBatch.from_arrays([*part.columns, *map(pa.array, cuts)], [*part.schema.names, "n", "before", "between"])

    source = docs.select(F.struct(*keep).alias("row"), F.coalesce("text", F.lit("")).alias("text"), draws.alias("draws"))
    schema = T.StructType(source.schema.fields + T.StructType.fromDDL("n long, before long, between long").fields)
    cut = source.mapInArrow(run, schema)
    text, before, between = F.col("text"), F.col("before").cast("int"), F.col("between").cast("int")
    plain = (F.col("n") == 0) | (F.col("draws")[2] % 100 >= percent)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        plain |= F.contains(text, F.lit(mark))
    form = F.when(plain, "plain").when(F.col("draws")[3] % 100 < suffix_first, "spm").otherwise("psm")
    prefix = F.concat(F.lit(PREFIX), F.substring(text, F.lit(1), before))
    middle = F.concat(F.lit(MIDDLE), F.substring(text, before + 1, between))
    suffix = F.concat(F.lit(SUFFIX), F.substring(text, before + between + 1, F.length(text)))
    moved = F.col("form") != "plain"
    output = F.when(~moved, text).when(F.col("form") == "spm", F.concat(suffix, prefix, middle)).otherwise(F.concat(prefix, suffix, middle))
    return cut.withColumn("form", form).select(
        *[F.col("row")[c].alias(c) for c in keep], "n", "form", F.when(moved, F.col("before")).alias("prefix_chars"),
        F.when(moved, F.col("between")).alias("middle_chars"), output.alias("output"))


def restored(output: str = "output", form: str = "form") -> F.Column:
    """The original text of a reordered one."""
    part = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (F.when(F.col(form) == "psm", F.concat(part[1], part[3], part[2]))
            .when(F.col(form) == "spm", F.concat(part[2], part[3], part[1])).otherwise(F.col(output)))


def middle_filled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document is reordered, with digests of the new text and of the text restored from it."""
    docs = fill_in_middle(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    return docs.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(), 256).alias("restored_sha256"))
