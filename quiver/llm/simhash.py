"""Near-duplicate documents by SimHash fingerprints with one-wildcard segment variants."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiver.llm.components import connected_components
from quiver.session import materialize

#: Linked fingerprints differ in at most so many bits.
MAX_BITS = 2
#: Fingerprints that share a segment variant are compared pair by pair up to this many.
BUCKET = 40


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The 64-bit SimHash of a text: a bit is set where over half of the shingle hashes have it.

    Words are lower-cased in A-Z only; fewer words than ``shingle`` make one
    shingle, no word gives 0. Repeated shingles count each time.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words])
    last = ends[min(shingle, len(words)) - 1:] - 1
    first = np.concatenate(([0], ends))[: len(last)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(first.tolist(), last.tolist())], dtype=">u8")
    set_bits = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        set_bits += np.unpackbits(hashes[at: at + (1 << 16)].view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle: int = 3, text: str = "text") -> DataFrame:
    """``docs`` without its text column, with ``fp``: the fingerprint as a signed long."""
    keep = [c for c in docs.columns if c != text]

    def run(batches):
        for b in batches:
            fps = pa.array([fingerprint(t.as_py(), shingle) for t in b.column(text)], pa.int64())
            yield pa.RecordBatch.from_arrays([b.column(c) for c in keep] + [fps], keep + ["fp"])

    schema = docs.drop(text).schema.add("fp", "long")
    return docs.mapInArrow(run, schema)


def near_links(fps: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct ``fp`` values at most ``MAX_BITS`` apart.

    Cut into two segments, one segment of such a pair differs by at most one
    bit, so the pair shares a segment variant with that bit wiped out.
    Fingerprints with an equal variant are joined and verified. Where more
    than ``BUCKET`` share one, comparing all pairs would grow with the square
    of the group; there each is joined to the 64-bit patterns at most one bit
    away, on which two meet just if they are at most two bits apart.
    """
    def variants(high: int) -> str:
        half = "shiftrightunsigned(fp, 32)" if high else "fp & 4294967295L"
        return (f"transform(sequence(0, 31), i -> (({half}) & ~shiftleft(1L, i))"
                f" | shiftleft(cast(i + {32 * high} as bigint), 32))")

    def rows(a, b):
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    def compare(key, fp):
        start = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
        size = np.diff(np.r_[start, len(key)])
        many = np.repeat(size > BUCKET, size)
        hot = np.unique(fp[many])
        yield rows(hot, [None] * len(hot))
        key, fp = key[~many], fp[~many]
        for step in range(1, min(BUCKET, len(key))):
            same = np.flatnonzero(key[step:] == key[:-step])
            a, b = fp[same], fp[same + step]
            near = np.bitwise_count((a ^ b).view(np.uint64)) <= MAX_BITS
            yield rows(a[near], b[near])

    def pairs(batches):
        key, fp = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            key = np.concatenate([key, batch.column("key").to_numpy()])
            fp = np.concatenate([fp, batch.column("fp").to_numpy()])
            if not len(key):
                continue
            last = int(np.searchsorted(key, key[-1]))
            yield from compare(key[:last], fp[:last])
            if len(key) - last > BUCKET:  # report the open group now and keep only enough to know it as large
                yield from compare(key[last:], fp[last:])
            key, fp = key[last:][: BUCKET + 1], fp[last:][: BUCKET + 1]
        yield from compare(key, fp)

    keyed = fps.select("fp", F.explode(F.expr(f"concat({variants(0)}, {variants(1)})")).alias("key"))
    found = materialize(keyed.repartition("key").sortWithinPartitions("key").mapInArrow(pairs, "a long, b long").distinct())
    flips = F.expr("concat(array(a), transform(sequence(0, 63), i -> a ^ shiftleft(1L, i)))")
    met = found.filter("b is null").select("a", F.explode(flips).alias("z"))
    stars = met.join(met.groupBy("z").agg(F.min("a").alias("b")), "z").filter("a <> b").select("a", "b")
    return found.filter("b is not null").unionByName(stars.distinct())


def near_duplicates(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``docs`` without ``text``, with ``fp`` and ``component_id``, the smallest ``doc_id`` reachable.

    Documents are linked whose fingerprints differ in at most ``MAX_BITS``
    bits; equal texts always are, as are all texts without a word (fingerprint
    0). Each distinct fingerprint is compared once, however many documents
    have it. Repeated rows keep their number; ``component_id`` is NULL only
    if no linked document has an id.
    """
    own = materialize(fingerprints(docs, shingle))
    distinct = own.groupBy("fp").agg(F.min("doc_id").alias("least"))
    roots = connected_components(near_links(distinct))
    rooted = distinct.join(roots, distinct.fp == roots.node, "left").select(
        "fp", "least", F.coalesce("root", "fp").alias("root"))
    named = rooted.join(rooted.groupBy("root").agg(F.min("least").alias("component_id")), "root")
    return own.join(named.select("fp", "component_id"), "fp")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate component of every document: ``doc_id, fingerprint, component_id``.

    A fingerprint is 16 hex digits of the SimHash over 3-word shingles.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return near_duplicates(docs).select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: that with the smallest ``doc_id``.

    Of rows that repeat this ``doc_id`` one stays, as does one of a group
    without ids. Extra columns are kept.
    """
    key = F.xxhash64("doc_id", "text")
    keyed = docs.select("doc_id", "text", key.alias("row_key"))
    groups = near_duplicates(keyed)
    best = groups.groupBy("component_id", F.when(F.col("component_id").isNull(), F.col("fp")).alias("fp")).agg(
        F.min_by("row_key", F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("row_key"))
    unique = best.select("row_key").distinct()
    mark = "kept_row_key"
    while mark in docs.columns:
        mark += "_"
    kept = docs.withColumn(mark, key).join(unique.withColumnRenamed("row_key", mark), mark, "left_semi")
    return kept.dropDuplicates([mark]).drop(mark)
