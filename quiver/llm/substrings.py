"""Remove passages that stand more than once in a corpus, found by full-text indexes over shards of it."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quiver.llm.fmindex import FMIndex
from quiver.llm.text import CHUNK_BYTES, Words, chunks, find_words, mix, span_hashes, windows, word_hashes
from quiver.session import materialize

#: A window of so many words that starts anywhere else makes its words repeated.
WINDOW = 35
#: Words in a run by which equal windows find each other.
RUN = 12
#: Words in one index; and pieces with the same run in it, before they are split over several.
SHARD_WORDS, SHARD_GROUP = 1_500_000, 2_000


def squeeze(docs: DataFrame) -> DataFrame:
    """``docs`` with ``text`` compressed to ``packed``, since texts are shuffled twice."""
    others = [c for c in docs.columns if c != "text"]

    def run(batches):
        compress = zstandard.ZstdCompressor(level=3).compress
        for b in batches:
            texts = [compress((t.as_py() or "").encode("utf-8", "surrogatepass")) for t in b.column("text")]
            yield pa.RecordBatch.from_arrays([b.column(c) for c in others] + [pa.array(texts, pa.binary())], [*others, "packed"])

    return docs.mapInArrow(run, T.StructType([docs.schema[c] for c in others] + [T.StructField("packed", T.BinaryType())]))


def pieces(words: Words) -> dict[str, np.ndarray]:
    """All windows of each text, cut into pieces that share their smallest run of ``RUN`` words.

    Equal windows have equal smallest runs, wherever they stand. A piece has
    ``n`` windows from word ``start`` of text ``text`` on; ``run`` is a hash.
    """
    at = windows(words, WINDOW)
    hashes = word_hashes(words)
    if not len(at):
        return dict.fromkeys(("run", "text", "start", "n"), np.zeros(0, np.int64)) | {"hashes": hashes}
    here = np.arange(len(hashes) - RUN + 1)
    run = span_hashes(hashes, here, here + RUN)
    low = np.uint64((1 << 30) - 1)
    least = run & ~low | here.astype(np.uint64)  # equal runs: the first in the window
    for step in (1, 2, 4, 8):
        least = np.minimum(least[:-step], least[step:])
    least = np.minimum(least[:-8], least[8:])  # over WINDOW - RUN + 1 = 24 runs
    place = (least[at] & low).astype(np.int64)
    text = words.text_of()[at]
    opens = np.flatnonzero(np.r_[True, (place[1:] != place[:-1]) | (text[1:] != text[:-1])])
    return {"run": run[place[opens]].view(np.int64), "text": text[opens], "start": at[opens] - words.first[text[opens]],
            "n": np.diff(np.r_[opens, len(at)]), "hashes": hashes}


def shared_pieces(docs: DataFrame) -> DataFrame:
    """``row_key, start, n, run, copies`` of all pieces of ``docs(row_key, text)`` whose run stands in several pieces."""
    def run(batches):
        for batch in batches:
            for part in chunks(batch):
                p = pieces(find_words(part.column("text")))
                keys = part.column("row_key").take(pa.array(p["text"]))
                yield pa.RecordBatch.from_arrays([pa.array(p["run"]), keys, pa.array(p["start"].astype(np.int32)),
                                                  pa.array(p["n"].astype(np.int16))], ["run", "row_key", "start", "n"])

    found = docs.mapInArrow(run, "run long, row_key long, start int, n short")
    counts = materialize(found.groupBy("run").agg(F.count("*").alias("copies")).filter("copies > 1"))
    return found.join(counts, "run")  # with the counts at hand, Spark can split a run that stands in very many pieces


def cut_pieces(packed: DataFrame, shared: DataFrame) -> DataFrame:
    """The words of all shared pieces, each with the shard group it belongs to: ``route, split, row_key, start, words``.

    Pieces with the same run go to one group. A run that stands in more than
    ``SHARD_GROUP`` pieces is split over several groups.
    """
    def run(batches):
        expand = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for part in chunks(batch, "packed", CHUNK_BYTES // 2):
                words = find_words(pa.array([expand(t.as_py()) for t in part.column("packed")], pa.binary()).cast(pa.string()))
                codes = (word_hashes(words) >> np.uint64(32)).astype(np.uint32)
                lists = part.column("pieces")
                of = np.repeat(np.arange(part.num_rows), np.diff(lists.offsets.to_numpy()))
                start, n, anchor, copies = (x.to_numpy(zero_copy_only=False).astype(np.int64) for x in lists.flatten().flatten())
                keys = part.column("row_key").to_numpy()[of]
                parts = -(-copies // SHARD_GROUP)
                salt = (mix(keys.view(np.uint64) + start.astype(np.uint64)) >> np.uint64(1)).astype(np.int64) % parts
                length = n + WINDOW - 1
                ends = np.cumsum(length)
                take = np.repeat(words.first[of] + start - ends + length, length) + np.arange(length.sum())
                body = pa.Array.from_buffers(pa.binary(), len(of), [None, pa.py_buffer(np.r_[0, 4 * ends].astype(np.int32)), pa.py_buffer(codes[take])])
                yield pa.RecordBatch.from_arrays([pa.array(mix(anchor.view(np.uint64) + salt.astype(np.uint64)).view(np.int64)), pa.array(parts > 1),
                                                  pa.array(keys), pa.array(start.astype(np.int32)), body], ["route", "split", "row_key", "start", "words"])

    wanted = shared.groupBy("row_key").agg(F.collect_set(F.struct("start", "n", "run", "copies")).alias("pieces"))
    return packed.join(wanted, "row_key").mapInArrow(run, "route long, split boolean, row_key long, start int, words binary")


def search_shard(table: pa.Table) -> pa.RecordBatch:
    """Repeated spans among the pieces of one shard, as ``row_key, start, stop, window``.

    Equal pieces are indexed once. A split group can't tell whether a window
    that is unique in it stands in its other parts: such windows are reported
    with their hash, as is, without a ``row_key``, one of each repeated kind.
    """
    column = table.column("words").combine_chunks()
    column = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
    bounds = np.frombuffer(column.buffers()[1], np.int32)[column.offset: column.offset + len(column) + 1].astype(np.int64) // 4
    codes = np.frombuffer(column.buffers()[2], np.uint32)[bounds[0]: bounds[-1]]
    bounds = bounds - bounds[0]
    spread = mix(codes.astype(np.uint64) + np.uint64(1))
    _, one, kind, copies = np.unique(span_hashes(spread, bounds[:-1], bounds[1:]), return_index=True, return_inverse=True, return_counts=True)
    lengths = (bounds[1:] - bounds[:-1])[one]
    take = np.repeat(bounds[one] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
    index = FMIndex(codes[take], lengths)
    again, single = np.flatnonzero(copies > 1), np.flatnonzero(copies == 1)
    which, start, stop = index.repeats(single, lengths, WINDOW)
    which, start, stop = np.r_[again, which], np.r_[np.zeros(len(again), np.int64), start], np.r_[lengths[again], stop]

    keys, base = table.column("row_key").to_numpy(), table.column("start").to_numpy().astype(np.int64)
    split = table.column("split").to_numpy()[one]
    order = np.argsort(which, kind="stable")
    which, start, stop = which[order], start[order], stop[order]
    low, high = np.searchsorted(which, kind), np.searchsorted(which, kind, "right")
    piece = np.repeat(np.arange(len(kind)), high - low)
    span = np.repeat(low, high - low) + np.arange(len(piece)) - np.repeat(np.cumsum(high - low) - (high - low), high - low)
    out = [(keys[piece], base[piece] + start[span], base[piece] + stop[span], None)]

    if split.any():
        first = np.cumsum(lengths) - lengths
        at = np.concatenate([np.arange(first[i], first[i] + lengths[i] - WINDOW + 1) for i in np.flatnonzero(split)])
        of = np.searchsorted(first, at, "right") - 1
        hashes = span_hashes(spread[take], at, at + WINDOW).view(np.int64)
        known = np.zeros(len(take) + 1, np.int64)
        np.add.at(known, first[which] + start, 1)
        np.add.at(known, first[which] + stop - WINDOW + 1, -1)
        known = np.cumsum(known)[at] > 0
        repeated = np.unique(hashes[known])
        out.append((None, np.zeros(len(repeated), np.int64), np.zeros(len(repeated), np.int64), repeated))
        at, of, hashes = at[~known], of[~known], hashes[~known]
        place = base[one][of] + at - first[of]
        out.append((keys[one][of], place, place + WINDOW, hashes))
    return pa.Table.from_batches([pa.RecordBatch.from_arrays([
        pa.nulls(len(a), pa.int64()) if k is None else pa.array(k), pa.array(a.astype(np.int32)), pa.array(b.astype(np.int32)),
        pa.nulls(len(a), pa.int64()) if w is None else pa.array(w)], ["row_key", "start", "stop", "window"]) for k, a, b, w in out]).combine_chunks().to_batches()


def repeated_spans(docs: DataFrame, packed: DataFrame) -> DataFrame:
    """``row_key, start, stop``: word spans of ``docs(row_key, text)``, also given with packed texts, that repeated windows cover; they may overlap or repeat."""
    def run(batches):
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.column("words").nbytes // 4
            if size < SHARD_WORDS:
                continue
            table = pa.Table.from_batches(held)
            routes = table.column("route").to_numpy()
            last = int(np.searchsorted(routes, routes[-1]))
            if last:
                yield from search_shard(table.slice(0, last))
                held = table.slice(last).combine_chunks().to_batches()
                size = sum(b.column("words").nbytes for b in held) // 4
        if held and (table := pa.Table.from_batches(held)).num_rows:
            yield from search_shard(table)

    cut = cut_pieces(packed, shared_pieces(docs))
    sharded = cut.repartition("route").sortWithinPartitions("route")
    found = materialize(sharded.mapInArrow(run, "row_key long, start int, stop int, window long"))
    open_windows = found.filter("window is not null")
    elsewhere = open_windows.groupBy("window").agg(F.count("*").alias("shards")).filter("shards > 1")
    more = open_windows.filter("row_key is not null").join(elsewhere, "window", "left_semi")
    return found.filter("window is null").unionByName(more).select("row_key", "start", "stop")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` without the words that a repeated window of ``WINDOW`` words covers.

    ``text`` becomes the kept words joined by a space; ``n_words`` and
    ``n_removed`` are added. Windows are judged on the input, also those in
    one text or in repeated rows. NULL has no word and becomes empty.
    """
    keep = [c for c in docs.columns if c not in ("text", "n_words", "n_removed")]
    keyed = docs.select("text", F.struct(*keep).alias("row"), F.xxhash64("doc_id", "text").alias("row_key"))
    packed = squeeze(keyed)
    spans = repeated_spans(keyed.select("row_key", "text"), squeeze(keyed.select("row_key", "text"))).groupBy("row_key").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))

    def run(batches):
        expand = zstandard.ZstdDecompressor().decompress
        for b in batches:
            texts, totals, removed = [], [], []
            for text, found in zip(b.column("packed"), b.column("spans")):
                words = expand(text.as_py()).split()
                kept = np.ones(len(words), bool)
                for span in found.as_py() or ():
                    kept[span["start"]: span["stop"]] = False
                totals.append(len(words))
                removed.append(len(words) - int(kept.sum()))
                texts.append(b" ".join(words if kept.all() else [words[i] for i in np.flatnonzero(kept).tolist()]))
            yield pa.RecordBatch.from_arrays([b.column("row"), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(totals, pa.int64()),
                                              pa.array(removed, pa.int64())], ["row", "text", "n_words", "n_removed"])

    schema = T.StructType([keyed.schema["row"], *T.StructType.fromDDL("text string, n_words long, n_removed long").fields])
    clean = packed.join(spans, "row_key", "left").select("row", "packed", "spans").mapInArrow(run, schema)
    return clean.select("row.*", "text", "n_words", "n_removed")


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many words it has, how many stand in repeated passages, and a digest of the others."""
    clean = remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    return clean.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
