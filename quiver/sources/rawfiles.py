"""Headerless float32 vector files: decode fixed-width records into collection rows.

A file is a run of records of ``dim`` little-endian float32 values.  Files
are numbered in ascending byte order of their path and records in file
order; a record's id is its position in that whole sequence.  A trailing
partial record is ignored and reported.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quiver.functions.vector import DIM
from quiver.operators.ids import dense_index, running_total
from quiver.session import materialize

# Records of a written file: 64 MB of 70 values each.
RECORDS_PER_FILE = 240_000
# Records emitted per Arrow batch when decoding one file.
_RECORDS_PER_BATCH = 65_536


def file_layout(blobs: DataFrame, dim: int = DIM) -> DataFrame:
    """Per file: ``(path, n_records, stray_bytes, first_id)``; first_id counts records of earlier paths."""
    width = 4 * dim
    files = blobs.select("path", F.floor(F.length("content") / F.lit(width)).cast("long").alias("n_records"),
                        F.pmod(F.length("content"), F.lit(width)).cast("int").alias("stray_bytes"))
    return running_total(files, ["path"], "n_records", out="first_id")


def _decode(dim: int):
    width = 4 * dim

    def run(batches):
        for b in batches:
            paths = b.column("path")
            firsts = b.column("first_id").to_numpy(zero_copy_only=False)
            contents = b.column("content")
            for i in range(b.num_rows):
                buf = contents[i].as_buffer()
                n = 0 if buf is None else buf.size // width
                for s in range(0, n, _RECORDS_PER_BATCH):
                    e = min(n, s + _RECORDS_PER_BATCH)
                    vals = np.frombuffer(buf, dtype="<f4", count=(e - s) * dim, offset=s * width)
                    offsets = pa.array(np.arange(0, (e - s + 1) * dim, dim, dtype=np.int32))
                    emb = pa.ListArray.from_arrays(offsets, pa.array(vals.astype(np.float32), pa.float32()))
                    rec = np.arange(s, e, dtype=np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(firsts[i] + rec, pa.int64()), pa.array([paths[i].as_py()] * (e - s), pa.string()),
                         pa.array(rec.astype(np.int32)), emb],
                        names=["vec_id", "path", "record_no", "embedding"])
    return run


RAW_RECORD = T.StructType([
    T.StructField("vec_id", T.LongType()), T.StructField("path", T.StringType()),
    T.StructField("record_no", T.IntegerType()), T.StructField("embedding", T.ArrayType(T.FloatType())),
])


def decode_raw_files(blobs: DataFrame, dim: int = DIM) -> tuple[DataFrame, DataFrame]:
    """Records of every file and the layout of the files.

    Returns ``(records, layout)``: records are ``(vec_id, path, record_no,
    embedding)``; the layout is :func:`file_layout`.  The join that brings
    each file its first id moves one small row per file, never the records.
    """
    layout = file_layout(blobs, dim)
    src = blobs.select("path", "content").join(layout.select("path", "first_id"), "path")
    return src.mapInArrow(_decode(dim), RAW_RECORD), layout


def write_raw_files(vectors: DataFrame, out: str, records_per_file: int = RECORDS_PER_FILE) -> DataFrame:
    """Write valid ``vectors(vec_id, embedding)`` as raw files below ``out/files``, in the order of vec_id.

    Returns ``(record_no, vec_id)``: a row's place in the files, from 0, and
    its id.  One task writes one file, under a temporary name until it is
    whole, so a task that runs again replaces its file by an equal one.
    """
    numbered = dense_index(vectors.select("vec_id", "embedding"), ["vec_id"], out="record_no")
    numbered = materialize(numbered.withColumn("file", F.floor(F.col("record_no") / records_per_file).cast("int")))
    files = (numbered.agg(F.max("file")).first()[0] or 0) + 1

    def run(batches):
        store, root = fs.FileSystem.from_uri(out)
        store.create_dir(f"{root}/files")
        stream, name, temporary = None, None, None

        def close():
            if stream:
                stream.close()
                store.move(temporary, f"{root}/files/{name}")

        for b in batches:
            number = b.column("file").to_numpy()
            for s, e in zip(starts := [0, *(np.flatnonzero(np.diff(number)) + 1).tolist()], [*starts[1:], len(number)]):
                if e > s and name != (new := f"vectors-{number[s]:09d}.f32"):
                    close()
                    name, temporary = new, f"{root}/.{new}.{TaskContext.get().taskAttemptId()}"
                    stream = store.open_output_stream(temporary, compression=None)
                if e > s:
                    stream.write(b.column("embedding").slice(s, e - s).flatten().to_numpy().astype("<f4").tobytes())
        close()
        yield from ()

    placed = numbered.repartitionById(files, "file").sortWithinPartitions("record_no")
    placed.select("file", "embedding").mapInArrow(run, "file int").count()
    return numbered.select("record_no", "vec_id")


def read_records(blobs: DataFrame, dim: int = DIM) -> DataFrame:
    """``(record_no, record BINARY)``: the bytes of every whole record, numbered over all files."""
    width = 4 * dim

    def run(batches):
        for b in batches:
            for first, content in zip(b.column("first_id").to_pylist(), b.column("content")):
                body = content.as_py() or b""
                for s in range(0, len(body) // width, _RECORDS_PER_BATCH):
                    n = min(len(body) // width - s, _RECORDS_PER_BATCH)
                    ends = pa.py_buffer(np.arange(0, (n + 1) * width, width, dtype=np.int32))
                    records = pa.Array.from_buffers(pa.binary(), n, [None, ends, pa.py_buffer(body[s * width: (s + n) * width])])
                    yield pa.RecordBatch.from_arrays([pa.array(np.arange(first + s, first + s + n)), records], ["record_no", "record"])

    source = blobs.select("path", "content").join(file_layout(blobs, dim).select("path", "first_id"), "path")
    return source.mapInArrow(run, "record_no long, record binary")
