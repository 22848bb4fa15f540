"""Write web pages as WARC archives in shards, and read them back."""

from __future__ import annotations

import gzip
import hashlib
import io
import uuid
from bisect import bisect_right

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiver.operators.ids import running_total
from quiver.session import work_dir

#: A file is closed when it has reached so many compressed bytes.
FILE_BYTES = 16 << 20
#: A shard, which one task writes, gets about so many payload bytes; less where that would give fewer than SHARDS.
SHARD_BYTES, SHARDS = 64 << 20, 64
#: Payloads from this size on are stored once.
REVISIT_BYTES = 100
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record(page_id, url: str | None, payload: bytes, digest: str, refers_to, date: str) -> bytes:
    """One WARC record as a gzip member of its own; a revisit has no payload, but the length and digest of it."""
    revisit = refers_to is not None
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}')}>",
        "WARC-Target-URI": None if url is None else url.replace("\r", "%0D").replace("\n", "%0A"),
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Profile": _REVISIT if revisit else None,
        "WARC-Refers-To": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{refers_to}')}>" if revisit else None,
        "Page-Id": page_id, "Page-Refers-To": refers_to, "Payload-Length": len(payload),
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": 0 if revisit else len(payload),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return gzip.compress(f"WARC/1.1\r\n{head}\r\n".encode() + (b"" if revisit else payload) + b"\r\n\r\n", 6, mtime=0)


def plan_records(pages: DataFrame, copies: str) -> DataFrame:
    """``pages`` with ``digest``, and ``refers_to``: the smallest page with the same payload, if that is another page.

    Payloads that several pages share are first written to ``copies``: Spark
    then knows their size, and need not shuffle all pages if they are few.
    """
    payload = F.coalesce("html", F.lit(""))
    keyed = pages.select("page_id", "url", "html", F.sha2(payload, 256).alias("digest"), F.octet_length(payload).alias("size"))
    first = keyed.filter(F.col("size") >= REVISIT_BYTES).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).filter("n > 1")
    first.write.parquet(copies)
    first = pages.sparkSession.read.parquet(copies)
    other = F.when(F.col("first") != F.col("page_id"), F.col("first"))
    return keyed.join(first, "digest", "left").select("page_id", "url", "html", "digest", other.alias("refers_to"), "size")


def shard_starts(pages: DataFrame) -> list:
    """The smallest page of every shard but the first, in order: one for each ``SHARD_BYTES``, so always a short list.

    Found from the exact sizes of all pages, so that it depends on the rows alone.
    """
    sizes = pages.filter("page_id is not null").groupBy("page_id").agg(F.sum(F.coalesce(F.octet_length("html"), F.lit(0)) + 1).alias("size"))
    placed = running_total(sizes, ["page_id"], "size", out="before")
    total = placed.agg(F.max(F.col("before") + F.col("size"))).first()[0] or 0
    shard = F.floor(F.col("before") / max(1, min(SHARD_BYTES, total // SHARDS)))
    return [r[0] for r in placed.groupBy(shard.alias("shard")).agg(F.min("page_id")).orderBy("shard").select("min(page_id)").collect()][1:]


def write_archives(pages: DataFrame, out: str, date: str = "1970-01-01T00:00:00Z", file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write ``pages(page_id, url, html)`` below ``out`` and return the manifest: ``file, records, bytes, sha256``.

    Records are sorted by page over all files, with pages without an id
    first. A task writes under a temporary name and renames a full file; names
    and bytes depend on the rows alone, so any cluster writes the same
    archives, and a task that runs again replaces its files by equal ones.
    The manifest is written last, and only files in it count.
    """
    planned = plan_records(pages, f"{out}/copies")
    starts = shard_starts(pages)
    shared = pages.sparkSession.sparkContext.broadcast(starts)

    @F.arrow_udf("int")
    def shard_of(ids: pa.Array) -> pa.Array:
        return pa.array([0 if i is None else bisect_right(shared.value, i) for i in ids.to_pylist()], pa.int32())

    def run(batches):
        store, root = fs.FileSystem.from_uri(out)
        store.create_dir(f"{root}/data")
        shard, number, buffer, records, done = 0, 0, io.BytesIO(), 0, []

        def close():
            nonlocal number, buffer, records
            name, body = f"part-{shard:06d}-{number:05d}.warc.gz", buffer.getvalue()
            temporary = f"{root}/data/.{name}.{TaskContext.get().taskAttemptId()}"
            with store.open_output_stream(temporary, compression=None) as f:
                f.write(body)
            store.move(temporary, f"{root}/data/{name}")
            done.append((name, records, len(body), hashlib.sha256(body).hexdigest()))
            number, buffer, records = number + 1, io.BytesIO(), 0

        for b in batches:
            for of, page_id, url, html, digest, refers_to in zip(*(b.column(c) for c in ("shard", "page_id", "url", "html", "digest", "refers_to"))):
                if of.as_py() != shard:
                    if records:
                        close()
                    shard, number = of.as_py(), 0
                payload = (html.as_py() or "").encode("utf-8", "surrogatepass")
                buffer.write(record(page_id.as_py(), url.as_py(), payload, digest.as_py(), refers_to.as_py(), date))
                records += 1
                if buffer.tell() >= file_bytes:
                    close()
        if records:
            close()
        yield pa.RecordBatch.from_pylist([dict(zip(("file", "records", "bytes", "sha256"), x)) for x in done], schema=pa.schema(
            [("file", pa.string()), ("records", pa.int64()), ("bytes", pa.int64()), ("sha256", pa.string())]))

    placed = planned.withColumn("shard", shard_of("page_id")).repartitionById(len(starts) + 1, "shard")
    ordered = placed.sortWithinPartitions("shard", "page_id", "digest", "url")
    written = ordered.mapInArrow(run, "file string, records long, bytes long, sha256 string")
    written.write.parquet(f"{out}/manifest")
    return pages.sparkSession.read.parquet(f"{out}/manifest")


def parse_records(body: bytes):
    """``(fields, payload)`` of each record of a compressed archive."""
    with gzip.open(io.BytesIO(body)) as f:
        while f.readline():
            fields = {}
            while line := f.readline().rstrip(b"\r\n"):
                name, value = line.decode().split(": ", 1)
                fields[name] = value
            payload = f.read(int(fields["Content-Length"]))
            f.read(4)
            yield fields, payload


def read_archives(spark: SparkSession, out: str, id_type: str = "bigint") -> DataFrame:
    """``page_id, url, html, payload_bytes, payload_digest, record_type, refers_to`` of all records in the manifest below ``out``.

    ``html`` is NULL for revisits. Lengths and digests of responses are
    computed from the payload read.
    """
    names = ["page_id", "url", "html", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    kinds = [pa.string(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.string()]
    schema = pa.schema(list(zip(names, kinds)))

    def run(batches):
        for b in batches:
            for body in b.column("content"):
                rows = []
                for fields, payload in parse_records(body.as_py()):
                    new = fields["WARC-Type"] == "response"
                    rows.append(dict(zip(names, (
                        fields.get("Page-Id"), fields.get("WARC-Target-URI"), payload.decode("utf-8", "surrogatepass") if new else None,
                        len(payload) if new else int(fields["Payload-Length"]),
                        hashlib.sha256(payload).hexdigest() if new else fields["WARC-Payload-Digest"].removeprefix("sha256:"),
                        fields["WARC-Type"], fields.get("Page-Refers-To")))))
                    if len(rows) == 1000:
                        yield pa.RecordBatch.from_pylist(rows, schema=schema)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    manifest = spark.read.parquet(f"{out}/manifest")
    if manifest.isEmpty():
        files = spark.createDataFrame([], "content binary")
    else:
        files = spark.read.format("binaryFile").load(f"{out}/data").withColumn("file", F.element_at(F.split("path", "/"), -1))
        files = files.join(manifest.select("file"), "file", "left_semi").select("content")
    rows = files.mapInArrow(run, "page_id string, url string, html string, payload_bytes long, payload_digest string, record_type string, refers_to string")
    return rows.withColumns({c: F.col(c).cast(id_type) for c in ("page_id", "refers_to")})


def archived_pages(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write all pages as archives and return what reading them back gives, one row per page."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    out = out or work_dir(spark, "warc")
    write_archives(pages, out)
    return read_archives(spark, out, pages.schema["page_id"].dataType.simpleString()).drop("html", "url")
