"""WARC archives: a writer that stores equal payloads once, and a reader that splits archives by byte ranges.

Every record is a gzip member of its own.  A reading task gets a range of a
file, looks for the gzip magic number, and takes a place for a record's start
only if the member there unpacks to a WARC header.  It owns the records that
start in its range and reads the last one to its end, so ranges may be cut
anywhere.  Behind each record must come another one or the end of the file;
anything else is damage and an error, never a record less.

Files are listed by Spark and opened by ``pyarrow.fs``, so folders may lie in any
store that both support and all executors reach.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path
from .staging import staged

LEAST_REVISIT_BYTES = 1000
SPLIT_BYTES = 64 << 20
MAGIC = b"\x1f\x8b\x08"
READ_BYTES = 1 << 20


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The store of a path in any of Spark's forms, and the path in it."""
    scheme, found, rest = path.partition(":/")
    if not found or scheme == "file":
        return fs.LocalFileSystem(), f"/{rest.lstrip('/')}" if found else path
    return fs.FileSystem.from_uri(f"{'s3' if scheme in ('s3a', 's3n') else scheme}:/{rest}")


def record(page_id: int | None, url: str | None, digest: str, size: int, refers_to: int | None, payload: bytes) -> bytes:
    """One record as a gzip member."""
    kind = "response" if refers_to is None else "revisit"
    head = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Payload-Digest: sha1:{digest}", f"X-Payload-Length: {size}"]
    if url is not None:
        head.append("WARC-Target-URI: " + "".join(url.splitlines()))
    if refers_to is not None:
        head.append(f"WARC-Refers-To: <urn:page:{refers_to}>")
    head += [f"Content-Length: {len(payload)}", "", ""]
    pack = zlib.compressobj(1, zlib.DEFLATED, 31)
    return pack.compress("\r\n".join(head).encode()) + pack.compress(payload) + pack.compress(b"\r\n\r\n") + pack.flush()


def _write(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open(folder)
        path, size, out = f"{root}/{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            for r in zip(*(batch.column(c) for c in ("page_id", "url", "digest", "size", "refers_to", "payload"))):
                out = out or store.open_output_stream(path, compression=None)
                data = record(*(x.as_py() for x in r))
                out.write(data)
                size += len(data)
        if out:
            out.close()
            yield pa.record_batch({"name": [path.rsplit("/", 1)[1]], "bytes": [size]})

    return run


def write_warc(pages: DataFrame, folder: str, least: int = LEAST_REVISIT_BYTES) -> None:
    """Write a record for each row of ``pages`` (page_id, url, html) into the new folder ``folder``.

    Of equal payloads of ``least`` bytes or more, the one with the largest
    page_id is a response; the others are revisits without payload that refer
    to it.  A null html is an empty payload.  The table ``files`` in the folder
    names the finished archives; a failed task's files aren't in it.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha1("payload")).withColumn("size", F.octet_length("payload").cast("long"))
    large = pages.select("page_id", payload.alias("payload")).filter(F.octet_length("payload") >= least).select("page_id", F.sha1("payload").alias("digest"))
    shared = staged(large.groupBy("digest").agg(F.max("page_id").alias("response"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n"), "warc-shared")
    revisits = large.join(shared, "digest").filter(F.col("page_id") < F.col("response")).select("page_id", F.col("response").alias("refers_to"), "digest").distinct()
    rows = rows.join(revisits, ["page_id", "digest"], "left")
    rows = rows.withColumn("payload", F.when(F.col("refers_to").isNull(), F.col("payload")).otherwise(F.lit(b"")))
    store, root = _open(folder)
    store.create_dir(root, recursive=True)
    rows.mapInArrow(_write(folder), "name string, bytes long").write.parquet(f"{folder}/files")


_RECORD = pa.schema([("record_id", pa.string()), ("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])


class _Window:
    """A file's bytes from some place on, read as they are needed."""

    def __init__(self, file: pa.NativeFile, at: int):
        self.file, self.at, self.data = file, at, b""
        file.seek(at)

    def more(self) -> bool:
        new = self.file.read(READ_BYTES)
        self.data += new
        return bool(new)

    def drop(self, n: int) -> None:
        self.data, self.at = self.data[n:], self.at + n


def _member(window: _Window, whole: bool) -> tuple[bytes, int] | None:
    """The unpacked member at the window's start and its packed size, or None if no WARC record begins there.

    Without ``whole``, only as much is unpacked as the check needs.
    """
    unpack, out, used = zlib.decompressobj(31), [], 0
    size = 0
    while not unpack.eof:
        if used == len(window.data) and not window.more():
            return None
        part = window.data[used:]
        try:
            new = unpack.decompress(part) if whole else unpack.decompress(part, 64)
        except zlib.error:
            return None
        out.append(new)
        size += len(new)
        used = len(window.data) - len(unpack.unused_data)
        if size >= 5 and not b"".join(out[:5])[:5] == b"WARC/"[: min(5, size)]:
            return None
        if size >= 5 and not whole:
            return b"", 0
    return b"".join(out), used


def members(file: pa.NativeFile, start: int, stop: int) -> Iterator[bytes]:
    """The records that start at ``start`` or later and before ``stop``."""
    window = _Window(file, start)
    # From the file's start on, and behind each record, the next one must follow at once.
    due = start == 0
    while window.at < stop or due:
        if due:
            if not window.data and not window.more():
                return
            if not _member(window, whole=False):
                raise ValueError(f"no WARC record begins at byte {window.at}, where one is due")
            if window.at >= stop:
                return
        else:
            at = window.data.find(MAGIC)
            if at < 0:
                window.drop(max(0, len(window.data) - len(MAGIC) + 1))
                if not window.more():
                    return
                continue
            window.drop(at)
            if window.at >= stop:
                return
            if not _member(window, whole=False):
                window.drop(1)
                continue
        found = _member(window, whole=True)
        if not found:
            raise ValueError(f"the WARC record at byte {window.at} is damaged or cut off")
        yield found[0]
        window.drop(found[1])
        due = True


PAGE = "<urn:page:"


def parse(data: bytes, with_payload: bool) -> dict:
    """One record.  Of an HTTP response the payload is what follows its headers, as it was sent."""
    head, _, body = data.partition(b"\r\n\r\n")
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    fields = {name.strip().lower(): value.strip() for name, _, value in lines}
    record_id, refers_to = fields.get("warc-record-id"), fields.get("warc-refers-to")
    number = lambda name: int(name[len(PAGE) : -1]) if name and name.startswith(PAGE) and len(name) > len(PAGE) + 1 else None
    payload, digest = body[: int(fields["content-length"])], fields.get("warc-payload-digest", "").removeprefix("sha1:")
    kind, http = fields["warc-type"], fields.get("content-type", "").startswith("application/http")
    if http:
        payload = payload.partition(b"\r\n\r\n")[2]
    if len(digest) == 32:
        digest = base64.b32decode(digest.upper()).hex()
    own = hashlib.sha1(payload).hexdigest()
    size = int(fields.get("x-payload-length", len(payload)))
    # Of HTTP responses the digest may be that of the decoded payload.
    if kind == "response" and not http and (digest not in ("", own) or len(payload) != size):
        raise ValueError(f"record {record_id} doesn't match its digest")
    return {"record_id": record_id, "page_id": number(record_id), "url": fields.get("warc-target-uri"), "payload_bytes": size, "payload_digest": digest or own, "record_type": kind, "refers_to": number(refers_to), "payload": payload if with_payload else None}


def _read(with_payload: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                store, path = _open(r["path"])
                with store.open_input_file(path) as file:
                    rows, size = [], 0
                    for data in members(file, r["start"], r["stop"]):
                        rows.append(parse(data, with_payload))
                        size += len(data) if with_payload else 100
                        if size > 8 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema=_RECORD)
                            rows, size = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema=_RECORD)

    return run


def _read_ranges(files: DataFrame, split_bytes: int, with_payload: bool) -> DataFrame:
    """The records of ``files`` (path, bytes)."""
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("bytes") - 1, F.lit(split_bytes).cast("long")))
    ranges = files.filter("bytes > 0").select("path", starts.alias("start")).withColumn("stop", F.col("start") + split_bytes)
    n = max(1, ranges.count())
    columns = "record_id string, page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
    return ranges.repartition(n, "path", "start").mapInArrow(_read(with_payload), columns)


def read_warc(spark: SparkSession, folder: str, split_bytes: int = SPLIT_BYTES, with_payload: bool = True) -> DataFrame:
    """The records that ``write_warc`` wrote: record_id, page_id, url, payload_bytes, payload_digest, record_type, refers_to, payload.

    ``payload`` is null without ``with_payload``.
    """
    files = spark.read.parquet(f"{folder}/files").select(F.concat(F.lit(f"{folder}/"), "name").alias("path"), "bytes")
    return _read_ranges(files, split_bytes, with_payload)


def read_archives(spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES, with_payload: bool = True) -> DataFrame:
    """The records of all archives (``*.warc.gz``, one gzip member a record) in a folder or glob, in the columns of ``read_warc``.

    Numbers of pages are null where other writers chose the ids.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(path)
    return _read_ranges(files.select("path", F.col("length").alias("bytes")), split_bytes, with_payload)


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write the archives of ``pages`` and list their records as read back."""
    path = scratch_path(spark, "warc")
    write_warc(spark.read.parquet(f"{folder}/pages.parquet"), path)
    return read_warc(spark, path, with_payload=False).drop("payload", "url", "record_id")
