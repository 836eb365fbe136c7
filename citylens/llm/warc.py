"""Write and read WARC archives of gzip members, splittable for reading.

Each record is a gzip member of its own.  A reading task gets a byte range of an
archive, looks for the gzip magic, and accepts a candidate if it decodes to a
WARC header.  It owns the records that start inside its range and reads the last
one beyond the end, so each record is read once whatever the ranges are.

Archives are opened with Arrow's file systems (local, HDFS, object stores).  A
writing task that is run again writes a new file; the manifest, committed by
Spark, names only the files of tasks that ended well.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylens.llm.tables import read_table
from citylens.sources.sinks import scratch_folder

SPLIT_BYTES = 32 << 20
#: Tasks that read archives; beyond that each reads several ranges.
READ_TASKS = 100_000
_READ_BYTES = 1 << 20
_MAGIC = b"\x1f\x8b\x08"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_MANIFEST = "archive string, bytes long, records long"
RECORDS = ("archive string, offset long, record_type string, headers map<string,string>, "
           "http_headers map<string,string>, payload binary, payload_sha1 string")


def _record_uri(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _headers(lines: list[tuple[str, object]]) -> bytes:
    """Header lines; line breaks inside a value become spaces."""
    return "".join(f"{k}: {' '.join(str(v).splitlines())}\r\n" for k, v in lines).encode() + b"\r\n"


def _record(page_id, url, html: bytes, digest: str, refers_to) -> bytes:
    http = b"HTTP/1.1 200 OK\r\n" + _headers(
        [("Content-Type", "text/html; charset=utf-8"), ("Content-Length", len(html))])
    block = http if refers_to is not None else http + html
    lines = [("WARC-Type", "response" if refers_to is None else "revisit"),
             ("WARC-Record-ID", _record_uri(page_id)), ("WARC-Target-URI", url or ""),
             ("WARC-Date", "1970-01-01T00:00:00Z"), ("WARC-Payload-Digest", f"sha1:{digest}")]
    if refers_to is not None:
        lines += [("WARC-Profile", _PROFILE), ("WARC-Refers-To", _record_uri(refers_to))]
    lines += [("Content-Type", "application/http;msgtype=response"), ("Content-Length", len(block))]
    packer = zlib.compressobj(3, zlib.DEFLATED, 31)
    return packer.compress(b"WARC/1.1\r\n" + _headers(lines) + block + b"\r\n\r\n") + packer.flush()


def _write_archive(folder: str):
    def run(batches):
        files, place = FileSystem.from_uri(folder)
        files.create_dir(place, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.gz"
        records = size = 0
        with files.open_output_stream(f"{place}/{name}", compression=None) as out:
            for batch in batches:
                for row in zip(*(batch[c] for c in ("page_id", "url", "html", "digest", "refers_to"))):
                    page_id, url, html, digest, refers_to = (x.as_py() for x in row)
                    data = _record(page_id, url, (html or "").encode(),
                                   base64.b32encode(bytes.fromhex(digest)).decode(), refers_to)
                    out.write(data)
                    records, size = records + 1, size + len(data)
        if records:
            yield pa.RecordBatch.from_pydict(
                {"archive": [f"{folder}/{name}"], "bytes": [size], "records": [records]})
        else:
            files.delete_file(f"{place}/{name}")
    return run


def write_warc(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write a record per row of ``pages`` into archives under ``folder``.

    ``pages`` needs page_id, url and html (null: an empty payload); other
    columns are ignored.  Of records with equal payloads of at least
    ``least_bytes`` bytes, the one with the smallest page_id is a response and
    the others revisit it; repeated rows of the smallest id and rows without an
    id are responses.  Returns the manifest (archive, bytes, records), empty
    for an empty table.  Payloads are compared by SHA-1.
    """
    body = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select("page_id", "url", "html").withColumn("digest", F.sha1(body))
    narrow = rows.where(F.length(body) >= least_bytes).select("page_id", "digest").distinct()
    firsts = (narrow.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("page_id").alias("_n"))
              .where(F.col("_n") > 1).drop("_n"))
    revisits = narrow.join(firsts, "digest").where(F.col("page_id") > F.col("refers_to"))
    marked = rows.join(revisits, ["page_id", "digest"], "left")
    manifest = f"{folder}/manifest"
    marked.mapInArrow(_write_archive(f"{folder}/archives"), _MANIFEST).write.parquet(manifest)
    return pages.sparkSession.read.schema(_MANIFEST).parquet(manifest)


class _Window:
    """Bytes of an open archive from ``start`` on, read as they are needed."""

    def __init__(self, file, start: int):
        self.file, self.start, self.data = file, start, b""
        file.seek(start)

    def more(self) -> bool:
        data = self.file.read(_READ_BYTES)
        self.data += data
        return bool(data)

    def drop_to(self, offset: int) -> None:
        self.data = self.data[offset - self.start:]
        self.start = offset


def _member(window: _Window, offset: int) -> tuple[bytes, int] | None:
    """(content, end) of the WARC record at an offset; None if none starts there."""
    unpacker, out, at = zlib.decompressobj(31), bytearray(), offset - window.start
    try:
        while not unpacker.eof:
            piece = window.data[at:at + _READ_BYTES]
            if not piece:
                if not window.more():
                    return None
                continue
            at += len(piece)
            out += unpacker.decompress(piece)
            if len(out) >= 5 and out[:5] != b"WARC/":
                return None
    except zlib.error:
        return None
    return (bytes(out), window.start + at - len(unpacker.unused_data)) if out[:5] == b"WARC/" else None


def _split_headers(data: bytes) -> tuple[dict[str, str], bytes]:
    head, _, rest = data.partition(b"\r\n\r\n")
    pairs = (line.partition(": ") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {k: v for k, _, v in pairs}, rest


def _parse(archive: str, offset: int, content: bytes, with_payload: bool) -> dict:
    headers, rest = _split_headers(content)
    block = rest[:int(headers.get("Content-Length", 0))]
    is_http = headers.get("Content-Type", "").startswith("application/http")
    http, payload = _split_headers(block) if is_http else ({}, block)
    return {"archive": archive, "offset": offset, "record_type": headers.get("WARC-Type"),
            "headers": list(headers.items()), "http_headers": list(http.items()),
            "payload": payload if with_payload else None,
            "payload_sha1": base64.b32encode(hashlib.sha1(payload).digest()).decode()}


def _range_records(archive: str, start: int, stop: int):
    """(offset, content) of each record that starts in [start, stop)."""
    files, place = FileSystem.from_uri(archive)
    with files.open_input_file(place) as file:
        window, at = _Window(file, start), start
        while at < stop:
            found = window.data.find(_MAGIC, at - window.start)
            if found < 0:
                at = max(at, window.start + len(window.data) - len(_MAGIC) + 1)
                window.drop_to(at)
                if not window.more():
                    return
                continue
            at = window.start + found
            if at >= stop:
                return
            record = _member(window, at)
            if record:
                yield at, record[0]
                at = record[1]
                window.drop_to(at)
            else:
                at += 1


def _read_ranges(with_payload: bool, schema: pa.Schema):
    def run(batches):
        for batch in batches:
            for archive, start, stop in zip(*(batch[c].to_pylist() for c in ("archive", "start", "stop"))):
                held, size = [], 0
                for offset, content in _range_records(archive, start, stop):
                    held.append(_parse(archive, offset, content, with_payload))
                    size += len(content) if with_payload else 1024
                    if size >= 4 * _READ_BYTES:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held, size = [], 0
                if held:
                    yield pa.RecordBatch.from_pylist(held, schema)
    return run


def read_warc(archives: DataFrame, split_bytes: int = SPLIT_BYTES, with_payload: bool = True) -> DataFrame:
    """All records of ``archives`` (archive: its URI, bytes: its length).

    Returns one row per record with its offset, type, headers, payload (null if
    not wanted) and the payload's SHA-1 in base32.  Bytes that are no WARC
    record in a gzip member of its own are passed over.
    """
    text = pa.map_(pa.string(), pa.string())
    schema = pa.schema([("archive", pa.string()), ("offset", pa.int64()), ("record_type", pa.string()),
                        ("headers", text), ("http_headers", text), ("payload", pa.binary()),
                        ("payload_sha1", pa.string())])
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("bytes") - 1, F.lit(0)),
                                  F.lit(split_bytes).cast("long")))
    ranges = (archives.select("archive", "bytes", starts.alias("start"))
              .withColumn("stop", F.least("bytes", F.col("start") + split_bytes)))
    tasks = max(1, min(ranges.count(), READ_TASKS))  # a given number, or the few bytes that name ranges meet in one task
    return ranges.repartition(tasks, "archive", "start").mapInArrow(_read_ranges(with_payload, schema), RECORDS)


def archived_pages_job(spark: SparkSession, source: str) -> DataFrame:
    """Archive all pages, read the archives back, and list each page's record."""
    manifest = write_warc(read_table(spark, source, "pages"), scratch_folder(spark, "warc"))
    records = read_warc(manifest, with_payload=False)

    def page(header: str):
        return F.regexp_extract(F.try_element_at("headers", F.lit(header)), "<urn:page:(-?[0-9]*)>", 1).try_cast("long")

    return records.select(
        page("WARC-Record-ID").alias("page_id"),
        F.element_at("http_headers", "Content-Length").cast("long").alias("payload_bytes"),
        F.when(F.col("record_type") == "response", F.col("payload_sha1"))
        .otherwise(F.substring_index(F.element_at("headers", "WARC-Payload-Digest"), ":", -1)).alias("payload_digest"),
        "record_type", page("WARC-Refers-To").alias("refers_to"))
