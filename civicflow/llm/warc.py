"""Web archives: writing, normalising and reading back.

A crawler often leaves one gzip stream over a whole archive, which can only be
read from its start.  The normaliser inflates such a stream once, writes every
record as a gzip member of its own and adds a sidecar index of offsets, so that
any record can then be read alone.  On the way, records whose payload another
record already holds become revisits of it.

Streams are copied in blocks, so memory does not grow with a record or file.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import zlib
from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.llm.shared_files import new_name, open_new, open_random, open_stream
from civicflow.session import cut_lineage, work_dir

#: An archive is closed after this many payload bytes or records.
ARCHIVE_BYTES = 16 << 20
ARCHIVE_RECORDS = 20_000
BLOCK = 1 << 20
DATE = "2026-01-01T00:00:00Z"


def _header(kind: str, name: str, uri: str, digest: str, size: int, refers_to: str | None = None) -> bytes:
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{name}>", f"WARC-Date: {DATE}",
             f"WARC-Target-URI: {uri}", f"WARC-Payload-Digest: sha1:{digest}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {size}"]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return ("\r\n".join(lines) + "\r\n\r\n").encode()


def _fields(stream) -> dict[str, str] | None:
    """The next header block, by lower-case name; None at the end of the stream."""
    first = stream.readline()
    if not first:
        return None
    out = {"": first.decode().strip()}
    while (line := stream.readline()) not in (b"\r\n", b"\n", b""):
        name, _, value = line.decode().partition(":")
        out[name.lower()] = value.strip()
    return out


def _name(field: str) -> str:
    return field.removeprefix("<urn:page:").removesuffix(">")


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write pages as archives of one gzip stream each; one row per record.

    Returns ``path``, ``nth``, ``page_id``, ``payload_digest`` (Base32 SHA-1)
    and ``payload_bytes``.  A missing payload is empty.
    """
    def run(batches) -> Iterator[pa.RecordBatch]:
        out, path, nth, size, rows = None, "", 0, 0, []
        kinds = pa.schema([("path", pa.string()), ("nth", pa.int64()), ("page_id", pa.int64()),
                           ("payload_digest", pa.string()), ("payload_bytes", pa.int64())])
        for batch in batches:
            for page_id, url, html in zip(*(batch.column(c) for c in ("page_id", "url", "html"))):
                if out is None:
                    path, nth, size = new_name(folder, ".warc.gz"), 0, 0
                    raw = open_new(path)
                    out = gzip.GzipFile(fileobj=raw, mode="wb", compresslevel=4, mtime=0)
                payload = (html.as_py() or "").encode()
                digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
                name = "" if page_id.as_py() is None else str(page_id.as_py())
                uri = "".join((url.as_py() or "").split())
                out.write(_header("response", name, uri, digest, len(http) + len(payload)) + http)
                out.write(payload)
                out.write(b"\r\n\r\n")
                rows.append({"path": path, "nth": nth, "page_id": page_id.as_py(),
                             "payload_digest": digest, "payload_bytes": len(payload)})
                nth, size = nth + 1, size + len(payload)
                if size >= ARCHIVE_BYTES or nth >= ARCHIVE_RECORDS:
                    out.close()
                    raw.close()
                    yield pa.RecordBatch.from_pylist(rows, kinds)
                    out, rows = None, []
        if out is not None:
            out.close()
            raw.close()
            yield pa.RecordBatch.from_pylist(rows, kinds)

    return cut_lineage(pages.selectExpr("cast(page_id AS long) AS page_id", "url", "html").mapInArrow(
        run, "path string, nth long, page_id long, payload_digest string, payload_bytes long"))


def revisits(records: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``path``, ``nth`` and ``refers_to`` of the records that repeat a payload.

    Of equal payloads of at least ``least_bytes`` the record with the largest
    page id stays; of repeated ids the last written.  Digests are counted
    before they are joined, so a payload on a third of all pages leaves each
    task as one row.
    """
    repeated = cut_lineage(
        records.where(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest", "payload_bytes")
        .agg(F.count("*").alias("n"), F.max(F.struct("page_id", "path", "nth")).alias("kept"))
        .where(F.col("n") > 1).drop("n"))
    return records.join(repeated, ["payload_digest", "payload_bytes"]).where(
        (F.col("path") != F.col("kept.path")) | (F.col("nth") != F.col("kept.nth"))
    ).select("path", "nth", F.coalesce(F.col("kept.page_id").cast("string"), F.lit("")).alias("refers_to"))


def normalise(source: str, folder: str, refers_to: dict[int, str]) -> str:
    """Rewrite one archive with a gzip member for each record; returns the path of its index.

    ``refers_to`` gives, by place in the archive, the page whose payload a
    record repeats.  The index has a line of JSON for each record: its id, type,
    offset and length, after a first line with the path of the new archive.
    """
    path = new_name(folder, ".warc.gz")
    index, at = [json.dumps({"archive": path})], 0
    with open_stream(source) as raw, gzip.GzipFile(fileobj=raw) as old, open_new(path) as new:
        for nth in count():
            fields = _fields(old)
            if fields is None:
                break
            start, member = at, zlib.compressobj(4, zlib.DEFLATED, 31)

            def put(data: bytes) -> None:
                nonlocal at
                new.write(data)
                at += len(data)

            size = int(fields["content-length"])
            kind, digest = fields["warc-type"], fields["warc-payload-digest"].removeprefix("sha1:")
            name, uri = _name(fields["warc-record-id"]), fields["warc-target-uri"]
            if nth in refers_to:
                http, kind = b"", "revisit"
                while not http.endswith(b"\r\n\r\n"):
                    http += old.readline()
                put(member.compress(_header(kind, name, uri, digest, len(http), refers_to[nth]) + http))
                left, keep = size - len(http), False
            else:
                put(member.compress(_header(kind, name, uri, digest, size)))
                left, keep = size, True
            while left:
                block = old.read(min(left, BLOCK))
                left -= len(block)
                if keep:
                    put(member.compress(block))
            old.read(4)
            put(member.compress(b"\r\n\r\n") + member.flush())
            index.append(json.dumps({"id": name, "type": kind, "offset": start, "length": at - start}))
    with open_new(path + ".index") as out:
        out.write("\n".join(index).encode())
    return path + ".index"


def read_record(archive, offset: int, length: int) -> dict:
    """One record of a normalised archive, read by its place alone; its payload is checked against its digest."""
    archive.seek(offset)
    with gzip.GzipFile(fileobj=pa.BufferReader(archive.read(length))) as member:
        fields, http = _fields(member), _fields(member)
        digest, size = fields["warc-payload-digest"].removeprefix("sha1:"), int(http["content-length"])
        if fields["warc-type"] == "response":
            found, left = hashlib.sha1(), size
            while left:
                block = member.read(min(left, BLOCK))
                if not block:
                    raise ValueError(f"record {fields['warc-record-id']} ends early")
                found.update(block)
                left -= len(block)
            if base64.b32encode(found.digest()).decode() != digest:
                raise ValueError(f"payload of {fields['warc-record-id']} does not match its digest")
    number = lambda text: int(text) if text else None
    return {"page_id": number(_name(fields["warc-record-id"])), "payload_bytes": size, "payload_digest": digest,
            "record_type": fields["warc-type"], "refers_to": number(_name(fields.get("warc-refers-to", "")))}


def archive_pages(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Archive pages, normalise the archives and read every record back through the indexes.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``
    and ``refers_to`` for every row of ``page_id``, ``url`` and ``html``.
    """
    spark = pages.sparkSession
    folder, parts = work_dir(spark, "warc"), int(spark.conf.get("spark.sql.shuffle.partitions"))
    records = write_archives(pages, folder)
    by_file = revisits(records, least_bytes).groupBy("path").agg(
        F.collect_list(F.struct("nth", "refers_to")).alias("repeats"))  # a file has a bounded number of records
    files = records.select("path").distinct().join(by_file, "path", "left").repartition(parts)

    def rewrite(batches):
        for batch in batches:
            for path, repeats in zip(batch.column("path").to_pylist(), batch.column("repeats").to_pylist()):
                index = normalise(path, folder, {r["nth"]: r["refers_to"] for r in repeats or []})
                yield pa.RecordBatch.from_arrays([pa.array([index])], ["index"])

    def read(batches):
        kinds = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                           ("record_type", pa.string()), ("refers_to", pa.int64())])
        for batch in batches:
            for path in batch.column("index").to_pylist():
                with open_stream(path) as file:
                    first, *entries = map(json.loads, file.read().decode().split("\n"))
                with open_random(first["archive"]) as archive:
                    yield pa.RecordBatch.from_pylist(
                        [read_record(archive, e["offset"], e["length"]) for e in entries], kinds)

    indexes = cut_lineage(files.mapInArrow(rewrite, "index string"))
    return indexes.repartition(parts, "index").mapInArrow(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")
