"""Web pages as WARC archives: a writer that gives the same files on every run, and a reader."""

from __future__ import annotations

import base64
import gzip
import hashlib
import posixpath
import re
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.tables import commit_file, file_system, output_folder, stored, temporary_name

FILE_BYTES = 256 << 20
RECORD_DATE = "2000-01-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE_URN = re.compile(r"<urn:x-page:(-?\d+)>")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(headers: list[tuple[str, str]], block: bytes) -> bytes:
    """One record as a gzip member of its own; time and file name are left out, so equal input gives equal bytes."""
    lines = "".join(f"{k}: {v}\r\n" for k, v in [*headers, ("Content-Length", str(len(block)))])
    return gzip.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def _page_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    name = f"urn:x-page:{'none' if page_id is None else page_id}"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    headers = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", f"<{name}>"),
               ("WARC-Date", RECORD_DATE), ("WARC-Target-URI", quote(url, safe="!#$%&'()*+,/:;=?@[]~") if url else name),
               ("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}"),
               ("WARC-Block-Digest", f"sha1:{payload_digest(block)}"),
               ("Content-Type", "application/http;msgtype=response")]
    if refers_to is not None:
        headers += [("WARC-Profile", REVISIT_PROFILE), ("WARC-Refers-To", f"<urn:x-page:{refers_to}>")]
    return _record(headers, block)


def _payload() -> Column:
    return F.coalesce(F.col("html"), F.lit("")).cast("binary")


def _digest() -> Column:
    return F.unhex(F.sha1(_payload()))


def revisits(pages: DataFrame, least_bytes: int) -> DataFrame:
    """(page_id, digest, refers_to) of payloads that a page with a larger id also has."""
    digests = stored(pages.where("page_id is not null").select(
        "page_id", _digest().alias("digest"), F.octet_length(_payload()).alias("size"))
        .where(F.col("size") >= least_bytes).drop("size"), "page-digests")
    shared = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("least")) \
        .where("refers_to > least").drop("least")
    return digests.join(shared, "digest").where("page_id < refers_to").select("page_id", "digest", "refers_to").distinct()


def write_warc(pages: DataFrame, least_bytes: int = 0, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Writes a record per page in ascending page_id order; returns the manifest (file, records, bytes).

    Of pages with equal payloads of at least `least_bytes`, the one with the largest id is a response
    record and the others are revisit records that name it. A new file starts once the compressed size
    reaches `file_bytes`. Files get their names when complete; only files in the manifest count.

    A null html is an empty payload, a null url is replaced by the page's own name, and pages without
    an id are response records. Pages with the same id each get a record.
    """
    folder = output_folder(pages.sparkSession, "warc")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        system, path = file_system(folder)
        system.create_dir(path, recursive=True)
        done: list[tuple[str, int, int]] = []
        out, name, temporary, records, size = None, "", "", 0, 0
        marked, target = None, None

        def close() -> None:
            out.close()
            commit_file(system, temporary, posixpath.join(path, name))
            done.append((f"{folder}/{name}", records, size))

        for batch in batches:
            for row in zip(*batch.columns, strict=True):
                page_id, digest, refers_to, url, html = (x.as_py() for x in row)
                if refers_to is not None:
                    marked, target = (page_id, digest), refers_to
                    continue
                refers_to = target if marked == (page_id, digest) else None
                if out is None:
                    name = f"pages-{part:06d}-{len(done):05d}.warc.gz"
                    temporary = temporary_name(path, name)
                    out, records = system.open_output_stream(temporary, compression=None), 0
                    about = _record([("WARC-Type", "warcinfo"), ("WARC-Record-ID", f"<urn:x-file:{name}>"),
                                     ("WARC-Date", RECORD_DATE), ("WARC-Filename", name),
                                     ("Content-Type", "application/warc-fields")], b"format: WARC File Format 1.1\r\n")
                    out.write(about)
                    size = len(about)
                record = _page_record(page_id, url, (html or "").encode(), refers_to)
                out.write(record)
                records, size = records + 1, size + len(record)
                if size >= file_bytes:
                    close()
                    out = None
        if out is not None:
            close()
        if done:
            yield pa.RecordBatch.from_pydict(dict(zip(("file", "records", "bytes"), map(list, zip(*done, strict=True)),
                                                      strict=True)))

    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    # Marks of revisits are sorted in before their pages, so the pages' payloads are shuffled only once.
    place = ["page_id", "digest"]
    records = rows.select("page_id", _digest().alias("digest"), F.lit(None).cast("long").alias("refers_to"), "url", "html")
    ordered = records.unionByName(revisits(rows, least_bytes), allowMissingColumns=True) \
        .repartitionByRange(*place).sortWithinPartitions(*place, F.col("refers_to").asc_nulls_last(), "url")
    return stored(ordered.mapInArrow(write, "file string, records long, bytes long"), "warc-manifest")


def _read_records(source: gzip.GzipFile) -> Iterator[tuple[dict[str, str], bytes]]:
    while line := source.readline():
        if line.strip() != b"WARC/1.1":
            raise ValueError(f"not the start of a WARC record: {line[:40]!r}")
        headers = {}
        while (line := source.readline().strip()):
            name, _, value = line.decode().partition(": ")
            headers[name] = value
        block = source.read(int(headers["Content-Length"]))
        if source.read(4) != b"\r\n\r\n":
            raise ValueError("a WARC record does not end where its header says")
        yield headers, block


def read_warc(manifest: DataFrame) -> DataFrame:
    """The page records of the archives in a manifest; checks every block and payload digest.

    Returns page_id, url, record_type, payload_bytes, payload_digest, refers_to and html (null for revisits).
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.column(0).to_pylist():
                system, path = file_system(file)
                rows, held = [], 0
                with system.open_input_stream(path, compression=None) as raw, gzip.GzipFile(fileobj=raw) as source:
                    for headers, block in _read_records(source):
                        if headers["WARC-Type"] == "warcinfo":
                            continue
                        http, _, payload = block.partition(b"\r\n\r\n")
                        digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                        full = headers["WARC-Type"] == "response"
                        if headers["WARC-Block-Digest"] != f"sha1:{payload_digest(block)}" or \
                                full and payload_digest(payload) != digest:
                            raise ValueError(f"{file}: a digest of {headers['WARC-Record-ID']} does not match")
                        page, target = (_PAGE_URN.fullmatch(headers.get(k, ""))
                                        for k in ("WARC-Record-ID", "WARC-Refers-To"))
                        rows.append({
                            "page_id": page and int(page[1]), "url": headers["WARC-Target-URI"],
                            "record_type": headers["WARC-Type"], "payload_bytes": int(http.rpartition(b": ")[2]),
                            "payload_digest": digest, "refers_to": target and int(target[1]),
                            "html": payload.decode() if full else None})
                        held += len(block)
                        if held > 8 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.int64()),
                        ("html", pa.string())])
    return manifest.select("file").repartition(max(1, manifest.count()), "file").mapInArrow(
        read, "page_id long, url string, record_type string, payload_bytes long, payload_digest string, "
              "refers_to long, html string")


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archives all pages as WARC files, reads them back and lists the records."""
    records = read_warc(write_warc(spark.read.parquet(f"{folder}/pages.parquet")))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
