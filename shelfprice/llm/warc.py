"""Web pages as WARC archives: a sharded writer with the same output on every run, and a reader.

Pages are sorted by id into ranges, and a task writes each range as a series of files that
are closed once they reach a compressed size. Records carry newly made HTTP headers and
digests. A page whose payload another page also has is written as a revisit of it.

A file is written under a temporary name and then moved to its final one. Names and contents
depend only on the range, so a task that runs twice replaces its files with equal ones. The
manifest, a table with every file's name, size and checksum, is written last by Spark's own
committer; files that it does not list are not part of the archive.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfprice.llm.common import staged, table, text_slices
from shelfprice.settings import new_run_dir

MIN_REVISIT_BYTES = 1000
FILE_BYTES = 256 << 20
DATE = "2000-01-01T00:00:00Z"  # pages carry no time of capture
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "path string, records long, bytes long, sha256 string"
RECORDS = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload string"


def digest_header(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(page_id: int | None, copy: int, url: str | None, payload: bytes, revisits: str | None) -> bytes:
    """One compressed WARC record; `revisits` is the number of the page it repeats, if any."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    if revisits is None:
        block += payload
    number = "" if page_id is None else page_id
    lines = [
        "WARC/1.1", f"WARC-Type: {'response' if revisits is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{number}:{copy}>", f"WARC-Date: {DATE}",
        f"WARC-Target-URI: {quote(url or 'about:blank', safe=''.join(map(chr, range(33, 127))))}",
        f"WARC-Payload-Digest: {digest_header(payload)}", f"WARC-Block-Digest: {digest_header(block)}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
    ]
    if revisits is not None:
        lines += [f"WARC-Profile: {IDENTICAL}", f"WARC-Refers-To: <urn:page:{revisits}:0>"]
    return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 6, mtime=0)


class ShardWriter:
    """Writes the records of one range as files of about `limit` bytes."""

    def __init__(self, folder: str, shard: int, limit: int):
        self.store, self.folder = fs.FileSystem.from_uri(folder)
        self.uri, self.shard, self.limit = folder, shard, limit
        self.files: list[tuple[str, int, int, str]] = []
        self.out = None

    def add(self, data: bytes) -> None:
        if self.out is None:
            self.name = f"pages-{self.shard:06d}-{len(self.files):05d}.warc.gz"
            self.temporary = f"{self.folder}/.{self.name}.{uuid.uuid4().hex}"
            self.out, self.records, self.bytes, self.sum = self.store.open_output_stream(self.temporary), 0, 0, hashlib.sha256()
        self.out.write(data)
        self.sum.update(data)
        self.records, self.bytes = self.records + 1, self.bytes + len(data)
        if self.bytes >= self.limit:
            self.close()

    def close(self) -> None:
        if self.out is not None:
            self.out.close()
            self.store.move(self.temporary, f"{self.folder}/{self.name}")
            self.files.append((f"{self.uri}/{self.name}", self.records, self.bytes, self.sum.hexdigest()))
            self.out = None


def write_archive(pages: DataFrame, folder: str, file_bytes: int = FILE_BYTES, min_revisit_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Write a record for every row of `pages` (page_id, url, html) to WARC files in `folder`, a new
    folder (path or URI) that all executors share, and return the manifest.

    A null html is an empty payload and a null url is about:blank. Of pages with equal payloads of
    at least `min_revisit_bytes`, the one with the largest page_id holds it; of repeated rows, the first.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), "url", payload.alias("html"), F.sha2(payload, 256).alias("digest"))
    repeated = staged(
        rows.where(F.octet_length("html") >= min_revisit_bytes).groupBy("digest")
        .agg(F.count("*").alias("n"), F.max("page_id").alias("holder")).where("n > 1").drop("n"), "repeated-payloads")
    ranged = rows.join(repeated.withColumn("repeats", F.lit(True)), "digest", "left").repartitionByRange("page_id")
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = ShardWriter(folder, TaskContext.get().partitionId(), file_bytes)
        last, copy, held = object(), 0, set()
        for batch in text_slices(batches, "html", 8_000_000):
            for page_id, url, html, digest, repeats, holder in zip(*(c.to_pylist() for c in batch.columns)):
                if page_id != last:
                    last, copy, held = page_id, 0, set()
                revisits = None
                if repeats and (page_id != holder or digest in held):
                    revisits = "" if holder is None else str(holder)
                held.add(digest)
                writer.add(record(page_id, copy, url, html.encode(), revisits))
                copy += 1
        writer.close()
        yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in writer.files], kind) for i, kind in enumerate(
            (pa.string(), pa.int64(), pa.int64(), pa.string()))], ["path", "records", "bytes", "sha256"])

    ordered = ranged.sortWithinPartitions("page_id", "digest").select("page_id", "url", "html", "digest", "repeats", "holder")
    manifest = f"{folder}/manifest"
    ordered.mapInArrow(write, MANIFEST).write.parquet(manifest)
    return pages.sparkSession.read.schema(MANIFEST).parquet(manifest)


def parsed_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers, block) of each record of an uncompressed WARC stream."""
    while stream.readline():
        headers = {}
        while (line := stream.readline().decode().rstrip("\r\n")):
            name, _, value = line.partition(": ")
            headers[name] = value
        yield headers, stream.read(int(headers["Content-Length"]))
        stream.read(4)


def read_archive(manifest: DataFrame) -> DataFrame:
    """Every record of the files in `manifest`: page_id, url, payload_bytes, payload_digest (SHA-1 in
    hex), record_type, refers_to (for a revisit the page that holds its payload) and payload (null for
    a revisit). Fails if a record's block does not match its digest."""

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (path for frame in frames for path in frame["path"]):
            store, name = fs.FileSystem.from_uri(path)
            rows, size = [], 0
            with store.open_input_stream(name, compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                for headers, block in parsed_records(stream):
                    if digest_header(block) != headers["WARC-Block-Digest"]:
                        raise ValueError(f"damaged record {headers['WARC-Record-ID']} in {path}")
                    http, _, payload = block.partition(b"\r\n\r\n")
                    page, holder = ((int(n) if (n := headers.get(h, "::").split(":")[2]) else None) for h in ("WARC-Record-ID", "WARC-Refers-To"))
                    response = headers["WARC-Type"] == "response"
                    rows.append((
                        page, headers["WARC-Target-URI"], int(re.search(rb"Content-Length: (\d+)", http)[1]),
                        base64.b32decode(headers["WARC-Payload-Digest"][5:]).hex(), headers["WARC-Type"], holder,
                        payload.decode() if response else None))
                    size += len(payload)
                    if size > 8_000_000:
                        yield frame_of(rows)
                        rows, size = [], 0
            yield frame_of(rows)

    def frame_of(rows: list[tuple]) -> pd.DataFrame:
        frame = pd.DataFrame(rows, columns=[column.split()[0] for column in RECORDS.split(", ")])
        return frame.astype({"page_id": "Int64", "refers_to": "Int64"})

    return manifest.select("path").repartition(max(1, manifest.count())).mapInPandas(read, RECORDS)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages of a tables folder in the session's shared folder and list the records read back."""
    manifest = write_archive(table(spark, folder, "pages"), new_run_dir(spark, "warc"))
    return read_archive(manifest).drop("payload")
