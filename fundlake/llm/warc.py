"""WARC archives of web pages with a two-level capture index.

Captures are sorted by their URL with the host reversed, and each task writes one
run of them as a WARC file of separately compressed records.  Beside it lies an
index file: the sorted keys with the place of each record, in compressed blocks.
The directory keeps one row per block.  A look-up searches the directory, then
the block, and reads the bytes of single records.
"""

from __future__ import annotations

import base64
import bisect
import gzip
import hashlib
import json
import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.llm.tables import read, saved
from fundlake.session import scratch_dir

#: Payloads with fewer bytes are stored each time.
SMALLEST_SHARED = 1000
BLOCK_LINES = 500
DIRECTORY = ("first_key string, last_key string, warc string, index string, offset long, length long, "
             "warc_offset long, warc_length long")


def capture_key(url: Column) -> Column:
    """``http://www.example.com/a?b`` becomes ``com,example,www)/a?b``; no ``://``: as it is."""
    host = F.lower(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1))
    rest = F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*(.*)\z", 1)
    key = F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest)
    return F.coalesce(F.when(F.contains(url, F.lit("://")), key).otherwise(url), F.lit(""))


def captures(pages: DataFrame) -> DataFrame:
    """Payload, digest and key of every page, and whose payload it repeats.

    Of equal payloads of ``SMALLEST_SHARED`` bytes or more, the page with the
    largest id is stored and the others refer to it.  Null html is an empty
    payload.  Rows that share that largest id are all stored.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    slim = pages.select("page_id", F.sha1(payload).alias("digest"), F.length(payload).alias("bytes"))
    shared = saved(slim.where(F.col("bytes") >= SMALLEST_SHARED).groupBy("digest")
                   .agg(F.max("page_id").alias("stored"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "shared-payloads")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"),
                        capture_key(F.col("url")).alias("key"))
    refers = F.when(~F.col("stored").eqNullSafe(F.col("page_id")), F.col("stored"))
    return rows.join(shared, "digest", "left").withColumn("refers_to", refers).drop("stored")


def record(row: dict) -> bytes:
    """One WARC record: a response, or a revisit with the headers alone."""
    capture = lambda page: f"<urn:capture:{page}>"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(row['payload'])}\r\n\r\n"
    repeats = row["refers_to"] is not None
    block = http.encode() + (b"" if repeats else row["payload"])
    digest = base64.b32encode(bytes.fromhex(row["digest"])).decode()
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if repeats else 'response'}",
             f"WARC-Record-ID: {capture(row['page_id'])}", "WARC-Date: 1970-01-01T00:00:00Z",
             f"WARC-Target-URI: {quote(row['url'] or '', safe='/:?#[]@!$&()*+,;=%~')}",
             f"WARC-Payload-Digest: sha1:{digest}"]
    if repeats:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: {capture(row['refers_to'])}"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse(data: bytes) -> dict:
    """What a record says: type, ids, payload and the digest and size of the full payload."""
    head, _, rest = data.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(headers["Content-Length"])].partition(b"\r\n\r\n")
    page = lambda name: None if (x := headers.get(name, "<urn:capture:None>")[13:-1]) == "None" else x
    repeats = headers["WARC-Type"] == "revisit"
    return {"page_id": page("WARC-Record-ID"), "record_type": headers["WARC-Type"], "refers_to": page("WARC-Refers-To"),
            "payload": None if repeats else payload,
            "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]) if repeats else len(payload),
            "payload_digest": base64.b32decode(headers["WARC-Payload-Digest"][5:]).hex() if repeats else hashlib.sha1(payload).hexdigest()}


def write_archives(rows: DataFrame, folder: str, parts: int) -> DataFrame:
    """Writes ``captures`` rows under ``folder`` and returns the block directory.

    ``folder`` is reachable from all executors.  A repeated task writes files of
    new names; only those of the task that counted are in the directory.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        first = next(rows, None)
        if first is None:
            return
        files, base = pafs.FileSystem.from_uri(folder)
        files.create_dir(base, recursive=True)
        name = uuid.uuid4().hex
        blocks, lines, at, index_at = [], [], 0, 0
        with files.open_output_stream(f"{base}/{name}.warc.gz", compression=None) as warc, \
                files.open_output_stream(f"{base}/{name}.cdx.gz", compression=None) as index:

            def close_block() -> None:
                nonlocal index_at
                held = gzip.compress("\n".join(json.dumps(x) for x in lines).encode(), 6, mtime=0)
                index.write(held)
                start = lines[0][2]
                blocks.append((lines[0][0], lines[-1][0], f"{name}.warc.gz", f"{name}.cdx.gz", index_at, len(held), start, at - start))
                index_at += len(held)
                lines.clear()

            for row in (r for some in ([first], rows) for r in some):
                held = gzip.compress(record(row), 3, mtime=0)
                warc.write(held)
                lines.append((row["key"], row["page_id"], at, len(held)))
                at += len(held)
                if len(lines) == BLOCK_LINES:
                    close_block()
            if lines:
                close_block()
        kinds = [pa.string()] * 4 + [pa.int64()] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*blocks), kinds)],
                                         [f.split()[0] for f in DIRECTORY.split(", ")])

    ordered = rows.repartitionByRange(parts, "key", "page_id").sortWithinPartitions("key", "page_id")
    return saved(ordered.mapInArrow(write, DIRECTORY), "capture-directory")


def _range(files: pafs.FileSystem, path: str, offset: int, length: int) -> bytes:
    with files.open_input_file(path) as source:
        return source.read_at(length, offset)


def find(directory: DataFrame, folder: str, key: str) -> list[dict]:
    """All records of a capture key: directory, then block, then the records' bytes."""
    files, base = pafs.FileSystem.from_uri(folder)
    found = []
    for block in directory.where((F.col("first_key") <= key) & (F.col("last_key") >= key)).collect():
        lines = [json.loads(x) for x in gzip.decompress(_range(files, f"{base}/{block['index']}", block["offset"], block["length"])).splitlines()]
        for _, _, offset, length in lines[bisect.bisect_left(lines, key, key=lambda x: x[0]):bisect.bisect_right(lines, key, key=lambda x: x[0])]:
            found.append(parse(gzip.decompress(_range(files, f"{base}/{block['warc']}", offset, length))))
    return found


def read_archives(directory: DataFrame, folder: str, parts: int) -> DataFrame:
    """Every record that the index lists, block by block, without its payload."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = pafs.FileSystem.from_uri(folder)
        kinds = {"page_id": pa.int64(), "payload_bytes": pa.int64(), "payload_digest": pa.string(),
                 "record_type": pa.string(), "refers_to": pa.int64()}
        for block in (b for batch in batches for b in batch.to_pylist()):
            lines = gzip.decompress(_range(files, f"{base}/{block['index']}", block["offset"], block["length"])).splitlines()
            records = _range(files, f"{base}/{block['warc']}", block["warc_offset"], block["warc_length"])
            rows = []
            for _, _, offset, length in map(json.loads, lines):
                start = offset - block["warc_offset"]
                rows.append(parse(gzip.decompress(records[start:start + length])))
            number = lambda x: None if x is None else int(x)
            yield pa.RecordBatch.from_arrays(
                [pa.array([number(r[c]) if k == pa.int64() else r[c] for r in rows], k) for c, k in kinds.items()], list(kinds))

    return directory.repartition(parts).mapInArrow(
        scan, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Writes all pages to archives and returns what their records say."""
    folder = scratch_dir(spark, "archives")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = captures(read(spark, root, "pages").select("page_id", "url", "html"))
    return read_archives(write_archives(rows, folder, parts), folder, parts)
