"""WARC archives whose records are compressed one by one with a shared Zstandard dictionary."""

from __future__ import annotations

import base64
import hashlib
import io
import struct
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.session import run_dir, ship_package

#: Magic number of the skippable frame that holds an archive's dictionary.
DICTIONARY_FRAME = 0x184D2A5D

#: An empty skippable frame: decoders pass over it, so Spark's text writer can put it between records.
SEPARATOR = "P*M\x18\0\0\0\0"

#: Payloads from this size on are stored once.
REVISIT_BYTES = 1000

PAGE_SCHEMA = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def _record(page_id: int | None, url: str | None, html: bytes, refers_to: int | None, date: str) -> bytes:
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(html)
    block = http if refers_to is not None else http + html
    target = "".join(c for c in url or "" if c > " ")
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(hashlib.sha1(html).digest()).decode()}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _dictionary(sample: list[bytes], size: int) -> zstandard.ZstdCompressionDict:
    try:
        return zstandard.train_dictionary(size, sample, k=200, d=8)
    except zstandard.ZstdError:  # too few records to train on: they are the dictionary themselves
        return zstandard.ZstdCompressionDict(b"".join(sample)[-size:], dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def _frames(records: Iterator[bytes], dictionary_bytes: int, sample_bytes: int) -> Iterator[bytes]:
    """The dictionary's frame, then one frame for each record."""
    sample, size = [], 0
    for record in records:
        sample.append(record)
        size += len(record)
        if size >= sample_bytes:
            break
    if not sample:
        return
    words = _dictionary([r[: sample_bytes // 16] for r in sample], dictionary_bytes)
    yield struct.pack("<II", DICTIONARY_FRAME, len(words.as_bytes())) + words.as_bytes()
    compressor = zstandard.ZstdCompressor(dict_data=words, write_checksum=True)
    yield from map(compressor.compress, chain(sample, records))


def write_archives(
    pages: DataFrame,
    path: str,
    *,
    date: str = "1970-01-01T00:00:00Z",
    dictionary_bytes: int = 65536,
    sample_bytes: int = 2 << 20,
) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as archives below ``path``, one for each task.

    Every archive starts with a dictionary built from its first ``sample_bytes``
    of records.  Of equal payloads of :data:`REVISIT_BYTES` or more, the page with
    the largest id is stored and the others refer to it.  A null html is an empty
    payload; a page without an id is always stored in full.  Other columns are
    left out.  Spark's own writer commits the files, so lost or repeated tasks
    leave no trace, and any file system that Spark can write to will do.
    """
    ship_package(pages.sparkSession)
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), payload.alias("payload"))
    rows = rows.withColumn("same", F.when(F.octet_length("payload") >= REVISIT_BYTES, F.sha2("payload", 256)))
    stored_once = rows.where("same is not null").groupBy("same").agg(F.max("page_id").alias("kept"), F.count("*").alias("n")).where("n > 1").drop("n")
    rows = rows.join(stored_once, "same", "left").select("page_id", "url", "payload", F.when(F.col("page_id") < F.col("kept"), F.col("kept")).alias("refers_to"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (_record(*row, date) for batch in batches for part in range(0, len(batch), 100) for row in zip(*(c.to_pylist() for c in batch.slice(part, 100).columns)))
        held, size = [], 0
        for frame in _frames(records, dictionary_bytes, sample_bytes):
            held.append(frame)
            size += len(frame)
            if size > 1 << 22:
                yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary())], ["frame"])
                held, size = [], 0
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary())], ["frame"])

    frames = rows.select("page_id", "url", "payload", "refers_to").mapInArrow(run, "frame binary")
    frames.select(F.col("frame").cast("string")).write.option("lineSep", SEPARATOR).text(path)


def records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of every record of an archive."""
    words = None
    if len(archive) >= 8:
        magic, size = struct.unpack_from("<II", archive)
        if magic == DICTIONARY_FRAME:
            words = zstandard.ZstdCompressionDict(archive[8 : 8 + size])
    with zstandard.ZstdDecompressor(dict_data=words).stream_reader(archive, read_across_frames=True) as raw:
        stream = io.BufferedReader(raw, 1 << 16)
        while stream.readline():
            headers = {}
            while line := stream.readline().rstrip(b"\r\n"):
                name, _, value = line.decode().partition(":")
                headers[name.lower()] = value.strip()
            yield headers, stream.read(int(headers["content-length"]))
            stream.read(4)


def _page(headers: dict[str, str], block: bytes) -> tuple:
    number = lambda name: int(found) if (found := headers.get(name, "").removeprefix("<urn:page:").removesuffix(">")) else None
    http, _, payload = block.partition(b"\r\n\r\n")
    length = next(int(x.partition(b":")[2]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:"))
    kind, digest = headers["warc-type"], base64.b32decode(headers["warc-payload-digest"].removeprefix("sha1:")).hex()
    if kind == "response" and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"damaged payload in {headers['warc-record-id']}")
    return number("warc-record-id"), headers["warc-target-uri"], kind, number("warc-refers-to"), length, digest, payload if kind == "response" else None


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The pages in the archives below ``path``, in the columns of :data:`PAGE_SCHEMA`.

    ``payload_bytes`` and ``payload_digest`` (SHA-1 in hex) are those of the full
    payload for a revisit too, whose own ``payload`` is null.
    """
    ship_package(spark)
    names = [x.split()[0] for x in PAGE_SCHEMA.split(", ")]
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), types)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0):
                rows, size = [], 0
                for record in records(archive.as_py()):
                    rows.append(_page(*record))
                    size += len(record[1]) + 1000
                    if size > 1 << 22:
                        yield table(rows)
                        rows, size = [], 0
                if rows:
                    yield table(rows)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(run, PAGE_SCHEMA)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive the crawled pages and list what the archives hold."""
    path = run_dir(spark, "archives")
    write_archives(spark.read.parquet(f"{sf_dir}/pages.parquet"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
