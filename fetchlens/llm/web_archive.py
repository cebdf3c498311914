"""Write web pages to WARC archives and read them back.

An archive is a sequence of Zstandard frames, one per record, so a reader can
begin at any record.  A skippable frame at the start holds the dictionary that all
records of the archive were compressed with.

Archives are written and listed through Spark, so they can lie in any store that
Spark reaches.  Its text writer ends each value with a line feed; here that byte
is the content of a skippable frame, which every Zstandard reader passes over.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fetchlens.config import run_dir, table_path

DICTIONARY_FRAME = 0x184D2A5D
LINE_FEED_FRAME = struct.pack("<II", 0x184D2A50, 1)  # its one byte of content is the writer's line feed
SKIPPABLE = range(0x184D2A50, 0x184D2A60)
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
SAMPLED_PAGES, SAMPLED_BYTES, DICTIONARY_BYTES = 400, 16 << 10, 32 << 10


class ArchiveError(ValueError):
    """An archive that breaks the format."""


def train_dictionary(pages: DataFrame) -> bytes:
    """A compression dictionary from a few hundred pages; empty if there are too few to learn from."""
    total = pages.count()
    rows = (pages.sample(min(1.0, SAMPLED_PAGES / max(1, total)), seed=3)
            .select(F.substring("html", 1, SAMPLED_BYTES).alias("html")).where("html <> ''").collect())
    samples = [r.html.encode()[:SAMPLED_BYTES] for r in rows]
    if len(samples) < 20:
        return b""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, level=3).as_bytes()
    except zstandard.ZstdError:  # samples too small or too much alike
        return b""


def record(page: int, url: str | None, digest: str, size: int, payload: bytes | None, refers_to: int | None, date: str) -> bytes:
    """A response record, or without a payload a revisit record that names the page holding it."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    fields = {
        "WARC-Type": "revisit" if payload is None else "response",
        "WARC-Record-ID": f"<urn:page:{page}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "", safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http) + len(payload or b""),
    }
    if payload is None:
        fields |= {"WARC-Profile": PROFILE, "WARC-Refers-To": f"<urn:page:{refers_to}>"}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"".join((b"WARC/1.1\r\n", head.encode(), b"\r\n", http, payload or b"", b"\r\n\r\n"))


def frames(archive: bytes) -> Iterator[bytes]:
    """The content of each record's frame, decompressed one at a time."""
    data, at, dictionary = memoryview(archive), 0, None
    while at < len(data):
        if at + 8 > len(data):
            raise ArchiveError("the archive ends within a frame")
        magic, size = struct.unpack_from("<II", data, at)
        if magic in SKIPPABLE:
            if at + 8 + size > len(data):
                raise ArchiveError("the archive ends within a frame")
            if magic == DICTIONARY_FRAME:
                if at:
                    raise ArchiveError("the dictionary is not at the start")
                content = bytes(data[8 : 8 + size])
                if content[:4] == zstandard.FRAME_HEADER:
                    content = zstandard.decompress(content)
                dictionary = zstandard.ZstdCompressionDict(content)
            at += 8 + size
            continue
        reader, parts = zstandard.ZstdDecompressor(dict_data=dictionary).decompressobj(), []
        while not reader.eof:
            piece = data[at : at + (64 << 10)]
            if not len(piece):
                raise ArchiveError("the archive ends within a record")
            parts.append(reader.decompress(piece))
            at += len(piece) - len(reader.unused_data)
        yield b"".join(parts)


def _fields(head: bytes) -> tuple[str, dict[str, str]]:
    first, *lines = head.decode().split("\r\n")
    return first, {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def parse(content: bytes) -> dict:
    """Check a record's fields and lengths and take it apart."""
    head, found, rest = content.partition(b"\r\n\r\n")
    version, fields = _fields(head)
    if not found or version not in ("WARC/1.0", "WARC/1.1"):
        raise ArchiveError("not a WARC record")
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - fields.keys()
    if missing:
        raise ArchiveError(f"the record lacks {sorted(missing)}")
    if len(rest) != int(fields["content-length"]) + 4 or not rest.endswith(b"\r\n\r\n"):
        raise ArchiveError(f"wrong length in {fields['warc-record-id']}")
    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
    size = int(_fields(http)[1]["content-length"])
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    if fields["warc-type"] == "response" and (len(payload) != size or _base32(hashlib.sha1(payload).digest()) != digest):
        raise ArchiveError(f"damaged payload in {fields['warc-record-id']}")
    number = lambda uri: int(uri.strip("<>").rpartition(":")[2]) if uri else None
    return {"page_id": number(fields["warc-record-id"]), "url": fields.get("warc-target-uri"), "payload_bytes": size,
            "payload_digest": digest, "record_type": fields["warc-type"], "refers_to": number(fields.get("warc-refers-to")),
            "payload": payload if fields["warc-type"] == "response" else None}


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def write_archives(pages: DataFrame, path: str, revisit_from: int = 0) -> None:
    """Write a record per row of ``pages`` (page_id, url, html) to new archives below ``path``.

    Of the pages with one payload of ``revisit_from`` bytes or more, that with the
    largest id is stored, the others refer to it.  A null html is an empty payload.
    Rows that repeat an id and its payload are all stored.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("html"))
    pages = pages.withColumn("digest", F.unhex(F.sha1("html")))
    groups = (pages.where(F.octet_length("html") >= revisit_from).groupBy("digest")
              .agg(F.max("page_id").alias("stored"), F.count("*").alias("n")).where("n > 1").drop("n"))
    ready = pages.join(groups, "digest", "left").select("page_id", "url", "html", "digest", "stored")
    dictionary, date = train_dictionary(pages.withColumn("html", F.col("html").cast("string"))), f"{datetime.now(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor = zstandard.ZstdCompressor(level=3, dict_data=known)
        first = [struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary + LINE_FEED_FRAME] if dictionary else []
        for batch in batches:
            out = first
            first = []
            for page, url, html, digest, kept in zip(*(c.to_pylist() for c in batch.columns)):
                again = kept is not None and kept != page
                content = record(page, url, _base32(digest), len(html), None if again else html, kept if again else None, date)
                out.append(compressor.compress(content) + LINE_FEED_FRAME)
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], names=["value"])

    ready.mapInArrow(compress, "value binary").select(F.col("value").cast("string")).write.option("lineSep", "\n").text(path)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records of all archives below ``path``; damaged ones fail the read.

    ``payload`` is null for revisits, and left out without ``payloads``.
    """
    shape = [("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
             ("record_type", pa.string()), ("refers_to", pa.int64())] + [("payload", pa.binary())] * payloads
    names = [name for name, _ in shape]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0):
                rows, size = [], 0
                for content in frames(archive.as_buffer()):
                    found = parse(content)
                    rows.append({name: found[name] for name in names})
                    size += len(content) if payloads else 200
                    if size > 4 << 20:
                        yield pa.RecordBatch.from_pylist(rows, pa.schema(shape))
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, pa.schema(shape))

    kinds = {pa.int64(): "long", pa.string(): "string", pa.binary(): "binary"}
    archives = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    return archives.mapInArrow(read, ", ".join(f"{name} {kinds[kind]}" for name, kind in shape))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page in the shared folder and list the records read back."""
    path = run_dir(spark, "web-archive")
    write_archives(spark.read.parquet(table_path(tables_dir, "pages")), path)
    return read_archives(spark, path, payloads=False).drop("url")
