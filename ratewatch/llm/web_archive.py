"""Web pages as WARC archives, compressed with a dictionary of their own.

Each archive file starts with a Zstandard dictionary, built from its first
records and held in a skippable frame, then one compressed frame for each record.
Equal payloads are stored once: the page with the smallest id is a ``response``,
the others are ``revisit`` records that refer to it.

Spark's text writer puts the frames into files, so archives can be written to any
storage Spark can reach, and lost tasks are repeated without traces. The writer
needs a separator between rows; it is an empty skippable frame, which readers
pass over.

Defined results: a null page is an empty payload; repeated page ids are written
as they come, and each holder of the smallest id is a response; extra columns are
ignored.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewatch.llm.tables import broadcast_if_small, map_arrow, read
from ratewatch.work import WorkTables

# An empty skippable frame: magic number and length 0, all of it ASCII.
SEPARATOR = "P*M\x18\x00\x00\x00\x00"
DICTIONARY_MAGIC = 0x184D2A5D
DICTIONARY_BYTES = 1 << 16
# Records, and bytes of them, from which a file's dictionary is built.
DICTIONARY_RECORDS = 256
SAMPLE_BYTES = 4 << 20
# The profile that marks a revisit whose payload equals that of an earlier record.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record_id(page_id: int) -> str:
    return f"<urn:uuid:{uuid.UUID(int=page_id % (1 << 64))}>"


def _page_id(record_id: str) -> int:
    value = uuid.UUID(record_id.strip("<>").removeprefix("urn:uuid:")).int
    return value - (1 << 64) if value >> 63 else value


def warc_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC 1.1 record; a revisit keeps the HTTP header but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    target = "".join((url or f"urn:page:{page_id}").split())
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {_record_id(page_id)}"]
    lines += [f"WARC-Date: {date}", f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha1:{digest}"]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: {_record_id(refers_to)}", f"WARC-Profile: {SAME_PAYLOAD}"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def build_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict:
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records)
    except zstandard.ZstdError:  # too few or too small records to train on: use them as they are
        return zstandard.ZstdCompressionDict(b"".join(records)[-DICTIONARY_BYTES:] or b"WARC/1.1", dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def archive_frames(records: Iterator[bytes]) -> Iterator[bytes]:
    """The frames of one archive file: its dictionary, then a frame for each record."""
    first, size = [], 0
    for record in records:
        first.append(record)
        size += len(record)
        if len(first) >= DICTIONARY_RECORDS or size >= SAMPLE_BYTES:
            break
    if not first:
        return
    dictionary = build_dictionary(first)
    data = dictionary.as_bytes()
    yield struct.pack("<II", DICTIONARY_MAGIC, len(data)) + data
    compressor = zstandard.ZstdCompressor(level=3, dict_data=dictionary)
    for group in (first, records):
        for record in group:
            yield compressor.compress(record)


def read_frames(data: bytes) -> Iterator[bytes]:
    """The records of one archive file."""
    view, at, decompressor = memoryview(data), 0, zstandard.ZstdDecompressor()
    while at < len(view):
        magic, length = struct.unpack_from("<II", view, at)
        if magic >> 4 == 0x184D2A5:
            if magic == DICTIONARY_MAGIC:
                decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(bytes(view[at + 8 : at + 8 + length])))
            at += 8 + length
            continue
        one, parts = decompressor.decompressobj(), []
        while not one.eof:
            part = view[at : at + (1 << 13)]
            if not part:
                raise ValueError("the archive ends inside a record")
            parts.append(one.decompress(part))
            at += len(part)
        at -= len(one.unused_data)
        yield b"".join(parts)


def write_archives(pages: DataFrame, folder: str, date: str) -> None:
    """Write ``pages`` (page_id, url, html, refers_to) as archive files, one for each partition."""

    def frames(batches):
        def records():
            for batch in batches:
                ids, urls, refers = (batch.column(k).to_pylist() for k in ("page_id", "url", "refers_to"))
                for page_id, url, html, other in zip(ids, urls, batch.column("html"), refers):
                    yield warc_record(page_id, url, (html.as_py() or "").encode(), other, date)

        held, size = [], 0
        for frame in archive_frames(records()):
            held.append(frame)
            size += len(frame)
            if size > 1 << 22:
                yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary())], ["frame"])
                held, size = [], 0
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary())], ["frame"])

    rows = pages.select("page_id", "url", "html", "refers_to").mapInArrow(frames, "frame binary")
    rows.select(F.col("frame").cast("string")).write.option("lineSep", SEPARATOR).option("compression", "none").text(folder)


def _parsed(record: bytes) -> tuple:
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = int(dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response" and (len(payload) != length or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    refers_to = fields.get("WARC-Refers-To")
    return _page_id(fields["WARC-Record-ID"]), length, digest, fields["WARC-Type"], refers_to and _page_id(refers_to)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the archive files in ``folder``; payloads are checked against their digests."""
    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    names = [c.split()[0] for c in schema.split(", ")]

    def parse(batch: pa.RecordBatch) -> Iterator[dict]:
        for content in batch.column("content"):
            rows = [_parsed(r) for r in read_frames(content.as_py())]
            yield dict(zip(names, zip(*rows) if rows else [()] * len(names)))

    return map_arrow(spark.read.format("binaryFile").load(folder).select("content"), parse, schema)


def with_revisits(pages: DataFrame, work: WorkTables) -> DataFrame:
    """``pages`` with the id of the page that holds an equal payload, if that is another one."""
    digests = pages.select("page_id", F.sha1(F.coalesce("html", F.lit("")).cast("binary")).alias("digest"))
    firsts = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last")).where("refers_to <> last").drop("last")
    revisits = digests.join(firsts, "digest").where("page_id <> refers_to").select("page_id", "refers_to").distinct()
    revisits = work.write(revisits, "revisits")
    return pages.select("page_id", "url", "html").join(broadcast_if_small(revisits), "page_id", "left")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the whole ``pages`` table and list what the archives hold."""
    work = WorkTables(spark, "web-archive")
    folder = f"{work.folder}/archives"
    write_archives(with_revisits(read(spark, data_dir, "pages"), work), folder, datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"))
    return work.finish(read_archives(spark, folder))
