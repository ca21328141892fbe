"""WARC archives written by tasks, and a reader that splits them at any byte.

Every record is a gzip member of its own.  A reading task gets a byte range,
looks for the mark of a gzip member, and takes a candidate for real when it
decodes to a WARC header.  It owns the records that start inside its range and
reads the last one to its end, wherever that lies.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.storage import new_file, stored_file
from kiln.session import output_dir
from kiln.sources.tables import read_table

GZIP = b"\x1f\x8b\x08"
READ = 1 << 16
#: Bytes searched for a mark at a time; records mostly follow each other.
WINDOW = 1 << 12
#: Records carry the time of the crawl; tables of pages have none.
NO_DATE = "1970-01-01T00:00:00Z"


def payload_digest(payload: bytes) -> str:
    """Bare upper-case base32 of the SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str = NO_DATE) -> bytes:
    """A compressed response record, or a revisit of the page ``refers_to`` without the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    uri = re.sub(r"[^!-~]", lambda m: "".join(f"%{b:02X}" for b in m[0].encode()), url or "") or f"urn:page:{page_id}"
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        fields["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, out: str, revisit_bytes: int = 0, archive_bytes: int = 1 << 28) -> DataFrame:
    """Write ``page_id, url, html`` (null: empty) as archives under ``out``; returns ``address, n_bytes`` of each.

    Of equal payloads of at least ``revisit_bytes``, the one with the smallest
    ``page_id`` becomes the response and the others revisit it.  ``page_id``
    must be unique and not null.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    payloads = pages.select("page_id", "url", html.alias("html")).withColumn("digest", F.sha1(F.col("html").cast("binary")))
    first = payloads.groupBy("digest").agg(F.min("page_id").alias("first_id"))
    revisits = (F.octet_length("html") >= revisit_bytes) & (F.col("page_id") != F.col("first_id"))
    rows = payloads.join(first, "digest").select(
        "page_id", "url", "html", F.when(revisits, F.col("first_id")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (warc_record(r["page_id"], r["url"], r["html"].encode(), r["refers_to"])
                   for batch in batches for r in batch.to_pylist())
        record = next(records, None)
        while record is not None:
            size = 0
            with new_file(out, "pages.warc.gz") as (address, file):
                while record is not None and size < archive_bytes:
                    file.write(record)
                    size += len(record)
                    record = next(records, None)
            yield pa.RecordBatch.from_pydict({"address": [address], "n_bytes": [size]})

    index = f"{out}/index"
    rows.mapInArrow(write, "address string, n_bytes long").write.parquet(index)
    return pages.sparkSession.read.parquet(index)


def member(file: BinaryIO, at: int) -> tuple[bytes, int] | None:
    """The record that starts at byte ``at`` and where it ends, or nothing if none starts there."""
    file.seek(at)
    unpacker, parts = zlib.decompressobj(31), []
    while not unpacker.eof:
        data = file.read(READ if parts else 4096)
        if not data:
            return None
        try:
            parts.append(unpacker.decompress(data))
        except zlib.error:
            return None
        if len(parts) == 1 and not parts[0].startswith(b"WARC/"):
            return None
    return b"".join(parts), file.tell() - len(unpacker.unused_data)


def records_in(file: BinaryIO, start: int, end: int) -> Iterator[bytes]:
    """The records that start from byte ``start`` on and before ``end``."""
    at = start
    while at < end:
        file.seek(at)
        window = file.read(min(WINDOW, end - at + len(GZIP) - 1))
        if len(window) < len(GZIP):
            return
        found = window.find(GZIP)
        if found < 0:
            at += max(1, len(window) - len(GZIP) + 1)
            continue
        at += found
        record = member(file, at)
        if record is None:
            at += 1
            continue
        yield record[0]
        at = record[1]


def parse_record(record: bytes) -> dict[str, object]:
    """A record's fields, with ids as text; null where an optional header is missing.

    The payload is what follows the HTTP headers, or the whole block of a record
    without any.  It is null for a revisit, whose size and digest come from its headers.
    """
    head, _, block = record.partition(b"\r\n\r\n")
    lines = (line.partition(":") for line in head.decode(errors="replace").split("\r\n")[1:])
    fields = {name.strip().lower(): value.strip() for name, _, value in lines}
    http, payload = b"", block[:int(fields["content-length"])]
    if fields.get("content-type", "").lower().startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
    revisit = fields["warc-type"] == "revisit"
    size = re.search(rb"(?im)^content-length:\s*(\d+)", http)
    digest = fields.get("warc-payload-digest")
    refers_to = fields.get("warc-refers-to")
    return {
        "record_id": fields["warc-record-id"].strip("<>"),
        "url": fields.get("warc-target-uri"),
        "record_type": fields["warc-type"],
        "refers_to": refers_to and refers_to.strip("<>"),
        "payload_bytes": int(size[1]) if revisit and size else None if revisit else len(payload),
        "payload_digest": digest and digest.removeprefix("sha1:") if revisit else payload_digest(payload),
        "payload": None if revisit else payload,
    }


def read_archives(archives: DataFrame, split_bytes: int = 1 << 25) -> DataFrame:
    """The records of all archives (``address, n_bytes``), read in ranges of ``split_bytes``."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                with stored_file(part["address"]) as file:
                    for record in records_in(file, part["start"], part["start"] + split_bytes):
                        yield pa.RecordBatch.from_pylist([parse_record(record)], schema=schema)

    schema = pa.schema([("record_id", pa.string()), ("url", pa.string()), ("record_type", pa.string()),
                        ("refers_to", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("payload", pa.binary())])
    starts = F.sequence(F.lit(0).cast("long"), F.greatest(F.col("n_bytes") - 1, F.lit(0)), F.lit(split_bytes).cast("long"))
    parts = archives.select("address", F.explode(starts).alias("start"))
    # A given number of partitions keeps Spark from merging these few rows, each of them much to read, into one task.
    return parts.repartition(max(1, parts.count()), "address", "start").mapInArrow(
        read, "record_id string, url string, record_type string, refers_to string, payload_bytes long, "
              "payload_digest string, payload binary")


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages and list the records read back."""
    archives = write_archives(read_table(spark, sf_dir, "pages"), output_dir(spark, "archived_pages"))
    page_id, refers_to = (F.substring_index(c, ":", -1).cast("long").alias(name)
                          for c, name in (("record_id", "page_id"), ("refers_to", "refers_to")))
    return read_archives(archives).select(page_id, "payload_bytes", "payload_digest", "record_type", refers_to)
