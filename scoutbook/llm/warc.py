"""Web pages as WARC records in Zstandard files with a shared dictionary.

Each record is a frame of its own, compressed with a dictionary built from records of the same
archive.  Every file begins with that dictionary in a skippable frame, as readers of .warc.zst files
expect.  Between records stands an empty skippable frame, which decompressors pass over: it is the
line separator of Spark's text writer and reader, so Spark commits, splits and retries the files.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: An empty skippable frame, and the magic number of the frame that holds a dictionary.
SEPARATOR = "P*M\x18\0\0\0\0"
DICTIONARY_MAGIC = b"\x5d\x2a\x4d\x18"
#: Records the dictionary is built from, bytes taken of each, and bytes of the dictionary.
SAMPLE_RECORDS, SAMPLE_BYTES, DICTIONARY_BYTES = 1000, 8192, 65536
LEVEL = 3


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit of another page's response without the payload; date: when it was archived."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "")
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"),
              ("WARC-Date", date), ("WARC-Record-ID", f"<urn:page:{'' if page_id is None else page_id}>"), ("WARC-Target-URI", target),
              ("WARC-Payload-Digest", f"sha1:{digest}"), ("Content-Type", "application/http; msgtype=response")]
    if refers_to is not None:
        fields += [("WARC-Refers-To", f"<urn:page:{refers_to}>"),
                   ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + f"Content-Length: {len(block)}\r\n\r\n"
    return head.encode() + block + b"\r\n\r\n"


def parse_record(raw: bytes) -> dict:
    """Fields of a record written by record(), with its payload (None for a revisit)."""
    head, _, block = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = block[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    number = {k: re.search(r"\d+|-\d+", fields.get(k, "")) for k in ("WARC-Record-ID", "WARC-Refers-To")}
    page, refers = (int(m[0]) if m else None for m in number.values())
    return {"page_id": page, "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"], "refers_to": refers,
            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
            "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
            "payload": payload if fields["WARC-Type"] == "response" else None}


def compressed(raw: bytes, data: zstandard.ZstdCompressionDict) -> bytes:
    """A frame of raw that does not hold the separator.

    Where raw itself holds it, a block ends amid it, so that its bytes never stand together; should they
    arise by chance, another level packs them differently.
    """
    separator = SEPARATOR.encode()
    for level in range(LEVEL, LEVEL + 10):
        packer = zstandard.ZstdCompressor(level=level, dict_data=data).compressobj(size=len(raw))
        frame, start = b"", 0
        for found in re.finditer(re.escape(separator), raw):
            middle = found.start() + len(separator) // 2
            frame += packer.compress(raw[start:middle]) + packer.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
            start = middle
        frame += packer.compress(raw[start:]) + packer.flush()
        if separator not in frame:
            return frame
    raise ValueError("a record's compressed form holds the separator at every level")


def build_dictionary(pages: DataFrame, date: str) -> bytes:
    """Dictionary from the records of at most SAMPLE_RECORDS pages, chosen by a hash of their id."""
    share = SAMPLE_RECORDS / max(1, pages.count())
    chosen = (pages.where(F.pmod(F.xxhash64("page_id"), F.lit(1 << 40)) < int(share * (1 << 40)))
              .select("page_id", "url", F.substring("html", 1, SAMPLE_BYTES).alias("html")).limit(SAMPLE_RECORDS).collect())
    records = [record(r["page_id"], r["url"], (r["html"] or "").encode(), None, date) for r in chosen]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records).as_bytes()
    except zstandard.ZstdError:  # too few records to train on: their bytes serve as they are
        return b"".join(records)[:DICTIONARY_BYTES] or record(None, None, b"", None, date)


def write_archive(pages: DataFrame, path: str, revisit_from: int = 0) -> None:
    """Write a record for each row of pages to files below path.

    pages: page_id, url, html and any other columns, which are ignored; a null html is an empty
    payload.  Of equal payloads of at least `revisit_from` bytes, the page with the smallest page_id
    has the response and the others revisit it.  Rows sharing that page_id are all responses, and rows
    without page_id revisit the smallest.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    dictionary = build_dictionary(pages, date)
    digests = pages.where(F.octet_length("html") >= revisit_from).select("page_id", F.unhex(F.sha1("html")).alias("digest"))
    first = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = (digests.join(first, "digest").where(~F.col("page_id").eqNullSafe(F.col("refers_to")))
                .select(F.col("page_id").alias("_page_id"), F.col("digest").alias("_digest"), "refers_to").distinct())
    marked = pages.join(revisits.hint("shuffle_hash"), F.col("page_id").eqNullSafe(F.col("_page_id"))
                        & (F.unhex(F.sha1("html")) == F.col("_digest")), "left")

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        data = zstandard.ZstdCompressionDict(dictionary)
        usual = zstandard.ZstdCompressor(level=LEVEL, dict_data=data)
        head = [DICTIONARY_MAGIC + len(dictionary).to_bytes(4, "little") + dictionary]
        for batch in batches:
            for i in range(0, len(batch), 256):
                frames = head
                for row in batch.slice(i, 256).to_pylist():
                    raw = record(row["page_id"], row["url"], row["html"].encode(), row["refers_to"], date)
                    frame = usual.compress(raw)
                    frames = [*frames, frame if SEPARATOR.encode() not in frame else compressed(raw, data)]
                yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], names=["value"])
                head = []

    frames = marked.select("page_id", "url", "html", "refers_to").mapInArrow(compress, "value binary")
    frames.select(F.col("value").cast("string")).write.option("lineSep", SEPARATOR).text(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Rows (page_id, url, record_type, refers_to, payload_digest, payload_bytes, payload) of an archive."""
    frames = spark.read.option("lineSep", SEPARATOR).text(path).select(F.col("value").cast("binary"))
    is_dictionary = F.substring("value", 1, 4) == F.lit(DICTIONARY_MAGIC)
    head = frames.where(is_dictionary).first()
    dictionary = bytes(head["value"])[8:] if head else b""
    schema = ("page_id long, url string, record_type string, refers_to long, payload_digest string, "
              "payload_bytes long, payload binary")

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        types = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                           ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])
        for batch in batches:
            for i in range(0, len(batch), 256):
                frames = batch.column(0).slice(i, 256).to_pylist()
                yield pa.RecordBatch.from_pylist([parse_record(unpacker.decompress(f)) for f in frames], schema=types)

    return frames.where(~is_dictionary).mapInArrow(unpack, schema)
