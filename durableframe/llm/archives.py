"""Web archives (WARC 1.1) compressed with Zstandard: one frame per record, dictionary in front.

A file starts with a skippable frame that holds the dictionary, trained on the first pages of the file.  Pages with
equal content are stored once: the page with the largest id is the response, the others are revisit records that name
it and keep digest and length.  The reader decodes record by record and validates headers, lengths and digests.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from itertools import chain, islice

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from ..session import materialize, ship_package
from .encoding import values
from .storage import create, locate

#: Magic number of the skippable frame with the dictionary.
DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES, SAMPLE_PAGES = 65_536, 400
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
READ_BYTES = 1 << 20
FIELDS = "page_id long, record_type string, refers_to long, payload_digest string, payload_bytes long, url string"


def record_id(page_id: int | None) -> str:
    """A record id that holds the page id; a null id is marked by a bit above it."""
    return f"<urn:uuid:{uuid.UUID(int=1 << 64 if page_id is None else page_id % (1 << 64))}>"


def page_of(record: str) -> int | None:
    number = uuid.UUID(record.strip("<>")).int
    return None if number >> 64 else struct.unpack("<q", struct.pack("<Q", number))[0]


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record; a revisit keeps the HTTP header but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    head = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", record_id(page_id)),
            ("WARC-Date", date), ("WARC-Payload-Digest", f"sha1:{digest(payload)}"),
            ("Content-Type", "application/http;msgtype=response"), ("Content-Length", str(len(block)))]
    if url:
        head.append(("WARC-Target-URI", re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)))
    if refers_to is not None:
        head += [("WARC-Refers-To", record_id(refers_to)), ("WARC-Profile", REVISIT)]
    return "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in head), "\r\n"]).encode() + block + b"\r\n\r\n"


def _headers(raw: bytes) -> dict[str, str]:
    return {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in raw.decode().split("\r\n")[1:])}


def read_record(raw: bytes) -> tuple[dict[str, str], bytes, int]:
    """Headers, payload and full payload length of a record; raises ValueError where it contradicts itself."""
    head, gap, rest = raw.partition(b"\r\n\r\n")
    if not gap or not head.startswith(b"WARC/1."):
        raise ValueError("not a WARC record")
    fields = _headers(head)
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - fields.keys()
    if missing:
        raise ValueError(f"a record lacks {', '.join(sorted(missing))}")
    size = int(fields["content-length"])
    if len(rest) != size + 4 or rest[size:] != b"\r\n\r\n":
        raise ValueError(f"record {fields['warc-record-id']} has {len(rest) - 4} bytes, not {size}")
    http, _, payload = rest[:size].partition(b"\r\n\r\n")
    length = int(_headers(http)["content-length"])
    if fields["warc-type"] == "response" and (
            length != len(payload) or fields["warc-payload-digest"] != f"sha1:{digest(payload)}"):
        raise ValueError(f"record {fields['warc-record-id']} has a damaged payload")
    return fields, payload, length


def _dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary for similar records; None where there are too few samples to train one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples)
    except zstandard.ZstdError:
        return None


def records_in(uri: str) -> Iterator[bytes]:
    """Decode an archive frame by frame, with the dictionary of its leading skippable frame if there is one."""
    system, path = locate(uri)
    with system.open_input_stream(path) as file:
        ahead, words = file.read(8), None
        if len(ahead) == 8 and struct.unpack("<I", ahead[:4])[0] == DICTIONARY_FRAME:
            raw = file.read(struct.unpack("<I", ahead[4:])[0])
            if raw.startswith(zstandard.FRAME_HEADER):
                raw = zstandard.ZstdDecompressor().decompressobj().decompress(raw)
            words, ahead = zstandard.ZstdCompressionDict(raw), b""
        reader = zstandard.ZstdDecompressor(dict_data=words) if words else zstandard.ZstdDecompressor()
        while ahead := ahead or file.read(READ_BYTES):
            frame, parts = reader.decompressobj(), []
            while True:
                parts.append(frame.decompress(ahead))
                if frame.eof:
                    break
                ahead = file.read(READ_BYTES)
                if not ahead:
                    raise ValueError(f"{uri} ends within a record")
            ahead = frame.unused_data
            yield b"".join(parts)


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", min_revisit_bytes: int = 0, date: str = "2026-01-01T00:00:00Z") -> DataFrame:
    """Write one record per page and return the manifest: (archive, records).

    Null content counts as empty.  Of pages with equal content of at least ``min_revisit_bytes`` bytes, that with the
    largest id is the response.  ``date`` is the capture time of all records.  Rows that repeat an id are written as
    often as they occur.
    """
    ship_package(pages.sparkSession)
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"),
                        F.coalesce(html_col, F.lit("")).alias("html"))
    sums = materialize(rows.select("page_id", F.sha1("html").alias("sum"), F.octet_length("html").alias("bytes")), "page-digests")
    last = sums.filter(F.col("bytes") >= min_revisit_bytes).groupBy("sum") \
        .agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).filter("n > 1").drop("n")
    revisits = sums.join(last, "sum").filter("page_id < refers_to").select("page_id", "sum", "refers_to").distinct()
    planned = rows.withColumn("sum", F.sha1("html")).join(revisits, ["page_id", "sum"], "left") \
        .select("page_id", "url", "html", "refers_to")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (make_record(i, url, html.encode(), to, date) for b in batches
                   for i, url, to, html in zip(b["page_id"].to_pylist(), b["url"].to_pylist(),
                                               b["refers_to"].to_pylist(), values(b["html"])))
        first = list(islice(records, SAMPLE_PAGES))
        if not first:
            return
        name, count = f"{folder}/{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:8]}.warc.zst", 0
        words = _dictionary(first)
        packer = zstandard.ZstdCompressor(dict_data=words) if words else zstandard.ZstdCompressor()
        with create(name) as file:
            if words:
                raw = zstandard.ZstdCompressor().compress(words.as_bytes())
                file.write(struct.pack("<II", DICTIONARY_FRAME, len(raw)) + raw)
            for record in chain(first, records):
                file.write(packer.compress(record))
                count += 1
        yield pa.record_batch([[name], [count]], names=["archive", "records"])

    return materialize(planned.mapInArrow(write, "archive string, records long"), "archive-manifest")


def read_archives(manifest: DataFrame, payload: bool = False) -> DataFrame:
    """Read and validate the archives of a manifest: one row per record, with the content if ``payload`` is set.

    Digest (base32 SHA-1) and length are those of the full content, also for revisits.
    """
    ship_package(manifest.sparkSession)

    def rows(uri: str) -> Iterator[tuple]:
        for raw in records_in(uri):
            fields, content, length = read_record(raw)
            to = fields.get("warc-refers-to")
            yield (page_of(fields["warc-record-id"]), fields["warc-type"], page_of(to) if to else None,
                   fields["warc-payload-digest"].removeprefix("sha1:"), length, fields.get("warc-target-uri"),
                   *([content] if payload else []))

    kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string(), *([pa.binary()] if payload else [])]
    names = [x.split()[0] for x in FIELDS.split(", ")] + ["payload"] * payload

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (x for b in batches for x in b["archive"].to_pylist()):
            found = rows(uri)
            while part := list(islice(found, 256)):
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*part), kinds)], names=names)

    tasks = manifest.repartition(max(manifest.count(), 1), "archive")
    return tasks.mapInArrow(read, FIELDS + ", payload binary" * payload)
