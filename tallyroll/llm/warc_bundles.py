"""Keep web pages as WARC records in seekable Zstandard bundles.

A bundle is a series of independent Zstandard frames, each holding some whole
records, and ends in a seek table (a skippable frame, so that any Zstandard
tool can read the bundle). The index says for each record which frame has it
and where in the unpacked frame it starts, so one record costs one small read.
Bundles may lie in any store that pyarrow can open from the executors.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Callable, Iterator
from datetime import UTC, datetime

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyroll.llm.frames import partitions, read, stored
from tallyroll.session import scratch_path

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 256 << 20
REVISIT_BYTES = 1000
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "page_id long, bundle string, frame_start long, frame_size long, offset long, length long"
RECORD = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def urn(page_id: int | None) -> str:
    return f"<urn:page:{'none' if page_id is None else page_id}>"


def page_of(name: str | None) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", name or "")
    return int(found[1]) if found else None


def to_record(page_id: int | None, url: str | None, payload: bytes, size: int, digest: str, first: int | None, date: str) -> bytes:
    """One WARC record: a response, or a revisit if another page ``first`` has the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if first is not None else http + payload
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "about:blank")
    fields = [("WARC-Type", "response" if first is None else "revisit"), ("WARC-Record-ID", urn(page_id)), ("WARC-Date", date),
              ("WARC-Target-URI", target), ("WARC-Payload-Digest", f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}")]
    if first is not None:
        fields += [("WARC-Refers-To", urn(first)), ("WARC-Profile", PROFILE)]
    fields += [("Content-Type", "application/http;msgtype=response"), ("Content-Length", str(len(block)))]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    return head.encode("utf-8", "surrogatepass") + block + b"\r\n\r\n"


def headers(block: bytes) -> dict[str, str]:
    lines = block.decode("utf-8", "surrogatepass").split("\r\n")[1:]
    return {k.lower(): v for k, _, v in (line.partition(": ") for line in lines)}


def parse_record(data: bytes, at: int = 0) -> tuple[tuple, int]:
    """The record that starts at ``at``, as a row of ``RECORD``, and where the next one starts."""
    body = data.index(b"\r\n\r\n", at) + 4
    head = headers(data[at:body - 4])
    end = body + int(head["content-length"])
    content = data.index(b"\r\n\r\n", body) + 4
    size = int(headers(data[body:content - 4])["content-length"])
    digest = base64.b32decode(head["warc-payload-digest"].removeprefix("sha1:")).hex()
    payload = data[content:end] if head["warc-type"] == "response" else None
    if payload is not None and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError(f"record {head['warc-record-id']} doesn't match its digest")
    return (page_of(head["warc-record-id"]), head["warc-target-uri"], head["warc-type"], page_of(head.get("warc-refers-to")),
            size, digest, payload), end + 4


class BundleWriter:
    """Packs records into frames and ends the bundle with its seek table."""

    def __init__(self, path: str):
        store, place = fs.FileSystem.from_uri(path)
        store.create_dir(place.rpartition("/")[0], recursive=True)
        self.path, self.out, self.packer = path, store.open_output_stream(place, compression=None), zstandard.ZstdCompressor(level=3)
        self.written, self.frames, self.records, self.waiting, self.size = 0, [], [], [], 0

    def add(self, page_id: int | None, record: bytes) -> None:
        self.records.append((page_id, self.size, len(record)))
        self.waiting.append(record)
        self.size += len(record)

    def end_frame(self) -> list[tuple]:
        """Write the waiting records as one frame; their rows of the index."""
        if not self.records:
            return []
        frame = self.packer.compress(b"".join(self.waiting))
        self.out.write(frame)
        rows = [(page, self.path, self.written, len(frame), offset, length) for page, offset, length in self.records]
        self.frames.append((len(frame), self.size))
        self.written += len(frame)
        self.records, self.waiting, self.size = [], [], 0
        return rows

    def close(self) -> None:
        table = b"".join(struct.pack("<II", *f) for f in self.frames) + struct.pack("<IBI", len(self.frames), 0, SEEKABLE)
        self.out.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.out.close()


def seek_table(bundle: pa.NativeFile) -> list[tuple[int, int]]:
    """Start and packed size of each frame of an open bundle."""
    bundle.seek(bundle.size() - 9)
    count, _, magic = struct.unpack("<IBI", bundle.read(9))
    if magic != SEEKABLE:
        raise ValueError("the bundle has no seek table")
    bundle.seek(bundle.size() - 9 - 8 * count)
    start, frames = 0, []
    for packed, _ in struct.iter_unpack("<II", bundle.read(8 * count)):
        frames.append((start, packed))
        start += packed
    return frames


def _batch(rows: list[tuple], kinds: str) -> pa.RecordBatch:
    types = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    fields = [f.split() for f in kinds.split(", ")]
    columns = zip(*rows) if rows else [[]] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, types[k]) for c, (_, k) in zip(columns, fields)], [n for n, _ in fields])


def _write(folder: str, date: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = None
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if bundle is None:
                    bundle = BundleWriter(f"{folder}/{uuid.uuid4().hex}.warc.zst")
                bundle.add(row[0], to_record(*row, date))
                if bundle.size >= FRAME_BYTES:
                    yield _batch(bundle.end_frame(), INDEX)
                if bundle.written >= BUNDLE_BYTES:
                    bundle.close()
                    bundle = None
        if bundle is not None:
            yield _batch(bundle.end_frame(), INDEX)
            bundle.close()
    return run


def write_bundles(pages: DataFrame, folder: str, date: str | None = None) -> DataFrame:
    """Write a WARC record per page into bundles under ``folder``; returns their stored index.

    ``pages`` needs ``page_id``, ``url`` and ``html``. Of pages with equal
    payloads of at least 1,000 bytes, the one with the largest ``page_id`` is a
    response and the others revisit it. Only bundles named in the index
    count: what a lost executor left half written isn't in it.

    A null html is an empty payload, a null url becomes about:blank. Pages
    without an id are always responses. Repeated rows with the largest id are all responses.
    """
    date = date or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), payload.alias("payload"))
    rows = rows.withColumns({"size": F.octet_length("payload").cast("long"), "digest": F.sha1("payload")})
    first = (rows.where(F.col("size") >= REVISIT_BYTES).groupBy("digest").agg(F.max("page_id").alias("first"), F.count("*").alias("pages"))
             .where(F.col("pages") > 1).select("digest", "first"))
    first_of = F.when((F.col("size") >= REVISIT_BYTES) & (F.col("page_id") != F.col("first")), F.col("first"))
    records = rows.join(first, "digest", "left").select(
        "page_id", "url", F.when(first_of.isNull(), F.col("payload")).alias("payload"), "size", "digest", first_of.alias("first"))
    return stored(records.mapInArrow(_write(folder, date), INDEX), "warc-index")


def _read_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path in batch.column(0).to_pylist():
            store, place = fs.FileSystem.from_uri(path)
            with store.open_input_file(place) as bundle:
                for start, size in seek_table(bundle):
                    bundle.seek(start)
                    data, at, rows = zstandard.ZstdDecompressor().decompress(bundle.read(size)), 0, []
                    while at < len(data):
                        row, at = parse_record(data, at)
                        rows.append(row)
                    yield _batch(rows, RECORD)


def _read_some(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    last, data = None, b""
    for batch in batches:
        rows = []
        for path, start, size, offset, length in zip(*(c.to_pylist() for c in batch.columns)):
            if (path, start) != last:
                store, place = fs.FileSystem.from_uri(path)
                with store.open_input_file(place) as bundle:
                    bundle.seek(start)
                    data, last = zstandard.ZstdDecompressor().decompress(bundle.read(size)), (path, start)
            rows.append(parse_record(data[offset:offset + length])[0])
        yield _batch(rows, RECORD)


def read_bundles(index: DataFrame) -> DataFrame:
    """Every record of the indexed bundles, checked against its digest. A revisit has no payload of its own."""
    bundles = index.select("bundle").distinct().repartition(partitions(index.sparkSession))
    return bundles.mapInArrow(_read_all, RECORD)


def fetch_pages(index: DataFrame, page_ids: DataFrame) -> DataFrame:
    """Only the records of the pages in ``page_ids``, reading nothing but their frames."""
    places = index.join(page_ids.select("page_id").distinct(), "page_id", "left_semi")
    return (places.select("bundle", "frame_start", "frame_size", "offset", "length")
            .repartition("bundle", "frame_start").sortWithinPartitions("bundle", "frame_start").mapInArrow(_read_some, RECORD))


def warc_job(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archives back and list their records."""
    index = write_bundles(read(spark, folder, "pages"), scratch_path(spark, "warc"))
    return read_bundles(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
