"""Archive web pages as WARC records in seekable Zstandard bundles, and read them back.

Records are grouped into frames that decompress on their own.  A bundle ends with a seek table, in a frame
that plain Zstandard readers skip, and every record is known by its frame and its offset within it, so one
record can be read without the rest of the bundle.  Of records with equal payloads, the one with the
smallest id holds the payload; the others are revisits that refer to it.

Each task writes its bundles under names of its own and returns the index of their records.  The index is
stored by Spark and lists only what finished tasks wrote, so a task that runs twice leaves no record twice.
The folder can be any that ``pyarrow.fs`` opens: a shared disk, HDFS or an object store.

Null counts as an empty payload.  Rows that repeat an id are archived each; a row without an id is archived
too, and stands for others only if no equal page has an id.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.llm.batches import slices, stored
from tickforge.sources.storage import new_workspace

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 64 << 20
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
INDEX = "page_id long, bundle string, frame long, frame_start long, frame_bytes long, record_start long, record_bytes long"


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder, and the folder's path on it."""
    return fs.FileSystem.from_uri(folder) if ":/" in folder else (fs.LocalFileSystem(), folder)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_record(page_id, url: str | None, payload: bytes, digest: str, refers_to, date: str) -> bytes:
    """One WARC record, written at ``date``.  A revisit has no payload but keeps its length and digest."""
    headers = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", f"<urn:page:{page_id}>"), ("WARC-Date", date),
               ("WARC-Target-URI", " ".join((url or "").split())), ("WARC-Payload-Digest", f"sha1:{digest}"), ("X-Payload-Length", len(payload))]
    if refers_to is not None:
        headers += [("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                    ("WARC-Refers-To", f"<urn:page:{refers_to}>")]
    body = payload if refers_to is None else b""
    head = "".join(f"{name}: {value}\r\n" for name, value in [*headers, ("Content-Length", len(body))])
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + body + b"\r\n\r\n"


def decode_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and content of each record in a decompressed frame."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode().split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines[1:])
        start = end + 4
        at = start + int(headers["Content-Length"]) + 4
        yield headers, data[start:at - 4]


def page_of(urn: str | None) -> int | None:
    """The page id in a record's identifier."""
    value = urn and urn.removeprefix("<urn:page:").removesuffix(">")
    return None if value in (None, "None") else int(value)


class BundleWriter:
    """Collects records in frames and writes them as one seekable file."""

    def __init__(self, target: fs.FileSystem, path: str):
        self.path = path
        self.out = target.open_output_stream(path, compression=None)
        self.packer = zstandard.ZstdCompressor(level=3)
        self.sizes: list[tuple[int, int]] = []
        self.pending: list[tuple[int, bytes]] = []
        self.held = self.written = 0
        self.index: list[tuple] = []

    def add(self, page_id, record: bytes) -> None:
        self.pending.append((page_id, record))
        self.held += len(record)
        if self.held >= FRAME_BYTES:
            self.end_frame()

    def end_frame(self) -> None:
        if not self.pending:
            return
        frame = self.packer.compress(b"".join(record for _, record in self.pending))
        at = 0
        for page_id, record in self.pending:
            self.index.append((page_id, self.path, len(self.sizes), self.written, len(frame), at, len(record)))
            at += len(record)
        self.out.write(frame)
        self.sizes.append((len(frame), at))
        self.written += len(frame)
        self.pending, self.held = [], 0

    def close(self) -> list[tuple]:
        """Finish the file with its seek table; returns the index of its records."""
        self.end_frame()
        entries = b"".join(struct.pack("<II", *pair) for pair in self.sizes)
        footer = struct.pack("<IBI", len(self.sizes), 0, SEEKABLE)
        self.out.write(struct.pack("<II", SKIPPABLE, len(entries) + len(footer)) + entries + footer)
        self.out.close()
        return self.index


def frame_sizes(source: pa.NativeFile) -> list[tuple[int, int]]:
    """Compressed and decompressed size of each frame, from the seek table at the end of a bundle."""
    size = source.size()
    source.seek(size - 9)
    count, _, magic = struct.unpack("<IBI", source.read(9))
    if magic != SEEKABLE:
        raise ValueError("the file has no seek table")
    source.seek(size - 9 - 8 * count)
    return list(struct.iter_unpack("<II", source.read(8 * count)))


def write_archive(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as bundles under ``folder``; returns the index of all records.

    Pages do not say when they were fetched, so all records bear the time of archiving.
    """
    date = f"{dt.datetime.now(dt.timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    digested = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                            F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary").alias("payload")).withColumn("digest", F.sha1("payload"))
    shared = digested.select("page_id", "digest").groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    linked = digested.join(shared.hint("merge"), "digest", "left").select(
        "page_id", "url", "payload", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")).alias("refers_to"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target, root = open_folder(folder)
        target.create_dir(root, recursive=True)
        names = [part.split()[0] for part in INDEX.split(", ")]

        def finished(writer: BundleWriter) -> pa.RecordBatch:
            ids, *places = zip(*writer.close())
            return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), *(pa.array(p) for p in places)], names=names)

        writer = None
        for part in slices(batches, "payload"):
            for row in part.to_pylist():
                writer = writer or BundleWriter(target, f"{root}/{uuid.uuid4().hex}.warc.zst")
                digest = payload_digest(row["payload"])
                writer.add(row["page_id"], encode_record(row["page_id"], row["url"], row["payload"], digest, row["refers_to"], date))
            if writer and writer.written >= BUNDLE_BYTES:
                yield finished(writer)
                writer = None
        if writer:
            yield finished(writer)

    return stored(linked.mapInArrow(run, INDEX), "warc_index")


def read_record(folder: str, entry) -> tuple[dict[str, str], bytes]:
    """Headers and content of one record, reading only its frame; ``entry`` is its row of the index."""
    target, _ = open_folder(folder)
    with target.open_input_file(entry.bundle) as source:
        source.seek(entry.frame_start)
        data = zstandard.ZstdDecompressor().decompress(source.read(entry.frame_bytes))
    return next(decode_records(data[entry.record_start:entry.record_start + entry.record_bytes]))


def read_archive(index: DataFrame, folder: str) -> DataFrame:
    """Read every bundle of ``index`` back, frame by frame: one row for each record, checked against its digest."""
    bundles = index.select("bundle", "frame_start", "frame_bytes").distinct()
    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target, _ = open_folder(folder)
        for batch in batches:
            for frame in batch.to_pylist():
                with target.open_input_file(frame["bundle"]) as source:
                    source.seek(frame["frame_start"])
                    data = zstandard.ZstdDecompressor().decompress(source.read(frame["frame_bytes"]))
                rows = []
                for headers, body in decode_records(data):
                    digest, kind = headers["WARC-Payload-Digest"].removeprefix("sha1:"), headers["WARC-Type"]
                    if kind == "response" and payload_digest(body) != digest:
                        raise ValueError(f"{frame['bundle']}: {headers['WARC-Record-ID']} is damaged")
                    rows.append({"page_id": page_of(headers["WARC-Record-ID"]), "payload_bytes": int(headers["X-Payload-Length"]),
                                 "payload_digest": digest, "record_type": kind, "refers_to": page_of(headers.get("WARC-Refers-To"))})
                yield pa.RecordBatch.from_pylist(rows, pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                                                                  ("record_type", pa.string()), ("refers_to", pa.int64())]))

    return bundles.repartition("bundle", "frame_start").mapInArrow(run, schema)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages and report each record as it is read back from the archive."""
    target = new_workspace(spark, "warc")
    return read_archive(write_archive(spark.read.parquet(f"{folder}/pages.parquet"), target), target)
