"""Web archives in seekable Zstandard bundles.

Records are grouped into frames that can be decompressed on their own. Each bundle ends with a seek
table in a skippable frame, so that standard tools read the file as a whole and a reader that knows the
table reads one frame. The index maps each record to its bundle, frame and place within the frame.

Pages with the same payload of at least 100 bytes are stored once: the one with the smallest page_id is
a response, the others are revisits that refer to it.

Rules for odd rows: a null payload is empty, a null url is written as the record's own address. Rows
that repeat the smallest page_id of a payload are all responses. An empty table writes no bundle.
"""

from __future__ import annotations

import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwise.llm.shared import new_folder, stage, table

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 64 << 20
LEAST_SHARED = 100
SKIPPABLE_MAGIC, SEEK_MAGIC = 0x184D2A5E, 0x8F92EAB1
INDEX_SCHEMA = "page_id long, bundle string, frame_offset long, frame_bytes long, record_offset long, record_bytes long"
RECORD_SCHEMA = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit record without the payload."""
    body = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    kind = "response" if refers_to is None else "revisit"
    fields = [
        ("WARC-Type", kind), ("WARC-Record-ID", f"<urn:page:{'' if page_id is None else page_id}>"), ("WARC-Date", date),
        ("WARC-Target-URI", quote(url or f"urn:page:{page_id}", safe=":/?#[]@!$&'()*+,;=%~")),
        ("WARC-Payload-Digest", f"sha256:{digest}"), ("Content-Type", "application/http; msgtype=response"),
    ]
    if refers_to is None:
        body += payload
    else:
        fields += [("WARC-Refers-To", f"<urn:page:{refers_to}>"),
                   ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    head = "".join(f"{k}: {v}\r\n" for k, v in [*fields, ("Content-Length", len(body))])
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + body + b"\r\n\r\n"


def read_record(record: bytes) -> tuple[int | None, int, str, str, int | None]:
    """page_id, payload bytes, payload digest, type and the page referred to, from a record's own bytes."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
    body = rest[:int(fields["Content-Length"])]
    http, _, payload = body.partition(b"\r\n\r\n")
    page = re.fullmatch(r"<urn:page:(-?\d*)>", fields["WARC-Record-ID"])[1]
    page_id = int(page) if page else None
    if fields["WARC-Type"] == "response":
        return page_id, len(payload), hashlib.sha256(payload).hexdigest(), "response", None
    length = int(re.search(rb"Content-Length: (\d+)", http)[1])
    target = int(re.fullmatch(r"<urn:page:(-?\d+)>", fields["WARC-Refers-To"])[1])
    return page_id, length, fields["WARC-Payload-Digest"].removeprefix("sha256:"), "revisit", target


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """A skippable frame listing each frame's compressed and plain size."""
    entries = b"".join(struct.pack("<II", *x) for x in frames) + struct.pack("<IBI", len(frames), 0, SEEK_MAGIC)
    return struct.pack("<II", SKIPPABLE_MAGIC, len(entries)) + entries


class Bundle:
    """One archive file being written; it gets its final name when it is complete."""

    def __init__(self, folder: str):
        self.files, root = fs.FileSystem.from_uri(folder)
        self.files.create_dir(root)
        self.path = f"{root}/{uuid.uuid4().hex}.warc.zst"
        self.uri = f"{folder}/{self.path.rpartition('/')[2]}"
        self.out = self.files.open_output_stream(f"{self.path}.part", compression=None)
        self.frames: list[tuple[int, int]] = []
        self.written = self.waiting_bytes = 0
        self.waiting: list[tuple[int | None, bytes]] = []
        self.index: list[tuple] = []

    def add(self, page_id: int | None, record: bytes) -> None:
        self.waiting.append((page_id, record))
        self.waiting_bytes += len(record)
        if self.waiting_bytes >= FRAME_BYTES:
            self.end_frame()

    def end_frame(self) -> None:
        if not self.waiting:
            return
        plain = b"".join(x for _, x in self.waiting)
        packed = zstandard.ZstdCompressor(level=3).compress(plain)
        at = 0
        for page_id, record in self.waiting:
            self.index.append((page_id, self.uri, self.written, len(packed), at, len(record)))
            at += len(record)
        self.out.write(packed)
        self.frames.append((len(packed), len(plain)))
        self.written += len(packed)
        self.waiting, self.waiting_bytes = [], 0

    def close(self) -> pa.RecordBatch:
        self.end_frame()
        self.out.write(seek_table(self.frames))
        self.out.close()
        self.files.move(f"{self.path}.part", self.path)
        return _batch(self.index, INDEX_SCHEMA)


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    fields = [x.split() for x in schema.split(", ")]
    columns = zip(*rows) if rows else [[]] * len(fields)
    kinds = {"long": pa.int64(), "string": pa.string()}
    return pa.RecordBatch.from_arrays([pa.array(x, kinds[k]) for x, (_, k) in zip(columns, fields)], [x for x, _ in fields])


def write_bundles(folder: str, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = None
        for batch in batches:
            columns = (batch.column(x) for x in ("page_id", "url", "html", "digest", "refers_to"))
            for page_id, url, html, digest, refers_to in zip(*columns):
                bundle = bundle or Bundle(folder)
                payload = (html.as_py() or "").encode()
                bundle.add(page_id.as_py(), warc_record(page_id.as_py(), url.as_py(), payload, digest.as_py(), refers_to.as_py(), date))
                if bundle.written >= BUNDLE_BYTES:
                    yield bundle.close()
                    bundle = None
        if bundle:
            yield bundle.close()

    return run


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write the pages (page_id, url, html) as archives below a shared folder and return the record index."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    digests = pages.select("page_id", "url", "html", F.sha2(payload, 256).alias("digest"))
    shared = F.octet_length(F.coalesce("html", F.lit(""))) >= LEAST_SHARED
    first = stage(
        digests.filter(shared).groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("pages"))
        .filter("pages > 1").drop("pages"),
        "payloads",
    )
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id"))
    linked = digests.join(first.hint("merge"), "digest", "left").withColumn("refers_to", refers_to).drop("first_id")
    return stage(linked.mapInArrow(write_bundles(folder, date), INDEX_SCHEMA), "archive_index")


def read_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    opened = frame = None
    stream = plain = None
    for batch in batches:
        rows = []
        for _, bundle, offset, packed, at, length in zip(*(x.to_pylist() for x in batch.columns)):
            if bundle != opened:
                files, path = fs.FileSystem.from_uri(bundle)
                stream, opened, frame = files.open_input_file(path), bundle, None
            if frame != offset:
                plain = zstandard.ZstdDecompressor().decompress(stream.read_at(packed, offset))
                frame = offset
            rows.append(read_record(plain[at:at + length]))
        yield _batch(rows, RECORD_SCHEMA)


def read_archives(index: DataFrame) -> DataFrame:
    """Every indexed record as the archives hold it; each frame is read once, by one task."""
    frames = index.repartition("bundle", "frame_offset").sortWithinPartitions("bundle", "frame_offset", "record_offset")
    return frames.mapInArrow(read_frames, RECORD_SCHEMA)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to archives, then read every record back."""
    return read_archives(write_archives(table(spark, folder, "pages"), new_folder(spark, "archives")))
