"""Web archives: WARC files of Zstandard frames, written and read in parallel.

A file starts with a skippable frame that holds a compression dictionary, made from the first
records of that file.  After it, each record is one frame, so a reader can start at any record
and a damaged record costs no other one.  Records with a payload that another record holds
already can be stored as ``revisit`` records, which have headers only.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.llm.shared_files import new_folder, stored

DICTIONARY_FRAME = 0x184D2A5D
FRAME = 0xFD2FB528
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
REQUIRED = ("warc-type", "warc-record-id", "warc-date", "content-length")
FOUND = "key long, record_type string, refers_to long, uri string, payload binary, payload_bytes long, " \
        "payload_digest string, problem string"


def record_id(key: int | None) -> str:
    return f"<urn:record:{'' if key is None else key}>"


def key_of(name: str | None) -> int | None:
    found = re.fullmatch(r"<urn:record:(-?\d+)>", name or "")
    return int(found[1]) if found else None


def to_record(key: int | None, uri: str | None, payload: bytes, size: int, digest: str, date: str,
              revisit: bool = False, refers_to: int | None = None) -> bytes:
    """One WARC record; a revisit keeps the HTTP headers, but no payload.

    ``digest`` is the payload's SHA-1 in hexadecimal.  Blanks and control characters of the
    address are percent-encoded; a record without an address gets its own id as one.
    """
    address = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", uri or record_id(key)[1:-1])
    block = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n"
             .encode() + (b"" if revisit else payload))
    headers = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
               f"WARC-Record-ID: {record_id(key)}", f"WARC-Date: {date}", f"WARC-Target-URI: {address}",
               f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}"]
    if revisit:
        headers += [f"WARC-Refers-To: {record_id(refers_to)}", f"WARC-Profile: {SAME_PAYLOAD}"]
    headers += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _fields(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def from_record(data: bytes) -> dict:
    """The columns of ``read_archives`` for one record; ``problem`` names what is wrong with it."""
    row = dict.fromkeys(["key", "record_type", "refers_to", "uri", "payload", "payload_bytes",
                         "payload_digest", "problem"])

    def wrong(problem: str) -> dict:
        return row | {"payload": None, "problem": problem}

    head, gap, rest = data.partition(b"\r\n\r\n")
    if not gap or not re.match(rb"WARC/1\.[01]\r\n", head):
        return wrong("no WARC header")
    fields = _fields(head)
    row |= {"key": key_of(fields.get("warc-record-id")), "record_type": fields.get("warc-type"),
            "refers_to": key_of(fields.get("warc-refers-to")), "uri": fields.get("warc-target-uri")}
    if missing := [name for name in REQUIRED if not fields.get(name)]:
        return wrong(f"no {missing[0]}")
    if not fields["content-length"].isdecimal() or len(rest) != int(fields["content-length"]) + 4 \
            or not rest.endswith(b"\r\n\r\n"):
        return wrong("content-length differs")
    if row["record_type"] not in ("response", "revisit"):
        return row
    http, gap, payload = rest[:-4].partition(b"\r\n\r\n")
    size = _fields(http).get("content-length", "")
    if not gap or not http.startswith(b"HTTP/") or not size.isdecimal():
        return wrong("no HTTP header")
    kind, _, digest = fields.get("warc-payload-digest", "").partition(":")
    try:
        row |= {"payload_bytes": int(size), "payload_digest": base64.b32decode(digest).hex()}
    except ValueError:
        return wrong("unreadable digest")
    if row["record_type"] == "revisit":
        return wrong("revisit with a payload") if payload else row
    if len(payload) != int(size):
        return wrong("payload length differs")
    if kind != "sha1" or hashlib.sha1(payload).hexdigest() != row["payload_digest"]:
        return wrong("payload digest differs")
    return row | {"payload": payload}


def make_dictionary(samples: list[bytes], size: int) -> zstandard.ZstdCompressionDict | None:
    """A dictionary trained on ``samples``; none if they are too few or too small to train on."""
    try:
        return zstandard.train_dictionary(size, samples)
    except zstandard.ZstdError:
        return None


class ArchiveWriter:
    """Streams records into one file; the first ``sample_bytes`` of records train its dictionary."""

    def __init__(self, out, sample_bytes: int = 4 << 20, dictionary_bytes: int = 64 << 10, level: int = 3):
        self.out, self.level = out, level
        self.sample_bytes, self.dictionary_bytes = sample_bytes, dictionary_bytes
        self.waiting: list[bytes] = []
        self.n_waiting = self.n_records = 0
        self.compressor = None

    def add(self, record: bytes) -> None:
        self.n_records += 1
        if self.compressor:
            self.out.write(self.compressor.compress(record))
            return
        self.waiting.append(record)
        self.n_waiting += len(record)
        if self.n_waiting >= self.sample_bytes:
            self._start()

    def _start(self) -> None:
        known = make_dictionary(self.waiting, self.dictionary_bytes)
        if known:
            data = known.as_bytes()
            self.out.write(struct.pack("<II", DICTIONARY_FRAME, len(data)) + data)
        self.compressor = zstandard.ZstdCompressor(self.level, dict_data=known, write_checksum=True)
        for record in self.waiting:
            self.out.write(self.compressor.compress(record))
        self.waiting = []

    def close(self) -> None:
        if not self.compressor:
            self._start()
        self.out.close()


def frame_end(data: bytes, at: int) -> int | None:
    """Where the frame at ``at`` ends; none if ``data`` ends before it does."""
    head = data[at:at + 18]  # no frame header is longer
    if len(head) < 5:
        return None
    if struct.unpack_from("<I", head)[0] != FRAME:
        raise ValueError("no Zstandard frame")
    checksum = 4 if head[4] & 4 else 0
    at += zstandard.frame_header_size(head.ljust(18, b"\0"))
    last = False
    while not last:
        if len(data) < at + 3:
            return None
        block = int.from_bytes(data[at:at + 3], "little")
        last, kind, size = bool(block & 1), block >> 1 & 3, block >> 3
        at += 3 + (1 if kind == 1 else size)  # kind 1 repeats a single byte
    return at + checksum if at + checksum <= len(data) else None


def read_archive(source, chunk: int = 4 << 20) -> Iterator[bytes | None]:
    """Records of one file, a frame each; ``None`` for a frame that cannot be decoded.

    The dictionary comes from the leading skippable frame, plain or itself compressed.
    """
    data, at, known = source.read(chunk), 0, None
    if len(data) >= 8 and struct.unpack_from("<I", data)[0] == DICTIONARY_FRAME:
        size = struct.unpack_from("<I", data, 4)[0]
        while len(data) < 8 + size and (more := source.read(chunk)):
            data += more
        content = data[8:8 + size]
        if content[:4] == struct.pack("<I", FRAME):
            content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
        known, at = zstandard.ZstdCompressionDict(content), 8 + size
    decoder = zstandard.ZstdDecompressor(dict_data=known)
    while True:
        try:
            end = frame_end(data, at)
        except (ValueError, zstandard.ZstdError):
            yield None  # the place of the next frame is lost
            return
        if end is None:
            more = source.read(max(chunk, len(data) - at))
            if not more:
                if at < len(data):
                    yield None
                return
            data, at = data[at:] + more, 0
            continue
        try:
            yield decoder.decompressobj().decompress(data[at:end])
        except zstandard.ZstdError:
            yield None
        at = end


def with_revisits(pages: DataFrame, key: str = "page_id", uri: str = "url", text: str = "html",
                  min_bytes: int = 1000) -> DataFrame:
    """Records to write: each repeated payload once, the rest as revisits of it.

    Of equal payloads of at least ``min_bytes``, the one with the largest key is stored.  Null
    texts count as empty, a null address stays null; rows with a null key are revisits where a
    row with a key holds the same payload.  Columns: key, uri, payload (null for revisits),
    payload_bytes, payload_digest, refers_to (null for responses).
    """
    payload = F.encode(F.coalesce(F.col(text), F.lit("")), "UTF-8")
    rows = (pages.select(F.col(key).cast("long").alias("key"), F.col(uri).cast("string").alias("uri"),
                         payload.alias("payload"))
            .select("key", "uri", "payload", F.octet_length("payload").cast("long").alias("payload_bytes"),
                    F.sha1("payload").alias("payload_digest")))
    same = ["payload_digest", "payload_bytes"]
    repeated = (rows.filter(F.col("payload_bytes") >= min_bytes).groupBy(*same)
                .agg(F.max("key").alias("first_key"), F.count(F.lit(1)).alias("copies"))
                .filter("copies > 1").drop("copies"))
    other = F.col("first_key").isNotNull() & ~F.col("key").eqNullSafe(F.col("first_key"))
    return rows.join(repeated, same, "left").select(
        "key", "uri", F.when(~other, F.col("payload")).alias("payload"), *reversed(same),
        F.when(other, F.col("first_key")).alias("refers_to"))


def write_archives(records: DataFrame, folder: str, date: str | None = None,
                   sample_bytes: int = 4 << 20) -> DataFrame:
    """Write the rows of ``with_revisits`` to ``folder``, a file for each partition.

    ``date`` is the time of the records, by default now.  The result has one row per file:
    ``path``, ``n_records``.  A repeated task replaces its own file with the same content.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, out = TaskContext.get(), None
        store, root = fs.FileSystem.from_uri(folder)
        name = f"{root}/part-{task.partitionId():06d}.warc.zst"
        draft = f"{name}.{task.taskAttemptId()}"
        for b in batches:
            if b.num_rows and out is None:
                store.create_dir(root, recursive=True)
                out = ArchiveWriter(store.open_output_stream(draft, compression=None), sample_bytes)
            for r in zip(*(c.to_pylist() for c in b.columns)):
                key, uri, payload, size, digest, refers_to = r
                out.add(to_record(key, uri, payload or b"", size, digest, date, payload is None, refers_to))
        if out is not None:
            out.close()
            store.move(draft, name)
            yield pa.RecordBatch.from_pydict({"path": [name], "n_records": [out.n_records]})

    columns = ["key", "uri", "payload", "payload_bytes", "payload_digest", "refers_to"]
    return stored(records.select(*columns).mapInArrow(write, "path string, n_records long"), "archive-files")


def read_archives(files: DataFrame, folder: str, batch_bytes: int = 8 << 20) -> DataFrame:
    """One row per record of the files in column ``path``, with its payload.

    ``folder`` names the file system.  Headers, lengths and payload digests are checked; a record
    that fails has a ``problem`` and no payload.
    """
    schema = pa.schema([("key", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("uri", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("problem", pa.string())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for path in (p for b in batches for p in b.column(0).to_pylist()):
            rows, size = [], 0
            with store.open_input_stream(path, compression=None) as source:
                for data in read_archive(source):
                    rows.append(from_record(data) if data is not None else {"problem": "unreadable frame"})
                    size += len(data or b"") + 200
                    if size >= batch_bytes:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)

    return files.select("path").repartition(max(1, files.count()), "path").mapInArrow(read, FOUND)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to archives in the shared folder and report what the archives hold."""
    folder = new_folder(spark, "archives")
    files = write_archives(with_revisits(spark.read.parquet(f"{data_dir}/pages.parquet")), folder)
    return read_archives(files, folder).select(
        F.col("key").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "problem")
