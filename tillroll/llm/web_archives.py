"""Web captures as WARC files, and captures put together again from their records.

A capture is one fetched page. It lies in a file as three records: the server's
answer, the request it answers and what the crawler noted (metadata). Request
and metadata name the answer in `WARC-Concurrent-To`. An answer whose payload
another one holds already is a `revisit` without payload.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll.llm.token_files import open_folder

VERSION = b"WARC/1.1"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ANSWERS = ("response", "revisit")

# Payloads below this size are stored again instead of being looked up.
LEAST_SHARED_BYTES = 100

CHUNK = 1 << 20
ROWS_AT_ONCE = 256

RECORD_SCHEMA = (
    "type string, id string, concurrent_to array<string>, url string, date string, payload_digest string, "
    "http_head string, payload binary, fields array<struct<name: string, value: string>>"
)


def header_value(text: str) -> str:
    """Text for a header line; white space and control characters, which could end the line, as percent codes."""
    return re.sub(r"[\x00-\x20\x7f]", lambda found: f"%{ord(found[0]):02X}", text)


def write_record(fields: Iterable[tuple[str, str | None]], block: bytes) -> bytes:
    """One record as a gzip member of its own, so that readers can start at any record. NULL fields are left out."""
    lines = [f"{name}: {value}".encode() for name, value in fields if value is not None]
    head = b"\r\n".join([VERSION, *lines, b"Content-Length: %d" % len(block), b"", b""])
    pack = zlib.compressobj(3, wbits=31)
    return pack.compress(head) + pack.compress(block) + pack.compress(b"\r\n\r\n") + pack.flush()


def digest_label(sha256: str) -> str:
    """The header's form of a SHA-256 given in hex."""
    return "sha256:" + base64.b32encode(bytes.fromhex(sha256)).decode()


def digest_hex(label: str | None) -> str | None:
    """The hex form of a header's SHA-256; None for other algorithms."""
    name, _, value = (label or "").partition(":")
    return base64.b32decode(value).hex() if name.lower() == "sha256" else None


def capture_records(row: dict) -> Iterator[bytes]:
    """The records of one capture: answer, request and metadata."""
    answer, payload = f"<urn:uuid:{uuid.uuid4()}>", row["payload"]
    shared = [("WARC-Target-URI", row["url"] and header_value(row["url"])), ("WARC-Date", row["date"])]
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    yield write_record(
        [
            ("WARC-Type", "revisit" if row["seen_before"] else "response"),
            ("WARC-Record-ID", answer),
            *shared,
            ("WARC-Payload-Digest", digest_label(row["digest"])),
            ("WARC-Profile", SAME_PAYLOAD if row["seen_before"] else None),
            ("Content-Type", "application/http; msgtype=response"),
        ],
        head if row["seen_before"] else head + payload,
    )
    noted = b"" if row["page_id"] is None else b"page-id: %d\r\n" % row["page_id"]
    for kind, content_type, block in (
        ("request", "application/http; msgtype=request", row["request"]),
        ("metadata", "application/warc-fields", noted),
    ):
        if block is not None:
            about = [("WARC-Type", kind), ("WARC-Record-ID", f"<urn:uuid:{uuid.uuid4()}>"), ("WARC-Concurrent-To", answer)]
            yield write_record([*about, *shared, ("Content-Type", content_type)], block)


def with_seen_payloads(captures: DataFrame) -> DataFrame:
    """Adds each payload's digest and whether a capture with a smaller page_id holds it too (`seen_before`).

    Only payloads of LEAST_SHARED_BYTES or more are looked up. Groups of equal
    payloads are reduced to their first capture before they move.
    """
    digested = captures.withColumn("digest", F.sha2("payload", 256))
    firsts = (
        digested.where(F.length("payload") >= LEAST_SHARED_BYTES)
        .groupBy(F.col("digest").alias("_digest"))
        .agg(F.min("page_id").alias("_first"), F.count("*").alias("_n"))
        .where("_n > 1")
    )
    seen = F.coalesce(F.col("page_id") > F.col("_first"), F.lit(False))
    return digested.join(firsts, F.col("digest") == F.col("_digest"), "left").withColumn("seen_before", seen)


def write_archives(captures: DataFrame, folder: str) -> DataFrame:
    """Writes captures to one WARC file per task; returns the list of files: path, n_records, n_bytes.

    Takes page_id, url, payload, date (text like 2024-05-01T12:00:00Z) and
    request (the bytes sent, NULL for none); other columns are ignored. A NULL
    payload is empty, and a NULL url or date leaves its header out. Of captures
    with equal payloads those with the smallest page_id keep it; a capture
    without page_id always does. Repeated rows are captures of their own. A
    file appears under its name only when complete, and a repeated task writes
    its own file again.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = open_folder(folder)
        store.create_dir(base, recursive=True)
        name = f"{base}/{TaskContext.get().partitionId():08d}"
        path, unfinished = f"{name}.warc.gz", f"{name}.{uuid.uuid4().hex}.part"
        info = [("WARC-Type", "warcinfo"), ("WARC-Record-ID", f"<urn:uuid:{uuid.uuid4()}>"), ("Content-Type", "application/warc-fields")]
        n_records = 0
        with store.open_output_stream(unfinished) as out:
            out.write(write_record(info, b"format: WARC File Format 1.1\r\n"))
            for batch in batches:
                for low in range(0, batch.num_rows, ROWS_AT_ONCE):
                    for row in batch.slice(low, ROWS_AT_ONCE).to_pylist():
                        for record in capture_records(row):
                            out.write(record)
                            n_records += 1
            n_bytes = out.tell()
        store.move(unfinished, path)
        yield pa.RecordBatch.from_pydict({"path": [path], "n_records": [n_records], "n_bytes": [n_bytes]})

    given = captures.select(
        F.col("page_id").cast("long"), "url", F.coalesce("payload", F.lit(b"")).alias("payload"), "date", "request"
    )
    written = with_seen_payloads(given).select("page_id", "url", "payload", "date", "request", "digest", "seen_before")
    # One short row per file, kept so that reading the list doesn't write the files again.
    return written.mapInArrow(write, "path string, n_records long, n_bytes long").checkpoint()


class Unpacked(io.RawIOBase):
    """The text of a file of gzip members, unpacked as it is read."""

    def __init__(self, file: pa.NativeFile):
        self.file, self.packed, self.member = file, b"", None

    def readable(self) -> bool:
        return True

    def readinto(self, room: memoryview) -> int:
        while True:
            self.packed = self.packed or self.file.read(CHUNK)
            if not self.packed:
                return 0
            self.member = self.member or zlib.decompressobj(wbits=31)
            found = self.member.decompress(self.packed, len(room))
            self.packed = self.member.unused_data or self.member.unconsumed_tail
            if self.member.eof:
                self.member = None
            if found:
                room[: len(found)] = found
                return len(found)


def read_head(file: io.BufferedReader) -> list[tuple[str, str]]:
    """Header lines up to the empty one, names in lower case; a line that starts with white space goes on with the last."""
    fields: list[tuple[str, str]] = []
    while line := file.readline().decode("utf-8", "replace").rstrip("\r\n"):
        if line[0] in " \t" and fields:
            fields[-1] = fields[-1][0], f"{fields[-1][1]} {line.strip()}"
        else:
            name, _, value = line.partition(":")
            fields.append((name.strip().lower(), value.strip()))
    return fields


def read_records(file: io.BufferedReader, kinds: Sequence[str]) -> Iterator[dict]:
    """An unpacked file's records of the given types, in the columns of RECORD_SCHEMA."""
    while line := file.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no record starts with {line[:40]!r}")
        head = read_head(file)
        named = dict(reversed(head))
        size = int(named["content-length"])
        block = file.read(size)
        if len(block) < size:
            raise ValueError("the file ends within a record")
        if named.get("warc-type") not in kinds:
            continue
        content, http_head, fields = named.get("content-type", ""), None, []
        if content.startswith("application/http"):
            http_head, _, block = block.partition(b"\r\n\r\n")
        elif content.startswith("application/warc-fields"):
            fields = read_head(io.BufferedReader(io.BytesIO(block)))
        yield {
            "type": named["warc-type"],
            "id": named.get("warc-record-id"),
            "concurrent_to": [value for name, value in head if name == "warc-concurrent-to"],
            "url": named.get("warc-target-uri"),
            "date": named.get("warc-date"),
            "payload_digest": digest_hex(named.get("warc-payload-digest")),
            "http_head": http_head and http_head.decode("utf-8", "replace"),
            "payload": block,
            "fields": [{"name": name, "value": value} for name, value in fields],
        }


def read_archives(files: DataFrame, folder: str, kinds: Sequence[str]) -> DataFrame:
    """All records of the given types in the files of a list (column path), each partition of the list in one task."""
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = open_folder(folder)
        for path in (path for batch in batches for path in batch.column(0).to_pylist()):
            with store.open_input_file(path) as file:
                rows, size = [], 0
                for row in read_records(io.BufferedReader(Unpacked(file), CHUNK), kinds):
                    rows.append(row)
                    size += len(row["payload"])
                    if len(rows) == ROWS_AT_ONCE or size > CHUNK:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return files.select("path").mapInArrow(read, RECORD_SCHEMA)


def read_captures(files: DataFrame, folder: str) -> DataFrame:
    """One nested row per capture: answer, request and metadata.

    Requests and metadata are joined to the answer that they name in
    `WARC-Concurrent-To`; those that name none are left out, and either is NULL
    where no record names the answer. Of several, the one with the smallest
    record id is taken. The answer of a revisit has no payload, but its digest.
    """

    def naming(kind: str, *columns: str) -> DataFrame:
        records = read_archives(files, folder, [kind]).select(
            F.explode("concurrent_to").alias(f"_{kind}_of"), F.struct("id", "date", *columns).alias("record")
        )
        return records.groupBy(f"_{kind}_of").agg(F.min("record").alias(kind))

    answers = read_archives(files, folder, ANSWERS)
    payload = F.when(F.col("type") == "response", F.col("payload")).alias("payload")
    answer = F.struct("type", "id", "url", "date", "payload_digest", "http_head", payload).alias("answer")
    return (
        answers.join(naming("request", "http_head", "payload"), F.col("id") == F.col("_request_of"), "left")
        .join(naming("metadata", "fields"), F.col("id") == F.col("_metadata_of"), "left")
        .select(answer, "request", "metadata")
    )


def archive_digests(captures: DataFrame, folder: str) -> DataFrame:
    """Writes captures to archives in `folder`, reads them back and returns each page's payload size, digest and record type.

    refers_to is the page whose record holds the payload of a revisit.
    """
    noted = F.filter("metadata.fields", lambda f: f["name"] == "page-id")
    page_id = F.get(noted, F.lit(0))["value"].try_cast("long")
    answer = F.col("answer")
    found = (
        read_captures(write_archives(captures, folder), folder)
        .select(
            page_id.alias("page_id"),
            F.length(answer["payload"]).cast("long").alias("payload_bytes"),
            F.coalesce(F.sha2(answer["payload"], 256), answer["payload_digest"]).alias("payload_digest"),
            answer["type"].alias("record_type"),
        )
        .checkpoint()
    )
    is_revisit = F.col("record_type") == "revisit"
    holders = (
        found.where(~is_revisit & (F.col("payload_bytes") >= LEAST_SHARED_BYTES))
        .groupBy(F.col("payload_digest").alias("_digest"))
        .agg(F.min("page_id").alias("refers_to"), F.max("payload_bytes").alias("_bytes"))
    )
    direct = found.where(~is_revisit).withColumn("refers_to", F.lit(None).cast("long"))
    resolved = found.where(is_revisit).join(holders, F.col("payload_digest") == F.col("_digest"), "left")
    return direct.unionByName(resolved.withColumn("payload_bytes", F.col("_bytes")).drop("_digest", "_bytes"))
