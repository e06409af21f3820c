"""Token ids in files from which single documents can be read.

A file holds one zstandard frame per document with its ids as little-endian
unsigned 32-bit integers, then a seek table: per document its id, the frame's
position and size, the number of ids and their crc32. The file ends with the
number of documents and MAGIC. Files are written and read through URIs, so
the folder may lie in any store that pyarrow reaches from the executors.
"""

from __future__ import annotations

import re
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tokens import encode_column, tokenizer_path
from tillroll.sources.tables import read_source

MAGIC = b"TOKSEEK1"
FOOTER = "<Q8s"
ENTRY = np.dtype([("doc_id", "<i8"), ("known_id", "u1"), ("position", "<u8"), ("size", "<u4"), ("n_tokens", "<u4"), ("crc32", "<u4")])


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The store and path of a folder; accepts the `file:/path` form too."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+|^/", "file:///", uri))


class TokenFile:
    """Reads chosen documents of a token file; each frame is checked as it is read."""

    def __init__(self, store: fs.FileSystem, path: str):
        self.file = store.open_input_file(path)
        size, end = self.file.size(), struct.calcsize(FOOTER)
        count, magic = struct.unpack(FOOTER, self.file.read_at(end, size - end))
        if magic != MAGIC:
            raise ValueError(f"{path} is no token file")
        table = self.file.read_at(count * ENTRY.itemsize, size - end - count * ENTRY.itemsize)
        self.entries = np.frombuffer(table, ENTRY)

    def read(self, entries: Iterable[np.void] | None = None) -> Iterator[tuple[np.void, bytes]]:
        """The ids of the given entries of the table, or of all."""
        unpack = zstandard.ZstdDecompressor()
        for entry in self.entries if entries is None else entries:
            frame = self.file.read_at(int(entry["size"]), int(entry["position"]))
            ids = unpack.decompress(frame, max_output_size=4 * int(entry["n_tokens"]))
            if zlib.crc32(ids) != entry["crc32"]:
                raise ValueError(f"damaged frame of document {entry['doc_id']}")
            yield entry, ids


def write_token_files(documents: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Writes the token ids of all documents in ascending doc_id order; returns the list of files.

    Takes doc_id and text; NULL text is empty, NULL ids come first, rows with
    equal ids follow each other. Every document ends with `end_id`. The list
    has path, n_documents, n_tokens and start, the number of ids in all files
    before. A file appears under its name only when complete, and a repeated
    task writes the same file again.
    """
    end = struct.pack("<I", end_id)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = open_folder(folder)
        store.create_dir(base, recursive=True)
        number = TaskContext.get().partitionId()
        path, unfinished = f"{base}/{number:08d}.tokens", f"{base}/{number:08d}.{uuid.uuid4().hex}.part"
        entries, position = [], 0
        compress = zstandard.ZstdCompressor(level=3)
        with store.open_output_stream(unfinished) as out:
            for batch, first, encoded in encode_column(batches, tokenizer):
                for doc_id, ids in zip(batch.column(0).slice(first, len(encoded)).to_pylist(), encoded, strict=True):
                    ids += end
                    frame = compress.compress(ids)
                    out.write(frame)
                    entries.append((doc_id or 0, doc_id is not None, position, len(frame), len(ids) // 4, zlib.crc32(ids)))
                    position += len(frame)
            table = np.array(entries, ENTRY)
            out.write(table.tobytes())
            out.write(struct.pack(FOOTER, len(table), MAGIC))
        store.move(unfinished, path)
        yield pa.RecordBatch.from_pydict(
            {"number": [number], "path": [path], "n_documents": [len(table)], "n_tokens": [int(table["n_tokens"].sum())]}
        )

    written = (
        documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(write, "number long, path string, n_documents long, n_tokens long")
    )
    files, start = [], 0
    for row in sorted(written.collect()):
        files.append((row.path, row.n_documents, row.n_tokens, start))
        start += row.n_tokens
    return documents.sparkSession.createDataFrame(files, "path string, n_documents long, n_tokens long, start long")


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """All documents of listed files: doc_id, start (ids of all documents before), n_tokens and ids."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = open_folder(folder)
        for batch in batches:
            for row in batch.to_pylist():
                file, start = TokenFile(store, row["path"]), row["start"]
                for lo in range(0, len(file.entries), 1000):
                    rows = []
                    for entry, ids in file.read(file.entries[lo : lo + 1000]):
                        rows.append((int(entry["doc_id"]) if entry["known_id"] else None, start, int(entry["n_tokens"]), ids))
                        start += int(entry["n_tokens"])
                    columns = list(zip(*rows, strict=True))
                    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["doc_id", "start", "n_tokens", "ids"]
                    )

    # A count given keeps adaptive execution from reading many files in one task.
    return files.repartition(max(1, files.count()), "path").mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def shared_folder(spark: SparkSession) -> str:
    """A new folder's name below the session's checkpoint folder, which all executors share."""
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return f"{base}/tokens-{uuid.uuid4().hex}"


def token_file_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Writes all documents' ids to token files, reads them back and returns each document's place and checksum."""
    folder = shared_folder(spark)
    files = write_token_files(read_source(spark, sf_dir, "documents"), folder, tokenizer_path("byte_bpe_50k.json"), end_id=2)
    return read_token_files(files, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
