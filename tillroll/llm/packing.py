"""Packing documents' token ids into training sequences of equal length."""

from __future__ import annotations

import struct
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tokens import encode_column, tokenizer_path
from tillroll.sources.tables import read_source

SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class OpenWindows:
    """A fixed number of sequences being filled, for one partition.

    A piece goes to the window that it leaves fullest. When it fits none, the
    fullest window is topped up with the piece's first ids if its gap exceeds
    `most_padding`, and is emitted.
    """

    def __init__(self, size: int, count: int, most_padding: int, first_sequence: int):
        self.size, self.count, self.most_padding = size, count, most_padding
        self.next_sequence = first_sequence
        self.windows: list[list[tuple]] = []
        self.gaps: list[int] = []
        self.rows: list[tuple] = []

    def _emit(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, doc_tokens in pieces:
            length = len(ids) // 4
            self.rows.append((doc_id, start, length, ids, doc_tokens, self.next_sequence, offset))
            offset += length
        self.next_sequence += 1

    def add(self, doc_id: int | None, ids: bytes) -> None:
        """Places a document: whole sequences first, then what is left of it."""
        total, start = len(ids) // 4, 0
        while total - start >= self.size:
            self._emit([(doc_id, start, ids[4 * start : 4 * (start + self.size)], total)])
            start += self.size
        while start < total:
            rest = total - start
            best = min((gap, i) for i, gap in enumerate(self.gaps) if gap >= rest) if max(self.gaps, default=0) >= rest else None
            if best is None and len(self.windows) < self.count:
                self.windows.append([])
                self.gaps.append(self.size)
                best = (self.size, len(self.windows) - 1)
            if best is not None:
                gap, i = best
                taken = rest
            else:
                gap, i = min((gap, i) for i, gap in enumerate(self.gaps))
                taken = gap if gap > self.most_padding else 0
            if taken:
                self.windows[i].append((doc_id, start, ids[4 * start : 4 * (start + taken)], total))
                self.gaps[i] -= taken
                start += taken
            if best is None or not self.gaps[i]:
                self._emit(self.windows.pop(i))
                self.gaps.pop(i)

    def finish(self) -> None:
        """Merges the open windows into full sequences; the last ids form sequences of powers of two, unpadded."""
        pieces = [piece for window in self.windows for piece in window]
        left = sum(len(ids) // 4 for _, _, ids, _ in pieces)
        self.windows, self.gaps = [], []
        while left:
            room = self.size if left >= self.size else 1 << (left.bit_length() - 1)
            left -= room
            window = []
            while room:
                doc_id, start, ids, total = pieces.pop(0)
                if len(ids) > 4 * room:
                    pieces.insert(0, (doc_id, start + room, ids[4 * room :], total))
                    ids = ids[: 4 * room]
                room -= len(ids) // 4
                window.append((doc_id, start, ids, total))
            self._emit(window)

    def take(self) -> pa.RecordBatch:
        """The pieces of all sequences emitted since the last call."""
        rows, self.rows = self.rows, []
        columns = list(zip(*rows, strict=True)) or [[]] * 7
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


def pack_documents(
    documents: DataFrame,
    tokenizer: str,
    end_id: int,
    size: int = 2048,
    open_windows: int = 64,
    most_padding: int = 16,
) -> DataFrame:
    """Packs the token ids of all documents into sequences of `size` ids with little padding.

    Takes doc_id and text; NULL text is empty, and every document ends with
    `end_id`. Returns one row per piece: doc_id, start (ids of the document
    before it), length, ids (little-endian unsigned 32-bit), doc_tokens,
    sequence_id and offset in the sequence. Sequences shorter than `size` by
    at most `most_padding` are to be padded; the last ids of a partition form
    sequences whose length is a power of two.

    Each partition is packed alone, in bounded memory and without a shuffle.
    Sequence numbers start with the partition's, so a repeated task gives the
    same ones. Rows with equal or NULL doc_id are packed as separate
    documents.
    """
    end = struct.pack("<I", end_id)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = OpenWindows(size, open_windows, most_padding, TaskContext.get().partitionId() << 33)
        for batch, first, encoded in encode_column(batches, tokenizer):
            for doc_id, ids in zip(batch.column(0).slice(first, len(encoded)).to_pylist(), encoded, strict=True):
                windows.add(doc_id, ids + end)
            yield windows.take()
        windows.finish()
        yield windows.take()

    columns = [F.col("doc_id").cast("long"), F.col("text").cast("string")]
    return documents.select(*columns).mapInArrow(pack, SCHEMA)


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Packs all documents into sequences of 2048 ids, with a checksum per piece in place of its ids."""
    pieces = pack_documents(read_source(spark, sf_dir, "documents"), tokenizer_path("word_bpe_49k.json"), end_id=1)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
