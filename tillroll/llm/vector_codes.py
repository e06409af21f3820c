"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

The nearest entries are found in a tree of split points. Each split point keeps
the range of its distances to the entries below every other one, so one
distance from a query rules out whole subtrees.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.tables import read_source

# Components become whole numbers of 1/SCALE. Up to LARGEST their squared distances fit in 64 bits.
SCALE = 256
LARGEST = 2.0**20
SPLIT_POINTS = 8
ROWS_AT_ONCE = 8192

# Distances are square roots rounded to doubles. Widened by this share, they never rule out an entry that is as near.
ROUNDING = 1e-12


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared Euclidean distances of whole-number vectors."""
    apart = a - b
    return (apart * apart).sum(axis=-1)


class SplitTree:
    """A tree over codebook entries for exact nearest-entry search of many queries at once."""

    def __init__(self, entries: np.ndarray, numbers: np.ndarray | None = None):
        self.entries = entries
        numbers = np.arange(len(entries)) if numbers is None else numbers
        self.splits = self._spread_out(numbers)
        rest = np.setdiff1d(numbers, self.splits)
        to_split = squared_distances(entries[rest][:, None], entries[self.splits])
        nearest = to_split.argmin(axis=1)
        below = [rest[nearest == k] for k in range(len(self.splits))]
        self.children = [SplitTree(entries, b) if len(b) else None for b in below]
        # Of split point i to everything at and below split point k.
        self.low, self.high = np.empty((2, len(self.splits), len(self.splits)))
        for k, members in enumerate(below):
            members = np.append(members, self.splits[k])
            distances = np.sqrt(squared_distances(entries[self.splits][:, None], entries[members]))
            self.low[:, k] = distances.min(axis=1) * (1 - ROUNDING)
            self.high[:, k] = distances.max(axis=1) * (1 + ROUNDING)

    def _spread_out(self, numbers: np.ndarray) -> np.ndarray:
        """Up to SPLIT_POINTS entries, each the farthest from those before it."""
        chosen = [numbers[0]]
        gap = squared_distances(self.entries[numbers], self.entries[numbers[0]])
        while len(chosen) < min(SPLIT_POINTS, len(numbers)):
            # Equal entries have no gap; the first one not chosen yet is taken then.
            gap[np.isin(numbers, chosen)] = -1
            chosen.append(numbers[gap.argmax()])
            gap = np.minimum(gap, squared_distances(self.entries[numbers], self.entries[chosen[-1]]))
        return np.array(chosen)

    def nearest(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of each query's nearest entry; ties go to the lower number."""
        number = np.full(len(queries), len(self.entries), np.int64)
        distance = np.full(len(queries), np.iinfo(np.int64).max)
        self._search(queries, np.arange(len(queries)), number, distance)
        return number, distance

    def _search(self, queries: np.ndarray, rows: np.ndarray, number: np.ndarray, distance: np.ndarray) -> None:
        possible = np.ones((len(rows), len(self.splits)), bool)
        for i, entry in enumerate(self.splits):
            asked = np.flatnonzero(possible[:, i])
            own = rows[asked]
            found = squared_distances(queries[own], self.entries[entry])
            better = (found < distance[own]) | ((found == distance[own]) & (entry < number[own]))
            number[own[better]], distance[own[better]] = entry, found[better]
            best = np.sqrt(distance[own])[:, None] * (1 + ROUNDING)
            away = np.sqrt(found)[:, None]
            too_far = away * (1 - ROUNDING) - self.high[i] > best
            too_near = self.low[i] - away * (1 + ROUNDING) > best
            possible[asked] &= ~(too_far | too_near)
        for k, child in enumerate(self.children):
            if child is not None and possible[:, k].any():
                child._search(queries, rows[possible[:, k]], number, distance)


def whole_numbers(column: pa.Array, length: int) -> np.ndarray:
    """The vectors of a column without NULLs as whole numbers of 1/SCALE, rounded down."""
    values = column.flatten().to_numpy(zero_copy_only=False).reshape(-1, length)
    return np.floor(values.astype(np.float64) * SCALE).astype(np.int64)


def _by_part(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Slices of rows with their parts, each part's nearest entry and squared distance. The vectors are the last column."""
    trees = [SplitTree(entries) for entries in codebooks]
    parts, _, width = codebooks.shape
    for batch in batches:
        for low in range(0, batch.num_rows, ROWS_AT_ONCE):
            rows = batch.slice(low, ROWS_AT_ONCE)
            pieces = whole_numbers(rows.column(rows.num_columns - 1), parts * width).reshape(-1, parts, width)
            found = [tree.nearest(np.ascontiguousarray(pieces[:, p])) for p, tree in enumerate(trees)]
            yield rows, pieces, np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)


def improve_codebooks(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Replaces every entry by the mean, rounded down, of the parts nearest to it; entries without parts stay.

    Each task adds up its own vectors, so no more than one row per entry and
    task moves, and one per entry reaches the driver.
    """
    parts, entries, width = codebooks.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(codebooks.shape, np.int64), np.zeros((parts, entries), np.int64)
        for _, pieces, numbers, _ in _by_part(batches, codebooks):
            for p in range(parts):
                np.add.at(sums[p], numbers[:, p], pieces[:, p])
                counts[p] += np.bincount(numbers[:, p], minlength=entries)
        part, entry = np.nonzero(counts)
        columns = [part, entry, counts[part, entry], *sums[part, entry].T]
        yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], names)

    names = ["part", "entry", "n", *[f"sum_{i}" for i in range(width)]]
    added = vectors.select("embedding").mapInArrow(add_up, ", ".join(f"{n} long" for n in names))
    improved = codebooks.copy()
    for row in added.groupBy("part", "entry").agg(*[F.sum(n).alias(n) for n in names[2:]]).collect():
        improved[row.part, row.entry] = [row[n] // row.n for n in names[3:]]
    return improved


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Rows whose embedding is not NULL or empty and holds no NULL, non-finite or very large component."""
    fine = F.forall("embedding", lambda x: F.coalesce(F.abs(x) <= LARGEST, F.lit(False)))
    return vectors.where(fine & (F.size("embedding") > 0))


def first_codebooks(vectors: DataFrame, parts: int, entries: int) -> np.ndarray:
    """The parts of the vectors with the smallest vec_ids, as many as a codebook has entries."""
    by_id = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").select("embedding").limit(entries)
    rows = np.array([r.embedding for r in by_id.collect()], np.float64)
    whole = np.floor(rows * SCALE).astype(np.int64)
    return whole.reshape(len(rows), parts, -1).transpose(1, 0, 2)


def encode_vectors(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> tuple[DataFrame, np.ndarray]:
    """Codes of all usable vectors, and the codebooks (part, entry, position) that they refer to.

    Takes vec_id, embedding and label; other columns are ignored. The
    codebooks start from the vectors with the smallest vec_ids and are improved
    `rounds` times from all vectors. Returned rows have vec_id, label, code
    (two hex digits per part) and error (squared distance to the entries, in
    units of 1/SCALE). Vectors that are NULL, empty or hold a NULL, non-finite
    or larger component than LARGEST take no part, nor do those of another
    length than the usable vector with the smallest vec_id. That length must be
    a multiple of `parts`. Repeated rows count and are returned each time.
    """
    if not 0 < entries <= 256:
        raise ValueError("two hex digits hold 1 to 256 entries")
    usable = usable_vectors(vectors.select(F.col("vec_id").cast("long"), "label", "embedding"))
    first = usable.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").select(F.size("embedding")).first()
    if first is None:
        nothing = usable.select("vec_id", "label", F.lit("").alias("code"), F.lit(0).cast("long").alias("error"))
        return nothing, np.empty((parts, 0, 0), np.int64)
    if first[0] % parts:
        raise ValueError(f"vectors of {first[0]} components do not divide into {parts} equal parts")
    usable = usable.where(F.size("embedding") == first[0])
    codebooks = first_codebooks(usable, parts, entries)
    for _ in range(rounds):
        codebooks = improve_codebooks(usable, codebooks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _, numbers, distances in _by_part(batches, codebooks):
            codes = [bytes(n).hex() for n in numbers.astype(np.uint8)]
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), rows.column(1), pa.array(codes, pa.string()), pa.array(distances.sum(axis=1))],
                ["vec_id", "label", "code", "error"],
            )

    label = usable.schema["label"].dataType.simpleString()
    return usable.mapInArrow(encode, f"vec_id long, label {label}, code string, error long"), codebooks


def codebook_digest(codebooks: np.ndarray) -> str:
    """Checksum of all entries' components in decimal, by part, entry and position."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def embedding_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding's code and error, next to the error of all embeddings with its label."""
    codes, codebooks = encode_vectors(read_source(spark, sf_dir, "embeddings"))
    codes = codes.checkpoint()
    by_label = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(codebook_digest(codebooks)).alias("codebooks_sha256")
    )
