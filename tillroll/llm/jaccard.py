"""Near-duplicate documents: an exact n-gram Jaccard join within groups, by signature trees.

Equal shingle sets are one set from the start. Banded MinHash keys bring sets
that may be alike into one group; bands are chosen so that a pair at the
threshold shares no key with a chance below 1e-6. Within a group, a tree of
signatures finds the linked pairs: a node holds the union of its sets' token
bitmaps and the range of their sizes, and a pair of nodes is followed only if
two of its sets could overlap enough. Surviving pairs are compared by their
whole shingle sets, so every link reported is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import textbytes
from tillroll.llm.components import connected_components
from tillroll.sources.tables import read_source

ROWS_PER_BAND = 6
MISS_CHANCE = 1e-6
FANOUT = 8
BLOCK_SHINGLES = 1_000_000
BLOCK_SETS = 2000
PAIRS_AT_ONCE = 1 << 15


def band_count(percent: int) -> int:
    """Bands of ROWS_PER_BAND minima that a pair at the threshold all misses with MISS_CHANCE."""
    return math.ceil(math.log(MISS_CHANCE) / math.log(1 - (percent / 100) ** ROWS_PER_BAND))


def shingle_sets(texts: Sequence[str], width: int) -> Iterator[np.ndarray]:
    """Each text's distinct word shingles as sorted 64-bit hashes.

    A text with fewer words than `width` gives its whole word sequence as one
    shingle; one without words gives an empty set.
    """
    for lo, hi in textbytes.slices(texts):
        words, firsts = textbytes.word_hashes(texts[lo:hi])
        factors = textbytes.mix(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
        shingles = np.zeros(max(0, len(words) - width + 1), np.uint64)
        for k in range(width):
            shingles += words[k : k + len(shingles)] * factors[k]
        shingles = textbytes.mix(shingles)
        for start, end in zip(firsts[:-1], firsts[1:], strict=True):
            if end - start >= width:
                yield np.unique(shingles[start : end - width + 1])
            elif end > start:
                few = (words[start:end] * factors[: end - start]).sum(dtype=np.uint64)
                yield textbytes.mix(np.array([few + np.uint64(end - start)], np.uint64))
            else:
                yield np.empty(0, np.uint64)


def band_keys(sets: list[np.ndarray], bands: int) -> np.ndarray:
    """One key per band for every set; none of them may be empty."""
    hashes = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    seeds = textbytes.mix(np.arange(7, 7 + 2 * bands * ROWS_PER_BAND, dtype=np.uint64))
    keys = np.empty((len(sets), bands), np.uint64)
    for band in range(bands):
        key = np.full(len(sets), seeds[band], np.uint64)
        for row in range(ROWS_PER_BAND):
            k = 2 * (band * ROWS_PER_BAND + row)
            ranks = (hashes ^ seeds[k]) * (seeds[k + 1] | np.uint64(1))
            ranks ^= ranks >> np.uint64(32)
            ranks *= np.uint64(0xD6E8FEB86659FD93)
            key = textbytes.mix(key + np.minimum.reduceat(ranks, starts))
        keys[:, band] = key
    return keys


def _signed(values: np.ndarray) -> np.ndarray:
    return values.view(np.int64)


def _describe_sets(width: int, bands: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for lo, hi in textbytes.slices(texts):
                sets = list(shingle_sets(texts[lo:hi], width))
                full = [i for i, s in enumerate(sets) if len(s)]
                digests = np.zeros((2, len(sets)), np.uint64)
                for i in full:
                    digests[0, i] = textbytes.mix(sets[i]).sum(dtype=np.uint64)
                    digests[1, i] = textbytes.mix(~sets[i]).sum(dtype=np.uint64)
                keys = band_keys([sets[i] for i in full], bands) if full else np.empty(0, np.uint64)
                ends = np.zeros(len(sets) + 1, np.int32)
                np.cumsum([bands * (len(s) > 0) for s in sets], out=ends[1:])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(lo, hi - lo),
                        batch.column(2).slice(lo, hi - lo),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array(_signed(digests[0])),
                        pa.array(_signed(digests[1])),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(_signed(keys.ravel()))),
                    ],
                    ["doc_id", "row_key", "n_shingles", "digest_a", "digest_b", "bands"],
                )

    return describe


class Groups:
    """Union-find over positions."""

    def __init__(self, size: int):
        self.parent = list(range(size))

    def root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = i = self.parent[self.parent[i]]
        return i

    def join(self, i: int, j: int) -> bool:
        i, j = self.root(i), self.root(j)
        self.parent[max(i, j)] = min(i, j)
        return i != j


class SignatureTree:
    """Levels of nodes over shingle sets, leaves first.

    A node has the union of its sets' token bitmaps, their smallest and
    largest size, and the most tokens that share a bit with another token of
    their own set.
    """

    def __init__(self, sets: list[np.ndarray], bits: int):
        sizes = np.array([len(s) for s in sets])
        maps = np.zeros((len(sets), bits // 8), np.uint8)
        for i, tokens in enumerate(sets):
            marks = np.zeros(bits, bool)
            marks[(tokens & np.uint64(bits - 1)).astype(np.int64)] = True
            maps[i] = np.packbits(marks)
        maps = maps.view(np.uint64)
        hidden = sizes - np.bitwise_count(maps).sum(axis=1, dtype=np.int64)
        self.levels = [(maps, sizes, sizes, hidden)]
        while len(self.levels[-1][0]) > FANOUT:
            maps, low, high, hidden = self.levels[-1]
            firsts = np.arange(0, len(maps), FANOUT)
            self.levels.append(
                (
                    np.bitwise_or.reduceat(maps, firsts),
                    np.minimum.reduceat(low, firsts),
                    np.maximum.reduceat(high, firsts),
                    np.maximum.reduceat(hidden, firsts),
                )
            )


def _may_link(a, b, i: np.ndarray, j: np.ndarray, percent: int) -> np.ndarray:
    """Whether two sets below nodes i and j could be similar enough, by size and by most overlap."""
    (maps_a, low_a, high_a, hidden_a), (maps_b, low_b, high_b, hidden_b) = a, b
    near = (100 * high_a[i] >= percent * low_b[j]) & (100 * high_b[j] >= percent * low_a[i])
    shared = np.zeros(len(i), np.int64)
    shared[near] = np.bitwise_count(maps_a[i[near]] & maps_b[j[near]]).sum(axis=1, dtype=np.int64)
    most = shared + np.minimum(hidden_a[i], hidden_b[j])
    return near & ((100 + percent) * most >= percent * (low_a[i] + low_b[j]))


def possible_links(a: SignatureTree, b: SignatureTree, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of sets, one below each tree, that the walk down both trees cannot rule out.

    With one tree given twice, each pair comes once. Trees must be equally
    deep.
    """
    top = len(a.levels) - 1
    i, j = np.divmod(np.arange(len(a.levels[top][0]) * len(b.levels[top][0])), len(b.levels[top][0]))
    waiting = [(top, i, j)]
    while waiting:
        level, i, j = waiting.pop()
        if len(i) > PAIRS_AT_ONCE:
            waiting += [(level, i[k : k + PAIRS_AT_ONCE], j[k : k + PAIRS_AT_ONCE]) for k in range(0, len(i), PAIRS_AT_ONCE)]
            continue
        if a is b:
            keep = i < j if level == 0 else i <= j
            i, j = i[keep], j[keep]
        keep = _may_link(a.levels[level], b.levels[level], i, j, percent)
        i, j = i[keep], j[keep]
        if level == 0:
            yield i, j
        elif len(i):
            steps_i, steps_j = np.divmod(np.arange(FANOUT * FANOUT), FANOUT)
            i = (i[:, None] * FANOUT + steps_i).ravel()
            j = (j[:, None] * FANOUT + steps_j).ravel()
            there = (i < len(a.levels[level - 1][0])) & (j < len(b.levels[level - 1][0]))
            waiting.append((level - 1, i[there], j[there]))


def _overlaps(codes: list[np.ndarray], marks: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """How many tokens each pair of sets shares; marks is all False and stays so. Pairs with equal i are together."""
    shared = np.empty(len(i), np.int64)
    firsts = np.flatnonzero(np.diff(i, prepend=-1))
    for lo, hi in zip(firsts.tolist(), [*firsts[1:].tolist(), len(i)], strict=True):
        own = codes[i[lo]]
        marks[own] = True
        others = [codes[k] for k in j[lo:hi].tolist()]
        starts = np.cumsum([0, *map(len, others[:-1])])
        shared[lo:hi] = np.add.reduceat(marks[np.concatenate(others)], starts, dtype=np.int64)
        marks[own] = False
    return shared


def find_links(
    left: list[np.ndarray], right: list[np.ndarray] | None, copies: np.ndarray, percent: int
) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """For each set the number of documents in sets similar to it, and links that connect what similar pairs connect.

    Positions count through `left`, then `right`; `copies` has the number of
    documents of each set. Pairs lie within `left`, or between both where
    `right` is given. Every similar pair is counted; of the links only those
    that connect sets not yet connected are returned.
    """
    sets = left + (right or [])
    sizes = np.array([len(s) for s in sets])
    bits = max(256, 1 << math.ceil(math.log2(8 * sizes.mean())))
    a = SignatureTree(left, bits)
    b = a if right is None else SignatureTree(right, bits)
    while len(a.levels) != len(b.levels):
        short = min(a, b, key=lambda t: len(t.levels))
        maps, low, high, hidden = short.levels[-1]
        short.levels.append(tuple(f.reduceat(x, [0]) for f, x in ((np.bitwise_or, maps), (np.minimum, low), (np.maximum, high), (np.maximum, hidden))))
    tokens, codes = np.unique(np.concatenate(sets), return_inverse=True)
    marks = np.zeros(len(tokens), bool)
    codes = np.split(codes.astype(np.int32), np.cumsum(sizes[:-1]))
    groups, links, counts = Groups(len(sets)), [], np.zeros(len(sets), np.int64)
    shift = 0 if right is None else len(left)
    for i, j in possible_links(a, b, percent):
        if not len(i):
            continue
        order = np.argsort(i, kind="stable")
        i, j = i[order], j[order] + shift
        common = _overlaps(codes, marks, i, j)
        similar = 100 * common >= percent * (sizes[i] + sizes[j] - common)
        i, j = i[similar], j[similar]
        np.add.at(counts, i, copies[j])
        np.add.at(counts, j, copies[i])
        roots = np.array(groups.parent)
        while (higher := roots[roots]).tobytes() != roots.tobytes():
            roots = higher
        apart = roots[i] != roots[j]
        links += [(x, y) for x, y in zip(i[apart].tolist(), j[apart].tolist(), strict=True) if groups.join(x, y)]
    return counts, links


def _link_blocks(width: int, percent: int):
    """Finds the links of each (cluster, row block, column block); rows come sorted by these.

    Gives two kinds of rows: links (a, b) that connect sets, and for each set
    a the number of documents it is linked with in the block.
    """

    def links_of(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.reset_index(drop=True)
        sets = list(shingle_sets(rows["text"].tolist(), width))
        order = sorted(range(len(sets)), key=lambda i: (int(sets[i][0]), len(sets[i])))
        within = rows["row_block"][0] == rows["column_block"][0]
        if within:
            left, right = order, []
        else:
            left = [i for i in order if rows["block"][i] == rows["row_block"][0]]
            right = [i for i in order if rows["block"][i] != rows["row_block"][0]]
        place = rows["set_id"].to_numpy()[left + right]
        counts, found = np.zeros(len(place), np.int64), []
        if len(left) > 1 if within else left and right:
            copies = rows["copies"].to_numpy()[left + right]
            counts, found = find_links([sets[i] for i in left], None if within else [sets[i] for i in right], copies, percent)
        linked = counts.nonzero()[0].tolist()
        return pd.DataFrame(
            {
                "a": pd.array([place[i] for i, _ in found] + [place[i] for i in linked], "Int64"),
                "b": pd.array([place[j] for _, j in found] + [None] * len(linked), "Int64"),
                "n_links": pd.array([None] * len(found) + [counts[i] for i in linked], "Int64"),
            }
        )

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, waiting, last = ["cluster", "row_block", "column_block"], [], None
        for batch in batches:
            # Rows that the table repeats follow each other; a set is compared once.
            places = list(zip(*[batch[c] for c in [*keys, "set_id"]], strict=True))
            batch = batch[[place != before for place, before in zip(places, [last, *places], strict=False)]]
            last = places[-1] if places else last
            if batch.empty:
                continue
            changes = (batch[keys] != batch[keys].shift()).any(axis=1).to_numpy().nonzero()[0]
            for lo, hi in zip(changes, [*changes[1:], len(batch)], strict=True):
                part = batch.iloc[lo:hi]
                if waiting and (waiting[-1][keys].iloc[0] != part[keys].iloc[0]).any():
                    yield links_of(pd.concat(waiting))
                    waiting = []
                waiting.append(part)
        if waiting:
            yield links_of(pd.concat(waiting))

    return links


def row_key(documents: DataFrame) -> Column:
    """A number for a row's doc_id and text: different rows differ, also where they share an id or have none."""
    return F.xxhash64(documents["doc_id"].cast("long"), documents["text"].cast("string"))


def duplicate_groups(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of near_duplicates with two more columns: row_key and kept_key, the row_key of its group's first row.

    The first row has the smallest doc_id; NULL comes last.
    """
    documents = documents.select(
        documents["doc_id"].cast("long").alias("doc_id"),
        documents["text"].cast("string").alias("text"),
        row_key(documents).alias("row_key"),
    )
    described = documents.mapInArrow(
        _describe_sets(width, band_count(percent)),
        "doc_id long, row_key long, n_shingles long, digest_a long, digest_b long, bands array<long>",
    ).checkpoint()
    digest = ["digest_a", "digest_b", "n_shingles"]
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key"))
    sets = (
        described.where("n_shingles > 0")
        .groupBy(*digest)
        .agg(first.alias("first"), F.first("bands").alias("bands"), F.count("*").alias("copies"))
        .withColumn("set_id", F.col("first.row_key"))
        .checkpoint()
    )
    keys = sets.select("set_id", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.min("set_id").alias("low"), F.max("set_id").alias("high")).where("low < high")
    clusters = connected_components(keys.join(shared, "key").where("set_id != low"), "set_id", "low")

    members = clusters.join(sets.select("set_id", "n_shingles", "copies"), clusters.node == F.col("set_id")).select(
        "set_id", F.col("root").alias("cluster"), "n_shingles", "copies"
    )
    size = F.greatest(F.sum("n_shingles") / BLOCK_SHINGLES, F.count("*") / BLOCK_SETS)
    blocks = members.groupBy("cluster").agg(F.ceil(size).cast("int").alias("blocks"))
    placed = (
        members.join(blocks, "cluster")
        .withColumn("block", F.pmod(F.xxhash64("set_id"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    )
    links = (
        documents.join(placed, documents.row_key == placed.set_id)
        .select(
            "cluster",
            F.least("block", "other").alias("row_block"),
            F.greatest("block", "other").alias("column_block"),
            "block",
            "set_id",
            "copies",
            "text",
        )
        .repartition("cluster", "row_block", "column_block")
        .sortWithinPartitions("cluster", "row_block", "column_block", "set_id")
        .mapInPandas(_link_blocks(width, percent), "a long, b long, n_links long")
        .checkpoint()
    )
    linked = connected_components(links, "a", "b")
    named = linked.join(sets.select("set_id", "first"), linked.node == F.col("set_id")).select("node", "root", "first")
    groups = named.join(named.groupBy("root").agg(F.min("first").alias("lead")), "root").select("node", "lead")
    counts = links.where("b IS NULL").groupBy("a").agg(F.sum("n_links").alias("others"))
    found = (
        sets.join(groups, sets.set_id == groups.node, "left")
        .join(counts, sets.set_id == counts.a, "left")
        .select(
            *digest,
            F.coalesce("lead", "first").alias("lead"),
            (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
        )
    )
    return described.join(found, digest, "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("lead").isNull(), F.col("doc_id")).otherwise(F.col("lead.doc_id")).alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        "row_key",
        F.coalesce("lead.row_key", "row_key").alias("kept_key"),
    )


def near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups documents whose word shingle sets have a Jaccard similarity of `percent`/100 or more.

    Takes doc_id and text; other columns are ignored. Words are split at
    ASCII white space, with A-Z in lower case. Returns one row per document:
    doc_id, n_shingles, component_id, the smallest doc_id it reaches over
    links, and n_links, the number of other documents (rows) that are similar
    to it. Documents without words (empty or NULL text) are linked with
    nothing. Rows with a NULL doc_id, and different texts under one doc_id,
    are documents of their own; a group without any doc_id has a NULL
    component_id.

    Hot groups stay spread: copies are combined before the shuffle, a key's
    sets are linked through its smallest one, and a large cluster is compared
    in blocks of up to about BLOCK_SHINGLES shingles and BLOCK_SETS sets.
    """
    return duplicate_groups(documents, width, percent).drop("row_key", "kept_key")


def shingle_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups all documents by sets of three-word shingles that overlap by 90 % or more."""
    return near_duplicates(read_source(spark, sf_dir, "documents"), width=3, percent=90)
