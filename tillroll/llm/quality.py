"""Document quality from histogram gradient-boosted trees over text statistics."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import textbytes
from tillroll.sources.tables import read_source

# Byte classes counted for each text; other ASCII bytes are class 0.
CLASSES = (
    b"abcdefghijklmnopqrstuvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t\r\v\f",
    b"\n",
    b".,;:?'\"()-",
    b"!",
    b"#$%&*",
    b"|",
    b"/\\@=_<>[]{}~^`+",
    bytes(range(128, 192)),
    bytes(range(192, 256)),
)
FEATURES = len(CLASSES) + 7

TRAINING_ROWS = 20_000
BINS = 64


def text_statistics(texts: Sequence[str]) -> np.ndarray:
    """FEATURES numbers for each whole text: shares of byte classes, word lengths, repetition and size."""
    table = np.zeros(256, np.int64)
    for k, members in enumerate(CLASSES, 1):
        table[list(members)] = k
    out = np.zeros((len(texts), FEATURES), np.float32)
    for lo, hi in textbytes.slices(texts):
        data, starts = textbytes.joined_bytes(texts[lo:hi])
        sizes = np.diff(starts)
        width = len(CLASSES) + 1
        rows = np.repeat(np.arange(hi - lo) * width, sizes)
        counts = np.bincount(rows + table[data], minlength=(hi - lo) * width).reshape(-1, width)
        words, firsts = textbytes.word_hashes(texts[lo:hi])
        part = out[lo:hi]
        part[:, : len(CLASSES)] = counts[:, 1:] / sizes[:, None]
        for i, (a, b) in enumerate(zip(firsts[:-1], firsts[1:], strict=True)):
            own = words[a:b]
            if len(own):
                different, times = np.unique(own, return_counts=True)
                # Distinct words grow more slowly than the text, so they are set against its square root.
                part[i, -7:] = (
                    len(own) / sizes[i],
                    len(different) / len(own),
                    len(different) / np.sqrt(len(own)),
                    times.max() / len(own),
                    np.mean(own[1:] == own[:-1]) if len(own) > 1 else 0,
                    np.log1p(len(own)),
                    counts[i, 2] / max(1, counts[i, 1] + counts[i, 2]),
                )
    return out


class BoostedTrees:
    """Binary classifier of full binary trees, kept as arrays: node n's children are 2n+1 and 2n+2."""

    def __init__(self, depth: int = 4, trees: int = 60, rate: float = 0.2, ridge: float = 1.0):
        self.depth, self.trees, self.rate, self.ridge = depth, trees, rate, ridge
        inner = 2**depth - 1
        self.feature = np.zeros((trees, inner), np.int64)
        self.threshold = np.full((trees, inner), np.inf, np.float32)
        self.leaf = np.zeros((trees, inner + 1))
        self.start = 0.0

    def fit(self, values: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        """Fits logistic loss with splits at quantiles. Without rows of both labels, every score is their share or 0.5."""
        share = (labels.sum() + 0.5) / (len(labels) + 1)
        self.start = float(np.log(share / (1 - share)))
        if len(np.unique(labels)) < 2:
            return self
        cuts = [np.unique(np.quantile(v, np.linspace(0, 1, BINS + 1)[1:-1])).astype(np.float32) for v in values.T]
        bins = np.stack([np.searchsorted(c, v) for c, v in zip(cuts, values.T, strict=True)])
        margin = np.full(len(labels), self.start)
        for tree in range(self.trees):
            chance = 1 / (1 + np.exp(-margin))
            slope, curve = labels - chance, chance * (1 - chance)
            node = np.zeros(len(labels), np.int64)
            for level in range(self.depth):
                first, count = 2**level - 1, 2**level
                place = (node - first) * BINS
                sums = np.stack(
                    [[np.bincount(place + b, w, count * BINS) for b in bins] for w in (slope, curve)]
                ).reshape(2, len(bins), count, BINS)
                left = sums.cumsum(axis=3)
                total = left[..., -1:]
                gain = sum(s[0] ** 2 / (s[1] + self.ridge) for s in (left, total - left)) - total[0] ** 2 / (total[1] + self.ridge)
                gain[np.minimum(left[1], (total - left)[1]) < 1e-3] = 0
                for k in range(count):
                    f, b = np.unravel_index(np.argmax(gain[:, k]), gain[:, k].shape)
                    if gain[f, k, b] > 1e-6 and b < len(cuts[f]):
                        self.feature[tree, first + k], self.threshold[tree, first + k] = f, cuts[f][b]
                node = self._down(values, tree, node)
            leaf = node - (2**self.depth - 1)
            step = np.bincount(leaf, slope, 2**self.depth) / (np.bincount(leaf, curve, 2**self.depth) + self.ridge)
            self.leaf[tree] = self.rate * step
            margin += self.leaf[tree][leaf]
        return self

    def _down(self, values: np.ndarray, tree: int, node: np.ndarray) -> np.ndarray:
        own = values[np.arange(len(values)), self.feature[tree][node]]
        return 2 * node + 1 + (own > self.threshold[tree][node])

    def score(self, values: np.ndarray) -> np.ndarray:
        margin = np.full(len(values), self.start)
        for tree in range(self.trees):
            node = np.zeros(len(values), np.int64)
            for _ in range(self.depth):
                node = self._down(values, tree, node)
            margin += self.leaf[tree][node - (2**self.depth - 1)]
        return 1 / (1 + np.exp(-margin))


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of all documents, never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def training_sample(known: DataFrame, total: int, rows: int) -> DataFrame:
    """Rows of about the `rows` smallest hashes of doc_id, with that hash as `place`, for a limit to follow.

    `total` is the number of rows to choose from. Choosing by a threshold
    first keeps what tasks send to the limit small.
    """
    place = F.shiftrightunsigned(F.xxhash64("doc_id"), 1)
    threshold = int(2**63 * min(1.0, 1.2 * rows / max(1, total)))
    return known.withColumn("place", place).where(F.col("place") <= min(threshold, 2**63 - 1))


def fit_quality(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> BoostedTrees:
    """Learns labels.quality from the statistics of at most `rows` labelled documents outside the held-out fifth.

    The rows are those with the smallest hash of doc_id. Only their
    statistics reach the driver.
    """

    @F.pandas_udf("array<float>")
    def statistics(text: pd.Series) -> pd.Series:
        return pd.Series(list(text_statistics([t or "" for t in text])))

    known = labels.where("quality IS NOT NULL").select(F.col("doc_id").alias("label_id"), F.col("quality").cast("double").alias("label"))
    total = known.where(~held_out(F.col("label_id"))).count()
    sample = (
        training_sample(documents.where(~held_out(F.col("doc_id"))), total, rows)
        .select("doc_id", "place", statistics(F.col("text")).alias("statistics"))
        .join(known, F.col("doc_id") == F.col("label_id"))
        .orderBy("place", "doc_id", "label")
        .limit(rows)
        .select("statistics", "label")
        .toPandas()
    )
    values = np.stack(sample["statistics"]) if len(sample) else np.zeros((0, FEATURES), np.float32)
    return BoostedTrees().fit(values.astype(np.float32), sample["label"].to_numpy(float))


def quality_score(text: Column, model: BoostedTrees) -> Column:
    """Chance from 0 to 1 that a text is good; NULL counts as empty text."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(text_statistics([t or "" for t in texts])))

    return score(text)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores every document; 0.3 and above is predicted good."""
    documents = read_source(spark, sf_dir, "documents").select("doc_id", "text")
    model = fit_quality(documents, read_source(spark, sf_dir, "labels"))
    scored = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
