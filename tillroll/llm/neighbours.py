"""Approximate nearest neighbours by inner product, from a forest of sorted hash strings."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.sources.tables import read_source

HASH_BITS = 24


class PrefixForest:
    """Trees over vectors, each a sorted array of HASH_BITS-bit strings from random hyperplanes.

    A prefix of a string stands for a node; the vectors below it are one
    stretch of the array.
    """

    def __init__(self, vectors: np.ndarray, trees: int):
        planes = np.random.default_rng(11).standard_normal((trees * HASH_BITS, vectors.shape[1]))
        self.vectors, self.trees, self.planes = vectors, trees, planes.astype(np.float32)
        strings = self.strings(vectors)
        self.order = np.argsort(strings, axis=0, kind="stable").T
        self.sorted = np.take_along_axis(strings.T, self.order, axis=1)

    def strings(self, vectors: np.ndarray) -> np.ndarray:
        """Each vector's string in each tree, as an integer."""
        signs = vectors.astype(np.float32) @ self.planes.T > 0
        bits = signs.reshape(len(vectors), self.trees, HASH_BITS)
        return bits @ (1 << np.arange(HASH_BITS - 1, -1, -1))

    def candidates(self, queries: np.ndarray, enough: int) -> Iterator[np.ndarray]:
        """For each query, vectors that share its longest prefixes in any tree, `enough` of them or all.

        Starts at full strings and goes up one bit at a time in all trees at
        once; the last level reached is taken whole.
        """
        strings = self.strings(queries)
        levels = np.arange(HASH_BITS + 1)
        low = np.empty((len(queries), self.trees, HASH_BITS + 1), np.int64)
        high = np.empty_like(low)
        for tree in range(self.trees):
            firsts = strings[:, tree, None] >> levels << levels
            low[:, tree] = np.searchsorted(self.sorted[tree], firsts)
            high[:, tree] = np.searchsorted(self.sorted[tree], firsts + (1 << levels))
        found = np.zeros(len(self.vectors), bool)
        for q in range(len(queries)):
            sizes = (high[q] - low[q]).sum(axis=0)
            level = int(np.searchsorted(sizes, min(enough, sizes[-1])))
            while True:
                found[:] = False
                for tree in range(self.trees):
                    found[self.order[tree, low[q, tree, level] : high[q, tree, level]]] = True
                if level == HASH_BITS or np.count_nonzero(found) >= enough:
                    break
                level += 1
            yield np.flatnonzero(found)


def _search(trees: int, share: float, count: int):
    def search(stored: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        columns = {"query_id": [], "vec_id": [], "score": []}
        if len(stored) and len(queries):
            ids, vectors = stored["vec_id"].to_numpy(), np.stack(stored["embedding"]).astype(np.float64)
            wanted, asked = queries["query_id"].to_numpy(), np.stack(queries["embedding"]).astype(np.float64)
            forest = PrefixForest(vectors, trees)
            for lo in range(0, len(asked), 256):
                block = asked[lo : lo + 256]
                for query_id, query, near in zip(wanted[lo:], block, forest.candidates(block, int(share * len(ids)) + count + 1), strict=False):
                    near = near[ids[near] != query_id]
                    scores = (vectors[near] * query).sum(axis=1)
                    best = np.lexsort((ids[near], -scores))[:count]
                    columns["query_id"] += [query_id] * len(best)
                    columns["vec_id"] += ids[near[best]].tolist()
                    columns["score"] += scores[best].tolist()
        return pd.DataFrame(columns).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})

    return search


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    count: int = 20,
    trees: int = 20,
    share: float = 0.6,
    shard_rows: int = 8192,
    query_rows: int = 8192,
) -> DataFrame:
    """For each query, the `count` vectors found with the largest inner product, without the query's own row.

    Takes vec_id and embedding from both tables; other columns are ignored.
    Returns query_id, rank from 1, vec_id and score, nearest first, ties to
    the smaller vec_id. Vectors that are NULL, empty, zero, of another length
    than most, or hold NULL or non-finite components take no part; nor do
    rows with a NULL vec_id. Repeated rows are searched once.

    Vectors are spread at random over shards of about `shard_rows`, each with
    its own forest, and every query searches every shard in blocks of about
    `query_rows`. In a shard a query scores at least `share` of the vectors,
    those below its longest common prefixes. Recall on directionless vectors,
    the hardest kind, is above 0.9 with the defaults.
    """
    def usable(df: DataFrame) -> DataFrame:
        values = F.transform("embedding", lambda x: x.cast("double"))
        fine = F.forall(values, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) != float("inf")), F.lit(False)))
        return (
            df.select(F.col("vec_id").cast("long").alias("vec_id"), values.alias("embedding"))
            .where(F.col("vec_id").isNotNull() & fine & F.exists("embedding", lambda x: x != 0))
            .dropDuplicates(["vec_id"])
        )

    stored, asked = usable(vectors), usable(queries)
    lengths = stored.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").collect()
    length = lengths[0].length if lengths else 0
    stored, asked = (df.where(F.size("embedding") == length) for df in (stored, asked))
    shards = -(-sum(r["count"] for r in lengths) // shard_rows) or 1
    blocks = -(-asked.count() // query_rows) or 1

    def spread(pieces: int, seed: int):
        return F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(pieces)).cast("int")

    def every(pieces: int):
        return F.explode(F.sequence(F.lit(0), F.lit(pieces - 1)))

    stored = stored.withColumn("shard", spread(shards, 1)).withColumn("block", every(blocks))
    asked = asked.withColumn("block", spread(blocks, 2)).withColumn("shard", every(shards)).withColumnRenamed("vec_id", "query_id")
    found = stored.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInPandas(
        _search(trees, share, count), "query_id long, vec_id long, score double"
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors of every row whose vec_id is divisible by 20."""
    vectors = read_source(spark, sf_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0))
