"""Equi-joins that spread named hot keys over many tasks.

A sort-merge join sends every row of one key to one task. Adaptive execution
splits such a partition in batch joins; where it cannot (streams, or sessions
that switch it off), the caller names the hot keys. `balanced_join` then joins
on (key, salt): rows of a hot key get a salt from a hash of the whole row
(deterministic, so a retried task routes every row the same way), every other
row gets salt 0, and only the small side's rows of hot keys are copied once
per salt. Each side is read once and shuffled once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALT = "__salt"

ROWS_PER_TASK = 250_000


def tasks_for(*frames: DataFrame) -> int:
    """Over how many tasks to deal the rows of these tables so that none gets more as the tables grow, counted now."""
    return max(1, sum(df.count() for df in frames) // ROWS_PER_TASK)


def dealt(df: DataFrame, tasks: int, *columns: str) -> DataFrame:
    """Rows equal in `columns` brought together in `tasks` tasks; one or none leaves it to Spark.

    Spark merges small shuffle partitions by their compressed size, so the
    memory of a task would depend on how well the rows compress.
    """
    return df.repartition(tasks, *columns) if tasks > 1 else df


def hot_keys(df: DataFrame, key: str, share: float = 0.02) -> list:
    """The values of `key` that at least `share` of all rows carry: 1/share of them at most."""
    counts = df.where(F.col(key).isNotNull()).groupBy(key).count()
    return [r[key] for r in counts.where(F.col("count") >= df.count() * share).collect()]


def balanced_join(
    large: DataFrame,
    small: DataFrame,
    large_key: str,
    small_key: str,
    how: str = "inner",
    hot_keys: Sequence = (),
    salts: int = 64,
    tasks: int = 1,
) -> DataFrame:
    """Joins `large` to `small` on `large_key = small_key`, spreading `hot_keys` over `salts` tasks.

    `how` is `inner`, `left`, `left_semi` or `left_anti` (rows of `large` kept
    or dropped by whether a match exists). The two sides must not share column
    names. Without hot keys this is the plain join. With `tasks` from
    `tasks_for` a task's share doesn't grow with the tables. Building the join
    starts no Spark job, and the plan does not depend on the tables' sizes.
    """
    joined, salts_used = _salted_join(large, small, large_key, small_key, how, hot_keys, salts, tasks)
    return joined.drop(*salts_used)


def counted_join(
    large: DataFrame, small: DataFrame, large_key: str, small_key: str, hot_keys: Sequence = (), tasks: int = 1, salts: int = 64
) -> DataFrame:
    """Each different row of the inner `balanced_join` once, without `small_key`, and how often it occurs in `n_copies`.

    Equal rows have the same key and salt, so they are counted where they were
    joined: the joined rows, which are wider and more, are not shuffled again.
    """
    joined, salts_used = _salted_join(large, small, large_key, small_key, "inner", hot_keys, salts, tasks)
    columns = [c for c in joined.columns if c not in (small_key, SALT + "_s")]
    return joined.groupBy(*columns).agg(F.count(F.lit(1)).alias("n_copies")).drop(*salts_used)


def _salted_join(
    large: DataFrame, small: DataFrame, large_key: str, small_key: str, how: str, hot_keys: Sequence, salts: int, tasks: int
) -> tuple[DataFrame, list[str]]:
    """The joined rows with their salts, and the names of the salt columns (none without hot keys)."""
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type: {how}")
    condition = F.col(large_key) == F.col(small_key)
    if not hot_keys:
        return dealt(large, tasks, large_key).join(dealt(small, tasks, small_key), condition, how), []

    row_hash = F.xxhash64(*[F.col(c) for c in large.columns])
    zero, count = F.lit(0).cast("bigint"), F.lit(salts).cast("bigint")
    salted_large = large.withColumn(
        SALT, F.when(F.col(large_key).isin(list(hot_keys)), F.pmod(row_hash, count)).otherwise(zero)
    )
    copies = F.when(F.col(small_key).isin(list(hot_keys)), F.sequence(zero, count - 1)).otherwise(F.array(zero))
    copied_small = small.withColumn(SALT + "_s", F.explode(copies))
    sides = dealt(salted_large, tasks, large_key, SALT), dealt(copied_small, tasks, small_key, SALT + "_s")
    return sides[0].join(sides[1], condition & (F.col(SALT) == F.col(SALT + "_s")), how), [SALT, SALT + "_s"]
