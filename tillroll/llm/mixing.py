"""Mixing sources to target weights that change over the course of training."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.sources.tables import read_source

# Weight at the start and at the end of training, for the first, second and
# third source and so on in turn. Their means are 5, 2 and 1: heavy sources
# lead at first, light ones catch up.
SCHEDULES = ((6.0, 4.0), (2.0, 2.0), (0.5, 1.5))

BUCKET_BITS = 10

PLAN = ("size", "source_size", "target", "taken", "positions")


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _position(demand: Column, total: Column, start: Column, end: Column) -> Column:
    """The time from 0 to 1 at which a source has supplied `demand` of its `total` words.

    Its weight runs in a straight line from `start` to `end`, so the words it
    has supplied follow a parabola, which this inverts.
    """
    share = demand / total * (start + end) / 2
    return F.when(
        total > 0, F.least(F.lit(1.0), 2 * share / (start + F.sqrt(start * start + 2 * (end - start) * share)))
    )


def source_targets(sizes: DataFrame, schedules: Sequence[tuple[float, float]], max_repeats: int) -> DataFrame:
    """Words each source is to give, from its size: one row per source.

    Sources share the sum of all sizes by the mean of their schedule. A source
    at max_repeats times its size stops there and the others share the rest
    by weight. Raising one common level until all words are given out gives
    that split; the level is the highest of those at which the sources
    saturated so far leave the rest to the others. Only the table of sources
    passes through one task.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(schedules)
    saturation = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    rest = saturation.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    return (
        sizes.withColumn("turn", turn)
        .withColumn("from", F.element_at(F.array(*[F.lit(a) for a, _ in schedules]), F.col("turn") + 1))
        .withColumn("to", F.element_at(F.array(*[F.lit(b) for _, b in schedules]), F.col("turn") + 1))
        .withColumn("weight", (F.col("from") + F.col("to")) / 2)
        .withColumn("most", F.col("source_size").cast("double") * max_repeats)
        .withColumn("all_words", F.sum("source_size").over(everything).cast("double"))
        .withColumn("given", F.sum("most").over(saturation.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("most"))
        .withColumn("level", (F.col("all_words") - F.col("given")) / F.sum("weight").over(rest))
        .withColumn("target", F.least("most", F.col("weight") * F.max("level").over(everything)))
        .select("source", "source_size", "target", "from", "to")
    )


def mix_sources(
    documents: DataFrame, schedules: Sequence[tuple[float, float]] = SCHEDULES, max_repeats: int = 3
) -> DataFrame:
    """Plans how often, and when, each document is read so that sources meet their target weights.

    Takes doc_id, text and source; all columns stay, and size, source_size,
    target, taken and positions join them. `taken` counts the words read,
    repeats included. A source is read in a fixed random order, over and
    over, until its target is met to the word, so its last document may count
    in part. `positions` are the times, from 0 to 1, at which a document is
    read; it is empty if the mix leaves it out. Rows with NULL source form a
    source of their own, the last; equal rows count one by one; empty texts
    take no words. An empty table gives an empty plan.

    A source's running total comes from the totals of 1,024 random buckets
    and a window over each bucket, so no task holds a whole source.
    """
    order = F.xxhash64(F.col("doc_id"))
    sized = documents.drop(*PLAN).withColumns(
        {"size": word_count(F.col("text")), "_order": order, "_bucket": F.shiftrightunsigned(order, 64 - BUCKET_BITS)}
    )
    totals = sized.groupBy("source", "_bucket").agg(F.sum("size").alias("words")).checkpoint()
    targets = source_targets(totals.groupBy("source").agg(F.sum("words").alias("source_size")), schedules, max_repeats)
    earlier = Window.partitionBy("source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
    starts = starts.alias("b").join(targets.alias("t"), F.col("b.source").eqNullSafe(F.col("t.source"))).select(
        F.col("b.source").alias("_source"), F.col("_bucket").alias("_place"), "before", "source_size", "target", "from", "to"
    )
    running = Window.partitionBy("source", "_bucket").orderBy("_order", "doc_id", "size")
    first = F.col("before") + F.col("_running") - F.col("size")
    goal = F.floor(F.col("target"))
    rounds = F.when(F.col("source_size") > 0, F.floor(goal / F.col("source_size"))).otherwise(0)
    partial = F.greatest(F.lit(0), F.least(F.col("size"), goal - rounds * F.col("source_size") - first))
    return (
        sized.withColumn("_running", F.sum("size").over(running.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .join(starts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_bucket") == F.col("_place")))
        .withColumn("taken", (rounds * F.col("size") + partial).cast("long"))
        .withColumn("readings", F.when(F.col("taken") > 0, F.ceil(F.col("taken") / F.col("size"))).otherwise(0))
        .withColumn(
            "positions",
            F.transform(
                F.slice(F.array(*[F.lit(k) for k in range(max_repeats)]), 1, F.col("readings").cast("int")),
                lambda k: _position(first + k * F.col("source_size"), F.col("target"), F.col("from"), F.col("to")),
            ),
        )
        .select(*[c for c in documents.columns if c not in PLAN], *PLAN)
    )


def in_training_order(mixed: DataFrame) -> DataFrame:
    """The documents of a plan sorted by position, once for each reading begun, with their own columns."""
    return (
        mixed.withColumn("_position", F.explode("positions"))
        .repartitionByRange("_position")
        .sortWithinPartitions("_position")
        .drop("_position", *PLAN)
    )


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Plans the mix of all documents, in training order; documents left out come first."""
    plan = mix_sources(read_source(spark, sf_dir, "documents").select("doc_id", "text", "source"))
    return plan.select("doc_id", "source", *PLAN).orderBy("positions", "doc_id")
