"""As-of join: each row meets the latest event before it, also for a key with very many of either."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_latest_event(rows: DataFrame, events: DataFrame, keys: Sequence[str], time: str, split_by: str = "month") -> DataFrame:
    """`rows` with `latest`, a struct of the event of equal `keys` with the greatest `time` not after the row's.

    `latest` is NULL where there is none; of several events at one time the one
    greatest by its other columns counts. Rows with a NULL key or time have
    none. Each task gets one period (`split_by`: year, month, day, hour) of a
    key. What a period inherits comes from the last event of each earlier one,
    so only one row per key and period is looked through for that.
    """
    period = F.date_trunc(split_by, F.col(time)).alias("_period")
    event = F.struct(time, *[c for c in events.columns if c not in (*keys, time)])
    row_type = rows.select(F.struct("*").alias("row")).schema["row"].dataType
    happened = events.select(*keys, time, period, event.alias("_event"), F.lit(None).cast(row_type).alias("_row"))
    asked = rows.select(*keys, time, period, F.lit(None).cast(happened.schema["_event"].dataType).alias("_event"), F.struct("*").alias("_row"))

    last_of_period = happened.groupBy(*keys, "_period").agg(F.max("_event").alias("_last"))
    before = Window.partitionBy(*keys).orderBy("_period").rowsBetween(Window.unboundedPreceding, -1)
    periods = asked.select(*keys, "_period").distinct().join(last_of_period, [*keys, "_period"], "full")
    inherited = periods.withColumn("_inherited", F.last("_last", ignorenulls=True).over(before)).where("_inherited IS NOT NULL")

    # Events come before rows of the same time, the greatest event last.
    within = Window.partitionBy(*keys, "_period").orderBy(time, F.col("_row").isNotNull(), "_event")
    met = happened.unionByName(asked).withColumn("_own", F.last("_event", ignorenulls=True).over(within)).where("_row IS NOT NULL")
    found = met.join(inherited.drop("_last"), [*keys, "_period"], "left")
    is_known = F.forall(F.array(*[F.col(k).isNotNull() for k in (*keys, time)]), lambda known: known)
    return found.select("_row.*", F.when(is_known, F.coalesce("_own", "_inherited")).alias("latest"))
