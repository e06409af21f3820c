"""Jobs that keep stored results current from what is new instead of building them again.

The sales gold table is stored by order month here. New sales change some
months; only these are computed again and replaced.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.parsing import month_label, read_date
from tillroll.operators import retail as ops
from tillroll.plans.retail import RETAIL_DATABASE, distinct_sales
from tillroll.sources import catalog
from tillroll.sources.catalog import Listener
from tillroll.sources.tables import read_customers, read_source

GOLD_TABLE = "customers_sales_gold"
MONTH = ("order_year", "order_month")


def gold_of(spark: SparkSession, source_dir: str, sales: DataFrame) -> DataFrame:
    """Sales gold of the given sale rows and all customers."""
    return ops.sales_gold(distinct_sales(read_customers(spark, source_dir), sales))


def store_gold_by_month(gold: DataFrame, database: str = RETAIL_DATABASE, listener: Listener | None = None) -> None:
    """Stores sales gold with one folder per order month, as `backfill_gold` needs it."""
    catalog.publish_partitioned(gold, database, GOLD_TABLE, MONTH, listener)


def month_contents(gold: DataFrame, name: str) -> DataFrame:
    """Per order month, how many rows it has and a checksum that doesn't depend on their order."""
    checksum = F.sum(F.xxhash64(*ops.GOLD_COLUMNS).cast("decimal(38,0)"))
    return gold.groupBy(*MONTH).agg(F.count("*").alias(f"n_{name}"), checksum.alias(f"checksum_{name}"))


def months_of(sales: DataFrame) -> list[tuple[int, str]]:
    """The order months that sale rows name, in order; unreadable dates name none."""
    day = read_date("order_date")
    months = sales.select(F.year(day).alias("year"), month_label(day).alias("month")).where("year IS NOT NULL").distinct()
    return sorted((r.year, r.month) for r in months.collect())


def is_one_of(months: list[tuple[int, str]]) -> Column:
    """Whether a row's order month is one of the given; on a table stored by month only these are read."""
    return F.struct(*MONTH).isin([F.struct(F.lit(year), F.lit(month)) for year, month in months])


def backfill_gold(
    spark: SparkSession,
    source_dir: str,
    loaded_since: datetime,
    database: str = RETAIL_DATABASE,
    listener: Listener | None = None,
) -> DataFrame:
    """Brings the stored sales gold up to date with the sales loaded at or after `loaded_since`.

    Only order months that these sales name are computed again, from all their
    sales, so a re-delivery of a known sale adds nothing. They are stored
    aside, compared with the table by row count and checksum, and only months
    that differ are replaced. Returns order_year, order_month, n_before and
    n_after of the replaced months. A run stopped midway is repaired by the
    next one, and a run without new sales changes nothing. A gold table that
    isn't stored by month yet is rewritten so first.
    """
    stored_name = catalog.qualified(database, GOLD_TABLE)
    if catalog.partition_columns(spark, database, GOLD_TABLE) != list(MONTH):
        store_gold_by_month(spark.table(stored_name), database, listener)
    sales = read_source(spark, source_dir, "sale_records")
    months = months_of(sales.where(F.col("loaded_at") >= F.lit(loaded_since)))
    day = read_date("order_date")
    named = F.struct(F.year(day), month_label(day)).isin([F.struct(F.lit(y), F.lit(m)) for y, m in months])
    recomputed = gold_of(spark, source_dir, sales.where(named))
    aside = catalog.qualified(database, catalog.write_version(recomputed, database, f"{GOLD_TABLE}_recomputed", listener=listener))
    before = month_contents(spark.table(stored_name).where(is_one_of(months)), "before")
    after = month_contents(spark.table(aside), "after").join(before, list(MONTH), "left")
    same = F.col("n_after").eqNullSafe(F.col("n_before")) & F.col("checksum_after").eqNullSafe(F.col("checksum_before"))
    changed = after.where(~same).select(*MONTH, F.coalesce("n_before", F.lit(0)).alias("n_before"), "n_after").collect()
    if changed:
        rows = spark.table(aside).where(is_one_of([(r.order_year, r.order_month) for r in changed]))
        catalog.replace_partitions(rows, database, GOLD_TABLE, listener)
    spark.sql(f"DROP TABLE {aside}")
    return spark.createDataFrame(changed, "order_year int, order_month string, n_before bigint, n_after bigint")


# --- buyers per month ------------------------------------------------------------

BUYERS_TABLE = "monthly_buyers_summary"

# Sketches of 2**14 registers estimate within about 1 %, three times that at worst.
SKETCH_BITS = 14


def summarise_buyers(
    spark: SparkSession,
    database: str = RETAIL_DATABASE,
    months: list[tuple[int, str]] | None = None,
    listener: Listener | None = None,
) -> None:
    """Stores one summary per order month of the gold table: its number of rows and a sketch of its buyers.

    With `months`, only these are read and renewed; all others keep their
    stored summary. Without, or when nothing is stored yet, all are.
    """
    gold = spark.table(catalog.qualified(database, GOLD_TABLE))
    is_stored = bool(catalog.partition_columns(spark, database, BUYERS_TABLE))
    if is_stored and months is not None:
        gold = gold.where(is_one_of(months))
    buyers = F.hll_sketch_agg("customer_id", F.lit(SKETCH_BITS)).alias("buyers")
    summaries = gold.groupBy(*MONTH).agg(F.count("*").alias("n_rows"), buyers)
    if is_stored and months is not None:
        catalog.replace_partitions(summaries, database, BUYERS_TABLE, listener)
    else:
        catalog.publish_partitioned(summaries, database, BUYERS_TABLE, MONTH, listener)


def monthly_buyers(spark: SparkSession, database: str = RETAIL_DATABASE) -> DataFrame:
    """Estimated distinct buyers per order month and over the twelve months up to it, from the stored summaries."""
    summaries = spark.table(catalog.qualified(database, BUYERS_TABLE)).withColumn(
        "number", F.col("order_year") * 12 + F.col("order_month").cast("int")
    )
    over_year = (
        summaries.select(F.explode(F.sequence("number", F.col("number") + 11)).alias("number"), "buyers")
        .groupBy("number")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("buyers")).cast("double").alias("approx_buyers_12m"))
    )
    return summaries.join(over_year, "number").select(
        *MONTH, "n_rows", F.hll_sketch_estimate("buyers").cast("double").alias("approx_buyers"), "approx_buyers_12m"
    )


def refresh_monthly_buyers(
    spark: SparkSession, source_dir: str, loaded_since: datetime, database: str = RETAIL_DATABASE, listener: Listener | None = None
) -> DataFrame:
    """Takes in the sales loaded since a time, renews the summaries of the months they change and returns `monthly_buyers`."""
    changed = backfill_gold(spark, source_dir, loaded_since, database, listener)
    summarise_buyers(spark, database, [(r.order_year, r.order_month) for r in changed.collect()], listener)
    return monthly_buyers(spark, database)
