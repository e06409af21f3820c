"""Jobs about customers: sales by the version valid at the time, stored history, checked loads and erasure."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.parsing import read_integer
from tillroll.operators import retail as ops
from tillroll.operators import versions
from tillroll.plans.retail import REFRESH_TABLES, RETAIL_DATABASE, run_together
from tillroll.sources import catalog
from tillroll.sources.catalog import Listener
from tillroll.sources.tables import CUSTOMER_COLUMNS, CUSTOMER_SCHEMA, read_csv_rows, read_customers, read_source

HISTORY_TABLE = "customer_history"


def customer_sales_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every sale once, with the customer version that was valid on its date."""
    sales = versions.readable_sales(read_source(spark, source_dir, "sale_records"))
    return versions.sales_as_of(sales, versions.dated_versions(read_customers(spark, source_dir)))


def merge_customer_drop(
    spark: SparkSession, customers: DataFrame, database: str = RETAIL_DATABASE, listener: Listener | None = None
) -> DataFrame:
    """Merges a customer drop into the stored `customer_history`; merging it again changes nothing.

    `customers` are raw drop rows, of which each customer's current version
    counts. Without a stored history these start it.
    """
    drop = ops.current_customers(customers)
    if HISTORY_TABLE in catalog.table_names(spark, catalog.ensure_database(spark, database)):
        catalog.rewrite_table(spark, database, HISTORY_TABLE, lambda history: versions.merged_history(history, drop), listener)
    else:
        catalog.publish_table(drop.withColumn("valid_to", F.lit(None).cast("string")), database, HISTORY_TABLE, listener)
    return spark.table(catalog.qualified(database, HISTORY_TABLE))


def checked_customer_load(
    spark: SparkSession, csv_dir: str, database: str = RETAIL_DATABASE, listener: Listener | None = None
) -> DataFrame:
    """Loads the sound rows of a customer CSV drop into `customers_bronze` and reports on every file.

    A file whose header isn't the expected one is rejected as a whole, as its
    columns can't be trusted; elsewhere only rows with too few or too many
    fields are. Rejected rows are stored in `customers_bronze_quarantine` with
    their file and the reason. Returns file_name, header_ok, n_rows (without
    the header) and n_loaded. Empty files have no row here.
    """
    catalog.ensure_database(spark, database)
    parsed = read_csv_rows(spark, csv_dir, CUSTOMER_SCHEMA)
    stored = catalog.qualified(database, catalog.write_version(parsed, database, "customers_bronze_rows", listener=listener))
    rows = spark.table(stored)
    expected = F.array(*[F.lit(c) for c in CUSTOMER_COLUMNS])
    header_ok = F.col("is_whole") & F.array(*CUSTOMER_COLUMNS).eqNullSafe(expected)
    files = rows.groupBy("file_name").agg(F.min("place").alias("first"), F.min_by(header_ok, "place").alias("header_ok"))
    labelled = rows.join(files, "file_name").withColumn("is_header", F.col("place") == F.col("first"))
    body = labelled.where("NOT is_header")
    catalog.publish_table(body.where("header_ok AND is_whole").select(*CUSTOMER_COLUMNS), database, "customers_bronze", listener)
    reason = F.when(~F.col("header_ok"), "header").otherwise("number of fields").alias("reason")
    rejected = body.where("NOT (header_ok AND is_whole)").select("file_name", reason, *CUSTOMER_COLUMNS, "raw")
    catalog.publish_table(rejected, database, "customers_bronze_quarantine", listener)
    report = labelled.groupBy("file_name", "header_ok").agg(
        F.count_if(~F.col("is_header")).alias("n_rows"),
        F.count_if(~F.col("is_header") & F.col("header_ok") & F.col("is_whole")).alias("n_loaded"),
    )
    found = spark.createDataFrame(report.collect(), report.schema)
    spark.sql(f"DROP TABLE {stored}")
    return found


def erase_customers(
    spark: SparkSession,
    erased: DataFrame,
    database: str = RETAIL_DATABASE,
    states: Sequence[str] = ops.DEFAULT_STATES,
    listener: Listener | None = None,
) -> DataFrame:
    """Removes customers from all tables that `refresh_retail` stores, files included.

    `erased` has the ids as integers in customer_id; rows are theirs however
    their id is spelled. Rows without a readable id stay. Only tables that hold
    such rows are written again; the files of the version before are deleted.
    Returns table_name, n_removed and n_left. Erasing the same customers again
    removes nothing, also after a run that stopped midway.
    """
    requests = erased.select(F.col("customer_id").cast("long").alias("_erased")).where("_erased IS NOT NULL").distinct()
    listed = catalog.qualified(database, catalog.write_version(requests, database, "erasure_requests", listener=listener))
    requests = spark.table(listed)
    names = ops.state_table_names(states)
    is_erased = read_integer("customer_id") == F.col("_erased")

    def counted(name: str):
        table = spark.table(catalog.qualified(database, name))
        removed = table.join(requests, is_erased, "left_semi").count()
        return name, removed, table.count() - removed

    def without_erased(table: DataFrame) -> DataFrame:
        return table.join(requests, is_erased, "left_anti")

    def rewrite_states():
        union = None
        for name in names.values():
            rows = spark.table(catalog.qualified(database, name))
            union = rows if union is None else union.unionByName(rows)
        catalog.publish_split(without_erased(union), database, "customers_orders_by_state", "state", names, listener)

    counts = run_together(*[lambda name=name: counted(name) for name in (*REFRESH_TABLES, *names.values())])
    touched = {name for name, removed, _ in counts if removed}
    steps = [
        lambda name=name: catalog.rewrite_table(spark, database, name, without_erased, listener) for name in REFRESH_TABLES if name in touched
    ]
    if touched.intersection(names.values()):
        steps.append(rewrite_states)
    run_together(*steps)
    spark.sql(f"DROP TABLE {listed}")
    return spark.createDataFrame(counts, "table_name string, n_removed bigint, n_left bigint")
