"""Incremental versions of the retail and configuration jobs with Structured Streaming.

Sources are folders where new files land (Parquet for the source tables,
CSV for the customer drop). Each job appends through Spark's file sink,
whose commit log makes every micro-batch land exactly once: a stop at any
point, followed by a restart on the same checkpoint, neither loses nor
repeats a row. Target tables are declared before the first batch, so they
exist (empty) from the start.

Each `start_*` function returns the running `StreamingQuery`. With
`available_now=True` the query processes what has landed and stops, which
suits scheduled runs; otherwise it keeps running with `trigger_interval`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators import config as config_ops
from tillroll.operators import retail as ops
from tillroll.sources import catalog
from tillroll.sources.tables import (
    CONFIG_CHANGES_SCHEMA,
    CSV_OPTIONS,
    CUSTOMER_SCHEMA,
    SALE_RECORDS_SCHEMA,
    SALES_ORDERS_SCHEMA,
    blanks_to_nulls,
    exact_names,
)


def _start(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    partition_by: Sequence[str] = (),
    available_now: bool = True,
    trigger_interval: str = "1 minute",
) -> StreamingQuery:
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger_interval)
    return writer.start(path)


def _parquet_stream(spark: SparkSession, landing_dir: str, schema, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing_dir)


def start_copy_stream(
    spark: SparkSession,
    landing_dir: str,
    schema,
    database: str,
    table: str,
    table_path: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Appends the rows of Parquet files landing in `landing_dir` to `database.table` unchanged."""
    catalog.create_sink_table(spark, database, table, schema, table_path)
    stream = _parquet_stream(spark, landing_dir, schema, max_files_per_trigger)
    return _start(stream, table_path, checkpoint, available_now=available_now)


def start_sales_bronze_stream(
    spark: SparkSession, landing_dir: str, database: str, table_path: str, checkpoint: str, **kw
) -> StreamingQuery:
    """Incremental `sales_bronze`: every landed sale row appended exactly once."""
    return start_copy_stream(spark, landing_dir, SALE_RECORDS_SCHEMA, database, "sales_bronze", table_path, checkpoint, **kw)


def start_orders_bronze_stream(
    spark: SparkSession, landing_dir: str, database: str, table_path: str, checkpoint: str, **kw
) -> StreamingQuery:
    """Incremental `orders_bronze`: every landed order row appended exactly once."""
    return start_copy_stream(spark, landing_dir, SALES_ORDERS_SCHEMA, database, "orders_bronze", table_path, checkpoint, **kw)


def start_customer_files_stream(
    spark: SparkSession,
    drop_dir: str,
    database: str,
    table_path: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Appends each customer CSV file landing in `drop_dir` to `customers_bronze`, once.

    Files are read with the fixed ten-column text schema; a file whose
    header names differ fails the batch instead of being misread. Empty
    fields become NULL.
    """
    catalog.create_sink_table(spark, database, "customers_bronze", CUSTOMER_SCHEMA, table_path)
    reader = exact_names(spark).readStream.options(**CSV_OPTIONS).option("enforceSchema", "false").schema(CUSTOMER_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = blanks_to_nulls(reader.csv(drop_dir))
    return _start(stream, table_path, checkpoint, available_now=available_now)


def _gold_schema(spark: SparkSession, customers: DataFrame):
    empty = spark.createDataFrame([], SALE_RECORDS_SCHEMA)
    return ops.sales_gold(ops.customer_sales(customers, empty)).schema


def _customer_sales_keeping(customers: DataFrame, sales: DataFrame, extra: str) -> DataFrame:
    """Sales silver rows that also carry one column of the sale (for watermarking)."""
    keyed = ops.customer_keys(customers, ("customer_id", "customer_name", "loyalty_segment", "units_purchased"))
    joined = sales.join(keyed, sales["customer_id"] == keyed["__customer_key"])
    return joined.select(
        F.col("c__customer_id").alias("customer_id"),
        F.col("c__customer_name").alias("customer_name"),
        F.col("c__loyalty_segment").alias("loyalty_segment"),
        F.col("c__units_purchased").alias("units_purchased"),
        "product_name",
        "order_date",
        "total_price",
        extra,
    )


def start_sales_gold_stream(
    spark: SparkSession,
    landing_dir: str,
    customers: DataFrame,
    database: str,
    table_path: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    remember_for: str | None = None,
    hot_customers: Sequence[int] = (),
) -> StreamingQuery:
    """Keeps `customers_sales_gold` current as sale rows land.

    Sales are joined to the (fixed) customers, then whole silver rows are
    deduplicated across all batches with streaming state, so a repeat or a
    re-delivery arriving later adds no second gold row; the surviving rows
    are cleaned exactly as the batch gold job cleans them.

    Rows that gold would drop are left out before they are remembered. By
    default every other silver row seen is, which is exact and
    lets the state grow with the data. `remember_for` (for example
    "90 days") bounds it instead: rows are remembered for that long after
    their `loaded_at`, so only a re-delivery landing later than that adds
    a second gold row. `sales_load_delay` shows how late rows land.

    Adaptive execution does not split skewed partitions of a stream, so name
    the customers with most sales in `hot_customers` to spread their rows.
    """
    schema = _gold_schema(spark, customers)
    catalog.create_sink_table(spark, database, "customers_sales_gold", schema, table_path)
    sales = _parquet_stream(spark, landing_dir, SALE_RECORDS_SCHEMA, max_files_per_trigger)
    if remember_for is None:
        silver = ops.complete_sales(ops.customer_sales(customers, sales, hot_keys=hot_customers))
        distinct = silver.dropDuplicates(list(ops.SALES_SILVER_COLUMNS))
    else:
        sales = sales.withWatermark("loaded_at", remember_for)
        silver = ops.complete_sales(_customer_sales_keeping(customers, sales, "loaded_at"))
        distinct = silver.dropDuplicatesWithinWatermark(list(ops.SALES_SILVER_COLUMNS)).drop("loaded_at")
    gold = ops.sales_gold(distinct)
    return _start(gold, table_path, checkpoint, available_now=available_now)


def start_orders_by_state_stream(
    spark: SparkSession,
    landing_dir: str,
    customers: DataFrame,
    database: str,
    table_path: str,
    checkpoint: str,
    states: Sequence[str] = ops.DEFAULT_STATES,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    hot_customers: Sequence[int] = (),
) -> StreamingQuery:
    """Routes landing orders into the per-state tables `customers_orders_<state>_silver`.

    One stream writes one table partitioned by state; each state's table
    reads its own partition. Every listed state's table exists from the
    start. Repeated order rows are kept, as in the batch job. A session that
    keeps reading while the stream runs refreshes the table
    (`REFRESH TABLE`) to see partitions added since its last read. Rows of
    `hot_customers` are spread over tasks in the join.
    """
    names = ops.state_table_names(states)
    empty = spark.createDataFrame([], SALES_ORDERS_SCHEMA)
    columns = ops.orders_in_states(ops.customer_orders(customers, empty), list(names)).schema
    family = "customers_orders_by_state_stream"
    catalog.create_sink_table(spark, database, family, columns, table_path, partition_by=["state"])
    for state, table in names.items():
        catalog.point_view(
            spark, database, table, family, columns.fieldNames(), where=catalog.equals_condition("state", state)
        )
    orders = _parquet_stream(spark, landing_dir, SALES_ORDERS_SCHEMA, max_files_per_trigger)
    routed = ops.orders_in_states(ops.customer_orders(customers, orders, hot_keys=hot_customers), list(names))
    return _start(routed, table_path, checkpoint, partition_by=["state"], available_now=available_now)


START_TABLE = "configuration_start"
APPLIED_TABLE = "configuration_applied"
APPLIED_COLUMNS = ("resource_type", "identifier", "changed_at", "change_id", "action", "properties", "policy")

# The configuration before the stream, overlaid with the latest change of each resource.
CONFIGURATION_SQL = """SELECT resource_type, identifier,
  CASE WHEN latest IS NULL THEN s.properties ELSE latest.properties END AS properties,
  CASE WHEN latest IS NULL THEN s.policy ELSE latest.policy END AS policy,
  coalesce(latest.change_id, s.last_change_id) AS last_change_id
FROM {start} s FULL OUTER JOIN (
  SELECT resource_type, identifier, max(struct(changed_at, change_id, action, properties, policy)) AS latest
  FROM {applied} GROUP BY resource_type, identifier
) USING (resource_type, identifier)
WHERE latest IS NULL OR latest.action <> 'delete'"""


def _empty_applied(spark: SparkSession, database: str) -> None:
    fields = "resource_type string, identifier string, changed_at timestamp, change_id bigint, action string, properties string, policy string, batch bigint"
    catalog.publish_partitioned(spark.createDataFrame([], fields), database, APPLIED_TABLE, ["batch"])


def compact_configuration(spark: SparkSession, database: str) -> None:
    """Takes the applied changes into the start table, so that readers of the configuration merge less.

    Changes that are still listed when a run stops midway are merged again, which changes nothing.
    """
    catalog.publish_table(spark.table(catalog.qualified(database, config_ops.CONFIG_TABLE)), database, START_TABLE)
    _empty_applied(spark, database)


def start_config_changes_stream(
    spark: SparkSession,
    landing_dir: str,
    start: DataFrame,
    database: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    trigger_interval: str = "1 minute",
    compact_every: int = 100,
) -> StreamingQuery:
    """Applies configuration changes landing as Parquet files to the configuration table.

    `start` holds the configuration before any change (resource_type,
    identifier, properties, policy); it is stored on the first run only. The
    state store keeps each resource's change with the greatest (changed_at,
    change_id), deletes included, so late, reordered and redelivered changes
    don't count. A batch writes the resources it touches to a partition of its
    own, which a replay after a failure replaces. Its work follows its own
    size, not that of the configuration. `configuration` shows the merged
    result at any time; every `compact_every` batches it becomes the new start.
    """
    existing = set(catalog.table_names(spark, catalog.ensure_database(spark, database)))
    if config_ops.CONFIG_TABLE not in existing:
        initial = start.select(*config_ops.CONFIG_COLUMNS, F.lit(None).cast("bigint").alias("last_change_id"))
        catalog.publish_table(initial, database, START_TABLE)
        _empty_applied(spark, database)
        tables = {"start": catalog.qualified(database, START_TABLE), "applied": catalog.qualified(database, APPLIED_TABLE)}
        spark.sql(f"CREATE VIEW {catalog.qualified(database, config_ops.CONFIG_TABLE)} AS {CONFIGURATION_SQL.format(**tables)}")

    def apply(touched: DataFrame, batch_id: int) -> None:
        rows = touched.select(*APPLIED_COLUMNS, F.lit(batch_id).cast("bigint").alias("batch"))
        catalog.replace_partitions(rows, database, APPLIED_TABLE)
        if batch_id % compact_every == compact_every - 1:
            compact_configuration(touched.sparkSession, database)

    changes = _parquet_stream(spark, landing_dir, CONFIG_CHANGES_SCHEMA, max_files_per_trigger)
    latest = config_ops.deciding_changes(changes, ("create", "update", "delete"))
    writer = latest.writeStream.outputMode("update").foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger_interval)
    return writer.start()
