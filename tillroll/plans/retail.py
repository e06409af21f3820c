"""Retail jobs: bronze copies, silver joins, deduplication, gold and per-state tables.

Each job takes a SparkSession and the directory holding the source tables
(`customer_drop`, `sale_records`, `sales_orders` as Parquet) and returns a
DataFrame. Jobs that store a table publish it in `database` (see
`tillroll.sources.catalog`) and return the stored table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.parsing import (
    epoch_seconds_to_date,
    large_order_flag,
    month_label,
    read_date,
    read_double,
    read_integer,
    tidy_name,
)
from tillroll.operators import retail as ops
from tillroll.operators.skew import dealt, hot_keys, tasks_for
from tillroll.sources import catalog
from tillroll.sources.catalog import Listener
from tillroll.sources.tables import read_customer_csv, read_customers, read_source

RETAIL_DATABASE = "retail"

SOURCE_TABLES = (
    "customer_drop",
    "sale_records",
    "sales_orders",
    "config_desired",
    "config_actual",
    "config_changes",
    "account_users",
    "group_requests",
)


def _stored(spark: SparkSession, database: str, name: str) -> DataFrame:
    return spark.table(catalog.qualified(database, name))


# --- sources as silver sees them -------------------------------------------


def frequent_customers(facts: DataFrame) -> list[int]:
    """The customers with at least one in 200 of the rows, counted now.

    A join on the customer would bring all rows of one to a single task, whose
    memory would grow with the table.
    """
    return hot_keys(facts, "customer_id", share=0.005)


def joined_sales(customers: DataFrame, sales: DataFrame, hot_customers: Sequence[int] | None = None) -> DataFrame:
    """`customer_sales` with the rows of `hot_customers`, by default the frequent ones, spread over tasks."""
    hot = frequent_customers(sales) if hot_customers is None else hot_customers
    return ops.customer_sales(customers, sales, hot, tasks_for(customers, sales))


def joined_orders(customers: DataFrame, orders: DataFrame, hot_customers: Sequence[int] | None = None) -> DataFrame:
    """`customer_orders` with the rows of `hot_customers`, by default the frequent ones, spread over tasks."""
    hot = frequent_customers(orders) if hot_customers is None else hot_customers
    return ops.customer_orders(customers, orders, hot, tasks_for(customers, orders))


def counted_sales(customers: DataFrame, sales: DataFrame, hot_customers: Sequence[int] | None = None) -> DataFrame:
    """The different rows of `joined_sales`, each with n_copies, in tasks that don't grow with the tables."""
    hot = frequent_customers(sales) if hot_customers is None else hot_customers
    return ops.counted_customer_sales(customers, sales, hot, tasks_for(customers, sales))


def distinct_sales(customers: DataFrame, sales: DataFrame, hot_customers: Sequence[int] | None = None) -> DataFrame:
    """`joined_sales` without whole-row duplicates."""
    return counted_sales(customers, sales, hot_customers).drop("n_copies")


def sales_silver_rows(spark: SparkSession, source_dir: str, hot_customers: Sequence[int] | None = None) -> DataFrame:
    """Sales silver computed from the sources, not stored.

    Rows of `hot_customers` are spread over tasks in the join; without them
    the customers with many sales are looked up first.
    """
    return joined_sales(read_customers(spark, source_dir), read_source(spark, source_dir, "sale_records"), hot_customers)


def orders_silver_rows(
    spark: SparkSession,
    source_dir: str,
    states: Sequence[str] | None = None,
    hot_customers: Sequence[int] | None = None,
) -> DataFrame:
    """Orders silver computed from the sources, not stored.

    With `states`, only orders of customers in those states are joined.
    """
    customers = read_customers(spark, source_dir, states)
    return joined_orders(customers, read_source(spark, source_dir, "sales_orders"), hot_customers)


def deduplicated_sales_rows(spark: SparkSession, source_dir: str, hot_customers: Sequence[int] | None = None) -> DataFrame:
    """Sales silver without whole-row duplicates (the same rows whether or not any existed)."""
    return distinct_sales(read_customers(spark, source_dir), read_source(spark, source_dir, "sale_records"), hot_customers)


# --- bronze ------------------------------------------------------------------


def load_sales_bronze(
    spark: SparkSession, source_dir: str, database: str = RETAIL_DATABASE, listener: Listener | None = None
) -> DataFrame:
    """Copies the sales source unchanged into `sales_bronze`, replacing earlier rows."""
    catalog.publish_table(read_source(spark, source_dir, "sale_records"), database, "sales_bronze", listener)
    return _stored(spark, database, "sales_bronze")


def load_orders_bronze(
    spark: SparkSession, source_dir: str, database: str = RETAIL_DATABASE, listener: Listener | None = None
) -> DataFrame:
    """Copies the orders source unchanged into `orders_bronze`, replacing earlier rows."""
    catalog.publish_table(read_source(spark, source_dir, "sales_orders"), database, "orders_bronze", listener)
    return _stored(spark, database, "orders_bronze")


def load_customers_bronze(
    spark: SparkSession, csv_dir: str, database: str = RETAIL_DATABASE, listener: Listener | None = None
) -> DataFrame:
    """Loads the customer CSV drop (header checked, all text) into `customers_bronze`."""
    catalog.publish_table(read_customer_csv(spark, csv_dir), database, "customers_bronze", listener)
    return _stored(spark, database, "customers_bronze")


# --- silver ------------------------------------------------------------------


def customer_sales_silver(
    spark: SparkSession, source_dir: str, database: str = RETAIL_DATABASE, listener: Listener | None = None
) -> DataFrame:
    """Joins customers to sales and stores `customers_sales_silver` (not deduplicated)."""
    catalog.publish_table(sales_silver_rows(spark, source_dir), database, "customers_sales_silver", listener)
    return _stored(spark, database, "customers_sales_silver")


def customer_orders_silver(
    spark: SparkSession, source_dir: str, database: str = RETAIL_DATABASE, listener: Listener | None = None
) -> DataFrame:
    """Joins customers to orders and stores `customers_orders_silver`."""
    catalog.publish_table(orders_silver_rows(spark, source_dir), database, "customers_orders_silver", listener)
    return _stored(spark, database, "customers_orders_silver")


def sales_duplicate_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row: sales silver row count, distinct rows and the has_duplicates flag."""
    return ops.duplicate_totals(counted_sales(read_customers(spark, source_dir), read_source(spark, source_dir, "sale_records")))


def dedupe_table_if_needed(
    spark: SparkSession,
    database: str,
    name: str,
    listener: Listener | None = None,
    has_duplicates: bool | None = None,
) -> bool:
    """Rewrites a stored table without whole-row duplicates when it has any.

    `has_duplicates` is the flag of a duplicate check already run on the
    table (`sales_duplicate_check`); when it is False nothing is done.
    Without a flag, one aggregation over every column yields both the
    distinct rows and how often each occurs; they are written as a new,
    unpublished version and the flag is read from that small result (the
    copy counts only). When it is true the table is switched to the new
    version in one catalog operation; otherwise the version is dropped and
    the table stays as it was. Returns the flag.
    """
    if has_duplicates is False:
        return False
    table = _stored(spark, database, name)
    columns = table.columns
    grouped = dealt(table, tasks_for(table), *columns).groupBy(*columns).agg(F.count(F.lit(1)).alias("__copies"))
    physical = catalog.write_version(grouped, database, name, listener=listener)
    totals = spark.table(catalog.qualified(database, physical)).agg(
        F.coalesce(F.sum("__copies"), F.lit(0)).alias("n_rows"), F.count(F.lit(1)).alias("n_distinct")
    ).first()
    flag = totals["n_rows"] > totals["n_distinct"]
    if flag:
        catalog.point_view(spark, database, name, physical, columns)
        if listener is not None:
            listener("published", name)
        catalog.drop_other_versions(spark, database, name, keep=physical)
    else:
        spark.sql(f"DROP TABLE IF EXISTS {catalog.qualified(database, physical)}")
    return bool(flag)


def dedupe_sales_silver(
    spark: SparkSession, source_dir: str, database: str = RETAIL_DATABASE, listener: Listener | None = None
) -> DataFrame:
    """Stores sales silver, then deduplicates it in place when the check finds duplicates."""
    customer_sales_silver(spark, source_dir, database, listener)
    dedupe_table_if_needed(spark, database, "customers_sales_silver", listener)
    return _stored(spark, database, "customers_sales_silver")


# --- gold --------------------------------------------------------------------


def sales_gold_rows(spark: SparkSession, source_dir: str, hot_customers: Sequence[int] | None = None) -> DataFrame:
    """Sales gold computed from the sources, not stored."""
    return ops.sales_gold(deduplicated_sales_rows(spark, source_dir, hot_customers))


def customer_sales_gold(
    spark: SparkSession, source_dir: str, database: str = RETAIL_DATABASE, listener: Listener | None = None
) -> DataFrame:
    """Builds and stores `customers_sales_gold` from deduplicated sales silver."""
    gold = sales_gold_rows(spark, source_dir)
    catalog.publish_table(gold, database, "customers_sales_gold", listener)
    return _stored(spark, database, "customers_sales_gold")


def gold_rejects(
    spark: SparkSession, source_dir: str, database: str = RETAIL_DATABASE, listener: Listener | None = None
) -> DataFrame:
    """Stores the deduplicated silver rows gold drops, with reasons, in a quarantine table."""
    rejects = ops.gold_rejects(deduplicated_sales_rows(spark, source_dir))
    catalog.publish_table(rejects, database, "customers_sales_gold_rejects", listener)
    return _stored(spark, database, "customers_sales_gold_rejects")


def monthly_sales_by_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly gold sales count and revenue per raw loyalty segment."""
    return ops.monthly_sales_by_segment(ops.sales_gold(deduplicated_sales_rows(spark, source_dir)))


# --- orders by state ----------------------------------------------------------


def publish_orders_by_state(
    orders_silver: DataFrame,
    database: str,
    states: Sequence[str] = ops.DEFAULT_STATES,
    listener: Listener | None = None,
) -> dict[str, str]:
    """Writes the listed states' orders once and publishes one table per state."""
    names = ops.state_table_names(states)
    rows = ops.orders_in_states(orders_silver, list(names))
    return catalog.publish_split(rows, database, "customers_orders_by_state", "state", names, listener)


def state_orders(
    spark: SparkSession,
    source_dir: str,
    database: str = RETAIL_DATABASE,
    state: str = "CA",
    listener: Listener | None = None,
) -> DataFrame:
    """Stores one state's orders with UTC date and large-order flag; default CA."""
    published = publish_orders_by_state(orders_silver_rows(spark, source_dir, [state]), database, [state], listener)
    return spark.table(published[state])


def _union_of(spark: SparkSession, tables: Sequence[str]) -> DataFrame:
    frames = [spark.table(t) for t in tables]
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame)
    return result


def orders_by_state(
    spark: SparkSession,
    source_dir: str,
    database: str = RETAIL_DATABASE,
    states: Sequence[str] = ops.DEFAULT_STATES,
    listener: Listener | None = None,
) -> DataFrame:
    """Splits orders silver into one stored table per state; returns their union."""
    published = publish_orders_by_state(orders_silver_rows(spark, source_dir, states), database, states, listener)
    return _union_of(spark, list(published.values()))


def state_summary(
    spark: SparkSession,
    source_dir: str,
    database: str = RETAIL_DATABASE,
    states: Sequence[str] = ops.DEFAULT_STATES,
    listener: Listener | None = None,
) -> DataFrame:
    """Stores `state_summary_gold`: per listed state, orders, large orders, customers, dates."""
    rows = ops.orders_in_states(orders_silver_rows(spark, source_dir, states), states)
    catalog.publish_table(ops.state_summary(rows, states), database, "state_summary_gold", listener)
    return _stored(spark, database, "state_summary_gold")


def unrouted_orders_by_state(
    spark: SparkSession, source_dir: str, states: Sequence[str] = ops.DEFAULT_STATES
) -> DataFrame:
    """Silver orders no listed state receives, counted by raw state value."""
    return ops.unrouted_orders(orders_silver_rows(spark, source_dir), states)


def approx_customers_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per raw state: exact silver order count and estimated distinct customers."""
    return ops.approx_customers_by_state(orders_silver_rows(spark, source_dir))


def orders_duplicate_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole-row duplicates in orders silver, which the orders branch never removes."""
    customers, orders = read_customers(spark, source_dir), read_source(spark, source_dir, "sales_orders")
    return ops.duplicate_totals(
        ops.counted_customer_orders(customers, orders, frequent_customers(orders), tasks_for(customers, orders))
    )


# --- sales quality -------------------------------------------------------------


def approx_duplicate_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact sales silver row count next to an estimate of its distinct rows."""
    return ops.approx_distinct_rows(sales_silver_rows(spark, source_dir))


def duplicate_sales_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales silver rows occurring more than once, with their number of copies."""
    counted = counted_sales(read_customers(spark, source_dir), read_source(spark, source_dir, "sale_records"))
    return counted.where("n_copies > 1")


def orphan_sales(
    spark: SparkSession, source_dir: str, database: str = RETAIL_DATABASE, listener: Listener | None = None
) -> DataFrame:
    """Stores the sales no customer matches (the silver join drops them) in quarantine."""
    facts = read_source(spark, source_dir, "sale_records")
    rows = ops.orphans(facts, read_customers(spark, source_dir), frequent_customers(facts))
    catalog.publish_table(rows, database, "sales_orphans", listener)
    return _stored(spark, database, "sales_orphans")


def orphan_orders(
    spark: SparkSession, source_dir: str, database: str = RETAIL_DATABASE, listener: Listener | None = None
) -> DataFrame:
    """Stores the orders no customer matches in quarantine."""
    facts = read_source(spark, source_dir, "sales_orders")
    rows = ops.orphans(facts, read_customers(spark, source_dir), frequent_customers(facts))
    catalog.publish_table(rows, database, "orders_orphans", listener)
    return _stored(spark, database, "orders_orphans")


def repeated_customer_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Integer customer ids read from two or more drop rows, with distinct-row counts."""
    customers = read_customers(spark, source_dir)
    keyed = customers.withColumn("__id", read_integer(F.col("customer_id"))).where(F.col("__id").isNotNull())
    per_row = keyed.groupBy("__id", *customers.columns).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_row.groupBy(F.col("__id").alias("customer_id"))
        .agg(F.sum("n").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct_rows"))
        .where(F.col("n_rows") >= 2)
    )


def layer_row_counts(spark: SparkSession, source_dir: str, tables: Sequence[str] = SOURCE_TABLES) -> DataFrame:
    """Exact row count of every source table."""
    counts = [
        read_source(spark, source_dir, t).agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(t).alias("table_name"), "n_rows"
        )
        for t in tables
    ]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


# --- how raw text reads ---------------------------------------------------------


def _distinct_raw(df: DataFrame, column: str, raw_name: str) -> DataFrame:
    return df.groupBy(F.col(column).alias(raw_name)).agg(F.count(F.lit(1)).alias("n_rows"))


def customer_id_parse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct raw customer id in the drop and its 64-bit integer reading."""
    raw = _distinct_raw(read_customers(spark, source_dir), "customer_id", "raw_customer_id")
    return raw.select("raw_customer_id", read_integer("raw_customer_id").alias("customer_id"), "n_rows")


def customer_name_tidy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct raw customer name and its gold spelling."""
    raw = _distinct_raw(read_customers(spark, source_dir), "customer_name", "raw_customer_name")
    return raw.select("raw_customer_name", tidy_name("raw_customer_name").alias("customer_name"), "n_rows")


def sales_price_parse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct raw sale price and its double reading."""
    raw = _distinct_raw(read_source(spark, source_dir, "sale_records"), "total_price", "raw_total_price")
    return raw.select("raw_total_price", read_double("raw_total_price").alias("total_price"), "n_rows")


def sales_date_parse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct raw sale date, its date reading, year and two-digit month."""
    raw = _distinct_raw(read_source(spark, source_dir, "sale_records"), "order_date", "raw_order_date")
    dated = raw.withColumn("order_date", read_date("raw_order_date"))
    return dated.select(
        "raw_order_date",
        "order_date",
        F.year("order_date").alias("order_year"),
        month_label("order_date").alias("order_month"),
        "n_rows",
    )


def order_dates_utc(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct raw order time, its Unix seconds and UTC calendar date."""
    raw = _distinct_raw(read_source(spark, source_dir, "sales_orders"), "order_datetime", "raw_order_datetime")
    seconds = raw.withColumn("seconds", read_integer("raw_order_datetime"))
    return seconds.select(
        "raw_order_datetime", "seconds", epoch_seconds_to_date("seconds").alias("order_date"), "n_rows"
    )


def large_order_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct raw line-item count, its integer reading and large-order flag."""
    raw = _distinct_raw(
        read_source(spark, source_dir, "sales_orders"), "number_of_line_items", "raw_number_of_line_items"
    )
    return raw.select(
        "raw_number_of_line_items",
        read_integer("raw_number_of_line_items").alias("n_items"),
        large_order_flag("raw_number_of_line_items").alias("is_large_order"),
        "n_rows",
    )


def sales_load_delay(spark: SparkSession, source_dir: str, late_after_days: int = 3) -> DataFrame:
    """How long after the order each sale row landed, per order month.

    The delay is the number of UTC calendar days from the order date (read
    as gold reads it) to the day `loaded_at` falls on. Per order year and
    month (NULL for unreadable dates): sale rows, rows landing more than
    `late_after_days` days after the order, and the mean and largest delay.
    The figures tell how long re-deliveries keep arriving, which bounds
    how long an incremental job must remember rows it has seen.
    """
    sales = read_source(spark, source_dir, "sale_records")
    order_day = read_date("order_date")
    landed_day = F.date_from_unix_date(F.floor(F.unix_seconds("loaded_at") / F.lit(86400)).try_cast("int"))
    delayed = sales.select(
        F.year(order_day).alias("order_year"),
        month_label(order_day).alias("order_month"),
        F.datediff(landed_day, order_day).alias("delay_days"),
    )
    return delayed.groupBy("order_year", "order_month").agg(
        F.count(F.lit(1)).alias("n_sales"),
        F.count(F.when(F.col("delay_days") > late_after_days, 1)).alias("n_late"),
        F.avg("delay_days").alias("avg_delay_days"),
        F.max("delay_days").alias("max_delay_days"),
    )


# --- combined gold ----------------------------------------------------------------


def retail_gold_combined(
    spark: SparkSession,
    source_dir: str,
    database: str = RETAIL_DATABASE,
    listener: Listener | None = None,
) -> DataFrame:
    """One gold row per customer id fed by both silver tables.

    Sales measures come from cleaned gold sales (count, revenue, first and
    last sale date); order measures from orders silver (orders, large
    orders, first and last order date). Silver repeats a sale or an order for
    every version of its customer, so each is counted once: a sale by its
    product, date and price, as nothing else tells deliveries of one sale
    apart, an order by its number. Each side is aggregated per customer
    before the full outer join, so the join moves one row per customer and
    side.
    """
    gold = ops.sales_gold(deduplicated_sales_rows(spark, source_dir))
    # Latest values per customer; ties on the date are broken by the value
    # itself so reruns pick the same one.
    def latest(value, when: str):
        return F.max_by(value, F.struct(F.col(when), value))

    sale = ["customer_id", "product_name", "order_date", "total_price"]
    each_sale = dealt(gold, tasks_for(read_source(spark, source_dir, "sale_records")), *sale).groupBy(*sale).agg(
        F.max("customer_name").alias("customer_name"), F.max("loyalty_segment").alias("loyalty_segment")
    )
    sales = each_sale.groupBy("customer_id").agg(
        latest(F.col("customer_name"), "order_date").alias("sales_customer_name"),
        latest(F.col("loyalty_segment"), "order_date").alias("loyalty_segment"),
        F.count(F.lit(1)).alias("n_sales"),
        F.sum("total_price").alias("sales_revenue"),
        F.min("order_date").alias("first_sale_date"),
        F.max("order_date").alias("last_sale_date"),
    )
    orders = ops.with_order_fields(orders_silver_rows(spark, source_dir))
    orders = orders.withColumn("customer_id", read_integer("customer_id"))
    order = ["customer_id", "order_number"]
    each_order = dealt(orders, tasks_for(read_source(spark, source_dir, "sales_orders")), *order).groupBy(*order).agg(
        F.max("state").alias("state"),
        F.max("city").alias("city"),
        F.max(tidy_name("customer_name")).alias("customer_name"),
        F.max("order_date").alias("order_date"),
        F.max("is_large_order").alias("is_large_order"),
    )
    per_customer = each_order.groupBy("customer_id").agg(
        latest(F.col("state"), "order_date").alias("state"),
        latest(F.col("city"), "order_date").alias("city"),
        latest(F.col("customer_name"), "order_date").alias("orders_customer_name"),
        F.count(F.lit(1)).alias("n_orders"),
        F.count(F.when(F.col("is_large_order"), 1)).alias("n_large_orders"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    combined = sales.join(per_customer, "customer_id", "full_outer").select(
        "customer_id",
        F.coalesce("sales_customer_name", "orders_customer_name").alias("customer_name"),
        "loyalty_segment",
        "state",
        "city",
        F.coalesce("n_sales", F.lit(0)).cast("bigint").alias("n_sales"),
        F.coalesce("sales_revenue", F.lit(0.0)).alias("sales_revenue"),
        "first_sale_date",
        "last_sale_date",
        F.coalesce("n_orders", F.lit(0)).cast("bigint").alias("n_orders"),
        F.coalesce("n_large_orders", F.lit(0)).cast("bigint").alias("n_large_orders"),
        "first_order_date",
        "last_order_date",
    )
    catalog.publish_table(combined, database, "retail_gold", listener)
    return _stored(spark, database, "retail_gold")


# --- the whole refresh ------------------------------------------------------------

REFRESH_TABLES = (
    "sales_bronze",
    "orders_bronze",
    "customers_bronze",
    "customers_sales_silver",
    "customers_orders_silver",
    "customers_sales_gold",
)


def refresh_retail(
    spark: SparkSession,
    source_dir: str,
    customer_csv_dir: str,
    database: str = RETAIL_DATABASE,
    states: Sequence[str] = ops.DEFAULT_STATES,
    listener: Listener | None = None,
    hot_customers: Sequence[int] | None = None,
) -> DataFrame:
    """Rebuilds the ten retail tables in dependency order and returns their row counts.

    Bronze copies of sales and orders, customers loaded from the CSV drop,
    both silver joins (read from bronze; sales silver is written once,
    without whole-row duplicates), gold and one table per state. Each
    step reads the tables the previous steps stored; steps that do not
    depend on each other (the three bronze loads, the two joins, the sales
    and orders branches) run as concurrent Spark jobs. Every table is
    published atomically, so a rerun after a stop at any point starts over
    without cleanup and gives the same tables; versions a stopped run left
    unreferenced are dropped first. Rows of `hot_customers` (by default the
    customers with many rows) are spread over tasks in both joins.
    """
    catalog.ensure_database(spark, database)
    state_names = ops.state_table_names(states)
    catalog.drop_unreferenced_versions(spark, database)

    def publish(df: DataFrame, name: str):
        return lambda: catalog.publish_table(df, database, name, listener)

    run_together(
        publish(read_source(spark, source_dir, "sale_records"), "sales_bronze"),
        publish(read_source(spark, source_dir, "sales_orders"), "orders_bronze"),
        publish(read_customer_csv(spark, customer_csv_dir), "customers_bronze"),
    )

    customers = _stored(spark, database, "customers_bronze")
    run_together(
        lambda: catalog.publish_table(
            distinct_sales(customers, _stored(spark, database, "sales_bronze"), hot_customers),
            database,
            "customers_sales_silver",
            listener,
        ),
        lambda: catalog.publish_table(
            joined_orders(customers, _stored(spark, database, "orders_bronze"), hot_customers),
            database,
            "customers_orders_silver",
            listener,
        ),
    )

    def sales_branch() -> None:
        gold = ops.sales_gold(_stored(spark, database, "customers_sales_silver"))
        catalog.publish_table(gold, database, "customers_sales_gold", listener)

    def orders_branch() -> None:
        rows = ops.orders_in_states(_stored(spark, database, "customers_orders_silver"), list(state_names))
        catalog.publish_split(rows, database, "customers_orders_by_state", "state", state_names, listener)

    run_together(sales_branch, orders_branch)
    tables = list(REFRESH_TABLES) + [state_names[s] for s in state_names]
    return table_row_counts(spark, database, tables)


def source_checks(spark: SparkSession, source_dir: str, max_bad_percent: float = 5) -> DataFrame:
    """Per checked source column, how many values are missing or unreadable, and whether that is few enough."""
    readers = {
        "customer_drop": {"customer_id": read_integer, "units_purchased": read_double},
        "sale_records": {"customer_id": F.col, "order_date": read_date, "total_price": read_double},
        "sales_orders": {"customer_id": F.col, "order_datetime": read_integer, "number_of_line_items": read_integer},
    }

    def bad(reader: Callable[[str], Column], column: str) -> Column:
        value = reader(column)
        return value.isNull() | F.isnan(value) if reader is read_double else value.isNull()

    checks = []
    for table, columns in readers.items():
        counts = [F.struct(F.lit(c).alias("column_name"), F.count_if(bad(r, c)).alias("n_bad")) for c, r in columns.items()]
        one_row = read_source(spark, source_dir, table).agg(F.count(F.lit(1)).alias("n_rows"), F.array(*counts).alias("checks"))
        checks.append(one_row.select(F.lit(table).alias("table_name"), "n_rows", F.inline("checks")))
    return reduce(DataFrame.unionByName, checks).select(
        "table_name", "column_name", "n_rows", "n_bad", (F.col("n_bad") * 100 <= F.col("n_rows") * max_bad_percent).alias("passed")
    )


def gated_refresh(
    spark: SparkSession,
    source_dir: str,
    customer_csv_dir: str,
    database: str = RETAIL_DATABASE,
    max_bad_percent: float = 5,
    listener: Listener | None = None,
) -> DataFrame:
    """Rebuilds the retail tables only if every source check passes; returns the checks either way.

    When one fails no table is written or created.
    """
    checks = source_checks(spark, source_dir, max_bad_percent)
    found = checks.collect()
    if all(check["passed"] for check in found):
        refresh_retail(spark, source_dir, customer_csv_dir, database, listener=listener)
    return spark.createDataFrame(found, checks.schema)


def run_together(*steps: Callable[[], object]) -> list:
    """Runs independent steps as concurrent Spark jobs of one session.

    Every step runs to its end; the first failure is raised afterwards, so
    a failing step never leaves another half-way through a publish.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(steps))) as pool:
        futures = [pool.submit(step) for step in steps]
    results, failure = [], None
    for future in futures:
        error = future.exception()
        if error is not None and failure is None:
            failure = error
        results.append(None if error is not None else future.result())
    if failure is not None:
        raise failure
    return results


def table_row_counts(spark: SparkSession, database: str, tables: Sequence[str]) -> DataFrame:
    """Exact row count of each stored table, one row per table."""
    counts = [
        _stored(spark, database, t).agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(t).alias("table_name"), "n_rows"
        )
        for t in tables
    ]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def current_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per customer, from its current version in the drop."""
    return ops.current_customers(read_customers(spark, source_dir))


def gold_sales_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly gold sales and revenue per customer state."""
    hot = frequent_customers(read_source(spark, source_dir, "sale_records"))
    return ops.gold_sales_by_state(sales_gold_rows(spark, source_dir, hot), current_customers(spark, source_dir), hot)


def promotion_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many orders used each promotion code, and the quantity and discount given."""
    return ops.promotion_usage(read_source(spark, source_dir, "sales_orders"))


def products_bought_together(spark: SparkSession, source_dir: str, one_in: int = 10_000) -> DataFrame:
    """Pairs of products that customers often buy on one day."""
    return ops.products_bought_together(sales_gold_rows(spark, source_dir), one_in)
