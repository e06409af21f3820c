"""The retail transformations: silver joins, duplicate checks, gold and per-state orders.

All functions take and return DataFrames and stay lazy; the jobs in
`tillroll.plans` decide what is written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.parsing import (
    epoch_seconds_to_date,
    large_order_flag,
    month_label,
    price_per_unit,
    read_date,
    read_double,
    read_integer,
    tidy_name,
)
from tillroll.operators.skew import balanced_join, counted_join
from tillroll.sources.catalog import PublishError, check_identifier

SALES_SILVER_COLUMNS = (
    "customer_id",
    "customer_name",
    "loyalty_segment",
    "units_purchased",
    "product_name",
    "order_date",
    "total_price",
)

ORDERS_SILVER_COLUMNS = (
    "customer_id",
    "customer_name",
    "state",
    "city",
    "order_number",
    "order_datetime",
    "number_of_line_items",
    "promo_info",
)

GOLD_COLUMNS = (
    "customer_id",
    "customer_name",
    "loyalty_segment",
    "units_purchased",
    "product_name",
    "order_date",
    "total_price",
    "order_year",
    "order_month",
    "avg_price_per_unit",
)

DEFAULT_STATES = ("CA", "NY", "TX", "FL")

_KEY = "__customer_key"


def customer_keys(customers: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Customer rows with their id read as an integer; rows that cannot join are dropped."""
    renamed = customers.select(
        read_integer(F.col("customer_id")).alias(_KEY),
        *[F.col(c).alias(f"c__{c}") for c in columns],
    )
    return renamed.where(F.col(_KEY).isNotNull())


def _join_sides(
    facts: DataFrame, customers: DataFrame, customer_columns: Sequence[str], fact_columns: Sequence[str]
) -> tuple[DataFrame, DataFrame, str, str]:
    """Facts and keyed customers with distinct column names, and their keys."""
    left = facts.select(*[F.col(c).alias(f"f__{c}") for c in fact_columns])
    return left, customer_keys(customers, customer_columns), "f__customer_id", _KEY


def _silver_columns(customer_columns: Sequence[str], fact_columns: Sequence[str]) -> list[Column]:
    return [F.col(f"c__{c}").alias(c) for c in customer_columns] + [F.col(f"f__{c}").alias(c) for c in fact_columns[1:]]


# The columns silver takes from the customers and from the facts.
_SALES_SIDES = (
    ("customer_id", "customer_name", "loyalty_segment", "units_purchased"),
    ("customer_id", "product_name", "order_date", "total_price"),
)
_ORDERS_SIDES = (
    ("customer_id", "customer_name", "state", "city"),
    ("customer_id", "order_number", "order_datetime", "number_of_line_items", "promo_info"),
)


def customer_sales(
    customers: DataFrame,
    sales: DataFrame,
    hot_keys: Sequence = (),
    tasks: int = 1,
) -> DataFrame:
    """Sales silver: every sale with its customer's name, loyalty segment and units.

    Inner join on the customer's id read as an integer; repeated customer
    versions and repeated sales multiply. Values stay raw.
    """
    joined = balanced_join(*_join_sides(sales, customers, *_SALES_SIDES), "inner", hot_keys, tasks=tasks)
    return joined.select(*_silver_columns(*_SALES_SIDES))


def customer_orders(
    customers: DataFrame,
    orders: DataFrame,
    hot_keys: Sequence = (),
    tasks: int = 1,
) -> DataFrame:
    """Orders silver: every order with its customer's name, state and city (inner join)."""
    joined = balanced_join(*_join_sides(orders, customers, *_ORDERS_SIDES), "inner", hot_keys, tasks=tasks)
    return joined.select(*_silver_columns(*_ORDERS_SIDES))


def counted_customer_sales(customers: DataFrame, sales: DataFrame, hot_keys: Sequence = (), tasks: int = 1) -> DataFrame:
    """Each different row of `customer_sales` once, with n_copies; joined and counted in `tasks` tasks."""
    counted = counted_join(*_join_sides(sales, customers, *_SALES_SIDES), hot_keys, tasks)
    return counted.select(*_silver_columns(*_SALES_SIDES), "n_copies")


def counted_customer_orders(customers: DataFrame, orders: DataFrame, hot_keys: Sequence = (), tasks: int = 1) -> DataFrame:
    """Each different row of `customer_orders` once, with n_copies; joined and counted in `tasks` tasks."""
    counted = counted_join(*_join_sides(orders, customers, *_ORDERS_SIDES), hot_keys, tasks)
    return counted.select(*_silver_columns(*_ORDERS_SIDES), "n_copies")


def orphans(
    facts: DataFrame,
    customers: DataFrame,
    hot_keys: Sequence = (),
) -> DataFrame:
    """Fact rows whose customer_id is NULL or matches no customer (left anti join)."""
    cols = facts.columns
    left = facts.select(*[F.col(c).alias(f"f__{c}") for c in cols])
    right = customer_keys(customers, ())
    kept = balanced_join(left, right, "f__customer_id", _KEY, "left_anti", hot_keys)
    return kept.select(*[F.col(f"f__{c}").alias(c) for c in cols])


def counted_rows(df: DataFrame) -> DataFrame:
    """Each different whole row once (NULL equal to NULL), with n_copies."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n_copies"))


def duplicate_check(df: DataFrame) -> DataFrame:
    """One row: n_rows, n_distinct (whole rows, NULL equal to NULL) and has_duplicates.

    Groups on every column with map-side partial aggregation, so repeated
    rows collapse before the shuffle, and reads the input once.
    """
    return duplicate_totals(counted_rows(df))


def duplicate_totals(counted: DataFrame) -> DataFrame:
    """The one row of `duplicate_check`, from rows that are counted already."""
    return counted.agg(
        F.coalesce(F.sum("n_copies"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
    ).withColumn("has_duplicates", F.col("n_rows") > F.col("n_distinct"))


def duplicated_rows(df: DataFrame) -> DataFrame:
    """Each whole row that occurs more than once, with n_copies."""
    return counted_rows(df).where(F.col("n_copies") > 1)


def approx_distinct_rows(df: DataFrame, rsd: float = 0.005) -> DataFrame:
    """One row: the exact row count and a HyperLogLog estimate of distinct whole rows."""
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct(F.struct(*df.columns), rsd).cast("double").alias("approx_distinct"),
    )


def _gold_readings(silver: DataFrame) -> dict:
    return {
        "customer_id": read_integer(F.col("customer_id")),
        "units_purchased": read_double(F.col("units_purchased")),
        "total_price": read_double(F.col("total_price")),
        "order_date": read_date(F.col("order_date")),
    }


def sales_gold(silver: DataFrame) -> DataFrame:
    """Cleans sales silver into gold without a shuffle.

    Strips column names, tidies the customer name, reads id, units, price
    and date, drops rows where any of those is NULL or NaN, then adds order
    year, two-digit month and price per unit.
    """
    df = silver.toDF(*[c.strip() for c in silver.columns])
    df = df.withColumns({"customer_name": tidy_name(F.col("customer_name")), **_gold_readings(df)})
    # One condition per column, so each moves below the join to the side it reads.
    for name in ("customer_id", "units_purchased", "total_price", "order_date"):
        df = df.where(F.col(name).isNotNull())
    for name in ("units_purchased", "total_price"):
        df = df.where(~F.isnan(name))
    df = df.withColumns(
        {
            "order_year": F.year("order_date"),
            "order_month": month_label("order_date"),
            "avg_price_per_unit": price_per_unit("total_price", "units_purchased"),
        }
    )
    return df.select(*GOLD_COLUMNS)


def _missing_readings(silver: DataFrame) -> dict:
    """Per column gold needs, whether its raw value reads as NULL or NaN."""
    readings = _gold_readings(silver)
    missing = {c: readings[c].isNull() for c in readings}
    for c in ("units_purchased", "total_price"):
        missing[c] = missing[c] | F.isnan(readings[c])
    return missing


def complete_sales(silver: DataFrame) -> DataFrame:
    """The raw silver rows that gold keeps."""
    for missing in _missing_readings(silver).values():
        silver = silver.where(~missing)
    return silver


def gold_rejects(silver: DataFrame) -> DataFrame:
    """Silver rows gold drops, raw, with the failing columns listed in `reasons`."""
    missing = _missing_readings(silver)
    order = ("customer_id", "units_purchased", "total_price", "order_date")
    reasons = F.filter(F.array(*[F.when(missing[c], F.lit(c)) for c in order]), lambda r: r.isNotNull())
    return silver.withColumn("reasons", reasons).where(F.size("reasons") > 0)


def with_order_fields(orders_silver: DataFrame) -> DataFrame:
    """Adds the UTC order date and the large-order flag to orders silver rows."""
    return orders_silver.withColumns(
        {
            "order_date": epoch_seconds_to_date(read_integer(F.col("order_datetime"))),
            "is_large_order": large_order_flag(F.col("number_of_line_items")),
        }
    )


def state_orders(orders_silver: DataFrame, state: str = "CA") -> DataFrame:
    """Orders of one state (exact, case-sensitive match) with date and large-order flag."""
    return with_order_fields(orders_silver.where(F.col("state") == F.lit(state)))


def orders_in_states(orders_silver: DataFrame, states: Sequence[str] = DEFAULT_STATES) -> DataFrame:
    """The union of `state_orders` over `states`, computed in one pass."""
    return with_order_fields(orders_silver.where(F.col("state").isin(list(states))))


def unrouted_orders(orders_silver: DataFrame, states: Sequence[str] = DEFAULT_STATES) -> DataFrame:
    """Silver orders no per-state table receives, counted by raw state value."""
    routed = F.col("state").isin(list(states))
    return (
        orders_silver.where(F.coalesce(~routed, F.lit(True)))
        .groupBy("state")
        .agg(F.count(F.lit(1)).alias("n_orders"))
    )


def state_summary(state_rows: DataFrame, states: Sequence[str] = DEFAULT_STATES) -> DataFrame:
    """One row per requested state: orders, large orders, customers and date range."""
    spark = state_rows.sparkSession
    stats = state_rows.groupBy("state").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.count(F.when(F.col("is_large_order"), F.lit(1))).alias("n_large_orders"),
        F.count_distinct("customer_id").alias("n_customers"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    wanted = spark.createDataFrame([(s,) for s in dict.fromkeys(states)], "state string")
    joined = wanted.join(stats, "state", "left")
    return joined.select(
        "state",
        F.coalesce("n_orders", F.lit(0)).cast("bigint").alias("n_orders"),
        F.coalesce("n_large_orders", F.lit(0)).cast("bigint").alias("n_large_orders"),
        F.coalesce("n_customers", F.lit(0)).cast("bigint").alias("n_customers"),
        "first_order_date",
        "last_order_date",
    )


def approx_customers_by_state(orders_silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per raw state: exact order count and an estimate of distinct customers."""
    return orders_silver.groupBy("state").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers"),
    )


def monthly_sales_by_segment(gold: DataFrame) -> DataFrame:
    """Gold rows and revenue per (year, month, raw loyalty segment)."""
    return gold.groupBy("order_year", "order_month", "loyalty_segment").agg(
        F.count(F.lit(1)).alias("n_sales"),
        F.sum("total_price").alias("revenue"),
    )


def state_table_name(state: str, template: str = "customers_orders_{}_silver") -> str:
    """Table name of a state: lower case, spaces as underscores."""
    return template.format(state.lower().replace(" ", "_"))


def state_table_names(states: Sequence[str], template: str = "customers_orders_{}_silver") -> dict[str, str]:
    """Table name per requested state; raises before anything is written on
    an invalid name or when two states map to the same table."""
    names: dict[str, str] = {}
    seen: dict[str, str] = {}
    for state in dict.fromkeys(states):
        name = check_identifier(state_table_name(state, template))
        if name in seen:
            raise PublishError(f"states {seen[name]!r} and {state!r} both map to table {name!r}")
        seen[name] = state
        names[state] = name
    return names


def current_customers(customers: DataFrame) -> DataFrame:
    """One row per customer id: the latest of its versions that have not ended, with its raw values.

    Ties are decided by the greatest values of the other columns.
    """
    rest = ["customer_name", "state", "city", "postcode", "street", "loyalty_segment", "units_purchased"]
    keyed = customers.where(F.col("valid_to").isNull()).withColumn("customer_id", read_integer("customer_id"))
    chosen = F.max(F.struct("valid_from", *rest)).alias("chosen")
    return (
        keyed.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(chosen)
        .select("customer_id", *[f"chosen.{c}" for c in rest], "chosen.valid_from")
    )


def gold_sales_by_state(gold: DataFrame, current: DataFrame, hot_keys: Sequence = ()) -> DataFrame:
    """Monthly sales and revenue per raw state of the current customer; each sale counts once."""
    sales = gold.select("customer_id", "product_name", "order_date", "total_price", "order_year", "order_month").distinct()
    states = current.select(F.col("customer_id").alias(_KEY), "state")
    return (
        balanced_join(sales, states, "customer_id", _KEY, "left", hot_keys)
        .groupBy("order_year", "order_month", "state")
        .agg(F.count(F.lit(1)).alias("n_sales"), F.sum("total_price").alias("revenue"))
    )


def promotion_usage(orders: DataFrame) -> DataFrame:
    """Per promotion code, its orders, large orders, total quantity and mean discount; copies of an order count once."""
    used = orders.where(F.size("promo_info") > 0).dropDuplicates(["order_number"])
    entries = used.select("order_number", large_order_flag("number_of_line_items").alias("large"), F.inline("promo_info"))
    per_order = entries.groupBy("promo_code", "order_number", "large").agg(
        F.sum("promo_qty").alias("qty"), F.sum("promo_disc").alias("disc"), F.count("promo_disc").alias("n_disc")
    )
    return per_order.groupBy("promo_code").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.count_if("large").alias("n_large_orders"),
        F.sum("qty").alias("total_qty"),
        F.try_divide(F.sum("disc"), F.sum("n_disc")).alias("avg_disc"),
    )


def largest_baskets(sizes: list[tuple[int, int]], most: float) -> tuple[int, int]:
    """Of (size, number of baskets) pairs, the size above which at most `most` baskets lie, and how many do."""
    n_larger = 0
    for size, n in sorted(sizes, reverse=True):
        if n_larger + n > most:
            return size, n_larger
        n_larger += n
    return 0, n_larger


def products_bought_together(gold: DataFrame, one_in: int = 10_000) -> DataFrame:
    """Pairs of products that at least one in `one_in` baskets holds, with how much more often than chance (lift).

    A basket is what a customer paid for on one day; refunds and sales without
    a product name don't count. Products that are too rare themselves can't be
    in such a pair and leave before pairs are formed.

    The pairs of a basket grow with the square of its size. So the largest
    baskets, half as many as a pair needs, are left out at first: a pair that
    is frequent enough must be in as many of the others. Only such pairs are
    then looked up in the largest ones.
    """
    basket = ["customer_id", "order_date"]
    bought = gold.where("total_price > 0 AND product_name IS NOT NULL").select(*basket, "product_name").distinct()
    sizes = bought.groupBy(*basket).agg(F.count("*").alias("size")).groupBy("size").agg(F.count("*").alias("n")).collect()
    n_all = sum(r.n for r in sizes)
    limit, n_large = largest_baskets([(r.size, r.n) for r in sizes], n_all / one_in / 2)

    often = F.col("n_baskets") * one_in >= n_all
    # Few by nature: all of them together are in a basket `one_in` times at most for each product it holds.
    products = F.broadcast(bought.groupBy("product_name").agg(F.count("*").alias("n_baskets")).where(often))
    held = bought.join(products, "product_name", "left_semi")
    baskets = held.groupBy(*basket).agg(F.sort_array(F.collect_list("product_name")).alias("names"))
    firsts = baskets.where(F.size("names") <= limit).select("names", F.posexplode("names").alias("place", "product_a"))
    pairs = firsts.select("product_a", F.explode(F.slice("names", F.col("place") + 2, F.lit(limit))).alias("product_b"))
    pair = ["product_a", "product_b"]
    found = pairs.groupBy(*pair).agg(F.count("*").alias("n_small")).where((F.col("n_small") + n_large) * one_in >= n_all)

    large = baskets.where(F.size("names") > limit).select(*basket, F.explode("names").alias("product_a"))
    both = large.join(found.select(*pair), "product_a").join(large.withColumnRenamed("product_a", "product_b"), [*basket, "product_b"])
    in_large = both.groupBy(*pair).agg(F.count("*").alias("n_in_large"))
    total = (F.col("n_small") + F.coalesce("n_in_large", F.lit(0))).alias("n_baskets")
    counted = found.join(in_large, pair, "left").select(*pair, total).where(often)
    for x in "ab":
        counted = counted.join(products.select(F.col("product_name").alias(f"product_{x}"), F.col("n_baskets").alias(f"n_{x}")), f"product_{x}")
    lift = F.col("n_baskets") * F.lit(float(n_all)) / F.col("n_a") / F.col("n_b")
    return counted.select(*pair, "n_baskets", lift.alias("lift"))
