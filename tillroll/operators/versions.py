"""Customer versions: which one was valid when, and how a new drop changes the stored history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.parsing import read_date, read_double, read_integer
from tillroll.operators.skew import balanced_join

# In the order that decides between versions with one valid_from.
VERSION_VALUES = ("customer_name", "state", "city", "postcode", "street", "loyalty_segment", "units_purchased")

SALE_KEY = ("customer_id", "product_name", "order_date", "total_price")


def dated_versions(customers: DataFrame) -> DataFrame:
    """Drop rows with a readable id, and the dates `since` (included) and `until` (excluded) that they are valid between.

    NULL leaves a side open. The id comes back as `version_of`.
    """
    return customers.select(
        read_integer("customer_id").alias("version_of"),
        "valid_from",
        *VERSION_VALUES,
        read_date("valid_from").alias("since"),
        read_date("valid_to").alias("until"),
    ).where("version_of IS NOT NULL")


def version_timeline(versions: DataFrame) -> DataFrame:
    """The versions of each customer cut into periods that don't overlap, each with the version that counts in it.

    Where several are valid the one with the greatest valid_from text counts,
    then the one with the greatest other values. The distinct versions of one
    customer come together in one row, its sales never do.
    """
    version = F.struct("valid_from", *VERSION_VALUES, "since", "until")
    grouped = versions.groupBy("version_of").agg(F.collect_set(version).alias("versions"))
    starts = F.transform("versions", lambda v: v["since"])
    ends = F.transform("versions", lambda v: v["until"])
    # NULL comes first and stands for the time before all dates.
    edges = F.array_sort(F.array_distinct(F.concat(F.array(F.lit(None).cast("date")), starts, ends)), _nulls_first)

    def period(edge: Column, place: Column) -> Column:
        def is_valid(v: Column) -> Column:
            has_begun = v["since"].isNull() | F.coalesce(v["since"] <= edge, F.lit(False))
            return has_begun & (v["until"].isNull() | F.coalesce(v["until"] > edge, edge.isNull()))

        chosen = F.array_max(F.filter("versions", is_valid))
        return F.struct(edge.alias("from_day"), F.get("edges", place + 1).alias("to_day"), chosen.alias("version"))

    return (
        grouped.withColumn("edges", edges)
        .select("version_of", F.inline(F.transform("edges", period)))
        .where("version IS NOT NULL")
        .select("version_of", "from_day", "to_day", "version.valid_from", *[f"version.{c}" for c in VERSION_VALUES])
    )


def _nulls_first(a: Column, b: Column) -> Column:
    before = (a.isNull() & b.isNotNull()) | F.coalesce(a < b, F.lit(False))
    return F.when(a.eqNullSafe(b), 0).when(before, -1).otherwise(1)


def readable_sales(sales: DataFrame) -> DataFrame:
    """Distinct sales with their date and price read; those without id, date or price are left out."""
    read = sales.select("customer_id", "product_name", read_date("order_date").alias("order_date"), read_double("total_price").alias("total_price"))
    return read.where("customer_id IS NOT NULL AND order_date IS NOT NULL AND total_price IS NOT NULL AND NOT isnan(total_price)").distinct()


def sales_as_of(sales: DataFrame, versions: DataFrame, hot_customers: Sequence[int] = ()) -> DataFrame:
    """Each sale of `readable_sales` with the customer version that was valid on its date; sales without one are left out.

    A sale meets one period of its customer's timeline, so nothing is
    multiplied and no step follows the join: adaptive execution may split a
    customer with many sales, and `hot_customers` are spread by name.
    """
    timeline = version_timeline(versions)
    joined = balanced_join(sales, timeline, "customer_id", "version_of", hot_keys=hot_customers)
    has_begun = F.col("from_day").isNull() | (F.col("order_date") >= F.col("from_day"))
    is_valid = has_begun & (F.col("to_day").isNull() | (F.col("order_date") < F.col("to_day")))
    return joined.where(is_valid).select(
        *SALE_KEY, "customer_name", "state", "loyalty_segment", "units_purchased", "valid_from"
    )


def merged_history(history: DataFrame, drop: DataFrame) -> DataFrame:
    """The stored customer history after a new drop.

    Both have one row per customer version with customer_id, the values,
    valid_from and valid_to; the drop one row per customer, all open. A
    customer not stored yet is added. A stored one whose open version is older
    than the drop's and differs in any value gets the drop's, and the old
    version ends when the new one begins. All else stays.
    """
    columns = ["customer_id", *VERSION_VALUES, "valid_from", "valid_to"]
    is_open = F.col("valid_to").isNull()
    new = drop.select(F.struct(*columns[:-1], F.lit(None).cast("string").alias("valid_to")).alias("new"))
    old = history.where(is_open).select(F.struct(*columns).alias("old"))
    met = old.join(new, F.col("old.customer_id") == F.col("new.customer_id"), "full")
    differs = ~F.struct(*[f"old.{c}" for c in VERSION_VALUES]).eqNullSafe(F.struct(*[f"new.{c}" for c in VERSION_VALUES]))
    later = F.coalesce(F.col("new.valid_from") > F.col("old.valid_from"), F.col("new.valid_from").isNotNull() & F.col("old.valid_from").isNull())
    replaces = F.coalesce(F.col("new").isNotNull() & F.col("old").isNotNull() & differs & later, F.lit(False))
    ended = F.col("old").withField("valid_to", F.col("new.valid_from"))
    rows = F.when(replaces, F.array(ended, "new")).otherwise(F.array(F.coalesce("old", "new")))
    return history.where(~is_open).select(*columns).unionByName(met.select(F.inline(rows)))
