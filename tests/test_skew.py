import pytest
from pyspark.sql import functions as F

from tillroll.operators import retail as ops
from tillroll.operators import skew
from tillroll.operators.skew import balanced_join, counted_join
from tillroll.plans import retail


@pytest.fixture()
def sides(spark):
    # One key holds a third of the large side; NULL keys on both sides; repeated rows.
    big = [(1, f"p{i % 7}") for i in range(300)] + [(k, f"q{k}") for k in range(2, 600)] + [(None, "n"), (None, "n")]
    big += [(1, "p0")] * 5
    small = [(1, "one"), (1, "uno"), (3, "three"), (None, "none"), (700, "unused")]
    large = spark.createDataFrame(big, "lk bigint, lv string")
    other = spark.createDataFrame(small, "sk bigint, sv string")
    return large, other


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("salts", [1, 4, 16])
def test_split_join_equals_plain_join(sides, how, salts):
    large, other = sides
    plain = large.join(other, F.col("lk") == F.col("sk"), how)
    split = balanced_join(large, other, "lk", "sk", how, hot_keys=[1, 3], salts=salts)
    assert sorted(map(tuple, split.collect()), key=str) == sorted(map(tuple, plain.collect()), key=str)


def test_building_the_join_starts_no_job(spark, sides):
    large, other = sides
    spark.sparkContext.setJobGroup("join building", "")
    balanced_join(large, other, "lk", "sk", "inner", hot_keys=[1])
    balanced_join(large, other, "lk", "sk", "inner")
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("join building")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


@pytest.fixture()
def sorted_joins(spark):
    """Joins as large tables get them, in as many tasks as there are shuffle partitions."""
    names = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in names}
    for name, value in names.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def customer_drop(spark, n):
    columns = ["customer_name", "state", "city", "loyalty_segment", "units_purchased"]
    return spark.range(1, n + 1).select(F.col("id").cast("string").alias("customer_id"), *[F.lit("1").alias(c) for c in columns])


def test_silver_joins_spread_a_frequent_customer_over_tasks(spark, sorted_joins):
    # Customer 1 has nine tenths of all rows.
    number = F.when(F.col("id") % 10 == 0, F.col("id") % 100 + 2).otherwise(1).alias("customer_id")
    values = ["product_name", "order_date", "total_price", "order_number", "order_datetime", "number_of_line_items", "promo_info"]
    facts = spark.range(4000).select(number, *[F.col("id").cast("string").alias(v) for v in values])
    for join in (retail.joined_sales, retail.joined_orders):
        joined = join(customer_drop(spark, 200), facts)
        in_tasks = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(in_tasks) == 4000
        assert max(in_tasks) < 2000


def test_sales_by_state_spread_a_frequent_customer_over_tasks(spark, sorted_joins, monkeypatch):
    # Made-up sales: 2,000 of one customer in one month, and one of an unknown customer.
    rows = [(1, f"p{i}", 2.0) for i in range(2000)] + [(7, "p", 3.0)]
    gold = spark.createDataFrame(rows, "customer_id bigint, product_name string, total_price double").withColumns(
        {"order_date": F.lit("2020-05-01").cast("date"), "order_year": F.lit(2020), "order_month": F.lit("05")}
    )
    joins = []

    def joined(*args):
        joins.append(balanced_join(*args))
        return joins[-1]

    monkeypatch.setattr(ops, "balanced_join", joined)
    result = ops.gold_sales_by_state(gold, spark.createDataFrame([(1, "CA")], "customer_id bigint, state string"), [1])
    assert sorted(map(tuple, result.collect()), key=str) == [(2020, "05", "CA", 2000, 4000.0), (2020, "05", None, 1, 3.0)]
    in_tasks = [r["count"] for r in joins[0].groupBy(F.spark_partition_id()).count().collect()]
    assert sum(in_tasks) == 2001 and max(in_tasks) < 1000


@pytest.mark.parametrize("hot", [(), (1, 3)])
@pytest.mark.parametrize("tasks", [1, 7])
def test_counted_join_gives_each_row_of_the_plain_join_once(sides, hot, tasks):
    large, other = sides
    plain = large.join(other.union(other), F.col("lk") == F.col("sk")).drop("sk")
    expected = plain.groupBy(*plain.columns).count().collect()
    found = counted_join(large, other.union(other), "lk", "sk", hot, tasks)
    assert found.columns == ["lk", "lv", "sv", "n_copies"]
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, expected))


@pytest.fixture()
def few_rows_per_task(spark, monkeypatch):
    """Adaptive execution, which would merge these small partitions into one."""
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 500)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def most_in_a_task(df):
    return max(r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect())


def made_up_tables(spark, folder, n_sales):
    """Sales and orders of 400 customers; every tenth row is customer 1's."""
    number = F.when(F.col("id") % 10 == 0, 1).otherwise(F.col("id") % 400 + 1).cast("long").alias("customer_id")
    ids = spark.range(n_sales)
    day = F.date_add(F.lit("2020-01-01").cast("date"), (F.col("id") % 60).cast("int")).cast("string").alias("order_date")
    ids.select(
        number, F.col("id").cast("string").alias("product_name"), day, F.lit("2.5").alias("total_price"), F.current_timestamp().alias("loaded_at")
    ).write.parquet(f"{folder}/sale_records.parquet")
    customers = customer_drop(spark, 400).withColumns({c: F.lit("") for c in ("postcode", "street", "valid_from", "valid_to")})
    customers.write.parquet(f"{folder}/customer_drop.parquet")


def test_rows_of_a_task_do_not_grow_with_the_sales(spark, few_rows_per_task, tmp_dir):
    for n_sales in (4_000, 16_000):
        folder = f"{tmp_dir}/{n_sales}"
        made_up_tables(spark, folder, n_sales)
        rows = retail.deduplicated_sales_rows(spark, folder)
        assert rows.count() == n_sales
        assert most_in_a_task(rows) < 1_500
