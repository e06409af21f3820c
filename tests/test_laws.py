"""Properties the jobs must keep on the real tables (no reference SQL needed)."""

import os

from pyspark.sql import functions as F

from tillroll.functions import parse_json_strict
from tillroll.functions.parsing import read_date, read_double
from tillroll.operators import config as config_ops
from tillroll.operators import retail as ops
from tillroll.plans import config, retail
from tillroll.sources.tables import read_source


def test_duplicate_laws(spark, odd_dir):
    silver = retail.sales_silver_rows(spark, odd_dir)
    check = retail.sales_duplicate_check(spark, odd_dir).first()
    dups = retail.duplicate_sales_rows(spark, odd_dir)
    copies = dups.agg(F.coalesce(F.sum("n_copies"), F.lit(0))).first()[0]
    assert copies - dups.count() == check["n_rows"] - check["n_distinct"]
    deduped = silver.distinct()
    again = ops.duplicate_check(deduped).first()
    assert again["has_duplicates"] is False and again["n_rows"] == check["n_distinct"]
    assert deduped.distinct().count() == deduped.count()


def test_approx_counts_within_bounds(spark, small_dir):
    exact = retail.sales_duplicate_check(spark, small_dir).first()
    approx = retail.approx_duplicate_check(spark, small_dir).first()
    assert approx["n_rows"] == exact["n_rows"]
    assert abs(approx["approx_distinct"] - exact["n_distinct"]) <= 0.02 * exact["n_distinct"]
    silver = retail.orders_silver_rows(spark, small_dir)
    exact_states = {
        r["state"]: (r["n"], r["c"])
        for r in silver.groupBy("state").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("customer_id").alias("c")).collect()
    }
    for r in retail.approx_customers_by_state(spark, small_dir).collect():
        n, c = exact_states[r["state"]]
        assert r["n_orders"] == n
        assert abs(r["approx_customers"] - c) <= 0.05 * c


def test_rejects_and_gold_partition_deduplicated_silver(spark, odd_dir):
    deduped = retail.deduplicated_sales_rows(spark, odd_dir)
    gold = ops.sales_gold(deduped)
    rejects = ops.gold_rejects(deduped)
    assert gold.count() + rejects.count() == deduped.count()


def test_orphans_complete_the_join(spark, odd_dir):
    sales = spark.read.parquet(f"{odd_dir}/sale_records.parquet")
    customers = retail.read_customers(spark, odd_dir)
    orphans = ops.orphans(sales, customers)
    matched = ops.customer_keys(customers, ()).select(F.col("__customer_key").alias("k")).distinct()
    kept = sales.join(matched, sales["customer_id"] == matched["k"], "left_semi")
    assert orphans.count() + kept.count() == sales.count()


def test_drift_summary_sums_to_declared(spark, odd_dir):
    declared = spark.read.parquet(f"{odd_dir}/config_desired.parquet").count()
    total = config.drift_summary(spark, odd_dir).agg(F.sum("n_resources")).first()[0]
    assert total == declared


def test_reconcile_brings_everything_in_sync(spark, odd_dir):
    desired = spark.read.parquet(f"{odd_dir}/config_desired.parquet")
    current = config_ops.latest_actual(spark.read.parquet(f"{odd_dir}/config_actual.parquet"))
    report = config_ops.drift(desired, current)
    result = config_ops.reconcile(report, current)
    assert report.count() == desired.count()
    valid = desired.where(
        parse_json_strict("properties").isNotNull()
        & (F.col("policy").isNull() | parse_json_strict("policy").isNotNull())
    )
    after = config_ops.drift_report(valid, result.withColumn("arn", F.lit(None).cast("string")))
    assert after.where(F.col("status") != "in_sync").count() == 0
    again = result.withColumn("arn", F.lit(None).cast("string"))
    second = config_ops.reconcile(config_ops.drift(desired, again), again)
    changed_again = second.where("changed")
    invalid_keys = desired.subtract(valid).count()
    assert changed_again.count() <= invalid_keys


def test_change_log_is_order_independent(spark, odd_dir):
    current = config_ops.latest_actual(spark.read.parquet(f"{odd_dir}/config_actual.parquet"))
    changes = spark.read.parquet(f"{odd_dir}/config_changes.parquet")
    once = config_ops.apply_changes(current, changes)
    twice = config_ops.apply_changes(current, changes.unionByName(changes))
    shuffled = config_ops.apply_changes(current, changes.orderBy(F.rand(7)))
    rows = sorted(map(tuple, once.collect()), key=str)
    assert rows == sorted(map(tuple, twice.collect()), key=str) == sorted(map(tuple, shuffled.collect()), key=str)


def test_group_members_are_sorted_and_counted(spark, odd_dir):
    import json

    for r in config.group_member_lists(spark, odd_dir).collect():
        ids = [m["value"] for m in json.loads(r["members"])]
        assert ids == sorted(set(ids)) and len(ids) == r["n_members"]
        assert " " not in r["members"]


def test_state_tables_are_stored_once_per_state(spark, small_dir):
    union = retail.orders_by_state(spark, small_dir, database="laws_retail")
    names = ops.state_table_names(ops.DEFAULT_STATES)
    for state, table in names.items():
        stored = spark.table(f"laws_retail.{table}")
        assert stored.where(F.col("state") != state).count() == 0
    assert union.count() == ops.orders_in_states(retail.orders_silver_rows(spark, small_dir)).count()


def test_combined_gold_has_one_row_per_customer(spark, small_dir):
    combined = retail.retail_gold_combined(spark, small_dir, database="laws_retail")
    assert combined.count() == combined.select("customer_id").distinct().count()
    source = read_source(spark, small_dir, "sales_orders").select("customer_id", "order_number").distinct()
    orders = {r[0]: r[1] for r in source.groupBy("customer_id").count().collect()}
    found = combined.where("n_orders > 0").collect()
    assert found and all(r.n_orders == orders[r.customer_id] for r in found)


def test_combined_gold_counts_a_sale_once_per_customer_with_two_versions(spark, small_dir):
    combined = retail.retail_gold_combined(spark, small_dir, database="laws_retail")
    price = read_double("total_price")
    sales = (
        read_source(spark, small_dir, "sale_records")
        .select("customer_id", "product_name", read_date("order_date").alias("day"), price.alias("price"))
        .where("day IS NOT NULL AND price IS NOT NULL AND NOT isnan(price)")
        .distinct()
        .groupBy("customer_id")
        .agg(F.sum("price").alias("revenue"), F.count("*").alias("n"))
    )
    versions = retail.repeated_customer_ids(spark, small_dir).select("customer_id")
    rows = combined.join(versions, "customer_id").where("n_sales > 0").join(sales, "customer_id").collect()
    assert rows
    for r in rows:
        assert r.n_sales == r.n and abs(r.sales_revenue - r.revenue) < 0.01


def test_state_with_a_space_gets_an_underscored_table(spark, small_dir):
    folder = os.path.join(os.path.dirname(small_dir), "sf0.1")
    union = retail.orders_by_state(spark, folder, database="laws_spaces", states=["New York", "CA"])
    table = spark.table("laws_spaces.customers_orders_new_york_silver")
    assert table.where(F.col("state") != "New York").count() == 0
    expected = retail.orders_silver_rows(spark, folder).where(F.col("state") == "New York").count()
    assert expected > 0 and table.count() == expected
    assert union.count() == expected + spark.table("laws_spaces.customers_orders_ca_silver").count()


def test_workspace_urls_take_prefix_and_suffix(spark, small_dir):
    rows = config.workspace_urls(spark, small_dir, prefix="http://", suffix=".internal").collect()
    assert rows
    for r in rows:
        if r["deployment_name"] is None:
            assert r["workspace_url"] is None
        else:
            assert r["workspace_url"] == f"http://{r['deployment_name']}.internal"
