"""Physical-plan properties the jobs must keep as data grows."""

import re

import pytest

from tillroll.operators import config as config_ops
from tillroll.operators import retail as ops
from tillroll.plans import config, retail
from tillroll.sources.tables import read_customers, read_source


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def lazy_jobs(spark, folder):
    current = config_ops.latest_actual(read_source(spark, folder, "config_actual"))
    return {
        "gold": ops.sales_gold(retail.deduplicated_sales_rows(spark, folder)),
        "rejects": ops.gold_rejects(retail.deduplicated_sales_rows(spark, folder)),
        "states": ops.orders_in_states(retail.orders_silver_rows(spark, folder, ops.DEFAULT_STATES)),
        "summary": ops.state_summary(ops.orders_in_states(retail.orders_silver_rows(spark, folder)), ops.DEFAULT_STATES),
        "orphans": ops.orphans(read_source(spark, folder, "sale_records"), read_customers(spark, folder)),
        "duplicates": retail.duplicate_sales_rows(spark, folder),
        "repeated": retail.repeated_customer_ids(spark, folder),
        "drift": config.drift_report(spark, folder),
        "changes": config_ops.apply_changes(current, read_source(spark, folder, "config_changes")),
        "members": config.group_member_lists(spark, folder),
        "permissions": config.permission_assignments_for_group(spark, folder),
    }


def test_no_cross_products(spark, small_dir):
    for name, df in lazy_jobs(spark, small_dir).items():
        plan = plan_of(df)
        assert "CartesianProduct" not in plan, name
        assert "BroadcastNestedLoopJoin" not in plan, name


def test_state_filter_reaches_the_scan(spark, small_dir):
    plan = plan_of(ops.orders_in_states(retail.orders_silver_rows(spark, small_dir, ["CA", "NY"])))
    assert re.search(r"PushedFilters: \[[^\]]*In\(state, \[CA,NY\]", plan)


def test_scans_read_only_used_columns(spark, small_dir):
    plan = plan_of(retail.sales_silver_rows(spark, small_dir))
    sales_schema = re.findall(r"ReadSchema: (struct<customer_id:bigint[^\n]*)", plan)
    assert sales_schema and all("loaded_at" not in s and "product_category" not in s for s in sales_schema)


@pytest.mark.parametrize("hot", [(), (1, 2)])
def test_salted_join_reads_the_large_side_once(spark, small_dir, hot):
    df = ops.customer_sales(read_customers(spark, small_dir), read_source(spark, small_dir, "sale_records"), hot)
    plan = plan_of(df)
    assert len(re.findall(r"FileScan parquet [^\n]*sale_records", plan)) == 1


def test_per_state_split_needs_no_shuffle(spark, small_dir):
    plan = plan_of(ops.orders_in_states(retail.orders_silver_rows(spark, small_dir, ops.DEFAULT_STATES)))
    assert "Exchange hashpartitioning" not in plan


def test_duplicate_check_shuffles_once(spark, small_dir):
    plan = plan_of(retail.sales_duplicate_check(spark, small_dir))
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1
    assert "HashAggregate" in plan


def test_gold_conditions_are_checked_before_the_join(spark, small_dir):
    gold = ops.sales_gold(retail.sales_silver_rows(spark, small_dir))
    above, below = gold._jdf.queryExecution().optimizedPlan().toString().split("Join Inner")
    sales, customers = below.split("sale_records" if "sale_records" in below else "loaded_at", 1)
    assert "Filter" not in above
    assert "isnan" in sales and "isnan" in customers


def test_drift_report_parses_each_json_column_once(spark, small_dir):
    plan = config.drift_report(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parse_json(") + plan.count("parseJson") <= 4
