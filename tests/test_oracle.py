"""Each job against its reference SQL run in DuckDB over the same tables."""

import datetime
import math

import duckdb
import pytest

from tillroll.plans import config, config_sql, retail, retail_sql

TABLES = (
    "customer_drop",
    "sale_records",
    "sales_orders",
    "config_desired",
    "config_actual",
    "config_changes",
    "account_users",
    "group_requests",
)

PAIRS = [
    (retail.customer_sales_silver, retail_sql.CUSTOMER_SALES_SILVER_SQL),
    (retail.customer_orders_silver, retail_sql.CUSTOMER_ORDERS_SILVER_SQL),
    (retail.sales_duplicate_check, retail_sql.SALES_DUPLICATE_CHECK_SQL),
    (retail.dedupe_sales_silver, retail_sql.DEDUPE_SALES_SILVER_SQL),
    (retail.customer_sales_gold, retail_sql.CUSTOMER_SALES_GOLD_SQL),
    (retail.gold_rejects, retail_sql.GOLD_REJECTS_SQL),
    (retail.monthly_sales_by_segment, retail_sql.MONTHLY_SALES_BY_SEGMENT_SQL),
    (retail.orders_by_state, retail_sql.ORDERS_BY_STATE_SQL),
    (retail.state_orders, retail_sql.STATE_ORDERS_SQL),
    (retail.state_summary, retail_sql.STATE_SUMMARY_SQL),
    (retail.unrouted_orders_by_state, retail_sql.UNROUTED_ORDERS_BY_STATE_SQL),
    (retail.orders_duplicate_check, retail_sql.ORDERS_DUPLICATE_CHECK_SQL),
    (retail.duplicate_sales_rows, retail_sql.DUPLICATE_SALES_ROWS_SQL),
    (retail.orphan_sales, retail_sql.ORPHAN_SALES_SQL),
    (retail.orphan_orders, retail_sql.ORPHAN_ORDERS_SQL),
    (retail.repeated_customer_ids, retail_sql.REPEATED_CUSTOMER_IDS_SQL),
    (retail.layer_row_counts, retail_sql.LAYER_ROW_COUNTS_SQL),
    (retail.customer_id_parse, retail_sql.CUSTOMER_ID_PARSE_SQL),
    (retail.customer_name_tidy, retail_sql.CUSTOMER_NAME_TIDY_SQL),
    (retail.sales_price_parse, retail_sql.SALES_PRICE_PARSE_SQL),
    (retail.sales_date_parse, retail_sql.SALES_DATE_PARSE_SQL),
    (retail.order_dates_utc, retail_sql.ORDER_DATES_UTC_SQL),
    (retail.large_order_flags, retail_sql.LARGE_ORDER_FLAGS_SQL),
    (retail.sales_load_delay, retail_sql.SALES_LOAD_DELAY_SQL),
    (retail.products_bought_together, retail_sql.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (retail.load_sales_bronze, retail_sql.LOAD_SALES_BRONZE_SQL),
    (retail.load_orders_bronze, retail_sql.LOAD_ORDERS_BRONZE_SQL),
    (config.latest_actual_config, config_sql.LATEST_ACTUAL_CONFIG_SQL),
    (config.resource_existence, config_sql.RESOURCE_EXISTENCE_SQL),
    (config.external_location_match, config_sql.EXTERNAL_LOCATION_MATCH_SQL),
    (config.unmanaged_resources, config_sql.UNMANAGED_RESOURCES_SQL),
    (config.teardown_config, config_sql.TEARDOWN_CONFIG_SQL),
    (config.apply_config_deletes, config_sql.APPLY_CONFIG_DELETES_SQL),
    (config.apply_config_upserts, config_sql.APPLY_CONFIG_UPSERTS_SQL),
    (config.apply_config_changes, config_sql.APPLY_CONFIG_CHANGES_SQL),
    (config.group_member_lists, config_sql.GROUP_MEMBER_LISTS_SQL),
    (config.workspace_urls, config_sql.WORKSPACE_URLS_SQL),
    (config.config_history, config_sql.CONFIG_HISTORY_SQL),
    (config.group_membership_patches, config_sql.GROUP_MEMBERSHIP_PATCHES_SQL),
    (config.storage_configuration_exports, config_sql.STORAGE_CONFIGURATION_EXPORTS_SQL),
    (retail.current_customers, retail_sql.CURRENT_CUSTOMERS_SQL),
    (retail.gold_sales_by_state, retail_sql.GOLD_SALES_BY_STATE_SQL),
    (retail.promotion_usage, retail_sql.PROMOTION_USAGE_SQL),
]


def normalise(value):
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 6)
    if isinstance(value, dict):
        return tuple(normalise(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    return value


def bag(rows):
    return sorted((normalise(tuple(r)) for r in rows), key=lambda r: tuple(map(str, r)))


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("folder_fixture", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_job_matches_reference_sql(spark, request, folder_fixture, job, sql):
    folder = request.getfixturevalue(folder_fixture)
    got = bag(job(spark, folder).collect())
    expected = bag(duck(folder).execute(sql).fetchall())
    assert len(got) == len(expected)
    assert got == expected
