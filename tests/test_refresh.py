"""The full refresh: same tables on rerun, and after a stop at any point."""

import pytest
from pyspark.sql import functions as F

from tillroll.plans import retail
from tillroll.sources.tables import CSV_OPTIONS


class Stop(RuntimeError):
    pass


def stop_at(event, table, occurrence=1):
    seen = {"n": 0}

    def listener(ev, name):
        if ev == event and name == table:
            seen["n"] += 1
            if seen["n"] == occurrence:
                raise Stop(f"{ev} {name}")

    return listener


@pytest.fixture(scope="module")
def csv_drop(spark, small_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("drop") / "customers")
    options = {k: v for k, v in CSV_OPTIONS.items() if k != "mode"}
    retail.read_source(spark, small_dir, "customer_drop").repartition(2).write.options(**options).options(
        quoteAll="true", nullValue="", emptyValue='""'
    ).csv(folder)
    return folder


@pytest.fixture(scope="module")
def expected(spark, small_dir, csv_drop):
    return {r[0]: r[1] for r in retail.refresh_retail(spark, small_dir, csv_drop, database="refresh_once").collect()}


def table_rows(spark, database, table):
    return sorted(map(tuple, spark.table(f"{database}.{table}").collect()), key=str)


def test_rerun_gives_the_same_tables(spark, small_dir, csv_drop, expected):
    first = table_rows(spark, "refresh_once", "customers_sales_gold")
    again = {r[0]: r[1] for r in retail.refresh_retail(spark, small_dir, csv_drop, database="refresh_once").collect()}
    assert again == expected and len(expected) == 10
    assert table_rows(spark, "refresh_once", "customers_sales_gold") == first


STOPS = [
    ("written", "sales_bronze", 1),
    ("writing", "customers_sales_silver", 1),
    ("written", "customers_sales_silver", 1),
    ("published", "customers_sales_silver", 1),
    ("written", "customers_sales_gold", 1),
    ("published", "customers_orders_ny_silver", 1),
]


@pytest.mark.parametrize("event,table,occurrence", STOPS)
def test_restart_after_a_stop(spark, small_dir, csv_drop, expected, event, table, occurrence):
    database = f"refresh_stop_{event}_{occurrence}_{table}"[:60]
    retail.refresh_retail(spark, small_dir, csv_drop, database=database)
    with pytest.raises(Stop):
        retail.refresh_retail(spark, small_dir, csv_drop, database=database, listener=stop_at(event, table, occurrence))
    assert spark.table(f"{database}.customers_sales_silver").count() > 0
    again = {r[0]: r[1] for r in retail.refresh_retail(spark, small_dir, csv_drop, database=database).collect()}
    assert again == expected
    names = [t.name for t in spark.catalog.listTables(database)]
    assert len([n for n in names if "__v" in n]) == 7
    silver = spark.table(f"{database}.customers_sales_silver")
    assert silver.count() == silver.distinct().count()


def test_first_run_stopped_midway(spark, small_dir, csv_drop, expected):
    database = "refresh_first_stop"
    with pytest.raises(Stop):
        retail.refresh_retail(
            spark, small_dir, csv_drop, database=database, listener=stop_at("written", "customers_sales_gold")
        )
    assert spark.table(f"{database}.customers_sales_silver").where(F.lit(True)).count() > 0
    again = {r[0]: r[1] for r in retail.refresh_retail(spark, small_dir, csv_drop, database=database).collect()}
    assert again == expected


def test_refresh_with_hot_customers_split(spark, small_dir, csv_drop, expected):
    sales = retail.read_source(spark, small_dir, "sale_records").where("customer_id IS NOT NULL")
    hot = [sales.groupBy("customer_id").count().orderBy("count", ascending=False).first()[0]]
    again = retail.refresh_retail(spark, small_dir, csv_drop, database="refresh_hot", hot_customers=hot)
    got = {r[0]: r[1] for r in again.collect()}
    assert got == expected
    plain = table_rows(spark, "refresh_once", "customers_sales_gold")
    assert table_rows(spark, "refresh_hot", "customers_sales_gold") == plain


def test_concurrent_steps_finish_before_a_failure_is_raised(spark):
    import time

    finished = []

    def slow_step():
        time.sleep(1)
        finished.append("slow")
        return spark.range(3).count()

    def failing_step():
        raise Stop("boom")

    with pytest.raises(Stop):
        retail.run_together(failing_step, slow_step)
    assert finished == ["slow"]
    assert retail.run_together(lambda: 1, lambda: spark.range(2).count()) == [1, 2]


def test_dedupe_takes_a_handed_flag(spark, small_dir):
    from tillroll.sources import catalog

    silver = retail.sales_silver_rows(spark, small_dir)
    catalog.publish_table(silver, "dedupe_flag", "t")
    before = spark.table("dedupe_flag.t").count()
    assert retail.dedupe_table_if_needed(spark, "dedupe_flag", "t", has_duplicates=False) is False
    assert spark.table("dedupe_flag.t").count() == before
    flag = retail.sales_duplicate_check(spark, small_dir).first()["has_duplicates"]
    assert retail.dedupe_table_if_needed(spark, "dedupe_flag", "t", has_duplicates=flag) is flag is True
    assert spark.table("dedupe_flag.t").count() == silver.distinct().count()


def test_gated_refresh_needs_every_check_to_pass(spark, small_dir, csv_drop, expected):
    strict = retail.gated_refresh(spark, small_dir, csv_drop, database="gate_shut", max_bad_percent=0)
    assert strict.count() == 8 and strict.where("NOT passed").count() > 0
    assert not spark.catalog.databaseExists("gate_shut")
    assert retail.gated_refresh(spark, small_dir, csv_drop, database="gate_open", max_bad_percent=100).where("passed").count() == 8
    assert {t: spark.table(f"gate_open.{t}").count() for t in expected} == expected


def test_source_checks_count_each_bad_value(spark, small_dir):
    from tillroll.functions.parsing import read_date

    found = {(r.table_name, r.column_name): (r.n_rows, r.n_bad) for r in retail.source_checks(spark, small_dir).collect()}
    sales = retail.read_source(spark, small_dir, "sale_records")
    assert found["sale_records", "order_date"] == (sales.count(), sales.where(read_date("order_date").isNull()).count())
    assert found["sale_records", "customer_id"] == (sales.count(), sales.where("customer_id IS NULL").count())


def test_customer_header_in_other_case_is_rejected(spark, tmp_dir):
    from tillroll.sources.tables import CUSTOMER_COLUMNS, read_customer_csv

    row = spark.createDataFrame([tuple("1234567890")], list(CUSTOMER_COLUMNS))
    row.write.option("header", "true").csv(f"{tmp_dir}/good")
    row.toDF(*[c.upper() for c in CUSTOMER_COLUMNS]).write.option("header", "true").csv(f"{tmp_dir}/upper")
    assert read_customer_csv(spark, f"{tmp_dir}/good").count() == 1
    with pytest.raises(Exception, match="(?i)header"):
        read_customer_csv(spark, f"{tmp_dir}/upper").collect()
