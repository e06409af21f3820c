import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

from tillroll.operators import config as config_ops
from tillroll.operators import retail as ops
from tillroll.plans import retail
from tillroll.sources.tables import read_customers
from tillroll.streaming import jobs


def split_into_files(df, folder, n):
    df.repartition(n).write.parquet(folder)
    return sorted(glob.glob(os.path.join(folder, "part-*.parquet")))


def land(files, landing):
    os.makedirs(landing, exist_ok=True)
    for f in files:
        shutil.move(f, os.path.join(landing, os.path.basename(f)))


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_copy_stream_survives_restarts(spark, tmp_dir, odd_dir):
    source = spark.read.parquet(f"{odd_dir}/sales_orders.parquet")
    files = split_into_files(source, f"{tmp_dir}/staged", 5)
    landing, table, ck = f"{tmp_dir}/landing", f"{tmp_dir}/orders_bronze", f"{tmp_dir}/ck"
    os.makedirs(landing)
    jobs.start_orders_bronze_stream(spark, landing, "stream_a", table, ck).awaitTermination()
    assert spark.table("stream_a.orders_bronze").count() == 0
    for chunk in (files[:2], files[2:3], files[3:]):
        land(chunk, landing)
        jobs.start_orders_bronze_stream(spark, landing, "stream_a", table, ck).awaitTermination()
    jobs.start_orders_bronze_stream(spark, landing, "stream_a", table, ck).awaitTermination()
    spark.catalog.refreshTable("stream_a.orders_bronze")
    assert rows(spark.table("stream_a.orders_bronze")) == rows(source)


def test_gold_stream_ignores_redelivered_rows(spark, tmp_dir, odd_dir):
    sales = spark.read.parquet(f"{odd_dir}/sale_records.parquet")
    customers = read_customers(spark, odd_dir)
    first = split_into_files(sales, f"{tmp_dir}/a", 3)
    later = sales.limit(200).withColumn("loaded_at", F.col("loaded_at") + F.expr("INTERVAL 2 DAYS"))
    again = split_into_files(later, f"{tmp_dir}/b", 1)
    landing, table, ck = f"{tmp_dir}/landing", f"{tmp_dir}/gold", f"{tmp_dir}/ck"
    for chunk in (first[:1], first[1:], again):
        land(chunk, landing)
        jobs.start_sales_gold_stream(spark, landing, customers, "stream_b", table, ck).awaitTermination()
    spark.catalog.refreshTable("stream_b.customers_sales_gold")
    batch = ops.sales_gold(ops.customer_sales(customers, sales).distinct())
    assert rows(spark.table("stream_b.customers_sales_gold")) == rows(batch)


def test_state_stream_tables_exist_before_rows(spark, tmp_dir, odd_dir):
    orders = spark.read.parquet(f"{odd_dir}/sales_orders.parquet")
    customers = read_customers(spark, odd_dir)
    files = split_into_files(orders, f"{tmp_dir}/staged", 4)
    landing, table, ck = f"{tmp_dir}/landing", f"{tmp_dir}/by_state", f"{tmp_dir}/ck"
    os.makedirs(landing)
    jobs.start_orders_by_state_stream(spark, landing, customers, "stream_c", table, ck).awaitTermination()
    assert spark.table("stream_c.customers_orders_fl_silver").count() == 0
    for chunk in (files[:1], files[1:]):
        land(chunk, landing)
        jobs.start_orders_by_state_stream(spark, landing, customers, "stream_c", table, ck).awaitTermination()
    spark.catalog.refreshTable("stream_c.customers_orders_by_state_stream")
    union = None
    for t in ops.state_table_names(ops.DEFAULT_STATES).values():
        part = spark.table(f"stream_c.{t}")
        union = part if union is None else union.unionByName(part)
    assert rows(union) == rows(ops.orders_in_states(ops.customer_orders(customers, orders)))


def test_config_stream_handles_late_and_repeated_changes(spark, tmp_dir, odd_dir):
    changes = spark.read.parquet(f"{odd_dir}/config_changes.parquet")
    start = config_ops.latest_actual(spark.read.parquet(f"{odd_dir}/config_actual.parquet"))
    newest_first = changes.orderBy(F.col("changed_at").desc())
    files = split_into_files(newest_first.coalesce(1), f"{tmp_dir}/late", 1)
    files += split_into_files(changes.sample(fraction=0.3, seed=3), f"{tmp_dir}/again", 2)
    landing, ck = f"{tmp_dir}/landing", f"{tmp_dir}/ck"
    halves = changes.randomSplit([0.5, 0.5], seed=11)
    files = split_into_files(halves[1], f"{tmp_dir}/h1", 2) + split_into_files(halves[0], f"{tmp_dir}/h0", 2) + files
    for f in files:
        land([f], landing)
        jobs.start_config_changes_stream(spark, landing, start, "stream_d", ck, compact_every=3).awaitTermination()
    expected = config_ops.apply_changes(start, changes)
    assert rows(spark.table("stream_d.configuration")) == rows(expected)


def test_config_stream_writes_only_what_a_batch_touches(spark, tmp_dir, odd_dir):
    changes = spark.read.parquet(f"{odd_dir}/config_changes.parquet")
    start = config_ops.latest_actual(spark.read.parquet(f"{odd_dir}/config_actual.parquet"))
    few = changes.where(F.col("action") == "update").limit(3)
    files = split_into_files(changes, f"{tmp_dir}/all", 1) + split_into_files(few.coalesce(1), f"{tmp_dir}/few", 1)
    for f in files:
        land([f], f"{tmp_dir}/landing")
        jobs.start_config_changes_stream(spark, f"{tmp_dir}/landing", start, "stream_g", f"{tmp_dir}/ck").awaitTermination()
        if f is files[0]:
            unchanged = spark.table("stream_g.configuration_start").inputFiles()
            first = rows(spark.table("stream_g.configuration"))
    assert spark.table("stream_g.configuration_applied").where("batch = 1").count() <= 3
    assert spark.table("stream_g.configuration_start").inputFiles() == unchanged
    assert rows(spark.table("stream_g.configuration")) == first
    jobs.compact_configuration(spark, "stream_g")
    assert spark.table("stream_g.configuration_applied").count() == 0
    assert rows(spark.table("stream_g.configuration")) == first


def test_customer_file_stream_rejects_other_headers(spark, tmp_dir, small_dir):
    drop, table, ck = f"{tmp_dir}/drop", f"{tmp_dir}/customers", f"{tmp_dir}/ck"
    os.makedirs(drop)
    good = retail.read_source(spark, small_dir, "customer_drop").limit(20)
    good.write.options(header="true", quote='"', escape='"', quoteAll="true").csv(f"{tmp_dir}/good")
    land(glob.glob(f"{tmp_dir}/good/part-*.csv"), drop)
    jobs.start_customer_files_stream(spark, drop, "stream_e", table, ck).awaitTermination()
    spark.catalog.refreshTable("stream_e.customers_bronze")
    assert spark.table("stream_e.customers_bronze").count() == 20
    with open(f"{drop}/renamed.csv", "w") as f:
        f.write(
            "id,customer_name,state,city,postcode,street,loyalty_segment,units_purchased,valid_from,valid_to\n"
            "1,a,CA,x,,,1,2,,\n"
        )
    with pytest.raises(Exception):
        jobs.start_customer_files_stream(spark, drop, "stream_e", table, ck).awaitTermination()


def test_stop_during_a_batch_then_restart(spark, tmp_dir, odd_dir):
    import time

    source = spark.read.parquet(f"{odd_dir}/sale_records.parquet")
    files = split_into_files(source, f"{tmp_dir}/staged", 8)
    landing, table, ck = f"{tmp_dir}/landing", f"{tmp_dir}/sales_bronze", f"{tmp_dir}/ck"
    land(files, landing)
    running = jobs.start_sales_bronze_stream(
        spark, landing, "stream_f", table, ck, available_now=False, max_files_per_trigger=1
    )
    time.sleep(3)
    running.stop()
    jobs.start_sales_bronze_stream(spark, landing, "stream_f", table, ck).awaitTermination()
    spark.catalog.refreshTable("stream_f.sales_bronze")
    assert rows(spark.table("stream_f.sales_bronze")) == rows(source)


def test_gold_stream_with_bounded_memory(spark, tmp_dir, odd_dir):
    sales = spark.read.parquet(f"{odd_dir}/sale_records.parquet")
    customers = read_customers(spark, odd_dir)
    first = split_into_files(sales, f"{tmp_dir}/a", 2)
    later = sales.limit(100).withColumn("loaded_at", F.col("loaded_at") + F.expr("INTERVAL 1 HOURS"))
    again = split_into_files(later, f"{tmp_dir}/b", 1)
    landing, table, ck = f"{tmp_dir}/landing", f"{tmp_dir}/gold", f"{tmp_dir}/ck"
    for chunk in (first, again):
        land(chunk, landing)
        jobs.start_sales_gold_stream(
            spark, landing, customers, "stream_g", table, ck, remember_for="3650 days"
        ).awaitTermination()
    spark.catalog.refreshTable("stream_g.customers_sales_gold")
    batch = ops.sales_gold(ops.customer_sales(customers, sales).distinct())
    assert rows(spark.table("stream_g.customers_sales_gold")) == rows(batch)
