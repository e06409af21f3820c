import os
import time

import pytest
from pyspark.sql import functions as F

from tillroll.sources import catalog


def names(spark, db):
    return set(catalog.table_names(spark, db))


def test_publish_replaces_rows_and_schema(spark):
    catalog.publish_table(spark.range(5), "cat_a", "t")
    assert spark.table("cat_a.t").count() == 5
    catalog.publish_table(spark.range(3).withColumn("x", F.lit("a")), "cat_a", "t")
    t = spark.table("cat_a.t")
    assert t.count() == 3 and t.columns == ["id", "x"]
    assert sum(1 for n in names(spark, "cat_a") if n.startswith("t__v")) == 1


def test_rewrite_from_itself(spark):
    catalog.publish_table(spark.createDataFrame([(1,), (1,), (2,)], "a int"), "cat_b", "t")
    catalog.publish_table(spark.table("cat_b.t").distinct(), "cat_b", "t")
    assert sorted(r[0] for r in spark.table("cat_b.t").collect()) == [1, 2]


def test_stop_before_publishing_keeps_old_rows_and_rerun_cleans_up(spark):
    catalog.publish_table(spark.range(4), "cat_c", "t")

    def stop(event, name):
        if event == "written":
            raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        catalog.publish_table(spark.range(9), "cat_c", "t", listener=stop)
    assert spark.table("cat_c.t").count() == 4
    assert sum(1 for n in names(spark, "cat_c") if n.startswith("t__v")) == 2
    catalog.publish_table(spark.range(7), "cat_c", "t")
    assert spark.table("cat_c.t").count() == 7
    assert sum(1 for n in names(spark, "cat_c") if n.startswith("t__v")) == 1


def test_failing_query_leaves_table_readable(spark):
    catalog.publish_table(spark.range(4), "cat_d", "t")
    bad = spark.range(3).select(F.raise_error(F.lit("boom")).alias("id"))
    with pytest.raises(Exception):
        catalog.publish_table(bad, "cat_d", "t")
    assert spark.table("cat_d.t").count() == 4


def test_split_writes_once_and_creates_empty_tables(spark):
    df = spark.createDataFrame([("CA", 1), ("CA", 2), ("NY", 3), ("WA", 4)], "state string, n int")
    published = catalog.publish_split(df, "cat_e", "by_state", "state", {"CA": "t_ca", "NY": "t_ny", "FL": "t_fl"})
    assert set(published) == {"CA", "NY", "FL"}
    assert spark.table("cat_e.t_ca").count() == 2
    assert spark.table("cat_e.t_fl").count() == 0
    assert spark.table("cat_e.t_ny").columns == ["state", "n"]


def test_invalid_names_are_rejected(spark):
    with pytest.raises(ValueError):
        catalog.publish_table(spark.range(1), "cat_f", "bad-name")
    with pytest.raises(ValueError):
        catalog.publish_table(spark.range(1), "bad db", "t")


def test_replace_table_as_and_rewrite(spark):
    catalog.replace_table_as(spark, "cat_g", "t", "SELECT id, id % 3 AS k FROM range(10)")
    assert spark.table("cat_g.t").count() == 10
    catalog.rewrite_table(spark, "cat_g", "t", lambda df: df.where("k = 0"))
    assert sorted(r["id"] for r in spark.table("cat_g.t").collect()) == [0, 3, 6, 9]
    with pytest.raises(Exception):
        catalog.rewrite_table(spark, "cat_g", "t", lambda df: df.select(F.raise_error(F.lit("x")).alias("id")))
    assert spark.table("cat_g.t").count() == 4


def test_foreign_tables_are_left_alone(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS cat_h")
    spark.range(3).write.format("parquet").saveAsTable("cat_h.t")
    spark.range(2).write.format("parquet").saveAsTable("cat_h.notes__vdraft")
    with pytest.raises(ValueError):
        catalog.publish_table(spark.range(5), "cat_h", "t")
    assert spark.table("cat_h.t").count() == 3
    catalog.publish_table(spark.range(5), "cat_h", "u")
    catalog.drop_unreferenced_versions(spark, "cat_h")
    assert spark.table("cat_h.notes__vdraft").count() == 2


def test_a_newer_version_in_progress_is_kept(spark):
    from tillroll.sources.catalog import write_version

    catalog.publish_table(spark.range(2), "cat_i", "t")
    time.sleep(0.01)
    newer = write_version(spark.range(5), "cat_i", "t")
    older_keep = sorted(n for n in catalog.table_names(spark, "cat_i") if n.startswith("t__v"))[0]
    assert catalog.drop_other_versions(spark, "cat_i", "t", keep=older_keep) == []
    assert newer in catalog.table_names(spark, "cat_i")
    catalog.point_view(spark, "cat_i", "t", newer, ["id"])
    assert catalog.drop_other_versions(spark, "cat_i", "t", keep=newer) == [older_keep]
    assert spark.table("cat_i.t").count() == 5


def test_leftovers_of_a_write_that_failed_midway_are_dropped(spark):
    catalog.publish_table(spark.range(4), "cat_j", "t")
    late = spark.range(0, 1000, 1, 2).select(F.when(F.col("id") > 900, F.raise_error(F.lit("boom"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception):
        catalog.publish_table(late, "cat_j", "t")
    assert spark.table("cat_j.t").count() == 4
    assert sum(n.startswith("t__v") for n in names(spark, "cat_j")) == 2
    catalog.publish_table(spark.range(7), "cat_j", "t")
    folder = spark.catalog.getDatabase("cat_j").locationUri.removeprefix("file:")
    assert len(os.listdir(folder)) == 1


def test_nested_names_with_spaces(spark):
    df = spark.sql("SELECT named_struct('unit price', 1.5, 'a-b', array(named_struct('x y', 1))) AS `my item`")
    catalog.publish_table(df, "cat_nested", "t")
    assert spark.table("cat_nested.t").collect() == df.collect()
