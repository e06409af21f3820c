"""Incremental gold and buyer summaries against a full build."""

import math
import os
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from tillroll.operators.retail import GOLD_COLUMNS
from tillroll.plans import incremental, retail
from tillroll.sources import catalog
from tillroll.sources.tables import read_source

CUTOFF = datetime(2021, 12, 1, tzinfo=UTC)


def earlier_gold(spark, source_dir, database, cutoff=CUTOFF):
    earlier = read_source(spark, source_dir, "sale_records").where(F.col("loaded_at") < F.lit(cutoff))
    incremental.store_gold_by_month(incremental.gold_of(spark, source_dir, earlier), database)


def bag(df):
    return sorted(map(str, df.select(*GOLD_COLUMNS).collect()))


def files_by_month(spark, database):
    """Every stored file of the gold table with the time it was written, by its month's folders."""
    found = {}
    for uri in spark.table(f"{database}.customers_sales_gold").inputFiles():
        path = uri.removeprefix("file:")
        found.setdefault(tuple(path.split("/")[-3:-1]), set()).add((path, os.stat(path).st_mtime_ns))
    return found


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_backfill_gives_the_full_build_and_keeps_other_months(spark, request, folder):
    source_dir, database = request.getfixturevalue(folder), f"backfill_{folder}"
    earlier_gold(spark, source_dir, database)
    before = files_by_month(spark, database)
    changed = incremental.backfill_gold(spark, source_dir, CUTOFF, database).collect()
    assert changed and all(r.n_after > r.n_before for r in changed)
    assert bag(spark.table(f"{database}.customers_sales_gold")) == bag(retail.sales_gold_rows(spark, source_dir))
    after = files_by_month(spark, database)
    folders = {(f"order_year={r.order_year}", f"order_month={r.order_month}") for r in changed}
    kept = before.keys() - folders
    assert kept and all(after[month] == before[month] for month in kept)
    assert all(after[month].isdisjoint(before.get(month, ())) for month in folders)
    assert incremental.backfill_gold(spark, source_dir, CUTOFF, database).collect() == []
    assert files_by_month(spark, database) == after


def test_backfill_repairs_a_stopped_run_and_converts_a_plain_table(spark, small_dir):
    sales = read_source(spark, small_dir, "sale_records").where(F.col("loaded_at") < F.lit(CUTOFF))
    catalog.publish_table(incremental.gold_of(spark, small_dir, sales), "backfill_stop", "customers_sales_gold")

    def stop(event, name):
        if (event, name) == ("written", "customers_sales_gold_recomputed"):
            raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        incremental.backfill_gold(spark, small_dir, CUTOFF, "backfill_stop", listener=stop)
    assert incremental.backfill_gold(spark, small_dir, CUTOFF, "backfill_stop").count() > 0
    assert bag(spark.table("backfill_stop.customers_sales_gold")) == bag(retail.sales_gold_rows(spark, small_dir))


def test_buyers_stay_within_the_error_of_a_full_count(spark, small_dir):
    earlier_gold(spark, small_dir, "buyers")
    incremental.summarise_buyers(spark, "buyers")
    written = []
    found = incremental.refresh_monthly_buyers(spark, small_dir, CUTOFF, "buyers", lambda *event: written.append(event)).collect()
    gold = retail.sales_gold_rows(spark, small_dir).select("order_year", "order_month", "customer_id").collect()
    number = [r.order_year * 12 + int(r.order_month) for r in gold]
    assert len(found) == len(set(number))
    for r in found:
        month = r.order_year * 12 + int(r.order_month)
        own = [g.customer_id for g, n in zip(gold, number, strict=True) if n == month]
        year = {g.customer_id for g, n in zip(gold, number, strict=True) if month - 11 <= n <= month}
        assert r.n_rows == len(own)
        assert math.isclose(r.approx_buyers, len(set(own)), rel_tol=0.05)
        assert math.isclose(r.approx_buyers_12m, len(year), rel_tol=0.05)
    assert ("written", "monthly_buyers_summary") in written


def test_only_changed_months_are_summarised_again(spark, small_dir):
    earlier_gold(spark, small_dir, "buyers_again")
    incremental.summarise_buyers(spark, "buyers_again")
    files = set(spark.table("buyers_again.monthly_buyers_summary").inputFiles())
    incremental.summarise_buyers(spark, "buyers_again", [(2020, "03")])
    renewed = set(spark.table("buyers_again.monthly_buyers_summary").inputFiles()) ^ files
    assert renewed and all("order_year=2020/order_month=03" in f for f in renewed)
