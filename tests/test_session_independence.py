"""Results must not depend on ANSI mode or the session time zone."""

from tillroll.operators import retail as ops
from tillroll.plans import retail


def collect_all(spark, folder):
    gold = ops.sales_gold(retail.deduplicated_sales_rows(spark, folder))
    states = ops.orders_in_states(retail.orders_silver_rows(spark, folder))
    dates = retail.order_dates_utc(spark, folder)
    return [sorted(map(tuple, df.collect()), key=str) for df in (gold, states, dates)]


def test_same_rows_under_other_settings(spark, odd_dir):
    baseline = collect_all(spark, odd_dir)
    previous = {k: spark.conf.get(k) for k in ("spark.sql.ansi.enabled", "spark.sql.session.timeZone")}
    try:
        for ansi, zone in (("false", "America/Los_Angeles"), ("true", "Pacific/Kiritimati")):
            spark.conf.set("spark.sql.ansi.enabled", ansi)
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert collect_all(spark, odd_dir) == baseline
    finally:
        for k, v in previous.items():
            spark.conf.set(k, v)
