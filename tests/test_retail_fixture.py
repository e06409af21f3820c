import datetime

import pytest
from pyspark.sql import functions as F

from tillroll.operators import retail as ops
from tillroll.sources.tables import read_customer_csv

# Hand-made rows covering the cleaning rules; every value is invented.
CUSTOMERS_CSV = """customer_id,customer_name,state,city,postcode,street,loyalty_segment,units_purchased,valid_from,valid_to
1,"  O'NEIL,  MARY-ANN ",CA,Fresno,,,3,8,,
2,bo chen,NY,Albany,,,0,0,,
3,CY DIAZ,TX,Austin,,,1,n/a,,
4.0,dee fox,CA,Oakland,,,2,3,,
5,eli gray,WA,Tacoma,,,1,NaN,,
6,,ca,Davis,,,1,2,,
7,no orders,FL,Miami,,,0,1,,
abc,bad key,CA,Chico,,,0,1,,
,null key,NY,Utica,,,0,1,,
"""

SALES = [
    (1, "lamp", "2019-08-01", "1"),
    (1, "lamp", "2019-08-01", "1"),
    (1, "lamp", "2019-8-1", "1.0"),
    (2, "desk", "2019-12-31", "50"),
    (3, "sofa", "2020-01-15", "70"),
    (4, "rug", "2020-02-29 10:00:00", "100"),
    (4, "rug", "2019-02-30", "100"),
    (4, "vase", "2020-03-01", None),
    (5, "mug", "2020-03-02", "9"),
    (6, "pen", "2020-03-03", "-5"),
    (99, "orphan", "2020-03-04", "1"),
    (None, "nullkey", "2020-03-05", "1"),
]

ORDERS = [
    (1, 101, "1564627663", "3", None),
    (1, 101, "1564627663", "3", None),
    (1, 102, None, "2", None),
    (2, 103, "1577836799", None, None),
    (3, 104, "1577836800", "10", None),
    (4, 105, "oops", "1", None),
    (5, 106, "1564627663", "4", None),
    (6, 107, "1564627663", "4", None),
    (99, 108, "1564627663", "4", None),
]

ORDERS_SCHEMA = (
    "customer_id bigint, order_number bigint, order_datetime string, number_of_line_items string, "
    "promo_info array<struct<promo_code:string,promo_disc:double,promo_qty:bigint>>"
)


@pytest.fixture()
def customers(spark, tmp_dir):
    with open(f"{tmp_dir}/customers.csv", "w") as f:
        f.write(CUSTOMERS_CSV)
    return read_customer_csv(spark, tmp_dir)


@pytest.fixture()
def sales(spark):
    return spark.createDataFrame(SALES, "customer_id bigint, product_name string, order_date string, total_price string")


@pytest.fixture()
def orders(spark):
    return spark.createDataFrame(ORDERS, ORDERS_SCHEMA)


def test_csv_keeps_spaces_and_turns_empty_into_null(customers):
    rows = {r["customer_name"]: r for r in customers.collect()}
    assert "  O'NEIL,  MARY-ANN " in rows
    assert rows["bo chen"]["postcode"] is None
    assert customers.where(F.col("customer_id").isNull()).count() == 1


def test_csv_rejects_a_reordered_header(spark, tmp_dir):
    with open(f"{tmp_dir}/bad.csv", "w") as f:
        f.write(CUSTOMERS_CSV.replace("customer_id,customer_name", "customer_name,customer_id", 1))
    with pytest.raises(Exception):
        read_customer_csv(spark, tmp_dir).collect()


@pytest.mark.parametrize("hot", [(), (1, 4)])
def test_sales_branch(customers, sales, hot):
    silver = ops.customer_sales(customers, sales, hot_keys=hot)
    assert silver.count() == 10
    check = ops.duplicate_check(silver).first()
    assert (check["n_rows"], check["n_distinct"], check["has_duplicates"]) == (10, 9, True)
    gold = ops.sales_gold(silver.distinct())
    got = sorted(tuple(r) for r in gold.collect())
    d = datetime.date
    assert got == sorted(
        [
            (1, "O'neil,  Mary-ann", "3", 8.0, "lamp", d(2019, 8, 1), 1.0, 2019, "08", 0.13),
            (1, "O'neil,  Mary-ann", "3", 8.0, "lamp", d(2019, 8, 1), 1.0, 2019, "08", 0.13),
            (2, "Bo Chen", "0", 0.0, "desk", d(2019, 12, 31), 50.0, 2019, "12", None),
            (4, "Dee Fox", "2", 3.0, "rug", d(2020, 2, 29), 100.0, 2020, "02", 33.33),
            (6, None, "1", 2.0, "pen", d(2020, 3, 3), -5.0, 2020, "03", -2.5),
        ]
    )
    rejects = ops.gold_rejects(silver.distinct())
    assert rejects.count() + gold.count() == silver.distinct().count()
    reasons = {(r["product_name"], tuple(r["reasons"])) for r in rejects.collect()}
    assert ("sofa", ("units_purchased",)) in reasons
    assert ("vase", ("total_price",)) in reasons
    assert ("rug", ("order_date",)) in reasons


def test_gold_without_duplicates_is_the_same(customers, sales, spark):
    fewer = spark.createDataFrame(SALES[1:], sales.schema)
    silver = ops.customer_sales(customers, fewer)
    assert ops.duplicate_check(silver).first()["has_duplicates"] is False
    full = ops.sales_gold(ops.customer_sales(customers, sales).distinct())
    assert sorted(map(tuple, ops.sales_gold(silver.distinct()).collect())) == sorted(map(tuple, full.collect()))


def test_orders_branch(customers, orders):
    silver = ops.customer_orders(customers, orders)
    assert silver.count() == 8
    rows = ops.orders_in_states(silver, ["CA", "NY", "TX", "FL"]).select(
        "state", "order_number", "order_date", "is_large_order"
    )
    d = datetime.date
    assert sorted(rows.collect()) == sorted(
        [
            ("CA", 101, d(2019, 8, 1), True),
            ("CA", 101, d(2019, 8, 1), True),
            ("CA", 102, None, False),
            ("CA", 105, None, False),
            ("NY", 103, d(2019, 12, 31), False),
            ("TX", 104, d(2020, 1, 1), True),
        ]
    )
    union = None
    for s in ["CA", "NY", "TX", "FL"]:
        part = ops.state_orders(silver, s)
        union = part if union is None else union.unionByName(part)
    assert sorted(union.collect()) == sorted(ops.orders_in_states(silver, ["CA", "NY", "TX", "FL"]).collect())
    summary = {r["state"]: r for r in ops.state_summary(ops.orders_in_states(silver), ops.DEFAULT_STATES).collect()}
    assert summary["FL"]["n_orders"] == 0 and summary["FL"]["first_order_date"] is None
    assert (summary["CA"]["n_orders"], summary["CA"]["n_large_orders"], summary["CA"]["n_customers"]) == (4, 2, 2)
    unrouted = {r["state"]: r["n_orders"] for r in ops.unrouted_orders(silver).collect()}
    assert unrouted == {"WA": 1, "ca": 1}


def test_orphans(customers, sales, orders):
    orphan_sales = ops.orphans(sales, customers)
    assert sorted(r["product_name"] for r in orphan_sales.collect()) == ["nullkey", "orphan"]
    assert [r["order_number"] for r in ops.orphans(orders, customers).collect()] == [108]


def test_state_names_are_checked_before_writing():
    with pytest.raises(ValueError):
        ops.state_table_names(["CA", "ca"])
    with pytest.raises(ValueError):
        ops.state_table_names(["N.Y."])
    assert ops.state_table_names(["New York"]) == {"New York": "customers_orders_new_york_silver"}


def test_csv_with_line_breaks_in_quoted_fields(spark, tmp_dir):
    # Made-up rows: a street spanning two lines and a name with quotes.
    text = (
        "customer_id,customer_name,state,city,postcode,street,loyalty_segment,units_purchased,valid_from,valid_to\n"
        '1,"Ann ""Nan"" Lee",CA,Fresno,,"12 Oak\nApt 3",1,2,,\n'
        "2,bo,NY,Albany,,,0,1,,\n"
    )
    with open(f"{tmp_dir}/multi.csv", "w") as f:
        f.write(text)
    rows = {r["customer_id"]: r for r in read_customer_csv(spark, tmp_dir, multi_line=True).collect()}
    assert rows["1"]["street"] == "12 Oak\nApt 3" and rows["1"]["customer_name"] == 'Ann "Nan" Lee'
    assert rows["2"]["street"] is None
