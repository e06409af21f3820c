"""Products bought together, with baskets far larger than the rest."""

from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from tillroll.operators.retail import largest_baskets, products_bought_together


def test_the_largest_baskets_are_fewer_than_asked_for():
    sizes = [(1, 90), (2, 8), (50, 1), (60, 1)]
    assert largest_baskets(sizes, 2.5) == (2, 2)
    assert largest_baskets(sizes, 1) == (50, 1)
    assert largest_baskets(sizes, 0.5) == (60, 0)
    assert largest_baskets([], 0) == (0, 0)


def test_pairs_count_small_and_large_baskets(spark):
    # Made-up baskets: a+b is frequent only with a large basket, c+d without, e+f is too rare even so.
    baskets = [["a", "b"]] * 4 + [["c", "d"]] * 5 + [["e", "f"]] * 2 + [["a"], ["c"], ["e"]] * 27 + [["f"], ["d"]] * 3
    baskets += [["a", "b", "e", "f"] + [f"n{i}" for i in range(60)], ["e", "f"] + [f"n{i}" for i in range(50)]]
    one_in = 20
    rows = [(i, name, 1.0) for i, basket in enumerate(baskets) for name in basket]
    gold = spark.createDataFrame(rows, "customer_id bigint, product_name string, total_price double")
    found = products_bought_together(gold.withColumn("order_date", F.lit("2020-05-01").cast("date")), one_in).collect()

    held = Counter(name for basket in baskets for name in basket)
    pairs = Counter(pair for basket in baskets for pair in combinations(sorted(basket), 2))
    often = {pair: n for pair, n in pairs.items() if n * one_in >= len(baskets)}
    assert set(often) == {("a", "b"), ("c", "d")}
    expected = {(a, b, n, n * float(len(baskets)) / held[a] / held[b]) for (a, b), n in often.items()}
    assert set(map(tuple, found)) == expected
