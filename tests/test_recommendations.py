"""Recommendations against counting by hand, with orders and buyers split over many tasks."""

import random
from collections import Counter
from itertools import product

import pytest

from tallyspark.operators.recommendations import product_recommendations

LINES = "order_id long, customer_id string, product_id string"


def by_hand(rows, k):
    orders, owners = {}, {}
    for order, customer, item in rows:
        orders.setdefault(order, set()).add(item)
        if customer is not None:
            owners[order] = min(owners.get(order, customer), customer)
    together = Counter(pair for items in orders.values() for pair in product(items, items))
    bought = {}
    for order, customer in owners.items():
        bought.setdefault(customer, set()).update(orders[order])
    out = set()
    for customer, items in bought.items():
        scores = Counter({p: sum(together[b, p] for b in items) for p in {p for _, p in together} - items})
        best = sorted((-n, p) for p, n in scores.items() if n)[:k]
        out |= {(customer, i, p, -n) for i, (n, p) in enumerate(best, 1)}
    return out


@pytest.mark.parametrize("buyers_per_task", [2, 100_000])
def test_same_as_counting_by_hand(spark, buyers_per_task):
    rng = random.Random(4)
    rows = [(rng.randint(1, 60), rng.choice(["ann", "bob", "Bob", "eve", None, "house"]), f"p{rng.randint(1, 25):02}") for _ in range(300)]
    rows += [(99, None, f"p{i:02}") for i in range(40)] + rows[:20]  # one large order, some lines twice
    got = product_recommendations(spark.createDataFrame(rows, LINES), k=5, buyers_per_task=buyers_per_task)
    assert {tuple(r) for r in got.collect()} == by_hand(rows, 5)


def test_slices_of_products_give_the_same_ranks(spark):
    rng = random.Random(5)
    rows = [(rng.randint(1, 80), rng.choice(["ann", "bob", "eve", None]), f"p{rng.randint(1, 40)}") for _ in range(200)]
    got = product_recommendations(spark.createDataFrame(rows, LINES), k=3, pairs_per_task=100)
    assert {tuple(r) for r in got.collect()} == by_hand(rows, 3)


def test_purchases_do_not_become_a_row_per_related_product(spark):
    """Twenty buyers of thirty products that share an order with 270 others: 20 * 30 * 299 sums, of which few rows may be shuffled."""
    rows = [(0, None, f"p{i}") for i in range(300)] + [(c, f"c{c}", f"p{i}") for c in range(1, 21) for i in range(30)]
    result = product_recommendations(spark.createDataFrame(rows, LINES))
    assert result.count() == 200
    assert "Join" not in result._jdf.queryExecution().optimizedPlan().toString()


def test_large_orders_are_counted_in_blocks(spark):
    from tallyspark.operators.recommendations import bought_together
    items = spark.createDataFrame([(1, f"p{i}") for i in range(30)] + [(2, "p1"), (2, "p2")], "order_id long, product_id string")
    pairs = bought_together(items, block=7).collect()
    assert len(pairs) == 30 * 29 and {(r.bought, r.product_id) for r in pairs if r.together == 2} == {("p1", "p2"), ("p2", "p1")}


def test_no_lines(spark):
    assert product_recommendations(spark.createDataFrame([], LINES)).count() == 0
