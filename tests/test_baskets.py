"""Product pairs against a plain count, with large orders, repeated rows and ties."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from revlens.plans import baskets


@pytest.mark.parametrize("piece", [1, 3, 64])
def test_pairs_match_a_plain_count(spark, piece):
    rnd = random.Random(piece)
    orders = {i: set(rnd.sample(range(40), rnd.choice([0, 1, 2, 3, 5, 30]))) for i in range(60)}
    held = spark.createDataFrame([(i, p) for i, products in orders.items() for p in products], "order_id long, product_id long")
    want = Counter(pair for products in orders.values() for pair in combinations(sorted(products), 2))
    assert {(r.a, r.b): r.together for r in baskets.pair_counts(held, piece).collect()} == want


def test_pairs_of_one_order_with_thousands_of_products_are_dealt_out(spark):
    held = spark.range(3000).selectExpr("1L as order_id", "id as product_id")
    counts = baskets.pair_counts(held)
    assert counts.count() == 3000 * 2999 // 2 and counts.agg({"together": "max"}).first()[0] == 1


def test_lift_is_the_same_both_ways(small_model):
    found = {(r.product_id, r.companion_id): (r.orders_together, r.lift) for r in baskets.bought_together(small_model).collect()}
    both = [(a, b) for a, b in found if (b, a) in found]
    assert both and all(found[a, b] == found[b, a] for a, b in both)
