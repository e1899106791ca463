"""Repairs with the least total change against a search of all prices, and over whole tables."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter

from quayside.jobs.prices import price_least_change
from quayside.operators import least_change, pricing


def least_total(prices, orders, above):
    """The smallest total change over every choice of whole prices in reach, or the old one, for each cell."""
    choices = [sorted({p, *range(math.floor(min(prices)) - 4, math.ceil(max([*prices, *above.values()])) + 5)}) for p in prices]
    totals = (sum(abs(x - p) for x, p in zip(new, prices)) for new in itertools.product(*choices)
              if all(new[a] < new[b] for a, b in orders) and all(new[i] > x for i, x in above.items()))
    return min(totals)


def test_no_other_prices_are_closer():
    draw = random.Random(3)
    shapes = [[(0, 1), (1, 2)], [(0, 1), (0, 2), (1, 3), (2, 3)], [(0, 1), (2, 1), (2, 3)]]
    for i in range(120):
        orders = shapes[i % 3]
        cells = 1 + max(map(max, orders))
        prices = [draw.choice([draw.randrange(5), draw.randrange(5), draw.randrange(20) / 4]) * 1.0 for _ in range(cells)]
        above = {0: draw.randrange(12) / 4} if i % 2 else {}
        steps = [0, 1, 0, 1] if i % 3 == 2 else least_change.steps_up(orders, cells)
        new = least_change.closest(prices, orders, steps, above)
        assert all(new[a] < new[b] for a, b in orders) and all(new[k] > x for k, x in above.items())
        assert all(new[k] == prices[k] or new[k] % 1 == 0 for k in new)
        assert math.isclose(sum(abs(new[k] - prices[k]) for k in new), least_total(prices, orders, above)), (prices, orders, above, new)


def test_no_rule_is_broken_and_clean_books_stay(spark, sf_dir, tmp_path):
    prices = spark.read.parquet(f"{sf_dir}/price_books.parquet")
    got = price_least_change(spark, sf_dir, str(tmp_path)).persist()
    new = got.withColumnRenamed("new_price", "price")
    assert pricing.violations(pricing.price_grid(new)).count() == 0
    grid = pricing.price_grid(prices)
    accepted = prices.join(grid.select("book_id"), "book_id", "left_semi").select("book_id", "price_key", "price").distinct()
    assert Counter(map(tuple, accepted.collect())) == Counter((r["book_id"], r["price_key"], r["old_price"]) for r in got.collect())
    changed = {r["book_id"] for r in got.where("new_price != old_price").collect()}
    assert changed == {r["book_id"] for r in pricing.violations(grid).select("book_id").distinct().collect()}
    assert got.where("new_price != old_price AND (price_key NOT LIKE '%casco%' OR new_price % 1 != 0)").count() == 0
    sums = got.groupBy("book_id").agg({"total_change": "min"}).join(got.selectExpr("book_id", "abs(new_price - old_price) AS d").groupBy("book_id").sum("d"), "book_id")
    assert all(math.isclose(r[1], r[2], abs_tol=1e-9) for r in sums.collect())
    assert spark.read.parquet(f"{tmp_path}/rejected").select("book_id").distinct().count() == prices.select("book_id").distinct().count() - grid.count()
