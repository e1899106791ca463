"""Repair price books with the least total change.

The ordering checks say which of two prices must be lower. Among all whole-euro prices that keep
these orders, each book gets the ones that lie closest to its old prices, added up over its cells.
A cell may also keep its old price, fraction included.

A price only ever needs a few dozen candidate values: cells that are changed together move until one
of them meets its old price, an unchanged neighbour or MTPL. Choosing a value for every cell is then
a minimum cut: each cell is a chain of candidates whose links cost the change, and an ordering is a
link that can't be cut. Books are independent, so each is solved where its row lies; those without a
broken order aren't touched.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import defaultdict, deque
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators import pricing as P

#: Pairs of cells of which the first must be cheaper.
ORDERS = [(P.CELLS.index(low), P.CELLS.index(high)) for _, low, high in P.CHECK_PAIRS if low != P.MTPL]
ABOVE_MTPL = {P.CELLS.index(high) for _, low, high in P.CHECK_PAIRS if low == P.MTPL}
#: Differences below this are rounding errors of sums.
EXACT = 1e-9


def steps_up(orders: Sequence[tuple[int, int]], cells: int) -> list[int]:
    """For each cell, the longest chain of cheaper ones."""
    steps = [0] * cells
    for _ in range(cells):
        for low, high in orders:
            steps[high] = max(steps[high], steps[low] + 1)
    return steps


def groups(orders: Sequence[tuple[int, int]], cells: int) -> list[list[int]]:
    """Cells that orders connect."""
    group = list(range(cells))
    for _ in range(cells):
        for pair in orders:
            group[pair[0]] = group[pair[1]] = min(group[i] for i in pair)
    return [[i for i in range(cells) if group[i] == g] for g in sorted(set(group))]


STEPS, GROUPS = steps_up(ORDERS, len(P.CELLS)), groups(ORDERS, len(P.CELLS))


def closest(prices: Sequence[float], orders: Sequence[tuple[int, int]], steps: Sequence[int], above: dict[int, float]) -> dict[int, float]:
    """New prices that keep ``orders`` with the least total change, for the cells that ``orders`` name.

    Every order must lead up exactly one of ``steps``. A cell in ``above`` must cost more than its value there.
    """
    cells = sorted({i for pair in orders for i in pair})
    levels = {math.floor(prices[i]) - steps[i] + extra for i in cells for extra in {0, math.ceil(prices[i]) - math.floor(prices[i])}}
    levels |= {math.floor(least) + 1 - steps[i] for i, least in above.items() if i in cells}
    choices = {i: sorted(x for x in {float(y + steps[i]) for y in levels} | {prices[i]} if x > above.get(i, -math.inf)) for i in cells}
    # Node (i, k) is reached from the source if cell i costs at least its k-th choice; every cell costs at least its first.
    room: dict[object, dict[object, float]] = defaultdict(lambda: defaultdict(float))
    node = lambda i, k: "source" if k == 0 else "sink" if k == len(choices[i]) else (i, k)
    for i in cells:
        for k, x in enumerate(choices[i]):
            room[node(i, k)][node(i, k + 1)] += abs(x - prices[i])
            if 0 < k < len(choices[i]) - 1:
                room[node(i, k + 1)][node(i, k)] = math.inf
    for low, high in orders:
        for k, x in enumerate(choices[low]):
            room[node(low, k)][node(high, bisect_right(choices[high], x))] = math.inf
    while "sink" in (reached := search(room)):
        path, at = [], "sink"
        while at != "source":
            path.append((reached[at], at))
            at = reached[at]
        flow = min(room[a][b] for a, b in path)
        for a, b in path:
            room[a][b] -= flow
            room[b][a] += flow
    return {i: next(x for k, x in reversed(list(enumerate(choices[i]))) if node(i, k) in reached) for i in cells}


def search(room: dict[object, dict[object, float]]) -> dict[object, object]:
    """Nodes that can be reached from the source over links with room left, each with the one before it; stops at the sink."""
    before, waiting = {"source": None}, deque(["source"])
    while waiting and "sink" not in before:
        at = waiting.popleft()
        for to, left in room[at].items():
            if left > EXACT and to not in before:
                before[to] = at
                waiting.append(to)
    return before


def repaired(prices: Sequence[float], mtpl: float) -> list[float]:
    """The 24 cells of a book with the least total change that leaves no order broken."""
    new = list(prices)
    for group in GROUPS:
        orders = [pair for pair in ORDERS if pair[0] in group]
        above = {i: mtpl for i in ABOVE_MTPL if i in group}
        if any(prices[low] >= prices[high] for low, high in orders) or any(prices[i] <= least for i, least in above.items()):
            for i, x in closest(prices, orders, STEPS, above).items():
                new[i] = x
    return new


def repair_least(prices: DataFrame) -> DataFrame:
    """``book_id``, ``price_key``, ``old_price``, ``new_price`` and the book's ``total_change`` for every readable book.

    ``mtpl`` and keys that aren't product cells keep their prices.
    """
    grid = P.price_grid(prices)
    broken = f"({P.violation_count_sql()}) > 0"
    books = grid.selectExpr("book_id", P.q(P.MTPL), f"array({', '.join(map(P.q, P.CELLS))}) AS old", f"{broken} AS broken")

    def solved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch.column(name).to_pylist() for name in ("old", "mtpl", "broken")))
            new = [repaired(old, mtpl or 0.0) if broken else old for old, mtpl, broken in rows]
            yield pa.record_batch([*batch.columns[:3], pa.array(new, pa.list_(pa.float64()))], ["book_id", "mtpl", "old", "new"])

    done = books.mapInArrow(solved, "book_id long, mtpl double, old array<double>, new array<double>")
    change = F.aggregate(F.zip_with("new", "old", lambda a, b: F.abs(a - b)), F.lit(0.0), lambda a, b: a + b)
    others = P.accepted_unknown_rows(prices, grid).groupBy("book_id").agg(F.collect_list(F.struct("price_key", F.col("price").alias("old_price"), F.col("price").alias("new_price"))).alias("others"))
    cells = F.transform(F.arrays_zip(F.lit(list(P.CELLS)).alias("k"), "old", "new"), lambda x: F.struct(x["k"].alias("price_key"), x["old"].alias("old_price"), x["new"].alias("new_price")))
    mtpl = F.when(F.col("mtpl").isNotNull(), F.array(F.struct(F.lit(P.MTPL).alias("price_key"), F.col("mtpl").alias("old_price"), F.col("mtpl").alias("new_price"))))
    none = F.filter(cells, lambda x: F.lit(False))
    every = F.concat(cells, F.coalesce(mtpl, none), F.coalesce("others", none))
    return done.join(others, "book_id", "left").select("book_id", change.alias("total_change"), F.inline(every)).select("book_id", "price_key", "old_price", "new_price", "total_change")
