"""Repeated repairs of edited price books against a plain replay of each book."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from quayside.jobs.prices import price_book_history
from quayside.operators import price_history, pricing

VARIANTS, DEDUCTIBLES, PRODUCTS = ("compact", "basic", "comfort", "premium"), (100, 200, 500), ("limited_casco", "casco")


def swept(book):
    """One repair sweep over a dict of prices; Python rounds halves to even."""
    book, floor = dict(book), book.get("mtpl", 0)
    at = lambda p, v, d: f"{p}_{v}_{d}"
    for v in VARIANTS:
        for d in DEDUCTIBLES:
            low, high = at("limited_casco", v, d), at("casco", v, d)
            if floor >= book[low]:
                book[low] = float(round(floor + 1))
            if book[low] >= book[high]:
                book[high] = float(round(book[low] + 1))
    for p in PRODUCTS:
        for d in DEDUCTIBLES:
            for under, over in (("basic", "comfort"), ("comfort", "premium")):
                if book[at(p, over, d)] <= book[at(p, under, d)]:
                    book[at(p, over, d)] = float(round(book[at(p, under, d)] * 1.07))
    for p in PRODUCTS:
        for v in VARIANTS:
            for more, less, factor in ((200, 100, 0.9), (500, 200, 0.8)):
                if book[at(p, v, more)] >= book[at(p, v, less)]:
                    book[at(p, v, more)] = float(round(book[at(p, v, 100)] * factor))
    return book


def plain(prices, edits):
    """Rows of the history, and the last prices of every book."""
    books, rows = {}, []
    for r in prices:
        books.setdefault(r["book_id"], {}).setdefault(r["price_key"], set()).add("nan" if r["price"] is not None and math.isnan(r["price"]) else r["price"])
    cells = {f"{p}_{v}_{d}" for p in PRODUCTS for v in VARIANTS for d in DEDUCTIBLES}
    fine = lambda b: cells <= b.keys() and all(len(x) == 1 and isinstance(y := min(x, key=str), float) and math.isfinite(y) for x in b.values())
    books = {i: {k: min(x) for k, x in b.items()} for i, b in books.items() if fine(b)}
    edits = {e["edit_id"]: e for e in edits if e["book_id"] in books and e["price"] is not None and math.isfinite(e["price"])}.values()
    for i, book in books.items():
        days = {None: []}
        for e in sorted((e for e in edits if e["book_id"] == i), key=lambda e: (e["edited_at"], e["edit_id"])):
            days.setdefault(e["edited_at"].date(), []).append(e)
        for run, (day, today) in enumerate(days.items()):
            book = book | {e["price_key"]: e["price"] for e in today}
            after = swept(book)
            rows += [(i, run, day, k, k in {e["price_key"] for e in today}, book[k], after[k]) for k in book if book[k] != after[k]]
            book = after
        books[i] = book
    return sorted(rows, key=lambda r: (r[0], r[1], r[3])), books


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_equals_a_replay_of_every_book(spark, small_dir, scale, tmp_path):
    tables = small_dir.replace("sf0.001", scale)
    rows = lambda name: [r.asDict() for r in spark.read.parquet(f"{tables}/{name}.parquet").collect()]
    want, books = plain(rows("price_books"), rows("price_edits"))
    got = price_book_history(spark, tables, str(tmp_path)).collect()
    assert sorted(map(tuple, got), key=lambda r: (r[0], r[1], r[3])) == want
    stored = {}
    for r in spark.read.parquet(f"{tmp_path}/books").collect():
        stored[r["book_id"]] = {k: r[k] for k in pricing.KNOWN_KEYS if r[k] is not None}
    for r in spark.read.parquet(f"{tmp_path}/other_prices").collect():
        stored[r["book_id"]][r["price_key"]] = r["price"]
    assert stored == books
    edits = spark.read.parquet(f"{tables}/price_edits.parquet").select("edit_id").distinct().count()
    unusable = spark.read.parquet(f"{tmp_path}/unusable_edits")
    assert 0 < unusable.count() < edits and {r[0] for r in unusable.select("reason").distinct().collect()} <= {"bad_price", "no_book"}


def test_day_by_day_gives_the_same_runs(spark, small_dir, tmp_path):
    grid = pricing.price_grid(spark.read.parquet(f"{small_dir}/price_books.parquet"))
    edits, _ = price_history.sort_edits(spark.read.parquet(f"{small_dir}/price_edits.parquet"), grid)
    changes = lambda books: {tuple(r) for r in books.selectExpr("book_id", "inline(changes)").collect()}
    books, parts = price_history.replay(grid, edits.limit(0)), set()
    for i, (since, until) in enumerate([(dt.datetime(2026, 1, 1), dt.datetime(2026, 3, 7)), (dt.datetime(2026, 3, 7), dt.datetime(2027, 1, 1))]):
        parts |= changes(books)
        books.write.parquet(f"{tmp_path}/{i}")
        stored = spark.read.parquet(f"{tmp_path}/{i}")
        books = price_history.replay(stored, edits.where(edits.edited_at.between(since, until - dt.timedelta(microseconds=1))))
    assert parts | changes(books) == changes(price_history.replay(grid, edits))
