"""Repair price books again and again as their prices are edited.

A book's first run repairs it as delivered; every later day with edits is its next run: the
day's edits are set on the prices that the run before left, then the repair sweep runs once.
Each run needs the one before, but books don't need each other, and some have hundreds of runs.
So a book's days are gathered into one row and folded over its prices in a single expression:
there is one shuffle per input, however many runs there are, and no book waits for another.

The result keeps each book's prices and last run, so later edits can be replayed on it.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.dates import utc_date
from quayside.operators import pricing as P

PRICES = "struct<" + ", ".join(f"{k}: double" for k in P.KNOWN_KEYS) + ">"
CHANGES = "array<struct<run: int, run_date: date, price_key: string, edited: boolean, price_before: double, price_after: double>>"


def sort_edits(edits: DataFrame, books: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Edits that can be applied, once each, and the others with their ``reason``.

    The reason is ``bad_price`` (NULL, NaN or infinite) or ``no_book`` (not among ``books``).
    """
    once = edits.dropDuplicates(["edit_id"])
    finite = F.coalesce(F.abs("price") < float("inf"), F.lit(False))
    held = once.join(books.select("book_id", F.lit(True).alias("_held")), "book_id", "left")
    reason = F.when(~finite, "bad_price").when(F.col("_held").isNull(), "no_book")
    judged = held.withColumn("reason", reason).drop("_held")
    return judged.where("reason IS NULL").drop("reason"), judged.where("reason IS NOT NULL")


def latest_prices(edits: DataFrame, *by: str) -> DataFrame:
    """Per book, price key and ``by``: the price that was set last."""
    return edits.groupBy("book_id", *by, "price_key").agg(F.max_by("price", F.struct("edited_at", "edit_id")).alias("price"))


def edit_days(edits: DataFrame) -> DataFrame:
    """Per book its ``days`` in order, each with the last price of every known key that was set on it.

    A row is bounded by days and known keys, not by the number of edits.
    """
    latest = latest_prices(edits.withColumn("run_date", utc_date(F.col("edited_at"))), "run_date")
    known = F.when(F.col("price_key").isin(*P.KNOWN_KEYS), F.struct("price_key", "price"))
    days = latest.groupBy("book_id", "run_date").agg(F.map_from_entries(F.collect_list(known)).alias("prices"))
    return days.groupBy("book_id").agg(F.sort_array(F.collect_list(F.struct("run_date", F.map_entries("prices").alias("prices")))).alias("days"))


def _of(struct: str, sql: str) -> str:
    """``sql`` with its columns taken from ``struct``."""
    return re.sub(r"`(\w+)`", rf"{struct}.`\1`", sql)


def _let(value: str, name: str, result: str) -> str:
    """SQL for ``result`` with ``name`` standing for ``value``, which is worked out once."""
    return f"transform(array({value}), {name} -> {result})[0]"


def _struct(values: dict[str, str]) -> str:
    return f"named_struct({', '.join(f'{k!r}, {v}' for k, v in values.items())})"


def _sweep(prices: str) -> str:
    """SQL for the struct ``prices`` after one repair sweep."""
    for stage in P.stages():
        fixes = {fix.target: fix for fix in stage}
        kept = {k: f"p.`{k}`" for k in P.KNOWN_KEYS}
        changed = {k: f"CASE WHEN {_of('p', fix.hit)} THEN {_of('p', fix.new)} ELSE p.`{k}` END" for k, fix in fixes.items()}
        prices = _let(prices, "p", _struct(kept | changed))
    return prices


def _one_run() -> str:
    """SQL for a book's state after one more day."""
    edited = _struct({k: f"coalesce(day.prices[{k!r}], book.prices.`{k}`)" for k in P.KNOWN_KEYS})
    change = "named_struct('run', book.run + 1, 'run_date', day.run_date, 'price_key', '{k}', 'edited', map_contains_key(day.prices, '{k}'), 'price_before', b.`{k}`, 'price_after', a.`{k}`)"
    changes = ", ".join(f"CASE WHEN a.`{k}` != b.`{k}` THEN {change.format(k=k)} END" for k in P.CELLS)
    state = _struct({"run": "book.run + 1", "prices": "a", "changes": f"concat(book.changes, array_compact(array({changes})))"})
    return _let(edited, "b", _let(_sweep("b"), "a", state))


def replay(books: DataFrame, edits: DataFrame) -> DataFrame:
    """Every book after all its runs: ``book_id``, the known prices, ``run`` and ``changes``.

    ``books`` are rows of :func:`~quayside.operators.pricing.price_grid`, repaired first as run 0, or
    rows that this function returned, which go on from their ``run``. ``edits`` come from
    :func:`sort_edits`. ``changes`` has an entry for each price that a run's sweep changed.
    """
    started = "run" in books.columns
    first = "array()" if started else "array(named_struct('run_date', CAST(NULL AS DATE), 'prices', CAST(map() AS map<string, double>)))"
    days = "transform(coalesce(days, array()), d -> named_struct('run_date', d.run_date, 'prices', map_from_entries(d.prices)))"
    start = _struct({"run": "run" if started else "-1", "prices": f"CAST({_struct({k: P.q(k) for k in P.KNOWN_KEYS})} AS {PRICES})", "changes": f"CAST(array() AS {CHANGES})"})
    joined = books.join(edit_days(edits), "book_id", "left")
    done = joined.selectExpr("book_id", f"aggregate(concat({first}, {days}), {start}, (book, day) -> {_one_run()}) AS book")
    return done.select("book_id", "book.prices.*", "book.run", "book.changes")


def other_prices(stored: DataFrame, edits: DataFrame) -> DataFrame:
    """Prices under keys that the repair doesn't know, with ``edits`` set on them; no run changes these."""
    unknown = edits.where(~F.col("price_key").isin(*P.KNOWN_KEYS))
    before = stored.select("book_id", "price_key", "price")
    return latest_prices(before.unionByName(unknown.select("book_id", "price_key", "price", "edited_at", "edit_id"), allowMissingColumns=True))
