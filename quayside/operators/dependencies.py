"""Find columns that (nearly) always determine another one, such as a broker its country.

A column determines another if rows alike in the first are alike in the second. The rows that would
have to go for that to hold are the exceptions. Counting them for every pair of columns means grouping
all rows once per pair, so pairs are pruned first: each value that a group has beyond its first costs at
least one row, and estimates of distinct values and pairs, all from one pass, show where that is too many.
What is left is tried on some rows: these never need more exceptions than their share of those of all rows,
so a pair that has twice as many as allowed there is out.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations, permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Size of the sketches as a power of two, their relative standard error, and how many of these a pair is given before it is pruned.
SKETCH_BITS, ERROR, DOUBT = 12, 0.02, 4
#: About how many rows pairs are tried on.
TRIED = 20_000


def candidates(df: DataFrame, columns: Mapping[str, Column], most_exceptions: float, most_distinct: float) -> list[tuple[str, str]]:
    """Pairs that estimates of distinct values don't rule out."""
    distinct = lambda *values: F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64(*values), SKETCH_BITS))
    estimates = [distinct(column, column.isNull()).alias(name) for name, column in columns.items()]
    estimates += [distinct(columns[a], columns[a].isNull(), columns[b], columns[b].isNull()).alias(f"{a}|{b}") for a, b in combinations(columns, 2)]
    found = df.agg(F.count("*").alias("|"), *estimates).first()
    rows, slack = found["|"], DOUBT * ERROR
    if not rows:
        return []
    together = {frozenset(pair): found[f"{pair[0]}|{pair[1]}"] for pair in combinations(columns, 2)}
    pairs = [
        (a, b) for a, b in permutations(columns, 2)
        if found[a] * (1 - slack) <= most_distinct * rows and found[b] > 1
        and together[frozenset((a, b))] * (1 - slack) - found[a] * (1 + slack) <= most_exceptions * rows
    ]
    if not pairs:
        return []
    tried = exceptions(df.sample(min(1.0, TRIED / rows), seed=1), columns, pairs)
    return [tuple(r) for r in tried.where(F.col("exceptions") <= 2 * most_exceptions * F.col("rows")).select("column", "determines").collect()]


def exceptions(df: DataFrame, columns: Mapping[str, Column], pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """``column``, ``determines``, ``rows``, ``exceptions`` and the first column's distinct ``values`` for each pair."""
    named = [F.struct(F.lit(a).alias("column"), F.lit(b).alias("determines"), columns[a].cast("string").alias("x"), columns[b].cast("string").alias("y")) for a, b in pairs]
    counts = df.select(F.inline(F.array(*named))).groupBy("column", "determines", "x", "y").agg(F.count("*").alias("n"))
    groups = counts.groupBy("column", "determines", "x").agg(F.sum("n").alias("n"), F.max("n").alias("kept"))
    return groups.groupBy("column", "determines").agg(F.sum("n").alias("rows"), F.sum(F.col("n") - F.col("kept")).alias("exceptions"), F.count("*").alias("values"))


def column_dependencies(df: DataFrame, columns: Mapping[str, Column], most_exceptions: float = 0.01, most_distinct: float = 0.5) -> DataFrame:
    """``column``, ``determines``, ``rows`` and ``exceptions`` of every dependency with few exceptions.

    ``columns`` are scalar expressions by name; NULL is a value like any other. At most the share
    ``most_exceptions`` of all rows may be exceptions. Columns with more distinct values than the share
    ``most_distinct`` of rows are keys, which determine everything and aren't listed, nor are columns that
    have one value only, which everything determines.
    """
    pairs = candidates(df, columns, most_exceptions, most_distinct)
    if not pairs:
        return df.sparkSession.createDataFrame([], "column string, determines string, rows long, exceptions long")
    whole = exceptions(df, columns, pairs)
    return whole.where((F.col("exceptions") <= most_exceptions * F.col("rows")) & (F.col("values") <= most_distinct * F.col("rows"))).drop("values")
