"""Find values far from the middle of their group, with exact medians at any size.

Sorting a large group to find its median would put the group into one task. A quantile sketch, which
every task fills on its own, first gives two values that the median must lie between. Only the rows
between them are then counted by value; those below matter by their number alone.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.session import stored

#: The sketch errs by less than one in this many ranks, and brackets the median by ten times as much on either side.
SKETCH = 1000
BRACKET = 10 / SKETCH

SEGMENT = ("product", "variant", "deductible")


def with_group(df: DataFrame, groups: DataFrame, by: Sequence[str]) -> DataFrame:
    """``df`` with the other columns of its group, NULL being a value like any other."""
    renamed = groups.withColumnsRenamed({name: f"_{name}" for name in by})
    same = reduce(Column.__and__, (F.col(name).eqNullSafe(F.col(f"_{name}")) for name in by))
    return df.join(renamed, same, "left").drop(*(f"_{name}" for name in by))


def medians(df: DataFrame, by: Sequence[str], value: str, name: str) -> DataFrame:
    """The exact median of the numbers ``value`` per group, the mean of the middle two if their number is even.

    NULLs are left out; groups of only those have no row.
    """
    rows = df.where(F.col(value).isNotNull()).select(*by, F.col(value).alias("_value"))
    sketch = F.percentile_approx("_value", [0.5 - BRACKET, 0.5 + BRACKET], SKETCH)
    near = with_group(rows, rows.groupBy(*by).agg(sketch.alias("_near"), F.count("*").alias("_size")), by)
    inside = F.when(F.col("_value") >= F.col("_near")[0], F.col("_value"))
    counts = near.where(F.col("_value") <= F.col("_near")[1]).groupBy(*by, "_size", inside.alias("_value")).agg(F.count("*").alias("_rows"))
    up_to = F.sum("_rows").over(Window.partitionBy(*by).orderBy(F.col("_value").asc_nulls_first()))
    middle = [F.min(F.when(F.col("_up_to") >= F.floor((F.col("_size") + extra) / 2), F.col("_value"))) for extra in (1, 2)]
    return counts.withColumn("_up_to", up_to).groupBy(*by).agg(((middle[0] + middle[1]) / 2).alias(name))


def premium_outliers(accepted: DataFrame, times: float = 10.0, by: Sequence[str] = SEGMENT) -> DataFrame:
    """Records whose premium can't be right or is unusual for their segment, once each.

    ``reason`` is ``invalid`` for premiums that are NaN, infinite or not above 0, and ``far`` for those more
    than ``times`` the segment's ``spread`` away from its ``median``. The spread is the median distance from
    the median; both come from valid premiums. Records without a premium are left out.
    """
    once = stored(accepted.where("premium IS NOT NULL").select("record_id", "broker_id", "premium", *by).dropDuplicates(["record_id"]), "premiums")
    valid = (F.col("premium") > 0) & (F.col("premium") < float("inf"))
    usual = medians(once.where(valid), by, "premium", "median")
    distance = F.abs(F.col("premium") - F.col("median"))
    compared = with_group(once, usual, by)
    spreads = medians(compared.where(valid).withColumn("distance", distance), by, "distance", "spread")
    reason = F.when(~valid, "invalid").when(distance > times * F.col("spread"), "far")
    return with_group(compared, spreads, by).select("record_id", "broker_id", "premium", reason.alias("reason"), "median", "spread").where("reason IS NOT NULL")
