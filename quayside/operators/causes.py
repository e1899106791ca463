"""Name the combinations of values behind a rise in rejections.

Rows are first counted by week and all compared columns together. Each count then also stands, with a
minus sign, in the week after, so that one aggregation over grouping sets gives the rise of every
combination of up to three columns, without joining weeks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.dates import utc_date
from quayside.operators.validation import STANDARD_CHECKS, Check, Validation
from quayside.session import stored

#: Columns whose values may explain a rise, by the name they get.
TRAITS = {"broker_id": "broker_id", "product": "product", "variant": "variant", "deductible": "deductible", "country": "driver.country"}
MOST_TRAITS = 3


def rejection_rise_causes(records: DataFrame, checks: Sequence[Check] = STANDARD_CHECKS, traits: Mapping[str, str] = TRAITS) -> DataFrame:
    """Per week (from Monday, UTC) with more rejected records than the week before: the segments that explain it.

    A segment is a value for one to three of ``traits``. It explains the rise if it has at least half of it, and
    at least twice its share of the week's rows, unless a segment with fewer of the same values rose as much.
    Weeks that follow one without records are left out. ``traits`` names the segment's columns; the others
    are NULL.
    """
    week = F.trunc(utc_date(F.col("received_at")), "week").alias("week_start")
    failed = Validation(records, checks).any_failed
    counts = records.groupBy(week, *(F.col(source).alias(name) for name, source in traits.items())).agg(F.count("*").alias("rows"), F.count_if(failed).alias("rejected"))
    none = F.lit(0).cast("long")
    here = F.struct("week_start", "rows", none.alias("rows_before"), F.col("rejected").alias("rise"))
    after = F.struct(F.date_add("week_start", 7).alias("week_start"), none.alias("rows"), F.col("rows").alias("rows_before"), (-F.col("rejected")).alias("rise"))
    changes = counts.select(*traits, F.inline(F.array(here, after)))
    sets = [[F.col("week_start"), *map(F.col, chosen)] for size in range(MOST_TRAITS + 1) for chosen in combinations(traits, size)]
    free: list[Column] = [F.grouping(name).alias(f"_{name}") for name in traits]
    rises = changes.groupingSets(sets, "week_start", *traits).agg(F.sum("rows").alias("rows"), F.sum("rows_before").alias("rows_before"), F.sum("rise").alias("rise"), *free)
    rises = rises.where("rise > 0")
    named = F.array_compact(F.array(*(F.when(F.col(f"_{name}") == 0, F.lit(name)) for name in traits)))
    # Stored, since the weeks' own rises and both sides of the comparison below are taken from it.
    rises = stored(rises.withColumn("names", named).drop(*(f"_{name}" for name in traits)), "rises")
    weeks = rises.where((F.size("names") == 0) & (F.col("rows_before") > 0)).select("week_start", F.col("rows").alias("week_rows"), F.col("rise").alias("week_rise"))
    half = 2 * F.col("rise") >= F.col("week_rise")
    much = F.col("rise").cast("decimal(38,0)") * F.col("week_rows") >= 2 * F.col("rows").cast("decimal(38,0)") * F.col("week_rise")
    found = rises.where(F.size("names") > 0).join(weeks, "week_start").where(half & much)
    other = found.select(*(F.col(name).alias(f"o_{name}") for name in ("week_start", "names", "rise", *traits)))
    within = (F.col("week_start") == F.col("o_week_start")) & (F.size("o_names") < F.size("names")) & (F.col("o_rise") >= F.col("rise"))
    for name in traits:
        within &= ~F.array_contains("o_names", name) | (F.array_contains("names", name) & F.col(name).eqNullSafe(F.col(f"o_{name}")))
    return found.join(other, within, "left_anti").select("week_start", F.array_join("names", ",").alias("traits"), *traits, "rise", "week_rise")
