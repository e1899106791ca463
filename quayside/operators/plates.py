"""Vehicle plates: pairs that a typing error can explain, and sketches that count vehicles over any days.

One wrong, missing, extra or swapped letter leaves two plates alike but for one letter of each. So every
distinct plate is listed under itself and under what is left without each of its letters in turn; plates
that meet there are compared. A common plate is listed once, and few others can share an entry: they
differ from it by one letter in one place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.dates import utc_date
from quayside.operators.portfolio import plain_form

#: Hashes that a sketch keeps, as a power of two; counts are within about 3% (two standard errors).
SKETCH_BITS = 12


def one_error(a: Column, b: Column) -> Column:
    """Whether one letter that is wrong, missing or too many, or two swapped neighbours, turn ``a`` into ``b``."""
    place = F.filter(F.sequence(F.lit(1), F.greatest(F.length(a), F.lit(1))), lambda i: F.substr(a, i, F.lit(1)) != F.substr(b, i, F.lit(1)))
    first = F.get(place, F.lit(0))
    swapped = (F.length(a) == F.length(b)) & (F.size(place) == 2) & (F.get(place, F.lit(1)) == first + 1)
    swapped &= (F.substr(a, first, F.lit(1)) == F.substr(b, first + 1, F.lit(1))) & (F.substr(a, first + 1, F.lit(1)) == F.substr(b, first, F.lit(1)))
    return (F.levenshtein(a, b) == 1) | F.coalesce(swapped, F.lit(False))


def mistyped_plates(events: DataFrame, least_length: int = 4) -> DataFrame:
    """Pairs of plates that one typing error sets apart: ``plate``, ``other`` (the rarer one), ``policies`` and ``other_policies``.

    Plates are compared in their plain form; those shorter than ``least_length`` are alike by chance and left out.
    The counts are of policies that name the plate. Of equally rare plates, ``plate`` is the smaller text.
    """
    named = events.select(plain_form("plate_number").alias("plate"), plain_form("policy_number").alias("policy")).where(F.length("plate") >= least_length)
    plates = named.groupBy("plate").agg(F.count_distinct("policy").alias("policies"))
    without = F.transform(F.sequence(F.lit(1), F.length("plate")), lambda i: F.concat(F.substr("plate", F.lit(1), i - 1), F.substr("plate", i + 1)))
    entries = plates.select("plate", "policies", F.explode(F.array_distinct(F.concat(F.array("plate"), without))).alias("entry"))
    other = entries.select("entry", F.col("plate").alias("other"), F.col("policies").alias("other_policies"))
    rarer = (F.col("other_policies") < F.col("policies")) | ((F.col("other_policies") == F.col("policies")) & (F.col("other") > F.col("plate")))
    pairs = entries.join(other, "entry").where(rarer & one_error(F.col("plate"), F.col("other")))
    return pairs.select("plate", "other", "policies", "other_policies").distinct()


def vehicle_sketches(events: DataFrame) -> DataFrame:
    """One sketch of the vehicles per broker and UTC arrival day: ``broker_id``, ``day`` and ``vehicles``.

    Sketches of other deliveries can be added as further rows; a vehicle counts once however often it is there.
    """
    plates = events.select("broker_id", utc_date(F.col("received_at")).alias("day"), plain_form("plate_number").alias("plate"))
    return plates.where("plate != ''").groupBy("broker_id", "day").agg(F.theta_sketch_agg("plate", SKETCH_BITS).alias("vehicles"))


def vehicles_between(sketches: DataFrame, first: dt.date, last: dt.date, *by: str) -> DataFrame:
    """Vehicles from ``first`` to ``last`` (both included) per ``by``, as one sketch each; no event is read again."""
    return sketches.where(F.col("day").between(first, last)).groupBy(*by).agg(F.theta_union_agg("vehicles", SKETCH_BITS).alias("vehicles"))


def monthly_vehicles(sketches: DataFrame) -> DataFrame:
    """Per broker and month about how many vehicles it sent, and how many of them already in the month before.

    ``broker_id``, ``month`` (its first day), ``vehicles`` and ``returning``.
    """
    months = sketches.groupBy("broker_id", F.trunc("day", "month").alias("month")).agg(F.theta_union_agg("vehicles", SKETCH_BITS).alias("own"))
    before = months.select(F.col("broker_id").alias("_broker"), F.add_months("month", 1).alias("_month"), F.col("own").alias("before"))
    both = months.join(before, F.col("broker_id").eqNullSafe(F.col("_broker")) & (F.col("month") == F.col("_month")), "left")
    returning = F.when(F.col("before").isNull(), F.lit(0)).otherwise(F.theta_sketch_estimate(F.theta_intersection("own", "before")))
    return both.select("broker_id", "month", F.theta_sketch_estimate("own").alias("vehicles"), returning.cast("long").alias("returning"))
