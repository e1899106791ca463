"""Premium outliers and causes of rising rejections against plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
from collections import Counter, defaultdict
from itertools import combinations
from statistics import median

import pytest
from pyspark.sql import functions as F

from quayside.jobs import policies
from quayside.operators import causes, outliers


def fails(r):
    empty = lambda text: text is None or text.strip(" ") == ""
    return empty(r["plate_number"]) or empty(r["policy_number"]) or r["driver_age"] is None or not 18 <= r["driver_age"] <= 100


def plain_outliers(rows):
    once = {r["record_id"]: r for r in rows if not fails(r)}.values()
    segment = lambda r: (r["product"], r["variant"], r["deductible"])
    valid = lambda p: p is not None and math.isfinite(p) and p > 0
    premiums = defaultdict(list)
    for r in once:
        if valid(r["premium"]):
            premiums[segment(r)].append(r["premium"])
    usual = {s: median(x) for s, x in premiums.items()}
    spread = {s: median(abs(p - usual[s]) for p in x) for s, x in premiums.items()}
    out = set()
    for r in once:
        s, p = segment(r), r["premium"]
        if p is not None and (not valid(p) or abs(p - usual[s]) > 10 * spread[s]):
            out.add((r["record_id"], r["broker_id"], str(p), "far" if valid(p) else "invalid", usual.get(s), spread.get(s)))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_premium_outliers(spark, scale):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    want = plain_outliers([r.asDict() for r in spark.read.parquet(f"{tables}/policy_records.parquet").collect()])
    got = [(r[0], r[1], str(r[2]), *r[3:]) for r in policies.premium_outliers(spark, tables).collect()]
    assert len(got) == len(want) > 5 and set(got) == want


def test_medians_are_exact_in_groups_of_any_size(spark):
    draw = random.Random(2)
    groups = {name: [draw.choice([draw.randrange(9), draw.random()]) * 1.0 for _ in range(size)] for name, size in ((None, 1), ("a", 2), ("b", 3), ("c", 40_000), ("d", 30_001), ("e", 100))}
    rows = [(name, x) for name, values in groups.items() for x in values] + [("f", None), ("a", None)]
    got = outliers.medians(spark.createDataFrame(rows, "name string, x double").repartition(7), ["name"], "x", "m").collect()
    assert {r["name"]: r["m"] for r in got} == {name: median(values) for name, values in groups.items()}


def plain_causes(rows):
    traits = ("broker_id", "product", "variant", "deductible", "country")
    value = lambda r, t: (r["driver"] and r["driver"]["country"]) if t == "country" else r[t]
    total, rejected = Counter(), Counter()
    for r in rows:
        day = r["received_at"].date()
        week = day - dt.timedelta(day.weekday())
        for size in range(4):
            for names in combinations(traits, size):
                key = (week, names, tuple(value(r, t) for t in names))
                total[key] += 1
                rejected[key] += fails(r)
    found = {}
    for week, names, values in total:
        last = week - dt.timedelta(7)
        rise = lambda n, v: rejected[week, n, v] - rejected[last, n, v]
        whole = rise((), ())
        if names and (last, (), ()) in total and whole > 0 and 2 * rise(names, values) >= whole:
            if rise(names, values) * total[week, (), ()] >= 2 * total[week, names, values] * whole:
                found[week, names, values] = rise(names, values), whole
    return {
        (week, ",".join(names), *(dict(zip(names, values)).get(t) for t in traits), *rises) for (week, names, values), rises in found.items()
        if not any(w == week and set(zip(n, v)) < set(zip(names, values)) and r[0] >= rises[0] for (w, n, v), r in found.items())
    }


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_causes_of_rising_rejections(spark, scale):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    want = plain_causes([r.asDict() for r in spark.read.parquet(f"{tables}/policy_records.parquet").collect()])
    got = policies.rejection_rise_causes(spark, tables).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_planted_causes_of_one_to_three_values(spark):
    """Made-up records: from one week to the next, only those with the planted values together are rejected more often.

    Each planted value alone is so common that it doesn't stand out.
    """
    draw = random.Random(6)
    planted = [{"broker_id": 3}, {"product": "casco", "variant": None}, {"broker_id": 1, "deductible": 200, "country": "DE"}]
    rows = []
    for pair, cause in enumerate(planted):
        for week in (0, 1):
            for _ in range(3000):
                r = {"broker_id": draw.randrange(5), "product": draw.choice(["casco", "mtpl", "x"]), "variant": draw.choice([None, "basic", "premium"]), "deductible": draw.choice([100, 200, None]), "country": draw.choice(["DE", "FR", None])}
                r |= {k: v for k, v in cause.items() if draw.random() < (0, 0, 0.35, 0.65)[len(cause)]}
                bad = week and all(r[k] == v for k, v in cause.items())
                rows.append((*r.values(), dt.datetime(2026, 1, 5) + dt.timedelta(days=21 * pair + 7 * week + draw.randrange(7)), "P", "" if bad else "A", 30))
    kind = "broker_id long, product string, variant string, deductible int, country string, received_at timestamp, plate_number string, policy_number string, driver_age long"
    records = spark.createDataFrame(rows, kind).withColumn("driver", F.struct("country")).drop("country")
    got = causes.rejection_rise_causes(records).orderBy("week_start").collect()
    assert [r["traits"] for r in got] == [",".join(cause) for cause in planted]
    assert [{k: r[k] for k in cause} for r, cause in zip(got, planted)] == planted
