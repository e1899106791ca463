"""Cover over time, mistyped plates and vehicle counts against plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from itertools import combinations

from pyspark.sql import functions as F

from quayside.jobs import portfolio as jobs
from quayside.operators import plates, portfolio


def test_cover_equals_a_count_at_every_instant(spark):
    draw, start = random.Random(5), dt.datetime(2026, 1, 1)
    events = []
    for i in range(400):
        at = start + dt.timedelta(days=draw.randrange(60))
        events.append((draw.choice(["P-1", "p1", "P2", "P3", "P4", "P5", " "]), draw.choice(["AB 1", "ab1", "CD2", "EF3"]), draw.choice([17, 30, 30, 30]), at, start, i))
    events += events[:20]
    kind = "policy_number string, plate_number string, driver_age long, event_ts timestamp, received_at timestamp, record_id long"
    records = spark.createDataFrame(events, kind)
    records = records.withColumns({c: F.lit(None).cast("string") for c in ("product", "variant", "deductible", "premium")})
    levels = defaultdict(list)
    for r in portfolio.cover_levels(records).collect():
        levels[r["plate"]].append((r["since"], r["until"], r["policies"]))
    plain = lambda text: "".join(c for c in text.upper() if c.isalnum())
    for day in range(61):
        now = start + dt.timedelta(days=day, hours=1)
        latest = {}
        for policy, plate, age, at, _, i in sorted(events, key=lambda e: (e[3], e[5])):
            if age == 30 and plain(policy) and at <= now:
                latest[plain(policy)] = plain(plate)
        for plate in ("AB1", "CD2", "EF3"):
            held = [n for since, until, n in levels[plate] if since <= now and (until is None or now < until)]
            assert sum(held) == list(latest.values()).count(plate) and len(held) <= 1


def one_error(a, b):
    if len(a) == len(b):
        at = [i for i in range(len(a)) if a[i] != b[i]]
        return len(at) == 1 or len(at) == 2 and at[1] == at[0] + 1 and a[at[0]] == b[at[1]] and a[at[1]] == b[at[0]]
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_mistyped_plates_are_all_pairs_within_one_error(spark):
    draw = random.Random(8)
    texts = {"".join(draw.choice("AB12") for _ in range(draw.randrange(3, 8))) for _ in range(150)} | {"AABB11", "AABB1"}
    events = [(t, f"P{n}") for t in texts for n in range(1 + len(t) % 3)] + [("AAAA", f"Q{n}") for n in range(500)] + [(None, "P"), ("--", "P")]
    policies = defaultdict(set)
    for plate, policy in events:
        policies[plate].add(policy)
    want = set()
    for a, b in combinations(sorted(t for t in policies if t and t.isalnum() and len(t) >= 4), 2):
        if one_error(a, b):
            a, b = sorted((a, b), key=lambda t: (-len(policies[t]), t))
            want.add((a, b, len(policies[a]), len(policies[b])))
    got = plates.mistyped_plates(spark.createDataFrame(events, "plate_number string, policy_number string")).collect()
    assert len(got) == len(want) > 50 and {tuple(r) for r in got} == want


def test_vehicle_counts_come_close_without_the_events(spark, sf_dir, tmp_path):
    events = spark.read.parquet(f"{sf_dir}/policy_records.parquet")
    seen = defaultdict(set)
    for r in events.select("broker_id", "received_at", portfolio.plain_form("plate_number").alias("plate")).where("plate != ''").collect():
        seen[r[0], r[1].date().replace(day=1)].add(r[2])
    got = jobs.monthly_vehicles(spark, sf_dir, str(tmp_path)).collect()
    assert {(r[0], r[1]) for r in got} == seen.keys()
    for broker, month, vehicles, returning in got:
        own, before = seen[broker, month], seen.get((broker, (month - dt.timedelta(1)).replace(day=1)), set())
        assert abs(vehicles - len(own)) <= 0.05 * len(own) and abs(returning - len(own & before)) <= 2 + 0.05 * len(own)
    first, last = dt.date(2026, 2, 10), dt.date(2026, 5, 3)
    span = plates.vehicles_between(spark.read.parquet(f"{tmp_path}/daily"), first, last).select(F.theta_sketch_estimate("vehicles")).first()[0]
    exact = events.where(F.to_date("received_at").between(first, last)).select(portfolio.plain_form("plate_number").alias("p")).where("p != ''").distinct().count()
    assert abs(span - exact) <= 0.05 * exact
