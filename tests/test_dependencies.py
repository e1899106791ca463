"""Columns that determine others, against a count over all pairs of columns."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import permutations

from pyspark.sql import functions as F

from quayside.jobs import policies
from quayside.operators.dependencies import column_dependencies


def plain(rows, names):
    out = set()
    for a, b in permutations(range(len(names)), 2):
        groups = defaultdict(Counter)
        for r in rows:
            groups[r[a]][r[b]] += 1
        exceptions = sum(c.total() - max(c.values()) for c in groups.values())
        if exceptions <= 0.01 * len(rows) and len(groups) <= 0.5 * len(rows) and len({r[b] for r in rows}) > 1:
            out.add((names[a], names[b], len(rows), exceptions))
    return out


def test_equals_a_count_over_all_pairs(spark):
    draw = random.Random(7)
    rows = []
    for i in range(5000):
        city = draw.choice([None, *range(200)])
        region = None if city is None else city % 9
        rows.append((i, city, region if draw.random() < 0.995 else 8, region if draw.random() < 0.97 else 8, draw.randrange(40), 1))
    names = ["key", "city", "region", "often", "free", "same"]
    got = column_dependencies(spark.createDataFrame(rows, names), {name: F.col(name) for name in names}).collect()
    assert {tuple(r) for r in got} == plain(rows, names) and {r[:2] for r in got} == {("city", "region")}


def test_policy_events(spark, sf_dir):
    got = {r[:2]: r["exceptions"] for r in policies.column_dependencies(spark, sf_dir).collect()}
    assert got["source_file", "received_date"] == 0
