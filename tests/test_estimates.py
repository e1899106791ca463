"""Estimates and samples held to their stated error bounds against exact answers."""

from __future__ import annotations

import math
import os

import pytest

from quayside.jobs import policies, prices
from tests.conftest import duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def _within(estimate, exact):
    return abs(estimate - exact) <= (5 if exact < 100 else 0.05 * exact)


def test_distinct_plates_by_broker(spark, tables):
    exact = dict(duck(tables).execute(
        "SELECT broker_id, count(DISTINCT plate_number) FROM policy_records GROUP BY 1").fetchall())
    got = {r.broker_id: r.approx_plates for r in policies.approx_distinct_plates_by_broker(spark, tables).collect()}
    assert set(got) == set(exact)
    assert all(_within(got[k], exact[k]) for k in exact)


def test_distinct_policies_daily(spark, tables):
    exact = dict(duck(tables).execute(
        "SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE), count(DISTINCT policy_number) FROM policy_records "
        "WHERE policy_number IS NOT NULL AND trim(policy_number, ' ') <> '' GROUP BY 1").fetchall())
    got = {r.received_date: r.approx_policies for r in policies.approx_distinct_policies_daily(spark, tables).collect()}
    assert set(got) == set(exact)
    assert all(_within(got[k], exact[k]) for k in exact)


def _rank_ok(values, q, answer):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == answer]
    return ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_driver_age_quantiles(spark, tables):
    groups = {}
    for product, age in duck(tables).execute(
            "SELECT product, driver_age FROM policy_records WHERE driver_age IS NOT NULL").fetchall():
        groups.setdefault(product, []).append(age)
    for r in policies.approx_driver_age_quantiles(spark, tables).collect():
        values = groups.get(r["product"])
        if not values:
            assert r.p50 is None and r.p99 is None
            continue
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(values, q, v), (r["product"], q, v)


def test_price_quantiles(spark, tables):
    grid = prices.price_grid_wide(spark, tables).collect()
    for r in prices.approx_price_quantiles(spark, tables).collect():
        values = [g[r.price_key] for g in grid if g[r.price_key] is not None]
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            assert _rank_ok(values, q, v), (r.price_key, q, v)


def test_audit_sample(spark, tables):
    failing = {}
    for r in policies.rejection_reasons(spark, tables).collect():
        failing.setdefault(r.error_key, set()).add(r.record_id)
    first = policies.reject_audit_sample(spark, tables, seed=1).collect()
    again = policies.reject_audit_sample(spark, tables, seed=1).collect()
    other = policies.reject_audit_sample(spark, tables, seed=2).collect()
    assert sorted(first) == sorted(again)
    assert sorted(first) != sorted(other)
    picked = {}
    for r in first:
        picked.setdefault(r.error_key, []).append(r.record_id)
    assert set(picked) == set(failing)
    for key, ids in picked.items():
        assert len(ids) == len(set(ids)) == min(50, len(failing[key]))
        assert set(ids) <= failing[key]


def test_factor_fit_recovers_exact_steps(spark):
    from quayside.operators import pricing as P

    # Made-up books priced exactly by the spec's steps, with a book-level factor.
    rows = []
    step = {"compact": 1.0, "basic": 1.07, "comfort": 1.07 ** 2, "premium": 1.07 ** 3}
    ded = {100: 1.0, 200: 0.9, 500: 0.8}
    for book in range(1, 6):
        for p, pf in (("limited_casco", 1.0), ("casco", 1.5)):
            for v in P.VARIANTS:
                for d in P.DEDUCTIBLES:
                    rows.append((book, f"{p}_{v}_{d}", 1000.0 * book * pf * step[v] * ded[d]))
    df = spark.createDataFrame(rows, "book_id bigint, price_key string, price double")
    df.write.mode("overwrite").parquet(os.path.join(spark.conf.get("spark.checkpoint.dir"), "fit", "price_books.parquet"))
    got = {(r.axis, r.level): r.factor for r in prices.price_factor_fit(
        spark, os.path.join(spark.conf.get("spark.checkpoint.dir"), "fit")).collect()}
    want = {("product", "casco"): 1.5, ("variant", "basic"): 1.07, ("variant", "comfort"): 1.07 ** 2,
            ("variant", "premium"): 1.07 ** 3, ("deductible", "200"): 0.9, ("deductible", "500"): 0.8}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)
