"""Jobs that follow policies over time, compared with plain SQL over the same tables."""

from __future__ import annotations

import math
import random
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from quayside.jobs import portfolio
from quayside.operators.anonymous import anonymous_extract
from quayside.operators.portfolio import double_cover
from tests.conftest import assert_same_rows, duck

CASES = [
    ("vehicle_double_cover", portfolio.VEHICLE_DOUBLE_COVER_SQL),
    ("rejection_follow_up", portfolio.REJECTION_FOLLOW_UP_SQL),
    ("portfolio_month_end", portfolio.PORTFOLIO_MONTH_END_SQL),
    ("policy_history", portfolio.POLICY_HISTORY_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, sf_dir, name, sql):
    got = getattr(portfolio, name)(spark, sf_dir)
    assert_same_rows(got, duck(sf_dir).execute(sql))


def test_plates_typed_differently_are_one_vehicle(spark):
    rows = [("P-1", "ab 12-cd", "mtpl"), ("P-2", "АВ12СD", "casco"), ("p 2", "AB12CD", None), ("P-3", "XY1", "mtpl"), ("p3", "xy-1", "mtpl"), ("P-4", " - ", "mtpl"), ("--", "AB12CD", "mtpl")]
    current = spark.createDataFrame(rows, "policy_number string, plate_number string, product string")
    got = {tuple(r) for r in double_cover(current).collect()}
    assert got == {("AB12CD", "P-1", "mtpl", 2), ("AB12CD", "P-2", "casco", 2), ("AB12CD", "p 2", None, 2)}


def test_history_does_not_depend_on_the_order_of_deliveries(spark, small_dir):
    events = spark.read.parquet(f"{small_dir}/policy_records.parquet")
    folder = tempfile.mkdtemp(prefix="history-")
    for day in (2, 0, 1, 0):
        portfolio.add_to_history(events.where(F.pmod(F.dayofyear("received_at"), F.lit(3)) == day), folder)
    got, expected = portfolio.read_history(spark, folder), portfolio.policy_history(spark, small_dir)
    assert expected.count() > 0
    assert got.exceptAll(expected).count() == expected.exceptAll(got).count() == 0


def test_every_closing_states_what_was_known_then(spark, sf_dir, tmp_path):
    con, stated = duck(sf_dir), {}
    con.execute("CREATE TABLE every AS SELECT * FROM policy_records")
    ends = [r[0] for r in con.execute("SELECT DISTINCT last_day(received_at::DATE) FROM every ORDER BY 1").fetchall()]
    for end in ends:
        con.execute(f"CREATE OR REPLACE VIEW policy_records AS SELECT * FROM every WHERE received_at::DATE <= DATE '{end}'")
        rows = con.execute(portfolio.PORTFOLIO_MONTH_END_SQL).fetchall()
        stated[end] = {r[:2]: (r[2], r[4], r[5]) for r in rows if r[0] <= end}
    want = []
    for last, end in zip([None, *ends], ends):
        before = stated.get(last, {})
        want += [(end, *key, *stated[end].get(key, (None,) * 3), *before.get(key, (None,) * 3)) for key in stated[end].keys() | before.keys()]
    records, brokers = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("policy_records", "brokers"))
    early = records.where(F.col("received_at") < F.lit("2026-04-01").cast("timestamp"))
    first = portfolio.close_months(early, brokers, str(tmp_path)).count()
    got = portfolio.close_months(records, brokers, str(tmp_path))
    assert 0 < first < got.count()
    found, want = {tuple(r)[:3]: tuple(r)[3:] for r in got.collect()}, {r[:3]: r[3:] for r in want}
    assert found.keys() == want.keys() and got.count() == len(want)
    assert all(a == b or math.isclose(a, b) for key in want for a, b in zip(found[key], want[key]))


def test_nobody_can_be_singled_out(spark):
    draw = random.Random(4)
    people = [(draw.choice(["DE", "DE", None]), draw.choice(["casco", "mtpl"]), 18 + int(draw.random() ** 2 * 60), draw.choice([None, draw.randrange(40)]), float(i)) for i in range(900)]
    people += [("FR", "casco", 30, 5, 1000.0 + i) for i in range(9)] + [("IT", "casco", 30, 5, 2000.0 + i) for i in range(25)]
    policies = spark.createDataFrame(people, "country string, product string, driver_age long, licence_years int, premium double")
    rows = anonymous_extract(policies).collect()
    assert {r["premium"] for r in rows} == {p[4] for p in people if p[0] != "FR"} and len(rows) == len(people) - 9
    person, groups = {p[4]: p for p in people}, defaultdict(list)
    for r in rows:
        groups[tuple(r)[:6]].append(person[r["premium"]])
    parts = lambda values: [(sum(v <= x for v in values), sum(v > x for v in values)) for x in set(values)]
    for (country, product, *ranges), members in groups.items():
        ages, years = [p[2] for p in members], [p[3] for p in members]
        known = years[0] is not None
        assert len(members) >= 10 and ranges == [min(ages), max(ages), *((min(years), max(years)) if known else (None, None))]
        assert all(min(x) < 10 for x in parts(ages) + (parts(years) if known else []))
        others = [p for p in people if p[:2] == (country, product) and (p[3] is not None) == known and p not in members]
        assert not any(ranges[0] <= p[2] <= ranges[1] and (not known or ranges[2] <= p[3] <= ranges[3]) for p in others)
