"""Price-book jobs compared with plain SQL over the same tables."""

from __future__ import annotations

import pytest

from quayside.jobs import prices
from tests.conftest import assert_same_rows, duck

CASES = [
    ("price_violations", prices.PRICE_VIOLATIONS_SQL),
    ("price_book_rejects", prices.PRICE_BOOK_REJECTS_SQL),
    ("price_grid_wide", prices.PRICE_GRID_WIDE_SQL),
    ("price_mtpl_floor", prices.PRICE_MTPL_FLOOR_SQL),
    ("price_casco_floor", prices.PRICE_CASCO_FLOOR_SQL),
    ("price_unknown_keys", prices.PRICE_UNKNOWN_KEYS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, sf_dir, name, sql):
    got = getattr(prices, name)(spark, sf_dir)
    assert_same_rows(got, duck(sf_dir).execute(sql))
