"""Policy-event jobs compared with plain SQL over the same tables."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from quayside.jobs import policies
from quayside.operators.reports import unknown_broker_records
from tests.conftest import assert_same_rows, duck

CASES = [
    ("rejection_reasons", policies.REJECTION_REASONS_SQL),
    ("validation_counts", policies.VALIDATION_COUNTS_SQL),
    ("rejection_rate_by_broker", policies.REJECTION_RATE_BY_BROKER_SQL),
    ("rejection_trend_daily", policies.REJECTION_TREND_DAILY_SQL),
    ("error_cooccurrence", policies.ERROR_COOCCURRENCE_SQL),
    ("duplicate_delivery_report", policies.DUPLICATE_DELIVERY_REPORT_SQL),
    ("policy_current_upsert", policies.POLICY_CURRENT_UPSERT_SQL),
    ("late_arrival_report", policies.LATE_ARRIVAL_REPORT_SQL),
    ("source_file_quality", policies.SOURCE_FILE_QUALITY_SQL),
    ("unknown_broker_records", policies.UNKNOWN_BROKER_RECORDS_SQL),
    ("accepted_premium_summary", policies.ACCEPTED_PREMIUM_SUMMARY_SQL),
    ("nested_field_validation", policies.NESTED_FIELD_VALIDATION_SQL),
    ("validation_chained", policies.VALIDATION_CHAINED_SQL),
    ("rule_not_empty_values", policies.RULE_NOT_EMPTY_VALUES_SQL),
    ("rule_valid_age_values", policies.RULE_VALID_AGE_VALUES_SQL),
    ("column_quality_profile", policies.COLUMN_QUALITY_PROFILE_SQL),
    ("broker_rejection_drift", policies.BROKER_REJECTION_DRIFT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, sf_dir, name, sql):
    got = getattr(policies, name)(spark, sf_dir)
    expected = duck(sf_dir).execute(sql)
    assert_same_rows(got, expected)


def test_a_registered_broker_of_unknown_activity_is_not_unknown(spark):
    records = spark.createDataFrame([(1, 10), (2, 11), (3, 12), (4, None)], "record_id long, broker_id long")
    brokers = spark.createDataFrame([(10, None), (11, False)], "broker_id long, active boolean")
    assert sorted(map(tuple, unknown_broker_records(records, brokers).collect())) == [(2, 11, "inactive"), (3, 12, "unknown"), (4, None, "missing")]


def test_a_day_without_policy_numbers_has_a_row(spark, tmp_path):
    rows = [(" ", datetime(2026, 3, 1, 5)), ("A", datetime(2026, 3, 2, 5)), (None, datetime(2026, 3, 2, 6))]
    spark.createDataFrame(rows, "policy_number string, received_at timestamp").write.parquet(f"{tmp_path}/policy_records.parquet")
    assert sorted(tuple(r) for r in policies.approx_distinct_policies_daily(spark, str(tmp_path)).collect()) == [(date(2026, 3, 1), 0.0), (date(2026, 3, 2), 1.0)]
