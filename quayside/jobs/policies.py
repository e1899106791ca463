"""Jobs over the parsed policy events (``policy_records``) and the broker register."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.dates import utc_date
from quayside.operators import causes, dependencies, outliers, reports
from quayside.operators.fields import add_fields
from quayside.operators.validation import STANDARD_CHECKS, Check, Validation, validation_counts as _counts
from quayside.session import fresh_dir, run_instant, table


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "policy_records")


# Failure flags of the standard checks, shared by the SQL below.
STANDARD_FLAGS_SQL = """
SELECT *,
       (plate_number IS NULL OR trim(plate_number, ' ') = '') AS f_plate,
       (driver_age IS NULL) AS f_age_null,
       (driver_age IS NOT NULL AND (driver_age < 18 OR driver_age > 100)) AS f_age,
       (policy_number IS NULL OR trim(policy_number, ' ') = '') AS f_policy
FROM policy_records
"""


def rejection_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which policy records are rejected and why: one row per failed check of each rejected row."""
    return reports.rejection_reasons(_records(spark, tables_dir))


REJECTION_REASONS_SQL = f"""
WITH f AS ({STANDARD_FLAGS_SQL})
SELECT record_id, 'plate_number__notEmpty' AS error_key, 'Field ''plate_number'' failed rule ''notEmpty''' AS error_message FROM f WHERE f_plate
UNION ALL SELECT record_id, 'driver_age__notNull', 'Field ''driver_age'' failed rule ''notNull''' FROM f WHERE f_age_null
UNION ALL SELECT record_id, 'driver_age__validAge', 'Field ''driver_age'' failed rule ''validAge''' FROM f WHERE f_age
UNION ALL SELECT record_id, 'policy_number__notEmpty', 'Field ''policy_number'' failed rule ''notEmpty''' FROM f WHERE f_policy
"""


def validation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted and rejected row counts of the standard checks, overall and per failed check."""
    return _counts(_records(spark, tables_dir), STANDARD_CHECKS)


VALIDATION_COUNTS_SQL = f"""
WITH f AS ({STANDARD_FLAGS_SQL})
SELECT 'accepted' AS measure, CAST(count(*) FILTER (WHERE NOT (f_plate OR f_age_null OR f_age OR f_policy)) AS BIGINT) AS rows FROM f
UNION ALL SELECT 'rejected', CAST(count(*) FILTER (WHERE f_plate OR f_age_null OR f_age OR f_policy) AS BIGINT) FROM f
UNION ALL SELECT 'plate_number__notEmpty', CAST(count(*) FILTER (WHERE f_plate) AS BIGINT) FROM f
UNION ALL SELECT 'driver_age__notNull', CAST(count(*) FILTER (WHERE f_age_null) AS BIGINT) FROM f
UNION ALL SELECT 'driver_age__validAge', CAST(count(*) FILTER (WHERE f_age) AS BIGINT) FROM f
UNION ALL SELECT 'policy_number__notEmpty', CAST(count(*) FILTER (WHERE f_policy) AS BIGINT) FROM f
"""


def rejection_rate_by_broker(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected share of policy records per sending broker, with the registered broker name."""
    return reports.rejection_rate_by_broker(_records(spark, tables_dir), table(spark, tables_dir, "brokers"))


REJECTION_RATE_BY_BROKER_SQL = f"""
WITH f AS ({STANDARD_FLAGS_SQL}),
g AS (SELECT broker_id, count(*) AS rows,
             count(*) FILTER (WHERE f_plate OR f_age_null OR f_age OR f_policy) AS rejected
      FROM f GROUP BY broker_id)
SELECT g.broker_id, b.broker_name, CAST(g.rows AS BIGINT) AS rows, CAST(g.rejected AS BIGINT) AS rejected,
       g.rejected / g.rows AS reject_rate
FROM g LEFT JOIN brokers b ON g.broker_id = b.broker_id
"""


def rejection_trend_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily volume and rejections by UTC arrival date, split by failed check."""
    return reports.rejection_trend_daily(_records(spark, tables_dir))


REJECTION_TREND_DAILY_SQL = f"""
WITH f AS ({STANDARD_FLAGS_SQL})
SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS received_date,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE f_plate OR f_age_null OR f_age OR f_policy) AS BIGINT) AS rejected,
       CAST(count(*) FILTER (WHERE f_plate) AS BIGINT) AS plate_not_empty,
       CAST(count(*) FILTER (WHERE f_age_null) AS BIGINT) AS age_not_null,
       CAST(count(*) FILTER (WHERE f_age) AS BIGINT) AS age_valid,
       CAST(count(*) FILTER (WHERE f_policy) AS BIGINT) AS policy_not_empty
FROM f GROUP BY 1
"""


def error_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often two validation errors occur on the same record."""
    return reports.error_cooccurrence(_records(spark, tables_dir))


ERROR_COOCCURRENCE_SQL = f"""
WITH f AS ({STANDARD_FLAGS_SQL}),
k AS (SELECT 'plate_number__notEmpty' AS key, f_plate AS hit, row_number() OVER () AS rid FROM f
      UNION ALL SELECT 'driver_age__notNull', f_age_null, row_number() OVER () FROM f
      UNION ALL SELECT 'driver_age__validAge', f_age, row_number() OVER () FROM f
      UNION ALL SELECT 'policy_number__notEmpty', f_policy, row_number() OVER () FROM f)
SELECT a.key AS key_a, b.key AS key_b, CAST(count(*) AS BIGINT) AS rows
FROM k a JOIN k b ON a.rid = b.rid AND a.key < b.key
WHERE a.hit AND b.hit
GROUP BY 1, 2
"""


def duplicate_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Policy events delivered more than once, with their copy count and whether the copies are identical."""
    return reports.duplicate_deliveries(_records(spark, tables_dir))


DUPLICATE_DELIVERY_REPORT_SQL = """
SELECT record_id, CAST(count(*) AS BIGINT) AS copies,
       count(DISTINCT (policy_number, driver_age, plate_number, broker_id, product, variant, deductible,
                       premium, event_ts, received_at, source_file, driver, coverages, remarks)) = 1 AS identical
FROM policy_records GROUP BY record_id HAVING count(*) > 1
"""


def policy_current_upsert(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Current state of each policy: its latest accepted event, kept as a stored table.

    Accepted events are merged into the current-policy table below ``table_dir``
    beside what earlier runs left there. A merge keeps the later event per policy, so merging
    the events day by day ends in the same table as merging them at once, which is
    what runs here, and merging a day again changes nothing.
    """
    from quayside.streaming.jobs import merge_delivery_into_current, read_current_policies

    table_dir = table_dir or fresh_dir(spark, "current-policies")
    merge_delivery_into_current(_records(spark, tables_dir), table_dir)
    return read_current_policies(spark, table_dir)


POLICY_CURRENT_UPSERT_SQL = f"""
WITH f AS ({STANDARD_FLAGS_SQL}),
a AS (SELECT * FROM f WHERE NOT (f_plate OR f_age_null OR f_age OR f_policy)),
r AS (SELECT *, row_number() OVER (PARTITION BY policy_number
                                   ORDER BY event_ts DESC NULLS LAST, received_at DESC, record_id DESC) AS rn FROM a)
SELECT policy_number, record_id, driver_age, plate_number, product, variant, deductible, premium, event_ts
FROM r WHERE rn = 1
"""


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per broker: late events (more than a day), clock-skewed events and the worst delay."""
    return reports.late_arrivals(_records(spark, tables_dir))


LATE_ARRIVAL_REPORT_SQL = """
SELECT broker_id, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(event_ts) > 24 * 3600000000) AS BIGINT) AS late_rows,
       CAST(count(*) FILTER (WHERE received_at < event_ts) AS BIGINT) AS skewed_rows,
       max((epoch_us(received_at) - epoch_us(event_ts)) / 3600000000.0) AS max_delay_hours
FROM policy_records GROUP BY broker_id
"""


def column_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, NULLs, blanks and exact distinct values of each scalar column of the policy events."""
    return reports.column_profile(_records(spark, tables_dir))


# Scalar columns of the policy events with whether blanks apply to them.
PROFILED_COLUMNS = (
    ("record_id", False), ("policy_number", True), ("driver_age", False), ("plate_number", True),
    ("broker_id", False), ("product", True), ("variant", True), ("deductible", False), ("premium", False),
    ("event_ts", False), ("received_at", False), ("source_file", True), ("remarks", True),
)

COLUMN_QUALITY_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS column_name, CAST(count(*) AS BIGINT) AS rows, "
    f"CAST(count(*) - count({name}) AS BIGINT) AS nulls, "
    + (f"CAST(count(*) FILTER (WHERE trim({name}, ' ') = '') AS BIGINT) AS blanks, " if text
       else "CAST(0 AS BIGINT) AS blanks, ")
    + f"CAST(count(DISTINCT {name}) AS BIGINT) AS distinct_values FROM policy_records"
    for name, text in PROFILED_COLUMNS
)


def source_file_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejection counts and arrival span per landing file, to find bad deliveries."""
    return reports.source_file_quality(_records(spark, tables_dir))


SOURCE_FILE_QUALITY_SQL = f"""
WITH f AS ({STANDARD_FLAGS_SQL})
SELECT source_file, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE f_plate OR f_age_null OR f_age OR f_policy) AS BIGINT) AS rejected,
       count(*) FILTER (WHERE f_plate OR f_age_null OR f_age OR f_policy) / count(*) AS reject_rate,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM f GROUP BY source_file
"""


def unknown_broker_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Policy events whose broker is missing, unknown to the register or no longer active."""
    return reports.unknown_broker_records(_records(spark, tables_dir), table(spark, tables_dir, "brokers"))


UNKNOWN_BROKER_RECORDS_SQL = """
SELECT r.record_id, r.broker_id,
       CASE WHEN r.broker_id IS NULL THEN 'missing' WHEN b.broker_id IS NULL THEN 'unknown' ELSE 'inactive' END AS reason
FROM policy_records r LEFT JOIN brokers b ON r.broker_id = b.broker_id
WHERE r.broker_id IS NULL OR b.broker_id IS NULL OR NOT b.active
"""


def accepted_premium_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Premium statistics of accepted policy events per product, variant and deductible."""
    accepted = Validation(_records(spark, tables_dir), STANDARD_CHECKS).ok()
    return reports.premium_summary(accepted)


ACCEPTED_PREMIUM_SUMMARY_SQL = f"""
WITH f AS ({STANDARD_FLAGS_SQL}),
a AS (SELECT *, premium IS NOT NULL AND NOT isnan(premium) AS priced FROM f
      WHERE NOT (f_plate OR f_age_null OR f_age OR f_policy))
SELECT product, variant, deductible, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE priced) AS BIGINT) AS priced,
       avg(premium) FILTER (WHERE priced) AS avg_premium,
       min(premium) FILTER (WHERE priced) AS min_premium,
       max(premium) FILTER (WHERE priced) AS max_premium
FROM a GROUP BY 1, 2, 3
"""


def approx_distinct_plates_by_broker(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct plates per broker (HyperLogLog++, 1% relative standard error)."""
    return _records(spark, tables_dir).groupBy("broker_id").agg(
        F.approx_count_distinct("plate_number", 0.01).cast("double").alias("approx_plates")
    )


def approx_distinct_policies_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct non-empty policy numbers per UTC arrival date."""
    records = _records(spark, tables_dir)
    present = F.col("policy_number").isNotNull() & (F.trim("policy_number") != F.lit(""))
    return records.groupBy(utc_date(F.col("received_at")).alias("received_date")).agg(
        F.approx_count_distinct(F.when(present, F.col("policy_number")), 0.01).cast("double").alias("approx_policies")
    )


def approx_driver_age_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of declared driver age per product."""
    q = F.percentile_approx("driver_age", [0.5, 0.9, 0.99], 10000)
    return _records(spark, tables_dir).groupBy("product").agg(q.alias("q")).select(
        "product", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def premium_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted policy events whose premium is impossible or far from that of comparable policies."""
    return outliers.premium_outliers(Validation(_records(spark, tables_dir), STANDARD_CHECKS).ok())


def column_dependencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns of the policy events that determine another one with at most 1% exceptions."""
    names = ("policy_number", "driver_age", "plate_number", "broker_id", "product", "variant", "deductible", "source_file")
    columns = {name: F.col(name) for name in names}
    columns |= {"received_date": utc_date(F.col("received_at"))} | {f"driver.{name}": F.col(f"driver.{name}") for name in ("age", "licence_years", "country")}
    return dependencies.column_dependencies(_records(spark, tables_dir), columns)


def rejection_rise_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The brokers, products and other combinations of values behind each weekly rise in rejections."""
    return causes.rejection_rise_causes(_records(spark, tables_dir))


def reject_audit_sample(spark: SparkSession, tables_dir: str, seed: int = 17, per_key: int = 50) -> DataFrame:
    """A repeatable random sample of up to ``per_key`` distinct rejected record ids per error key."""
    reasons = reports.rejection_reasons(_records(spark, tables_dir))
    return reports.sample_per_group(reasons, "error_key", "record_id", per_key, seed)


def nested_field_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The standard checks plus notNull and validAge on the nested ``driver.age``."""
    checks = [*STANDARD_CHECKS, Check("driver.age", "notNull"), Check("driver.age", "validAge")]
    records = _records(spark, tables_dir)
    v = Validation(records, checks)
    return records.select("record_id", (~v.any_failed).alias("accepted"), v.error_keys().alias("error_keys"))


NESTED_FIELD_VALIDATION_SQL = f"""
WITH f AS ({STANDARD_FLAGS_SQL}),
g AS (SELECT *, driver.age IS NULL AS f_dnull,
             driver.age IS NOT NULL AND (driver.age < 18 OR driver.age > 100) AS f_dage FROM f)
SELECT record_id,
       NOT (f_plate OR f_age_null OR f_age OR f_policy OR f_dnull OR f_dage) AS accepted,
       list_sort(list_filter([CASE WHEN f_plate THEN 'plate_number__notEmpty' END,
                              CASE WHEN f_age_null THEN 'driver_age__notNull' END,
                              CASE WHEN f_age THEN 'driver_age__validAge' END,
                              CASE WHEN f_policy THEN 'policy_number__notEmpty' END,
                              CASE WHEN f_dnull THEN 'driver.age__notNull' END,
                              CASE WHEN f_dage THEN 'driver.age__validAge' END], lambda x: x IS NOT NULL)) AS error_keys
FROM g
"""


def validation_chained(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two validation steps in sequence; the second checks only what the first accepted.

    Both steps' outputs stay available under their step names; the result lists
    every row entering each step with its verdict.
    """
    from quayside.plans.steps import run_validation_steps

    records = _records(spark, tables_dir)
    steps = [
        ("validation", STANDARD_CHECKS),
        ("second_check", [Check("driver.licence_years", "notNull")]),
    ]
    outputs = run_validation_steps(records, steps)
    parts = [
        outputs[f"{name}_flagged"].select(
            F.lit(name).alias("step"), "record_id", "accepted", "error_keys"
        )
        for name, _ in steps
    ]
    return parts[0].unionByName(parts[1])


VALIDATION_CHAINED_SQL = f"""
WITH f AS ({STANDARD_FLAGS_SQL}),
s1 AS (SELECT 'validation' AS step, record_id, NOT (f_plate OR f_age_null OR f_age OR f_policy) AS accepted,
              list_sort(list_filter([CASE WHEN f_plate THEN 'plate_number__notEmpty' END,
                                     CASE WHEN f_age_null THEN 'driver_age__notNull' END,
                                     CASE WHEN f_age THEN 'driver_age__validAge' END,
                                     CASE WHEN f_policy THEN 'policy_number__notEmpty' END], lambda x: x IS NOT NULL)) AS error_keys,
              driver
       FROM f)
SELECT step, record_id, accepted, error_keys FROM s1
UNION ALL
SELECT 'second_check', record_id, driver.licence_years IS NOT NULL,
       CASE WHEN driver.licence_years IS NULL THEN ['driver.licence_years__notNull'] ELSE [] END
FROM s1 WHERE accepted
"""


def revalidate_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recheck rejected rows after filling a missing driver_age from driver.age.

    The new verdict replaces the old error map; the output has one validation_errors column.
    """
    records = _records(spark, tables_dir)
    rejected = Validation(records, STANDARD_CHECKS).ko()
    repaired = rejected.withColumn("driver_age", F.coalesce(F.col("driver_age"), F.col("driver.age")))
    flagged = Validation(repaired, STANDARD_CHECKS).flagged()
    return flagged.select("record_id", "accepted", "validation_errors")


def add_fields_replace(spark: SparkSession, tables_dir: str, now: _dt.datetime | None = None) -> DataFrame:
    """Add fields in order where a name equal to an existing column, ignoring case, replaces it in place."""
    fields = [
        {"name": "ingestion_dt", "function": "current_date"},
        {"name": "Ingestion_DT", "function": "current_timestamp"},
        {"name": "plate_number", "function": "current_date"},
    ]
    out = add_fields(_records(spark, tables_dir), fields, now=run_instant(now))
    return out.select("record_id", "plate_number", "Ingestion_DT")


def add_ingestion_date(spark: SparkSession, tables_dir: str, now: _dt.datetime | None = None) -> DataFrame:
    """Stamp each accepted row with the UTC date of the run instead of the timestamp."""
    accepted = Validation(_records(spark, tables_dir), STANDARD_CHECKS).ok()
    out = add_fields(accepted, [{"name": "ingestion_date", "function": "current_date"}], now=run_instant(now))
    return out.select("record_id", "ingestion_date")


def rule_not_empty_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct plate and policy number value with its row count and the notEmpty verdict."""
    return reports.not_empty_values(_records(spark, tables_dir))


RULE_NOT_EMPTY_VALUES_SQL = """
SELECT 'plate_number' AS field, plate_number AS value, CAST(count(*) AS BIGINT) AS rows,
       plate_number IS NULL OR trim(plate_number, ' ') = '' AS fails
FROM policy_records GROUP BY plate_number
UNION ALL
SELECT 'policy_number', policy_number, CAST(count(*) AS BIGINT),
       policy_number IS NULL OR trim(policy_number, ' ') = ''
FROM policy_records GROUP BY policy_number
"""


def rule_valid_age_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct declared driver age with its row count and the notNull and validAge verdicts."""
    return reports.valid_age_values(_records(spark, tables_dir))


RULE_VALID_AGE_VALUES_SQL = """
SELECT driver_age, CAST(count(*) AS BIGINT) AS rows, driver_age IS NULL AS fails_not_null,
       driver_age IS NOT NULL AND (driver_age < 18 OR driver_age > 100) AS fails_valid_age
FROM policy_records GROUP BY driver_age
"""


def broker_rejection_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each broker's weekly rejected share against its own previous four weeks, to flag
    deliveries that turned bad."""
    return reports.broker_rejection_drift(_records(spark, tables_dir))


BROKER_REJECTION_DRIFT_SQL = f"""
WITH f AS ({STANDARD_FLAGS_SQL}),
w AS (SELECT broker_id, CAST(date_trunc('week', CAST(received_at AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS week_start,
             count(*) AS rows, count(*) FILTER (WHERE f_plate OR f_age_null OR f_age OR f_policy) AS rejected
      FROM f GROUP BY 1, 2)
SELECT broker_id, week_start, CAST(rows AS BIGINT) AS rows, CAST(rejected AS BIGINT) AS rejected,
       rejected / rows AS reject_rate, b_rej / b_rows AS baseline_rate, rejected / rows - b_rej / b_rows AS drift
FROM (SELECT *,
             sum(rejected) OVER (PARTITION BY broker_id ORDER BY week_start
                                 RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING) AS b_rej,
             sum(rows) OVER (PARTITION BY broker_id ORDER BY week_start
                             RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING) AS b_rows
      FROM w)
"""
