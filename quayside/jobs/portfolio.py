"""Jobs that follow policies over time, over ``policy_records`` and the broker register."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.dates import utc_date
from quayside.jobs.policies import POLICY_CURRENT_UPSERT_SQL, STANDARD_FLAGS_SQL
from quayside.operators import anonymous, plates, portfolio
from quayside.operators.current import latest_per_key
from quayside.operators.validation import STANDARD_CHECKS, Validation
from quayside.session import fresh_dir, table
from quayside.streaming.tables import versions


def vehicle_cover_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When vehicles had no policy between two covers (``gap``) or stood on several at once (``overlap``)."""
    levels = portfolio.cover_levels(table(spark, tables_dir, "policy_records"))
    kind = F.when((F.col("policies") == 0) & F.col("until").isNotNull(), "gap").when(F.col("policies") > 1, "overlap")
    return levels.select("plate", kind.alias("kind"), "since", "until", "policies").where("kind IS NOT NULL")


def mistyped_plates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plates of accepted policy events that differ from a more common one by a single typing error."""
    return plates.mistyped_plates(Validation(table(spark, tables_dir, "policy_records"), STANDARD_CHECKS).ok())


def monthly_vehicles(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """About how many vehicles each broker sends per month, and how many it had sent the month before.

    The daily sketches that this comes from are kept as Parquet below ``out_dir`` and answer for any other days.
    """
    out_dir = out_dir or fresh_dir(spark, "vehicles")
    plates.vehicle_sketches(table(spark, tables_dir, "policy_records")).write.mode("overwrite").parquet(f"{out_dir}/daily")
    return plates.monthly_vehicles(spark.read.parquet(f"{out_dir}/daily"))


def policy_anonymous_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current policies for analysts, in groups of ten or more that age, licence years, country and product don't tell apart."""
    accepted = Validation(table(spark, tables_dir, "policy_records"), STANDARD_CHECKS).ok()
    current = latest_per_key(accepted, columns=("driver_age", "product", "premium", "driver"))
    return anonymous.anonymous_extract(current.select("driver.country", "product", "driver_age", "driver.licence_years", "premium"))


def close_months(records: DataFrame, brokers: DataFrame, out_dir: str) -> DataFrame:
    """State the portfolio at the end of every month in which records arrived, and keep what was stated.

    Each closing merges its month's arrivals into the policy states of the one before and writes its statement
    to ``out_dir``; closings that are already there are left as they are. Returns every statement beside the one
    before it.
    """
    spark, arrived = records.sparkSession, utc_date(F.col("received_at"))
    number = F.year(arrived) * 100 + F.month(arrived)
    closings = sorted(r[0] for r in records.select(number).distinct().collect())
    for closing in closings:
        done = versions(spark, f"{out_dir}/statements", "closing=")
        if closing in done:
            continue
        earlier = [x for x in done if x < closing]
        before = spark.read.parquet(f"{out_dir}/states/closing={earlier[-1]}") if earlier else None
        portfolio.month_states(records.where(number == closing), before=before).write.mode("overwrite").parquet(f"{out_dir}/states/closing={closing}")
        stated = portfolio.portfolio_of(spark.read.parquet(f"{out_dir}/states/closing={closing}"), brokers)
        in_time = F.year("month_end") * 100 + F.month("month_end") <= closing
        stated.where(in_time).write.mode("overwrite").parquet(f"{out_dir}/statements/closing={closing}")
    return restatements(spark, out_dir)


STATED = "month_end date, broker_id long, policies long, priced long, premium double, commission double"


def restatements(spark: SparkSession, out_dir: str) -> DataFrame:
    """What each stored closing states for every month and broker, and what the closing before stated."""
    closings = versions(spark, f"{out_dir}/statements", "closing=")
    stated = spark.read.schema(f"{STATED}, closing int").parquet(f"{out_dir}/statements") if closings else spark.createDataFrame([], f"{STATED}, closing int")
    later = F.create_map(*(F.lit(x) for pair in zip(closings, closings[1:]) for x in pair)).cast("map<int,int>")
    values = ("policies", "premium", "commission")
    own = stated.select("closing", "month_end", "broker_id", F.struct(*values).alias("own"))
    before = stated.select(F.try_element_at(later, F.col("closing")).alias("closing"), "month_end", "broker_id", F.struct(*values).alias("before")).where("closing IS NOT NULL")
    both = own.unionByName(before, allowMissingColumns=True).groupBy("closing", "month_end", "broker_id").agg(F.max("own").alias("own"), F.max("before").alias("before"))
    day = F.last_day(F.to_date(F.col("closing").cast("string"), "yyyyMM")).alias("closing")
    return both.select(day, "month_end", "broker_id", *(f"own.{name}" for name in values), *(F.col(f"before.{name}").alias(f"{name}_before") for name in values))


def commission_restatement(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each broker's portfolio and commission at every monthly closing, beside what the closing before stated."""
    return close_months(table(spark, tables_dir, "policy_records"), table(spark, tables_dir, "brokers"), out_dir or fresh_dir(spark, "closings"))


def vehicle_double_cover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles that stand on more than one current policy, however their plates were typed."""
    accepted = Validation(table(spark, tables_dir, "policy_records"), STANDARD_CHECKS).ok()
    return portfolio.double_cover(latest_per_key(accepted))


VEHICLE_DOUBLE_COVER_SQL = rf"""
WITH c AS ({POLICY_CURRENT_UPSERT_SQL}),
p AS (SELECT translate(regexp_replace(upper(plate_number), '[^\p{{L}}\p{{Nd}}]', '', 'g'), '{portfolio.CYRILLIC}', '{portfolio.LATIN}') AS plate,
             translate(regexp_replace(upper(policy_number), '[^\p{{L}}\p{{Nd}}]', '', 'g'), '{portfolio.CYRILLIC}', '{portfolio.LATIN}') AS policy,
             policy_number, product FROM c),
n AS (SELECT plate, count(DISTINCT policy) AS policies FROM p WHERE plate != '' AND policy != '' GROUP BY plate)
SELECT plate, policy_number, product, policies FROM p JOIN n USING (plate) WHERE policies > 1 AND policy != ''
"""


def rejection_follow_up(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which rejected records a later accepted record of the same policy put right, and after how long."""
    return portfolio.rejection_follow_up(table(spark, tables_dir, "policy_records"))


REJECTION_FOLLOW_UP_SQL = f"""
WITH f AS ({STANDARD_FLAGS_SQL}),
r AS (SELECT DISTINCT record_id, broker_id, policy_number, received_at, f_policy,
             list_filter([CASE WHEN f_age_null THEN 'driver_age__notNull' END, CASE WHEN f_age THEN 'driver_age__validAge' END,
                          CASE WHEN f_plate THEN 'plate_number__notEmpty' END, CASE WHEN f_policy THEN 'policy_number__notEmpty' END],
                         lambda x: x IS NOT NULL) AS error_keys
      FROM f WHERE f_plate OR f_age_null OR f_age OR f_policy),
a AS (SELECT * FROM f WHERE NOT (f_plate OR f_age_null OR f_age OR f_policy))
SELECT r.record_id, r.broker_id, r.policy_number, r.error_keys, r.received_at, a.record_id AS fixed_by,
       (epoch_us(a.received_at) - epoch_us(r.received_at)) / 3600000000.0 AS hours_open
FROM r LEFT JOIN a ON a.policy_number = r.policy_number AND a.received_at > r.received_at AND NOT r.f_policy
QUALIFY row_number() OVER (PARTITION BY r.record_id ORDER BY a.received_at, a.record_id) = 1
"""


def portfolio_month_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Policies, yearly premium and commission of each broker at each month end."""
    return portfolio.month_end_portfolio(table(spark, tables_dir, "policy_records"), table(spark, tables_dir, "brokers"))


PORTFOLIO_MONTH_END_SQL = f"""
WITH f AS ({STANDARD_FLAGS_SQL}),
a AS (SELECT *, last_day(CAST(make_timestamp(epoch_us(event_ts)) AS DATE)) AS month_end FROM f
      WHERE NOT (f_plate OR f_age_null OR f_age OR f_policy) AND event_ts IS NOT NULL),
m AS (SELECT DISTINCT month_end FROM a),
s AS (SELECT m.month_end, a.broker_id, CASE WHEN isfinite(a.premium) THEN a.premium END AS premium
      FROM m JOIN a ON a.month_end <= m.month_end
      QUALIFY row_number() OVER (PARTITION BY m.month_end, a.policy_number
                                 ORDER BY a.event_ts DESC, a.received_at DESC, a.record_id DESC) = 1),
t AS (SELECT month_end, broker_id, count(*) AS policies, count(premium) AS priced, coalesce(sum(premium), 0) AS premium
      FROM s GROUP BY ALL)
SELECT t.*, t.premium * b.commission_rate AS commission FROM t LEFT JOIN brokers b USING (broker_id)
"""


def add_to_history(events: DataFrame, table_dir: str) -> None:
    """Add one delivery of policy events to the history below ``table_dir``.

    The history keeps events, not states, so that a late one can still split a state. Adding a
    delivery again changes nothing. One delivery at a time: the table has one writer.
    """
    added = max(versions(events.sparkSession, table_dir, "delivery="), default=-1) + 1
    portfolio.policy_events(events).write.mode("overwrite").parquet(f"{table_dir}/delivery={added}")


def read_history(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every state of each policy, from all deliveries added so far."""
    return portfolio.policy_states(portfolio.last_arrived(spark.read.parquet(table_dir)))


def policy_history(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Every state that a policy has had and when it was valid, kept as a stored table."""
    table_dir = table_dir or fresh_dir(spark, "policy-history")
    add_to_history(table(spark, tables_dir, "policy_records"), table_dir)
    return read_history(spark, table_dir)


POLICY_HISTORY_SQL = f"""
WITH f AS ({STANDARD_FLAGS_SQL}),
e AS (SELECT *, {{'a': driver_age, 'b': plate_number, 'c': product, 'd': variant, 'e': deductible, 'f': premium}} AS state FROM f
      WHERE NOT (f_plate OR f_age_null OR f_age OR f_policy) AND event_ts IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY policy_number, event_ts ORDER BY received_at DESC, record_id DESC) = 1),
c AS (SELECT * FROM e QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY policy_number ORDER BY event_ts))
SELECT policy_number, event_ts AS valid_from, lead(event_ts) OVER (PARTITION BY policy_number ORDER BY event_ts) AS valid_to,
       record_id, driver_age, plate_number, product, variant, deductible, premium
FROM c
"""
