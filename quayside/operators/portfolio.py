"""Questions about policies over time: month-end portfolios, rejected records put right, vehicles covered twice."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.dates import MICROS_PER_HOUR, utc_date
from quayside.operators.current import latest_per_key, merge_current
from quayside.operators.validation import STANDARD_CHECKS, Check, Validation

#: What a policy's state consists of.
STATE = ("driver_age", "plate_number", "product", "variant", "deductible", "premium")

#: Cyrillic capitals that look like the Latin ones below them.
CYRILLIC = "АВЕКМНОРСТУХ"
LATIN = "ABEKMHOPCTYX"


def plain_form(text: Column) -> Column:
    """Upper case, letters and digits only, with Cyrillic lookalikes as Latin letters."""
    return F.translate(F.regexp_replace(F.upper(text), r"[^\p{L}\p{Nd}]", ""), CYRILLIC, LATIN)


def double_cover(current: DataFrame) -> DataFrame:
    """Current policies whose vehicle stands on two or more: plate, policy_number, product, policies.

    Plates and policy numbers are compared in their plain form; empty ones are left out.
    """
    covered = current.select(plain_form("plate_number").alias("plate"), plain_form("policy_number").alias("policy"), "policy_number", "product")
    covered = covered.where("plate != '' AND policy != ''")
    several = covered.groupBy("plate").agg(F.count_distinct("policy").alias("policies")).where("policies > 1")
    return covered.join(several, "plate").select("plate", "policy_number", "product", "policies")


def rejection_follow_up(records: DataFrame, checks: Sequence[Check] = STANDARD_CHECKS) -> DataFrame:
    """Each rejected record with the first accepted one of its policy that arrived later, if any.

    A record without a policy number stays open. Going back in time through a policy's arrivals,
    the last accepted record seen is the one that puts a rejected record right.
    """
    valid = Validation(records, checks)
    known = F.trim("policy_number") != ""
    rejected = records.where(valid.any_failed).select("record_id", "broker_id", "policy_number", valid.error_keys().alias("error_keys"), "received_at").dropDuplicates(["record_id"])
    accepted = valid.ok().where(known).groupBy("policy_number", "received_at").agg(F.min("record_id").alias("fixed_by"))
    events = rejected.where(known).unionByName(accepted, allowMissingColumns=True).withColumn("at", F.unix_micros("received_at"))
    later = Window.partitionBy("policy_number").orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, -1)
    fix = F.last(F.when(F.col("fixed_by").isNotNull(), F.struct("fixed_by", "at")), ignorenulls=True).over(later)
    followed = events.withColumn("fix", fix).where("record_id IS NOT NULL")
    followed = followed.withColumn("hours_open", (F.col("fix.at") - F.col("at")) / F.lit(MICROS_PER_HOUR)).withColumn("fixed_by", F.col("fix.fixed_by"))
    unknown = rejected.where(~F.coalesce(known, F.lit(False)))
    return followed.drop("fix", "at").unionByName(unknown, allowMissingColumns=True)


def month_end_portfolio(records: DataFrame, brokers: DataFrame, checks: Sequence[Check] = STANDARD_CHECKS) -> DataFrame:
    """Policies, yearly premium and commission per broker at the end of each month that has events.

    A policy keeps the state of its latest accepted event until a later month changes it. States are
    summed per broker and span of months before the spans are spread over their months.
    """
    return portfolio_of(month_states(records, checks), brokers)


def month_states(records: DataFrame, checks: Sequence[Check] = STANDARD_CHECKS, before: DataFrame | None = None) -> DataFrame:
    """The latest accepted event of each policy and month (``key``), merged into the states ``before``."""
    events = Validation(records, checks).ok().where("event_ts IS NOT NULL")
    month = F.trunc(utc_date(F.col("event_ts")), "month").alias("month")
    return merge_current(before, events.withColumn("key", F.struct("policy_number", month)), "key", columns=("key", "broker_id", "premium"))


def portfolio_of(states: DataFrame, brokers: DataFrame) -> DataFrame:
    """The month-end portfolio of :func:`month_states`."""
    following = F.lead("key.month").over(Window.partitionBy("key.policy_number").orderBy("key.month"))
    priced = F.abs("premium") < F.lit(float("inf"))
    spans = states.select(F.col("key.month").alias("since"), following.alias("until"), "broker_id", F.when(priced, F.col("premium")).alias("premium"))
    spans = spans.groupBy("since", "until", "broker_id").agg(F.count("*").alias("policies"), F.count("premium").alias("priced"), F.sum("premium").alias("premium"))
    months = states.select("key.month").distinct()
    last = F.lit(months.agg(F.max("month")).first()[0]).cast("date")
    held = F.sequence("since", F.coalesce(F.add_months("until", -1), last), F.expr("INTERVAL 1 MONTH"))
    monthly = spans.withColumn("month", F.explode(held)).join(months, "month", "left_semi")
    totals = monthly.groupBy("month", "broker_id").agg(F.sum("policies").alias("policies"), F.sum("priced").alias("priced"), F.coalesce(F.sum("premium"), F.lit(0.0)).alias("premium"))
    return totals.join(brokers.select("broker_id", "commission_rate"), "broker_id", "left").select(
        F.last_day("month").alias("month_end"), "broker_id", "policies", "priced", "premium", (F.col("premium") * F.col("commission_rate")).alias("commission"))


def policy_events(records: DataFrame, checks: Sequence[Check] = STANDARD_CHECKS) -> DataFrame:
    """Accepted events with a known time; of several of a policy at one instant, the one that arrived last."""
    return last_arrived(Validation(records, checks).ok().where("event_ts IS NOT NULL"))


def last_arrived(events: DataFrame) -> DataFrame:
    keyed = events.withColumn("key", F.struct("policy_number", "event_ts"))
    latest = latest_per_key(keyed, "key", ("received_at", "record_id"), STATE)
    return latest.select("key.policy_number", "key.event_ts", "received_at", "record_id", *STATE)


def policy_states(events: DataFrame, state: Sequence[str] = STATE) -> DataFrame:
    """Every state of each policy with the time it was valid, from ``last_arrived`` events.

    An event that changes none of the ``state`` columns continues the state before it.
    """
    in_time = Window.partitionBy("policy_number").orderBy("event_ts")
    before = F.lag(F.struct(*state)).over(in_time)
    changes = events.withColumn("same", F.struct(*state).eqNullSafe(before)).where("NOT same")
    return changes.select("policy_number", F.col("event_ts").alias("valid_from"), F.lead("event_ts").over(in_time).alias("valid_to"), "record_id", *state)


def cover_levels(records: DataFrame, checks: Sequence[Check] = STANDARD_CHECKS) -> DataFrame:
    """How many policies cover each vehicle at any time: ``plate``, ``since``, ``until`` and ``policies``.

    A policy covers the vehicle of its latest accepted event until an event names another. Plates and policy
    numbers are compared in their plain form; empty ones are left out. The last level of a vehicle has no end.
    Covers that begin and end count one up and one down at their instant, so a vehicle has a row for each
    instant at which its number of policies changes, however many policies do.
    """
    accepted = Validation(records.withColumn("plain", F.struct(plain_form("policy_number").alias("policy"), plain_form("plate_number").alias("plate"))), checks).ok()
    plain = accepted.where("event_ts IS NOT NULL AND plain.policy != ''").withColumns({"policy_number": F.col("plain.policy"), "plate_number": F.col("plain.plate")})
    states = policy_states(last_arrived(plain), ("plate_number",)).where("plate_number != ''")
    ends = F.inline(F.array(F.struct(F.col("valid_from").alias("since"), F.lit(1).alias("change")), F.struct(F.col("valid_to").alias("since"), F.lit(-1).alias("change"))))
    changes = states.select(F.col("plate_number").alias("plate"), ends).where("since IS NOT NULL")
    changes = changes.groupBy("plate", "since").agg(F.sum("change").alias("change")).where("change != 0")
    in_time = Window.partitionBy("plate").orderBy("since")
    return changes.select("plate", "since", F.lead("since").over(in_time).alias("until"), F.sum("change").over(in_time).alias("policies"))
