"""Quality and operations reports over validated policy events.

Each report is one or two aggregations with map-side partial aggregation, so a hot
key (one broker sending a tenth of all rows, a run of re-delivered copies) is
combined before it is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.functions.dates import hours_between, utc_date
from quayside.operators.validation import STANDARD_CHECKS, Check, Validation


def rejection_reasons(records: DataFrame, checks: Sequence[Check] = STANDARD_CHECKS) -> DataFrame:
    """One row per failed check of each rejected row: record_id, error_key, error_message."""
    v = Validation(records, checks)
    # inline_outer: every row kept here has an entry, and unlike inline it does not
    # make the optimizer add a second evaluation of the entry array as a filter.
    entries = records.filter(v.any_failed).select("record_id", F.inline_outer(v.error_entries()))
    return entries.filter(F.col("error_key").isNotNull())


def rejection_rate_by_broker(records: DataFrame, brokers: DataFrame, checks: Sequence[Check] = STANDARD_CHECKS) -> DataFrame:
    """Rows, rejected rows and rejected share per broker_id (NULL included), with the broker's name."""
    v = Validation(records, checks)
    per_broker = records.groupBy("broker_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(v.any_failed).alias("rejected")
    )
    names = brokers.select("broker_id", "broker_name")
    joined = per_broker.join(names, "broker_id", "left")
    return joined.select(
        "broker_id", "broker_name", "rows", "rejected",
        (F.col("rejected") / F.col("rows")).alias("reject_rate"),
    )


# Report column for each standard check.
TREND_COLUMNS = {
    "plate_number__notEmpty": "plate_not_empty",
    "driver_age__notNull": "age_not_null",
    "driver_age__validAge": "age_valid",
    "policy_number__notEmpty": "policy_not_empty",
}


def rejection_trend_daily(records: DataFrame, checks: Sequence[Check] = STANDARD_CHECKS) -> DataFrame:
    """Per UTC arrival date: rows, rejected rows and rows failing each check."""
    v = Validation(records, checks)
    per_check = [F.count_if(f).alias(TREND_COLUMNS.get(c.key, c.key)) for c, f in zip(v.checks, v.failures)]
    return records.groupBy(utc_date(F.col("received_at")).alias("received_date")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(v.any_failed).alias("rejected"), *per_check
    )


def error_cooccurrence(records: DataFrame, checks: Sequence[Check] = STANDARD_CHECKS) -> DataFrame:
    """Rows failing each unordered pair of distinct checks together.

    Rows are first counted per failure pattern (at most 2^k patterns), and only the
    patterns are expanded into pairs.
    """
    v = Validation(records, checks)
    flags = [f.alias(f"f{i}") for i, f in enumerate(v.failures)]
    patterns = records.filter(v.any_failed).select(*flags).groupBy(*[f"f{i}" for i in range(len(flags))]).count()
    keys = [c.key for c in v.checks]
    pairs = []
    for i in range(len(keys)):
        for j in range(i + 1, len(keys)):
            a, b = sorted((keys[i], keys[j]))
            pairs.append(F.when(F.col(f"f{i}") & F.col(f"f{j}"), F.struct(F.lit(a).alias("key_a"), F.lit(b).alias("key_b"))))
    if not pairs:
        return patterns.sparkSession.createDataFrame([], "key_a string, key_b string, rows bigint")
    exploded = patterns.select(F.explode(F.filter(F.array(*pairs), lambda x: x.isNotNull())).alias("p"), "count")
    return exploded.groupBy("p.key_a", "p.key_b").agg(F.sum("count").alias("rows"))


def duplicate_deliveries(records: DataFrame, key: str = "record_id") -> DataFrame:
    """Keys held by more than one row, their number of rows and whether those rows are identical.

    Identical means equal in every column, NULL equal to NULL and NaN equal to NaN.
    Rows are counted by key alone first; only those of repeated keys are compared whole.
    """
    copies = records.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)
    repeated = records.join(copies.select("_key"), F.col(key).eqNullSafe(F.col("_key")), "left_semi")
    whole = F.struct(*[F.col(f"`{c}`") for c in records.columns])
    grouped = repeated.groupBy(key).agg(F.count(F.lit(1)).alias("copies"), F.min(whole).alias("lo"), F.max(whole).alias("hi"))
    return grouped.select(key, "copies", F.col("lo").eqNullSafe(F.col("hi")).alias("identical"))


def late_arrivals(records: DataFrame, late_hours: float = 24.0) -> DataFrame:
    """Per broker: rows, rows arriving more than ``late_hours`` after the event,
    rows received before the event (clock skew) and the largest delay in hours."""
    delay = hours_between(F.col("received_at"), F.col("event_ts"))
    return records.groupBy("broker_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(delay > F.lit(late_hours)).alias("late_rows"),
        F.count_if(F.col("received_at") < F.col("event_ts")).alias("skewed_rows"),
        F.max(delay).alias("max_delay_hours"),
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Per scalar top-level column: rows, NULLs, blanks and exact distinct values.

    Blanks are string values that are '' or only U+0020 spaces. Distinct values are
    compared exactly, with every NaN one value. The columns are unpivoted into
    (column, value) pairs, counted per pair with map-side combining, then counted
    per column.
    """
    scalar = [f for f in df.schema.fields if not isinstance(f.dataType, (T.StructType, T.ArrayType, T.MapType))]
    items = []
    for f in scalar:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            text = (c + F.lit(0.0)).cast("string")
        elif isinstance(f.dataType, T.TimestampType):
            text = F.unix_micros(c).cast("string")  # local times repeat when clocks go back
        else:
            text = c.cast("string")
        blank = (F.trim(c) == F.lit("")) if isinstance(f.dataType, T.StringType) else F.lit(False)
        items.append(F.struct(F.lit(f.name).alias("column_name"), text.alias("value"), F.coalesce(blank, F.lit(False)).alias("blank")))
    pairs = df.select(F.inline(F.array(*items))).groupBy("column_name", "value", "blank").agg(F.count(F.lit(1)).alias("n"))
    return pairs.groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
        F.coalesce(F.sum(F.when(F.col("blank"), F.col("n"))), F.lit(0)).alias("blanks"),
        F.count("value").alias("distinct_values"),
    )


def source_file_quality(records: DataFrame, checks: Sequence[Check] = STANDARD_CHECKS) -> DataFrame:
    """Per landing file: rows, rejected rows, rejected share and first and last arrival."""
    v = Validation(records, checks)
    return records.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(v.any_failed).alias("rejected"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    ).select(
        "source_file", "rows", "rejected", (F.col("rejected") / F.col("rows")).alias("reject_rate"),
        "first_received", "last_received",
    )


def unknown_broker_records(records: DataFrame, brokers: DataFrame) -> DataFrame:
    """Rows whose broker is missing ('missing'), not in the register ('unknown') or inactive ('inactive')."""
    register = brokers.select("broker_id", F.col("active").alias("_active"), F.lit(True).alias("_known")).dropDuplicates(["broker_id"])
    joined = records.select("record_id", "broker_id").join(register, "broker_id", "left")
    reason = (
        F.when(F.col("broker_id").isNull(), F.lit("missing"))
        .when(F.col("_known").isNull(), F.lit("unknown"))
        .when(~F.col("_active"), F.lit("inactive"))
    )
    return joined.select("record_id", "broker_id", reason.alias("reason")).filter(F.col("reason").isNotNull())


def premium_summary(accepted: DataFrame) -> DataFrame:
    """Per (product, variant, deductible) as stored: rows, priced rows and premium
    average, minimum and maximum over priced rows (neither NULL nor NaN)."""
    priced = F.col("premium").isNotNull() & ~F.isnan("premium")
    p = F.when(priced, F.col("premium"))
    return accepted.groupBy("product", "variant", "deductible").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(priced).alias("priced"),
        F.avg(p).alias("avg_premium"), F.min(p).alias("min_premium"), F.max(p).alias("max_premium"),
    )


def not_empty_values(records: DataFrame, fields: Sequence[str] = ("plate_number", "policy_number")) -> DataFrame:
    """Every distinct value of each field with its row count and the notEmpty verdict."""
    items = [F.struct(F.lit(f).alias("field"), F.col(f).cast("string").alias("value")) for f in fields]
    counted = records.select(F.inline(F.array(*items))).groupBy("field", "value").agg(F.count(F.lit(1)).alias("rows"))
    fails = F.col("value").isNull() | (F.trim(F.col("value")) == F.lit(""))
    return counted.select("field", "value", "rows", fails.alias("fails"))


def valid_age_values(records: DataFrame, field: str = "driver_age") -> DataFrame:
    """Every distinct age with its row count and the notNull and validAge verdicts."""
    from quayside.functions.rules import not_null, valid_age

    dtype = records.schema[field].dataType
    counted = records.groupBy(field).agg(F.count(F.lit(1)).alias("rows"))
    return counted.select(
        field, "rows",
        not_null(F.col(field), dtype).alias("fails_not_null"),
        valid_age(F.col(field), dtype).alias("fails_valid_age"),
    )


def sample_per_group(pairs: DataFrame, group: str, item: str, k: int, seed: int) -> DataFrame:
    """A simple random sample without replacement of min(k, m) distinct items per group.

    Every distinct item gets a seeded pseudo-random rank; the k lowest per group are
    kept. Spark plans the ``row_number <= k`` filter as a per-task group limit ahead
    of the shuffle, so a large group never reaches one task whole.
    """
    distinct = pairs.select(group, item).distinct()
    ranked = distinct.withColumn("_r", F.xxhash64(F.lit(seed), F.col(group), F.col(item)))
    w = Window.partitionBy(group).orderBy("_r", item)
    return ranked.withColumn("_n", F.row_number().over(w)).filter(F.col("_n") <= k).select(group, item)


def week_start(day) -> F.Column:
    """The Monday on or before a date (calendar arithmetic, no time zone involved)."""
    return F.date_sub(F.next_day(day, "Mon"), 7)


def broker_rejection_drift(records: DataFrame, weeks: int = 4, checks: Sequence[Check] = STANDARD_CHECKS) -> DataFrame:
    """Per broker and UTC arrival week: rows, rejected rows, rejected share, the share
    over the broker's previous ``weeks`` calendar weeks, and the difference.

    Rows are first counted per (broker, week), so the window that follows sees a
    handful of rows per broker however many events a broker sends.
    """
    v = Validation(records, checks)
    weekly = records.groupBy("broker_id", week_start(utc_date(F.col("received_at"))).alias("week_start")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(v.any_failed).alias("rejected"))
    day = F.unix_date("week_start")
    w = Window.partitionBy("broker_id").orderBy(day).rangeBetween(-7 * weeks, -1)
    baseline = F.sum("rejected").over(w) / F.sum("rows").over(w)
    rate = F.col("rejected") / F.col("rows")
    return weekly.select(
        "broker_id", "week_start", "rows", "rejected", rate.alias("reject_rate"),
        baseline.alias("baseline_rate"), (rate - baseline).alias("drift"),
    )
