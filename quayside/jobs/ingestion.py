"""The shipped ingestion job over parsed policy events, its reruns, and what each
sink format and save mode does to the rows it writes."""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.validation import STANDARD_CHECKS, Validation
from quayside.plans.dataflow import run_dataflow
from quayside.plans.motor import motor_ingestion_document
from quayside.session import fresh_dir, run_instant, table
from quayside.sources.files import csv_ready, write_frame, write_sink

log = logging.getLogger(__name__)

# Timestamps written with microseconds, for sinks whose rows must read back exactly.
MICROS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
APRIL_FIRST = _dt.datetime(2026, 4, 1, tzinfo=_dt.timezone.utc)


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "policy_records")


def _accepted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Validation(_records(spark, tables_dir), STANDARD_CHECKS).ok()


def _error_keys(errors) -> F.Column:
    return F.coalesce(F.array_sort(F.map_keys(errors)), F.array().cast("array<string>"))


def run_motor_ingestion_records(spark: SparkSession, records: DataFrame, out_dir: str,
                                now: _dt.datetime | None = None, save_mode: str = "OVERWRITE",
                                attempts: int = 2) -> tuple[_dt.datetime, dict[str, int]]:
    """Run the shipped job over parsed records into ``out_dir``/accepted and /rejected.

    A write that fails is tried again (``attempts`` in all) without repeating finished ones,
    so each row is there once per run, also when appending. Returns the run instant and
    the rows written per folder.
    """
    doc = motor_ingestion_document("policies", f"{out_dir}/accepted", f"{out_dir}/rejected", save_mode=save_mode)
    run = run_dataflow(spark, doc, "motor-ingestion", sources={"policies": records}, now=now, attempts=attempts)
    counts = {path.rsplit("/", 1)[-1]: rows for _sink, path, rows in run.written}
    log.info("motor ingestion: %d accepted, %d rejected", counts.get("accepted", 0), counts.get("rejected", 0))
    return run.instant, counts


def read_ingestion_output(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows read back from both folders: folder, record_id, validation_errors, ingestion_dt."""
    schema = "record_id bigint, validation_errors map<string,string>, ingestion_dt timestamp"
    parts = []
    for folder in ("accepted", "rejected"):
        df = spark.read.schema(schema).json(f"{out_dir}/{folder}")
        parts.append(df.select(F.lit(folder).alias("folder"), "record_id", "validation_errors", "ingestion_dt"))
    return parts[0].unionByName(parts[1])


def motor_ingestion_records(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                            now: _dt.datetime | None = None) -> DataFrame:
    """The shipped validation job over every parsed policy event.

    Writes the accepted rows (input columns plus ingestion_dt) and the rejected rows
    (plus validation_errors) as JSON Lines, replacing both folders, and returns one
    row per input row as read back: record_id, accepted, validation_errors, ingestion_dt.
    """
    out_dir = out_dir or fresh_dir(spark, "motor-ingestion")
    run_motor_ingestion_records(spark, _records(spark, tables_dir), out_dir, now)
    back = read_ingestion_output(spark, out_dir)
    return back.select("record_id", (F.col("folder") == F.lit("accepted")).alias("accepted"),
                       "validation_errors", "ingestion_dt")


def motor_ingestion_append(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The ingestion job with append sinks, run twice on the same input.

    Appending keeps what the folders held, so each input row ends up twice; the two
    runs are told apart by their ingestion instants. Rows already in the folders
    before the first run are kept on disk and left out of the result.
    """
    out_dir = out_dir or fresh_dir(spark, "motor-append")
    records = _records(spark, tables_dir)
    first, _ = run_motor_ingestion_records(spark, records, out_dir, save_mode="APPEND")
    second = run_instant()
    if second <= first:
        second = first + _dt.timedelta(milliseconds=1)
    run_motor_ingestion_records(spark, records, out_dir, now=second, save_mode="APPEND")
    back = read_ingestion_output(spark, out_dir).filter(F.col("ingestion_dt").isin(first, second))
    run = F.when(F.col("ingestion_dt") == F.lit(first), F.lit(1)).otherwise(F.lit(2))
    return back.select("folder", run.alias("run"), "record_id", _error_keys(F.col("validation_errors")).alias("error_keys"))


def sink_json_roundtrip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rejected rows with their error maps written as JSON Lines and read back.

    Timestamps come back cut to milliseconds and NULL fields are left out of the
    file; strings keep spaces, tabs and non-ASCII characters exactly.
    """
    out_dir = out_dir or fresh_dir(spark, "sink-json")
    cols = ["record_id", "policy_number", "driver_age", "plate_number", "event_ts", "validation_errors"]
    rejected = Validation(_records(spark, tables_dir), STANDARD_CHECKS).ko().select(*cols)
    write_frame(rejected, out_dir, "json", "overwrite")
    schema = ("record_id bigint, policy_number string, driver_age bigint, plate_number string, "
              "event_ts timestamp, validation_errors map<string,string>")
    return spark.read.schema(schema).json(out_dir)


def sink_csv_roundtrip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Accepted rows written as CSV with a header and read back with their types.

    Strings lose leading and trailing whitespace and an emptied string reads back
    NULL; timestamps are cut to milliseconds; NaN stays NaN.
    """
    out_dir = out_dir or fresh_dir(spark, "sink-csv")
    cols = ["record_id", "policy_number", "driver_age", "plate_number", "premium", "event_ts"]
    write_frame(_accepted(spark, tables_dir).select(*cols), out_dir, "csv", "overwrite")
    schema = ("record_id bigint, policy_number string, driver_age bigint, plate_number string, "
              "premium double, event_ts timestamp")
    return spark.read.schema(schema).option("header", "true").option("multiLine", "true").csv(out_dir)


def _write_json_exact(df: DataFrame, path: str, mode: str) -> None:
    df.write.mode(mode).option("timestampFormat", MICROS_FORMAT).json(path)


def _read_json_exact(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).option("timestampFormat", MICROS_FORMAT).json(path)


def sink_overwrite_replace(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Overwrite mode: the second write replaces everything the first left in the folder."""
    out_dir = out_dir or fresh_dir(spark, "sink-overwrite")
    accepted = _accepted(spark, tables_dir).select("record_id", "received_at")
    _write_json_exact(accepted.filter(F.col("received_at") < F.lit(APRIL_FIRST)), out_dir, "overwrite")
    _write_json_exact(accepted.filter(F.col("received_at") >= F.lit(APRIL_FIRST)), out_dir, "overwrite")
    return _read_json_exact(spark, out_dir, "record_id bigint, received_at timestamp")


def sink_append_twice(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append mode: two writes to one folder keep both sets of rows, so a rerun duplicates them."""
    out_dir = out_dir or fresh_dir(spark, "sink-append")
    accepted = _accepted(spark, tables_dir).select("record_id", "received_at")
    _write_json_exact(accepted.filter(F.col("received_at") < F.lit(APRIL_FIRST)), out_dir, "append")
    _write_json_exact(accepted, out_dir, "append")
    back = _read_json_exact(spark, out_dir, "record_id bigint, received_at timestamp")
    return back.groupBy("record_id", "received_at").agg(F.count(F.lit(1)).alias("copies"))


def sink_multi_path(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                    now: _dt.datetime | None = None) -> DataFrame:
    """One sink with three paths writes the full accepted dataset to each, computing it once."""
    out_dir = out_dir or fresh_dir(spark, "sink-multi")
    stamped = _accepted(spark, tables_dir).withColumn("ingestion_dt", F.lit(run_instant(now)))
    paths = [f"{out_dir}/copy_{i}" for i in (1, 2, 3)]
    write_sink(stamped, {"name": "accepted", "paths": paths, "format": "json", "saveMode": "overwrite"})
    parts = []
    for i, path in enumerate(paths, start=1):
        back = spark.read.schema("record_id bigint, ingestion_dt timestamp").json(path)
        parts.append(back.agg(F.count(F.lit(1)).alias("rows"),
                              F.count_distinct("ingestion_dt").alias("distinct_ingestion_dt"))
                     .select(F.lit(i).alias("path_index"), "rows", "distinct_ingestion_dt"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rejects_to_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rejected rows written to CSV with their error map as compact JSON text, read back as text."""
    out_dir = out_dir or fresh_dir(spark, "rejects-csv")
    rejected = Validation(_records(spark, tables_dir), STANDARD_CHECKS).ko().select(
        "record_id", "policy_number", "validation_errors")
    write_frame(csv_ready(rejected), out_dir, "csv", "overwrite")
    back = spark.read.schema("record_id string, policy_number string, validation_errors string").option(
        "header", "true").option("multiLine", "true").csv(out_dir)
    return back.select(F.col("record_id").cast("bigint").alias("record_id"), F.col("validation_errors").alias("errors_json"))
