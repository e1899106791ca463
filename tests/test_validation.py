"""Rules and the accepted/rejected split on small rows built here, including odd ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quayside.operators.fields import add_fields
from quayside.operators.validation import STANDARD_CHECKS, Check, Validation, validate, validation_counts

SCHEMA = "policy_number string, driver_age bigint, plate_number string, tag string"

# Hand-traced cases: (policy_number, driver_age, plate_number, tag) -> failed keys.
CASES = [
    (("P1", 18, "AB-1", "lower bound"), []),
    (("P2", 100, "AB-2", "upper bound"), []),
    (("P3", 17, "AB-3", "too young"), ["driver_age__validAge"]),
    (("P4", 101, "AB-4", "too old"), ["driver_age__validAge"]),
    (("P5", None, "AB-5", "no age"), ["driver_age__notNull"]),
    (("P6", 40, "", "empty plate"), ["plate_number__notEmpty"]),
    (("P7", 40, "  ", "blank plate"), ["plate_number__notEmpty"]),
    (("P8", 40, "\t", "tab plate"), []),
    (("P9", 40, " ", "no-break space plate"), []),
    (("", 5, None, "several"), ["driver_age__validAge", "plate_number__notEmpty", "policy_number__notEmpty"]),
    ((None, None, None, "all missing"), ["driver_age__notNull", "plate_number__notEmpty", "policy_number__notEmpty"]),
    (("P10", 2**31, "X", "absurd age"), ["driver_age__validAge"]),
    (("P11", -(2**40), "X", "negative age"), ["driver_age__validAge"]),
]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_hand_traced_cases(spark, ansi):
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([c for c, _ in CASES], SCHEMA)
        v = Validation(df, STANDARD_CHECKS)
        got = {r.tag: list(r.keys) for r in df.select("tag", v.error_keys().alias("keys")).collect()}
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)
    assert got == {c[3]: keys for c, keys in CASES}


def test_ok_plus_ko_is_the_input_and_maps_are_complete(spark):
    rows = [c for c, _ in CASES] * 2  # repeated rows stay repeated
    df = spark.createDataFrame(rows, SCHEMA)
    ok, ko = validate(df, STANDARD_CHECKS)
    assert ok.columns == df.columns
    assert ko.columns == [*df.columns, "validation_errors"]
    assert sorted(map(tuple, ok.collect())) == sorted(
        tuple(c) for c, keys in CASES for _ in range(2) if not keys)
    for r in ko.collect():
        errors = r.validation_errors
        assert errors and all(v == f"Field '{k.split('__')[0]}' failed rule '{k.split('__')[1]}'" for k, v in errors.items())
    assert ok.count() + ko.count() == df.count()
    first = ko.filter(F.col("tag") == "several").first().validation_errors
    assert list(first) == ["plate_number__notEmpty", "driver_age__validAge", "policy_number__notEmpty"]


def test_string_ages_and_nested_fields(spark):
    df = spark.createDataFrame(
        [("17",), (" 17 ",), ("+17",), ("017",), ("17.9",), ("100.5",), ("abc",), ("",), ("1e3",), ("2147483648",), (None,)],
        "age string")
    v = Validation(df, [Check("age", "notNull"), Check("age", "validAge")])
    got = {r.age: list(r.k) for r in df.select("age", v.error_keys().alias("k")).collect()}
    assert got == {"17": ["age__validAge"], " 17 ": ["age__validAge"], "+17": ["age__validAge"], "017": ["age__validAge"],
                   "17.9": ["age__validAge"], "100.5": [], "abc": [], "": [], "1e3": [], "2147483648": [],
                   None: ["age__notNull"]}
    nested = spark.createDataFrame([(1, (17, 3)), (2, None), (3, (40, None))],
                                   "id int, driver struct<age:bigint, licence_years:int>")
    v = Validation(nested, [Check("driver.age", "notNull"), Check("driver.age", "validAge")])
    got = {r.id: list(r.k) for r in nested.select("id", v.error_keys().alias("k")).collect()}
    assert got == {1: ["driver.age__validAge"], 2: ["driver.age__notNull"], 3: []}


def test_rule_errors_are_raised_up_front(spark):
    df = spark.createDataFrame([("a", [1])], "s string, arr array<int>")
    with pytest.raises(ValueError):
        Validation(df, [Check("s", "notNull"), Check("s", "notNull")])
    with pytest.raises(ValueError):
        Validation(df, [Check("s", "NotNull")])
    with pytest.raises(ValueError):
        Validation(df, [Check("arr", "notEmpty")])
    assert Validation(df, []).ok().count() == 1


def test_rechecking_rejects_replaces_the_error_map(spark):
    df = spark.createDataFrame([c for c, _ in CASES], SCHEMA)
    _, ko = validate(df, STANDARD_CHECKS)
    repaired = ko.withColumn("driver_age", F.coalesce("driver_age", F.lit(40)))
    _, ko2 = validate(repaired, STANDARD_CHECKS)
    assert ko2.columns.count("validation_errors") == 1
    assert {r.tag for r in ko2.collect()} == {"empty plate", "blank plate", "several", "all missing",
                                              "too young", "too old", "absurd age", "negative age"}


def test_caller_rules_count_null_as_pass(spark):
    df = spark.createDataFrame([("a",), ("b",), (None,)], "s string")
    rules = {"isA": lambda c, t: c != F.lit("a")}
    ok, ko = validate(df, [Check("s", "isA")], rules)
    assert sorted(r.s or "" for r in ok.collect()) == ["", "a"]
    assert [r.s for r in ko.collect()] == ["b"]


def test_counts(spark):
    df = spark.createDataFrame([c for c, _ in CASES], SCHEMA)
    got = {r.measure: r.rows for r in validation_counts(df, STANDARD_CHECKS).collect()}
    assert got["accepted"] + got["rejected"] == len(CASES)
    assert got["driver_age__notNull"] == 2 and got["plate_number__notEmpty"] == 4


def test_added_fields_replace_in_place_ignoring_case(spark):
    df = spark.createDataFrame([(1, "x")], "record_id int, plate_number string")
    now = dt.datetime(2026, 3, 1, 23, 30, 0, 123456, tzinfo=dt.timezone.utc)
    out = add_fields(df, [
        {"name": "ingestion_dt", "function": "current_date"},
        {"name": "Ingestion_DT", "function": "current_timestamp"},
        {"name": "plate_number", "function": "current_date"},
    ], now=now)
    assert out.columns == ["record_id", "plate_number", "Ingestion_DT"]
    row = out.first()
    assert row.plate_number == dt.date(2026, 3, 1)
    assert row.Ingestion_DT == dt.datetime(2026, 3, 1, 23, 30, 0, 123000)
    with pytest.raises(ValueError):
        add_fields(df, [{"name": "x", "function": "now"}])
