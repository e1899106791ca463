"""Landed files: line numbering, strict JSON records and CSV fields, checked against
plain Python readers on the test tables and on small files the tests write."""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from quayside.sources import landing as L


def _python_record(line: str):
    """Strict reading of one line: a record when it is exactly one JSON object."""
    if line.strip(" ") == "":
        return "blank"
    try:
        value = json.loads(line)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def _text(value):
    if value is None:
        return None
    if isinstance(value, str):
        return value
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, int):
        return str(value)
    return "other"


def test_trailing_text_and_wrappers_are_malformed(spark):
    # Made-up lines for the test, including ones built to close a wrapper early.
    cases = {
        '{"a": 1}': True, '  {"a": 1}  ': True, '{"a": 1} x': False, '{"a":1}{"b":2}': False,
        '{"a":1},{"b":2}': False, '{"a":1}]': False, '{"a":1}}': False, '[{"a":1}]': False,
        'null': False, '5': False, '"text"': False, '{"a": "17"': False, '\t': False,
    }
    df = spark.createDataFrame([("f", i, line) for i, line in enumerate(cases)], "file_path string, line_no int, line string")
    got = {r.line_no: r._corrupt_record is None for r in L.json_records(df).collect()}
    assert got == {i: ok for i, ok in enumerate(cases.values())}


def test_line_numbers_survive_many_file_splits(spark):
    root = tempfile.mkdtemp(prefix="lines-")
    expected = []
    for f in range(3):
        rel = f"landing/2026-01-0{f + 1}/part-{f}.json"
        os.makedirs(os.path.dirname(os.path.join(root, rel)), exist_ok=True)
        body = []
        for i in range(1, 400 + 97 * f):
            text = "" if i % 17 == 0 else ("   " if i % 23 == 0 else f'{{"n": {i}, "pad": "{"x" * (i % 50)}"}}')
            body.append(text)
            expected.append((rel, i, text))
        with open(os.path.join(root, rel), "w", encoding="utf-8") as fh:
            fh.write("\n".join(body) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        df = L.read_text_lines(spark, f"{root}/landing", root)
        assert df.rdd.getNumPartitions() > 10
        got = sorted(tuple(r) for r in df.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == sorted(expected)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_no_line_is_lost_when_executors_join(spark, ansi):
    root = tempfile.mkdtemp(prefix="joined-")
    with open(f"{root}/a.txt", "w") as fh:
        fh.writelines(f"line {i}\n" for i in range(1, 300_001))
    settings = {"spark.sql.ansi.enabled": ansi, "spark.sql.leafNodeDefaultParallelism": "2", "spark.sql.files.openCostInBytes": "1000"}
    old = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        lines = L.read_text_lines(spark, root, root)
        spark.conf.set("spark.sql.leafNodeDefaultParallelism", "8")
        right = F.col("line") == F.concat(F.lit("line "), F.col("line_no"))
        got = lines.agg(F.count_distinct("line_no"), F.count_if(right), F.min("line_no"), F.max("line_no")).first()
    finally:
        for key, value in old.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    assert tuple(got) == (300_000, 300_000, 1, 300_000)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_csv_fields_match_python_csv(spark, scale):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    lines = spark.read.parquet(f"{tables}/policy_csv_lines.parquet")
    rows = lines.collect()
    headers = {r.file_path: next(csv.reader([r.line])) for r in rows if r.line_no == 1}
    got = {(r.file_path, r.line_no): r for r in L.csv_records(lines).collect()}
    data = [r for r in rows if r.line_no > 1 and r.line != ""]
    assert set(got) == {(r.file_path, r.line_no) for r in data}
    for r in data:
        fields = next(csv.reader(io.StringIO(r.line)))
        header = headers[r.file_path]
        row = got[(r.file_path, r.line_no)]
        assert row.malformed == (len(fields) != len(header))
        for name in L.CSV_FIELDS:
            want = None
            if not row.malformed and name in header:
                raw_fields = r.line.split(",") if '"' not in r.line else None
                want = fields[header.index(name)]
                if want == "" and (raw_fields is not None):
                    want = None
            if want == "" and row[name] is None:
                continue
            assert row[name] == want, (r.file_path, r.line_no, name, row[name], want)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_lenient_age_reading(spark, ansi):
    from pyspark.sql import functions as F

    from quayside.functions.rules import lenient_int
    values = {"17": 17, " 17 ": 17, "+17": 17, "017": 17, "17.9": 17, "100.5": 100, "-5": -5,
              "abc": None, "": None, "1e3": None, "2147483648": None, "NaN": None, "17.": None,
              "2147483647": 2147483647, "-2147483648": -2147483648}
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([(k,) for k in values], "t string")
        got = {r.t: r.n for r in df.select("t", lenient_int(F.col("t")).alias("n")).collect()}
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)
    assert got == values


def test_json_ages_are_judged_as_sent(spark):
    from pyspark.sql import functions as F

    from quayside.operators.validation import STANDARD_CHECKS, Validation
    # Made-up landed lines: ages sent as numbers and as text, plus a plate sent as a number.
    lines = {
        1: '{"policy_number": "P1", "driver_age": 2147483648, "plate_number": "A"}',
        2: '{"policy_number": "P2", "driver_age": "2147483648", "plate_number": "A"}',
        3: '{"policy_number": "P3", "driver_age": 17, "plate_number": 12345}',
        4: '{"policy_number": "P4", "driver_age": "17.9", "plate_number": "A"}',
        5: '{"policy_number": "P5", "driver_age": null, "plate_number": "  "}',
        6: '{"policy_number": "P6", "driver_age": 100.5, "plate_number": "A"}',
        7: '{"policy_number": "P7", "driver_age": "100.5", "plate_number": "\\u00a0"}',
    }
    df = spark.createDataFrame([("f", k, v) for k, v in lines.items()], "file_path string, line_no int, line string")
    records = L.json_records(df)
    v = Validation(records, STANDARD_CHECKS)
    got = {r.line_no: list(r.k) for r in records.select("line_no", v.error_keys().alias("k")).collect()}
    assert got == {
        1: ["driver_age__validAge"], 2: [], 3: ["driver_age__validAge"], 4: ["driver_age__validAge"],
        5: ["driver_age__notNull", "plate_number__notEmpty"], 6: ["driver_age__validAge"], 7: [],
    }


def test_csv_header_drift_flags_reordered_columns(spark):
    # Made-up header lines of two landing days; the second day moves a column.
    rows = [("x/2026-01-01/a.csv", 1, "policy_number,driver_age"), ("x/2026-01-01/b.csv", 1, "policy_number,driver_age"),
            ("x/2026-01-02/c.csv", 1, "driver_age,policy_number,remarks")]
    df = spark.createDataFrame(rows, "file_path string, line_no int, line string")
    got = {(str(r.landing_date), r.column_name): (r.files, list(r.positions), r.changed)
           for r in L.csv_header_layout(df).collect()}
    assert got == {("2026-01-01", "policy_number"): (2, [1], False), ("2026-01-01", "driver_age"): (2, [2], False),
                   ("2026-01-02", "driver_age"): (1, [1], True), ("2026-01-02", "policy_number"): (1, [2], True),
                   ("2026-01-02", "remarks"): (1, [3], True)}


def test_a_csv_line_with_many_quotes(spark):
    line = ",".join(['"a ""b"", c"'] * 10_000) + ",,last"
    fields = spark.createDataFrame([(line,)], "line string").select(L.csv_fields(F.col("line")).alias("f")).first()["f"]
    assert fields == ['a "b", c'] * 10_000 + [None, "last"]


def test_typed_csv_records(spark):
    rows = [("a", 1, "premium,driver_age,plate,driver_age,start_date"), ("a", 2, "12.50, 017 , AB 1,99,2026-02-28"), ("a", 3, "\"1.234,50\",18.0,,5,2026-02-30"),
            ("a", 4, "EUR 9,9223372036854775808,x, ,"), ("a", 5, "1,2"), ("a", 6, ""), ("b", 1, "Premium"), ("b", 2, "7"), ("c", 2, "no header")]
    lines = spark.createDataFrame(rows, "file_path string, line_no int, line string")
    got = {(r.file_path, r.line_no): tuple(r)[2:] for r in L.csv_typed_records(lines, "driver_age bigint, premium double, start_date date").collect()}
    assert got == {
        ("a", 2): (17, 12.5, dt.date(2026, 2, 28), {"plate": " AB 1"}, {}, False, None),
        ("a", 3): (None, None, None, {}, {"premium": "1.234,50", "driver_age": "18.0", "start_date": "2026-02-30"}, False, None),
        ("a", 4): (None, None, None, {"plate": "x"}, {"premium": "EUR 9", "driver_age": "9223372036854775808"}, False, None),
        ("a", 5): (None, None, None, {}, {}, True, "1,2"),
        ("b", 2): (None, None, None, {"Premium": "7"}, {}, False, None),
        ("c", 2): (None, None, None, {}, {}, True, "no header"),
    }


def test_an_object_that_repeats_a_key_is_a_record_with_its_last_value(spark):
    lines = ['{"policy_number":"A","driver_age":17,"driver_age":30}', '{"plate_number":1,"plate_number":null,"driver":{"age":20}}',
             '{"driver_age":1,"driver_age":2} x', '{"driver_age":1,"driver_age":2}]', '{"driver_age":1,"driver_age":2},{}', '{"driver_age":1,"driver_age":2,}']
    rows = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], "file_path string, line_no int, line string")
    text = [F.try_variant_get(name, "$", "string").alias(name) for name in L.JSON_TEXT_FIELDS]
    got = L.json_records(rows).orderBy("line_no").select(*text, "driver.age", L.CORRUPT_COLUMN).collect()
    assert [tuple(r) for r in got] == [("A", "30", None, None, None), (None, None, None, 20, None), *((None, None, None, None, line) for line in lines[2:])]


def test_csv_columns_without_a_name_and_repeated_ones(spark):
    rows = [("a", 1, "driver_age,,driver_age"), ("a", 2, "20,x,30")]
    lines = spark.createDataFrame(rows, "file_path string, line_no int, line string")
    assert L.csv_records(lines).select("driver_age", "malformed").collect() == [("20", False)]
    assert L.csv_typed_records(lines, "driver_age bigint").select("driver_age", "other_fields").collect() == [(20, {"": "x"})]
