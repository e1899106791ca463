"""What each sink format and save mode does to rows written and read back."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from quayside.sources.files import write_frame, write_sink

ROWS = [
    (1, "  padded  ", "tab\\there", float("nan"), dt.datetime(2026, 1, 1, 1, 2, 3, 456789), {"k": "v"}),
    (2, "", 'quote " and, comma', 1.5, None, None),
    (3, "   ", "ünïcode", None, dt.datetime(2026, 1, 2), {"a": "1", "b": "2"}),
]
SCHEMA = "id bigint, s string, t string, x double, ts timestamp, m map<string,string>"


def test_json_keeps_strings_and_cuts_timestamps_to_milliseconds(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    out = tempfile.mkdtemp(prefix="json-")
    assert write_frame(df, out, "json", "overwrite") == 3
    back = {r.id: r for r in spark.read.schema(SCHEMA).json(out).collect()}
    assert back[1].s == "  padded  " and back[1].t == "tab\\there" and back[3].t == "ünïcode"
    assert back[1].ts == dt.datetime(2026, 1, 1, 1, 2, 3, 456000)
    assert back[1].m == {"k": "v"} and back[2].m is None and back[3].s == "   "


def test_csv_trims_and_blanks_read_back_null(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    out = tempfile.mkdtemp(prefix="csv-")
    write_sink(df, {"name": "c", "paths": [out], "format": "CSV", "saveMode": "Overwrite"})
    back = {r.id: r for r in spark.read.option("header", "true").option("multiLine", "true").schema(
        "id bigint, s string, t string, x double, ts timestamp, m string").csv(out).collect()}
    assert back[1].s == "padded" and back[2].s is None and back[3].s is None
    assert back[2].t == 'quote " and, comma'
    assert back[1].m == '{"k":"v"}'
    assert back[1].x != back[1].x


def test_append_keeps_and_overwrite_replaces(spark):
    df = spark.createDataFrame(ROWS, SCHEMA).select("id")
    out = tempfile.mkdtemp(prefix="modes-")
    write_frame(df, out, "json", "append")
    write_frame(df, out, "json", "append")
    assert spark.read.json(out).count() == 6
    write_frame(df.filter("id = 1"), out, "json", "overwrite")
    assert [r.id for r in spark.read.json(out).collect()] == [1]


def test_several_paths_each_get_everything_and_no_paths_write_nothing(spark):
    df = spark.createDataFrame(ROWS, SCHEMA).select("id")
    base = tempfile.mkdtemp(prefix="multi-")
    paths = [f"{base}/a", f"{base}/b"]
    written = write_sink(df, {"name": "s", "paths": paths, "format": "json", "saveMode": "overwrite"})
    assert written == {paths[0]: 3, paths[1]: 3}
    assert write_sink(df, {"name": "s", "paths": [], "format": "json", "saveMode": "overwrite"}) == {}


def test_sinks_are_small_on_disk_unless_told_otherwise(spark):
    df = spark.range(20_000).selectExpr("id", "map('plate_number__notEmpty', 'Field failed') AS validation_errors").coalesce(1)
    base = tempfile.mkdtemp(prefix="size-")
    sizes = {}
    for kind, options in (("usual", {}), ("plain", {"compression": "none"})):
        write_sink(df, {"name": "s", "paths": [f"{base}/{kind}"], "format": "json", "saveMode": "overwrite", "options": options})
        assert spark.read.json(f"{base}/{kind}").count() == 20_000
        sizes[kind] = sum(file.stat().st_size for file in os.scandir(f"{base}/{kind}"))
    assert sizes["usual"] * 5 < sizes["plain"]


def test_appended_files_lie_beside_plain_ones(spark):
    out = tempfile.mkdtemp(prefix="beside-")
    write_frame(spark.range(3), out, "json", "append", {"compression": "none"})
    write_frame(spark.range(3, 5), out, "json", "append")
    assert sorted(r.id for r in spark.read.json(out).collect()) == [0, 1, 2, 3, 4]
