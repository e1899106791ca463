"""Dataflow documents: every problem found before a run, and runs from files to files."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from quayside.sources import files


def _landed(name: str, text: str) -> str:
    root = tempfile.mkdtemp(prefix="landed-")
    os.makedirs(f"{root}/input/events/2026-03-01")
    with open(f"{root}/input/events/2026-03-01/{name}", "w") as fh:
        fh.write(text)
    return root


@pytest.mark.parametrize("fmt,text", [("json", '{"policy_number": "P1", "driver_age": "30", "plate_number": 7, "other": 1}'),
                                      ("csv", "other,policy_number,plate_number,driver_age\n1,P1,7,30\n")])
def test_a_declared_schema_sets_columns_and_types(spark, fmt, text):
    root = _landed(f"a.{fmt}", text)
    source = {"path": "input/events", "format": fmt, "schema": "policy_number string, driver_age int, plate_number string"}
    read = files.read_source(spark, source, root)
    assert dict(read.dtypes).items() >= {"policy_number": "string", "driver_age": "int", "plate_number": "string"}.items()
    assert "other" not in read.columns
    assert read.select("policy_number", "driver_age", "plate_number").collect() == [("P1", 30, "7")]
