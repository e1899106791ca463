"""Checks of stored dataflows replayed on policy events, against a plain pass over the events."""

from __future__ import annotations

import math
from datetime import datetime

from quayside.jobs import dataflows
from quayside.operators.validation import STANDARD_CHECKS, Check
from quayside.plans import replay


def value(r, field):
    for part in field.lower().split("."):
        r = None if r is None else {k.lower(): v for k, v in r.items()}[part]
    return r


RULES = {
    "notNull": lambda x: x is None,
    "notEmpty": lambda x: x is None or isinstance(x, str) and x.strip(" ") == "",
    "validAge": lambda x: x is not None and (math.isnan(x) or not 18 <= x <= 100),
}


def test_stored_dataflows(spark, sf_dir, tmp_path):
    flows = list(dataflows.runnable_dataflows(spark.read.parquet(f"{sf_dir}/dataflow_specs.parquet")))
    records = spark.read.parquet(f"{sf_dir}/policy_records.parquet")
    rows = {r["record_id"]: r.asDict(recursive=True) for r in records.collect()}
    failed = lambda r, checks: tuple(sorted(c.key for c in checks if RULES[c.rule](value(r, c.field))))
    got = dataflows.rule_change_replay(spark, sf_dir, str(tmp_path)).collect()
    unfit = {(r["spec_id"], r["dataflow"]) for r in spark.read.parquet(f"{tmp_path}/unfit_checks").collect()}
    want = set()
    for spec, name, flow in flows:
        for i, r in rows.items() if (spec, name) not in unfit else ():
            keys = failed(r, replay.flow_checks(flow))
            if bool(keys) != bool(failed(r, STANDARD_CHECKS)):
                want.add((spec, name, i, not keys, keys))
    assert len(got) == len(want) > 0 and {(*r[:4], tuple(r[4])) for r in got} == want


def test_checks_that_do_not_fit(spark):
    records = spark.createDataFrame([(1, True, [1], datetime(2026, 1, 1), "x")], "record_id long, flag boolean, list array<int>, at timestamp, text string")
    checks = [Check("flag", "notEmpty"), Check("Text", "validAge"), Check("list", "notNull"), Check("flag", "validAge"), Check("at", "validAge"), Check("list", "notEmpty"), Check("absent", "notNull"), Check("text.a", "notNull")]
    assert replay.misfits(records, checks) == [("flag__validAge", "wrong_type"), ("at__validAge", "wrong_type"), ("list__notEmpty", "wrong_type"), ("absent__notNull", "no_field"), ("text.a__notNull", "no_field")]
