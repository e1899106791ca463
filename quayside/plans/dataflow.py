"""Dataflow documents: check them, then run them from sources through steps to sinks.

A document is JSON with ``dataflows[]``; each dataflow names ``sources``, ordered
``transformations`` and ``sinks``. Sources bind datasets by name. A
``validate_fields`` step binds ``validation_ok`` and ``validation_ko`` (a later step
replaces them) and also ``{step}_ok`` and ``{step}_ko``; an ``add_fields`` step binds
its own name. Sinks write a bound dataset to each of their paths.

Everything is checked and every source is read before the first write, so a document with
a problem or an unreadable delivery writes nothing. Datasets are lazy plans; one that feeds several writes is persisted for
the run and released afterwards. All added timestamps of one run share one instant.
"""

from __future__ import annotations

import datetime as _dt
import json
import logging
import posixpath
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quayside.functions.rules import RULES
from quayside.operators.fields import FIELD_FUNCTIONS, add_fields
from quayside.operators.validation import Check, checks_from_config
from quayside.plans.steps import bind_validation
from quayside.session import run_instant
from quayside.sources.files import FORMATS, SAVE_MODES, read_source, write_sink

log = logging.getLogger(__name__)

STEP_TYPES = ("validate_fields", "add_fields")


def parse_document(document: str | Mapping) -> Mapping | None:
    """The document as a mapping, or None when it is not valid JSON."""
    if isinstance(document, Mapping):
        return document
    try:
        parsed = json.loads(document)
    except (TypeError, ValueError):
        return None
    return parsed if isinstance(parsed, Mapping) else None


def _has(obj, *path: str) -> bool:
    for key in path:
        if not isinstance(obj, Mapping) or key not in obj:
            return False
        obj = obj[key]
    return True


def _list(obj, key) -> list:
    value = obj.get(key) if isinstance(obj, Mapping) else None
    return value if isinstance(value, list) else []


def _norm_path(path) -> str:
    return posixpath.normpath(str(path))


def _unbound(name, bound: set[str]) -> bool:
    return not isinstance(name, str) or name not in bound


def check_dataflow(flow: Mapping) -> list[str]:
    """Problem codes of one dataflow, each once, in the order found."""
    problems: list[str] = []

    def add(code: str) -> None:
        if code not in problems:
            problems.append(code)

    for key in ("name", "sources", "transformations", "sinks"):
        if not _has(flow, key):
            add("missing_key")
    bound: set[str] = set()
    source_paths: set[str] = set()
    for source in _list(flow, "sources"):
        for key in ("name", "path", "format"):
            if not _has(source, key):
                add("missing_key")
        if _has(source, "format") and str(source["format"]).lower() not in FORMATS:
            add("unknown_format")
        if _has(source, "name"):
            bound.add(str(source["name"]))
        if _has(source, "path"):
            source_paths.add(_norm_path(source["path"]))
    for step in _list(flow, "transformations"):
        for path in (("name",), ("type",), ("params", "input")):
            if not _has(step, *path):
                add("missing_key")
        if _has(step, "params", "input") and _unbound(step["params"]["input"], bound):
            add("unknown_input")
        kind = step.get("type") if isinstance(step, Mapping) else None
        params = step.get("params") if isinstance(step, Mapping) and isinstance(step.get("params"), Mapping) else {}
        if _has(step, "type") and kind not in STEP_TYPES:
            add("unknown_type")
        elif kind == "validate_fields":
            seen: list[tuple] = []
            for spec in _list(params, "validations"):
                for rule in _list(spec, "validations"):
                    if not isinstance(rule, str) or rule not in RULES:
                        add("unknown_rule")
                    pair = (spec.get("field") if isinstance(spec, Mapping) else None, rule)
                    if pair in seen:
                        add("duplicate_rule")
                    seen.append(pair)
            bound.update({"validation_ok", "validation_ko", f"{step.get('name')}_ok", f"{step.get('name')}_ko"})
        elif kind == "add_fields":
            for spec in _list(params, "addFields"):
                if isinstance(spec, Mapping) and str(spec.get("function")) not in FIELD_FUNCTIONS:
                    add("unknown_function")
            if _has(step, "name"):
                bound.add(str(step["name"]))
    for sink in _list(flow, "sinks"):
        for key in ("name", "input", "paths", "format", "saveMode"):
            if not _has(sink, key):
                add("missing_key")
        if _has(sink, "input") and _unbound(sink["input"], bound):
            add("unknown_input")
        if _has(sink, "format") and str(sink["format"]).lower() not in FORMATS:
            add("unknown_format")
        if _has(sink, "saveMode") and str(sink["saveMode"]).lower() not in SAVE_MODES:
            add("unknown_save_mode")
        if (_has(sink, "saveMode") and str(sink["saveMode"]).lower() == "overwrite"
                and any(_norm_path(p) in source_paths for p in _list(sink, "paths"))):
            add("overwrites_source")
    return problems


def check_document(document: str | Mapping) -> list[tuple[str | None, str]]:
    """Every problem of a document as ``(dataflow name, problem)``, each once.

    A document that is not valid JSON gives ``(None, 'invalid_json')``.
    """
    doc = parse_document(document)
    if doc is None:
        return [(None, "invalid_json")]
    out: list[tuple[str | None, str]] = []
    flows = doc.get("dataflows")
    if not isinstance(flows, list):
        return [(None, "missing_key")]
    for flow in flows:
        name = flow.get("name") if isinstance(flow, Mapping) and isinstance(flow.get("name"), str) else None
        for problem in check_dataflow(flow if isinstance(flow, Mapping) else {}):
            if (name, problem) not in out:
                out.append((name, problem))
    return out


def select_dataflow(document: str | Mapping, name: str) -> Mapping:
    """The first dataflow called ``name``; ValueError when there is none."""
    doc = parse_document(document)
    if doc is None:
        raise ValueError("the dataflow document is not valid JSON")
    for flow in doc.get("dataflows", []):
        if isinstance(flow, Mapping) and flow.get("name") == name:
            return flow
    raise ValueError(f"dataflow {name!r} not found")


@dataclass
class DataflowRun:
    """What one run bound and wrote."""

    datasets: dict[str, DataFrame] = field(default_factory=dict)
    written: list[tuple[str, str, int]] = field(default_factory=list)
    instant: _dt.datetime | None = None
    source_rows: dict[str, int | None] = field(default_factory=dict)


def run_dataflow(
    spark: SparkSession,
    document: str | Mapping,
    name: str,
    root: str | None = None,
    sources: Mapping[str, DataFrame] | None = None,
    now: _dt.datetime | None = None,
    write: bool = True,
    attempts: int = 1,
) -> DataflowRun:
    """Run the first dataflow called ``name`` of ``document``.

    Relative paths are taken below ``root``. ``sources`` may bind source names to
    DataFrames that are already read (for tables that arrive parsed); other sources
    are read from their folders. With ``write=False`` the datasets are bound but no
    sink is written. Raises ValueError before any write when the dataflow has a problem.
    A sink's write that fails is tried again, up to ``attempts`` times in all, with the same
    instant; finished writes are not repeated.
    """
    flow = select_dataflow(document, name)
    problems = check_dataflow(flow)
    if problems:
        raise ValueError(f"dataflow {name!r} cannot run: {', '.join(problems)}")
    instant = run_instant(now)
    run = DataflowRun(instant=instant)
    given = dict(sources or {})
    # Fields that steps check are columns even if no record of this delivery holds them.
    checked = sorted({check.field.split(".")[0] for step in flow["transformations"] if step["type"] == "validate_fields"
                      for check in checks_from_config(step["params"].get("validations", []))})
    source_counts: list[tuple[str, Observation, int]] = []
    for source in flow["sources"]:
        if source["name"] in given:
            df = given[source["name"]]
        else:
            df = read_source(spark, source, root, checked)
        # Rows read are counted while the first write runs, not by a separate pass.
        counter = Observation()
        df = df.observe(counter, F.count(F.lit(1)).alias("rows"))
        source_counts.append((source["name"], counter, len(df.columns)))
        run.datasets[source["name"]] = df
    for step in flow["transformations"]:
        params = step["params"]
        df = run.datasets[params["input"]]
        if step["type"] == "validate_fields":
            checks: list[Check] = checks_from_config(params.get("validations", []))
            bind_validation(run.datasets, step["name"], df, checks)
        else:
            run.datasets[step["name"]] = add_fields(df, params.get("addFields", []), now=instant)
    if not write:
        return run
    uses: dict[str, int] = {}
    for sink in flow["sinks"]:
        uses[sink["input"]] = uses.get(sink["input"], 0) + len(sink["paths"])
    persisted = {n: run.datasets[n].persist(StorageLevel.MEMORY_AND_DISK) for n, k in uses.items() if k > 1}
    try:
        for sink in flow["sinks"]:
            df = persisted.get(sink["input"], run.datasets[sink["input"]])
            for path, rows in write_sink(df, sink, root, attempts).items():
                run.written.append((sink["name"], path, rows))
    finally:
        for df in persisted.values():
            df.unpersist()
    read = {sink["input"] for sink in flow["sinks"] if sink["paths"]}
    for step in reversed(flow["transformations"]):
        if read & {step["name"], f"{step['name']}_ok", f"{step['name']}_ko"}:
            read.add(step["params"]["input"])
    for source_name, counter, columns in source_counts:
        if source_name not in read:  # no write has read it, so there is no count to wait for
            run.source_rows[source_name] = None
            continue
        log.info("source %s: %s rows, %d columns", source_name, counter.get.get("rows"), columns)
        run.source_rows[source_name] = counter.get.get("rows")
    return run
