"""Jobs over the stored dataflow documents (``dataflow_specs``)."""

from __future__ import annotations

import datetime as _dt
import logging
import posixpath
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from quayside.plans.dataflow import check_document, check_dataflow, parse_document, run_dataflow
from quayside.plans.replay import changed_verdicts
from quayside.session import fresh_dir, ship_code, table

log = logging.getLogger(__name__)

PROBLEM_SCHEMA = "spec_id bigint, dataflow string, problem string"
DOCUMENTS_AT_ONCE = 4
RUN_SCHEMA = "spec_id bigint, dataflow string, sink string, path string, rows_written bigint"


def _check_batches(batches):
    for pdf in batches:
        rows = [
            (spec_id, name, problem)
            for spec_id, doc in zip(pdf["spec_id"], pdf["document"])
            for name, problem in check_document(doc)
        ]
        yield pd.DataFrame(rows, columns=["spec_id", "dataflow", "problem"])


def check_documents(specs: DataFrame) -> DataFrame:
    """Every problem of every document: spec_id, dataflow (NULL when the document is
    not valid JSON) and problem code. Documents are checked where they are stored,
    one Arrow batch at a time."""
    ship_code()
    return specs.select("spec_id", "document").mapInPandas(_check_batches, PROBLEM_SCHEMA)


def dataflow_spec_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check every stored dataflow document before any run and list each problem that
    would stop or corrupt a run."""
    return check_documents(table(spark, tables_dir, "dataflow_specs"))


def runnable_dataflows(specs: DataFrame) -> Iterator[tuple[int, str, Mapping]]:
    """The first dataflow of each name in every document that parses, unless it has a problem, with the
    document's id. Documents are control metadata, read on the driver one by one."""
    for spec in specs.select("spec_id", "document").orderBy("spec_id").toLocalIterator():
        doc = parse_document(spec.document)
        if doc is None or not isinstance(doc.get("dataflows"), list):
            continue
        seen: set[str] = set()
        for flow in doc["dataflows"]:
            name = flow.get("name") if isinstance(flow, dict) else None
            if not isinstance(name, str) or name in seen:
                continue
            seen.add(name)
            if not check_dataflow(flow):
                yield spec.spec_id, name, flow


def rule_change_replay(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Policy events that the checks of a stored dataflow would judge otherwise than today's.

    Checks that don't fit the events are written, with the reason, as Parquet below ``out_dir``.
    """
    specs = table(spark, tables_dir, "dataflow_specs")
    flawed = {(spec_id, name) for spec_id, name in check_documents(specs).select("spec_id", "dataflow").toLocalIterator()}
    flows = [x for x in runnable_dataflows(specs) if x[:2] not in flawed]
    changes, unfit = changed_verdicts(table(spark, tables_dir, "policy_records"), flows)
    report = spark.createDataFrame(unfit, "spec_id long, dataflow string, check string, problem string")
    report.write.mode("overwrite").parquet(f"{out_dir or fresh_dir(spark, 'rule-replay')}/unfit_checks")
    return changes


def stay_apart(roots: Mapping[int, str], documents: Mapping[int, list[tuple[str, Mapping]]]) -> bool:
    """Whether no document can write what another one reads or writes: each has a root beside the
    others' and only paths below it."""
    ordered = sorted(posixpath.normpath(root) + "/" for root in roots.values())
    if any(b.startswith(a) for i, a in enumerate(ordered) for b in ordered[i + 1 :]):
        return False
    flows = [flow for own in documents.values() for _, flow in own]
    paths = [str(x["path"]) for flow in flows for x in flow["sources"]] + [str(p) for flow in flows for x in flow["sinks"] for p in x["paths"]]
    return not any(path.startswith("/") or "://" in path or ".." in path.split("/") for path in paths)


def run_documents(spark: SparkSession, specs: DataFrame, root_of: Callable[[int], str],
                  now: _dt.datetime | None = None) -> DataFrame:
    """Run every runnable dataflow of every document, with paths below ``root_of(spec_id)``.

    For each document that parses, the first dataflow of each name runs unless the
    check finds a problem in it; such a dataflow writes nothing. Documents are
    control metadata, read once on the driver; each dataflow's reading, validation
    and writing runs as Spark jobs. Documents that can't touch each other's folders run
    side by side, so that small jobs and planning don't leave executors idle; others run in
    the order of their ids. Returns one row per sink path written.
    """
    documents: dict[int, list[tuple[str, Mapping]]] = {}
    for spec_id, name, flow in runnable_dataflows(specs):
        documents.setdefault(spec_id, []).append((name, flow))
    roots = {spec_id: root_of(spec_id) for spec_id in documents}

    def run_one(spec_id: int) -> list[tuple]:
        report = []
        for name, flow in documents[spec_id]:
            run = run_dataflow(spark, {"dataflows": [flow]}, name, root=roots[spec_id], now=now)
            report += [(spec_id, name, sink, path, rows) for sink, path, rows in run.written]
            log.info("spec %s dataflow %s wrote %d paths", spec_id, name, len(run.written))
        return report

    at_once = DOCUMENTS_AT_ONCE if stay_apart(roots, documents) else 1
    with ThreadPoolExecutor(at_once) as pool:
        report = [row for rows in pool.map(run_one, documents) for row in rows]
    return spark.createDataFrame(report, RUN_SCHEMA)
