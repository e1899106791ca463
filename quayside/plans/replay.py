"""Try the checks of dataflow documents on records before they go live."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.validation import STANDARD_CHECKS, Check, Validation, checks_from_config

CHANGES = "spec_id long, dataflow string, record_id long, accepted boolean, error_keys array<string>"
#: Dataflows that are judged in one pass over the records.
AT_ONCE = 50


def flow_checks(flow: Mapping) -> list[Check]:
    """The checks of all validation steps of a dataflow, each once."""
    steps = (step for step in flow["transformations"] if step["type"] == "validate_fields")
    return list(dict.fromkeys(check for step in steps for check in checks_from_config(step["params"].get("validations", []))))


def misfits(records: DataFrame, checks: Iterable[Check]) -> list[tuple[str, str]]:
    """Checks that can't judge these records, with ``no_field`` or ``wrong_type``."""
    found = []
    for check in checks:
        try:
            Validation(records, [check])
        except AnalysisException:
            found.append((check.key, "no_field"))
        except ValueError:
            found.append((check.key, "wrong_type"))
    return found


def changed_verdicts(records: DataFrame, flows: Sequence[tuple[int, str, Mapping]], now: Sequence[Check] = STANDARD_CHECKS) -> tuple[DataFrame, list[tuple[int, str, str, str]]]:
    """Records that a dataflow would judge otherwise than the checks ``now``, and the checks that don't fit.

    ``flows`` are (document, name, dataflow). All are judged in the same pass over the records, each record
    id once. A dataflow with a check that doesn't fit the records gives no rows.
    """
    unfit = [(spec, name, *misfit) for spec, name, flow in flows for misfit in misfits(records, flow_checks(flow))]
    fit = [x for x in flows if x[:2] not in {(spec, name) for spec, name, *_ in unfit}]
    once = records.dropDuplicates(["record_id"])
    refused = Validation(once, now).any_failed
    parts = []
    for at in range(0, len(fit), AT_ONCE):
        verdicts = []
        for spec, name, flow in fit[at : at + AT_ONCE]:
            new = Validation(once, flow_checks(flow))
            verdict = F.struct(F.lit(spec).cast("long").alias("spec_id"), F.lit(name).alias("dataflow"), "record_id", (~new.any_failed).alias("accepted"), new.error_keys().alias("error_keys"))
            verdicts.append(F.when(new.any_failed != refused, verdict))
        parts.append(once.select(F.inline(F.array_compact(F.array(*verdicts)))))
    return reduce(DataFrame.unionAll, parts) if parts else records.sparkSession.createDataFrame([], CHANGES), unfit
