"""Validation steps that bind their outputs to names.

Each step binds ``{step}_ok`` and ``{step}_ko``, and also ``validation_ok`` and
``validation_ko``, which always name the most recent step's outputs, as dataflow
documents expect.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quayside.operators.validation import Check, Validation


def bind_validation(outputs: dict[str, DataFrame], name: str, df: DataFrame, checks: Sequence[Check]) -> Validation:
    """Validate ``df`` and bind the step's outputs into ``outputs``."""
    v = Validation(df, checks)
    ok, ko = v.ok(), v.ko()
    outputs[f"{name}_ok"] = ok
    outputs[f"{name}_ko"] = ko
    outputs["validation_ok"] = ok
    outputs["validation_ko"] = ko
    outputs[f"{name}_flagged"] = df.withColumns({"accepted": ~v.any_failed, "error_keys": v.error_keys()})
    return v


def run_validation_steps(df: DataFrame, steps: Sequence[tuple[str, Sequence[Check]]]) -> dict[str, DataFrame]:
    """Run steps in sequence, each on the rows the previous one accepted."""
    outputs: dict[str, DataFrame] = {}
    current = df
    for name, checks in steps:
        bind_validation(outputs, name, current, checks)
        current = outputs[f"{name}_ok"]
    return outputs
