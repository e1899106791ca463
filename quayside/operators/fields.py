"""Added fields: stamp rows with the run's time.

Fields are added in order in one projection. A name equal to an existing column,
compared without case, replaces that column in place under the new name; a later
entry replaces an earlier one. All entries of one run share a single instant, so
accepted and rejected outputs carry the same stamp.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.session import run_date, run_instant

FieldFunction = Callable[[_dt.datetime], Column]

# The functions a dataflow document may name, evaluated at the run instant.
FIELD_FUNCTIONS: dict[str, FieldFunction] = {
    "current_timestamp": lambda now: F.lit(now),
    "current_date": lambda now: F.lit(run_date(now)),
}


def add_fields(
    df: DataFrame,
    fields: Iterable[Mapping[str, str]],
    now: _dt.datetime | None = None,
    functions: Mapping[str, FieldFunction] | None = None,
) -> DataFrame:
    """Add ``[{name, function}, ...]`` to ``df`` as one projection."""
    known = dict(FIELD_FUNCTIONS)
    known.update(functions or {})
    instant = run_instant(now)
    out: list[tuple[str, Column]] = [(c, F.col(f"`{c}`")) for c in df.columns]
    for field in fields:
        name, fn = field["name"], field["function"]
        if fn not in known:
            raise ValueError(f"unknown field function {fn!r}; supported: {sorted(known)}")
        expr = known[fn](instant)
        for i, (existing, _) in enumerate(out):
            if existing.lower() == name.lower():
                out[i] = (name, expr)
                break
        else:
            out.append((name, expr))
    return df.select(*[expr.alias(name) for name, expr in out])
