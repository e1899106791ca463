"""Publish rows so that nobody can be told apart by a few traits.

Rows alike in some columns form a pool, which is cut again and again at a value of age or licence years,
as long as both sides keep enough rows. Each row then shows only the ranges of its group. Pools are cut
on counts per distinct pair of values, so their size doesn't grow with the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.outliers import with_group

LEAST = 10
RANGES = "age_from long, age_to long, licence_from int, licence_to int"


def cut(values: Sequence[np.ndarray], rows: np.ndarray, least: int) -> Iterator[np.ndarray]:
    """Groups of entries, by their places, that can't be cut in two with ``least`` rows each at one of the ``values``.

    The most even cut comes first, so groups stay small.
    """
    waiting = [np.arange(len(rows))]
    while waiting:
        group = waiting.pop()
        best, half = None, rows[group].sum() / 2
        for column in values:
            distinct, place = np.unique(column[group], return_inverse=True)
            below = np.cumsum(np.bincount(place, rows[group]))
            uneven = np.where((below >= least) & (2 * half - below >= least), np.abs(below - half), np.inf)
            at = uneven.argmin()
            if uneven[at] < (best[0] if best else np.inf):
                best = uneven[at], column[group] <= distinct[at]
        if best:
            waiting += [group[best[1]], group[~best[1]]]
        else:
            yield group


def anonymous_extract(policies: DataFrame, least: int = LEAST) -> DataFrame:
    """``country``, ``product``, ranges of age and licence years, and ``premium`` of every policy that can be published.

    ``policies`` has ``country``, ``product``, ``driver_age``, ``licence_years`` and ``premium``. Policies alike in
    country, product and whether the licence years are known form a pool; pools of fewer than ``least`` are
    left out. No policy lies within the ranges of another group of its pool.
    """
    pool = ["country", "product"]
    values = [*pool, "driver_age", "licence_years"]
    counts = policies.groupBy(*values).agg(F.count("*").alias("rows"))

    def grouped(cells: pd.DataFrame) -> pd.DataFrame:
        known = cells["licence_years"].notna().all()
        traits = {"age": cells["driver_age"].to_numpy(np.int64)} | ({"licence": cells["licence_years"].to_numpy(np.int64)} if known else {})
        rows = cells["rows"].to_numpy()
        ranges = {f"{trait}_{end}": np.zeros(len(cells), np.int64) for trait in traits for end in ("from", "to")}
        for group in cut(list(traits.values()), rows, least):
            for trait, known_values in traits.items():
                ranges[f"{trait}_from"][group], ranges[f"{trait}_to"][group] = known_values[group].min(), known_values[group].max()
        cells = cells.assign(**{"licence_from": None, "licence_to": None} | ranges)[[*values, "age_from", "age_to", "licence_from", "licence_to"]]
        return cells if rows.sum() >= least else cells.iloc[:0]

    kinds = ", ".join(f"{name} {kind}" for name, kind in counts.select(*values).dtypes)
    groups = counts.groupBy(*pool, F.col("licence_years").isNull()).applyInPandas(grouped, f"{kinds}, {RANGES}")
    return with_group(policies, groups, values).where("age_from IS NOT NULL").select(*pool, "age_from", "age_to", "licence_from", "licence_to", "premium")
