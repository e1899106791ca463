"""Current state per policy: the latest accepted event replaces the stored one.

"Latest" orders events by event time (NULL oldest), then arrival time, then
record id. Merging is one aggregation with ``max_by``, which combines partially
before the shuffle, so a policy with very many events costs no more memory than
one with a single event. Merging batches one after another ends in the same table
as merging them all at once, and merging a batch twice changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CURRENT_KEY = "policy_number"
CURRENT_ORDER = ("event_ts", "received_at", "record_id")
CURRENT_COLUMNS = (
    "policy_number", "record_id", "driver_age", "plate_number", "product",
    "variant", "deductible", "premium", "event_ts",
)


def latest_per_key(
    events: DataFrame,
    key: str = CURRENT_KEY,
    order: Sequence[str] = CURRENT_ORDER,
    columns: Sequence[str] = CURRENT_COLUMNS,
) -> DataFrame:
    """One row per ``key``: the columns of its latest event by ``order``."""
    carried = [c for c in dict.fromkeys([*columns, *order]) if c != key]
    payload = F.struct(*carried)
    ordering = F.struct(*order)
    latest = events.groupBy(key).agg(F.max_by(payload, ordering).alias("_latest"))
    return latest.select(key, *[F.col(f"_latest.{c}").alias(c) for c in carried])


def merge_current(current: DataFrame | None, updates: DataFrame, key: str = CURRENT_KEY,
                  order: Sequence[str] = CURRENT_ORDER, columns: Sequence[str] = CURRENT_COLUMNS) -> DataFrame:
    """Merge ``updates`` into a stored ``current`` table (or start one when it is None).

    Both sides carry ``columns`` plus the ordering columns. New keys are inserted;
    an existing key is replaced only by a later event.
    """
    keep = list(dict.fromkeys([*columns, *order]))
    combined = updates.select(*keep) if current is None else current.select(*keep).unionByName(updates.select(*keep))
    return latest_per_key(combined, key, order, columns)
