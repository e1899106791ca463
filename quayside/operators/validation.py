"""Row validation: split rows into accepted and rejected, with every reason.

A validation step is a list of checks, each a field and a rule name. A row is
rejected when any check fails; its ``validation_errors`` map then holds one entry
per failed check, keyed ``{field}__{rule}`` with the message
``Field '{field}' failed rule '{rule}'``, in the order the checks are listed.

The split is two filters over one plain Boolean predicate, so it needs no shuffle
and the accepted filter can be pushed into a Parquet scan. The error map is only
built for rejected rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.functions.rules import RULES, Rule

ERRORS_COLUMN = "validation_errors"


@dataclass(frozen=True)
class Check:
    """One rule applied to one field (a column name or a dotted path)."""

    field: str
    rule: str

    @property
    def key(self) -> str:
        return f"{self.field}__{self.rule}"

    @property
    def message(self) -> str:
        return f"Field '{self.field}' failed rule '{self.rule}'"


# The checks of the shipped motor-policy ingestion job, in document order.
STANDARD_CHECKS: tuple[Check, ...] = (
    Check("plate_number", "notEmpty"),
    Check("driver_age", "notNull"),
    Check("driver_age", "validAge"),
    Check("policy_number", "notEmpty"),
)


def checks_from_config(validations: Iterable[Mapping]) -> list[Check]:
    """Checks from a document's ``validations`` list of ``{field, validations: [...]}``."""
    return [Check(v["field"], rule) for v in validations for rule in v["validations"]]


def _field(df: DataFrame, field: str) -> tuple[Column, T.DataType]:
    """A field by name or dotted path, also a path into a JSON value, and its type."""
    head, _, path = field.partition(".")
    if path and head in df.columns and isinstance(df.schema[head].dataType, T.VariantType):
        inner = F.try_variant_get(F.col(head), f"$.{path}", "variant")
        return F.when(~F.is_variant_null(inner), inner), T.VariantType()
    return F.col(field), df.select(F.col(field)).schema.fields[0].dataType


class Validation:
    """The checks of one step evaluated on one DataFrame.

    ``rules`` may add or override rule builders; a caller-supplied rule is wrapped
    in ``coalesce(p, false)`` so that a NULL verdict counts as a pass.
    """

    def __init__(self, df: DataFrame, checks: Sequence[Check], rules: Mapping[str, Rule] | None = None):
        self.df = df
        self.checks = tuple(checks)
        seen: set[str] = set()
        for check in self.checks:
            if check.key in seen:
                raise ValueError(f"check {check.key!r} is listed twice")
            seen.add(check.key)
        known = dict(RULES)
        extra = dict(rules or {})
        known.update(extra)
        self.failures: list[Column] = []
        for check in self.checks:
            if check.rule not in known:
                raise ValueError(f"unknown validation rule {check.rule!r}; supported: {sorted(known)}")
            predicate = known[check.rule](*_field(df, check.field))
            if check.rule in extra:
                predicate = F.coalesce(predicate, F.lit(False))
            self.failures.append(predicate)

    @property
    def any_failed(self) -> Column:
        """True when some check fails; never NULL."""
        if not self.failures:
            return F.lit(False)
        out = self.failures[0]
        for f in self.failures[1:]:
            out = out | f
        return out

    def errors_map(self) -> Column:
        """Map of failed key to message in check order; NULL for accepted rows."""
        empty = F.create_map().cast("map<string,string>")
        parts = [
            F.when(f, F.create_map(F.lit(c.key), F.lit(c.message))).otherwise(empty)
            for c, f in zip(self.checks, self.failures)
        ]
        merged = parts[0] if len(parts) == 1 else F.map_concat(*parts) if parts else empty
        return F.when(self.any_failed, merged)

    def error_keys(self) -> Column:
        """Sorted array of failed keys; empty for accepted rows."""
        ordered = sorted(zip(self.checks, self.failures), key=lambda cf: cf[0].key)
        empty = F.array().cast("array<string>")
        parts = [F.when(f, F.array(F.lit(c.key))).otherwise(empty) for c, f in ordered]
        if not parts:
            return empty
        return parts[0] if len(parts) == 1 else F.concat(*parts)

    def error_entries(self) -> Column:
        """Array of ``struct(error_key, error_message)`` for the failed checks, in check order."""
        items = [
            F.when(f, F.struct(F.lit(c.key).alias("error_key"), F.lit(c.message).alias("error_message")))
            for c, f in zip(self.checks, self.failures)
        ]
        return F.filter(F.array(*items), lambda x: x.isNotNull())

    def ok(self) -> DataFrame:
        """Rows with no failed check, in the input schema."""
        return self.df.filter(~self.any_failed)

    def ko(self) -> DataFrame:
        """Rows with a failed check, once each, with ``validation_errors`` as the last column.

        An existing ``validation_errors`` column (when rejects are checked again) is
        replaced rather than duplicated.
        """
        base = self.df.drop(ERRORS_COLUMN) if ERRORS_COLUMN in self.df.columns else self.df
        return base.filter(self.any_failed).withColumn(ERRORS_COLUMN, self.errors_map())

    def flagged(self) -> DataFrame:
        """Every row with ``accepted`` and ``validation_errors`` (NULL when accepted)."""
        base = self.df.drop(ERRORS_COLUMN) if ERRORS_COLUMN in self.df.columns else self.df
        return base.withColumns({"accepted": ~self.any_failed, ERRORS_COLUMN: self.errors_map()})


def validate(df: DataFrame, checks: Sequence[Check], rules: Mapping[str, Rule] | None = None) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into (accepted, rejected) by ``checks``."""
    v = Validation(df, checks, rules)
    return v.ok(), v.ko()


def validation_counts(df: DataFrame, checks: Sequence[Check], rules: Mapping[str, Rule] | None = None) -> DataFrame:
    """One row per measure: 'accepted', 'rejected' and each check key, with its row count.

    A single aggregation with map-side partial counts; keys that never fail give 0.
    """
    v = Validation(df, checks, rules)
    aggs = [F.count_if(~v.any_failed).alias("accepted"), F.count_if(v.any_failed).alias("rejected")]
    aggs += [F.count_if(f).alias(c.key) for c, f in zip(v.checks, v.failures)]
    wide = df.agg(*aggs)
    names = ["accepted", "rejected"] + [c.key for c in v.checks]
    stacked = F.inline(F.array(*[F.struct(F.lit(n).alias("measure"), F.col(f"`{n}`").alias("rows")) for n in names]))
    return wide.select(stacked)
