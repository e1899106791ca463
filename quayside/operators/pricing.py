"""Insurance price books: check and repair product, variant and deductible orderings.

A price book is every row of one ``book_id`` in a long table
``(book_id, price_key, price)``. Its cells are ``mtpl`` and
``{product}_{variant}_{deductible}``; ``L[v,d]`` is a limited-casco price,
``C[v,d]`` a casco price and ``X`` either one. Every ordering is strict.

The long table is aggregated once per (book, key) and once per book into one wide
row (one exchange each, with partial aggregation, so exact copies collapse before
they are shuffled). Repair is then a chain of projections over that row: six stages
in a fixed order, each reading the previous stage's columns, so a later stage sees
the corrected values. Corrections and violations are arrays of conditional structs,
exploded with ``inline``. Nothing leaves the JVM.

The expressions are written as Spark SQL text: a projection of dozens of CASE
expressions is then one parse rather than thousands of small Column calls. Double
literals carry the ``D`` suffix, since a plain ``1.07`` in SQL is a decimal and
would change the rounded prices.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Price axes: products, variants (cheapest first) and deductibles in euro.
PRODUCTS = ("limited_casco", "casco")
VARIANTS = ("compact", "basic", "comfort", "premium")
DEDUCTIBLES = (100, 200, 500)
MTPL = "mtpl"

# Spec factors: each variant about 7% above the previous; deductible 200 is 10% and
# deductible 500 is 20% below the 100 price.
VARIANT_STEP = "1.07D"
DEDUCTIBLE_FACTOR = {200: "0.9D", 500: "0.8D"}

# Rule names of the four ordering families.
RULES = ("mtpl_floor", "casco_floor", "variant_ladder", "deductible_ladder")

REJECT_REASONS = ("conflicting_price", "missing_cell", "bad_price")


def cell(product: str, variant: str, deductible: int) -> str:
    return f"{product}_{variant}_{deductible}"


CELLS = tuple(cell(p, v, d) for p in PRODUCTS for v in VARIANTS for d in DEDUCTIBLES)
KNOWN_KEYS = (MTPL, *CELLS)


def q(name: str) -> str:
    """A column reference in SQL text."""
    return f"`{name}`"


MTPL_OR_ZERO = f"coalesce({q(MTPL)}, 0.0D)"


def half_even(x: str) -> str:
    """Round a double to a whole number, halves to even (``rint`` works on the double result)."""
    return f"rint({x})"


def number_text(x: str) -> str:
    """A price as text: whole numbers without a fraction, others as the shortest plain decimal."""
    plain = f"CAST(TRY_CAST(CAST({x} AS STRING) AS DECIMAL(38, 16)) AS STRING)"
    return f"coalesce(rtrim('.', rtrim('0', {plain})), CAST({x} AS STRING))"


def _not_null_array(items: Sequence[str]) -> str:
    return f"filter(array({', '.join(items)}), x -> x IS NOT NULL)"


def explode_structs(df: DataFrame, keep: Sequence[str], array_sql: str, first_field: str) -> DataFrame:
    """One row per element of an array of structs, next to the ``keep`` columns.

    ``inline_outer`` plus an explicit filter on the generated rows is used instead of
    ``inline``: for ``inline`` the optimizer infers a ``size(array) > 0`` filter and
    pushes it below the projections, where the whole chain of repair expressions
    would be substituted into it and evaluated a second time.
    """
    return df.selectExpr(*keep, f"inline_outer({array_sql})").filter(f"{first_field} IS NOT NULL")


# ---------------------------------------------------------------- reading books


def key_summary(prices: DataFrame) -> DataFrame:
    """One row per (book_id, price_key) of the input.

    ``price`` is the key's price (the smallest when it has several), ``rows`` its input
    rows, ``conflicting`` whether it carries two different prices (NULL and NaN are
    values like any other, identical rows count once) and ``bad`` whether any of its
    prices is NULL, NaN or infinite.
    """
    s = prices.groupBy("book_id", "price_key").agg(
        F.expr("count(1)").alias("rows"),
        F.expr("min(price)").alias("price"),
        F.expr("max(price)").alias("_hi"),
        F.expr("count_if(price IS NULL)").alias("_nulls"),
        F.expr("count(price)").alias("_values"),
        F.expr("max(price IS NULL OR isnan(price) OR abs(price) = double('inf'))").alias("bad"),
    )
    return s.selectExpr(
        "book_id", "price_key", "rows", "price",
        "coalesce(price != _hi OR (_nulls > 0 AND _values > 0), false) AS conflicting", "bad",
    )


def book_summary(prices: DataFrame) -> DataFrame:
    """One wide row per book: input row count, the three reject flags, ``mtpl`` (NULL
    when absent) and one column per product cell."""
    cells = ", ".join(f"'{k}'" for k in CELLS)
    values = [F.expr(f"max(CASE WHEN price_key = '{k}' THEN price END)").alias(k) for k in KNOWN_KEYS]
    return key_summary(prices).groupBy("book_id").agg(
        F.expr("sum(rows)").alias("rows"),
        F.expr("max(conflicting)").alias("conflicting_price"),
        F.expr(f"count_if(price_key IN ({cells})) < {len(CELLS)}").alias("missing_cell"),
        F.expr("max(bad)").alias("bad_price"),
        *values,
    )


ACCEPTED = "NOT (conflicting_price OR missing_cell OR bad_price)"
REASONS_ARRAY = _not_null_array([f"CASE WHEN {r} THEN '{r}' END" for r in REJECT_REASONS])


def price_grid(prices: DataFrame, books: DataFrame | None = None) -> DataFrame:
    """Accepted books as one wide row: ``book_id``, ``mtpl`` and the 24 cells.

    ``books`` may pass a :func:`book_summary` of ``prices`` that is already computed.
    """
    books = book_summary(prices) if books is None else books
    return books.filter(ACCEPTED).select("book_id", *[F.col(q(k)) for k in KNOWN_KEYS])


def rejected_books(prices: DataFrame) -> DataFrame:
    """One row per (rejected book, reason): book_id, reason, rows (the book's input rows)."""
    return book_summary(prices).filter(f"NOT ({ACCEPTED})").selectExpr(
        "book_id", f"explode({REASONS_ARRAY}) AS reason", "rows"
    )


def rejected_rows(prices: DataFrame, books: DataFrame | None = None) -> DataFrame:
    """Input rows of rejected books with a ``reject_reason`` naming every reason."""
    books = book_summary(prices) if books is None else books
    bad = books.filter(f"NOT ({ACCEPTED})").selectExpr(
        "book_id", f"array_join({REASONS_ARRAY}, ',') AS reject_reason"
    )
    return prices.join(bad, "book_id", "inner")


def _unknown() -> Column:
    return ~F.col("price_key").isin(*KNOWN_KEYS)


def unknown_keys(prices: DataFrame) -> DataFrame:
    """Distinct rows whose key is neither ``mtpl`` nor a product cell, with their copy counts."""
    return prices.filter(_unknown()).groupBy("book_id", "price_key", "price").agg(F.count(F.lit(1)).alias("copies"))


def accepted_unknown_rows(prices: DataFrame, grid: DataFrame) -> DataFrame:
    """Unknown-key rows of accepted books, once per key; the repair passes them through."""
    unknown = key_summary(prices.filter(_unknown())).select("book_id", "price_key", "price")
    return unknown.join(grid.select("book_id"), "book_id", "left_semi")


# ---------------------------------------------------------------- repair stages


@dataclass(frozen=True)
class Fix:
    """One stage condition in SQL text: when ``hit`` holds, ``target`` becomes ``new``."""

    seq: int
    target: str
    hit: str
    new: str
    reason: str


def _stage_mtpl_floor() -> list[Fix]:
    m = MTPL_OR_ZERO
    reason = f"concat('MTPL (€', {number_text(m)}, ') must be cheaper than Limited Casco')"
    out = []
    for vi, v in enumerate(VARIANTS):
        for di, d in enumerate(DEDUCTIBLES):
            lk = cell("limited_casco", v, d)
            out.append(Fix(1 + 6 * vi + 2 * di, lk, f"{m} >= {q(lk)}", half_even(f"{m} + 1.0D"), reason))
    return out


def _stage_casco_floor() -> list[Fix]:
    out = []
    for vi, v in enumerate(VARIANTS):
        for di, d in enumerate(DEDUCTIBLES):
            lk, ck = cell("limited_casco", v, d), cell("casco", v, d)
            reason = f"concat('Casco must be more expensive than Limited Casco (€', {number_text(q(lk))}, ')')"
            out.append(Fix(2 + 6 * vi + 2 * di, ck, f"{q(lk)} >= {q(ck)}", half_even(f"{q(lk)} + 1.0D"), reason))
    return out


def _stage_variant(variant: str, previous: str, offset: int) -> list[Fix]:
    reason = f"'{variant} must be above {previous} (spec: +7% per variants)'"
    out = []
    for pi, p in enumerate(PRODUCTS):
        for di, d in enumerate(DEDUCTIBLES):
            k, prev = cell(p, variant, d), cell(p, previous, d)
            new = half_even(f"{q(prev)} * {VARIANT_STEP}")
            out.append(Fix(offset + 6 * pi + 2 * di, k, f"{q(k)} <= {q(prev)}", new, reason))
    return out


def _stage_deductible(deductible: int, previous: int, offset: int, percent: int) -> list[Fix]:
    reason = f"'deductible {deductible}€ must be cheaper than {previous}€ (spec: -{percent}% from 100€ base)'"
    out = []
    for pi, p in enumerate(PRODUCTS):
        for vi, v in enumerate(VARIANTS):
            k, prev, base = cell(p, v, deductible), cell(p, v, previous), cell(p, v, 100)
            new = half_even(f"{q(base)} * {DEDUCTIBLE_FACTOR[deductible]}")
            out.append(Fix(offset + 8 * pi + 2 * vi, k, f"{q(k)} >= {q(prev)}", new, reason))
    return out


def stages() -> list[list[Fix]]:
    """The six stages of one repair sweep, in order."""
    return [
        _stage_mtpl_floor(),
        _stage_casco_floor(),
        _stage_variant("comfort", "basic", 25),
        _stage_variant("premium", "comfort", 26),
        _stage_deductible(200, 100, 37, 10),
        _stage_deductible(500, 200, 38, 20),
    ]


def _log_entry(fix: Fix, with_reason: bool) -> str:
    old = q(fix.target)
    fields = [
        f"'seq', {fix.seq}", f"'price_key', '{fix.target}'", f"'old_price', {old}", f"'new_price', {fix.new}",
        f"'direction', CASE WHEN {fix.new} > {old} THEN 'raised' ELSE 'lowered' END",
    ]
    if with_reason:
        fields.append(f"'reason', {fix.reason}")
    return f"CASE WHEN {fix.hit} THEN named_struct({', '.join(fields)}) END"


def apply_stages(grid: DataFrame, chosen: Sequence[list[Fix]] | None = None, log: str | None = "fixes",
                 with_reason: bool = True, held: str | None = None) -> DataFrame:
    """Apply stages to the wide grid, one projection per stage.

    With ``log``, an array column of the corrections (in ``seq`` order) is added;
    with ``held``, a Boolean column that is true when any stage condition held.
    """
    chosen = stages() if chosen is None else chosen
    df = grid
    log_cols: list[str] = []
    held_cols: list[str] = []
    tag = log or held or "s"
    for si, stage in enumerate(chosen):
        targets = {fix.target for fix in stage}
        exprs = [q(c) for c in df.columns if c not in targets]
        if log:
            for fix in stage:
                name = f"_{tag}_log_{fix.seq}"
                exprs.append(f"{_log_entry(fix, with_reason)} AS {q(name)}")
                log_cols.append(name)
        if held:
            name = f"_{tag}_held_{si}"
            exprs.append(f"({' OR '.join(fix.hit for fix in stage)}) AS {q(name)}")
            held_cols.append(name)
        exprs += [f"CASE WHEN {fix.hit} THEN {fix.new} ELSE {q(fix.target)} END AS {q(fix.target)}" for fix in stage]
        df = df.selectExpr(*exprs)
    keep = [q(c) for c in df.columns if c not in log_cols and c not in held_cols]
    extra = []
    if log:
        ordered = sorted(log_cols, key=lambda n: int(n.rsplit("_", 1)[1]))
        extra.append(f"{_not_null_array([q(n) for n in ordered])} AS {q(log)}")
    if held:
        extra.append(f"({' OR '.join(q(n) for n in held_cols)}) AS {q(held)}")
    return df.selectExpr(*keep, *extra)


# ---------------------------------------------------------------- violations


def _check_pairs() -> list[tuple[str, str, str]]:
    """The 52 ordering checks as (rule, low_key, high_key); each fails when the
    price at ``low_key`` is not strictly below the price at ``high_key``."""
    out = []
    for v in VARIANTS:
        for d in DEDUCTIBLES:
            out.append(("mtpl_floor", MTPL, cell("limited_casco", v, d)))
    for v in VARIANTS:
        for d in DEDUCTIBLES:
            out.append(("casco_floor", cell("limited_casco", v, d), cell("casco", v, d)))
    for p in PRODUCTS:
        for d in DEDUCTIBLES:
            for lower, higher in (("basic", "comfort"), ("comfort", "premium")):
                out.append(("variant_ladder", cell(p, lower, d), cell(p, higher, d)))
    for p in PRODUCTS:
        for v in VARIANTS:
            for larger, smaller in ((200, 100), (500, 200)):
                out.append(("deductible_ladder", cell(p, v, larger), cell(p, v, smaller)))
    return out


CHECK_PAIRS = tuple(_check_pairs())


def _price_of(key: str) -> str:
    return MTPL_OR_ZERO if key == MTPL else q(key)


def violation_array_sql() -> str:
    """SQL for the array of failed checks of a wide row, as structs of rule, low and high key and price."""
    items = [
        f"CASE WHEN {_price_of(lo)} >= {_price_of(hi)} THEN named_struct('rule', '{rule}', "
        f"'low_key', '{lo}', 'low_price', {_price_of(lo)}, 'high_key', '{hi}', 'high_price', {_price_of(hi)}) END"
        for rule, lo, hi in CHECK_PAIRS
    ]
    return _not_null_array(items)


def violation_count_sql() -> str:
    """SQL for the number of failed checks of a wide row."""
    return " + ".join(f"CAST({_price_of(lo)} >= {_price_of(hi)} AS INT)" for _r, lo, hi in CHECK_PAIRS)


def violation_counts_sql() -> dict[str, str]:
    """SQL for the failed checks per rule of a wide row."""
    return {
        rule: " + ".join(f"CAST({_price_of(lo)} >= {_price_of(hi)} AS INT)" for r, lo, hi in CHECK_PAIRS if r == rule)
        for rule in RULES
    }


def violations(grid: DataFrame) -> DataFrame:
    """One row per failed check: book_id, rule, low_key, low_price, high_key, high_price."""
    return explode_structs(grid, ["book_id"], violation_array_sql(), "rule")


# ---------------------------------------------------------------- long form


def grid_to_long(grid: DataFrame) -> DataFrame:
    """Wide rows back to ``(book_id, price_key, price)``; an absent ``mtpl`` gives no row."""
    items = [f"named_struct('price_key', '{k}', 'price', {q(k)})" for k in CELLS]
    mtpl = f"CASE WHEN {q(MTPL)} IS NOT NULL THEN named_struct('price_key', '{MTPL}', 'price', {q(MTPL)}) END"
    return explode_structs(grid, ["book_id"], _not_null_array([mtpl, *items]), "price_key")


# Longest run of sweeps per book, and sweeps applied between two checkpoints of the grid.
MAX_SWEEPS = 20
SWEEPS_PER_CHECKPOINT = 2


def repair_until_stable(grid: DataFrame, max_sweeps: int = MAX_SWEEPS,
                        sweeps_per_checkpoint: int = SWEEPS_PER_CHECKPOINT) -> DataFrame:
    """Sweep every book until a sweep holds no condition or ``max_sweeps`` have run.

    Returns book_id, changing_sweeps (sweeps in which some condition held), stable (a
    sweep without a holding condition was reached) and violations_left.

    A sweep in which no condition holds leaves the book as it is, so every later sweep
    holds no condition either; counting the sweeps that held over all books gives the
    same answer as stopping each book early. The grid is checkpointed (in the
    session's checkpoint folder) every few sweeps, which keeps each plan short, and
    the loop ends early once no book changes.
    """
    df = grid.withColumns({"changing_sweeps": F.lit(0), "_last_held": F.lit(True)})
    done = 0
    while done < max_sweeps:
        for _ in range(min(sweeps_per_checkpoint, max_sweeps - done)):
            swept = apply_stages(df, log=None, held="_held")
            df = swept.withColumns({
                "changing_sweeps": F.col("changing_sweeps") + F.col("_held").cast("int"),
                "_last_held": F.col("_held"),
            }).drop("_held")
            done += 1
        df = df.checkpoint()
        if not df.filter(F.col("_last_held")).limit(1).count():
            break
    return df.select(
        "book_id",
        F.col("changing_sweeps").cast("int").alias("changing_sweeps"),
        (F.col("changing_sweeps") < F.lit(max_sweeps)).alias("stable"),
        F.expr(violation_count_sql()).alias("violations_left"),
    )


def repair_prices(prices: DataFrame, books: DataFrame | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """One repair sweep over every readable book.

    Returns ``(repaired, fixes, rejected)``: the repaired long table (mtpl and unknown
    keys unchanged), one row per correction, and the rows of books set aside with
    their reasons. The input is not changed. ``books`` may pass a computed
    :func:`book_summary` of ``prices`` for the three results to share.
    """
    books = book_summary(prices) if books is None else books
    grid = price_grid(prices, books)
    repaired_grid = apply_stages(grid)
    repaired = grid_to_long(repaired_grid).unionByName(accepted_unknown_rows(prices, grid))
    fixes = explode_structs(repaired_grid, ["book_id"], "fixes", "seq")
    return repaired, fixes, rejected_rows(prices, books)
