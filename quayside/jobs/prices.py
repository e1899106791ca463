"""Jobs over the insurance price books (``price_books``)."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators import least_change, price_history
from quayside.operators import pricing as P
from quayside.session import fresh_dir, shared_root, table


def _prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "price_books")


# SQL lists of the product cells and of the 52 ordering checks, built from the price axes.
CELLS_SQL = ", ".join(f"'{k}'" for k in P.CELLS)
CHECK_PAIRS_SQL = ", ".join(f"('{rule}', '{low}', '{high}')" for rule, low, high in P.CHECK_PAIRS)

# Accepted books and their distinct prices, shared by the SQL below.
ACCEPTED_BOOKS_SQL = f"""
d AS (SELECT DISTINCT book_id, price_key, price FROM price_books),
flags AS (
  SELECT book_id,
         bool_or(n > 1) AS conflicting,
         count(*) FILTER (WHERE price_key IN ({CELLS_SQL})) < 24 AS missing,
         bool_or(bad) AS bad
  FROM (SELECT book_id, price_key, count(*) AS n,
               bool_or(price IS NULL OR isnan(price) OR isinf(price)) AS bad
        FROM d GROUP BY 1, 2)
  GROUP BY 1),
ok AS (SELECT book_id FROM flags WHERE NOT (conflicting OR missing OR bad)),
g AS (SELECT d.book_id, d.price_key, d.price FROM d JOIN ok USING (book_id))
"""


def price_book_repair(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Repair every readable price book in one ordered sweep of the MTPL, casco, variant
    and deductible rules; mtpl and unknown keys pass through unchanged.

    Writes the repaired prices, the correction log and the rows of the books set
    aside (with their reasons) as Parquet below ``out_dir``, leaving the input table
    as it is, and returns the repaired prices as written.
    """
    out_dir = out_dir or fresh_dir(spark, "price-repair")
    prices = _prices(spark, tables_dir)
    # One row per book, shared by the three writes and released after them.
    books = P.book_summary(prices).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        repaired, fixes, rejected = P.repair_prices(prices, books)
        repaired.write.mode("overwrite").parquet(f"{out_dir}/repaired")
        fixes.write.mode("overwrite").parquet(f"{out_dir}/fixes")
        rejected.write.mode("overwrite").parquet(f"{out_dir}/rejected")
    finally:
        books.unpersist()
    return spark.read.parquet(f"{out_dir}/repaired")


def price_book_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every price that a repair changed, per book and run, as books are repaired again after each day's edits.

    Writes what the next run starts from (``books``, and ``other_prices`` for keys that the repair doesn't
    know) and the edits that can't be applied, with their reasons, as Parquet below ``out_dir``.
    """
    out_dir = out_dir or fresh_dir(spark, "price-history")
    prices = _prices(spark, tables_dir)
    grid = P.price_grid(prices)
    edits, unusable = price_history.sort_edits(table(spark, tables_dir, "price_edits"), grid)
    price_history.replay(grid, edits).write.mode("overwrite").parquet(f"{out_dir}/books")
    price_history.other_prices(P.accepted_unknown_rows(prices, grid), edits).write.mode("overwrite").parquet(f"{out_dir}/other_prices")
    unusable.write.mode("overwrite").parquet(f"{out_dir}/unusable_edits")
    return spark.read.parquet(f"{out_dir}/books").selectExpr("book_id", "inline(changes)")


def price_least_change(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every readable book with prices that keep all ordering rules and lie as close to the old ones as possible.

    Writes these prices and the rows of books set aside, with their reasons, as Parquet below ``out_dir``.
    """
    out_dir = out_dir or fresh_dir(spark, "least-change")
    prices = _prices(spark, tables_dir)
    P.rejected_rows(prices).write.mode("overwrite").parquet(f"{out_dir}/rejected")
    least_change.repair_least(prices).write.mode("overwrite").parquet(f"{out_dir}/repaired")
    return spark.read.parquet(f"{out_dir}/repaired")


def price_fix_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per correction of the repair sweep, numbered in message order."""
    _repaired, fixes, _rejected = P.repair_prices(_prices(spark, tables_dir))
    return fixes


def price_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every broken ordering check of each readable book, changing nothing."""
    return P.violations(P.price_grid(_prices(spark, tables_dir)))


PRICE_VIOLATIONS_SQL = f"""
WITH {ACCEPTED_BOOKS_SQL},
pairs(rule, low_key, high_key) AS (VALUES {CHECK_PAIRS_SQL})
SELECT ok.book_id, p.rule, p.low_key, coalesce(lo.price, 0.0) AS low_price, p.high_key, hi.price AS high_price
FROM ok CROSS JOIN pairs p
LEFT JOIN g lo ON lo.book_id = ok.book_id AND lo.price_key = p.low_key
JOIN g hi ON hi.book_id = ok.book_id AND hi.price_key = p.high_key
WHERE coalesce(lo.price, 0.0) >= hi.price
"""


def price_book_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price books that cannot be repaired safely, one row per reason that applies."""
    return P.rejected_books(_prices(spark, tables_dir))


PRICE_BOOK_REJECTS_SQL = f"""
WITH {ACCEPTED_BOOKS_SQL},
r AS (SELECT book_id, count(*) AS rows FROM price_books GROUP BY 1)
SELECT book_id, reason, CAST(rows AS BIGINT) AS rows FROM (
  SELECT f.book_id, r.rows,
         unnest([CASE WHEN f.conflicting THEN 'conflicting_price' END,
                 CASE WHEN f.missing THEN 'missing_cell' END,
                 CASE WHEN f.bad THEN 'bad_price' END]) AS reason
  FROM flags f JOIN r USING (book_id))
WHERE reason IS NOT NULL
"""


def price_grid_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each readable book as one wide row addressable by product, variant and deductible."""
    return P.price_grid(_prices(spark, tables_dir))


PRICE_GRID_WIDE_SQL = f"""
WITH {ACCEPTED_BOOKS_SQL}
SELECT book_id, {", ".join(f"max(price) FILTER (WHERE price_key = '{k}') AS {k}" for k in P.KNOWN_KEYS)}
FROM g GROUP BY book_id
"""


def _single(spark: SparkSession, tables_dir: str, chosen) -> DataFrame:
    grid = P.price_grid(_prices(spark, tables_dir))
    fixed = P.apply_stages(grid, chosen, log="fixes", with_reason=False)
    return P.explode_structs(fixed, ["book_id"], "fixes", "seq").select("book_id", "price_key", "old_price", "new_price")


def price_mtpl_floor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Only the MTPL floor: a limited casco price at or below MTPL becomes MTPL plus one."""
    return _single(spark, tables_dir, [P.stages()[0]])


PRICE_MTPL_FLOOR_SQL = f"""
WITH {ACCEPTED_BOOKS_SQL},
m AS (SELECT ok.book_id, coalesce(g.price, 0.0) AS mtpl FROM ok LEFT JOIN g ON g.book_id = ok.book_id AND g.price_key = 'mtpl')
SELECT g.book_id, g.price_key, g.price AS old_price, round_even(m.mtpl + 1.0, 0) AS new_price
FROM g JOIN m USING (book_id)
WHERE g.price_key LIKE 'limited_casco_%' AND m.mtpl >= g.price
"""


def price_casco_floor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Only the casco floor: a casco price at or below limited casco becomes limited casco plus one."""
    return _single(spark, tables_dir, [P.stages()[1]])


PRICE_CASCO_FLOOR_SQL = f"""
WITH {ACCEPTED_BOOKS_SQL}
SELECT c.book_id, c.price_key, c.price AS old_price, round_even(l.price + 1.0, 0) AS new_price
FROM g c JOIN g l ON l.book_id = c.book_id AND l.price_key = 'limited_' || c.price_key
WHERE c.price_key LIKE 'casco_%' AND l.price >= c.price
"""


def price_variant_ladder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Only the variant ladder: comfort above basic, then premium above the updated comfort."""
    s = P.stages()
    return _single(spark, tables_dir, [s[2], s[3]])


def price_deductible_ladder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Only the deductible ladder: 200 below 100, then 500 below the updated 200, both from the 100 price."""
    s = P.stages()
    return _single(spark, tables_dir, [s[4], s[5]])


def price_unknown_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price rows whose key is neither mtpl nor a product cell, with their copy counts."""
    return P.unknown_keys(_prices(spark, tables_dir))


PRICE_UNKNOWN_KEYS_SQL = f"""
SELECT book_id, price_key, price, CAST(count(*) AS BIGINT) AS copies
FROM price_books WHERE price_key NOT IN ('mtpl', {CELLS_SQL})
GROUP BY 1, 2, 3
"""


def price_violations_after_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ordering checks evaluated on the books after one repair sweep."""
    grid = P.price_grid(_prices(spark, tables_dir))
    return P.violations(P.apply_stages(grid, log=None))


def price_repair_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per book: corrections by direction, net price change and violations before and after the sweep."""
    grid = P.price_grid(_prices(spark, tables_dir))
    before = grid.selectExpr("*", *[f"{P.q(k)} AS {P.q('_in_' + k)}" for k in P.CELLS],
                             f"{P.violation_count_sql()} AS violations_before")
    after = P.apply_stages(before)
    net = " + ".join(f"({P.q(k)} - {P.q('_in_' + k)})" for k in P.CELLS)
    return after.selectExpr(
        "book_id",
        "size(fixes) AS corrections",
        "size(filter(fixes, x -> x.direction = 'raised')) AS raised",
        "size(filter(fixes, x -> x.direction = 'lowered')) AS lowered",
        f"{net} AS net_change",
        "violations_before",
        f"{P.violation_count_sql()} AS violations_after",
    )


def price_repair_twice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a second repair sweep over already repaired books still changes."""
    grid = P.price_grid(_prices(spark, tables_dir))
    shared_root(spark)
    once = P.apply_stages(grid, log=None).checkpoint()
    twice = P.apply_stages(once, log="fixes", with_reason=False)
    return P.explode_structs(twice, ["book_id"], "fixes", "seq")


def price_rule_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rule: failed checks and books with a failed check, before and after one repair sweep."""
    grid = P.price_grid(_prices(spark, tables_dir))
    counts = P.violation_counts_sql()
    before = grid.selectExpr("*", *[f"{c} AS _b_{r}" for r, c in counts.items()])
    after = P.apply_stages(before, log=None).selectExpr("*", *[f"{c} AS _a_{r}" for r, c in counts.items()])
    aggs = []
    for r in P.RULES:
        aggs += [
            F.sum(f"_b_{r}").cast("bigint").alias(f"cb_{r}"), F.count_if(F.col(f"_b_{r}") > 0).alias(f"bb_{r}"),
            F.sum(f"_a_{r}").cast("bigint").alias(f"ca_{r}"), F.count_if(F.col(f"_a_{r}") > 0).alias(f"ba_{r}"),
        ]
    totals = after.agg(*aggs)
    rows = [
        F.struct(
            F.lit(r).alias("rule"),
            F.coalesce(F.col(f"cb_{r}"), F.lit(0).cast("bigint")).alias("checks_before"), F.col(f"bb_{r}").alias("books_before"),
            F.coalesce(F.col(f"ca_{r}"), F.lit(0).cast("bigint")).alias("checks_after"), F.col(f"ba_{r}").alias("books_after"),
        )
        for r in P.RULES
    ]
    return totals.select(F.inline(F.array(*rows)))


def price_clean_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readable books on which no ordering check fails; the repair returns them unchanged."""
    grid = P.price_grid(_prices(spark, tables_dir))
    return grid.filter(f"({P.violation_count_sql()}) = 0").selectExpr(
        "book_id", f"{len(P.CELLS)} AS cells", "mtpl IS NOT NULL AS has_mtpl"
    )


MAX_SWEEPS = P.MAX_SWEEPS
SWEEPS_PER_CHECKPOINT = P.SWEEPS_PER_CHECKPOINT


def price_repair_until_stable(spark: SparkSession, tables_dir: str, max_sweeps: int = MAX_SWEEPS,
                              sweeps_per_checkpoint: int = SWEEPS_PER_CHECKPOINT) -> DataFrame:
    """Repeat the sweep per book until one changes nothing or ``max_sweeps`` have run,
    to find books the rules can never settle."""
    shared_root(spark)
    grid = P.price_grid(_prices(spark, tables_dir))
    return P.repair_until_stable(grid, max_sweeps, sweeps_per_checkpoint)


# Levels fitted on each axis, against the base levels limited_casco, compact and 100.
FACTOR_LEVELS = (
    ("product", "casco", [P.cell("casco", v, d) for v in P.VARIANTS for d in P.DEDUCTIBLES],
     [P.cell("limited_casco", v, d) for v in P.VARIANTS for d in P.DEDUCTIBLES]),
    *[("variant", v, [P.cell(p, v, d) for p in P.PRODUCTS for d in P.DEDUCTIBLES],
       [P.cell(p, "compact", d) for p in P.PRODUCTS for d in P.DEDUCTIBLES]) for v in P.VARIANTS[1:]],
    *[("deductible", str(d), [P.cell(p, v, d) for p in P.PRODUCTS for v in P.VARIANTS],
       [P.cell(p, v, 100) for p in P.PRODUCTS for v in P.VARIANTS]) for d in P.DEDUCTIBLES[1:]],
)


def price_factor_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares price steps between products, variants and deductibles on clean books.

    The model ``ln(price) = a_book + b_product + c_variant + e_deductible`` is fitted on
    the 24 cells of every clean book. Each such book holds every combination exactly
    once, so the design is balanced and the least-squares effect of a level is the
    difference of the mean log price at that level and at the base level. That is one
    global aggregation of per-book sums, however many books there are.
    """
    grid = P.price_grid(_prices(spark, tables_dir))
    clean = grid.filter(f"({P.violation_count_sql()}) = 0")
    aggs = []
    for i, (_axis, _level, cells, base) in enumerate(FACTOR_LEVELS):
        level_mean = " + ".join(f"ln({P.q(k)})" for k in cells)
        base_mean = " + ".join(f"ln({P.q(k)})" for k in base)
        aggs.append(F.expr(f"avg(({level_mean}) / {len(cells)}.0D - ({base_mean}) / {len(base)}.0D)").alias(f"e{i}"))
    sums = clean.agg(*aggs)
    rows = [
        F.struct(F.lit(axis).alias("axis"), F.lit(level).alias("level"), F.exp(F.col(f"e{i}")).alias("factor"))
        for i, (axis, level, _c, _b) in enumerate(FACTOR_LEVELS)
    ]
    return sums.select(F.inline(F.array(*rows)))


def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of each cell's price across readable books."""
    long = P.grid_to_long(P.price_grid(_prices(spark, tables_dir)))
    q = F.percentile_approx("price", [0.1, 0.5, 0.9], 10000)
    return long.groupBy("price_key").agg(q.alias("q")).select(
        "price_key", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90")
    )
