"""The repair sweep on hand-traced price books, plus books that must be set aside."""

from __future__ import annotations

from quayside.operators import pricing as P

# The worked example book: mtpl 400 and limited casco / casco prices per variant for
# deductibles 100 / 200 / 500.
EXAMPLE_L = {"compact": (820, 760, 650), "basic": (900, 780, 600), "comfort": (950, 870, 720), "premium": (1100, 980, 800)}
EXAMPLE_C = {"compact": (750, 700, 620), "basic": (830, 760, 650), "comfort": (900, 820, 720), "premium": (1050, 950, 780)}
CLEAN_C = {"compact": (2000, 1800, 1600), "basic": (2100, 1900, 1700), "comfort": (2300, 2100, 1900), "premium": (2500, 2300, 2100)}


def book(mtpl=400.0, lc=None, cc=None, extra=None, drop=()):
    lc = {**EXAMPLE_L, **(lc or {})}
    cc = {**CLEAN_C, **(cc or {})} if cc is not None else dict(CLEAN_C)
    prices = {} if mtpl is None else {"mtpl": float(mtpl)}
    for v in P.VARIANTS:
        for i, d in enumerate(P.DEDUCTIBLES):
            prices[f"limited_casco_{v}_{d}"] = float(lc[v][i])
            prices[f"casco_{v}_{d}"] = float(cc[v][i])
    prices.update(extra or {})
    for k in drop:
        prices.pop(k)
    return prices


def run(spark, books: dict[int, dict]):
    rows = [(bid, k, p) for bid, b in books.items() for k, p in b.items()]
    df = spark.createDataFrame(rows, "book_id bigint, price_key string, price double")
    repaired, fixes, rejected = P.repair_prices(df)
    out = {}
    for r in repaired.collect():
        out.setdefault(r.book_id, {})[r.price_key] = r.price
    log = {}
    for r in fixes.orderBy("book_id", "seq").collect():
        log.setdefault(r.book_id, []).append((r.price_key, r.old_price, r.new_price, r.direction, r.reason))
    return out, log, rejected


def violations_of(spark, prices: dict) -> int:
    rows = [(1, k, p) for k, p in prices.items()]
    df = spark.createDataFrame(rows, "book_id bigint, price_key string, price double")
    return P.violations(P.price_grid(df)).count()


def test_example_book_lifts_casco_eleven_times(spark):
    out, log, _ = run(spark, {1: book(cc=EXAMPLE_C)})
    assert len(log[1]) == 11
    assert all(d == "raised" and r.startswith("Casco must be more expensive") for _k, _o, _n, d, r in log[1])
    expected_c = {"compact": (821, 761, 651), "basic": (901, 781, 650), "comfort": (951, 871, 721), "premium": (1101, 981, 801)}
    for v, triple in expected_c.items():
        for d, price in zip(P.DEDUCTIBLES, triple):
            assert out[1][f"casco_{v}_{d}"] == price
    assert log[1][0][4] == "Casco must be more expensive than Limited Casco (€820)"
    assert violations_of(spark, out[1]) == 0


def test_variant_cascade_and_half_even(spark):
    books = {
        2: book(lc={"comfort": (900, 870, 720), "premium": (950, 980, 800)}),
        3: book(lc={"compact": (825, 830, 760)}),
    }
    _out, log, _ = run(spark, books)
    assert [(k, o, n) for k, o, n, _d, _r in log[2]] == [
        ("limited_casco_comfort_100", 900, 963), ("limited_casco_premium_100", 950, 1030)]
    assert [(k, o, n) for k, o, n, _d, _r in log[3]] == [
        ("limited_casco_compact_200", 830, 742), ("limited_casco_compact_500", 760, 660)]


def test_fix_that_does_not_cure_and_second_sweep(spark):
    out, log, _ = run(spark, {4: book(lc={"compact": (820, 600, 610)})})
    assert [(k, o, n, d) for k, o, n, d, _r in log[4]] == [("limited_casco_compact_500", 610, 656, "raised")]
    assert violations_of(spark, out[4]) == 1
    _out2, log2, _ = run(spark, {4: out[4]})
    assert [(k, o, n, d) for k, o, n, d, _r in log2[4]] == [("limited_casco_compact_500", 656, 656, "lowered")]


def test_floor_undone_by_deductible_stage(spark):
    out, log, _ = run(spark, {5: book(lc={"compact": (390, 380, 370)})})
    assert [(k, o, n) for k, o, n, _d, _r in log[5]] == [
        ("limited_casco_compact_100", 390, 401), ("limited_casco_compact_200", 380, 401),
        ("limited_casco_compact_500", 370, 401), ("limited_casco_compact_200", 401, 361),
        ("limited_casco_compact_500", 401, 321)]
    assert log[5][0][4] == "MTPL (€400) must be cheaper than Limited Casco"
    assert violations_of(spark, out[5]) == 2


def test_compact_is_never_compared_and_fractional_floor(spark):
    _out, log, _ = run(spark, {6: book(lc={"compact": (1000, 760, 650)}), 8: book(mtpl=601.5)})
    assert 6 not in log
    assert [(k, o, n) for k, o, n, _d, _r in log[8]] == [("limited_casco_basic_500", 600, 602)]
    assert log[8][0][4] == "MTPL (€601.5) must be cheaper than Limited Casco"


def test_not_idempotent(spark):
    first, _log, _ = run(spark, {1: book(cc=EXAMPLE_C)})
    changed = dict(first[1], limited_casco_comfort_100=900.0)
    out, log, _ = run(spark, {7: changed})
    assert [(k, o, n) for k, o, n, _d, _r in log[7]] == [("limited_casco_comfort_100", 900, 963)]
    assert violations_of(spark, out[7]) == 1


def test_missing_mtpl_and_unknown_keys_pass_through(spark):
    out, log, _ = run(spark, {9: book(mtpl=None), 10: book(extra={"roadside": 49.5})})
    assert len(out[9]) == 24 and "mtpl" not in out[9]
    assert len(out[10]) == 26 and out[10]["roadside"] == 49.5
    assert 9 not in log and 10 not in log


def test_unreadable_books_are_set_aside(spark):
    clean = book()
    rows = [(11, k, p) for k, p in book(drop=["casco_basic_200"]).items()]
    rows += [(12, k, p) for k, p in clean.items()] + [(12, "casco_basic_100", 5.0)]
    rows += [(13, k, p) for k, p in clean.items()] + [(13, "gap_cover", float("nan"))]
    rows += [(14, k, (None if k == "mtpl" else p)) for k, p in clean.items()]
    # An exact copy of a row counts once and keeps the book readable.
    rows += [(15, k, p) for k, p in clean.items()] + [(15, "casco_basic_100", clean["casco_basic_100"])]
    df = spark.createDataFrame(rows, "book_id bigint, price_key string, price double")
    reasons = sorted((r.book_id, r.reason, r.rows) for r in P.rejected_books(df).collect())
    assert reasons == [(11, "missing_cell", 24), (12, "conflicting_price", 26), (13, "bad_price", 26), (14, "bad_price", 25)]
    repaired, _fixes, rejected = P.repair_prices(df)
    assert {r.book_id for r in repaired.select("book_id").distinct().collect()} == {15}
    assert repaired.count() == 25
    assert rejected.select("book_id").distinct().count() == 4


def test_result_does_not_depend_on_partitioning(spark):
    books = {i: book(lc={"compact": (390 + i, 380, 370)}) for i in range(1, 30)}
    rows = [(bid, k, p) for bid, b in books.items() for k, p in b.items()]
    df = spark.createDataFrame(rows, "book_id bigint, price_key string, price double")
    results = []
    for partitions in (1, 7):
        _r, fixes, _x = P.repair_prices(df.repartition(partitions))
        results.append(sorted(tuple(r) for r in fixes.collect()))
    assert results[0] == results[1]
    assert len(results[0]) == 10 * 5 + 4 + 18 * 3


def test_repair_until_stable(spark):
    books = {
        0: book(),
        1: book(cc=EXAMPLE_C),
        4: book(lc={"compact": (820, 600, 610)}),
        5: book(lc={"compact": (390, 380, 370)}),
    }
    rows = [(bid, k, p) for bid, b in books.items() for k, p in b.items()]
    df = spark.createDataFrame(rows, "book_id bigint, price_key string, price double")
    got = {r.book_id: (r.changing_sweeps, r.stable, r.violations_left)
           for r in P.repair_until_stable(P.price_grid(df), max_sweeps=6).collect()}
    assert got == {0: (0, True, 0), 1: (1, True, 0), 4: (6, False, 1), 5: (6, False, 2)}


def test_prices_are_written_as_plain_decimals(spark):
    prices = {500.0: "500", 12345678.5: "12345678.5", 0.0005: "0.0005", 1e15: "1000000000000000", 99.25: "99.25", 0.0: "0"}
    rows = spark.createDataFrame([(p,) for p in prices], "p double").selectExpr("p", f"{P.number_text('p')} AS t").collect()
    assert {r["p"]: r["t"] for r in rows} == prices
