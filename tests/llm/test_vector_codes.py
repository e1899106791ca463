"""Codes and codebooks against a plain search of all entries."""

from __future__ import annotations

import math
import random

import numpy as np

from quayside.llm import vector_codes


def plain(rows, parts, entries, rounds):
    """Codebooks, and the code and error by id, by comparing every part with every entry."""
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    width = len(next(iter(whole.values()))) // parts
    cut = {i: [tuple(v[p * width : (p + 1) * width]) for p in range(parts)] for i, v in whole.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    assign = lambda v: [min(range(len(b)), key=lambda e: (far(x, b[e]), e)) for x, b in zip(v, books)]
    for _ in range(rounds):
        near = {i: assign(v) for i, v in cut.items()}
        for p in range(parts):
            members = {e: [cut[i][p] for i in cut if near[i][p] == e] for e in range(len(books[p]))}
            books[p] = [tuple(sum(c) // len(c) for c in zip(*members[e])) if members[e] else b for e, b in enumerate(books[p])]
    return books, {i: (bytes(assign(v)), sum(far(x, b[e]) for x, b, e in zip(v, books, assign(v)))) for i, v in cut.items()}


def test_equals_a_search_of_all_entries(spark):
    draw = random.Random(11)
    rows = [(i, [draw.choice([-0.25, 0.0, 0.125, draw.uniform(-1, 1)]) for _ in range(12)]) for i in range(150)]
    rows += [(200 + i, rows[7][1]) for i in range(20)]
    rows += [(300, None), (301, [math.nan] * 12), (302, [math.inf] + [0.0] * 11), (303, [None] * 12), (-4, [-0.0001] * 12)]
    draw.shuffle(rows)
    vectors = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<float>, code string").repartition(5)
    rows = [(i, v if v is None else [None if x is None else float(np.float32(x)) for x in v]) for i, v in rows]
    books, codes = plain(rows, 4, 16, 3)
    known = vector_codes.learn(vectors, entries=16, rounds=3)
    assert known.books.tolist() == [[list(e) for e in b] for b in books]
    assert {r["row"]["vec_id"]: (bytes(r["code"]), r["error"]) for r in vector_codes.encode(vectors, known).collect()} == codes


def test_dropping_entries_early_keeps_the_first_nearest():
    draw = np.random.default_rng(5)
    for width in (1, 3, 16, 21):
        rows, book = draw.integers(-9, 9, (3000, width)), draw.integers(-9, 9, (256, width))
        all_pairs = ((rows[:, None] - book) ** 2).sum(2)
        chosen, distance = vector_codes.nearest(rows, book)
        assert (chosen == all_pairs.argmin(1)).all() and (distance == all_pairs.min(1)).all()


def test_odd_vectors_and_empty_tables(spark):
    kind = "vec_id long, embedding array<double>"
    assert vector_codes.learn(spark.createDataFrame([], kind)) is None
    assert vector_codes.learn(spark.createDataFrame([(1, None), (2, [None])], kind)) is None
    vectors = spark.createDataFrame([(None, [1e300, -1e300]), (1, []), (1, []), (2, [0.5, 0.0, 0.0, 0.0, 0.25])], kind)
    known = vector_codes.learn(vectors)
    got = vector_codes.encode(vectors, known).collect()
    assert known.books.shape == (4, 4, 2) and [r["error"] for r in got] == [0] * 4
    assert [bytes(r["code"]) for r in got][1:3] == [bytes(4)] * 2
