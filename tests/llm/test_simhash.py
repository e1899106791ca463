"""Fingerprints against a plain count of bits, and components against all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from quayside.llm import simhash
from quayside.llm.components import connected


def plain_print(text, n):
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    shingles = [" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, most):
    """Smallest id that each id reaches over pairs that differ in ``most`` bits or fewer."""
    root = {i: i for i in prints}
    for _ in prints:
        new = {i: min(root[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= most) for i in prints}
        if new == root:
            return root
        root = new
    return root


def test_documents_get_the_group_that_all_pairs_give(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CELL_FINGERPRINTS", 8)
    draw = random.Random(8)
    texts = [None, "", " \t", "One", "one two Ünï", "A b C d", "a b c d"]
    for _ in range(25):
        words = [f"W{draw.randrange(3000)}É" for _ in range(draw.choice([3, 30, 200]))]
        for _ in range(draw.randrange(1, 7)):
            texts.append(" ".join(words))
            words = list(words)
            words[draw.randrange(len(words))] = "changed"
    rows = [(i * 3 % 1009, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, bits string").repartition(3)
    want = {i: plain_print(t, 4) for i, t in rows}
    roots = components(want, 4)
    got = {r[0]: (r[1], r[2]) for r in simhash.near_copies(docs).collect()}
    assert got == {i: (f"{want[i]:016x}", roots[i]) for i in want}
    assert len(set(roots.values())) < len(rows) - 20


def test_links_in_all_cells_join_what_all_pairs_join(monkeypatch):
    draw = np.random.default_rng(1)
    for most in (2, 3, 4, 5):
        centre = draw.integers(0, 2**63, 4, np.uint64)
        prints = np.unique([c ^ np.uint64(sum({1 << int(b) for b in draw.integers(0, 64, 5)})) for c in centre for _ in range(12)])
        roots = np.arange(len(prints))
        for cell in range(8):
            a = simhash.links_in_cell(prints, cell, 3, most)
            roots = simhash.joined(roots, np.arange(len(prints)), a)
            monkeypatch.setattr(simhash, "CELL_FINGERPRINTS", 1)
            monkeypatch.setattr(simhash, "VALUES_AT_A_TIME", 5_000)
            assert (simhash.joined(np.arange(len(prints)), np.arange(len(prints)), simhash.links_in_cell(prints, cell, 3, most)) == a).all()
            monkeypatch.undo()
        want = components(dict(enumerate(map(int, prints))), most)
        assert roots.tolist() == [want[i] for i in range(len(prints))]


def test_empty_table_and_missing_ids(spark):
    assert simhash.near_copies(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    got = simhash.near_copies(spark.createDataFrame([(None, "a b"), (None, "q r"), (5, "a b"), (5, "a b")], "doc_id long, text string")).collect()
    assert sorted((r[0] or 0, r[2] or 0) for r in got) == [(0, 0), (0, 5), (5, 5), (5, 5)]


def test_long_chains_are_one_component(spark):
    edges = spark.range(200).selectExpr("id as a", "id + 1 as b").unionAll(spark.createDataFrame([(500, 501), (7, 7), (None, 3)], "a long, b long"))
    got = {r["node"]: r["root"] for r in connected(edges).collect()}
    assert got == {i: 0 for i in range(1, 201)} | {501: 500}
