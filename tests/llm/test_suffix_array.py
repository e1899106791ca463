"""Suffix arrays against sorting, and byte runs against a search over every string."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from quayside.llm.byte_runs import anchors, remove_repeated_bytes, shards
from quayside.llm.suffix_array import suffix_array


def test_suffixes_are_in_order():
    draw = random.Random(1)
    for _ in range(400):
        alphabet = draw.choice([1, 2, 3, 250])
        text = [draw.randrange(1, alphabet + 1) for _ in range(draw.randrange(60))]
        text = text * draw.choice([1, 1, 3]) + [0]
        assert suffix_array(np.array(text, np.int16)).tolist() == sorted(range(len(text)), key=lambda i: text[i:])


def plain(rows, length):
    first, last = {}, float("inf")
    for id, text in rows:
        data = (text or "").encode()
        for i in range(len(data) - length + 1):
            key = data[i : i + length]
            first[key] = min(first.get(key, last), last if id is None else id)
    for id, text in rows:
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - length + 1):
            if first[data[i : i + length]] < (last if id is None else id):
                gone[i : i + length] = [True] * length
        kept = bytes(b for b, g in zip(data, gone) if not g)
        yield id, len(data), sum(gone), sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone)), hashlib.sha256(kept).hexdigest()


def test_matches_a_search_over_all_strings(spark):
    draw = random.Random(2)
    pieces = ["".join(draw.choice(["a", "b", "é", " ", "\n", "日"]) for _ in range(draw.randrange(20, 120))) for _ in range(15)]
    rows = [(None, None), (1, ""), (2, "short"), (3, "z" * 300), (4, "z" * 120), (5, "\0" * 70), (6, "\0" * 90), (8, pieces[0] * 3), (8, pieces[0] * 3)]
    for id in range(10, 150):
        text = "".join(draw.choice(pieces)[draw.randrange(10) :] + str(draw.random())[: draw.randrange(20)] for _ in range(draw.randrange(1, 6)))
        rows.append((None if id % 40 == 0 else id // 2 if id % 13 == 0 else id, text))
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, kept string").repartition(4)
    got = [tuple(r)[:5] for r in remove_repeated_bytes(docs, block_bytes=8_000).collect()]
    key = lambda r: tuple((x is None, x) for x in r)
    assert sorted(got, key=key) == sorted(plain(rows, 50), key=key)
    assert remove_repeated_bytes(docs.limit(0)).collect() == []


def test_anchors_fill_all_ranges_alike():
    data = np.random.Generator(np.random.PCG64(3)).integers(0, 256, 200_000).astype(np.uint8)
    _, keys = anchors(data, np.array([0, len(data)]), 50)
    counts = np.bincount((keys >> np.uint64(60)).astype(int), minlength=16)
    assert counts.min() > 0.8 * counts.mean() and counts.max() < 1.2 * counts.mean()


def test_shards_are_small_and_keep_keys_together():
    keys, sizes = np.arange(1000, dtype=np.uint64) % 100, np.full(1000, 70)
    got = shards(keys, sizes, limit=5_000)
    assert sorted(np.concatenate(got)) == list(range(1000))
    assert max(sizes[x].sum() for x in got) <= 5_000 + 700
    assert sum(len(set(keys[x])) for x in got) == 100
