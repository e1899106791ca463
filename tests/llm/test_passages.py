"""Repeated passages against a plain search over every window."""

from __future__ import annotations

import hashlib
import random
import re

from quayside.llm.passages import remove_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(rows, length):
    first = {}
    for id, text in rows:
        w = WORD.findall(text or "")
        for i in range(len(w) - length + 1):
            key = tuple(w[i : i + length])
            first[key] = min(first.get(key, float("inf")), float("inf") if id is None else id)
    out = []
    for id, text in rows:
        w = WORD.findall(text or "")
        gone = set()
        for i in range(len(w) - length + 1):
            if first[tuple(w[i : i + length])] < (float("inf") if id is None else id):
                gone.update(range(i, i + length))
        kept = " ".join(x for i, x in enumerate(w) if i not in gone)
        out.append((id, len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest(), kept))
    return out


def test_matches_a_search_over_all_windows(spark):
    draw = random.Random(5)
    vocabulary = ["a", "b", "é", "ünï", " x", "long-word", "c d"]
    passages = [[draw.choice(vocabulary) + str(draw.randrange(40)) for _ in range(draw.randrange(40, 90))] for _ in range(12)]
    rows = [(None, None), (1, ""), (2, " \t\n"), (3, "one"), (3, "one")]
    for id in range(4, 160):
        words = []
        for _ in range(draw.randrange(1, 5)):
            words += [str(draw.random()) for _ in range(draw.randrange(30))]
            p = draw.choice(passages)
            cut = draw.randrange(len(p))
            words += p[cut:] if draw.random() < 0.3 else p
        rows.append((None if id % 50 == 0 else id // 2 if id % 17 == 0 else id, draw.choice([" ", "\n", " \r\n "]).join(words)))
    rows.append((500, "z " * 400))
    rows.append((501, "z " * 120))
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, block string").repartition(5)
    got = remove_repeated_passages(docs, length=50, block_bytes=10_000)
    assert got.columns == ["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"]
    key = lambda r: tuple((x is None, x) for x in r)
    assert sorted(map(tuple, got.collect()), key=key) == sorted(plain(rows, 50), key=key)
    assert any(r[2] for r in plain(rows, 50))


def test_an_empty_table_gives_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_passages(docs).collect() == []
