"""Ranked documents against a plain score of every document for every question."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from quayside.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs, questions, count):
    held = [(i, Counter(terms(t))) for i, t in docs]
    total, documents = sum(c.total() for _, c in held), sum(1 for _, c in held if c)
    rows = set()
    for item in {i for i, _ in questions}:
        wanted = {t for i, text in questions if i == item for t in terms(text)}
        scores = []
        for doc, has in held:
            score = 0
            for t in wanted & has.keys():
                weight = math.floor(1000 * math.log((2 * documents + 2) / (2 * sum(1 for _, c in held if t in c) + 1)))
                score += weight * (10**9 * has[t] // (1000 * has[t] + 8 * (10 + 90 * has.total() * documents // total)))
            if score > 0:
                scores.append((-score, doc is None, doc))
        rows |= {(item, n, doc, -score) for n, (score, _, doc) in enumerate(sorted(scores)[:count], 1)}
    return rows


def test_equals_the_score_of_every_pair(spark, monkeypatch):
    monkeypatch.setattr(search, "DOCUMENTS", 16)
    draw = random.Random(13)
    vocabulary = ["The", "of", "été", "x1", "日本", "ÉTÉ", *(f"w{i}" for i in range(60))]
    sentence = lambda n: "".join(draw.choice(vocabulary[: draw.choice([5, 60])]) + draw.choice([" ", ", ", "\n", "-"]) for _ in range(n))
    docs = [(i * 7 % 501, sentence(draw.choice([1, 5, 40]))) for i in range(200)] + [(1000 + i, "the of w1") for i in range(40)]
    docs += [(2000, None), (2001, ""), (2002, " .,"), (None, "w1 w2"), (2003, sentence(9000))]
    questions = [(i, "the of " * (i % 2) + sentence(draw.choice([2, 12]))) for i in range(30)] + [(3, "x1 w5"), (50, None), (51, "!"), (52, "absent"), (None, "w1")]
    rows = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, score int").repartition(3)
    asked = spark.createDataFrame(questions, "item_id long, text string")
    want = plain(docs, questions, 10)
    for block_terms in (10_000, 60):
        got = search.search(rows, asked, block_terms=block_terms).collect()
        assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_shared_sums_give_each_question_its_terms():
    draw = random.Random(1)
    questions = [{t for t in range(30) if draw.random() < 0.4} for _ in range(25)] + [set(), {4}, {4}]
    sums, left = search.shared_sums(questions, 30)
    parts = [Counter([t]) for t in range(30)]
    for a, b in sums:
        parts.append(parts[a] + parts[b])
    assert [sum((parts[p] for p in of), Counter()) for of in left] == [Counter(q) for q in questions]
    assert len(sums) + sum(max(0, len(of) - 1) for of in left) < 0.8 * sum(max(0, len(q) - 1) for q in questions)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    one = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert search.search(none, one).collect() == []
    assert search.search(one.withColumnRenamed("item_id", "doc_id"), one.limit(0)).collect() == []
