"""The suffix tree against a plain dictionary version, and its accuracy on held-out texts."""

from __future__ import annotations

import math
import random
import re
import time
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from quayside.llm import exchange, text
from quayside.llm.suffix_tree import score_texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(rows, depth, least_gain):
    """The same tree with dictionaries over all texts."""
    texts = [(id, out, [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(t or "")] + ["\n"]) for id, out, t in rows]
    word = Counter(w for _, out, ws in texts if not out for w in ws)
    total = sum(word.values())
    base = lambda w: (word[w] + 1) / (total + len(word) + 1)
    follow = defaultdict(Counter)
    for _, out, ws in texts:
        for n in range(1, depth + 1):
            for i in range(n, len(ws)):
                if not out:
                    follow[tuple(ws[i - n : i])][ws[i]] += 1
    states = {}

    def p(context, w, longest):
        for n in range(min(longest, len(context)), 0, -1):
            s = tuple(context[len(context) - n :])
            if s in states:
                c = follow[s]
                return (c[w] + len(c) * p(context, w, n - 1)) / (c.total() + len(c))
        return base(w)

    count = lambda s: word[s[0]] if len(s) == 1 else follow[s[:-1]][s[-1]]
    for n in range(1, depth + 1):
        for s, c in [x for x in follow.items() if len(x[0]) == n]:
            if count(s) < 2 or c.total() < 2 or any(count(s[:k]) < 2 for k in range(1, n)):
                continue
            if s[1:] in states and len(follow[s[1:]]) == 1:
                continue
            gain = 0
            for w, k in c.items():
                q, kinds = p(s, w, n - 1), len(c) - (k == 1)
                gain += k * math.log((k - 1 + kinds * q) / (c.total() - 1 + kinds) / q)
            if gain > least_gain:
                states[s] = True
    return {id: (out, len(ws), sum(word[w] > 0 for w in ws), total, sum(math.log10(base(w)) for w in ws), sum(math.log10(p(ws[:i], w, depth)) for i, w in enumerate(ws))) for id, out, ws in texts}, states


def test_equals_a_plain_tree_and_beats_word_frequencies(spark):
    draw = random.Random(3)
    vocabulary = [f"w{i}É" for i in range(60)]
    phrases = [[draw.choice(vocabulary) for _ in range(6)] for _ in range(15)]
    rows = [(0, False, None), (1, True, ""), (2, False, " \n")]
    for id in range(3, 120):
        words = []
        for _ in range(draw.randrange(1, 9)):
            words += draw.choice(phrases) if draw.random() < 0.6 else draw.choices(vocabulary, k=4)
        rows.append((id, id % 7 == 2, " ".join(w.upper() if draw.random() < 0.1 and "é" not in w else w for w in words)))
    rows = [(a, b, t and t.replace("É", "e")) for a, b, t in rows]
    docs = spark.createDataFrame(rows, "doc_id long, out boolean, text string").repartition(4)
    got = {r["doc_id"]: tuple(r)[1:] for r in score_texts(docs, F.col("out"), block_bytes=2_000).collect()}
    want, states = plain(rows, 2, 3.0)
    assert {len(s) for s in states} == {1, 2}
    assert got.keys() == want.keys()
    for id, row in want.items():
        assert got[id][:4] == row[:4]
        assert math.isclose(got[id][4], row[4], rel_tol=1e-9) and math.isclose(got[id][5], row[5], rel_tol=0.02), (id, got[id], row)
    held = [r for r in got.values() if r[0]]
    assert sum(r[5] for r in held) > 0.85 * sum(r[4] for r in held)


def test_an_empty_table_gives_no_rows(spark):
    assert score_texts(spark.createDataFrame([], "doc_id long, text string"), F.lit(False)).collect() == []


class Answers(list):
    """Stands for the table of answers where the steps run without Spark."""

    def unionAll(self, more):
        return Answers(self + more)


def block_of_texts():
    draw = np.random.default_rng(3)
    words = [" ".join(map(str, draw.zipf(1.3, 500) % 50_000)) for _ in range(2_400)]
    return pa.table({"doc_id": range(2_400), "text": words, "held_out": [False] * 2_400})


def test_a_block_takes_few_arrays(monkeypatch):
    """The steps on one block, run here, so that the memory of their arrays can be traced."""
    docs = block_of_texts()
    peaks = []

    def traced(step, *given):
        tracemalloc.start()
        said = step(*given)
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
        return said

    monkeypatch.setattr(exchange, "in_blocks", lambda *_, **__: (None, 1))
    monkeypatch.setattr(exchange, "ask", lambda _, got, question, answer: Answers([traced(answer, traced(question, 0, docs, got and pa.concat_tables(got)))]))
    monkeypatch.setattr(exchange, "tell", lambda _, got, function, schema: traced(function, 0, docs, pa.concat_tables(got)))
    assert score_texts(None, None)["n_tokens"].to_pylist() == [501] * 2_400
    assert max(peaks) < 80 * 2_400 * 501  # bytes for each word


def test_order_is_that_of_lexsort():
    draw = np.random.default_rng(3)
    for size in (0, 1, 2, 3, 1_000, 70_000):
        for most in (3, 2**32, 2**64):
            low, high = draw.integers(0, min(most, 2**32), size, np.uint32), draw.integers(0, most - 1, size, np.uint64, endpoint=True)
            assert np.array_equal(exchange.order_of(high), np.argsort(high, kind="stable"))
            assert np.array_equal(exchange.order_of(low, high % np.uint64(50)), np.lexsort((low, high % np.uint64(50))))


def test_lower_only_changes_ascii_capitals():
    every = np.arange(256, dtype=np.uint8)
    assert text.lower(every).tobytes() == bytes(range(256)).lower()


def test_scoring_a_block_takes_little_time(monkeypatch):
    """The steps on one block, run here, against the time in which numpy orders its words once by two keys."""
    docs = block_of_texts()
    monkeypatch.setattr(exchange, "in_blocks", lambda *_, **__: (None, 1))
    monkeypatch.setattr(exchange, "ask", lambda _, got, question, answer: Answers([answer(question(0, docs, got and pa.concat_tables(got)))]))
    monkeypatch.setattr(exchange, "tell", lambda _, got, function, schema: function(0, docs, pa.concat_tables(got)))
    keys = np.random.default_rng(3).integers(0, 2**64 - 1, (2, 2_400 * 501), np.uint64)

    def seconds(work):
        start = time.process_time()
        work()
        return time.process_time() - start

    ratio = min(seconds(lambda: score_texts(None, None)) / seconds(lambda: np.lexsort(keys)) for _ in range(3))
    assert ratio < 6
