"""Targets, flows and chosen documents of a mix."""

from __future__ import annotations

import itertools
import json
import random

import pytest
from pyspark.sql import functions as F

from quayside.llm.mixing import least_cost_flow, mix, takings, targets


def test_targets_share_the_excess_of_small_sources():
    got = targets({"a": 10, "b": 1000, None: 1000}, {"a": 3, "b": 1, None: 2}, 1200, 2)
    assert got == pytest.approx({"a": 20, "b": 1180 / 3, None: 2360 / 3})
    assert targets({"a": 0}, {"a": 3}, 0, 2) == {"a": 0}


def test_flow_costs_no_more_than_any_other():
    draw = random.Random(1)
    for _ in range(60):
        arcs = [("s", f"p{i}", draw.randrange(3), cost) for i in range(3) for cost in (0, 1)]
        arcs += [(f"p{i}", f"q{j}", 9, 0) for i in range(3) for j in range(2) if draw.random() < 0.6]
        arcs += [(f"q{j}", "t", draw.randrange(5), 0) for j in range(2)]
        moved = least_cost_flow(arcs, "s", "t")
        reach = {f"p{i}": {b for a, b, _, _ in arcs if a == f"p{i}"} for i in range(3)}
        best = (0, 0)
        for use in itertools.product(*(range(c + 1) for a, _, c, _ in arcs if a == "s")):
            have = {f"p{i}": use[2 * i] + use[2 * i + 1] for i in range(3)}
            room = {a: c for a, b, c, _ in arcs if b == "t"}
            fits = all(sum(have[p] for p in reach if reach[p] <= set(q)) <= sum(room[x] for x in q) for n in range(3) for q in itertools.combinations(room, n))
            if fits:
                best = min(best, (-sum(use), sum(u for u, (_, _, _, cost) in zip(use, arcs) if cost)))
        assert (-sum(m for m, a in zip(moved, arcs) if a[0] == "s"), sum(m * a[3] for m, a in zip(moved, arcs))) == best


def test_shared_documents_go_where_they_are_lacking():
    got = takings({'["a"]': 100, '["a","b"]': 50, '["b"]': 10}, {"a": 100, "b": 60}, 2)
    assert got == {'["a"]': 100, '["a","b"]': 50, '["b"]': 10}


def test_taken_words_come_near_the_targets(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").withColumn("size", F.lit("x")).withColumn("source", F.when(F.col("doc_id") % 11 > 0, F.col("source")))
    docs = docs.unionByName(spark.createDataFrame([(None, None, "en", "", 0, "x"), (7, "", "en", "src1", 0, "x")], docs.schema))
    rows = mix(docs, F.array("source")).collect()
    assert sorted(map(str, (r[:-1] for r in map(tuple, rows)))) == sorted(map(str, map(tuple, docs.collect())))
    assert sorted(map(str, mix(docs.repartition(5), F.array("source")).collect())) == sorted(map(str, rows))
    total, taken, wanted, size = 0, {}, {}, {}
    for r in rows:
        m, s = r["mix"], r["source"]
        assert m["size"] == len((r["text"] or "").encode().split()) and m["taken"] in (0, m["size"], 2 * m["size"])
        total += m["size"]
        taken[s], size[s] = taken.get(s, 0) + m["taken"], size.get(s, 0) + m["size"]
        assert wanted.setdefault(s, (m["target"], m["source_size"])) == (m["target"], m["source_size"])
    assert {s: x[1] for s, x in wanted.items()} == size
    assert sum(x[0] for x in wanted.values()) == pytest.approx(1.5 * total)
    for s, (target, _) in wanted.items():
        assert target <= 2 * size[s] and abs(taken[s] - target) < 0.01 * target + 5, (s, taken[s], target)


def test_documents_of_several_sources_and_none(spark):
    rows = [(i, "w " * (i % 9), json.loads(s)) for i, s in enumerate(['["a","b"]', '["b"]', "[]", "null", "[null]"] * 20)]
    got = mix(spark.createDataFrame(rows, "doc_id long, text string, of array<string>"), F.col("of")).collect()
    assert len(got) == 100 and all(not r["mix"]["taken"] for r in got if not r["of"])
    assert mix(spark.createDataFrame([], "doc_id long, text string, of array<string>"), F.col("of")).collect() == []
