"""Mix sources to target shares, where a document may belong to several of them.

Documents with the same sources are alike to the mix, so only the total size of each such
pattern matters. Patterns supply words to the sources' targets through a flow of least
cost: first use is free, each repetition costs more than the one before. Documents are
then picked by a seeded hash until the pattern's share is reached. The driver only sees
totals by pattern, size class and hash range, never documents.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
#: Hash ranges in which documents of a pattern and size class are taken or left together.
RANGES = 64


def targets(sizes: dict[str | None, int], weights: dict[str | None, float], total: float, repeats: int) -> dict[str | None, float]:
    """Words for each source: by weight, at most ``repeats`` times its size, the excess shared out again."""
    got: dict[str | None, float] = {}
    while open_ := [s for s in sizes if s not in got]:
        rest, weight = total - sum(got.values()), sum(weights[s] for s in open_)
        share = {s: rest * weights[s] / weight for s in open_}
        full = [s for s in open_ if share[s] > repeats * sizes[s]]
        got |= {s: float(repeats * sizes[s]) for s in full} if full else share
    return got


def least_cost_flow(arcs: list[tuple[str, str, int, int]], start: str, end: str) -> list[int]:
    """What flows over each arc (from, to, capacity, cost) when as much as possible does, at the least cost.

    Flow is sent along the cheapest path that is left, again and again; a path may take back what
    an earlier one sent.
    """
    ways, left = defaultdict(list), []
    for a, b, capacity, cost in arcs:
        for here, there, room, price in ((a, b, capacity, cost), (b, a, 0, -cost)):
            ways[here].append((len(left), there, price))
            left.append(room)
    while True:
        cost, arrived, waiting = {start: 0}, {}, [start]
        while waiting:
            here = waiting.pop(0)
            for arc, there, price in ways[here]:
                if left[arc] and cost[here] + price < cost.get(there, math.inf):
                    cost[there], arrived[there] = cost[here] + price, (arc, here)
                    waiting.append(there)
        if end not in arrived:
            return left[1::2]
        path, at = [], end
        while at != start:
            arc, at = arrived[at]
            path.append(arc)
        amount = min(left[arc] for arc in path)
        for arc in path:
            left[arc] -= amount
            left[arc ^ 1] += amount


def takings(supply: dict[str, int], wanted: dict[str | None, float], repeats: int) -> dict[str, int]:
    """Words to take from each pattern (a JSON list of sources)."""
    arcs = [("start", f"from {p}", size, repeat) for p, size in supply.items() for repeat in range(repeats)]
    arcs += [(f"from {p}", f"to {json.dumps(s)}", repeats * size, 0) for p, size in supply.items() for s in json.loads(p)]
    arcs += [(f"to {json.dumps(s)}", "end", round(words), 0) for s, words in wanted.items()]
    moved, got = least_cost_flow(arcs, "start", "end"), dict.fromkeys(supply, 0)
    for (a, b, _, _), amount in zip(arcs, moved):
        if a == "start":
            got[b.removeprefix("from ")] += amount
    return got


def cuts(classes: dict[int, dict[int, int]], words: float) -> dict[int, int]:
    """Per size class, up to which hash range to take documents so that about ``words`` are taken.

    Each class gives its share. Large documents come first, and what their whole sizes leave over or
    lack is made up by smaller ones.
    """
    total, found = sum(sum(x.values()) for x in classes.values()), {}
    share = words / total if total else 0.0
    owed = 0.0
    for number in sorted(classes, reverse=True):
        owed += share * sum(classes[number].values())
        taken, best = 0, (abs(owed), 0, 0)
        for place in sorted(classes[number]):
            taken += classes[number][place]
            best = min(best, (abs(owed - taken), place + 1, taken))
        found[number] = best[1]
        owed -= best[2]
    return found


def mix(docs: DataFrame, sources: Column, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, repeats: int = 2, column: str = "text", id: str = "doc_id", seed: int = 1, name: str = "mix") -> DataFrame:
    """``docs`` with a struct ``name``: ``size``, ``source_size``, ``target``, ``copies`` and ``taken``.

    ``sources`` is an array of the sources that a document belongs to. They get ``weights`` in turn,
    ordered by code point with NULL last, and share ``share`` times all words (runs without white
    space), but no source gets more than ``repeats`` times its size; the excess goes to the others.
    ``copies`` says how often the mix takes a document, from 0 to ``repeats``; ``taken`` is that many
    times its ``size``. ``source_size`` and ``target`` are sums over its sources. The same rows and
    seed give the same mix. NULL texts have no words. Documents without a source aren't taken.
    """
    size = F.coalesce(F.regexp_count(F.col(column).cast("string"), F.lit(WORD)), F.lit(0)).cast("long")
    own = F.array_sort(F.array_distinct(F.coalesce(sources, F.array().cast("array<string>"))))
    keyed = docs.select(F.struct("*").alias("row"), F.to_json(own).alias("pattern"), size.alias("size"), F.col(id).alias("key"))
    keyed = keyed.withColumn("class", F.length(F.bin("size"))).withColumn("range", F.pmod(F.xxhash64(F.lit(seed), "key", "size"), F.lit(RANGES)).cast("int"))
    totals = keyed.groupBy("pattern", "class", "range").agg(F.sum("size").alias("size")).collect()

    classes: dict[str, dict[int, dict[int, int]]] = defaultdict(lambda: defaultdict(dict))
    for r in totals:
        classes[r["pattern"]][r["class"]][r["range"]] = r["size"]
    supply = {p: sum(sum(x.values()) for x in found.values()) for p, found in classes.items()}
    sizes: dict[str | None, int] = defaultdict(int)
    for p, words in supply.items():
        for s in json.loads(p):
            sizes[s] += words
    ordered = sorted(sizes, key=lambda s: (s is None, s or ""))
    wanted = targets(sizes, {s: weights[i % len(weights)] for i, s in enumerate(ordered)}, share * sum(supply.values()), repeats)
    took = takings(supply, wanted, repeats)

    rows = []
    for p, found in classes.items():
        whole, rest = divmod(took[p], supply[p]) if supply[p] else (0, 0)
        members = json.loads(p)
        about = (float(sum(wanted[s] for s in members)), sum(sizes[s] for s in members))
        rows += [(p, number, whole, cut, *about) for number, cut in cuts(found, rest).items()]
    plan = docs.sparkSession.createDataFrame(rows, "pattern string, class int, whole int, cut int, target double, source_size long")
    copies = (F.col("whole") + (F.col("range") < F.col("cut")).cast("int")).alias("copies")
    chosen = keyed.join(F.broadcast(plan), ["pattern", "class"]).select("row", F.struct("size", "source_size", "target", copies, (F.col("size") * copies).alias("taken")).alias("mix"))
    return chosen.select(*(F.col("row")[c].alias(c) for c in docs.columns if c != name), F.col("mix").alias(name))
