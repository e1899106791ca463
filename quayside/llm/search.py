"""Find the documents that match each of many questions best, sharing work between questions.

A document's score for a question sums a weight for each of the question's terms that it
holds. Questions have many terms in common, often in the same company. These shared sets are
mined first: the two parts that most questions have together become a part of their own, again
and again. The result is a graph in which each part is the sum of two others. For a group of
documents every part is summed up once, and all questions that use it read it from there.

Two passes over the documents suffice for a block of questions: one counts how common its terms
are, one scores. Tasks keep the best documents of each question only, so little is shuffled.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm import exchange, text

#: Terms are runs of ASCII letters, digits and all characters beyond ASCII.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BYTES = np.where((np.arange(256) >= 128) | np.isin(np.arange(256), list(b"0123456789")) | np.isin(np.arange(256) | 32, range(97, 123)), text.LOWER, np.uint8(32))
#: Terms of the questions that are answered together, repeats between questions included.
BLOCK_TERMS = 50_000
#: Documents whose sums are worked out side by side.
DOCUMENTS = 512
#: The best documents of a question are first chosen within so many groups.
GROUPS = 64


def term_array(column: Column) -> Column:
    """The distinct terms of a text, with A-Z in lower case."""
    lower = F.translate(column.cast("string"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_distinct(F.regexp_extract_all(F.coalesce(lower, F.lit("")), F.lit(TERM), F.lit(0)))


def shared_sums(questions: list[set[int]], terms: int) -> tuple[list[tuple[int, int]], list[list[int]]]:
    """Pairs of parts to add up, in order, and the parts that each question sums in the end.

    Parts below ``terms`` are the terms themselves; the pair at position i makes part ``terms + i``.
    No two parts stand together in more than one question any more.
    """
    left = [set(q) for q in questions]
    holders: dict[int, set[int]] = {}
    for i, parts in enumerate(left):
        for part in parts:
            holders.setdefault(part, set()).add(i)
    together = Counter(pair for parts in left for pair in combinations(sorted(p for p in parts if len(holders[p]) > 1), 2))
    queue = [(-n, pair) for pair, n in together.items() if n > 1]
    heapify(queue)
    sums = []
    while queue:
        n, (a, b) = heappop(queue)
        both = holders[a] & holders[b]
        if len(both) < -n:  # an earlier sum took one of them out of some questions
            if len(both) > 1:
                heappush(queue, (-len(both), (a, b)))
            continue
        new = terms + len(sums)
        sums.append((a, b))
        for i in both:
            left[i] -= {a, b}
        beside = Counter(part for i in both for part in left[i])
        for i in both:
            left[i].add(new)
        holders[new] = both
        holders[a] = holders[a] - both
        holders[b] = holders[b] - both
        for part, count in beside.items():
            if count > 1:
                heappush(queue, (-count, (part, new)))
    return sums, [sorted(parts) for parts in left]


def known_terms(column: pa.Array, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How many terms each text has, and the text and the place in sorted ``keys`` of those that are there."""
    data, offsets = text.flat(column)
    data = BYTES[data]
    found = text.words(data, offsets)
    hashes = text.word_hashes(data, found)
    place = np.searchsorted(keys, hashes)
    there = keys[np.minimum(place, len(keys) - 1)] == hashes
    counts = np.diff(found.offsets)
    return counts, np.repeat(np.arange(len(counts)), counts)[there], place[there]


def best(item: np.ndarray, doc: np.ndarray, score: np.ndarray, count: int) -> np.ndarray:
    """Positions of each item's ``count`` highest scores, equal ones by rising document."""
    order = np.lexsort((doc, -score, item))
    item = item[order]
    starts = np.searchsorted(item, item)
    return order[np.arange(len(item)) - starts < count]


def search(docs: DataFrame, questions: DataFrame, id: str = "doc_id", column: str = "text", item: str = "item_id", question: str = "text", count: int = 10, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """The ``count`` documents with the highest scores above 0 for each question: ``item_id``, ``rank``, ``doc_id``, ``score``.

    All documents are scored for all questions, by whole texts. A term counts once per question; rows that
    share ``item`` are one question with the terms of all. Equal scores go by rising ``doc_id``, a missing
    one last; each row of ``docs`` counts as a document, also if it repeats another. NULL and empty texts
    have no terms, and questions without matches no rows. Terms are compared by 64-bit hashes. A block of
    questions with up to about ``block_terms`` terms passes through the driver at a time, and the documents
    are read anew for each block. Other columns are ignored.

    A term that ``df`` of ``N`` documents with terms hold weighs ``w = floor(1000 ln((2N + 2) / (2df + 1)))``. Held ``tf``
    times by a document with ``m`` percent of a typical length, with 100 - 90 percent fixed, it adds
    ``w * (10**9 tf div (1000 tf + 8 m))``.
    """
    asked = questions.select(F.col(item).cast("long").alias("item"), F.explode(term_array(F.col(question))).alias("term")).distinct()
    blocks = max(1, math.ceil(asked.count() / block_terms))
    texts = docs.select(F.col(id).cast("long").alias("doc_id"), F.col(column).cast("string").alias("text"))
    found = None
    for block in range(blocks):
        chosen = asked.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block)
        terms: dict[int | None, list[str]] = {r["item"]: r["terms"] for r in chosen.groupBy("item").agg(F.collect_list("term").alias("terms")).collect()}
        if terms:
            rows = scored(texts, terms, count)
            found = rows if found is None else found.unionAll(rows)
    if found is None:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for group in (F.pmod(F.xxhash64("doc_id", "score"), F.lit(GROUPS)), F.lit(0)):
        order = Window.partitionBy("item_id", group).orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
        found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
    return found.select("item_id", "rank", "doc_id", "score")


def scored(texts: DataFrame, questions: dict[int | None, list[str]], count: int) -> DataFrame:
    """The best documents of each task for each question: ``item_id``, ``doc_id`` and ``score``."""
    distinct = sorted({t for terms in questions.values() for t in terms})
    data, offsets = text.flat(pa.array(distinct, pa.string()))
    hashes = text.span_hashes(data, offsets[:-1], offsets[1:])
    keys = np.unique(hashes)
    place = dict(zip(distinct, np.searchsorted(keys, hashes).tolist()))
    items = pa.array(list(questions), pa.int64())
    sums, left = shared_sums([{place[t] for t in terms} for terms in questions.values()], len(keys))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """How many documents hold each term; then, how many have any term, and how many terms they have."""
        counts = np.zeros(len(keys) + 2, np.int64)
        for batch in exchange.parts(batches, "text"):
            sizes, owner, term = known_terms(batch.column("text"), keys)
            counts[:-2] += np.bincount(np.unique(owner * len(keys) + term) % len(keys), minlength=len(keys))
            counts[-2:] += np.count_nonzero(sizes), sizes.sum()
        some = np.flatnonzero(counts)
        yield pa.record_batch({"place": some, "n": counts[some]})

    holders = [0] * (len(keys) + 2)
    for r in texts.select("text").mapInArrow(counted, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).collect():
        holders[r["place"]] = r["n"]
    *holders, documents, total = holders
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holders], np.int64)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top = np.zeros((3, 0), np.int64)
        parts = np.zeros((len(keys) + len(sums), DOCUMENTS), np.int64)
        for batch in exchange.parts(batches, "text"):
            ids = batch.column("doc_id").fill_null(exchange.NO_ID).to_numpy()
            sizes, owner, term = known_terms(batch.column("text"), keys)
            lengths = np.array([10 + 90 * n * documents // max(1, total) for n in sizes.tolist()], np.int64)
            pairs, times = np.unique(owner * len(keys) + term, return_counts=True)
            owner, term = np.divmod(pairs, len(keys))
            values = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * lengths[owner]))
            with_terms, owner = np.unique(owner, return_inverse=True)
            for at in range(0, len(with_terms), DOCUMENTS):
                here = slice(*np.searchsorted(owner, [at, at + DOCUMENTS]))
                parts[: len(keys)] = 0
                parts[term[here], owner[here] - at] = values[here]
                for new, (a, b) in enumerate(sums, len(keys)):
                    np.add(parts[a], parts[b], out=parts[new])
                scores = np.stack([parts[of].sum(0) for of in left])
                least = np.partition(scores, -count, axis=1)[:, -count, None]
                item, doc = np.nonzero((scores >= least) & (scores > 0))
                top = np.concatenate([top, [item, ids[with_terms[np.minimum(at + doc, len(with_terms) - 1)]], scores[item, doc]]], 1)
                top = top[:, best(*top, count)]
        item, doc, score = top
        yield pa.record_batch({"item_id": items.take(pa.array(item)), "doc_id": pa.array(doc, mask=doc == exchange.NO_ID), "score": score})

    return texts.mapInArrow(task, "item_id long, doc_id long, score long")
