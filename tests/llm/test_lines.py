"""Lines that go, on small documents made for the test."""

from __future__ import annotations

import itertools
import random

from quayside.llm.lines import aligned, remove_shared_lines


def test_longest_run():
    draw = random.Random(1)
    for _ in range(200):
        places = list(enumerate(draw.sample(range(9), draw.randrange(8))))
        best = max((len(c) for n in range(len(places) + 1) for c in itertools.combinations(places, n) if all(a[1] < b[1] for a, b in zip(c, c[1:]))), default=0)
        got = aligned(places)
        assert len(got) == best and set(got) <= set(places) and got == sorted(got) and all(a[1] < b[1] for a, b in zip(got, got[1:]))


def test_common_blocks_leave_the_later_document(spark):
    a, b, c, d = ("line %s has some six words" % x for x in "abcd")
    texts = {
        1: f"{a}\n{b}\nyes\n{c}\nown one", 2: f"start\n{a}\n{b}\nyes\nrest of two", 3: f"{b}\nmine\n{a}", 4: f"{a}\n{b}\nyes\n{c}\nown one",
        5: "yes\nand this is all my own text", 6: None, 7: "", 8: f"{d}\n{d}\nx", 9: f"{d}\n{d}\n{d}\n\ny", 10: "short\ntext", 11: "short\ntext",
    }
    rows = [(i, t, 1, "k") for i, t in texts.items()] + [(None, f"{a}\n{b}", 1, "k"), (2, "start", 1, "k"), (4, texts[4], 1, "k")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, gone int, key string").repartition(3)
    got = sorted(((r["doc_id"] or 0, r["text"], r["removed_lines"]) for r in remove_shared_lines(docs).collect()), key=str)
    want = [(0, f"{a}\n{b}", 0), (1, texts[1], 0), (2, "start\nrest of two", 3), (2, "start", 0), (3, f"{b}\nmine", 1), (4, "", 5), (4, "", 5), (5, texts[5], 0), (6, None, 0), (7, "", 0), (8, texts[8], 0), (9, f"{d}\n\ny", 2), (10, texts[10], 0), (11, texts[11], 0)]
    assert got == sorted(want, key=str)
    assert remove_shared_lines(docs.limit(0)).collect() == []


def test_a_line_in_every_document_stays_but_copies_go(spark):
    footer = "this footer is in every single document"
    rows = [(i, f"text {i} is unlike the others here\nsecond {i}\nthird {i}\n{footer}") for i in range(300)] + [(1000 + i, rows_text) for i in range(200) for rows_text in ["one same text for all of us\nwith two lines"]]
    got = {r["doc_id"]: r["removed_lines"] for r in remove_shared_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(got[i] == 0 for i in range(300)) and got[1000] == 0 and all(got[1000 + i] == 2 for i in range(1, 200))


def test_a_larger_corpus_of_the_same_kind_loses_the_same_lines(spark):
    shared = "one line of a passage that some documents share"
    for size in (40, 1200):
        rows = [(i, f"text {i} is unlike the others here\nsecond {i}\nthird {i}" + f"\n{shared}" * (i % 4 == 0)) for i in range(size)]
        got = {r["doc_id"]: r["removed_lines"] for r in remove_shared_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
        assert got == {i: int(i % 4 == 0 and i > 0) for i in range(size)}


def test_a_copy_goes_whole_though_its_original_took_lines_from_others(spark):
    a, b = "first passage of words from one", "second passage of words from two"
    texts = {1: f"{a}\nyes\nmine is one", 2: f"{b}\nno\nmine is two", 3: f"{a}\nyes\n{b}\nno\nown line", 4: f"{a}\nyes\n{b}\nno\nown line", 5: f"{b}\nno\n{a}\nyes", 6: f"{b}\nno\n{a}\nyes"}
    texts |= {i: f"text {i} is unlike the others" for i in range(7, 20)}
    got = {r["doc_id"]: r["text"] for r in remove_shared_lines(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    assert got[1] == texts[1] and got[2] == texts[2] and got[3] == "own line" and got[4] == got[6] == ""
