"""Benchmark questions in documents, word for word and with other values. All texts are made up for the test."""

from __future__ import annotations

import random

from quayside.llm.templates import find_leaks

QUESTION = "A train leaves Berlin at 9 and drives 120 km to Hamburg while another train leaves Hamburg at 9 too"


def test_variants_are_found_and_inconsistent_ones_are_not(spark):
    docs = {
        1: f"Some text before. {QUESTION} and after.",
        2: "x y\n" + QUESTION.replace("Berlin", "Paris").replace("120", "77").replace("Hamburg", "Lyon").replace("9", "10").upper().lower().replace("paris", "Paris").replace("lyon", "Lyon"),
        3: QUESTION.replace("Hamburg", "Lyon", 1),
        4: "A train leaves Berlin at 9 and that is all we know of it now",
        5: None, 6: "", 7: "nothing of the kind", 8: "What is the capital of the country Peru?",
        9: QUESTION + " then " + QUESTION.replace("9", "4"),
        10: "1 2 3 4 5 6 7 8 9 10 11 12 13 14 15 16",
    }
    rows = [(i, t, 5) for i, t in docs.items()] + [(None, QUESTION, 5), (1, docs[1], 5)]
    table = spark.createDataFrame(rows, "doc_id long, text string, at int").repartition(3)
    items = spark.createDataFrame([(100, QUESTION), (100, QUESTION), (101, "what is the capital of the country Chile"), (102, "too short"), (103, None), (None, QUESTION), (104, "5 6 7 8 9 1 2 3 4 5 6 7 8")], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]): r["verbatim"] for r in find_leaks(table, items).collect()}
    assert got == {(1, 100): True, (2, 100): False, (8, 101): False, (9, 100): True}
    assert find_leaks(table.limit(0), items).collect() == [] and find_leaks(table, items.limit(0)).collect() == []


def test_one_changed_number_does_not_hide_the_words_before_it(spark):
    question = "A farmer sells 40 eggs at the market every morning and puts the money into a jar on the shelf until 40 more eggs are sold"
    docs = {1: question.replace("40 more", "50 more"), 2: question.split(" 40 more")[0], 3: question}
    found = find_leaks(spark.createDataFrame(list(docs.items()), "doc_id long, text string"), spark.createDataFrame([(7, question)], "item_id long, text string"))
    assert {r["doc_id"]: r["n_windows"] for r in found.collect()} == {1: 14, 2: 14, 3: 19}


def test_names_that_open_sentences_and_short_questions(spark):
    question = "Tom has 5 red apples. Tom buys 3 more apples. Tom gives 2 apples to Anna. How many apples does Tom have now?"
    docs = {1: question.replace("Tom", "Maria").replace("5", "9"), 2: "So I asked: who wrote this book? Nobody knew.", 3: "Who wrote this long book?"}
    items = spark.createDataFrame([(7, question), (8, "Who wrote this book?")], "item_id long, text string")
    found = find_leaks(spark.createDataFrame(list(docs.items()), "doc_id long, text string"), items)
    assert {(r["doc_id"], r["item_id"], r["verbatim"]) for r in found.collect()} == {(1, 7, False), (2, 8, True)}


def test_numbers_in_words_longer_names_and_joined_units(spark):
    question = "On Monday Sara buys seven pens and then Omar buys three pens for the long trip of 12 km to the old school near the lake"
    docs = {
        1: question.replace("seven", "twenty five").replace("three", "9"),
        2: question.replace("Omar", "Ana Maria Lopez"),
        3: question.replace("12 km", "12km"),
        4: question.replace("seven", "forty-two").replace("three", "six").replace("Sara", "Li Wei").replace("12 km", "80km,"),
        5: "On Monday Sara went home and Omar stayed for 12 km of the long trip",
    }
    found = find_leaks(spark.createDataFrame(list(docs.items()), "doc_id long, text string"), spark.createDataFrame([(7, question)], "item_id long, text string"))
    got = {r["doc_id"]: (r["n_windows"], r["verbatim"]) for r in found.collect()}
    whole = len(question.split()) - 3 - 8 + 1  # "On Monday Sara" and "12 km" are one slot each
    assert got == {1: (whole, False), 2: (whole, False), 3: (whole, True), 4: (whole, False)}


def test_against_all_pairs_of_windows(spark):
    """Texts of small words, numbers and names, without capitals at their start."""
    draw = random.Random(10)
    fixed, names = "a b c d e f g h".split(), ["Tom", "Ann", "Eve"]
    word = lambda: draw.choice(fixed) if draw.random() < 0.7 else draw.choice([*names, "1", "2", "3"]) + ","
    questions = {i: ["x", *(word() for _ in range(draw.randrange(9, 20)))] for i in range(12)}
    docs = {}
    for i in range(120):
        copy = list(draw.choice(list(questions.values())))
        renamed = dict(zip(names, draw.sample(names, 3))) | dict(zip("123", draw.sample("123456", 3)))
        copy = [renamed[w[:-1]] + "," if w[-1] == "," and draw.random() < 0.97 else w if draw.random() < 0.98 else word() for w in copy]
        docs[i] = ["y", *(word() for _ in range(draw.randrange(6))), *copy[draw.randrange(4) :], *(word() for _ in range(draw.randrange(6)))]
    shape = lambda w: ("n" if w[0].isdigit() else "N") if w[-1] == "," else w
    want = {}
    for d, mine in docs.items():
        for q, asked in questions.items():
            usable = [p for p in range(len(asked) - 7) if sum(w[-1] == "," for w in asked[p : p + 8]) <= 4]
            for shift in range(-len(asked), len(mine)):
                pairs = [(p, list(zip(asked[p : p + 8], mine[p + shift : p + shift + 8]))) for p in usable if 0 <= p + shift <= len(mine) - 8]
                pairs = [(p, [(a, b) for a, b in x if a[-1] == ","]) for p, x in pairs if all(shape(a) == shape(b) for a, b in x)]
                became = {a: {b for _, x in pairs for c, b in x if c == a} for _, x in pairs for a, _ in x}
                good = [x for _, x in pairs if all(a == b or len(became[a]) == 1 for a, b in x)]
                if len(good) >= min(6, len(usable)) and good:
                    old = want.get((d, q), (0, False))
                    want[d, q] = (max(old[0], len(good)), old[1] or all(a == b for x in good for a, b in x))
    table = lambda rows, id: spark.createDataFrame([(i, " ".join(x)) for i, x in rows.items()], f"{id} long, text string")
    got = {(r["doc_id"], r["item_id"]): (r["n_windows"], r["verbatim"]) for r in find_leaks(table(docs, "doc_id"), table(questions, "item_id")).collect()}
    assert got == want and len(want) > 30
