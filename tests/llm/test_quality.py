"""Basic counts and distances against plain Python."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from quayside.llm.quality import judge, references

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def distance(p, q):
    part = lambda a, b: a * math.log2(2 * a / (a + b)) if a else 0
    return math.sqrt(max(0, sum(part(a, b) + part(b, a) for a, b in zip(p, q)) / 2))


def plain(text, known):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 5)}
    seen, dups = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            dups += line in seen
            seen.add(line)
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    counts = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dups, len(repeated), failed)
    if not words:
        return counts, None, None
    upper, digit = sum(c.isupper() for c in text), sum(c.isdecimal() for c in text)
    mark, symbol = sum(c in ".,;:!?'()-" for c in text), sum(c in "#*$%&|<>=_{}[]\\/^~@+" for c in text)
    space = len(text) - counts[1]
    shares = [x / len(text) for x in (upper, digit, mark, symbol, space, len(text) - space - upper - digit - mark - symbol)]
    lower = Counter(w.lower() for w in words)
    common = []
    for _, bands, usual in known.values():
        own = [sum(lower[w] for w in band) / len(words) for band in bands]
        common.append(distance([*own, 1 - sum(own)], [*usual, 1 - sum(usual)]))
    return counts, min(distance(shares, reference.classes) for reference in known.values()), min(common)


def test_counts_and_distances(spark):
    draw = random.Random(2)
    prose = "the cat of the house and a dog in it is for that Woman to see, ça va Über 12 the and".split()
    texts = [None, "", " \n\t", "one", "a b c d e", "a a a a a a a a a a a a", "x\ny z\n x\nx\n\n\nx\r\ny z"]
    for _ in range(60):
        words = draw.choices(prose, k=draw.randrange(1, 90))
        if draw.random() < 0.3:
            words += words[: draw.randrange(len(words))] * draw.randrange(3)
        if draw.random() < 0.2:
            words = [w + draw.choice("#$%&") for w in words]
        texts.append(draw.choice([" ", "\n", "  "]).join(words))
    texts.append("|".join(["### $$$"] * 80))
    rows = spark.createDataFrame([(i, t, "x", 1, ("en", "de", None)[i % 3]) for i, t in enumerate(texts)], "doc_id long, text string, words string, chars int, lang string").repartition(3)
    known = references(rows, bands=3, least_words=50)
    assert set(known) == {"en", "de"}
    got = judge(rows, known).collect()
    assert len(got) == len(texts)
    for r in got:
        counts, classes, words = plain(texts[r["doc_id"]], known)
        assert tuple(r)[1:7] == counts, texts[r["doc_id"]]
        for mine, theirs in ((r["class_distance"], classes), (r["word_distance"], words)):
            assert mine is None and theirs is None or math.isclose(mine, theirs, abs_tol=1e-6)
        far = counts[0] >= 50 and (classes > 0.28 or words > 0.3)
        assert r["kept"] == (not counts[5] and not far)
    assert {r["kept"] for r in got} == {True, False}


def test_references_count_all_texts(spark):
    texts = [("en", "The cat, the dog and the end."), ("en", "THE 12 | | | | cat"), ("fr", "le chat"), ("xx", "a"), (None, "the the"), ("en", None)]
    rows = spark.createDataFrame(texts, "lang string, text string").repartition(3)
    known = references(rows, bands=2, least_words=2)
    assert set(known) == {"en", "fr"}
    assert known["en"].bands == [["the"], ["and", "cat"]] and known["en"].shares == [4 / 14, 2 / 14]
    words = "".join(t.replace(" ", "") for lang, t in texts if lang == "en" and t)
    total = len(words) + 14
    upper, digit, mark, symbol = (sum(map(f, words)) for f in (str.isupper, str.isdigit, lambda c: c in ",.", lambda c: c == "|"))
    assert known["en"].classes == [x / total for x in (upper, digit, mark, symbol, 14, len(words) - upper - digit - mark - symbol)]


def test_other_languages_are_not_junk(spark):
    """A text in a language without a reference stays, and so does everything if there are no references."""
    draw = random.Random(4)
    prose = lambda words: " ".join(draw.choices(words.split(), k=90))
    english = "the cat of the house and a dog in it is for that woman to see near an old mill by the river"
    greek = "\u03ba\u03b1\u03b9 \u03c4\u03bf \u03c3\u03c0\u03af\u03c4\u03b9 \u03b5\u03af\u03bd\u03b1\u03b9 \u03bc\u03b5\u03b3\u03ac\u03bb\u03bf \u03ba\u03bf\u03bd\u03c4\u03ac \u03c3\u03c4\u03b7 \u03b8\u03ac\u03bb\u03b1\u03c3\u03c3\u03b1 \u03bc\u03b1\u03c2"
    rows = [(i, "en", prose(english)) for i in range(40)] + [(100, "el", prose(greek)), (101, "en", prose(greek)), (102, None, prose(greek))]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    known = references(docs, least_words=1000)
    kept = {r["doc_id"]: r["kept"] for r in judge(docs, known, most_repeated=100).collect()}
    assert set(known) == {"en"} and all(kept[i] for i in range(40)) and kept[100] and not kept[101] and not kept[102]
    assert all(r["kept"] for r in judge(docs, {}, most_repeated=100).collect())
    empty = docs.limit(0)
    assert references(empty) == {} and judge(empty, {}).collect() == judge(empty, known).collect() == []


def test_labelled_texts(spark, sf_dir):
    """Nearly all good documents that pass the basic counts stay, and most bad ones go."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    judged = judge(docs, references(docs)).where("not base_failed").join(labels, "doc_id")
    rates = {r["quality"]: r["rate"] for r in judged.selectExpr("quality", "double(kept) as kept").groupBy("quality").agg({"kept": "avg"}).withColumnRenamed("avg(kept)", "rate").collect()}
    assert rates[1] > 0.99 and rates[0] < 0.2
