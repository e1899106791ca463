"""Judge documents by how far their characters and common words are from ordinary language.

A text's shares of character classes and of common words are compared with those of
several languages by Jensen-Shannon distance (0: alike, 1: nothing in common); the closest
language counts. ``references`` learns these shares from the corpus itself, for every language
that it holds enough of. Common words are counted in bands by rank (the first, the next two,
the next four, ...), so hundreds of words can be compared even in a text of fifty. Short texts
vary too much and only have to pass the basic counts. Everything is a column expression:
``judge`` needs no shuffle, and no Python runs on the way.
"""

from __future__ import annotations

import json
import zlib
from collections import defaultdict
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
#: Classes other than lower-case letters, spaces and the rest.
CLASSES = {"upper": r"\p{Lu}+", "digit": r"\p{Nd}+", "mark": r"[.,;:!?'()\-]+", "symbol": r"[#*$%&|<>=_{}\[\]\\/^~@+]+"}

#: Maps that common words are spread over for looking them up.
BUCKETS = 1024
#: The character that stands for the first band of the first language.
FIRST_BAND = 33


class Reference(NamedTuple):
    """A language: shares of ``CLASSES``, spaces and all other characters, and its common words in bands with their shares."""

    classes: list[float]
    bands: list[list[str]]
    shares: list[float]


def in_class(value: Column, pattern: str) -> Column:
    """How many characters of ``value`` belong to a class."""
    return F.length(value) - F.length(F.regexp_replace(value, pattern, ""))


def band_finder(known: dict[str, Reference], buckets: int = BUCKETS) -> Column:
    """A constant array of small maps from common words to one character for each band, of any language, that holds them.

    A word is in the map that its CRC-32 leads to, so looking it up takes the same time however many words there are.
    """
    maps: list[dict[str, str]] = [defaultdict(str) for _ in range(buckets)]
    for number, band in enumerate(band for reference in known.values() for band in reference.bands):
        for word in band:
            maps[zlib.crc32(word.encode()) % buckets][word] += chr(FIRST_BAND + number)
    return F.from_json(F.lit(json.dumps(maps)), "array<map<string,string>>")


def references(docs: DataFrame, language: str = "lang", column: str = "text", bands: int = 9, least_words: int = 10_000, least_share: float = 0.001) -> dict[str, Reference]:
    """The references of every language with ``least_words`` words and ``least_share`` of all words of ``docs``.

    All texts are counted. Only the 2 ** ``bands`` - 1 most common words of each language reach the
    driver, and ``least_share`` bounds the number of languages. Rows without a text or language don't count.
    """
    words = F.explode(F.regexp_extract_all(F.col(column).cast("string"), F.lit(WORD), F.lit(0)))
    counted = docs.where(F.col(language).isNotNull()).select(F.col(language).cast("string").alias("lang"), words.alias("word")).groupBy("lang", "word").agg(F.count("*").alias("n"))
    chars = [F.sum(F.col("n") * in_class(F.col("word"), pattern)).alias(name) for name, pattern in CLASSES.items()]
    totals = counted.groupBy("lang").agg(F.sum("n").alias("words"), F.sum(F.col("n") * F.length("word")).alias("chars"), *chars)
    least = totals.agg((least_share * F.sum("words")).alias("least"))
    totals = totals.crossJoin(F.broadcast(least)).where((F.col("words") >= F.col("least")) & (F.col("words") >= least_words))
    # Words without a letter get no number instead of a filter, which Spark would move below the counts and so count twice.
    lettered = F.sum(F.when(F.col("word").rlike(r"\p{L}"), F.col("n"))).alias("n")
    ranked = counted.groupBy("lang", F.lower("word").alias("word")).agg(lettered).where("n IS NOT NULL")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    # In one query, so that the words are counted once for both.
    common = totals.join(ranked.withColumn("rank", rank).where(F.col("rank") < 2**bands), "lang").collect()
    common.sort(key=lambda r: r["rank"])
    kept = {r["lang"]: r for r in common}
    found = {}
    for lang, r in sorted(kept.items()):
        own = [[w for w in common if w["lang"] == lang and w["rank"].bit_length() == band] for band in range(1, bands + 1)]
        counts = [r[name] for name in CLASSES]
        classes = [x / (r["chars"] + r["words"]) for x in (*counts, r["words"], r["chars"] - sum(counts))]  # one space for each word
        found[lang] = Reference(classes, [[w["word"] for w in band] for band in own], [sum(w["n"] for w in band) / r["words"] for band in own])
    return found


def distance(counts: Column, total: Column, shares: list[float]) -> Column:
    """Jensen-Shannon distance between an array of counts out of ``total`` and shares that sum to one."""

    def part(share: Column, other: Column) -> Column:
        return F.when(share > 0, share * F.log2(2 * share / (share + other))).otherwise(0.0)

    parts = F.zip_with(counts, F.lit(shares), lambda c, s: part(c / total, s) + part(s, c / total))
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(parts, F.lit(0.0), lambda a, b: a + b) / 2))


def with_repeats(docs: DataFrame, width: int = 5) -> DataFrame:
    """Adds ``n_repeat_words``: the words of ``words`` in windows of ``width`` that the text has twice or more."""
    size = F.size("words")
    docs = docs.withColumn("codes", F.transform("words", lambda w: F.xxhash64(w)))
    window = lambda code, i: F.xxhash64(code, *(F.get("codes", i + k) for k in range(1, width)))
    docs = docs.withColumn("windows", F.when(size >= width, F.transform(F.slice("codes", F.lit(1), F.greatest(size - width + 1, F.lit(0))), window)))
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    docs = docs.withColumn("sorted", F.when(repeats, F.sort_array(F.transform("windows", lambda code, i: F.struct(code.alias("code"), i.alias("at"))))))
    beside = lambda x, i: F.coalesce(x["code"] == F.get("sorted", i - 1)["code"], F.lit(False)) | F.coalesce(x["code"] == F.get("sorted", i + 1)["code"], F.lit(False))
    docs = docs.withColumn("at", F.sort_array(F.transform(F.filter("sorted", beside), lambda x: x["at"])))
    # Each window adds the words up to the next one, at most its width.
    own = F.transform("at", lambda x, i: F.least(F.lit(width), F.coalesce(F.get("at", i + 1) - x, F.lit(width))))
    counted = F.coalesce(F.aggregate(own, F.lit(0), lambda a, b: a + b), F.lit(0)).cast("long")
    return docs.withColumn("n_repeat_words", counted).drop("codes", "windows", "sorted", "at")


def judge(
    docs: DataFrame,
    known: dict[str, Reference],
    id: str = "doc_id",
    column: str = "text",
    language: str | None = "lang",
    least_words: int = 10,
    most_repeated: int = 20,
    judged_words: int = 50,
    class_distance: float = 0.28,
    word_distance: float = 0.3,
    keep: str | None = None,
) -> DataFrame:
    """Per document: ``doc_id``, basic counts, both distances, ``base_failed`` and ``kept``.

    A text fails the basic counts with fewer than ``least_words`` words or with more than
    ``most_repeated`` percent of them in repeated five-word windows. A text that passes is kept
    unless it has at least ``judged_words`` words and one of its distances from the closest of
    the ``known`` languages is above its limit. If the column ``language`` names a language that
    isn't known, the text's words can't be judged and ``word_distance`` is NULL; without that column,
    or where it is NULL, they are. Distances are also NULL for texts without words, and for all
    texts if no language is known. NULL texts count as empty; very long ones are judged whole.
    Repeated rows are judged alike; other columns are ignored, but for the one named ``keep``,
    which is passed on in place of ``doc_id``.
    """
    foreign = F.lit(False) if language is None else F.coalesce(~F.col(language).cast("string").isin(list(known)), F.lit(False))
    text = F.coalesce(F.col(column).cast("string"), F.lit(""))
    docs = docs.select(F.col(keep).alias(keep) if keep else F.col(id).cast("long").alias("doc_id"), text.alias("text"), foreign.alias("foreign"))
    docs = docs.withColumn("words", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))
    docs = docs.withColumn("lines", F.filter(F.split("text", "\n"), lambda x: x.rlike(WORD)))
    docs = with_repeats(docs)
    finder = band_finder(known)
    bands = F.transform(F.transform("words", F.lower), lambda w: F.get(finder, (F.crc32(w) % BUCKETS).cast("int"))[w])
    docs = docs.withColumn("common", F.array_join(bands, ""))
    firsts = list(accumulate((len(reference.bands) for reference in known.values()), initial=FIRST_BAND))
    held = lambda band: F.length("common") - F.length(F.replace("common", F.lit(chr(band)), F.lit("")))
    docs = docs.select(
        keep or "doc_id",
        "foreign",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.concat_ws("", "words")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
        F.length("text").alias("chars"),
        *(in_class(F.col("text"), pattern).alias(name) for name, pattern in CLASSES.items()),
        *(F.array(*(held(band) for band in range(a, b))).alias(f"common_{i}") for i, (a, b) in enumerate(zip(firsts, firsts[1:]))),
    )
    space = F.col("chars") - F.col("word_chars")
    other = F.col("word_chars") - reduce(Column.__add__, (F.col(name) for name in CLASSES))
    classes, words = [F.lit(None).cast("double")], [F.lit(None).cast("double")]
    for i, reference in enumerate(known.values()):
        classes.append(distance(F.array(*CLASSES, space, other), F.col("chars"), reference.classes))
        counts = F.col(f"common_{i}")
        rest = F.col("n_words") - F.aggregate(counts, F.lit(0), lambda a, b: a + b)
        words.append(distance(F.concat(counts, F.array(rest)), F.col("n_words"), [*reference.shares, 1 - sum(reference.shares)]))
    some = F.col("n_words") > 0
    docs = docs.withColumn("class_distance", F.when(some, F.array_min(F.array(*classes)))).withColumn("word_distance", F.when(some & ~F.col("foreign"), F.array_min(F.array(*words))))
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    far = (F.col("n_words") >= judged_words) & (F.coalesce(F.col("class_distance") > class_distance, F.lit(False)) | F.coalesce(F.col("word_distance") > word_distance, F.lit(False)))
    docs = docs.withColumn("base_failed", failed).withColumn("kept", ~failed & ~far)
    columns = (keep or "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "class_distance", "word_distance")
    # As one generated row, so that a caller's filter isn't moved into the expressions above, where it would work them out again for every word.
    return docs.select(F.inline_outer(F.array(F.struct(*columns))))
