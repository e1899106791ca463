"""Find benchmark questions in documents even if their numbers, names or units were changed.

Words that can be swapped without changing a question are slots: numbers in digits or words,
units, and capitalised words. A name or number of several words is one slot, and so is a number
with its unit, written apart or together. One capitalised word that opens a sentence may be a name or not, so windows with such a
word are hashed under both readings. Windows of words are hashed with a typed placeholder
in each slot, so a question and its variants share them. A window only counts if each of
its values was left as it is or replaced by the same value throughout, so one odd value
doesn't hide the words around it.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm import exchange, text

NUMBER = re.compile(rb"[+\-\xc2\xa3$]*\d[\d.,:/%]*")
NUMBER_WORDS = frozenset(b"zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen".split())
UNITS = frozenset(b"mm cm km ft yd mi inch inches feet miles meters metres kilometers kilometres kg mg lb lbs oz grams kilograms pounds ml liters litres sec min hr hrs seconds minutes hours days weeks months years dollars cents euros usd eur percent degrees mph kmh".split())
#: These are only units right after a number.
SHORT_UNITS = frozenset(b"m g l s h".split())
JOINED = re.compile(rb"(\W*[+\-\xc2\xa3$]*\d[\d.,:/]*)([A-Za-z]+)\W*")
PLACEHOLDER = {"number": 11, "unit": 12, "name": 13}


KINDS = dict.fromkeys(UNITS, "unit") | dict.fromkeys(NUMBER_WORDS, "number")


def kind_of(core: bytes) -> str | None:
    """What a lower-case word without its punctuation is, apart from names."""
    if core.isalpha():
        return KINDS.get(core)
    return "number" if NUMBER.fullmatch(core) or (b"-" in core and all(part in NUMBER_WORDS for part in core.split(b"-"))) else None


def split_units(data: np.ndarray, found: text.Words) -> text.Words:
    """The words again, with units that are joined to their number as words of their own."""
    joints = np.flatnonzero((data[:-1] - np.uint8(48) < 10) & ((data[1:] | 32) - np.uint8(97) < 26))
    mixed = np.unique(np.searchsorted(found.starts, joints, side="right") - 1)
    cuts, after = [], []
    for i in mixed.tolist():
        match = JOINED.fullmatch(data[found.starts[i] : found.ends[i]].tobytes())
        if match and match[2].lower() in UNITS | SHORT_UNITS:
            cuts.append(found.starts[i] + match.end(1))
            after.append(i + 1)
    after = np.array(after, np.int64)
    starts = np.insert(found.starts, after, cuts)
    ends = np.insert(found.ends, after - 1, cuts)
    return text.Words(starts, ends, found.offsets + np.searchsorted(after, found.offsets, side="right"))


def templates(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per fixed word or slot: its hash with slots replaced, the hash of its own words, whether it is a slot,
    whether it may be a name that opens a sentence; and the documents' offsets."""
    data, offsets = text.flat(column)
    found = split_units(data, text.words(data, offsets))
    raw = text.word_hashes(data, found)
    if not len(raw):
        return raw, raw, np.zeros(0, bool), np.zeros(0, bool), found.offsets
    _, example, place = np.unique(raw, return_index=True, return_inverse=True)
    codes = np.zeros(len(example), np.uint64)
    capital, ends, closed, short, spelled = np.zeros((5, len(example)), bool)
    bare = []
    for i, (a, b) in enumerate(zip(found.starts[example].tolist(), found.ends[example].tolist())):
        word = data[a:b].tobytes()
        core = word
        if not word.isalpha():
            core = word.strip(b".,;:!?\"'()[]")
            ends[i], closed[i] = word[-1:] in b".!?:", word[-1:] in b".!?:,;)"
        lower = core.lower()
        if lower != core and core[:1].isupper() and core[1:].islower():
            capital[i] = True
        kind = kind_of(lower)
        if kind:
            codes[i] = PLACEHOLDER[kind]
            spelled[i] = kind == "number" and not NUMBER.fullmatch(lower)
        elif lower in SHORT_UNITS:
            short[i] = True
        bare.append(lower or word)
    hashed = text.flat(pa.array(bare, pa.binary()))
    plain = text.span_hashes(hashed[0], hashed[1][:-1], hashed[1][1:])[place]
    codes, capital, short, spelled = codes[place], capital[place], short[place], spelled[place]
    # A capitalised word is surely a name unless it opens a line, a text or a sentence.
    first = np.zeros(len(place), bool)
    first[found.offsets[:-1][found.offsets[:-1] < len(place)]] = True
    opens = first | np.r_[True, ends[place][:-1] | (data[found.starts[1:] - 1] == 10)]
    capital &= codes == 0
    names, opening = capital & ~opens, capital & opens
    # Words that go on with the slot before them: further names, number words, and units of numbers.
    number = codes == PLACEHOLDER["number"]
    before = lambda mask: np.r_[False, mask[:-1]]
    more = (names & before(capital)) | (spelled & before(spelled)) | ((short | (codes == PLACEHOLDER["unit"])) & before(number))
    more &= ~first & ~before(closed[place])
    named = names | (opening & np.r_[(more & names)[1:], False])
    codes = np.where(named, np.uint64(PLACEHOLDER["name"]), codes)
    heads = np.flatnonzero(~more)
    values = text.span_hashes(plain, heads, np.r_[heads[1:], len(place)])
    slot = codes[heads] > 0
    return np.where(slot, codes[heads], values), values, slot, (opening & ~named)[heads], np.searchsorted(heads, found.offsets)


def windows(rows: DataFrame, width: int, short: list[int], whole: bool = False) -> DataFrame:
    """``key``, ``id``, ``at``, ``named`` and ``slots`` (hashes of the slots' values) of every window that is at least half fixed words.

    A slot counts as one word. Windows have ``width`` words or one of the ``short`` lengths; if ``whole``, short ones only stand for whole texts.
    ``named`` windows take capitalised words that open a sentence for names.
    """

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in exchange.parts(batches, "text"):
            codes, values, slot, opening, offsets = templates(batch.column("text"))
            openings = np.r_[0, np.cumsum(opening)]
            readings = [(False, codes, slot), (True, np.where(opening, np.uint64(PLACEHOLDER["name"]), codes), slot | opening)]
            for length in [width, *short]:
                places = text.window_starts(offsets, length)
                if whole and length < width:
                    places = places[np.repeat(np.diff(offsets) == length, np.diff(offsets))[places]]
                for named, codes, slot in readings:
                    before = np.r_[0, np.cumsum(slot)]
                    starts = places[openings[places + length] > openings[places]] if named else places
                    held = before[starts + length] - before[starts]
                    starts, held = starts[2 * held <= length], held[2 * held <= length]
                    owner = np.searchsorted(offsets, starts, side="right") - 1
                    ends = np.cumsum(held)
                    inside = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - held, held) + np.repeat(before[starts], held)
                    slots = pa.ListArray.from_arrays(pa.array(np.r_[0, ends], pa.int32()), pa.array(values[slot][inside].view(np.int64)))
                    keys = text.span_hashes(codes, starts, starts + length).view(np.int64)
                    yield pa.record_batch([pa.array(keys), batch.column("id").take(pa.array(owner)), pa.array((starts - offsets[owner]).astype(np.int32)), pa.array(np.full(len(starts), named)), slots], names=["key", "id", "at", "named", "slots"])

    return rows.mapInArrow(listed, "key long, id long, at int, named boolean, slots array<long>")


def consistent(windows: list[dict]) -> tuple[int, bool]:
    """How many of the question's windows count, and whether no value was changed in these.

    ``windows`` are those that a document has at one distance from their ``place`` in the question.
    """
    unchanged = {}
    for named in (False, True):  # words that open sentences only have a say where they are taken for names
        became = defaultdict(set)
        for w in windows:
            if w["named"] <= named:
                for asked, found in zip(w["values"], w["slots"]):
                    became[asked].add(found)
        unchanged |= {w["place"]: w["values"] == w["slots"] for w in windows if w["named"] <= named and all(a == b or len(became[a]) == 1 for a, b in zip(w["values"], w["slots"]))}
    return len(unchanged), all(unchanged.values())


def find_leaks(docs: DataFrame, benchmark: DataFrame, id: str = "doc_id", item: str = "item_id", column: str = "text", width: int = 8, least: int = 6) -> DataFrame:
    """``doc_id``, ``item_id``, ``n_windows`` and ``verbatim`` for each document that holds a benchmark question.

    A question is found if ``least`` windows of ``width`` words (13 words in a row), or all of a shorter
    one's, stand in the document at the same distance from their places in the question and their slots
    are filled consistently; ``verbatim`` says that no value in these windows was changed. Case and punctuation around
    words don't matter. A question shorter than ``width`` words is one window. NULL texts and rows
    without an id never match. Repeated rows count once. Very long texts are searched whole.
    """
    rows = lambda table, key: table.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), F.col(column).cast("string").alias("text"))
    questions = rows(benchmark, item)

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in exchange.parts(batches, "text"):
            yield pa.record_batch([pa.array(np.diff(templates(batch.column("text"))[4]))], names=["n"])

    short = sorted(r["n"] for r in questions.select("text").mapInArrow(lengths, "n long").where(F.col("n").between(1, width - 1)).distinct().collect())
    asked = windows(questions, width, short, whole=True).select("key", F.col("named").alias("asked_named"), F.col("id").alias("item_id"), F.col("at").alias("place"), F.col("slots").alias("values"))
    sizes = asked.groupBy("item_id").agg(F.count_distinct("place").alias("size"))
    matches = windows(rows(docs, id), width, short).join(asked, "key").withColumn("named", F.col("named") | F.col("asked_named"))
    window = F.struct("place", "named", "values", "slots")
    copies = matches.groupBy(F.col("id").alias("doc_id"), "item_id", (F.col("at") - F.col("place")).alias("shift")).agg(F.collect_set(window).alias("windows"))
    needed = F.least(F.lit(least), "size").alias("needed")
    copies = copies.join(sizes, "item_id").select("doc_id", "item_id", needed, "windows").where(F.size("windows") >= F.col("needed"))

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [consistent(x) for x in batch.column("windows").to_pylist()]
            columns = [pa.array([n for n, _ in counts], pa.int64()), pa.array([same for _, same in counts], pa.bool_())]
            yield pa.record_batch([*batch.columns[:3], *columns], names=["doc_id", "item_id", "needed", "n_windows", "verbatim"])

    found = copies.mapInArrow(judged, "doc_id long, item_id long, needed long, n_windows long, verbatim boolean").where("n_windows >= needed")
    return found.groupBy("doc_id", "item_id").agg(F.max("n_windows").alias("n_windows"), F.max("verbatim").alias("verbatim"))
