"""Name the language of texts with error-correcting output codes.

Every language has a codeword of bits in which any two languages differ often. One binary
classifier per bit learns, from short runs of letters, which half of the languages a text is
written in. A text gets the language whose codeword its classifiers' answers fit best: a
wrong answer costs more the surer it was, and more where the classifier has proved reliable
for that language. Since codewords differ in many bits, a few wrong answers do no harm.

Learning takes two passes over all labelled texts. Tasks add up counts of hashed letter runs,
so what reaches the driver is bounded by the numbers of languages and hashes, not by the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm import exchange, text

#: Lengths of the letter runs in bytes, and how many different hashes they get.
RUNS = (2, 3, 4)
HASHES = 1 << 15
#: Bytes looked at together, so that memory doesn't grow with the longest text.
PIECE = 1 << 18
#: ASCII characters other than letters separate words; bytes of other characters stay.
LETTERS = np.where((np.arange(256) >= 128) | np.isin(np.arange(256) | 32, range(97, 123)), text.LOWER, np.uint8(32))
#: Answers are whole numbers, so that a text gets the same one however its batch was cut.
UNIT = 1024
UNKNOWN = "und"


class Classifier(NamedTuple):
    languages: list[str]
    codewords: np.ndarray
    """1 or -1 by language and bit."""
    weights: np.ndarray
    """By bit and hash, how much a run of letters speaks for 1."""
    trust: np.ndarray
    """By language and bit; each language's sum to 1."""


def codewords(count: int, most_bits: int = 128) -> np.ndarray:
    """Rows of a Hadamard matrix: any two differ in half of the columns, or nearly so if only ``most_bits`` are taken."""
    size = 1 << max(1, (2 * count - 1).bit_length())
    columns = np.arange(1, size)
    if size > most_bits:
        columns = np.random.default_rng(0).permutation(columns)[:most_bits]
    both = np.arange(1, count + 1)[:, None] & columns
    bits = np.where(np.bitwise_count(both) % 2 == 1, 1, -1)
    return bits[:, (bits != bits[:1]).any(0)]


def runs(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The text number and the hash of every run of letters, piece by piece; runs that leave their text have hash ``HASHES``."""
    data = LETTERS[data]
    gap = data == 32
    keep = ~(gap & np.append(False, gap[:-1])[: len(gap)])  # one space is enough
    offsets = np.r_[0, np.cumsum(keep)][offsets]
    data = np.append(data[keep], np.zeros(max(RUNS), np.uint8))
    for at in range(0, int(offsets[-1]), PIECE):
        cuts = np.clip(offsets, at, at + PIECE)
        owner = np.repeat(np.arange(len(offsets) - 1), np.diff(cuts))
        piece, run = data[at : at + len(owner) + max(RUNS)].astype(np.uint32), np.zeros(len(owner), np.uint32)
        ends = offsets[1:] - at
        inside = np.ones(len(owner), bool)
        for length in range(1, max(RUNS) + 1):
            run = run * np.uint32(0x01000193) ^ piece[length - 1 : length - 1 + len(owner)] * np.uint32(0x9E3779B1)
            if length > 1:
                leaving = ends - length + 1
                inside[leaving[(leaving >= 0) & (leaving < len(owner))]] = False
            if length in RUNS:
                mixed = (run ^ run >> np.uint32(15)) * np.uint32(0x85EBCA6B)
                yield owner, np.where(inside, mixed >> np.uint32(32 - HASHES.bit_length() + 1), HASHES)


def answers(column: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Per text and bit, the mean weight of its runs of letters."""
    data, offsets = text.flat(column)
    sums, count = np.zeros((len(weights), len(column))), np.zeros(len(column))
    for owner, hashes in runs(data, offsets):
        count += np.bincount(owner, hashes < HASHES, len(column))
        for bit, weight in enumerate(weights):
            sums[bit] += np.bincount(owner, weight[hashes], len(column))
    return (sums / np.maximum(count, 1) / UNIT).T


def learn(docs: DataFrame, column: str = "text", language: str = "lang", most_languages: int = 1000) -> Classifier:
    """A classifier from all texts that have a language.

    If there are more than ``most_languages`` different values, only the most frequent ones are
    learned, the first by name where that is a tie. Texts that are NULL or empty teach nothing, repeated rows count
    each time, and without any labelled text no language is known.
    """
    rows = docs.select(F.col(language).cast("string").alias("language"), F.lower(F.col(column).cast("string")).alias("text")).where("language IS NOT NULL AND text IS NOT NULL")
    named = rows.groupBy("language").count().orderBy(F.desc("count"), "language").limit(most_languages)
    names = sorted(r["language"] for r in named.collect())
    place = {name: i for i, name in enumerate(names)}
    codes = codewords(len(names)) if names else np.zeros((0, 0), np.int64)
    if len(names) < 2:
        return Classifier(names, codes, np.zeros((0, HASHES + 1)), np.ones(codes.shape))

    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, pa.Array]]:
        for batch in exchange.parts(batches, "text"):
            of = np.array([place.get(x, -1) for x in batch.column("language").to_pylist()], np.int64)
            yield of[of >= 0], batch.column("text").filter(pa.array(of >= 0))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(names) * (HASHES + 1), np.int64)
        for of, texts in known(batches):
            for owner, hashes in runs(*text.flat(texts)):
                counts += np.bincount(of[owner] * (HASHES + 1) + hashes, minlength=len(counts))
        some = np.flatnonzero(counts)
        yield pa.record_batch({"place": some, "n": counts[some]})

    counts = np.zeros(len(names) * (HASHES + 1))
    for r in rows.mapInArrow(counted, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toLocalIterator():
        counts[r["place"]] = r["n"]
    counts = counts.reshape(len(names), -1)[:, :HASHES] + 0.5
    shares = counts / counts.sum(1, keepdims=True)
    half = [(codes == side).T @ shares / np.maximum((codes == side).sum(0), 1)[:, None] for side in (1, -1)]
    weights = np.append(np.rint(UNIT * np.log(half[0] / half[1])), np.zeros((codes.shape[1], 1)), 1)

    def tested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        right, size = np.zeros(codes.shape, np.int64), np.zeros(len(names), np.int64)
        for of, texts in known(batches):
            np.add.at(right, of, answers(texts, weights) * codes[of] > 0)
            size += np.bincount(of, minlength=len(names))
        language, bit = np.indices(codes.shape)
        yield pa.record_batch({"language": language.ravel(), "bit": bit.ravel(), "right": right.ravel(), "size": np.repeat(size, codes.shape[1])})

    trust = np.zeros(codes.shape)
    for r in rows.mapInArrow(tested, "language long, bit long, right long, size long").groupBy("language", "bit").agg(F.sum("right").alias("right"), F.sum("size").alias("size")).collect():
        trust[r["language"], r["bit"]] = (r["right"] + 1) / (r["size"] + 2)
    return Classifier(names, codes, weights, trust / trust.sum(1, keepdims=True))


def predict(docs: DataFrame, known: Classifier, column: str = "text", unsure: float = 0.1) -> DataFrame:
    """Every row of ``docs`` with the language of its text: ``lang_pred``, ``score``, ``ambiguous`` and ``row``.

    ``score`` is 0 if two codewords fit equally well and near 1 if only one does; below ``unsure`` the
    text is ``ambiguous``. ``lang_pred`` is ``und`` with score 0 for texts that are NULL or without a letter,
    and for all if no language was learned; equally near languages go by name. Whole texts are read, however
    long. ``row`` holds the other columns, so no name can clash.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c != column]
    content = F.col(column).cast("string")
    rows = docs.select(F.struct(F.lit(0).alias("_"), *others).alias("row"), F.lower(content).alias("text"), F.coalesce(content.rlike(r"\p{L}"), F.lit(False)).alias("written"))
    spread = known.codewords, known.trust

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in exchange.parts(batches, "text"):
            written = batch.column("written").to_numpy(zero_copy_only=False)
            said = answers(batch.column("text"), known.weights)
            costs = np.stack([np.logaddexp(0, -4 * said * code) @ trust for code, trust in zip(*spread)] + [np.full(len(said), np.inf)], 1)
            order = np.argsort(costs, 1, kind="stable")
            least, second = np.take_along_axis(costs, order[:, :2], 1).T if costs.shape[1] > 1 else np.ones((2, len(said)))
            score = np.where(written, 1 - least / second, 0.0)
            names = pa.array([*known.languages, UNKNOWN]).take(pa.array(np.where(written, order[:, 0], len(known.languages))))
            yield pa.record_batch({"lang_pred": names, "score": score, "ambiguous": score < unsure, "row": batch.column("row")})

    found = rows.mapInArrow(task, rows.select(F.lit("").alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("ambiguous"), "row").schema)
    return found.withColumn("row", F.col("row").dropFields("_"))
