"""Compress vectors to one byte per part, with codebooks learned and searched in whole numbers.

Vectors become integers and are cut into equal consecutive parts. Each part position has a
codebook of up to 256 entries; a vector's code names the nearest entry of each part. To find
it, parts and entries go through an integer Walsh-Hadamard transform, zero-padded to a power
of two. The transform multiplies every squared distance by its length, so sums of squared
differences stay exact and comparable. Coefficients are compared from the slowest changing to
the fastest, and an entry is dropped as soon as its sum reaches the best known distance.

Each round of learning is one pass over the vectors. A task adds up its vectors by entry, so
only sums travel, and the driver holds just the codebooks: ``entries`` vectors in all.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Vectors compared at a time, so that one table of partial distances fits a CPU's cache.
ROWS = 2048
#: Coefficients after which entries are dropped; the last step takes all that are left.
STEPS = (2, 4, 8, 16)


def whole(values: np.ndarray, scale: int, width: int) -> np.ndarray:
    """``floor(scale * x)``, held to what keeps squared distances between parts of ``width`` components within 64 bits."""
    limit = 1 << 29 - width.bit_length()
    return np.clip(np.floor(values.astype(np.float64) * scale), -limit, limit).astype(np.int64)


def transformed(parts: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard coefficients of each row, one row per coefficient, by rising number of sign changes."""
    size = 1 << max(0, parts.shape[1] - 1).bit_length()

    def spread(rows: np.ndarray) -> np.ndarray:
        step = 1
        while step < size:
            pairs = rows.reshape(len(rows), -1, 2, step)
            rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(rows), size)
            step *= 2
        return rows

    changes = np.count_nonzero(np.diff(spread(np.eye(size, dtype=np.int64)), axis=0), axis=0)
    padded = np.zeros((len(parts), size), np.int64)
    padded[:, : parts.shape[1]] = parts
    return np.ascontiguousarray(spread(padded)[:, np.argsort(changes)].T)


def nearest(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The entry of ``book`` nearest to each row, the first of equally near ones, and the squared distance."""
    entries, size = transformed(book), 1 << max(0, parts.shape[1] - 1).bit_length()
    chosen, distance = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
    cuts = [0, *(x for x in STEPS if x < size), size]
    for at in range(0, len(parts), ROWS):
        rows = transformed(parts[at : at + ROWS])
        each = np.arange(rows.shape[1])
        first = sum((entries[c][:, None] - rows[c]) ** 2 for c in range(cuts[1]))
        guess = first.argmin(0)
        # One more than a distance that is reached: the first entry at the least distance is then found below.
        best, found = ((rows - entries[:, guess]) ** 2).sum(0) + 1, guess
        for entry, so_far in enumerate(first):
            left = each[so_far < best]
            so_far = so_far[left]
            for a, b in zip(cuts[1:], cuts[2:]):
                if not len(left):
                    break
                so_far = so_far + ((rows[a:b, left] - entries[a:b, entry, None]) ** 2).sum(0)
                near = so_far < best[left]
                left, so_far = left[near], so_far[near]
            best[left], found[left] = so_far, entry
        chosen[at : at + ROWS], distance[at : at + ROWS] = found, best // size
    return chosen, distance


def usable(vectors: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector is there and holds only finite numbers."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where(F.col(vector).isNotNull() & ~bad)


class Codebooks:
    """Codebooks by part; ``books[part][entry]`` are integers."""

    def __init__(self, books: np.ndarray, scale: int) -> None:
        self.books, self.scale = books, scale

    def parts(self, column: pa.Array) -> Iterator[np.ndarray]:
        """For each part position, that part of every vector; short vectors end in zeros."""
        lengths = np.diff(column.offsets.to_numpy())
        rows = np.zeros((len(column), len(self.books) * self.books.shape[2]), np.int64)
        values = whole(column.flatten().to_numpy(), self.scale, self.books.shape[2])
        rows[np.repeat(np.arange(len(column)), lengths), np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = values
        return iter(np.split(rows, len(self.books), axis=1))


def learn(vectors: DataFrame, id: str = "vec_id", vector: str = "embedding", parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024) -> Codebooks | None:
    """Codebooks of ``vectors``; None if no vector is usable.

    They start as the parts of the usable vectors with the smallest ids (the smaller vector first where
    an id repeats). Each of ``rounds`` rounds moves every entry to the componentwise floor of the mean of
    the parts nearest to it; entries without any stay. Vectors with a missing, NaN or infinite component
    are left out, and shorter ones count as if they ended in zeros, as do all if their length isn't a
    multiple of ``parts``. Components too large for exact distances in 64 bits (beyond 16,384 with 16 in a
    part) count as that bound.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code has one byte per part, so a codebook has 1 to 256 entries")
    rows = usable(vectors.select(F.col(id).alias("id"), F.col(vector).cast("array<double>").alias("vector")), "vector")
    first = rows.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).collect()
    if not first:
        return None
    width = max(1, -(-rows.agg(F.max(F.size("vector"))).first()[0] // parts))
    start = Codebooks(np.zeros((parts, len(first), width), np.int64), scale)
    known = Codebooks(np.stack(list(start.parts(pa.array([r["vector"] for r in first], pa.list_(pa.float64()))))), scale)
    for _ in range(rounds):
        sums = rows.select("vector").mapInArrow(summed(known), "part int, entry int, size long, sums array<long>")
        total = sums.groupBy("part", "entry").agg(F.sum("size").alias("size"), F.array(*(F.sum(F.col("sums")[i]) for i in range(width))).alias("sums"))
        books = known.books.copy()
        for r in total.collect():
            books[r["part"], r["entry"]] = np.array(r["sums"]) // r["size"]
        known = Codebooks(books, scale)
    return known


def summed(known: Codebooks) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes, sums = np.zeros(known.books.shape[:2], np.int64), np.zeros_like(known.books)
        for batch in batches:
            for part, rows in enumerate(known.parts(batch.column(0))):
                chosen, _ = nearest(rows, known.books[part])
                np.add.at(sums[part], chosen, rows)
                sizes[part] += np.bincount(chosen, minlength=sizes.shape[1])
        part, entry = np.nonzero(sizes)
        if len(part):
            yield pa.record_batch({"part": part.astype(np.int32), "entry": entry.astype(np.int32), "size": sizes[part, entry], "sums": pa.array(list(sums[part, entry]), pa.list_(pa.int64()))})

    return task


def encode(vectors: DataFrame, known: Codebooks, vector: str = "embedding") -> DataFrame:
    """The usable rows of ``vectors``: ``code`` (binary, a byte per part), ``error`` and ``row``.

    ``error`` is the squared distance between the vector's integers and the named entries. The column
    ``vector`` itself is left out; all others are fields of ``row``, so no name can clash. Vectors longer
    than those that the codebooks were learned from are left out too.
    """
    others = [F.col(f"`{c}`") for c in vectors.columns if c != vector]
    rows = usable(vectors.select(F.struct(*others).alias("row"), F.col(vector).cast("array<double>").alias("vector")), "vector")
    rows = rows.where(F.size("vector") <= known.books.shape[0] * known.books.shape[2])

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [nearest(rows, book) for rows, book in zip(known.parts(batch.column("vector")), known.books)]
            codes = np.stack([x for x, _ in found], 1).astype(np.uint8)
            code = pa.Array.from_buffers(pa.binary(codes.shape[1]), len(codes), [None, pa.py_buffer(np.ascontiguousarray(codes))])
            yield pa.record_batch({"code": code.cast(pa.binary()), "error": sum(x for _, x in found), "row": batch.column("row")})

    return rows.mapInArrow(task, rows.select(F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error"), "row").schema)
