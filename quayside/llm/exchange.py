"""Ask the whole corpus about 64-bit keys, block of documents by block.

Word and byte windows are as many as the corpus has words or bytes: too many to shuffle
as rows. Documents are therefore grouped into blocks of bounded size. A block lists its
distinct keys (n-grams, windows, anchors) in order and sends them packed, one row for
each key range. The task that owns a range merges what all blocks sent and answers with
values in the order that it was asked, so that a block can match answers to its own keys
without the keys being sent back. A key that millions of documents share reaches its
range once per block, so no task grows with a frequent key.

Spark does the partitioning, shuffling and recovery; a lost task is simply run again,
since a block lists the same keys each time.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Text bytes in a block. A task holds a few arrays of eight times this size at most.
BLOCK_BYTES = 16 << 20
#: Packed rows carry up to five columns of numbers; what each one means is up to the caller.
PACKED = "step int, block int, bucket int, size long, a binary, b binary, c binary, d binary, e binary"
COLUMNS = "abcde"
#: Stands for a missing document id, which comes after all others.
NO_ID = np.iinfo(np.int64).max


def in_blocks(docs: DataFrame, id: str, text: str, block_bytes: int, **more: Column) -> tuple[DataFrame, int]:
    """``doc_id``, ``text``, ``more`` and the block number of every document, and the number of blocks."""
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    count = max(1, math.ceil(total / block_bytes))
    chosen = docs.select(F.col(id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"), *(c.alias(k) for k, c in more.items()))
    return chosen.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(count)).cast("int")), count


def packed(values: np.ndarray, steps: np.ufunc | None = None) -> bytes:
    """Numbers as compressed bytes, equal places together.

    ``steps`` says how each number is told from the one before: by ``np.add`` for sorted numbers,
    by ``np.bitwise_xor`` for those that often stay the same.
    """
    if steps is np.add:
        values = np.diff(values, prepend=values.dtype.type(0))
    elif steps:
        values = values ^ np.append(values.dtype.type(0), values[:-1])[: len(values)]
    places = np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T)
    return pa.compress(places, codec="zstd", asbytes=True)


def unpacked(data: bytes, count: int, dtype: type, steps: np.ufunc | None = None) -> np.ndarray:
    width = np.dtype(dtype).itemsize
    places = np.frombuffer(pa.decompress(data, count * width, codec="zstd"), np.uint8)
    values = np.ascontiguousarray(places.reshape(width, -1).T).view(dtype).ravel()
    return steps.accumulate(values, dtype=dtype) if steps else values


def questions(step: int, block: int, buckets: int, keys: np.ndarray, *values: np.ndarray, rising: str = "") -> pa.Table:
    """One packed row per key range. ``keys`` are sorted; ranges split the 64-bit space evenly.

    ``rising`` names the columns whose values are sorted wherever a key repeats; ``merged`` must name the same.
    """
    bounds = np.array([(i << 64) // buckets for i in range(1, buckets)], np.uint64)
    cuts = [0, *np.searchsorted(keys, bounds), len(keys)]
    rows = [(i, slice(a, b)) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    data = {"step": [step] * buckets, "block": [block] * buckets, "bucket": [i for i, _ in rows], "size": [s.stop - s.start for _, s in rows]}
    data["a"] = [packed(keys[s], np.add) for _, s in rows]
    for name, column in zip(COLUMNS[1:], values):
        data[name] = [packed(column[s], np.add if name in rising else None) for _, s in rows]
    return as_packed(data)


def as_packed(data: dict) -> pa.Table:
    size = len(data["block"])
    kinds = {"step": pa.int32(), "block": pa.int32(), "bucket": pa.int32(), "size": pa.int64()} | dict.fromkeys(COLUMNS, pa.binary())
    return pa.table({k: pa.array(data.get(k, [None] * size), kind) for k, kind in kinds.items()})


def merged(asked: pa.Table, *types: type, rising: str = "") -> tuple[np.ndarray, ...]:
    """The keys that all blocks sent to a range, one after the other, and the values with them."""
    columns = []
    for name, kind in zip(COLUMNS, (np.uint64, *types)):
        columns.append(np.concatenate([unpacked(x, n, kind, np.add if name in "a" + rising else None) for x, n in zip(asked[name].to_pylist(), asked["size"].to_pylist())]))
    return tuple(columns)


def answers(asked: pa.Table, *values: np.ndarray, steady: str = "") -> pa.Table:
    """``values`` lie in the order of ``merged``; each block gets its own part back.

    ``steady`` names the columns whose values often equal the one before.
    """
    cuts = np.cumsum([0, *asked["size"].to_pylist()])
    data = {k: asked[k].to_pylist() for k in ("step", "block", "bucket", "size")}
    for name, column in zip(COLUMNS, values):
        data[name] = [packed(column[a:b], np.bitwise_xor if name in steady else None) for a, b in zip(cuts, cuts[1:])]
    return as_packed(data)


def answered(got: pa.Table, step: int, *types: type, steady: str = "") -> tuple[np.ndarray, ...]:
    """A block's answers of one step, in the order of its sorted keys."""
    rows = sorted((r for r in got.to_pylist() if r["step"] == step), key=lambda r: r["bucket"])
    return tuple(np.concatenate([np.zeros(0, kind), *(unpacked(r[name], r["size"], kind, np.bitwise_xor if name in steady else None) for r in rows)]) for name, kind in zip(COLUMNS, types))


def order_of(*keys: np.ndarray) -> np.ndarray:
    """``np.lexsort`` of unsigned numbers (the last key counts most), several times faster on large arrays.

    Plain numbers sort much faster than places do. So numbers are sorted with their places in
    the low bits, from the last digit to the first; a digit takes the bits that places leave.
    """
    size = len(keys[0])
    low = max(1, size - 1).bit_length()
    order = None
    for key in keys:
        for digit in range(0, 8 * key.itemsize, 64 - low):
            values = (key if order is None else key[order]).astype(np.uint64)
            values >>= np.uint64(digit)
            values <<= np.uint64(low)
            values |= np.arange(size, dtype=np.uint64)
            values.sort()
            values &= np.uint64((1 << low) - 1)
            order = values.astype(np.int32) if order is None else order[values.view(np.int64)]
    return order


def first_holders(keys: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order, and the smallest and the largest id that hold each."""
    order = np.lexsort((owners, keys))
    keys, owners = keys[order], owners[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[starts], owners[starts], owners[np.append(starts[1:], len(keys))[: len(starts)] - 1]


def held_by_several(asked: pa.Table) -> pa.Table:
    """Answers whether documents with different ids hold a key, given its ``first_holders`` in each block."""
    keys, low, high = merged(asked, np.int64, np.int64)
    distinct, place = np.unique(keys, return_inverse=True)
    least, most = np.full(len(distinct), NO_ID), np.full(len(distinct), np.iinfo(np.int64).min)
    np.minimum.at(least, place, low)
    np.maximum.at(most, place, high)
    return answers(asked, (least < most)[place])


def ask(blocks: DataFrame, got: DataFrame | None, question: Callable[[int, pa.Table, pa.Table | None], pa.Table], answer: Callable[[pa.Table], pa.Table]) -> DataFrame:
    """Answers for every block to what ``question(block, documents, earlier answers)`` asks.

    They are already partitioned by block, so later steps read them together with other answers
    (``unionAll``) from the same shuffle instead of shuffling them once more for each step.
    """
    asked = tell(blocks, got, question, PACKED)
    return asked.groupBy("bucket").applyInArrow(answer, PACKED).repartition("block")


def tell(blocks: DataFrame, got: DataFrame | None, function: Callable[[int, pa.Table, pa.Table | None], pa.Table], schema: str) -> DataFrame:
    """``function(block, documents, answers)`` for each block."""
    if got is None:
        return blocks.groupBy("block").applyInArrow(lambda docs: function(docs["block"][0].as_py(), docs, None), schema)

    def together(docs: pa.Table, said: pa.Table) -> pa.Table:
        return function(docs["block"][0].as_py(), docs, said)

    return blocks.groupBy("block").cogroup(got.groupBy("block")).applyInArrow(together, schema)


def parts(batches: Iterator[pa.RecordBatch], column: str, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The batches again, cut so that each holds at most about ``limit`` bytes of ``column``, or one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
        start, held = 0, 0
        for i, size in enumerate(sizes):
            if held and held + size > limit:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += size
        if start < len(sizes):
            yield batch.slice(start)
