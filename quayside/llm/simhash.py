"""Group near copies by SimHash fingerprints that differ in few bits.

Two fingerprints that differ in at most ``max_bits`` bits meet halfway: some value lies
within half that distance of both. Every distinct fingerprint therefore stands for all
values within half the distance (its ball); fingerprints that share a value are linked.
For 4 bits a ball holds 2,081 values. To keep them out of the shuffle, fingerprints are
sent to each cell of values that their ball touches, a cell being all values with the
same leading bits, and list their values there.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.components import connected
from quayside.session import shared_root

#: Distinct fingerprints that a cell has on average.
CELL_FINGERPRINTS = 1000
#: Values that a task lists at a time; a fuller cell is worked through in slices.
VALUES_AT_A_TIME = 8_000_000


def fingerprint(text: bytes | None, shingle: int) -> int:
    """64-bit SimHash over word shingles, A-Z as a-z; a text without words gets 0, a short one is one shingle."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.r_[0, ends[:-1] + 1][: max(1, len(words) - shingle + 1)].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, ends[min(shingle, len(words)) - 1 :].tolist())], np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * bits > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, id: str, column: str, shingle: int) -> DataFrame:
    """``doc_id`` and ``bits`` (the fingerprint as a signed number) of every document."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [fingerprint(x.as_buffer().to_pybytes() if x.is_valid else None, shingle) for x in batch.column("text").cast(pa.binary())]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "bits": pa.array(bits, pa.int64())})

    chosen = docs.select(F.col(id).cast("long").alias("doc_id"), F.col(column).cast("string").alias("text"))
    return chosen.mapInArrow(hashed, "doc_id long, bits long")


def ball(prints: np.ndarray, cell: int, lead: int, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """The values in ``cell`` within ``radius`` bits of each fingerprint, as (lower bits, fingerprint's number, distance)."""
    width = 64 - lead
    spent = np.bitwise_count((prints >> np.uint64(width)) ^ np.uint64(cell))
    low = prints & np.uint64((1 << width) - 1)
    masks = {0: [0]}
    for distance in range(1, radius + 1):
        masks[distance] = [m | 1 << i for m in masks[distance - 1] for i in range(m.bit_length(), width)]
    for leading in range(radius + 1):
        own = np.flatnonzero(spent == leading)
        for distance in range(radius + 1 - leading):
            flips = np.array(masks[distance], np.uint64)
            for part in np.array_split(own, max(1, math.ceil(len(own) * len(flips) / VALUES_AT_A_TIME))):
                yield (low[part][:, None] ^ flips).ravel(), np.repeat(part, len(flips)), leading + distance


def links_in_cell(prints: np.ndarray, cell: int, lead: int, max_bits: int) -> np.ndarray:
    """For each fingerprint the number of another that it is linked with in this cell, directly or not, or its own."""
    radius = (max_bits + 1) // 2
    roots = np.arange(len(prints))
    slices = max(1, math.ceil(sum(len(v) for v, _, _ in ball(prints, cell, lead, radius)) / VALUES_AT_A_TIME)) if len(prints) > CELL_FINGERPRINTS else 1
    for number in range(slices):
        listed = []
        for values, owners, distance in ball(prints, cell, lead, radius):
            if slices > 1:
                mine = (values * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)) % np.uint64(slices) == number
                values, owners = values[mine], owners[mine]
            listed.append((values << np.uint64(2) | np.uint64(distance), owners))
        keys, owners = (np.concatenate(x) for x in zip(*listed))
        order = np.argsort(keys)
        keys, owners = keys[order], owners[order]
        # The nearest fingerprint to a value links with all others there that are near enough.
        first = np.flatnonzero(np.r_[True, keys[1:] >> np.uint64(2) != keys[:-1] >> np.uint64(2)])
        nearest = np.repeat(first, np.diff(np.r_[first, len(keys)]))
        near = ((keys & np.uint64(3)) + (keys[nearest] & np.uint64(3)) <= max_bits) & (owners != owners[nearest])
        pairs = np.unique(owners[near] * len(prints) + owners[nearest][near])
        roots = joined(roots, *np.divmod(pairs, len(prints)))
    return roots


def joined(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``roots`` after linking each ``a`` with its ``b``."""
    while True:
        low = np.minimum(roots[a], roots[b])
        before = roots.copy()
        for side in (a, b):
            np.minimum.at(roots, before[side], low)
        while (further := roots[roots]).tobytes() != roots.tobytes():
            roots = further
        if (roots[a] == roots[b]).all():
            return roots


def near_copies(docs: DataFrame, id: str = "doc_id", column: str = "text", shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """Per document: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents are linked when their fingerprints differ in ``max_bits`` (2 to 5) bits or fewer;
    ``component_id`` is the smallest id that can be reached over links, NULL if no document there
    has one. Texts that are NULL or have no word get fingerprint zero and are linked like
    others. Repeated rows are kept. Other columns are ignored.
    """
    if not 2 <= max_bits <= 5:
        raise ValueError("max_bits must be from 2 to 5")
    shared_root(docs.sparkSession)
    found = fingerprints(docs, id, column, shingle).checkpoint()
    prints = found.groupBy("bits").agg(F.min("doc_id").alias("first")).checkpoint()
    lead = max(2, math.ceil(math.log2(max(1, prints.count()) / CELL_FINGERPRINTS)))
    radius = (max_bits + 1) // 2
    flips = [sum(1 << i for i in chosen) for n in range(radius + 1) for chosen in combinations(range(lead), n)]

    def linked(cell: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        bits = table["bits"].to_numpy()
        roots = links_in_cell(bits.view(np.uint64), cell[0].as_py(), lead, max_bits)
        moved = roots != np.arange(len(roots))
        return pa.table({"a": bits[moved], "b": bits[roots[moved]]})

    cells = prints.select("bits", F.explode(F.lit(flips)).alias("flip")).select("bits", F.shiftrightunsigned("bits", 64 - lead).bitwiseXOR(F.col("flip")).alias("cell"))
    groups = connected(cells.groupBy("cell").applyInArrow(linked, "a long, b long"))
    rooted = prints.join(groups.withColumnRenamed("node", "bits"), "bits", "left").withColumn("root", F.coalesce("root", "bits"))
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    components = rooted.join(least, "root").select("bits", "component_id")
    return found.join(components, "bits").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
