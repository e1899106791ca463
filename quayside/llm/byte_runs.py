"""Remove runs of bytes that an earlier document already has, found with suffix arrays.

One suffix array of a whole corpus fits nowhere, so it is built in shards that together
see every repeated string. In each run of ``length`` bytes the short string with the
smallest hash is its anchor, the same one wherever the run occurs. Only text around
anchors that several documents have is sent on, by anchor, so all copies of a run meet in
one shard. There neighbours in the suffix array with a common prefix of ``length`` bytes
are the same run, and its first owner is known exactly.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quayside.llm import exchange, text
from quayside.llm.suffix_array import suffix_array

ANCHOR = 20
#: Blocks of documents for each range of anchors. A block sends a row to each range, so ranges are kept few.
BLOCKS_A_RANGE = 4
#: Ranges for small corpora, so that all cores have work.
RANGES = 64
#: Text bytes in a suffix array, which needs some hundred times as much; more only if one anchor has more.
SHARD = 1 << 20
#: Anchors whose runs are looked at together.
PIECE = 1 << 14
NO_ID = exchange.NO_ID


def sliding(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """The least or greatest of ``width`` values from each position; the last ones see fewer."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = np.append(best(values[:-step], values[step:]), values[-step:]) if step < len(values) else best.accumulate(values[::-1])[::-1]
        reach += step
    return values


def anchors(data: np.ndarray, offsets: np.ndarray, length: int, piece: int = 1 << 19) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the strings of ``ANCHOR`` bytes that are the smallest in some run."""
    width, places, keys = length - ANCHOR + 1, [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    at = 0
    while at < len(offsets) - 1:  # whole documents, about a piece at a time
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + piece)))
        end = min(end, len(offsets) - 1)
        own = data[offsets[at] : offsets[end]]
        if len(own) >= length:
            starts = np.arange(len(own) - ANCHOR + 1)
            hashes = text.span_hashes(own, starts, starts + ANCHOR)
            runs = np.zeros(len(hashes), np.uint64)
            whole = text.window_starts(offsets[at : end + 1] - offsets[at], length)
            runs[whole] = sliding(hashes, width, np.minimum)[whole]
            # An anchor equals the smallest hash of a run that starts up to width - 1 bytes before it.
            before = sliding(runs[::-1], width, np.maximum)[::-1]
            chosen = np.flatnonzero((before == hashes) & (before > 0))
            places.append(chosen + offsets[at])
            keys.append(text.mixed(hashes[chosen]))  # smallest hashes are small ones; mixed they fill all ranges alike
        at = end
    return np.concatenate(places), np.concatenate(keys)


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each start, ``sizes`` of them, one after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


def first_owners(data: np.ndarray, sizes: np.ndarray, owners: np.ndarray, length: int) -> np.ndarray:
    """For every run of ``length`` bytes in texts that lie one after the other, the smallest owner of an equal one."""
    starts = np.cumsum(sizes) - sizes
    symbols = np.ones(len(data) + len(sizes) + 1, np.int16)  # 1 between texts, 0 at the end
    symbols[-1] = 0
    moved = starts + np.arange(len(sizes))
    places = ranges(moved, sizes)
    symbols[places] = data.astype(np.int16) + 2
    runs = ranges(moved, np.maximum(sizes - length + 1, 0))
    number = np.full(len(symbols), -1)
    number[runs] = np.arange(len(runs))
    order = suffix_array(symbols)
    order = order[number[order] >= 0]
    # Common prefixes, eight bytes at a time, permuted to the order of the text.
    padded = np.zeros(len(symbols) + 8, np.uint8)
    padded[places] = data
    eight = np.ndarray(len(symbols), np.uint64, padded, strides=(1,)).copy()
    same = np.arange(1, len(order))
    for at in [*range(0, length - 7, 8), length - 8]:
        same = same[eight[order[same] + at] == eight[order[same - 1] + at]]
    groups = np.delete(np.arange(len(order)), same)
    owner = np.repeat(owners, np.maximum(sizes - length + 1, 0))
    result = np.empty(len(runs), np.int64)
    if len(order):
        least = np.minimum.reduceat(owner[number[order]], groups)
        result[number[order]] = np.repeat(least, np.diff(np.append(groups, len(order))))
    return result


def owners_of_runs(data: np.ndarray, sizes: np.ndarray, owners: np.ndarray, length: int) -> np.ndarray:
    """``first_owners``, with equal texts sorted once, for their smallest owner."""
    starts = np.cumsum(sizes) - sizes
    _, example, kind = np.unique(text.local_hashes(data, starts, starts + sizes), return_index=True, return_inverse=True)
    least = np.full(len(example), NO_ID)
    np.minimum.at(least, kind, owners)
    own = first_owners(data[ranges(starts[example], sizes[example])], sizes[example], least, length)
    runs = np.maximum(sizes[example] - length + 1, 0)
    return own[ranges((np.cumsum(runs) - runs)[kind], runs[kind])]


def shards(keys: np.ndarray, sizes: np.ndarray, limit: int = SHARD) -> list[np.ndarray]:
    """Positions of texts in shards of about ``limit`` bytes; texts with the same key stay together."""
    order = np.argsort(keys, kind="stable")
    keys, ends = keys[order], np.cumsum(sizes[order])
    full = np.searchsorted(ends, np.arange(limit, ends[-1] if len(ends) else 0, limit))
    return np.split(order, np.unique(np.searchsorted(keys, keys[full])))


def remove_repeated_bytes(docs: DataFrame, id: str = "doc_id", column: str = "text", length: int = 50, block_bytes: int = exchange.BLOCK_BYTES // 4) -> DataFrame:
    """Per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256`` and ``kept`` (the bytes left).

    A byte of the UTF-8 text goes if a string of ``length`` bytes over it also starts in a document
    with a smaller id; strings are judged on the input. ``n_spans`` counts the runs removed. NULL texts
    count as empty; rows that share an id don't take from each other; a row without an id counts as
    the last one. Other columns are ignored.
    """
    if length < 2 * ANCHOR:
        raise ValueError(f"length must be at least {2 * ANCHOR} bytes")
    blocks, count = exchange.in_blocks(docs, id, column, block_bytes)
    buckets = max(math.ceil(count / BLOCKS_A_RANGE), min(count, RANGES))

    def read(table: pa.Table) -> tuple[np.ndarray, ...]:
        data, offsets = text.flat(table["text"])
        ids = table["doc_id"].combine_chunks().fill_null(NO_ID).to_numpy(zero_copy_only=False)
        places, keys = anchors(data, offsets, length)
        return data, offsets, ids, places, keys, np.searchsorted(offsets, places, side="right") - 1

    def surroundings(table: pa.Table, got: pa.Table) -> tuple[np.ndarray, ...]:
        """The text around each shared anchor, and which of the distinct texts, sorted by anchor, it is."""
        data, offsets, ids, places, keys, doc = read(table)
        shared = exchange.answered(got, 0, bool)[0][np.unique(keys, return_inverse=True)[1]]
        places, keys, doc = places[shared], keys[shared], doc[shared]
        starts = np.maximum(offsets[doc], places + ANCHOR - length)
        ends = np.minimum(offsets[doc + 1], places + length)
        parts = text.local_hashes(data, starts, ends)
        order = np.lexsort((parts, keys))
        new = np.append(True, (np.diff(keys[order]) != 0) | (np.diff(parts[order]) != 0))[: len(order)]
        kind = np.empty(len(order), np.int64)
        kind[order] = np.cumsum(new) - 1
        least = np.full(int(new.sum()), NO_ID)
        np.minimum.at(least, kind, ids[doc])
        return data, offsets, ids, doc, keys[order[new]], starts, ends, kind, order[new], least

    def ask_anchors(block: int, table: pa.Table, got: None) -> pa.Table:
        _, _, ids, _, keys, doc = read(table)
        return exchange.questions(0, block, buckets, *exchange.first_holders(keys, ids[doc]))

    def ask_runs(block: int, table: pa.Table, got: pa.Table) -> pa.Table:
        data, _, _, _, keys, starts, ends, _, example, least = surroundings(table, got)
        sizes = (ends - starts)[example]
        asked = exchange.questions(1, block, buckets, keys, sizes.astype(np.int32), least)
        rows = np.cumsum([0, *asked["size"].to_pylist()])
        sent = [exchange.packed(data[ranges(starts[example[a:b]], sizes[a:b])]) for a, b in zip(rows, rows[1:])]
        return asked.set_column(asked.column_names.index("e"), "e", pa.array(sent, pa.binary()))

    def answer_runs(asked: pa.Table) -> pa.Table:
        keys, sizes, owners = exchange.merged(asked, np.int32, np.int64)
        sizes = sizes.astype(np.int64)
        rows = np.cumsum([0, *asked["size"].to_pylist()])
        lengths = np.diff(np.cumsum(np.append(0, sizes))[rows])
        data = np.concatenate([exchange.unpacked(x, n, np.uint8) for x, n in zip(asked["e"].to_pylist(), lengths.tolist())])
        starts, runs = np.cumsum(sizes) - sizes, np.maximum(sizes - length + 1, 0)
        before, said = np.cumsum(runs) - runs, np.empty(runs.sum(), np.int64)
        for some in shards(keys, sizes):
            own, of = data[ranges(starts[some], sizes[some])], sizes[some]
            said[ranges(before[some], runs[some])] = owners_of_runs(own, of, owners[some], length)
        cuts = np.append(0, np.cumsum(runs))[rows]
        return exchange.answers(asked.set_column(asked.column_names.index("size"), "size", pa.array(np.diff(cuts))), said, steady="a")

    def cut(block: int, table: pa.Table, got: pa.Table) -> pa.Table:
        data, offsets, ids, doc, _, starts, ends, kind, example, _ = surroundings(table, got)
        first = exchange.answered(got, 1, np.int64, steady="a")[0]
        runs = np.maximum((ends - starts)[example] - length + 1, 0)
        before, taken = np.cumsum(runs) - runs, np.zeros(len(data), bool)
        for at in range(0, len(kind), PIECE):
            some = slice(at, at + PIECE)
            own = runs[kind[some]]
            least = first[ranges(before[kind[some]], own)]
            taken[ranges(starts[some], own)[least < np.repeat(ids[doc[some]], own)]] = True
        gone = text.covered(np.flatnonzero(taken), length, len(data))
        opens = gone & ~np.append(False, gone[:-1])[: len(gone)]
        opens[offsets[:-1][offsets[:-1] < len(data)]] = gone[offsets[:-1][offsets[:-1] < len(data)]]
        sums = lambda mask: np.diff(np.append(0, np.cumsum(mask))[offsets])
        left, cuts = data[~gone].tobytes(), np.append(0, np.cumsum(~gone))[offsets].tolist()
        kept = [left[a:b] for a, b in zip(cuts, cuts[1:])]
        return pa.table({
            "doc_id": table["doc_id"], "n_bytes": np.diff(offsets), "n_removed": sums(gone), "n_spans": sums(opens),
            "kept_sha256": [hashlib.sha256(x).hexdigest() for x in kept], "kept": pa.array(kept, pa.binary()),
        })

    shared = exchange.ask(blocks, None, ask_anchors, exchange.held_by_several)
    owners = exchange.ask(blocks, shared, ask_runs, answer_runs)
    return exchange.tell(blocks, shared.unionAll(owners), cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
