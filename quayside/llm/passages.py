"""Remove passages that an earlier document already has, word for word.

A passage is a run of at least ``length`` words. To find repeated ones without hashing
every window, anchors are taken only at positions that lie in a difference cover: a set
of residues modulo a period in which every difference occurs. However two copies of a
passage are shifted against each other, some position near their start is in the cover
in both, so both emit the same anchor. Around the anchors that more than one document
has, the match is extended to whole windows, which settle what is removed.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quayside.llm import exchange, text

#: Residues modulo 31 among which every difference modulo 31 occurs exactly once.
PERIOD, COVER = 31, (1, 5, 11, 24, 25, 27)
NO_ID = exchange.NO_ID


def remove_repeated_passages(docs: DataFrame, id: str = "doc_id", column: str = "text", length: int = 50, block_bytes: int = exchange.BLOCK_BYTES // 2) -> DataFrame:
    """Per document: ``doc_id``, ``n_words``, ``n_removed``, ``kept_sha256`` and ``kept_text``.

    A word goes if a window of ``length`` words over it also starts in a document with a
    smaller id. Windows are judged on the input, not on what is left. ``kept_text`` is the
    remaining words joined by one space. NULL texts count as empty; rows that share an id
    don't take from each other; a row without an id counts as the last one. Other columns
    are ignored.
    """
    if length < PERIOD:
        raise ValueError(f"length must be at least {PERIOD} words")
    blocks, count = exchange.in_blocks(docs, id, column, block_bytes)
    anchor = length - PERIOD + 1

    def hashed(table: pa.Table) -> tuple:
        data, offsets = text.flat(table["text"])
        found = text.words(data, offsets)
        ids = table["doc_id"].combine_chunks().fill_null(NO_ID).to_numpy(zero_copy_only=False)
        return data, offsets, found, text.word_hashes(data, found), np.repeat(ids, np.diff(found.offsets))

    def anchors(codes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of the windows at cover positions; positions count from the document's start."""
        position = np.arange(len(codes)) - np.repeat(offsets[:-1], np.diff(offsets))
        starts = text.window_starts(offsets, anchor)
        starts = starts[np.isin(np.arange(PERIOD), COVER)[position[starts] % PERIOD]]
        return starts, text.span_hashes(codes, starts, starts + anchor)

    def candidates(codes: np.ndarray, offsets: np.ndarray, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whole windows that hold a shared anchor, with their hashes."""
        starts, keys = anchors(codes, offsets)
        starts = starts[shared[np.unique(keys, return_inverse=True)[1]]]
        # A whole window that starts up to PERIOD - 1 words before the anchor holds all of it.
        holds = text.covered(starts, PERIOD, len(codes) + PERIOD)[PERIOD - 1 :]
        whole = text.window_starts(offsets, length)
        whole = whole[holds[whole]]
        return whole, text.span_hashes(codes, whole, whole + length)

    def ask_anchors(block: int, table: pa.Table, got: None) -> pa.Table:
        _, _, found, codes, owner = hashed(table)
        starts, keys = anchors(codes, found.offsets)
        return exchange.questions(0, block, count, *exchange.first_holders(keys, owner[starts]))

    def ask_windows(block: int, table: pa.Table, got: pa.Table) -> pa.Table:
        _, _, found, codes, owner = hashed(table)
        starts, keys = candidates(codes, found.offsets, exchange.answered(got, 0, bool)[0])
        return exchange.questions(1, block, count, *exchange.first_holders(keys, owner[starts])[:2])

    def first_owners(asked: pa.Table) -> pa.Table:
        keys, low = exchange.merged(asked, np.int64)
        distinct, place = np.unique(keys, return_inverse=True)
        least = np.full(len(distinct), NO_ID)
        np.minimum.at(least, place, low)
        return exchange.answers(asked, least[place])

    def cut(block: int, table: pa.Table, got: pa.Table) -> pa.Table:
        data, offsets, found, codes, owner = hashed(table)
        shared, first = exchange.answered(got, 0, bool)[0], exchange.answered(got, 1, np.int64)[0]
        starts, keys = candidates(codes, found.offsets, shared)
        starts = starts[first[np.unique(keys, return_inverse=True)[1]] < owner[starts]]
        gone = text.covered(starts, length, len(codes))
        kept = text.joined_words(data, offsets, found, ~gone)
        removed = np.diff(np.r_[0, np.cumsum(gone)][found.offsets])
        return pa.table({
            "doc_id": table["doc_id"],
            "n_words": np.diff(found.offsets),
            "n_removed": removed,
            "kept_sha256": [hashlib.sha256(x).hexdigest() for x in kept],
            "kept_text": pa.array(kept, pa.binary()).cast(pa.string()),
        })

    shared = exchange.ask(blocks, None, ask_anchors, exchange.held_by_several)
    owners = exchange.ask(blocks, shared, ask_windows, first_owners)
    return exchange.tell(blocks, shared.unionAll(owners), cut, "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string")
