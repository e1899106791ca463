"""Score texts with a probabilistic suffix tree over words.

The tree predicts a word from the longest suffix of the words before it that is a state.
A context becomes a state only if its own next-word counts predict the training text
better than the shorter suffix does, judged with each occurrence left out in turn, so
that chance counts of common words don't pass. States smooth their counts with the
shorter suffix, down to single-word frequencies. A longer context is looked at only if
it occurred at least twice and the shorter suffix leaves the next word open.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from quayside.llm import exchange, text

#: Stands for the end of a document, which is predicted like a word.
END = np.uint64(0x5EED0FE4D0FD0C5)
#: Contexts are told apart by 48 bits, which keeps the shuffle small.
CONTEXT = np.uint64(0xFFFFFFFFFFFF0000)
#: For the test, the shorter suffix's log10 probabilities are sent in steps of a sixteenth.
STEP = 16
SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def score_texts(
    docs: DataFrame,
    held_out: Column,
    id: str = "doc_id",
    column: str = "text",
    depth: int = 2,
    least_gain: float = 3.0,
    block_bytes: int = exchange.BLOCK_BYTES,
) -> DataFrame:
    """Per document: the log10 probability of its text, and that from word frequencies alone.

    The tree learns from every document for which ``held_out`` isn't true, and scores all.
    A-Z count as a-z. ``depth`` is the longest context in words; ``least_gain`` is how much
    likelier, in nats, a state must make the training text. ``base_score`` adds one to each
    word's count; so does the tree's root, for which all unknown words are one word.
    NULL and empty texts consist of the end alone. Other columns are ignored.
    """
    blocks, count = exchange.in_blocks(docs, id, column, block_bytes, held_out=held_out)

    def tokens(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Word hashes with an end after each document, offsets of documents, and which tokens train."""
        data, offsets = text.flat(table["text"])
        data = text.lower(data)
        found = text.words(data, offsets)
        cuts = found.offsets + np.arange(len(found.offsets))
        codes = np.full(cuts[-1], END, np.uint64)
        inner = np.ones(len(codes), bool)
        inner[cuts[1:] - 1] = False
        codes[inner] = text.word_hashes(data, found)
        trains = ~table["held_out"].combine_chunks().fill_null(False).to_numpy(zero_copy_only=False)
        return codes, cuts, np.repeat(trains, np.diff(cuts))

    def contexts(codes: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Distinct pairs of a context and its next word, sorted by context, and the pair of each position."""
        before, following = text.local_hashes(codes, at - length, at), codes[at].astype(np.uint32)
        before &= CONTEXT
        order = exchange.order_of(following, before)
        before, following = before[order], following[order]
        new = np.ones(len(at), bool)
        new[1:] = (before[1:] != before[:-1]) | (following[1:] != following[:-1])
        place = np.empty(len(at), np.int32)
        place[order] = np.cumsum(new, dtype=np.int32) - 1
        return before[new], following[new], place, order[new]

    def numbered(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct codes in order, and the place of each code among them."""
        order = exchange.order_of(codes)
        ordered = codes[order]
        new = np.ones(len(codes), bool)
        new[1:] = ordered[1:] != ordered[:-1]
        place = np.empty(len(codes), np.int32)
        place[order] = np.cumsum(new, dtype=np.int32) - 1
        return ordered[new], place

    def predicted(codes: np.ndarray, cuts: np.ndarray, got: pa.Table, levels: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, tuple]:
        """Per token: its log10 probability with contexts shorter than ``levels``, how often the last of these
        was followed by it in training, whether its state only knows one next word, and its own count; then
        the totals of tokens and distinct words."""
        known = exchange.answered(got, 0, np.uint32)[0][numbered(codes)[1]]
        sums = np.sum([np.frombuffer(r["e"], np.int64) for r in got.to_pylist() if r["step"] == 0], axis=0)
        score = np.log10((known + 1.0) / (sums[0] + sums[1] + 1))
        seen, settled = known, np.zeros(len(codes), bool)
        for length in range(1, levels):
            at = repeated(cuts, seen, settled, length)
            pair = contexts(codes, at, length)[2]
            hits, total, kinds = (x[pair] for x in exchange.answered(got, length, np.uint32, np.uint32, np.uint32, steady="bc"))
            seen = np.zeros(len(codes), np.uint32)
            seen[at] = hits
            settled[at] = kinds == 1
            state = kinds > 0
            at, hits, total, kinds = at[state], hits[state], total[state].astype(np.int64), kinds[state]
            score[at] = np.log10((hits + kinds * 10 ** score[at]) / (total + kinds))
        return score, seen, settled, known, tuple(sums)

    def repeated(cuts: np.ndarray, seen: np.ndarray, settled: np.ndarray, length: int) -> np.ndarray:
        """Positions after ``length`` words which occur together twice or more in training, unless settled."""
        chosen = ~settled
        chosen[1:] &= seen[:-1] > 1
        for k in range(length):
            chosen[np.minimum(cuts[:-1] + k, cuts[1:] - 1)] = False
        return np.flatnonzero(chosen).astype(np.int32)

    def ask_words(block: int, table: pa.Table, got: None) -> pa.Table:
        codes, _, trains = tokens(table)
        keys, place = numbered(codes)
        return exchange.questions(0, block, count, keys, np.bincount(place[trains], minlength=len(keys)).astype(np.uint32))

    def count_words(asked: pa.Table) -> pa.Table:
        keys, counts = exchange.merged(asked, np.uint32)
        distinct, place = np.unique(keys, return_inverse=True)
        total = np.bincount(place, counts, minlength=len(distinct)).astype(np.int64)
        sums = np.array([total.sum(), (total > 0).sum()], np.int64).tobytes()
        said = exchange.answers(asked, total.astype(np.uint32)[place])
        return said.set_column(said.column_names.index("e"), "e", pa.array([sums] * len(said), pa.binary()))

    def ask_contexts(length: int):
        def question(block: int, table: pa.Table, got: pa.Table) -> pa.Table:
            codes, cuts, trains = tokens(table)
            score, seen, settled, _, _ = predicted(codes, cuts, got, length)
            at = repeated(cuts, seen, settled, length)
            before, following, pair, example = contexts(codes, at, length)
            counts = np.bincount(pair[trains[at]], minlength=len(before)).astype(np.uint32)
            # Only pairs that occur in training are tested; zeros take no room for the others.
            shorter = np.where(counts > 0, np.minimum(255, np.rint(-STEP * score[at[example]])), 0).astype(np.uint8)
            return exchange.questions(length, block, count, before, following, counts, shorter, rising="b")

        return question

    def test_contexts(asked: pa.Table) -> pa.Table:
        before, following, counts, shorter = exchange.merged(asked, np.uint32, np.uint32, np.uint8, rising="b")
        order = exchange.order_of(following, before)
        before, following = before[order], following[order]
        new_context = np.r_[True, before[1:] != before[:-1]][: len(order)]
        new_pair = new_context | np.r_[True, following[1:] != following[:-1]][: len(order)]
        del before, following
        first = np.flatnonzero(new_pair)
        hits = np.add.reduceat(counts[order], first, dtype=np.int64)
        # The shorter suffix's probability of each pair, then the place of each question among the pairs.
        parent = 10 ** (np.maximum.reduceat(shorter[order], first) / -STEP)
        del counts, shorter, first
        place = np.empty(len(order), np.int32)
        place[order] = np.cumsum(new_pair, dtype=np.int32) - 1
        state = np.cumsum(new_context, dtype=np.int32)[new_pair] - 1
        del order, new_context, new_pair
        total = np.bincount(state, hits).astype(np.int64)
        kinds = np.bincount(state, hits > 0).astype(np.int64)
        # The counts and the kinds of next words that are left without one occurrence of the pair.
        others = kinds[state] - (hits == 1)
        with np.errstate(divide="ignore", invalid="ignore"):
            left = (hits - 1 + others * parent) / (total[state] - 1 + others)
            left = hits * np.log(np.divide(left, parent, out=left))
        gain = np.bincount(state, np.where((hits > 0) & (total[state] > 1), left, 0))
        del parent, others, left
        kinds[~(gain > least_gain)] = 0
        total[kinds == 0] = 0
        # Outside states it only matters whether a pair occurs twice; small numbers travel better.
        hits = np.where(kinds[state] > 0, hits, np.minimum(hits, 2)).astype(np.uint32)
        total, kinds = total.astype(np.uint32)[state], kinds.astype(np.uint32)[state]
        return exchange.answers(asked, hits[place], total[place], kinds[place], steady="bc")

    def score(block: int, table: pa.Table, got: pa.Table) -> pa.Table:
        codes, cuts, _ = tokens(table)
        scores, _, _, known, (total, distinct) = predicted(codes, cuts, got, depth + 1)
        base = np.log10((known + 1.0) / (total + distinct + 1))
        sums = lambda x: np.add.reduceat(x, cuts[:-1])
        return pa.table({
            "doc_id": table["doc_id"], "held_out": table["held_out"].combine_chunks().fill_null(False),
            "n_tokens": np.diff(cuts), "n_known": sums((known > 0).astype(np.int64)), "train_tokens": np.full(len(table), total),
            "base_score": sums(base), "score": sums(scores),
        })

    got = exchange.ask(blocks, None, ask_words, count_words)
    for length in range(1, depth + 1):
        got = got.unionAll(exchange.ask(blocks, got, ask_contexts(length), test_contexts))
    return exchange.tell(blocks, got, score, SCHEMA)
