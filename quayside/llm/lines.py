"""Delete lines that a document shares, in the same order, with an earlier one.

Documents overlap when they share a line that isn't in most documents, as a footer is, or
when most of a document is shared. This is judged by shares, so a larger corpus of the same
kind loses the same lines. Each line, and each whole text, points to the first document that
has it, so a line that is in every document still gives one pair per document, not all pairs.
A later document is aligned with the whole text of each of these in the manner of a patience
diff: lines that occur once in both, the longest increasing run of their places, and the
blocks that it forms. Line number n of several
equal lines matches number n of the other document, which makes every line unique.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.session import stored


def aligned(places: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest run of (own place, other place) that rises in both; ``places`` rise in the first."""
    tails, ends, back = [], [], []
    for i, (_, other) in enumerate(places):
        k = bisect_left(tails, other)
        back.append(ends[k - 1] if k else -1)
        tails[k : k + 1], ends[k : k + 1] = [other], [i]
    found, i = [], ends[-1] if ends else -1
    while i >= 0:
        found.append(places[i])
        i = back[i]
    return found[::-1]


def shared_lines(common: list[dict], n_lines: int, least_words: int) -> list[int]:
    """Numbers of the lines to delete from a document because of one earlier document.

    ``common`` are the lines that both have, with their ``place`` in the earlier one. Aligned lines at
    the same distance from their places in the other document are one block.
    """
    found = {m["line"]: m for m in common}
    run = aligned([(line, found[line]["place"]) for line in sorted(found)])
    if 2 * len(run) < n_lines and not any(found[a]["telling"] and found[a]["words"] >= least_words for a, _ in run):
        return []
    blocks: list[list[int]] = []
    for i, (line, place) in enumerate(run):
        if not i or place - line != run[i - 1][1] - run[i - 1][0]:
            blocks.append([])
        blocks[-1].append(line)
    return [line for block in blocks if sum(found[n]["words"] for n in block) >= least_words for line in block]


def remove_shared_lines(docs: DataFrame, id: str = "doc_id", column: str = "text", common: float = 0.5, least_words: int = 5, name: str = "removed_lines") -> DataFrame:
    """``docs`` without the lines aligned with earlier documents, and ``name``: how many lines went.

    Earlier means a smaller id. Two documents are aligned if they share, in order, a line of at least
    ``least_words`` words that no more than the share ``common`` of all documents has (or only these
    two), or half of the later one's lines.
    Blocks of fewer than ``least_words`` words stay, and so do lines without a word. NULL texts stay
    NULL; rows without an id, and rows that share one, don't take from each other.
    """

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, words = [], []
            for content in batch.column("text").to_pylist():
                lines, often = content.encode().split(b"\n"), Counter()
                words.append([len(x.split()) for x in lines])
                keys.append([])
                for line, size in zip(lines, words[-1]):
                    often[line] += 1
                    keys[-1].append(xxhash.xxh64_intdigest(line, often[line]) - (1 << 63) if size else None)
            yield pa.record_batch([batch.column("id"), batch.column("digest"), pa.array(keys, pa.list_(pa.int64())), pa.array(words, pa.list_(pa.int32()))], names=["id", "digest", "keys", "words"])

    own = F.xxhash64(F.col(column))
    texts = docs.where(F.col(id).isNotNull() & F.col(column).isNotNull()).select(F.col(id).cast("long").alias("id"), own.alias("digest"), F.col(column).alias("text"))
    listing = texts.mapInArrow(listed, "id long, digest long, keys array<long>, words array<int>").dropDuplicates(["id", "digest"])
    # The whole text counts as line -1, which leads to the first copy even if all its lines are from elsewhere.
    whole = F.array(F.struct(F.lit(-1).alias("line"), F.col("digest").alias("key"), F.lit(0).alias("words")))
    each = F.transform(F.arrays_zip("keys", "words"), lambda x, i: F.struct(i.alias("line"), x["keys"].alias("key"), x["words"].alias("words")))
    n_lines = F.size(F.filter("keys", lambda k: k.isNotNull())).alias("n_lines")
    lines = listing.select("id", "digest", n_lines, F.explode(F.concat(whole, each)).alias("at")).select("id", "digest", "n_lines", "at.*").where("key IS NOT NULL AND n_lines > 0")
    first = lines.groupBy("key").agg(F.min(F.struct("id", "digest")).alias("first"), F.count("*").alias("holders")).where("holders > 1")
    limit = texts.agg(F.greatest(F.lit(2), common * F.count("*")).alias("limit"))
    first = first.crossJoin(F.broadcast(limit)).select("key", "first", (F.col("holders") <= F.col("limit")).alias("telling"))
    shared = stored(lines.join(first, "key"), "shared-lines")
    pairs = shared.where("id > first.id").select("id", "digest", F.col("first").alias("other")).distinct()
    # Every pair gets the lines of its earlier document, of which those stay that the later one has too. So the work
    # follows the length of the earlier documents, however many a long document shares lines with.
    held = shared.where("line >= 0")
    earlier = held.select(F.struct("id", "digest").alias("other"), "key", F.col("line").alias("place"))
    both = pairs.join(earlier, "other").join(held.select("id", "digest", "key", "n_lines", "line", "words", "telling"), ["id", "digest", "key"])
    common = both.groupBy("id", "digest", "other", "n_lines").agg(F.collect_list(F.struct("line", "place", "words", "telling")).alias("common"))

    def decided(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            gone = [shared_lines(*x, least_words) for x in zip(batch.column("common").to_pylist(), batch.column("n_lines").to_pylist())]
            yield pa.record_batch([batch.column("id"), batch.column("digest"), pa.array(gone, pa.list_(pa.int32()))], names=["id", "digest", "gone"])

    found = common.select("id", "digest", "n_lines", "common").mapInArrow(decided, "id long, digest long, gone array<int>")
    gone = found.where(F.size("gone") > 0).groupBy("id", "digest").agg(F.array_distinct(F.flatten(F.collect_list("gone"))).alias("gone"))
    rows = docs.select(F.struct("*").alias("row"), F.col(id).cast("long").alias("own"), own.alias("own_digest"))
    joined = rows.join(gone, (F.col("own") == F.col("id")) & (F.col("own_digest") == F.col("digest")), "left")
    split = F.split(F.col("row")[column], "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size(split) - 1), "gone")
    text = F.when(F.col("gone").isNull(), F.col("row")[column]).otherwise(F.array_join(F.transform(left, lambda i: F.get("split", i)), "\n"))
    joined = joined.withColumn("split", F.when(F.col("gone").isNotNull(), split))
    kept = [text.alias(c) if c == column else F.col("row")[c].alias(c) for c in docs.columns if c != name]
    return joined.select(*kept, F.coalesce(F.size("gone"), F.lit(0)).alias(name))
