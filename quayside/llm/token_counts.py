"""Count the tokens of texts, looking whole words up instead of merging them.

A byte-pair vocabulary holds many words that the tokenizer turns into exactly one token.
Which ones is proved once, by encoding every vocabulary string alone. A text is then cut
by the tokenizer's own split pattern; pieces with a proof count as one token each, and
only the others go through the merges; what short ones came to is remembered.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: White space as the tokenizer's pattern sees it.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: How byte-level vocabularies without options of their own cut texts into pieces.
PIECES = rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
#: Texts with characters outside these ranges go to the tokenizer whole, as Unicode versions may class them differently.
KNOWN = r"[\x00-\u052f\u2000-\u206f\u20a0-\u20bf\u4e00-\u9fa5]*"
#: So many pieces of several tokens are remembered, if they have at most so many characters; this takes some 30 MB.
REMEMBERED, SHORT = 1 << 17, 32


def whole_tokens(tokenizer: Tokenizer) -> frozenset[str]:
    """Every text that is one piece and that the tokenizer encodes as one token."""
    proved = set()
    pieces = regex.compile(PIECES)
    for number in range(tokenizer.get_vocab_size()):
        word = tokenizer.decode([number], skip_special_tokens=False)
        if word and pieces.fullmatch(word) and len(pieces.findall(word)) == 1 and len(tokenizer.encode(word, add_special_tokens=False).ids) == 1:
            proved.add(word)
    return frozenset(proved)


@lru_cache(maxsize=1)
def prepared(described: str) -> tuple[frozenset[str], Callable[[str], int], Callable[[str], int]]:
    """The whole tokens of a vocabulary, and two functions that count a text's tokens; the second remembers them.

    A process keeps this from task to task: tokenizers made anew for each task took more memory every time.
    Texts are encoded one by one, as the library's batches hold all encodings at once and use threads of their own.
    """
    tokenizer = Tokenizer.from_str(described)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def size(text: str) -> int:
        return len(tokenizer.encode(text, add_special_tokens=False).ids)

    return whole_tokens(tokenizer), size, lru_cache(REMEMBERED)(size)


def count_tokens(docs: DataFrame, vocabulary: str, id: str = "doc_id", column: str = "text", limit: int = 1024) -> DataFrame:
    """Per document: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit``).

    ``vocabulary`` is the path of a byte-level BPE file of the ``tokenizers`` library, read on the
    driver and sent with the tasks. Counts equal the library's without begin, end or other added
    tokens; the names of special tokens inside a text are one token each, as is its default.
    NULL texts count as empty; other columns are ignored.
    """
    with open(vocabulary, encoding="utf-8") as file:
        described = file.read()
    settings = json.loads(described)
    before = settings["pre_tokenizer"]
    if settings["model"]["type"] != "BPE" or settings["normalizer"] or before["type"] != "ByteLevel" or before["add_prefix_space"]:
        raise ValueError("only byte-level BPE vocabularies without normalisation or added spaces can be counted")
    special = [x["content"] for x in settings["added_tokens"]]

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        alone, size, remembered = prepared(described)
        pieces, known = regex.compile(PIECES).findall, regex.compile(KNOWN).fullmatch

        def tokens(text: str) -> int:
            if not known(text) or any(x in text for x in special):
                return size(text)
            return sum(n if k in alone else n * (remembered if len(k) <= SHORT else size)(k) for k, n in Counter(pieces(text)).items())

        for batch in batches:
            totals = pa.array((tokens(text.as_py() or "") for text in batch.column("text")), pa.int64())
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_bytes": batch.column("n_bytes"), "n_tokens": totals})

    text = F.coalesce(F.col(column).cast("string"), F.lit(""))
    chosen = docs.select(F.col(id).cast("long").alias("doc_id"), text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes"))
    return chosen.mapInArrow(counted, "doc_id long, n_bytes long, n_tokens long").withColumn("over_limit", F.col("n_tokens") > limit)
