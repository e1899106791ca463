"""Token counts against the tokenizer itself."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers, trainers

from quayside.llm.token_counts import SHORT, count_tokens, prepared


@pytest.fixture
def vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_equals_the_tokenizer(spark, sf_dir, vocabulary):
    draw = random.Random(4)
    odd = ["", " ", "\n\n ", " the", "Don't we'LL", "a<|endoftext|>b", "<|endoftext|>", "\x1c\x1f x", "é ʼn ß", "日本 語", "\U0001f600 ok", "१२३ ٣", "x" * 3000, "a\r\n\r\n  b\t\tc  ", "́e"]
    odd += ["".join(chr(draw.choice([draw.randrange(1, 0x250), draw.randrange(0x2000, 0x3100), draw.randrange(0x10000, 0x1F000)])) for _ in range(60)) for _ in range(200)]
    rows = [(i, t) for i, t in enumerate([None, *odd])] + [(r[0], r[1]) for r in spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text").collect()]
    tokenizer = Tokenizer.from_file(vocabulary)
    want = sorted((i, len((t or "").encode()), n := len(tokenizer.encode(t or "", add_special_tokens=False).ids), n > 1024) for i, t in rows)
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, n_bytes int").repartition(4)
    assert sorted(map(tuple, count_tokens(docs, vocabulary).collect())) == want


@pytest.fixture
def small_vocabulary(tmp_path):
    tokenizer = Tokenizer(models.BPE())
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    alphabet = pre_tokenizers.ByteLevel.alphabet()
    tokenizer.train_from_iterator(["the ship and the quay"] * 9, trainers.BpeTrainer(vocab_size=290, initial_alphabet=alphabet, show_progress=False))
    tokenizer.save(f"{tmp_path}/small.json")
    return f"{tmp_path}/small.json"


def test_many_tasks_prepare_a_vocabulary_once_in_a_process(spark, small_vocabulary):
    texts = ["the quay", "ships " * 50, "the" * SHORT, f"the {'the' * SHORT} ship", "quayside quayside"]
    rows = [(i, texts[i % 5]) for i in range(60)]
    tokenizer = Tokenizer.from_file(small_vocabulary)
    counts = count_tokens(spark.createDataFrame(rows, "doc_id long, text string").repartition(60, "doc_id"), small_vocabulary)
    assert sorted((r.doc_id, r.n_tokens) for r in counts.collect()) == [(i, len(tokenizer.encode(t).ids)) for i, t in rows]

    def made(batches):
        for _ in batches:
            yield pa.record_batch({"n": [prepared.cache_info().misses]})

    # Another test may have prepared one more vocabulary in the same processes.
    assert max(r.n for r in spark.range(0, 60, 1, 60).mapInArrow(made, "n long").collect()) in (1, 2)
