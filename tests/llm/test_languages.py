"""Languages of texts that were held out from learning, codewords, and odd texts."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from quayside.llm import languages


def test_held_out_texts_get_their_language(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.col("doc_id") % 4 == 1
    known = languages.learn(docs.where(~held_out))
    found = languages.predict(docs.where(held_out), known).select("row.lang", "lang_pred", "score", "ambiguous").collect()
    assert known.languages == ["de", "en", "es", "fr"]
    assert np.mean([r["lang"] == r["lang_pred"] for r in found]) > 0.98
    assert all(0 <= r["score"] <= 1 for r in found)


def test_codewords_differ_in_about_half_of_their_bits():
    for count in (2, 3, 4, 9, 30, 300):
        codes = languages.codewords(count)
        differing = (codes.shape[1] - codes @ codes.T) // 2
        np.fill_diagonal(differing, codes.shape[1])
        assert differing.min() >= codes.shape[1] // (2 if count <= 30 else 4)


def test_a_wrong_answer_does_not_change_the_language():
    codes = languages.codewords(4)
    for code in codes:
        for bit in range(len(code)):
            said = np.where(np.arange(len(code)) == bit, -code, code)
            assert (codes @ said).argmax() == (codes @ code).argmax()


def test_odd_texts_and_labels(spark, monkeypatch):
    rows = [(i, "xaxa xaxo xaxi", "xa") for i in range(6)] + [(10 + i, "zuzu zuzo ZUZI", "zu") for i in range(6)]
    odd = [(20, None, "xa"), (21, "", "zu"), (22, "12 %&", None), (23, "É", None), (24, "zuzu " * 90_000, None), (None, "xaxa 7", None), (25, "xaxa zuzu", "xa")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string").withColumn("score", F.lit("x"))
    found = languages.predict(docs, languages.learn(docs))
    got = {r["row"]["doc_id"]: (r["lang_pred"], r["score"]) for r in found.collect()}
    assert [got[i][0] for i in (0, 10, 24, None)] == ["xa", "zu", "zu", "xa"]
    assert [got[i] for i in (20, 21, 22)] == [("und", 0.0)] * 3 and got[23][0] != "und"
    monkeypatch.setattr(languages, "PIECE", 1000)
    assert {r["row"]["doc_id"]: (r["lang_pred"], r["score"]) for r in languages.predict(docs, languages.learn(docs)).collect()} == got


def test_few_or_no_labels(spark):
    docs = spark.createDataFrame([(1, "ab", None), (2, "cd", "q")], "doc_id long, text string, lang string")
    named = lambda known: {r[0] for r in languages.predict(docs, known).select("lang_pred").collect()}
    assert named(languages.learn(docs.limit(0))) == {"und"}
    assert named(languages.learn(docs)) == {"q"}
    assert languages.predict(docs.limit(0), languages.learn(docs)).collect() == []
