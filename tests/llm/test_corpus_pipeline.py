"""The whole pipeline over the small tables, and over odd rows."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_columns_and_take_effect(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    odd = spark.createDataFrame([(None, None, None, None, None), (0, None, "en", "src0", 0), (0, "", "en", None, 0)], docs.schema)
    now = docs.unionAll(odd)
    for name, stage in corpus_pipeline.STAGES:
        before, now = now, stage(spark, now, small_dir).checkpoint()
        assert now.columns == docs.columns + ["copies"] * (name == "mix")
        assert 0 < now.count() <= before.count()
        assert stage(spark, before.limit(0), small_dir).collect() == []
    assert corpus_pipeline.run(spark, small_dir).select("copies").distinct().count() <= 2


def test_documents_without_an_id_or_with_a_shared_one_are_no_near_copies(spark, small_dir):
    # Texts are made up for the test.
    texts = ["the harbour opens at dawn when boats return with herring", "seven violins were tuned before anyone entered that hall", "copper wire carries current better than iron of equal width"]
    question = spark.read.parquet(f"{small_dir}/benchmark.parquet").where("text IS NOT NULL").first()["text"]
    rows = [(None, texts[0]), (None, texts[1]), (4, texts[2]), (4, texts[0] + " but only in summer and never on any holiday"), (9, texts[2]), (None, texts[2]), (None, question)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_copies(spark, docs, small_dir)
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([*rows[:4], rows[6]], key=str)
    assert sorted(map(tuple, corpus_pipeline.drop_benchmark(spark, kept, small_dir).collect()), key=str) == sorted(rows[:4], key=str)
