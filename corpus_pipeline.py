"""Prepare a corpus for training: drop junk, repeated lines, near copies and benchmark questions, then mix sources.

``run(spark, tables_dir)`` applies the stages to the table ``documents``. Each stage takes the
session, the documents that the one before kept and the folder of tables; its result is
written before the next one starts, so a stage that fails is repeated alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm import lines, mixing, quality, simhash, templates
from quayside.session import fresh_dir, table


def keep_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose text looks like ordinary language."""
    rows = docs.select(F.struct("*").alias("row"))
    judged = quality.judge(rows, quality.references(docs), column="row.text", language="row.lang", keep="row").where("kept")
    return judged.select("row.*")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that they share with earlier ones; those that have no word left go."""
    left = lines.remove_shared_lines(docs, name="removed_lines")
    return left.where((F.col("removed_lines") == 0) | F.col("text").rlike(mixing.WORD)).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of near copies.

    Texts are told apart by their hashes, since ids may be missing or shared by different texts.
    """
    texts = docs.withColumn("text_id", F.xxhash64("text"))
    groups = simhash.near_copies(texts, id="text_id", shingle=4, max_bits=4).select(F.col("doc_id").alias("text_id"), "component_id").distinct()
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_id")
    least = texts.groupBy("text_id").agg(F.min(order).alias("first")).join(groups, "text_id").groupBy("component_id").agg(F.min("first").alias("first"))
    first = least.select(F.col("first.doc_id").alias("first_id"), F.col("first.text_id").alias("first_text"))
    kept = texts.join(first, (F.col("text_id") == F.col("first_text")) & F.col("doc_id").eqNullSafe(F.col("first_id")))
    return kept.dropDuplicates(["doc_id", "text_id"]).select(docs.columns)


def drop_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark question, whatever its numbers and names."""
    texts = docs.withColumn("text_id", F.xxhash64("text"))
    leaks = templates.find_leaks(texts, table(spark, tables_dir, "benchmark"), id="text_id").select(F.col("doc_id").alias("text_id")).distinct()
    return texts.join(leaks, "text_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that the mix takes, with how often it does (``copies``)."""
    mixed = mixing.mix(docs, F.array("source"))
    return mixed.where("mix.copies > 0").select(*docs.columns, "mix.copies")


STAGES = [
    ("quality", keep_language),
    ("lines", drop_shared_lines),
    ("near copies", drop_near_copies),
    ("benchmark", drop_benchmark),
    ("mix", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mixed corpus: columns of ``documents`` and ``copies``."""
    docs = table(spark, tables_dir, "documents")
    root = fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}")
    return docs
