"""Ready-made jobs over a folder of Parquet tables, each ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm import byte_runs, conversations, languages, lines, mixing, passages, quality, search, simhash, suffix_tree, templates, token_counts, vector_codes
from quayside.session import stored, table


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """log10 probability of every document; those whose hashed id leaves 2 modulo 7 are held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return suffix_tree.score_texts(table(spark, tables_dir, "documents"), held_out)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that are left without passages of 50 words from earlier documents."""
    return passages.remove_repeated_passages(table(spark, tables_dir, "documents")).drop("kept_text")


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-copy group of every document, by fingerprints of four-word shingles within 4 bits."""
    return simhash.near_copies(table(spark, tables_dir, "documents"))


def language_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Basic counts of every document, and whether its characters and words look like ordinary language."""
    docs = table(spark, tables_dir, "documents")
    return quality.judge(docs, quality.references(docs))


def token_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document in the vocabulary ``byte_bpe_50k.json`` of the folder ``TOKENIZER_DIR``."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts.count_tokens(table(spark, tables_dir, "documents"), vocabulary)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document go into a mix of 150% of all words, with sources weighing 3, 1 and 2 in turn."""
    mixed = mixing.mix(table(spark, tables_dir, "documents"), F.array("source"))
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target", "mix.taken", "mix.copies")


def training_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation that isn't the beginning of a longer one, as one text."""
    return conversations.maximal_conversations(table(spark, tables_dir, "conversations"))


def documents_without_shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that it shares, in order, with earlier ones."""
    return lines.remove_shared_lines(table(spark, tables_dir, "documents")).select("doc_id", "removed_lines", "text")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark questions that documents hold, word for word or with other values."""
    return templates.find_leaks(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of every document that are left without runs of 50 bytes from earlier documents."""
    return byte_runs.remove_repeated_bytes(table(spark, tables_dir, "documents")).drop("kept")


def vector_codes_with_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector's code and squared error, with the error of all vectors of its label and a digest of the codebooks."""
    vectors = table(spark, tables_dir, "embeddings").select("vec_id", "embedding", "label")
    books = vector_codes.learn(vectors)
    if books is None:
        return vectors.limit(0).selectExpr("vec_id", "'' AS code", "0L AS error", "0L AS label_error", "'' AS codebooks_sha256")
    digest = hashlib.sha256(",".join(map(str, books.books.ravel().tolist())).encode()).hexdigest()
    coded = stored(vector_codes.encode(vectors, books).select("row.vec_id", "row.label", F.lower(F.hex("code")).alias("code"), "error"), "vector-codes")
    totals = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(totals, F.col("label").eqNullSafe(F.col("of"))).select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document; those whose hashed id is divisible by 5 are held out from learning."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    found = languages.predict(docs.select("doc_id", "text"), languages.learn(docs.where(~held_out)))
    return found.select("row.doc_id", "lang_pred", "score", "ambiguous").select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark question best."""
    return search.search(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
