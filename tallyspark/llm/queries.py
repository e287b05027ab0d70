"""The operators of this package applied to a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm import (byte_pairs, decontaminate, exact_dedup, importance, licenses, mixing, ngram_join, substrings, toxicity,
                            urls, warc)
from tallyspark.plans.common import table
from tallyspark.session import new_state_dir


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the one that stays of its group of equal texts."""
    return exact_dedup.exact_duplicates(table(spark, tables_dir, "documents")).drop("row")


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mixture of all sources takes from each document."""
    documents, pieces = mixing.mix(table(spark, tables_dir, "documents"))
    return mixing.taken_words(documents, pieces).drop("row")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of near copies by shared word 4-grams."""
    return ngram_join.shared_ngrams(table(spark, tables_dir, "documents")).drop("row", "component")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, with the item."""
    docs, items = table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark")
    return decontaminate.find_leaks(docs, items).drop("row")


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a licence notice, with the licence."""
    return licenses.find_licenses(table(spark, tables_dir, "documents"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page with the URL rule for it and whether it is allowed."""
    return urls.judge(table(spark, tables_dir, "pages"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that never sees the labels of a fifth of them."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0
    model = toxicity.fit(docs.select("doc_id", "text"), labels.where(~held_out))
    scored = toxicity.score(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that stand in a passage seen earlier, and a digest of the rest."""
    return substrings.remove_repeats(table(spark, tables_dir, "documents")).drop("row", "kept_text")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to web archives and read back, with its payload's digest and record type."""
    path = new_state_dir(spark, "web-archives")
    warc.write_archives(table(spark, tables_dir, "pages"), path)
    return warc.capture_digests(warc.assemble_captures(warc.read_archives(spark, path).drop("payload")))


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its likeness to the benchmark texts and its place in a draw that favours the alike."""
    return importance.resample(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def tokenized_documents(spark: SparkSession, tables_dir: str, rank_file: str | None = None) -> DataFrame:
    """Every document encoded by a public tokenizer and decoded again, as digests.

    ``rank_file`` defaults to the English vocabulary in the folder that TOKENIZER_DIR names.
    """
    vocabulary = byte_pairs.Vocabulary(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoded = byte_pairs.encode(table(spark, tables_dir, "documents"), vocabulary)
    ids = F.array_join(F.col("tokens").cast("array<string>"), " ")
    digests = byte_pairs.decode(encoded.select("doc_id", F.size("tokens").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), "tokens"), vocabulary)
    return digests.select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
