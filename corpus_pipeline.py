"""From raw documents to a training mixture: filter, deduplicate, decontaminate and mix.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents it
keeps, with their columns. The last one returns the mixture.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm import decontaminate, exact_dedup, mixing, ngram_join, toxicity
from tallyspark.llm.stage import numbered, staged
from tallyspark.plans.common import table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that score below one half for toxicity. The labels beside the documents train the model."""
    model = toxicity.fit(docs.select("doc_id", "text"), table(spark, tables_dir, "labels"))
    scored = toxicity.score(docs.select(F.struct(*docs.columns).alias("doc"), "text"), model)
    return scored.where("score < 0.5").select("doc.*")


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    docs = numbered(docs, "row")
    return _without(docs, exact_dedup.exact_duplicates(docs, row="row").where("NOT kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of each group of near copies; texts without words stay."""
    docs = numbered(docs, "row")
    groups = ngram_join.shared_ngrams(docs, percent=80, size=5, row="row")
    first = groups.groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first"))
    later = groups.join(first, "component").where("row != first.row")
    return _without(docs, later)


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without a passage of a benchmark item."""
    docs = numbered(docs, "row")
    return _without(docs, decontaminate.find_leaks(docs, table(spark, tables_dir, "benchmark"), row="row"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The training mixture in shards of word blocks, with the document behind each piece of text."""
    docs = numbered(docs, "row")
    _, pieces = mixing.mix(docs, row="row")
    return mixing.mixed_text(docs, pieces, row="row")


def _without(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """Numbered ``docs`` without the rows whose numbers are listed.

    The list is stored, so that Spark knows its size: a short one is sent to the texts, for a long one both are sorted.
    """
    return docs.join(staged(rows.select("row").distinct(), "corpus-dropped"), "row", "left_anti").select("doc.*")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_leaks),
    ("mixture", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a table folder; each result is stored before the next stage reads it."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
