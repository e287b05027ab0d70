"""Stages of the corpus pipeline on documents with repeated and missing ids."""

import random
from collections import Counter

import pytest

import corpus_pipeline


def test_one_near_copy_of_each_group_stays(spark, tmp_path):
    """Made-up texts: different ones under one id, near copies without ids, and texts without words."""
    text = lambda name, last: " ".join([f"{name}{k}" for k in range(60)] + [last])
    rows = [(1, text("a", "x")), (1, text("b", "x")), (1, text("b", "y")), (2, text("a", "y")), (None, text("c", "x")),
            (None, text("c", "y")), (None, text("d", "x")), (3, text("d", "y")), (None, None), (None, ""), (1, " "), (1, " ")]
    spark.createDataFrame(rows, "doc_id long, text string").coalesce(1).write.parquet(str(tmp_path / "docs"))
    got = corpus_pipeline.drop_near_copies(spark, spark.read.parquet(str(tmp_path / "docs")), "").collect()
    assert Counter((r.doc_id, r.text[:1] if r.text else r.text) for r in got) == Counter(
        [(1, "a"), (1, "b"), (None, "c"), (3, "d"), (None, None), (None, ""), (1, " "), (1, " ")])


@pytest.fixture
def tables(spark, tmp_path):
    """Made-up documents, a third of them rude, with labels and one benchmark item. Columns bear names that the stages use."""
    rng = random.Random(2)
    rude = lambda i: i % 3 == 0
    text = lambda i: " ".join(rng.choices(["river", "stone", "bread", "quiet", "seven", "garden"], k=30) + ["you stupid idiot, shut up"] * 3 * rude(i))
    docs = [(i, text(i), "s", i, 0.9, "r", "d") for i in range(600)]
    docs += [(None, None, None, -1, None, None, None), (1, "", "s", -2, 0.1, "r", "d")]
    spark.createDataFrame(docs, "doc_id long, text string, source string, _row long, score double, row string, doc string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(rude(i))) for i in range(400)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    item = " ".join(f"question{i}" for i in range(20))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path), item


def test_rude_documents_go_and_columns_stay(spark, tables):
    folder, _ = tables
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.drop_toxic(spark, docs, folder)
    assert kept.columns == docs.columns
    assert {(r.doc_id, r._row, r.score) for r in kept.collect()} == {
        (r.doc_id, r._row, r.score) for r in docs.collect() if "idiot" not in (r.text or "")}


def test_documents_with_benchmark_passages_go(spark, tables, tmp_path):
    folder, item = tables
    rows = [(1, f"before {item} after", "r"), (1, "clean text", "r"), (None, item, "r"), (None, None, None), (2, item.replace("question0 ", "other "), "r"), (2, "", "r")]
    for writer in (lambda df: df.write.parquet(str(tmp_path / "docs")), None):  # read from files, or from no files at all
        docs = spark.createDataFrame(rows, "doc_id long, text string, row string")
        if writer:
            writer(docs.repartition(3))
            docs = spark.read.parquet(str(tmp_path / "docs"))
        kept = corpus_pipeline.drop_leaks(spark, docs, folder)
        assert kept.columns == docs.columns
        assert Counter(r.text for r in kept.collect()) == Counter(["clean text", None, ""])


def test_whole_pipeline_keeps_clean_text(spark, tables):
    folder, _ = tables
    mixture = corpus_pipeline.run(spark, folder).collect()
    assert mixture and not any("idiot" in r.text for r in mixture)
