"""Rows keep their numbers when the cluster changes size while a job runs, and scans split the files anew."""

import pytest

import corpus_pipeline
from tallyspark.llm import stage
from tallyspark.llm.ngram_join import shared_ngrams
from tallyspark.llm.substrings import remove_repeats


@pytest.fixture
def shrinking(spark, monkeypatch):
    """The first stored table is scanned in eight parts, all later ones in one."""
    setting, new_dir = "spark.sql.files.minPartitionNum", stage.new_state_dir
    spark.conf.set(setting, "8")
    parts = iter(["8"])

    def folder(session, name):
        session.conf.set(setting, next(parts, "1"))
        return new_dir(session, name)

    monkeypatch.setattr(stage, "new_state_dir", folder)
    yield
    spark.conf.unset(setting)


@pytest.fixture
def docs(spark, tmp_path):
    """Made-up texts in eight files: 40 of their own, each also with its last word changed, and 40 exact copies."""
    text = lambda i, last: " ".join([f"w{i}-{k}" for k in range(60)] + [last])
    rows = [(100 * c + i, text(i, "b" if c == 1 else "a"), "s") for c in range(3) for i in range(40)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(8, "doc_id").write.parquet(str(tmp_path / "docs"))
    return spark.read.parquet(str(tmp_path / "docs"))


def test_near_copies_link(docs, shrinking):
    assert {(r.doc_id, r.component_id) for r in shared_ngrams(docs).collect()} == {
        (100 * c + i, i) for c in range(3) for i in range(40)}


def test_repeats_are_cut_from_their_own_texts(docs, shrinking):
    got = {r.doc_id: (r.n_removed, r.kept_text) for r in remove_repeats(docs).collect()}
    assert got == {100 * c + i: [(0, None), (60, "b"), (61, "")][c] for c in range(3) for i in range(40)}


@pytest.mark.parametrize("drop, left", [(corpus_pipeline.drop_copies, 80), (corpus_pipeline.drop_near_copies, 40)])
def test_copies_leave_the_corpus(spark, docs, shrinking, drop, left):
    kept = drop(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [100 * c + i for c in range(left // 40) for i in range(40)]


def test_mixture_names_the_documents_of_its_text(spark, docs, shrinking):
    pieces = corpus_pipeline.mix_sources(spark, docs, "").collect()
    assert sum(len(r.text.split()) for r in pieces) == 120 * 61 * 3 // 2
    assert all(w in "ab" or w.startswith(f"w{r.doc_id % 100}-") for r in pieces for w in r.text.split())
