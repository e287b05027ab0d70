"""Toxicity scores: held-out accuracy on labelled documents, and odd rows."""

import os

from pyspark.sql import functions as F

from tallyspark.llm import toxicity
from tallyspark.llm.queries import toxicity_scores


def test_held_out_documents_are_told_apart(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    rows = toxicity_scores(spark, folder).where("held_out").join(labels, "doc_id").collect()
    caught = sum(r.predicted for r in rows if r.toxic)
    wrong = sum(r.predicted for r in rows if not r.toxic)
    toxic = sum(r.toxic for r in rows)
    print(len(rows), toxic, caught, wrong)
    assert caught >= 0.9 * toxic and wrong <= 0.01 * len(rows)


def test_odd_rows(spark):
    # Made-up insults and texts.
    texts = [f"plain words number {i}" for i in range(60)] + [f"You utter zorgface {i}, you zorgface!!" for i in range(60)]
    docs = spark.createDataFrame([(i, t, 9, "x") for i, t in enumerate(texts)] + [(None, None, 9, "x"), (500, "", 9, "x"), (500, "", 9, "x")],
                                 "doc_id long, text string, capitals int, features string")
    labels = spark.createDataFrame([(i, int(i >= 60)) for i in range(120)] + [(None, 1), (3, None), (4, 7)], "doc_id long, toxic int")
    scored = toxicity.score(docs, toxicity.fit(docs, labels))
    got = scored.collect()
    assert scored.columns == [*docs.columns, "score"] and len(got) == 123
    assert all(0 <= r.score <= 1 and (r.score >= 0.5) == ("zorgface" in (r.text or "")) for r in got)
    assert toxicity.fit(docs, labels.where("toxic = 0")) is None
    assert toxicity.score(docs, None).agg(F.max("score")).first()[0] == 0
    assert toxicity.score(docs.limit(0), toxicity.fit(docs, labels)).count() == 0
