"""Toxicity scores from boosted trees over a few dense features of the whole text.

The lexicon is learned from labelled texts: whole words, and word beginnings
that also cover inflected and compounded forms. Lexicon, trees and calibration
each learn from rows of their own, so none is misled by texts that an earlier
step has already seen.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.stage import staged

# Second-person pronouns in English, German, French and Spanish.
YOU = ["you", "your", "du", "dich", "dein", "ihr", "euch", "tu", "toi", "vous", "votre", "usted", "tú", "tus", "vosotros"]
STEM = 4
FEATURES = ["words_per_100", "stems_per_100", "words_found", "stems_found", "near_you", "capitals", "marks", "obfuscated"]


@dataclass
class Model:
    """A fitted scorer. Its size is bounded by the lexicon and the number of training rows."""

    words: list[str]
    stems: list[str]
    trees: GBTClassificationModel
    curve: IsotonicRegressionModel


def _words(text: str) -> Column:
    """Lower-cased words without punctuation around them."""
    plain = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[.,;:!?\"()\x20\x09-\x0D]+", " ")
    return F.filter(F.split(plain, " "), lambda w: w != "")


def features(docs: DataFrame, words: list[str], stems: list[str], text: str = "text") -> DataFrame:
    """Add the columns of ``FEATURES``. Only the text is read; null counts as empty.

    They are the share of lexicon words and beginnings and their number, how
    many stand within three words of a second-person pronoun, and the shares of
    capitals, of ``!``, ``?`` and ``*``, and of words with digits or symbols between letters.
    """
    df = docs.withColumn("_words", _words(text))
    flags = F.transform("_words", lambda w: F.when(w.isin(words or [""]), 3).when(
        F.substring(w, 1, STEM).isin(stems or [""]), 2).when(w.isin(YOU), 1).otherwise(0))
    df = df.withColumn("_flags", flags).withColumn("_n", F.greatest(F.size("_words"), F.lit(1)))
    df = df.withColumn("_hits", F.expr("filter(transform(_flags, (f, i) -> IF(f > 1, i, -1)), i -> i >= 0)"))
    whole = F.size(F.filter("_flags", lambda f: f == 3))
    near = F.expr("size(filter(_hits, i -> array_contains(slice(_flags, greatest(i - 2, 1), 7), 1)))")
    chars = F.greatest(F.length(F.coalesce(text, F.lit(""))), F.lit(1))
    share = lambda pattern: F.coalesce(F.length(F.regexp_replace(text, pattern, "")), F.lit(0)) / chars
    hidden = F.size(F.filter("_words", lambda w: w.rlike(r"^\p{L}+[0-9@$*#]+\p{L}+$")))
    values = [100 * whole / F.col("_n"), 100 * F.size("_hits") / F.col("_n"), whole, F.size("_hits"), near,
              share(r"[^\p{Lu}]+"), share(r"[^!?*]+"), hidden / F.col("_n")]
    return df.select(*docs.columns, *[v.cast("double").alias(n) for n, v in zip(FEATURES, values)])


def lexicon(labelled: DataFrame, terms: Column, limit: int = 2000) -> list[str]:
    """Terms that occur in three toxic texts or 0.25 % of them and hardly anywhere else, most frequent first.

    ``limit`` bounds the size of the model, not the texts that are counted.
    """
    least = max(3, labelled.where("label = 1").count() // 400)
    seen = labelled.select("label", F.explode(F.array_distinct(terms)).alias("term"))
    counts = seen.groupBy("term").agg(F.sum("label").alias("toxic"), F.count("*").alias("n"))
    rows = counts.where((F.col("toxic") >= least) & (F.col("toxic") >= 0.8 * F.col("n"))).orderBy(F.desc("toxic"), "term")
    return [r.term for r in rows.limit(limit).collect()]


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic", sample: int = 40_000, trees: int = 20,
        seed: int = 1) -> Model | None:
    """Learn from the texts of labelled documents; None if there are none of either label.

    ``labels`` has ``doc_id`` and a column of 0 and 1; other values and null ids
    are left out. About ``sample`` labels at most are used, chosen by a hash of
    the id, so a fit is repeatable and the labels fit into every executor.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull()).select(
        F.col("doc_id").alias("id"), F.col(label).cast("double").alias("label")).distinct()
    draw = F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1 << 20))
    known = known.where(draw < int((1 << 20) * min(1.0, sample / max(known.count(), 1))))
    part = F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(4)).alias("part")
    rows = staged(docs.join(F.broadcast(known), F.col("doc_id") == F.col("id")).select("text", "label", part), "toxicity-sample")

    both = lambda df: df.select("label").distinct().count() == 2
    if not both(rows):
        return None
    first, terms = rows.where("part < 2"), _words("text")
    begin = F.transform(terms, lambda w: F.substring(w, 1, STEM))
    words, stems = lexicon(first, terms), lexicon(first, begin)
    inputs = VectorAssembler(inputCols=FEATURES, outputCol="features")
    ready = staged(inputs.transform(features(rows, words, stems)).select("label", "part", "features").coalesce(4), "toxicity-features")
    learn, check = ready.where("part = 2"), ready.where("part = 3")
    if not (both(learn) and both(check)):  # too few rows to set some aside
        learn = check = ready
    model = GBTClassifier(maxIter=trees, maxDepth=3, stepSize=0.3, seed=seed, checkpointInterval=-1).fit(learn)
    curve = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="score").fit(
        model.transform(check).select("label", vector_to_array("probability")[1].alias("raw")))
    return Model(lexicon(rows, terms), lexicon(rows, begin), model, curve)  # for scoring, the lexicon of all rows


def score(docs: DataFrame, model: Model | None) -> DataFrame:
    """Add ``score`` (0 to 1, higher is likelier toxic) to every row, in place of a column of that name.

    Without a model every score is 0. A null text scores as an empty one.
    """
    if model is None:
        return docs.withColumn("score", F.lit(0.0))
    apart = docs.select(F.struct(*docs.columns).alias("_doc"), "text")
    inputs = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(features(apart, model.words, model.stems))
    raw = model.trees.transform(inputs).select("_doc", vector_to_array("probability")[1].alias("raw"))
    scored = model.curve.transform(raw)
    return scored.select(*[F.col("_doc")[c].alias(c) for c in docs.columns if c != "score"], "score")
