"""Finding passages of benchmark items in documents.

Windows as long as an item are fingerprinted with a 64-bit SimHash of their
words. Fingerprints are cut into eight blocks. If two of them differ in at
most 15 bits, some block differs in one bit at most, so indexing the items'
blocks with all their one-bit neighbours finds every such pair. Candidates are
then compared exactly, by the shingles they share, weighted by length.

A window is placed wherever the document and the item line up in a shingle.
Elsewhere no passage of the item can start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.passages import shingle_hashes, shingle_texts, with_words
from tallyspark.llm.stage import staged, with_rows

RADIUS = 15


def find_leaks(docs: DataFrame, items: DataFrame, similarity: float = 0.8, size: int = 5,
               row: str | None = None) -> DataFrame:
    """``row, doc_id, item_id, start, similarity``: the best match of each item in each document.

    ``start`` is the number of the first word of the passage. Case and white
    space don't matter. Items of fewer than ``size`` words, null texts and empty
    tables match nothing; repeated rows are reported each. ``row`` numbers the
    documents in the order of the scan, or is the stored number in the column
    that the parameter ``row`` names.
    Columns besides ``doc_id``/``item_id`` and ``text`` are ignored.
    """
    items = with_words(items.select("item_id", "text")).where(F.size("words") >= size)
    items = staged(items.select("item_id", "words", F.size("words").alias("length")).distinct(), "benchmark-items")
    marks = staged(items.select("length", F.posexplode(shingle_hashes("words", size)).alias("offset", "shingle")).distinct(),
                   "benchmark-shingles")

    rows = with_rows(docs, "doc_id", "text", row=row)
    found = with_words(rows).select("row", F.posexplode(shingle_hashes("words", size)).alias("at", "shingle"))
    windows = found.join(marks, "shingle").select(
        "row", "length", F.greatest(F.col("at") - F.col("offset"), F.lit(0)).alias("start")).distinct()
    spans = windows.groupBy("row").agg(F.collect_set(F.struct("start", "length")).alias("spans"))
    texts = with_words(rows.join(spans, "row")).select("row", "doc_id", "words", F.explode("spans").alias("span"))
    windows = staged(texts.select("row", "doc_id", "span.start", "span.length", F.slice(
        "words", F.col("span.start") + 1, F.col("span.length")).alias("words")), "benchmark-windows")

    prints = _fingerprints(windows.select("words", "length").distinct())
    index = _fingerprints(items.select("words", "length").distinct())
    near = _blocks(prints, False).join(_blocks(index, True), ["length", "block", "bits"]).where(
        F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
    near = near.select("words", "item_words").distinct()

    a, b = shingle_texts("words", size), shingle_texts("item_words", size)
    weight = lambda x: F.aggregate(x, F.lit(0), lambda total, s: total + F.length(s))
    scored = near.withColumn("a", a).withColumn("b", b).withColumn(
        "similarity", weight(F.array_intersect("a", "b")) / weight(F.array_union("a", "b")))
    scored = scored.where(F.col("similarity") >= similarity).select("words", "item_words", "similarity")
    matches = windows.join(scored, "words").join(
        items.select("item_id", F.col("words").alias("item_words")), "item_words")
    best = F.max(F.struct("similarity", (-F.col("start")).alias("start"))).alias("best")
    return matches.groupBy("row", "doc_id", "item_id").agg(best).select(
        "row", "doc_id", "item_id", (-F.col("best.start")).alias("start"), "best.similarity")


def _fingerprints(passages: DataFrame) -> DataFrame:
    """Add the SimHash of the words: each bit is the majority of that bit in the hashes of all words."""
    votes = passages.select("words", "length", F.explode("words").alias("word")).withColumn("h", F.xxhash64("word"))
    ones = [F.sum(F.expr(f"shiftrightunsigned(h, {b}) & 1L")).alias(f"b{b}") for b in range(64)]
    counted = votes.groupBy("words", "length").agg(F.count("*").alias("n"), *ones)
    bits = " | ".join(f"IF(2 * b{b} > n, shiftleft(1L, {b}), 0L)" for b in range(64))
    return counted.select("words", "length", F.expr(bits).alias("print"))


def _blocks(prints: DataFrame, neighbours: bool) -> DataFrame:
    """One row for each block of a fingerprint; for items also those with one bit changed."""
    cut = prints.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(7)))).withColumn(
        "bits", F.expr("shiftrightunsigned(print, 8 * block) & 255L"))
    if not neighbours:
        return cut
    flips = F.array(F.lit(0), *[F.lit(1 << b) for b in range(8)])
    return cut.withColumn("flip", F.explode(flips)).select(
        "length", "block", F.expr("bits ^ flip").alias("bits"),
        F.col("print").alias("item_print"), F.col("words").alias("item_words"))
