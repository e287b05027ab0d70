"""Exact deduplication through an extendible-hash index kept on shared files.

Every distinct text gets an index entry under the 64-bit hash of its
normalised form. Buckets are ranges of hash prefixes: a bucket that holds too
many entries is split by one more bit, which doubles the directory when the
bucket was already as deep as it. Each bucket has one owner task. Texts whose
hashes collide are chained under the same key and told apart by comparing
their bytes.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.stage import SPACE, staged


def normalised(text: Column) -> Column:
    """The text without any ASCII white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACE + "+", "")


def hash_key(text: Column, bits: int) -> Column:
    """The first ``bits`` bits of the 64-bit hash, left-aligned."""
    key = F.xxhash64(text)
    return key if bits == 64 else F.shiftleft(F.shiftrightunsigned(key, 64 - bits), 64 - bits)


def directory(entries: DataFrame, bucket_rows: int) -> tuple[DataFrame, int]:
    """``slot, bucket, depth`` for each hash prefix in use, and the prefix length in bits.

    A slot belongs to the shortest prefix whose entries fit ``bucket_rows``.
    That is where repeated splitting of overfull buckets ends, worked out from
    one count per slot. Entries whose keys agree in all directory bits stay in one bucket.
    """
    bits = max(1, math.ceil(math.log2(max(1, entries.count()) / bucket_rows)) + 3)
    slots = entries.groupBy(_slot(bits).alias("slot")).agg(F.count("*").alias("n"))
    ranges = slots.select("slot", "n", F.explode(F.sequence(F.lit(0), F.lit(bits))).alias("depth"))
    ranges = ranges.withColumn("prefix", F.expr(f"shiftright(slot, {bits} - depth)"))
    fits = (ranges.groupBy("depth", "prefix").agg(F.sum("n").alias("held"))
            .where((F.col("held") <= bucket_rows) | (F.col("depth") == bits)))
    chosen = ranges.join(fits, ["depth", "prefix"]).groupBy("slot").agg(F.min("depth").alias("depth"))
    return chosen.select("slot", "depth", F.expr(f"shiftleft(shiftright(slot, {bits} - depth), {bits} - depth)")
                         .alias("bucket")), bits


def _slot(bits: int) -> Column:
    return F.shiftrightunsigned("key", 64 - bits)


def build_index(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                bucket_rows: int = 20_000, hash_bits: int = 64, row: str | None = None) -> tuple[DataFrame, DataFrame]:
    """The thin rows of ``docs`` and the index with one entry per distinct text, both on shared files.

    An entry has ``key``, ``text_sha256`` (its place in the chain of the key),
    ``bucket``, ``group_size`` and the row that stays (``keep_row``,
    ``keep_id``): the longest original text, then the smallest id, null ids
    last. Copies are combined within each task before the texts are shuffled,
    so a text that fills a third of the table is sent once per task.
    """
    plain = normalised(F.col(text))
    key = hash_key(plain, hash_bits).alias("key")
    rows = staged(docs.select(
        (F.col(row) if row else F.monotonically_increasing_id()).alias("row"), F.col(doc_id).alias("doc_id"), key,
        F.length(F.coalesce(text, F.lit(""))).alias("chars"), F.sha2(plain, 256).alias("text_sha256")), "dedup-rows")

    texts = docs.select(key, plain.alias("plain")).groupBy("key", "plain").agg(F.count("*").alias("n"))
    chains = texts.groupBy("key", F.sha2("plain", 256).alias("text_sha256")).agg(
        F.sum("n").alias("group_size"), F.count("*").alias("texts"))
    same = F.assert_true(F.col("texts") == 1, "different texts with one SHA-256 digest")
    chains = chains.where(same.isNull()).drop("texts")

    best = F.min(F.struct((-F.col("chars")).alias("chars"), F.col("doc_id").isNull().alias("no_id"), "doc_id", "row"))
    keepers = rows.groupBy("key", "text_sha256").agg(best.alias("best")).select(
        "key", "text_sha256", F.col("best.row").alias("keep_row"), F.col("best.doc_id").alias("keep_id"))

    entries = staged(chains.join(keepers, ["key", "text_sha256"]), "dedup-entries")
    slots, bits = directory(entries, bucket_rows)
    placed = entries.withColumn("slot", _slot(bits)).join(slots, "slot").drop("slot")
    return rows, staged(placed.repartition("bucket").sortWithinPartitions("bucket", "key"), "dedup-index")


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """One row per document: ``row, doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when they agree after all ASCII white space is deleted; a
    null text equals an empty one. Exactly one row of each group is kept, also
    among repeated rows. ``row`` numbers the rows in the order of the scan, or is
    the stored number in the column that the option ``row`` names.
    An empty table gives an empty result, other columns are ignored.
    """
    rows, index = build_index(docs, doc_id, text, **options)
    return rows.join(index.drop("bucket", "depth"), ["key", "text_sha256"]).select(
        "row", "doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "text_sha256")
