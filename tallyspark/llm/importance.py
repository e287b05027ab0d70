"""Importance resampling: drawing documents that look like a target set of texts.

Words and runs of words are hashed into a fixed number of buckets. How much
more often a bucket occurs in the target than in the corpus is its gain, and a
document weighs the sum of the gains of its features (Xie et al. 2023). Adding
Gumbel noise to the weights and taking the highest scores draws without
replacement, in proportion to the exponential of the weights.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.llm.stage import staged

BUCKETS = 10_000
SLICE_BYTES = 1 << 20
# Lower-cases A-Z and blanks all other ASCII characters but digits and letters. Bytes of other characters stay.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def features(text: bytes) -> Iterator[tuple[int, np.ndarray]]:
    """``(words, buckets)`` for slices of a UTF-8 text: the bucket of each run of one to three words that ends there.

    The checksum of a run goes on from that of the run without its last word. The
    last two words of a slice are carried into the next, so a long text needs little memory.
    """
    data, at, carried = text.translate(_WORD_BYTES), 0, []
    while at < len(data):
        to = data.find(b" ", at + SLICE_BYTES)
        to = len(data) if to < 0 else to
        words = carried + data[at:to].split()
        spaced = [b" " + w for w in words]
        one = list(map(crc32, words))
        two = list(map(crc32, spaced[1:], one))
        three = list(map(crc32, spaced[2:], two))
        old = len(carried)
        yield len(words) - old, np.array(one[old:] + two[max(old - 1, 0):] + three, np.int64) % BUCKETS
        at, carried = to, words[-2:]


def bucket_counts(texts: DataFrame, text: str = "text") -> np.ndarray:
    """How often each bucket occurs in a table's texts. Each task sends one row per bucket at most."""
    def count(batches):
        held = Counter()
        for batch in batches:
            for value in batch.column(0):
                for _, buckets in features((value.as_py() or "").encode()):
                    held.update(buckets.tolist())
        yield pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.int64()), pa.array(held.values(), pa.int64())], names=["bucket", "n"])

    counts = np.zeros(BUCKETS, np.int64)
    for row in texts.select(text).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(target: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's shares in target and corpus, with one added to each count."""
    shares = (target + 1.0) * (corpus.sum() + float(BUCKETS)) / ((corpus + 1.0) * (target.sum() + float(BUCKETS)))
    return np.floor(1000 * np.log(shares)).astype(np.int64)


def document_weights(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id, n_words, n_features, weight`` of each document of ``docs``."""
    def weigh(batches):
        for batch in batches:
            rows = []
            for value in batch.column("text"):
                n_words = n_features = weight = 0
                for words, buckets in features((value.as_py() or "").encode()):
                    n_words, n_features, weight = n_words + words, n_features + len(buckets), weight + int(gains[buckets].sum())
                rows.append((n_words, n_features, weight))
            columns = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *[pa.array(c, pa.int64()) for c in columns]],
                                             names=["doc_id", "n_words", "n_features", "weight"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(weigh, f"doc_id {kind}, n_words long, n_features long, weight long")


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Thousandths of a Gumbel variate that depends on the seed and id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    return F.floor(-1000 * F.log(-F.log(uniform)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """One row per document: ``doc_id, n_features, weight, score, rank``.

    Draws ``percent`` of the documents with ``least_words`` words or more, those
    with the highest scores. ``rank`` numbers them from 1, with the smaller id
    first among equal scores, and is null for the others. A text that is null or
    has no words weighs 0. Repeated rows are drawn each for itself. Empty
    tables give an empty result or, as a target, gains that are the same for all
    rare buckets. Other columns are ignored.
    """
    gains = bucket_gains(bucket_counts(target), bucket_counts(docs))
    scored = document_weights(docs, gains).withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed))
    scored = staged(scored, "importance-scores")  # a sort reads its input twice
    open_ = F.col("n_words") >= least_words
    # A stored sort numbers all rows without gathering them: each part of the
    # sorted table goes on from the number of rows in the parts before it.
    place = F.monotonically_increasing_id()
    placed = staged(scored.orderBy(open_.desc(), F.col("score").desc(), "doc_id").withColumn("place", place), "resampling")
    part, within = F.shiftright("place", 33).alias("part"), F.col("place").bitwiseAND((1 << 33) - 1)
    parts = placed.groupBy(part).agg(F.count("*").alias("n"), F.count_if(open_).alias("open"))
    drawn = parts.agg(F.sum("open")).first()[0] or 0
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per part
    starts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    rank = F.col("start") + within + 1
    return placed.withColumn("part", part).join(starts, "part").select(
        "doc_id", "n_features", "weight", "score", F.when(rank <= drawn * percent // 100, rank).alias("rank"))
