"""Grouping the spelling variants of a corpus' vocabulary.

Two words are near when one edit turns one into the other: their common
beginning and common ending together then leave out one code point of the
longer word at most. One of the two is at least half as long as the longer
word, so only words that share a half are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.stage import staged

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LETTERS = r"[A-Za-zÀ-ÿ]"
PREFIX, SUFFIX = 0, 1


def letter_runs(docs: DataFrame, least: int = 7) -> DataFrame:
    """``doc_id, word``: each run of Latin letters in ``doc_id, text`` with ``least`` of them or more, A-Z lower-cased.

    Null texts have none. Repeated rows count each, other columns are ignored.
    """
    runs = F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(f"{LETTERS}{{{least},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word"))


def count_words(words: DataFrame, least_length: int = 7, least_count: int = 2) -> DataFrame:
    """``word, n``: the words that are long and frequent enough."""
    return words.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def near_words(words: DataFrame, tile: int = 512) -> DataFrame:
    """``word, other, other_n`` for each ordered pair of words ``word, n`` that are one edit apart.

    Words of a length ``b`` meet each other and those one shorter under their
    first and their last ``b / 2`` code points. A half shared by more than
    ``tile`` words is cut into blocks, and each two blocks meet in a task of their own.
    """
    size = F.length("word")
    halves = words.select("word", "n", F.explode(F.array(size, size + 1)).alias("longer")).withColumn(
        "half", F.floor(F.col("longer") / 2).cast("int"))
    first, last = F.substring("word", F.lit(1), F.col("half")), F.substring("word", -F.col("half"), F.col("half"))
    index = halves.select("word", "n", F.col("longer").cast("long").alias("longer"), F.explode(F.array(
        F.struct(F.lit(PREFIX).cast("long").alias("side"), F.xxhash64(first).alias("key")),
        F.struct(F.lit(SUFFIX).cast("long").alias("side"), F.xxhash64(last).alias("key")))).alias("at")).select("word", "n", "longer", "at.*")
    group = ["longer", "side", "key"]
    held = index.groupBy(*group).agg(F.count("*").alias("held")).where("held > 1")
    blocks = index.join(held, group).withColumn("blocks", F.ceil(F.col("held") / tile)).withColumn(
        "own", F.pmod(F.xxhash64("word"), "blocks")).withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
    tiles = blocks.select(*group, F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "word", "n")
    group += ["i", "j"]
    return tiles.repartition(*group).sortWithinPartitions(*group).mapInArrow(_compare_tiles(group), "word string, other string, other_n long")


def _compare_tiles(group: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            held = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            key = np.stack([held.column(c).to_numpy() for c in group])
            starts = np.r_[0, np.flatnonzero((key[:, 1:] != key[:, :-1]).any(axis=0)) + 1]
            yield from _near_pairs(held.slice(0, int(starts[-1])), starts)
            held = held.slice(int(starts[-1])).combine_chunks()
        if held is not None:
            yield from _near_pairs(held, np.array([0, held.num_rows]))
    return run


def _near_pairs(rows: pa.Table, starts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Near words within each tile, which is the rows from one start to the next.

    The code points of all words form two padded matrices, one aligned at the
    beginning and one at the end. Each row is compared with the one ``step``
    rows on, for all rows at once, until no tile reaches that far.
    """
    if not rows.num_rows:
        return
    words = rows.column("word").to_numpy()
    size = np.array([len(w) for w in words])
    width = int(size.max())
    ahead = np.array(words, f"U{width}").view(np.uint32).reshape(-1, width)
    back = np.array([w.rjust(width, "\0") for w in words], f"U{width}").view(np.uint32).reshape(-1, width)[:, ::-1]
    longer, side, own, i, j, n = (rows.column(c).to_numpy() for c in ("longer", "side", "own", "i", "j", "n"))
    end = np.repeat(starts[1:], np.diff(starts))
    at, step = np.arange(rows.num_rows), 0
    while len(at):
        step += 1
        at = at[at + step < end[at]]
        for part in np.array_split(at, len(at) // 50_000 + 1):
            to = part + step
            meet = ((i[part] == j[part]) | (own[part] != own[to])) & (np.maximum(size[part], size[to]) == longer[part])
            a, b = part[meet], to[meet]
            common = _leading(ahead[a] == ahead[b])
            fits = (common + _leading(back[a] == back[b]) >= longer[a] - 1)
            # Words that share the first half as well are found there.
            fits &= (side[a] == PREFIX) | (common < longer[a] // 2)
            a, b = a[fits], b[fits]
            if len(a):
                yield pa.RecordBatch.from_arrays([pa.array(np.r_[words[a], words[b]], pa.string()), pa.array(np.r_[words[b], words[a]], pa.string()),
                                                  pa.array(np.r_[n[b], n[a]], pa.int64())], names=["word", "other", "other_n"])


def _leading(same: np.ndarray) -> np.ndarray:
    """How many values at the start of each row are true."""
    return np.where(same.all(axis=1), same.shape[1], same.argmin(axis=1))


def variant_forms(words: DataFrame, factor: int = 10) -> DataFrame:
    """One row per word of ``word, n``: ``word, form, root, n, n_near, form_n``.

    ``form`` is the most frequent near word, the first in code-point order among
    equals, if it occurs ``factor`` times as often as the word or more. ``root`` is where
    following forms ends, or the word itself. A form is always more frequent than its
    variant, so this ends. An empty table gives an empty result.
    """
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("n"), F.col("other").alias("word"))).alias("best"))
    known = words.join(best, "word", "left")
    formed = -F.col("best.n") >= factor * F.col("n")
    known = staged(known.select("word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
                                F.when(formed, F.col("best.word")).alias("form"), F.when(formed, -F.col("best.n")).alias("form_n")), "spelling-forms")
    roots = known.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:  # each pass doubles the distance
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = staged(roots.join(further, "root", "left"), "spelling-roots")
        roots = stepped.select("word", F.coalesce("next", "root").alias("root"))
        if stepped.where("next IS NOT NULL").isEmpty():
            break
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(words: DataFrame, least_length: int = 7, least_count: int = 2, factor: int = 10) -> DataFrame:
    """The vocabulary of ``words`` (one row per occurrence, column ``word``) with its variants, as ``variant_forms`` gives them.

    Words shorter than ``least_length`` or rarer than ``least_count`` and nulls are left out.
    """
    return variant_forms(staged(count_words(words, least_length, least_count), "spelling-words"), factor)
