"""Removing passages that already occur earlier in the corpus.

A window of 20 words is repeated if the same words start somewhere before.
Comparing every window of a corpus would move all of it many times over, so
anchors find the places worth comparing. An anchor is an 8-word window whose
position modulo 13 is in the difference cover {0, 1, 3, 9}. For any two
alignments some shift of less than 13 words puts both positions into the
cover, so two equal windows of 20 words always share an anchor. Shared anchors
are then extended to the full windows around them.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.stage import staged, with_rows
from tallyspark.llm.words import grouped_pairs, signed, window_hashes, word_hashes

PERIOD, COVER = 13, (0, 1, 3, 9)
_LAST = (1 << 63) - 1


def remove_repeats(docs: DataFrame, window: int = 20) -> DataFrame:
    """One row per document: ``row, doc_id, n_words, n_removed, kept_text, kept_sha256``.

    Removed is every word covered by a window of ``window`` words (at least
    ``PERIOD``) that also starts earlier: in a smaller ``doc_id``, or before in
    the same text. All windows are judged on the text as it was. Null ids count
    last and repeated ids in the order of the scan. ``kept_text`` is null where
    nothing changed; ``kept_sha256`` is the digest of the kept words joined by
    one space. Null texts have no words. Other columns are ignored.

    Texts with the same words are one node: all but the first are repeated from end to end.
    """
    numbered = with_rows(docs, "doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = staged(numbered.mapInArrow(_describe, f"row long, doc_id {kind}, n_words long, node long, full string"), "repeats-rows")
    order = F.struct(F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)).alias("at"), "row")
    first = rows.groupBy("node").agg(F.min(order).alias("first")).select("node", "first.at", "first.row")

    anchors = numbered.select("text").mapInArrow(_anchors(window), "anchor long, node long, start int")
    pairs = anchors.repartition("anchor").sortWithinPartitions("anchor", "node", "start").mapInArrow(
        lambda batches: grouped_pairs(batches, ["anchor"], ["node", "start"], ["node", "start"],
                                      ["anchor", "node", "start", "node_0", "start_0"]),
        "anchor long, node long, start int, node_0 long, start_0 int")
    spots = staged(pairs.select(F.explode(F.array(F.struct("node", "start"), F.struct(
        F.col("node_0").alias("node"), F.col("start_0").alias("start")))).alias("s")).select("s.*"), "repeats-anchors")
    spots = spots.groupBy("node").agg(F.collect_set("start").alias("spots")).join(first, "node")
    near = staged(numbered.select("row", "text").join(spots.select("row", "at", "spots"), "row"), "repeats-texts")

    windows = near.mapInArrow(_extend(window), "h1 long, h2 long, at long, row long, start int")
    keys = ["h1", "h2"]
    later = windows.repartition("h1").sortWithinPartitions(*keys, "at", "row", "start").mapInArrow(
        lambda batches: grouped_pairs(batches, keys, ["row", "start"], [], [*keys, "row", "start"]),
        "h1 long, h2 long, row long, start int")
    starts = later.groupBy("row").agg(F.collect_list("start").alias("starts"))
    cut = near.select("row", "text").join(starts, "row").mapInArrow(
        _cut(window), "row long, n_removed long, kept_text string, kept_sha256 string")

    known = rows.join(first.select("node", F.col("row").alias("first_row")), "node").join(cut, "row", "left")
    copy = (F.col("row") != F.col("first_row")) & (F.col("n_words") >= window)
    return known.select(
        "row", "doc_id", "n_words",
        F.when(copy, F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        F.when(copy, "").otherwise(F.col("kept_text")).alias("kept_text"),
        F.when(copy, F.sha2(F.lit(""), 256)).otherwise(F.coalesce("kept_sha256", "full")).alias("kept_sha256"))


def _joined(text: str | None) -> bytes:
    """The words of a text joined by one space."""
    return b" ".join((text or "").encode().split())


def _node(text: str | None) -> tuple[int, str]:
    digest = hashlib.sha256(_joined(text))
    return int.from_bytes(digest.digest()[:8], "big", signed=True), digest.hexdigest()


def _describe(batches):
    for batch in batches:
        texts = batch.column("text")
        counts = [np.diff(bounds) for _, _, bounds in word_hashes(texts)]
        nodes = [_node(t.as_py()) for t in texts]
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), batch.column("doc_id"), pa.array(np.concatenate([np.empty(0, np.int64), *counts])),
             pa.array([n for n, _ in nodes], pa.int64()), pa.array([d for _, d in nodes], pa.string())],
            names=["row", "doc_id", "n_words", "node", "full"])


def _anchors(window: int):
    covered, size = np.isin(np.arange(PERIOD), COVER), window - PERIOD + 1

    def run(batches):
        seen = set()
        for batch in batches:
            texts = batch.column("text")
            for at, words, bounds in word_hashes(texts):
                hashes, lengths = window_hashes(words, size), np.diff(bounds)
                nodes = np.zeros(len(lengths), np.int64)
                use = lengths >= window
                for i in np.flatnonzero(use):
                    nodes[i] = _node(texts[int(at + i)].as_py())[0]
                    use[i] = nodes[i] not in seen  # copies are combined before the shuffle
                    seen.add(int(nodes[i]))
                start = np.arange(len(words)) - np.repeat(bounds[:-1], lengths)
                keep = np.flatnonzero(covered[start % PERIOD] & np.repeat(use, lengths)
                                      & (start + size <= np.repeat(lengths, lengths)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(signed(hashes[keep])), pa.array(np.repeat(nodes, lengths)[keep]),
                     pa.array(start[keep].astype(np.int32))], names=["anchor", "node", "start"])
    return run


def _extend(window: int):
    """All full windows that contain a shared anchor."""
    def run(batches):
        for batch in batches:
            for at, words, bounds in word_hashes(batch.column("text")):
                h1, h2 = window_hashes(words, window), window_hashes(words[::-1], window)[::-1]
                for i, (begin, end) in enumerate(zip(bounds[:-1], bounds[1:]), at):
                    spots = batch.column("spots")[i].values.to_numpy()
                    marks = np.zeros(end - begin + 1, np.int64)
                    np.add.at(marks, np.maximum(spots - PERIOD + 1, 0), 1)
                    np.add.at(marks, spots + 1, -1)
                    starts = np.flatnonzero(np.cumsum(marks)[:end - begin - window + 1])
                    same = lambda c: pa.array(np.full(len(starts), batch.column(c)[i].as_py(), np.int64))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(signed(h1[begin + starts])), pa.array(signed(h2[begin + starts])), same("at"), same("row"),
                         pa.array(starts.astype(np.int32))], names=["h1", "h2", "at", "row", "start"])
    return run


def _cut(window: int):
    def run(batches):
        for batch in batches:
            out = []
            for text, starts in zip(batch.column("text"), batch.column("starts")):
                words = _joined(text.as_py()).split(b" ")
                marks, starts = np.zeros(len(words) + 1, np.int64), starts.values.to_numpy()
                np.add.at(marks, starts, 1)
                np.add.at(marks, starts + window, -1)
                left = np.flatnonzero(np.cumsum(marks)[:-1] == 0)
                kept = b" ".join(words[i] for i in left)
                out.append((len(words) - len(left), kept.decode(), hashlib.sha256(kept).hexdigest()))
            removed, kept, digests = zip(*out) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(removed, pa.int64()), pa.array(kept, pa.string()), pa.array(digests, pa.string())],
                names=["row", "n_removed", "kept_text", "kept_sha256"])
    return run
