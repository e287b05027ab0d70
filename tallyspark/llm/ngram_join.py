"""Similarity self-join of documents on the Jaccard index of their word n-grams.

Exact candidate search by partitioning the universe of n-grams, after
PartEnum (Arasu et al. 2006) and PartAlloc (Deng et al. 2015):

* Two sets of at most U n-grams that are similar enough differ in at most H of
  them. Cut the universe into H + 1 segments by hash: one segment at least is
  then the same in both sets. Each set is indexed under its segment subsets.
* H follows from the sizes, so sets are indexed by size band. A set whose
  larger partners may lie in the next band is indexed there too.
* Empty segments agree in unrelated sets and would be costly, so they are not
  indexed. A set with ``e`` of them makes up for that with one-deletion
  neighbourhoods of its first segments, up to the ``e``-th that holds two
  n-grams or more. If a similar pair shares no other subset, fewer than ``e``
  of its filled segments differ by two or more, so one of these differs by one.

Candidates are compared by parity sketches first ("odd sketches", Mitzenmacher
et al. 2014): sets differ in at least as many n-grams as their sketches differ
in bits. What passes is compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.components import connected_components
from tallyspark.llm.stage import staged, with_rows
from tallyspark.llm.words import grouped_pairs, mixed, signed, window_hashes, word_hashes


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The distinct hashed n-grams of each text, sorted.

    A text of fewer than ``size`` words has its whole sequence as its only n-gram, one without words has none.
    """
    for _, words, bounds in word_hashes(texts, lower=True):
        windows = window_hashes(words, size)
        for start, end in zip(bounds[:-1], bounds[1:]):
            if end - start >= size:
                yield np.unique(windows[start:end - size + 1])
            else:
                yield window_hashes(words[start:end], end - start, seed=end - start) if end > start else windows[:0]


def set_id(values: np.ndarray) -> int:
    """One 64-bit id for a set, the same for equal sets."""
    return int(signed(mixed(mixed(values, 1).sum(keepdims=True), len(values)))[0])


def sketch(values: np.ndarray) -> bytes:
    """A bit for each of some hash ranges: whether an odd number of the n-grams falls there."""
    bits = 64 << (len(values) // 32).bit_length()
    return np.packbits(np.bincount((mixed(values, 2) % np.uint64(bits)).astype(np.int64), minlength=bits) & 1).tobytes()


def least_difference(a: bytes, b: bytes) -> int:
    """A lower bound of the number of n-grams that only one of two sets has, from their sketches."""
    size = min(len(a), len(b))
    x, y = (np.bitwise_xor.reduce(np.frombuffer(s, np.uint8).reshape(-1, size)) for s in (a, b))
    return int(np.bitwise_count(x ^ y).sum())


def size_bands(percent: int, largest: int) -> list[tuple[int, int]]:
    """``(largest size, segments)`` of each band that sets up to ``largest`` and their partners need."""
    bands, top = [], (100 + percent - 1) // (2 * (100 - percent)) if percent < 100 else largest
    while True:
        bands.append((top, 2 * top * (100 - percent) // (100 + percent) + 1))
        if top * percent > largest * 100:
            return bands
        top = top * 8 // 5 + 1


def signatures(values: np.ndarray, percent: int, bands: list[tuple[int, int]]) -> np.ndarray:
    """Hashes under which a set is indexed. Sets that are similar but not equal share at least one."""
    own = next(i for i, (top, _) in enumerate(bands) if len(values) <= top)
    furthest = next(i for i, (top, _) in enumerate(bands) if len(values) * 100 // percent <= top)
    out = [_band_signatures(values, *band) for band in bands[own:furthest + 1] if band[1] > 1]
    return np.unique(np.concatenate(out)) if out else np.empty(0, np.uint64)


def _band_signatures(values: np.ndarray, top: int, segments: int) -> np.ndarray:
    place = (mixed(values, top) % np.uint64(segments)).astype(np.int64)
    order = np.argsort(place, kind="stable")
    place, content = place[order], mixed(values[order], top + 1)
    held = np.bincount(place, minlength=segments)
    filled = np.flatnonzero(held)
    sums = np.zeros(segments, np.uint64)
    sums[filled] = np.add.reduceat(content, np.r_[0, np.cumsum(held[filled])[:-1]])
    names = mixed(np.arange(segments, dtype=np.uint64), top)
    out = [sums[filled] + names[filled]]
    empty, full = segments - len(filled), np.flatnonzero(held > 1)
    if empty:
        upto = full[empty - 1] if empty <= len(full) else segments
        near = (place <= upto) & (held[place] > 1)
        out.append(sums[place[near]] - content[near] + names[place[near]])
        if empty > len(full):  # hardly any n-grams for the band: index the empty segments too
            out.append(names[held <= 1])
    return mixed(np.concatenate(out), segments)


def shared_ngrams(docs: DataFrame, percent: int = 85, size: int = 4, row: str | None = None) -> DataFrame:
    """One row per document: ``row, doc_id, n_shingles, component_id, component``.

    Documents link when 100 times the common n-grams is at least ``percent``
    times all n-grams of both. ``component_id`` is the smallest ``doc_id`` that
    links reach; null ids count last. Ids can repeat or be missing, so
    ``component`` tells the groups apart: a node of the group, null without
    words. A-Z are lower-cased; other columns are ignored. A document without
    words is linked with nothing and keeps its own id. ``row`` numbers the rows in the order of the scan, or is the stored
    number in the column that the parameter ``row`` names.

    Documents with equal sets are one node from the start, so copies are never
    paired. Nodes are 64-bit hashes of the sets.
    """
    numbered = with_rows(docs, "doc_id", "text", row=row)
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = staged(numbered.mapInArrow(_describe(size), f"row long, doc_id {kind}, n_shingles long, node long, sketch binary"), "ngram-sets")
    nodes = rows.where("n_shingles > 0").groupBy("node").agg(F.min("row").alias("row"))
    sketches = rows.join(nodes.select("row"), "row").select("node", "n_shingles", "sketch")

    index = numbered.select("text").mapInArrow(_index(size, percent), "signature long, node long")
    members = staged(index.repartition("signature").sortWithinPartitions("signature", "node").mapInArrow(
        lambda batches: grouped_pairs(batches, ["signature"], ["node"], ["node"], ["signature", "node", "leader"]),
        "signature long, node long, leader long"), "ngram-members")

    at = members.select("signature", "node").union(members.select("signature", "leader").distinct())
    # The node that shares most stands nearest to the middle of its near copies.
    # All others are compared with such centres first, which joins most groups in linear work.
    held = at.join(at.groupBy("signature").agg(F.count("*").alias("n")), "signature")
    shares = held.groupBy("node").agg(F.sum("n").alias("shares"))
    at = staged(at.join(shares, "node"), "ngram-index")
    centres = at.groupBy("signature").agg(F.max(F.struct("shares", "node")).alias("centre"))
    near = at.join(centres, "signature").where("node != centre.node").groupBy("node").agg(
        F.max("centre").alias("centre")).select(F.col("node").alias("a"), F.col("centre.node").alias("b"))

    texts = numbered.select("row", "text")
    links = staged(_similar(_possible(near, sketches, percent), texts, nodes, size, percent), "ngram-links")
    # Next, with the centre of every signature, and last all pairs that are still apart.
    for candidates in (_with_centres, _all_apart):
        apart = candidates(at, connected_components(links), sketches, percent)
        links = links.union(staged(_similar(apart, texts, nodes, size, percent), "ngram-links"))
    joined = connected_components(links)

    linked = rows.drop("sketch").join(joined, "node", "left").withColumn("component", F.when(
        F.col("n_shingles") > 0, F.coalesce("component", "node")))
    least = linked.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("least"))
    return linked.join(least, "component", "left").select("row", "doc_id", "n_shingles", F.when(
        F.col("n_shingles") > 0, F.col("least")).otherwise(F.col("doc_id")).alias("component_id"), "component")


def _placed(at: DataFrame, groups: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Index rows with their component, and the signatures that occur in several components."""
    placed = at.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    open_ = placed.groupBy("signature").agg(
        F.min("component").alias("lo"), F.max("component").alias("hi"), F.count("*").alias("held"),
        F.max(F.struct("shares", "node", "component")).alias("centre")).where("lo != hi").drop("lo", "hi")
    return placed, open_


def _with_centres(at: DataFrame, groups: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    placed, open_ = _placed(at, groups)
    pairs = placed.join(open_, "signature").where("component != centre.component").select(
        F.col("node").alias("a"), F.col("centre.node").alias("b")).distinct()
    return _possible(pairs, sketches, percent)


def _all_apart(at: DataFrame, groups: DataFrame, sketches: DataFrame, percent: int, block: int = 2000) -> DataFrame:
    """All pairs of a signature between components that sizes and sketches don't rule out.

    The pairs are tested in memory and only what passes becomes a row. A
    signature with more than ``block`` nodes is cut into blocks, and each two
    blocks meet in a task of their own.
    """
    placed, open_ = _placed(at, groups)
    parts = placed.join(open_, "signature").join(sketches, "node").withColumn("blocks", F.ceil(F.col("held") / block))
    parts = parts.withColumn("own", F.pmod(F.xxhash64("node"), "blocks")).withColumn(
        "other", F.explode(F.expr("sequence(0L, blocks - 1)")))
    parts = parts.select("signature", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                         "node", "component", "n_shingles", "sketch")
    keys = ["signature", "i", "j"]
    return parts.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(
        _compare_groups(keys, percent), "a long, b long").distinct()


def _compare_groups(keys: list[str], percent: int):
    def run(batches):
        held = None
        for batch in batches:
            held = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            key = np.stack([held.column(k).to_numpy() for k in keys])
            starts = np.r_[0, np.flatnonzero((key[:, 1:] != key[:, :-1]).any(axis=0)) + 1]
            yield from _close_pairs(held, starts, percent)
            held = held.slice(int(starts[-1]))
        if held is not None:
            yield from _close_pairs(held, np.array([0, held.num_rows]), percent)
    return run


def _close_pairs(table: pa.Table, starts: np.ndarray, percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs within each group of rows that may be similar and lie in different components."""
    node, component, n = (table.column(c).to_numpy() for c in ("node", "component", "n_shingles"))
    bits, found = table.column("sketch").combine_chunks(), [np.empty((2, 0), np.int64)]
    for start, end in zip(starts[:-1], starts[1:]):
        rows = np.arange(start, end)
        width = np.array([len(bits[int(r)].as_py()) for r in rows])
        for size in np.unique(width):
            # Similar sets have sketches of the same length or twice that, which folds down.
            fold = lambda r: np.bitwise_xor.reduce(np.frombuffer(bits[int(r)].as_py(), np.uint64).reshape(-1, size // 8))
            left, right = rows[width == size], rows[(width >= size) & (width <= 2 * size)]
            x, y = np.stack([fold(r) for r in left]), np.stack([fold(r) for r in right])
            for k in range(0, len(left), 64):
                i = left[k:k + 64, None]
                apart = np.bitwise_count(x[k:k + 64, None] ^ y[None]).sum(axis=2, dtype=np.int64)
                keep = (apart * (100 + percent) <= (n[i] + n[right]) * (100 - percent)) & (component[i] != component[right])
                keep &= np.minimum(n[i], n[right]) * 100 >= np.maximum(n[i], n[right]) * percent
                u, v = np.nonzero(keep)
                a, b = node[left[k + u]], node[right[v]]
                found.append(np.stack([np.minimum(a, b), np.maximum(a, b)]))
    a, b = np.unique(np.concatenate(found, axis=1), axis=1)
    yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])


def _describe(size: int):
    def run(batches):
        for batch in batches:
            sets = [(len(s), set_id(s), sketch(s)) for s in shingle_sets(batch.column("text"), size)]
            counts, ids, bits = zip(*sets) if sets else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(ids, pa.int64()),
                 pa.array(bits, pa.binary())], names=["row", "doc_id", "n_shingles", "node", "sketch"])
    return run


def _index(size: int, percent: int):
    def run(batches):
        seen, bands = set(), size_bands(percent, 1)
        for batch in batches:
            found, owners = [np.empty(0, np.uint64)], []
            for values in shingle_sets(batch.column("text"), size):
                node = set_id(values)
                if not len(values) or node in seen:  # copies are combined before the shuffle
                    continue
                seen.add(node)
                if len(values) * 100 >= bands[-1][0] * percent:
                    bands = size_bands(percent, 2 * len(values))
                found.append(signatures(values, percent, bands))
                owners.append(np.full(len(found[-1]), node, np.int64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(signed(np.concatenate(found))), pa.array(np.concatenate(owners) if owners else np.empty(0, np.int64))],
                names=["signature", "node"])
    return run


def _possible(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` that sizes and sketches don't rule out."""
    side = lambda x: sketches.select(F.col("node").alias(x), F.col("n_shingles").alias(f"n_{x}"), F.col("sketch").alias(f"s_{x}"))
    fits = (F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent)
    both = pairs.join(side("a"), "a").join(side("b"), "b").where(fits)

    def compare(batches):
        for batch in batches:
            n = np.add(batch.column("n_a").to_numpy(), batch.column("n_b").to_numpy())
            apart = [least_difference(x.as_py(), y.as_py()) for x, y in zip(batch.column("s_a"), batch.column("s_b"))]
            keep = np.array(apart, np.int64) * (100 + percent) <= n * (100 - percent)
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], names=["a", "b"]).filter(pa.array(keep))

    return both.mapInArrow(compare, "a long, b long")


def _similar(pairs: DataFrame, texts: DataFrame, nodes: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` of nodes whose n-gram sets are similar enough, compared exactly."""
    pairs = staged(pairs, "ngram-pairs")
    wanted = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct().join(nodes, "node")
    found = staged(texts.join(wanted, "row").select("node", "text"), "ngram-texts")
    side = lambda x: found.select(F.col("node").alias(x), F.col("text").alias(f"text_{x}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b")

    def compare(batches):
        for batch in batches:
            keep = []
            for x, y in zip(shingle_sets(batch.column("text_a"), size), shingle_sets(batch.column("text_b"), size)):
                common = 0
                if 100 * min(len(x), len(y)) >= percent * max(len(x), len(y)):
                    common = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], names=["a", "b"]).filter(
                pa.array(keep, pa.bool_()))

    return both.mapInArrow(compare, "a long, b long")
