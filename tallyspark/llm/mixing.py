"""Mixing sources to target weights, in fixed-length blocks of words.

The words of each source form one stream, cut into blocks. The recipe says how
many words a source gives. Those words fill block slots, which are spread over
output shards by multinomial draws. A slot finds its block through a
pseudorandom permutation of the source's block numbers, and one join on the
block number brings slots and documents together.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.llm.stage import WORD, staged
from tallyspark.operators.ordered import running_sum


def share_targets(sizes: list[int], weights: list[float], total: float, repeats: float) -> list[float]:
    """Split ``total`` by weight, none above ``repeats`` times its size.

    What a full source can't take is shared out again among the others.
    """
    targets = [0.0] * len(sizes)
    open_, left = list(range(len(sizes))), float(total)
    while open_:
        scale = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if weights[i] * scale > repeats * sizes[i]]
        for i in full or open_:
            targets[i] = repeats * sizes[i] if full else weights[i] * scale
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_ = [i for i in open_ if i not in full]
    return targets


def cycling_weights(n: int, cycle: tuple[float, ...] = (3, 1, 2)) -> list[float]:
    """Weights for ``n`` sources in order of code points, null last."""
    return [cycle[i % len(cycle)] for i in range(n)]


def mix(docs: DataFrame, weights: Callable[[int], list[float]] = cycling_weights, share: float = 1.5,
        repeats: float = 2.0, block_words: int = 256, shard_words: int = 1 << 20,
        seed: int = 7, row: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Plan a mixture of ``docs`` (``doc_id, source, text``).

    Returns the documents and the pieces of them that the mixture takes:

    * documents: ``row, doc_id, size, source_size, target``, one per input row.
      ``size`` counts words; a null or blank text has none. ``row`` numbers the
      rows in the order of the scan, or is the stored number in the column that the parameter ``row`` names.
    * pieces: ``shard, slot, source_no, row, doc_id, first, words``: which words of
      which document stand in a slot of a shard.

    The mixture has ``share`` times all words. A source gives exactly its
    target, rounded to whole words. No word is taken more than ``repeats``
    times, rounded up. The result depends on the rows, parameters and seed alone.

    The recipe has one line per source and is made on the driver. Documents
    are only counted and joined there by number.
    """
    rows = staged(docs.select(
        (F.col(row) if row else F.monotonically_increasing_id()).alias("row"), "doc_id", "source", F.xxhash64("text").alias("mark"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "mix-rows")
    totals = rows.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    totals.sort(key=lambda r: (r.source is None, r.source or ""))
    sizes, count = [r["size"] for r in totals], sum(r["n"] for r in totals)
    targets = share_targets(sizes, weights(len(sizes)), share * sum(sizes), repeats)
    recipe = rows.sparkSession.createDataFrame(
        [(i, r.source, r["size"], t) for i, (r, t) in enumerate(zip(totals, targets))],
        "source_no int, name string, source_size long, target double")

    named = rows.join(recipe, F.col("source").eqNullSafe(F.col("name"))).drop("source", "name")
    # Documents stand in their source's stream in a shuffled order. Spots cut it
    # into parts of some thousand rows, so a large source is summed by many tasks.
    spots = max(1, count // 20_000)
    named = named.withColumn("spot", F.pmod(F.xxhash64("doc_id", "mark", F.lit(seed)), F.lit(spots)))
    placed = running_sum(named, ["source_no"], ["doc_id", "mark", "row"], F.col("size"), "end", F.col("spot"))
    placed = staged(placed.withColumn("start", F.col("end") - F.col("size")).drop("mark", "spot"), "mix-stream")

    block = F.lit(block_words)
    parts = placed.where("size > 0").select(
        "source_no", "row", "doc_id", "start", "end",
        F.explode(F.expr(f"sequence(start div {block_words}, (end - 1) div {block_words})")).alias("block"))
    shards = max(1, math.ceil(share * sum(sizes) / shard_words))
    slots = _slots(recipe, block_words, shards, seed)
    used_from = F.greatest("start", F.col("block") * block)
    used_to = F.least("end", F.col("block") * block + F.col("take"))
    pieces = slots.join(parts, ["source_no", "block"]).where(used_to > used_from).select(
        "shard", "slot", "source_no", "row", "doc_id", (used_from - F.col("start")).alias("first"),
        (used_to - used_from).alias("words"))
    return placed.select("row", "doc_id", "size", "source_size", "target"), pieces


def _slots(recipe: DataFrame, block_words: int, shards: int, seed: int) -> DataFrame:
    """``source_no, shard, slot, block, take``: one row per block slot of the mixture.

    Slots run through a source's blocks pass by pass, each pass in another
    order. The short block at the end of the stream closes a pass, and the last
    slot takes only the words still missing.
    """
    def draw(batches):
        for batch in batches:
            for r in batch.itertuples():
                size, target = int(r.source_size), round(r.target)
                if not size or not target:
                    continue
                full, tail = divmod(size, block_words)
                blocks = full + (tail > 0)
                passes, rest = divmod(target, size)
                n = passes * blocks + min(math.ceil(rest / block_words), blocks)
                rng = np.random.default_rng([seed, int(r.source_no)])
                counts = rng.multinomial(n, np.full(shards, 1 / shards))
                last = rest - (math.ceil(rest / block_words) - 1) * block_words if rest else 0
                steps = [_step(full, rng) for _ in range(passes + 1)]
                yield pd.DataFrame({
                    "source_no": r.source_no, "shard": np.arange(shards), "begin": np.cumsum(counts) - counts,
                    "n": counts, "full": full, "blocks": blocks, "tail": tail, "total": n, "last": last,
                    "steps": [[s for s, _ in steps]] * shards, "shifts": [[t for _, t in steps]] * shards,
                })[lambda x: x.n > 0]

    drawn = recipe.mapInPandas(draw, "source_no int, shard int, begin long, n long, full long, blocks long, "
                                     "tail long, total long, last long, steps array<long>, shifts array<long>")
    slots = drawn.withColumn("slot", F.explode(F.expr("sequence(begin, begin + n - 1)")))
    slots = slots.selectExpr("*", "slot % blocks AS place", "cast(slot div blocks AS int) AS pass")
    return slots.selectExpr(
        "source_no", "shard", "slot",
        # The product outgrows a long when a source has some billion blocks.
        "CASE WHEN place < full THEN CAST((CAST(steps[pass] AS DECIMAL(19,0)) * place + shifts[pass]) % full AS LONG) ELSE full END AS block",
        f"CASE WHEN slot = total - 1 AND last > 0 THEN last WHEN place < full THEN {block_words} ELSE tail END AS take")


def _step(n: int, rng: np.random.Generator) -> tuple[int, int]:
    """Factor and shift of a permutation ``i -> (factor * i + shift) mod n``."""
    if n < 2:
        return 1, 0
    factor = int(rng.integers(n // 3, n)) or 1
    while math.gcd(factor, n) > 1:
        factor = factor % n + 1
    return factor, int(rng.integers(n))


def taken_words(documents: DataFrame, pieces: DataFrame) -> DataFrame:
    """Each document with ``taken``: the words the mixture takes from it, repeats counted."""
    taken = pieces.groupBy("row").agg(F.sum("words").alias("taken"))
    return documents.join(taken, "row", "left").withColumn("taken", F.coalesce("taken", F.lit(0).cast("long")))


def mixed_text(docs: DataFrame, pieces: DataFrame, row: str = "row") -> DataFrame:
    """The mixture itself: ``shard, slot, source_no, part, doc_id, text``, one row per piece.

    ``part`` orders the pieces of a slot. ``docs`` must be the table that
    ``pieces`` was planned on, with the stored row numbers that ``mix`` was given, in column ``row``.
    """
    order = Window.partitionBy("source_no", "slot").orderBy("row", "first")
    uses = pieces.withColumn("part", F.row_number().over(order)).groupBy("row").agg(F.collect_list(
        F.struct("shard", "slot", "source_no", "part", "first", "words")).alias("uses"))
    texts = docs.select(F.col(row).alias("row"), "doc_id", "text").join(uses, "row")

    def cut(batches):
        for batch in batches:
            for doc_id, text, uses in zip(batch.doc_id, batch.text, batch.uses):
                words = re.findall(WORD, text)
                yield pd.DataFrame([(u["shard"], u["slot"], u["source_no"], u["part"], doc_id,
                                     " ".join(words[u["first"]:u["first"] + u["words"]])) for u in uses],
                                   columns=["shard", "slot", "source_no", "part", "doc_id", "text"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return texts.mapInPandas(cut, f"shard int, slot long, source_no int, part int, doc_id {kind}, text string")
