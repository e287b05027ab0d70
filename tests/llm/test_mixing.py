"""Source mixtures: targets, exact word counts and the mixed text itself."""

import re
from collections import Counter

from tallyspark.llm.mixing import cycling_weights, mix, mixed_text, share_targets, taken_words
from tallyspark.llm.stage import with_rows

SCHEMA = "doc_id long, source string, text string, size string, target int"


def documents(spark):
    """Made-up documents: one large source, small ones, a null source, blank and null texts, repeated rows."""
    rows = [(i, "big" if i % 3 else f"s{i % 4}", " ".join(f"w{i}-{k}" for k in range(i % 90)), "x", 1) for i in range(400)]
    rows += [(500, None, "only three words", "x", 1), (501, None, None, "x", 1), (502, "tiny", "one", "x", 1),
             (503, "blank", " \n", "x", 1), (7, "big", "same id", "x", 1), (504, "s1", "r r r", "x", 1),
             (504, "s1", "r r r", "x", 1), (None, "s1", "no id", "x", 1), (505, "long", "w " * 20_000, "x", 1)]
    return spark.createDataFrame(rows, SCHEMA), rows


def test_targets_share_out_what_full_sources_leave():
    assert share_targets([100, 100, 100], [3, 1, 2], 300, 2) == [150, 50, 100]
    assert share_targets([10, 100, 100], [3, 1, 2], 200, 2) == [20, 60, 120]
    assert share_targets([10, 10], [1, 5], 100, 2) == [20, 20]
    assert share_targets([0, 10], [1, 1], 15, 2) == [0, 15]
    assert share_targets([], [], 0, 2) == []


def test_sources_give_their_targets_and_documents_at_most_twice(spark, tmp_path):
    docs, rows = documents(spark)
    docs.write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    planned, pieces = mix(docs, block_words=16, shard_words=3000)
    got = taken_words(planned, pieces).collect()
    size = lambda t: len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))
    assert Counter((r.doc_id, r["size"]) for r in got) == Counter((i, size(t)) for i, _, t, *_ in rows)
    assert all(r.taken <= 2 * r["size"] for r in got)
    by = {}
    for r in got:
        by.setdefault((r.source_size, r.target), []).append(r.taken)
    names = sorted({r[1] for r in rows}, key=lambda s: (s is None, s or ""))
    sizes = [sum(size(t) for _, s, t, *_ in rows if s == n) for n in names]
    targets = share_targets(sizes, cycling_weights(len(names)), 1.5 * sum(sizes), 2)
    assert set(by) == set(zip(sizes, targets))
    assert all(abs(sum(taken) - target) <= 0.5 for (_, target), taken in by.items())
    again = taken_words(*mix(docs, block_words=16, shard_words=3000)).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))

    numbered = with_rows(docs, "doc_id", "source", "text")
    _, pieces = mix(numbered, block_words=16, shard_words=3000, row="row")
    text = mixed_text(numbered, pieces).collect()
    assert sum(len(r.text.split()) for r in text) == sum(r.taken for r in got)
    assert len({r.shard for r in text}) > 3
    slots = Counter()
    for r in text:
        slots[r.source_no, r.slot] += len(r.text.split())
    assert max(slots.values()) == 16


def test_empty_table(spark):
    planned, pieces = mix(spark.createDataFrame([], SCHEMA))
    assert taken_words(planned, pieces).collect() == [] and pieces.collect() == []
