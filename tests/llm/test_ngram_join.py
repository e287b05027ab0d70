"""The n-gram join against brute force over all pairs, and its guarantee to find every similar pair."""

import random
import re

import numpy as np
import pytest

from tallyspark.llm.ngram_join import shared_ngrams, signatures, size_bands

SCHEMA = "doc_id long, text string, node string, row int"


def brute_force(rows, percent, size=4):
    sets = []
    for _, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    ids = lambda i: [rows[k][0] for k in range(len(rows)) if group[k] == group[i] and rows[k][0] is not None]
    return [(r[0], len(sets[i]), min(ids(i), default=None)) for i, r in enumerate(rows)]


def made_up_rows():
    """Made-up texts: chains of edits, copies, shared beginnings, short, blank and null texts, repeated ids."""
    rng = random.Random(3)
    word = lambda: f"w{rng.randrange(400)}"
    rows = [(None, "one two"), (900, "One two"), (901, "two one"), (902, None), (903, ""), (904, " \t"), (904, "x"),
            (905, "a b c d e"), (906, "a b c d f"), (907, "é É"), (908, "É É"), (909, "r " * 30_000), (910, "r r r r")]
    for base in range(40):
        words = [word() for _ in range(rng.choice([7, 9, 20, 60, 300]))]
        if base % 4 == 0:
            words[:30] = [f"intro{i}" for i in range(30)]
        for _ in range(rng.randrange(1, 6)):
            rows.append((rng.randrange(800), " ".join(words)))
            for _ in range(rng.randrange(4)):
                words[rng.randrange(len(words))] = word()
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("percent", [85, 60])
def test_components_match_brute_force(spark, tmp_path, percent):
    rows = made_up_rows()
    path = str(tmp_path / "docs")
    spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).write.parquet(path)
    got = shared_ngrams(spark.read.parquet(path), percent).collect()
    assert sorted([(r.doc_id, r.n_shingles, r.component_id) for r in got], key=str) == sorted(
        brute_force(rows, percent), key=str)


def test_similar_sets_share_a_signature():
    rng = np.random.default_rng(5)
    for _ in range(4000):
        n = int(rng.integers(7, 120))
        union = rng.integers(0, 1 << 60, n, dtype=np.uint64)
        apart = int(rng.integers(1, n * 15 // 100 + 1))  # at most 15 % of the union is not common
        cut = int(rng.integers(0, apart + 1))
        a, b = np.unique(union[cut:]), np.unique(np.r_[union[:cut], union[apart:]])
        bands = size_bands(85, n)
        assert np.intersect1d(signatures(a, 85, bands), signatures(b, 85, bands)).size


def test_empty_table(spark):
    assert shared_ngrams(spark.createDataFrame([], SCHEMA)).collect() == []
