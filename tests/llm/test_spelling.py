"""Spelling variants against the comparison of all pairs of words by edit distance."""

import random
from collections import Counter

import pytest

from tallyspark.llm import spelling


def one_edit(a, b):
    """Whether one inserted, deleted or replaced letter turns one word into the other."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_variants(counts):
    rows, forms = {}, {}
    for word, n in counts.items():
        near = [w for w in counts if one_edit(word, w)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= 10 * n else None
        rows[word] = (n, len(near), counts[best] if forms[word] else None)
    def root(word):
        return root(forms[word]) if forms[word] else word
    return {w: (forms[w], root(w), *rows[w]) for w in rows}


@pytest.mark.parametrize("tile", [2, 512])
def test_same_as_all_pairs(spark, tile, monkeypatch):
    rng = random.Random(11)
    base = ["aaaaaaa", "aaaaaaaa", "abababab", "colouréx", "straßen", "unbelievably"]
    words = set(base)
    for _ in range(600):
        w = list(rng.choice(sorted(words)))
        at = rng.randrange(len(w))
        rng.choice([lambda: w.insert(at, rng.choice("abéz")), lambda: w.pop(at), lambda: w.__setitem__(at, rng.choice("abéz"))])()
        if len(w) >= 7:
            words.add("".join(w))
    counts = {w: rng.choice([2, 2, 3, 20, 30, 200, 2000, 20_000]) for w in sorted(words)}
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    monkeypatch.setattr(spelling.near_words, "__defaults__", (tile,))
    found = spelling.variant_forms(table).collect()
    assert len(found) == len(counts)
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found} == plain_variants(counts)


def test_words_of_texts(spark):
    texts = ["Colours, COLOURS colour; ÉCOLOGIE écologie", None, "", "colours1colours " * 3, "x" * 100_000]
    docs = spark.createDataFrame([(i, t, "w") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    counts = Counter(r.word for r in spelling.letter_runs(docs).collect())
    assert counts == {"colours": 8, "Écologie": 1, "écologie": 1, "x" * 100_000: 1}
    found = {r.word: r for r in spelling.spelling_variants(spelling.letter_runs(docs)).collect()}
    assert set(found) == {"colours"} and found["colours"].root == "colours" and found["colours"].n_near == 0


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string")).count() == 0
