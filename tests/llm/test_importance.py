"""Drawing documents that look like a target, against a plain count of every feature."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

from tallyspark.llm import importance


def plain_features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [crc32(" ".join(words[i:i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def plain_resample(docs, target, percent, least_words):
    s, t = (Counter(b for text in texts for b in plain_features(text)[1]) for texts in ([d[1] for d in docs], target))
    S, T = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1.0) * (S + 10000.0) / ((s[b] + 1.0) * (T + 10000.0))))
    rows, open_ = {}, []
    for doc_id, text in docs:
        words, buckets = plain_features(text)
        weight = sum(map(gain, buckets))
        h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows[doc_id] = (len(buckets), weight, score, None)
        if len(words) >= least_words:
            open_.append((-score, doc_id))
    for rank, (_, doc_id) in enumerate(sorted(open_)[:percent * len(open_) // 100], 1):
        rows[doc_id] = (*rows[doc_id][:3], rank)
    return rows


def test_same_as_plain_counting(spark, monkeypatch):
    rng = random.Random(5)
    words = ["Straße", "a1", "the", "The", "naïve", "x-y", "日本", "to", "be", "or", "İ", "K", "e\x7fe", "or not"]
    docs = [(i, " ".join(rng.choices(words, k=rng.choice([0, 1, 2, 19, 20, 21, 60])))) for i in range(300)]
    docs += [(1000, None), (1001, ""), (1002, "- !"), (1003, "to be or not " * 40_000)]
    docs += [(2000 + i, docs[5][1]) for i in range(50)]
    target = ["to be or not to be", "the the", None]
    table = spark.createDataFrame([(a, b, 0.5, "r") for a, b in docs], "doc_id long, text string, score double, rank string")
    monkeypatch.setattr(importance, "SLICE_BYTES", 50)
    found = importance.resample(table.repartition(5), spark.createDataFrame([(t,) for t in target], "text string"), percent=30)
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == plain_resample(docs, target, 30, 20)


def test_slices_carry_words_across(monkeypatch):
    text = " ".join(f"w{i}" for i in range(500)) + " end "
    whole = sorted(b for _, part in importance.features(text.encode()) for b in part.tolist())
    monkeypatch.setattr(importance, "SLICE_BYTES", 3)
    parts = list(importance.features(text.encode()))
    assert len(parts) > 100 and sum(n for n, _ in parts) == 501
    assert sorted(b for _, part in parts for b in part.tolist()) == whole == sorted(plain_features(text)[1])


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two three"), (1, "one two three"), (None, "one")], "doc_id long, text string")
    ranks = [r["rank"] for r in importance.resample(docs, docs.limit(0), percent=100, least_words=1).collect()]
    assert sorted(ranks) == [1, 2, 3]
    assert importance.resample(docs.limit(0), docs).count() == 0
