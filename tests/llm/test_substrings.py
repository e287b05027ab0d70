"""Repeated passages against brute force over all windows."""

import hashlib
import random
import re

from tallyspark.llm.substrings import remove_repeats

SCHEMA = "doc_id long, text string, node string, start int"


def brute_force(rows, window=20):
    texts = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for _, t in rows]
    seen, removed = set(), [set() for _ in rows]
    for i in sorted(range(len(rows)), key=lambda i: (rows[i][0] is None, rows[i][0] or 0, i)):
        for s in range(len(texts[i]) - window + 1):
            w = tuple(texts[i][s:s + window])
            if w in seen:
                removed[i].update(range(s, s + window))
            seen.add(w)
    out = []
    for (doc_id, _), words, gone in zip(rows, texts, removed):
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        out.append((doc_id, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return sorted(out, key=str)


def test_removed_words_match_brute_force(spark, tmp_path):
    """Made-up texts with shared passages at all alignments, copies, repeated lines, odd white space and blank texts."""
    rng = random.Random(4)
    words = lambda n: [f"é{rng.randrange(300)}" for _ in range(n)]
    passages = [words(n) for n in (19, 20, 21, 33, 60)]
    rows = [(None, None), (None, "x " * 25), (3, ""), (3, " \n"), (5, "y " * 3000), (6, " ".join(passages[1]))]
    for i in range(150):
        text = words(rng.randrange(60))
        for _ in range(rng.randrange(3)):
            at = rng.randrange(len(text) + 1)
            text[at:at] = rng.choice(passages)
        rows += [(rng.randrange(100), rng.choice([" ", "\n", " \t"]).join(text))] * rng.choice([1, 1, 2])
    path = str(tmp_path / "docs")
    spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).coalesce(1).write.parquet(path)
    got = remove_repeats(spark.read.parquet(path)).collect()
    assert sorted([(r.doc_id, r.n_words, r.n_removed, r.kept_sha256) for r in got], key=str) == brute_force(rows)
    assert all(hashlib.sha256(r.kept_text.encode()).hexdigest() == r.kept_sha256 for r in got if r.kept_text is not None)


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).collect() == []
