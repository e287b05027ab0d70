"""Exact duplicates against a plain-Python grouping, with colliding hashes and odd rows."""

import hashlib
import re

import pytest

from tallyspark.llm.exact_dedup import build_index, exact_duplicates

SCHEMA = "doc_id long, text string, row string, key int"
# Made-up texts: copies that differ in white space, blanks, nulls, repeated rows and ids.
ROWS = [(1, "a b c"), (2, "a  b\tc"), (3, "abc"), (4, None), (5, ""), (6, " \n\x0b"), (7, "A b c"), (7, "A b c"),
        (None, "x y"), (9, "x y"), (9, "xy "), (10, "a b"), (11, "ab"), (12, "z" * 50_000), (13, "z " * 50_000)]


def expected(rows):
    plain = [re.sub(r"[\x20\x09-\x0D]", "", t or "") for _, t in rows]
    out = []
    for (doc_id, text), p in zip(rows, plain):
        group = [(-len(t or ""), i is None, i or 0) for (i, t), q in zip(rows, plain) if q == p]
        best = min(group)
        out.append((doc_id, None if best[1] else best[2], len(group), hashlib.sha256(p.encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("bits", [1, 64])
def test_groups_match_plain_python(spark, bits):
    docs = spark.createDataFrame([(*r, "other", 1) for r in ROWS], SCHEMA)
    got = exact_duplicates(docs, hash_bits=bits).collect()
    assert sorted([(r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got], key=str) == expected(ROWS)
    kept = [r for r in got if r.kept]
    assert len(kept) == len({r.text_sha256 for r in got}) == len({r.text_sha256 for r in kept})
    assert all(r.doc_id == r.keep_id for r in kept)


def test_empty_table(spark):
    assert exact_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


def test_overfull_buckets_split_along_hash_prefixes(spark):
    docs = spark.range(3000).selectExpr("id AS doc_id", "concat('text ', id) AS text")
    index = build_index(docs, bucket_rows=100)[1].collect()
    held, depth = {}, {}
    for r in index:
        held[r.bucket] = held.get(r.bucket, 0) + 1
        depth[r.bucket] = r.depth
    assert len(index) == 3000 and max(held.values()) <= 100
    assert sum(0.5 ** d for d in depth.values()) == 1  # the buckets tile the key space
