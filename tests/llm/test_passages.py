"""Benchmark passages, licence notices and URL verdicts on small made-up rows."""

import random

import pytest

from tallyspark.llm.decontaminate import find_leaks
from tallyspark.llm.licenses import find_licenses
from tallyspark.llm.urls import judge


def weighted(a, b, size=5):
    sets = [{" ".join(w[i:i + size]) for i in range(len(w) - size + 1)} for w in (a, b)]
    weight = lambda s: sum(map(len, s))
    return weight(sets[0] & sets[1]) / weight(sets[0] | sets[1])


def test_leaks_match_brute_force(spark, tmp_path):
    rng = random.Random(1)
    words = lambda n: [f"v{rng.randrange(500)}" for _ in range(n)]
    items = [(i, words(n)) for i, n in enumerate([8, 15, 30, 30, 60, 4, 25])]
    rows = []
    for i in range(240):
        text = words(rng.randrange(0, 120))
        if i % 2:
            passage = list(items[i % 7][1])
            for _ in range(i % 3):
                passage[rng.randrange(len(passage))] = "changed"
            text = text[:20] + passage + text[20:]
        rows.append((i, text))
    expected = set()
    for i, text in rows:
        for k, item in items:
            if len(item) >= 5:
                starts = {max(0, s - k) for k in range(len(item) - 4) for s in range(len(text) - 4)
                          if text[s:s + 5] == item[k:k + 5]}
                best = max((weighted(text[s:s + len(item)], item) for s in starts), default=0)
                if best >= 0.8:
                    expected.add((i, k, round(best, 9)))
    path = str(tmp_path / "docs")
    spark.createDataFrame([(i, "  ".join(t).upper(), 1) for i, t in rows] + [(None, None, 1), (900, "", 1)],
                          "doc_id long, text string, words int").write.parquet(path)
    bench = spark.createDataFrame([(k, " ".join(t)) for k, t in items] + [(50, None)], "item_id long, text string")
    got = find_leaks(spark.read.parquet(path), bench).collect()
    assert {(r.doc_id, r.item_id, round(r.similarity, 9)) for r in got} == expected and len(expected) > 20
    assert find_leaks(spark.read.parquet(path), bench.limit(0)).count() == 0
    assert find_leaks(spark.read.parquet(path).limit(0), bench).count() == 0


def test_licence_notices(spark):
    filler = " ".join(f"w{i}" for i in range(300))
    rows = [(1, f"{filler}\nLicensed under the Apache License, Version 2.0.\n{filler}"), (2, filler), (3, None), (4, ""),
            (5, "Released under the MIT license."), (5, "Released under the MIT license."),
            (6, f"{filler} redistribution and use in source AND binary forms with or without modification are permitted "
                f"provided that these following conditions are met {filler}"),
            (7, "This work is licensed under the GNU General Public License, version 3. Licensed under CC BY-NC 4.0.")]
    got = find_licenses(spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, template string")).collect()
    assert sorted((r.doc_id, r.license) for r in got) == [
        (1, "Apache-2.0"), (5, "MIT"), (5, "MIT"), (7, "CC-BY-NC-4.0"), (7, "GPL-3.0")]
    assert all(r.containment >= 0.8 for r in got)
    assert find_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("chained", [False, True])
def test_blocks_reach_aliases(spark, chained):
    page = lambda to: f'<head><LINK href="{to}" rel="canonical"></head>'
    rows = [(1, "http://a.Example.NET/en/x?q", None), (2, "http://net/de", ""), (3, "http://net", None), (4, None, None),
            (5, "no scheme", "x"), (6, "http://example.com/de/1#a", None), (7, "http://shop.test/1", page("http://b.net/z")),
            (8, "http://shop.test/2", page("/1") if chained else None), (9, "http://example.net/en/y", page("http://b.net/z")),
            (10, "http://notexample.net/en/", None), (10, "http://ü.org/fr/", None),
            (11, "http://old.test/#x", '<meta http-equiv="refresh" content="0; url=http://example.com/de/1">')]
    got = judge(spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, rule string")).collect()
    assert sorted([tuple(r) for r in got], key=str) == sorted([
        (1, "a.example.net", "/en/x", "example.net/en/", "allow"), (2, "net", "/de", "net/", "block"),
        (3, "net", "", None, "allow"), (4, "", "", None, "allow"), (5, "", "", None, "allow"),
        (6, "example.com", "/de/1", "example.com/de/", "block"), (7, "shop.test", "/1", None, "block"),
        (8, "shop.test", "/2", None, "block" if chained else "allow"), (9, "example.net", "/en/y", "example.net/en/", "allow"),
        (10, "notexample.net", "/en/", "net/", "block"), (10, "ü.org", "/fr/", "org/fr/", "allow"),
        (11, "old.test", "/", None, "block")], key=str)
