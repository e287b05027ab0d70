"""Bucketed per-key scans agree with a plain in-memory scan, including a key spread over many buckets."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from tallyspark.operators.ordered import next_values, previous_value, running_max, running_sum, running_sums


def make_rows(seed=7, n=600):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if rnd.random() < 0.4 else rnd.choice(["a", "b", "c", None])
        rows.append((i, key, rnd.randint(0, 50), rnd.randint(-5, 20)))
    return rows


def brute(rows):
    by_key = defaultdict(list)
    for r in rows:
        by_key[r[1]].append(r)
    out = {}
    for key, rs in by_key.items():
        rs.sort(key=lambda r: (r[2], r[0]))
        total, best = 0, None
        for j, r in enumerate(rs):
            total += r[3]
            best = r[3] if best is None else max(best, r[3])
            nxt = [rs[j + k][3] if j + k < len(rs) else None for k in (1, 2)]
            prev = rs[j - 1][3] if j else None
            out[r[0]] = (total, best, prev, nxt[0], nxt[1])
    return out


def test_scans_match_brute_force(spark):
    rows = make_rows()
    df = spark.createDataFrame(rows, "id long, k string, t int, v int")
    bucket = F.floor(F.col("t") / 4)
    order = ["t", "id"]
    x = running_sum(df, ["k"], order, F.col("v").cast("long"), "run", bucket)
    x = running_max(x, ["k"], order, F.col("v"), "best", bucket)
    x = previous_value(x, ["k"], order, F.col("v"), "prev", bucket)
    x = next_values(x, ["k"], order, F.col("v"), 2, "nxt", bucket)
    x = running_sums(x, ["k"], order, {"run2": F.col("v").cast("long"), "n": F.lit(1)}, bucket)
    got = {r["id"]: (r["run"], r["best"], r["prev"], r["nxt1"], r["nxt2"]) for r in x.collect()}
    assert got == brute(rows)
    assert all(r["run2"] == r["run"] for r in x.collect())
    assert x.count() == len(rows)
