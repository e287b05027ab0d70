"""Per-key scans in time order that stay parallel when one key is huge.

A window partitioned by a key alone puts every row of that key in one task.
Here each key is cut into time buckets (for example its hours); the scan runs
inside each (key, bucket), and a small table of per-bucket summaries carries
what earlier buckets contributed. The bucket must not decrease along the
ordering.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.money import PARTS, total


def _null_safe_join(left: DataFrame, right: DataFrame, cols: list[str], how: str = "inner") -> DataFrame:
    """Join on columns where null equals null, keeping the left copies of the key columns."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in cols],
                     *[c for c in right.columns if c not in cols])
    cond = reduce(lambda a, b: a & b, [left[c].eqNullSafe(r[f"_r_{c}"]) for c in cols])
    return left.join(r, cond, how).drop(*[f"_r_{c}" for c in cols])


def running_sum(df: DataFrame, keys: list[str], order: list[Column | str], value: Column,
                out: str, bucket: Column) -> DataFrame:
    """Add ``out``: the sum of ``value`` over rows of the same keys up to and including this row.

    Null keys form their own groups. ``value`` is summed as given; for money see ``running_total``.
    """
    return _running(df, keys, order, value, out, bucket, F.sum)


def running_total(df: DataFrame, keys: list[str], order: list[Column | str], value: Column,
                  out: str, bucket: Column) -> DataFrame:
    """Add ``out``: the running sum of money ``value`` (an ``amount`` in parts) as a double."""
    parts = {f"_{p}": value[p] for p in PARTS}
    x = running_sums(df, keys, order, parts, bucket)
    return x.withColumn(out, total(F.struct(*[F.col(f"_{p}").alias(p) for p in PARTS]))).drop(*parts)


def running_sums(df: DataFrame, keys: list[str], order: list[Column | str], values: dict[str, Column],
                 bucket: Column) -> DataFrame:
    """Several running sums over the same keys and order in one pass: ``{out: value}``."""
    x = df.withColumn("_bucket", bucket)
    names = list(values)
    for i, n in enumerate(names):
        x = x.withColumn(f"_v{i}", values[n])
    in_bucket = Window.partitionBy(*keys, "_bucket")
    upto = in_bucket.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    x = x.select("*", *[F.sum(f"_v{i}").over(upto).alias(f"_l{i}") for i in range(len(names))],
                 *[F.sum(f"_v{i}").over(in_bucket).alias(f"_t{i}") for i in range(len(names))])
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = x.groupBy(*keys, "_bucket").agg(*[F.max(f"_t{i}").alias(f"_t{i}") for i in range(len(names))])
    carry = carry.select(*keys, "_bucket", *[F.sum(f"_t{i}").over(before).alias(f"_c{i}") for i in range(len(names))])
    joined = _null_safe_join(x, carry, keys + ["_bucket"])
    for i, n in enumerate(names):
        zero = F.lit(0).cast(joined.schema[f"_l{i}"].dataType)
        joined = joined.withColumn(n, F.col(f"_l{i}") + F.coalesce(F.col(f"_c{i}"), zero))
    helpers = ["_bucket"] + [f"_{p}{i}" for p in "vltc" for i in range(len(names))]
    return joined.drop(*helpers)


def running_max(df: DataFrame, keys: list[str], order: list[Column | str], value: Column,
                out: str, bucket: Column) -> DataFrame:
    """Add ``out``: the greatest non-null ``value`` over rows of the same keys up to and including this row."""
    return _running(df, keys, order, value, out, bucket, F.max)


def _running(df, keys, order, value, out, bucket, fn) -> DataFrame:
    x = df.withColumn("_bucket", bucket).withColumn("_v", value)
    in_bucket = Window.partitionBy(*keys, "_bucket")
    x = (x.withColumn("_local", fn("_v").over(in_bucket.orderBy(*order)
                                              .rowsBetween(Window.unboundedPreceding, 0)))
         .withColumn("_bucket_total", fn("_v").over(in_bucket)))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = (x.groupBy(*keys, "_bucket").agg(F.max("_bucket_total").alias("_bucket_total"))
             .withColumn("_carry", fn("_bucket_total").over(before))
             .drop("_bucket_total"))
    joined = _null_safe_join(x, carry, keys + ["_bucket"])
    if fn is F.sum:
        total = F.col("_local") + F.coalesce(F.col("_carry"), F.lit(0).cast(joined.schema["_local"].dataType))
    else:
        total = F.greatest(F.col("_local"), F.col("_carry"))
    return joined.withColumn(out, total).drop("_bucket", "_v", "_local", "_bucket_total", "_carry")


def previous_value(df: DataFrame, keys: list[str], order: list[Column | str], value: Column,
                   out: str, bucket: Column) -> DataFrame:
    """Add ``out``: ``value`` of the previous row of the same keys in ``order`` (null for the first)."""
    x = df.withColumn("_bucket", bucket).withColumn("_v", value)
    in_bucket = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    x = x.withColumn("_lag", F.lag("_v").over(in_bucket)).withColumn("_rn", F.row_number().over(in_bucket))
    # The last value of each bucket, handed to the first row of the next non-empty bucket.
    last_rows = x.withColumn("_last_rn", F.max("_rn").over(Window.partitionBy(*keys, "_bucket")))
    tails = (last_rows.filter(F.col("_rn") == F.col("_last_rn"))
             .select(*keys, "_bucket", F.col("_v").alias("_tail")))
    tails = (tails.withColumn("_carry", F.lag("_tail").over(Window.partitionBy(*keys).orderBy("_bucket")))
             .drop("_tail"))
    joined = _null_safe_join(x, tails, keys + ["_bucket"])
    prev = F.when(F.col("_rn") == 1, F.col("_carry")).otherwise(F.col("_lag"))
    return joined.withColumn(out, prev).drop("_bucket", "_v", "_lag", "_rn", "_carry")


def next_values(df: DataFrame, keys: list[str], order: list[Column | str], value: Column,
                n: int, prefix: str, bucket: Column) -> DataFrame:
    """Add ``{prefix}1`` .. ``{prefix}n``: ``value`` of the next n rows of the same keys in ``order``.

    Inside a bucket the values come from a window. The last n rows of each
    bucket take theirs from a small table holding only the first and last n
    rows of every bucket, in which the rows that follow are exactly the true
    next rows.
    """
    x = df.withColumn("_bucket", bucket).withColumn("_v", value)
    in_bucket = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    x = (x.withColumn("_rn", F.row_number().over(in_bucket))
         .withColumn("_cnt", F.count(F.lit(1)).over(Window.partitionBy(*keys, "_bucket"))))
    for i in range(1, n + 1):
        x = x.withColumn(f"_lead{i}", F.lead("_v", i).over(in_bucket))
    edge = x.filter((F.col("_rn") <= n) | (F.col("_rn") > F.col("_cnt") - n)).select(
        *keys, "_bucket", "_rn", "_cnt", "_v")
    across = Window.partitionBy(*keys).orderBy("_bucket", "_rn")
    edge = edge.select(*keys, "_bucket", "_rn", "_cnt",
                       *[F.lead("_v", i).over(across).alias(f"_edge{i}") for i in range(1, n + 1)])
    tails = edge.filter(F.col("_rn") > F.col("_cnt") - n).drop("_cnt")
    joined = _null_safe_join(x, tails, keys + ["_bucket", "_rn"], "left")
    for i in range(1, n + 1):
        joined = joined.withColumn(f"{prefix}{i}", F.when(F.col("_rn") > F.col("_cnt") - n, F.col(f"_edge{i}"))
                                   .otherwise(F.col(f"_lead{i}")))
    drop = ["_bucket", "_v", "_rn", "_cnt"] + [f"_lead{i}" for i in range(1, n + 1)] + [f"_edge{i}" for i in range(1, n + 1)]
    return joined.drop(*drop)
