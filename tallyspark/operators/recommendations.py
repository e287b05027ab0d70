"""Products that customers have not bought yet but that often share orders with what they bought."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.sinks.stored import stored


def bought_together(items: DataFrame, block: int = 1000) -> DataFrame:
    """``bought, product_id, together``: the number of orders that hold both of two different products.

    ``items`` has one row per order and product. The products of an order meet in blocks, so
    an order of any size is spread over tasks. Pairs are counted within tasks before they are shuffled.
    """
    sizes = items.groupBy("order_id").agg(F.ceil(F.count("*") / block).alias("blocks"))
    placed = items.join(sizes, "order_id").withColumn("own", F.pmod(F.xxhash64("product_id"), "blocks"))
    other = F.explode(F.expr("sequence(0L, blocks - 1)"))
    left = placed.select("order_id", F.col("own").alias("i"), other.alias("j"), F.col("product_id").alias("bought"))
    right = placed.select("order_id", other.alias("i"), F.col("own").alias("j"), "product_id")
    pairs = left.join(right, ["order_id", "i", "j"]).where("bought != product_id")
    return pairs.groupBy("bought", "product_id").agg(F.count("*").alias("together"))


def best_products(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """For some customers' purchases and the counts of some products: each customer's ``k`` best among these products."""

    def best(purchases: pa.Table, pairs: pa.Table) -> pa.Table:
        names = pc.unique(pairs["product_id"])
        names = names.take(pc.sort_indices(names))
        owned = pc.fill_null(pc.index_in(purchases["bought"], names), -1).to_numpy()
        items = pc.unique(pairs["bought"])
        row = pc.index_in(pairs["bought"], items).to_numpy()
        order = np.argsort(row, kind="stable")
        product = pc.index_in(pairs["product_id"], names).to_numpy()[order]
        together = pairs["together"].to_numpy()[order]
        starts = np.searchsorted(row[order], np.arange(len(items) + 1))

        customers = pc.unique(purchases["customer_id"])
        customer = pc.index_in(purchases["customer_id"], customers).to_numpy()
        by_customer = np.argsort(customer, kind="stable")
        bought = pc.fill_null(pc.index_in(purchases["bought"], items), -1).to_numpy()
        ends = np.searchsorted(customer[by_customer], np.arange(len(customers) + 1))
        found = [(np.empty(0, "int64"),) * 3]
        scores = np.zeros(len(names), "int64")
        for c in range(len(customers)):
            mine = by_customer[ends[c]:ends[c + 1]]
            related = [slice(starts[b], starts[b + 1]) for b in bought[mine] if b >= 0]
            if not related:
                continue
            for r in related:  # a product stands once in the counts of another
                scores[product[r]] += together[r]
            scores[owned[mine][owned[mine] >= 0]] = 0
            seen = np.unique(np.concatenate([product[r] for r in related]))
            points = scores[seen]
            scores[seen] = 0
            least = max(1, np.partition(points, -k)[-k]) if len(points) > k else 1
            top = np.flatnonzero(points >= least)
            top = top[np.argsort(-points[top], kind="stable")][:k]
            found.append((np.full(len(top), c), seen[top], points[top]))
        who, what, score = (np.concatenate(column) for column in zip(*found))
        return pa.table({"customer_id": customers.take(pa.array(who)), "product_id": names.take(pa.array(what)), "score": score})

    return best


def product_recommendations(lines: DataFrame, k: int = 10, buyers_per_task: int = 100_000, pairs_per_task: int = 1_000_000) -> DataFrame:
    """Per customer the ``k`` products not bought yet that most often share orders with bought ones.

    A product's score is the number of shared orders, summed over all products
    that the customer bought. An order belongs to the least customer id among
    its lines. Ranks run by score, then by product id.

    Groups of customers meet slices of the products in tasks that add up the scores in place. Only the best of each slice are
    shuffled, not a row per purchase and product bought with it.
    """
    items = lines.where("product_id IS NOT NULL").select("order_id", "product_id").distinct()
    owners = lines.groupBy("order_id").agg(F.min("customer_id").alias("customer_id")).where("customer_id IS NOT NULL")
    bought = items.join(owners, "order_id").select("customer_id", F.col("product_id").alias("bought")).distinct()
    bought, pairs = stored(bought, "purchases"), stored(bought_together(items), "bought-together")

    cores = lines.sparkSession.sparkContext.defaultParallelism
    groups = max(2 * cores, -(-bought.select("customer_id").distinct().count() // buyers_per_task))
    slices = max(1, -(-pairs.count() // pairs_per_task))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    part = lambda c, n: F.pmod(F.xxhash64(c), F.lit(n)).cast("int")
    buyers = bought.withColumn("group", part("customer_id", groups)).withColumn("slice", every(slices))
    counts = pairs.withColumn("slice", part("product_id", slices)).withColumn("group", every(groups))
    scores = buyers.groupBy("group", "slice").cogroup(counts.groupBy("group", "slice")).applyInArrow(
        best_products(k), "customer_id string, product_id string, score long")
    best = Window.partitionBy("customer_id").orderBy(F.col("score").desc(), "product_id")
    return scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("customer_id", "rank", "product_id", "score")
