"""Order reports over order_lines (with shoppers)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.operators import orders as O
from tallyspark.operators import recommendations
from tallyspark.plans.common import table
from tallyspark.session import new_state_dir
from tallyspark.sinks.documents import index_table
from tallyspark.streaming.order_polling import OrderIndex

DEFAULT_EXTRACT_CURSOR = "2024-12-01 00:00:00"


def order_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order: lines, items, gross, discount, tax, shipping, total, cost and margin."""
    return O.order_metrics(table(spark, tables_dir, "order_lines"))


def avg_order_value_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, revenue and revenue per order for each customer segment."""
    return O.avg_order_value_by_segment(table(spark, tables_dir, "order_lines"), table(spark, tables_dir, "shoppers"))


def order_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order documents upserted into an index keyed by order id (a fresh state folder), read back."""
    docs = O.order_documents(table(spark, tables_dir, "order_lines"), table(spark, tables_dir, "shoppers")).drop("order_ts")
    index = index_table(f"{new_state_dir(spark, 'order-index')}/orders", "order_id")
    index.write(docs, 0)
    return index.current(spark)


def incremental_extract(spark: SparkSession, tables_dir: str, after: str = DEFAULT_EXTRACT_CURSOR) -> DataFrame:
    """Order lines newer than the cursor ``after``, with the new high-water mark."""
    return O.incremental_extract(table(spark, tables_dir, "order_lines"), after)


def product_recommendations(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Per customer the ``k`` products not bought yet that most often share orders with bought ones."""
    return recommendations.product_recommendations(table(spark, tables_dir, "order_lines"), k)


def order_index_sync(spark: SparkSession, tables_dir: str, step: str = "180 days") -> DataFrame:
    """One document per order in daily indexes, kept current by polling the order lines until nothing is newer."""
    index = OrderIndex(f"{new_state_dir(spark, 'order-polling')}/index")
    sources = [table(spark, tables_dir, name) for name in ("order_lines", "shoppers", "products")]
    while index.poll(*sources, step=step):
        pass
    return index.documents(spark)


def customer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many customers order again in the months after their first order."""
    return O.customer_retention(table(spark, tables_dir, "order_lines"))
