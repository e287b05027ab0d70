"""Clickstream jobs on Structured Streaming.

Each function turns a streaming click DataFrame into a streaming result;
``run_to_files`` starts it with a checkpoint and a file sink, which together
give exactly-once output across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyspark.functions.money import sum_amounts, total
from tallyspark.operators import clicks as C


def enrich_stream(clicks: DataFrame, products: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Stream-static left joins: every click with product and user attributes (static sides re-read per batch)."""
    return C.enrich_clicks(clicks, products, shoppers)


def sessions_stream(clicks: DataFrame, gap: str = "30 minutes", lateness: str | None = "1 hour") -> DataFrame:
    """Sessions emitted once the watermark passes their end (append mode).

    Pass ``lateness=None`` when the stream already carries a watermark on ``ts``.
    """
    e = clicks.filter(F.col("user_id").isNotNull())
    if lateness:
        e = e.withWatermark("ts", lateness)
    g = e.groupBy("user_id", F.session_window("ts", gap).alias("s")).agg(
        F.count(F.lit(1)).alias("event_count"), total(sum_amounts(C.purchase_value())).alias("revenue"))
    return g.select("user_id", F.col("s.start").alias("session_start"),
                    F.col("s.end").alias("session_window_end"), "event_count", "revenue")


def dedupe_stream(clicks: DataFrame, lateness: str | None = "1 day", time_col: str = "ingest_ts") -> DataFrame:
    """Drop redelivered events; each event id is remembered only within the watermark's lateness.

    Pass ``lateness=None`` when the stream already carries a watermark.
    """
    watermarked = clicks.withWatermark(time_col, lateness) if lateness else clicks
    return watermarked.dropDuplicatesWithinWatermark(["event_id"])


def abandoned_carts_stream(clicks: DataFrame, horizon_hours: int = 24, lateness: str | None = "1 hour") -> DataFrame:
    """Carts with no purchase of the same product by the same user within the horizon.

    A watermarked left-outer interval join: a cart is emitted with a null
    purchase once the watermark passes its horizon. Pass ``lateness=None``
    when the stream already carries a watermark on ``ts``.
    """
    keyed = clicks.filter(F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
    carts = (keyed.filter(F.col("event_type") == "add_to_cart")
             .select(F.col("event_id").alias("cart_id"), F.col("user_id").alias("c_user"),
                     F.col("product_id").alias("c_product"), F.col("ts").alias("cart_ts")))
    buys = (keyed.filter(F.col("event_type") == "purchase")
            .select(F.col("event_id").alias("buy_id"), F.col("user_id").alias("b_user"),
                    F.col("product_id").alias("b_product"), F.col("ts").alias("buy_ts")))
    if lateness:
        carts = carts.withWatermark("cart_ts", lateness)
        buys = buys.withWatermark("buy_ts", lateness)
    cond = ((F.col("c_user") == F.col("b_user")) & (F.col("c_product") == F.col("b_product"))
            & (F.col("buy_ts") > F.col("cart_ts"))
            & (F.col("buy_ts") <= F.col("cart_ts") + F.expr(f"INTERVAL {int(horizon_hours)} HOURS")))
    joined = carts.join(buys, cond, "leftOuter")
    return joined.filter(F.col("buy_id").isNull()).select(
        "cart_id", F.col("c_user").alias("user_id"), F.col("c_product").alias("product_id"), "cart_ts",
        F.to_date("cart_ts").alias("cart_date"))


def run_to_files(df: DataFrame, path: str, checkpoint: str, mode: str = "append",
                 available_now: bool = True) -> StreamingQuery:
    """Write a streaming result to Parquet files with a checkpoint (exactly-once file sink)."""
    w = df.writeStream.format("parquet").outputMode(mode).option("path", path).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 second")
    return w.start()
