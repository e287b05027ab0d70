"""Windowed sales metrics on a stream, emitted once the watermark closes each window."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.money import exact_sum
from tallyspark.operators import sales as S


def sliding_metrics_stream(sales: DataFrame, size: str = "5 minutes", slide: str = "1 minute",
                           lateness: str = "10 minutes") -> DataFrame:
    """Count, sum and mean per sliding event-time window; late sales within the lateness still count."""
    c = S.counted_sales(sales).select("transaction_date", "total_amount").withWatermark(
        "transaction_date", lateness)
    g = c.groupBy(F.window("transaction_date", size, slide).alias("w")).agg(
        F.count(F.lit(1)).alias("sales_count"), exact_sum("total_amount").alias("total_amount"))
    return g.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "sales_count",
                    "total_amount", (F.col("total_amount") / F.col("sales_count")).alias("mean_amount"))


def business_day_stream(sales: DataFrame, zone: str = "America/New_York", day_start: int = 6,
                        lateness: str = "2 hours") -> DataFrame:
    """Tumbling business-day totals in ``zone``; the watermark runs on the shifted local time.

    The extra hour of lateness beyond the allowed delay covers days that are
    25 hours long when daylight saving ends.
    """
    local = F.from_utc_timestamp(F.col("transaction_date"), zone) - F.make_dt_interval(F.lit(0), F.lit(day_start))
    c = S.counted_sales(sales).select(local.alias("local_ts"), "total_amount").withWatermark(
        "local_ts", lateness)
    g = c.groupBy(F.window("local_ts", "1 day").alias("w")).agg(
        exact_sum("total_amount").alias("total_sales"), F.count(F.lit(1)).alias("sales_count"))
    return g.select(F.to_date("w.start").alias("business_day"), "total_sales", "sales_count")
