"""Clickstream reports over click_events (with products and shoppers)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.operators import clicks as C
from tallyspark.plans.common import clicks, table
from tallyspark.session import new_state_dir
from tallyspark.sinks.documents import read_daily_index, write_daily_index

# The click columns that purchase revenue and event-time reports read.
PURCHASE_COLUMNS = ["event_type", "ts", "price", "quantity"]


def click_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every click with product category and brand and the user's segment and region."""
    return C.enrich_clicks(table(spark, tables_dir, "click_events"), table(spark, tables_dir, "products"),
                           table(spark, tables_dir, "shoppers"))


def click_event_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each click tagged as an orders, products or users event."""
    return C.split_events(table(spark, tables_dir, "click_events"))


def event_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per click event id, as first delivered."""
    return clicks(spark, tables_dir)


def conversion_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category, users with any event on its products and those who purchased."""
    return C.conversion_by_category(clicks(spark, tables_dir, ["user_id", "product_id", "event_type"]), table(spark, tables_dir, "products"))


def conversion_by_category_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conversion per category with fixed-size distinct-count sketches."""
    return C.conversion_by_category_approx(clicks(spark, tables_dir, ["user_id", "product_id", "event_type"]),
                                           table(spark, tables_dir, "products"))


def product_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views, cart additions, purchases and view-to-purchase ratio per product."""
    return C.product_performance(clicks(spark, tables_dir, ["product_id", "event_type"]))


def conversion_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users reaching each funnel step in order within 24 hours of their first product view."""
    return C.conversion_funnel(clicks(spark, tables_dir, ["user_id", "event_type", "ts"]))


def user_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 most frequent runs of three consecutive event types."""
    return C.user_paths(clicks(spark, tables_dir, ["user_id", "event_type", "ts"]))


def user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User sessions split at 30 minutes of inactivity: start, end, events, revenue."""
    return C.user_sessions(clicks(spark, tables_dir, PURCHASE_COLUMNS + ["user_id"]))


def user_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event, the user's running count and spend since the state last expired (1 hour)."""
    return C.user_state(clicks(spark, tables_dir, PURCHASE_COLUMNS + ["user_id"]))


def cart_abandonment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, carts not followed within 24 hours by a purchase of the product, and the rate."""
    return C.cart_abandonment(clicks(spark, tables_dir, ["user_id", "product_id", "event_type", "ts"]))


def peak_hours(spark: SparkSession, tables_dir: str, zone: str = "UTC") -> DataFrame:
    """Events, purchases and revenue per ISO weekday and local hour."""
    return C.peak_hours(clicks(spark, tables_dir, PURCHASE_COLUMNS), zone)


def processing_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event hour: count, mean, median, p95 and max of ingest minus event time."""
    return C.processing_latency(clicks(spark, tables_dir, ["ts", "ingest_ts"]))


def processing_latency_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latency report with bounded-memory percentile sketches."""
    return C.processing_latency_approx(clicks(spark, tables_dir, ["ts", "ingest_ts"]))


def executive_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily revenue, purchases, views, conversion and seven-day revenue."""
    return C.executive_kpis(clicks(spark, tables_dir, PURCHASE_COLUMNS))


def click_daily_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click documents written into one folder per daily index (a fresh state folder), read back."""
    enriched = C.enrich_clicks(clicks(spark, tables_dir, ["event_type", "user_id", "product_id", "ts"]), table(spark, tables_dir, "products"),
                               table(spark, tables_dir, "shoppers"))
    docs = C.click_documents(enriched)
    path = f"{new_state_dir(spark, 'click-index')}/indexes"
    write_daily_index(docs, path)
    return read_daily_index(spark, path, docs.schema, ["doc_id"])
