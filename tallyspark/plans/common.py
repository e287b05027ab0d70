"""Shared table loading for the report jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.operators import clicks as C
from tallyspark.operators import payments as P
from tallyspark.operators import sales as S
from tallyspark.session import use_utc
from tallyspark.sources.tables import read_table, spread


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the folder, read in a UTC session."""
    use_utc(spark)
    return read_table(spark, tables_dir, name)


def sales(spark: SparkSession, tables_dir: str, columns: list[str] | None = None,
          keep: tuple[str, ...] = ("partition", "offset", "timestamp")) -> DataFrame:
    """Decodable sale messages with the named typed fields (all by default) and envelope columns."""
    return S.decoded_sales(spread(table(spark, tables_dir, "sale_messages")), columns, keep)


def payments(spark: SparkSession, tables_dir: str, columns: list[str] | None = None,
             keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Payment messages in all three spellings, normalized to the named columns (all by default), and envelope columns."""
    return P.normalize_payments(spread(table(spark, tables_dir, "payment_messages")), columns, keep)


def clicks(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Clicks with redeliveries removed: one row per event id, as first delivered (the named columns only)."""
    return C.first_deliveries(table(spark, tables_dir, "click_events"), columns)
