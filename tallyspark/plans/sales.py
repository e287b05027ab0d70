"""Sales reports over the sale_messages topic table (and shoppers, promotions, targets, budgets)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators import reporting as R
from tallyspark.operators import sales as S
from tallyspark.plans.common import sales, table
from tallyspark.session import new_state_dir
from tallyspark.sinks.documents import index_table
from tallyspark.sinks.stored import stored
from tallyspark.sources.tables import spread
from tallyspark.streaming import sales_job
from tallyspark.streaming.sales_ledger import SalesLedger
from tallyspark.streaming.sales_job import SalesTables, write_totals

# The sale fields that the totals read.
TOTALS = ["product_category", "total_amount", "transaction_date"]


def sales_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decodable sale messages as twelve typed fields with parsed event time."""
    return sales(spark, tables_dir, S.SALE_COLUMNS + ["time_flagged"], ("partition", "offset")).select(
        *S.SALE_COLUMNS, "time_flagged", "partition", "offset")


def sales_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Undecodable sale messages, raw, with the reason, written to a quarantine folder of their own."""
    bad = S.quarantined_sales(spread(table(spark, tables_dir, "sale_messages")))
    path = f"{new_state_dir(spark, 'sales-quarantine')}/quarantine"
    bad.write.parquet(path)
    return spark.read.parquet(path)


def sales_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business-rule check of every decoded sale; valid and rejected sales are written apart (valid=true/false)."""
    v = S.validate_sales(sales(spark, tables_dir, S.SALE_COLUMNS, ("partition", "offset")))
    out = v.select("partition", "offset", "transaction_id", "failed_rules", "valid")
    path = f"{new_state_dir(spark, 'sales-validation')}/checked"
    out.write.partitionBy("valid").parquet(path)
    return spark.read.schema(out.schema).parquet(path).select(*out.columns)


def sale_time_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each decodable sale's time as sent, as a UTC timestamp, as ISO 8601 UTC text, and whether it was flagged."""
    return S.sale_time_normalize(sales(spark, tables_dir, ["transaction_date", "time_flagged", "raw_time"],
                                     ("partition", "offset")))


def sale_line_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sale's total made anew from its price and quantity, beside the total that was sent."""
    fields = ["transaction_id", "product_price", "product_quantity", "total_amount"]
    return S.sale_line_totals(sales(spark, tables_dir, fields, ("partition", "offset")))


def sales_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, how the sales total divides into the transactions table, repeated messages and sales without an id."""
    return S.sales_reconciliation(sales(spark, tables_dir, ["transaction_id", "total_amount", "transaction_date"]))


def sales_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total sales per UTC calendar day of the sale's event time."""
    return S.sales_per_day(sales(spark, tables_dir, TOTALS, ()))


def sales_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total sales per UTC day and product category (null category is a group)."""
    return S.sales_per_category(sales(spark, tables_dir, TOTALS, ()))


def sales_per_category_cumulative(spark: SparkSession, tables_dir: str) -> DataFrame:
    """To-date sales per category under each day with sales."""
    return S.sales_per_category_cumulative(sales(spark, tables_dir, TOTALS, ()))


def sales_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total sales per calendar year and month of event time."""
    return S.sales_per_month(sales(spark, tables_dir, TOTALS, ()))


def category_running_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sale, its category's running total in event-time order."""
    return S.category_running_total(stored(sales(spark, tables_dir, TOTALS, ("partition", "offset")), "running-sales"))


def sales_totals_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the three keyed total tables (created first if absent) and return what they hold, by grain."""
    totals = S.sales_totals_by_grain(sales(spark, tables_dir, TOTALS, ()))
    tables = SalesTables(f"{new_state_dir(spark, 'sales-totals')}/tables")
    tables.ensure(spark)
    write_totals(tables, totals, 0)
    return sales_job.totals(spark, tables.root)


def sales_per_day_by_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sales booked by the broker's arrival date, for reconciliation with wall-clock totals."""
    return S.sales_per_day_by_arrival(sales(spark, tables_dir, ["total_amount"], ("timestamp",)))


def sales_lateness_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late sale messages arrive after their event time, per event day."""
    return S.sales_lateness_report(sales(spark, tables_dir, ["transaction_date"], ("timestamp",)))


def daily_sales_by_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily totals by category, by customer region and by customer segment."""
    return S.daily_sales_by_dimension(sales(spark, tables_dir, TOTALS + ["customer_id"], ()),
                                      table(spark, tables_dir, "shoppers"))


def fiscal_sales(spark: SparkSession, tables_dir: str, start_month: int = 4) -> DataFrame:
    """Totals per fiscal year, quarter and period, for a fiscal year starting in ``start_month``."""
    return S.fiscal_sales(sales(spark, tables_dir, TOTALS, ()), start_month)


def sales_hierarchy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly subtotals down category → brand and region → nation."""
    return S.sales_hierarchy(sales(spark, tables_dir, TOTALS + ["product_brand", "customer_id"], ()),
                             table(spark, tables_dir, "shoppers"))


def regional_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, sale count, share of region and rank per nation."""
    return S.regional_performance(sales(spark, tables_dir, TOTALS + ["customer_id"], ()),
                                  table(spark, tables_dir, "shoppers"))


def business_day_sales(spark: SparkSession, tables_dir: str, zone: str = "America/New_York",
                       day_start: int = 6) -> DataFrame:
    """Daily totals by business day in ``zone``, a day starting at local hour ``day_start``."""
    return S.business_day_sales(sales(spark, tables_dir, TOTALS, ()), zone, day_start)


def sliding_window_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, sum and mean of sale amounts per five-minute window sliding every minute."""
    return S.sliding_window_metrics(sales(spark, tables_dir, TOTALS, ()))


def promotion_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each timed sale with its category's winning promotion and discount."""
    return S.promotion_attribution(sales(spark, tables_dir, ["transaction_id", "product_category", "transaction_date"],
                                         ("partition", "offset")), table(spark, tables_dir, "promotions"))


def transaction_search_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One search document per transaction id, from its latest message, bulk-written to an index keyed by id."""
    docs = S.sale_documents(S.latest_transactions(sales(spark, tables_dir, S.SALE_COLUMNS)))
    index = index_table(f"{new_state_dir(spark, 'transactions-index')}/transactions")
    index.write(docs, 0)
    return index.current(spark)


def transactions_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyed transactions table as the upsert sink converges to it, computed in batch."""
    return S.latest_transactions(sales(spark, tables_dir, S.SALE_COLUMNS))


def sales_table_snapshot(spark: SparkSession, tables_dir: str, snapshot_at: str = "2024-11-25 00:00:00") -> DataFrame:
    """The transactions table after a snapshot and later messages, and what changed since the snapshot."""
    messages = spread(table(spark, tables_dir, "sale_messages"))
    ledger = SalesLedger(new_state_dir(spark, "sales-snapshot"))
    earlier = F.col("timestamp") < F.lit(snapshot_at).cast("timestamp")
    ledger.book(messages.where(earlier), "before the snapshot")
    ledger.snapshot(spark)
    ledger.book(messages.where(~earlier), "after the snapshot")
    return ledger.transactions(spark)


def sales_quarantine_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined sales booked once unknown fields are allowed, and what became of each refused message."""
    ledger = SalesLedger(new_state_dir(spark, "sales-replay"))
    ledger.book(spread(table(spark, tables_dir, "sale_messages")), "all messages")
    ledger.replay(spark)
    return ledger.replayed(spark)


def _daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.sales_per_day(sales(spark, tables_dir, TOTALS, ()))


def daily_target_variance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sales against the daily target: variance and attainment."""
    return R.daily_target_variance(_daily(spark, tables_dir), table(spark, tables_dir, "daily_targets"))


def month_to_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-to-date sales per day and the share of the month's budget and forecast."""
    return R.month_to_date(_daily(spark, tables_dir), table(spark, tables_dir, "monthly_budgets"))


def month_end_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run-rate and previous-month-pattern projections of month-end sales."""
    return R.month_end_projection(_daily(spark, tables_dir))


def period_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's sales against 1 day, 7 days and 12 months earlier."""
    return R.period_comparison(_daily(spark, tables_dir))


def search_facets(spark: SparkSession, tables_dir: str, terms: list[str] | None = None) -> DataFrame:
    """Catalogue search: products whose name has every term, counted per category and brand."""
    return R.search_facets(table(spark, tables_dir, "products"), terms)
