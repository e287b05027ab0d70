"""The sales job: decode the sales topic and keep the transactions table, totals, search index and quarantine current.

Two queries share the decoded stream:

* a stateless ``foreachBatch`` that quarantines undecodable messages, upserts
  the transactions table (latest message per transaction id) and indexes one
  search document per transaction id;
* one grouping-sets aggregation in update mode that keeps the per-day and
  category, per-day and per-month totals, replacing each changed total.

Every write goes to its batch id's folder, so a replayed batch changes nothing,
and the current tables are the latest row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tallyspark.operators import sales as S
from tallyspark.sinks.changelog import ChangelogTable
from tallyspark.sinks.documents import console_tap
from tallyspark.sources.topics import read_topic_stream

TRANSACTION_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.StringType()), T.StructField("product_id", T.StringType()),
    T.StructField("product_name", T.StringType()), T.StructField("product_category", T.StringType()),
    T.StructField("product_price", T.DoubleType()), T.StructField("product_quantity", T.IntegerType()),
    T.StructField("product_brand", T.StringType()), T.StructField("total_amount", T.DoubleType()),
    T.StructField("currency", T.StringType()), T.StructField("customer_id", T.StringType()),
    T.StructField("transaction_date", T.TimestampType()), T.StructField("payment_method", T.StringType()),
    T.StructField("timestamp", T.TimestampType()), T.StructField("offset", T.LongType()),
    T.StructField("partition", T.IntegerType()),
])
TOTAL_SCHEMAS = {
    "sales_per_category": T.StructType([T.StructField("transaction_date", T.DateType()),
                                        T.StructField("category", T.StringType()),
                                        T.StructField("total_sales", T.DoubleType())]),
    "sales_per_day": T.StructType([T.StructField("transaction_date", T.DateType()),
                                   T.StructField("total_sales", T.DoubleType())]),
    "sales_per_month": T.StructType([T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType()),
                                     T.StructField("total_sales", T.DoubleType())]),
}
TOTAL_KEYS = {"sales_per_category": ["transaction_date", "category"], "sales_per_day": ["transaction_date"],
              "sales_per_month": ["year", "month"]}
GRAIN_TABLE = {"category_day": "sales_per_category", "day": "sales_per_day", "month": "sales_per_month"}


class SalesTables:
    """The job's targets under one folder: transactions, the three totals, documents and quarantine."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.transactions = ChangelogTable(f"{self.root}/transactions", ["transaction_id"],
                                           ["timestamp", "offset", "partition"])
        self.documents = ChangelogTable(f"{self.root}/documents", ["doc_id"], ["timestamp", "offset", "partition"])
        self.totals = {name: ChangelogTable(f"{self.root}/{name}", keys) for name, keys in TOTAL_KEYS.items()}
        self.quarantine = ChangelogTable(f"{self.root}/quarantine", ["partition", "offset"])

    def ensure(self, spark: SparkSession) -> None:
        """Create the four keyed tables once, if absent, before the queries start."""
        self.transactions.ensure(spark, TRANSACTION_SCHEMA)
        for name, table in self.totals.items():
            table.ensure(spark, TOTAL_SCHEMAS[name])


def _write_records(tables: SalesTables, decoded: DataFrame, batch_id: int, tap_rows: int = 0) -> None:
    decoded, rows = decoded.persist(), None
    try:
        if tap_rows:
            console_tap(decoded.filter(F.col("reject_reason").isNull()).select(*S.SALE_COLUMNS), tap_rows)
        bad = decoded.filter(F.col("reject_reason").isNotNull()).select(
            "partition", "offset", F.col("key").cast("string").alias("key"), "value", F.col("reject_reason").alias("reason"))
        tables.quarantine.write(bad, batch_id)
        good = decoded.filter(F.col("reject_reason").isNull() & F.col("transaction_id").isNotNull())
        rec = F.struct(*S.SALE_COLUMNS, "timestamp", "offset", "partition")
        latest = good.groupBy("transaction_id").agg(F.max_by(rec, F.struct("timestamp", "offset", "partition")).alias("r"))
        rows = latest.select("r.*").persist()
        tables.transactions.write(rows, batch_id)
        tables.documents.write(S.sale_documents(rows, keep=("timestamp", "offset", "partition")), batch_id)
    finally:
        if rows is not None:
            rows.unpersist()
        decoded.unpersist()


def write_totals(tables: SalesTables, totals: DataFrame, batch_id: int) -> None:
    totals = totals.persist()
    try:
        for grain, name in GRAIN_TABLE.items():
            cols = TOTAL_KEYS[name] + ["total_sales"]
            tables.totals[name].write(totals.filter(F.col("grain") == grain).select(*cols), batch_id)
    finally:
        totals.unpersist()


def start(spark: SparkSession, source: dict, target_root: str, checkpoint: str, available_now: bool = True,
          interval: str = "10 seconds", max_files_per_trigger: int | None = None, spread_to: int | None = None,
          tap_rows: int = 0) -> list[StreamingQuery]:
    """Create the tables, then start the record query and the totals query.

    ``available_now`` processes what is there and stops; otherwise a
    micro-batch runs every ``interval``. ``spread_to`` repartitions each
    micro-batch before decoding, for sources with fewer partitions than cores.
    ``tap_rows`` > 0 prints that many decoded sales of each micro-batch.
    """
    tables = SalesTables(target_root)
    tables.ensure(spark)
    envelope = read_topic_stream(spark, source, max_files_per_trigger)
    if spread_to:
        envelope = envelope.repartition(spread_to)
    decoded = S.decode_sales(envelope)

    def trig(w):
        return w.trigger(availableNow=True) if available_now else w.trigger(processingTime=interval)

    records = trig(decoded.writeStream.foreachBatch(lambda df, b: _write_records(tables, df, b, tap_rows))
                   .option("checkpointLocation", f"{checkpoint}/records")).start()
    # The totals query decodes only the three fields it sums by; each query parses its own stream.
    sales = S.decoded_sales(envelope, ["product_category", "total_amount", "transaction_date"], ())
    totals = trig(S.sales_totals_by_grain(sales).writeStream.outputMode("update")
                  .foreachBatch(lambda df, b: write_totals(tables, df, b))
                  .option("checkpointLocation", f"{checkpoint}/totals")).start()
    return [records, totals]


def totals(spark: SparkSession, target_root: str) -> DataFrame:
    """The three current total tables as (grain, transaction_date, category, year, month, total_sales)."""
    tables = SalesTables(target_root)
    rows = None
    for grain, name in GRAIN_TABLE.items():
        cur = tables.totals[name].current(spark)
        part = cur.select(F.lit(grain).alias("grain"), *[
            (F.col(c) if c in cur.columns else F.lit(None).cast(t)).alias(c)
            for c, t in (("transaction_date", "date"), ("category", "string"), ("year", "int"), ("month", "int"))],
            "total_sales")
        rows = part if rows is None else rows.unionByName(part)
    return rows


def transactions(spark: SparkSession, target_root: str) -> DataFrame:
    """The current transactions table."""
    cur = SalesTables(target_root).transactions.current(spark)
    return cur.select(*S.SALE_COLUMNS)
