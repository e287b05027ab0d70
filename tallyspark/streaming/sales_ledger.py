"""Sales tables that can be cut back to a snapshot, and that take quarantined sales in later.

They hold the latest message of each transaction, the sums behind the totals, and the messages in
quarantine. Sums are stored as what each step adds, so every message counts exactly once: a booking
is known by its name, and a recovered message is marked in the same step that books it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.money import sum_amounts, total
from tallyspark.operators import sales as S
from tallyspark.sinks.ledger import Ledger

ORDER = ["timestamp", "offset", "partition"]
MESSAGE = ["partition", "offset"]
GRAIN = ["grain", "transaction_date", "category", "year", "month"]
ENVELOPE = "partition int, offset long, timestamp timestamp"
FIELDS = ("transaction_id string, product_id string, product_name string, product_category string, product_price double, "
          "product_quantity int, product_brand string, total_amount double, currency string, customer_id string, "
          "transaction_date timestamp, payment_method string")
SCHEMAS = {
    "transactions": f"{FIELDS}, {ENVELOPE}",
    "amounts": "grain string, transaction_date date, category string, year int, month int, "
               "amount struct<whole: decimal(38,0), part: decimal(38,18), large: double>",
    "quarantine": f"{ENVELOPE}, key binary, value binary, reason string, recovered boolean, "
                  "transaction_id string, transaction_date timestamp, total_amount double",
}


def _latest(rows: DataFrame, keys: list[str], order: Column, *more: Column) -> DataFrame:
    """The last row of each key by ``order``, and further aggregates."""
    fields = [c for c in rows.columns if c != "later"]
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*fields), order).alias("r"), *more).drop(*keys)


class SalesLedger:
    """The sales tables under one folder."""

    def __init__(self, root: str):
        self.ledger = Ledger(root, SCHEMAS)

    def _entries(self, sales: DataFrame) -> dict[str, DataFrame]:
        known = sales.where("transaction_id IS NOT NULL").select(*S.SALE_COLUMNS, *ORDER)
        return {"transactions": _latest(known, ["transaction_id"], F.struct(*ORDER)).select("r.*"), "amounts": S.sales_amounts_by_grain(sales)}

    def book(self, messages: DataFrame, name: str) -> None:
        """Take in sale messages. A name that was booked before is skipped."""
        spark = messages.sparkSession
        if self.ledger.has(spark, name):
            return
        decoded = S.decode_sales(messages).persist()
        try:
            bad = decoded.where("reject_reason IS NOT NULL").withColumns({"reason": F.col("reject_reason"), "recovered": F.lit(False)})
            nothing = {c: F.lit(None) for c in ("transaction_id", "transaction_date", "total_amount")}
            self.ledger.write(spark, {**self._entries(decoded.where("reject_reason IS NULL")), "quarantine": bad.withColumns(nothing)}, name)
        finally:
            decoded.unpersist()

    def replay(self, spark: SparkSession) -> None:
        """Book quarantined sales that are sound but for unknown fields. They are marked, so that none is booked twice."""
        waiting = self.quarantine(spark).where("reason = 'unknown_field' AND NOT recovered").select(*ORDER, "key", "value")
        sales = S.decode_sales(waiting, keep=("key", "value", *ORDER), allow_unknown=True).where("reject_reason IS NULL").persist()
        try:
            if not sales.isEmpty():
                marks = sales.withColumns({"reason": F.lit("unknown_field"), "recovered": F.lit(True)})
                self.ledger.write(spark, {**self._entries(sales), "quarantine": marks})
        finally:
            sales.unpersist()

    def snapshot(self, spark: SparkSession) -> None:
        """Replace the history of all tables by their present rows."""
        self.ledger.write(spark, {"transactions": self._transactions(spark), "amounts": self._amounts(spark),
                                  "quarantine": self.quarantine(spark)}, snapshot=True)

    def _transactions(self, spark: SparkSession) -> DataFrame:
        """The latest message of each transaction, and whether it is new or has had messages since the last snapshot."""
        change = F.when(F.every("later"), "inserted").when(F.some("later"), "updated").otherwise("kept").alias("change")
        return _latest(self.ledger.read(spark, "transactions"), ["transaction_id"], F.struct(*ORDER), change).select("r.*", "change")

    def _amounts(self, spark: SparkSession) -> DataFrame:
        return self.ledger.read(spark, "amounts").groupBy(*GRAIN).agg(sum_amounts("amount").alias("amount"))

    def transactions(self, spark: SparkSession) -> DataFrame:
        """The transactions table. ``change`` says what happened since the last snapshot: inserted, updated or kept."""
        return self._transactions(spark).select(*S.SALE_COLUMNS, "change")

    def totals(self, spark: SparkSession) -> DataFrame:
        """The totals per day and category, day, and month."""
        return self._amounts(spark).select(*GRAIN, total("amount").alias("total_sales"))

    def quarantine(self, spark: SparkSession) -> DataFrame:
        """Every message that was refused at first. Recovered ones carry what was booked."""
        return _latest(self.ledger.read(spark, "quarantine"), MESSAGE, F.col("recovered")).select("r.*")

    def replayed(self, spark: SparkSession) -> DataFrame:
        """What became of each refused message, and whether it is now its transaction's row."""
        current = self._transactions(spark).select("transaction_id", *MESSAGE, F.lit(True).alias("is_current"))
        return self.quarantine(spark).join(current, ["transaction_id", *MESSAGE], "left").select(
            *MESSAGE, "reason", "recovered", "transaction_id", "transaction_date", "total_amount", F.coalesce("is_current", F.lit(False)).alias("is_current"))
