"""Payment messages: decoding, the three spellings, merchant totals and outliers.

Payments reach the topic in three spellings (camelCase with an
``international`` flag and epoch milliseconds; mixed case with ``IsInternational``
text and epoch seconds; snake_case). ``decode_payments`` reads only the job's
own camelCase names, as the original aggregation job does; ``normalize_payments``
reconciles all three. A message that is not a JSON object is still a row, with
null fields, and still counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions import json as J
from tallyspark.functions.money import amount, combined, exact_sum, sum_amounts, total

PAYMENT_COLUMNS = ["transaction_id", "user_id", "merchant_id", "amount", "transaction_time", "transaction_type",
                   "location", "payment_method", "is_international", "currency"]

# Epoch values below this are seconds, at or above it milliseconds.
EPOCH_SECONDS_LIMIT = 100000000000


# Field names of the three spellings; the first non-null alias of a column wins.
PAYMENT_ALIASES = {
    "transaction_id": ["transactionId", "transaction_id"],
    "user_id": ["userId", "user_id"],
    "merchant_id": ["merchantId", "merchant_id"],
    "amount": ["amount"],
    "transaction_time": ["transactionTime", "transaction_time"],
    "transaction_type": ["transactionType", "transaction_type"],
    "location": ["location"],
    "payment_method": ["paymentMethod", "payment_method"],
    "is_international": ["international", "IsInternational", "is_international_txn"],
    "currency": ["currency"],
}
# The aggregation job's own case-sensitive names.
JOB_FIELDS = {
    "transaction_id": "transactionId", "user_id": "userId", "merchant_id": "merchantId", "amount": "amount",
    "transaction_time": "transactionTime", "transaction_type": "transactionType", "location": "location",
    "payment_method": "paymentMethod", "is_international": "isInternational", "currency": "currency",
}


def decode_payments(envelope: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The job's fixed, case-sensitive schema; every field as text except amount and time.

    ``columns`` limits the decoded columns (later projections cannot prune
    through the decoder).
    """
    columns = PAYMENT_COLUMNS if columns is None else [c for c in PAYMENT_COLUMNS if c in columns]
    js = J.JsonObjects(envelope.select("partition", "offset", "value"), "value", [JOB_FIELDS[c] for c in columns])
    cols = {c: js.text(JOB_FIELDS[c]) for c in columns if c not in ("amount", "transaction_time")}
    if "amount" in columns:
        cols["amount"] = js.number("amount", "double")
    if "transaction_time" in columns:
        cols["transaction_time"] = J.epoch_to_timestamp(js.number("transactionTime", "decimal(38,6)"))
    return J.settle(js.df.select("partition", "offset", *[cols[c].alias(c) for c in columns]))


def merchant_amounts(envelope: DataFrame) -> DataFrame:
    """Only merchantId and amount, read as the aggregation job reads them; the hot path of the totals."""
    js = J.JsonObjects(envelope.select("value"), "value", ["merchantId", "amount"])
    return J.settle(js.df.select(js.text("merchantId").alias("merchant_id"),
                                 js.number("amount", "double").alias("amount")))


def _flag(js: J.JsonObjects, name: str) -> Column:
    """A JSON boolean, or the text true/false in any case; otherwise null."""
    text = F.lower(js.text(name))
    return F.coalesce(js.boolean(name), F.when(text == "true", F.lit(True)).when(text == "false", F.lit(False)))


def normalize_payments(envelope: DataFrame, columns: list[str] | None = None,
                       keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """All three spellings into one typed schema; the first non-null alias wins.

    ``columns`` limits the decoded columns, so a report reads only the aliases
    it needs, and ``keep`` names the envelope columns that are carried.
    """
    columns = PAYMENT_COLUMNS if columns is None else [c for c in PAYMENT_COLUMNS if c in columns]
    a = PAYMENT_ALIASES
    js = J.JsonObjects(envelope.select(*keep, "value"), "value", [n for c in columns for n in a[c]])
    cols = {c: F.coalesce(*[js.text(n) for n in a[c]]) for c in columns
            if c not in ("amount", "transaction_time", "is_international")}
    if "amount" in columns:
        cols["amount"] = js.number("amount", "double")
    if "transaction_time" in columns:
        epoch = F.coalesce(*[js.number(n, "decimal(38,6)") for n in a["transaction_time"]])
        cols["transaction_time"] = J.epoch_to_timestamp(epoch, epoch >= EPOCH_SECONDS_LIMIT)
    if "is_international" in columns:
        cols["is_international"] = F.coalesce(*[_flag(js, n) for n in a["is_international"]])
    return J.settle(js.df.select(*keep, *[cols[c].alias(c) for c in columns]))


def merchant_totals(payments: DataFrame, by: list[str] | None = None) -> DataFrame:
    """All-time sum and count per merchant (and any extra keys).

    Null keys are groups; a null amount is counted but not summed. Refunds add
    like purchases and currencies are not converted. The aggregate is partial
    before the shuffle, which absorbs a merchant holding a large share of rows.
    """
    keys = ["merchant_id"] + list(by or [])
    return payments.groupBy(*keys).agg(exact_sum("amount").alias("total_amount"),
                                       F.count(F.lit(1)).alias("transaction_count"))


def merchant_daily_net(payments: DataFrame) -> DataFrame:
    """Per merchant, currency and UTC day of transaction time: purchases, refunds and net amount.

    Refunds are subtracted here (the running totals add them), and currencies
    stay apart, so the figures can be reconciled with a ledger. Messages
    without a time, a type or an amount are counted in ``unusable``.
    """
    kind = F.col("transaction_type")
    usable = F.col("transaction_time").isNotNull() & F.col("amount").isNotNull() & kind.isin("purchase", "refund")
    g = payments.groupBy("merchant_id", "currency", F.to_date("transaction_time").alias("day")).agg(
        F.count_if(usable & (kind == "purchase")).alias("purchases"),
        F.count_if(usable & (kind == "refund")).alias("refunds"),
        *[sum_amounts(amount(F.when(usable & (kind == k), F.col("amount")).otherwise(0.0))).alias(name)
          for k, name in (("purchase", "_in"), ("refund", "_out"))],
        F.count_if(~F.coalesce(usable, F.lit(False))).alias("unusable"))
    return g.select("merchant_id", "currency", "day", "purchases", "refunds", total("_in").alias("purchase_amount"),
                    total("_out").alias("refund_amount"), total(combined([F.col("_in")], [F.col("_out")])).alias("net_amount"), "unusable")


def transaction_outliers(payments: DataFrame, z: float = 3.0) -> DataFrame:
    """Payments more than ``z`` sample deviations from their merchant's mean.

    Per-merchant moments are aggregated (partially, before the shuffle) and
    joined back, so a heavy merchant never has to sit in one window task.
    """
    p = payments.filter(F.col("merchant_id").isNotNull() & F.col("amount").isNotNull())
    stats = p.groupBy("merchant_id").agg(
        exact_sum("amount").alias("_sum"),
        F.stddev_samp("amount").alias("stddev_amount"), F.count(F.lit(1)).alias("_n"))
    x = p.join(stats, "merchant_id")
    mean = F.col("_sum") / F.col("_n")
    std = F.when(F.col("_n") >= 2, F.col("stddev_amount"))
    zscore = F.when(std.isNotNull() & (std != 0), (F.col("amount") - mean) / std)
    return x.select("partition", "offset", "transaction_id", "merchant_id", "amount",
                    mean.alias("mean_amount"), std.alias("stddev_amount"), zscore.alias("z_score"),
                    F.coalesce(F.abs(zscore) > z, F.lit(False)).alias("is_outlier"))


def anomaly_messages(outliers: DataFrame, topic: str = "transaction_anomalies") -> DataFrame:
    """Flagged payments as messages for their own topic, one per delivery."""
    flagged = outliers.filter("is_outlier")
    value = F.to_json(F.struct(F.col("transaction_id").alias("transactionId"), F.col("merchant_id").alias("merchantId"),
                               F.col("amount").alias("amount"), F.col("z_score").alias("zScore")))
    return flagged.select(F.lit(topic).alias("topic"), F.col("transaction_id").alias("key"), value.alias("value"),
                          "transaction_id", "merchant_id", "amount", "z_score")


def compact_topic(envelope: DataFrame) -> DataFrame:
    """The latest message per key (byte-exact), as log compaction or an upsert target converges to it.

    Latest is the greatest timestamp, then partition, then offset; the value
    bytes break any remaining tie (null lowest), so the result does not depend
    on read order.
    """
    g = (envelope.filter(F.col("key").isNotNull())
         .groupBy("key").agg(F.max(F.struct("timestamp", "partition", "offset", "value")).alias("m")))
    return g.select(F.col("key").cast("string").alias("key"), "m.partition", "m.offset", "m.timestamp", "m.value")


def message_throughput(envelope: DataFrame) -> DataFrame:
    """Messages and messages/s per topic and broker minute, with the running count per topic.

    Counting per minute first leaves one row per (topic, minute), so the
    running count runs over that small table.
    """
    per_minute = envelope.groupBy("topic", F.date_trunc("minute", "timestamp").alias("minute_start")).agg(
        F.count(F.lit(1)).alias("records"))
    upto = Window.partitionBy("topic").orderBy("minute_start").rowsBetween(Window.unboundedPreceding, 0)
    return per_minute.select("topic", "minute_start", "records",
                             (F.col("records") / F.lit(60.0)).alias("records_per_second"),
                             F.sum("records").over(upto).alias("cumulative_records"))
