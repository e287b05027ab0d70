"""Payment reports over the payment_messages topic table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators import payments as P
from tallyspark.operators.payment_history import first_payments, payment_risk_features as risk_features
from tallyspark.plans.common import payments, table
from tallyspark.session import new_state_dir
from tallyspark.sinks.stored import stored
from tallyspark.sinks.topics import TopicSink
from tallyspark.sources.tables import spread

OUTLIER_COLUMNS = ["transaction_id", "merchant_id", "amount"]


def payments_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments read with the aggregation job's own case-sensitive field names."""
    return P.decode_payments(spread(table(spark, tables_dir, "payment_messages")))


def payments_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments in all three spellings, reconciled into one typed schema."""
    return payments(spark, tables_dir)


def merchant_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time payment sum and count per merchant, over all spellings."""
    return P.merchant_totals(payments(spark, tables_dir, ["merchant_id", "amount"]))


def merchant_currency_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment sum and count per merchant, currency and transaction type."""
    cols = ["merchant_id", "amount", "currency", "transaction_type"]
    t = P.merchant_totals(payments(spark, tables_dir, cols), by=["currency", "transaction_type"])
    return t.select("merchant_id", "currency", "transaction_type", "total_amount", "transaction_count")


def merchant_daily_net(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases, refunds and net amount per merchant, currency and UTC day."""
    cols = ["merchant_id", "currency", "transaction_time", "transaction_type", "amount"]
    return P.merchant_daily_net(payments(spark, tables_dir, cols))


def transaction_outliers(spark: SparkSession, tables_dir: str, z: float = 3.0) -> DataFrame:
    """Payments more than ``z`` sample deviations from their merchant's mean."""
    return P.transaction_outliers(stored(payments(spark, tables_dir, OUTLIER_COLUMNS), "judged-payments"), z)


def payment_anomaly_routing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outlier payments published as messages to their own anomalies topic (offline: a fresh topic folder).

    Returns what was published, read back from the topic.
    """
    a = P.anomaly_messages(transaction_outliers(spark, tables_dir))
    sink = TopicSink({"format": "files", "path": f"{new_state_dir(spark, 'anomalies')}/topics",
                      "topic": "transaction_anomalies"})
    sink.write(a.select("key", "value"), 0)
    sent = F.from_json("value", "transactionId string, merchantId string, amount double, zScore double")
    return sink.log(spark).select("topic", "key", sent.alias("v")).select(
        "topic", "key", F.col("v.transactionId").alias("transaction_id"), F.col("v.merchantId").alias("merchant_id"),
        F.col("v.amount").alias("amount"), F.col("v.zScore").alias("z_score"))


def payment_risk_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per payment: the user's payments, amount and merchants in 24 hours, the time since the last one, and whether the place is new."""
    cols = ["transaction_id", "user_id", "merchant_id", "amount", "transaction_time", "location"]
    first = first_payments(payments(spark, tables_dir, cols, ("partition", "offset", "timestamp")))
    return risk_features(stored(first, "first-payments"))


def topic_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest message per key of the payments topic, as compaction keeps it."""
    return P.compact_topic(table(spark, tables_dir, "payment_messages"))


def message_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages and messages per second per topic and broker minute, with running counts."""
    cols = ["topic", "timestamp"]
    both = (table(spark, tables_dir, "sale_messages").select(*cols)
            .unionByName(table(spark, tables_dir, "payment_messages").select(*cols)))
    return P.message_throughput(both)
