"""The payments aggregation job: running sum and count per merchant, published as update messages.

Read the payments topic from its earliest offset, decode each message, keep
the sum and count per merchant in the state store, and publish the merchants
whose totals changed in each micro-batch to the aggregates topic. Offsets and
state live in the checkpoint, so a restarted job resumes with the same totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyspark.functions.money import exact_sum
from tallyspark.operators import payments as P
from tallyspark.sinks.topics import TopicSink
from tallyspark.sources.topics import read_topic_stream

AGGREGATES_TOPIC = "transaction_aggregates"


def merchant_updates(payments: DataFrame) -> DataFrame:
    """Streaming totals per merchant as (key, value) messages with merchantId, totalAmount, transactionCount."""
    totals = payments.groupBy("merchant_id").agg(exact_sum("amount").alias("_total"),
                                                 F.count(F.lit(1)).alias("transaction_count"))
    value = F.to_json(F.struct(F.col("merchant_id").alias("merchantId"),
                               F.col("_total").alias("totalAmount"),
                               F.col("transaction_count").alias("transactionCount")))
    return totals.select(F.col("merchant_id").alias("key"), value.alias("value"))


def start(spark: SparkSession, source: dict, sink: dict, checkpoint: str, normalized: bool = False,
          available_now: bool = True, interval: str = "10 seconds",
          max_files_per_trigger: int | None = None, spread_to: int | None = None) -> StreamingQuery:
    """Start the job. ``normalized`` reads all three message spellings instead of the job's own names.

    ``available_now`` processes what is there and stops; otherwise a
    micro-batch runs every ``interval``. ``spread_to`` repartitions each
    micro-batch before decoding, for sources with fewer partitions than cores
    (a few files); Kafka topics with many partitions do not need it.
    """
    envelope = read_topic_stream(spark, source, max_files_per_trigger)
    if spread_to:
        envelope = envelope.repartition(spread_to)
    payments = (P.normalize_payments(envelope, ["merchant_id", "amount"]) if normalized
                else P.merchant_amounts(envelope))
    topic = TopicSink(sink)
    writer = (merchant_updates(payments).writeStream.outputMode("update")
              .foreachBatch(lambda df, batch_id: topic.write(df, batch_id))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def final_state(spark: SparkSession, sink: dict) -> DataFrame:
    """The last message per merchant key, decoded: key, merchant_id, total_amount, transaction_count."""
    latest = TopicSink(sink).latest_per_key(spark)
    fields = F.from_json("value", "merchantId string, totalAmount double, transactionCount bigint")
    return latest.select("key", fields.alias("v")).select(
        "key", F.col("v.merchantId").alias("merchant_id"), F.col("v.totalAmount").alias("total_amount"),
        F.col("v.transactionCount").alias("transaction_count"))
