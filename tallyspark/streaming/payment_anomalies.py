"""Unusual payments on a stream, measured against a stored baseline per merchant.

The baseline is made once from past payments and never changes while the
stream runs, so a payment is judged the same in any micro-batch and after any
restart. Offsets live in the checkpoint, and messages carry their batch id, so that a
repeated batch publishes nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyspark.functions.money import exact_sum
from tallyspark.operators import payments as P
from tallyspark.sinks.topics import TopicSink
from tallyspark.sources.topics import read_topic, read_topic_stream

ANOMALIES_TOPIC = "transaction_anomalies"
READS = ["transaction_id", "merchant_id", "amount"]
MESSAGE = ("partition int, offset bigint, transactionId string, merchantId string, amount double, meanAmount double, "
           "stddevAmount double, zScore double")


def merchant_baseline(payments: DataFrame) -> DataFrame:
    """Mean and sample deviation of each merchant's amounts. Merchants with fewer than two different amounts are left out."""
    known = payments.where("merchant_id IS NOT NULL AND amount IS NOT NULL")
    spread = known.groupBy("merchant_id").agg(
        (exact_sum("amount") / F.count("*")).alias("mean_amount"), F.stddev_samp("amount").alias("stddev_amount"),
        F.min("amount").alias("least"), F.max("amount").alias("most"))
    return spread.where("least < most").select("merchant_id", "mean_amount", "stddev_amount")


def store_baseline(spark: SparkSession, source: dict, path: str, until: str) -> None:
    """Write the baseline of all messages that reached the topic before ``until`` (UTC), unless ``path`` holds one already."""
    past = read_topic(spark, source).where(F.col("timestamp") < F.lit(until).cast("timestamp"))
    merchant_baseline(P.normalize_payments(past, READS)).write.mode("ignore").parquet(path)


def anomaly_messages(payments: DataFrame, baseline: DataFrame, z: float = 3.0) -> DataFrame:
    """``key, value`` for each payment more than ``z`` deviations from its merchant's mean."""
    scored = payments.join(baseline, "merchant_id").withColumn("z_score", (F.col("amount") - F.col("mean_amount")) / F.col("stddev_amount"))
    names = [f.split()[0] for f in MESSAGE.split(", ")]
    columns = ["partition", "offset", *READS, "mean_amount", "stddev_amount", "z_score"]
    value = F.to_json(F.struct(*[F.col(c).alias(n) for c, n in zip(columns, names)]))
    return scored.where(F.abs("z_score") > z).select(F.col("transaction_id").alias("key"), value.alias("value"))


def start(spark: SparkSession, source: dict, baseline_path: str, sink: dict, checkpoint: str, since: str, z: float = 3.0,
          available_now: bool = True, interval: str = "10 seconds", max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Score the messages that reached the topic from ``since`` (UTC) on, and publish the unusual ones."""
    new = read_topic_stream(spark, source, max_files_per_trigger).where(F.col("timestamp") >= F.lit(since).cast("timestamp"))
    topic, baseline = TopicSink(sink), spark.read.parquet(baseline_path)
    writer = (P.normalize_payments(new, READS).writeStream
              .foreachBatch(lambda df, batch_id: topic.write(anomaly_messages(df, baseline, z), batch_id))
              .option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()


def published(spark: SparkSession, sink: dict) -> DataFrame:
    """The anomalies in a topic of files, each once."""
    sent = TopicSink(sink).messages(spark).select(F.from_json("value", MESSAGE).alias("m")).select("m.*")
    return sent.toDF("partition", "offset", *READS, "mean_amount", "stddev_amount", "z_score").distinct()
