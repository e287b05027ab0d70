"""Message sinks: (key, value) rows to a Kafka topic, or to per-batch files offline."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from tallyspark.sinks.changelog import ChangelogTable


class TopicSink:
    """``{"format": "kafka", "servers": ..., "topic": ...}`` or ``{"format": "files", "path": ..., "topic": ...}``.

    ``options`` in a Kafka target are passed to the writer, for example for a secured cluster.
    """

    @staticmethod
    def union_topics(streams_by_topic: dict[str, DataFrame]) -> DataFrame:
        """One DataFrame of (topic, key, value) from several message DataFrames keyed by their topic."""
        out = None
        for topic, df in streams_by_topic.items():
            part = df.select(F.lit(topic).alias("topic"), F.col("key").cast("string"), F.col("value").cast("string"))
            out = part if out is None else out.unionByName(part)
        return out

    def __init__(self, target: dict):
        self.target = target

    def write(self, messages: DataFrame, batch_id: int) -> None:
        """Publish one batch of (key, value) text messages."""
        out = messages.select(F.col("key").cast("string"), F.col("value").cast("string"))
        if self.target.get("format") == "kafka":
            self._to_kafka(out).option("topic", self.target["topic"]).save()
            return
        self._table(out.sparkSession).write(out.withColumn("topic", F.lit(self.target["topic"])), batch_id)

    def write_routed(self, messages: DataFrame, batch_id: int) -> None:
        """Publish (topic, key, value) rows, each to the topic it names (derived events to their own topics)."""
        out = messages.select("topic", F.col("key").cast("string"), F.col("value").cast("string"))
        if self.target.get("format") == "kafka":
            self._to_kafka(out).save()
            return
        root = self.target["path"].rstrip("/")
        out.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("append").partitionBy(
            "topic", "batch").parquet(f"{root}/routed")

    def _to_kafka(self, out: DataFrame) -> DataFrameWriter:
        return out.write.format("kafka").options(**self.target.get("options", {})).option(
            "kafka.bootstrap.servers", self.target["servers"])

    def _table(self, spark: SparkSession) -> ChangelogTable:
        table = ChangelogTable(f"{self.target['path'].rstrip('/')}/{self.target['topic']}", ["key"])
        table.ensure(spark, spark.createDataFrame([], "key string, value string, topic string").schema)
        return table

    def log(self, spark: SparkSession) -> DataFrame:
        """Every message written offline, replays included."""
        return self._table(spark).log(spark)

    def messages(self, spark: SparkSession) -> DataFrame:
        """Every message written offline, with the batch it was written in (replays counted once)."""
        return self.log(spark).dropDuplicates()

    def latest_per_key(self, spark: SparkSession) -> DataFrame:
        """The last message per key: the state a compacted topic converges to."""
        return self._table(spark).current(spark)
