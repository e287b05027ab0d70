"""Running count and spend per user on a stream.

Each micro-batch is worked out like the report over all clicks, spread over many tasks however
active a user is. It starts from one stored row per user, so no task holds a user's clicks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyspark.functions.money import total
from tallyspark.operators.clicks import running_states
from tallyspark.sinks.changelog import ChangelogTable

STATE = "user_id string, last_ts timestamp, state_count long, spend struct<whole: decimal(38,0), part: decimal(38,18), large: double>"


class UserStates:
    """Under one folder: the figures after each click, and each user's last ones.

    A state is forgotten once its user has been silent for ``ttl_seconds`` of event time. A click that
    arrives late counts when it arrives and doesn't turn time back.
    """

    def __init__(self, root: str, ttl_seconds: int = 3600):
        self.events = ChangelogTable(f"{root.rstrip('/')}/events", ["event_id"])
        self.states = ChangelogTable(f"{root.rstrip('/')}/states", ["user_id"])
        self.ttl_seconds = ttl_seconds

    def update(self, clicks: DataFrame, batch_id: int) -> None:
        """Take in one micro-batch of clicks, each delivered once. The same batch again changes nothing."""
        spark, clicks = clicks.sparkSession, clicks.where("user_id IS NOT NULL").persist()
        try:
            self.states.ensure(spark, spark.createDataFrame([], STATE).schema)
            known, first = self.states.log(spark).where(F.col("batch") < batch_id), clicks.agg(F.min("ts")).first()[0]
            if first is not None:  # older states have expired
                known = known.where(F.col("last_ts") >= F.lit(first - dt.timedelta(seconds=self.ttl_seconds)))
            carried = known.groupBy("user_id").agg(F.max_by(F.struct("last_ts", "state_count", "spend"), "batch").alias("s")).select("user_id", "s.*")
            rows = running_states(clicks, self.ttl_seconds, carried).persist()
            self.events.write(rows.select("event_id", "user_id", "ts", "state_count", total("spend").alias("state_spend")), batch_id)
            last = rows.groupBy("user_id").agg(F.max("last_ts").alias("last_ts"),
                                               F.max_by(F.struct("state_count", "spend"), F.struct("ts", "event_id")).alias("s"))
            self.states.write(last.select("user_id", "last_ts", "s.*"), batch_id)
            rows.unpersist()
        finally:
            clicks.unpersist()

    def start(self, clicks: DataFrame, checkpoint: str, available_now: bool = True, interval: str = "10 seconds") -> StreamingQuery:
        """Keep the figures current with a stream of clicks."""
        writer = clicks.writeStream.foreachBatch(self.update).option("checkpointLocation", checkpoint)
        return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()

    def figures(self, spark: SparkSession) -> DataFrame:
        """Count and spend of the user after each click so far."""
        return self.events.current(spark)
