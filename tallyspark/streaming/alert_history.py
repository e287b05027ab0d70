"""Transitions of the latency alert, right for samples that arrive in any order and however late.

A run of high samples ends at the first sample that isn't high. New samples therefore only change
the runs between the last such end before them and the first one after them. Each micro-batch
looks these ends up in a small table of hours, works out the runs in between anew, and takes back
transitions that no longer hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tallyspark.operators.metrics import alert_transitions, is_above
from tallyspark.sinks.changelog import ChangelogTable

SERIES = ["instance", "bean"]
TRANSITION = [*SERIES, "pending_at", "state"]
SAMPLE = T.StructType([T.StructField("instance", T.StringType()), T.StructField("bean", T.StringType()),
                       T.StructField("ts", T.TimestampType()), T.StructField("value", T.DoubleType())])


class AlertHistory:
    """Under one folder: the samples the rule watches, the ends of runs per hour, and the transitions.

    Samples without an instance, bean or time belong to no series and are left out.
    """

    def __init__(self, root: str, bean_contains: str = "name=RequestLatencyMs", threshold: float = 100.0, hold_seconds: int = 60):
        root = root.rstrip("/")
        self.samples = ChangelogTable(f"{root}/samples", [*SERIES, "ts"])
        self.ends = ChangelogTable(f"{root}/ends", [*SERIES, "hour"])
        self.transitions = ChangelogTable(f"{root}/transitions", TRANSITION)
        self.rule = {"bean_contains": bean_contains, "threshold": threshold, "hold_seconds": hold_seconds}

    def update(self, samples: DataFrame, batch_id: int) -> None:
        """Take in one micro-batch. The same batch again leaves the transitions as they are."""
        spark = samples.sparkSession
        new = samples.where(F.col("bean").contains(self.rule["bean_contains"])).select(*SERIES, "ts", F.col("value").cast("double"))
        new = new.na.drop(subset=[*SERIES, "ts"]).distinct().persist()
        try:
            self.samples.ensure(spark, SAMPLE)
            self.samples.write(new, batch_id)
            ends = new.where(~is_above(self.rule["threshold"])).groupBy(*SERIES, F.date_trunc("hour", "ts").alias("hour")).agg(
                F.min("ts").alias("first_end"), F.max("ts").alias("last_end"))
            self.ends.write(ends, batch_id)
            spans = self._spans(new, batch_id).persist()
            found = alert_transitions(self._within(self.samples.log(spark).where(F.col("batch") <= batch_id), "ts", spans), **self.rule).persist()
            self.transitions.ensure(spark, found.schema)
            earlier = self._within(self.transitions.current(spark, before=batch_id), "pending_at", spans)
            gone = earlier.join(found, TRANSITION, "left_anti").withColumn("transition_at", F.lit(None).cast("timestamp"))
            self.transitions.write(found.unionByName(gone), batch_id)
            found.unpersist()
            spans.unpersist()
        finally:
            new.unpersist()

    def _spans(self, new: DataFrame, batch_id: int) -> DataFrame:
        """Per series with new samples, the ends (null: none) between which its runs can change."""
        hour = lambda c: F.date_trunc("hour", c)
        touched = new.groupBy(*SERIES).agg(hour(F.min("ts")).alias("from_hour"), hour(F.max("ts")).alias("to_hour"))
        ends = self.ends.log(new.sparkSession).where(F.col("batch") <= batch_id)
        return touched.join(ends, SERIES, "left").groupBy(*SERIES).agg(
            F.max(F.when(F.col("hour") < F.col("from_hour"), F.col("last_end"))).alias("after"),
            F.min(F.when(F.col("hour") > F.col("to_hour"), F.col("first_end"))).alias("upto"))

    @staticmethod
    def _within(rows: DataFrame, time: str, spans: DataFrame) -> DataFrame:
        """Rows after the first and up to the second end of their series' span; files of earlier times aren't read."""
        start = spans.agg(F.when(F.count("after") == F.count(F.lit(1)), F.min("after"))).first()[0]
        rows = rows if start is None else rows.where(F.col(time) > F.lit(start))
        inside = (F.col("after").isNull() | (F.col(time) > F.col("after"))) & (F.col("upto").isNull() | (F.col(time) <= F.col("upto")))
        return rows.join(spans, SERIES).where(inside).drop("after", "upto", "batch")

    def start(self, samples: DataFrame, checkpoint: str, available_now: bool = True, interval: str = "10 seconds") -> StreamingQuery:
        """Keep the transitions current with a stream of samples."""
        writer = samples.writeStream.foreachBatch(self.update).option("checkpointLocation", checkpoint)
        return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()

    def current(self, spark: SparkSession) -> DataFrame:
        """Each transition that holds by the samples so far."""
        return self.transitions.current(spark).where("transition_at IS NOT NULL")
