"""Tables that change together in whole steps.

A step writes its rows of each table into folders of its own and is recorded last. Only recorded
steps are read, so one that fails on the way changes nothing. A snapshot is a step that takes the place of all
before it. The history stays where it is, but is no longer read.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

STEPS = T.StructType([T.StructField("step", T.LongType()), T.StructField("name", T.StringType()), T.StructField("snapshot", T.BooleanType())])


class Ledger:
    """Tables under one folder, changed by one writer at a time."""

    def __init__(self, root: str, schemas: dict[str, str]):
        self.root, self.schemas = root.rstrip("/"), schemas

    def _steps(self, spark: SparkSession) -> DataFrame:
        spark.createDataFrame([], STEPS).write.mode("ignore").parquet(f"{self.root}/steps")
        return spark.read.schema(STEPS).parquet(f"{self.root}/steps")

    def has(self, spark: SparkSession, name: str) -> bool:
        """Whether a step of this name was recorded."""
        return not self._steps(spark).where(F.col("name") == name).isEmpty()

    def write(self, spark: SparkSession, tables: dict[str, DataFrame], name: str | None = None, snapshot: bool = False) -> None:
        """Add one step: new rows for each table, or with ``snapshot`` all the rows that it has from now on."""
        last = self._steps(spark).agg(F.max("step")).first()[0] or 0
        step = max(last + 1, time.time_ns())  # also apart from steps that failed
        for table, schema in self.schemas.items():
            rows = tables[table].to(T.StructType.fromDDL(schema)) if table in tables else spark.createDataFrame([], schema)
            rows.write.parquet(f"{self.root}/{table}/{step}")
        spark.createDataFrame([(step, name, snapshot)], STEPS).coalesce(1).write.mode("append").parquet(f"{self.root}/steps")

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """The rows of a table from the last snapshot on. ``later`` tells those written after it."""
        steps = self._steps(spark)
        first = steps.where("snapshot").agg(F.max("step")).first()[0]
        recorded = [r.step for r in steps.where(F.col("step") >= (first or 0)).select("step").collect()]
        schema = T.StructType.fromDDL(self.schemas[table])
        if not recorded:
            return spark.createDataFrame([], schema).withColumn("later", F.lit(True))
        rows = spark.read.schema(schema).parquet(*[f"{self.root}/{table}/{s}" for s in recorded])
        return rows.withColumn("later", ~F.col("_metadata.file_path").contains(f"/{table}/{first}/"))
