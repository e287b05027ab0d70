"""Polling an operational order table, to keep one search document per order in daily indexes.

Each poll takes the lines after the last high-water mark and writes the
documents of their orders anew. The mark is saved last: a poll that fails on the way is simply
made again, and writes the same documents under the same number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.operators.orders import order_documents
from tallyspark.sinks.changelog import ChangelogTable
from tallyspark.sinks.documents import moved_documents, write_daily_index

DOCUMENT = T.StructType([T.StructField("order_id", T.LongType()), T.StructField("index_name", T.StringType()),
                         T.StructField("document", T.StringType())])
MARK = T.StructType([T.StructField("feed", T.StringType()), T.StructField("high_water", T.TimestampType())])


class OrderIndex:
    """Documents and high-water mark under one folder."""

    def __init__(self, root: str, prefix: str = "ecommerce-orders-"):
        self.path, self.prefix = f"{root.rstrip('/')}/documents", prefix
        self.marks = ChangelogTable(f"{root.rstrip('/')}/marks", ["feed"])

    def _log(self, spark: SparkSession) -> DataFrame:
        """All documents ever written. The folder is made first, so that it can be read before the first poll."""
        columns = T.StructType([*DOCUMENT.fields, T.StructField("batch", T.LongType())])
        spark.createDataFrame([], columns).write.mode("ignore").partitionBy("index_name", "batch").parquet(self.path)
        return spark.read.schema(columns).parquet(self.path)

    def poll(self, lines: DataFrame, shoppers: DataFrame, products: DataFrame, step: str = "1 day") -> bool:
        """Index the orders with lines after the mark, up to ``step`` after the first of them. False if there are none."""
        spark = lines.sparkSession
        self.marks.ensure(spark, MARK)
        mark = self.marks.current(spark).first()
        newer = lines if mark is None else lines.where(F.col("order_ts") > F.lit(mark.high_water))
        bound = F.least(F.min("order_ts") + F.expr(f"INTERVAL {step}"), F.max("order_ts"))
        upto, number = newer.agg(bound, F.unix_micros(bound)).first()
        if upto is None:
            return False
        changed = newer.where(F.col("order_ts") <= F.lit(upto)).select("order_id").distinct()
        known = lines.where(F.col("order_ts") <= F.lit(upto)).join(changed, "order_id", "left_semi")
        day = F.date_format("order_ts", "yyyy-MM-dd")
        docs = order_documents(known, shoppers, products).select("order_id", F.concat(F.lit(self.prefix), day).alias("index_name"), "document")
        earlier = self._log(spark).where((F.col("batch") < number) & F.col("document").isNotNull())
        places = earlier.groupBy("order_id").agg(F.max_by("index_name", "batch").alias("index_name"))
        write_daily_index(docs.unionByName(moved_documents(docs, places, ["order_id"])), self.path, number)
        self.marks.write(spark.createDataFrame([("orders", upto)], MARK), number)
        return True

    def documents(self, spark: SparkSession, index_name: str | None = None) -> DataFrame:
        """The current documents of one index, or of all."""
        log = self._log(spark)
        log = log.where(F.col("document").isNotNull()) if index_name is None else log.where(F.col("index_name") == index_name)
        latest = log.groupBy("order_id").agg(F.max_by(F.struct("index_name", "document"), "batch").alias("doc"))
        return latest.select("order_id", "doc.*").where("document IS NOT NULL")
