"""Message topics as DataFrames of the six-column envelope.

In production the envelope comes from Kafka. Offline, and in tests, the same
envelope is read from Parquet files, in batch or as a file stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ENVELOPE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])
ENVELOPE_COLUMNS = [f.name for f in ENVELOPE_SCHEMA.fields]


def read_topic(spark: SparkSession, source: dict) -> DataFrame:
    """Read a whole topic as a batch envelope.

    ``source`` is ``{"format": "kafka", "servers": ..., "topic": ...}`` or
    ``{"format": "parquet", "path": ..., "glob": ...}``; an ``"options"`` dict
    is passed to the reader as is.
    """
    if source.get("format") == "kafka":
        df = (spark.read.format("kafka")
              .option("kafka.bootstrap.servers", source["servers"])
              .option("subscribe", source["topic"])
              .option("startingOffsets", "earliest")
              .option("failOnDataLoss", "false")
              .options(**source.get("options", {}))
              .load())
        return df.select(*ENVELOPE_COLUMNS)
    reader = spark.read.schema(ENVELOPE_SCHEMA).options(**source.get("options", {}))
    if source.get("glob"):
        reader = reader.option("pathGlobFilter", source["glob"])
    return reader.parquet(source["path"]).select(*ENVELOPE_COLUMNS)


def read_topic_stream(spark: SparkSession, source: dict, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a topic as a stream from its earliest offset.

    Kafka sources tolerate offsets lost to retention (``failOnDataLoss`` off),
    as a long-running aggregation should; pass ``{"options": {"maxOffsetsPerTrigger": ...}}``
    to bound micro-batches. File sources read a folder of envelope files,
    optionally limited by a glob.
    """
    if source.get("format") == "kafka":
        df = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", source["servers"])
              .option("subscribe", source["topic"])
              .option("startingOffsets", "earliest")
              .option("failOnDataLoss", "false")
              .options(**source.get("options", {}))
              .load())
        return df.select(*ENVELOPE_COLUMNS)
    reader = spark.readStream.schema(ENVELOPE_SCHEMA).options(**source.get("options", {}))
    if source.get("glob"):
        reader = reader.option("pathGlobFilter", source["glob"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source["path"]).select(*ENVELOPE_COLUMNS)
