"""Document indexes: (index, id, JSON document) rows, one folder per index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.sinks.changelog import ChangelogTable


def index_table(path: str, id_col: str = "doc_id", order: list[str] | None = None) -> ChangelogTable:
    """An index kept as a changelog keyed by document id: a repeated id replaces the earlier document."""
    return ChangelogTable(path, [id_col], order)


def write_daily_index(docs: DataFrame, path: str, batch_id: int = 0, index_col: str = "index_name") -> None:
    """Append a batch of documents into one folder per index name (for example one per day).

    Rows are gathered by index first, so a day gets few files; Spark splits a heavy day over several tasks.
    """
    docs.withColumn("batch", F.lit(batch_id).cast("long")).hint("rebalance", F.col(index_col)).write.mode("append").partitionBy(
        index_col, "batch").parquet(path)


def read_daily_index(spark: SparkSession, path: str, schema: T.StructType, keys: list[str],
                     index_col: str = "index_name") -> DataFrame:
    """The documents of all indexes in ``path``: the last batch's document of each id in ``keys``.

    A document that a later batch writes to another index leaves the earlier one.
    """
    log = spark.read.schema(T.StructType([*schema.fields, T.StructField("batch", T.LongType())])).parquet(path)
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*schema.names), F.struct("batch", index_col)).alias("doc"))
    return latest.select(*[F.col("doc")[c].alias(c) for c in schema.names])


def moved_documents(docs: DataFrame, places: DataFrame, keys: list[str], index_col: str = "index_name") -> DataFrame:
    """An empty document for each index that a document of ``docs`` leaves; ``places`` has the index it stood in."""
    new = docs.select(*keys, F.col(index_col).alias("_index"))
    left = places.select(*keys, index_col).join(new, keys).where(F.col(index_col) != F.col("_index"))
    return left.select(*[F.col(f.name) if f.name in [*keys, index_col] else F.lit(None).cast(f.dataType).alias(f.name) for f in docs.schema])


def console_tap(df: DataFrame, rows: int = 20) -> None:
    """Print records, as a debugging tap on a pipeline."""
    df.show(rows, truncate=False)
