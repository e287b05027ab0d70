"""Tables stored as ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table; callers select columns so the scan reads only those."""
    return spark.read.parquet(table_path(tables_dir, name))


def stream_path(tables_dir: str, name: str) -> str:
    """The place of a table for a file stream, whether it is one file or a folder of part files.

    File streams take a plain path for a folder. A pattern may match either.
    """
    return f"{tables_dir.rstrip('/')}/{name}[.]parquet"


def spread(df: DataFrame) -> DataFrame:
    """Spread an input with fewer partitions than the cluster has cores before costly per-row work.

    A single small file with one row group is read by one task; JSON decoding
    it would then use one core. Large inputs already have many partitions and
    are returned unchanged, so no shuffle is added at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
