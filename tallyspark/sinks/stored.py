"""Results that several later steps read, kept as tables in the shared state folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyspark.session import new_state_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` into a fresh folder and read it back, so that the work behind it is done once."""
    path = new_state_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
