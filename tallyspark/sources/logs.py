"""Rolled log files read whole, one row per line with its file and line number."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_log_files(spark: SparkSession, globs: list[str]) -> DataFrame:
    """Read closed log files from several folders as (file, line_no, line).

    A split text file loses line order, so each file is read whole and split
    on newlines inside the task; line numbers are 1-based. Files that are
    still being written are not tailed.
    """
    df = None
    for pattern in globs:
        part = (spark.read.text(pattern, wholetext=True)
                .select(F.col("_metadata.file_path").alias("file"), F.col("value")))
        df = part if df is None else df.unionByName(part)
    lines = F.split(F.regexp_replace("value", r"\n$", ""), "\n", -1)
    numbered = F.transform(lines, lambda line, i: F.struct((i + 1).cast("int").alias("line_no"),
                                                            F.regexp_replace(line, r"\r$", "").alias("line")))
    return df.select("file", F.inline(numbered))
