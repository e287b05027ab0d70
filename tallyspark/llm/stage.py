"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.session import new_state_dir

# ASCII white space; everything between runs of it is a word.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def staged(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` under the session's checkpoint folder and read it back.

    The result no longer depends on the work behind it: a lost executor costs
    only the tasks that read it, and values such as row ids stay as written.
    """
    path = new_state_dir(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_rows(df: DataFrame, *columns: str, row: str | None = None) -> DataFrame:
    """``columns`` of ``df`` and a ``row`` number that stays the same in every later read.

    Spark splits files by the cores there are at the time of a scan, so numbers
    made while scanning can name other rows in the next scan. They are therefore
    stored with the rows, unless ``df`` already is such a table and has them in column ``row``.
    """
    if row:
        return df.select(F.col(row).alias("row"), *columns)
    return staged(df.select(F.monotonically_increasing_id().alias("row"), *columns), "rows")


# Names of the files that Spark writes: the task and, within it, the file.
_PART_FILE = r"part-(\d{1,7})-[^/]*[-.]c(\d{1,3})\.[^/]*$"


def numbered(df: DataFrame, row: str) -> DataFrame:
    """``doc``, a structure of all columns of ``df``, with ``doc_id, text, source`` and the number ``row``.

    A table that Spark wrote needs no copy for that: the place of a row in its
    file and the name of the file say which row it is in every read. Other
    tables are first stored. The structure keeps all names of ``df`` free.
    """
    files = [re.search(_PART_FILE, f) for f in df.inputFiles()]
    places = {f.groups() for f in files if f}
    if not files or len(places) < len(files):
        df = staged(df, "documents")
    file = df.metadataColumn("_metadata")
    part = lambda group: F.regexp_extract(file["file_name"], _PART_FILE, group).cast("long")
    number = F.shiftleft(part(1), 43) + F.shiftleft(part(2), 33) + file["row_index"]
    names = [c for c in ("doc_id", "text", "source") if c in df.columns]
    return df.select(F.struct(*df.columns).alias("doc"), *names, number.alias(row))
