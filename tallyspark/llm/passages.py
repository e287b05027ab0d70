"""Word shingles of whole texts with Spark's own functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.stage import SPACE


def with_words(df: DataFrame, text: str = "text", breaks: str = SPACE, out: str = "words") -> DataFrame:
    """Add the lower-cased words of a text as an array; a null text has none."""
    return df.withColumn(out, F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), breaks + "+"), lambda w: w != ""))


def shingle_hashes(words: str, size: int) -> Column:
    """64-bit hash of each run of ``size`` words in an array column; none if it has fewer."""
    parts = ", ".join(f"{words}[i + {k}]" for k in range(size))
    return F.expr(f"CASE WHEN size({words}) >= {size} THEN transform(sequence(0, size({words}) - {size}), "
                  f"i -> xxhash64({parts})) ELSE array() END")


def shingle_texts(words: str, size: int) -> Column:
    """The distinct runs of ``size`` words in an array column, as text."""
    return F.expr(f"CASE WHEN size({words}) >= {size} THEN array_distinct(transform(sequence(1, size({words}) - {size - 1}), "
                  f"i -> array_join(slice({words}, i, {size}), ' '))) ELSE array() END")
