"""Finding licence notices in documents.

A document is read in windows of twice a template's length that overlap by
half, so every passage of that length lies whole in one of them. A template
and a window that holds four fifths of it have a Jaccard index of at least
0.8 / 2.2. With 20 MinHash bands of one row they collide with a probability
above 0.9998. Candidates are then verified by exact shingle containment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.passages import shingle_hashes, with_words

# Notices by SPDX licence identifier.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met"),
    ("GPL-3.0", "licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "under the terms of the GNU General Public License as published by the Free Software Foundation, "
                "either version 3 of the License"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
]
BANDS = 20
_BREAKS = r"[^\p{L}\p{N}]"


def find_licenses(docs: DataFrame, templates: list[tuple[str, str]] | None = None, containment: float = 0.8,
                  size: int = 5) -> DataFrame:
    """``doc_id, license, start, containment``: the best match of each licence in each document.

    ``start`` counts the words before the window that matched. Case, white
    space and punctuation don't matter. Null and short texts match nothing.
    Templates need ``size`` words at least. Repeated documents are reported
    each. Other columns are ignored.

    Templates are part of the program, so their shingles are constants in the
    plan. Documents that share none with any template leave during the scan.
    """
    spark = docs.sparkSession
    known = spark.createDataFrame(templates or TEMPLATES, "license string, text string")
    known = with_words(known, breaks=_BREAKS).select("license", F.array_distinct(shingle_hashes("words", size)).alias("template"))
    known = known.withColumn("n", F.size("template")).where("n > 0")
    kept = known.collect()
    shingles = sorted({s for r in kept for s in r.template})
    lengths = sorted({r.n for r in kept})

    # Numbering the rows here keeps the filter below from moving under the split and repeating it for each word.
    hashed = with_words(docs.select("doc_id", "text"), breaks=_BREAKS).select(
        F.monotonically_increasing_id().alias("row"), "doc_id", shingle_hashes("words", size).alias("shingles"))
    spots = F.filter(F.transform("shingles", lambda s, i: F.when(s.isin(shingles), i)), lambda i: i.isNotNull())
    hits = hashed.withColumn("spots", spots).where(F.size("spots") > 0).withColumn("lengths", F.array(*map(F.lit, lengths)))
    windows = hits.select("row", "doc_id", F.explode(F.expr("""
        flatten(transform(lengths, n -> transform(
            array_distinct(flatten(transform(spots, s -> array(s div n, greatest(s div n - 1, 0L))))),
            k -> struct(n, k * n AS start, slice(shingles, cast(k * n + 1 AS int), 2 * n) AS window))))""")).alias("w"))

    windows = _min_hashes(windows.select("row", "doc_id", "w.*"), "window")
    # As small as the list of templates, which was at hand above.
    known = F.broadcast(_min_hashes(known, "template"))
    held = F.size(F.array_intersect("window", "template")) / F.col("n")
    matches = windows.join(known, ["n", "band", "least"]).withColumn(
        "containment", held).where(F.col("containment") >= containment)
    best = F.max(F.struct("containment", (-F.col("start")).alias("start"))).alias("best")
    return matches.groupBy("row", "doc_id", "license").agg(best).select(
        "doc_id", "license", (-F.col("best.start")).alias("start"), "best.containment")


def _min_hashes(df: DataFrame, shingles: str) -> DataFrame:
    """One row for each band with the least hash of the shingles under the band's hash function."""
    least = [F.expr(f"array_min(transform({shingles}, s -> xxhash64(s, {band})))") for band in range(BANDS)]
    return df.select("*", F.posexplode(F.array(*least)).alias("band", "least"))
