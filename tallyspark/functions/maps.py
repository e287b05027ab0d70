"""Map building that tolerates repeated keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def map_keep_last(entries: Column) -> Column:
    """A map from an array of (k, v) structs where a repeated key keeps its last value.

    Only entries whose key does not occur later are kept, so the map never
    depends on the session's duplicate-key policy.
    """
    kept = F.filter(entries, lambda e, i: ~F.exists(F.slice(entries, i + 2, F.size(entries) + 1),
                                                     lambda x: x["k"] == e["k"]))
    return F.map_from_entries(kept)
