"""Event-time parsing and formatting for the message fields and log lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO 8601 shape accepted as an exact instant: date, 'T', time to the second,
# optional fraction, optional zone Z / +HH:MM / +HHMM (none means UTC).
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})?$"
HOUR_PREFIX = r"^\d{4}-\d{2}-\d{2}T\d{2}"
ISO_UTC_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"


def parse_iso_instant(text: Column) -> Column:
    """ISO 8601 text with optional fraction and offset as a UTC timestamp; null when not that shape or invalid."""
    fraction = F.rpad(F.substring(F.regexp_extract(text, r"^.{19}\.(\d+)", 1), 1, 6), 6, "0")
    zone = F.regexp_extract(text, r"(Z|[+-]\d{2}:?\d{2})$", 1)
    offset = (F.when(zone.isin("", "Z"), F.lit("Z"))
              .otherwise(F.concat(F.substring(zone, 1, 3), F.lit(":"), F.substring(zone, -2, 2))))
    normal = F.concat(F.substring(text, 1, 19), F.lit("."), fraction, offset)
    return F.when(text.rlike(ISO_INSTANT),
                  F.try_to_timestamp(normal, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")))


def parse_hour_prefix(text: Column) -> Column:
    """The UTC hour named by the first 13 characters (yyyy-MM-ddTHH), when they form a valid one."""
    return F.when(text.rlike(HOUR_PREFIX),
                  F.try_to_timestamp(F.substring(text, 1, 13), F.lit("yyyy-MM-dd'T'HH")))


def iso_utc_text(ts: Column) -> Column:
    """Timestamp as yyyy-MM-ddTHH:mm:ss.ffffffZ (the session runs in UTC)."""
    return F.date_format(ts, ISO_UTC_FORMAT)
