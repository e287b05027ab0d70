"""Broker and controller log files: record assembly, parsing, attributes and volumes.

Log lines arrive as (file, line_no, line). A record starts at a line beginning
with '['; other lines (stack frames, 'Caused by', blank lines) belong to the
record before them in the same file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.maps import map_keep_last
from tallyspark.operators.ordered import running_max

LEVELS = ["TRACE", "DEBUG", "INFO", "WARN", "ERROR", "FATAL"]
# '[yyyy-MM-dd HH:mm:ss,SSS] LEVEL ' at the very start of a record.
RECORD_HEAD = r"^\[(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3})\] (" + "|".join(LEVELS) + ") "
LOG_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss,SSS"
# '(logger.class)' closing the first line of a record.
LOGGER_TAIL = r"\(([^()]*)\)\s*$"


def assemble_records(lines: DataFrame, block_lines: int = 100000) -> DataFrame:
    """Join continuation lines onto their record: (file, line_no of first line, n_lines, record).

    Repeated (file, line_no) rows count once. The start line of each record is
    found by a running max cut into blocks of ``block_lines`` lines, so a huge
    file is spread over many tasks; only one record's lines are gathered together.
    """
    # The block is a function of line_no, so de-duplicating on (file, block, line_no) after hashing
    # by (file, block) lets the de-duplication and the in-block scan share one shuffle.
    block = F.floor(F.col("line_no") / block_lines)
    d = (lines.select("file", "line_no", "line").withColumn("_block", block).repartition("file", "_block")
         .dropDuplicates(["file", "_block", "line_no"]))
    start = F.when(F.col("line").startswith("["), F.col("line_no"))
    d = running_max(d, ["file"], ["line_no"], start, "_record", F.col("_block")).drop("_block")
    g = d.groupBy("file", F.coalesce(F.col("_record"), F.lit(-1)).alias("_record")).agg(
        F.min("line_no").alias("line_no"), F.count(F.lit(1)).cast("int").alias("n_lines"),
        F.sort_array(F.collect_list(F.struct("line_no", "line"))).alias("_lines"))
    return g.select("file", "line_no", "n_lines", F.array_join(F.transform("_lines", lambda x: x["line"]), "\n").alias("record"))


def parse_records(records: DataFrame) -> DataFrame:
    """Split records into event_ts, level, component, attributes, message and logger.

    A record that does not start with a valid time and level keeps null for
    both, and its whole text is the body. Continuation lines stay in message.
    """
    rec = F.col("record")
    head = F.regexp_extract(rec, RECORD_HEAD, 0)
    ts = F.when(head != "", F.try_to_timestamp(F.regexp_extract(rec, RECORD_HEAD, 1), F.lit(LOG_TIME_FORMAT)))
    x = records.select("file", "line_no", rec, ts.alias("event_ts"),
                       F.when(ts.isNotNull(), F.regexp_extract(rec, RECORD_HEAD, 2)).alias("level"),
                       F.when(ts.isNotNull(), F.substring(rec, F.length(head) + 1, F.length(rec))).otherwise(rec).alias("_body"))
    body = F.col("_body")
    first_line = F.substring_index(body, "\n", 1)
    bracket = F.regexp_extract(first_line, r"^\[([^\]]*)\]", 0)
    has_bracket = bracket != ""
    inner = F.regexp_extract(first_line, r"^\[([^\]]*)\]", 1)
    space = F.instr(inner, " ")
    component = F.when(space > 0, F.substring(inner, 1, space - 1)).otherwise(inner)
    attrs = F.when(space > 0, F.trim(F.substring(inner, space + 1, F.length(inner))))
    rest = F.substring(body, F.length(bracket) + 1, F.length(body))
    message = F.when(has_bracket, F.regexp_replace(rest, r"^ ", "")).otherwise(body)
    first_record_line = F.substring_index(rec, "\n", 1)
    logger = F.when(first_record_line.rlike(LOGGER_TAIL), F.regexp_extract(first_record_line, LOGGER_TAIL, 1))
    return x.select("file", "line_no", "event_ts", "level",
                    F.when(has_bracket, component).alias("component"),
                    F.when(has_bracket, F.nullif(attrs, F.lit(""))).alias("attributes"),
                    message.alias("message"),
                    logger.alias("logger"), "record")


PARSED_COLUMNS = ["file", "line_no", "event_ts", "level", "component", "attributes", "message", "logger"]


def attribute_map(attributes) -> F.Column:
    """'id=4, epoch=2' → {id: 4, epoch: 2}: split on commas and spaces, drop tokens without '=', last key wins."""
    tokens = F.filter(F.split(attributes, "[, ]+"), lambda t: F.instr(t, "=") > 0)
    entries = F.transform(tokens, lambda t: F.struct(F.substring_index(t, "=", 1).alias("k"),
                                                     F.substring(t, F.instr(t, "=") + 1, F.length(t)).alias("v")))
    return F.when(attributes.isNotNull(), map_keep_last(entries))


def log_key_values(parsed: DataFrame) -> DataFrame:
    return parsed.select("file", "line_no", "component", attribute_map(F.col("attributes")).alias("metadata"))


def log_volume(parsed: DataFrame) -> DataFrame:
    """Records per (directory, UTC minute, level) and the running count per (directory, level).

    The running count runs over the per-minute table, not over the records.
    """
    p = parsed.filter(F.col("event_ts").isNotNull()).select(
        F.regexp_replace("file", r"/[^/]*$", "").alias("directory"),
        F.date_trunc("minute", "event_ts").alias("minute_start"), "level")
    g = p.groupBy("directory", "minute_start", "level").agg(F.count(F.lit(1)).alias("records"))
    upto = Window.partitionBy("directory", "level").orderBy("minute_start").rowsBetween(Window.unboundedPreceding, 0)
    return g.withColumn("cumulative_records", F.sum("records").over(upto))


def index_records(parsed: DataFrame, prefix: str = "broker-logs-", log_type: str = "broker",
                  drop: list[str] | None = None) -> DataFrame:
    """Shape records for a daily index: index_name by UTC day, constant log_type, named fields dropped.

    A record without a valid time and level does not match the layout: it is
    kept whole as its message, with no component or attributes.
    """
    day = F.date_format("event_ts", "yyyy.MM.dd")
    matched = F.col("event_ts").isNotNull()
    out = parsed.select("file", "line_no",
                        F.when(matched, F.concat(F.lit(prefix), day)).otherwise(F.lit(prefix + "unparsed")).alias("index_name"),
                        "event_ts", "level", F.when(matched, F.col("component")).alias("component"),
                        F.when(matched, attribute_map(F.col("attributes"))).alias("metadata"),
                        F.when(matched, F.col("message")).otherwise(F.col("record")).alias("message"),
                        F.lit(log_type).alias("log_type"))
    return out.drop(*[c for c in (drop or []) if c in out.columns])
