"""Log and metric reports over broker_logs and metric_samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.operators import logs as L
from tallyspark.operators import metrics as M
from tallyspark.plans.common import table
from tallyspark.session import new_state_dir, use_utc
from tallyspark.sinks.documents import console_tap, read_daily_index, write_daily_index
from tallyspark.sources.logs import read_log_files
from tallyspark.sources.tables import spread


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.parse_records(L.assemble_records(table(spark, tables_dir, "broker_logs")))


def log_record_assembly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Multi-line log output joined into records within each file."""
    return L.assemble_records(table(spark, tables_dir, "broker_logs"))


def log_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log records split into time, level, component, attributes, message and logger."""
    return _parsed(spark, tables_dir).select(*L.PARSED_COLUMNS)


def log_key_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bracketed attributes of each log record as a key-value map."""
    return L.log_key_values(_parsed(spark, tables_dir))


def log_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log records per minute, directory and level, with running counts."""
    return L.log_volume(_parsed(spark, tables_dir))


def broker_log_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records routed to daily indexes, computed in batch from the lines table."""
    return L.index_records(_parsed(spark, tables_dir))


def metric_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scraped samples named by the exporter's ordered rules; unmatched samples are dropped."""
    return M.normalize_metrics(spread(table(spark, tables_dir, "metric_samples")))


def metric_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-second rate of each counter series, treating a decrease as a reset."""
    return M.metric_rates(table(spark, tables_dir, "metric_samples"))


def metric_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of request latency above 100 lasting at least a minute: pending, fired, resolved."""
    return M.sustained_alerts(table(spark, tables_dir, "metric_samples"))


def ship_logs(spark: SparkSession, lines: DataFrame, index_root: str, tap_rows: int = 0, batch_id: int = 0) -> DataFrame:
    """The log shipping flow over (file, line_no, line) rows.

    Assemble multi-line records, parse time, level, component and attributes,
    write each record into the folder of its daily index under ``index_root``
    and return the indexed records as written. ``tap_rows`` > 0 also prints
    that many records, as a console tap. Give each later call on the same
    folder a greater ``batch_id``: its records replace those of the same file and line.
    """
    use_utc(spark)
    records = L.index_records(L.parse_records(L.assemble_records(lines)))
    write_daily_index(records, index_root, batch_id)
    shipped = read_daily_index(spark, index_root, records.schema, ["file", "line_no"])
    if tap_rows:
        console_tap(shipped, tap_rows)
    return shipped


def ship_log_files(spark: SparkSession, globs: list[str], index_root: str, tap_rows: int = 0) -> DataFrame:
    """Ship closed log files matched by ``globs`` (for example one per log folder), read whole."""
    return ship_logs(spark, read_log_files(spark, globs), index_root, tap_rows)


def broker_log_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shipping flow over the broker_logs lines table, indexed under a fresh state folder."""
    return ship_logs(spark, table(spark, tables_dir, "broker_logs"), f"{new_state_dir(spark, 'broker-logs')}/indexes")
