"""Readers: table folders, message topics (Kafka or envelope files) and log files."""

from tallyspark.sources.tables import read_table
from tallyspark.sources.topics import ENVELOPE_SCHEMA, read_topic, read_topic_stream
from tallyspark.sources.logs import read_log_files

__all__ = ["ENVELOPE_SCHEMA", "read_log_files", "read_table", "read_topic", "read_topic_stream"]
