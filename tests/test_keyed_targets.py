"""Tables and indexes in which a repeated key replaces the earlier row, and jobs on empty tables."""

import os
import tempfile

import pytest

from tallyspark.plans import clicks, logs, orders, payments, sales
from tallyspark.sinks.documents import read_daily_index, write_daily_index

DOC = "index_name string, doc_id string, document string"


def test_a_repeated_id_replaces_the_earlier_document(spark):
    path = tempfile.mkdtemp(prefix="daily-") + "/index"
    first = spark.createDataFrame([("d1", "a", "old"), ("d1", "b", "kept"), ("d2", "c", "moves"), (None, "d", "no day")], DOC)
    write_daily_index(first, path, 0)
    write_daily_index(spark.createDataFrame([("d1", "a", "new"), ("d1", "c", "moved")], DOC), path, 1)
    got = {tuple(r) for r in read_daily_index(spark, path, first.schema, ["doc_id"]).collect()}
    assert got == {("d1", "a", "new"), ("d1", "b", "kept"), ("d1", "c", "moved"), (None, "d", "no day")}


@pytest.fixture(scope="module")
def empty_tables(spark, data_root):
    folder, source = tempfile.mkdtemp(prefix="empty-"), os.path.join(data_root, "sf0.001")
    for name in os.listdir(source):
        if name.endswith(".parquet"):
            spark.read.parquet(f"{source}/{name}").limit(0).coalesce(1).write.parquet(f"{folder}/{name}")
    return folder


@pytest.mark.parametrize("job", [
    sales.sales_validate, sales.transaction_search_index, clicks.click_daily_index, orders.order_documents,
    logs.broker_log_index_job, payments.payment_anomaly_routing])
def test_jobs_on_empty_tables_return_no_rows(spark, empty_tables, job):
    assert job(spark, empty_tables).collect() == []
