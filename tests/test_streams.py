"""Streaming jobs: the final state equals the batch result across a stop and restart, and replays change nothing."""

import os
import shutil
import tempfile

from pyspark.sql import functions as F

from tallyspark.operators import payments as P
from tallyspark.operators import sales as S
from tallyspark.plans.clicks import click_enrichment
from tallyspark.sinks.topics import TopicSink
from tallyspark.streaming import payments_job, sales_job
from tests.helpers import rows_equal


def split_table(spark, path, parts, where):
    """Write a table as ``parts`` files, each in its own staging folder; return the file paths."""
    df = spark.read.parquet(path)
    files = []
    for i in range(parts):
        stage = f"{where}/stage-{i}"
        df.filter(F.col("offset") % parts == i).coalesce(1).write.parquet(stage)
        files += [os.path.join(stage, f) for f in os.listdir(stage) if f.endswith(".parquet")]
    return files


def feed(files, src):
    for f in files:
        shutil.copy(f, os.path.join(src, os.path.basename(f) + f"-{len(os.listdir(src))}.parquet"))


def test_payments_job_resumes_with_the_batch_totals(spark, data_root):
    table = os.path.join(data_root, "sf0.001", "payment_messages.parquet")
    work = tempfile.mkdtemp(prefix="payments-job-")
    src = f"{work}/source"
    os.makedirs(src)
    files = split_table(spark, table, 3, work)
    sink = {"format": "files", "path": f"{work}/topics", "topic": payments_job.AGGREGATES_TOPIC}
    source = {"format": "parquet", "path": src}
    feed(files[:2], src)
    payments_job.start(spark, source, sink, f"{work}/checkpoint", max_files_per_trigger=1).awaitTermination()
    feed(files[2:], src)
    payments_job.start(spark, source, sink, f"{work}/checkpoint", max_files_per_trigger=1).awaitTermination()
    got = payments_job.final_state(spark, sink).select("merchant_id", "total_amount", "transaction_count").collect()
    want = P.merchant_totals(P.merchant_amounts(spark.read.parquet(table))).collect()
    ok, msg = rows_equal([tuple(r) for r in got], [tuple(r) for r in want])
    assert ok, msg
    before = payments_job.final_state(spark, sink).collect()
    replay = TopicSink(sink).messages(spark).filter("batch = 0").drop("batch", "topic")
    TopicSink(sink).write(replay, 0)
    after = payments_job.final_state(spark, sink).collect()
    assert sorted(map(tuple, before), key=str) == sorted(map(tuple, after), key=str)


def test_sales_job_tables_equal_batch_results(spark, data_root):
    table = os.path.join(data_root, "sf0.001", "sale_messages.parquet")
    work = tempfile.mkdtemp(prefix="sales-job-")
    src = f"{work}/source"
    os.makedirs(src)
    files = split_table(spark, table, 2, work)
    source = {"format": "parquet", "path": src}
    feed(files[:1], src)
    for q in sales_job.start(spark, source, f"{work}/tables", f"{work}/checkpoint"):
        q.awaitTermination()
    feed(files[1:], src)
    for q in sales_job.start(spark, source, f"{work}/tables", f"{work}/checkpoint"):
        q.awaitTermination()
    sales = S.decoded_sales(spark.read.parquet(table))
    got = sales_job.transactions(spark, f"{work}/tables").collect()
    want = S.latest_transactions(sales).collect()
    ok, msg = rows_equal([tuple(r) for r in got], [tuple(r) for r in want])
    assert ok, msg
    tables = sales_job.SalesTables(f"{work}/tables")
    day = tables.totals["sales_per_day"].current(spark).collect()
    ok, msg = rows_equal([tuple(r) for r in day], [tuple(r) for r in S.sales_per_day(sales).collect()])
    assert ok, msg
    quarantined = tables.quarantine.current(spark).count()
    assert quarantined == S.quarantined_sales(spark.read.parquet(table)).count()


def test_routed_messages_land_in_their_topics(spark):
    work = tempfile.mkdtemp(prefix="routed-")
    a = spark.createDataFrame([("k1", "{}")], "key string, value string")
    b = spark.createDataFrame([("k2", "{}"), ("k3", "{}")], "key string, value string")
    sink = TopicSink({"format": "files", "path": work, "topic": "unused"})
    sink.write_routed(TopicSink.union_topics({"transaction_anomalies": a, "transaction_aggregates": b}), 0)
    got = {r["topic"]: r["n"] for r in spark.read.parquet(f"{work}/routed").groupBy("topic").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    assert got == {"transaction_anomalies": 1, "transaction_aggregates": 2}


def test_alert_stream_agrees_with_batch_alerts(spark):
    import datetime as dt

    from tallyspark.operators.metrics import sustained_alerts
    from tallyspark.streaming.clicks_jobs import run_to_files
    from tallyspark.streaming.metric_alerts import alert_stream

    work = tempfile.mkdtemp(prefix="alerts-")
    t0 = dt.datetime(2024, 6, 3, tzinfo=dt.timezone.utc)
    bean = "kafka.network<type=RequestMetrics, name=RequestLatencyMs, request=Fetch><>Mean"
    values = [101.0] * 7 + [5.0] + [150.0] * 3 + [1.0] + [120.0] * 10 + [2.0] * 12
    rows = [(t0 + dt.timedelta(seconds=10 * i), "h:1", bean, v) for i, v in enumerate(values)]
    samples = spark.createDataFrame(rows, "ts timestamp, instance string, bean string, value double")
    samples.write.parquet(f"{work}/samples")
    stream = spark.readStream.schema(samples.schema).parquet(f"{work}/samples")
    run_to_files(alert_stream(stream), f"{work}/out", f"{work}/checkpoint").awaitTermination()
    events = spark.read.parquet(f"{work}/out").collect()
    fired = {(r["pending_at"], r["fired_at"]) for r in events if r["status"] == "firing"}
    batch = {(r["pending_at"], r["fired_at"]) for r in sustained_alerts(samples).collect()}
    assert fired == batch and len(batch) == 2
    resolved = {r["pending_at"]: r["resolved_at"] for r in events if r["status"] == "resolved"}
    assert resolved == {r["pending_at"]: r["resolved_at"] for r in sustained_alerts(samples).collect()}
