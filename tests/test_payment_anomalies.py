"""Streamed anomalies: the same after a stop, whatever the batches, and never twice."""

import datetime as dt
import json
import os
import tempfile

from tallyspark.sinks.topics import TopicSink
from tallyspark.sources.topics import ENVELOPE_SCHEMA
from tallyspark.streaming import payment_anomalies as A


def envelope(spark, rows):
    messages = [(None, bytearray(json.dumps({"transactionId": i, "merchantId": m, "amount": x}).encode()), "t", 0, n,
                 dt.datetime(2023 if n < 100 else 2024, 3, 1)) for n, i, m, x in rows]
    return spark.createDataFrame(messages, ENVELOPE_SCHEMA).coalesce(1)


def test_anomalies_survive_a_restart(spark):
    work = tempfile.mkdtemp(prefix="anomalies-")
    os.makedirs(f"{work}/topic")
    source = {"format": "parquet", "path": f"{work}/topic/*"}
    past = [(i, f"a{i}", "m", 10.0 + i % 2) for i in range(10)] + [(20, "b", "same", 5.0), (21, "c", "same", 5.0), (22, "d", "one", 5.0)]
    new = [(100, "high", "m", 99.0), (101, "fine", "m", 12.0), (102, "low", "m", -99.0), (103, "x", "same", 500.0), (104, "y", "one", 500.0),
           (105, None, "m", 1e20), (106, "z", None, 500.0), (107, "n", "m", None), (108, "high", "m", 99.0)]
    envelope(spark, past + new[:3]).write.parquet(f"{work}/topic/1")
    A.store_baseline(spark, source, f"{work}/baseline", "2024-01-01")
    sink = {"format": "files", "path": f"{work}/out", "topic": A.ANOMALIES_TOPIC}
    run = lambda: A.start(spark, source, f"{work}/baseline", sink, f"{work}/checkpoint", "2024-01-01", max_files_per_trigger=1).awaitTermination()
    run()
    assert {r.offset for r in A.published(spark, sink).collect()} == {100, 102}
    envelope(spark, new[3:]).write.parquet(f"{work}/topic/2")
    A.store_baseline(spark, source, f"{work}/baseline", "2025-01-01")  # the stored one stays
    run()
    rows = A.published(spark, sink).collect()
    assert sorted(r.offset for r in rows) == [100, 102, 105, 108]
    assert {r.mean_amount for r in rows} == {10.5}
    again = TopicSink(sink).log(spark).where("batch = 0")
    TopicSink(sink).write(again.select("key", "value"), 0)
    assert A.published(spark, sink).count() == 4
