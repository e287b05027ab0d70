"""Log assembly and parsing, attributes, log files on disk, and metric rates and alerts."""

import datetime as dt
import os
import tempfile

from tallyspark.operators import logs as L
from tallyspark.operators import metrics as M
from tallyspark.plans.logs import ship_log_files

# Made-up broker log lines for the test.
LINES = [
    "[2024-01-01 00:00:07,179] INFO [Fetcher id=4, epoch=2] caught up (demo.Fetcher)",
    "[2024-01-01 00:00:09,004] ERROR request failed (demo.Handler)",
    "java.io.IOException: reset",
    "    at demo.Handler.run(Handler.java:12)",
]


def lines_frame(spark, lines, file="/logs/a/server.log"):
    rows = [(file, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file string, line_no int, line string")


def test_records_and_fields(spark):
    recs = L.assemble_records(lines_frame(spark, LINES)).orderBy("line_no").collect()
    assert [(r["line_no"], r["n_lines"]) for r in recs] == [(1, 1), (2, 3)]
    parsed = L.parse_records(L.assemble_records(lines_frame(spark, LINES))).orderBy("line_no").collect()
    first, second = parsed
    assert first["component"] == "Fetcher" and first["attributes"] == "id=4, epoch=2"
    assert first["message"] == "caught up (demo.Fetcher)" and first["logger"] == "demo.Fetcher"
    assert first["event_ts"] == dt.datetime(2024, 1, 1, 0, 0, 7, 179000)
    assert second["component"] is None and second["level"] == "ERROR" and second["logger"] == "demo.Handler"
    assert second["message"].endswith("Handler.java:12)")


def test_orphan_lines_and_unmatched_records(spark):
    lines = ["  leading orphan", "", "[not a time] WARN x", "[2024-13-01 00:00:00,000] INFO bad month"]
    recs = L.parse_records(L.assemble_records(lines_frame(spark, lines))).orderBy("line_no").collect()
    assert [r["line_no"] for r in recs] == [1, 3, 4]
    assert recs[0]["event_ts"] is None and recs[0]["message"] == "  leading orphan\n"
    assert recs[2]["event_ts"] is None and recs[2]["level"] is None and recs[2]["component"] == "2024-13-01"


def test_key_values(spark):
    df = spark.createDataFrame([("id=4, epoch=2",), ("node=5, lane=10, node=4",), ("a=1 b= c",), ("plain",), (None,)],
                               "attributes string")
    got = [r[0] for r in df.select(L.attribute_map(df.attributes)).collect()]
    assert got == [{"id": "4", "epoch": "2"}, {"node": "4", "lane": "10"}, {"a": "1", "b": ""}, {}, None]


def test_log_files_from_several_folders(spark):
    root = tempfile.mkdtemp(prefix="logs-")
    for d in ["broker-1", "broker-2", "controller-1"]:
        os.makedirs(f"{root}/{d}")
        with open(f"{root}/{d}/server.log", "w") as f:
            f.write("\n".join(LINES) + "\n")
    out = ship_log_files(spark, [f"{root}/broker-*/*.log", f"{root}/controller-*/*.log"], f"{root}/index")
    rows = out.collect()
    assert len(rows) == 6
    assert {r["index_name"] for r in rows} == {"broker-logs-2024.01.01"}
    assert {r["log_type"] for r in rows} == {"broker"}


def samples(spark, values, bean="kafka.network<type=RequestMetrics, name=RequestLatencyMs, request=Fetch><>Mean"):
    t0 = dt.datetime(2024, 6, 3, tzinfo=dt.timezone.utc)
    rows = [(t0 + dt.timedelta(seconds=10 * i), "h:1", bean, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "ts timestamp, instance string, bean string, value double")


def test_alert_fires_after_hold(spark):
    fired = M.sustained_alerts(samples(spark, [101.0] * 7 + [5.0])).collect()
    assert len(fired) == 1
    assert (fired[0]["fired_at"] - fired[0]["pending_at"]).total_seconds() == 60
    assert (fired[0]["resolved_at"] - fired[0]["pending_at"]).total_seconds() == 70
    assert M.sustained_alerts(samples(spark, [101.0, 101.0, 101.0, 100.0, 101.0, 101.0, 101.0])).count() == 0
    assert M.sustained_alerts(samples(spark, [101.0] * 3 + [float("nan")] + [101.0] * 3)).count() == 0


def test_counter_rates_and_resets(spark):
    bean = "kafka.server<type=BrokerTopicMetrics, name=BytesInPerSec, topic=t1><>Count"
    got = [r["rate"] for r in M.metric_rates(samples(spark, [100.0, 200.0, 50.0, None, 70.0], bean)).orderBy("ts").collect()]
    assert got == [10.0, 5.0, 1.0]


def test_metric_names(spark):
    when = dt.datetime(2024, 1, 1)
    beans = {
        "kafka.server<type=Topics, name=BytesIn, topic=t1><>Count": ("kafka_server_topics_bytesin_total", "COUNTER", {"topic": "t1"}),
        "kafka.log<type=Flush, name=TimeMs><>999thPercentile": ("kafka_log_flush_timems", "GAUGE", {"quantile": "0.999"}),
        "kafka.server<type=Produce, user=svc=8, client-id=a><>byte-rate": (
            "kafka_server_produce_byte_rate", "GAUGE", {"user": "svc=8", "client-id": "a"}),
        "kafka.server<type=Replicas, name=Behind><>Value": ("kafka_server_replicas_behind", "GAUGE", {}),
        "kafka.server<type=Pool, name=Idle><>MeanRate": ("kafka_server_pool_idle_meanrate", "GAUGE", {}),
    }
    dropped = ["java.lang<type=Memory><>HeapMemoryUsage", "kafka.server<name=x><>Value", "no bean", "", None]
    df = spark.createDataFrame([(when, "h", b, 1.0) for b in [*beans, *dropped]], "ts timestamp, instance string, bean string, value double")
    got = {r.bean: (r.metric_name, r.metric_type, r.labels) for r in M.normalize_metrics(df).collect()}
    assert got == beans
    own = M.normalize_metrics(df, [("Value", "_now", "GAUGE"), ("Value|Count", "", "COUNTER")]).collect()
    assert sorted((r.metric_name, r.rule_no) for r in own) == [("kafka_server_replicas_behind_now", 1), ("kafka_server_topics_bytesin", 2)]

