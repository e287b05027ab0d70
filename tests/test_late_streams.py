"""Stateful streams whose event time jumps between micro-batches. All rows are made up for the test."""

import datetime as dt
import random
import tempfile

from tallyspark.operators.clicks import user_state
from tallyspark.streaming.clicks_jobs import run_to_files
from tallyspark.streaming.metric_alerts import alert_stream
from tallyspark.streaming.user_states import UserStates

T0 = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)
BEAN = "kafka.network<type=RequestMetrics, name=RequestLatencyMs, request=Fetch><>Mean"
CLICK = "event_id long, user_id string, event_type string, ts timestamp, price double, quantity int"
SAMPLE = "ts timestamp, instance string, bean string, value double"


def streamed(spark, batches, schema, job):
    """Result of ``job`` on a stream that delivers each batch on its own, in order."""
    work = tempfile.mkdtemp(prefix="late-")
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{work}/in")
        source = spark.readStream.schema(schema).parquet(f"{work}/in")
        run_to_files(job(source), f"{work}/out", f"{work}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{work}/out").collect()


def user_states(spark, batches):
    states = UserStates(tempfile.mkdtemp(prefix="states-"))
    for number, rows in batches:
        states.update(spark.createDataFrame(rows, CLICK), number)
    return {r["event_id"]: (r["state_count"], r["state_spend"]) for r in states.figures(spark).collect()}


def test_user_state_survives_a_jump_in_event_time(spark):
    click = lambda i, day, user="u": (i, user, "purchase", T0 + dt.timedelta(days=day), 2.0, 1)
    got = user_states(spark, [(0, [click(1, 1)]), (1, [click(2, 10, "v")]), (2, [click(3, 5), click(4, 11)])])
    assert got == {i: (1, 2.0) for i in (1, 2, 3, 4)}


def test_user_state_in_batches_equals_the_report(spark):
    rng = random.Random(9)
    rows = [(i, rng.choice(["u", "u", "v", None]), rng.choice(["purchase", "search"]), T0 + dt.timedelta(minutes=20 * i * rng.random() + 9 * i),
             rng.choice([0.1, 1e20, None]), 3) for i in range(60)]
    rows.sort(key=lambda r: (r[3], r[0]))
    report = {r["event_id"]: (r["state_count"], r["state_spend"]) for r in user_state(spark.createDataFrame(rows, CLICK)).collect()}
    assert max(n for n, _ in report.values()) > 3
    assert user_states(spark, [(0, rows[:20]), (0, rows[:20]), (1, []), (2, rows[20:23]), (3, rows[23:]), (3, rows[23:])]) == report


def test_alerts_survive_a_jump_in_event_time(spark):
    sample = lambda day, value: (T0 + dt.timedelta(days=day), "h:1", BEAN, value)
    assert streamed(spark, [[sample(1, 1.0)], [sample(10, 1.0)], [sample(5, 500.0)]], SAMPLE, alert_stream) == []


def test_late_samples_take_their_place_and_silent_alerts_expire(spark):
    sample = lambda second, value=200.0, host="h:1": (T0 + dt.timedelta(seconds=second), host, BEAN, value)
    batches = [[sample(0), sample(20), sample(50)],
               [sample(30, 1.0), sample(60), sample(100)],  # 30 arrives after 50 and ends the first run
               [sample(115)], [sample(9000, 1.0, "h:2")], [sample(9100, 1.0, "h:2")]]
    rows = streamed(spark, batches, SAMPLE, alert_stream)
    seconds = lambda t: (t.replace(tzinfo=dt.timezone.utc) - T0).total_seconds() if t else None
    got = sorted((r["status"], seconds(r["pending_at"]), seconds(r["fired_at"]), seconds(r["resolved_at"])) for r in rows)
    assert got == [("expired", 50, 115, 115 + 3600), ("firing", 50, 115, None)]
