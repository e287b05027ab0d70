"""Alert transitions don't depend on the order or the batches in which samples arrive."""

import datetime as dt
import random
import tempfile

from tallyspark.operators.metrics import alert_transitions
from tallyspark.streaming.alert_history import SAMPLE, AlertHistory

BEAN = "kafka.network<type=RequestMetrics, name=RequestLatencyMs><>Mean"


def sample(instance, minute, value):
    return (instance, BEAN, dt.datetime(2024, 6, 3, 10) + dt.timedelta(minutes=minute), value)


def transitions(spark, batches):
    history = AlertHistory(tempfile.mkdtemp(prefix="alerts-"))
    for number, rows in batches:
        history.update(spark.createDataFrame(rows, SAMPLE), number)
    return sorted(map(str, history.current(spark).collect()))


def test_any_order_and_repeated_batches(spark):
    rng = random.Random(4)
    rows = [sample(i, m, rng.choice([150.0, 150.0, 150.0, 170.0, 90.0, None, float("nan")])) for i in "ab" for m in range(0, 400, 5)]
    expected = sorted(map(str, alert_transitions(spark.createDataFrame(rows, SAMPLE)).collect()))
    assert len(expected) > 10
    rng.shuffle(rows)
    assert transitions(spark, [(0, rows[:50]), (0, rows[:50]), (1, []), (2, rows[50:90]), (3, rows[90:]), (3, rows[90:])]) == expected


def test_a_late_sample_takes_an_alert_back(spark):
    high = [sample("a", m, 150.0) for m in (60, 61)] + [sample("a", 200, 1.0)]
    assert len(transitions(spark, [(0, high)])) == 2
    assert transitions(spark, [(0, high), (1, [sample("a", 60.5, 5.0)])]) == []


def test_without_samples(spark):
    assert transitions(spark, [(0, [])]) == []
