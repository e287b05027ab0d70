"""Sales tables after snapshots, replays, repeated bookings and steps that failed. The messages are made up."""

import datetime as dt
import json
import tempfile

import pytest

from tallyspark.streaming.sales_ledger import SalesLedger

ENVELOPE = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"


def message(offset, transaction, amount, **more):
    value = {"transactionId": transaction, "totalAmount": amount, "transactionDate": "2024-05-01T10:00:00Z", **more}
    return (b"k", json.dumps(value).encode(), "sales", 0, offset, dt.datetime(2024, 5, 1, 12) + dt.timedelta(minutes=offset))


def state(spark, ledger):
    table = {r.transaction_id: (r.total_amount, r.change) for r in ledger.transactions(spark).collect()}
    return table, {r.grain: r.total_sales for r in ledger.totals(spark).collect()}


def same(amount):
    return {"category_day": amount, "day": amount, "month": amount}


@pytest.fixture
def ledger():
    return SalesLedger(tempfile.mkdtemp(prefix="ledger-"))


def test_changes_since_a_snapshot(spark, ledger):
    book = lambda name, *rows: ledger.book(spark.createDataFrame(rows, ENVELOPE), name)
    assert state(spark, ledger) == ({}, {})
    book("one", message(1, "a", 1.5), message(5, "b", 2.0), message(3, "c", 1e20))
    ledger.snapshot(spark)
    ledger.snapshot(spark)
    later = [message(2, "b", 7.0), message(6, "a", 0.25), message(7, "d", 4.0), message(8, None, 1.0)]
    book("two", *later)
    book("two", *later)
    expected = {"a": (0.25, "updated"), "b": (2.0, "updated"), "c": (1e20, "kept"), "d": (4.0, "inserted")}
    assert state(spark, ledger) == (expected, same(1e20 + 15.75))


def test_a_failed_snapshot_changes_nothing(spark, ledger, monkeypatch):
    ledger.book(spark.createDataFrame([message(1, "a", 1.5)], ENVELOPE), "one")
    before = state(spark, ledger)
    with monkeypatch.context() as m:
        m.setattr(ledger, "quarantine", lambda _: spark.range(1).selectExpr("raise_error('the disk is full') AS reason"))
        with pytest.raises(Exception):
            ledger.snapshot(spark)
    assert state(spark, ledger) == before


def test_a_replay_books_once_and_keeps_newer_corrections(spark, ledger):
    rows = [message(1, "a", 1.0, coupon="x"), message(2, "a", 2.0), message(3, "b", 4.0, coupon="x"),
            message(4, "c", "no number", coupon="x"), message(5, None, 8.0, coupon="x"), (None, None, "sales", 0, 6, dt.datetime(2024, 5, 1))]
    ledger.book(spark.createDataFrame(rows, ENVELOPE), "all")
    assert state(spark, ledger)[1] == same(2.0)
    for _ in range(2):
        ledger.replay(spark)
        table, totals = state(spark, ledger)
        assert {k: v[0] for k, v in table.items()} == {"a": 2.0, "b": 4.0} and totals == same(15.0)
        got = {r.offset: (r.reason, r.recovered, r.transaction_id, r.is_current) for r in ledger.replayed(spark).collect()}
        assert got == {1: ("unknown_field", True, "a", False), 3: ("unknown_field", True, "b", True), 4: ("unknown_field", False, None, False),
                       5: ("unknown_field", True, None, False), 6: ("not_json", False, None, False)}
        ledger.snapshot(spark)
