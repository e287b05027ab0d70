"""Payment spellings, merchant totals and outliers on made-up messages."""

import datetime as dt
import json

from tallyspark.operators import payments as P
from tallyspark.sources.topics import ENVELOPE_SCHEMA

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
# One made-up payment in each of the three spellings, with a whole-second time.
SPELLINGS = [
    {"transactionId": "t1", "userId": "u1", "merchantId": "m1", "amount": 10.0, "transactionTime": 1700000000000,
     "transactionType": "purchase", "location": "X", "paymentMethod": "card", "international": True, "currency": "USD"},
    {"transaction_id": "t1", "userId": "u1", "amount": 10.0, "transactionTime": 1700000000, "merchant_id": "m1",
     "transactionType": "purchase", "location": "X", "paymentMethod": "card", "IsInternational": "True", "currency": "USD"},
    {"transaction_id": "t1", "user_id": "u1", "merchant_id": "m1", "amount": 10.0, "transaction_time": 1700000000000,
     "transaction_type": "purchase", "location": "X", "payment_method": "card", "is_international_txn": True,
     "currency": "USD"},
]


def envelope(spark, values):
    rows = [(None, v if isinstance(v, (bytes, type(None))) else json.dumps(v).encode(), "financial_transactions", 0, i, T0)
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def test_three_spellings_normalize_to_equal_rows(spark):
    rows = P.normalize_payments(envelope(spark, SPELLINGS)).drop("partition", "offset").collect()
    assert rows[0] == rows[1] == rows[2]
    assert rows[0]["transaction_time"].replace(tzinfo=None) == dt.datetime(2023, 11, 14, 22, 13, 20)
    assert rows[0]["is_international"] is True


def test_job_schema_reads_only_its_own_names(spark):
    rows = P.decode_payments(envelope(spark, SPELLINGS)).orderBy("offset").collect()
    assert [r["merchant_id"] for r in rows] == ["m1", None, None]
    assert rows[0]["is_international"] is None and rows[0]["amount"] == 10.0


def test_totals_count_unusable_messages_under_null(spark):
    values = [SPELLINGS[0], {**SPELLINGS[0], "amount": None}, b"{\"merchantId\": \"m1\"", b"null",
              {**SPELLINGS[0], "transactionType": "refund", "amount": 4.0, "currency": "EUR"}]
    got = {r["merchant_id"]: (r["total_amount"], r["transaction_count"])
           for r in P.merchant_totals(P.normalize_payments(envelope(spark, values))).collect()}
    assert got == {"m1": (14.0, 3), None: (None, 2)}


def test_outliers(spark):
    values = [{**SPELLINGS[0], "amount": a} for a in [10.0] * 20 + [1000.0]] + [{**SPELLINGS[0], "merchantId": "solo"}]
    rows = P.transaction_outliers(P.normalize_payments(envelope(spark, values))).collect()
    flagged = [r["amount"] for r in rows if r["is_outlier"]]
    assert flagged == [1000.0]
    solo = [r for r in rows if r["merchant_id"] == "solo"][0]
    assert solo["stddev_amount"] is None and solo["z_score"] is None and solo["is_outlier"] is False


def py_normalize(raw):
    """Plain-Python reading of the normalization rules (for the brute-force comparison)."""
    try:
        obj = json.loads(raw.decode("utf-8")) if raw is not None else None
    except (UnicodeDecodeError, ValueError):
        obj = None
    if not isinstance(obj, dict):
        obj = {}

    def text(*names):
        for n in names:
            v = obj.get(n)
            if isinstance(v, str):
                return v
        return None

    def num(*names):
        for n in names:
            v = obj.get(n)
            if isinstance(v, (int, float)) and not isinstance(v, bool):
                return v
        return None

    def flag(*names):
        for n in names:
            v = obj.get(n)
            if isinstance(v, bool):
                return v
            if isinstance(v, str) and v.lower() in ("true", "false"):
                return v.lower() == "true"
        return None

    t = num("transactionTime", "transaction_time")
    ts = None
    if t is not None:
        micros = int(t * (1000000 if t < 100000000000 else 1000))
        ts = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=micros)
    amount = num("amount")
    return (text("transactionId", "transaction_id"), text("userId", "user_id"), text("merchantId", "merchant_id"),
            None if amount is None else float(amount), ts, text("transactionType", "transaction_type"),
            text("location"), text("paymentMethod", "payment_method"),
            flag("international", "IsInternational", "is_international_txn"), text("currency"))


def test_normalize_matches_bruteforce(spark):
    import random

    rnd = random.Random(7)
    values = []
    for i in range(300):
        m = dict(rnd.choice(SPELLINGS))
        for _ in range(rnd.randint(0, 3)):
            k = rnd.choice(list(m) + ["merchantId", "IsInternational", "international"])
            m[k] = rnd.choice([None, 12, 3.5, "TRUE", "no", True, False, [1], "m-1"])
        raw = json.dumps(m).encode()
        if rnd.random() < 0.1:
            raw = raw[: rnd.randint(1, len(raw) - 1)]
        values.append(raw)
    rows = P.normalize_payments(envelope(spark, values)).orderBy("offset").collect()
    for r, raw in zip(rows, values):
        got = tuple(r)[2:]
        ts = got[4]
        if ts is not None and ts.tzinfo is not None:
            got = got[:4] + (ts.astimezone(dt.timezone.utc).replace(tzinfo=None),) + got[5:]
        assert got == py_normalize(raw), raw
