"""Sale decoding against a plain-Python reading of the rules, over seeded random messages.

The messages are made up for the test: valid sales mutated with missing and
null fields, wrong JSON types, unknown keys, truncation, invalid bytes and
mixed time shapes.
"""

import datetime as dt
import json
import random
import re

from tallyspark.operators import sales as S
from tallyspark.sources.topics import ENVELOPE_SCHEMA

FIELDS = {"transactionId": "text", "productId": "text", "productName": "text", "productCategory": "text",
          "productPrice": "number", "productQuantity": "integer", "productBrand": "text", "totalAmount": "number",
          "currency": "text", "customerId": "text", "transactionDate": "time", "paymentMethod": "text"}
ISO = re.compile(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})?")
TIMES = ["2024-03-05T06:41:12.123456+0000", "2024-03-05T06:41:12Z", "2024-03-05T06:41:12.5-07:00",
         "2024-03-05T06:41:12", "2024-03-05T06:41.123456", "2024-03-05T06:41:123456+0000", "2024-02-30T01:00:00Z",
         "2024-13-05T06:41:12Z", "yesterday", "", 1709620872123, 1709620872123.5, None]


def py_type_ok(kind, v):
    if v is None:
        return True
    if kind == "text":
        return isinstance(v, str)
    if kind == "number":
        return isinstance(v, (int, float)) and not isinstance(v, bool)
    if kind == "integer":
        return isinstance(v, int) and not isinstance(v, bool)
    return isinstance(v, (str, int, float)) and not isinstance(v, bool)


def py_time(v):
    """(timestamp, flagged) for a transactionDate value."""
    if isinstance(v, str):
        if ISO.fullmatch(v):
            text = v[:-2] + ":" + v[-2:] if re.search(r"[+-]\d{4}$", v) else v
            try:
                t = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
                if t.tzinfo is None:
                    t = t.replace(tzinfo=dt.timezone.utc)
                return t.astimezone(dt.timezone.utc).replace(tzinfo=None), False
            except ValueError:
                pass
        if re.match(r"\d{4}-\d{2}-\d{2}T\d{2}", v):
            try:
                return dt.datetime.strptime(v[:13], "%Y-%m-%dT%H"), True
            except ValueError:
                pass
        return None, True
    if isinstance(v, (int, float)) and not isinstance(v, bool):
        return dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=int(v * 1000)), False
    return None, True


def py_decode(raw):
    if raw is None:
        return "not_json", None
    try:
        obj = json.loads(raw.decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return "not_json", None
    if not isinstance(obj, dict):
        return "not_json", None
    if set(obj) - set(FIELDS):
        return "unknown_field", None
    if not all(py_type_ok(FIELDS[k], v) for k, v in obj.items()):
        return "type_mismatch", None
    ts, flagged = py_time(obj.get("transactionDate"))
    qty = obj.get("productQuantity")
    price = obj.get("productPrice")
    return None, (obj.get("transactionId"), qty, None if price is None else float(price), ts, flagged)


def random_message(rnd, i):
    m = {"transactionId": f"t-{i}", "productId": "SKU-X-1", "productName": rnd.choice(["Lamp", "Ünïcode \"q\"  ", "x" * 50]),
         "productCategory": "Home", "productPrice": rnd.choice([10.5, 3, 0.1, 266.34999999999997]),
         "productQuantity": rnd.choice([1, 2, 0, -1]), "productBrand": "Acme", "totalAmount": 21.0, "currency": "USD",
         "customerId": "c", "transactionDate": rnd.choice(TIMES), "paymentMethod": "card"}
    for _ in range(rnd.randint(0, 2)):
        k = rnd.choice(list(FIELDS))
        m[k] = rnd.choice([None, ..., 5, 2.0, "7", True, [1], {"a": 1}, "text"])
    m = {k: v for k, v in m.items() if v is not ...}
    if rnd.random() < 0.05:
        m["couponCode"] = "X"
    raw = json.dumps(m, ensure_ascii=rnd.random() < 0.5).encode()
    r = rnd.random()
    if r < 0.05:
        raw = raw[: rnd.randint(1, len(raw) - 1)]
    elif r < 0.07:
        raw = b"\xff" + raw
    elif r < 0.09:
        raw = rnd.choice([b"null", b"[1, 2]", b'"text"', b"", None])
    return raw


def test_decode_matches_bruteforce(spark):
    rnd = random.Random(20240305)
    raws = [random_message(rnd, i) for i in range(400)]
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    env = spark.createDataFrame([(None, r, "sales_transactions", 0, i, t0) for i, r in enumerate(raws)], ENVELOPE_SCHEMA)
    got = {}
    for r in S.decode_sales(env).collect():
        ts = r["transaction_date"]
        if ts is not None and ts.tzinfo is not None:
            ts = ts.astimezone(dt.timezone.utc).replace(tzinfo=None)
        fields = (r["transaction_id"], r["product_quantity"], r["product_price"], ts, r["time_flagged"])
        got[r["offset"]] = (r["reject_reason"], None if r["reject_reason"] else fields)
    mismatches = [(i, raws[i], got[i], py_decode(raws[i])) for i in range(len(raws)) if got[i] != py_decode(raws[i])]
    assert not mismatches, mismatches[:3]
    reasons = {v[0] for v in got.values()}
    assert {None, "not_json", "unknown_field", "type_mismatch"} <= reasons
