"""Sale message decoding: quarantine reasons, field types and event-time shapes."""

import datetime as dt
import json

import pytest

from tallyspark.operators import sales as S
from tallyspark.sources.topics import ENVELOPE_SCHEMA

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def sale(**overrides):
    # A made-up sale message for the test.
    base = {"transactionId": "t-1", "productId": "SKU-A-1", "productName": "Lamp \"Nova\"  ", "productCategory": "Home",
            "productPrice": 10.5, "productQuantity": 2, "productBrand": "Acme", "totalAmount": 21.0,
            "currency": "USD", "customerId": "c-1", "transactionDate": "2024-03-05T06:41:12.123456+0000",
            "paymentMethod": "card"}
    base.update(overrides)
    return {k: v for k, v in base.items() if v is not ...}


def envelope(spark, values):
    rows = []
    for i, v in enumerate(values):
        raw = v if isinstance(v, (bytes, type(None))) else (v if isinstance(v, str) else json.dumps(v)).encode()
        rows.append((f"k{i}".encode(), raw, "sales_transactions", 0, i, T0))
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def decode(spark, values):
    out = S.decode_sales(envelope(spark, values)).orderBy("offset").collect()
    return {r["offset"]: r for r in out}


def utc(*a):
    return dt.datetime(*a)


def test_reasons(spark):
    values = [
        sale(),
        '{"transactionId": "t-2", "productNa',          # truncated
        "null",
        "[1, 2]",
        None,
        b'{"transactionId": "\xff\xfe"}',               # invalid UTF-8
        sale(couponCode="SAVE10"),
        sale(productPrice="10.5"),
        sale(productQuantity=2.5),
        sale(transactionDate=True),
        sale(productName=7),
        '{"transactionId": "t-3"} trailing',
    ]
    got = decode(spark, values)
    reasons = [got[i]["reject_reason"] for i in range(len(values))]
    assert reasons == [None, "not_json", "not_json", "not_json", "not_json", "not_json", "unknown_field",
                       "type_mismatch", "type_mismatch", "type_mismatch", "type_mismatch", "not_json"]


def test_fields_and_missing_values(spark):
    got = decode(spark, [sale(productQuantity=..., customerId=None, productPrice=3)])[0]
    assert got["reject_reason"] is None
    assert got["product_quantity"] is None and got["customer_id"] is None
    assert got["product_price"] == 3.0 and got["total_amount"] == 21.0
    assert got["product_name"] == 'Lamp "Nova"  '


@pytest.mark.parametrize("text,expected,flagged", [
    ("2024-03-05T06:41:12.123456+0000", utc(2024, 3, 5, 6, 41, 12, 123456), False),
    ("2024-03-05T06:41:12.123Z", utc(2024, 3, 5, 6, 41, 12, 123000), False),
    ("2024-03-05T06:41:12+05:30", utc(2024, 3, 5, 1, 11, 12), False),
    ("2024-03-05T06:41:12-0700", utc(2024, 3, 5, 13, 41, 12), False),
    ("2024-03-05T06:41:12", utc(2024, 3, 5, 6, 41, 12), False),
    ("2024-03-05T06:41.123456", utc(2024, 3, 5, 6, 0), True),
    ("2024-03-05T06:41:123456+0000", utc(2024, 3, 5, 6, 0), True),
    ("2024-02-30T06:41:12Z", None, True),
    ("yesterday", None, True),
    (None, None, True),
    (1709620872123, utc(2024, 3, 5, 6, 41, 12, 123000), False),
])
def test_event_time_shapes(spark, text, expected, flagged):
    r = decode(spark, [sale(transactionDate=text)])[0]
    assert r["reject_reason"] is None
    got = r["transaction_date"]
    if got is not None:
        got = got.replace(tzinfo=None) if got.tzinfo is None else got.astimezone(dt.timezone.utc).replace(tzinfo=None)
    assert got == expected
    assert r["time_flagged"] is flagged


def test_offsets_naming_one_instant_agree(spark):
    got = decode(spark, [sale(transactionDate="2024-03-05T06:41:12Z"),
                         sale(transactionDate="2024-03-05T08:41:12+02:00")])
    assert got[0]["transaction_date"] == got[1]["transaction_date"]


def test_decoded_and_quarantined_cover_every_message_once(spark):
    values = [sale(), "null", sale(couponCode="x"), None, sale(transactionId=None)]
    env = envelope(spark, values)
    good = {r["offset"] for r in S.decoded_sales(env).collect()}
    bad = {r["offset"] for r in S.quarantined_sales(env).collect()}
    assert good | bad == set(range(len(values))) and not good & bad


def test_validate_rules(spark):
    env = envelope(spark, [sale(), sale(productQuantity=0, totalAmount=0.0), sale(transactionId=None, transactionDate=None),
                           sale(totalAmount=21.01), sale(productPrice=None)])
    got = {r["offset"]: r for r in S.validate_sales(S.decoded_sales(env)).collect()}
    assert got[0]["failed_rules"] == [] and got[0]["valid"]
    assert got[1]["failed_rules"] == ["quantity_positive"]
    assert got[2]["failed_rules"] == ["id_present", "time_present"]
    assert got[3]["failed_rules"] == ["total_matches"]
    assert got[4]["failed_rules"] == ["price_non_negative", "total_matches"]


def test_empty_input_keeps_schema(spark):
    out = S.sales_per_day(S.decoded_sales(spark.createDataFrame([], ENVELOPE_SCHEMA)))
    assert out.collect() == [] and out.columns == ["transaction_date", "total_sales"]
