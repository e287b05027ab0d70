"""What the documents, messages, approximate reports and closing windows hold, on rows made up for the test."""

import datetime as dt
import json
import tempfile

from tallyspark.operators import clicks as C
from tallyspark.operators import payments as P
from tallyspark.operators import sales as S
from tallyspark.sinks.documents import console_tap
from tallyspark.streaming import clicks_jobs, sales_windows

NOON = dt.datetime(2024, 5, 1, 12)
CLICKS = ("event_id long, user_id string, event_type string, product_id string, quantity int, price double, ts timestamp, "
          "ingest_ts timestamp, device string, page_url string, search_query string")


def click(event, user, kind, product=None, second=0, delay=1):
    at = NOON + dt.timedelta(seconds=second)
    return (event, user, kind, product, 1, 1.0, at, at + dt.timedelta(seconds=delay), None, "/", None)


def test_events_are_split_by_type(spark):
    kinds = {"checkout_start": "orders", "purchase": "orders", "product_view": "products", "add_to_cart": "products",
             "remove_from_cart": "products", "page_view": "users", "search": "users", "other": None}
    rows = [click(i, "u", kind) for i, kind in enumerate(kinds)]
    assert {r.event_type: r.stream for r in C.split_events(spark.createDataFrame(rows, CLICKS)).collect()} == kinds


def test_approximate_reports_agree_with_exact_ones(spark):
    rows = [click(i, f"u{i % 21}", "purchase" if i % 21 < 4 else "product_view", "p", i, delay=i * i) for i in range(42)]
    rows += [click(100 + i, f"v{i}", "purchase", "unknown") for i in range(3)]
    clicks = spark.createDataFrame(rows, CLICKS)
    products = spark.createDataFrame([("p", "Toys")], "product_id string, category string")
    assert C.conversion_by_category_approx(clicks, products).collect() == C.conversion_by_category(clicks, products).collect() == [("Toys", 21, 4, 0.190476)]
    odd = clicks.where("event_id < 21")  # with 21 values both percentiles are values of the data
    assert [tuple(r) for r in C.processing_latency_approx(odd).collect()] == [tuple(r) for r in C.processing_latency(odd).collect()]


def test_sale_documents(spark, capsys):
    sale = ("t1", "p", 'Mug "é" ', None, 2.5, 2, "b", 5.0, "EUR", None, NOON, "card")
    kinds = dict(zip(S.SALE_COLUMNS, ["string"] * 4 + ["double", "int", "string", "double", "string", "string", "timestamp", "string"]))
    table = spark.createDataFrame([sale], ", ".join(f"{c} {k}" for c, k in kinds.items()))
    row = S.sale_documents(table).first()
    assert (row["index"], row.doc_id) == ("transactions", "t1")
    assert json.loads(row.document) == {
        "transactionId": "t1", "productId": "p", "productName": 'Mug "é" ', "productCategory": None, "productPrice": 2.5, "productQuantity": 2,
        "productBrand": "b", "totalAmount": 5.0, "currency": "EUR", "customerId": None, "transactionDate": 1714564800000, "paymentMethod": "card"}
    console_tap(table)
    assert 'Mug "é"' in capsys.readouterr().out


def test_click_documents(spark):
    row = C.click_documents(spark.createDataFrame([(7, "search", None, None, NOON, None, None, "s", None)], (
        "event_id long, event_type string, user_id string, product_id string, ts timestamp, category string, brand string, segment string, region string"))).first()
    assert (row.index_name, row.doc_id) == ("ecommerce-events-2024-05-01", "7")
    assert json.loads(row.document) == {"eventId": 7, "eventType": "search", "userId": None, "productId": None, "ts": "2024-05-01T12:00:00.000000Z",
                                        "category": None, "brand": None, "segment": "s", "region": None}


def test_outliers_become_messages(spark):
    rows = [(0, i, f"t{i}", "m", 10.0 + i % 2) for i in range(40)] + [(0, 99, "high", "m", 500.0), (1, 0, "alone", "n", 500.0)]
    payments = spark.createDataFrame(rows, "partition int, offset long, transaction_id string, merchant_id string, amount double")
    sent = P.anomaly_messages(P.transaction_outliers(payments)).collect()
    assert [(m.topic, m.key) for m in sent] == [("transaction_anomalies", "high")]
    value = json.loads(sent[0].value)
    assert (value["transactionId"], value["merchantId"], value["amount"]) == ("high", "m", 500.0) and 6 < value["zScore"] < 6.5


def streamed(spark, rows, schema, job):
    """The files that a stream over ``rows`` writes."""
    work = tempfile.mkdtemp(prefix="contents-")
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{work}/in")
    clicks_jobs.run_to_files(job(spark.readStream.schema(schema).parquet(f"{work}/in")), f"{work}/out", f"{work}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{work}/out")


def test_streamed_deliveries_count_once(spark):
    rows = [click(i % 10, "u", "search", second=i % 10, delay=i) for i in range(30)]
    assert sorted(r.event_id for r in streamed(spark, rows, CLICKS, clicks_jobs.dedupe_stream).collect()) == list(range(10))


def test_closed_windows_equal_the_batch_report(spark):
    rows = [(NOON + dt.timedelta(minutes=7 * i), 1e20 if i == 3 else 0.1 * i) for i in range(300)] + [(None, 1.0), (NOON, None)]
    schema = "transaction_date timestamp, total_amount double"
    sales = spark.createDataFrame(rows, schema)
    got = {tuple(r) for r in streamed(spark, rows, schema, sales_windows.sliding_metrics_stream).collect()}
    want = {tuple(r) for r in S.sliding_window_metrics(sales).collect()}
    assert got <= want and len(want - got) <= 15 and len(got) > 1400
    got = {tuple(r) for r in streamed(spark, rows, schema, sales_windows.business_day_stream).collect()}
    want = {tuple(r) for r in S.business_day_sales(sales).collect()}
    assert got and got == {r for r in want if r[0] < max(want)[0]}
