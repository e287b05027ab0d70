"""Order documents kept by polling equal those of one pass, and an order stands in one index only."""

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from tallyspark.operators.orders import order_documents
from tallyspark.plans.orders import order_index_sync
from tallyspark.streaming.order_polling import OrderIndex

LINES = ("order_id long, line_no int, customer_id string, product_id string, quantity int, unit_price double, discount double, "
         "currency string, order_ts timestamp, status string")


def line(order, no, day, product="p"):
    return (order, no, "u", product, 1, 2.5, None, "EUR", dt.datetime(2024, 5, day, 12), "placed")


def test_same_documents_for_any_number_of_polls(spark, data_root):
    folder = os.path.join(data_root, "odd")
    lines, people, products = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("order_lines", "shoppers", "products"))
    want = {(r.order_id, f"ecommerce-orders-{r.day}", r.document) for r in order_documents(lines, people, products).withColumn(
        "day", F.date_format("order_ts", "yyyy-MM-dd")).collect()}
    for step in ("120 days", "10 years"):
        assert {tuple(r) for r in order_index_sync(spark, folder, step).collect()} == want


def test_an_order_moves_to_the_index_of_its_first_line(spark):
    index = OrderIndex(tempfile.mkdtemp(prefix="orders-"))
    people = spark.createDataFrame([("u", "s", None, "EMEA")], "customer_id string, segment string, nation string, region string")
    products = spark.createDataFrame([("p", "Toys", None)], "product_id string, category string, brand string")
    old = spark.createDataFrame([line(1, 2, 1), line(2, 1, 1), line(2, 1, 1)], LINES)
    assert index.poll(old, people, products) and not index.poll(old, people, products)
    assert index.documents(spark, "ecommerce-orders-2024-05-01").count() == 2
    lines = old.union(spark.createDataFrame([line(1, 1, 3, "unknown")], LINES))
    assert index.poll(lines, people, products) and not index.poll(lines, people, products)
    got = {r.order_id: r for r in index.documents(spark).collect()}
    assert {i: r.index_name[-2:] for i, r in got.items()} == {1: "03", 2: "01"}
    assert [r.order_id for r in index.documents(spark, "ecommerce-orders-2024-05-01").collect()] == [2]
    first, second = json.loads(got[1].document)["lines"]
    assert (first["category"], second["category"], second["brand"], second["lineNo"]) == (None, "Toys", None, 2)
