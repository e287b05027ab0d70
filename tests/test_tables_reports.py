"""Keyed changelog tables, incremental extracts and catalogue search."""

import datetime as dt
import tempfile

from pyspark.sql import types as T

from tallyspark.operators import orders as O
from tallyspark.operators import reporting as R

SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])


LINES = ("order_id long, line_no int, customer_id string, product_id string, quantity int, unit_price double, "
         "discount double, tax_rate double, shipping_fee double, unit_cost double, currency string, "
         "order_ts timestamp, status string")


def test_incremental_extract_cursor(spark):
    def t(day):
        return dt.datetime(2024, 12, day, tzinfo=dt.timezone.utc)
    rows = [(1, 1, "c", "p", 1, 2.0, None, 0.1, 0.0, None, "USD", t(1), "placed"),
            (2, 1, "c", "p", 1, 2.0, None, 0.1, 0.0, None, "USD", t(3), "placed"),
            (2, 1, "c", "p", 1, 2.0, None, 0.1, 0.0, None, "USD", t(3), "placed"),
            (3, 1, "c", "p", 1, 2.0, None, 0.1, 0.0, None, "USD", t(5), "placed")]
    lines = spark.createDataFrame(rows, LINES)
    got = O.incremental_extract(lines, "2024-12-01 00:00:00").collect()
    assert sorted(r["order_id"] for r in got) == [2, 2, 3]
    mark = got[0]["high_water"]
    assert all(r["high_water"] == mark for r in got)
    assert O.incremental_extract(lines, mark.strftime("%Y-%m-%d %H:%M:%S.%f")).count() == 0


def test_search_tokens(spark):
    rows = [("p1", "Compact  Lamp", "Home", "Acme"), ("p2", "eco-friendly COMPACT mug", "Kitchen", None),
            ("p3", "Compactor", "Home", "Acme"), ("p4", "compact eco lamp", "Home", "Zed")]
    products = spark.createDataFrame(rows, "product_id string, product_name string, category string, brand string")
    got = {(r["facet"], r["value"]): r["products"] for r in R.search_facets(products).collect()}
    assert got == {("category", "Home"): 2, ("category", "Kitchen"): 1, ("brand", "Acme"): 1, ("brand", None): 1,
                   ("brand", "Zed"): 1}
    assert R.search_facets(products, ["ECO"]).filter("facet = 'category'").collect()[0]["value"] == "Home"
    assert sum(r["products"] for r in R.search_facets(products, []).filter("facet = 'brand'").collect()) == 4


def test_read_topic_from_envelope_files(spark, data_root):
    import os

    from tallyspark.sources.topics import ENVELOPE_COLUMNS, read_topic

    folder = os.path.join(data_root, "sf0.001")
    df = read_topic(spark, {"format": "parquet", "path": folder, "glob": "payment_messages.parquet"})
    assert df.columns == ENVELOPE_COLUMNS
    assert df.count() == spark.read.parquet(os.path.join(folder, "payment_messages.parquet")).count()
