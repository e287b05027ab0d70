"""Exported order lines: per-order metrics, segment averages, documents and extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.money import amount, combined, exact, sum_amounts, total
from tallyspark.functions.times import iso_utc_text

ORDER_LINE_COLUMNS = ["order_id", "line_no", "customer_id", "product_id", "quantity", "unit_price", "discount",
                      "tax_rate", "shipping_fee", "unit_cost", "currency", "order_ts", "status"]


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Order lines with exact re-exports removed: (order_id, line_no) identifies a line.

    Lines are hashed by order once; the de-duplication and every per-order
    aggregate after it reuse that partitioning, so the lines shuffle once.
    """
    return lines.repartition("order_id").dropDuplicates(["order_id", "line_no"])


def order_metrics(lines: DataFrame) -> DataFrame:
    """Per order: lines, items, gross, discount, tax, shipping, total, cost and margin.

    Money is summed exactly; cost is null when any line lacks a unit cost.
    """
    d = distinct_lines(lines)
    price, discount = F.col("unit_price"), F.coalesce("discount", F.lit(0.0))
    net = exact(price) * F.col("quantity") - exact(discount)
    # Narrower decimals for the product keep its digits (decimal(38,18) × decimal(38,18) keeps only six places).
    # A rate or amount that they can't hold is multiplied as doubles.
    rate = F.col("tax_rate").try_cast("decimal(10,8)")
    tax = F.when(rate.cast("double") == F.col("tax_rate"), (net.try_cast("decimal(28,10)") * rate).try_cast("decimal(38,18)").cast("double"))
    tax = F.coalesce(tax, (price * F.col("quantity") - discount) * F.col("tax_rate"))
    sums = {"_gross": amount(price, "quantity"), "_discount": amount(discount), "_tax": amount(tax),
            "_shipping": amount("shipping_fee"), "_cost": amount("unit_cost", "quantity")}
    g = d.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("quantity").cast("long").alias("item_count"),
        *[sum_amounts(a).alias(name) for name, a in sums.items()], F.count_if(F.col("unit_cost").isNull()).alias("_missing_cost"))
    gross, discount, tax, shipping, cost = (F.col(c) for c in sums)
    known = F.col("_missing_cost") == 0
    return g.select("order_id", "line_count", "item_count", total(gross).alias("gross"), total(discount).alias("discount"),
                    total(tax).alias("tax"), total(shipping).alias("shipping"),
                    total(combined([gross, tax, shipping], [discount])).alias("total"), F.when(known, total(cost)).alias("cost"),
                    F.when(known, total(combined([gross], [discount, cost]))).alias("margin"))


def _orders(lines: DataFrame) -> DataFrame:
    """One row per order: its value and its customer (least non-null customer_id among its lines)."""
    d = distinct_lines(lines)
    value = amount("unit_price", "quantity", less=F.coalesce("discount", F.lit(0.0)))
    return d.groupBy("order_id").agg(sum_amounts(value).alias("value"), F.min("customer_id").alias("customer_id"))


def avg_order_value_by_segment(lines: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Orders, revenue and revenue per order for each customer segment (null is a group)."""
    o = _orders(lines).join(shoppers.select("customer_id", "segment"), "customer_id", "left")
    g = o.groupBy("segment").agg(F.count(F.lit(1)).alias("orders"), total(sum_amounts("value")).alias("revenue"))
    return g.select("segment", "orders", "revenue", (F.col("revenue") / F.col("orders")).alias("avg_order_value"))


def order_documents(lines: DataFrame, shoppers: DataFrame, products: DataFrame | None = None) -> DataFrame:
    """``order_id, document``: one JSON document per order with its customer and its lines sorted by line number.

    With ``products``, each line also has its product's category and brand. Lines of one order are few, so
    collecting them per order is bounded. ``order_ts`` is the time of the first line.
    """
    d = distinct_lines(lines)
    about = []
    if products is not None:
        d = d.join(products.select("product_id", "category", "brand"), "product_id", "left")
        about = ["category", "brand"]
    line = F.struct(F.col("line_no").alias("lineNo"), F.col("product_id").alias("productId"),
                    F.col("quantity").alias("quantity"), F.col("unit_price").alias("unitPrice"),
                    F.col("discount").alias("discount"), *about)
    head = F.struct("order_ts", "status", "currency")
    g = d.groupBy("order_id").agg(
        F.min_by(head, F.col("line_no")).alias("h"), F.min("customer_id").alias("customer_id"),
        F.sort_array(F.collect_list(line)).alias("lines"))
    people = shoppers.select("customer_id", F.struct(F.col("customer_id").alias("customerId"), "segment", "nation",
                                                      "region").alias("customer"))
    x = g.join(people, "customer_id", "left")
    doc = F.to_json(F.struct(F.col("order_id").alias("orderId"), iso_utc_text(F.col("h.order_ts")).alias("orderTs"),
                             F.col("h.status").alias("status"), F.col("h.currency").alias("currency"),
                             "customer", "lines"), {"ignoreNullFields": "false"})
    return x.select("order_id", doc.alias("document"), F.col("h.order_ts").alias("order_ts"))


def incremental_extract(lines: DataFrame, after) -> DataFrame:
    """Rows newer than the cursor ``after`` and the new high-water mark in every row.

    The cursor filter is pushed into the scan, and the mark is a scalar
    subquery over the same filtered rows (a partial max per task). Running
    again with the returned high-water mark returns nothing.
    """
    newer = lines.filter(F.col("order_ts") > F.lit(after).cast("timestamp"))
    mark = newer.select(F.max("order_ts")).scalar()
    return newer.select(*ORDER_LINE_COLUMNS, mark.alias("high_water"))


def customer_retention(lines: DataFrame) -> DataFrame:
    """Per month of customers' first orders, and month since: how many of them order, and their share.

    An order belongs to the least customer id on its lines and to the month of
    its first line. Orders are reduced to one row per customer and month
    before customers are compared, however much one of them orders.
    """
    orders = lines.groupBy("order_id").agg(F.min("customer_id").alias("customer_id"), F.min_by("order_ts", "line_no").alias("at"))
    active = orders.where("customer_id IS NOT NULL").select("customer_id", F.trunc("at", "month").alias("month")).distinct()
    cohort = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    later = F.months_between("month", "cohort_month").cast("int").alias("months_later")
    counts = cohort.groupBy("cohort_month", later).agg(F.count(F.lit(1)).alias("active_customers"))
    size = F.max(F.when(F.col("months_later") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("customers", size).select(
        "cohort_month", "months_later", "customers", "active_customers", (F.col("active_customers") / F.col("customers")).alias("retention"))
