"""Laws: totals do not depend on partitioning, and the sales totals add up across grains."""

import os

from pyspark.sql import functions as F

from tallyspark.operators import payments as P
from tallyspark.operators import sales as S


def test_totals_do_not_depend_on_partitioning(spark, data_root):
    env = spark.read.parquet(os.path.join(data_root, "sf0.01", "payment_messages.parquet"))
    one = P.merchant_totals(P.normalize_payments(env.repartition(1), ["merchant_id", "amount"])).collect()
    many = P.merchant_totals(P.normalize_payments(env.repartition(7, "offset"), ["merchant_id", "amount"])).collect()
    assert sorted(map(tuple, one), key=str) == sorted(map(tuple, many), key=str)


def test_category_and_day_totals_add_up_to_month(spark, data_root):
    env = spark.read.parquet(os.path.join(data_root, "odd", "sale_messages.parquet"))
    sales = S.decoded_sales(env, ["product_category", "total_amount", "transaction_date"], ())
    g = S.sales_totals_by_grain(sales)
    cat = (g.filter("grain = 'category_day'").groupBy("transaction_date")
           .agg(F.sum(F.col("total_sales").cast("decimal(38,18)")).alias("t")))
    day = g.filter("grain = 'day'").select("transaction_date", F.col("total_sales").alias("d"))
    diffs = cat.join(day, "transaction_date", "full").filter(F.abs(F.col("t") - F.col("d")) > 1e-6).count()
    assert diffs == 0
    month = (g.filter("grain = 'day'").groupBy(F.year("transaction_date").alias("year"),
                                               F.month("transaction_date").alias("month"))
             .agg(F.sum("total_sales").alias("m")))
    ref = g.filter("grain = 'month'").select("year", "month", "total_sales")
    bad = month.join(ref, ["year", "month"], "full").filter(F.abs(F.col("m") - F.col("total_sales")) > 1e-6).count()
    assert bad == 0


def test_running_total_ends_at_category_total(spark, data_root):
    env = spark.read.parquet(os.path.join(data_root, "odd", "sale_messages.parquet"))
    sales = S.decoded_sales(env, ["product_category", "total_amount", "transaction_date"], ("partition", "offset"))
    run = S.category_running_total(sales)
    last = run.groupBy("category").agg(F.max_by("running_total", F.struct("transaction_date", "partition", "offset"))
                                       .alias("last"))
    totals = S.counted_sales(sales).groupBy(F.col("product_category").alias("category")).agg(
        F.sum(F.col("total_amount").cast("decimal(38,18)")).cast("double").alias("total"))
    joined = last.join(totals, F.col("last").isNotNull() & last.category.eqNullSafe(totals.category))
    assert joined.filter(F.col("last") != F.col("total")).count() == 0
    assert joined.count() == totals.count()
