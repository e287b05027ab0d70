"""Money totals keep every amount, however large."""

import datetime as dt

from pyspark.sql import functions as F

from tallyspark.functions.money import exact_sum
from tallyspark.operators import clicks as C
from tallyspark.operators import reporting as R
from tallyspark.operators import sales as S
from tallyspark.operators.orders import avg_order_value_by_segment, order_metrics


def test_large_amounts_neither_vanish_nor_stop_the_query(spark):
    rows = [("a", 1e20), ("a", 5.0), ("b", 6e19), ("b", 6e19), ("c", 0.1), ("c", 0.2), ("c", -0.4), ("d", None), ("e", 1e300), ("e", -2.5)]
    df = spark.createDataFrame(rows, "k string, x double")
    got = {r.k: r.total for r in df.groupBy("k").agg(exact_sum("x").alias("total")).collect()}
    assert got == {"a": 1e20 + 5, "b": 1.2e20, "c": -0.1, "d": None, "e": 1e300}
    assert df.where("k = 'x'").agg(exact_sum("x")).first()[0] is None


def test_high_tax_rates_count(spark):
    lines = spark.createDataFrame([(1, 1, 2, 10.0, None, 150.0, None, 1.0), (2, 1, 1, 100.0, 10.0, 0.19, 5.0, 50.0)],
                                  "order_id long, line_no int, quantity int, unit_price double, discount double, "
                                  "tax_rate double, shipping_fee double, unit_cost double")
    got = {r.order_id: r for r in order_metrics(lines).select("order_id", "tax", F.col("total")).collect()}
    assert got[1].tax == 3000 and abs(got[2].tax - 17.1) < 1e-12 and abs(got[2].total - 112.1) < 1e-9


def test_every_report_keeps_large_amounts(spark):
    day = dt.datetime(2024, 5, 1, 12)
    sales = spark.createDataFrame([(i, 0, day, "c", "b", "u", x) for i, x in enumerate([1e20, 5.0, 6e19, 6e19])],
                                  "offset long, partition int, transaction_date timestamp, product_category string, "
                                  "product_brand string, customer_id string, total_amount double")
    people = spark.createDataFrame([("u", "EMEA", "FR", "s")], "customer_id string, region string, nation string, segment string")
    whole = 2.2e20 + 5
    daily = S.sales_per_day(sales)
    for report in (S.sales_totals_by_grain(sales), S.fiscal_sales(sales), S.business_day_sales(sales), daily,
                   S.daily_sales_by_dimension(sales, people), S.sales_hierarchy(sales, people)):
        assert {r.total_sales for r in report.collect()} == {whole}
    assert {r.total_amount for r in S.sliding_window_metrics(sales).collect()} == {whole}
    assert S.regional_performance(sales, people).first().revenue == whole
    assert S.sales_per_category_cumulative(sales).first().cumulative_sales == whole
    assert [r.running_total for r in S.category_running_total(sales).orderBy("offset").collect()] == [1e20, 1e20 + 5, 1.6e20, whole]
    days = spark.createDataFrame([(dt.date(2024, 5, 1), 6e19), (dt.date(2024, 5, 2), 6e19), (dt.date(2024, 5, 3), 1e20)],
                                 "transaction_date date, total_sales double")
    budget = spark.createDataFrame([(2024, 5, 1e21, None)], "year int, month int, budget double, forecast double")
    assert [r.mtd_sales for r in R.month_to_date(days, budget).orderBy("day").collect()] == [6e19, 1.2e20, 2.2e20]
    assert R.month_end_projection(days).count() == 3
    assert R.period_comparison(days).where("transaction_date = '2024-05-03'").first().day_diff == 4e19


def test_clicks_and_orders_keep_large_amounts(spark):
    at = dt.datetime(2024, 5, 1, 12)
    clicks = spark.createDataFrame([(1, "u", "purchase", "p", 1, 1e20, at), (2, "u", "purchase", "p", 1, 5.0, at)],
                                   "event_id long, user_id string, event_type string, product_id string, quantity int, price double, ts timestamp")
    whole = 1e20 + 5
    assert C.user_sessions(clicks).first().revenue == C.peak_hours(clicks).first().revenue == whole
    assert C.executive_kpis(clicks).first().revenue == whole
    assert max(r.state_spend for r in C.user_state(clicks).collect()) == whole
    lines = spark.createDataFrame([(1, 1, "u", 1, 1e20, None, 0.5, 1.0, 1.0), (1, 2, "u", 1, 5.0, None, 0.0, None, 1.0)],
                                  "order_id long, line_no int, customer_id string, quantity int, unit_price double, discount double, "
                                  "tax_rate double, shipping_fee double, unit_cost double")
    got = order_metrics(lines).first()
    assert (got.gross, got.tax, got.total) == (whole, 5e19, 1.5e20)
    people = spark.createDataFrame([("u", "s")], "customer_id string, segment string")
    assert avg_order_value_by_segment(lines, people).first().revenue == whole
