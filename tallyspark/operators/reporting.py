"""Daily sales reports over the per-day totals: targets, month-to-date, projections, comparisons, search.

These run over one row per day (or per month), so their windows and joins are
small whatever the volume of sales behind them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.money import amount, difference, ratio, sum_amounts, total


def daily_target_variance(daily: DataFrame, targets: DataFrame) -> DataFrame:
    """Actual against target per day with sales or a target; no sales counts as 0."""
    t = targets.select(F.col("target_date").alias("day"), F.col("target_amount").alias("target"))
    d = daily.select(F.col("transaction_date").alias("day"), F.col("total_sales").alias("actual"))
    x = d.join(t, "day", "full")
    actual = F.coalesce(F.col("actual"), F.lit(0.0))
    return x.select("day", actual.alias("actual"), "target", difference(actual, "target").alias("variance"),
                    F.when(F.col("target") != 0, ratio(actual, F.col("target"))).alias("attainment"))


def _with_mtd(daily: DataFrame) -> DataFrame:
    month = Window.partitionBy(F.year("transaction_date"), F.month("transaction_date")).orderBy(
        "transaction_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("_mtd", total(sum_amounts(amount("total_sales"), month)))


def month_to_date(daily: DataFrame, budgets: DataFrame) -> DataFrame:
    """Cumulative sales within the month and the share of its budget and forecast reached."""
    b = budgets.dropDuplicates(["year", "month"]).select("year", "month", "budget", "forecast")
    x = _with_mtd(daily).withColumn("year", F.year("transaction_date")).withColumn("month", F.month("transaction_date"))
    x = x.join(b, ["year", "month"], "left")
    mtd = F.col("_mtd")
    return x.select(F.col("transaction_date").alias("day"), mtd.alias("mtd_sales"), "budget", "forecast",
                    F.when(F.col("budget") != 0, ratio(mtd, F.col("budget"))).alias("budget_share"),
                    F.when(F.col("forecast") != 0, ratio(mtd, F.col("forecast"))).alias("forecast_share"))


def month_end_projection(daily: DataFrame) -> DataFrame:
    """Run-rate and previous-month-pattern projections of month-end sales for each day with sales.

    The previous month's sales to date are looked up by day of month in a
    small calendar (up to 31 rows per month with sales, days without sales
    counting 0), so each day meets exactly one row of it.
    """
    x = _with_mtd(daily)
    dom = F.dayofmonth("transaction_date")
    days_in_month = F.dayofmonth(F.last_day("transaction_date"))
    prev_month = F.add_months(F.trunc("transaction_date", "month"), -1)
    x = x.select("transaction_date", "_mtd", dom.alias("dom"), days_in_month.alias("days_in_month"),
                 prev_month.alias("month"),
                 F.least(dom, F.dayofmonth(F.last_day(prev_month))).alias("pdom"))
    per_day = daily.select(F.trunc("transaction_date", "month").alias("month"),
                           F.dayofmonth("transaction_date").alias("pdom"), amount("total_sales").alias("amt"))
    months = per_day.select("month").distinct()
    calendar = months.select("month", F.explode(F.sequence(F.lit(1), F.dayofmonth(F.last_day("month")))).alias("pdom"))
    upto = Window.partitionBy("month").orderBy("pdom").rowsBetween(Window.unboundedPreceding, 0)
    cum = (calendar.join(per_day, ["month", "pdom"], "left")
           .select("month", "pdom", F.coalesce(total(sum_amounts("amt", upto)), F.lit(0.0)).alias("_upto"),
                   total(sum_amounts("amt", Window.partitionBy("month"))).alias("_ptotal")))
    j = x.join(cum, ["month", "pdom"], "left")
    prev_share = F.when(F.col("_ptotal").isNotNull() & (F.col("_ptotal") != 0),
                        F.col("_upto") / F.col("_ptotal"))
    mtd = F.col("_mtd")
    run_rate = mtd / F.col("dom") * F.col("days_in_month")
    historical = F.when(prev_share != 0, mtd / prev_share)
    return j.select(F.col("transaction_date").alias("day"), mtd.alias("mtd_sales"),
                    F.col("days_in_month").cast("int"), run_rate.alias("run_rate"),
                    prev_share.alias("prev_share"), historical.alias("historical"))


def period_comparison(daily: DataFrame) -> DataFrame:
    """Each day against 1 day, 7 days and 12 months earlier: totals, differences and ratios.

    Earlier days are looked up by date, so a missing day stays null instead of
    borrowing the previous row.
    """
    d = daily.select("transaction_date", "total_sales")
    out = d
    for name, back in (("day", F.date_add("transaction_date", -1)), ("week", F.date_add("transaction_date", -7)),
                       ("year", F.add_months("transaction_date", -12))):
        prior = d.select(F.col("transaction_date").alias(f"_{name}_date"), F.col("total_sales").alias(f"prev_{name}_sales"))
        out = out.withColumn(f"_{name}_date", back).join(prior, f"_{name}_date", "left")
    cols = ["transaction_date", "total_sales", "prev_day_sales", "prev_week_sales", "prev_year_sales"]
    diffs = [difference("total_sales", f"prev_{n}_sales").alias(f"{n}_diff")
             for n in ("day", "week", "year")]
    ratios = [F.when(F.col(f"prev_{n}_sales") != 0, ratio(F.col("total_sales"), F.col(f"prev_{n}_sales"))).alias(f"{n}_ratio")
              for n in ("day", "week", "year")]
    return out.select(*cols, *diffs, *ratios)


def search_facets(products: DataFrame, terms: list[str] | None = None) -> DataFrame:
    """Products whose lower-cased name has a whitespace token equal to every term, counted per category and brand."""
    terms = ["compact"] if terms is None else terms
    tokens = F.split(F.lower(F.col("product_name")), r"(?U)\s+")
    match = F.lit(True)
    for t in terms:
        match = match & F.array_contains(tokens, F.lit(t.lower()))
    m = products.filter(match).select("category", "brand")
    g = m.groupingSets([["category"], ["brand"]], "category", "brand").agg(
        F.count(F.lit(1)).alias("products"), F.grouping("category").alias("_gc"))
    return g.select(F.when(F.col("_gc") == 0, F.lit("category")).otherwise(F.lit("brand")).alias("facet"),
                    F.when(F.col("_gc") == 0, F.col("category")).otherwise(F.col("brand")).alias("value"), "products")
