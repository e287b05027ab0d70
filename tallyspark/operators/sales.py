"""Sale messages: decoding, quarantine, validation and the sales totals.

A sale message is a JSON object with up to twelve camelCase fields. Decoding
keeps every message that is one well-typed object and routes the rest, with a
reason, to quarantine instead of stopping the job. Totals are computed on the
sale's own event time, so late and replayed messages land on the day they
happened, and money is summed exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions import json as J
from tallyspark.functions.money import amount, difference, exact_sum, ratio, sum_amounts, total
from tallyspark.functions.times import iso_utc_text, parse_hour_prefix, parse_iso_instant
from tallyspark.operators.ordered import running_total

# The twelve fields of a sale message: JSON name, column name, allowed JSON type.
SALE_FIELDS = [
    ("transactionId", "transaction_id", "text"),
    ("productId", "product_id", "text"),
    ("productName", "product_name", "text"),
    ("productCategory", "product_category", "text"),
    ("productPrice", "product_price", "number"),
    ("productQuantity", "product_quantity", "integer"),
    ("productBrand", "product_brand", "text"),
    ("totalAmount", "total_amount", "number"),
    ("currency", "currency", "text"),
    ("customerId", "customer_id", "text"),
    ("transactionDate", "transaction_date", "time"),
    ("paymentMethod", "payment_method", "text"),
]
SALE_COLUMNS = [c for _, c, _ in SALE_FIELDS]


def _read_field(js: J.JsonObjects, name: str, kind: str) -> Column:
    if kind == "text":
        return js.text(name)
    if kind == "number":
        return js.number(name, "double")
    if kind == "integer":
        return js.integer(name, "int")
    raise ValueError(kind)


def sale_event_time(js: J.JsonObjects) -> tuple[Column, Column, Column]:
    """(raw text, UTC timestamp, flagged) of a message's transactionDate.

    ISO 8601 text with an optional fraction and offset, or an epoch-millisecond
    number, gives an exact instant. Other text whose first 13 characters form
    a valid yyyy-MM-ddTHH keeps only that hour and is flagged; anything else is
    null and flagged.
    """
    text = js.text("transactionDate")
    number = js.number("transactionDate", "decimal(38,6)")
    exact_ts = F.coalesce(parse_iso_instant(text), J.epoch_to_timestamp(number))
    ts = F.coalesce(exact_ts, parse_hour_prefix(text))
    return js.as_text("transactionDate"), ts, exact_ts.isNull()


ENVELOPE_KEEP = ("key", "value", "topic", "partition", "offset", "timestamp")
DECODED_EXTRA = ("time_flagged", "raw_time")


def decode_sales(envelope: DataFrame, columns: list[str] | None = None,
                 keep: tuple[str, ...] = ENVELOPE_KEEP, allow_unknown: bool = False) -> DataFrame:
    """All messages with their decoded fields and ``reject_reason`` (null when decodable).

    Decodable means UTF-8 text holding one JSON object whose keys are all sale
    fields, each of an allowed JSON type. ``columns`` limits which sale columns
    (and time_flagged, raw_time) are extracted and ``keep`` which envelope
    columns are carried: later projections cannot prune through the decoder,
    so callers name what they use. With ``allow_unknown``, fields that no sale
    has are ignored.
    """
    wanted = set(columns) if columns is not None else set(SALE_COLUMNS) | set(DECODED_EXTRA)
    keep = tuple(c for c in keep if c != "value") + (("value",) if "value" in keep else ())
    js = J.JsonObjects(envelope.select(*dict.fromkeys(keep + ("value",))), "value",
                       [n for n, _, _ in SALE_FIELDS], with_keys=True)
    allowed = F.array(*[F.lit(n) for n, _, _ in SALE_FIELDS])
    unknown = F.lit(False) if allow_unknown else F.size(F.array_except(js.keys, allowed)) > 0
    types_ok = F.lit(True)
    for name, _, kind in SALE_FIELDS:
        types_ok = types_ok & js.allows(name, kind)
    reason = (F.when(~js.is_object, F.lit("not_json"))
              .when(unknown, F.lit("unknown_field"))
              .when(~types_ok, F.lit("type_mismatch")))
    raw_time, ts, flagged = sale_event_time(js)
    fields = [(_read_field(js, n, k) if k != "time" else ts).alias(c) for n, c, k in SALE_FIELDS if c in wanted]
    extra = [col.alias(name) for name, col in (("time_flagged", flagged), ("raw_time", raw_time)) if name in wanted]
    return J.settle(js.df.select(*keep, *fields, *extra, reason.alias("reject_reason")))


def decoded_sales(envelope: DataFrame, columns: list[str] | None = None,
                  keep: tuple[str, ...] = ("partition", "offset", "timestamp")) -> DataFrame:
    """Decodable messages: the sale columns (all twelve, time_flagged and raw_time by default) and ``keep``."""
    d = decode_sales(envelope, columns, keep).filter(F.col("reject_reason").isNull())
    return d.drop("reject_reason")


def quarantined_sales(envelope: DataFrame) -> DataFrame:
    """Messages that cannot be decoded, kept raw with the first reason that applies."""
    d = decode_sales(envelope, [], ("key", "value", "partition", "offset")).filter(F.col("reject_reason").isNotNull())
    return d.select("partition", "offset", F.col("key").cast("string").alias("key"), "value",
                    F.col("reject_reason").alias("reason"))


def counted_sales(sales: DataFrame) -> DataFrame:
    """Sales that add to totals: event time and amount present; adds ``sale_date`` (UTC)."""
    return (sales.filter(F.col("transaction_date").isNotNull() & F.col("total_amount").isNotNull())
            .withColumn("sale_date", F.to_date("transaction_date")))


def sales_per_day(sales: DataFrame) -> DataFrame:
    c = counted_sales(sales)
    return (c.groupBy(F.col("sale_date").alias("transaction_date"))
            .agg(exact_sum("total_amount").alias("total_sales")))


def sales_per_category(sales: DataFrame) -> DataFrame:
    c = counted_sales(sales)
    return (c.groupBy(F.col("sale_date").alias("transaction_date"), F.col("product_category").alias("category"))
            .agg(exact_sum("total_amount").alias("total_sales")))


def sales_per_month(sales: DataFrame) -> DataFrame:
    c = counted_sales(sales)
    return (c.groupBy(F.year("sale_date").alias("year"), F.month("sale_date").alias("month"))
            .agg(exact_sum("total_amount").alias("total_sales")))


def sales_per_category_cumulative(sales: DataFrame) -> DataFrame:
    """To-date sales per category under each day with sales.

    Daily totals are formed first, so the running sum runs over one row per
    (category, day) rather than over the sales themselves.
    """
    c = counted_sales(sales)
    daily = (c.groupBy(F.col("sale_date").alias("transaction_date"), F.col("product_category").alias("category"))
             .agg(sum_amounts(amount("total_amount")).alias("day_total")))
    to_date = Window.partitionBy("category").orderBy("transaction_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select("transaction_date", "category",
                        total(sum_amounts("day_total", to_date)).alias("cumulative_sales"))


def category_running_total(sales: DataFrame) -> DataFrame:
    """Per sale, its category's running total in (event time, partition, offset) order.

    Categories are few and heavy, so the scan is cut into hourly buckets per
    category and earlier hours are carried in as one offset.
    """
    c = counted_sales(sales).select("partition", "offset", F.col("product_category").alias("category"),
                                    "transaction_date", "total_amount")
    out = running_total(c, ["category"], ["transaction_date", "partition", "offset"], amount("total_amount"),
                        "running_total", F.date_trunc("hour", "transaction_date"))
    return out.select("partition", "offset", "category", "transaction_date", "total_amount", "running_total")


def sales_amounts_by_grain(sales: DataFrame) -> DataFrame:
    """Sums in parts for the three keyed total tables in one aggregation: grain category_day, day and month.

    One grouping-sets pass computes all three, so the sales are shuffled once.
    """
    c = counted_sales(sales).select(F.col("sale_date").alias("transaction_date"),
                                    F.col("product_category").alias("category"),
                                    F.year("sale_date").alias("year"), F.month("sale_date").alias("month"),
                                    amount("total_amount").alias("amount"))
    g = c.groupingSets([["transaction_date", "category"], ["transaction_date"], ["year", "month"]],
                       "transaction_date", "category", "year", "month").agg(
        sum_amounts("amount").alias("amount"),
        F.grouping_id("transaction_date", "category", "year", "month").alias("_gid"))
    # grouping_id bits: transaction_date, category, year, month (1 = not grouped).
    grain = (F.when(F.col("_gid") == 0b0011, F.lit("category_day"))
             .when(F.col("_gid") == 0b0111, F.lit("day"))
             .when(F.col("_gid") == 0b1100, F.lit("month")))
    return g.select(grain.alias("grain"), "transaction_date", "category",
                    F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"),
                    "amount")


def sales_totals_by_grain(sales: DataFrame) -> DataFrame:
    """The three keyed total tables: grain, keys and complete total."""
    return sales_amounts_by_grain(sales).withColumn("amount", total("amount")).withColumnRenamed("amount", "total_sales")


def sales_per_day_by_arrival(sales: DataFrame) -> DataFrame:
    """Daily totals booked by the broker's arrival date, as wall-clock totals would book them."""
    return (sales.groupBy(F.to_date("timestamp").alias("arrival_date"))
            .agg(exact_sum("total_amount").alias("total_sales"), F.count(F.lit(1)).alias("sales_count")))


def sales_lateness_report(sales: DataFrame) -> DataFrame:
    """How late messages arrive after their event time, per UTC event day."""
    lag = (F.unix_micros("timestamp") - F.unix_micros("transaction_date")).cast("double") / 1e6
    s = sales.filter(F.col("transaction_date").isNotNull()).select(
        F.to_date("transaction_date").alias("event_date"), lag.alias("lag"))
    return s.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("lag") > 3600).alias("late_1h"),
        F.count_if(F.col("lag") > 86400).alias("late_1d"),
        F.max("lag").alias("max_lag_s"))


def sale_time_normalize(sales: DataFrame) -> DataFrame:
    return sales.select("partition", "offset", "raw_time", F.col("transaction_date").alias("utc_ts"),
                        iso_utc_text(F.col("transaction_date")).alias("iso_utc"),
                        F.col("time_flagged").alias("flagged"))


def sale_rules() -> list[tuple[str, Column]]:
    """Business rules for a decoded sale, in reporting order. A null input fails the rule."""
    return [
        ("id_present", F.col("transaction_id").isNotNull()),
        ("time_present", F.col("transaction_date").isNotNull()),
        ("quantity_positive", F.col("product_quantity") > 0),
        ("price_non_negative", F.col("product_price") >= 0),
        ("total_matches", F.abs(difference("total_amount", total(amount("product_price", "product_quantity")))) <= 0.005),
    ]


def validate_sales(sales: DataFrame, rules: list[tuple[str, Column]] | None = None) -> DataFrame:
    """Add ``failed_rules`` (names in rule order) and ``valid``."""
    rules = rules or sale_rules()
    failed = F.array_compact(F.array(*[F.when(~F.coalesce(cond, F.lit(False)), F.lit(name))
                                       for name, cond in rules]))
    return sales.withColumn("failed_rules", failed).withColumn("valid", F.size("failed_rules") == 0)


def sale_line_totals(sales: DataFrame) -> DataFrame:
    """Price times quantity of each sale, not rounded to cents; null when one is missing."""
    return sales.select("partition", "offset", "transaction_id",
                        (F.col("product_price") * F.col("product_quantity")).alias("line_total"), "total_amount")


def sales_reconciliation(sales: DataFrame) -> DataFrame:
    """Per date of counted sales: their total, and its shares in three kinds of sales.

    A sale is in the transactions table, repeated (a later message has its id,
    whatever that one's date), or has no id. Ids are reduced to their latest message before they are joined.
    """
    order = F.struct("timestamp", "offset", "partition")
    latest = sales.where("transaction_id IS NOT NULL").groupBy("transaction_id").agg(F.max(order).alias("latest"))
    counted = counted_sales(sales).withColumn("at", order)
    known = counted.where("transaction_id IS NOT NULL").join(latest, "transaction_id").select(
        "sale_date", "total_amount", F.when(F.col("at") == F.col("latest"), "table").otherwise("repeated").alias("share"))
    judged = known.unionByName(counted.where("transaction_id IS NULL").select("sale_date", "total_amount", F.lit("unidentified").alias("share")))
    part = lambda name: exact_sum(F.when(F.col("share") == name, F.col("total_amount")).otherwise(0.0)).alias(f"{name}_sales")
    return judged.groupBy(F.col("sale_date").alias("transaction_date")).agg(
        exact_sum("total_amount").alias("total_sales"), *[part(n) for n in ("table", "repeated", "unidentified")],
        F.count_if(F.col("share") == "repeated").alias("repeated_count"))


def _per_customer(sales: DataFrame, keys: list[str]) -> DataFrame:
    """Counted sales pre-aggregated per (keys, customer): amount in parts and count.

    Summing before the join to shoppers turns a customer with a huge share of
    sales into one row per group, so the join never meets a hot key.
    """
    c = counted_sales(sales)
    return c.groupBy(*keys, "customer_id").agg(sum_amounts(amount("total_amount")).alias("amount"),
                                               F.count(F.lit(1)).alias("n"))


def daily_sales_by_dimension(sales: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Daily totals by category, by customer region and by customer segment, in one pass."""
    c = _per_customer(sales, ["sale_date", "product_category"])
    people = shoppers.select("customer_id", "region", "segment")
    x = c.join(people, "customer_id", "left")
    g = x.groupingSets([["sale_date", "product_category"], ["sale_date", "region"], ["sale_date", "segment"]],
                       "sale_date", "product_category", "region", "segment").agg(
        total(sum_amounts("amount")).alias("total_sales"), F.sum("n").alias("sales_count"),
        F.grouping("product_category").alias("_gc"), F.grouping("region").alias("_gr"))
    dimension = (F.when(F.col("_gc") == 0, F.lit("category"))
                 .when(F.col("_gr") == 0, F.lit("region")).otherwise(F.lit("segment")))
    value = (F.when(F.col("_gc") == 0, F.col("product_category"))
             .when(F.col("_gr") == 0, F.col("region")).otherwise(F.col("segment")))
    return g.select(F.col("sale_date").alias("transaction_date"), dimension.alias("dimension"),
                    value.alias("value"), "total_sales", "sales_count")


def fiscal_sales(sales: DataFrame, start_month: int = 4) -> DataFrame:
    """Totals per fiscal year, quarter and period; a fiscal year is named for the year it starts in."""
    shifted = F.add_months(F.col("sale_date"), -(start_month - 1))
    c = counted_sales(sales).select(F.year(shifted).alias("fiscal_year"), F.month(shifted).alias("fiscal_period"),
                                    "total_amount")
    quarter = (F.floor((F.col("fiscal_period") - 1) / 3) + 1).cast("int")
    return (c.groupBy("fiscal_year", quarter.alias("fiscal_quarter"), "fiscal_period")
            .agg(exact_sum("total_amount").alias("total_sales"), F.count(F.lit(1)).alias("sales_count"))
            .select(F.col("fiscal_year").cast("int"), "fiscal_quarter", F.col("fiscal_period").cast("int"),
                    "total_sales", "sales_count"))


def sales_hierarchy(sales: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Monthly subtotals down category → brand and region → nation, from one grouping-sets pass."""
    c = _per_customer(sales.withColumn("year", F.year("transaction_date")).withColumn("month", F.month("transaction_date")),
                      ["year", "month", "product_category", "product_brand"])
    x = c.join(shoppers.select("customer_id", "region", "nation"), "customer_id", "left")
    dims = ["product_category", "product_brand", "region", "nation"]
    g = x.groupingSets([["year", "month"],
                        ["year", "month", "product_category"],
                        ["year", "month", "product_category", "product_brand"],
                        ["year", "month", "region"],
                        ["year", "month", "region", "nation"]],
                       "year", "month", *dims).agg(
        total(sum_amounts("amount")).alias("total_sales"),
        F.grouping_id().alias("_gid"))
    # grouping_id bits: year, month, category, brand, region, nation (1 = not grouped);
    # year and month are always grouped, so only the low four bits vary.
    gid = F.col("_gid")
    hierarchy = (F.when(gid == 0b1111, F.lit("all"))
                 .when(gid.isin(0b0111, 0b0011), F.lit("product")).otherwise(F.lit("geography")))
    depth = (F.when(gid == 0b1111, 0).when(gid.isin(0b0111, 0b1101), 1).otherwise(2)).cast("int")
    level1 = (F.when(gid.isin(0b0111, 0b0011), F.col("product_category"))
              .when(gid.isin(0b1101, 0b1100), F.col("region")))
    level2 = F.when(gid == 0b0011, F.col("product_brand")).when(gid == 0b1100, F.col("nation"))
    return g.select(F.col("year").cast("int"), F.col("month").cast("int"), hierarchy.alias("hierarchy"),
                    depth.alias("depth"), level1.alias("level1"), level2.alias("level2"), "total_sales")


def regional_performance(sales: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Revenue, sale count, share of region and rank per nation within its region."""
    c = _per_customer(sales, [])
    x = c.join(shoppers.select("customer_id", "region", "nation"), "customer_id", "left")
    per_nation = x.groupBy("region", "nation").agg(sum_amounts("amount").alias("amount"), F.sum("n").alias("sales_count"))
    region = Window.partitionBy("region")
    sums = per_nation.select("region", "nation", total("amount").alias("revenue"), "sales_count",
                             total(sum_amounts("amount", region)).alias("region_total"))
    return sums.select("region", "nation", "revenue", "sales_count", ratio(F.col("revenue"), F.col("region_total")).alias("share"),
                       F.rank().over(region.orderBy(F.col("revenue").desc())).cast("int").alias("rank"))


def business_day_sales(sales: DataFrame, zone: str = "America/New_York", day_start: int = 6) -> DataFrame:
    """Daily totals where a day is a business day in ``zone`` starting at local hour ``day_start``."""
    local = F.from_utc_timestamp(F.col("transaction_date"), zone)
    day = F.to_date(local - F.make_dt_interval(F.lit(0), F.lit(day_start)))
    c = counted_sales(sales).select(day.alias("business_day"), "total_amount")
    return c.groupBy("business_day").agg(exact_sum("total_amount").alias("total_sales"),
                                         F.count(F.lit(1)).alias("sales_count"))


def sliding_window_metrics(sales: DataFrame, size: str = "5 minutes", slide: str = "1 minute") -> DataFrame:
    """Count, sum and mean of sale amounts per sliding event-time window."""
    c = counted_sales(sales).select("transaction_date", "total_amount")
    g = c.groupBy(F.window("transaction_date", size, slide).alias("w")).agg(
        F.count(F.lit(1)).alias("sales_count"), exact_sum("total_amount").alias("total_amount"))
    return g.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "sales_count",
                    "total_amount", (F.col("total_amount") / F.col("sales_count")).alias("mean_amount"))


def _winning_promotions(promotions: DataFrame) -> DataFrame:
    """Non-overlapping intervals per category, each with the promotion that wins there.

    Among promotions covering an interval the latest start wins, then the
    lowest id. Built on the promotions alone, so sales meet at most one
    interval and need no aggregation after the join.
    """
    # A promotion that ends when (or before) it starts applies to no sale.
    p = (promotions.select("promo_id", "category", "starts_at", "ends_at", "discount_pct")
         .filter(F.col("ends_at") > F.col("starts_at")))
    bounds = (p.select("category", F.col("starts_at").alias("b"))
              .union(p.select("category", F.col("ends_at").alias("b"))).distinct())
    nxt = Window.partitionBy("category").orderBy("b")
    intervals = bounds.select("category", F.col("b").alias("lo"), F.lead("b").over(nxt).alias("hi")).filter(
        F.col("hi").isNotNull())
    # Intervals and promotions meet per (category, month of the interval's start), so a long
    # promotion list never pairs every interval with every promotion of its category.
    promo_months = p.withColumn("bucket", F.explode(F.sequence(
        F.date_trunc("month", "starts_at"),
        F.date_trunc("month", F.col("ends_at") - F.expr("INTERVAL 1 MICROSECOND")), F.expr("INTERVAL 1 MONTH"))))
    iv = intervals.withColumn("bucket", F.date_trunc("month", "lo"))
    cover = iv.join(promo_months, (iv.category == promo_months.category) & (iv.bucket == promo_months.bucket)
                    & (promo_months.starts_at <= iv.lo) & (promo_months.ends_at >= iv.hi)).select(
        iv.category, "lo", "hi", "promo_id", "starts_at", "discount_pct")
    win = cover.groupBy("category", "lo", "hi").agg(
        F.max_by(F.struct("promo_id", "discount_pct"), F.struct("starts_at", -F.col("promo_id"))).alias("w"))
    return win.select("category", "lo", "hi", "w.promo_id", "w.discount_pct")


def promotion_attribution(sales: DataFrame, promotions: DataFrame) -> DataFrame:
    """Each timed sale with its category's active promotion and discount (null when none).

    The join key is (category, month): winning intervals are listed under every
    month they touch, so no category-only key meets the sales.
    """
    win = _winning_promotions(promotions)
    months = F.sequence(F.date_trunc("month", "lo"), F.date_trunc("month", F.col("hi") - F.expr("INTERVAL 1 MICROSECOND")),
                        F.expr("INTERVAL 1 MONTH"))
    win = win.withColumn("bucket", F.explode(months))
    s = (sales.filter(F.col("transaction_date").isNotNull())
         .select("partition", "offset", "transaction_id", F.col("product_category").alias("category"),
                 "transaction_date", F.date_trunc("month", "transaction_date").alias("bucket")))
    cond = ((s.category == win.category) & (s.bucket == win.bucket)
            & (win.lo <= s.transaction_date) & (s.transaction_date < win.hi))
    return s.join(win, cond, "left").select("partition", "offset", "transaction_id", s.category,
                                            "transaction_date", "promo_id", "discount_pct")


def latest_transactions(sales: DataFrame) -> DataFrame:
    """The keyed transactions table: per transaction id, the fields of its latest message.

    Latest is the greatest broker timestamp, then offset (then partition). The
    aggregate runs partially before the shuffle, so redeliveries cost little.
    """
    s = sales.filter(F.col("transaction_id").isNotNull())
    rec = F.struct(*[F.col(c) for c in SALE_COLUMNS])
    g = s.groupBy("transaction_id").agg(
        F.max_by(rec, F.struct("timestamp", "offset", "partition")).alias("r"))
    return g.select(*[F.col(f"r.{c}").alias(c) for c in SALE_COLUMNS])


def sale_documents(transactions: DataFrame, index: str = "transactions", keep: tuple[str, ...] = ()) -> DataFrame:
    """Search documents: one JSON object per transaction id with the twelve camelCase fields.

    Nulls stay as JSON null and the event time is epoch milliseconds. Columns in ``keep`` are passed on.
    """
    fields = []
    for name, col, kind in SALE_FIELDS:
        c = F.unix_millis(F.col(col)) if kind == "time" else F.col(col)
        fields.append(c.alias(name))
    doc = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return transactions.select(F.lit(index).alias("index"), F.col("transaction_id").alias("doc_id"),
                               doc.alias("document"), *keep)
