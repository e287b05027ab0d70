"""Storefront clickstream: redelivery, enrichment, conversion, journeys and latency.

Clicks can be redelivered (same event_id, later ingest time), so most reports
first keep one delivery per event id. Per-user scans are cut into hourly or
daily buckets so that a crawler or house account with a third of all clicks
does not end up in a single task.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.money import PARTS, amount, combined, ratio, sum_amounts, total
from tallyspark.functions.times import iso_utc_text
from tallyspark.operators.ordered import next_values, previous_value, running_max, running_sums

CLICK_COLUMNS = ["event_id", "user_id", "event_type", "product_id", "quantity", "price", "ts", "ingest_ts",
                 "device", "page_url", "search_query"]
FUNNEL_STEPS = ["product_view", "add_to_cart", "checkout_start", "purchase"]
# Event types of each derived stream.
EVENT_STREAMS = {
    "orders": ["checkout_start", "purchase"],
    "products": ["product_view", "add_to_cart", "remove_from_cart"],
    "users": ["page_view", "search"],
}


def first_deliveries(clicks: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per event_id: the earliest ingest_ts, then ts, then least event_type, product_id, page_url.

    Rows still tied are ordered by their remaining columns (nulls first), so
    the pick is deterministic even when such rows are not exact copies. A
    partial aggregate keeps one candidate per event id and map task before
    the shuffle. ``columns`` limits what is carried (the aggregate cannot be
    pruned afterwards); rows are still chosen by earliest ingest_ts, then ts,
    and ties among those are broken on the carried columns.
    """
    keep = CLICK_COLUMNS if columns is None else [c for c in CLICK_COLUMNS if c in set(columns) | {"event_id", "ts"}]
    full_order = ["ingest_ts", "ts", "event_type", "product_id", "page_url", "user_id", "quantity", "price",
                  "device", "search_query"]
    order = F.struct(*[c for c in full_order if c in ("ingest_ts", "ts") or c in keep])
    g = clicks.groupBy("event_id").agg(F.min(order).alias("r"))
    return g.select(*[(F.col("event_id") if c == "event_id" else F.col(f"r.{c}")).alias(c) for c in keep])


def purchase_value(price: Column | None = None, quantity: Column | None = None) -> Column:
    """price × quantity of a purchase event as an amount in parts, 0 otherwise or when one is null."""
    price = F.col("price") if price is None else price
    quantity = F.col("quantity") if quantity is None else quantity
    bought = (F.col("event_type") == "purchase") & price.isNotNull() & quantity.isNotNull()
    return amount(F.when(bought, price).otherwise(0.0), F.when(bought, quantity).otherwise(0))


def enrich_clicks(clicks: DataFrame, products: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Every click with product category and brand and the user's segment and region; unmatched stay."""
    p = products.select("product_id", "category", "brand")
    s = shoppers.select(F.col("customer_id").alias("user_id"), "segment", "region")
    e = clicks.select("event_id", "event_type", "user_id", "product_id", "ts")
    return (e.join(p, "product_id", "left").join(s, "user_id", "left")
            .select("event_id", "event_type", "user_id", "product_id", "ts", "category", "brand", "segment", "region"))


def split_events(clicks: DataFrame) -> DataFrame:
    """Tag each click with its stream: orders, products or users (null for other types)."""
    stream = F.lit(None).cast("string")
    for name, types in reversed(list(EVENT_STREAMS.items())):
        stream = F.when(F.col("event_type").isin(*types), F.lit(name)).otherwise(stream)
    return clicks.select("event_id", "event_type", "user_id", "product_id", "ts", stream.alias("stream"))


def _category_events(clicks: DataFrame, products: DataFrame) -> DataFrame:
    e = clicks.filter(F.col("user_id").isNotNull() & F.col("product_id").isNotNull()).select(
        "user_id", "product_id", (F.col("event_type") == "purchase").alias("is_purchase"))
    return e.join(products.select("product_id", "category"), "product_id")


def conversion_by_category(clicks: DataFrame, products: DataFrame) -> DataFrame:
    """Per category: users with any event on its products, those who purchased in it, and the rate.

    Users are first reduced to one row per (category, user), so the per-category
    count runs over distinct pairs, partially aggregated.
    """
    e = _category_events(clicks, products)
    per_user = e.groupBy("category", "user_id").agg(F.max("is_purchase").alias("bought"))
    g = per_user.groupBy("category").agg(F.count(F.lit(1)).alias("users"), F.count_if("bought").alias("purchasers"))
    return g.select("category", "users", "purchasers", ratio(F.col("purchasers"), F.col("users")).alias("conversion_rate"))


def conversion_by_category_approx(clicks: DataFrame, products: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Conversion with HyperLogLog distinct counts: state per category is a fixed-size sketch."""
    e = _category_events(clicks, products)
    g = e.groupBy("category").agg(
        F.approx_count_distinct("user_id", rsd).alias("users"),
        F.approx_count_distinct(F.when(F.col("is_purchase"), F.col("user_id")), rsd).alias("purchasers"))
    return g.select("category", "users", "purchasers", ratio(F.col("purchasers"), F.col("users")).alias("conversion_rate"))


def product_performance(clicks: DataFrame) -> DataFrame:
    """Views, cart additions and purchases per product, and purchases per view."""
    g = clicks.filter(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count_if(F.col("event_type") == "product_view").alias("views"),
        F.count_if(F.col("event_type") == "add_to_cart").alias("carts"),
        F.count_if(F.col("event_type") == "purchase").alias("purchases"))
    return g.withColumn("view_to_purchase", ratio(F.col("purchases"), F.col("views")))


def conversion_funnel(clicks: DataFrame, steps: list[str] | None = None, horizon_hours: int = 24) -> DataFrame:
    """Users reaching each funnel step in order within the horizon of their first step-1 event.

    Each step is one join of that step's events with the users still in the
    funnel (one row per user) and a partial min aggregate, so no user's whole
    history is gathered in one place.
    """
    steps = steps or FUNNEL_STEPS
    e = clicks.filter(F.col("user_id").isNotNull()).select("user_id", "event_type", "ts")
    reached = (e.filter(F.col("event_type") == steps[0]).groupBy("user_id")
               .agg(F.min("ts").alias("t1")).withColumn("t_prev", F.col("t1")))
    horizon = F.make_dt_interval(F.lit(0), F.lit(horizon_hours))
    counts = [reached.agg(F.count(F.lit(1)).alias("users")).withColumn("step_no", F.lit(1))]
    for k, step in enumerate(steps[1:], start=2):
        ek = e.filter(F.col("event_type") == step).select("user_id", "ts")
        j = ek.join(reached, "user_id").filter((F.col("ts") >= F.col("t_prev")) & (F.col("ts") <= F.col("t1") + horizon))
        reached = j.groupBy("user_id").agg(F.min("t1").alias("t1"), F.min("ts").alias("t_prev"))
        counts.append(reached.agg(F.count(F.lit(1)).alias("users")).withColumn("step_no", F.lit(k)))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    names = F.element_at(F.array(*[F.lit(s) for s in steps]), F.col("step_no"))
    by_step = Window.orderBy("step_no")  # one row per step
    prev = F.lag("users").over(by_step)
    first = F.first("users").over(by_step.rowsBetween(Window.unboundedPreceding, 0))
    return out.select(F.col("step_no").cast("int"), names.alias("event_type"), "users",
                      F.coalesce(prev - F.col("users"), F.lit(0)).cast("long").alias("drop_off"),
                      F.when(first > 0, F.round(F.col("users") / first, 6)).alias("rate_from_start"))


def user_paths(clicks: DataFrame, length: int = 3, k: int = 20) -> DataFrame:
    """The k most frequent runs of ``length`` consecutive event types in users' histories."""
    e = clicks.filter(F.col("user_id").isNotNull()).select("user_id", "event_id", "event_type", "ts")
    nxt = next_values(e, ["user_id"], ["ts", "event_id"], F.col("event_type"), length - 1, "_next",
                      F.date_trunc("hour", "ts"))
    parts = [F.col("event_type")] + [F.col(f"_next{i}") for i in range(1, length)]
    paths = nxt.filter(F.col(f"_next{length - 1}").isNotNull()).select(F.concat_ws(">", *parts).alias("path"))
    counts = paths.groupBy("path").agg(F.count(F.lit(1)).alias("occurrences"))
    top = counts.orderBy(F.col("occurrences").desc(), F.col("path").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("occurrences").desc(), F.col("path").asc()))
    return top.select(rank.cast("int").alias("rank"), "path", "occurrences")


def user_sessions(clicks: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """Sessions split at inactivity longer than ``gap``: start, end, events and revenue.

    Events are first combined within each user's hours, so a very active user
    is spread over many tasks. Only these few partial sessions per hour are
    then put in order and joined where no gap lies between them.
    """
    e = clicks.filter(F.col("user_id").isNotNull())
    parts = e.groupBy("user_id", F.date_trunc("hour", "ts").alias("hour"), F.session_window("ts", gap)).agg(
        F.min("ts").alias("start"), F.max("ts").alias("end"), F.count(F.lit(1)).alias("n"), sum_amounts(purchase_value()).alias("value"))
    by_time = Window.partitionBy("user_id").orderBy("start")
    joins = F.col("start") <= F.lag("end").over(by_time) + F.expr(f"INTERVAL {gap}")
    parts = parts.withColumn("fresh", F.when(joins, 0).otherwise(1))
    g = parts.withColumn("session_no", F.sum("fresh").over(by_time)).groupBy("user_id", "session_no").agg(
        F.min("start").alias("session_start"), F.max("end").alias("session_end"),
        F.sum("n").alias("event_count"), total(sum_amounts("value")).alias("revenue"))
    return g.select("user_id", "session_start", "session_end", "event_count", "revenue")


def user_state(clicks: DataFrame, ttl_seconds: int = 3600) -> DataFrame:
    """Per event: the user's running event count and spend since the state last expired."""
    return running_states(clicks, ttl_seconds).select("event_id", "user_id", "ts", "state_count", total("spend").alias("state_spend"))


def running_states(clicks: DataFrame, ttl_seconds: int, carried: DataFrame | None = None) -> DataFrame:
    """``event_id, user_id, ts, last_ts, state_count, spend`` (in parts), from nothing or from one ``carried`` row per user.

    State expires when an event comes more than ``ttl_seconds`` after the
    user's previous one. Previous-event lookups and running totals are
    bucketed by hour so a very active user is spread over many tasks.
    """
    order = ["ts", "event_id"]
    hour = F.date_trunc("hour", "ts")
    e = clicks.filter(F.col("user_id").isNotNull()).select("event_id", "user_id", "event_type", "ts", "price", "quantity")
    e = previous_value(e, ["user_id"], order, F.col("ts"), "_prev_ts", hour)
    if carried is not None:
        e = e.join(carried.select("user_id", F.struct("last_ts", "state_count", "spend").alias("_from")), "user_id", "left")
        e = e.withColumn("_prev_ts", F.coalesce("_prev_ts", "_from.last_ts"))
    restart = F.col("_prev_ts").isNull() | (F.unix_micros("ts") - F.unix_micros("_prev_ts") > ttl_seconds * 1000000)
    e = running_max(e, ["user_id"], order, F.when(restart, F.struct("ts", "event_id")), "_state_key", hour)
    e = e.withColumn("_state_key", F.to_json("_state_key"))
    e = running_sums(e, ["user_id", "_state_key"], order,
                     {"state_count": F.lit(1).cast("long"), **{f"_{p}": purchase_value()[p] for p in PARTS}}, hour)
    last, count, spend = F.col("ts"), F.col("state_count"), F.struct(*[F.col(f"_{p}").alias(p) for p in PARTS])
    if carried is not None:  # events before the first restart go on from there
        goes_on, start = F.col("_state_key").isNull(), F.col("_from")
        last, count = F.greatest("ts", start["last_ts"]), F.when(goes_on, count + start["state_count"]).otherwise(count)
        spend = F.when(goes_on, combined([spend, start["spend"]])).otherwise(combined([spend]))
    return e.select("event_id", "user_id", "ts", last.alias("last_ts"), count.alias("state_count"), spend.alias("spend"))


def cart_abandonment(clicks: DataFrame, horizon_hours: int = 24) -> DataFrame:
    """Per UTC day: carts, those not followed within the horizon by the same user buying the product, and the rate.

    Purchases on the cart's day are found by a window within (user, product,
    day), later ones by joining the earliest purchase of the following days
    that the horizon reaches.
    """
    days = max(1, -(-horizon_hours // 24))
    keyed = clicks.filter(F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
    carts = keyed.filter(F.col("event_type") == "add_to_cart").select("event_id", "user_id", "product_id", "ts", F.lit(1).alias("kind"))
    buys = keyed.filter(F.col("event_type") == "purchase").select("event_id", "user_id", "product_id", "ts", F.lit(0).alias("kind"))
    both = carts.unionByName(buys).withColumn("day", F.to_date("ts"))
    later = (Window.partitionBy("user_id", "product_id", "day").orderBy("ts", "kind")
             .rowsBetween(1, Window.unboundedFollowing))
    same_day = both.withColumn("next_buy", F.min(F.when(F.col("kind") == 0, F.col("ts"))).over(later)).filter(F.col("kind") == 1)
    daily = buys.groupBy("user_id", "product_id", F.to_date("ts").alias("bought_on")).agg(F.min("ts").alias("ts"))
    before = F.explode(F.sequence(F.date_sub("bought_on", days), F.date_sub("bought_on", 1)))
    first_buy = daily.select("user_id", "product_id", before.alias("day"), "ts").groupBy("user_id", "product_id", "day").agg(
        F.min("ts").alias("next_day_buy"))
    x = same_day.join(first_buy, ["user_id", "product_id", "day"], "left")
    limit = F.col("ts") + F.make_dt_interval(F.lit(0), F.lit(horizon_hours))
    bought = F.coalesce(F.col("next_buy") <= limit, F.lit(False)) | F.coalesce(F.col("next_day_buy") <= limit, F.lit(False))
    g = x.groupBy(F.col("day").alias("cart_date")).agg(F.count(F.lit(1)).alias("carts"),
                                                       F.count_if(~bought).alias("abandoned"))
    return g.withColumn("abandonment_rate", ratio(F.col("abandoned"), F.col("carts")))


def peak_hours(clicks: DataFrame, zone: str = "UTC") -> DataFrame:
    """Events, purchases and revenue per ISO weekday (1 = Monday) and local hour."""
    local = F.from_utc_timestamp(F.col("ts"), zone)
    g = clicks.groupBy((F.weekday(local) + 1).cast("int").alias("weekday"), F.hour(local).cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("events"), F.count_if(F.col("event_type") == "purchase").alias("purchases"),
        total(sum_amounts(purchase_value())).alias("revenue"))
    return g.select("weekday", "hour", "events", "purchases", "revenue")


def _latency(clicks: DataFrame) -> DataFrame:
    latency = (F.unix_micros("ingest_ts") - F.unix_micros("ts")).cast("double") / 1e6
    return clicks.select(F.date_trunc("hour", "ts").alias("hour_start"), latency.alias("latency"))


def _percentile_position(p: float, n: Column) -> tuple[Column, Column]:
    """(lower rank, fraction) of percentile ``p`` among n sorted values, at 1-based position 1 + p(n - 1)."""
    offset = F.lit(p) * (n - 1)
    below = F.floor(offset)
    return below + 1, offset - below


def processing_latency(clicks: DataFrame) -> DataFrame:
    """Per hour of event time: count, mean, median, p95 and max of ingest minus event time, exactly.

    Percentiles interpolate linearly between the closest ranks:
    lo * (1 - fraction) + hi * fraction. Latencies are first counted in bands, and
    only a band that holds one of these ranks is sorted, so no task sorts a whole hour.
    """
    x = _latency(clicks).withColumn("band", F.floor(F.log2(F.greatest("latency", F.lit(0.0)) + 1) * 4))
    hour = Window.partitionBy("hour_start")
    lower = hour.orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    bands = x.groupBy("hour_start", "band").agg(
        F.count(F.lit(1)).alias("held"), F.sum(F.col("latency").cast("decimal(38,6)")).alias("total"), F.max("latency").alias("most"))
    bands = bands.select(
        F.col("hour_start").alias("_hour"), F.col("band").alias("_band"), "held",
        F.coalesce(F.sum("held").over(lower), F.lit(0)).alias("_before"), F.sum("held").over(hour).alias("_n"),
        (F.sum("total").over(hour).cast("double") / F.sum("held").over(hour)).alias("_mean"), F.max("most").over(hour).alias("_max"))
    lows = [_percentile_position(p, F.col("_n"))[0] for p in (0.5, 0.95)]
    holds = reduce(or_, [(rank > F.col("_before")) & (rank <= F.col("_before") + F.col("held")) for lo in lows for rank in (lo, lo + 1)])
    ranked = x.join(bands.where(holds), F.col("hour_start").eqNullSafe(F.col("_hour")) & (F.col("band") == F.col("_band"))).withColumn(
        "_r", F.col("_before") + F.row_number().over(Window.partitionBy("hour_start", "band").orderBy("latency")))
    picks, near = [], F.lit(False)
    for name, p in (("p50_s", 0.5), ("p95_s", 0.95)):
        lo, frac = _percentile_position(p, F.col("_n"))
        near = near | (F.col("_r") == lo) | (F.col("_r") == lo + 1)
        low = F.max(F.when(F.col("_r") == lo, F.col("latency")))
        high = F.coalesce(F.max(F.when(F.col("_r") == lo + 1, F.col("latency"))), low)
        picks.append((low * (1 - F.max(frac)) + high * F.max(frac)).alias(name))
    return ranked.filter(near).groupBy("hour_start").agg(
        F.max("_n").alias("events"), F.max("_mean").alias("mean_s"), *picks, F.max("_max").alias("max_s"))


def processing_latency_approx(clicks: DataFrame, accuracy: int = 10000) -> DataFrame:
    """The latency report with bounded-memory percentile sketches (rank error about 1/accuracy)."""
    x = _latency(clicks)
    return x.groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("events"),
        (F.sum(F.col("latency").cast("decimal(38,6)")).cast("double") / F.count(F.lit(1))).alias("mean_s"),
        F.percentile_approx("latency", 0.5, accuracy).alias("p50_s"),
        F.percentile_approx("latency", 0.95, accuracy).alias("p95_s"), F.max("latency").alias("max_s"))


def executive_kpis(clicks: DataFrame, trend_days: int = 7) -> DataFrame:
    """Daily revenue, purchases, views, conversion and trailing revenue over ``trend_days`` calendar days.

    The trend spreads each day's revenue onto the days it counts for and sums
    per day, so missing days count 0 and no single-partition window is needed.
    """
    daily = clicks.groupBy(F.to_date("ts").alias("day")).agg(
        sum_amounts(purchase_value()).alias("_rev"),
        F.count_if(F.col("event_type") == "purchase").alias("purchases"),
        F.count_if(F.col("event_type") == "product_view").alias("views"))
    spread = daily.select(F.explode(F.sequence(F.col("day"), F.date_add("day", trend_days - 1))).alias("day"), "_rev")
    trend = spread.groupBy("day").agg(sum_amounts("_rev").alias("_rev7"))
    return daily.join(trend, "day", "left").select(
        "day", total("_rev").alias("revenue"), "purchases", "views",
        ratio(F.col("purchases"), F.col("views")).alias("conversion_rate"),
        total("_rev7").alias("revenue_7d"))


def click_documents(enriched: DataFrame, prefix: str = "ecommerce-events-") -> DataFrame:
    """Daily index documents for enriched clicks: index name by UTC day, id and JSON body with nulls kept."""
    doc = F.to_json(F.struct(F.col("event_id").alias("eventId"), F.col("event_type").alias("eventType"),
                             F.col("user_id").alias("userId"), F.col("product_id").alias("productId"),
                             iso_utc_text(F.col("ts")).alias("ts"), "category", "brand", "segment", "region"),
                    {"ignoreNullFields": "false"})
    return enriched.select(F.concat(F.lit(prefix), F.date_format("ts", "yyyy-MM-dd")).alias("index_name"),
                           F.col("event_id").cast("string").alias("doc_id"), doc.alias("document"))
