"""Clickstream reports on small made-up click histories."""

import datetime as dt

from tallyspark.operators import clicks as C

SCHEMA = ("event_id long, user_id string, event_type string, product_id string, quantity int, price double, "
          "ts timestamp, ingest_ts timestamp, device string, page_url string, search_query string")
BASE = dt.datetime(2024, 5, 1, 12, 0, tzinfo=dt.timezone.utc)


def click(eid, user, etype, minutes, product=None, qty=None, price=None, ingest_delay=1.0):
    ts = BASE + dt.timedelta(minutes=minutes)
    return (eid, user, etype, product, qty, price, ts, ts + dt.timedelta(seconds=ingest_delay), "web", "/p", None)


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_first_delivery_wins(spark):
    rows = [click(1, "u", "page_view", 0, ingest_delay=5), click(1, "u", "search", 0, ingest_delay=2),
            click(1, "u", "search", 0, ingest_delay=2), click(2, None, "page_view", 1)]
    got = {r["event_id"]: r["event_type"] for r in C.first_deliveries(frame(spark, rows)).collect()}
    assert got == {1: "search", 2: "page_view"}


def test_session_gap_of_exactly_thirty_minutes_stays(spark):
    rows = [click(1, "u", "page_view", 0), click(2, "u", "purchase", 30, "p", 2, 5.5), click(3, "u", "page_view", 61),
            click(4, None, "page_view", 1)]
    got = sorted((r["event_count"], r["revenue"]) for r in C.user_sessions(frame(spark, rows)).collect())
    assert got == [(1, 0.0), (2, 11.0)]


def test_user_state_restarts_after_ttl(spark):
    rows = [click(1, "u", "page_view", 0), click(2, "u", "purchase", 60, "p", 1, 4.0), click(3, "u", "purchase", 121, "p", 2, 1.5),
            click(4, "v", "page_view", 5)]
    got = {r["event_id"]: (r["state_count"], r["state_spend"]) for r in C.user_state(frame(spark, rows)).collect()}
    assert got == {1: (1, 0.0), 2: (2, 4.0), 3: (1, 3.0), 4: (1, 0.0)}


def test_cart_abandonment_bounds(spark):
    day = 24 * 60
    rows = [
        click(1, "u", "add_to_cart", 0, "p"), click(2, "u", "purchase", day, "p"),       # bought at exactly 24h
        click(3, "u", "add_to_cart", 10, "q"), click(4, "u", "purchase", 10, "q"),       # same instant: not after
        click(5, "v", "add_to_cart", 20, "p"), click(6, "v", "purchase", 20 + day + 1, "p"),  # too late
        click(7, "w", "add_to_cart", 30, "p"), click(8, "x", "purchase", 31, "p"),       # another user bought
    ]
    got = [(r["carts"], r["abandoned"], r["abandonment_rate"]) for r in C.cart_abandonment(frame(spark, rows)).collect()]
    assert got == [(4, 3, 0.75)]


def test_funnel_order_and_horizon(spark):
    rows = [
        click(1, "a", "product_view", 0), click(2, "a", "add_to_cart", 5), click(3, "a", "checkout_start", 6),
        click(4, "a", "purchase", 7),
        click(5, "b", "product_view", 0), click(6, "b", "checkout_start", 1), click(7, "b", "add_to_cart", 2),
        click(8, "c", "add_to_cart", 0), click(9, "c", "product_view", 5), click(10, "c", "add_to_cart", 24 * 60 + 6),
    ]
    got = [(r["step_no"], r["users"], r["drop_off"], r["rate_from_start"])
           for r in C.conversion_funnel(frame(spark, rows)).orderBy("step_no").collect()]
    assert got == [(1, 3, 0, 1.0), (2, 2, 1, 0.666667), (3, 1, 1, 0.333333), (4, 1, 0, 0.333333)]


def test_user_paths_count_windows_within_users(spark):
    rows = [click(i, "u", t, i) for i, t in enumerate(["a", "b", "c", "a", "b", "c"], start=1)]
    rows += [click(10 + i, "v", t, i) for i, t in enumerate(["a", "b"], start=1)]
    got = [(r["rank"], r["path"], r["occurrences"]) for r in C.user_paths(frame(spark, rows), k=3).orderBy("rank").collect()]
    assert got == [(1, "a>b>c", 2), (2, "b>c>a", 1), (3, "c>a>b", 1)]


def test_latency_percentiles_interpolate(spark):
    rows = [click(i, "u", "page_view", 0, ingest_delay=d) for i, d in enumerate([1.0, 2.0, 3.0, 10.0], start=1)]
    r = C.processing_latency(frame(spark, rows)).collect()[0]
    assert (r["events"], r["mean_s"], r["p50_s"], r["max_s"]) == (4, 4.0, 2.5, 10.0)
    assert abs(r["p95_s"] - 8.95) < 1e-9


def test_sessions_run_on_across_hours(spark):
    rows = [click(i, "u", "page_view", 25 * i) for i in range(8)] + [click(9, "u", "purchase", 206, "p", 1, 2.0)]
    got = sorted((r["session_start"].minute, r["event_count"], r["revenue"]) for r in C.user_sessions(frame(spark, rows)).collect())
    assert got == [(0, 8, 0.0), (26, 1, 2.0)]


def test_abandonment_with_a_horizon_of_several_days(spark):
    day = 24 * 60
    rows = [click(1, "u", "add_to_cart", 0, "p", 1, 1.0), click(2, "u", "purchase", 2.5 * day, "p", 1, 1.0)]
    abandoned = lambda hours: [r["abandoned"] for r in C.cart_abandonment(frame(spark, rows), hours).collect()]
    assert abandoned(24) == [1] and abandoned(59) == [1] and abandoned(60) == [0] and abandoned(100) == [0]
