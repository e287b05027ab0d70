"""The latency alert on a stream: pending and firing state per metric series in the state store."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

ALERT_OUTPUT = ("instance string, bean string, status string, pending_at timestamp, fired_at timestamp, "
                "resolved_at timestamp, peak_value double, alert_name string, severity string")
# Times are microseconds since 1970. The recent samples can still be joined by late ones before them.
ALERT_STATE = "pending long, fired long, peak double, newest long, settled long, recent_ts array<long>, recent_value array<double>"


def _alert_step(threshold: float, hold_seconds: int, late_seconds: int, expire_seconds: int, alert_name: str, severity: str):
    hold, late, expire = (s * 1_000_000 for s in (hold_seconds, late_seconds, expire_seconds))

    def step(key, batches, state):
        pending, fired, peak, newest, settled, times, values = state.get if state.exists else (None, None, None, None, None, [], [])
        watermark = state.getCurrentWatermarkMs() * 1000
        recent = dict(zip(times, values))
        if not state.hasTimedOut:
            for batch in batches:
                recent |= dict(zip(batch["ts"].astype("datetime64[us]").astype("int64").tolist(), batch["value"].tolist()))
            newest = max(recent, default=newest) if newest is None else max(newest, *recent, newest)
        upto = max(newest - late, watermark)
        events = []
        for ts in sorted(t for t in recent if t <= upto):
            value = recent.pop(ts)
            if settled is not None and ts <= settled:  # later than the allowed lateness
                continue
            settled = ts
            if value is not None and value > threshold:  # false for NaN
                pending, peak = (ts, value) if pending is None else (pending, max(peak, value))
                if fired is None and ts - pending >= hold:
                    fired = ts
                    events.append(("firing", pending, fired, None, peak))
            else:
                if fired is not None:
                    events.append(("resolved", pending, fired, ts, peak))
                pending = fired = peak = None
        if not recent and watermark >= newest + expire:
            if fired is not None:
                events.append(("expired", pending, fired, newest + expire, peak))
            state.remove()
        else:
            state.update((pending, fired, peak, newest, settled, list(recent), list(recent.values())))
            wake = max(recent) if recent else newest + expire
            state.setTimeoutTimestamp(max(wake, watermark) // 1000 + 1)  # a timeout must lie after the watermark
        if events:
            out = pd.DataFrame(events, columns=["status", "pending_at", "fired_at", "resolved_at", "peak_value"])
            for c in ("pending_at", "fired_at", "resolved_at"):
                out[c] = pd.to_datetime(out[c], unit="us")
            yield out.assign(instance=key[0], bean=key[1], alert_name=alert_name, severity=severity)[
                ["instance", "bean", "status", "pending_at", "fired_at", "resolved_at", "peak_value", "alert_name", "severity"]]

    return step


def alert_stream(samples: DataFrame, bean_contains: str = "name=RequestLatencyMs", threshold: float = 100.0,
                 hold_seconds: int = 60, late_seconds: int = 60, expire_seconds: int = 3600,
                 alert_name: str = "HighRequestLatency", severity: str = "warning") -> DataFrame:
    """Alert transitions (firing, resolved, expired) per (instance, bean) series as samples arrive.

    A sample counts once no earlier one can arrive any more, so those up to
    ``late_seconds`` behind the newest take their place in order. A run spanning
    batches continues from the stored state. A series that falls silent for
    ``expire_seconds`` is forgotten; if its alert was firing, that ends as ``expired``.
    """
    s = (samples.filter(F.col("bean").contains(bean_contains) & F.col("ts").isNotNull()).select("instance", "bean", "ts", "value")
         .withWatermark("ts", f"{late_seconds} seconds"))
    return s.groupBy("instance", "bean").applyInPandasWithState(
        _alert_step(threshold, hold_seconds, late_seconds, expire_seconds, alert_name, severity), ALERT_OUTPUT, ALERT_STATE,
        "append", GroupStateTimeout.EventTimeTimeout)
