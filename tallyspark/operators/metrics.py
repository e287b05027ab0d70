"""Scraped JMX samples: metric naming, counter rates and the latency alert."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.maps import map_keep_last
from tallyspark.operators.ordered import previous_value, running_sum

# A sample's text is ``domain<key=value, ...><>attribute``.
_BEAN = r"^([^<>]+)<([^<>]*)><>([^<>]+)$"

# What an attribute says about its metric, first match wins: pattern of the whole
# attribute, ending of the metric name, type. A group in the pattern is a quantile's digits.
ATTRIBUTE_RULES = [
    ("Count", "_total", "COUNTER"),
    (r"(\d+)thPercentile", "", "GAUGE"),
    ("Value", "", "GAUGE"),
    ("Mean|Min|Max|StdDev", "_{attribute}", "GAUGE"),
    (r"\w+Rate", "_{attribute}", "GAUGE"),
    (r"[a-z]+(-[a-z]+)+", "_{attribute}", "GAUGE"),
]


def _safe_name(name: Column) -> Column:
    """Lower case, with one underscore for each run of characters that metric names can't hold."""
    return F.lower(F.regexp_replace(name, r"[^a-zA-Z0-9:]+", "_"))


def normalize_metrics(samples: DataFrame, rules: list[tuple[str, str, str]] | None = None) -> DataFrame:
    """Metric name, type and labels of each sample, from the grammar of its bean.

    The name is made of the domain and the properties ``type`` and ``name``,
    with an ending by the first rule for the attribute. All other properties
    are labels, and a percentile adds ``quantile``. Samples that aren't written
    as a bean with a type, or whose attribute no rule knows, are dropped.
    """
    rules = ATTRIBUTE_RULES if rules is None else rules
    part = lambda i: F.regexp_extract("bean", _BEAN, i)
    split = samples.select("ts", "instance", "bean", "value", part(1).alias("domain"), part(3).alias("attribute"), F.transform(
        F.split(part(2), ", *"), lambda p: F.struct(F.substring_index(p, "=", 1).alias("k"), F.regexp_replace(p, "^[^=]*=?", "").alias("v"))
    ).alias("entries"))
    ending, kind, digits, number = (F.lit(None).cast(t) for t in ("string", "string", "string", "int"))
    for i, (pattern, suffix, metric_type) in reversed(list(enumerate(rules, 1))):
        fits = F.col("attribute").rlike(f"^(?:{pattern})$")
        parts = [F.col("attribute") if t == "{attribute}" else F.lit(t) for t in re.split(r"(\{attribute\})", suffix)]
        ending, kind = F.when(fits, F.concat(*parts)).otherwise(ending), F.when(fits, F.lit(metric_type)).otherwise(kind)
        quantile = F.regexp_extract("attribute", pattern, 1) if pattern.startswith("(") else F.lit(None)
        digits, number = F.when(fits, quantile).otherwise(digits), F.when(fits, F.lit(i)).otherwise(number)
    named = split.withColumn("properties", map_keep_last(F.col("entries"))).select(
        "*", number.alias("rule_no"), ending.alias("ending"), kind.alias("metric_type"), digits.alias("digits"))
    labels = F.map_filter("properties", lambda k, _: ~k.isin("type", "name", "quantile"))
    quantile = F.when(F.col("digits").isNotNull(), F.create_map(F.lit("quantile"), F.concat(F.lit("0."), "digits")))
    name = F.concat(F.concat_ws("_", "domain", F.col("properties")["type"], F.col("properties")["name"]), "ending")
    return named.where(F.col("rule_no").isNotNull() & F.col("properties")["type"].isNotNull()).select(
        "ts", "instance", "bean", "value", "rule_no", _safe_name(name).alias("metric_name"), "metric_type",
        F.map_concat(labels, F.coalesce(quantile, F.create_map().cast("map<string,string>"))).alias("labels"))


def metric_rates(samples: DataFrame, bucket: str = "day") -> DataFrame:
    """Per-second rate of each counter series between consecutive samples; a decrease is a reset."""
    s = samples.filter(F.col("bean").endswith("><>Count") & F.col("value").isNotNull() & ~F.isnan("value")).select(
        "instance", "bean", "ts", "value").distinct()
    s = previous_value(s, ["instance", "bean"], ["ts", "value"], F.struct("ts", "value"), "_prev", F.date_trunc(bucket, "ts"))
    seconds = (F.unix_micros("ts") - F.unix_micros("_prev.ts")).cast("double") / 1e6
    increase = F.when(F.col("value") < F.col("_prev.value"), F.col("value")).otherwise(F.col("value") - F.col("_prev.value"))
    return s.filter(F.col("_prev").isNotNull()).select(
        "instance", "bean", "ts", F.when(seconds != 0, increase / seconds).alias("rate"))


def is_above(threshold: float) -> Column:
    """Whether a sample's value is above the threshold; null and NaN are not."""
    return F.coalesce(~F.isnan("value") & (F.col("value") > threshold), F.lit(False))


def sustained_alerts(samples: DataFrame, bean_contains: str = "name=RequestLatencyMs", threshold: float = 100.0,
                     hold_seconds: int = 60, alert_name: str = "HighRequestLatency", severity: str = "warning",
                     bucket: str = "hour") -> DataFrame:
    """Runs of samples above ``threshold`` that last at least ``hold_seconds``: pending, fired and resolved times.

    A run is a maximal sequence of consecutive samples of one series above the
    threshold; null, NaN and values at or below it end a run. Runs are
    numbered by a running count of run-ending samples (gaps and islands).
    """
    s = samples.filter(F.col("bean").contains(bean_contains)).select("instance", "bean", "ts", "value").distinct()
    s = s.withColumn("_above", is_above(threshold))
    s = running_sum(s, ["instance", "bean"], ["ts", "value"], F.when(F.col("_above"), 0).otherwise(1).cast("long"), "_run",
                    F.date_trunc(bucket, "ts"))
    ups = s.filter("_above")
    runs = ups.groupBy("instance", "bean", "_run").agg(F.min("ts").alias("pending_at"), F.max("value").alias("peak_value"))
    hold = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(hold_seconds))
    fired = (ups.join(runs.select("instance", "bean", "_run", "pending_at"), ["instance", "bean", "_run"])
             .filter(F.col("ts") >= F.col("pending_at") + hold)
             .groupBy("instance", "bean", "_run").agg(F.min("ts").alias("fired_at")))
    enders = s.filter(~F.col("_above")).select("instance", "bean", (F.col("_run") - 1).alias("_run"),
                                               F.col("ts").alias("resolved_at"))
    out = runs.join(fired, ["instance", "bean", "_run"]).join(enders, ["instance", "bean", "_run"], "left")
    return out.select("instance", "bean", "pending_at", "fired_at", "resolved_at", "peak_value",
                      F.lit(alert_name).alias("alert_name"), F.lit(severity).alias("severity"))


def alert_transitions(samples: DataFrame, bean_contains: str = "name=RequestLatencyMs", threshold: float = 100.0,
                      hold_seconds: int = 60) -> DataFrame:
    """One row each time a sustained alert starts firing or resolves, with the value of the sample that did it.

    Of unequal samples at that moment the least value counts, null first.
    """
    alerts = sustained_alerts(samples, bean_contains, threshold, hold_seconds)
    state = lambda name, at: F.struct(F.lit(name).alias("state"), F.col(at).alias("ts"))
    moments = alerts.select("instance", "bean", "pending_at", "alert_name", "severity",
                            F.inline(F.array(state("firing", "fired_at"), state("resolved", "resolved_at")))).where("ts IS NOT NULL")
    keys = ["instance", "bean", "pending_at", "state", F.col("ts").alias("transition_at")]
    causes = moments.join(samples.select("instance", "bean", "ts", "value"), ["instance", "bean", "ts"]).where(
        (F.col("state") == "firing") == is_above(threshold))
    return causes.groupBy(*keys, "alert_name", "severity").agg(F.min_by("value", F.struct("value")).alias("value")).select(
        "instance", "bean", "pending_at", "state", "transition_at", "value", "alert_name", "severity")
