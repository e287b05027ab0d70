"""What a user's own payments up to a moment say about a payment, for fraud analysis.

Counts over the last hours are differences of running sums: a payment adds to them
when it is made and takes the same off again when it leaves the window, so
the work doesn't grow with the number of payments in a window. The payments of
most users are brought together once and scanned in time order. Users with very many
are cut into days (``operators.ordered``), which spreads them over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.money import PARTS, amount, sum_amounts, total
from tallyspark.operators.ordered import previous_value, running_sums

_USER = ["user_id"]


def first_payments(payments: DataFrame) -> DataFrame:
    """One row per transaction id: its first message among those with an id, a user and a time."""
    fields = ["user_id", "transaction_time", "merchant_id", "amount", "location"]
    whole = payments.where("transaction_id IS NOT NULL AND user_id IS NOT NULL AND transaction_time IS NOT NULL")
    first = whole.groupBy("transaction_id").agg(F.min_by(F.struct(*fields), F.struct("timestamp", "partition", "offset")).alias("p"))
    return first.select("transaction_id", "p.*")


def payment_risk_features(payments: DataFrame, hours: int = 24, together: int = 1_000_000) -> DataFrame:
    """Per payment of ``first_payments``: the user's count, amount and merchants in the last ``hours``, itself included,
    the seconds since the payment before it, and whether its location is new for the user.

    Payments at the same moment count for each other, but are no earlier
    payments. Later payments never change a row. One task scans a user's
    payments if there are at most ``together``, else those of a day.
    """
    span = F.expr(f"INTERVAL {int(hours)} HOURS")
    p = payments.withColumnRenamed("transaction_time", "at")
    busy = F.broadcast(p.groupBy("user_id").count().where(F.col("count") > together).select("user_id"))
    rows = _in_one_scan(p.join(busy, "user_id", "left_anti"), span, int(hours) * 3_600_000_000)
    rows = rows.unionByName(_day_by_day(p.join(busy, "user_id", "left_semi"), span))
    since = (F.unix_micros("at") - F.unix_micros("before")).cast("double") / 1e6
    return rows.select("transaction_id", "user_id", F.col("at").alias("transaction_time"), "payments_24h", "amount_24h", "merchants_24h",
                       since.alias("seconds_since_previous"), "new_location")


def _in_one_scan(p: DataFrame, span: Column, micros: int) -> DataFrame:
    """The features by windows over all payments of a user, which share one shuffle."""
    visits = Window.partitionBy("user_id", "merchant_id").orderBy("at")
    # A merchant counts from a payment on that no other to it precedes within the span, until the span after the last such payment.
    earlier, later, known = F.lag("at").over(visits), F.lead("at").over(visits), F.col("merchant_id").isNotNull()
    p = p.repartition("user_id").select(
        "*", (known & (earlier.isNull() | (earlier + span <= F.col("at")))).cast("long").alias("starts"),
        (known & (later.isNull() | (F.col("at") + span <= later))).cast("long").alias("ends"))
    p = p.withColumn("first_there", F.min("at").over(Window.partitionBy("user_id", "location")))
    p = p.select("transaction_id", "user_id", "at", "starts", "ends", F.unix_micros("at").alias("micros"),
                 amount(F.coalesce("amount", F.lit(0.0))).alias("spent"),
                 (F.col("location").isNotNull() & (F.col("first_there") == F.col("at"))).alias("new_location"))

    in_time = Window.partitionBy("user_id").orderBy("micros")
    made, left, before = (in_time.rangeBetween(Window.unboundedPreceding, end) for end in (0, -micros, -1))
    p = p.select("transaction_id", "user_id", "at", "new_location", F.max("at").over(before).alias("before"),
                 (F.count("*").over(made) - F.count("*").over(left)).alias("payments_24h"),
                 (F.sum("starts").over(made) - F.coalesce(F.sum("ends").over(left), F.lit(0))).alias("merchants_24h"),
                 sum_amounts("spent", made).alias("spent"), sum_amounts("spent", left).alias("gone"))
    kinds = zip(PARTS, ("decimal(37,0)", "decimal(37,18)", "double"))
    held = F.struct(*[(F.col("spent")[c].cast(t) - F.coalesce(F.col("gone")[c], F.lit(0)).cast(t)).alias(c) for c, t in kinds])
    return p.withColumn("amount_24h", total(held)).drop("spent", "gone")


def _day_by_day(p: DataFrame, span: Column) -> DataFrame:
    """The same features by running sums cut into days."""
    day = F.date_trunc("day", "at")
    nothing = [F.lit(0).cast("long").alias("payments"), *[F.lit(0).cast(t).alias(c) for c, t in zip(PARTS, ("decimal(38,0)", "decimal(38,18)", "double"))]]

    spent = sum_amounts(amount(F.coalesce("amount", F.lit(0.0))))
    moments = p.groupBy("user_id", "at").agg(F.count("*").alias("payments"), spent.alias("spent")).select("user_id", "at", "payments", "spent.*")
    left = moments.select("user_id", (F.col("at") + span).alias("at"), *[(-F.col(c)).alias(c) for c in ("payments", *PARTS)])

    # A merchant counts from a payment on that no other to it precedes within the span, until the span after the last such payment.
    visits = p.where("merchant_id IS NOT NULL").select("user_id", "merchant_id", "at").distinct()
    visits = previous_value(visits, ["user_id", "merchant_id"], ["at"], F.col("at"), "before", day)
    starts = visits.where(F.col("before").isNull() | (F.col("before") + span <= F.col("at")))
    last = visits.groupBy("user_id", "merchant_id").agg(F.max("at").alias("before"))
    ends = starts.where("before IS NOT NULL").select("user_id", "before").unionByName(last.select("user_id", "before"))
    merchants = starts.select("user_id", "at", F.lit(1).cast("long").alias("merchants")).unionByName(
        ends.select("user_id", (F.col("before") + span).alias("at"), F.lit(-1).cast("long").alias("merchants")))

    payment_changes = moments.unionByName(left).withColumn("merchants", F.lit(0).cast("long"))
    changes = payment_changes.unionByName(merchants.select("user_id", "at", "merchants", *nothing))
    columns = ["payments", "merchants", *PARTS]
    changes = changes.groupBy("user_id", "at").agg(*[F.sum(c).alias(c) for c in columns])
    held = running_sums(changes, _USER, ["at"], {f"{c}_held": F.col(c) for c in columns}, day).select(
        "user_id", "at", F.col("payments_held").alias("payments_24h"), F.col("merchants_held").alias("merchants_24h"),
        total(F.struct(*[F.col(f"{c}_held").alias(c) for c in PARTS])).alias("amount_24h"))
    before = previous_value(moments.select("user_id", "at"), _USER, ["at"], F.col("at"), "before", day)
    places = p.where("location IS NOT NULL").groupBy("user_id", "location").agg(F.min("at").alias("at")).withColumn("is_new", F.lit(True))

    return p.join(held, ["user_id", "at"]).join(before, ["user_id", "at"]).join(places, ["user_id", "location", "at"], "left").select(
        "transaction_id", "user_id", "at", "payments_24h", "amount_24h", "merchants_24h", "before",
        F.coalesce("is_new", F.lit(False)).alias("new_location"))
