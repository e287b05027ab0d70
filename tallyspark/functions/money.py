"""Exact money arithmetic.

Double sums depend on the order rows arrive in. An amount is therefore split
into three parts that are summed apart: its whole units and its fraction as
decimals, which hold every digit of a double's shortest text, and amounts of
1e28 or more as doubles. A total is
rounded to a double once, so it is the same on every run, partitioning and
engine. No amount is left out, and no total overflows.
"""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

EXACT = "decimal(38,18)"
PARTS = ("whole", "part", "large")


def exact(col: Column | str) -> Column:
    """A double amount as an exact decimal; null from 1e20 on."""
    c = F.col(col) if isinstance(col, str) else col
    return c.try_cast(EXACT)


def amount(value: Column | str, times: Column | str | None = None, less: Column | None = None) -> Column:
    """``value``, or ``value`` × ``times``, or that minus ``less``, as parts to be summed. Null if any of them is."""
    value, times = (F.col(c) if isinstance(c, str) else c for c in (value, times))
    fine, rough = exact(value), value.cast("double")
    if times is not None:
        fine, rough = fine * times, rough * times
    if less is not None:
        fine, rough = fine - exact(less), rough - less.cast("double")
    zero, units = F.when(rough.isNotNull(), 0), rough.try_cast("decimal(28,0)")  # doubles from 1e20 on have no fraction
    return F.struct(F.coalesce(F.floor(fine), units, zero).cast("decimal(38,0)").alias("whole"),
                    F.coalesce(fine - F.floor(fine), zero).cast("decimal(28,18)").alias("part"),
                    F.when(fine.isNull() & units.isNull(), rough).otherwise(F.lit(0.0)).alias("large"))


def sum_amounts(amounts: Column | str, over: WindowSpec | None = None) -> Column:
    """Sum of amounts in parts, in an aggregation or over a window; its parts are null if there is none."""
    a = F.col(amounts) if isinstance(amounts, str) else amounts
    sums = [(F.sum(a[p]) if over is None else F.sum(a[p]).over(over)).alias(p) for p in PARTS]
    return F.struct(*sums)


def total(amounts: Column | str) -> Column:
    """An amount in parts as a double."""
    a = F.col(amounts) if isinstance(amounts, str) else amounts
    whole, part = a["whole"], a["part"]
    return F.coalesce((whole.try_cast("decimal(19,0)") + part).cast("double"), whole.cast("double") + part.cast("double")) + a["large"]


def combined(plus: list[Column], minus: list[Column] = ()) -> Column:
    """Sums in parts added up and taken off; null parts if one of them is null."""
    def one(part: str) -> Column:
        out = plus[0][part]
        for c in plus[1:]:
            out = out + c[part]
        for c in minus:
            out = out - c[part]
        return out.cast({"whole": "decimal(38,0)", "part": "decimal(28,18)", "large": "double"}[part]).alias(part)
    return F.struct(*[one(p) for p in PARTS])


def exact_sum(col: Column | str, over: WindowSpec | None = None) -> Column:
    """Sum of a double column as a double (null if no non-null value)."""
    return total(sum_amounts(amount(col), over))


def difference(a: Column | str, b: Column | str) -> Column:
    """``a - b`` of two doubles, without the rounding noise of binary fractions."""
    a, b = (F.col(c) if isinstance(c, str) else c for c in (a, b))
    return F.coalesce(F.try_subtract(exact(a), exact(b)).cast("double"), a - b)


def ratio(numerator: Column, denominator: Column, places: int = 6) -> Column:
    """numerator / denominator rounded; null when either is null or the denominator is 0."""
    return F.round(F.try_divide(numerator.cast("double"), denominator.cast("double")), places)
