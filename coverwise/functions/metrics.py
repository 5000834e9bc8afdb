"""Percentages, bands and ratios used by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Marker reported when a rolling cost starts from nothing.
COLD_START_PCT = 999.0


def percent_change(cur: Column, prev: Column, cold_start_pct: float = COLD_START_PCT) -> Column:
    """``(cur - prev) / prev * 100``; ``cold_start_pct`` when prev is 0 and cur
    is positive, 0 when prev is 0 otherwise, null when prev is null."""
    ratio = F.try_divide((cur - prev).cast("double"), prev.cast("double")) * 100.0
    return (F.when(prev.isNull(), F.lit(None).cast("double"))
            .when((prev == 0) & (cur > 0), F.lit(cold_start_pct))
            .when(prev == 0, F.lit(0.0))
            .otherwise(ratio))


def percent_deviation(observed: Column, expected: Column) -> Column:
    """``|observed - expected| * 100 / expected`` to 2 places, halves away from
    zero, computed in exact decimals; null when expected is 0 or null."""
    diff = F.abs(observed - expected).cast("decimal(38,0)") * F.lit(100)
    exact = F.when(expected != 0, diff / expected.cast("decimal(38,0)"))
    return F.round(exact, 2).cast("double")


def severity_band(observed: Column, expected: Column) -> Column:
    """Deviation band on exact integers: Unknown, Low (<20%), Medium (<50%),
    High (up to 100% inclusive) or Critical."""
    d = F.abs(observed - expected)
    return (F.when(F.coalesce(expected, F.lit(0)) == 0, "Unknown")
            .when(d * 5 < expected, "Low")
            .when(d * 2 < expected, "Medium")
            .when(d <= expected, "High")
            .otherwise("Critical"))
