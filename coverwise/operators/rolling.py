"""Daily claim totals and rolling range sums over them.

Claims are first summed per (company, day): map-side partial aggregation
collapses a hot employer before the shuffle, and each company then holds at
most one row per calendar day, so the range windows below stay small however
many claim lines arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coverwise.functions.metrics import COLD_START_PCT, percent_change

MONEY = "decimal(28,2)"

# Baseline frames in days relative to the claim day: the preceding 90 days
# (sharing 89 days with the current window) or the 90 days before it.
BASELINES = {"shared": (-90, -1), "disjoint": (-179, -90)}

SPIKE_COLUMNS = ["company_name", "window_start", "window_end", "prev_90d_cost",
                 "current_90d_cost", "pct_change"]


def daily_totals(claims: DataFrame, company: str = "company_ein", day: str = "service_date",
                 amount: str = "amount") -> DataFrame:
    """One row per company and non-null day: ``claims`` (rows) and
    ``total_amount`` (exact sum of non-null amounts, null when none)."""
    return (claims.filter(F.col(day).isNotNull())
            .groupBy(company, day)
            .agg(F.count(F.lit(1)).alias("claims"),
                 F.sum(amount).cast(MONEY).alias("total_amount")))


def range_sums(daily: DataFrame, frames: dict[str, tuple[int, int]],
               company: str = "company_ein", day: str = "service_date",
               value: str = "total_amount") -> DataFrame:
    """Add one column per frame: the sum of ``value`` over days
    ``[d + lo, d + hi]`` of the same company; null when nothing non-null falls
    inside.  Frames are in days relative to the row's day."""
    base = Window.partitionBy(company).orderBy(F.unix_date(F.col(day)))
    out = daily
    for name, (lo, hi) in frames.items():
        out = out.withColumn(name, F.sum(value).over(base.rangeBetween(lo, hi)).cast(MONEY))
    return out


def rolling_costs(claims: DataFrame, baseline: str = "shared") -> DataFrame:
    """Current 90-day cost ``[d-89, d]`` and baseline cost per company and
    claim day.  ``baseline="shared"`` is ``[d-90, d-1]``; ``"disjoint"`` is
    ``[d-179, d-90]``, the 90 days before the current window."""
    if baseline not in BASELINES:
        raise ValueError(f"unknown baseline {baseline!r}")
    frames = {"current_90d_cost": (-89, 0), "prev_90d_cost": BASELINES[baseline]}
    return range_sums(daily_totals(claims), frames)


def spikes_from_daily(daily: DataFrame, baseline: str = "shared", ratio: int = 3,
                      cold_start_pct: float | None = None) -> DataFrame:
    """The spike report from daily totals (``company_ein, service_date,
    total_amount``); see :func:`cost_spikes`."""
    frames = {"current_90d_cost": (-89, 0), "prev_90d_cost": BASELINES[baseline]}
    rolled = range_sums(daily, frames)
    prev, cur = F.col("prev_90d_cost"), F.col("current_90d_cost")
    zero = F.lit(0).cast(MONEY)
    if cold_start_pct is None:
        pct = percent_change(cur, prev, COLD_START_PCT)
    else:
        pct = percent_change(F.coalesce(cur, zero), F.coalesce(prev, zero), cold_start_pct)
    out = rolled.select(
        F.col("company_ein").alias("company_name"),
        F.date_sub("service_date", 89).alias("window_start"),
        F.col("service_date").alias("window_end"),
        F.coalesce(prev, zero).alias("prev_90d_cost"),
        F.coalesce(cur, zero).alias("current_90d_cost"),
        pct.alias("pct_change"))
    p, c = F.col("prev_90d_cost"), F.col("current_90d_cost")
    return out.filter(((p == 0) & (c > 0)) | ((p > 0) & (c > p * ratio)))


def cost_spikes(claims: DataFrame, baseline: str = "shared", ratio: int = 3,
                cold_start_pct: float | None = None) -> DataFrame:
    """Claim days whose 90-day cost starts from nothing or exceeds ``ratio``
    times the baseline.

    ``pct_change`` is computed from the raw sums, so a day with no earlier
    claims (null baseline) shows null; pass ``cold_start_pct`` to compute it
    after null sums become 0, which shows that marker instead.
    """
    return spikes_from_daily(daily_totals(claims), baseline, ratio, cold_start_pct)
