"""Rolling claim cost windows and spike flags."""

import datetime as dt
import decimal
import random

import pytest

from pyspark.sql import functions as F

from coverwise.operators import rolling
from coverwise.sources.tables import CLAIMS

D0 = dt.date(2022, 1, 1)
TS = dt.datetime(2022, 6, 1)


def claims(spark, rows):
    """Made-up claim lines: (company, day offset, amount)."""
    return spark.createDataFrame(
        [(i, ein, None if d is None else D0 + dt.timedelta(days=d),
          None if a is None else decimal.Decimal(str(a)), "Medical", TS) for i, (ein, d, a) in enumerate(rows)],
        CLAIMS)


def flagged(spark, rows, **kw):
    out = rolling.cost_spikes(claims(spark, rows), **kw)
    return {(r["window_end"] - D0).days: (float(r["prev_90d_cost"]), float(r["current_90d_cost"]),
                                         r["pct_change"]) for r in out.collect()}


def test_ratio_of_exactly_three_is_not_flagged(spark):
    got = flagged(spark, [("1", 0, 100), ("1", 10, 200)])
    assert 10 not in got and got[0] == (0.0, 100.0, None)


def test_just_outside_the_current_window(spark):
    got = flagged(spark, [("1", 0, 100), ("1", 90, 301)])
    assert got[90] == (100.0, 301.0, pytest.approx(201.0))


def test_prior_claims_fall_out_of_the_baseline(spark):
    got = flagged(spark, [("1", 0, 100), ("1", 91, 1)])
    assert got[91] == (0.0, 1.0, None)


def test_zero_sum_baseline_shows_marker(spark):
    got = flagged(spark, [("1", 0, 50), ("1", 0, -50), ("1", 1, 10)])
    assert got[1] == (0.0, 10.0, 999.0)


def test_cold_start_marker_option(spark):
    got = flagged(spark, [("1", 0, 100)], cold_start_pct=999.0)
    assert got[0][2] == 999.0


def test_null_company_is_one_company(spark):
    out = rolling.cost_spikes(claims(spark, [(None, 0, 5), (None, 1, 100)]))
    assert [r["company_name"] for r in out.collect()] == [None, None]


def test_range_sums_equal_self_join(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice(["a", "b", None]), rnd.randrange(400), rnd.choice([None, 10, 25.5, -3]))
            for _ in range(300)]
    df = claims(spark, rows)
    got = rolling.rolling_costs(df)
    daily = rolling.daily_totals(df).alias("x")
    other = rolling.daily_totals(df).alias("y")
    cond = (F.col("x.company_ein").eqNullSafe(F.col("y.company_ein"))
            & (F.datediff(F.col("x.service_date"), F.col("y.service_date")).between(0, 89)))
    want = (daily.join(other, cond).groupBy("x.company_ein", "x.service_date")
            .agg(F.sum("y.total_amount").alias("cur")))
    g = {(r["company_ein"], r["service_date"]): r["current_90d_cost"] for r in got.collect()}
    w = {(r["company_ein"], r["service_date"]): r["cur"] for r in want.collect()}
    assert g == w


def test_backfill_replaces_only_range_days_and_empties_lost_days(spark, tmp_dir):
    from coverwise.plans import claims as jobs
    from coverwise.sources.sinks import write_parquet
    before = claims(spark, [("1", 0, 10), ("1", 5, 20), ("1", 40, 30), ("2", 5, 1)])
    table = f"{tmp_dir}/daily"
    write_parquet(rolling.daily_totals(before), table, partition_by=["service_date"])
    after = claims(spark, [("1", 5, 99), ("1", 40, 7)])  # day 0 and company 2 lost their claims
    first, last = str(D0), str(D0 + dt.timedelta(days=10))
    got = sorted(tuple(r) for r in jobs.backfill_daily_cost(spark, after, table, first, last).collect())
    assert [(r[0], (r[1] - D0).days, r[2]) for r in got] == [("1", 5, 1)]
    everything = sorted((r["company_ein"], (r["service_date"] - D0).days, float(r["total_amount"]))
                        for r in jobs.read_daily_table(spark, table).collect())
    assert everything == [("1", 5, 99.0), ("1", 40, 30.0)]
    again = jobs.backfill_daily_cost(spark, after, table, first, last)
    assert sorted(tuple(r) for r in again.collect()) == got
