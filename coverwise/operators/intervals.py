"""Date-interval operators: gaps, islands, overlaps and coverage tests.

Intervals are ``(start_date, end_date)`` pairs, both ends inclusive.  Groups
are usually ``(company_ein, plan_type)`` compared as stored, null equal to
null.  All ordered work goes through :mod:`coverwise.operators.scan`, which
chunks each group by start day, so one large employer never serialises the
job.  Range joins bucket intervals by calendar period first, so a row is only
compared with intervals alive in its own period.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverwise.operators.scan import exclusive_prefix, interval_chunk, previous_row

GAP_COLUMNS = ["company_name", "gap_start", "gap_end", "gap_length_days",
               "previous_carrier", "next_carrier"]

# Plans without an end date are open: for merging they run to this day.
OPEN_END = "9999-12-31"


def _gap_rows(df: DataFrame, prev_end: Column, prev_carrier: Column,
              min_gap_days: int, length: str, keep_group: bool) -> DataFrame:
    s, p = F.col("start_date"), prev_end
    if length == "documented":
        emit = F.datediff(s, p) - 1 > min_gap_days
        glen = F.datediff(s, p) - 1
    elif length == "signed":
        emit = F.datediff(s, p) > min_gap_days
        glen = F.datediff(F.date_add(p, 1), F.date_sub(s, 1))
    else:
        raise ValueError(f"unknown length {length!r}")
    out = df.filter(p.isNotNull() & s.isNotNull() & emit)
    group = [F.col("company_ein"), F.col("plan_type")] if keep_group else []
    return out.select(
        *group,
        F.coalesce(F.col("company_ein"), F.lit("")).alias("company_name"),
        F.date_add(p, 1).alias("gap_start"),
        F.date_sub(s, 1).alias("gap_end"),
        glen.cast("long").alias("gap_length_days"),
        prev_carrier.alias("previous_carrier"),
        F.col("carrier_name").alias("next_carrier"))


def coverage_gaps(plans: DataFrame, group_cols=("company_ein", "plan_type"),
                  min_gap_days: int = 7, boundary: str = "previous",
                  length: str = "signed", keep_group: bool = False) -> DataFrame:
    """Breaks between consecutive plans of a group.

    Rows are ordered by start, end, carrier (nulls last).  ``boundary``:

    - ``"previous"``: measure from the previous row's end (a nested plan can
      open a false gap);
    - ``"running_max"``: measure from the greatest end among all earlier rows,
      an open (null) end covering everything after it; the previous carrier
      is the greatest carrier among earlier rows with that end.

    A row is emitted when ``start - p > min_gap_days``; ``length="signed"``
    reports ``gap_start - gap_end`` (negative, one short), ``"documented"``
    emits when the uncovered days ``start - p - 1`` exceed ``min_gap_days``
    and reports that count.  ``keep_group`` adds ``company_ein`` and
    ``plan_type`` in front of the report columns.
    """
    groups = list(group_cols)
    chunk = interval_chunk(F.col("start_date"), F.col("end_date"))
    if boundary == "previous":
        scanned = previous_row(plans, groups, ["start_date", "end_date", "carrier_name"],
                               ["end_date", "carrier_name"], chunk, name="__prev")
        prev_end = F.col("__prev")["end_date"]
        prev_carrier = F.col("__prev")["carrier_name"]
    elif boundary == "running_max":
        cover = F.struct(F.col("end_date").isNull().alias("open"), F.col("end_date").alias("end"),
                         F.col("carrier_name").alias("carrier"))
        order = [F.col(c).asc_nulls_last() for c in ("start_date", "end_date", "carrier_name")]
        scanned = exclusive_prefix(plans, groups, order, chunk, {"__cover": (cover, "max")})
        prev_end = F.when(~F.col("__cover")["open"], F.col("__cover")["end"])
        prev_carrier = F.col("__cover")["carrier"]
    else:
        raise ValueError(f"unknown boundary {boundary!r}")
    return _gap_rows(scanned, prev_end, prev_carrier, min_gap_days, length, keep_group)


def merge_intervals(intervals: DataFrame, group_cols=("company_ein", "plan_type"),
                    boundary: str = "previous", max_step: int = 1) -> DataFrame:
    """Stitch overlapping or touching intervals into islands per group.

    An interval joins the island before it when it starts at most ``max_step``
    days after that island's end; 1 allows no uncovered day between them.

    Input rows need non-null ``start_date`` and ``end_date``.  With
    ``boundary="previous"`` a row opens a new island when its start is more
    than ``max_step`` days after the end of the row just before it (start, end
    order); with ``"running_max"`` when it is that long after the greatest end
    of all earlier rows, which gives the maximal covered runs.
    """
    groups = list(group_cols)
    chunk = interval_chunk(F.col("start_date"), F.col("end_date"))
    order = [F.col("start_date"), F.col("end_date")]
    if boundary == "previous":
        scanned = previous_row(intervals, groups, ["start_date", "end_date"], ["end_date"],
                               chunk, name="__prev")
        before = F.col("__prev")["end_date"]
    elif boundary == "running_max":
        scanned = exclusive_prefix(intervals, groups, order, chunk,
                                   {"__reach": (F.col("end_date"), "max")})
        before = F.col("__reach")
    else:
        raise ValueError(f"unknown boundary {boundary!r}")
    flagged = scanned.withColumn(
        "__new", F.when(before.isNull() | (F.datediff("start_date", before) > max_step), 1).otherwise(0))
    numbered = exclusive_prefix(flagged, groups, order, chunk,
                                {"__island": (F.col("__new").cast("long"), "sum")})
    numbered = numbered.withColumn("__island", F.coalesce("__island", F.lit(0)) + F.col("__new"))
    return (numbered.groupBy(*groups, "__island")
            .agg(F.min("start_date").alias("start_date"), F.max("end_date").alias("end_date"))
            .drop("__island"))


def covered_days(plans: DataFrame, first_day: str, last_day: str,
                 group_cols=("company_ein", "plan_type")) -> DataFrame:
    """Distinct covered days inside ``[first_day, last_day]`` per group.

    Rows need a non-null start; a null end is open; an end before the start
    covers nothing but still makes the group appear (with 0 days).
    """
    groups = list(group_cols)
    lo, hi = F.to_date(F.lit(first_day)), F.to_date(F.lit(last_day))
    span = F.datediff(hi, lo) + 1
    rows = plans.select(*groups, "start_date",
                        F.coalesce("end_date", F.to_date(F.lit(OPEN_END))).alias("end_date"))
    real = rows.filter(F.col("end_date") >= F.col("start_date"))
    islands = merge_intervals(real, groups, boundary="running_max")
    clipped = islands.select(*groups, F.greatest("start_date", lo).alias("a"),
                             F.least("end_date", hi).alias("b"))
    days = clipped.select(*groups, F.when(F.col("b") >= F.col("a"),
                                          F.datediff("b", "a") + 1).otherwise(0).alias("d"))
    present = rows.select(*groups).distinct()
    summed = days.groupBy(*groups).agg(F.sum("d").alias("covered_days"))
    out = present.join(summed, [present[g].eqNullSafe(summed[g]) for g in groups], "left")
    out = out.select(*[present[g] for g in groups],
                     F.coalesce(summed["covered_days"], F.lit(0)).cast("long").alias("covered_days"))
    return out.withColumn("uncovered_days", (span - F.col("covered_days")).cast("long"))


def _last_busy_year(intervals: DataFrame) -> int:
    """The year by which all but a hundredth of the intervals have started."""
    return intervals.agg(F.percentile_approx(F.year("start_date"), 0.99).alias("year")).first().year or 0


def _year_buckets(start: Column, end: Column, cap_year: int) -> Column:
    """Years an interval touches; ``cap_year`` stands for all years from it on.

    Without it an open end would make a row for every year to come.
    """
    y0 = F.least(F.year(start), F.lit(cap_year))
    y1 = F.least(F.year(F.coalesce(end, F.to_date(F.lit(OPEN_END)))), F.lit(cap_year))
    return F.explode(F.sequence(y0, y1))


def uncovered(points: DataFrame, point_keys: list[Column], day: Column,
              plans: DataFrame, plan_keys: list[Column]) -> DataFrame:
    """Rows of ``points`` whose ``day`` no interval of the same key covers.

    An interval covers d when ``start_date <= d`` and ``end_date`` is null or
    ``d <= end_date``; a null start covers nothing.  Intervals are first merged
    per key, so the calendar limits how many a key has, and kept in one row per
    key.  Each point then meets one row at most, also where coverage has no end.
    """
    n = len(point_keys)
    keyed = plans.select(*[k.alias(f"__k{i}") for i, k in enumerate(plan_keys)],
                         "start_date", "end_date").filter(F.col("start_date").isNotNull())
    keyed = keyed.select(*[f"__k{i}" for i in range(n)], "start_date",
                         F.coalesce("end_date", F.to_date(F.lit(OPEN_END))).alias("end_date"))
    keyed = keyed.filter(F.col("end_date") >= F.col("start_date"))
    islands = merge_intervals(keyed, [f"__k{i}" for i in range(n)], boundary="running_max")
    covers = islands.groupBy(*[f"__k{i}" for i in range(n)]).agg(
        F.collect_list(F.struct("start_date", "end_date")).alias("__spans"))
    probe = points.withColumn("__day", day)
    for i, k in enumerate(point_keys):
        probe = probe.withColumn(f"__p{i}", k)
    met = probe.join(covers, [probe[f"__p{i}"] == covers[f"__k{i}"] for i in range(n)], "left")
    covered = F.exists("__spans", lambda span: F.col("__day").between(span["start_date"], span["end_date"]))
    return met.where(~F.coalesce(covered, F.lit(False))).select(*[probe[c] for c in points.columns])


def latest_cover(days: DataFrame, plans: DataFrame, keys: list[str], cap_year: int | None = None) -> DataFrame:
    """``days`` that an interval of the same ``keys`` covers, with that interval's ``carrier``.

    Of several covering intervals the one with the latest start counts, then
    the latest end (open ends are latest), then the first carrier, null last.
    ``days`` holds one row per key and ``day``.  Intervals are bucketed by year,
    so a day meets only those alive in its own year.  ``cap_year`` stands for all later
    years too; it is the last one in which many intervals start, unless given, and does
    not change the result.
    """
    cap_year = cap_year or _last_busy_year(plans)
    last = F.coalesce("end_date", F.to_date(F.lit(OPEN_END)))
    spans = (plans.where(F.col("start_date") <= last).groupBy(*keys, "start_date", "end_date")
             .agg(F.min("carrier").alias("carrier"))
             .withColumn("year", _year_buckets(F.col("start_date"), F.col("end_date"), cap_year)))
    probes = days.withColumn("year", F.least(F.year("day"), F.lit(cap_year)))
    pairs = probes.join(spans, [*keys, "year"]).where((F.col("start_date") <= F.col("day")) & (F.col("day") <= last))
    order = F.struct("start_date", F.col("end_date").isNull(), "end_date")
    return pairs.groupBy(*days.columns).agg(F.max_by("carrier", order).alias("carrier"))


def overlapping_pairs(plans: DataFrame, carrier: Column) -> DataFrame:
    """Unordered pairs of rows with equal ``company_ein`` and ``plan_type``,
    different non-null ``carrier`` values and at least one shared day.

    Plans are bucketed by month and paired only inside a bucket; each pair is
    kept in the month where its overlap starts, so it is emitted once.
    """
    rows = (plans.withColumn("__carrier", carrier)
            .filter(F.col("__carrier").isNotNull())
            .withColumn("__month", F.explode(F.sequence(
                F.trunc("start_date", "month"), F.trunc("end_date", "month"),
                F.expr("INTERVAL 1 MONTH")))))
    a = rows.alias("a")
    b = rows.alias("b")
    cond = [F.col("a.company_ein") == F.col("b.company_ein"),
            F.col("a.plan_type") == F.col("b.plan_type"),
            F.col("a.__month") == F.col("b.__month"),
            F.col("a.__carrier") < F.col("b.__carrier"),
            F.col("a.start_date") <= F.col("b.end_date"),
            F.col("b.start_date") <= F.col("a.end_date")]
    pairs = a.join(b, cond, "inner")
    o_start = F.greatest(F.col("a.start_date"), F.col("b.start_date"))
    pairs = pairs.filter(F.trunc(o_start, "month") == F.col("a.__month"))
    return pairs.select(
        F.col("a.company_ein").alias("company_ein"),
        F.col("a.plan_type").alias("plan_type"),
        F.col("a.__carrier").alias("carrier_a"),
        F.col("b.__carrier").alias("carrier_b"),
        o_start.alias("overlap_start"),
        F.least(F.col("a.end_date"), F.col("b.end_date")).alias("overlap_end"))


def consecutive_changes(plans: DataFrame, carrier: Column,
                        group_cols=("company_ein", "plan_type")) -> DataFrame:
    """Pairs of consecutive rows (start, end, carrier order, nulls last) whose
    ``carrier`` values are both non-null and differ: ``from``/``to`` columns."""
    groups = list(group_cols)
    rows = plans.withColumn("__carrier", carrier)
    scanned = previous_row(rows, groups, ["start_date", "end_date", "carrier_name"],
                           ["__carrier"], interval_chunk(F.col("start_date"), F.col("end_date")),
                           name="__prev")
    prev = F.col("__prev")["__carrier"]
    return (scanned.filter(prev.isNotNull() & F.col("__carrier").isNotNull()
                           & (prev != F.col("__carrier")))
            .select(*groups, prev.alias("from_carrier"), F.col("__carrier").alias("to_carrier")))


__all__ = ["coverage_gaps", "merge_intervals", "covered_days", "uncovered", "latest_cover",
           "overlapping_pairs", "consecutive_changes", "GAP_COLUMNS"]
