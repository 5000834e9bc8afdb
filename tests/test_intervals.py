"""Gaps, islands and coverage on small hand-built plan sets."""

import datetime as dt
import random

from pyspark.sql import functions as F
from pyspark.sql import Window

from coverwise.operators import intervals
from coverwise.operators.scan import day_chunk, exclusive_prefix, interval_chunk, previous_row
from coverwise.sources.tables import PLANS

D = dt.date


def plans(spark, rows):
    return spark.createDataFrame(rows, PLANS)


def gaps(spark, rows, **kw):
    return [tuple(r) for r in intervals.coverage_gaps(plans(spark, rows), **kw)
            .orderBy("gap_start").collect()]


def test_exactly_seven_days_is_no_gap(spark):
    rows = [("1", "Medical", "A", D(2022, 1, 1), D(2022, 1, 31)),
            ("1", "Medical", "B", D(2022, 2, 7), D(2022, 3, 31))]
    assert gaps(spark, rows) == []


def test_eight_days_is_a_gap(spark):
    rows = [("1", "Medical", "A", D(2022, 1, 1), D(2022, 1, 31)),
            ("1", "Medical", "B", D(2022, 2, 8), D(2022, 3, 31))]
    assert gaps(spark, rows) == [("1", D(2022, 2, 1), D(2022, 2, 7), -6, "A", "B")]


def test_nested_plan_opens_false_gap_only_with_previous_boundary(spark):
    rows = [("1", "Medical", "A", D(2022, 1, 1), D(2022, 12, 31)),
            ("1", "Medical", "B", D(2022, 2, 1), D(2022, 2, 28)),
            ("1", "Medical", "C", D(2022, 6, 1), D(2022, 6, 30))]
    assert gaps(spark, rows) == [("1", D(2022, 3, 1), D(2022, 5, 31), -91, "B", "C")]
    assert gaps(spark, rows, boundary="running_max") == []


def test_null_previous_end_emits_nothing(spark):
    rows = [("1", "Medical", "A", D(2022, 1, 1), None),
            ("1", "Medical", "B", D(2022, 6, 1), D(2022, 6, 30))]
    assert gaps(spark, rows) == []
    assert gaps(spark, rows, boundary="running_max") == []


def test_null_company_reported_as_empty_and_groups_apart(spark):
    rows = [(None, "Medical", "A", D(2022, 1, 1), D(2022, 1, 31)),
            (None, "Medical", "B", D(2022, 3, 1), D(2022, 3, 31)),
            (None, "Dental", "C", D(2022, 2, 1), D(2022, 2, 28))]
    got = gaps(spark, rows)
    assert got == [("", D(2022, 2, 1), D(2022, 2, 28), -27, "A", "B")]


def test_documented_length_is_positive(spark):
    rows = [("1", "Vision", "A", D(2022, 1, 1), D(2022, 1, 31)),
            ("1", "Vision", "B", D(2022, 2, 9), D(2022, 3, 31))]
    assert gaps(spark, rows, boundary="running_max", length="documented") == [
        ("1", D(2022, 2, 1), D(2022, 2, 8), 8, "A", "B")]
    rows[1] = ("1", "Vision", "B", D(2022, 2, 8), D(2022, 3, 31))
    assert gaps(spark, rows, boundary="running_max", length="documented") == []


def test_repeated_rows_stay_separate(spark):
    rows = [("1", "Medical", "A", D(2022, 1, 1), D(2022, 1, 31)),
            ("1", "Medical", "B", D(2022, 3, 1), D(2022, 3, 31)),
            ("1", "Medical", "B", D(2022, 3, 1), D(2022, 3, 31))]
    assert len(gaps(spark, rows)) == 1


def islands(spark, rows, boundary):
    df = plans(spark, rows).select("company_ein", "plan_type", "start_date", "end_date")
    out = [tuple(r) for r in intervals.merge_intervals(df, boundary=boundary).collect()]
    return sorted(out, key=lambda r: (r[0] or "", r[1], r[2]))


def test_touching_intervals_join(spark):
    a = ("1", "Medical", "A", D(2022, 1, 1), D(2022, 1, 31))
    b = ("1", "Medical", "A", D(2022, 2, 1), D(2022, 2, 28))
    c = ("1", "Medical", "A", D(2022, 2, 2), D(2022, 2, 28))
    assert islands(spark, [a, b], "previous") == [("1", "Medical", D(2022, 1, 1), D(2022, 2, 28))]
    assert len(islands(spark, [a, c], "previous")) == 2


def random_plans(seed, groups=3, n=60):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        g = rnd.randrange(groups)
        start = D(2020, 1, 1) + dt.timedelta(days=rnd.randrange(900))
        end = start + dt.timedelta(days=rnd.randrange(-5, 200))
        if rnd.random() < 0.1:
            end = None
        rows.append((str(g) if g else None, "Medical", rnd.choice(["A", "B", None]), start, end))
    return rows


def test_stitched_islands_equal_day_expansion(spark):
    rows = [r for r in random_plans(7) if r[4] is not None and r[4] >= r[3]]
    got = islands(spark, rows, "running_max")
    # Brute force: expand every plan into days, then cut runs of consecutive days.
    days = {}
    for g, t, _, s, e in rows:
        cur = s
        while cur <= e:
            days.setdefault((g, t), set()).add(cur)
            cur += dt.timedelta(days=1)
    want = []
    for (g, t), ds in days.items():
        ds = sorted(ds)
        run_start = prev = ds[0]
        for d in ds[1:]:
            if d != prev + dt.timedelta(days=1):
                want.append((g, t, run_start, prev))
                run_start = d
            prev = d
        want.append((g, t, run_start, prev))
    key = lambda r: (r[0] or "", r[1], r[2])
    assert sorted(got, key=key) == sorted(want, key=key)


def test_chunked_previous_row_equals_plain_lag(spark):
    df = plans(spark, random_plans(11, n=200))
    order = ["start_date", "end_date", "carrier_name"]
    got = previous_row(df, ["company_ein", "plan_type"], order, ["end_date", "carrier_name"],
                       day_chunk(F.col("start_date")), name="p")
    w = Window.partitionBy("company_ein", "plan_type").orderBy(*[F.col(c).asc_nulls_last() for c in order])
    want = df.withColumn("pe", F.lag("end_date").over(w)).withColumn("pc", F.lag("carrier_name").over(w))
    def key(v):
        return "" if v is None else str(v)

    a = sorted(tuple(key(x) for x in (r["company_ein"], r["start_date"], r["end_date"], r["carrier_name"],
                                      r["p"]["end_date"] if r["p"] else None,
                                      r["p"]["carrier_name"] if r["p"] else None))
               for r in got.collect())
    b = sorted(tuple(key(x) for x in (r["company_ein"], r["start_date"], r["end_date"], r["carrier_name"],
                                      r["pe"], r["pc"]))
               for r in want.collect())
    assert a == b


def test_running_sum_equals_window(spark):
    df = spark.range(0, 500).select(F.col("id"), (F.col("id") % 7).alias("g"),
                                    (F.col("id") * 37 % 101).alias("v"))
    got = exclusive_prefix(df, ["g"], [F.col("id")], F.floor(F.col("id") / 13),
                           {"s": (F.col("v"), "sum")})
    w = Window.partitionBy("g").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    want = df.withColumn("s", F.sum("v").over(w))
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.collect())


def test_gaps_do_not_depend_on_partitioning(spark, small_root):
    from coverwise.plans import reports
    base = sorted(tuple(r) for r in reports.coverage_gaps(spark, small_root).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = sorted(tuple(r) for r in reports.coverage_gaps(spark, small_root).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert base == again


def test_covered_days(spark):
    rows = [("1", "Medical", "A", D(2020, 12, 1), D(2021, 1, 10)),
            ("1", "Medical", "A", D(2021, 1, 5), D(2021, 1, 20)),
            ("1", "Medical", "A", D(2024, 12, 30), None),
            ("2", "Dental", "A", D(2022, 5, 1), D(2022, 4, 1))]
    got = {(r[0], r[1]): (r[2], r[3]) for r in
           intervals.covered_days(plans(spark, rows), "2021-01-01", "2024-12-31").collect()}
    assert got == {("1", "Medical"): (22, 1439), ("2", "Dental"): (0, 1461)}


def test_uncovered_points(spark):
    p = plans(spark, [("1", "Medical", "A", D(2022, 1, 1), D(2022, 1, 31)),
                      ("1", "Medical", "A", D(2023, 1, 1), None),
                      ("1", "Medical", "A", None, D(2025, 1, 1))])
    pts = spark.createDataFrame([(1, "1", D(2022, 1, 15)), (2, "1", D(2022, 6, 1)),
                                 (3, "1", D(2099, 12, 31)), (4, "2", D(2022, 1, 15))],
                                "id int, ein string, d date")
    out = intervals.uncovered(pts, [F.col("ein")], F.col("d"), p, [F.col("company_ein")])
    assert sorted(r["id"] for r in out.collect()) == [2, 4]


def test_open_ends_make_few_year_rows(spark):
    p = plans(spark, [(str(i), "Medical", "A", D(2020 + i % 5, 3, 1), None) for i in range(200)] + [("late", "Medical", "A", D(2090, 1, 1), None)])
    years = p.select(intervals._year_buckets(F.col("start_date"), F.col("end_date"), intervals._last_busy_year(p)))
    assert years.count() <= 5 * 201
    days = [(ein, D(year, 6, 1)) for ein in ("4", "late") for year in (2023, 2024, 2089, 2090, 2150)]
    out = intervals.uncovered(spark.createDataFrame(days, "ein string, d date"), [F.col("ein")], F.col("d"), p, [F.col("company_ein")])
    assert sorted(map(tuple, out.collect())) == [("4", D(2023, 6, 1)), *(("late", D(year, 6, 1)) for year in (2023, 2024, 2089))]


def test_hot_start_day_split_by_length_keeps_order(spark):
    rnd = random.Random(5)
    day = D(2022, 1, 1)
    rows = [("hot", "Medical", rnd.choice(["A", "B", "C"]), day,
             None if rnd.random() < 0.1 else day + dt.timedelta(days=rnd.randrange(-10, 3000)))
            for _ in range(400)]
    rows += [("hot", "Medical", "A", day + dt.timedelta(days=1), day + dt.timedelta(days=40))]
    df = plans(spark, rows)
    order = ["start_date", "end_date", "carrier_name"]
    got = previous_row(df, ["company_ein", "plan_type"], order, ["end_date", "carrier_name"],
                       interval_chunk(F.col("start_date"), F.col("end_date")), name="p")
    w = Window.partitionBy("company_ein", "plan_type").orderBy(*[F.col(c).asc_nulls_last() for c in order])
    want = df.withColumn("pe", F.lag("end_date").over(w)).withColumn("pc", F.lag("carrier_name").over(w))
    a = sorted((str(r["end_date"]), r["carrier_name"], str(r["p"]["end_date"]) if r["p"] else "-",
                str(r["p"]["carrier_name"]) if r["p"] else "-") for r in got.collect())
    b = sorted((str(r["end_date"]), r["carrier_name"], str(r["pe"]) if r["pc"] else "-",
                str(r["pc"]) if r["pc"] else "-") for r in want.collect())
    assert a == b


def python_stitched_gaps(rows):
    """Plain Python statement of the stitched gap rule, for comparison."""
    far = D(9999, 12, 31)

    def key(r):
        s, e, c = r[3], r[4], r[2]
        return (s is None, s or D.min, e is None, e or D.min, c is None, c or "")

    out = []
    groups = {}
    for r in rows:
        groups.setdefault((r[0], r[1]), []).append(r)
    for (ein, _), members in groups.items():
        members.sort(key=key)
        best = None  # (end or far, carrier rank, carrier)
        for r in members:
            s = r[3]
            if best is not None and s is not None and best[0] != far and (s - best[0]).days > 7:
                p = best[0]
                out.append((ein or "", p + dt.timedelta(days=1), s - dt.timedelta(days=1),
                            ((p + dt.timedelta(days=1)) - (s - dt.timedelta(days=1))).days,
                            best[2], r[2]))
            cand = (r[4] if r[4] is not None else far, r[2] is not None, r[2] or "")
            if best is None or cand > (best[0], best[1], best[2] or ""):
                best = (cand[0], cand[1], r[2])
    return sorted(out, key=lambda x: tuple("" if v is None else str(v) for v in x))


def test_stitched_gaps_equal_python_rule(spark):
    rnd = random.Random(17)
    rows = []
    for _ in range(250):
        g = rnd.choice(["1", "2", None])
        start = None if rnd.random() < 0.03 else D(2021, 1, 1) + dt.timedelta(days=rnd.randrange(0, 700, 7))
        end = None if rnd.random() < 0.05 or start is None else start + dt.timedelta(days=rnd.randrange(-3, 60))
        rows.append((g, "Medical", rnd.choice(["A", "B", "C", None]), start, end))
    got = sorted((tuple(r) for r in intervals.coverage_gaps(plans(spark, rows), boundary="running_max").collect()),
                 key=lambda x: tuple("" if v is None else str(v) for v in x))
    assert got == python_stitched_gaps(rows)
