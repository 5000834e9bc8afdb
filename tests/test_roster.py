"""The roster cleaning steps on made-up rows and on the small tables."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import Window

from coverwise.operators import roster
from coverwise.operators.cleaning import forward_fill
from coverwise.plans import roster as jobs
from coverwise.sources.tables import COMPANY_LOOKUP, EMPLOYEES

TS = dt.datetime(2024, 5, 1)


def emp(spark, rows):
    """Rows: (line_no, person_id, title, email, ein, start) - invented people."""
    return spark.createDataFrame(
        [(pid, f"Name {pid}", title, email, ein, start, None, TS, line)
         for line, pid, title, email, ein, start in rows], EMPLOYEES)


def lookup(spark, rows):
    return spark.createDataFrame(rows, COMPANY_LOOKUP)


def run(spark, rows, lk=()):
    staged = roster.staged_roster(emp(spark, rows))
    kept, rejected = roster.split_emails(staged)
    repaired = roster.repair(kept, lookup(spark, list(lk)))
    return {r["line_no"]: r for r in repaired.collect()}, rejected


def test_null_email_is_rejected_with_nan(spark):
    _, rejected = run(spark, [(1, 10, "T", None, "1", "2022-01-01")])
    led = roster.email_ledger(rejected).collect()
    assert [tuple(r) for r in led] == [(10, "email", "bad_email:nan")]


def test_bad_email_and_bad_date_give_one_error(spark):
    frames_rows = [(1, 10, "T", "bad", "1", "nope")]
    staged = roster.staged_roster(emp(spark, frames_rows))
    kept, rejected = roster.split_emails(staged)
    clean = roster.finish(roster.repair(kept, lookup(spark, [])),
                          spark.createDataFrame([], "domain string, industry string, revenue string, headcount string"),
                          {})
    ledger = roster.email_ledger(rejected).unionByName(roster.start_date_ledger(clean)).collect()
    assert [r["field"] for r in ledger] == ["email"]


def test_good_email_bad_date_is_kept_and_flagged(spark):
    staged = roster.staged_roster(emp(spark, [(1, 10, "T", "a@b.com", "1", "2022-02-30")]))
    kept, _ = roster.split_emails(staged)
    clean = roster.finish(roster.repair(kept, lookup(spark, [])),
                          spark.createDataFrame([], "domain string, industry string, revenue string, headcount string"),
                          {"industry": "X"})
    assert clean.count() == 1
    assert [tuple(r) for r in roster.start_date_ledger(clean).collect()] == [(10, "start_date", "missing")]


def test_title_fills_from_last_kept_row(spark):
    rows = [(1, 1, "Boss", "a@b.com", "1", "2022-01-01"),
            (2, 2, "Other", "bad", "1", "2022-01-01"),
            (3, 3, None, "c@b.com", "1", "2022-01-01")]
    got, _ = run(spark, rows)
    assert got[3]["title"] == "Boss"


def test_leading_null_titles_stay(spark):
    got, _ = run(spark, [(1, 1, None, "a@b.com", "1", None), (2, 2, "X", "b@b.com", "1", None)])
    assert got[1]["title"] is None


def test_ein_imputation(spark):
    rows = [(1, 1, "T", "a@known.com", None, None), (2, 2, "T", "b@known.com", "", None),
            (3, 3, "T", "c@known.com", "  ", None), (4, 4, "T", "d@known.com", "77", None),
            (5, 5, "T", "e@other.com", None, None), (6, 6, "T", "f@nullein.com", "", None)]
    got, _ = run(spark, rows, [("known.com", "11"), ("nullein.com", None)])
    assert [got[i]["company_ein"] for i in range(1, 7)] == ["11", "11", "  ", "77", None, None]


def test_repeated_lines_collapse_before_validation(spark):
    rows = [(1, 1, "T", "a@b.com", "1", "2022-13-01"), (2, 1, "T", "a@b.com", "1", "junk")]
    got, _ = run(spark, rows)
    assert list(got) == [1]


def test_clean_plus_rejected_equals_staged(spark, small_root):
    frames = jobs.roster_frames(spark, small_root)
    assert frames.kept.count() + frames.rejected.count() == frames.staged.count()
    clean = jobs.clean_roster(spark, small_root)
    assert clean.count() == frames.kept.count()


def test_table_wide_fill_equals_single_window(spark, small_root):
    frames = jobs.roster_frames(spark, small_root)
    kept = roster.with_domain(frames.kept)
    got = forward_fill(kept, "title", "line_no", chunk_width=97)
    w = Window.orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    want = kept.withColumn("title", F.coalesce("title", F.last("title", ignorenulls=True).over(w)))
    assert sorted((r["line_no"], r["title"] or "") for r in got.collect()) == sorted(
        (r["line_no"], r["title"] or "") for r in want.collect())


def test_clean_table_round_trip_keeps_map(spark, small_root):
    clean = jobs.clean_employees(spark, small_root)
    field = [f for f in clean.schema.fields if f.name == "notes_parsed"][0]
    assert field.dataType.simpleString() == "map<string,string>"


def test_rerun_leaves_same_state(spark, small_root, tmp_dir):
    first = jobs.run_clean_employees(spark, small_root, f"{tmp_dir}/out1", f"{tmp_dir}/state")
    n_cache = first.cache.count()
    second = jobs.run_clean_employees(spark, small_root, f"{tmp_dir}/out2", f"{tmp_dir}/state")
    assert second.cache.count() == n_cache
    a = sorted(tuple(r) for r in spark.read.parquet(first.marks_path).collect())
    b = sorted(tuple(r) for r in spark.read.parquet(second.marks_path).collect())
    assert a == b
    c1 = spark.read.parquet(first.clean_path).drop("notes_parsed")
    c2 = spark.read.parquet(second.clean_path).drop("notes_parsed")
    assert c1.exceptAll(c2).count() == 0 and c2.exceptAll(c1).count() == 0


def test_nightly_run_fails_when_an_input_is_missing(spark, small_root, tmp_dir):
    import shutil
    from coverwise.plans import nightly
    root = f"{tmp_dir}/raw"
    os.makedirs(root)
    for name in ["plans", "claims", "company_lookup", "expected_headcount", "enrichment_cache",
                 "enrichment_template", "load_marks"]:
        shutil.copy(f"{small_root}/{name}.parquet", f"{root}/{name}.parquet")
    with pytest.raises(Exception):
        nightly.run_nightly(spark, root, f"{tmp_dir}/out", f"{tmp_dir}/state")
    assert not os.path.exists(f"{tmp_dir}/state/load_marks")


def test_nightly_run_stores_the_profiles_of_new_domains(spark, small_root, tmp_dir):
    from coverwise.plans import nightly
    counts = nightly.run_nightly(spark, small_root, f"{tmp_dir}/out", f"{tmp_dir}/state")
    assert set(counts) == set(nightly.OUTPUTS)
    added = jobs.stored_profiles(spark, f"{tmp_dir}/state").read().count()
    frames = jobs.roster_frames(spark, small_root)
    expected = frames.kept.count() and roster.kept_domains(frames.kept).join(
        load_cache(spark, small_root), "domain", "left_anti").count()
    assert added == expected


def test_only_months_from_the_mark_on_are_read(spark, small_root, tmp_dir):
    from coverwise.plans.common import load
    jobs.store_dated_roster(load(spark, small_root, "employees"), f"{tmp_dir}/roster")
    everything = jobs.started_after(spark, f"{tmp_dir}/roster", None)
    later = jobs.started_after(spark, f"{tmp_dir}/roster", "2022-03-15 10:00:00")
    assert later.count() == everything.where("start_date > '2022-03-15'").count() > 0
    assert all("start_month=" in f and f.split("start_month=")[1][:7] >= "2022-03" for f in
               (r[0] for r in later.select(F.input_file_name()).distinct().collect()))


def load_cache(spark, root):
    from coverwise.plans.common import load
    return load(spark, root, "enrichment_cache").select("domain")


def test_history_merged_in_batches_equals_one_pass(spark, small_root, tmp_dir):
    from coverwise.plans.common import load
    emp = load(spark, small_root, "employees")
    one = jobs.run_employee_history(spark, emp, f"{tmp_dir}/one")
    cut = emp.approxQuantile("line_no", [0.5], 0.0)[0]
    jobs.run_employee_history(spark, emp.filter(F.col("line_no") > cut), f"{tmp_dir}/both")
    both = jobs.run_employee_history(spark, emp.filter(F.col("line_no") <= cut), f"{tmp_dir}/both")

    def rows(df):
        return sorted(tuple("" if v is None else str(v) for v in r) for r in df.collect())

    assert rows(both) == rows(one)


def test_current_table_merged_in_batches_equals_one_pass(spark, small_root):
    from coverwise.plans.common import load
    emp = load(spark, small_root, "employees")
    one = jobs.merge_employees(None, emp)
    cut = emp.approxQuantile("line_no", [0.5], 0.0)[0]
    late, early = emp.filter(F.col("line_no") > cut), emp.filter(F.col("line_no") <= cut)
    first = jobs.merge_employees(None, late)
    both = jobs.merge_employees(first, early)
    again = jobs.merge_employees(both, late)
    for df in (both, again):
        assert df.exceptAll(one).count() == 0 and one.exceptAll(df).count() == 0


def test_late_version_between_repeats_is_placed_exactly(spark, tmp_dir):
    # Made-up versions of one person: X at t2 and t3, then a late Y at t2.5.
    def version(line, title, hour):
        return (7, "Name 7", title, "p@x.example", "1", "2022-01-01", None,
                dt.datetime(2024, 1, 1, hour), line)
    early = spark.createDataFrame([version(1, "X", 2), version(2, "X", 4)], EMPLOYEES)
    late = spark.createDataFrame([version(3, "Y", 3)], EMPLOYEES)
    jobs.run_employee_history(spark, early, tmp_dir)
    h2 = jobs.run_employee_history(spark, late, tmp_dir)
    got = sorted((r["line_no"], r["title"], r["is_current"]) for r in h2.collect())
    assert got == [(1, "X", False), (2, "X", True), (3, "Y", False)]
