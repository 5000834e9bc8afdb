"""Runs that start from delivered files or call a profile service."""

import csv
import json
import os

import pytest

from coverwise.plans.common import load
from coverwise.plans.nightly import run_from_files, stage_delivery
from coverwise.plans.roster import resolve_company_profiles, run_clean_employees
from coverwise.functions.text import ONE_AT_PATTERN
from coverwise.sources.tables import SCHEMAS

# Made-up values that are hard to carry in CSV.
HARD = ['a "b", c', "back\\slash", "two\nlines", "  spaced ", "NA", "", None, 'ends with "', "carriage\rreturn"]


@pytest.fixture()
def files(tmp_dir):
    """A delivery with one made-up roster line per hard value and one plan and claim."""
    rows = {
        "employees": [[i, "Ann Lee", value, "ann@made-up.example", "11-1111111", "2024-01-01", value, "2024-01-02 03:04:05.000006", i]
                      for i, value in enumerate(HARD)],
        "plans": [["11-1111111", "Medical", 'Made "Up", Inc', "2024-01-01", None]],
        "claims": [[1, "11-1111111", "2024-02-01", "12.50", "Medical", "2024-02-03 00:00:00"]],
    }
    for name, lines in rows.items():
        with open(f"{tmp_dir}/{name}.csv", "w", newline="") as out:
            writer = csv.writer(out)
            writer.writerow([f" {column} " for column in SCHEMAS[name].names])
            writer.writerows(lines)
    with open(f"{tmp_dir}/company_lookup.json", "w") as out:
        json.dump({"made-up.example": "11-1111111", "other.example": None}, out)
    with open(f"{tmp_dir}/enrichment_template.json", "w") as out:
        json.dump({"endpoint": "/x", "sample_response": {"industry": "Toys", "revenue": "1M", "headcount": "3"}}, out, indent=1)
    return tmp_dir


def test_values_arrive_unchanged(spark, files):
    stage_delivery(spark, files, f"{files}/staged")
    notes = {r.line_no: r.notes for r in load(spark, f"{files}/staged", "employees").collect()}
    assert notes == {i: value or None for i, value in enumerate(HARD)}
    assert load(spark, f"{files}/staged", "plans").first().carrier_name == 'Made "Up", Inc'
    assert {r.domain: r.company_ein for r in load(spark, f"{files}/staged", "company_lookup").collect()} == {
        "made-up.example": "11-1111111", "other.example": None}


def test_run_from_files(spark, files, small_root):
    counts = run_from_files(spark, files, small_root, f"{files}/out", f"{files}/state")
    assert counts["clean_data"] == len(HARD) and counts["sql_spikes"] == 1
    clean = {r.line_no: r for r in spark.read.parquet(f"{files}/out/clean_data").collect()}
    assert clean[HARD.index("NA")].notes is None and clean[0].industry == "Toys"


def test_missing_file_fails_the_run(spark, files, small_root):
    os.rename(f"{files}/claims.csv", f"{files}/renamed.csv")
    with pytest.raises(Exception, match="claims.csv"):
        run_from_files(spark, files, small_root, f"{files}/out", f"{files}/state")
    assert not os.path.exists(f"{files}/state/load_marks")


def test_profiles_are_fetched_once(spark, small_root, tmp_dir):
    def service(domain):
        return {"industry": domain.upper(), "revenue": None, "headcount": 7}

    def unreachable(domain):
        raise ConnectionError(domain)

    first = resolve_company_profiles(spark, small_root, tmp_dir, service).collect()
    assert first and all((r.tries, r.industry, r.revenue, r.headcount) == (1, r.domain.upper(), None, "7") for r in first)
    assert resolve_company_profiles(spark, small_root, tmp_dir, unreachable, first_wait=0).count() == 0
    with pytest.raises(Exception, match="ConnectionError"):
        resolve_company_profiles(spark, small_root, f"{tmp_dir}/new", unreachable, first_wait=0)


def test_cleaning_by_another_email_rule(spark, small_root, tmp_dir):
    run = run_clean_employees(spark, small_root, f"{tmp_dir}/out", f"{tmp_dir}/state", email_pattern=ONE_AT_PATTERN)
    emails = [r.email for r in spark.read.parquet(run.clean_path).select("email").collect()]
    assert emails and all(email.count("@") == 1 for email in emails)
