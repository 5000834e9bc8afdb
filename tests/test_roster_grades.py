"""Headcount grades, names and claim statistics against rows worked out by hand.

All values are made up for these tests.
"""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from coverwise.functions.text import title_case
from coverwise.operators.enrichment import resolve_with_retry
from coverwise.plans import claims as claim_jobs
from coverwise.plans import roster
from coverwise.session import is_local
from coverwise.sources.tables import CLAIMS, EMPLOYEES, EXPECTED_HEADCOUNT


def write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_every_grade(spark, tmp_dir):
    observed = {"A": 9, "B": 8, "C": 5, "D": 20, "E": 21, "F": 3, None: 2}
    people = [(1000 * i + n, "x", None, "e", ein, None, None, None, 100 * i + n)
              for i, (ein, count) in enumerate(observed.items()) for n in range(count)]
    write(spark, tmp_dir, "employees", people + people[:4], EMPLOYEES)
    write(spark, tmp_dir, "expected_headcount", [(x, 10) for x in "ABCDE"] + [("G", 3), ("H", 0)], EXPECTED_HEADCOUNT)
    got = {r.company_name: (r.expected, r.observed, r.pct_diff, r.severity) for r in roster.roster_mismatch(spark, tmp_dir).collect()}
    assert got == {
        "A": (10, 9, 10.0, "Low"), "B": (10, 8, 20.0, "Medium"), "C": (10, 5, 50.0, "High"), "D": (10, 20, 100.0, "High"),
        "E": (10, 21, 110.0, "Critical"), "F": (0, 3, None, "Unknown"), "G": (3, 0, 100.0, "High"), "H": (0, 0, None, "Unknown"),
        None: (0, 2, None, "Unknown"),
    }


def test_names_keep_their_length(spark):
    names = spark.createDataFrame([("ßa",), ("İSTANBUL",), ("o'neil  MARY-jane 3rd",), ("ΟΔΟΣ",)], "n string")
    once = [r.n for r in names.select(title_case("n").alias("n")).collect()]
    assert once[0] == "ßa" and once[1] == "İstanbul" and once[2] == "O'Neil Mary-Jane 3Rd" and len(once[3]) == 4
    assert [r.n for r in names.select(title_case("n").alias("n")).select(title_case("n").alias("n")).collect()] == once


def claim_rows(amounts):
    return [(i, "11", dt.date(2022, 1, 1) + dt.timedelta(days=i), Decimal(str(a)), "Medical", dt.datetime(2023, 1, 1)) for i, a in enumerate(amounts)]


def test_equal_amounts_have_no_outliers(spark, tmp_dir):
    write(spark, tmp_dir, "claims", claim_rows(["33.33"] * 41), CLAIMS)
    assert claim_jobs.claim_amount_outliers(spark, tmp_dir).count() == 0


def test_a_jump_after_steady_days_is_unusual(spark, tmp_dir):
    write(spark, tmp_dir, "claims", claim_rows([100] * 249 + [50_000]), CLAIMS)
    found = claim_jobs.claim_cost_anomalies(spark, tmp_dir).where("is_anomaly").collect()
    assert [r.daily_cost for r in found] == [50_000]


def test_a_failing_resolver_is_tried_three_times(spark, tmp_dir):
    def fails(domain):
        with open(os.path.join(tmp_dir, "calls"), "a", encoding="utf-8") as calls:
            calls.write("x")
        raise OSError("made up for the test")

    keys = spark.createDataFrame([("a.example",)], "domain string")
    with pytest.raises(Exception, match="made up"):
        resolve_with_retry(keys, fails, first_wait=0.0).collect()
    with open(os.path.join(tmp_dir, "calls"), encoding="utf-8") as calls:
        assert calls.read() == "xxx"
    resolved = resolve_with_retry(spark.range(500).select(F.concat("id", F.lit(".example")).alias("domain")), lambda d: {"industry": d})
    assert resolved.rdd.getNumPartitions() > 100 and resolved.count() == 500


def test_local_masters():
    assert is_local("local") and is_local("local[8]") and not is_local("local-cluster[2,1,1024]") and not is_local("spark://host:7077")
