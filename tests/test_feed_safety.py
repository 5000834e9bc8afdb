"""Checks before a load, and taking back what should not have been loaded."""

import os

import pytest
from pyspark.sql import functions as F

from coverwise.operators import rolling
from coverwise.plans import claims, expectations, roster
from coverwise.plans.common import load
from coverwise.plans.expectations import Expectation
from coverwise.sources.stored import StoredTable
from coverwise.sources.tables import CLAIMS, SCHEMAS, table_path


def rows(df):
    return sorted((tuple(map(str, row)) for row in df.collect()))


@pytest.fixture()
def linked_root(small_root, tmp_dir):
    """The tables in a folder where a test can put others in their place."""
    os.makedirs(f"{tmp_dir}/root")
    for name in SCHEMAS:
        os.symlink(table_path(small_root, name), table_path(f"{tmp_dir}/root", name))
    return f"{tmp_dir}/root"


def test_withdrawn_deliveries_leave_no_trace(spark, small_root, tmp_dir):
    feed, first, last = load(spark, small_root, "claims"), "2024-03-01", "2024-03-31"
    good = feed.where(~F.to_date("ingested_at").between(first, last))
    claims.run_upsert_claims(spark, feed, tmp_dir)
    cost = claims.stored_daily_cost(spark, tmp_dir)
    cost.change(rolling.daily_totals(feed))
    reports = []
    for _ in range(2):
        report = claims.withdraw_deliveries(spark, feed, tmp_dir, first, last)
        assert not set(report.inputFiles()) & set(feed.inputFiles())  # affected claims are picked out of the feed once
        reports.append(rows(report))
        assert rows(claims.current_claims(spark, tmp_dir, feed).read()) == rows(claims.merge_claims(None, good))
        assert rows(cost.read()) == rows(rolling.daily_totals(good).select(cost.schema.names))
        assert rows(StoredTable(spark, f"{tmp_dir}/quarantine", CLAIMS).read()) == rows(feed.exceptAll(good).distinct())
    assert reports[0] == reports[1] != []


def test_broken_feeds_stop_the_load(spark, linked_root, tmp_dir):
    lax = [Expectation("claims", "claim_id", "unique", "1"), Expectation("plans", "carrier_name", "filled", "1")]
    expectations.require_expectations(spark, linked_root, lax)
    os.unlink(table_path(linked_root, "plans"))
    # Made-up plans without a carrier and with start dates as text.
    spark.createDataFrame([("1", "Medical", "soon")], "company_ein string, plan_type string, start_date string").write.parquet(table_path(linked_root, "plans"))
    strict = [*lax, Expectation("plans", "start_date", "filled")]
    got = {(r.column_name, r.rows, r.failing, r.met) for r in expectations.check_feeds(spark, linked_root, strict).collect() if r.table_name == "plans"}
    assert got == {("carrier_name", 1, 1, False), ("start_date", 1, 1, False)}
    check = lambda spark, root: expectations.require_expectations(spark, root, strict)
    with pytest.raises(expectations.FeedRejected, match="plans.carrier_name filled, plans.start_date filled"):
        claims.run_incremental_claims(spark, linked_root, f"{tmp_dir}/state", [check])
    assert not os.path.exists(f"{tmp_dir}/state")


def test_cleaning_with_the_extended_lookup(spark, small_root, tmp_dir):
    proposals = {r.domain: r.company_ein for r in roster.run_extend_lookup(spark, small_root, f"{tmp_dir}/lookup").collect()}
    old = {r.domain: r.company_ein for r in load(spark, small_root, "company_lookup").collect()}
    new = {r.domain: r.company_ein for r in load(spark, f"{tmp_dir}/lookup", "company_lookup").collect()}
    assert proposals and new == old | proposals and not any(old.get(domain) for domain in proposals)
    folders = dict.fromkeys(SCHEMAS, small_root) | {"company_lookup": f"{tmp_dir}/lookup"}
    run = roster.run_clean_employees(spark, folders, f"{tmp_dir}/out", f"{tmp_dir}/state")
    clean = roster.roster.with_domain(spark.read.parquet(run.clean_path))
    assert clean.where(F.col("domain").isin(*proposals) & (F.coalesce("company_ein", F.lit("")) == "")).count() == 0
