"""Plan checks: jobs stay inside the JVM and read only the columns they need."""

import pytest

from coverwise.plans import claims, coverage, reports, roster

LAZY_JOBS = [
    reports.coverage_gaps, reports.coverage_gaps_stitched, reports.merge_plan_intervals,
    reports.merge_plan_intervals_stitched, reports.cost_spikes, reports.cost_spikes_staged,
    reports.daily_claim_cost, roster.roster_mismatch, roster.roster_mismatch_staged,
    roster.clean_employees_reject_mode, roster.fill_titles_within_company,
    roster.incremental_employees, roster.normalize_employee_names, roster.note_key_frequency,
    roster.email_domain_counts, roster.ein_domain_conflicts, roster.unresolved_domains,
    roster.monthly_headcount, roster.company_enriched, roster.approx_company_headcount,
    roster.roster_change_events, claims.validate_claims, claims.claim_amount_outliers,
    claims.duplicate_claims_report, claims.late_claims, claims.monthly_claims_by_type,
    claims.top_cost_companies, claims.company_claim_summary, claims.approx_claim_amount_quantiles,
    claims.claim_cost_anomalies, claims.claims_freshness, claims.daily_volume_change,
    claims.claim_amount_drift, claims.claim_cost_per_employee, coverage.validate_plan_intervals,
    coverage.plan_overlaps, coverage.carrier_switches, coverage.covered_days_by_plan_type,
    coverage.claims_without_coverage, coverage.hires_without_medical, coverage.carrier_coverage_days,
]

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", LAZY_JOBS, ids=lambda j: j.__name__)
def test_no_python_in_the_plan(spark, small_root, job):
    text = plan_text(job(spark, small_root))
    assert not any(node in text for node in PYTHON_NODES)


def test_daily_cost_reads_three_claim_columns(spark, small_root):
    text = plan_text(reports.daily_claim_cost(spark, small_root))
    assert "ReadSchema: struct<company_ein:string,service_date:date,amount:decimal(18,2)>" in text \
        or "struct<company_ein:string,service_date:date,amount:decimal(18,2)>" in text


def test_roster_grading_reads_two_employee_columns(spark, small_root):
    text = plan_text(roster.roster_mismatch(spark, small_root))
    assert "struct<person_id:bigint,company_ein:string>" in text
