"""Every job runs on empty feeds (the one-row profile template is kept)."""

import pytest

from coverwise.plans import claims, roster
from coverwise.sources.tables import SCHEMAS, table_path
from coverwise.plans.common import load

NO_SQL_JOBS = {
    "approx_claim_amount_quantiles": claims.approx_claim_amount_quantiles,
    "approx_company_headcount": roster.approx_company_headcount,
    "claim_cost_anomalies": claims.claim_cost_anomalies,
    "normalize_employee_names": roster.normalize_employee_names,
    "refresh_enrichment_cache": roster.refresh_enrichment_cache,
}
ALL_JOBS = {**NO_SQL_JOBS}

ALWAYS_ROWS = {"claims_freshness": 2, "benefits_nightly_run": 5, "feed_profile": 20, "expected_claim_cost": 48, "build_warehouse": 7,
               "feed_expectations": 14}


@pytest.fixture(scope="module")
def empty_root(spark, small_root, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("empty-feeds"))
    for name, schema in SCHEMAS.items():
        df = load(spark, small_root, name)
        if name != "enrichment_template":
            df = spark.createDataFrame([], schema)
        df.coalesce(1).write.parquet(table_path(root, name))
    return root


@pytest.mark.parametrize("name", sorted(ALL_JOBS))
def test_job_on_empty_feeds(spark, empty_root, name):
    rows = ALL_JOBS[name](spark, empty_root).count()
    assert rows == ALWAYS_ROWS.get(name, 0)
