"""Stored state, resolvers, sketches and graph components."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from coverwise.operators import cleaning, enrichment
from coverwise.operators.graph import connected_components
from coverwise.plans import claims, reports, roster
from coverwise.plans.common import load
from coverwise.sources import state
from coverwise.sources.tables import LOAD_MARKS


def marks(spark, rows):
    return spark.createDataFrame(rows, LOAD_MARKS)


def new_value(spark, value):
    rows = [] if value is None else [(value,)]
    return spark.createDataFrame(rows, "last_ts string")


def as_dict(df):
    return {r["source"]: r["last_ts"] for r in df.collect()}


def test_mark_replaces_even_when_earlier(spark):
    m = marks(spark, [("employees", "2024-01-01 00:00:00"), ("claims", "x")])
    out = roster.marks_with(m, "employees", new_value(spark, "2023-01-01 00:00:00"))
    assert as_dict(out) == {"employees": "2023-01-01 00:00:00", "claims": "x"}


def test_monotonic_mark_never_moves_back(spark):
    m = marks(spark, [("employees", "2024-01-01 00:00:00")])
    out = roster.marks_with(m, "employees", new_value(spark, "2023-01-01 00:00:00"), monotonic=True)
    assert as_dict(out) == {"employees": "2024-01-01 00:00:00"}
    out = roster.marks_with(m, "employees", new_value(spark, "2025-01-01 00:00:00"), monotonic=True)
    assert as_dict(out) == {"employees": "2025-01-01 00:00:00"}


def test_no_new_value_leaves_marks_unchanged(spark):
    m = marks(spark, [("claims", "x")])
    assert as_dict(roster.marks_with(m, "employees", new_value(spark, None))) == {"claims": "x"}
    assert as_dict(roster.marks_with(m, "employees", new_value(spark, "2024-01-01 00:00:00"))) == {
        "claims": "x", "employees": "2024-01-01 00:00:00"}


def test_versions_keep_previous_state_readable(spark, tmp_dir):
    root = f"{tmp_dir}/t"
    assert state.read_latest(spark, root) is None
    state.write_version(spark, root, spark.createDataFrame([(1,)], "a int"))
    state.write_version(spark, root, spark.createDataFrame([(2,)], "a int"))
    assert [r["a"] for r in state.read_latest(spark, root).collect()] == [2]


def test_incremental_claims_rerun_loads_nothing_twice(spark, small_root, tmp_dir):
    first = claims.run_incremental_claims(spark, small_root, tmp_dir).count()
    again = claims.run_incremental_claims(spark, small_root, tmp_dir).count()
    assert first > 0 and again == 0


def test_incremental_filter_reaches_the_scan(spark, small_root, tmp_dir):
    claims.run_incremental_claims(spark, small_root, tmp_dir)
    marks = state.read_latest(spark, f"{tmp_dir}/load_marks")
    mark = claims.claims_mark(marks)
    raw = load(spark, small_root, "claims").filter(F.col("ingested_at") > F.to_timestamp_ntz(F.lit(mark)))
    plan = raw._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "GreaterThan(ingested_at" in plan


def test_stored_profiles_win_and_rerun_adds_nothing(spark, small_root, tmp_dir):
    frames = roster.roster_frames(spark, small_root)
    cache1 = roster.refreshed_cache(spark, small_root, frames.kept, tmp_dir)
    n1 = cache1.count()
    stored = {r["domain"]: (r["industry"], r["revenue"]) for r in load(spark, small_root, "enrichment_cache").collect()}
    for r in cache1.collect():
        if r["domain"] in stored:
            assert (r["industry"], r["revenue"]) == stored[r["domain"]]
    cache2 = roster.refreshed_cache(spark, small_root, frames.kept, tmp_dir)
    assert cache2.count() == n1


def test_resolver_is_retried_then_fails(spark):
    keys = spark.createDataFrame([("a.example",)], "domain string")
    calls = {"n": 0}

    def flaky(domain):
        calls["n"] += 1
        raise IOError("profile service unavailable")

    with pytest.raises(Exception):
        enrichment.resolve_with_retry(keys, flaky, first_wait=0.01).collect()


def test_resolver_success_after_failures(spark):
    keys = spark.createDataFrame([("a.example",), ("b.example",)], "domain string")
    seen = {}

    def sometimes(domain):
        seen[domain] = seen.get(domain, 0) + 1
        if seen[domain] < 3:
            raise IOError("try again")
        return {"industry": "Retail", "revenue": "1M", "headcount": 5}

    out = enrichment.resolve_with_retry(keys, sometimes, first_wait=0.01).collect()
    assert sorted(r["domain"] for r in out) == ["a.example", "b.example"]
    assert all(r["headcount"] == "5" for r in out)


def test_quantiles_within_rank_error(spark, small_root):
    out = {r["company_ein"]: r for r in claims.approx_claim_amount_quantiles(spark, small_root).collect()}
    rows = (claims._positive_amounts(claims.distinct_claims(spark, small_root))
            .select("company", "amount").collect())
    by = {}
    for r in rows:
        by.setdefault(r["company"], []).append(r["amount"])
    for company, amounts in by.items():
        amounts.sort()
        n = len(amounts)
        got = out[company]
        assert got["claims"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = got[col]
            lo = sum(1 for a in amounts if a < v)
            hi = sum(1 for a in amounts if a <= v)
            assert v in amounts
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n + 1


def test_approx_headcount_within_five_percent(spark, small_root):
    exact = {r["company_ein"]: r["n"] for r in load(spark, small_root, "employees").groupBy("company_ein")
             .agg(F.count_distinct("person_id").alias("n")).collect()}
    got = {r["company_ein"]: r["approx_people"] for r in roster.approx_company_headcount(spark, small_root).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v


def test_components_equal_union_find(spark):
    edges = [("a", "b"), ("b", "c"), ("d", "e"), ("f", "f"), ("c", "g"), ("h", "e")]
    out = {r["node"]: r["label"] for r in
           connected_components(spark.createDataFrame(edges, "src string, dst string")).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for node in parent:
        groups.setdefault(find(node), []).append(node)
    want = {n: min(members) for members in groups.values() for n in members}
    assert out == want


def test_volume_gate(spark):
    ok = spark.createDataFrame([(dt.date(2024, 1, 1), False), (dt.date(2024, 1, 2), False)],
                               "arrival_date date, alert boolean")
    claims.check_volume_gate(ok)
    bad = spark.createDataFrame([(dt.date(2024, 1, 1), False), (dt.date(2024, 1, 2), True)],
                                "arrival_date date, alert boolean")
    with pytest.raises(claims.VolumeAlert):
        claims.check_volume_gate(bad)


def test_an_alert_stops_the_load(spark, tmp_dir, small_root):
    import shutil
    from coverwise.sources.tables import CLAIMS
    day = lambda n, count: [(i, "1", None, None, None, dt.datetime(2025, 9, n)) for i in range(count)]  # made-up arrivals
    spark.createDataFrame(day(1, 120) + day(2, 300), CLAIMS).write.parquet(f"{tmp_dir}/claims.parquet")
    shutil.copy(f"{small_root}/load_marks.parquet", tmp_dir)
    with pytest.raises(claims.VolumeAlert):
        claims.run_incremental_claims(spark, tmp_dir, f"{tmp_dir}/state", [claims.check_arrival_volume])
    assert not os.path.exists(f"{tmp_dir}/state")
    assert claims.run_incremental_claims(spark, tmp_dir, f"{tmp_dir}/state").count() > 0


def test_anomalies_flag_a_burst(spark, tmp_dir):
    import decimal
    rows = []
    base = dt.date(2023, 1, 1)
    for i in range(120):
        rows.append((i, "1", base + dt.timedelta(days=i), decimal.Decimal("100.00"), "Medical",
                     dt.datetime(2023, 6, 1)))
    rows.append((999, "1", base + dt.timedelta(days=119), decimal.Decimal("50000.00"), "Medical",
                 dt.datetime(2023, 6, 1)))
    from coverwise.sources.tables import CLAIMS
    spark.createDataFrame(rows, CLAIMS).write.parquet(f"{tmp_dir}/claims.parquet")
    out = claims.claim_cost_anomalies(spark, tmp_dir).filter("is_anomaly").collect()
    assert [r["service_date"] for r in out] == [base + dt.timedelta(days=119)]


def test_more_claims_take_more_tasks(spark, tmp_dir, monkeypatch):
    day = F.expr("DATE '2023-01-01' + int(id % 300)")
    spark.range(20_000).select(F.col("id").alias("claim_id"), (F.col("id") % 997).cast("string").alias("company_ein"), day.alias("service_date"), F.lit(5).cast("decimal(18,2)").alias("amount"),
                               F.lit("Medical").alias("claim_type"), F.lit(dt.datetime(2024, 1, 1)).cast("timestamp_ntz").alias("ingested_at")).write.parquet(f"{tmp_dir}/claims.parquet")
    monkeypatch.setattr(cleaning, "ROWS_PER_TASK", 500)
    for job in (reports.distinct_claims, claims.claim_cost_anomalies):
        tasks = [r["count"] for r in job(spark, tmp_dir).groupBy(F.spark_partition_id()).count().collect()]
        assert max(tasks) < 1_000 and sum(tasks) == 20_000


def test_repeated_dimension_key_is_rejected(spark):
    dim = spark.createDataFrame([("a.example", "1"), ("a.example", "2")], "domain string, company_ein string")
    with pytest.raises(ValueError):
        enrichment.require_unique(dim, "domain", "company_lookup")
    enrichment.require_unique(dim.limit(1), "domain", "company_lookup")


def test_template_change_keeps_stored_profiles(spark, small_root, tmp_dir):
    import shutil
    from coverwise.sources.tables import ENRICHMENT_TEMPLATE, SCHEMAS, table_path
    state_root = f"{tmp_dir}/state"
    frames = roster.roster_frames(spark, small_root)
    first = {r["domain"]: r["industry"] for r in
             roster.refreshed_cache(spark, small_root, frames.kept, state_root).collect()}
    changed_root = f"{tmp_dir}/raw"
    os.makedirs(changed_root)
    for name in SCHEMAS:
        if name != "enrichment_template":
            shutil.copy(table_path(small_root, name), table_path(changed_root, name))
    # A made-up profile that differs from the stored template.
    spark.createDataFrame([("/p", ("Changed", "1M", "1"))], ENRICHMENT_TEMPLATE).write.parquet(
        table_path(changed_root, "enrichment_template"))
    kept = roster.roster_frames(spark, changed_root).kept
    second = {r["domain"]: r["industry"] for r in
              roster.refreshed_cache(spark, changed_root, kept, state_root).collect()}
    assert second == first
    assert "Changed" not in set(second.values())


def test_two_merges_equal_one(spark, small_root, tmp_dir):
    """Batches merged one after the other into one folder give what one merge of all rows gives."""
    from coverwise.plans import claims as claim_jobs
    from coverwise.plans import roster as roster_jobs

    for job, table, key in ((claim_jobs.run_upsert_claims, "claims", "claim_id"), (roster_jobs.run_upsert_employees, "employees", "line_no"),
                            (roster_jobs.run_employee_history, "employees", "line_no")):
        rows = spark.read.parquet(f"{small_root}/{table}.parquet")
        late = f"xxhash64({key}) % 3 = 0"
        name = f"{tmp_dir}/{job.__name__}"
        job(spark, rows.where(f"NOT ({late})"), f"{name}-parts")
        got, want = job(spark, rows.where(late), f"{name}-parts"), job(spark, rows, f"{name}-whole")
        assert got.count() == want.count() > 0, job.__name__
        assert got.exceptAll(want).count() == 0, job.__name__


def test_validated_and_quarantined_lines_are_all_lines(spark, small_root, tmp_dir):
    from coverwise.plans import claims as claim_jobs
    from coverwise.plans import reports as report_jobs

    staged = report_jobs.stage_claims(spark, small_root)
    passing, quarantined = claim_jobs.write_validated_claims(staged, tmp_dir)
    keys = ["claim_id", "ingested_at"]
    lines = spark.read.parquet(passing).select(*keys).unionByName(spark.read.parquet(quarantined).select(*keys).distinct())
    assert lines.count() == staged.count() and lines.exceptAll(staged.select(*keys)).count() == 0
