"""Coverage gaps, merged plan islands and cost spikes.

Each job reads the raw table with its declared schema and returns the report
rows; :func:`write_report` stores a report as ordered CSV.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverwise.operators import intervals, rolling
from coverwise.operators.cleaning import deal_out, distinct_rows
from coverwise.plans.common import load
from coverwise.session import work_dir
from coverwise.sources.sinks import nulls_last, write_csv, write_parquet

# DuckDB SQL stating the gap report over the raw plans table.
COVERAGE_GAPS_SQL = """
WITH o AS (
  SELECT *, LAG(end_date) OVER w AS p, LAG(carrier_name) OVER w AS pc
  FROM plans
  WINDOW w AS (PARTITION BY company_ein, plan_type
               ORDER BY start_date NULLS LAST, end_date NULLS LAST, carrier_name NULLS LAST)
)
SELECT company_ein, plan_type, COALESCE(company_ein, '') AS company_name,
       CAST(p + 1 AS DATE) AS gap_start, CAST(start_date - 1 AS DATE) AS gap_end,
       CAST((p + 1) - (start_date - 1) AS BIGINT) AS gap_length_days,
       pc AS previous_carrier, carrier_name AS next_carrier
FROM o WHERE p IS NOT NULL AND start_date IS NOT NULL AND start_date - p > 7
"""

COVERAGE_GAPS_REPORT_SQL = f"""
SELECT company_name, gap_start, gap_end, gap_length_days, previous_carrier, next_carrier
FROM ({COVERAGE_GAPS_SQL})
"""

# Stitched gaps: p is the greatest end so far, an open end covers the rest.
COVERAGE_GAPS_STITCHED_SQL = """
WITH o AS (
  SELECT *, MAX({{'open': end_date IS NULL, 'e': COALESCE(end_date, DATE '0001-01-01'),
                  'cnn': carrier_name IS NOT NULL, 'c': COALESCE(carrier_name, '')}}) OVER (
      PARTITION BY company_ein, plan_type
      ORDER BY start_date NULLS LAST, end_date NULLS LAST, carrier_name NULLS LAST
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM plans
), q AS (
  SELECT *, CASE WHEN NOT m.open THEN m.e END AS p, CASE WHEN m.cnn THEN m.c END AS pc FROM o
)
SELECT COALESCE(company_ein, '') AS company_name,
       CAST(p + 1 AS DATE) AS gap_start, CAST(start_date - 1 AS DATE) AS gap_end,
       CAST({length} AS BIGINT) AS gap_length_days,
       pc AS previous_carrier, carrier_name AS next_carrier
FROM q WHERE p IS NOT NULL AND start_date IS NOT NULL AND {emit}
"""

COVERAGE_GAPS_STITCHED_REPORT_SQL = COVERAGE_GAPS_STITCHED_SQL.format(
    length="(p + 1) - (start_date - 1)", emit="start_date - p > 7")
COVERAGE_GAPS_DOCUMENTED_SQL = COVERAGE_GAPS_STITCHED_SQL.format(
    length="start_date - p - 1", emit="start_date - p - 1 > 7")

MERGE_PLAN_INTERVALS_SQL = """
WITH d AS (
  SELECT DISTINCT company_ein, plan_type, start_date, end_date FROM plans
  WHERE start_date IS NOT NULL AND end_date IS NOT NULL
), f AS (
  SELECT *, CASE WHEN LAG(end_date) OVER w IS NULL OR start_date - LAG(end_date) OVER w > 1
                 THEN 1 ELSE 0 END AS n
  FROM d WINDOW w AS (PARTITION BY company_ein, plan_type ORDER BY start_date, end_date)
), g AS (
  SELECT *, SUM(n) OVER (PARTITION BY company_ein, plan_type ORDER BY start_date, end_date
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS island
  FROM f
)
SELECT company_ein, plan_type, MIN(start_date) AS start_date, MAX(end_date) AS end_date
FROM g GROUP BY company_ein, plan_type, island
"""

MERGE_PLAN_INTERVALS_STITCHED_SQL = """
WITH d AS (
  SELECT company_ein, plan_type, start_date, end_date FROM plans
  WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND end_date >= start_date
), f AS (
  SELECT *, MAX(end_date) OVER (PARTITION BY company_ein, plan_type ORDER BY start_date, end_date
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
  FROM d
), g AS (
  SELECT *, SUM(CASE WHEN reach IS NULL OR start_date - reach > 1 THEN 1 ELSE 0 END) OVER (
      PARTITION BY company_ein, plan_type ORDER BY start_date, end_date
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS island
  FROM f
)
SELECT company_ein, plan_type, MIN(start_date) AS start_date, MAX(end_date) AS end_date
FROM g GROUP BY company_ein, plan_type, island
"""

STAGE_PLANS_SQL = "SELECT DISTINCT * FROM plans"
STAGE_CLAIMS_SQL = "SELECT DISTINCT * FROM claims"

# Spike report over claims; {source} is the claims relation, {prev_lo}/{prev_hi}
# the baseline frame in days before the claim day.
_SPIKES_SQL = """
WITH d AS (
  SELECT company_ein, service_date, SUM(amount) AS amt FROM {source}
  WHERE service_date IS NOT NULL GROUP BY company_ein, service_date
), r AS (
  SELECT company_ein, service_date,
    SUM(amt) OVER (PARTITION BY company_ein ORDER BY service_date
                   RANGE BETWEEN INTERVAL {prev_lo} DAY PRECEDING AND INTERVAL {prev_hi} DAY PRECEDING) AS prev,
    SUM(amt) OVER (PARTITION BY company_ein ORDER BY service_date
                   RANGE BETWEEN INTERVAL 89 DAY PRECEDING AND CURRENT ROW) AS cur
  FROM d
), z AS (
  SELECT *, COALESCE(prev, 0) AS p0, COALESCE(cur, 0) AS c0 FROM r
)
SELECT company_ein AS company_name, CAST(service_date - 89 AS DATE) AS window_start,
       service_date AS window_end,
       CAST(p0 AS DECIMAL(28,2)) AS prev_90d_cost, CAST(c0 AS DECIMAL(28,2)) AS current_90d_cost,
       CASE WHEN {pp} IS NULL THEN NULL WHEN {pp} = 0 AND {cc} > 0 THEN 999.0 WHEN {pp} = 0 THEN 0.0
            ELSE CAST({cc} - {pp} AS DOUBLE) / CAST({pp} AS DOUBLE) * 100 END AS pct_change
FROM z WHERE (p0 = 0 AND c0 > 0) OR (p0 > 0 AND c0 > 3 * p0)
"""

COST_SPIKES_SQL = _SPIKES_SQL.format(source="claims", prev_lo=90, prev_hi=1, pp="prev", cc="cur")
COST_SPIKES_STAGED_SQL = _SPIKES_SQL.format(source="(SELECT DISTINCT * FROM claims)",
                                            prev_lo=90, prev_hi=1, pp="prev", cc="cur")
_KNOWN_SPIKES_SQL = """(SELECT * FROM claims WHERE {known} QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY ingested_at DESC) = 1)"""
_MARK = "(SELECT max(last_ts)::TIMESTAMP FROM load_marks WHERE source = 'claims')"


def _known_spikes(known: str) -> str:
    return _SPIKES_SQL.format(source=_KNOWN_SPIKES_SQL.format(known=known), prev_lo=90, prev_hi=1, pp="prev", cc="cur")


# Days on which the spike report as of the claims mark differs from today's.
RESTATED_COST_SPIKES_SQL = f"""
SELECT coalesce(o.company_name, n.company_name) AS company_name, coalesce(o.window_end, n.window_end) AS window_end,
       CASE WHEN o.window_end IS NULL THEN 'new' WHEN n.window_end IS NULL THEN 'withdrawn' ELSE 'changed' END AS change,
       o.prev_90d_cost AS old_prev_cost, o.current_90d_cost AS old_current_cost, n.prev_90d_cost AS new_prev_cost, n.current_90d_cost AS new_current_cost
FROM ({_known_spikes(f'ingested_at <= {_MARK}')}) o FULL JOIN ({_known_spikes('true')}) n
  ON o.company_name IS NOT DISTINCT FROM n.company_name AND o.window_end = n.window_end
WHERE coalesce(o.window_end, n.window_end) <= coalesce({_MARK}::DATE, DATE '9999-12-31')
  AND (o.prev_90d_cost, o.current_90d_cost) IS DISTINCT FROM (n.prev_90d_cost, n.current_90d_cost)
"""
COST_SPIKES_DISJOINT_SQL = _SPIKES_SQL.format(source="claims", prev_lo=179, prev_hi=90,
                                              pp="prev", cc="cur")
COST_SPIKES_COLD_START_SQL = _SPIKES_SQL.format(source="claims", prev_lo=90, prev_hi=1,
                                                pp="p0", cc="c0")

ROLLING_90D_SQL = """
WITH d AS (
  SELECT company_ein, service_date, SUM(amount) AS amt FROM claims
  WHERE service_date IS NOT NULL GROUP BY company_ein, service_date
)
SELECT company_ein, service_date,
  CAST(SUM(amt) OVER (PARTITION BY company_ein ORDER BY service_date
       RANGE BETWEEN INTERVAL 89 DAY PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS current_90d_cost,
  CAST(SUM(amt) OVER (PARTITION BY company_ein ORDER BY service_date
       RANGE BETWEEN INTERVAL 90 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING) AS DECIMAL(28,2)) AS prev_90d_cost
FROM d
"""


def write_report(df: DataFrame, path: str, *order: str, observation=None) -> None:
    """Store a report as CSV with a header, sorted by ``order`` with nulls last."""
    write_csv(df, path, nulls_last(*order), observation=observation)


def coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Breaks of more than seven days between consecutive plans of one company
    and plan type, measured from the previous plan's end, with the carriers
    on both sides.  ``gap_length_days`` is ``gap_start - gap_end``."""
    return intervals.coverage_gaps(load(spark, root, "plans"))


def coverage_gaps_by_plan_type(spark: SparkSession, root: str) -> DataFrame:
    """The gap report with the group's raw ``company_ein`` and ``plan_type``."""
    return intervals.coverage_gaps(load(spark, root, "plans"), keep_group=True)


def coverage_gaps_stitched(spark: SparkSession, root: str) -> DataFrame:
    """Gaps measured from the latest coverage end so far; nested plans open no gap."""
    return intervals.coverage_gaps(load(spark, root, "plans"), boundary="running_max")


def coverage_gaps_documented(spark: SparkSession, root: str) -> DataFrame:
    """Stitched gaps of more than seven uncovered days, reported as a positive length."""
    return intervals.coverage_gaps(load(spark, root, "plans"), boundary="running_max",
                                   length="documented")


def merge_plan_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Islands of overlapping or touching plans, judged against the row just before."""
    plans = load(spark, root, "plans")
    d = (plans.filter(F.col("start_date").isNotNull() & F.col("end_date").isNotNull())
         .select("company_ein", "plan_type", "start_date", "end_date").distinct())
    return intervals.merge_intervals(d, boundary="previous")


def merge_plan_intervals_stitched(spark: SparkSession, root: str) -> DataFrame:
    """Maximal covered runs per company and plan type; nested plans never split one."""
    plans = load(spark, root, "plans")
    d = (plans.filter(F.col("start_date").isNotNull() & F.col("end_date").isNotNull()
                      & (F.col("end_date") >= F.col("start_date")))
         .select("company_ein", "plan_type", "start_date", "end_date"))
    return intervals.merge_intervals(d, boundary="running_max")


def distinct_plans(spark: SparkSession, root: str) -> DataFrame:
    """Distinct plan rows, values as stored."""
    return distinct_rows(load(spark, root, "plans"))


def distinct_claims(spark: SparkSession, root: str) -> DataFrame:
    """Distinct claim rows: exact re-deliveries removed, corrections kept.

    Few rows are copies, so rows meet by claim before they are compared: doing it in
    each part of the input first would hold that part in memory and remove little.
    """
    claims = load(spark, root, "claims")
    return distinct_rows(deal_out(claims, claims.count(), "claim_id"))


def stage_plans(spark: SparkSession, root: str) -> DataFrame:
    """Write the distinct plan rows as Parquet and return what was written."""
    return stored_once(distinct_plans(spark, root), "stage_plans")


def stage_claims(spark: SparkSession, root: str) -> DataFrame:
    """Write the distinct claim rows as Parquet and return what was written."""
    return stored_once(distinct_claims(spark, root), "stage_claims")


def stored_once(rows: DataFrame, job: str) -> DataFrame:
    """``rows`` written as Parquet and read back, for jobs that use them several times."""
    path = f"{work_dir(rows.sparkSession, job)}/rows"
    write_parquet(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def cost_spikes(spark: SparkSession, root: str) -> DataFrame:
    """Claim days whose rolling 90-day cost starts from nothing or more than
    triples against the preceding 90 days."""
    return rolling.cost_spikes(load(spark, root, "claims"))


def cost_spikes_staged(spark: SparkSession, root: str) -> DataFrame:
    """The spike report over staged claims, so re-deliveries count once."""
    return rolling.cost_spikes(distinct_claims(spark, root))


def cost_spikes_disjoint_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Spikes against the 90 days before the current window (no shared days)."""
    return rolling.cost_spikes(load(spark, root, "claims"), baseline="disjoint")


def cost_spikes_cold_start_marker(spark: SparkSession, root: str) -> DataFrame:
    """Spikes where days with no prior claims show the 999 marker."""
    return rolling.cost_spikes(load(spark, root, "claims"), cold_start_pct=999.0)


def daily_claim_cost(spark: SparkSession, root: str) -> DataFrame:
    """Claim rows and exact cost per company and service day."""
    return rolling.daily_totals(load(spark, root, "claims"))


ROLLING_COLUMNS = ["company_ein", "service_date", "current_90d_cost", "prev_90d_cost"]


def rolling_90d_table(claims: DataFrame) -> DataFrame:
    """Current and preceding 90-day cost per company and claim day, unfiltered."""
    return rolling.rolling_costs(claims).select(*ROLLING_COLUMNS)


def rolling_90d_claim_cost(spark: SparkSession, root: str) -> DataFrame:
    """Write the rolling cost table partitioned by service month and return it."""
    path = f"{work_dir(spark, 'rolling_90d_claim_cost')}/rolling_90d"
    table = rolling_90d_table(load(spark, root, "claims"))
    write_parquet(table.withColumn("service_month", F.trunc("service_date", "month")), path,
                  partition_by=["service_month"])
    schema = ("company_ein string, service_date date, current_90d_cost decimal(28,2), "
              "prev_90d_cost decimal(28,2), service_month date")
    return spark.read.schema(schema).parquet(path).select(*ROLLING_COLUMNS)


# ---------------------------------------------------------- CSV exports

def read_export(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A raw CSV export bound by header names to the table's declared schema.

    Casts are strict: a date or number that does not parse fails the query,
    so a report is never built from half-read input.
    """
    from coverwise.sources.tables import SCHEMAS, read_csv_typed

    return read_csv_typed(spark, path, SCHEMAS[name], strict=True).select(
        *[f.name for f in SCHEMAS[name].fields])


def coverage_gaps_from_csv(spark: SparkSession, plans_csv: str) -> DataFrame:
    """The gap report over a plans CSV export."""
    return intervals.coverage_gaps(read_export(spark, plans_csv, "plans"))


def cost_spikes_from_csv(spark: SparkSession, claims_csv: str) -> DataFrame:
    """The spike report over a claims CSV export."""
    return rolling.cost_spikes(read_export(spark, claims_csv, "claims"))
