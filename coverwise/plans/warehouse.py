"""The warehouse: staging, intermediate and reporting models, each a stored table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coverwise.functions.text import carrier_norm
from coverwise.operators import intervals
from coverwise.operators.reconcile import distinct_counts
from coverwise.operators.validation import split_by_rules
from coverwise.plans import claims_sql, coverage_sql, roster_sql
from coverwise.plans.claims import amount_outliers, claim_rules
from coverwise.plans.coverage import plan_rules
from coverwise.plans.reports import distinct_plans, rolling_90d_table, stage_claims
from coverwise.plans.roster import clean_roster, enriched_companies
from coverwise.session import work_dir
from coverwise.sources import state


# Rows and employers of each model.
BUILD_WAREHOUSE_SQL = f"""
WITH e AS ({roster_sql.CLEAN_EMPLOYEES_SQL}),
p AS (
  SELECT DISTINCT * FROM plans ANTI JOIN (SELECT * EXCLUDE rule FROM ({coverage_sql.VALIDATE_PLAN_INTERVALS_SQL})) bad
  ON plans IS NOT DISTINCT FROM bad
), c AS (SELECT DISTINCT * FROM claims ANTI JOIN ({claims_sql.VALIDATE_CLAIMS_SQL}) USING (claim_id, ingested_at)),
stg_plans AS (SELECT DISTINCT company_ein, plan_type, start_date, end_date, lower(regexp_replace(trim(carrier_name), '\\s+', ' ', 'g')) FROM p),
reach AS (
  SELECT *, max(coalesce(end_date, DATE '9999-12-31')) OVER (
    PARTITION BY company_ein, plan_type ORDER BY start_date, end_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS r FROM p)
SELECT 'stg_employees' AS model, count(*) AS rows, count(DISTINCT company_ein) AS companies FROM e
UNION ALL SELECT 'stg_plans', count(*), count(DISTINCT company_ein) FROM stg_plans
UNION ALL SELECT 'stg_claims', count(*), count(DISTINCT company_ein) FROM c
UNION ALL SELECT 'int_company_enriched', count(*), count(DISTINCT company_ein) FROM ({roster_sql.COMPANY_ENRICHED_SQL})
UNION ALL SELECT 'fct_employee_roster', count(DISTINCT company_ein), count(DISTINCT company_ein) FROM e
UNION ALL SELECT 'fct_claims_rolling_90d', count(DISTINCT (company_ein, service_date)), count(DISTINCT company_ein) FROM c
UNION ALL SELECT 'mart_plan_coverage_gaps', sum(CASE WHEN r IS NULL THEN 1 WHEN start_date - r > 1 THEN 2 ELSE 0 END), count(DISTINCT company_ein)
FROM reach
"""


def staged_valid_plans(spark: SparkSession, root: str) -> DataFrame:
    """Staged plans that break no rule, with carriers in their canonical spelling."""
    passing, _ = split_by_rules(distinct_plans(spark, root), plan_rules())
    return passing.withColumn("carrier_name", carrier_norm("carrier_name")).distinct()


def staged_valid_claims(spark: SparkSession, root: str) -> DataFrame:
    """Staged claim lines that break no rule; ``is_outlier`` marks unusually large amounts."""
    staged = stage_claims(spark, root)
    passing, _ = split_by_rules(staged, claim_rules())
    outliers = amount_outliers(staged).select("claim_id", "ingested_at", F.lit(True).alias("is_outlier"))
    return passing.join(outliers, ["claim_id", "ingested_at"], "left").fillna(False, "is_outlier")


def coverage_periods(plans: DataFrame) -> DataFrame:
    """Covered runs of days per employer and plan type, and the uncovered stretches between them.

    A run that never ends has no ``last_day``.
    """
    group, open_end = ["company_ein", "plan_type"], F.to_date(F.lit(intervals.OPEN_END))
    runs = intervals.merge_intervals(
        plans.select(*group, "start_date", F.coalesce("end_date", open_end).alias("end_date")), boundary="running_max")
    # Runs of one group are at least a day apart, so the calendar bounds their number.
    following = runs.withColumn("next", F.lead("start_date").over(Window.partitionBy(*group).orderBy("start_date")))
    covered = F.struct(F.lit(True).alias("covered"), F.col("start_date").alias("first_day"),
                       F.when(F.col("end_date") < open_end, F.col("end_date")).alias("last_day"))
    gap = F.when(F.col("next").isNotNull(), F.struct(
        F.lit(False).alias("covered"), F.date_add("end_date", 1).alias("first_day"), F.date_sub("next", 1).alias("last_day")))
    return following.select(*group, F.inline(F.array_compact(F.array(covered, gap))))


def build_models(spark: SparkSession, root: str, store: str) -> dict[str, DataFrame]:
    """Write all models as new versions below ``store``; return the stored tables by name.

    A model is built from stored ones only.  When one fails, the run ends there,
    and readers of the store keep the last complete version of each table.
    """
    models: dict[str, DataFrame] = {}

    def build(name: str, rows: DataFrame) -> None:
        models[name] = spark.read.schema(rows.schema).parquet(state.write_version(spark, f"{store}/{name}", rows))

    build("stg_employees", clean_roster(spark, root))
    build("stg_plans", staged_valid_plans(spark, root))
    build("stg_claims", staged_valid_claims(spark, root))
    build("int_company_enriched", enriched_companies(spark, root, models["stg_employees"]))
    employed = models["stg_employees"].where("company_ein IS NOT NULL")
    build("fct_employee_roster", distinct_counts(employed, "company_ein", "employee_id", "employees"))
    build("fct_claims_rolling_90d", rolling_90d_table(models["stg_claims"]))
    build("mart_plan_coverage_gaps", coverage_periods(models["stg_plans"]))
    return models


def build_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Build all models and report the rows and employers of each."""
    models = build_models(spark, root, work_dir(spark, "warehouse"))
    return reduce(DataFrame.unionByName, (
        table.agg(F.count("*").alias("rows"), F.count_distinct("company_ein").alias("companies")).select(F.lit(name).alias("model"), "*")
        for name, table in models.items()))
