"""Plan-interval jobs: plan checks, carrier names, overlaps, switches and
coverage tests of claims and hires."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coverwise.functions.text import PLAN_TYPES, carrier_norm, in_vocabulary, normalized_type, strip
from coverwise.operators import intervals
from coverwise.operators.validation import split_by_rules
from coverwise.plans.common import load
from coverwise.plans.reports import distinct_claims, distinct_plans, stage_plans
from coverwise.session import work_dir
from coverwise.sources.sinks import write_parquet

# Calendar of the four claim years used by the coverage summary.
CLAIM_YEARS_FIRST_DAY = "2021-01-01"
CLAIM_YEARS_LAST_DAY = "2024-12-31"

# Claim types served under a medical plan; other types need a plan of their own name.
MEDICAL_CLAIM_TYPES = ("pharmacy", "behavioral")


def plan_rules() -> dict:
    s, e = F.col("start_date"), F.col("end_date")
    return {
        "missing_company": F.col("company_ein").isNull() | (strip("company_ein") == ""),
        "missing_start": s.isNull(),
        "end_before_start": s.isNotNull() & e.isNotNull() & (e < s),
        "unknown_plan_type": ~in_vocabulary("plan_type", PLAN_TYPES),
        "missing_carrier": F.col("carrier_name").isNull() | (strip("carrier_name") == ""),
    }


def validate_plan_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Write the staged plans that pass and those in quarantine; one row per
    quarantined plan and broken rule, with the plan as stored."""
    _, quarantine = write_validated_plans(stage_plans(spark, root), work_dir(spark, "validate_plan_intervals"))
    return spark.read.parquet(quarantine)


def write_validated_plans(staged: DataFrame, out_dir: str) -> tuple[str, str]:
    """Write passing plans and quarantined (plan, rule) rows; return both paths."""
    passing, quarantined = split_by_rules(staged, plan_rules())
    write_parquet(passing, f"{out_dir}/validated_plans")
    write_parquet(quarantined, f"{out_dir}/plans_quarantine")
    return f"{out_dir}/validated_plans", f"{out_dir}/plans_quarantine"


def normalize_carrier_names(spark: SparkSession, root: str) -> DataFrame:
    """Canonical spelling and plan count for every raw carrier name."""
    plans = load(spark, root, "plans").filter(F.col("carrier_name").isNotNull())
    return (plans.groupBy("carrier_name").agg(F.count(F.lit(1)).alias("plans"))
            .select("carrier_name", carrier_norm("carrier_name").alias("carrier_norm"), "plans"))


def plan_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Overlapping plans of one company and plan type held with different carriers."""
    staged = distinct_plans(spark, root).filter(
        F.col("company_ein").isNotNull() & F.col("start_date").isNotNull()
        & F.col("end_date").isNotNull() & (F.col("end_date") >= F.col("start_date")))
    return intervals.overlapping_pairs(staged, carrier_norm("carrier_name"))


def carrier_switches(spark: SparkSession, root: str) -> DataFrame:
    """How often a plan type moves from one carrier to the next, and for how many companies."""
    staged = distinct_plans(spark, root).filter(
        F.col("company_ein").isNotNull() & F.col("start_date").isNotNull())
    pairs = intervals.consecutive_changes(staged, carrier_norm("carrier_name"))
    return pairs.groupBy("from_carrier", "to_carrier").agg(
        F.count(F.lit(1)).alias("switches"), F.count_distinct("company_ein").alias("companies"))


def covered_days_by_plan_type(spark: SparkSession, root: str) -> DataFrame:
    """Covered and uncovered days per company and plan type over 2021-2024."""
    plans = load(spark, root, "plans").filter(
        F.col("company_ein").isNotNull() & F.col("start_date").isNotNull())
    return intervals.covered_days(plans, CLAIM_YEARS_FIRST_DAY, CLAIM_YEARS_LAST_DAY)


def _plan_type_key(c: str = "plan_type"):
    return F.lower(strip(c))


def _coverable_claims(spark: SparkSession, root: str) -> DataFrame:
    """Staged claim lines with an employer, a service day and a type."""
    return distinct_claims(spark, root).filter(
        F.col("company_ein").isNotNull() & F.col("service_date").isNotNull()
        & F.col("claim_type").isNotNull())


def _needed_plan_type() -> Column:
    """The plan type, in lower case, that pays for a claim line."""
    ctype = F.lower(strip("claim_type"))
    return F.when(ctype.isin(list(MEDICAL_CLAIM_TYPES)), F.lit("medical")).otherwise(ctype)


def claims_without_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Staged claim lines served on a day their company held no matching plan."""
    claims, needed = _coverable_claims(spark, root), _needed_plan_type()
    plans = load(spark, root, "plans").filter(F.col("company_ein").isNotNull())
    out = intervals.uncovered(claims, [strip("company_ein"), needed], F.col("service_date"),
                              plans, [strip("company_ein"), _plan_type_key()])
    return out.select("claim_id", "ingested_at", "company_ein", "service_date", "claim_type")


def claims_by_plan_carrier(spark: SparkSession, root: str) -> DataFrame:
    """Claims and cost per employer and the carrier whose plan covered the service day.

    Claims are added up per employer, plan type and day before they meet the
    plans, so the join does not grow with an employer's claims.
    """
    days = (_coverable_claims(spark, root)
            .groupBy(strip("company_ein").alias("ein"), _needed_plan_type().alias("type"), F.col("service_date").alias("day"))
            .agg(F.count("*").alias("claims"), F.sum("amount").alias("amount")))
    plans = load(spark, root, "plans").select(
        strip("company_ein").alias("ein"), _plan_type_key().alias("type"), "start_date", "end_date",
        carrier_norm("carrier_name").alias("carrier"))
    covered = intervals.latest_cover(days, plans, ["ein", "type"])
    return covered.groupBy(F.col("ein").alias("company_ein"), "carrier").agg(
        F.sum("claims").alias("claims"), F.sum("amount").cast("decimal(28,2)").alias("total_amount"))


def coverage_ending_soon(spark: SparkSession, root: str, as_of: str = "2024-12-31", days: int = 90) -> DataFrame:
    """Employers whose coverage of a plan type ends within ``days`` days after ``as_of``.

    Breaks of up to seven days do not end a run of coverage.  ``next_start`` tells
    when coverage resumes, null if no plan follows.
    """
    today, ein = F.to_date(F.lit(as_of)), strip("company_ein")
    plans = (load(spark, root, "plans").where((ein != "") & F.col("start_date").isNotNull())
             .select(ein.alias("company_ein"), normalized_type("plan_type").alias("plan_type"), "start_date",
                     F.coalesce("end_date", F.to_date(F.lit(intervals.OPEN_END))).alias("end_date"),
                     carrier_norm("carrier_name").alias("carrier"))
             .where("start_date <= end_date"))
    group = ["company_ein", "plan_type"]
    runs = intervals.merge_intervals(plans.drop("carrier"), group, boundary="running_max", max_step=7)
    begun = F.col("start_date") <= today
    ending = (runs.groupBy(*group).agg(F.max(F.when(begun, F.col("end_date"))).alias("last_day"),
                                       F.min(F.when(~begun, F.col("start_date"))).alias("next_start"))
              .where(F.col("last_day").between(today, F.date_add(today, days))))
    carriers = plans.groupBy(*group, F.col("end_date").alias("last_day")).agg(F.min("carrier").alias("carrier"))
    return ending.join(carriers, [*group, "last_day"]).select(*group, "last_day", "carrier", "next_start")


def hires_without_medical(spark: SparkSession, root: str) -> DataFrame:
    """Clean roster rows whose employer had no medical plan on their start date."""
    from coverwise.plans.roster import employed_people

    hires = employed_people(spark, root).filter(
        F.col("start_date").isNotNull() & (F.coalesce(strip("company_ein"), F.lit("")) != ""))
    plans = load(spark, root, "plans").filter(
        (_plan_type_key() == "medical") & F.col("company_ein").isNotNull())
    out = intervals.uncovered(hires, [strip("company_ein")], F.col("start_date"),
                              plans, [strip("company_ein")])
    return out.select("line_no", "employee_id", "company_ein", "start_date")


def carrier_coverage_days(spark: SparkSession, root: str) -> DataFrame:
    """Days of 2021-2024 each carrier covered per company and plan type.

    Carrier spellings are normalised first, so variants of one carrier share
    their days; a day covered by two plans of the same carrier counts once.
    Shows how coverage moves between carriers across the claim years.
    """
    plans = (load(spark, root, "plans")
             .filter(F.col("company_ein").isNotNull() & F.col("start_date").isNotNull()
                     & F.col("carrier_name").isNotNull())
             .withColumn("carrier", carrier_norm("carrier_name")))
    out = intervals.covered_days(plans, CLAIM_YEARS_FIRST_DAY, CLAIM_YEARS_LAST_DAY,
                                 group_cols=("company_ein", "plan_type", "carrier"))
    return out.select("company_ein", "plan_type", "carrier", "covered_days")
