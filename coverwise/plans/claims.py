"""Claims jobs: staging checks, profiles, trends, loads and stored tables."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coverwise.functions.text import CLAIM_TYPES, in_vocabulary, normalized_type, strip
from coverwise.operators import rolling, versions
from coverwise.operators.cleaning import deal_out
from coverwise.operators.validation import split_by_rules
from coverwise.plans.common import load
from coverwise.plans.reports import distinct_claims, stage_claims, stored_once
from coverwise.session import work_dir
from coverwise.sources import state
from coverwise.sources.sinks import write_parquet
from coverwise.sources.stored import StoredTable, bucketed_table
from coverwise.sources.tables import CLAIMS, LOAD_MARKS

MONEY = rolling.MONEY
DAILY_COST = T.StructType([CLAIMS["company_ein"], CLAIMS["service_date"], T.StructField("claims", T.LongType()),
                           T.StructField("total_amount", T.DecimalType(28, 2))])
CLAIM_COLUMNS = [f.name for f in CLAIMS.fields]

# Upper edges of the claim amount bins used for drift; the last bin is open.
AMOUNT_BIN_EDGES = [50, 100, 250, 500, 1000, 2500, 5000, 10000]

# Default as-of time of the freshness check.
FRESHNESS_AS_OF = "2025-06-30 00:00:00"


def _company(c: str = "company_ein"):
    """Stripped EIN; callers drop the empty ones."""
    return strip(c)


# ------------------------------------------------------------- validation

def claim_rules() -> dict:
    d = F.col("service_date")
    return {
        "missing_company": F.col("company_ein").isNull() | (strip("company_ein") == ""),
        "missing_date": d.isNull(),
        "date_out_of_range": (d < F.to_date(F.lit("2000-01-01"))) | (d > F.to_date("ingested_at")),
        "missing_amount": F.col("amount").isNull(),
        "unknown_type": ~in_vocabulary("claim_type", CLAIM_TYPES),
    }


def validate_claims(spark: SparkSession, root: str) -> DataFrame:
    """Write the staged claim lines that pass and those in quarantine; one row per
    quarantined line and broken rule."""
    _, quarantine = write_validated_claims(stage_claims(spark, root), work_dir(spark, "validate_claims"))
    return spark.read.parquet(quarantine).select("claim_id", "ingested_at", "rule")


def write_validated_claims(staged: DataFrame, out_dir: str) -> tuple[str, str]:
    """Write passing lines and quarantined (line, rule) rows; return both paths."""
    passing, quarantined = split_by_rules(staged, claim_rules())
    write_parquet(passing, f"{out_dir}/validated_claims")
    write_parquet(quarantined, f"{out_dir}/claims_quarantine")
    return f"{out_dir}/validated_claims", f"{out_dir}/claims_quarantine"


# --------------------------------------------------------------- profiles

def _positive_amounts(staged: DataFrame) -> DataFrame:
    return (staged.withColumn("company", _company())
            .filter((F.col("company") != "") & (F.col("amount") > 0)))


def claim_amount_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Staged lines whose amount is far above their company's usual one."""
    return amount_outliers(distinct_claims(spark, root))


def amount_outliers(staged: DataFrame, min_rows: int = 30, sigmas: float = 3.0) -> DataFrame:
    """Lines above their company's mean + 3 population standard deviations.

    A company whose amounts are all equal has no outliers.
    """
    rows = _positive_amounts(staged)
    stats = (rows.groupBy("company")
             .agg(F.count(F.lit(1)).alias("n"),
                  F.avg(F.col("amount").cast("double")).alias("company_mean"),
                  F.stddev_pop(F.col("amount").cast("double")).alias("company_sd"),
                  (F.min("amount") < F.max("amount")).alias("varies"))
             .filter((F.col("n") >= min_rows) & F.col("varies")).drop("n", "varies"))
    joined = rows.join(stats, "company")
    return (joined.filter(F.col("amount").cast("double")
                          > F.col("company_mean") + sigmas * F.col("company_sd"))
            .select("claim_id", "ingested_at", F.col("company").alias("company_ein"), "amount",
                    "company_mean", "company_sd"))


def company_claim_summary(spark: SparkSession, root: str) -> DataFrame:
    """Volume, cost, date range, active days and reversals per company."""
    staged = distinct_claims(spark, root).withColumn("company", _company()).filter(
        F.col("company") != "")
    return staged.groupBy(F.col("company").alias("company_ein")).agg(
        F.count(F.lit(1)).alias("claims"),
        F.sum("amount").cast(MONEY).alias("total_amount"),
        F.min("service_date").alias("first_service_date"),
        F.max("service_date").alias("last_service_date"),
        F.count_distinct("service_date").alias("service_days"),
        F.count(F.when(F.col("amount") < 0, 1)).alias("reversals"))


def approx_claim_amount_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile amount per company from mergeable
    quantile sketches (rank error about 1 / ``accuracy`` of the rows)."""
    rows = _positive_amounts(distinct_claims(spark, root))
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    out = rows.groupBy(F.col("company").alias("company_ein")).agg(
        F.count(F.lit(1)).alias("claims"), q.alias("q"))
    return out.select("company_ein", "claims",
                      *[F.col("q")[i].cast("decimal(18,2)").alias(n)
                        for i, n in enumerate(["p50", "p90", "p99"])])


def approx_top_claim_companies(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` companies sending the most claim lines.

    Counts come from one scan with map-side partial aggregation, which is
    exact and as cheap as a sketch here; the top-k is taken per partition
    before the final merge.
    """
    counts = (load(spark, root, "claims").filter(F.col("company_ein").isNotNull())
              .groupBy("company_ein").agg(F.count(F.lit(1)).alias("approx_claims")))
    return counts.orderBy(F.col("approx_claims").desc(), F.col("company_ein")).limit(k)


def duplicate_claims_report(spark: SparkSession, root: str) -> DataFrame:
    """Claim ids delivered more than once, and whether the copies agree."""
    claims = load(spark, root, "claims")
    versions_ = claims.groupBy(*CLAIM_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    per_id = versions_.groupBy("claim_id").agg(
        F.sum("copies").alias("deliveries"),
        F.count(F.lit(1)).alias("versions"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
        F.count_distinct("amount").alias("__amounts"),
        F.max(F.col("amount").isNull().cast("int")).alias("__null_amount"))
    return (per_id.filter(F.col("deliveries") > 1)
            .select("claim_id", F.col("deliveries").cast("long"), "versions",
                    "first_ingested_at", "last_ingested_at",
                    ((F.col("__amounts") + F.col("__null_amount")) > 1).alias("amounts_differ")))


def late_claims(spark: SparkSession, root: str, max_days: int = 30) -> DataFrame:
    """Staged lines that arrived more than ``max_days`` after service."""
    staged = distinct_claims(spark, root).filter(F.col("service_date").isNotNull())
    lag = F.datediff(F.to_date("ingested_at"), F.col("service_date")).cast("long")
    return (staged.withColumn("lag_days", lag).filter(F.col("lag_days") > max_days)
            .select("claim_id", "ingested_at", "company_ein", "service_date", "lag_days"))


# ----------------------------------------------------------------- trends

def monthly_claims_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Rows and cost per company, service month and normalised claim type."""
    staged = distinct_claims(spark, root).filter(F.col("service_date").isNotNull())
    return (staged.groupBy("company_ein", F.trunc("service_date", "month").alias("month"),
                           normalized_type("claim_type").alias("claim_type"))
            .agg(F.count(F.lit(1)).alias("claims"),
                 F.sum("amount").cast(MONEY).alias("total_amount")))


def top_cost_companies(spark: SparkSession, root: str, k: int = 10, buckets: int = 64) -> DataFrame:
    """Top ``k`` companies by cost in each service year.

    Ranking runs in two rounds: first inside hash buckets of companies, then
    over the at most ``k * buckets`` survivors per year, so no task sorts all
    companies of a year.
    """
    staged = distinct_claims(spark, root).filter(
        F.col("service_date").isNotNull() & F.col("company_ein").isNotNull())
    totals = (staged.groupBy(F.year("service_date").alias("year"), "company_ein")
              .agg(F.sum("amount").cast(MONEY).alias("total_amount"))
              .filter(F.col("total_amount").isNotNull()))
    order = [F.col("total_amount").desc(), F.col("company_ein").asc()]
    local = Window.partitionBy("year", F.pmod(F.xxhash64("company_ein"), F.lit(buckets))).orderBy(*order)
    survivors = totals.withColumn("__r", F.row_number().over(local)).filter(F.col("__r") <= k)
    final = Window.partitionBy("year").orderBy(*order)
    ranked = survivors.withColumn("rank", F.row_number().over(final)).filter(F.col("rank") <= k)
    return ranked.select(F.col("year").cast("int"), F.col("rank").cast("int"), "company_ein",
                         "total_amount")


def expected_claim_cost(spark: SparkSession, root: str, first_month: str = "2021-01", last_month: str = "2024-12") -> DataFrame:
    """What each service month will finally cost, from how earlier months grew after they ended.

    ``known_amount`` counts the latest version of each claim that arrived by the
    end of ``last_month``.  ``growth`` multiplies the average growth of earlier
    months over each later month of waiting; ``expected_amount`` is their product.
    """
    def number(day: Column) -> Column:
        return (F.year(day) - int(first_month[:4])) * 12 + F.month(day) - int(first_month[5:])

    first = F.to_date(F.lit(f"{first_month}-01"))
    last = (int(last_month[:4]) - int(first_month[:4])) * 12 + int(last_month[5:]) - int(first_month[5:])
    # The last version of a claim in each month it arrived; it counts until the claim's next one.
    versions_ = (load(spark, root, "claims").groupBy("claim_id", number(F.col("ingested_at")).alias("arrived"))
                 .agg(F.max_by("service_date", "ingested_at").alias("service_date"), F.max_by("amount", "ingested_at").alias("amount"))
                 .where(F.col("arrived") <= last)
                 .withColumn("replaced", F.lead("arrived").over(Window.partitionBy("claim_id").orderBy("arrived"))))
    changes = (versions_.withColumn("month", number(F.col("service_date"))).where(F.col("month").between(0, last))
               .select("month", F.inline(F.array(F.struct(F.col("arrived").alias("at"), "amount"),
                                                 F.struct(F.col("replaced").alias("at"), (-F.col("amount")).alias("amount")))))
               .where("at IS NOT NULL").groupBy("month", F.greatest(F.col("at") - F.col("month"), F.lit(0)).alias("age"))
               .agg(F.sum("amount").alias("change")))
    # From here on there is one row per service month and month of waiting.
    ages = spark.range(last + 1).select(F.col("id").cast("int").alias("month")).withColumn(
        "age", F.explode(F.sequence(F.lit(0), last - F.col("month"))))
    waiting = Window.partitionBy("month").orderBy("age")
    known = ages.join(changes, ["month", "age"], "left").select(
        "month", "age", F.coalesce(F.sum("change").over(waiting), F.lit(0)).cast(MONEY).alias("known"))
    steps = known.withColumn("later", F.lead("known").over(waiting))
    before, after = F.sum(F.when(F.col("later").isNotNull(), F.col("known"))), F.sum("later")
    factors = steps.groupBy("age").agg(
        F.when(before > 0, after.cast("double") / before.cast("double")).otherwise(1.0).alias("factor"))
    growth = factors.where(F.col("age") < last).select("age", F.product("factor").over(
        Window.orderBy(F.desc("age"))).alias("growth"))
    now = known.where(F.col("age") == last - F.col("month")).join(growth, "age", "left")
    known_amount, grown = F.col("known"), F.coalesce("growth", F.lit(1.0))
    return now.select(F.add_months(first, F.col("month")).alias("service_month"), known_amount.alias("known_amount"),
                      grown.alias("growth"), (known_amount.cast("double") * grown).alias("expected_amount"))


def claim_cost_anomalies(spark: SparkSession, root: str, history_days: int = 180,
                         min_days: int = 20, z_threshold: float = 4.0) -> DataFrame:
    """Unusual company cost days against a baseline learned from each company's
    own history.

    For every company and claim day the baseline is the mean and standard
    deviation of the company's daily cost over the previous ``history_days``
    days, or since its first claim day if that is less (days without claims
    count as zero cost).  A deviation counts as 1% of the mean at least, so a
    steady history still shows a jump.  A day is anomalous when
    it has at least ``min_days`` of earlier claim days in the window and its
    cost lies more than ``z_threshold`` standard deviations above the mean.
    Works on the staged claims, pre-aggregated per company and day.
    """
    daily = rolling.daily_totals(distinct_claims(spark, root)).filter(
        F.col("total_amount").isNotNull())
    daily = deal_out(daily, load(spark, root, "claims").count(), "company_ein")
    w = (Window.partitionBy("company_ein").orderBy(F.unix_date("service_date"))
         .rangeBetween(-history_days, -1))
    x = F.col("total_amount").cast("double")
    stats = (daily.withColumn("__n", F.count(F.lit(1)).over(w))
             .withColumn("__s", F.sum(x).over(w))
             .withColumn("__ss", F.sum(x * x).over(w))
             .withColumn("__first", F.min(F.unix_date("service_date")).over(w)))
    days = F.least(F.lit(history_days), F.unix_date("service_date") - F.col("__first"))
    mean = F.coalesce(F.col("__s") / days, F.lit(0.0))
    var = F.coalesce(F.col("__ss") / days, F.lit(0.0)) - mean * mean
    sd = F.sqrt(F.greatest(var, F.lit(0.0)))
    out = stats.select(
        "company_ein", "service_date", F.col("total_amount").alias("daily_cost"),
        F.col("__n").alias("history_days_with_claims"),
        mean.alias("baseline_mean"), sd.alias("baseline_sd"))
    scale = F.greatest("baseline_sd", F.abs("baseline_mean") / 100)
    z = F.when(scale > 0, (F.col("daily_cost").cast("double") - F.col("baseline_mean")) / scale)
    out = out.withColumn("z_score", z)
    return out.withColumn("is_anomaly", F.coalesce(
        (F.col("history_days_with_claims") >= min_days) & (F.col("z_score") > z_threshold),
        F.lit(False)))


def claims_freshness(spark: SparkSession, root: str, as_of: str = FRESHNESS_AS_OF) -> DataFrame:
    """Latest arrival per feed against ``as_of``, rows in its last 24 hours and staleness."""
    t = F.to_timestamp_ntz(F.lit(as_of))

    def one(df: DataFrame, source: str, col: str) -> DataFrame:
        c = F.col(col)
        recent = (c > t - F.expr("INTERVAL 24 HOURS")) & (c <= t)
        agg = df.agg(F.max(F.when(c <= t, c)).alias("latest_arrival"),
                     F.count(F.when(recent, 1)).alias("rows_last_day"))
        # Wall-clock difference of zone-less times (no daylight-saving shifts).
        lag = F.timestamp_diff("MICROSECOND", F.col("latest_arrival"), t) / 3.6e9
        return agg.select(F.lit(source).alias("source"), "latest_arrival", "rows_last_day",
                          lag.alias("lag_hours"),
                          F.coalesce(lag > 24, F.lit(True)).alias("stale"))

    return one(load(spark, root, "claims"), "claims", "ingested_at").unionByName(
        one(load(spark, root, "employees"), "employees", "updated_at"))


def daily_volume_change(spark: SparkSession, root: str, min_rows: int = 100) -> DataFrame:
    """Arrivals per calendar day with day-over-day change and a volume alert.

    The calendar runs from the first to the last arrival day; the previous
    day's count comes from an equi-join on ``day - 1``, not a window, so no
    single task holds the whole calendar.
    """
    counts = (load(spark, root, "claims").groupBy(F.to_date("ingested_at").alias("arrival_date"))
              .agg(F.count(F.lit(1)).alias("rows")))
    bounds = counts.agg(F.min("arrival_date").alias("lo"), F.max("arrival_date").alias("hi"))
    calendar = bounds.select(F.explode(F.sequence("lo", "hi")).alias("arrival_date"))
    days = calendar.join(counts, "arrival_date", "left").select(
        "arrival_date", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))
    prev = days.select(F.date_add("arrival_date", 1).alias("arrival_date"),
                       F.col("rows").alias("prev_rows"))
    out = days.join(prev, "arrival_date", "left").withColumn(
        "prev_rows", F.coalesce("prev_rows", F.lit(0)).cast("long"))
    r, p = F.col("rows"), F.col("prev_rows")
    return out.select("arrival_date", "rows", "prev_rows",
                      F.when(p != 0, (r - p) * 100.0 / p).alias("change_pct"),
                      ((p >= min_rows) & ((r > 2 * p) | (2 * r < p))).alias("alert"))


class VolumeAlert(RuntimeError):
    """Raised to stop downstream loads when the latest arrival day alerts."""


def check_volume_gate(volume: DataFrame) -> None:
    """Raise :class:`VolumeAlert` when the latest day of ``volume`` alerts."""
    last = volume.orderBy(F.col("arrival_date").desc()).select("arrival_date", "alert").take(1)
    if last and last[0]["alert"]:
        raise VolumeAlert(f"claim arrivals on {last[0]['arrival_date']} look anomalous")


def check_arrival_volume(spark: SparkSession, root: str) -> None:
    """Raise :class:`VolumeAlert` when the claims of the latest arrival day alert."""
    check_volume_gate(daily_volume_change(spark, root))


def claim_amount_drift(spark: SparkSession, root: str, first: str = "2021-01-01",
                       last: str = "2024-12-31", floor: float = 1e-4,
                       threshold: float = 0.2) -> DataFrame:
    """Population stability index of the monthly amount distribution against
    the previous calendar month, over fixed amount bins."""
    staged = distinct_claims(spark, root).filter(
        (F.col("amount") > 0) & (F.col("service_date") >= F.to_date(F.lit(first)))
        & (F.col("service_date") <= F.to_date(F.lit(last))))
    a = F.col("amount")
    bin_no = F.lit(len(AMOUNT_BIN_EDGES))
    for i, edge in reversed(list(enumerate(AMOUNT_BIN_EDGES))):
        bin_no = F.when(a <= edge, F.lit(i)).otherwise(bin_no)
    nb = len(AMOUNT_BIN_EDGES) + 1
    monthly = (staged.withColumn("__bin", bin_no)
               .groupBy(F.trunc("service_date", "month").alias("month"))
               .agg(F.count(F.lit(1)).alias("claims"),
                    *[F.count(F.when(F.col("__bin") == i, 1)).alias(f"b{i}") for i in range(nb)]))
    shares = monthly.select("month", "claims", *[
        F.greatest(F.col(f"b{i}") / F.col("claims"), F.lit(floor)).alias(f"p{i}") for i in range(nb)])
    prev = shares.select(F.add_months("month", 1).alias("month"),
                         *[F.col(f"p{i}").alias(f"q{i}") for i in range(nb)])
    joined = shares.join(prev, "month", "left")
    psi = sum((F.col(f"p{i}") - F.col(f"q{i}")) * F.log(F.col(f"p{i}") / F.col(f"q{i}"))
              for i in range(nb))
    return joined.select("month", F.col("claims").cast("long"), psi.alias("psi"),
                         (psi > threshold).alias("drift"))


def claim_cost_per_employee(spark: SparkSession, root: str, first_year: int = 2021,
                            last_year: int = 2024) -> DataFrame:
    """Yearly claim cost per employee on the books by the year's end."""
    from coverwise.plans.roster import employed_people

    staged = distinct_claims(spark, root).withColumn("company", _company())
    costs = (staged.filter((F.col("company") != "") & F.col("service_date").isNotNull()
                           & F.year("service_date").between(first_year, last_year))
             .groupBy("company", F.year("service_date").alias("year"))
             .agg(F.sum("amount").cast(MONEY).alias("total_amount")))
    clean = employed_people(spark, root).withColumn("company", _company()).filter(
        (F.col("company") != "") & F.col("start_date").isNotNull())
    firsts = clean.groupBy("company", "employee_id").agg(F.min(F.year("start_date")).alias("y0"))
    firsts = firsts.filter(F.col("y0") <= last_year)
    per_year = (firsts.groupBy("company", "y0").agg(F.count(F.lit(1)).alias("n"))
                .select("company", "n", F.explode(F.sequence(
                    F.greatest("y0", F.lit(first_year)), F.lit(last_year))).alias("year"))
                .groupBy("company", "year").agg(F.sum("n").alias("employees")))
    out = costs.join(per_year, ["company", "year"], "left")
    emp = F.coalesce("employees", F.lit(0)).cast("long")
    return out.select(
        F.col("company").alias("company_ein"), F.col("year").cast("int"), "total_amount",
        emp.alias("employees"),
        F.when(emp > 0, F.col("total_amount").cast("double") / emp).alias("cost_per_employee"))


# -------------------------------------------------- loads and stored tables

def merge_claims(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Current claims: the latest ``ingested_at`` version of each claim_id."""
    return versions.merge_latest(current, batch.select(*CLAIM_COLUMNS), "claim_id", ["ingested_at"])


def current_claims(spark: SparkSession, state_root: str, batch: DataFrame, buckets: int | None = None) -> StoredTable:
    """The stored table of current claims: by claim, then by service month."""
    return bucketed_table(spark, f"{state_root}/current", CLAIMS, "claim_id", batch, {"service_month": F.trunc("service_date", "month")}, buckets)


def run_upsert_claims(spark: SparkSession, claims: DataFrame, state_root: str, buckets: int | None = None) -> DataFrame:
    """Merge claim rows into the current table stored below ``state_root``; return that table.

    Only the buckets of the claims that arrive are rewritten.
    """
    table = current_claims(spark, state_root, claims, buckets)
    table.merge(claims, merge_claims)
    return table.read()


def upsert_claims(spark: SparkSession, root: str) -> DataFrame:
    """Merge the claims feed into a stored current table partitioned by service month."""
    return run_upsert_claims(spark, load(spark, root, "claims"), work_dir(spark, "upsert_claims"))


# Claims whose latest row arrived in March 2024, with what was withdrawn and what counts instead.
WITHDRAW_CLAIM_DELIVERIES_SQL = """
WITH r AS (SELECT DISTINCT *, ingested_at::DATE BETWEEN DATE '2024-03-01' AND DATE '2024-03-31' AS faulty FROM claims),
latest AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY ingested_at DESC) = 1),
good AS (SELECT * FROM r WHERE NOT faulty QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY ingested_at DESC) = 1)
SELECT claim_id, latest.company_ein, latest.service_date, CASE WHEN good.claim_id IS NULL THEN 'removed' ELSE 'restored' END AS outcome,
       latest.amount AS withdrawn_amount, good.amount AS restored_amount
FROM latest LEFT JOIN good USING (claim_id) WHERE latest.faulty
"""


def stored_daily_cost(spark: SparkSession, state_root: str) -> StoredTable:
    """Daily cost of each company, by service month."""
    return StoredTable(spark, f"{state_root}/daily_cost", DAILY_COST, {"month": F.trunc("service_date", "month")})


def withdraw_deliveries(spark: SparkSession, claims: DataFrame, state_root: str, first_day: str, last_day: str) -> DataFrame:
    """Take back all claim rows that arrived from ``first_day`` to ``last_day``.

    ``claims`` holds every delivery.  The faulty rows go to the stored quarantine; claims
    whose latest row was faulty go back to their latest other row, or leave the stored
    current table; the cost of the service days concerned is summed up again.  Returns
    what became of each of these claims.  Doing it again changes nothing.
    """
    faulty = F.to_date("ingested_at").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))
    withdrawn, others = claims.where(faulty), claims.where(~faulty)
    quarantine = StoredTable(spark, f"{state_root}/quarantine", CLAIMS, {"day": F.to_date("ingested_at")})
    quarantine.change(withdrawn.distinct(), quarantine.touched(withdrawn))

    # All rows of the claims concerned, stored because they are few and used several times.
    affected = stored_once(claims.join(withdrawn.select("claim_id").distinct(), "claim_id", "left_semi"), "withdraw_deliveries")
    good = merge_claims(None, affected.where(~faulty))
    current_claims(spark, state_root, claims).merge(
        withdrawn, lambda stored, _: stored.join(affected, "claim_id", "left_anti").unionByName(good))

    days, cost = withdrawn.select("service_date").where("service_date IS NOT NULL").distinct(), stored_daily_cost(spark, state_root)
    months = cost.touched(days)
    kept = cost.read(months).join(days, "service_date", "left_anti")
    cost.change(kept.unionByName(rolling.daily_totals(others.join(days, "service_date", "left_semi"))), months)

    latest = merge_claims(None, affected).where(faulty)
    instead = good.select("claim_id", F.lit("restored").alias("outcome"), F.col("amount").alias("restored_amount"))
    return latest.join(instead, "claim_id", "left").select(
        "claim_id", "company_ein", "service_date", F.coalesce("outcome", F.lit("removed")).alias("outcome"),
        F.col("amount").alias("withdrawn_amount"), "restored_amount")


def withdraw_claim_deliveries(spark: SparkSession, root: str, first_day: str = "2024-03-01", last_day: str = "2024-03-31") -> DataFrame:
    """Store current claims and daily cost, then withdraw the deliveries of March 2024."""
    claims, base = load(spark, root, "claims"), work_dir(spark, "withdraw_claim_deliveries")
    run_upsert_claims(spark, claims, base)
    stored_daily_cost(spark, base).change(rolling.daily_totals(claims))
    return withdraw_deliveries(spark, claims, base, first_day, last_day)


def restated_cost_spikes(spark: SparkSession, root: str) -> DataFrame:
    """Cost spikes that have appeared, vanished or changed since the last claims load.

    The report is worked out from the latest version of each claim, once as known at
    the stored mark and once as known now.
    """
    claims, mark = load(spark, root, "claims"), claims_mark(load(spark, root, "load_marks"))
    until = F.to_timestamp_ntz(F.lit(mark))
    known = claims.where(F.lit(False) if mark is None else F.col("ingested_at") <= until)
    reports = []
    for name, rows in (("old", known), ("new", claims)):
        spikes = rolling.cost_spikes(merge_claims(None, rows))
        reports.append(spikes.select("company_name", "window_end", *(
            F.when(F.lit(name == side), F.col(f"{cost}_90d_cost")).alias(f"{side}_{cost}") for side in ("old", "new") for cost in ("prev", "current"))))
    costs = ["old_prev", "old_current", "new_prev", "new_current"]
    # Costs of a reported day are never null, so a null cost tells that a report lacks the day.
    both = reports[0].unionByName(reports[1]).groupBy("company_name", "window_end").agg(*(F.max(c).cast(MONEY).alias(f"{c}_cost") for c in costs))
    if mark is not None:
        both = both.where(F.col("window_end") <= until.cast("date"))
    change = (F.when(F.col("old_prev_cost").isNull(), "new").when(F.col("new_prev_cost").isNull(), "withdrawn")
              .when((F.col("old_prev_cost") != F.col("new_prev_cost")) | (F.col("old_current_cost") != F.col("new_current_cost")), "changed"))
    return both.withColumn("change", change).where("change IS NOT NULL").select("company_name", "window_end", "change", *(f"{c}_cost" for c in costs))


def claims_mark(marks: DataFrame) -> str | None:
    """The stored claims mark as text, or None."""
    rows = marks.filter(F.col("source") == "claims").select("last_ts").take(2)
    return rows[0]["last_ts"] if rows else None


def run_incremental_claims(spark: SparkSession, root: str, state_root: str,
                           checks: Sequence[Callable[[SparkSession, str], None]] = ()) -> DataFrame:
    """Append claim lines that arrived after the stored mark, then advance it.

    ``checks`` run first, as ``check_arrival_volume``; one that raises stops the load,
    which then leaves table and mark as they are.

    The first run starts from ``<root>/load_marks.parquet``; later runs read
    the stored marks.  The filter on ``ingested_at`` is a literal, so it is
    pushed into the Parquet scan.  Each run appends one batch folder named by
    its mark and writes the new marks only after the batch is complete; a
    rerun after a stop finds the same mark, rewrites the same batch and loads
    nothing twice.
    """
    for check in checks:
        check(spark, root)
    marks_root = f"{state_root}/load_marks"
    marks = state.read_latest(spark, marks_root, LOAD_MARKS)
    if marks is None:
        marks = load(spark, root, "load_marks")
    mark = claims_mark(marks)
    claims = load(spark, root, "claims")
    # A zone-less literal parsed from the stored text, folded into a constant
    # that the Parquet scan can use to skip row groups.
    batch = claims if mark is None else claims.filter(
        F.col("ingested_at") > F.to_timestamp_ntz(F.lit(mark)))
    tag = "none" if mark is None else re.sub(r"[^0-9]", "", mark)
    batch_path = f"{state_root}/loaded_claims/batch={tag}"
    batch.write.mode("overwrite").parquet(batch_path)
    loaded = spark.read.schema(CLAIMS).parquet(batch_path)
    newest = loaded.agg(F.max("ingested_at").alias("m")).filter(F.col("m").isNotNull()).select(
        F.date_format("m", "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("last_ts"))
    new_marks = (marks.join(newest.select(F.lit("claims").alias("source")), "source", "left_anti")
                 .unionByName(newest.select(F.lit("claims").alias("source"), "last_ts")))
    state.write_version(spark, marks_root, new_marks)
    return loaded


def incremental_claims(spark: SparkSession, root: str) -> DataFrame:
    """Claim lines that arrived after the stored claims mark (loaded and marked)."""
    return run_incremental_claims(spark, root, work_dir(spark, "incremental_claims"))


def daily_cost_table(claims: DataFrame) -> DataFrame:
    return rolling.daily_totals(claims)


DAILY_TABLE_SCHEMA = "company_ein string, claims bigint, total_amount decimal(28,2), service_date date"


def read_daily_table(spark: SparkSession, table_path: str) -> DataFrame:
    """Rows of a stored daily-cost table (partitioned by ``service_date``); none if nothing is stored."""
    if not state.exists(spark, table_path):
        return spark.createDataFrame([], DAILY_TABLE_SCHEMA).select("company_ein", "service_date", "claims", "total_amount")
    return (spark.read.schema(DAILY_TABLE_SCHEMA).parquet(table_path)
            .select("company_ein", "service_date", "claims", "total_amount"))


def backfill_daily_cost(spark: SparkSession, claims: DataFrame, table_path: str,
                        first_day: str, last_day: str) -> DataFrame:
    """Recompute daily cost for ``[first_day, last_day]`` and replace only
    those days of the stored table (partitioned by ``service_date``).

    The range filter reaches the claims scan.  A stored day that has no claims
    any more is overwritten with no rows.  Running the backfill twice leaves the
    table unchanged; a missing table counts as empty.
    """
    lo, hi = F.to_date(F.lit(first_day)), F.to_date(F.lit(last_day))
    in_range = F.col("service_date").between(lo, hi)
    write_parquet(daily_cost_table(claims.filter(in_range)), table_path, partition_by=["service_date"])
    fresh = claims.filter(in_range).select("service_date").distinct()
    emptied = read_daily_table(spark, table_path).filter(in_range).select("service_date").distinct().join(
        fresh, "service_date", "left_anti")
    for row in emptied.toLocalIterator():
        nothing = spark.createDataFrame([], DAILY_TABLE_SCHEMA).drop("service_date")
        nothing.write.mode("overwrite").parquet(f"{table_path}/service_date={row.service_date}")
    return read_daily_table(spark, table_path).filter(in_range)


def backfill_claim_days(spark: SparkSession, root: str, first_day: str = "2023-01-01", last_day: str = "2023-03-31") -> DataFrame:
    """Daily claim cost of the first quarter of 2023, recomputed in a stored table."""
    path = f"{work_dir(spark, 'backfill_claim_days')}/daily_claim_cost"
    return backfill_daily_cost(spark, load(spark, root, "claims"), path, first_day, last_day)


def write_claims_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Write staged claims partitioned by service month; rows per partition written."""
    path = f"{work_dir(spark, 'write_claims_by_month')}/claims_by_month"
    staged = distinct_claims(spark, root).withColumn("month", F.trunc("service_date", "month"))
    write_parquet(staged, path, partition_by=["month"])
    schema = T.StructType(CLAIMS.fields + [T.StructField("month", T.DateType())])
    back = spark.read.schema(schema).parquet(path)
    return back.groupBy("month").agg(F.count(F.lit(1)).alias("rows"))
