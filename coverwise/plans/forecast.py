"""What employers will spend on claims next year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverwise.functions.text import strip
from coverwise.operators.rolling import MONEY
from coverwise.plans.common import load

HISTORY_YEARS = 3
# Claims above the amount that this share of all claims stays within count as that amount.
USUAL_SHARE = 0.99
# An employer's own cost per claim weighs as much as everyone's once it has this many claims.
FULL_WEIGHT = 1000

NEXT_YEAR_CLAIM_COST_SQL = """
WITH versions AS (SELECT DISTINCT claim_id, trim(company_ein) AS company_ein, service_date, coalesce(amount, 0) AS amount, ingested_at FROM claims),
known AS (
  SELECT * FROM (SELECT * FROM versions WHERE ingested_at < TIMESTAMP '2024-01-01'
                 QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY ingested_at DESC) = 1)
  WHERE company_ein <> '' AND year(service_date) BETWEEN 2021 AND 2023
), final AS (
  SELECT company_ein, sum(amount) AS amount
  FROM (SELECT * FROM versions QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY ingested_at DESC) = 1)
  WHERE year(service_date) = 2024 GROUP BY 1
), steps AS (SELECT *, CAST(pow(10, greatest(length(CAST(greatest(ceil(amount), 0) AS BIGINT)::VARCHAR) - 2, 0)) AS BIGINT) AS step FROM known),
usual AS (SELECT quantile_disc(CAST(ceil(greatest(amount, 0) / step) AS BIGINT) * step, 0.99) AS most FROM steps),
counted AS (SELECT known.*, least(amount, most)::DOUBLE AS counts FROM known, usual),
everyone AS (SELECT avg(counts) AS mean FROM counted)
SELECT company_ein, coalesce(sum(c.amount) FILTER (year(service_date) = 2023), 0)::DECIMAL(28, 2) AS last_year_amount,
       count(*) / 3 * (sum(counts) + 1000 * any_value(mean)) / (count(*) + 1000) AS forecast_amount,
       coalesce(any_value(final.amount), 0)::DECIMAL(28, 2) AS actual_amount
FROM counted c CROSS JOIN everyone LEFT JOIN final USING (company_ein) GROUP BY 1
"""


def _rounded_up(amount):
    """``amount`` rounded up to two digits, zero for refunds: under 2,000 different values, however many claims there are."""
    digits = F.length(F.greatest(F.ceil(amount), F.lit(0)).cast("long").cast("string"))
    step = F.pow(F.lit(10.0), F.greatest(digits - 2, F.lit(0))).cast("long")
    return (F.ceil(F.greatest(amount, F.lit(0)) / step) * step).cast("long")


def next_year_claim_cost(spark: SparkSession, root: str, year: int = 2024) -> DataFrame:
    """Each employer's forecast for ``year``, beside the cost of the year before and what ``year`` really cost.

    The forecast is the employer's yearly number of claims in the three years before
    times a cost per claim.  That cost lies between the employer's own and everyone's:
    the more claims an employer has, the more its own counts.  Rare very large claims
    count only up to a usual amount, as they seldom hit the same employer again.

    Only versions of claims that arrived before ``year`` began enter a forecast.
    Employers without a claim in those three years have no row.
    """
    claims = load(spark, root, "claims")
    version = F.struct("ingested_at", strip("company_ein").alias("company_ein"), F.year("service_date").alias("served"),
                       F.coalesce("amount", F.lit(0)).alias("amount"))
    early = F.col("ingested_at") < F.to_timestamp_ntz(F.lit(f"{year}-01-01 00:00:00"))
    latest = claims.groupBy("claim_id").agg(F.max(F.when(early, version)).alias("known"), F.max(version).alias("final"))
    rows = latest.select(F.inline(F.array(*(
        F.struct(F.lit(name == "known").alias("known"), *(F.col(f"{name}.{c}").alias(c) for c in ("company_ein", "served", "amount")))
        for name in ("known", "final")))))
    before = F.col("known") & F.col("served").between(year - HISTORY_YEARS, year - 1)
    counted = rows.where("company_ein <> ''").where(before | (~F.col("known") & (F.col("served") == year)))
    # One row per employer and rounded amount holds all that the forecast needs.
    cells = (counted.groupBy("company_ein", "known", F.when(F.col("known"), _rounded_up(F.col("amount"))).alias("size"))
             .agg(F.count("*").alias("claims"), F.sum("amount").alias("amount"),
                  F.sum(F.when(F.col("served") == year - 1, F.col("amount"))).alias("last_year")).checkpoint())
    history = cells.where("known")
    sizes = sorted((row["size"], row.claims) for row in history.groupBy("size").agg(F.sum("claims").alias("claims")).collect())
    wanted, usual = USUAL_SHARE * sum(claims for _, claims in sizes), 0
    for usual, claims in sizes:
        wanted -= claims
        if wanted <= 0:
            break
    # Exact sums, so that the order in which rows are added never shows.
    counts = F.when(F.col("size") <= usual, F.col("amount")).otherwise((F.col("claims") * usual).cast(MONEY))
    everyone = history.agg((F.sum(counts).cast("double") / F.sum("claims")).alias("mean")).first().mean or 0.0

    known, own = F.sum(F.when(F.col("known"), F.col("claims"))), F.sum(F.when(F.col("known"), counts)).cast("double")
    per_claim = (own + FULL_WEIGHT * everyone) / (known + FULL_WEIGHT)
    money = lambda total: F.coalesce(total, F.lit(0)).cast(MONEY)
    return (cells.groupBy("company_ein")
            .agg(money(F.sum("last_year")).alias("last_year_amount"), (known / HISTORY_YEARS * per_claim).alias("forecast_amount"),
                 money(F.sum(F.when(~F.col("known"), F.col("amount")))).alias("actual_amount"))
            .where("forecast_amount IS NOT NULL"))
