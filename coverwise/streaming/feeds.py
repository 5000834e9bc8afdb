"""Streaming ingest of claim deliveries and roster lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coverwise.functions.text import bad_email_reason, email_valid
from coverwise.operators import rolling
from coverwise.plans.roster import run_upsert_employees
from coverwise.session import work_dir
from coverwise.sources import state
from coverwise.sources.stored import StoredTable
from coverwise.sources.tables import CLAIMS, EMPLOYEES, table_path

DAILY_SCHEMA = T.StructType([
    T.StructField("company_ein", T.StringType()),
    T.StructField("service_date", T.DateType()),
    T.StructField("claims", T.LongType()),
    T.StructField("total_amount", T.DecimalType(28, 2)),
])
SPIKE_SCHEMA = T.StructType([
    T.StructField("company_name", T.StringType()),
    T.StructField("window_start", T.DateType()),
    T.StructField("window_end", T.DateType()),
    T.StructField("prev_90d_cost", T.DecimalType(28, 2)),
    T.StructField("current_90d_cost", T.DecimalType(28, 2)),
    T.StructField("pct_change", T.DoubleType()),
])
ROUTED_SCHEMA = T.StructType(EMPLOYEES.fields + [
    T.StructField("valid", T.BooleanType()), T.StructField("error_reason", T.StringType())])
LINES_PER_PART = 10_000_000


# What the streamed tables hold once the whole feed has been applied.
STREAM_CLAIMS_INGEST_SQL = "SELECT DISTINCT * FROM claims"
STREAM_DAILY_CLAIM_COST_SQL = """
SELECT company_ein, service_date, COUNT(*) AS claims, CAST(SUM(amount) AS DECIMAL(28,2)) AS total_amount
FROM claims WHERE service_date IS NOT NULL AND CAST(ingested_at AS DATE) - service_date <= 30
GROUP BY company_ein, service_date
"""


def file_stream(spark: SparkSession, path: str, schema: T.StructType, batch_bytes: int = 1 << 32) -> DataFrame:
    """Stream the Parquet files of a table, ``batch_bytes`` of them at a time.

    ``path`` is a folder of files or a single file.
    """
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    if state.is_folder(spark, path):
        return reader.parquet(path)
    folder, _, name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(folder)


def run_batches(stream: DataFrame, apply, checkpoint: str) -> None:
    """Apply ``apply(rows, batch id)`` to all rows that have arrived and not been applied yet."""
    query = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------------------- claims

def stored_claims(spark: SparkSession, store: str) -> StoredTable:
    """The staged claims table, by month of arrival."""
    return StoredTable(spark, store, CLAIMS, {"month": F.trunc("ingested_at", "month")})


def ingest_claims(spark: SparkSession, stream: DataFrame, store: str, checkpoint: str) -> None:
    """Add claim rows that are not stored yet to the staged table, in any order of arrival.

    Copies of a delivery share ``claim_id`` and ``ingested_at``, so a batch is only
    compared with the months it holds, however late a copy comes.  A batch that is run
    again counts once.
    """
    keys, table = ["claim_id", "ingested_at"], stored_claims(spark, store)

    def write(batch: DataFrame, batch_id: int) -> None:
        stored = table.read(table.touched(batch)).select(*keys)
        table.change(batch.dropDuplicates(keys).join(stored, keys, "left_anti"), batch=batch_id)
        table.compact()

    run_batches(stream, write, checkpoint)


def stream_claims_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Restartable staged claims table fed by the claims stream."""
    base = work_dir(spark, "stream_claims_ingest")
    ingest_claims(spark, file_stream(spark, table_path(root, "claims"), CLAIMS), f"{base}/staged", f"{base}/checkpoint")
    return stored_claims(spark, f"{base}/staged").read()


def counted_claims(stream: DataFrame, max_lag_days: int = 30) -> DataFrame:
    """Claim rows with a service date that arrived at most ``max_lag_days`` after it."""
    lag = F.datediff(F.to_date("ingested_at"), F.col("service_date"))
    return stream.filter(F.col("service_date").isNotNull() & (lag <= max_lag_days))


def stored_partials(spark: SparkSession, store: str) -> StoredTable:
    """Daily totals of each batch, by service month."""
    return StoredTable(spark, store, DAILY_SCHEMA, {"month": F.trunc("service_date", "month")})


def add_daily_partials(table: StoredTable, batch: DataFrame, batch_id: int) -> None:
    """Add a batch's daily totals; months that many batches have added to are summed up."""
    table.change(rolling.daily_totals(batch), batch=batch_id)
    table.compact(combined_partials)


def combined_partials(partials: DataFrame) -> DataFrame:
    """One row per company and day from the totals of several batches."""
    return partials.groupBy("company_ein", "service_date").agg(
        F.sum("claims").cast("long").alias("claims"),
        F.sum("total_amount").cast(rolling.MONEY).alias("total_amount"))


def keep_daily_cost(spark: SparkSession, stream: DataFrame, base: str) -> None:
    """Add the stream's claims to the stored daily cost below ``base``."""
    table = stored_partials(spark, f"{base}/partials")
    run_batches(stream, lambda batch, batch_id: add_daily_partials(table, batch, batch_id), f"{base}/checkpoint")


def stream_daily_claim_cost(spark: SparkSession, root: str) -> DataFrame:
    """Streaming daily cost per company, claims more than 30 days late dropped."""
    base = work_dir(spark, "stream_daily_claim_cost")
    keep_daily_cost(spark, counted_claims(file_stream(spark, table_path(root, "claims"), CLAIMS)), base)
    return combined_partials(stored_partials(spark, f"{base}/partials").read())


# A day can be 90 days from another in the fifth calendar month, never in a later one.
REACH_MONTHS = 4


def _spread(months: DataFrame, first: int, last: int) -> DataFrame:
    """Companies and months from ``first`` to ``last`` months after those given, each once."""
    steps = F.explode(F.sequence(F.lit(first), F.lit(last)))
    return months.select("company", "month", steps.alias("step")).select("company", F.add_months("month", F.col("step")).alias("month")).distinct()


def _in_months(rows: DataFrame, months: DataFrame, company: str, day: str, how: str = "left_semi") -> DataFrame:
    """``rows`` of the companies and months given, or all others with ``how="left_anti"``."""
    return rows.join(months, rows[company].eqNullSafe(months["company"]) & (F.trunc(rows[day], "month") == months["month"]), how)


def stored_alerts(spark: SparkSession, base: str) -> StoredTable:
    """The spike alerts, by the month in which their window ends."""
    return StoredTable(spark, f"{base}/alerts", SPIKE_SCHEMA, {"month": F.trunc("window_end", "month")})


def maintain_spike_alerts(spark: SparkSession, stream: DataFrame, base: str) -> None:
    """Keep a spike alert table current as claims arrive, in any order.

    A claim can only change windows that end in its own month or the four after it.
    Those months of its company are worked out again from the stored daily totals, and
    no other month is read or written, however far apart the dates of a batch lie.
    Running a batch again gives the same rows.
    """
    partials, alerts = stored_partials(spark, f"{base}/partials"), stored_alerts(spark, base)

    def write(batch: DataFrame, batch_id: int) -> None:
        add_daily_partials(partials, batch, batch_id)
        claimed = batch.where("service_date IS NOT NULL").select(F.col("company_ein").alias("company"), F.trunc("service_date", "month").alias("month"))
        changed = _spread(claimed.distinct(), 0, REACH_MONTHS).checkpoint()
        needed = _spread(changed, -REACH_MONTHS, 0)
        months = [f"month={row.month}" for row in needed.select("month").distinct().collect()]
        daily = combined_partials(_in_months(partials.read(months), needed, "company_ein", "service_date"))
        fresh = _in_months(rolling.spikes_from_daily(daily), changed, "company_name", "window_end")
        rewritten = [f"month={row.month}" for row in changed.select("month").distinct().collect()]
        kept = _in_months(alerts.read(rewritten), changed, "company_name", "window_end", "left_anti")
        alerts.change(kept.unionByName(fresh), rewritten, batch_id)

    run_batches(stream, write, f"{base}/checkpoint")


def stream_cost_spike_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The spike alert table after the claims stream has been applied."""
    base = work_dir(spark, "stream_cost_spike_alerts")
    maintain_spike_alerts(spark, file_stream(spark, table_path(root, "claims"), CLAIMS), base)
    return stored_alerts(spark, base).read()


# ---------------------------------------------------------------- roster

def apply_employee_upserts(spark: SparkSession, stream: DataFrame, base: str) -> None:
    """Merge each roster batch into the current employee table below ``base``."""
    run_batches(stream, lambda batch, batch_id: run_upsert_employees(spark, batch, base, batch_id), f"{base}/checkpoint")


def stream_employee_upserts(spark: SparkSession, root: str) -> DataFrame:
    """The current employee table after the roster stream has been applied."""
    base = work_dir(spark, "stream_employee_upserts")
    apply_employee_upserts(spark, file_stream(spark, table_path(root, "employees"), EMPLOYEES), base)
    return StoredTable(spark, f"{base}/current", EMPLOYEES).read()


def stored_lines(spark: SparkSession, base: str, table: str) -> StoredTable:
    """Routed roster lines, ``staged`` or in ``quarantine``, by ranges of line numbers."""
    return StoredTable(spark, f"{base}/{table}", ROUTED_SCHEMA, {"lines": F.floor(F.col("line_no") / LINES_PER_PART)})


def validate_roster_stream(spark: SparkSession, stream: DataFrame, base: str) -> None:
    """Route streamed roster lines: valid ones to ``staged``, bad emails to
    ``quarantine`` with a reason.

    A line delivered again is dropped, however late it comes: a batch is compared with
    the stored lines of its ranges, so the stream itself remembers nothing.  Copies of
    a line are alike and go the same way.
    """
    ok = email_valid("email")
    routes = {"staged": ok, "quarantine": ~ok}

    def write(batch: DataFrame, batch_id: int) -> None:
        lines = batch.dropDuplicates(["line_no"]).select("*", ok.alias("valid"), F.when(~ok, bad_email_reason("email")).alias("error_reason"))
        for name, chosen in routes.items():
            table = stored_lines(spark, base, name)
            known = table.read(table.touched(batch)).select("line_no")
            table.change(lines.where(chosen).join(known, "line_no", "left_anti"), batch=batch_id)
            table.compact()

    run_batches(stream, write, f"{base}/checkpoint")


def stream_employee_validation(spark: SparkSession, root: str) -> DataFrame:
    """Validation outcome per distinct roster line after the stream ran."""
    base = work_dir(spark, "stream_employee_validation")
    validate_roster_stream(spark, file_stream(spark, table_path(root, "employees"), EMPLOYEES), base)
    lines = stored_lines(spark, base, "staged").read().unionByName(stored_lines(spark, base, "quarantine").read())
    return lines.select("line_no", "person_id", "valid", "error_reason")
