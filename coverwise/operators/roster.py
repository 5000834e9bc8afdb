"""Steps of the roster cleaning job, each a DataFrame -> DataFrame function.

Order matters and follows the roster feed's file order (``line_no``):

1. ``start_date`` is coerced to a date (stripped ``yyyy-MM-dd`` or null);
2. rows equal to an earlier line in every column but ``line_no`` are dropped;
3. rows with an invalid email are rejected (and go to the error ledger);
4. ``domain`` is taken from the email and a missing EIN is filled from the
   company lookup;
5. a missing title takes the last title of an earlier kept row;
6. notes are parsed into a map;
7. profile columns are attached from the enrichment cache or the template.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverwise.functions.text import (EMAIL_PATTERN, bad_email_reason, coerce_iso_date, email_domain,
                                      email_valid, with_notes_map)
from coverwise.operators.cleaning import drop_repeats_keep_first, forward_fill
from coverwise.operators.enrichment import attach_profiles, impute_from_lookup

CLEAN_COLUMNS = ["employee_id", "full_name", "title", "email", "company_ein", "start_date",
                 "notes", "updated_at", "line_no", "notes_parsed", "industry", "revenue",
                 "headcount"]
LEDGER_COLUMNS = ["row_id", "field", "error_reason"]


def coerce_start_dates(employees: DataFrame) -> DataFrame:
    """Step 1."""
    return employees.withColumn("start_date", coerce_iso_date("start_date"))


def staged_roster(employees: DataFrame) -> DataFrame:
    """Steps 1 and 2: coerced dates, then repeated lines removed."""
    return drop_repeats_keep_first(coerce_start_dates(employees), "line_no")


def split_emails(staged: DataFrame, pattern: str = EMAIL_PATTERN) -> tuple[DataFrame, DataFrame]:
    """Step 3: ``(kept, rejected)`` by the email rule."""
    ok = email_valid("email", pattern)
    return staged.filter(ok), staged.filter(~ok)


def email_ledger(rejected: DataFrame) -> DataFrame:
    """Ledger rows for rejected emails."""
    return rejected.select(F.col("person_id").alias("row_id"), F.lit("email").alias("field"),
                           bad_email_reason("email").alias("error_reason"))


def with_domain(kept: DataFrame) -> DataFrame:
    return kept.withColumn("domain", email_domain("email"))


def repair(kept: DataFrame, lookup: DataFrame, fill_partition: list[str] | None = None) -> DataFrame:
    """Steps 4 and 5 on kept rows: domain, EIN from the lookup, title fill.

    ``fill_partition`` limits the title fill to earlier rows with the same
    values of those columns; by default it runs across the whole table.
    """
    imputed = impute_from_lookup(with_domain(kept), lookup)
    return forward_fill(imputed, "title", "line_no", fill_partition)


def finish(repaired: DataFrame, cache: DataFrame, template: dict) -> DataFrame:
    """Steps 6 and 7, then the output column names."""
    parsed = with_notes_map(repaired, "notes", "notes_parsed")
    enriched = attach_profiles(parsed, cache, template)
    return enriched.withColumnRenamed("person_id", "employee_id").select(*CLEAN_COLUMNS)


def start_date_ledger(clean: DataFrame) -> DataFrame:
    """Ledger rows for clean rows without a usable start date."""
    return clean.filter(F.col("start_date").isNull()).select(
        F.col("employee_id").alias("row_id"), F.lit("start_date").alias("field"),
        F.lit("missing").alias("error_reason"))


def kept_domains(kept: DataFrame) -> DataFrame:
    """Distinct non-null email domains of kept rows."""
    return with_domain(kept).select("domain").filter(F.col("domain").isNotNull()).distinct()
