"""Roster jobs: the clean employee table, its error ledger and roster reports."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coverwise.functions.text import EMAIL_PATTERN, ONE_AT_PATTERN, email_domain, email_valid, strip, title_case, with_notes_map
from coverwise.operators import enrichment, roster
from coverwise.operators import versions as versions_mod
from coverwise.operators.cleaning import drop_repeats_keep_first
from coverwise.operators.reconcile import distinct_counts, grade_counts
from coverwise.plans.common import load, template_profile
from coverwise.session import work_dir
from coverwise.sources import state
from coverwise.sources.sinks import write_csv, write_parquet
from coverwise.sources.stored import StoredTable, bucketed_table
from coverwise.sources.tables import QUOTING, EMPLOYEES, ENRICHMENT_CACHE, LOAD_MARKS, table_path, without_tokens

FETCHED_PROFILES = T.StructType([*ENRICHMENT_CACHE.fields, T.StructField("tries", T.IntegerType())])
LEDGER_SCHEMA = "row_id bigint, field string, error_reason string"


@dataclass
class RosterFrames:
    """Lazy intermediate tables of the cleaning steps."""

    staged: DataFrame      # steps 1-2
    kept: DataFrame        # step 3, passing rows
    rejected: DataFrame    # step 3, failing rows
    repaired: DataFrame    # steps 4-5


def roster_frames(spark: SparkSession, root: str | dict[str, str], fill_partition: list[str] | None = None,
                  email_pattern: str = EMAIL_PATTERN, null_tokens: list[str] | None = None) -> RosterFrames:
    staged = roster.staged_roster(without_tokens(load(spark, root, "employees"), null_tokens or []))
    kept, rejected = roster.split_emails(staged, email_pattern)
    repaired = roster.repair(kept, load(spark, root, "company_lookup"), fill_partition)
    return RosterFrames(staged, kept, rejected, repaired)


def clean_roster(spark: SparkSession, root: str) -> DataFrame:
    """The clean employee rows, computed lazily without touching stored state.

    Profiles come from the stored cache, else the template: the same values a
    cache refresh stores, so this equals the job's written table.
    """
    frames = roster_frames(spark, root)
    return roster.finish(frames.repaired, load(spark, root, "enrichment_cache"),
                         template_profile(spark, root))


def employed_people(spark: SparkSession, root: str) -> DataFrame:
    """Line, employee, employer and start date of the clean rows.

    Jobs that need no more than this skip the title fill, notes and profiles,
    and so read the roster once.
    """
    employer = enrichment.impute_from_lookup(roster.with_domain(kept_roster(spark, root)), load(spark, root, "company_lookup"))
    return employer.select("line_no", F.col("person_id").alias("employee_id"), "company_ein", "start_date")


def kept_roster(spark: SparkSession, root: str) -> DataFrame:
    """Roster rows with coerced dates, repeats removed and a valid email."""
    return roster.split_emails(roster.staged_roster(load(spark, root, "employees")))[0]


def validation_ledger(frames: RosterFrames, clean: DataFrame) -> DataFrame:
    """Email rejections first, then clean rows missing a start date."""
    return roster.email_ledger(frames.rejected).unionByName(roster.start_date_ledger(clean))


# ---------------------------------------------------------------- stored state

def stored_profiles(spark: SparkSession, state_root: str) -> StoredTable:
    """Profiles fetched by earlier runs."""
    return StoredTable(spark, f"{state_root}/enrichment_cache", FETCHED_PROFILES)


def refresh_cache(spark: SparkSession, root: str | dict[str, str], kept: DataFrame, state_root: str,
                  resolver=None, template: dict | None = None, first_wait: float = 0.5) -> tuple[DataFrame, DataFrame]:
    """Resolve profiles for unseen kept domains and append them to the cache.

    The stored cache is ``<root>/enrichment_cache.parquet`` plus the profiles
    added under ``state_root``.  Stored rows win and never expire; only
    domains not stored yet are resolved, each once, by ``resolver`` (a
    function of the domain, called with retries) or, by default, from the
    enrichment template.  New rows are stored before anything joins to them, so
    a run costs the new domains only, and many small additions are merged.
    Returns the whole cache and the new rows.
    """
    profiles = stored_profiles(spark, state_root)
    stored = load(spark, root, "enrichment_cache").unionByName(profiles.read().drop("tries"))
    unseen = enrichment.unseen_keys(roster.kept_domains(kept), stored)
    if resolver is None:
        profile = template if template is not None else template_profile(spark, root)
        fresh = enrichment.template_profiles(unseen, profile).withColumn("tries", F.lit(None).cast("int"))
    else:
        fresh = enrichment.resolve_with_retry(unseen, resolver, first_wait=first_wait)
    added = profiles.change(fresh)
    profiles.compact()
    return stored.unionByName(added.drop("tries")), added


def refreshed_cache(spark: SparkSession, root: str, kept: DataFrame, state_root: str,
                    resolver=None) -> DataFrame:
    """The stored cache after appending profiles of unseen kept domains."""
    return refresh_cache(spark, root, kept, state_root, resolver)[0]


def resolve_company_profiles(spark: SparkSession, root: str, state_root: str, resolver, first_wait: float = 0.5) -> DataFrame:
    """Profiles of the valid email domains not stored yet, fetched by ``resolver``.

    ``resolver`` takes a domain and returns its profile as a dict.  A call that
    raises is repeated after ``first_wait`` seconds, then after twice as long; the
    third failure fails the run.  The profiles join the cache under ``state_root``,
    so a later run does not fetch them again.  ``tries`` counts the calls.
    """
    _, added = refresh_cache(spark, root, kept_roster(spark, root), state_root, resolver, first_wait=first_wait)
    return added.select("domain", "tries", *enrichment.PROFILE_FIELDS)


def stored_marks(spark: SparkSession, root: str, state_root: str) -> DataFrame:
    marks = state.read_latest(spark, f"{state_root}/load_marks", LOAD_MARKS)
    return marks if marks is not None else load(spark, root, "load_marks")


def marks_with(marks: DataFrame, source: str, new_value: DataFrame, monotonic: bool = False) -> DataFrame:
    """Set ``source``'s mark to the one-or-zero-row ``new_value.last_ts``.

    With no new value the table is unchanged.  ``monotonic`` keeps the stored
    value when it is later (compared as timestamps).
    """
    new = new_value.select(F.lit(source).alias("source"), "last_ts")
    if monotonic:
        old = marks.filter(F.col("source") == source).select(F.col("last_ts").alias("old"))
        new = new.join(old, how="left").select(
            "source",
            F.when(F.col("old").isNull() | (F.to_timestamp_ntz("old") < F.to_timestamp_ntz("last_ts")),
                   F.col("last_ts")).otherwise(F.col("old")).alias("last_ts"))
    kept = marks.join(new.select("source"), "source", "left_anti")
    return kept.unionByName(new)


def latest_start_mark(clean: DataFrame) -> DataFrame:
    """Zero or one row: the latest clean start date as ``yyyy-MM-dd 00:00:00``."""
    return (clean.agg(F.max("start_date").alias("d")).filter(F.col("d").isNotNull())
            .select(F.date_format(F.to_timestamp_ntz(F.col("d").cast("string")),
                                  "yyyy-MM-dd HH:mm:ss").alias("last_ts")))


@dataclass
class CleanRun:
    clean_path: str
    ledger_path: str
    marks_path: str
    cache: DataFrame


def run_clean_employees(spark: SparkSession, root: str | dict[str, str], out_dir: str, state_root: str,
                        resolver=None, monotonic_mark: bool = False,
                        observe: dict | None = None,
                        email_pattern: str = EMAIL_PATTERN, null_tokens: list[str] | None = None) -> CleanRun:
    """The roster cleaning job with all its outputs and state updates.

    Writes ``clean_data`` (Parquet, ``notes_parsed`` as a map) and
    ``validation_errors`` (CSV) under ``out_dir``; stores newly resolved
    profiles in the enrichment cache before joining to it; writes the new
    employees load mark after both outputs.  State lives under
    ``state_root`` as versioned folders, so a rerun after a stop leaves the
    same outputs and state as one clean run.  ``observe`` (name -> Observation)
    collects the row counts of ``clean_data`` and ``validation_errors`` while
    they are written.  ``email_pattern`` is the rule for emails; texts in ``null_tokens`` count as missing.
    """
    observe = observe or {}
    # A repeated domain in a dimension would multiply roster rows in the joins.
    enrichment.require_unique(load(spark, root, "company_lookup"), "domain", "company_lookup")
    enrichment.require_unique(load(spark, root, "enrichment_cache"), "domain", "enrichment_cache")
    frames = roster_frames(spark, root, email_pattern=email_pattern, null_tokens=null_tokens)
    frames.staged.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        template = template_profile(spark, root)
        cache, _ = refresh_cache(spark, root, frames.kept, state_root, resolver, template)
        clean = roster.finish(frames.repaired, cache, template)
        clean_path = f"{out_dir}/clean_data"
        write_parquet(counted(clean, observe.get("clean_data")), clean_path)
        clean_back = spark.read.parquet(clean_path)
        ledger_path = f"{out_dir}/validation_errors"
        write_csv(validation_ledger(frames, clean_back), ledger_path,
                  observation=observe.get("validation_errors"))
        marks = marks_with(stored_marks(spark, root, state_root), "employees",
                           latest_start_mark(clean_back), monotonic=monotonic_mark)
        marks_path = state.write_version(spark, f"{state_root}/load_marks", marks)
    finally:
        frames.staged.unpersist()
    return CleanRun(clean_path, ledger_path, marks_path, cache)


def counted(df: DataFrame, observation) -> DataFrame:
    """``df`` with a row count attached to ``observation`` (if any)."""
    if observation is None:
        return df
    return df.observe(observation, F.count(F.lit(1)).alias("rows"))


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LEDGER_SCHEMA).option("header", True).options(**QUOTING).csv(path)


def _run(spark: SparkSession, root: str, job: str, **kw) -> CleanRun:
    base = work_dir(spark, job)
    return run_clean_employees(spark, root, f"{base}/out", f"{base}/state", **kw)


# ------------------------------------------------------------------- the jobs

def clean_employees(spark: SparkSession, root: str) -> DataFrame:
    """Run the cleaning job and return the clean employee table it wrote."""
    return spark.read.parquet(_run(spark, root, "clean_employees").clean_path)


def employee_validation_errors(spark: SparkSession, root: str) -> DataFrame:
    """Run the cleaning job and return its row-level error ledger."""
    return read_ledger(spark, _run(spark, root, "employee_validation_errors").ledger_path)


def refresh_enrichment_cache(spark: SparkSession, root: str) -> DataFrame:
    """Stored profiles plus template profiles for unseen kept domains."""
    frames = roster_frames(spark, root)
    return refreshed_cache(spark, root, frames.kept, work_dir(spark, "refresh_enrichment_cache"))


def employee_load_mark(spark: SparkSession, root: str) -> DataFrame:
    """Load marks after the cleaning job, employees set to its latest start date."""
    return spark.read.parquet(_run(spark, root, "employee_load_mark").marks_path)


def monotonic_load_mark(spark: SparkSession, root: str) -> DataFrame:
    """As :func:`employee_load_mark`, but the mark never moves backwards."""
    return spark.read.parquet(_run(spark, root, "monotonic_load_mark", monotonic_mark=True).marks_path)


def clean_employees_reject_mode(spark: SparkSession, root: str) -> DataFrame:
    """Clean rows with a usable start date (titles filled before the rejection)."""
    return clean_roster(spark, root).filter(F.col("start_date").isNotNull())


def fill_titles_within_company(spark: SparkSession, root: str) -> DataFrame:
    """Titles filled only from earlier rows of the same company and name."""
    frames = roster_frames(spark, root, fill_partition=["company_ein", "full_name"])
    return frames.repaired.select("line_no", F.col("person_id").alias("employee_id"), "title")


def roster_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Observed distinct people per raw EIN graded against expected headcount."""
    observed = distinct_counts(load(spark, root, "employees"), "company_ein", "person_id")
    return grade_counts(observed, load(spark, root, "expected_headcount"))


def roster_mismatch_staged(spark: SparkSession, root: str) -> DataFrame:
    """Roster grading over the clean roster (deduplicated, validated, repaired)."""
    observed = distinct_counts(employed_people(spark, root), "company_ein", "employee_id")
    return grade_counts(observed, load(spark, root, "expected_headcount"))


def approx_company_headcount(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct people per raw EIN (null EIN is a group)."""
    return (load(spark, root, "employees").groupBy("company_ein")
            .agg(F.approx_count_distinct("person_id", rsd).cast("long").alias("approx_people")))


def store_dated_roster(employees: DataFrame, path: str) -> None:
    """Store roster rows with ``start_date`` as a date, partitioned by its month."""
    dated = roster.coerce_start_dates(employees)
    write_parquet(dated.withColumn("start_month", F.trunc("start_date", "month")), path, partition_by=["start_month"])


def started_after(spark: SparkSession, path: str, mark: str | None) -> DataFrame:
    """Rows of a stored roster that start later than ``mark``; all rows without a mark.

    Only the months from the mark on are read.
    """
    schema = T.StructType([T.StructField("start_date", T.DateType()) if f.name == "start_date" else f for f in EMPLOYEES])
    rows = spark.read.schema(schema.add("start_month", T.DateType())).parquet(path)
    if mark is not None:
        day = F.to_timestamp_ntz(F.lit(mark)).cast("date")
        rows = rows.where((F.col("start_month") >= F.trunc(day, "month")) & (F.col("start_date") > day))
    return rows.drop("start_month")


def incremental_employees(spark: SparkSession, root: str) -> DataFrame:
    """Roster rows whose start date is later than the stored mark, read from a stored roster with typed dates."""
    path = f"{work_dir(spark, 'incremental_employees')}/roster"
    store_dated_roster(load(spark, root, "employees"), path)
    marks = load(spark, root, "load_marks").where("source = 'employees'").take(1)
    return started_after(spark, path, marks[0]["last_ts"] if marks else None)


def _distinct_lines(spark: SparkSession, root: str) -> DataFrame:
    # Rows sharing a line_no are copies of one delivered line.
    return load(spark, root, "employees").dropDuplicates(["line_no"])


def normalize_employee_names(spark: SparkSession, root: str) -> DataFrame:
    """Single-spaced names with every run of letters capitalised."""
    return _distinct_lines(spark, root).select(
        "line_no", "full_name", title_case("full_name").alias("name_normalized"))


def employee_note_pairs(spark: SparkSession, root: str) -> DataFrame:
    """One row per roster line and note key (a later repeat of a key wins)."""
    lines = _distinct_lines(spark, root).select("line_no", "notes")
    parsed = with_notes_map(lines, "notes", "__notes")
    return parsed.select("line_no", F.explode("__notes").alias("note_key", "note_value"))


def note_key_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Lines and distinct values per note key."""
    pairs = employee_note_pairs(spark, root)
    return pairs.groupBy("note_key").agg(F.count_distinct("line_no").alias("lines"),
                                         F.count_distinct("note_value").alias("distinct_values"))


def email_rule_impact(spark: SparkSession, root: str, pattern: str = ONE_AT_PATTERN) -> DataFrame:
    """Roster lines whose email the rule ``pattern`` judges otherwise than the current one.

    Pass the same pattern to :func:`run_clean_employees` to clean by the new rule.
    """
    lines = _distinct_lines(spark, root).select(
        "line_no", "person_id", "email", email_valid("email").alias("valid_now"), email_valid("email", pattern).alias("valid_then"))
    return lines.where("valid_now != valid_then")


def email_domain_counts(spark: SparkSession, root: str) -> DataFrame:
    """Roster lines and people per email domain (any email holding an '@')."""
    lines = _distinct_lines(spark, root).filter(F.col("email").contains("@"))
    return (lines.withColumn("domain", email_domain("email")).groupBy("domain")
            .agg(F.count_distinct("line_no").alias("lines"),
                 F.count_distinct("person_id").alias("people")))


def _kept_with_domain(spark: SparkSession, root: str) -> DataFrame:
    frames = roster_frames(spark, root)
    return roster.with_domain(frames.kept)


def ein_domain_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Valid rows whose stated EIN differs from the lookup's EIN for their domain."""
    kept = _kept_with_domain(spark, root)
    lk = load(spark, root, "company_lookup").select(
        F.col("domain").alias("__d"), F.col("company_ein").alias("lookup_ein"))
    joined = kept.join(lk, kept["domain"] == lk["__d"], "inner")
    a, b = strip("company_ein"), strip("lookup_ein")
    return (joined.filter(F.col("company_ein").isNotNull() & F.col("lookup_ein").isNotNull()
                          & (a != "") & (b != "") & (a != b))
            .select("line_no", F.col("person_id").alias("employee_id"), "domain",
                    "company_ein", "lookup_ein"))


def unresolved_domains(spark: SparkSession, root: str) -> DataFrame:
    """Domains of valid rows whose missing EIN the lookup cannot fill."""
    kept = _kept_with_domain(spark, root)
    imputed = enrichment.impute_from_lookup(kept, load(spark, root, "company_lookup"))
    missing = imputed.filter(F.col("company_ein").isNull() | (F.col("company_ein") == ""))
    return missing.groupBy("domain").agg(F.count_distinct("line_no").alias("lines"),
                                         F.count_distinct("person_id").alias("people"))


def proposed_employers(kept: DataFrame, lookup: DataFrame, least_votes: int = 2) -> DataFrame:
    """Employers for email domains that ``lookup`` can't resolve, as their people's lines state them.

    Each person has one vote per domain: the employer of their latest line that names
    one.  An employer with ``least_votes`` and more than half of all is proposed;
    ``fills`` counts the lines that it would fill.
    """
    resolved = lookup.where(F.coalesce("company_ein", F.lit("")) != "").select("domain")
    lines = roster.with_domain(kept).where("domain IS NOT NULL").join(resolved, "domain", "left_anti")
    ein = strip("company_ein")
    votes = (lines.where(ein != "").groupBy("domain", "person_id").agg(F.max_by(ein, F.struct("updated_at", "line_no")).alias("company_ein"))
             .groupBy("domain", "company_ein").agg(F.count("*").alias("votes")))
    leading = votes.groupBy("domain").agg(F.max_by("company_ein", "votes").alias("company_ein"), F.max("votes").alias("votes"), F.sum("votes").alias("voters"))
    fills = lines.groupBy("domain").agg(F.count_if(F.coalesce("company_ein", F.lit("")) == "").alias("fills"))
    return leading.where((F.col("votes") >= least_votes) & (2 * F.col("votes") > F.col("voters"))).join(fills, "domain")


def extend_company_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Add the proposed employers to a stored company lookup; return the proposals.

    The roster cleaning takes the extended lookup when its folder is named as that of
    ``company_lookup``.
    """
    return run_extend_lookup(spark, root, work_dir(spark, "extend_company_lookup"))


def run_extend_lookup(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Write ``company_lookup`` with all proposals into ``folder``; filled entries stay as they are."""
    lookup = load(spark, root, "company_lookup")
    write_parquet(proposed_employers(kept_roster(spark, root), lookup), f"{folder}/proposals")
    proposals = spark.read.parquet(f"{folder}/proposals")
    added = proposals.select("domain", "company_ein")
    write_parquet(lookup.join(added, "domain", "left_anti").unionByName(added), table_path(folder, "company_lookup"))
    return proposals


def company_enriched(spark: SparkSession, root: str) -> DataFrame:
    """One record per lookup entry: employer, profile and clean headcount."""
    return enriched_companies(spark, root, employed_people(spark, root))


def enriched_companies(spark: SparkSession, root: str, clean: DataFrame) -> DataFrame:
    """Lookup entries with their profile and the headcount of the ``clean`` roster."""
    lookup = load(spark, root, "company_lookup").filter(
        F.col("company_ein").isNotNull() & (F.col("company_ein") != ""))
    with_profile = enrichment.attach_profiles(lookup, load(spark, root, "enrichment_cache"),
                                              template_profile(spark, root))
    people = distinct_counts(clean, "company_ein", "employee_id", "employees")
    exp = load(spark, root, "expected_headcount")
    out = with_profile.join(people, "company_ein", "left").join(exp, "company_ein", "left")
    return out.select("domain", "company_ein", "industry", "revenue", "headcount",
                      F.coalesce("employees", F.lit(0)).cast("long").alias("employees"),
                      "expected")


def monthly_headcount(spark: SparkSession, root: str) -> DataFrame:
    """Hires per company and month and the running headcount (nobody leaves)."""
    clean = employed_people(spark, root).filter(F.col("start_date").isNotNull())
    rows = clean.select(F.struct("company_ein").alias("g"), "company_ein", "employee_id",
                        F.trunc("start_date", "month").alias("month"))
    hires = rows.groupBy("g", "month").agg(F.first("company_ein").alias("company_ein"),
                                           F.count_distinct("employee_id").alias("hires"))
    firsts = (rows.groupBy("g", "employee_id").agg(F.min("month").alias("month"))
              .groupBy("g", "month").agg(F.count(F.lit(1)).alias("joined")))
    joined = hires.join(firsts, ["g", "month"], "left")
    w = Window.partitionBy("g").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return joined.select("company_ein", "month", F.col("hires").cast("long").alias("hires"),
                         F.sum(F.coalesce("joined", F.lit(0))).over(w).cast("long").alias("headcount"))


__all__ = ["clean_employees", "employee_validation_errors", "refresh_enrichment_cache",
           "employee_load_mark", "monotonic_load_mark", "clean_employees_reject_mode",
           "fill_titles_within_company", "roster_mismatch", "roster_mismatch_staged",
           "approx_company_headcount", "incremental_employees", "normalize_employee_names",
           "employee_note_pairs", "note_key_frequency", "email_domain_counts",
           "ein_domain_conflicts", "unresolved_domains", "company_enriched",
           "monthly_headcount"]


# ------------------------------------------------------ person versions

EMPLOYEE_COLUMNS = ["person_id", "full_name", "title", "email", "company_ein", "start_date",
                    "notes", "updated_at", "line_no"]
HISTORY_COLUMNS = ["line_no", "person_id", "full_name", "title", "email", "company_ein",
                   "start_date", "notes", "valid_from", "valid_to", "is_current"]
HISTORY_SCHEMA = T.StructType(
    [EMPLOYEES[c] for c in HISTORY_COLUMNS[:8]]
    + [T.StructField("valid_from", T.TimestampNTZType()), T.StructField("valid_to", T.TimestampNTZType()),
       T.StructField("is_current", T.BooleanType())])


def merge_employees(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Current table keyed by person_id: latest ``updated_at``, ties to the
    greatest ``line_no``.  Order and batching of merges do not matter."""
    return versions_mod.merge_latest(current, batch.select(*EMPLOYEE_COLUMNS), "person_id",
                                 ["updated_at", "line_no"])


def run_upsert_employees(spark: SparkSession, employees: DataFrame, state_root: str, batch: int | None = None) -> DataFrame:
    """Merge roster rows into the current table stored below ``state_root``; return that table.

    People are kept in buckets, and only those of the people in ``employees`` are
    rewritten.  A ``batch`` number counts once.
    """
    table = bucketed_table(spark, f"{state_root}/current", EMPLOYEES, "person_id", employees)
    table.merge(employees, merge_employees, batch)
    return table.read()


def upsert_employees(spark: SparkSession, root: str) -> DataFrame:
    """Merge the roster feed into a stored current table, one row per person."""
    return run_upsert_employees(spark, load(spark, root, "employees"), work_dir(spark, "upsert_employees"))


def merge_versions(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
    """All distinct versions of every person: one row per delivered line,
    dropping a line equal to a lower line in every column but ``line_no``."""
    rows = batch.select(*EMPLOYEE_COLUMNS)
    if stored is not None:
        rows = stored.select(*EMPLOYEE_COLUMNS).unionByName(rows)
    return drop_repeats_keep_first(rows.dropDuplicates(["line_no"]), "line_no")


def history_of(versions: DataFrame) -> DataFrame:
    """Validity ranges per person from their versions (unchanged repeats dropped)."""
    hist = versions_mod.change_history(
        versions, "person_id", ["updated_at", "line_no"],
        ["full_name", "title", "email", "company_ein", "start_date", "notes"], "updated_at")
    return hist.select(*HISTORY_COLUMNS)


def run_employee_history(spark: SparkSession, employees: DataFrame, state_root: str) -> DataFrame:
    """Add roster rows to the person history stored below ``state_root``; return the history.

    A second table keeps every distinct line, so a late version is placed exactly
    where it belongs.  Both are kept in buckets of people, and only those that the
    new rows touch are rebuilt.  A run that stops between the two tables is made
    good by running it again.
    """
    versions = bucketed_table(spark, f"{state_root}/versions", EMPLOYEES, "person_id", employees)
    touched = versions.merge(employees, merge_versions)
    history = StoredTable(spark, f"{state_root}/history", HISTORY_SCHEMA, versions.parts)
    history.change(history_of(versions.read(touched)), touched)
    return history.read()


def employee_history(spark: SparkSession, root: str) -> DataFrame:
    """Versioned history of each person with validity ranges."""
    return run_employee_history(spark, load(spark, root, "employees"), work_dir(spark, "employee_history"))


def company_identity_groups(spark: SparkSession, root: str) -> DataFrame:
    """EINs and email domains linked by the lookup or by valid roster rows,
    grouped into connected company identities named by their smallest EIN."""
    from coverwise.operators.graph import connected_components

    ein = strip("company_ein")
    lookup = load(spark, root, "company_lookup").filter(F.coalesce(ein, F.lit("")) != "")
    kept = _kept_with_domain(spark, root).filter(
        (F.coalesce(ein, F.lit("")) != "") & F.col("domain").isNotNull())
    # Node ids carry their kind first so that EINs sort before domains.
    pairs = lookup.select(F.concat(F.lit("1|"), "domain").alias("src"),
                          F.concat(F.lit("0|"), ein).alias("dst")).unionByName(
        kept.select(F.concat(F.lit("1|"), "domain").alias("src"),
                    F.concat(F.lit("0|"), ein).alias("dst")))
    labels = connected_components(pairs)
    return labels.select(
        F.substring("node", 3, 1 << 30).alias("node"),
        F.when(F.substring("node", 1, 1) == "0", "ein").otherwise("domain").alias("kind"),
        F.substring("label", 3, 1 << 30).alias("group_id"))


CHANGE_FIELDS = {"employer_change": "company_ein", "title_change": "title", "email_change": "email"}


def roster_change_events(spark: SparkSession, root: str) -> DataFrame:
    """Monthly employer, title and email changes from the person history.

    Each history row after a person's first is compared with the version
    before it; every differing field (null equal to null) is one event in
    the month the new version became valid.  Reports events and distinct
    people per month and kind.
    """
    hist = history_of(merge_versions(None, load(spark, root, "employees")))
    w = Window.partitionBy("person_id").orderBy("valid_from", "line_no")
    prev = hist.select("*", *[F.lag(c).over(w).alias(f"__p_{c}") for c in CHANGE_FIELDS.values()],
                       F.row_number().over(w).alias("__rn"))
    flags = F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col(f"__p_{c}")), F.lit(kind))
        for kind, c in CHANGE_FIELDS.items()]))
    events = (prev.filter(F.col("__rn") > 1)
              .select("person_id", F.trunc("valid_from", "month").alias("month"),
                      F.explode(flags).alias("event")))
    return events.groupBy("month", "event").agg(F.count(F.lit(1)).alias("changes"),
                                                F.count_distinct("person_id").alias("people"))
