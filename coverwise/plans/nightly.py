"""The nightly run: three reports, the clean roster and the state updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession

from coverwise.plans import reports, roster_sql
from coverwise.plans.roster import roster_mismatch, run_clean_employees
from coverwise.session import work_dir
from coverwise.sources.sinks import write_parquet
from coverwise.sources.tables import (NULL_TOKENS, SCHEMAS, csv_columns, read_csv_ordered, read_csv_typed, read_json_lookup, table_path,
                                      without_tokens)

# Row counts of the five outputs, from the statements of each output.
BENEFITS_NIGHTLY_RUN_SQL = f"""
SELECT 'sql_gaps' AS output, COUNT(*) AS rows FROM ({reports.COVERAGE_GAPS_SQL})
UNION ALL SELECT 'sql_spikes', COUNT(*) FROM ({reports.COST_SPIKES_SQL})
UNION ALL SELECT 'sql_roster', COUNT(*) FROM (SELECT DISTINCT company_ein FROM employees) FULL JOIN expected_headcount USING (company_ein)
UNION ALL SELECT 'clean_data', COUNT(*) FROM ({roster_sql.CLEAN_EMPLOYEES_SQL})
UNION ALL SELECT 'validation_errors', COUNT(*) FROM ({roster_sql.EMPLOYEE_VALIDATION_ERRORS_SQL})
"""

OUTPUTS = ["sql_gaps", "sql_spikes", "sql_roster", "clean_data", "validation_errors"]


def run_nightly(spark: SparkSession, root: str | dict[str, str], out_dir: str, state_root: str,
                resolver=None, null_tokens: list[str] | None = None) -> dict[str, int]:
    """Build and write all five outputs, then update stored state.

    The reports read the raw tables.  Each output's row count is observed
    while it is written, so no output is computed twice.  Any failing write
    raises and fails the whole run.  New profiles join the stored cache before
    the clean roster uses them; the employees load mark is written after all five
    outputs.  A rerun after a stop gives the same outputs and state.  The roster
    cleaning takes texts in ``null_tokens`` as missing.
    """
    obs = {name: Observation(name) for name in OUTPUTS}
    reports.write_report(reports.coverage_gaps(spark, root), f"{out_dir}/sql_gaps",
                         "company_name", "gap_start", observation=obs["sql_gaps"])
    reports.write_report(reports.cost_spikes(spark, root), f"{out_dir}/sql_spikes",
                         "company_name", "window_start", observation=obs["sql_spikes"])
    reports.write_report(roster_mismatch(spark, root), f"{out_dir}/sql_roster",
                         "company_name", observation=obs["sql_roster"])
    run_clean_employees(spark, root, out_dir, state_root, resolver=resolver,
                        observe={"clean_data": obs["clean_data"],
                                 "validation_errors": obs["validation_errors"]},
                        null_tokens=null_tokens)
    return {name: int(obs[name].get.get("rows", 0)) for name in OUTPUTS}


def stage_delivery(spark: SparkSession, files: str, staged: str) -> None:
    """Write the tables delivered as CSV and JSON files in ``files`` as typed Parquet in ``staged``.

    An empty field is null.  A missing file, or a number or date that does not
    parse, fails the run.  A roster without line numbers gets them from its file order.
    """
    for name in ("employees", "plans", "claims"):
        path, schema = f"{files}/{name}.csv", SCHEMAS[name]
        numbered = name != "employees" or "line_no" in csv_columns(spark, path)
        rows = read_csv_typed(spark, path, schema) if numbered else read_csv_ordered(spark, path, schema, null_tokens=[""], strict=True)
        rows = rows.select(*schema.names)
        write_parquet(without_tokens(rows, [""]), table_path(staged, name))
    write_parquet(read_json_lookup(spark, f"{files}/company_lookup.json"), table_path(staged, "company_lookup"))
    template = spark.read.schema(SCHEMAS["enrichment_template"]).option("multiLine", True).json(f"{files}/enrichment_template.json")
    write_parquet(template, table_path(staged, "enrichment_template"))


def run_from_files(spark: SparkSession, files: str, root: str, out_dir: str, state_root: str, resolver=None) -> dict[str, int]:
    """The nightly run over delivered files; tables that are not delivered come from ``root``.

    ``files`` holds ``employees.csv``, ``plans.csv``, ``claims.csv``,
    ``company_lookup.json`` and ``enrichment_template.json``.  They are parsed once,
    and the reports and the roster cleaning read the typed copies.
    """
    staged = work_dir(spark, "delivery")
    stage_delivery(spark, files, staged)
    delivered = ("employees", "plans", "claims", "company_lookup", "enrichment_template")
    folders = {name: staged if name in delivered else root for name in SCHEMAS}
    return run_nightly(spark, folders, out_dir, state_root, resolver, NULL_TOKENS)


def benefits_nightly_run(spark: SparkSession, root: str) -> DataFrame:
    """Run the nightly job and report the rows written per output."""
    base = work_dir(spark, "benefits_nightly_run")
    counts = run_nightly(spark, root, f"{base}/out", f"{base}/state")
    return spark.createDataFrame([(k, counts[k]) for k in OUTPUTS], "output string, rows bigint")
