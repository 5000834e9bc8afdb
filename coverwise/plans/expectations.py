"""Declared expectations on the raw feeds, checked before they are loaded."""

from __future__ import annotations

from decimal import Decimal
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coverwise.functions.text import coerce_iso_date, email_valid, strip
from coverwise.plans.common import load
from coverwise.plans.roster_sql import EMAIL_IS_VALID, START_DATE, strip_sql
from coverwise.sources.tables import SCHEMAS, table_path


class Expectation(NamedTuple):
    """At most ``tolerated`` of the table's rows may fail ``rule`` in ``column``.

    Rules: ``filled`` (neither null nor blank), ``valid`` (an email or start date that
    the roster cleaning accepts), ``unique`` (no other row has the value) and ``known``
    (the expected headcounts list the employer).
    """

    table: str
    column: str
    rule: str
    tolerated: str = "0.01"


EXPECTATIONS = [
    *(Expectation(table, "company_ein", rule) for table in ("employees", "plans", "claims") for rule in ("filled", "known")),
    Expectation("plans", "carrier_name", "filled"), Expectation("plans", "start_date", "filled"),
    Expectation("claims", "service_date", "filled"), Expectation("claims", "amount", "filled"),
    Expectation("employees", "email", "valid"), Expectation("employees", "start_date", "valid"),
    Expectation("employees", "person_id", "unique"), Expectation("claims", "claim_id", "unique"),
]


def failing_sql(e: Expectation) -> str:
    """DuckDB query for the number of rows that fail ``e``."""
    text = strip_sql(f"{e.column}::VARCHAR")
    if e.rule == "unique":
        return f"SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM {e.table} WHERE {e.column} IS NOT NULL GROUP BY {e.column}) WHERE n > 1"
    fails = {
        "filled": f"coalesce({text}, '') = ''",
        "known": f"{text} <> '' AND {text} NOT IN (SELECT {strip_sql('company_ein')} FROM expected_headcount)",
        "valid": f"NOT {EMAIL_IS_VALID}" if e.column == "email" else f"({START_DATE}) IS NULL",
    }
    return f"SELECT count(*) FROM {e.table} WHERE {fails[e.rule]}"


# Rows and failing rows of every declared expectation.
FEED_EXPECTATIONS_SQL = "SELECT *, failing * 100 <= rows AS met FROM (" + " UNION ALL ".join(
    f"SELECT '{e.table}' AS table_name, '{e.column}' AS column_name, '{e.rule}' AS rule, (SELECT count(*) FROM {e.table}) AS rows, ({failing_sql(e)}) AS failing"
    for e in EXPECTATIONS) + ")"


class FeedRejected(RuntimeError):
    """Raised to stop the loads that follow when an expectation isn't met."""


def _row_fails(column: str, rule: str) -> Column:
    value = F.col(column)
    if rule == "filled":
        return value.isNull() | (strip(value.cast("string")) == "")
    if rule == "valid":
        return {"email": ~email_valid(column), "start_date": coerce_iso_date(column).isNull()}[column]
    raise ValueError(f"unknown rule {rule!r}")


def _failing_values(rows: DataFrame, column: str, rule: str, employers: DataFrame) -> DataFrame:
    """Number of failing rows by the rules that compare rows; values are counted before they are compared."""
    value = strip(column) if rule == "known" else F.col(column)
    counts = rows.groupBy(value.alias("value")).agg(F.count("*").alias("n")).where("value IS NOT NULL")
    failing = counts.where("n > 1") if rule == "unique" else counts.where("value != ''").join(employers, "value", "left_anti")
    return failing.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("failing"))


def check_feeds(spark: SparkSession, root: str, expectations: list[Expectation] = EXPECTATIONS) -> DataFrame:
    """One row per expectation: all rows of its table, those that fail, and whether it is met.

    A column that is missing or has another type than declared fails in every row and
    is not met, even if the table is empty.
    """
    employers = load(spark, root, "expected_headcount").select(strip("company_ein").alias("value")).distinct()
    results = []
    for table in dict.fromkeys(e.table for e in expectations):
        own = [e for e in expectations if e.table == table]
        found = {f.name: f.dataType for f in spark.read.parquet(table_path(root, table)).schema}
        readable = {e for e in own if found.get(e.column) == SCHEMAS[table][e.column].dataType}
        rows = load(spark, root, table)
        single = [e for e in own if e in readable and e.rule in ("filled", "valid")]
        counts = rows.agg(F.count("*").alias("rows"), *(F.count_if(_row_fails(e.column, e.rule)).alias(f"{e.column} {e.rule}") for e in single))
        for e in own:
            if e in single:
                result = counts.select("rows", F.col(f"`{e.column} {e.rule}`").alias("failing"))
            elif e in readable:
                result = counts.select("rows").join(_failing_values(rows, e.column, e.rule, employers))
            else:
                result = counts.select("rows", F.col("rows").alias("failing"))
            allowed = F.col("rows") * F.lit(Decimal(e.tolerated))
            results.append(result.select(F.lit(table).alias("table_name"), F.lit(e.column).alias("column_name"), F.lit(e.rule).alias("rule"), "rows",
                                         F.col("failing").cast("long").alias("failing"), (F.lit(e in readable) & (F.col("failing") <= allowed)).alias("met")))
    return reduce(DataFrame.unionByName, results)


def feed_expectations(spark: SparkSession, root: str) -> DataFrame:
    """Check the raw feeds against the declared expectations."""
    return check_feeds(spark, root)


def require_expectations(spark: SparkSession, root: str, expectations: list[Expectation] = EXPECTATIONS) -> None:
    """Raise :class:`FeedRejected` unless all expectations are met; pass it as a check of a load."""
    broken = [f"{r.table_name}.{r.column_name} {r.rule}" for r in check_feeds(spark, root, expectations).where("NOT met").collect()]
    if broken:
        raise FeedRejected(f"expectations not met: {', '.join(broken)}")
