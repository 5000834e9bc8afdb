"""Column profiles of the raw feeds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverwise.plans.common import load
from coverwise.sources.tables import SCHEMAS

FEEDS = ["employees", "plans", "claims"]

# Rows, nulls, different values and the greatest number of rows with one value, per column.
FEED_PROFILE_SQL = " UNION ALL ".join(f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, coalesce(sum(n), 0)::BIGINT AS rows,
       coalesce(sum(n) FILTER (v IS NULL), 0)::BIGINT AS nulls, count(v) AS distinct_values,
       coalesce(max(n) FILTER (v IS NOT NULL), 0)::BIGINT AS most_repeated
FROM (SELECT {column} AS v, count(*) AS n FROM {table} GROUP BY 1)
""" for table in FEEDS for column in SCHEMAS[table].names)


def profile_column(table: DataFrame, column: str) -> DataFrame:
    """One row: rows, nulls, different values and the row count of the most frequent value."""
    values = table.groupBy(F.col(column).alias("value")).agg(F.count("*").alias("n"))
    missing = F.col("value").isNull()
    counts = {"rows": F.sum("n"), "nulls": F.sum(F.when(missing, F.col("n"))), "distinct_values": F.count("value"),
              "most_repeated": F.max(F.when(~missing, F.col("n")))}
    return values.agg(*(F.coalesce(count, F.lit(0)).alias(name) for name, count in counts.items()))


def feed_profile(spark: SparkSession, root: str) -> DataFrame:
    """Profile every column of the raw feeds, to trace growth in volume to repeated rows or keys.

    Each column is read and counted on its own, so no row is multiplied by the
    number of its columns.
    """
    return reduce(DataFrame.unionByName, (
        profile_column(load(spark, root, table), column).select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "*")
        for table in FEEDS for column in SCHEMAS[table].names))
