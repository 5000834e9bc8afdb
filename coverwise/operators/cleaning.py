"""Staging: typed columns, duplicate removal and fills."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverwise.operators.scan import last_non_null_before, range_chunk

# Line numbers per chunk for table-wide ordered scans.
LINE_CHUNK = 1 << 16
# Rows that one task takes of a table that is dealt out by a key.
ROWS_PER_TASK = 500_000


def deal_out(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """Shuffle ``df`` by ``keys`` into one task for every ``ROWS_PER_TASK`` of ``rows``,
    one for each core at least.

    Aggregates and windows over these keys then hold a bounded part of the table in each
    task, however large it is.
    """
    return df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK)), *keys)


def distinct_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row over all columns, null equal to null.

    Runs as a hash aggregate with a map-side partial step, so a large group of
    copies is collapsed before it is shuffled.
    """
    return df.dropDuplicates()


def drop_repeats_keep_first(df: DataFrame, order_col: str) -> DataFrame:
    """Drop rows equal to an earlier row (lower ``order_col``) in every other column."""
    others = [c for c in df.columns if c != order_col]
    return df.groupBy(*others).agg(F.min(order_col).alias(order_col)).select(*df.columns)


def forward_fill(df: DataFrame, value_col: str, order_col: str,
                 group_cols: list[str] | None = None, chunk_width: int = LINE_CHUNK) -> DataFrame:
    """Replace a null ``value_col`` with the last non-null value of an earlier
    row (by the non-null, unique ``order_col``); leading nulls stay.

    Without ``group_cols`` the fill runs across the whole table, yet no task
    ever holds more than one chunk of ``chunk_width`` order values.
    """
    filled = last_non_null_before(df, list(group_cols or []), order_col, value_col,
                                  range_chunk(F.col(order_col), chunk_width), "__fill")
    return filled.withColumn(value_col, F.coalesce(F.col(value_col), F.col("__fill"))).drop("__fill")
