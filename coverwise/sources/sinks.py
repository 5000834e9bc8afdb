"""Writers for reports, clean tables and partitioned stores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_csv(df: DataFrame, path: str, order_by: list[Column] | None = None,
              single_file: bool = False, observation=None) -> None:
    """Overwrite ``path`` with CSV part files that carry a header.

    Values keep their surrounding spaces.  ``order_by`` sorts the output
    globally (a range-partitioned sort, so part files are in order);
    ``single_file`` is for small reports only.  ``observation`` receives the
    number of rows written (counted after the sort, whose sampling pass would
    otherwise count rows twice).
    """
    out = df
    if order_by:
        out = out.orderBy(*order_by)
    if observation is not None:
        out = out.observe(observation, F.count(F.lit(1)).alias("rows"))
    if single_file:
        out = out.coalesce(1)
    (out.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path))


def cluster_for_partitions(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Shuffle rows so each output partition is written by as few tasks as its size allows.

    Without this every task writes a file into every partition it holds.  The
    hint lets adaptive execution split a large partition over many tasks.
    """
    return df.hint("rebalance", *partition_by)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  mode: str = "overwrite") -> None:
    """Write Parquet; with ``partition_by`` only the partitions present are
    replaced, and rows are first clustered by partition (see
    :func:`cluster_for_partitions`)."""
    if partition_by:
        df = cluster_for_partitions(df, partition_by)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def nulls_last(*cols: str) -> list[Column]:
    """Ascending sort keys with nulls last, as reports are ordered."""
    return [F.col(c).asc_nulls_last() for c in cols]
