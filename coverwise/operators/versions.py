"""Latest-version merges and versioned history of keyed records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, order_cols: list[str]) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order_cols`` (compared
    left to right).  Runs as an aggregate of ``max(struct(order, other columns))`` with a
    map-side partial step, so a key delivered millions of times never has to
    fit in one task, and merging the same rows in any batches gives the same
    result (max is associative, commutative and idempotent)."""
    packed = F.struct(*order_cols, *[c for c in df.columns if c != key and c not in order_cols])
    return df.groupBy(key).agg(F.max(packed).alias("__m")).select(key, "__m.*").select(*df.columns)


def merge_latest(current: DataFrame | None, batch: DataFrame, key: str,
                 order_cols: list[str]) -> DataFrame:
    """The current table after merging ``batch``: an older version never
    replaces a newer one, and replaying a batch changes nothing.

    Only keys present in the batch are re-aggregated; rows of other keys are
    carried over by an anti-join on the batch's keys.
    """
    if current is None:
        return latest_per_key(batch, key, order_cols)
    keys = batch.select(F.col(key).alias("__key")).distinct()
    match = current[key] == keys["__key"]
    untouched = current.join(keys, match, "left_anti")
    touched = current.join(keys, match, "left_semi").unionByName(batch)
    return untouched.unionByName(latest_per_key(touched, key, order_cols))


def change_history(df: DataFrame, key: str, order_cols: list[str], compare_cols: list[str],
                   time_col: str) -> DataFrame:
    """Validity ranges per ``key``.

    Rows are ordered by ``order_cols``; a row equal to the one just before it
    in every ``compare_cols`` (null equal to null) is dropped.  Each kept row
    gets ``valid_from`` = its ``time_col``, ``valid_to`` = the next kept row's
    ``time_col`` (null for the last) and ``is_current``.  Windows run per key,
    whose versions are few.
    """
    w = Window.partitionBy(key).orderBy(*order_cols)
    packed = F.struct(*[F.col(c) for c in compare_cols])
    prev = F.lag(packed).over(w)
    first = F.row_number().over(w) == 1
    marked = df.withColumn("__same", ~first & F.coalesce(prev.eqNullSafe(packed), F.lit(False)))
    kept = marked.filter(~F.col("__same")).drop("__same")
    nxt = F.lead(time_col).over(w)
    return (kept.withColumn("valid_from", F.col(time_col))
            .withColumn("valid_to", nxt)
            .withColumn("is_current", F.col("valid_to").isNull()))
