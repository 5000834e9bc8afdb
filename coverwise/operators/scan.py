"""Ordered scans that split hot groups across tasks.

A plain window ``OVER (PARTITION BY company ORDER BY day)`` sends every row of
one company to one task; when one employer holds a third of the data that task
holds a third of the job.  The functions here compute "over all earlier rows"
aggregates in two levels instead:

1. rows are cut into chunks by a fixed function of the order key (a day, or a
   range of line numbers), and a window runs inside each (group, chunk);
2. each chunk is reduced to one summary row, a window over the much smaller
   summary carries the total of all earlier chunks, and a join on
   (group, chunk) hands it back to the rows.

Only associative aggregates qualify; ``max`` and ``sum`` cover everything the
jobs need: "previous row" is the max of an order-leading struct, "last
non-null value" is the max of ``struct(order, value)`` over non-null rows, and
island numbers are running sums of start flags.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GROUP = "__scan_group"
CHUNK = "__scan_chunk"

# Chunk number used for rows whose order key is null, so they sort last.
LAST_CHUNK = 2 ** 62


def day_chunk(day: Column) -> Column:
    """Chunk by calendar day; null days go last."""
    return F.coalesce(F.unix_date(day).cast("long"), F.lit(LAST_CHUNK))


# Null start days sort after every real day (unix days stay below 2**22).
_NO_START = 2 ** 40
# Length buckets per start day; the last one holds open (null) ends.
LENGTH_BUCKETS = 64


def interval_chunk(start: Column, end: Column, width_days: int = 30,
                   buckets: int = LENGTH_BUCKETS) -> Column:
    """Chunk intervals by start day, then by length in ``width_days`` steps.

    For a fixed start, a later end means a longer interval, so the chunk
    grows with the (start, end) order, nulls last.  Many plans starting on
    the same day are split into up to ``buckets`` chunks, while one group
    never has more than ``buckets`` chunks per calendar day.
    """
    day = F.coalesce(F.unix_date(start).cast("long"), F.lit(_NO_START))
    length = F.floor(F.datediff(end, start) / F.lit(width_days))
    # greatest/least skip nulls, so the open-end bucket is chosen explicitly.
    bucket = F.when(end.isNull(), F.lit(buckets - 1)).otherwise(
        F.least(F.greatest(length, F.lit(0)), F.lit(buckets - 2))).cast("long")
    return day * F.lit(buckets) + bucket


def range_chunk(key: Column, width: int) -> Column:
    """Chunk a numeric order key into ranges of ``width``; nulls go last."""
    return F.coalesce(F.floor(key / F.lit(width)).cast("long"), F.lit(LAST_CHUNK))


def nulls_last_key(*cols: str) -> list[Column]:
    """Struct fields that order ``cols`` ascending with nulls last."""
    out = []
    for i, c in enumerate(cols):
        out += [F.col(c).isNull().alias(f"k{i}n"), F.col(c).alias(f"k{i}")]
    return out


def _agg(kind: str, c: Column) -> Column:
    if kind == "max":
        return F.max(c)
    if kind == "sum":
        return F.sum(c)
    raise ValueError(f"unsupported scan aggregate {kind!r}")


def _combine(kind: str, inner: Column, carried: Column) -> Column:
    if kind == "max":
        return F.greatest(inner, carried)
    return F.when(inner.isNull() & carried.isNull(), F.lit(None)).otherwise(
        F.coalesce(inner, F.lit(0)) + F.coalesce(carried, F.lit(0)))


def exclusive_prefix(df: DataFrame, group_cols: list[str], order_cols: list[Column],
                     chunk: Column, aggs: dict[str, tuple[Column, str]]) -> DataFrame:
    """Add one column per entry of ``aggs``: the aggregate of the value over all
    rows of the same group that come strictly before the row.

    ``order_cols`` orders rows inside a chunk; ``chunk`` must grow with the
    order (every row of chunk c precedes every row of chunk c + 1).  Group
    columns compare null-equal-null.  Rows whose order keys tie are ordered
    arbitrarily, so callers put every value they read into the order key.
    """
    group = F.struct(*[F.col(c) for c in group_cols]) if group_cols else F.lit(0)
    base = df.withColumn(GROUP, group).withColumn(CHUNK, chunk)

    inner_w = (Window.partitionBy(GROUP, CHUNK).orderBy(*order_cols)
               .rowsBetween(Window.unboundedPreceding, -1))
    rows = base
    for name, (value, kind) in aggs.items():
        rows = rows.withColumn(f"__in_{name}", _agg(kind, value).over(inner_w))

    totals = base.groupBy(GROUP, CHUNK).agg(
        *[_agg(kind, value).alias(f"__tot_{name}") for name, (value, kind) in aggs.items()])
    carry_w = (Window.partitionBy(GROUP).orderBy(CHUNK)
               .rowsBetween(Window.unboundedPreceding, -1))
    carried = totals.select(GROUP, CHUNK, *[
        _agg(kind, F.col(f"__tot_{name}")).over(carry_w).alias(f"__carry_{name}")
        for name, (_, kind) in aggs.items()])

    out = rows.join(carried, [GROUP, CHUNK], "inner")
    for name, (_, kind) in aggs.items():
        out = out.withColumn(name, _combine(kind, F.col(f"__in_{name}"), F.col(f"__carry_{name}")))
    drop = [GROUP, CHUNK] + [f"__in_{n}" for n in aggs] + [f"__carry_{n}" for n in aggs]
    return out.drop(*drop)


def previous_row(df: DataFrame, group_cols: list[str], order_cols: list[str],
                 payload: list[str], chunk: Column, name: str = "prev") -> DataFrame:
    """Add struct column ``name`` holding ``payload`` of the previous row in
    ``order_cols`` order (ascending, nulls last) within each group; null for
    the first row.  Payload columns should be part of the order key."""
    key = nulls_last_key(*order_cols)
    packed = F.struct(*key, *[F.col(p).alias(f"p_{p}") for p in payload])
    order = [F.col(c).asc_nulls_last() for c in order_cols]
    out = exclusive_prefix(df, group_cols, order, chunk, {name: (packed, "max")})
    return out.withColumn(name, F.when(F.col(name).isNotNull(), F.struct(
        *[F.col(name)[f"p_{p}"].alias(p) for p in payload])))


def last_non_null_before(df: DataFrame, group_cols: list[str], order_col: str,
                         value_col: str, chunk: Column, name: str) -> DataFrame:
    """Add column ``name``: the last non-null ``value_col`` among earlier rows
    (ordered by the non-null ``order_col``) of the same group."""
    packed = F.when(F.col(value_col).isNotNull(), F.struct(F.col(order_col).alias("o"),
                                                          F.col(value_col).alias("v")))
    out = exclusive_prefix(df, group_cols, [F.col(order_col)], chunk, {name: (packed, "max")})
    return out.withColumn(name, F.col(name)["v"])
