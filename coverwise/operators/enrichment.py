"""Lookups, company profiles and the stored profile cache.

Dimension tables here are keyed by email domain.  They grow with the number
of companies, not with roster volume, but nothing bounds them, so they are
joined without hints: Spark broadcasts the ones that are small at run time and
splits skewed keys of the others.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PROFILE_FIELDS = ["industry", "revenue", "headcount"]

def require_unique(dim: DataFrame, key: str, what: str) -> None:
    """Fail when a dimension repeats a key: a join would multiply rows."""
    dup = dim.groupBy(key).count().filter("count > 1").limit(1).collect()
    if dup:
        raise ValueError(f"{what} repeats key {key}={dup[0][key]!r}")


def impute_from_lookup(df: DataFrame, lookup: DataFrame, key: str = "domain",
                       target: str = "company_ein") -> DataFrame:
    """Fill a null or empty ``target`` from ``lookup`` by ``key``.

    A listed key always gives the lookup's value (even a null one); an
    unlisted key, or a present target (blanks included), is left alone.
    """
    lk = lookup.select(F.col(key).alias("__lk"), F.col(target).alias("__lv"),
                       F.lit(True).alias("__listed"))
    joined = df.join(lk, df[key] == lk["__lk"], "left")
    missing = F.col(target).isNull() | (F.col(target) == "")
    fixed = F.when(missing & F.col("__listed").isNotNull(), F.col("__lv")).otherwise(F.col(target))
    return joined.withColumn(target, fixed).drop("__lk", "__lv", "__listed")


def attach_profiles(df: DataFrame, cache: DataFrame, template: dict, key: str = "domain") -> DataFrame:
    """Add profile columns: the cached row for the key, else the template."""
    c = cache.select(F.col(key).alias("__ck"), *[F.col(f).alias(f"__c_{f}") for f in PROFILE_FIELDS])
    joined = df.join(c, df[key] == c["__ck"], "left")
    for f in PROFILE_FIELDS:
        joined = joined.withColumn(f, F.when(F.col("__ck").isNotNull(), F.col(f"__c_{f}"))
                                   .otherwise(F.lit(template.get(f)).cast("string")))
    return joined.drop("__ck", *[f"__c_{f}" for f in PROFILE_FIELDS])


def unseen_keys(keys: DataFrame, stored: DataFrame, key: str = "domain") -> DataFrame:
    """Distinct non-null keys that ``stored`` does not hold yet (exact match)."""
    k = keys.select(key).filter(F.col(key).isNotNull()).distinct()
    return k.join(stored.select(key), key, "left_anti")


def template_profiles(keys: DataFrame, template: dict, key: str = "domain") -> DataFrame:
    """Resolve keys to the template profile (the profile service's default
    answer for a company it has not profiled yet), stamped with the run time."""
    return keys.select(F.col(key), *[F.lit(template.get(f)).cast("string").alias(f)
                                     for f in PROFILE_FIELDS],
                       F.localtimestamp().alias("cached_at"))


def resolve_with_retry(keys: DataFrame, resolver: Callable[[str], dict], key: str = "domain",
                       tries: int = 3, first_wait: float = 0.5, partitions: int = 256) -> DataFrame:
    """Call ``resolver(key) -> profile dict`` once per key, inside the tasks.

    A failing call is retried up to ``tries`` times in all, waiting
    ``first_wait`` seconds and doubling the wait each time; the last failure
    fails the task and so the run.  Keys are spread over ``partitions`` tasks, as
    calls wait for the service.  Spark may rerun a task, so resolvers must
    be safe to call twice for the same key.  Column ``tries`` counts the calls.
    """
    schema = T.StructType([T.StructField(key, T.StringType())] +
                          [T.StructField(f, T.StringType()) for f in PROFILE_FIELDS] +
                          [T.StructField("tries", T.IntegerType())])

    def call(k: str) -> tuple[dict, int]:
        wait = first_wait
        for attempt in range(1, tries + 1):
            try:
                return resolver(k) or {}, attempt
            except Exception:
                if attempt == tries:
                    raise
                time.sleep(wait)
                wait *= 2
        raise RuntimeError("unreachable")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for k in pdf[key]:
                prof, calls = call(k)
                rows.append({key: k, "tries": calls, **{f: (None if prof.get(f) is None else str(prof.get(f)))
                                        for f in PROFILE_FIELDS}})
            yield pd.DataFrame(rows, columns=schema.names)

    resolved = keys.select(key).repartition(partitions, key).mapInPandas(run, schema)
    return resolved.withColumn("cached_at", F.localtimestamp())
