"""Rule checks that list every broken rule of every failing row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def broken_rules(df: DataFrame, rules: dict[str, Column], name: str = "rule") -> DataFrame:
    """One row per (input row, broken rule), in a single pass.

    ``rules`` maps a rule name to a predicate that is true when the row
    breaks it; null predicates count as passing.
    """
    flags = F.array_compact(F.array(*[F.when(pred, F.lit(rule)) for rule, pred in rules.items()]))
    return df.select("*", F.explode(flags).alias(name))


def split_by_rules(df: DataFrame, rules: dict[str, Column]) -> tuple[DataFrame, DataFrame]:
    """``(passing, quarantined)``: rows breaking no rule, and one row per
    broken rule of the others."""
    any_broken = F.lit(False)
    for pred in rules.values():
        any_broken = any_broken | F.coalesce(pred, F.lit(False))
    return df.filter(~any_broken), broken_rules(df, rules)
