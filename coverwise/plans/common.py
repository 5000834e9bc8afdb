"""Shared helpers for the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coverwise.sources.tables import read_table, require_single_row


def load(spark: SparkSession, root: str | dict[str, str], name: str) -> DataFrame:
    return read_table(spark, root, name)


def template_profile(spark: SparkSession, root: str | dict[str, str]) -> dict:
    """The one-row enrichment template as a plain dict of profile values."""
    row = require_single_row(load(spark, root, "enrichment_template"), "enrichment_template")
    resp = row["sample_response"]
    return {} if resp is None else resp.asDict()
