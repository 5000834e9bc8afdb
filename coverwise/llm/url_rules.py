"""URL filtering against a table of host and path rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Host, path and verdict of the standard page rules.
PAGE_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
              ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``; A-Z in lower case."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, path), 256)


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
               default: str = "allow") -> DataFrame:
    """``id, host, path, rule, verdict`` of every row of ``pages``.

    ``rules`` has columns ``host, path, verdict``.  A rule fits its host and all
    subdomains when the URL's path starts with the rule's path.  The longest
    fitting rule decides; of two as long, the one with the longer host, and of
    repeated rules the first verdict in the alphabet.  URLs without a fitting
    rule, null ones and those without a host take ``default``.

    Each URL is expanded into expressions: a host suffix of as many labels and
    a path prefix of as many characters as some rule has.  Expressions and
    rules meet in an equi-join on the first eight digits of their digests;
    the full digests then confirm a hit.  Hits are settled once per URL, so a
    URL that many rows share costs one row after the partial aggregation.
    """
    rules = rules.select("host", "path", "verdict").where("host is not null and path is not null").select(
        "*", _digest(F.col("host"), F.col("path")).alias("rule_digest"))
    rules = rules.withColumn("rule_prefix", F.substring("rule_digest", 1, 8)).select(
        F.struct(F.length("host") + F.length("path"), F.length("host")).alias("weight"),
        F.concat("host", "path").alias("rule"), F.col("verdict").alias("rule_verdict"), "rule_digest", "rule_prefix",
        F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("chars"))
    # One row for each shape that rules have: a few hundred at most, however many rules there are.
    shapes = rules.select("labels", "chars").distinct().collect()
    url = F.col("url")
    named = pages.select(pages[id_col].alias("id"), pages[url_col].alias("url")).select(
        "id", url_host(url).alias("host"), url_path(url).alias("path"))
    expressions = F.array(*(F.when(F.length("path") >= shape.chars, _digest(
        F.substring_index("host", ".", -shape.labels), F.substring("path", 1, shape.chars))) for shape in shapes))
    if not shapes:
        return named.select("*", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))
    hits = (named.select("host", "path", F.explode(expressions).alias("digest")).where("digest is not null")
            .withColumn("prefix", F.substring("digest", 1, 8))
            .join(rules, (F.col("prefix") == F.col("rule_prefix")) & (F.col("digest") == F.col("rule_digest"))))
    order = F.struct("weight", F.col("rule"))
    best = (hits.groupBy("host", "path", "rule", "weight").agg(F.min("rule_verdict").alias("found"))
            .groupBy("host", "path").agg(F.max_by(F.struct("rule", "found"), order).alias("hit")))
    return named.join(best, ["host", "path"], "left").select(
        "id", "host", "path", F.col("hit.rule").alias("rule"), F.coalesce("hit.found", F.lit(default)).alias("verdict"))


def page_url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    return judge_urls(spark.read.parquet(f"{sf_dir}/pages.parquet"), rules).withColumnRenamed("id", "page_id")
