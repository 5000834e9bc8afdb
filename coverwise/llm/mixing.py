"""Mix documents to target shares by iterative proportional fitting."""

from __future__ import annotations

import os
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coverwise.llm.token_counts import count_tokens
from coverwise.session import work_dir

OTHER = "(other)"
ROUNDS, CLOSE = 1_000, 1e-10

# What a document is about, by the first pattern that occurs in it.
TOPICS = {"tables": r"\|[^\n|]*\|", "software": r"(?i)licen[sc]ed? under|copyright|def |\{"}
# Token shares of the standard mix, and the part of all tokens that it holds.
BUDGET = 0.75
TARGETS = {
    "source": {"src0": 0.30},
    "lang": {"en": 0.55, "de": 0.17, "fr": 0.16, "es": 0.12},
    "topic": {"tables": 0.05, "software": 0.10},
}


def rake(observed: np.ndarray, targets: list[np.ndarray]) -> np.ndarray:
    """Scale the cells of ``observed`` until each axis has its target sums.

    Axes are fitted in turns until no cell changes.  No cell exceeds what was
    observed, as nothing is repeated: a target beyond the supply takes all of it.
    """
    fitted = observed.astype(float)
    for _ in range(ROUNDS):
        before = fitted
        for axis, target in enumerate(targets):
            sums = fitted.sum(tuple(i for i in range(fitted.ndim) if i != axis))
            scale = np.divide(target, sums, out=np.zeros_like(sums), where=sums > 0)
            fitted = np.minimum(fitted * scale.reshape([-1 if i == axis else 1 for i in range(fitted.ndim)]), observed)
        if np.abs(fitted - before).max() <= CLOSE * observed.sum():
            break
    return fitted


def _class(value: Column, names: dict[str, float]) -> Column:
    return F.when(value.isin(*names), value).otherwise(OTHER) if names else F.lit(OTHER)


def _target(sums: np.ndarray, shares: dict[str, float]) -> np.ndarray:
    """Target sums of an axis whose last place is everything not named.

    Names take their stated share.  When the shares of the names that occur, and
    of the rest if there is any, do not add up to one, they are scaled alike.
    """
    wanted = np.array([*shares.values(), 0.0]) * (sums > 0)
    if sums[-1] > 0:
        wanted[-1] = max(1 - sum(shares.values()), sums[-1] / sums.sum())
    return wanted / wanted.sum() * sums.sum()


def mixing_probability(docs: DataFrame, features: dict[str, Column], tokens: Column,
                       targets: dict[str, dict[str, float]], budget: float) -> Column:
    """The probability with which each row of ``docs`` belongs in the mix.

    ``features`` gives a column for each axis, ``targets`` the share of all
    tokens that named values of that axis should have.  Values not named, null
    included, form one class per axis that takes the rest, or keeps its observed
    share if that is more.  The mix is to hold ``budget`` of all tokens.  Token
    sums of all rows are raked to the targets; a cell's probability is the part
    of its tokens that is left.  Only the cells are gathered: their number
    depends on the named values, not on the table.  On an empty table, or one
    without tokens, the probability is one.
    """
    axes = [*targets]
    classes = {axis: _class(features[axis], targets[axis]) for axis in axes}
    found = docs.groupBy(*(column.alias(axis) for axis, column in classes.items())).agg(F.sum(tokens).cast("double").alias("tokens")).collect()
    names = [[*targets[axis], OTHER] for axis in axes]
    observed = np.zeros([len(values) for values in names])
    for row in found:
        observed[tuple(values.index(row[axis]) for axis, values in zip(axes, names))] = row["tokens"] or 0
    if not observed.sum():
        return F.lit(1.0)
    sums = [observed.sum(tuple(i for i in range(len(axes)) if i != axis)) for axis in range(len(axes))]
    fitted = rake(observed, [budget * _target(held, targets[axis]) for held, axis in zip(sums, axes)])
    # A cell without tokens holds only empty rows, which no share depends on.
    chance = np.divide(fitted, observed, out=np.ones_like(observed), where=observed > 0).flatten()
    cells = F.create_map(*(F.lit(x) for cell, p in zip(product(*names), chance) for x in ("\t".join(cell), float(p))))
    return F.element_at(cells, F.concat_ws("\t", *classes.values()))


def is_drawn(row_id: Column, probability: Column, seed: int = 0) -> Column:
    """Whether a row is drawn; the same id is always drawn alike."""
    return F.shiftrightunsigned(F.xxhash64(row_id, F.lit(seed)), 11) / F.lit(float(1 << 53)) < probability


def document_topic() -> Column:
    """What a document is about; null if no pattern occurs in it."""
    topic = F.lit(None).cast("string")
    for name, pattern in reversed(TOPICS.items()):
        topic = F.when(F.col("text").rlike(pattern), name).otherwise(topic)
    return topic


def document_lot() -> Column:
    """What decides whether a document is drawn: its id, or its text if it has none."""
    return F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id")).otherwise(F.xxhash64("text", F.lit("no id")))


def count_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, source, lang, topic, lot, n_tokens`` of every document, stored so that tokens are counted once."""
    rows = docs.select(F.struct("doc_id", "source", "lang", document_topic().alias("topic"), document_lot().alias("lot")).alias("row"), "text")
    counts = count_tokens(rows, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), "row")
    folder = f"{work_dir(docs.sparkSession, 'mixing')}/counts"
    counts.select("id.*", "n_tokens").write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def draw_documents(counts: DataFrame) -> tuple[Column, Column]:
    """Probability and decision of each document under the standard targets.

    ``counts`` comes from ``count_documents``.  The columns returned fit every
    table that has ``lot``, ``source``, ``lang`` and ``topic``.
    """
    chance = mixing_probability(counts, {axis: F.col(axis) for axis in TARGETS}, F.col("n_tokens"), TARGETS, BUDGET)
    return chance, is_drawn(F.col("lot"), chance)


def document_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its classes, tokens, calibrated probability and whether it is drawn.

    Rows that repeat an id are drawn alike; those without an id are drawn by their
    text.  Null and empty texts have no tokens.  An empty table gives no rows.
    """
    counts = count_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    chance, drawn = draw_documents(counts)
    return counts.select("doc_id", *TARGETS, "n_tokens", chance.alias("probability"), drawn.alias("drawn"))
