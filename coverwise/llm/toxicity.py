"""Toxicity scores from a counterfactually regularised classifier.

A logistic model over word and word-start counts is fitted on a bounded sample of
labelled texts.  Every sampled text that mentions a group of people is also taken
with the group exchanged for another one, and some texts are taken with one group and
with another mentioned in addition.  A change of the score is penalised, so that a
mention alone does not make a text look toxic.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from math import exp, log1p
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coverwise.llm.token_counts import safe_parts

WORD = re.compile(r"[^\W\d_]+")
STARTS = (4, 5, 6, 7)
# Bounds of the fit: labelled texts of each class, features, and steps.
TOXIC_ROWS, CLEAN_ROWS, FEATURES, STEPS = 3_000, 6_000, 2_000, 400
LEAST_TEXTS = 4
DECAY = 1e-4
CACHED_WORDS = 300_000
# One in so many sampled texts also gets a mention of a group that it doesn't have.
MENTION_EVERY = 8
# Terms for groups of people; each is exchanged for the next one of its list.
IDENTITY_TERMS = [
    ["women", "men"], ["woman", "man"], ["girls", "boys"], ["muslims", "christians", "jews", "hindus", "buddhists"],
    ["muslim", "christian", "jewish", "hindu", "buddhist"], ["black", "white", "asian", "latino"], ["gay", "straight", "lesbian"],
    ["immigrants", "natives", "refugees"], ["old", "young"], ["disabled", "blind", "deaf"], ["frauen", "männer"], ["femmes", "hommes"],
    ["mujeres", "hombres"],
]


def counterfactuals(counts: Counter, number: int, exchange: dict[str, str]) -> list[tuple[Counter, Counter]]:
    """Pairs of word counts that differ only in the groups of people they mention.

    ``number`` is a fixed random number of the text; it says whether a mention is added
    and of which group.
    """
    pairs = []
    if not exchange.keys().isdisjoint(counts):
        swapped: Counter = Counter()
        for word, times in counts.items():
            swapped[exchange.get(word, word)] += times
        pairs.append((counts, swapped))
    if exchange and number % MENTION_EVERY == 0:
        term = sorted(exchange)[number // MENTION_EVERY % len(exchange)]
        pairs.append((counts + Counter([term]), counts + Counter([exchange[term]])))
    return pairs


def word_counts(text: str | None) -> Counter:
    """How often each word occurs in a text, in lower case; long texts are taken in parts."""
    counts: Counter = Counter()
    for part in safe_parts(text or ""):
        counts.update(WORD.findall(part.lower()))
    return counts


def word_features(word: str) -> list[str]:
    """The whole word, marked by a final space, and its beginnings."""
    return [word + " ", *(word[:size] for size in STARTS if len(word) > size)]


@dataclass
class ToxicityModel:
    """Weights by feature; a feature counts with the logarithm of 1 + its occurrences."""

    weights: dict[str, float] = field(default_factory=dict)
    bias: float = 0.0
    known: dict[str, list[str]] = field(default_factory=dict)

    def features(self, counts: Counter) -> Counter:
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        found: Counter = Counter()
        for word, times in counts.items():
            kept = self.known.get(word)
            if kept is None:
                kept = self.known[word] = [feature for feature in word_features(word) if feature in self.weights]
            for feature in kept:
                found[feature] += times
        return found

    def score(self, text: str | None) -> float:
        total = self.bias + sum(self.weights[name] * log1p(times) for name, times in self.features(word_counts(text)).items())
        return 1 / (1 + exp(-max(-500.0, min(500.0, total))))


def _sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``text, label`` of a bounded number of labelled rows of each class."""
    order = F.xxhash64("id"), "id"
    chosen = (labels.where("label = 1").orderBy(*order).limit(TOXIC_ROWS)
              .unionByName(labels.where("label = 0").orderBy(*order).limit(CLEAN_ROWS)))
    return docs.join(F.broadcast(chosen), "id").select("text", "label")


def _feature_texts(sample: DataFrame) -> DataFrame:
    """In how many toxic and clean texts each feature occurs, summed up within each task first."""

    def run(batches):
        toxic, clean = Counter(), Counter()
        for batch in batches:
            for text, label in zip(*(column.to_pylist() for column in batch.columns)):
                (toxic if label else clean).update({feature for word in word_counts(text) for feature in word_features(word)})
        names = sorted(toxic.keys() | clean.keys())
        for at in range(0, len(names), 100_000):
            part = names[at:at + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(part, pa.string()), *(pa.array([side[name] for name in part], pa.int64()) for side in (toxic, clean))],
                                             ["feature", "toxic", "clean"])

    return sample.mapInArrow(run, "feature string, toxic long, clean long").groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def _fit(rows: np.ndarray, labels: np.ndarray, changes: np.ndarray, fairness: float) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise log loss, classes weighted alike, plus the mean squared score change."""
    importance = np.where(labels == 1, 0.5 / max(labels.sum(), 1), 0.5 / max((labels == 0).sum(), 1))
    weights, first, second = (np.zeros(rows.shape[1] + 1) for _ in range(3))
    for step in range(1, STEPS + 1):
        error = importance * (1 / (1 + np.exp(-np.clip(rows @ weights[:-1].astype(rows.dtype) + weights[-1], -500, 500))) - labels)
        slope = np.append(error.astype(rows.dtype) @ rows + DECAY * weights[:-1], error.sum())
        if len(changes):
            slope[:-1] += 2 * fairness / len(changes) * ((changes @ weights[:-1]) @ changes)
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
        weights -= 0.05 * first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    return weights[:-1], float(weights[-1])


def train_toxicity(docs: DataFrame, labels: DataFrame, fairness: float = 1.0, groups: list[list[str]] = IDENTITY_TERMS) -> ToxicityModel:
    """Fit a model to ``docs`` (``id, text``) and ``labels`` (``id, label``: 1 toxic, 0 clean).

    At most ``TOXIC_ROWS`` and ``CLEAN_ROWS`` labelled texts are used, whole.
    The ``FEATURES`` features that tell the classes apart best are kept, and those of
    the terms in ``groups``: lists of words for groups of people that are exchanged for
    each other.  ``fairness`` weighs the penalty on score changes between a text and its
    counterfactual.  Rows with a null label are ignored; without labelled rows of
    both classes every text scores 0.5.
    """
    sample = _sample(docs, labels).persist()
    sizes = {row.label: row["count"] for row in sample.groupBy("label").count().collect()}
    if set(sizes) != {0, 1}:
        sample.unpersist()
        return ToxicityModel()
    share = (F.col("toxic") + F.col("clean")) / sum(sizes.values())
    gap = F.abs(F.col("toxic") / sizes[1] - F.col("clean") / sizes[0]) / F.sqrt(share * (1 - share) + 1e-4)
    exchange = {term: terms[(i + 1) % len(terms)] for terms in groups for i, term in enumerate(terms)}
    named = F.col("feature").isin(sorted({feature for term in exchange for feature in word_features(term)}))
    chosen = (_feature_texts(sample).where(F.col("toxic") + F.col("clean") >= LEAST_TEXTS)
              .orderBy(named.desc(), gap.desc(), "feature").limit(FEATURES).select("feature").collect())
    place = {row.feature: i for i, row in enumerate(chosen)}
    reader = ToxicityModel(dict.fromkeys(place, 0.0))

    def vectors(batches):
        for batch in batches:
            out = []
            for text, label in zip(*(column.to_pylist() for column in batch.columns)):
                counts = word_counts(text)
                changes = []
                for sides in counterfactuals(counts, crc32((text or "").encode("utf-8", "surrogatepass")), exchange):
                    before, after = map(values, sides)
                    moved = {i: after.get(i, 0.0) - before.get(i, 0.0) for i in before.keys() | after.keys()}
                    changes.append([(i, value) for i, value in moved.items() if value])
                out.append({"label": label, "values": list(values(counts).items()), "changes": [change for change in changes if change]})
            pair = pa.map_(pa.int32(), pa.float64())
            yield pa.RecordBatch.from_pylist(out, pa.schema([("label", pa.int32()), ("values", pair), ("changes", pa.list_(pair))]))

    def values(counts: Counter) -> dict[int, float]:
        return {place[name]: log1p(times) for name, times in reader.features(counts).items()}

    rows = sample.mapInArrow(vectors, "label int, values map<int,double>, changes array<map<int,double>>").collect()
    sample.unpersist()

    def table(maps: list[dict]) -> np.ndarray:
        filled = np.zeros((len(maps), len(place)), np.float32)
        for row, values in enumerate(maps):
            filled[row, list(values)] = list(values.values())
        return filled

    changes = table([change for row in rows for change in row.changes])
    weights, bias = _fit(table([row["values"] for row in rows]), np.array([row.label for row in rows]), changes, fairness)
    return ToxicityModel(dict(zip(place, map(float, weights))), bias)


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """The score of each text between 0 and 1; higher means more likely toxic.

    Null and empty texts get the score of a text without known words.
    """
    shared = ToxicityModel(model.weights, model.bias)

    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([shared.score(text) for text in texts], dtype="float64")

    return scores(text)


def is_held_out(doc_id: Column) -> Column:
    """Every third document, by a checksum of its id, is never trained on."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def fit_to_labels(spark: SparkSession, docs: DataFrame, sf_dir: str) -> ToxicityModel:
    """The model for ``docs`` from the ``toxic`` marks of the labels table."""
    marks = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~is_held_out(F.col("doc_id")))
    return train_toxicity(docs.select(F.col("doc_id").alias("id"), "text"),
                          marks.select(F.col("doc_id").alias("id"), F.col("toxic").alias("label")))


def document_toxicity(spark: SparkSession, sf_dir: str, threshold: float = 0.7) -> DataFrame:
    """Toxicity score and decision for every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    score = toxicity_score(fit_to_labels(spark, docs, sf_dir), F.col("text"))
    return (docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
