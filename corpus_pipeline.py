"""Prepare a document corpus for training, stage by stage.

Toxic documents go, near copies are reduced to one, secrets are masked, the mix of
sources, languages and topics is brought to its targets, and what remains is
encoded.  Each stage is written as Parquet and read again by the next one.  Columns that
a stage doesn't know are dropped, and an empty table passes through all stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverwise.llm.bpe import encode_documents
from coverwise.llm.fingerprints import fingerprint_texts
from coverwise.llm.mixing import count_documents, document_lot, document_topic, draw_documents
from coverwise.llm.secrets import mask_secrets
from coverwise.llm.simhash import near_duplicate_groups
from coverwise.llm.toxicity import fit_to_labels, toxicity_score
from coverwise.session import work_dir

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score under 0.7 for toxicity; null and empty texts are scored too, and repeated rows alike."""
    score = toxicity_score(fit_to_labels(spark, docs, sf_dir), F.col("text"))
    return docs.select(COLUMNS).where(score < 0.7)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies.

    Rows without an id all stay, as nothing tells which of them to prefer.  An id
    names one document: of several rows with the same id one stays, and it is one
    whose own text comes first in its group.
    """
    groups = near_duplicate_groups(docs, words_per_shingle=4, max_bits=4).withColumnRenamed("id", "doc_id").checkpoint()
    firsts = groups.where("doc_id = component_id").select("doc_id", "fingerprint")
    kept = docs.select(COLUMNS).join(firsts, "doc_id", "left_semi")
    repeated = groups.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select("doc_id").checkpoint()
    if not repeated.isEmpty():
        rows = kept.join(repeated, "doc_id", "left_semi").withColumn("row", F.monotonically_increasing_id()).checkpoint()
        marks = fingerprint_texts(rows, "row", "text", 4).withColumnRenamed("id", "row")
        chosen = (rows.select("row", "doc_id").join(marks, "row").join(firsts, ["doc_id", "fingerprint"], "left_semi")
                  .groupBy("doc_id").agg(F.min("row").alias("row")))
        kept = kept.join(repeated, "doc_id", "left_anti").unionByName(rows.join(chosen, "row", "left_semi").select(COLUMNS))
    return kept.unionByName(docs.select(COLUMNS).where("doc_id IS NULL"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents; each secret is replaced by its kind in brackets.  Null and empty texts stay as they are."""
    masked = docs.select("doc_id", mask_secrets(F.col("text")).alias("text"), "lang", "source")
    return masked.select("doc_id", "text", "lang", "source", F.length("text").cast("long").alias("n_chars"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sample whose sources, languages and topics have their target shares of all tokens.

    Rows that repeat an id stay or go together; those without one are drawn by their text.
    """
    _, drawn = draw_documents(count_documents(docs))
    return docs.select(COLUMNS).withColumns({"topic": document_topic(), "lot": document_lot()}).where(drawn).select(COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Number of tokens of each document, with digests of its ids and of the text they decode to; null texts count as empty."""
    return encode_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_copies),
    ("secret_scans", hide_secrets),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return what the last one wrote."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
