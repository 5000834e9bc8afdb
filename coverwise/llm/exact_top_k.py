"""Exact search for the highest inner products by a three-phase uniform threshold.

Vectors are cut into ``PARTS`` slices, and each block of rows keeps a score list
for every slice.  (1) Each list gives its best entries; their full scores set a
safe cutoff for each query.  (2) A vector that reaches the cutoff must reach an
equal share of it in at least one slice, so each list gives all entries from
that share on.  (3) The scores of these entries in the other slices are resolved
in the task that holds both vectors, and only full scores from the cutoff on
leave it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coverwise.llm.vectors import matrix, of_one_length, usable_vectors
from coverwise.session import ensure_checkpoint_dir

PARTS = 2
# Rows of a block: bounds the matrices that a task holds, whatever the table's size.
QUERY_BLOCK, VECTOR_BLOCK = 1024, 4096


def _blocks(rows: DataFrame, size: int) -> DataFrame:
    """Pack rows ``id, items, cutoff`` into blocks of at most ``size`` rows of one length, without a shuffle."""

    def run(batches):
        for batch in batches:
            for alike in of_one_length(batch, "items"):
                for at in range(0, alike.num_rows, size):
                    piece = alike.slice(at, size)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([piece.column(0).to_pylist()], pa.list_(pa.int64())),
                         pa.array([matrix(piece.column(1)).tobytes()], pa.binary()),
                         pa.array([piece.column(2).to_pylist()], pa.list_(pa.int64()))], ["ids", "items", "cutoffs"])

    return rows.select("id", "items", "cutoff").mapInArrow(run, "ids array<long>, items binary, cutoffs array<long>")


def _leading(scores: np.ndarray, k: int) -> np.ndarray:
    """Marks ``k`` of the highest entries of each row, or all if there are fewer."""
    if scores.shape[1] <= k:
        return np.ones(scores.shape, bool)
    marks = np.zeros(scores.shape, bool)
    np.put_along_axis(marks, np.argpartition(scores, -k, axis=1)[:, -k:], True, axis=1)
    return marks


def _score_lists(vectors: DataFrame, queries: DataFrame, k: int, cut: bool) -> DataFrame:
    """``query_id, id, score`` of what the score lists send, at most ``k`` rows a query and block if ``cut``.

    Without ``cut`` each slice's list sends its ``k`` best entries, with it all
    from the query's share of its cutoff on.  Every block of queries meets every
    block of vectors once; a pair of blocks is one row, so no pair of single
    vectors is ever a row before it counts.
    """

    def run(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                ids, items, query_ids, query_items, cutoffs = (column[row] for column in batch.columns)
                ids, query_ids = np.array(ids.as_py()), np.array(query_ids.as_py())
                rows = np.frombuffer(items.as_buffer()).reshape(len(ids), -1)
                wanted = np.frombuffer(query_items.as_buffer()).reshape(len(query_ids), -1)
                if rows.shape[1] != wanted.shape[1]:
                    continue
                least, itself = np.array(cutoffs.as_py(), float)[:, None], query_ids[:, None] == ids[None, :]
                total, sent = np.zeros(itself.shape), np.zeros(itself.shape, bool)
                for columns in np.array_split(np.arange(rows.shape[1]), PARTS):
                    scores = wanted[:, columns] @ rows[:, columns].T
                    total += scores
                    scores[itself] = -np.inf
                    sent |= scores * PARTS >= least if cut else _leading(scores, k)
                q, v = np.nonzero(sent & ~itself & (total >= least) if cut else sent & ~itself)
                if cut:  # of many equal scores, only those of the smallest ids can be among the k best
                    order = np.lexsort((ids[v], -total[q, v], q))
                    q, v = q[order], v[order]
                    kept = np.arange(len(q)) - np.searchsorted(q, q) < k
                    q, v = q[kept], v[kept]
                yield pa.RecordBatch.from_arrays([pa.array(query_ids[q]), pa.array(ids[v]), pa.array(total[q, v].astype(np.int64))],
                                                 ["query_id", "id", "score"])

    pairs = _blocks(vectors.withColumn("cutoff", F.lit(0).cast("long")), VECTOR_BLOCK).select("ids", "items").crossJoin(
        _blocks(queries, QUERY_BLOCK).select(F.col("ids").alias("query_ids"), F.col("items").alias("query_items"), "cutoffs"))
    return pairs.mapInArrow(run, "query_id long, id long, score long")


def _ranked(scores: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_inner_products(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """``query_id, rank, id, score``: the ``k`` highest inner products of each query.

    ``vectors`` has ``id`` and ``items``, an array of whole numbers; a query is
    compared with vectors of its own length.  Rows with a null id are left out;
    rows that repeat an id count as one, with the smallest of their arrays.
    ``is_query`` marks the rows to search for; a row is no match of itself.
    Equal scores rank by smaller id; with fewer than ``k`` other rows all are
    returned.  Scores are exact while they stay below 2^53.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    # Blocks of queries meet blocks of vectors, so tasks grow with the square of the partitions.
    partitions = max(1, vectors.rdd.getNumPartitions())
    vectors = (vectors.where("id is not null").groupBy("id").agg(F.min("items").alias("items"))
               .coalesce(partitions).checkpoint())
    queries = vectors.where(is_query)
    leaders = _score_lists(vectors, queries.withColumn("cutoff", F.lit(0).cast("long")), k, cut=False)
    cutoffs = _ranked(leaders, k).groupBy(F.col("query_id").alias("id")).agg(F.min("score").alias("cutoff"))
    sent = _score_lists(vectors, queries.join(cutoffs, "id").checkpoint(), k, cut=True)
    return _ranked(sent, k).select("query_id", "rank", "id", "score")


def embedding_top_products(spark: SparkSession, sf_dir: str, every: int = 50, k: int = 5) -> DataFrame:
    """The five highest integer inner products of every fiftieth embedding with all others.

    Components count as floor(256 x).
    """
    usable = usable_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), F.col("embedding"))
    whole = usable.select(F.col("vec_id").alias("id"), F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("items"))
    found = top_inner_products(whole, F.col("id") % every == 0, k)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
