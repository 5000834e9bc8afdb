"""Near-duplicate vectors by iterative quantisation and multi-index Hamming tables.

A rotation learned on a bounded sample turns vectors into balanced binary codes.  A
code consists of one key for each Hamming table; codes of one label are retrieved
when a key differs in one bit or none.  Keys grow with the number of vectors, so that a
key is shared by a few vectors however many there are, and the number of tables grows
with the keys, so that as many links are found.  Retrieved vectors are compared by their
cosine in double precision.
"""

from __future__ import annotations

from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coverwise.llm.vectors import matrix, of_one_length, usable_vectors
from coverwise.operators.graph import connected_components
from coverwise.session import ensure_checkpoint_dir

# Bits that one rotation gives.
BITS = 64
LEAST_KEY, GREATEST_KEY = 16, 40
# The share of bits in which vectors with a cosine of 0.98 differ on average, the share of
# bits that a link may differ in, and the share of such vectors that all tables may miss.
USUAL_SHARE, MOST_SHARE, MISSED = 0.064, 7 / 64, 0.006
# Vectors that rotations are learned on; every vector is indexed.
SAMPLE_ROWS, ROTATION_STEPS = 10_000, 40
BLOCK = 512


def code_shape(rows: int) -> tuple[int, int]:
    """Number of Hamming tables and bits of each table's key for ``rows`` vectors."""
    key = min(max(LEAST_KEY, ceil(rows).bit_length()), GREATEST_KEY)
    same = 1 - USUAL_SHARE
    found = same ** key + key * USUAL_SHARE * same ** (key - 1)
    return ceil(log(MISSED) / log(1 - found)), key


def learn_rotation(sample: np.ndarray, bits: int = BITS) -> tuple[np.ndarray, np.ndarray]:
    """Mean and projection whose signs give balanced codes of ``bits`` bits.

    Principal axes are rotated so that the projected rows come as near to the
    corners of a cube as they can: signs and rotation are fitted in turns.  Codes
    of more than 64 bits take further rotations, fitted from other beginnings.
    """
    width = max(BITS, sample.shape[1])
    centre = sample.mean(0)
    rows = np.pad(sample - centre, ((0, 0), (0, width - sample.shape[1])))
    _, axes = np.linalg.eigh(rows.T @ rows)
    axes = axes[:, ::-1][:, :BITS]
    projected = rows @ axes
    fitted = []
    for start in range(ceil(bits / BITS)):
        rotation = np.linalg.qr(np.random.default_rng(start).normal(size=(BITS, BITS)))[0]
        for _ in range(ROTATION_STEPS):
            left, _, right = np.linalg.svd(projected.T @ np.where(projected @ rotation > 0, 1.0, -1.0))
            rotation = left @ right
        fitted.append(axes @ rotation)
    return centre, np.hstack(fitted)[:sample.shape[1], :bits]


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(1, keepdims=True)  # keeps squares in range
    return rows / np.sqrt((rows * rows).sum(1, keepdims=True))


def _with_codes(vectors: DataFrame, tables: int, key: int) -> DataFrame:
    """Add the code of every row's vector, an array of one key for each table.

    Each length of vectors has its own rotation; one that the sample lacks takes
    random directions.
    """
    sample: dict[int, list] = {}
    for row in vectors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).select("items").collect():
        sample.setdefault(len(row["items"]), []).append(row["items"])
    learned = {length: learn_rotation(_unit(np.array(rows, float)), tables * key) for length, rows in sample.items()}

    def run(batches):
        for batch in batches:
            for alike in of_one_length(batch, "items"):
                rows = _unit(matrix(alike.column("items")))
                length = rows.shape[1]
                centre, projection = learned.get(length) or (0.0, np.random.default_rng(length).normal(size=(length, tables * key)))
                signs = (rows - centre) @ projection > 0
                keys = signs.reshape(-1, key) @ (1 << np.arange(key))
                yield alike.append_column("code", pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * tables), pa.array(keys)))

    return vectors.mapInArrow(run, T.StructType([*vectors.schema, T.StructField("code", T.ArrayType(T.LongType()))]))


def _near_codes(codes: DataFrame, tables: int, key: int) -> DataFrame:
    """Pairs ``label, code, other`` of distinct codes that share a key but for one bit, each code with itself included."""
    flips = F.array(*(F.lit(flip).cast("long") for flip in (0, *(1 << bit for bit in range(key)))))
    index = codes.select("label", F.col("code").alias("other"), F.posexplode("code").alias("table", "key"))
    probes = codes.select("label", "code", F.posexplode("code").alias("table", "own")).select(
        "label", "code", "table", F.explode(F.transform(flips, lambda flip: F.col("own").bitwiseXOR(flip))).alias("key"))
    apart = F.aggregate(F.zip_with("code", "other", lambda a, b: F.bit_count(a.bitwiseXOR(b))), F.lit(0), lambda total, bits: total + bits)
    return (probes.join(index, ["label", "table", "key"]).where(F.col("code") <= F.col("other"))
            .where(apart <= int(MOST_SHARE * tables * key)).select("label", "code", "other").distinct())


def _roots(linked: np.ndarray, ids: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id that rows and columns of a link matrix reach."""
    top = np.iinfo(np.int64).max
    before = None
    while before is None or not np.array_equal(before, ids):
        before = ids
        others = np.minimum(others, np.where(linked, ids[:, None], top).min(0))
        ids = np.minimum(ids, np.where(linked, others[None, :], top).min(1))
    return ids, others


def _compare(pairs: DataFrame, threshold: float) -> DataFrame:
    """``id, links, root`` for linked rows of each pair of blocks.

    A pair of blocks is compared as a whole, so a large group of near copies
    gives a few rows for each vector, not one for each pair.
    """

    def run(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                sides = [batch.column(name)[row].values for name in ("rows", "others")]
                (ids, a, copies), (other_ids, b, other_copies) = (
                    (side.field("id").to_numpy(), _unit(matrix(side.field("items"))), side.field("copies").to_numpy()) for side in sides)
                linked = a @ b.T >= threshold
                same = batch.column("same")[row].as_py()
                if same:
                    np.fill_diagonal(linked, False)
                roots, other_roots = _roots(linked, ids, other_ids)
                out = [(ids, linked @ other_copies, roots)] + ([] if same else [(other_ids, linked.T @ copies, other_roots)])
                for who, links, root in out:
                    hit = links > 0
                    yield pa.RecordBatch.from_arrays([pa.array(who[hit]), pa.array(links[hit]), pa.array(root[hit])], ["id", "links", "root"])

    return pairs.mapInArrow(run, "id long, links long, root long")


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """``id, n_links, component_id`` of every row of ``vectors`` (``id, label, items``).

    Two vectors link when their labels and lengths are equal and their cosine is
    ``threshold`` or more.  ``n_links`` counts the others linked directly,
    ``component_id`` is the smallest id reachable.  Rows with a null label, a
    zero vector or one that :func:`usable_vectors` leaves out link with
    nothing.  Exact copies are compared once and counted as often as they occur.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    vectors = vectors.select("id", "label", F.col("items").cast("array<double>").alias("items")).checkpoint()
    usable = usable_vectors(vectors.where("label is not null"), F.col("items")).where(F.exists("items", lambda x: x != 0))
    firsts = usable.groupBy("label", "items").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    # Only vectors of one length have a cosine, so the length is a part of the label here.
    alike = firsts.select("id", F.struct("label", F.size("items").alias("length")).alias("label"), "items", "copies").checkpoint()
    shape = code_shape(alike.count())
    coded = _with_codes(alike, *shape).checkpoint()

    sizes = coded.groupBy("label", "code").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    blocks = (coded.join(sizes, ["label", "code"])
              .groupBy("label", "code", F.pmod(F.xxhash64("id"), "blocks").alias("block"))
              .agg(F.collect_list(F.struct("id", "items", "copies")).alias("rows")).checkpoint())
    others = blocks.select("label", F.col("code").alias("other"), F.col("block").alias("other_block"), F.col("rows").alias("others"))
    same = (F.col("code") == F.col("other")) & (F.col("block") == F.col("other_block"))
    pairs = (_near_codes(sizes, *shape).join(blocks, ["label", "code"]).join(others, ["label", "other"])
             .where((F.col("code") != F.col("other")) | (F.col("block") <= F.col("other_block")))
             .where(~same | (F.size("rows") > 1)).select("rows", "others", same.alias("same")))
    found = _compare(pairs, threshold).checkpoint()

    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("id").alias("src"), F.col("root").alias("dst"))).select(
        F.col("node").alias("id"), F.col("label").alias("root"))
    settled = (firsts.join(links, "id", "left").join(groups, "id", "left")
               .select("label", "items", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("root", "id").alias("component_id")))
    return (vectors.join(settled, ["label", "items"], "left")
            .select("id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "id").alias("component_id")))


def embedding_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links, group and keep decision of every embedding."""
    table = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    found = near_duplicate_vectors(table.select(F.col("vec_id").alias("id"), "label", F.col("embedding").alias("items")))
    return found.select(F.col("id").alias("vec_id"), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
