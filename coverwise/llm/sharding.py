"""Shards of near equal size whose rows have similar metadata, by a k-d tree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coverwise.session import ensure_checkpoint_dir

# Layout of a row's sort key in a node: place on the split dimension, text, row.
PLACE_BITS, TEXT_BITS, ROW_BITS = 12, 32, 18
KEY_BITS = PLACE_BITS + TEXT_BITS + ROW_BITS
# Bits settled in one pass over the metadata: at most 4,096 sums a node reach the driver.
STEP_BITS = 12
# A cut is exact enough when what lies astride it is under this share of a shard.
TOLERANCE = 0.002
SLOT_ROWS = 500_000


def _by_node(values: dict[int, int]) -> Column:
    """The value of each row's node."""
    return F.element_at(F.create_map(*(F.lit(x).cast("long") for pair in values.items() for x in pair)), F.col("node"))


def _cuts(rows: DataFrame, goals: dict[int, float], slack: float) -> dict[int, int]:
    """For each node the key that parts off ``goals[node]`` bytes: a weighted quantile.

    ``rows`` has ``node, key, size``.  Sums by leading key bits show in which
    range of keys the cut lies; only that range is looked at in the next pass.
    """
    cuts, prefix, below, known = {}, dict.fromkeys(goals, 0), dict.fromkeys(goals, 0.0), 0
    while prefix:
        step = min(STEP_BITS, KEY_BITS - known)
        left = KEY_BITS - known - step
        inside = F.col("node").isin(*prefix) & (F.shiftright("key", KEY_BITS - known) == _by_node(prefix))
        sums: dict[int, list] = {node: [] for node in prefix}
        for row in rows.where(inside).groupBy("node", F.shiftright("key", left).alias("bin")).agg(F.sum("size").alias("size")).collect():
            sums[row.node].append((row.bin, row["size"]))
        known += step
        for node, bins in sums.items():
            at = below[node]
            for place, size in sorted(bins):
                if at + size >= goals[node]:
                    break
                at += size
            if size <= slack or not left:
                after = at + size - goals[node] < goals[node] - at
                cuts[node] = (place + after) << left
                del prefix[node]
            else:
                prefix[node], below[node] = place, at
    return cuts


def assign_shards(rows: DataFrame, dimensions: list[str], shards: int) -> DataFrame:
    """Add ``shard`` from 0 to ``shards - 1`` to ``rows``.

    ``rows`` has ``id``, ``size``, ``text_crc32`` and the ``dimensions``, columns
    of places from 0 to 1.  A node that is to become n shards is split along its
    widest dimension, at the key that leaves each side bytes in proportion to its
    share of n.  Rows of one place are ordered by text, so equal texts stay
    together unless they weigh more than a cut may be off; such a group is split.
    Repeated rows count each.  An empty table gives no rows, and with fewer rows
    than shards some shards stay empty.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    rows = rows.withColumn("node", F.lit(0).cast("long")).checkpoint()
    leaves = {0: shards}  # shards to come from each node; a node is named by its first shard
    while max(leaves.values()) > 1:
        widths = [(F.max(name) - F.min(name)).alias(name) for name in dimensions]
        extents = {row.node: row for row in rows.groupBy("node").agg(F.sum("size").alias("bytes"), *widths).collect()}
        if not extents:
            break
        total = sum(row["bytes"] for row in extents.values())
        open_nodes = {node: n for node, n in leaves.items() if n > 1 and node in extents}
        widest = {node: max(range(len(dimensions)), key=lambda i: extents[node][dimensions[i]]) + 1 for node in open_nodes}
        place = F.element_at(F.array(*dimensions), F.coalesce(_by_node(widest), F.lit(1)).cast("int"))
        key = (F.shiftleft(F.least(F.lit((1 << PLACE_BITS) - 1), F.floor(place * (1 << PLACE_BITS))), TEXT_BITS + ROW_BITS)
               + F.shiftleft("text_crc32", ROW_BITS) + F.shiftrightunsigned(F.xxhash64("id"), 64 - ROW_BITS))
        keyed = rows.withColumn("key", key)
        goals = {node: extents[node]["bytes"] * (n // 2) / n for node, n in open_nodes.items()}
        cuts = _cuts(keyed.select("node", "key", "size"), goals, TOLERANCE * total / shards)
        right = F.coalesce(F.when(F.col("key") >= _by_node(cuts), _by_node({node: node + n // 2 for node, n in open_nodes.items()})), "node")
        rows = keyed.withColumn("node", right).drop("key").checkpoint()
        leaves = {at: part for node, n in leaves.items() for at, part in ([(node, n // 2), (node + n // 2, n - n // 2)] if n > 1 else [(node, n)])}
    return rows.withColumn("shard", F.col("node").cast("int")).drop("node")


def number_slots(rows: DataFrame) -> DataFrame:
    """Add ``slot``: 0, 1, 2 ... within each shard, without a gap.

    Shards are numbered in chunks, each from where the chunks before it end, so
    that no task has to sort a whole shard.
    """
    chunks = rows.count() // SLOT_ROWS + 1
    chunked = rows.withColumn("chunk", F.pmod(F.xxhash64("id"), F.lit(chunks)))
    earlier = Window.partitionBy("shard").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = chunked.groupBy("shard", "chunk").count().select(
        "shard", "chunk", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy("shard", "chunk").orderBy("id"))
    return (chunked.withColumn("place", place).join(offsets, ["shard", "chunk"])
            .withColumn("slot", F.col("before") + F.col("place") - 1).drop("chunk", "place", "before"))


def document_shards(spark: SparkSession, sf_dir: str, shards: int = 24) -> DataFrame:
    """Shard and slot of every document, shards being near equal in bytes.

    A document weighs its text in UTF-8 plus eight bytes.  Shards are split by
    language and length, which copies of a text have in common.  A null text weighs
    eight bytes, a null language counts as an empty one.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    text = F.coalesce("text", F.lit(""))
    language = F.crc32(F.coalesce("lang", F.lit("")).cast("binary")) / float(1 << 32)
    rows = docs.select(F.col("doc_id").alias("id"), (F.octet_length(text) + 8).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"), language.alias("language"))
    rows = rows.withColumn("length", F.least(F.lit(1.0), F.log2("size") / 32))
    placed = number_slots(assign_shards(rows, ["language", "length"], shards))
    return placed.select(F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
