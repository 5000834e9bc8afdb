"""Connected components of an undirected graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverwise.session import ensure_checkpoint_dir


def _state(pairs: DataFrame) -> tuple:
    """Row count and order-free digest of a pair table."""
    return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "label"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its component.

    ``edges`` has columns ``src`` and ``dst`` of one type; rows with a null end
    are ignored.  Returns one row ``node, label`` per node.

    Pairs (node, smaller neighbour) are rewired in two alternating steps.  The
    large-star step links every larger neighbour of a node to the smallest
    node it knows, the small-star step does the same for its smaller
    neighbours.  Both keep components intact and at least halve long chains,
    so a chain of a thousand nodes settles in a handful of rounds.  The loop
    ends when a round changes nothing: each component is then a star around
    its smallest node.  Neighbour lists are never gathered: a node's minimum is
    a partial aggregate that is joined back, so a hot node splits over tasks.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    ends = edges.select("src", "dst").where("src is not null and dst is not null").distinct().checkpoint()
    pairs = (ends.where("src != dst")
             .select(F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("label"))
             .distinct().checkpoint())
    before, now = None, _state(pairs)
    while now != before:
        around = pairs.unionByName(pairs.select(F.col("label").alias("node"), F.col("node").alias("label")))
        lowest = around.groupBy("node").agg(F.min("label").alias("low")).select(
            "node", F.least("node", "low").alias("low"))
        large = (around.join(lowest, "node").where("label > node")
                 .select(F.col("label").alias("node"), F.col("low").alias("label")).distinct())
        least = large.groupBy("node").agg(F.min("label").alias("low"))
        small = large.join(least, "node").select(
            F.explode(F.array(F.struct("node", F.col("low").alias("label")),
                              F.struct(F.col("label").alias("node"), F.col("low").alias("label")))).alias("pair"))
        pairs = small.select("pair.*").where("node != label").distinct().checkpoint()
        before, now = now, _state(pairs)
    nodes = ends.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    return nodes.join(pairs, "node", "left").select("node", F.coalesce("label", "node").alias("label"))
