"""Near-duplicate texts by SimHash fingerprints and pivot distance tables.

Two fingerprints link when they differ in at most ``max_bits`` bits; linked
fingerprints form groups.  For each distinct fingerprint the distances to many
reference fingerprints (pivots) are computed once.  Two fingerprints whose
distances to some pivot are further apart than ``max_bits`` cannot link, so
such pairs are discarded without comparing the fingerprints themselves; what
is left is verified bit by bit.

Pairs come from block keys: the 64 bits are cut into ``blocks`` blocks, and two
fingerprints within ``max_bits`` bits agree on at least ``blocks - max_bits``
of them, so they share the key of some block combination.  No link is lost.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coverwise.llm.fingerprints import fingerprint_texts
from coverwise.operators.graph import connected_components
from coverwise.session import ensure_checkpoint_dir

PIVOTS = 16


def block_count(fingerprints: int, max_bits: int) -> int:
    """Blocks to cut 64 bits into so that a key holds few fingerprints by chance.

    More blocks give longer keys and more of them; the links found are the same.
    """
    blocks = max_bits + 2
    while 2 ** (64 * (blocks - max_bits) / blocks) < fingerprints and blocks < 2 * max_bits + 2:
        blocks += 1
    return blocks


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _block_keys(mark: Column, blocks: int, max_bits: int) -> Column:
    """One (combination, masked fingerprint) key for each set of agreeing blocks."""
    cuts = [round(i * 64 / blocks) for i in range(blocks + 1)]
    masks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    return F.array(*(F.struct(F.lit(i).cast("short").alias("blocks"), mark.bitwiseAND(F.lit(_signed(sum(chosen)))).alias("bits"))
                     for i, chosen in enumerate(combinations(masks, blocks - max_bits))))


def _distance(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))


def _within(a: Column, b: Column, max_bits: int) -> Column:
    """Whether two points link: their distances to the pivots decide first."""
    test = F.lit(True)
    for i in range(PIVOTS):
        test = test & (F.abs(a["spots"][i] - b["spots"][i]) <= max_bits)
    return test & (_distance(a["mark"], b["mark"]) <= max_bits)


def link_fingerprints(marks: DataFrame, max_bits: int) -> DataFrame:
    """``mark, label``: every distinct fingerprint with its group's smallest one.

    ``marks`` has one row per distinct fingerprint in column ``mark``.  A large
    group of near copies would hold a number of pairs that grows with its
    square, so groups are first drawn together through the smallest and the largest
    fingerprint of each key, which takes two comparisons a row.  Pairs are then
    compared only where a key still holds several groups, and between the groups
    only: rows outside a key's largest group against all rows of the key.
    """
    pivots = [row.mark for row in marks.orderBy(F.xxhash64("mark"), "mark").limit(PIVOTS).collect()]
    if not pivots:
        return marks.select("mark", F.col("mark").alias("label"))
    blocks = block_count(marks.count(), max_bits)
    spots = F.array(*(_distance(F.col("mark"), F.lit(pivots[i % len(pivots)])).cast("byte") for i in range(PIVOTS)))
    points = marks.select(F.struct("mark", spots.alias("spots")).alias("point"))
    keyed = points.select("point", F.explode(_block_keys(F.col("point.mark"), blocks, max_bits)).alias("key"))
    shared = (keyed.groupBy("key").agg(F.min("point").alias("first"), F.max("point").alias("last"))
              .where("first.mark != last.mark"))
    members = keyed.join(shared, "key").checkpoint()

    led = members.select("point", F.explode(F.array("first", "last")).alias("leader"))
    near_leader = (led.where(_within(F.col("point"), F.col("leader"), max_bits))
                   .select(F.col("point.mark").alias("src"), F.col("leader.mark").alias("dst")).distinct().checkpoint())
    drawn = connected_components(near_leader).withColumnRenamed("node", "mark")
    grouped = (members.select("key", "point", F.col("point.mark").alias("mark")).join(drawn, "mark", "left")
               .select("key", "point", F.coalesce("label", "mark").alias("team")).checkpoint())
    mixed = (grouped.groupBy("key", "team").agg(F.count("*").alias("rows"))
             .groupBy("key").agg(F.max_by("team", F.struct("rows", "team")).alias("largest"), F.count("*").alias("teams"))
             .where("teams > 1").select("key", "largest"))
    rest = grouped.join(mixed, "key")
    across = (rest.where("team != largest").alias("a")
              .join(rest.alias("b"), (F.col("a.key") == F.col("b.key")) & (F.col("a.team") != F.col("b.team"))
                    & _within(F.col("a.point"), F.col("b.point"), max_bits))
              .select(F.col("a.point.mark").alias("src"), F.col("b.point.mark").alias("dst")))
    labels = connected_components(near_leader.unionByName(across)).withColumnRenamed("node", "mark")
    return marks.join(labels, "mark", "left").select("mark", F.coalesce("label", "mark").alias("label"))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          words_per_shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """Group the rows of ``docs`` whose texts are near copies of each other.

    Returns ``id, fingerprint, component_id`` for every row, where
    ``fingerprint`` is the signed 64-bit SimHash and ``component_id`` the
    smallest id reachable over links, the row itself included.  Null and empty
    texts have fingerprint zero and link like any other.  Repeated rows stay
    repeated; an empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    prints = fingerprint_texts(docs, id_col, text_col, words_per_shingle).checkpoint()
    firsts = prints.groupBy(F.col("fingerprint").alias("mark")).agg(F.min("id").alias("first_id")).checkpoint()
    labels = firsts.join(link_fingerprints(firsts.select("mark"), max_bits), "mark").checkpoint()
    smallest = labels.groupBy("label").agg(F.min("first_id").alias("component_id"))
    found = labels.join(smallest, "label").select(F.col("mark").alias("fingerprint"), "component_id")
    return prints.join(found, "fingerprint").select("id", "fingerprint", "component_id")


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return groups.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         "component_id")
