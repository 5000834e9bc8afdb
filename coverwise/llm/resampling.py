"""Draw documents that resemble a target set, by importance weights of hashed words.

A feature is a run of words.  Its bucket comes from its CRC-32, which is linear:
the checksum of a span is the XOR of one number per byte, which depends only on the
byte and its distance from the end of the span, and of one number for the length.
Both are looked up in tables, so whole batches of texts are hashed at once.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coverwise.session import work_dir

# Spans up to this many bytes are looked up whole; longer ones fold block by block.
BLOCK = 64
# Bytes of text, and of features, that are hashed at a time.
SLICE_BYTES = 1 << 20


def _position_table(size: int) -> np.ndarray:
    """``[distance, byte]``: what a byte adds to the checksum that many bytes before the end."""
    table = np.zeros((size, 256), np.uint32)
    for byte in range(256):
        # Two texts that differ in one byte: all that does not depend on it cancels out.
        table[0, byte] = zlib.crc32(bytes([byte])) ^ zlib.crc32(b"\0")
    for distance in range(1, size):
        before = table[distance - 1]
        table[distance] = (before >> 8) ^ table[0, before & 255]
    return table


TABLE = _position_table(BLOCK)
FLAT = TABLE.ravel()
LENGTHS = np.array([zlib.crc32(bytes(n)) for n in range(BLOCK + 1)], np.uint32)

# Bytes of words after lower-casing A-Z: digits, letters and all that is not ASCII.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IN_WORD = np.zeros(256, bool)
IN_WORD[48:58] = IN_WORD[97:123] = IN_WORD[128:] = True


def span_checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The CRC-32 of each span ``data[start:end]``; spans are not empty and may overlap."""
    sizes = ends - starts
    if sizes.size and sizes.max() > BLOCK:
        return _long_checksums(data, starts, ends)
    first = np.cumsum(sizes) - sizes
    distance = np.repeat(first + sizes - 1, sizes) - np.arange(sizes.sum())
    byte = data[np.repeat(ends - 1, sizes) - distance]
    if not sizes.size:
        return np.zeros(0, np.uint32)
    return np.bitwise_xor.reduceat(FLAT[(distance << 8) | byte], first) ^ LENGTHS[sizes]


def _long_checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """As ``span_checksums``, where some spans are longer than a block.

    A long span begins with a short block, then come whole ones.  The checksum so
    far acts on a block like a change of its first four bytes.
    """
    sums = np.zeros(len(starts), np.uint32)
    short = ends - starts <= BLOCK
    sums[short] = span_checksums(data, starts[short], ends[short])
    for i in np.flatnonzero(~short):
        cuts = np.arange(ends[i], starts[i], -BLOCK)[::-1]
        parts = span_checksums(data, np.concatenate([starts[i:i + 1], cuts[:-1]]), cuts)
        total, *blocks = map(int, parts)
        for block in blocks:
            moved = [int(TABLE[BLOCK - 1 - k, total >> 8 * k & 255]) for k in range(4)]
            total = block ^ moved[0] ^ moved[1] ^ moved[2] ^ moved[3]
        sums[i] = total
    return sums


def _words(data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text of every word; text i is ``data[edges[i]:edges[i + 1]]``."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = IN_WORD[data]
    starts, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    inner = edges[(edges > 0) & (edges < len(data))]
    starts[inner] = inside[inner + 1]
    ends[inner - 1] = inside[inner]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return starts, ends, np.searchsorted(edges, starts, "right") - 1


def _joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All words with one space between neighbours, and where each word now starts and ends."""
    sizes = ends - starts
    after = np.cumsum(sizes)
    return np.insert(data[IN_WORD[data]], after, 32), after - sizes + np.arange(len(sizes)), after + np.arange(len(sizes))


def text_features(texts: pa.Array, runs: tuple[int, int], buckets: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Hash the features of a binary column, some texts at a time.

    Yields ``first, last, words, text, bucket``: texts ``first`` to ``last - 1`` have
    ``words`` words each, and feature i is in ``text[i]``, counted from ``first``, and
    falls in ``bucket[i]``.  The features of a long text come in several pieces; only
    the first of them counts its words.
    """
    edges = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, 4 * texts.offset).astype(np.int64)
    whole = texts.buffers()[2]
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(edges, edges[at] + SLICE_BYTES, "right")) - 1)
        size = int(edges[end] - edges[at])
        data = LOWER[np.frombuffer(whole, np.uint8, size, int(edges[at]))] if size else np.zeros(0, np.uint8)
        starts, ends, text = _words(data, edges[at:end + 1] - edges[at])
        words = np.bincount(text, minlength=end - at)
        if runs != (1, 1):
            data, starts, ends = _joined(data, starts, ends)
        for length in range(runs[0], runs[1] + 1):
            first = np.flatnonzero(text[:max(0, len(text) - length + 1)] == text[length - 1:])
            last = first + length - 1
            size = np.cumsum(ends[last] - starts[first])
            cuts = np.searchsorted(size, np.arange(SLICE_BYTES, size[-1] if size.size else 0, SLICE_BYTES), "right")
            for piece in np.split(np.arange(len(first)), np.unique(cuts)):
                sums = span_checksums(data, starts[first[piece]], ends[last[piece]])
                yield at, end, words, text[first[piece]], (sums % buckets).astype(np.int64)
                words = np.zeros(end - at, np.int64)
        at = end


def _binary(docs: DataFrame, text_col: str):
    return F.coalesce(docs[text_col], F.lit("")).cast("binary").alias("text")


def feature_counts(docs: DataFrame, runs: tuple[int, int] = (1, 1), buckets: int = 10_000, text_col: str = "text") -> np.ndarray:
    """How many features of all texts fall in each bucket."""

    def run(batches):
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for *_, bucket in text_features(batch.column(0), runs, buckets):
                counts += np.bincount(bucket, minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])

    found = docs.select(_binary(docs, text_col)).mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(buckets, np.int64)
    for row in found.toLocalIterator():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(target: np.ndarray, source: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio between a bucket's share of the target and of the source.

    One is added to each count, so that buckets never seen have a finite gain.
    """
    t, s = target.astype(float), source.astype(float)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + len(s)) / ((s + 1) * (t.sum() + len(t))))).astype(np.int64)


def importance_weights(docs: DataFrame, gains: np.ndarray, runs: tuple[int, int] = (1, 1),
                       id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, n_words, n_features, weight`` of every row of ``docs``.

    The weight is the mean gain of the text's features, rounded down, and 0 for a
    text without any, as a null or empty one.  Repeated rows are weighed each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def run(batches):
        gains = shared.value
        for batch in batches:
            words, features, sums = np.zeros((3, batch.num_rows), np.int64)
            for first, last, n_words, text, bucket in text_features(batch.column(1), runs, len(gains)):
                words[first:last] += n_words
                features[first:last] += np.bincount(text, minlength=last - first)
                # Sums of whole numbers below 2^53 are exact in doubles.
                sums[first:last] += np.bincount(text, gains[bucket], last - first).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, (words, features, sums // np.maximum(features, 1)))],
                                             ["id", "n_words", "n_features", "weight"])

    return docs.select(docs[id_col].alias("id"), _binary(docs, text_col)).mapInArrow(
        run, f"id {docs.schema[id_col].dataType.simpleString()}, n_words long, n_features long, weight long")


def draw_highest(weighted: DataFrame, percent: int, seed: int) -> DataFrame:
    """Add ``score`` and ``rank`` to rows with ``id, eligible, weight``: a draw without replacement.

    A score is the weight plus Gumbel noise in thousandths, made from the seed and the
    id; the highest scores are a sample whose odds follow the weights.  ``percent`` of
    the eligible rows, rounded down, are drawn and ranked from 1, ties by id; rank is
    null for the others.  Scores are whole numbers of a narrow range, so rows are
    counted by score, and only rows of one score are sorted together.
    """
    noise = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    gumbel = F.floor(-1000 * F.log(-F.log((noise.cast("long") + 0.5) / 4294967296.0)))
    spark, folder = weighted.sparkSession, f"{work_dir(weighted.sparkSession, 'resampling')}/scores"
    weighted.withColumn("score", (F.col("weight") + gumbel).cast("long")).write.parquet(folder)
    scored = spark.read.parquet(folder)
    counts = scored.where("eligible").groupBy("score").agg(F.count("*").alias("n"))
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    places = counts.select("score", "n", F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("before"))
    goal = counts.agg(F.floor(F.coalesce(F.sum("n"), F.lit(0)) * percent / 100).alias("goal")).first().goal
    # Scores that are reached before the goal is; the last of them may be drawn in part.
    reached = places.where(F.col("before") < goal)
    lowest = reached.agg(F.min("score").alias("score")).first().score
    chosen = F.col("eligible") & (F.col("score") >= F.lit(lowest).cast("long"))
    place = F.row_number().over(Window.partitionBy("score").orderBy("id"))
    ranked = scored.where(chosen).withColumn("place", place).join(reached.select("score", "before"), "score")
    rank = F.col("before") + F.col("place")
    columns = [F.col(name) for name in scored.columns]
    return ranked.select(*columns, F.when(rank <= goal, rank).alias("rank")).unionByName(
        scored.where(~F.coalesce(chosen, F.lit(False))).select(*columns, F.lit(None).cast("long").alias("rank")))


def resample_documents(spark: SparkSession, sf_dir: str, percent: int = 10, min_words: int = 20, seed: int = 2024) -> DataFrame:
    """Draw a tenth of the documents so that their words resemble those of the benchmark.

    Every document comes back with its weight and score; those drawn have a rank.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    target = feature_counts(spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    weights = importance_weights(docs, bucket_gains(target, feature_counts(docs)))
    drawn = draw_highest(weights.withColumn("eligible", F.col("n_words") >= min_words), percent, seed)
    return drawn.select(F.col("id").alias("doc_id"), "n_features", "weight", "score", "rank")
