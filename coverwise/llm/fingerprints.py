"""SimHash fingerprints of texts: one 64-bit summary of all word shingles."""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

SEED = 42
# Shingle hashes whose bits are counted at a time: bounds memory on very long texts.
SLICE = 1 << 16


def simhash(text: str | None, words_per_shingle: int) -> int:
    """The fingerprint of one text as an unsigned 64-bit number.

    The text is lower-cased (A-Z only) and cut into words at ASCII white
    space.  Every run of ``words_per_shingle`` words, repeats included, is
    hashed with XXH64; a bit of the result is set when more than half of the
    hashes have it set.  A text with fewer words is one shingle, a text
    without words (or null) has fingerprint zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda at, size: at + size + 1))
    starts = [0, *(end + 1 for end in ends)]
    last = ends[words_per_shingle - 1:] or ends[-1:]
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for at in range(0, len(last), SLICE):
        spans = zip(starts[at:at + SLICE], last[at:at + SLICE])
        hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(last), bitorder="little").view("<u8")[0])


def fingerprint_texts(docs: DataFrame, id_col: str, text_col: str, words_per_shingle: int) -> DataFrame:
    """``id`` and signed 64-bit ``fingerprint`` of every row of ``docs``."""

    def run(batches):
        for batch in batches:
            marks = np.array([simhash(text.as_py(), words_per_shingle) for text in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks.view(np.int64))], ["id", "fingerprint"])

    return docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].alias("text")).mapInArrow(
        run, "id long, fingerprint long")
