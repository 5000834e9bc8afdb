"""Which vectors of a table can be compared, and how they reach numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable_vectors(vectors: DataFrame, vector: Column) -> DataFrame:
    """Rows whose vector can be compared with others of its length.

    Left out are vectors that are null or empty, or hold null or non-finite components.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(vector.isNotNull() & (F.size(vector) > 0)).where(finite)


def of_one_length(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """The rows of a batch, apart for each length of the lists in ``column``."""
    lengths = pc.list_value_length(batch.column(column))
    found = pc.unique(lengths)
    for length in found:
        yield batch if len(found) == 1 else batch.filter(pc.equal(lengths, length))


def matrix(lists: pa.Array) -> np.ndarray:
    """A list column whose lists are of one length, as rows of a float matrix."""
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1)
