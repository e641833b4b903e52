"""Reading embedding columns into arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(column: str) -> Column:
    """Whether an embedding can be compared: no NULL or non-finite component, and not all zeros."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(column, lambda x: x != 0), F.lit(False))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as rows of doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), len(flat) // max(len(column), 1))


def sampled(vectors: DataFrame, most: int) -> DataFrame:
    """At most about ``most`` of the vectors, chosen by their ids' hashes, so equal vectors are chosen apart."""
    rows = vectors.count()
    part = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) < int((1 << 30) * min(1.0, most / max(rows, 1)))
    return vectors.where(part)


def sample(vectors: DataFrame, column: str, most: int) -> np.ndarray:
    """What ``sampled`` chooses of a column, as an array."""
    return matrix(sampled(vectors, most).select(column).toArrow()[column])


def of_one_length(vectors: DataFrame, column: str) -> DataFrame:
    """The vectors of the table's most common length (of equally common ones the greatest); others can't be compared with them."""
    lengths = vectors.groupBy(F.size(column).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return vectors.where(F.size(column) == lengths["length"]) if lengths else vectors
