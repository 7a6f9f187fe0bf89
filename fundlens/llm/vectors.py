"""Dense vectors: which rows can be used, and their components as exact integers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Below this, the sum of 500 squared differences or products still fits 64 bits.
_SMALL = 2.0**26


def _complete(vector: Column) -> Column:
    """Whether a vector is present and all of its components are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))), F.lit(False))


def complete_vectors(rows: DataFrame, vector_col: str, length: int | None = None) -> tuple[DataFrame, int]:
    """The rows that hold a complete vector, and the vectors' length.

    Left out are null vectors, vectors with a null, NaN or infinite component,
    and vectors of another length than ``length``, by default that of most
    rows (the longer one of a tie). It is 0 if there are none.
    """
    found = rows.where(_complete(F.col(vector_col)) & (F.size(vector_col) > 0))
    if length is None:
        lengths = found.groupBy(F.size(vector_col).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
        length = lengths["length"] if lengths else 0
    return found.where(F.size(vector_col) == length), length


def floors(vectors: pa.Array, scale: int, length: int) -> np.ndarray:
    """``floor(scale * x)`` of every component, one row per vector.

    Values so large that sums of their products might pass 64 bits are
    returned as Python integers, which have no limit.
    """
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale).reshape(-1, length)
    if np.abs(values).max(initial=0) < _SMALL:
        return values.astype(np.int64)
    return np.frompyfunc(int, 1, 1)(values)
