"""Embedding vectors in Arrow batches as exact integers in numpy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

UNITS = 1024
_EXACT = 2.0**52


def is_finite(vector: Column) -> Column:
    """True for a vector whose components are all numbers: none is null, infinite or NaN. A null vector is not finite."""
    return F.coalesce(F.forall(vector, lambda x: F.abs(x) < F.lit(float("inf"))), F.lit(False))


def integer_rows(column: pa.Array, shift: int = 0) -> np.ndarray:
    """One row for each vector: every component x as the integer floor(1024 * x) + shift.

    Multiplying by a power of two loses nothing, so the integers are exact.
    """
    widths = pc.unique(pc.list_value_length(column))
    if len(widths) > 1:
        raise ValueError(f"vectors have different lengths: {sorted(widths.to_pylist())}")
    scaled = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * UNITS)
    if len(scaled) and np.abs(scaled).max() >= _EXACT:
        raise ValueError("a component is too large to be told from its neighbours")
    return scaled.astype(np.int64).reshape(len(column), -1) + shift


def array_column(rows: np.ndarray) -> pa.Array:
    """A list column with one list for each row of a matrix."""
    ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.ascontiguousarray(rows).reshape(-1)))


def matrix(column: pa.Array, rows: int) -> np.ndarray:
    """The lists of a column, all of one length, as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)
