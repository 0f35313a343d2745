"""Vector columns as integer grids in numpy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# grid values up to this size keep all sums of the operators exact
_LARGEST = 1 << 24


def is_sound(vector: Column) -> Column:
    """Whether a vector has components and all of them are finite numbers."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def grid(vectors: pa.ListArray, steps: int) -> np.ndarray:
    """One row of whole numbers, floor(steps * component), for each vector; all must have the same length."""
    lengths = np.diff(vectors.offsets.to_numpy())
    if len(set(lengths.tolist())) > 1:
        raise ValueError(f"vectors of {lengths.min()} and of {lengths.max()} components in one table")
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(float) * steps)
    if len(values) and np.abs(values).max() > _LARGEST:
        raise ValueError(f"a vector component is larger than {_LARGEST // steps}")
    return values.astype(np.int64).reshape(len(lengths), -1 if len(values) else 0)
