"""Vectors of whole numbers from columns of floating-point lists."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Scaled components beyond this are set to it, so that sums of products stay within 64 bits.
LARGEST = 1 << 27


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))
    return F.coalesce(finite, F.lit(False))


def scaled(vectors: pa.Array, scale: int, dims: int) -> np.ndarray:
    """``floor(scale * x)`` of all components, one row per vector; shorter ones end in zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    sizes = pc.list_value_length(vectors).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    out = np.zeros((len(vectors), dims), np.int64)
    whole = np.clip(np.floor(scale * flat), -LARGEST, LARGEST).astype(np.int64)
    rows = np.repeat(np.arange(len(sizes)), sizes)
    out[rows, np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = whole
    return out
