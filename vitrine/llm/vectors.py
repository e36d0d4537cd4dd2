"""Vectors of whole numbers, made from columns of floating-point vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def whole_vectors(rows: DataFrame, key: str, vector: str, scale: int, keep: tuple[str, ...] = ()) -> DataFrame:
    """``key``, the columns ``keep`` and ``vector`` as array<bigint>, each component x as floor(scale * x).

    Left out are rows without a key, vectors that are NULL or empty or hold a
    NULL, a NaN or an infinity, those of another length than the vector of the
    smallest key has, and those with a component so large that a sum of squares
    would not fit 64 bits.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = rows.where(F.col(key).isNotNull() & (F.size(vector) > 0) & finite)
    first = sound.agg(F.min(F.struct(key, F.size(vector).alias("size"))).alias("first")).first()["first"]
    size = first["size"] if first else 1
    limit = 2**30 / size**0.5 / scale
    fitting = sound.where((F.size(vector) == size) & F.forall(vector, lambda x: F.abs(x) < limit))
    return fitting.select(key, *keep, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias(vector))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The vectors of an Arrow list column, all of one length, as the rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1 if len(column) else 0)
