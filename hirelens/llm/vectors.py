"""Embedding columns as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite_vectors(table: DataFrame, vec_id: str, embedding: str, *keep: Column) -> DataFrame:
    """``vec_id, dim, vector`` (doubles) and the columns ``keep`` of the rows that hold a whole vector.

    Rows with a null id, a null or empty vector, or a component that is null or not finite are left out.
    """

    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    vector = F.col(embedding).cast("array<double>")
    rows = table.select(F.col(vec_id).cast("long").alias("vec_id"), F.size(vector).alias("dim"), vector.alias("vector"), *keep)
    return rows.where(F.col("vec_id").isNotNull() & (F.col("dim") > 0) & F.forall("vector", finite))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The lists of ``column``, all equally long, as rows."""
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    rows = [c.flatten().to_numpy(zero_copy_only=False).reshape(len(c), -1) for c in chunks if len(c)]
    return np.concatenate(rows) if rows else np.empty((0, 0))
