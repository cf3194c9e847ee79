"""Vectors held as ``array<double>`` columns, and their Arrow and NumPy forms inside tasks."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    expr,
    forall,
    lit,
    size,
    sqrt,
    transform,
    when,
)


def dot(left: str, right: str, dim: int) -> Column:
    """Compute the dot product of two vector columns, unrolled to stay in whole-stage codegen."""
    return expr(
        " + ".join(["0D", *(f"{left}[{i}] * {right}[{i}]" for i in range(dim))])
    )


def scale_vector(vector: str, factors: np.ndarray) -> Column:
    """Multiply a vector element-wise by constant factors."""
    terms = (f"{vector}[{i}] * {float(factor)!r}D" for i, factor in enumerate(factors))
    return expr(f"CAST(array({', '.join(terms)}) AS array<double>)")


def normalize_vector(vector: str) -> Column:
    """Scale a vector to unit L2 norm. The zero vector is returned unchanged."""

    def divide_by_norm(sum_sq: Column) -> Column:
        return transform(
            vector, lambda x: when(sum_sq > 0, x / sqrt(sum_sq)).otherwise(x)
        )

    return aggregate(vector, lit(0.0), lambda acc, x: acc + x * x, divide_by_norm)


def seeded_vector(key: str, dim: int, seed: int) -> Column:
    """Generate a pseudo-random vector with norm at most 1, determined by the key column and seed."""
    element_expr = f"xxhash64({seed}, i, {key}) / {2.0**63 * dim**0.5!r}D"
    return expr(f"transform(sequence(1, {dim}), i -> {element_expr})")


def weighted_sum(weight: str, vector: str, dim: int) -> Column:
    """Sum ``weight * vector`` across rows, using one map-side partial aggregate per component."""
    sums = (f"sum({weight} * {vector}[{i}])" for i in range(dim))
    return expr(f"CAST(array({', '.join(sums)}) AS array<double>)")


def is_finite_vector(vector: str, dim: int) -> Column:
    """Check whether a vector consists of exactly ``dim`` finite, non-null values."""
    all_finite = forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return (size(vector) == dim) & all_finite


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of equal-length lists to a matrix with one row per list."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = (
        vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
    )
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list column with one list per row."""
    n_rows, dim = matrix.shape
    offsets = np.arange(n_rows + 1, dtype=np.int32) * dim
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel(), pa.float64()))
