"""Assign vectors to overlapping clusters (cells) with hierarchical spherical k-means.

The number of levels grows with the number of vectors. All vectors of the same dimension start in
one cell. At each level, every cell fits centroids on a bounded sample of its vectors, and every
vector is reassigned to the nearest centroids within its current cells. Centroids are stored in a
DataFrame, so there can be millions of them.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    pmod,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from venuelens.functions.vectors import to_vectors
from venuelens.llm.proximity_graph import find_nearest_neighbors, chunk_row_indices
from venuelens.operators.skew import skew_join
from venuelens.sources.scratch import (
    release_scratch_tables,
    materialize,
    materialize_for_join,
)

_SAMPLES_PER_CENTROID = 64
_KMEANS_ITERATIONS = 8
_TILE_ROWS = 8_192


def to_unit_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert finite, non-zero vectors of equal dimension to an L2-normalized float64 matrix."""
    matrix = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    return _normalize_rows(matrix / np.abs(matrix).max(axis=1, keepdims=True))


def assign_cells(
    points: DataFrame,
    n_points: int,
    rows_per_cell: float,
    fan_out: int,
    n_nearest: int,
    min_cosine: float,
) -> DataFrame:
    """Materialize the points with their ``n_nearest`` closest ``cells``, in order, and ``core``.

    Each cell is the nearest cell for about ``rows_per_cell`` vectors. Each fit produces at most
    ``fan_out`` centroids and samples up to roughly 64 vectors per centroid.

    A core contains the vectors within half the threshold angle, ``acos(min_cosine)``, of their
    nearest centroid. By the triangle inequality, they are all linked to each other. Other vectors
    have core -1.
    """
    n_levels = math.ceil(math.log(max(n_points / rows_per_cell, 2), fan_out))
    is_in_core = col("near")[0]["cosine"] >= math.cos(math.acos(min_cosine) / 2) + 1e-9
    core = when(is_in_core, col("near")[0]["cell"]).otherwise(-1).alias("core")
    assignments = points.withColumn("cells", array(size("vector").cast("long")))
    for levels_left in range(n_levels, 0, -1):
        n_centroids = ceil((col("count") / rows_per_cell) ** (1 / levels_left))
        centroids = materialize(
            _fit_centroids(assignments, n_centroids, min_cosine), "centres"
        )
        # Keep extra cells at upper levels: the nearest leaves may not be under the nearest parents.
        nearest = _find_nearest_centroids(
            assignments, centroids, n_nearest if levels_left == 1 else 2 * n_nearest
        )
        nearest = nearest.select("node", col("near.cell").alias("cells"), core)
        assignments, previous = (
            materialize(points.join(nearest, "node"), "placed-vectors"),
            assignments,
        )
        release_scratch_tables(previous, centroids)
    return assignments


def _fit_centroids(
    assignments: DataFrame, n_centroids: Column, min_cosine: float
) -> DataFrame:
    """Fit centroids per cell, returning rows of ``parent`` cell, ``centre`` and new ``cell`` id."""

    def fit_kmeans(sample: pa.Table) -> pa.Table:
        vectors = to_unit_vectors(sample.sort_by("draw")["vector"]).astype(np.float32)
        centroids = vectors[: sample["n_centres"][0].as_py()]
        for _ in range(_KMEANS_ITERATIONS):
            centroids = _deduplicate_centroids(centroids, min_cosine)
            sums = 1e-3 * centroids
            np.add.at(
                sums, find_nearest_neighbors(vectors, centroids, 1)[:, 0], vectors
            )
            centroids = _normalize_rows(sums)
        return pa.table(
            {
                "parent": sample["parent"][: len(centroids)],
                "centre": to_vectors(centroids),
            }
        )

    members = assignments.selectExpr("cells[0] AS parent", "draw", "vector")
    cell_sizes = members.groupBy("parent").count().withColumn("n_centres", n_centroids)
    is_sampled = pmod("draw", "count") < col("n_centres") * _SAMPLES_PER_CENTROID
    sample = skew_join(
        members, materialize_for_join(cell_sizes, "cell-sizes"), "parent"
    ).filter(is_sampled)
    fitted = sample.groupBy("parent").applyInArrow(
        fit_kmeans, "parent long, centre array<double>"
    )
    return fitted.withColumn(
        "cell", shiftrightunsigned(xxhash64("parent", "centre"), 1)
    )


def _find_nearest_centroids(
    assignments: DataFrame, centroids: DataFrame, n_nearest: int
) -> DataFrame:
    """Return each ``node`` with ``near``, the ``cosine`` and ``cell`` of its nearest centroids."""

    def score_tile(tile_queries: pa.Table, tile_centroids: pa.Table) -> pa.Table:
        query_idx = centroid_idx = cosines = np.zeros(0, int)
        if len(tile_queries) and len(tile_centroids):
            tile_centroids = tile_centroids.sort_by("cell")
            vectors = to_unit_vectors(tile_queries["vector"])
            centroid_vectors = to_unit_vectors(tile_centroids["centre"])
            nearest = find_nearest_neighbors(vectors, centroid_vectors, n_nearest).T
            cosines = np.concatenate(
                [(vectors * centroid_vectors[idx]).sum(axis=1) for idx in nearest]
            )
            query_idx = np.tile(np.arange(len(vectors)), len(nearest))
            centroid_idx = nearest.ravel()
        columns = [
            tile_queries["node"].take(query_idx),
            cosines.astype(float),
            tile_centroids["cell"].take(centroid_idx),
        ]
        return pa.table(columns, ["node", "cosine", "cell"])

    queries = assignments.selectExpr(
        "explode(cells) AS parent", "node", "draw", "vector"
    )
    tile_counts = queries.groupBy("parent").agg(
        ceil(count("*") / _TILE_ROWS).alias("n_tiles")
    )
    tile_counts = materialize_for_join(tile_counts, "cell-tiles")
    queries = skew_join(queries, tile_counts, "parent").selectExpr(
        "parent AS parent", "pmod(draw, n_tiles) + 1 AS tile", "node", "vector"
    )
    replicated_centroids = skew_join(centroids, tile_counts, "parent").selectExpr(
        "parent AS parent", "explode(sequence(1, n_tiles)) AS tile", "cell", "centre"
    )
    scores = queries.groupBy("parent", "tile").cogroup(
        replicated_centroids.groupBy("parent", "tile")
    )
    scores = scores.applyInArrow(score_tile, "node long, cosine double, cell long")
    ranked = sort_array(collect_list(struct("cosine", "cell")), asc=False)
    return scores.groupBy("node").agg(F.slice(ranked, 1, n_nearest).alias("near"))


def _deduplicate_centroids(centroids: np.ndarray, min_cosine: float) -> np.ndarray:
    """Drop centroids similar to an earlier one, as they would split a group of duplicates."""
    indices = np.arange(len(centroids))
    is_duplicate = [
        (
            (centroids[chunk] @ centroids.T >= min_cosine) & (indices < chunk[:, None])
        ).any(axis=1)
        for chunk in chunk_row_indices(len(centroids))
    ]
    return centroids[~np.concatenate(is_duplicate)]


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
