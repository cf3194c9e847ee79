"""Solve for the ALS factors of one side of the ratings while the other side is held fixed.

Each vector's normal equations are sums over its ratings. Spark computes them like any other
aggregate, so even a business with a third of all ratings is spread over many tasks.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr

from venuelens.functions.vectors import to_matrix, to_vectors, weighted_sum
from venuelens.models.linalg import gram_matrix
from venuelens.operators.dictionaries import OPPOSITE_KIND
from venuelens.operators.sampling import DEFAULT_SEED
from venuelens.operators.skew import Salting

_SOLVE_BATCH_SIZE = 4_096


@dataclass(frozen=True)
class AlsSettings:
    """ALS hyperparameters: the objective and the number of iterations.

    With ``implicit`` feedback (Hu, Koren and Volinsky, 2008), a review is a preference of 1 with
    confidence ``1 + alpha * stars``, so scores fall roughly between 0 and 1. Otherwise scores are
    fitted directly to the stars. Regularization scales with each vector's number of ratings.
    """

    rank: int = 10
    iterations: int = 8
    regularization: float = 0.01
    implicit: bool = True
    alpha: float = 1.0
    seed: int = DEFAULT_SEED

    def __post_init__(self):
        if self.rank < 1 or self.iterations < 1:
            raise ValueError(
                "The rank and the number of iterations must be at least 1."
            )

    def terms(
        self, fixed_factors: np.ndarray, n_ratings: np.ndarray, stars: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield each pair's normal equation terms: lower triangle, right-hand side and count.

        ``fixed_factors`` has one row per component, and ``stars`` is the sum of a pair's ratings.
        """
        weight, target = n_ratings, stars
        if self.implicit:
            weight, target = self.alpha * stars, n_ratings + self.alpha * stars
        for i, j in zip(*np.tril_indices(self.rank)):
            yield weight * fixed_factors[i] * fixed_factors[j]
        yield from (target * component for component in fixed_factors)
        yield n_ratings

    def solve(self, sums: np.ndarray, gram: np.ndarray) -> np.ndarray:
        """Solve for one vector per row of summed ``terms``, given the fixed side's Gram matrix."""
        rows, columns = np.tril_indices(self.rank)
        vectors = []
        for batch in np.array_split(sums, len(sums) // _SOLVE_BATCH_SIZE + 1):
            lhs = np.zeros((len(batch), self.rank, self.rank))
            lhs[:, rows, columns] = lhs[:, columns, rows] = batch[:, : len(rows)]
            lhs += self.regularization * batch[:, -1, None, None] * np.eye(self.rank)
            lhs += gram if self.implicit else 0.0
            vectors.append(
                np.linalg.solve(lhs, batch[:, len(rows) : -1, None])[:, :, 0]
            )
        return np.vstack(vectors)


class VectorSolver:
    """Reusable solver for the user or business factors of one set of ratings."""

    def __init__(self, ratings: DataFrame, kind: str, settings: AlsSettings):
        self._id = f"{kind}_id"
        self._settings = settings
        self._ratings = ratings.select("user_id", "business_id", "stars")
        self._by_subject = Salting.measure(self._ratings, self._id)
        self._by_partner = Salting.measure(self._ratings, f"{OPPOSITE_KIND[kind]}_id")

    def solve(self, fixed_factors: DataFrame) -> DataFrame:
        """Return ``(<kind>_id, features, n_ratings)`` from the ratings that have a fixed factor.

        ``fixed_factors`` must hold all vectors of the opposite kind: with implicit feedback, the
        unrated ones also contribute through the Gram matrix.
        """
        settings = self._settings
        gram = gram_matrix(fixed_factors, settings.rank) if settings.implicit else None
        fixed_factors = fixed_factors.select(*self._by_partner.on, "features")
        joined = self._by_partner.join(self._ratings, fixed_factors)
        # Shuffle before aggregating, because vectors are smaller than their outer products.
        shuffled = self._by_subject.spread(joined).repartition(*self._by_subject.keys)
        equations = shuffled.groupBy(self._id).agg(
            *self._sums(), count("*").alias("n_ratings")
        )

        def solve_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sums = (
                    to_matrix(batch["left"]),
                    to_matrix(batch["right"]),
                    batch["n_ratings"],
                )
                vectors = settings.solve(np.column_stack(sums), gram)
                output_cols = [batch[0], to_vectors(vectors), batch["n_ratings"]]
                yield pa.record_batch(
                    output_cols, [batch.schema[0].name, "features", "n_ratings"]
                )

        schema = f"{self._id} string, features array<double>, n_ratings bigint"
        return equations.mapInArrow(solve_batches, schema)

    def _sums(self) -> list[Column]:
        rank = self._settings.rank
        if self._settings.implicit:
            weight = f"{self._settings.alpha}D * stars"
            target = f"(1 + {weight})"
        else:
            weight, target = "1D", "stars"
        lower_triangle = (
            f"sum({weight} * features[{i}] * features[{j}])"
            for i, j in zip(*np.tril_indices(rank))
        )
        return [
            expr(f"array({', '.join(lower_triangle)})").alias("left"),
            weighted_sum(target, "features", rank).alias("right"),
        ]
