"""Train the recommender with alternating least squares (ALS).

The same trainer handles all data sizes. Initialization depends only on the user id and the seed,
so the model is the same, up to rounding, however the ratings are partitioned or split into blocks.
"""

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame

from venuelens.functions.vectors import seeded_vector
from venuelens.models.factors import FactorModel, union_entities
from venuelens.models.least_squares import AlsSettings, VectorSolver
from venuelens.models.rating_blocks import RatingBlocks, UpdateStep
from venuelens.operators.dictionaries import IdDictionary, build_frequency_dictionary
from venuelens.operators.skew import skew_join
from venuelens.sources.scratch import release_scratch_tables, materialize

# Checkpoint the factors at this interval to limit recomputation after an executor is lost.
_ITERATIONS_PER_CHECKPOINT = 3


@dataclass(frozen=True)
class TrainingSet:
    """Cached rating blocks and their id dictionary, reusable across fits with any settings."""

    blocks: RatingBlocks
    dictionary: IdDictionary

    @classmethod
    @contextmanager
    def of(cls, ratings: DataFrame) -> Iterator["TrainingSet"]:
        """Partition and cache valid ratings within the context. Repeat reviews add confidence."""
        ratings = ratings.select("user_id", "business_id", "stars")
        dictionary = build_frequency_dictionary(ratings)
        stored_blocks = RatingBlocks.of(ratings, "stars", dictionary)
        with stored_blocks.placed() as blocks:
            yield cls(blocks, dictionary)
        release_scratch_tables(stored_blocks.table)

    def fit(self, settings: AlsSettings = AlsSettings()) -> FactorModel:
        """Solve for the business factors, then the user factors, ``settings.iterations`` times."""
        return self.fit_stages(settings, [settings.iterations])[settings.iterations]

    def fit_stages(
        self, settings: AlsSettings, stages: Collection[int]
    ) -> dict[int, FactorModel]:
        """Train once and return a model snapshot for each iteration count in ``stages``."""
        if min(stages) < 1:
            raise ValueError("The number of iterations must be at least 1.")
        blocks = self.blocks
        update = UpdateStep(settings.terms, settings.solve, settings.implicit)
        initial_vector = seeded_vector("user_id", settings.rank, settings.seed)
        messages = blocks.send(
            "user",
            self.dictionary.of("user").select("user_idx", initial_vector),
            update,
        )
        models, checkpoints = {}, []
        for iteration in range(1, max(stages) + 1):
            if iteration in stages or iteration % _ITERATIONS_PER_CHECKPOINT == 0:
                solved = blocks.receive("business", messages, update)
                businesses = materialize(solved, "business-factors")
                release_scratch_tables(*checkpoints)
                checkpoints = [businesses]
                replies = blocks.send("business", businesses, update)
            else:
                replies = blocks.relay("business", messages, update)
            if iteration in stages:
                users = blocks.receive("user", replies, update)
                models[iteration] = FactorModel(
                    self._factors(users, businesses), settings.rank
                )
            messages = blocks.relay("user", replies, update)
        release_scratch_tables(*checkpoints)
        return models

    def _factors(self, users: DataFrame, businesses: DataFrame) -> DataFrame:
        vectors = union_entities(users, businesses).withColumnRenamed(
            "entity_id", "idx"
        )
        factors = self.dictionary.entries.join(vectors, ["kind", "idx"])
        factors = factors.selectExpr(
            "kind", "entity_id", "idx", "n_rows AS n_ratings", "features"
        )
        return materialize(factors, "factors")


def fit_als(ratings: DataFrame, settings: AlsSettings = AlsSettings()) -> FactorModel:
    """Train a recommender on usable ``(user_id, business_id, stars)`` ratings."""
    with TrainingSet.of(ratings) as training_set:
        return training_set.fit(settings)


def fold_in_users(
    model: FactorModel, ratings: DataFrame, settings: AlsSettings = AlsSettings()
) -> FactorModel:
    """Return a model of only the new users in ``ratings``, keeping the business factors fixed."""
    businesses = model.vectors("business")
    new_user_ratings = skew_join(
        ratings, model.vectors("user").select("user_id"), "user_id", "left_anti"
    )
    new_users = VectorSolver(new_user_ratings, "user", settings).solve(businesses)
    return FactorModel(
        union_entities(materialize(new_users, "newcomers"), businesses), model.rank
    )
