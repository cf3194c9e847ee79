"""Incrementally update the recommender between full training runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from venuelens.models.als import fit_als
from venuelens.models.factors import (
    USER_LISTS_SCHEMA,
    FactorModel,
    factor_table,
    union_entities,
)
from venuelens.models.least_squares import AlsSettings, VectorSolver
from venuelens.operators.dictionaries import ENTITY_KINDS, explode_entity_ids
from venuelens.operators.feed import parse_valid_reviews
from venuelens.operators.ranking import LONG_LIST_SIZE, pack_lists, explode_lists
from venuelens.operators.ratings import select_valid_ratings
from venuelens.operators.skew import skew_join_dimensions
from venuelens.operators.versions import (
    RATING_VERSION_SCHEMA,
    deduplicate_reviews,
    upsert_versions,
    to_rating_versions,
)
from venuelens.retrieval.renewal import refresh_top_k_lists
from venuelens.sources.scratch import materialize, materialize_for_join
from venuelens.sources.stored import VersionedTable
from venuelens.streaming.runner import start_foreach_batch


class LiveRecommender:
    """Trains once, then refits every business and user whose ratings change in a micro-batch.

    Each batch runs one ALS iteration restricted to those vectors. An updated business can enter or
    leave any user's top-k list, so all lists are then re-evaluated against the updated businesses.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_path: str,
        settings: AlsSettings = AlsSettings(),
    ):
        self.output_path = output_path
        self.settings = settings
        self.ratings = VersionedTable(
            spark, f"{output_path}/ratings", RATING_VERSION_SCHEMA, key=("review_id",)
        )
        self.factors = factor_table(spark, f"{output_path}/model")
        self.lists = VersionedTable(spark, f"{output_path}/lists", USER_LISTS_SCHEMA)

    def start(
        self, feed_df: DataFrame, reviews_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Train on the review dump, or resume from saved state, and consume the feed stream."""
        if not self.ratings.exists():
            self.ratings.replace(deduplicate_reviews(to_rating_versions(reviews_df)))
        if not self.factors.exists():
            initial_model = fit_als(
                select_valid_ratings(self.ratings.read(0)), self.settings
            )
            self.factors.replace(initial_model.factors)
        if not self.lists.exists():
            self._publish(self.model(0).recommend(LONG_LIST_SIZE), 0)
        return start_foreach_batch(feed_df, self.apply, self.output_path, interval)

    def model(self, version: int | None = None) -> FactorModel:
        """Return the model after ``version`` micro-batches (default: latest)."""
        return FactorModel(self.factors.read(version), self.settings.rank)

    def result(self) -> DataFrame:
        """Return the published recommendations as ``(user_id, rank, business_id, score)`` rows."""
        return explode_lists(self.lists.read())

    def apply(self, batch_df: DataFrame, version: int) -> None:
        """Update the ratings, factors and top-k lists from a micro-batch of feed lines."""
        upserted_df = upsert_versions(
            self.ratings, parse_valid_reviews(batch_df), version
        )
        changed_ids = _get_changed_ids(upserted_df)
        previous_model = self.model(version - 1)
        ratings_df = _get_ratings_to_refit(
            changed_ids, select_valid_ratings(self.ratings.read(version))
        )
        businesses_df = self._refitted(
            "business",
            changed_ids["business"],
            ratings_df,
            previous_model.vectors("user"),
        )
        unchanged_df = previous_model.vectors("business").join(
            businesses_df, "business_id", "left_anti"
        )
        catalog_df = unchanged_df.unionByName(
            businesses_df.filter("n_ratings > 0").drop("n_ratings")
        )
        users_df = self._refitted("user", changed_ids["user"], ratings_df, catalog_df)
        refitted_df = union_entities(users_df, businesses_df).withColumn(
            "idx", lit(None).cast("bigint")
        )
        self.factors.upsert(refitted_df, version, delete_if=col("n_ratings") == 0)
        if self.lists.version < version:
            vectors = map(self.model(version).vectors, ("user", "business"))
            lists_df = refresh_top_k_lists(
                self.result(),
                *vectors,
                changed_ids["user"],
                changed_ids["business"],
                LONG_LIST_SIZE,
            )
            self._publish(lists_df, version)

    def _publish(self, lists_df: DataFrame, version: int) -> None:
        lists_df = lists_df.toDF("user_id", "rank", "business_id", "score")
        self.lists.replace(pack_lists(lists_df, "user_id", "business_id"), version)

    def _refitted(
        self,
        kind: str,
        ids_df: DataFrame,
        ratings_df: DataFrame,
        fixed_factors_df: DataFrame,
    ) -> DataFrame:
        """Refit the factor vectors of the given IDs from all of their ratings.

        An ID with no remaining ratings gets ``n_ratings`` 0. An ID whose rating counterparts are
        all missing from ``fixed_factors_df`` is initialized to the zero vector.
        """
        key = f"{kind}_id"
        affected_ratings_df = ratings_df.filter(f"{kind}_is_due")
        solved_df = (
            VectorSolver(affected_ratings_df, kind, self.settings)
            .solve(fixed_factors_df)
            .drop("n_ratings")
        )
        refitted_df = ids_df.join(
            affected_ratings_df.groupBy(key).count(), key, "left"
        ).join(solved_df, key, "left")
        return materialize(
            refitted_df.selectExpr(
                key,
                f"coalesce(features, array_repeat(0D, {self.settings.rank})) AS features",
                "coalesce(count, 0) AS n_ratings",
            ),
            "refitted",
        )


def _get_changed_ids(upserted_df: DataFrame) -> dict[str, DataFrame]:
    """Return the IDs of users and businesses that gained or lost a rating, by entity kind."""
    all_ids_df = explode_entity_ids(upserted_df).union(
        explode_entity_ids(upserted_df.select("replaced.*"))
    )
    ids_df = materialize(all_ids_df.distinct(), "changed-ids")
    ids_by_kind = {
        kind: ids_df.filter(ids_df.kind == kind).drop("kind").toDF(f"{kind}_id")
        for kind in ENTITY_KINDS
    }
    return {
        kind: materialize_for_join(df, "due-ids") for kind, df in ids_by_kind.items()
    }


def _get_ratings_to_refit(
    changed_ids: dict[str, DataFrame], ratings_df: DataFrame
) -> DataFrame:
    """Select changed IDs' ratings in one scan, flagged ``user_is_due`` or ``business_is_due``."""
    flag_dfs = {
        f"{kind}_id": changed_ids[kind].withColumn(f"{kind}_is_due", lit(True))
        for kind in ENTITY_KINDS
    }
    flagged_df = skew_join_dimensions(ratings_df.drop("review_id"), flag_dfs, "left")
    return materialize(flagged_df.filter("user_is_due OR business_is_due"), "ratings")
