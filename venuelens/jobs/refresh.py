"""Periodic job that retrains the recommender on the latest reviews and publishes the results."""

from pyspark.sql import DataFrame, SparkSession

from venuelens.models.als import fit_als
from venuelens.models.factors import FactorModel, factor_table
from venuelens.operators.feed import parse_valid_reviews
from venuelens.operators.ranking import LONG_LIST_SIZE
from venuelens.operators.versions import current_ratings
from venuelens.sources.json_lines import read_entity
from venuelens.sources.stored import VersionedTable


def get_published_table(spark: SparkSession, output_path: str) -> VersionedTable:
    """Return the top-10 recommendations table. Readers never see a mix of two refreshes."""
    schema = (
        "user_id string, rank int, n_ratings bigint, business_id string, score double"
    )
    return VersionedTable(spark, f"{output_path}/lists", schema)


def refresh_recommendations(
    spark: SparkSession, reviews_path: str, feed_path: str, output_path: str
) -> DataFrame:
    """Merge the feed into the reviews, retrain, and replace the published top-10 recommendations.

    The ``ratings``, ``model`` and ``lists`` stages are each saved under the target version. An
    interrupted run therefore resumes after its last completed stage, while a run that follows
    a successful one starts a new version.
    """
    published_table = get_published_table(spark, output_path)
    target_version = published_table.version + 1

    schema = "review_id string, user_id string, business_id string, stars double"
    ratings_table = VersionedTable(spark, f"{output_path}/ratings", schema)
    if ratings_table.version < target_version:
        feed_df = parse_valid_reviews(read_entity(spark, feed_path, "review_feed"))
        ratings_table.replace(
            current_ratings(read_entity(spark, reviews_path, "reviews"), feed_df),
            target_version,
        )

    model_path = f"{output_path}/model"
    if factor_table(spark, model_path).version < target_version:
        fit_als(ratings_table.read(target_version)).save(model_path, target_version)

    model = FactorModel.load(spark, model_path, target_version)
    rating_counts_df = model.vectors("user", "n_ratings").drop("features")
    published_table.replace(
        model.recommend(LONG_LIST_SIZE).join(rating_counts_df, "user_id"),
        target_version,
    )
    return published_table.read(target_version)
