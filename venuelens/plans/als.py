"""Queries that train, evaluate and apply the ALS recommender."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from venuelens.jobs.refresh import refresh_recommendations
from venuelens.models.als import fit_als, fold_in_users
from venuelens.models.evaluation import evaluate_ranking, tune_iterations
from venuelens.models.factors import FactorModel
from venuelens.models.least_squares import AlsSettings
from venuelens.models.personalized_search import rank_personalized_matches
from venuelens.operators.feed import parse_valid_reviews
from venuelens.operators.ranking import LONG_LIST_SIZE, SHORT_LIST_SIZE, pack_lists
from venuelens.operators.ratings import select_valid_ratings
from venuelens.operators.sampling import split_reviews, with_split_label
from venuelens.operators.versions import get_latest_versions
from venuelens.plans.inputs import output_path, read_ratings
from venuelens.sources.scratch import materialize
from venuelens.sources.tables import read_table, table_path
from venuelens.sources.text_files import write_ranked_lists

_SPOT_CHECK_SIZE = 3


def als_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on all reviews, save and reload the model, and return its factor vectors."""
    path = output_path(spark, "model")
    fit_als(read_ratings(spark, data_dir)).save(path)
    return FactorModel.load(spark, path).factors.drop("idx")


def als_test_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score held-out reviews with implicit ALS, skipping cold-start users and businesses."""
    train, test = split_reviews(read_ratings(spark, data_dir))
    return fit_als(train).predict(test.distinct())


def als_explicit_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the stars of training and test reviews with the explicit-feedback recommender."""
    ratings = with_split_label(read_ratings(spark, data_dir))
    model = fit_als(ratings.filter("subset = 'train'"), AlsSettings(implicit=False))
    return model.predict(
        ratings.select(
            "review_id", "subset", "user_id", "business_id", "stars"
        ).distinct()
    )


def als_business_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten highest-scoring users for each business and write the lists as text lines."""
    audiences = materialize(
        fit_als(read_ratings(spark, data_dir)).audiences(LONG_LIST_SIZE), "lists"
    )
    ranked_lists = pack_lists(audiences, "business_id", "user_id")
    write_ranked_lists(ranked_lists, output_path(spark, "audiences"))
    return audiences


def als_spot_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recommendations for the first three users and businesses, for manual inspection."""
    model = fit_als(read_ratings(spark, data_dir))
    results = []
    for kind, recommend_fn in (
        ("user", model.recommend),
        ("business", model.audiences),
    ):
        subjects = model.vectors(kind).orderBy(f"{kind}_id").limit(_SPOT_CHECK_SIZE)
        results.append(recommend_fn(SHORT_LIST_SIZE, subjects).select(lit(kind), "*"))
    return reduce(DataFrame.union, results).toDF(
        "kind", "subject_id", "rank", "target_id", "score"
    )


def als_unseen_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unseen businesses to each user and write the lists as JSON lines."""
    train, _ = split_reviews(read_ratings(spark, data_dir))
    recs = materialize(
        fit_als(train).recommend(LONG_LIST_SIZE, excluded=train), "lists"
    )
    pack_lists(recs, "user_id", "business_id").write.json(output_path(spark, "unseen"))
    return recs


def als_ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count top-ten hits on the held-out set for the recommender and a popularity baseline."""
    train, test = split_reviews(read_ratings(spark, data_dir))
    return evaluate_ranking(fit_als(train), train, test, LONG_LIST_SIZE)


def als_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select 10 or 20 iterations by three-fold cross-validation and test the best model."""
    return tune_iterations(*split_reviews(read_ratings(spark, data_dir)))


def als_fold_in_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend seven businesses to each user who first appears in the feed, without retraining."""
    versions = parse_valid_reviews(read_table(spark, data_dir, "review_feed"))
    feed_ratings = get_latest_versions(versions.drop("useful", "funny", "cool", "text"))
    feed_ratings = materialize(select_valid_ratings(feed_ratings), "arrivals")
    fold_in_model = fold_in_users(fit_als(read_ratings(spark, data_dir)), feed_ratings)
    recs = fold_in_model.recommend(SHORT_LIST_SIZE).join(
        fold_in_model.vectors("user", "n_ratings"), "user_id"
    )
    return recs.select("user_id", "rank", "n_ratings", "business_id", "score")


def als_similar_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business's ten nearest neighbors in the latent factor space."""
    return fit_als(read_ratings(spark, data_dir)).similar_businesses(LONG_LIST_SIZE)


def als_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into the reviews, retrain, and publish ten recommendations per user."""
    return refresh_recommendations(
        spark,
        table_path(data_dir, "reviews"),
        table_path(data_dir, "review_feed"),
        output_path(spark, "refresh"),
    )


def search_personalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top seven matches for each search request, personalized for its user."""
    return rank_personalized_matches(
        read_table(spark, data_dir, "search_requests"),
        read_table(spark, data_dir, "businesses"),
        fit_als(read_ratings(spark, data_dir)),
        SHORT_LIST_SIZE,
    )
