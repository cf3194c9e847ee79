"""Train and evaluate the implicit-feedback recommender, and write recommendations and audiences."""

from collections.abc import Sequence
from functools import reduce
from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from venuelens.models.als import fit_als
from venuelens.models.evaluation import compute_prediction_error
from venuelens.models.least_squares import AlsSettings
from venuelens.operators.ranking import LONG_LIST_SIZE, SHORT_LIST_SIZE, pack_lists
from venuelens.operators.ratings import filter_by_users, select_valid_ratings
from venuelens.operators.sampling import DEFAULT_SEED, random_sample, with_split_label
from venuelens.session import map_concurrently
from venuelens.sources.json_lines import read_entity
from venuelens.sources.scratch import materialize
from venuelens.sources.tables import require_path_absent, create_small_df, write_table
from venuelens.sources.text_files import write_ranked_lists


def deliver_recommendations(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    user_ids: Sequence[str] | DataFrame,
    seed: int = DEFAULT_SEED,
    fraction: float = 0.01,
    files: int | None = None,
) -> DataFrame:
    """Train the recommender on a sample of the reviews and write its recommendations.

    The result has four sections: ``all_users`` (ten businesses per user), ``requested``
    (seven for each of ``user_ids``), ``audience`` (seven users for each business that one of them
    reviewed) and ``rmse`` (the held-out error). The RMSE compares preference scores of roughly 0
    to 1 with star ratings, so it is useful for comparing runs, not as a rating prediction error.

    Under ``output_path`` the job writes the table ``results`` and the text directories
    ``requested`` and ``audience``. ``files`` sets the number of files in each text directory.
    """
    require_path_absent(spark, output_path)
    if not isinstance(user_ids, DataFrame):
        user_ids = create_small_df(spark, zip(user_ids), "user_id string")
    reviews = random_sample(read_entity(spark, input_path, "reviews"), fraction, seed)
    ratings = materialize(
        with_split_label(select_valid_ratings(reviews)).drop("review_id"), "ratings"
    )
    model = fit_als(ratings.filter("subset = 'train'"), AlsSettings(seed=seed))

    test_error = compute_prediction_error(
        model.predict(ratings.filter("subset = 'test'")), "stars"
    )
    scoring_jobs = (
        lambda: materialize(model.recommend(LONG_LIST_SIZE), "lists"),
        lambda: model.audiences(
            SHORT_LIST_SIZE, businesses=filter_by_users(ratings, user_ids)
        ),
    )
    recommendations, audiences = map_concurrently(spark, call, scoring_jobs)
    sections = {
        "all_users": recommendations,
        "requested": filter_by_users(
            recommendations.filter(col("rank") <= SHORT_LIST_SIZE), user_ids
        ),
        "audience": audiences,
        "rmse": test_error.selectExpr("'test'", "1", "string(NULL)", "rmse"),
    }
    labeled_sections = [
        df.select(lit(name), "*").toDF(
            "section", "subject_id", "rank", "target_id", "value"
        )
        for name, df in sections.items()
    ]
    results = write_table(
        reduce(DataFrame.union, labeled_sections), f"{output_path}/results"
    )
    for name in ("requested", "audience"):
        section = results.filter(col("section") == name).withColumnRenamed(
            "value", "score"
        )
        ranked_lists = pack_lists(section, "subject_id", "target_id")
        write_ranked_lists(ranked_lists, f"{output_path}/{name}", files)
    return results
