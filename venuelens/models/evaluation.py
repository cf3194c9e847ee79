"""Evaluate recommenders on held-out ratings: errors, baselines, ranking metrics and tuning."""

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce
from itertools import product
from statistics import fmean

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    count_distinct,
    expr,
    isnull,
    lit,
    sqrt,
    when,
)

from venuelens.models.als import TrainingSet, fit_als
from venuelens.models.factors import FactorModel
from venuelens.models.least_squares import AlsSettings
from venuelens.operators.dictionaries import ENTITY_KINDS
from venuelens.operators.labels import fill_missing_labels
from venuelens.operators.ratings import USER_BUSINESS_KEY
from venuelens.operators.sampling import review_fold
from venuelens.operators.skew import skew_join_dimensions, prefilter_by_keys
from venuelens.retrieval.best import best_targets
from venuelens.session import map_concurrently
from venuelens.sources.scratch import materialize
from venuelens.sources.tables import create_small_df

COLD_START_STATUSES = ("warm", "new_user", "new_business", "both_new")


def squared_error(label_col: str, prediction_col: str = "prediction") -> Column:
    """Return the squared difference between the label and prediction columns."""
    return expr(f"({label_col} - {prediction_col}) * ({label_col} - {prediction_col})")


def compute_prediction_error(
    predictions: DataFrame, label_col: str, *group_cols: str
) -> DataFrame:
    """Compute ``n_scored``, total ``squared_error`` and ``rmse``. Errors are null if empty."""
    return predictions.groupBy(*group_cols).agg(
        count("*").alias("n_scored"),
        F.sum(squared_error(label_col)).alias("squared_error"),
        sqrt(avg(squared_error(label_col))).alias("rmse"),
    )


def _with_training_means(test: DataFrame, train: DataFrame, how: str) -> DataFrame:
    """Add ``user_mean`` and ``business_mean``, which are null for ids not seen in training."""
    means = {
        f"{kind}_id": train.groupBy(f"{kind}_id").agg(
            avg("stars").alias(f"{kind}_mean")
        )
        for kind in ENTITY_KINDS
    }
    return skew_join_dimensions(test, means, how)


def count_cold_start_ratings(train: DataFrame, test: DataFrame) -> DataFrame:
    """Count test ratings by whether the user, business, both or neither were seen in training."""
    is_new_user = isnull("user_mean")
    is_new_business = isnull("business_mean")
    status = (
        when(is_new_user & is_new_business, "both_new")
        .when(is_new_user, "new_user")
        .when(is_new_business, "new_business")
        .otherwise("warm")
    )
    counts = (
        _with_training_means(test, train, "left")
        .groupBy(status.alias("status"))
        .agg(
            count("*").alias("n_rows"),
            count_distinct("user_id").alias("n_users"),
            count_distinct("business_id").alias("n_businesses"),
        )
    )
    report = fill_missing_labels(
        counts, "status", COLD_START_STATUSES, zeros=counts.columns[1:]
    )
    return report.withColumn("share", expr("try_divide(n_rows, sum(n_rows) OVER ())"))


def evaluate_baselines(train: DataFrame, test: DataFrame) -> DataFrame:
    """Compute the errors of the zero and mean baselines, excluding cold-start test ratings."""
    models = ["zero", "global_mean", "user_mean", "business_mean"]
    constants = {"zero": lit(0.0), "global_mean": train.agg(avg("stars")).scalar()}
    baselines = _with_training_means(test, train, "inner").withColumns(constants)
    predictions = baselines.unpivot("stars", models, "model", "prediction")
    errors = compute_prediction_error(predictions, "stars", "model")
    return fill_missing_labels(errors, "model", models, zeros=["n_scored"])


def evaluate_ranking(
    model: FactorModel, train: DataFrame, test: DataFrame, k: int
) -> DataFrame:
    """Compute precision and recall at ``k`` on unseen businesses for ``als`` and ``popular``.

    A pair is relevant if it occurs only in the test set and both of its ids were seen in training.
    """
    train_pairs = train.select(*USER_BUSINESS_KEY)
    test_pairs = test.select(*USER_BUSINESS_KEY)
    new_pairs = materialize(
        test_pairs.distinct().join(
            train_pairs.distinct(), USER_BUSINESS_KEY, "left_anti"
        ),
        "new-pairs",
    )
    relevant = materialize(
        model.with_vectors(new_pairs).select(*USER_BUSINESS_KEY), "relevant"
    )
    users = relevant.select("user_id").distinct()
    # Popularity is a rank-1 factor model: 1 for each user, the rating count for each business.
    counts = model.vectors("business", "n_ratings")
    popular = best_targets(
        users.withColumn("features", lit([1.0])),
        counts.selectExpr("business_id", "array(double(n_ratings))"),
        k,
        excluded=train_pairs,
    )
    recommendations_by_model = {
        "als": model.recommend(k, users, excluded=train_pairs),
        "popular": popular.toDF("user_id", "rank", "business_id", "score"),
    }
    hits = [
        prefilter_by_keys(recommendations, relevant)
        .join(relevant, USER_BUSINESS_KEY)
        .agg(lit(name).alias("model"), count("*").alias("hits"))
        for name, recommendations in recommendations_by_model.items()
    ]
    n_users, n_relevant = relevant.agg(count_distinct("user_id"), count("*")).first()
    return reduce(DataFrame.union, hits).selectExpr(
        "model",
        f"{n_users}L AS n_users",
        f"{n_relevant}L AS n_relevant",
        "hits",
        f"try_divide(hits, {k * n_users}L) AS precision_at_{k}",
        f"try_divide(hits, {n_relevant}L) AS recall_at_{k}",
    )


def tune_iterations(
    train: DataFrame,
    test: DataFrame,
    candidates: Sequence[int] = (10, 20),
    n_folds: int = 3,
    settings: AlsSettings = AlsSettings(),
) -> DataFrame:
    """Cross-validate iteration counts, then refit the best and evaluate it on the test set.

    Returns one row per candidate and fold. The candidate with the lowest mean RMSE is ``chosen``,
    with ties going to the earlier one. Folds are keyed by review, so duplicates of a review never
    leak between training and validation.
    """
    spark = train.sparkSession
    folds = materialize(
        train.withColumn("fold", review_fold(n_folds)).drop("review_id"), "folds"
    )

    def evaluate_fold(fold: int) -> dict[int, Row]:
        with TrainingSet.of(folds.filter(f"fold != {fold}")) as training_set:
            models = training_set.fit_stages(settings, candidates)
        predictions = {
            n: model.predict(folds.filter(f"fold = {fold}"))
            for n, model in models.items()
        }
        return {
            n: compute_prediction_error(df, "stars").first()
            for n, df in predictions.items()
        }

    fold_results = map_concurrently(spark, evaluate_fold, range(n_folds))
    errors = {
        (n, fold): fold_results[fold][n]
        for n, fold in product(candidates, range(n_folds))
    }

    def mean_rmse(iterations: int) -> float:
        fold_errors = [errors[iterations, fold] for fold in range(n_folds)]
        return fmean([error.rmse for error in fold_errors if error.n_scored] or [0.0])

    best_iter = min(candidates, key=mean_rmse)
    best_model = fit_als(folds, replace(settings, iterations=best_iter))
    test_rmse = compute_prediction_error(best_model.predict(test), "stars").first().rmse
    rows = [
        (
            n,
            fold,
            error.n_scored,
            error.rmse,
            n == best_iter,
            test_rmse if n == best_iter else None,
        )
        for (n, fold), error in errors.items()
    ]
    schema = "max_iter int, fold int, n_scored long, rmse double, chosen boolean, test_rmse double"
    return create_small_df(spark, rows, schema)
