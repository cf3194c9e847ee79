"""Factorize the rating matrix and report its reconstruction error."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_distinct, format_string, posexplode

from venuelens.models.evaluation import compute_prediction_error
from venuelens.models.svd import DEFAULT_RANK, truncated_svd
from venuelens.operators.ratings import aggregate_pair_ratings, select_valid_ratings
from venuelens.operators.sampling import sample_by_key, split_cells
from venuelens.sources.json_lines import read_entity
from venuelens.sources.scratch import materialize
from venuelens.sources.tables import require_path_absent
from venuelens.sources.text_files import write_report

# The format string of each of the four report lines, and the metric column it shows, if any.
REPORT_LINES = (
    ("Number of users: %s", "n_users"),
    ("Number of businesses: %s", "n_businesses"),
    ("RMSE result: ",),
    ("%s", "rmse"),
)


def report_factorization(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    fraction: float = 1.0,
    rank: int = DEFAULT_RANK,
    hold_out: bool = False,
) -> DataFrame:
    """Write the dimensions of the rating matrix and its reconstruction error on 10% of the cells.

    By default those cells are part of the factorized matrix, so the RMSE is a training error.
    With ``hold_out`` they are excluded from it, and the RMSE is a test error.
    """
    require_path_absent(spark, output_path)
    ratings = select_valid_ratings(read_entity(spark, input_path, "reviews"))
    cells = aggregate_pair_ratings(sample_by_key(ratings, "review_id", fraction))
    if hold_out:
        cells = materialize(cells, "cells")
        train, test = split_cells(cells)
        svd = truncated_svd(train, rank)
    else:
        svd = truncated_svd(cells, rank)
        cells = svd.cells
        _, test = split_cells(cells)
    metrics = compute_prediction_error(
        svd.model().predict(test, unknown=0.0), "rating"
    ).select(
        cells.agg(count_distinct("user_id")).scalar().alias("n_users"),
        cells.agg(count_distinct("business_id")).scalar().alias("n_businesses"),
        col("n_scored").alias("n_test"),
        "rmse",
    )
    metrics = materialize(metrics, "figures")
    lines = array(*[format_string(*line) for line in REPORT_LINES])
    write_report(
        metrics.select(posexplode(lines).alias("line_no", "line")), output_path
    )
    return metrics
