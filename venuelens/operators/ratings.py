"""Build the sparse user-by-business rating matrix from reviews and compute its statistics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    inline,
    isnotnull,
    lit,
    size,
    sort_array,
    struct,
    try_divide,
)

from venuelens.operators.dictionaries import build_dense_dictionary
from venuelens.operators.numbering import number_rows
from venuelens.operators.ranking import top_k
from venuelens.operators.skew import skew_join

LOWEST_STARS, HIGHEST_STARS = 1.0, 5.0
USER_BUSINESS_KEY = ["user_id", "business_id"]


def has_valid_stars() -> Column:
    """Check that ``stars`` is within the rating scale. Evaluates to null if ``stars`` is null."""
    return col("stars").between(LOWEST_STARS, HIGHEST_STARS)


def is_valid_rating() -> Column:
    """Check that a review has a user id, a business id and a valid star rating."""
    return isnotnull("user_id") & isnotnull("business_id") & has_valid_stars()


def select_valid_ratings(reviews: DataFrame) -> DataFrame:
    """Select only the ids and stars of valid reviews, without deduplicating."""
    return reviews.filter(is_valid_rating()).select(
        "review_id", *USER_BUSINESS_KEY, "stars"
    )


def aggregate_pair_ratings(ratings: DataFrame) -> DataFrame:
    """Aggregate to one cell per user and business, with mean stars as ``rating`` and ``n_reviews``."""
    return ratings.groupBy(*USER_BUSINESS_KEY).agg(
        avg("stars").alias("rating"), count("*").alias("n_reviews")
    )


def aggregate_business_ratings(ratings: DataFrame) -> DataFrame:
    """Compute ``mean_stars`` and ``n_reviews`` for each rated business."""
    return ratings.groupBy("business_id").agg(
        avg("stars").alias("mean_stars"), count("*").alias("n_reviews")
    )


def filter_by_users(df: DataFrame, users: DataFrame) -> DataFrame:
    """Keep the rows whose ``user_id`` appears in ``users``, which may contain duplicates."""
    return skew_join(df, users.select("user_id").distinct(), "user_id", "left_semi")


def build_indexed_cells(ratings: DataFrame) -> DataFrame:
    """Build the matrix cells with ``row_idx`` and ``col_idx`` assigned in id order."""
    cells = build_dense_dictionary(ratings).encode(aggregate_pair_ratings(ratings))
    renamed = cells.withColumnsRenamed(
        {"user_idx": "row_idx", "business_idx": "col_idx"}
    )
    return renamed.select(
        "row_idx", "col_idx", *USER_BUSINESS_KEY, "rating", "n_reviews"
    )


def index_matrix_columns(ratings: DataFrame) -> tuple[DataFrame, int]:
    """Return ``(business_id, col_idx)`` indexed in id order, and the number of matrix columns."""
    column_index, sizes = number_rows(
        ratings.select("business_id").distinct(), ["business_id"]
    )
    return column_index.withColumnRenamed("idx", "col_idx"), sizes.total()


def build_sparse_rows(cells: DataFrame, column_index: DataFrame) -> DataFrame:
    """Build each user's matrix row as parallel arrays, ``col_idxs`` (ascending) and ``ratings``.

    Repeat reviews are already aggregated in ``cells``, so a row has at most one entry per business.
    """
    entries = sort_array(collect_list(struct("col_idx", "rating")))
    user_rows = (
        skew_join(cells, column_index, "business_id")
        .groupBy("user_id")
        .agg(entries.alias("entries"))
    )
    return user_rows.select(
        "user_id",
        size("entries").cast("bigint").alias("n_rated"),
        col("entries.col_idx").alias("col_idxs"),
        col("entries.rating").alias("ratings"),
    )


def compute_matrix_stats(reviews: DataFrame) -> DataFrame:
    """Return a single row with the exact size, density and mean of the rating matrix."""
    cells = aggregate_pair_ratings(select_valid_ratings(reviews))
    user_stats = cells.groupBy("user_id").agg(
        F.sum("n_reviews").alias("n_usable"),
        count("*").alias("n_cells"),
        count_if(col("n_reviews") > 1).alias("n_repeat_cells"),
        F.sum("rating").alias("rating_total"),
    )
    totals = user_stats.agg(
        count("*").alias("n_users"),
        *[coalesce(F.sum(name), lit(0)).alias(name) for name in user_stats.columns[1:]],
    )
    counts = {
        "n_rows": reviews.agg(count("*")).scalar(),
        "n_businesses": select_valid_ratings(reviews)
        .agg(count_distinct("business_id"))
        .scalar(),
    }
    matrix_size = col("n_users").cast("double") * col("n_businesses")
    return totals.withColumns(counts).select(
        "n_rows",
        "n_usable",
        "n_users",
        "n_businesses",
        "n_cells",
        "n_repeat_cells",
        try_divide("n_cells", matrix_size).alias("density"),
        try_divide("rating_total", "n_cells").alias("mean_rating"),
    )


def recommend_popular_fallback(
    requests: DataFrame, ratings: DataFrame, k: int
) -> DataFrame:
    """Recommend the ``k`` businesses with the most reviewers for each cold-start user's request."""
    popularity = ratings.groupBy("business_id").agg(
        count_distinct("user_id").alias("n_reviewers")
    )
    top_businesses = top_k(popularity, [desc("n_reviewers"), "business_id"], k)
    shortlist = top_businesses.agg(
        collect_list(struct("rank", "business_id", "n_reviewers"))
    ).scalar()
    cold_start_requests = skew_join(
        requests.select("request_id", "user_id").distinct(),
        ratings.select("user_id").distinct(),
        "user_id",
        "left_anti",
    )
    recommendations = cold_start_requests.withColumn("shortlist", shortlist)
    return recommendations.select("request_id", "user_id", inline("shortlist"))
