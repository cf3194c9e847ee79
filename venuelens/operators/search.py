"""Search businesses by category and location.

Matching is exact: case, whitespace and Unicode form matter, and a category must equal a whole
element of a business's category list. A search without a state matches the city in every state.

Batches of searches are resolved by a join on a single ``search`` key. Identical searches are
evaluated once, so a search that makes up a third of a log costs no more than any other.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    inline,
    isnotnull,
    lit,
    sort_array,
    struct,
)

from venuelens.functions.lists import split_list
from venuelens.operators.ranking import PAGE_SIZE, rounded_score_desc, top_k_per_group
from venuelens.operators.ratings import aggregate_business_ratings
from venuelens.operators.skew import skew_join


def find_businesses(
    businesses: DataFrame,
    category: str,
    city: str | None = None,
    state: str | None = None,
) -> DataFrame:
    """Filter businesses by category and optional city and state, with ``categories`` as an array."""
    matches = businesses.withColumn("categories", split_list("categories"))
    matches = matches.filter(array_contains("categories", category))
    for column, value in (("city", city), ("state", state)):
        if value is not None:
            matches = matches.filter(col(column) == value)
    return matches


def search_key(state_col: str = "state") -> Column:
    """Build the ``search`` join key. Using a struct makes the state comparison null-safe."""
    return struct("category", "city", col(state_col).alias("state")).alias("search")


def _explode_categories(businesses: DataFrame) -> DataFrame:
    return businesses.withColumn(
        "category", explode(array_distinct(split_list("categories")))
    )


def build_search_index(businesses: DataFrame, *columns: str) -> DataFrame:
    """Build an inverted index with the given columns: one row per business and matching ``search``."""
    state_scopes = array_distinct(array("state", lit(None)))
    business_categories = _explode_categories(businesses.filter(isnotnull("city")))
    scoped = business_categories.withColumn("scope", explode(state_scopes))
    return scoped.select(search_key("scope"), *columns)


def deduplicate_requests(requests: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct requests as ``request_id``, ``search`` and the given columns."""
    distinct_requests = requests.select(
        "request_id", "category", "city", "state", *columns
    ).distinct()
    return distinct_requests.select("request_id", search_key(), *columns)


def match_searches(requests: DataFrame, businesses: DataFrame) -> DataFrame:
    """Return all matches for each distinct search, with the search's request count."""
    searches = (
        deduplicate_requests(requests)
        .groupBy("search")
        .agg(count("*").alias("n_requests"))
    )
    index = build_search_index(businesses, "business_id", "name", "state")
    return skew_join(index, searches, "search").select(
        "search.category",
        "search.city",
        col("search.state").alias("requested_state"),
        "business_id",
        "name",
        "state",
        "n_requests",
    )


def count_facets(businesses: DataFrame) -> DataFrame:
    """Count total and open businesses per category, city and state."""
    business_categories = _explode_categories(businesses).filter(col("category") != "")
    return business_categories.groupBy("category", "city", "state").agg(
        count("*").alias("n_businesses"), count_if(col("is_open") == 1).alias("n_open")
    )


def rank_matches_by_rating(
    requests: DataFrame, businesses: DataFrame, ratings: DataFrame, k: int
) -> DataFrame:
    """Return each request's top ``k`` matches, ranked by mean stars and then by review count."""
    with_ratings = businesses.join(
        aggregate_business_ratings(ratings), "business_id", "left"
    )
    output_cols = ("business_id", "mean_stars", "n_reviews")
    index = build_search_index(with_ratings.fillna({"n_reviews": 0}), *output_cols)
    order_by = [rounded_score_desc("mean_stars"), desc("n_reviews"), "business_id"]
    pages = (
        top_k_per_group(index, "search", order_by, k)
        .groupBy("search")
        .agg(collect_list(struct("rank", *output_cols)).alias("page"))
    )
    request_pages = skew_join(deduplicate_requests(requests), pages, "search")
    return request_pages.select("request_id", inline("page"))


def build_first_pages(businesses: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Compute ``n_matches`` and ``first_page`` (the smallest ids) for each search with a match."""
    index = build_search_index(businesses, "business_id")
    pages = (
        top_k_per_group(index, "search", ["business_id"], page_size)
        .groupBy("search")
        .agg(sort_array(collect_list("business_id")).alias("first_page"))
    )
    return (
        index.groupBy("search").agg(count("*").alias("n_matches")).join(pages, "search")
    )
