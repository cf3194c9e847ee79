"""Queries on the business catalog and its search requests."""

from pyspark.sql import DataFrame, SparkSession

from venuelens.operators import search
from venuelens.operators.profiling import profile_business_activity
from venuelens.operators.ranking import LONG_LIST_SIZE, PAGE_SIZE, top_k
from venuelens.plans.inputs import read_ratings
from venuelens.plans.shared_sql import MATCHES_CTE, RATINGS_CTE
from venuelens.sources.tables import read_dump_tables, read_table


def business_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the address, attributes and categories of the first page of businesses, by id."""
    businesses = read_table(spark, data_dir, "businesses")
    first_page = top_k(businesses, ["business_id"], PAGE_SIZE)
    return first_page.select(
        "rank", "business_id", "address", "attributes", "categories"
    )


BUSINESS_PREVIEW_SQL = """
SELECT row_number() OVER (ORDER BY business_id)::INT AS rank,
       business_id, address, attributes, categories
FROM businesses QUALIFY rank <= 20"""


def business_search_any_state(
    spark: SparkSession,
    data_dir: str,
    category: str = "Restaurants",
    city: str = "Varnholt",
) -> DataFrame:
    """Find businesses by category and city name, regardless of state."""
    return search.find_businesses(
        read_table(spark, data_dir, "businesses"), category, city
    )


BUSINESS_SEARCH_ANY_STATE_SQL = """
SELECT * REPLACE (string_split(categories, ', ') AS categories) FROM businesses
WHERE list_contains(string_split(businesses.categories, ', '), 'Restaurants')
  AND city = 'Varnholt'"""


def business_search_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all matching businesses for each distinct search in the request log."""
    return search.match_searches(
        read_table(spark, data_dir, "search_requests"),
        read_table(spark, data_dir, "businesses"),
    )


BUSINESS_SEARCH_BATCH_SQL = f"""
WITH {MATCHES_CTE}
SELECT category, city, requested_state, business_id, name, state, count(*) AS n_requests
FROM matches GROUP BY ALL"""


def search_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and open businesses by category, city and state."""
    return search.count_facets(read_table(spark, data_dir, "businesses"))


SEARCH_FACETS_SQL = """
SELECT category, city, state, count(*) AS n_businesses, count(*) FILTER (is_open = 1) AS n_open
FROM (SELECT DISTINCT business_id, city, state, is_open,
             unnest(string_split(categories, ', ')) AS category FROM businesses)
WHERE category != '' GROUP BY ALL"""


def search_ranked_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-rated matches for each search request."""
    return search.rank_matches_by_rating(
        read_table(spark, data_dir, "search_requests"),
        read_table(spark, data_dir, "businesses"),
        read_ratings(spark, data_dir),
        LONG_LIST_SIZE,
    )


SEARCH_RANKED_BY_RATING_SQL = f"""
WITH {MATCHES_CTE}, {RATINGS_CTE},
rated AS (SELECT business_id, avg(stars) AS mean_stars, count(*) AS n FROM ratings GROUP BY ALL)
SELECT request_id,
       row_number() OVER (PARTITION BY request_id
           ORDER BY round(mean_stars, 6) DESC NULLS LAST, n DESC, business_id)::INT AS rank,
       business_id, mean_stars, coalesce(n, 0) AS n_reviews
FROM matches LEFT JOIN rated USING (business_id) QUALIFY rank <= 10"""


def business_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate reviews, tips, photos and check-ins per business, for display in search results."""
    return profile_business_activity(read_dump_tables(spark, data_dir))


BUSINESS_ACTIVITY_PROFILE_SQL = f"""
WITH {RATINGS_CTE},
visits AS (SELECT DISTINCT business_id, unnest(string_split(date, ', ')) AS visit FROM checkins)
SELECT business_id, count(stars) AS n_reviews, count(DISTINCT user_id) AS n_reviewers,
       avg(stars) AS mean_stars,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM tips) t
        WHERE t.business_id = b.business_id) AS n_tips,
       (SELECT count(DISTINCT photo_id) FROM photos p
        WHERE p.business_id = b.business_id) AS n_photos,
       (SELECT count(*) FROM visits v
        WHERE v.business_id = b.business_id AND visit != '') AS n_checkins
FROM businesses b LEFT JOIN ratings USING (business_id) GROUP BY b.business_id"""
