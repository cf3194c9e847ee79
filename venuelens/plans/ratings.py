"""Queries that prepare reviews for modeling: ids, the rating matrix, samples and splits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from venuelens.models.evaluation import evaluate_baselines, count_cold_start_ratings
from venuelens.operators import dictionaries, ratings
from venuelens.operators.feed import parse_valid_reviews
from venuelens.operators.numbering import with_surrogate_ids
from venuelens.operators.ranking import SHORT_LIST_SIZE
from venuelens.operators.sampling import (
    sample_by_key,
    random_split,
    split_reviews,
    with_split_label,
)
from venuelens.operators.skew import skew_join
from venuelens.plans.inputs import output_path, read_ratings
from venuelens.plans.shared_sql import FEED_CTE, RATINGS_CTE, key_fraction_sql
from venuelens.sources.tables import read_table, write_table

_ENTITIES_CTE = """
entities AS (
    SELECT kind, entity_id, count(*) AS n_rows
    FROM (SELECT 'user' AS kind, user_id AS entity_id FROM reviews
          UNION ALL SELECT 'business', business_id FROM reviews)
    WHERE entity_id IS NOT NULL GROUP BY ALL)"""


def profile_surrogate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each distinct profile a unique 64-bit surrogate id that is stable across reads."""
    profiles = read_table(spark, data_dir, "user_profiles").select(
        "user_id", "name", "fans"
    )
    return with_surrogate_ids(profiles.distinct(), "vertex_id")


def dense_id_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign dense zero-based indexes to the users and businesses in the reviews, in id order."""
    dictionary = dictionaries.build_dense_dictionary(
        read_table(spark, data_dir, "reviews")
    )
    return dictionary.entries.drop("n_rows")


DENSE_ID_DICTIONARY_SQL = f"""
WITH {_ENTITIES_CTE}
SELECT kind, entity_id, row_number() OVER (PARTITION BY kind ORDER BY entity_id) - 1 AS idx
FROM entities"""


def frequency_id_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index users and businesses by descending review count and write them partitioned by kind."""
    dictionary = dictionaries.build_frequency_dictionary(
        read_table(spark, data_dir, "reviews")
    )
    return write_table(dictionary.entries, output_path(spark, "dictionaries"), "kind")


FREQUENCY_ID_DICTIONARY_SQL = f"""
WITH {_ENTITIES_CTE}
SELECT *, row_number() OVER (PARTITION BY kind ORDER BY n_rows DESC, entity_id) - 1 AS idx
FROM entities"""


def id_dictionary_extend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the id dictionaries, then append the ids that first appear in the feed."""
    table = dictionaries.dictionary_table(spark, output_path(spark, "dictionaries"))
    table.replace(dense_id_dictionary(spark, data_dir).withColumn("is_new", lit(False)))
    feed_reviews = parse_valid_reviews(read_table(spark, data_dir, "review_feed"))
    dictionaries.extend_dictionary(table, feed_reviews, arrival_order="line_id")
    return table.read()


ID_DICTIONARY_EXTEND_SQL = f"""
WITH {_ENTITIES_CTE}, {FEED_CTE},
seen AS (
    SELECT kind, entity_id, bool_and(line_id IS NOT NULL) AS is_new, min(line_id) AS first_line
    FROM (SELECT kind, entity_id, NULL::BIGINT AS line_id FROM entities
          UNION ALL SELECT 'user', user_id, line_id FROM valid_lines
          UNION ALL SELECT 'business', business_id, line_id FROM valid_lines)
    GROUP BY ALL)
SELECT kind, entity_id,
       row_number() OVER (PARTITION BY kind
           ORDER BY is_new, CASE WHEN is_new THEN first_line END, entity_id) - 1 AS idx,
       is_new
FROM seen"""


def rating_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sparse user-by-business matrix of mean stars, sorted by row and column."""
    cells = ratings.build_indexed_cells(read_ratings(spark, data_dir))
    return write_table(
        cells.orderBy("row_idx", "col_idx"), output_path(spark, "matrix")
    )


RATING_MATRIX_SQL = f"""
WITH {RATINGS_CTE}
SELECT dense_rank() OVER (ORDER BY user_id) - 1 AS row_idx,
       dense_rank() OVER (ORDER BY business_id) - 1 AS col_idx, *
FROM cells"""


def user_rating_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each user's mean ratings into one sparse matrix row."""
    valid_ratings = read_ratings(spark, data_dir)
    column_index, _ = ratings.index_matrix_columns(valid_ratings)
    return ratings.build_sparse_rows(
        ratings.aggregate_pair_ratings(valid_ratings), column_index
    )


USER_RATING_VECTORS_SQL = f"""
SELECT user_id, count(*) AS n_rated, list(col_idx ORDER BY col_idx) AS col_idxs,
       list(rating ORDER BY col_idx) AS ratings
FROM ({RATING_MATRIX_SQL}) GROUP BY user_id"""


def rating_matrix_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating matrix's exact user, business and cell counts and its density."""
    return ratings.compute_matrix_stats(read_table(spark, data_dir, "reviews"))


RATING_MATRIX_STATS_SQL = f"""
WITH {RATINGS_CTE}
SELECT (SELECT count(*) FROM reviews) AS n_rows, (SELECT count(*) FROM ratings) AS n_usable,
       count(DISTINCT user_id) AS n_users, count(DISTINCT business_id) AS n_businesses,
       count(*) AS n_cells, count(*) FILTER (n_reviews > 1) AS n_repeat_cells,
       n_cells / nullif(n_users * n_businesses, 0) AS density, avg(rating) AS mean_rating
FROM cells"""


def review_keyed_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 1% sample of the reviews that is deterministic across runs and clusters."""
    return sample_by_key(read_table(spark, data_dir, "reviews"), "review_id", 0.01)


REVIEW_KEYED_SAMPLE_SQL = f"""
SELECT * FROM reviews WHERE {key_fraction_sql("'sample:' || review_id")} < 0.01"""


def review_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an 80/20 train/test split of the reviews, keyed on id and partitioned by subset."""
    reviews = read_table(spark, data_dir, "reviews").select(
        "review_id", *ratings.USER_BUSINESS_KEY, "stars"
    )
    return write_table(with_split_label(reviews), output_path(spark, "split"), "subset")


REVIEW_SPLIT_SQL = f"""
SELECT review_id, user_id, business_id, stars,
       if({key_fraction_sql("'split:' || review_id")} < 0.8, 'train', 'test') AS subset
FROM reviews"""


def review_random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a seeded, row-level 80/20 random split of the reviews, partitioned by subset."""
    reviews = read_table(spark, data_dir, "reviews").select(
        "review_id", *ratings.USER_BUSINESS_KEY, "stars"
    )
    labeled = random_split(reviews, {"train": 0.8, "test": 0.2})
    return write_table(labeled, output_path(spark, "split"), "subset")


def cold_start_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count test reviews that cannot be scored because their user or business isn't in training."""
    return count_cold_start_ratings(*split_reviews(read_ratings(spark, data_dir)))


COLD_START_REPORT_SQL = f"""
WITH {RATINGS_CTE},
test AS (
    SELECT user_id, business_id,
           user_id IN (SELECT user_id FROM ratings WHERE trains) AS known_user,
           business_id IN (SELECT business_id FROM ratings WHERE trains) AS known_business
    FROM ratings WHERE NOT trains)
SELECT status, count(user_id) AS n_rows, count(DISTINCT user_id) AS n_users,
       count(DISTINCT business_id) AS n_businesses,
       count(user_id) / nullif((SELECT count(*) FROM test), 0) AS share
FROM (VALUES ('warm', true, true), ('new_user', false, true), ('new_business', true, false),
             ('both_new', false, false)) s(status, known_user, known_business)
LEFT JOIN test USING (known_user, known_business) GROUP BY status"""


def rating_baseline_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the held-out error of simple mean predictors, as baselines for any recommender."""
    return evaluate_baselines(*split_reviews(read_ratings(spark, data_dir)))


RATING_BASELINE_ERRORS_SQL = f"""
WITH {RATINGS_CTE},
guesses AS (
    SELECT stars, [0, (SELECT avg(stars) FROM ratings WHERE trains), u.mean, b.mean] AS guess
    FROM ratings
    JOIN (SELECT user_id, avg(stars) AS mean FROM ratings WHERE trains GROUP BY ALL) u
        USING (user_id)
    JOIN (SELECT business_id, avg(stars) AS mean FROM ratings WHERE trains GROUP BY ALL) b
        USING (business_id)
    WHERE NOT trains)
SELECT model, count(stars) AS n_scored, sum((stars - guess[i]) ** 2) AS squared_error,
       sqrt(squared_error / n_scored) AS rmse
FROM (VALUES ('zero', 1), ('global_mean', 2), ('user_mean', 3), ('business_mean', 4)) m(model, i)
LEFT JOIN guesses ON true GROUP BY model"""


def requested_user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the businesses already reviewed by each user who requested recommendations."""
    requests = read_table(spark, data_dir, "recommendation_requests")
    history = ratings.aggregate_pair_ratings(
        ratings.filter_by_users(read_ratings(spark, data_dir), requests)
    )
    names = read_table(spark, data_dir, "businesses").select("business_id", "name")
    enriched = skew_join(
        history, names.withColumnRenamed("name", "business_name"), "business_id", "left"
    )
    return enriched.select(
        "user_id", "business_id", "business_name", "n_reviews", "rating"
    )


REQUESTED_USER_HISTORY_SQL = f"""
WITH {RATINGS_CTE}
SELECT user_id, business_id, name AS business_name, n_reviews, rating
FROM cells LEFT JOIN businesses USING (business_id)
WHERE user_id IN (SELECT user_id FROM recommendation_requests)"""


def cold_start_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top seven businesses by reviewer count to requesting users with no ratings."""
    requests = read_table(spark, data_dir, "recommendation_requests")
    recs = ratings.recommend_popular_fallback(
        requests, read_ratings(spark, data_dir), SHORT_LIST_SIZE
    )
    return recs.select("request_id", "rank", "user_id", "business_id", "n_reviewers")


COLD_START_FALLBACK_SQL = f"""
WITH {RATINGS_CTE},
best AS (
    SELECT business_id, count(*) AS n_reviewers,
           row_number() OVER (ORDER BY count(*) DESC, business_id)::INT AS rank
    FROM cells GROUP BY business_id QUALIFY rank <= 7)
SELECT DISTINCT request_id, rank, r.user_id, business_id, n_reviewers
FROM recommendation_requests r, best
WHERE NOT EXISTS (FROM cells WHERE cells.user_id = r.user_id)"""
