"""Queries on review text."""

from pyspark.sql import DataFrame, SparkSession

from venuelens.models.text_stars import TextStarsModel
from venuelens.operators import terms
from venuelens.operators.ranking import LONG_LIST_SIZE
from venuelens.operators.ratings import has_valid_stars
from venuelens.operators.sampling import split_reviews
from venuelens.operators.versions import deduplicate_reviews
from venuelens.plans.inputs import read_stop_words
from venuelens.plans.ratings import FREQUENCY_ID_DICTIONARY_SQL
from venuelens.sources.tables import read_table

_WHITESPACE_PATTERN = r"[ \t\n\x0B\f\r]"
_TERMS_CTE = f"""
terms AS (
    SELECT * FROM (
        SELECT review_id, business_id, stars,
               unnest(regexp_split_to_array(lower(text), '{_WHITESPACE_PATTERN}')) AS term
        FROM (SELECT DISTINCT * FROM reviews))
    WHERE term != '' AND term NOT IN (SELECT word FROM stop_words))"""


def review_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index user and business ids by frequency, tokenize review text and remove stop words."""
    reviews = read_table(spark, data_dir, "reviews")
    projected = reviews.select("review_id", "user_id", "business_id", "stars", "text")
    prepared = terms.prepare_reviews(projected, read_stop_words(spark, data_dir))
    return prepared.select(
        "review_id", "user_idx", "business_idx", "stars", "words", "filtered"
    )


REVIEW_FEATURES_SQL = f"""
WITH dictionary AS ({FREQUENCY_ID_DICTIONARY_SQL}),
stop AS (SELECT coalesce(list(word), []) AS stop_list FROM stop_words),
tokenized AS (
    SELECT *, regexp_replace(lower(text), '{_WHITESPACE_PATTERN}+$', '') AS body,
           if(body = '' AND text != '', [], regexp_split_to_array(body, '{_WHITESPACE_PATTERN}')) AS words
    FROM reviews, stop)
SELECT review_id, u.idx AS user_idx, b.idx AS business_idx, stars, words,
       [word FOR word IN words IF NOT list_contains(stop_list, word)] AS filtered
FROM tokenized
LEFT JOIN dictionary u ON u.kind = 'user' AND u.entity_id = user_id
LEFT JOIN dictionary b ON b.kind = 'business' AND b.entity_id = business_id"""


def review_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each term with its frequency and the mean star rating of reviews containing it."""
    reviews = read_table(spark, data_dir, "reviews")
    return terms.build_vocabulary(reviews, read_table(spark, data_dir, "stop_words"))


REVIEW_VOCABULARY_SQL = f"""
WITH {_TERMS_CTE}
SELECT term, sum(n)::BIGINT AS n_uses, count(*) AS n_reviews,
       avg(stars) FILTER (stars BETWEEN 1 AND 5) AS mean_stars
FROM (SELECT review_id, stars, term, count(*) AS n FROM terms GROUP BY ALL) GROUP BY term"""


def business_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 review terms for each business, ranked by TF-IDF."""
    reviews = read_table(spark, data_dir, "reviews")
    return terms.top_tfidf_terms(
        reviews, read_table(spark, data_dir, "stop_words"), LONG_LIST_SIZE
    )


BUSINESS_TOP_TERMS_SQL = f"""
WITH {_TERMS_CTE},
uses AS (
    SELECT business_id, term, count(*) AS n_uses
    FROM terms WHERE business_id IS NOT NULL GROUP BY ALL),
weighted AS (
    SELECT *, n_uses * ln((SELECT count(DISTINCT business_id) FROM uses)
                          / count(*) OVER (PARTITION BY term)) AS weight
    FROM uses)
SELECT business_id,
       row_number() OVER (PARTITION BY business_id
           ORDER BY round(weight, 6) DESC, term)::INT AS rank,
       term, n_uses, weight
FROM weighted QUALIFY rank <= 10"""


def stars_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a text model on the training reviews and predict star ratings for the test reviews."""
    reviews = read_table(spark, data_dir, "reviews").filter(has_valid_stars())
    train, test = split_reviews(
        deduplicate_reviews(reviews.select("review_id", "stars", "text"))
    )
    model = TextStarsModel.fit(train, read_stop_words(spark, data_dir))
    return model.predict(test).drop("text")
