"""Review text operators: model features, vocabulary statistics and TF-IDF terms per business."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    avg,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode_outer,
    expr,
    isnotnull,
    log,
    posexplode_outer,
    size,
    when,
)

from venuelens.functions.text import tokenize, remove_words, split_words
from venuelens.operators.dictionaries import build_frequency_dictionary
from venuelens.operators.ranking import rounded_score_desc, top_k_per_group
from venuelens.operators.ratings import has_valid_stars
from venuelens.operators.skew import skew_join
from venuelens.operators.versions import deduplicate_reviews
from venuelens.sources.scratch import materialize


def collect_stop_words(stop_words: DataFrame) -> frozenset[str]:
    """Collect the stop words for array filtering. The list is config and doesn't grow with data."""
    return frozenset(row.word for row in stop_words.select("word").dropna().collect())


def prepare_reviews(reviews: DataFrame, stop_words: Collection[str]) -> DataFrame:
    """Add user and business frequency indexes and the ``words`` and ``filtered`` token columns."""
    indexed = build_frequency_dictionary(reviews).encode_wide(reviews)
    tokenized = indexed.withColumn("words", tokenize("text"))
    return tokenized.withColumn("filtered", remove_words("words", stop_words))


def _tokenize_reviews(reviews: DataFrame, *columns: str) -> DataFrame:
    with_text = reviews.filter(isnotnull("text")).select("review_id", "text", *columns)
    return deduplicate_reviews(with_text).select(
        *columns, split_words("text").alias("words")
    )


def build_vocabulary(reviews: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Return each term's total count, document frequency and the mean stars of its reviews.

    Each review's distinct tokens are concatenated with all of its tokens, so both counts come from
    a single aggregation by term, without shuffling a row per (review, term) pair.
    """
    tokenized = _tokenize_reviews(reviews, "stars").withColumn(
        "unique", array_distinct("words")
    )
    tokens = tokenized.select(
        when(has_valid_stars(), col("stars")).alias("stars"),
        size("unique").alias("n_unique"),
        concat("unique", "words").alias("listed"),
    ).select("stars", "n_unique", posexplode_outer("listed").alias("position", "term"))
    in_distinct_prefix = col("position") < col("n_unique")
    term_counts = tokens.groupBy("term").agg(
        count_if(~in_distinct_prefix).alias("n_uses"),
        count_if(in_distinct_prefix).alias("n_reviews"),
        avg(when(in_distinct_prefix, col("stars"))).alias("mean_stars"),
    )
    return _remove_stop_words(term_counts, stop_words)


def top_tfidf_terms(reviews: DataFrame, stop_words: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` TF-IDF terms per business, treating its reviews as one document."""
    tokenized = _tokenize_reviews(
        reviews.filter(isnotnull("business_id")), "business_id"
    )
    tokens = tokenized.select("business_id", explode_outer("words").alias("term"))
    term_freq = tokens.groupBy("business_id", "term").agg(count("*").alias("n_uses"))
    term_freq = materialize(_remove_stop_words(term_freq, stop_words), "term-uses")
    n_businesses = term_freq.agg(count_distinct("business_id")).scalar()
    doc_freq = term_freq.groupBy("term").agg(count("*").alias("n_using"))
    idf = doc_freq.select("term", log(n_businesses / col("n_using")).alias("rarity"))
    tfidf = skew_join(term_freq, idf, "term").withColumn(
        "weight", expr("n_uses * rarity")
    )
    top_terms = top_k_per_group(
        tfidf, "business_id", [rounded_score_desc("weight"), "term"], k
    )
    return top_terms.select("business_id", "rank", "term", "n_uses", "weight")


def _remove_stop_words(term_counts: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Drop stop words and null terms after aggregation, when even frequent terms have few rows."""
    stop_terms = stop_words.select(col("word").alias("term"))
    return term_counts.filter(isnotnull("term")).join(stop_terms, "term", "left_anti")
