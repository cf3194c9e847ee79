"""Queries on the raw review feed."""

from pyspark.sql import DataFrame, SparkSession

from venuelens.jobs.feed import merge_feed, validate_feed
from venuelens.operators.feed import parse_lines, profile_fields
from venuelens.plans.inputs import output_path
from venuelens.plans.shared_sql import FEED_CTE, MERGED_REVIEWS_CTE
from venuelens.sources.tables import read_table, table_path


def review_feed_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the feed into typed review columns, keeping malformed lines in ``corrupt_record``."""
    return parse_lines(read_table(spark, data_dir, "review_feed"))


REVIEW_FEED_PARSE_SQL = f"""
WITH {FEED_CTE}
SELECT * EXCLUDE (line, is_object), CASE WHEN NOT is_object THEN line END AS corrupt_record
FROM parsed WHERE trim(line, ' ' || chr(9)) != ''"""


def review_feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the valid feed lines and return the quarantined lines with their rejection reasons."""
    return validate_feed(
        spark, table_path(data_dir, "review_feed"), output_path(spark, "feed")
    )


REVIEW_FEED_QUARANTINE_SQL = f"""
WITH {FEED_CTE}
SELECT line_id,
       CASE WHEN trim(line, ' ' || chr(9)) = '' THEN 'blank'
            WHEN NOT is_object THEN 'malformed'
            WHEN review_id IS NULL OR user_id IS NULL OR business_id IS NULL THEN 'missing_id'
            ELSE 'bad_stars' END AS reason,
       line
FROM parsed WHERE line_id NOT IN (SELECT line_id FROM valid_lines)"""


def review_feed_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the type and frequency of feed fields to detect new, rare and mistyped ones."""
    return profile_fields(read_table(spark, data_dir, "review_feed"))


def review_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the reviews, upsert the feed into them and return the latest version of each."""
    return merge_feed(
        spark,
        table_path(data_dir, "reviews"),
        table_path(data_dir, "review_feed"),
        output_path(spark, "reviews"),
    )


REVIEW_UPSERT_SQL = f"""
WITH {FEED_CTE}, {MERGED_REVIEWS_CTE}
SELECT * EXCLUDE (line_id),
       CASE WHEN line_id IS NULL THEN 'kept'
            WHEN review_id IN (SELECT review_id FROM reviews) THEN 'updated'
            ELSE 'inserted' END AS outcome,
       line_id
FROM merged"""
