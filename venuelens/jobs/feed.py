"""Batch jobs that validate the review feed and upsert it into the stored reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import LongType, StringType

from venuelens.operators.feed import (
    get_accepted_rows,
    validate_lines,
    get_rejected_rows,
    parse_valid_reviews,
)
from venuelens.operators.versions import (
    to_review_versions,
    deduplicate_reviews,
    select_upserts,
)
from venuelens.session import cached
from venuelens.sources.json_lines import read_entity
from venuelens.sources.schemas import SCHEMAS, extend_schema
from venuelens.sources.stored import VersionedTable
from venuelens.sources.tables import is_parquet, require_path_absent, write_table


def validate_feed(spark: SparkSession, feed_path: str, output_path: str) -> DataFrame:
    """Split the feed into the tables ``accepted`` and ``quarantine``, and return the latter."""
    require_path_absent(spark, output_path)
    with cached(
        validate_lines(read_entity(spark, feed_path, "review_feed"))
    ) as validated:
        write_table(get_accepted_rows(validated), f"{output_path}/accepted")
        return write_table(get_rejected_rows(validated), f"{output_path}/quarantine")


def get_review_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table of latest review versions, with their merge ``outcome`` and source line."""
    schema = extend_schema(SCHEMAS["reviews"], outcome=StringType(), line_id=LongType())
    return VersionedTable(spark, path, schema, key=("review_id",))


def merge_feed(
    spark: SparkSession, reviews_path: str, feed_path: str, table_path: str
) -> DataFrame:
    """Upsert the feed's new and edited reviews into a stored table, and return all its rows.

    The first run initializes the table from the review dump. A merge compares only ids and dates
    and writes only the rows that change, so merging the same lines again is a no-op.
    """
    table = get_review_table(spark, table_path)
    if not table.exists():
        reviews = read_entity(spark, reviews_path, "reviews")
        # Finding the duplicate ids first would parse JSON three times, to save a single shuffle.
        reviews = (
            deduplicate_reviews(reviews)
            if is_parquet(reviews_path)
            else reviews.distinct()
        )
        table.replace(to_review_versions(reviews).withColumn("outcome", lit("kept")))
    existing = table.read().select("review_id", "date", "line_id", "outcome")
    upserts = select_upserts(
        parse_valid_reviews(read_entity(spark, feed_path, "review_feed")), existing
    )
    was_in_dump = col("replaced.outcome") != "inserted"
    table.upsert(
        upserts.withColumn(
            "outcome", when(was_in_dump, "updated").otherwise("inserted")
        )
    )
    return table.read()
