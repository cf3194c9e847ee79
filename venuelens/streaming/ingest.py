"""Ingest the raw feed into a table with the latest version of each review."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType

from venuelens.operators.feed import (
    QUARANTINE_SCHEMA,
    get_accepted_rows,
    validate_lines,
    get_rejected_rows,
)
from venuelens.operators.versions import get_latest_versions
from venuelens.sources.schemas import SCHEMAS, extend_schema
from venuelens.sources.scratch import materialize
from venuelens.sources.stored import VersionedTable
from venuelens.streaming.runner import start_foreach_batch


class ReviewIngest:
    """Maintains ``reviews``, with each one's source line ID and line count, and ``quarantine``."""

    def __init__(self, spark: SparkSession, output_path: str):
        self.output_path = output_path
        schema = extend_schema(
            SCHEMAS["reviews"], line_id=LongType(), n_lines=LongType()
        )
        self.reviews = VersionedTable(
            spark, f"{output_path}/reviews", schema, key=("review_id",)
        )
        self.quarantine = VersionedTable(
            spark, f"{output_path}/quarantine", QUARANTINE_SCHEMA
        )

    def start(self, feed_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume ingesting a stream of feed lines."""
        return start_foreach_batch(feed_df, self.apply, self.output_path, interval)

    def result(self) -> DataFrame:
        """Return the reviews ingested so far."""
        return self.reviews.read()

    def apply(self, batch_df: DataFrame, version: int) -> None:
        """Merge a micro-batch of feed lines, upserting only the affected reviews."""
        validated_df = materialize(validate_lines(batch_df), "lines")
        self.quarantine.append(get_rejected_rows(validated_df), version)
        incoming_df = get_accepted_rows(validated_df).withColumn("n_lines", lit(1))
        existing_df = self.reviews.rows_for(incoming_df, version - 1)
        merged_df = get_latest_versions(
            existing_df.unionByName(incoming_df), summed=["n_lines"]
        )
        self.reviews.upsert(merged_df, version)
