"""Incremental mean ratings that handle new, redelivered and edited reviews."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, substring
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DecimalType, LongType, StructType

from venuelens.operators.feed import parse_valid_reviews
from venuelens.operators.ratings import USER_BUSINESS_KEY, has_valid_stars
from venuelens.operators.versions import (
    RATING_VERSION_SCHEMA,
    upsert_versions,
    to_rating_versions,
)
from venuelens.sources.schemas import extend_schema
from venuelens.sources.stored import VersionedTable
from venuelens.streaming.runner import start_foreach_batch

# Matches yyyy-MM-dd HH:mm:ss. The calendar date is validated separately by casting it.
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)


class RunningMeans:
    """Maintains the count and mean stars per ``group``, over the latest version of each ``key``.

    Each batch adds the upserted versions to their groups and retracts the versions they replace,
    so large groups are never re-aggregated. Sums are decimals, which makes retractions exact.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        group: Sequence[str],
    ):
        versions_schema = StructType.fromDDL(schema)
        totals_schema = StructType([versions_schema[name] for name in group])
        totals_schema = extend_schema(
            totals_schema, n=LongType(), total=DecimalType(38, 18)
        )
        self.versions = VersionedTable(spark, f"{path}/versions", versions_schema, key)
        self.totals = VersionedTable(spark, f"{path}/totals", totals_schema, group)

    def fill(self, initial_df: DataFrame) -> None:
        """Initialize the tables from one version per key, unless already initialized."""
        self.versions.replace(initial_df, version=0)
        self.totals.replace(
            self._added_up(self._shares(self.versions.read(0), +1)), version=0
        )

    def apply(self, incoming_df: DataFrame, version: int) -> None:
        """Merge a micro-batch of review versions and update the group totals."""
        upserted_df = upsert_versions(self.versions, incoming_df, version)
        deltas_df = self._shares(upserted_df, +1).union(
            self._shares(upserted_df.select("replaced.*"), -1)
        )
        totals_df = self._added_up(
            deltas_df.unionByName(self.totals.rows_for(deltas_df, version - 1))
        )
        self.totals.upsert(totals_df, version, delete_if=col("n") == 0)

    def means(self, mean_col: str, count_col: str) -> DataFrame:
        """Return each group's mean and count under the given column names."""
        return self.totals.read().selectExpr(
            *self.totals.key, f"double(total) / n AS {mean_col}", f"n AS {count_col}"
        )

    def _shares(self, versions_df: DataFrame, sign: int) -> DataFrame:
        valid_df = versions_df.filter(has_valid_stars()).dropna(
            subset=list(self.totals.key)
        )
        return valid_df.selectExpr(
            *self.totals.key,
            f"{sign}L AS n",
            f"CAST({sign} * stars AS decimal(38, 18)) AS total",
        )

    def _added_up(self, deltas_df: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in ("n", "total")]
        return deltas_df.groupBy(*self.totals.key).agg(*sums)


class LiveRatingMatrix:
    """Maintains the mean rating matrix over the latest version of each dump or feed review."""

    def __init__(self, spark: SparkSession, output_path: str):
        self.output_path = output_path
        self.cells = RunningMeans(
            spark, output_path, RATING_VERSION_SCHEMA, ["review_id"], USER_BUSINESS_KEY
        )

    def start(
        self, feed_df: DataFrame, reviews_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Bootstrap from the review dump, or resume, and consume the feed stream."""
        self.cells.fill(to_rating_versions(reviews_df).distinct())
        return start_foreach_batch(feed_df, self.apply, self.output_path, interval)

    def result(self) -> DataFrame:
        """Return the current ``(user_id, business_id, rating, n_reviews)`` matrix entries."""
        return self.cells.means("rating", "n_reviews")

    def apply(self, batch_df: DataFrame, version: int) -> None:
        """Merge a micro-batch of feed lines. An edit may change a review's user or business."""
        self.cells.apply(parse_valid_reviews(batch_df), version)


class DailyRatings:
    """Maintains the review version count and mean stars per business and review date."""

    def __init__(self, spark: SparkSession, output_path: str):
        self.output_path = output_path
        schema = f"{RATING_VERSION_SCHEMA}, review_day date"
        self.days = RunningMeans(
            spark,
            output_path,
            schema,
            ["review_id", "date"],
            ["business_id", "review_day"],
        )

    def start(self, feed_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume consuming the feed stream."""
        return start_foreach_batch(feed_df, self.apply, self.output_path, interval)

    def result(self) -> DataFrame:
        """Return the current aggregates per business and day."""
        daily_stats_df = self.days.means("mean_stars", "n_versions")
        return daily_stats_df.select(
            "business_id", "review_day", "n_versions", "mean_stars"
        )

    def apply(self, batch_df: DataFrame, version: int) -> None:
        """Merge a micro-batch of feed lines. An edit with a new date is a separate version."""
        timestamped_df = parse_valid_reviews(batch_df).filter(
            col("date").rlike(_TIMESTAMP_PATTERN)
        )
        dated_df = timestamped_df.withColumn(
            "review_day", substring("date", 1, 10).try_cast("date")
        )
        self.days.apply(dated_df.filter(isnotnull("review_day")), version)
