"""Deduplication and last-write-wins upserts for review versions.

The latest version has the greatest ``date`` (compared as a string, null lowest), with ties broken
by the greatest ``line_id``. Dump rows have a null ``line_id`` and therefore lose ties. The ordering
is independent of arrival time, so feed lines may be late, duplicated or batched arbitrarily.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, max_by, struct, xxhash64

from venuelens.limits import SMALL_INPUT_BYTES, estimate_input_bytes, will_broadcast
from venuelens.operators.ratings import select_valid_ratings
from venuelens.sources.scratch import materialize, materialize_for_join
from venuelens.sources.stored import VersionedTable

RATING_VERSION_SCHEMA = "review_id string, user_id string, business_id string, stars double, date string, line_id long"


def _version_order() -> Column:
    return struct("date", "line_id")


def to_review_versions(reviews: DataFrame) -> DataFrame:
    """Convert dump rows to review versions by adding a null ``line_id``."""
    return reviews.withColumn("line_id", lit(None).cast("bigint"))


def to_rating_versions(reviews: DataFrame) -> DataFrame:
    """Like ``to_review_versions``, but without the text and vote columns."""
    return to_review_versions(
        reviews.select("review_id", "user_id", "business_id", "stars", "date")
    )


def deduplicate_reviews(reviews: DataFrame) -> DataFrame:
    """Remove exact duplicate rows.

    Duplicate ids are rare, so for large tables only their rows are shuffled. This avoids shuffling
    the text of all other reviews.
    """
    if estimate_input_bytes(reviews) <= SMALL_INPUT_BYTES.of(reviews.sparkSession):
        return reviews.distinct()
    counts = reviews.groupBy(xxhash64("review_id").alias("_repeated")).count()
    duplicate_hashes = materialize_for_join(
        counts.filter("count > 1").drop("count"), "repeated-ids"
    )
    if not will_broadcast(duplicate_hashes):
        return reviews.distinct()
    join_condition = xxhash64("review_id") == col("_repeated")
    candidates = reviews.join(duplicate_hashes, join_condition, "left_semi")
    return reviews.join(duplicate_hashes, join_condition, "left_anti").union(
        candidates.distinct()
    )


def get_latest_versions(
    versions: DataFrame, key: Sequence[str] = ("review_id",), summed: Sequence[str] = ()
) -> DataFrame:
    """Return the latest version per key, with the ``summed`` columns totaled over all versions.

    Partial aggregation runs before the shuffle, so heavily duplicated keys do not cause skew.
    """
    value_columns = [name for name in versions.columns if name not in (*key, *summed)]
    latest = versions.groupBy(*key).agg(
        max_by(struct(*value_columns), _version_order()).alias("winner"),
        *[F.sum(name).alias(name) for name in summed],
    )
    return latest.select(*key, "winner.*", *summed).select(*versions.columns)


def select_upserts(
    incoming: DataFrame, stored: DataFrame, key: Sequence[str] = ("review_id",)
) -> DataFrame:
    """Return the latest incoming inserts and updates, with any superseded row in ``replaced``."""
    existing = stored.select(*key, struct(*stored.columns).alias("replaced"))
    joined = get_latest_versions(incoming, key).join(existing, list(key), "left")
    existing_version = struct("replaced.date", "replaced.line_id")
    return joined.filter(isnull("replaced") | (_version_order() > existing_version))


def upsert_versions(
    table: VersionedTable, incoming: DataFrame, batch: int
) -> DataFrame:
    """Upsert one batch into a table and return the rows chosen by ``select_upserts``.

    Rows are compared with the table's state before the batch, so the operation is idempotent: a
    replayed batch returns the same rows and writes nothing.
    """
    incoming = materialize(incoming.select(*table.columns), "incoming")
    upserts = select_upserts(incoming, table.rows_for(incoming, batch - 1), table.key)
    upserts = materialize(upserts, "winners")
    table.upsert(upserts, batch)
    return upserts


def current_ratings(reviews: DataFrame, feed_versions: DataFrame) -> DataFrame:
    """Merge the feed versions into the dump and return the valid ratings, one per review."""
    dump_versions = to_rating_versions(reviews)
    merged = get_latest_versions(
        dump_versions.union(feed_versions.select(*dump_versions.columns))
    )
    return select_valid_ratings(merged)
