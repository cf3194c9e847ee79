"""Profiling and data quality queries to run on a dump before model training."""

from pyspark.sql import DataFrame, SparkSession

from venuelens.operators import profiling
from venuelens.operators.ranking import PAGE_SIZE, top_k
from venuelens.sources.tables import read_dump_tables, read_table


def dump_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, duplicate and orphaned ids in every primary and foreign key of the dump."""
    return profiling.audit_keys(read_dump_tables(spark, data_dir))


def _audit_sql(field: str, key: str) -> str:
    known_ids = f"SELECT {key} FROM {key.split('.')[0]}"
    n_unknown = (
        "NULL"
        if field == key
        else f"count({field}) FILTER ({field} NOT IN ({known_ids}))"
    )
    source = field.split(".")[0]
    if field == "user_profiles.friends":
        source = """(SELECT unnest(string_split(friends, ', ')) AS friends
                   FROM user_profiles WHERE user_profiles.friends != 'None') user_profiles"""
    return f"""
        SELECT '{field}' AS field, count(*) AS n_values, count(*) - count({field}) AS n_null,
               count(DISTINCT {field}) AS n_distinct, ({n_unknown})::BIGINT AS n_unknown
        FROM {source}"""


DUMP_KEY_AUDIT_SQL = " UNION ALL ".join(
    _audit_sql(field, primary_key)
    for primary_key, foreign_keys in profiling.FOREIGN_KEYS_BY_PRIMARY_KEY.items()
    for field in (primary_key, *foreign_keys)
)


def approx_entity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users, businesses and rated pairs per year and overall, in one scan."""
    return profiling.estimate_entity_counts(read_table(spark, data_dir, "reviews"))


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of review and fan counts to assess sparsity and skew."""
    return profiling.estimate_activity_quantiles(
        read_table(spark, data_dir, "reviews"),
        read_table(spark, data_dir, "user_profiles"),
    )


def _preview(df: DataFrame, *columns: str) -> DataFrame:
    return top_k(df.select(*columns), columns, PAGE_SIZE).select("rank", *columns)


def _preview_sql(table: str, *columns: str) -> str:
    order_by = ", ".join(f"{column} NULLS FIRST" for column in columns)
    return f"""
        SELECT row_number() OVER (ORDER BY {order_by})::INT AS rank, {", ".join(columns)}
        FROM {table} QUALIFY rank <= 20"""


_REVIEW_PREVIEW_COLUMNS = ("review_id", "funny", "business_id", "user_id", "stars")
_PROFILE_PREVIEW_COLUMNS = (
    "user_id",
    "compliment_cool",
    "compliment_note",
    "elite",
    "fans",
    "friends",
    "useful",
    "member_since",
)


def review_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main columns of the first page of reviews, by id, to spot-check a load."""
    return _preview(read_table(spark, data_dir, "reviews"), *_REVIEW_PREVIEW_COLUMNS)


REVIEW_PREVIEW_SQL = _preview_sql("reviews", *_REVIEW_PREVIEW_COLUMNS)


def user_profile_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reputation and friend columns of the first page of profiles, by id."""
    return _preview(
        read_table(spark, data_dir, "user_profiles"), *_PROFILE_PREVIEW_COLUMNS
    )


USER_PROFILE_PREVIEW_SQL = _preview_sql("user_profiles", *_PROFILE_PREVIEW_COLUMNS)
