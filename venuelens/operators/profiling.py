"""Profile a raw dump before modeling: columns, key integrity, activity and cardinality estimates."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    inline_outer,
    isnotnull,
    length,
    lit,
    percentile_approx,
    struct,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType

from venuelens.functions.lists import parse_friend_list, split_list
from venuelens.operators.dictionaries import count_rows_per_entity
from venuelens.operators.labels import fill_missing_labels
from venuelens.operators.ratings import (
    USER_BUSINESS_KEY,
    is_valid_rating,
    select_valid_ratings,
)

# Each primary key in the dump and the foreign keys that reference it.
FOREIGN_KEYS_BY_PRIMARY_KEY = {
    "businesses.business_id": (
        "reviews.business_id",
        "tips.business_id",
        "photos.business_id",
        "checkins.business_id",
    ),
    "user_profiles.user_id": (
        "reviews.user_id",
        "tips.user_id",
        "user_profiles.friends",
    ),
    "reviews.review_id": (),
    "photos.photo_id": (),
}

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_SKETCH_PRECISION = 14


def profile_columns(df: DataFrame) -> DataFrame:
    """Count the rows, non-null values and string characters of each column in a single scan."""
    summaries = []
    for field in df.schema:
        if field.dataType == StringType():
            n_chars = coalesce(F.sum(length(field.name)), lit(0))
        else:
            n_chars = lit(None).cast("bigint")
        summaries.append(
            struct(
                lit(field.name).alias("field"),
                count("*").alias("n_rows"),
                count(field.name).alias("n_filled"),
                n_chars.alias("n_chars"),
            )
        )
    return df.agg(array(*summaries).alias("columns")).select(inline_outer("columns"))


def audit_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the null and distinct values of each primary and foreign key, and orphaned references.

    Values are aggregated before they are matched, so a frequent id does not cause skew.
    """
    pk_by_field = {
        field: pk
        for pk, fks in FOREIGN_KEYS_BY_PRIMARY_KEY.items()
        for field in (pk, *fks)
    }
    value_counts = reduce(
        DataFrame.unionByName,
        [
            _value_counts(tables, field).withColumns(
                {"field": lit(field), "key": lit(pk)}
            )
            for field, pk in pk_by_field.items()
        ],
    )
    # Each partition of this window has at most one row per field.
    is_known = bool_or(col("field") == col("key")).over(
        Window.partitionBy("key", "value")
    )
    is_referenced = col("key").isin(
        [pk for pk, fks in FOREIGN_KEYS_BY_PRIMARY_KEY.items() if fks]
    )
    checked_counts = value_counts.filter(is_referenced).withColumn("is_known", is_known)
    report = (
        checked_counts.unionByName(
            value_counts.filter(~is_referenced), allowMissingColumns=True
        )
        .groupBy("field")
        .agg(
            F.sum("count").alias("n_values"),
            expr("sum(count) FILTER (WHERE value IS NULL) AS n_null"),
            count("value").alias("n_distinct"),
            expr(
                "sum(count) FILTER (WHERE value IS NOT NULL AND NOT is_known) AS n_unknown"
            ),
        )
    )
    full_report = fill_missing_labels(
        report, "field", list(pk_by_field), zeros=report.columns[1:]
    )
    is_foreign_key = ~col("field").isin(list(FOREIGN_KEYS_BY_PRIMARY_KEY))
    return full_report.withColumn("n_unknown", when(is_foreign_key, col("n_unknown")))


def _value_counts(tables: Mapping[str, DataFrame], field: str) -> DataFrame:
    table, column = field.split(".")
    value = explode(parse_friend_list()) if column == "friends" else col(column)
    return tables[table].select(value.alias("value")).groupBy("value").count()


def profile_business_activity(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Summarize the reviews, tips, photos and check-ins of each business in the catalog."""
    checkins = tables["checkins"].select(
        "business_id", explode(split_list("date")).alias("time")
    )
    summaries = [
        select_valid_ratings(tables["reviews"])
        .groupBy("business_id")
        .agg(
            count("*").alias("n_reviews"),
            count_distinct("user_id").alias("n_reviewers"),
            avg("stars").alias("mean_stars"),
        ),
        _count_distinct_rows_per_business(tables["tips"], "n_tips"),
        _count_distinct_rows_per_business(
            tables["photos"].select("business_id", "photo_id"), "n_photos"
        ),
        _count_distinct_rows_per_business(
            checkins.filter(col("time") != ""), "n_checkins"
        ),
    ]
    profile = tables["businesses"].select("business_id")
    for summary in summaries:
        profile = profile.join(summary, "business_id", "left")
    return profile.fillna(
        0, [name for name in profile.columns if name.startswith("n_")]
    )


def _count_distinct_rows_per_business(df: DataFrame, count_col: str) -> DataFrame:
    return df.distinct().groupBy("business_id").agg(count("*").alias(count_col))


def estimate_entity_counts(reviews: DataFrame) -> DataFrame:
    """Estimate the distinct users, businesses and matrix cells per year and overall (``all``).

    A single scan builds HyperLogLog sketches per year, which are merged for the overall row.
    """
    keys_by_metric = {
        "n_users": ["user_id"],
        "n_businesses": ["business_id"],
        "n_cells": USER_BUSINESS_KEY,
    }
    year = when(col("date").rlike("^[0-9]{4}"), substring("date", 1, 4)).otherwise(
        "unknown"
    )
    sketches = [
        hll_sketch_agg(xxhash64(*key_cols), _SKETCH_PRECISION).alias(name)
        for name, key_cols in keys_by_metric.items()
    ]
    yearly_sketches = (
        reviews.filter(is_valid_rating())
        .groupBy(year.alias("period"))
        .agg(count("*").alias("n_rows"), *sketches)
    )
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in keys_by_metric
    ]
    report = yearly_sketches.rollup("period").agg(
        F.sum("n_rows").alias("n_rows"), *estimates
    )
    return report.fillna({"period": "all"})


def estimate_activity_quantiles(
    reviews: DataFrame,
    profiles: DataFrame,
    permilles: Sequence[int] = (500, 900, 990, 999),
) -> DataFrame:
    """Estimate quantiles of reviews per user, reviews per business and fans (0.01% rank error)."""
    activity = count_rows_per_entity(select_valid_ratings(reviews)).select(
        concat("kind", lit("_reviews")).alias("measure"), col("n_rows").alias("value")
    )
    fans = (
        profiles.filter(isnotnull("fans"))
        .groupBy("user_id")
        .agg(F.max("fans").alias("value"))
    )
    values = activity.unionByName(fans.select(lit("fans").alias("measure"), "value"))
    summary = values.groupBy("measure").agg(
        count("*").alias("n_values"),
        F.max("value").alias("max_value"),
        percentile_approx("value", [p / 1000 for p in permilles], 10_000).alias(
            "value"
        ),
    )
    quantiles = inline(arrays_zip(lit(list(permilles)).alias("permille"), "value"))
    exploded = summary.select("measure", "n_values", "max_value", quantiles)
    return exploded.select("measure", "permille", "n_values", "max_value", "value")
