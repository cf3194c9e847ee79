"""Parse, validate and profile the review feed: raw ``(line_id, line)`` rows of JSON reviews."""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    count,
    count_if,
    get,
    isnotnull,
    isnull,
    lit,
    map_keys,
    posexplode_outer,
    reverse,
    size,
    sort_array,
    when,
)
from pyspark.sql.types import DoubleType, LongType

from venuelens.functions.strict_json import (
    evaluate_once,
    is_blank,
    json_integer,
    infer_json_type,
    json_number,
    parse_object,
    preserve_number_literals,
)
from venuelens.operators.ratings import has_valid_stars
from venuelens.operators.skew import skew_join
from venuelens.session import settings
from venuelens.sources.schemas import REVIEW_COLUMNS, SCHEMAS
from venuelens.sources.scratch import materialize, materialize_measured

QUARANTINE_SCHEMA = "line_id bigint, reason string, line string"

_JSON_OBJECT_TYPE = "map<string, variant>"

# Numeric fields are first parsed as variants, so a type mismatch affects only that column.
_NUMBER_PARSERS = {DoubleType(): json_number, LongType(): json_integer}


def _with_review_columns(feed: DataFrame) -> DataFrame:
    """Return ``line_id``, ``line``, an ``is_object`` flag and the typed review columns."""
    ddl_fields, columns = [], []
    for field in SCHEMAS["reviews"]:
        number_parser = _NUMBER_PARSERS.get(field.dataType)
        value = col(f"record.{field.name}")
        ddl_fields.append(f"{field.name}: {'variant' if number_parser else 'string'}")
        if number_parser:
            columns.append(number_parser(value).alias(field.name))
        else:
            columns.append(
                preserve_number_literals(value, "line", field.name).alias(field.name)
            )
    record = parse_object("line", f"struct<{', '.join(ddl_fields)}>")
    parsed = feed.select("line_id", "line", evaluate_once(record).alias("record"))
    return parsed.select(
        "line_id", "line", isnotnull("record").alias("is_object"), *columns
    )


def parse_lines(feed: DataFrame) -> DataFrame:
    """Parse non-blank lines into typed review columns. Malformed lines go to ``corrupt_record``."""
    parsed = _with_review_columns(feed.filter(~is_blank("line")))
    corrupt_record = when(~col("is_object"), col("line"))
    return parsed.select(
        "line_id", *REVIEW_COLUMNS, corrupt_record.alias("corrupt_record")
    )


def validate_lines(feed: DataFrame) -> DataFrame:
    """Parse and validate every line. Rejected rows keep their raw ``line`` and get a ``reason``."""
    is_missing_id = isnull("review_id") | isnull("user_id") | isnull("business_id")
    reason = (
        when(is_blank("line"), "blank")
        .when(~col("is_object"), "malformed")
        .when(is_missing_id, "missing_id")
        .when(isnull("stars") | ~has_valid_stars(), "bad_stars")
    )
    validated_df = (
        _with_review_columns(feed).withColumn("reason", reason).drop("is_object")
    )
    return validated_df.withColumn("line", when(isnotnull("reason"), col("line")))


def get_accepted_rows(validated_df: DataFrame) -> DataFrame:
    """Return the review columns and ``line_id`` of the rows that passed validation."""
    return validated_df.filter(isnull("reason")).select(*REVIEW_COLUMNS, "line_id")


def get_rejected_rows(validated_df: DataFrame) -> DataFrame:
    """Return the raw lines that failed validation, with their rejection reasons."""
    return validated_df.filter(isnotnull("reason")).select("line_id", "reason", "line")


def parse_valid_reviews(feed: DataFrame) -> DataFrame:
    """Return one review version per valid line."""
    return get_accepted_rows(validate_lines(feed))


def profile_fields(feed: DataFrame) -> DataFrame:
    """Infer each field's ``data_type`` and count the lines that populate it.

    A field is expanded only if all its non-null values are objects. Nested fields are named
    ``outer.inner``.
    """
    with settings(feed.sparkSession, {"spark.sql.variant.allowDuplicateKeys": "true"}):
        return _infer_field_types(
            reduce(DataFrame.union, _count_field_types_by_level(feed))
        )


def _count_field_types_by_level(feed: DataFrame) -> Iterator[DataFrame]:
    """Yield materialized ``(field, kind, n_lines)`` counts for each nesting level, top down."""
    objects = feed.select(lit(""), parse_object("line", _JSON_OBJECT_TYPE)).toDF(
        "prefix", "members"
    )
    while True:
        values = _explode_json_fields(objects)
        type_counts, metrics = materialize_measured(
            values.groupBy("field", "kind").agg(count("kind").alias("n_lines")),
            "fields",
            n_nested=count_if(col("kind") == "struct"),
        )
        yield type_counts
        if not metrics["n_nested"]:
            return
        struct_fields = (
            _infer_field_types(type_counts)
            .filter("data_type = 'struct'")
            .select("field")
        )
        nested = skew_join(
            values.filter("kind = 'struct'"), struct_fields, "field", "left_semi"
        )
        objects = materialize(nested, "objects").select(
            concat("field", lit(".")).alias("prefix"),
            col("value").cast(_JSON_OBJECT_TYPE).alias("members"),
        )


def _explode_json_fields(objects: DataFrame) -> DataFrame:
    """Explode objects into ``(field, kind, value)`` rows, keeping the last of any duplicate keys."""
    parsed = objects.select("prefix", evaluate_once(col("members")).alias("members"))
    with_keys = parsed.withColumn("names_backwards", reverse(map_keys("members")))
    is_last_occurrence = (
        "array_position(names_backwards, key) + pos = size(names_backwards)"
    )
    return (
        with_keys.select("prefix", "names_backwards", posexplode_outer("members"))
        .filter(is_last_occurrence)
        .select(
            concat("prefix", "key").alias("field"),
            infer_json_type("value").alias("kind"),
            "value",
        )
    )


def _infer_field_types(type_counts: DataFrame) -> DataFrame:
    fields = type_counts.groupBy("field").agg(
        sort_array(collect_set("kind")).alias("kinds"),
        F.sum("n_lines").alias("n_lines"),
    )
    data_type = (
        when(size("kinds") == 1, get("kinds", 0))
        .when(col("kinds") == lit(["bigint", "double"]), "double")
        .otherwise("string")
    )
    return fields.select("field", data_type.alias("data_type"), "n_lines")
