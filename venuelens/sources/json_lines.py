"""Utilities for JSON Lines (one object per line), the format of the site's data dump."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    from_json,
    isnotnull,
    isnull,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from venuelens.functions.strict_json import (
    evaluate_once,
    is_blank,
    is_single_json_object,
    preserve_number_literals,
)
from venuelens.sources.schemas import SCHEMAS, extend_schema
from venuelens.sources.tables import is_parquet

CORRUPT_RECORD = "corrupt_record"


def read_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read JSON Lines with an explicit schema, skipping blank lines.

    A line that is not exactly one object, or does not match the schema, is stored verbatim in
    ``corrupt_record``. On a schema mismatch, the fields that could be parsed are still populated.
    Spark's JSON reader would return the first of two concatenated records and drop the second.
    """
    lines_df = (
        spark.read.text(path)
        .withColumnRenamed("value", "_line")
        .filter(~is_blank("_line"))
    )
    parse_schema = extend_schema(schema, **{CORRUPT_RECORD: StringType()})
    parsed = from_json(
        "_line", parse_schema, {"columnNameOfCorruptRecord": CORRUPT_RECORD}
    )
    record = col("_record")

    def extract_field(field: StructField) -> Column:
        if field.name in lines_df.columns:
            return col(field.name).cast(field.dataType)
        if field.dataType == StringType():
            return preserve_number_literals(record[field.name], "_line", field.name)
        return record[field.name]

    corrupt_record = when(record.isNull(), col("_line")).otherwise(
        record[CORRUPT_RECORD]
    )
    columns = [extract_field(field).alias(field.name) for field in schema]
    records_df = lines_df.withColumn(
        "_record", evaluate_once(when(is_single_json_object("_line"), parsed))
    )
    return records_df.select(*columns, corrupt_record.alias(CORRUPT_RECORD))


def read_entity(
    spark: SparkSession, path: str, entity: str, infer: bool = False
) -> DataFrame:
    """Read a job's input as JSON Lines, or as Parquet if the path ends in ``.parquet``.

    Fields with a type mismatch become null. Malformed lines without a parsable ID are dropped.
    ``infer`` adds a schema inference pass to retain fields missing from the declared schema.
    """
    schema = SCHEMAS[entity]
    id_column = SCHEMAS[entity].names[0]
    if is_parquet(path):
        return (spark.read if infer else spark.read.schema(schema)).parquet(path)
    if infer:
        schema = merge_schemas(schema, infer_schema(spark, path))
    is_readable = isnull(CORRUPT_RECORD) | isnotnull(id_column)
    return read_json_lines(spark, path, schema).filter(is_readable).drop(CORRUPT_RECORD)


def infer_schema(spark: SparkSession, path: str) -> StructType:
    """Infer the schema from all well-formed lines."""
    return spark.read.json(path, mode="DROPMALFORMED", samplingRatio=1.0).schema


def merge_schemas(declared: StructType, inferred: StructType) -> StructType:
    """Recursively append undeclared inferred fields to a schema, keeping the declared types."""
    inferred_types = {field.name: field.dataType for field in inferred}
    fields = []
    for field in declared:
        types = field.dataType, inferred_types.pop(field.name, None)
        is_nested = all(isinstance(data_type, StructType) for data_type in types)
        fields.append(
            StructField(field.name, merge_schemas(*types)) if is_nested else field
        )
    return StructType(
        [*fields, *(StructField(*item) for item in inferred_types.items())]
    )


def infer_fields(spark: SparkSession, path: str) -> list[StructField]:
    """Return the inferred fields sorted by name, flattening nested ones to ``outer.inner``."""
    return sorted(
        _flatten_fields(infer_schema(spark, path), ""), key=lambda field: field.name
    )


def _flatten_fields(schema: StructType, prefix: str) -> Iterator[StructField]:
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from _flatten_fields(field.dataType, f"{prefix}{field.name}.")
        else:
            yield StructField(prefix + field.name, field.dataType, field.nullable)


def json_line(*columns: Column | str) -> Column:
    """Serialize the given columns as one line of JSON, omitting null fields."""
    return to_json(struct(*columns), {"ignoreNullFields": "true"})
