"""Load and describe a dump: a directory with JSON Lines data in ``<entity>.json`` per entity."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, lit
from pyspark.sql.types import StructType

from venuelens.operators.profiling import profile_columns
from venuelens.session import cached, map_concurrently
from venuelens.sources.files import SharedPath
from venuelens.sources.json_lines import (
    CORRUPT_RECORD,
    infer_fields,
    infer_schema,
    read_json_lines,
    merge_schemas,
)
from venuelens.sources.schemas import DUMP_ENTITIES, SCHEMAS
from venuelens.sources.stored import VersionedTable
from venuelens.sources.tables import create_small_df

# Dumps often name their files in the singular.
_SINGULAR_NAMES = {
    "businesses": "business",
    "reviews": "review",
    "user_profiles": "user",
    "tips": "tip",
    "photos": "photo",
    "checkins": "checkin",
}


def resolve_entity_path(spark: SparkSession, dump_path: str, entity: str) -> str:
    """Return the path of an entity's file or directory, preferring the singular name."""
    singular_path = f"{dump_path}/{_SINGULAR_NAMES[entity]}.json"
    return (
        singular_path
        if SharedPath(spark, singular_path).exists()
        else f"{dump_path}/{entity}.json"
    )


def get_loaded_table(
    spark: SparkSession,
    output_path: str,
    entity: str,
    schema: StructType | str | None = None,
) -> VersionedTable:
    """Return the typed table of a loaded entity. Pass a ``schema`` to read undeclared fields."""
    return VersionedTable(spark, f"{output_path}/{entity}", schema or SCHEMAS[entity])


def get_malformed_table(
    spark: SparkSession, output_path: str, entity: str
) -> VersionedTable:
    """Return the table of an entity's quarantined malformed records."""
    return VersionedTable(
        spark, f"{output_path}/malformed/{entity}", f"{CORRUPT_RECORD} string"
    )


def load_dump(
    spark: SparkSession, dump_path: str, output_path: str, all_fields: bool = False
) -> DataFrame:
    """Load every entity of a dump into a typed table and return a profile of each stored column.

    Lines that are not a single object matching the schema are quarantined. Each table is fully
    overwritten, so reruns are idempotent. With ``all_fields``, undeclared fields are also stored.
    """

    def load_entity(entity: str) -> DataFrame:
        path = resolve_entity_path(spark, dump_path, entity)
        schema = SCHEMAS[entity]
        if all_fields:
            schema = merge_schemas(schema, infer_schema(spark, path))
        table = get_loaded_table(spark, output_path, entity, schema)
        records = read_json_lines(spark, path, schema)
        with cached(records):
            get_malformed_table(spark, output_path, entity).replace(
                records.dropna(subset=CORRUPT_RECORD)
            )
            table.replace(records.filter(isnull(CORRUPT_RECORD)))
        return profile_columns(table.read()).select(lit(entity).alias("entity"), "*")

    return reduce(DataFrame.union, map_concurrently(spark, load_entity, DUMP_ENTITIES))


def describe_dump(spark: SparkSession, dump_path: str) -> DataFrame:
    """Infer the schema of every entity from all of its records, to help detect schema drift."""
    paths = [resolve_entity_path(spark, dump_path, entity) for entity in DUMP_ENTITIES]
    schemas = map_concurrently(spark, lambda path: infer_fields(spark, path), paths)
    rows = [
        (entity, field.name, ordinal, field.dataType.simpleString(), field.nullable)
        for entity, fields in zip(DUMP_ENTITIES, schemas)
        for ordinal, field in enumerate(fields, start=1)
    ]
    schema = "entity string, field string, ordinal int, data_type string, is_nullable boolean"
    return create_small_df(spark, rows, schema)
