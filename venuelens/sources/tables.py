"""Unversioned Parquet tables, stored as ``<name>.parquet`` under a data directory."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from venuelens.sources.files import SharedPath
from venuelens.sources.schemas import DUMP_ENTITIES, SCHEMAS

_MAX_PUSHDOWN_KEYS = 1_000
# For longer IN lists, Parquet would use only the min and max values to skip pages.
_VALUES_PER_FILTER = 10


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in a data directory."""
    return f"{data_dir}/{name}.parquet"


def is_parquet(path: str) -> bool:
    """Return whether the path has a ``.parquet`` extension."""
    return path.rstrip("/").endswith(".parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_dump_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read all tables in the data dump, keyed by entity name."""
    return {entity: read_table(spark, data_dir, entity) for entity in DUMP_ENTITIES}


def write_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write ``df`` to a directory that must not exist yet, and read it back."""
    df.write.parquet(path, partitionBy=list(partition_by) or None)
    stored_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return stored_df.select(*df.columns) if partition_by else stored_df


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Push a small key set down to the Parquet scan. The result may include non-matching rows."""
    key_rows = keys_df.take(_MAX_PUSHDOWN_KEYS + 1)
    if len(key_rows) > _MAX_PUSHDOWN_KEYS:
        return df
    for name, values in zip(keys_df.columns, zip(*key_rows)):
        offsets = range(0, len(values), _VALUES_PER_FILTER)
        predicates = (
            col(name).isin(*values[i : i + _VALUES_PER_FILTER]) for i in offsets
        )
        df = df.where(reduce(or_, predicates))
    return df


def require_path_absent(spark: SparkSession, path: str) -> None:
    """Fail fast if the output path already exists, before any output is computed."""
    if SharedPath(spark, path).exists():
        raise FileExistsError(f"{path} exists already and will not be overwritten.")


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow so reads need no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
