"""CSV readers and writers that preserve free-text values.

By default, Spark trims values, escapes with backslashes and splits rows at line breaks. This
module doubles quotes as in RFC 4180, preserves whitespace and supports multiline quoted values.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import IntegerType, LongType, StringType, StructType

_CSV_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(
    df: DataFrame, path: str, header: bool = True, files: int | None = None
) -> None:
    """Write CSV to a directory that must not exist yet, by default with one file per partition."""
    if files is not None:
        df = df.repartition(files)
    df.write.options(**_CSV_OPTIONS).csv(path, header=header, mode="errorifexists")


def read_csv(
    spark: SparkSession, path: str, text_columns: Collection[str] = ()
) -> DataFrame:
    """Read CSV files with a header, inferring the types of all columns except ``text_columns``.

    ``text_columns`` are read as strings, so an ID such as ``007`` is not parsed as a number.
    Integers are read as bigint and empty strings as null.
    """
    reader = _create_csv_reader(spark, header=True)
    return reader.csv(
        path, _resolve_schema(reader.csv(path, inferSchema=True).schema, text_columns)
    )


def read_headerless_csv(
    spark: SparkSession,
    path: str,
    columns: StructType | Sequence[str],
    text_columns: Collection[str] = (),
) -> DataFrame:
    """Read headerless CSV files by position. Given only names, infer types as in ``read_csv``."""
    reader = _create_csv_reader(spark, header=False)
    if not isinstance(columns, StructType):
        columns = _resolve_schema(
            reader.csv(path, inferSchema=True).toDF(*columns).schema, text_columns
        )
    return reader.csv(path, columns)


def _create_csv_reader(spark: SparkSession, header: bool) -> DataFrameReader:
    return spark.read.options(**_CSV_OPTIONS, header=header, multiLine=True)


def _resolve_schema(
    inferred_schema: StructType, text_columns: Collection[str]
) -> StructType:
    resolved_schema = StructType()
    for field in inferred_schema:
        widened_type = LongType() if field.dataType == IntegerType() else field.dataType
        resolved_schema.add(
            field.name, StringType() if field.name in text_columns else widened_type
        )
    return resolved_schema
