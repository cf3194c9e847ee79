"""Read raw text lines, and write reports and ranked lists as plain text."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    element_at,
    monotonically_increasing_id,
    regexp_replace,
    split,
    transform,
    translate,
    url_decode,
)

from venuelens.sources.schemas import SCHEMAS
from venuelens.sources.tables import is_parquet


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files recursively into one ``(line_id, folder, line)`` row per line.

    ``folder`` is the name of the file's parent directory. ``line_id`` is unique within the result.
    """
    lines_df = spark.read.text(path, recursiveFileLookup=True)
    encoded_folder = element_at(split("_metadata.file_path", "/"), -2)
    return lines_df.select(
        monotonically_increasing_id().alias("line_id"),
        url_decode(regexp_replace(encoded_folder, r"\+", "%2B")).alias("folder"),
        col("value").alias("line"),
    )


def read_saved_lists(spark: SparkSession, path: str) -> DataFrame:
    """Read saved recommendation lines from a directory of text files or a Parquet table."""
    if is_parquet(path):
        return spark.read.schema(SCHEMAS["saved_lists"]).parquet(path)
    return read_lines(spark, path)


def replace_tabs_and_newlines(text: Column | str) -> Column:
    """Replace tabs and line breaks with spaces."""
    return translate(text, "\t\n\r", "   ")


def write_report(lines_df: DataFrame, path: str) -> None:
    """Write a small report's ``(line_no, line)`` rows, in order, to a single text file."""
    lines_df.repartition(1).sortWithinPartitions("line_no").select("line").write.text(
        path
    )


def write_ranked_lists(
    lists_df: DataFrame, path: str, num_files: int | None = None
) -> None:
    """Write one tab-separated line per ranked list: the subject, then each ``target:score``.

    ``lists_df`` has two columns: the subject ID and an array of ``(target id, score)`` structs.
    One file is written per partition unless ``num_files`` is set.
    """
    subject_col, entries_col = lists_df.columns
    target_field, score_field = lists_df.schema[entries_col].dataType.elementType.names
    pairs = transform(
        entries_col,
        lambda e: concat_ws(
            ":", replace_tabs_and_newlines(e[target_field]), e[score_field]
        ),
    )
    lines_df = lists_df.select(
        concat_ws("\t", replace_tabs_and_newlines(subject_col), pairs)
    )
    (lines_df.repartition(num_files) if num_files else lines_df).write.text(path)
