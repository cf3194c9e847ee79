"""Migrate the recommendation lists that a legacy system saved as text."""

from pyspark.sql import DataFrame, SparkSession

from venuelens.operators.saved_lists import (
    clean_lines,
    parse_list_entries,
    lists_as_json,
    write_json_lists,
)
from venuelens.sources.scratch import materialize
from venuelens.sources.tables import require_path_absent, write_table
from venuelens.sources.text_files import read_saved_lists


def convert_saved_lists(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Convert saved text lists into the ``cleaned`` and ``entries`` tables and a ``json`` export.

    The numbered lines are materialized once, so ``line_id`` is consistent across both tables.
    """
    require_path_absent(spark, output_path)
    lines_df = materialize(read_saved_lists(spark, input_path), "lines")
    write_table(clean_lines(lines_df), f"{output_path}/cleaned")
    write_json_lists(lists_as_json(lines_df), f"{output_path}/json")
    return write_table(parse_list_entries(lines_df), f"{output_path}/entries")
