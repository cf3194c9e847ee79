"""Parse the recommendation lists that a legacy system saved as text lines."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size

from venuelens.functions.saved_lists import (
    is_saved_list,
    parse_list_subject,
    parse_list_targets,
    strip_decorations,
)
from venuelens.operators.ranking import explode_lists
from venuelens.sources.json_lines import json_line


def clean_lines(lines: DataFrame) -> DataFrame:
    """Strip the brackets and wrapper name from every line, including truncated ones."""
    return lines.select("line_id", "folder", strip_decorations("line").alias("cleaned"))


def parse_lists(lines: DataFrame) -> DataFrame:
    """Parse complete lines into ``subject_idx`` and ``recommendations``, dropping truncated ones."""
    return lines.filter(is_saved_list("line")).select(
        "line_id",
        "folder",
        parse_list_subject("line").alias("subject_idx"),
        parse_list_targets("line").alias("recommendations"),
    )


def parse_list_entries(lines: DataFrame) -> DataFrame:
    """Return one row per recommended target, ranked by its position in the list."""
    entries = explode_lists(parse_lists(lines))
    return entries.withColumnsRenamed({"target": "target_idx", "rating": "score"})


def lists_as_json(lines: DataFrame) -> DataFrame:
    """Serialize each complete list to a ``json_line`` and add its length as ``n_targets``."""
    return parse_lists(lines).select(
        "line_id",
        "folder",
        "subject_idx",
        size("recommendations").alias("n_targets"),
        json_line(col("subject_idx").alias("subject"), "recommendations").alias(
            "json_line"
        ),
    )


def write_json_lists(lists: DataFrame, path: str) -> None:
    """Write the JSON lines from ``lists_as_json`` to a new path, partitioned by ``folder``."""
    lists.select("folder", "json_line").write.partitionBy("folder").text(path)
