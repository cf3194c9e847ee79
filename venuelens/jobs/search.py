"""Search businesses by category and location."""

from pyspark.sql import DataFrame, SparkSession

from venuelens.operators.search import find_businesses
from venuelens.sources.json_lines import read_entity


def search_catalog(
    spark: SparkSession,
    input_path: str,
    category: str,
    city: str,
    state: str | None = None,
    all_fields: bool = False,
) -> DataFrame:
    """Return the businesses matching a category and city, optionally filtered by state.

    With ``all_fields``, the result also includes input fields not declared in the schema.
    """
    businesses_df = read_entity(spark, input_path, "businesses", infer=all_fields)
    return find_businesses(businesses_df, category, city, state)
