"""Shared input readers and output path resolution for queries."""

from pyspark.sql import DataFrame, SparkSession

from venuelens.graph.friends import FriendGraph
from venuelens.operators.ratings import select_valid_ratings
from venuelens.operators.terms import collect_stop_words
from venuelens.sources.scratch import make_scratch_path
from venuelens.sources.tables import read_table

OUTPUT_DIR_SETTING = "spark.venuelens.outputDir"


def output_path(spark: SparkSession, name: str) -> str:
    """Return a table or model path in the output directory, or a scratch path if none is set."""
    output_dir = spark.conf.get(OUTPUT_DIR_SETTING, None)
    return f"{output_dir}/{name}" if output_dir else make_scratch_path(spark, name)


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ratings that have a user id, a business id and one to five stars."""
    return select_valid_ratings(read_table(spark, data_dir, "reviews"))


def read_graph(spark: SparkSession, data_dir: str) -> FriendGraph:
    """Build the friend graph from all user profiles."""
    return FriendGraph.of(read_table(spark, data_dir, "user_profiles"))


def read_stop_words(spark: SparkSession, data_dir: str) -> frozenset[str]:
    """Read the stop words that text queries filter out."""
    return collect_stop_words(read_table(spark, data_dir, "stop_words"))
