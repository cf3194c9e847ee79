"""Report the most influential users of the friend graph."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    isnotnull,
    lit,
    struct,
    when,
)

from venuelens.graph.friends import FriendGraph
from venuelens.graph.pagerank import quick_pagerank
from venuelens.graph.triangles import Neighborhoods
from venuelens.operators.ranking import LONG_LIST_SIZE, rounded_score_desc, top_k
from venuelens.operators.sampling import sample_by_key
from venuelens.session import map_concurrently
from venuelens.sources.json_lines import read_entity
from venuelens.sources.scratch import materialize
from venuelens.sources.tables import require_path_absent, create_small_df
from venuelens.sources.text_files import replace_tabs_and_newlines, write_report

# The report's sections in order: heading, per-user line template, and the value's data type.
SECTIONS = {
    "fans": ("Top {k} users with most fans", "User %s has %s fans.", "bigint"),
    "friends": ("Top {k} users with most friends", "User %s has %s friends.", "bigint"),
    "pagerank": (
        "Top {k} users that can gain the most fans from their friends (PageRank)",
        "User %s has rank %s;",
        "double",
    ),
    "triangles": (
        "Top {k} users with the largest triangle count",
        "User %s has triangle count %s;",
        "bigint",
    ),
}


def report_influence(
    spark: SparkSession, input_path: str, output_path: str, fraction: float = 1.0
) -> DataFrame:
    """Write a text report of the top ten users by fans, friends, PageRank and triangles.

    ``fraction`` samples users. The sample retains about ``fraction**2`` of the edges and
    ``fraction**3`` of the triangles, while fan counts are unaffected.
    """
    require_path_absent(spark, output_path)
    profiles = sample_by_key(
        read_entity(spark, input_path, "user_profiles"), "user_id", fraction
    )
    # Building the graph takes several passes, so materialize to avoid parsing the input each time.
    profiles = materialize(
        profiles.select("user_id", "name", "fans", "friends"), "profiles"
    )
    rankings = materialize(leaderboards(FriendGraph.of(profiles)), "leaderboards")
    write_report(format_report_lines(rankings), output_path)
    return rankings


def leaderboards(graph: FriendGraph, k: int = LONG_LIST_SIZE) -> DataFrame:
    """Return ``(section, rank, user_id, name, value)`` for the top ``k`` users of each section."""

    def rank_section(section: str) -> DataFrame:
        top_users = top_k(
            _compute_section_metric(graph, section),
            [rounded_score_desc("value"), "user_id"],
            k,
        )
        value = col("value").cast("double")
        return top_users.select(
            lit(section).alias("section"), "rank", "user_id", "name", value
        )

    return reduce(
        DataFrame.union,
        map_concurrently(graph.edges.sparkSession, rank_section, SECTIONS),
    )


def _compute_section_metric(graph: FriendGraph, section: str) -> DataFrame:
    """Return user profiles with the section's metric as ``value``, dropping null values."""
    if section == "fans":
        users = graph.vertices.withColumnRenamed("fans", "value")
    elif section == "friends":
        users = graph.with_profiles(
            graph.edges.groupBy("src").count().toDF("id", "value")
        )
    elif section == "pagerank":
        users = graph.with_profiles(quick_pagerank(graph).toDF("id", "value"))
    else:
        counts = Neighborhoods.of(graph.edges).triangle_counts().toDF("id", "value")
        users = graph.with_profiles(counts).fillna({"value": 0})
    return users.filter(isnotnull("value"))


def format_report_lines(rankings: DataFrame, k: int = LONG_LIST_SIZE) -> DataFrame:
    """Format each leaderboard as ``(line_no, line)``: a blank line, a heading, a line per rank."""
    lines_per_section = k + 2
    header_rows, line_exprs = [], []
    for position, (section, (heading, template, value_type)) in enumerate(
        SECTIONS.items()
    ):
        offset = position * lines_per_section
        header_rows += [(offset, ""), (offset + 1, heading.format(k=k))]
        value = col("value").cast(value_type)
        text = format_string(f"\t{template}", replace_tabs_and_newlines("name"), value)
        numbered_line = struct(
            (col("rank") + offset + 1).alias("line_no"), text.alias("line")
        )
        line_exprs.append(when(col("section") == section, numbered_line))
    user_lines = rankings.select(coalesce(*line_exprs).alias("sentence")).select(
        "sentence.*"
    )
    return create_small_df(
        rankings.sparkSession, header_rows, "line_no int, line string"
    ).unionByName(user_lines)
