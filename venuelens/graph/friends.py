"""Construction of the directed friend graph from the friend lists in user profiles."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    bool_or,
    col,
    count,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    stack,
    struct,
    when,
)

from venuelens.functions.lists import parse_friend_list
from venuelens.limits import ROWS_PER_TASK
from venuelens.operators.numbering import with_surrogate_ids
from venuelens.operators.skew import Salting, skew_join
from venuelens.sources.scratch import materialize

# Enough sampled edges per hub to estimate its in-degree within a few percent.
_SAMPLES_PER_HUB = 1_000


@dataclass(frozen=True)
class FriendGraph:
    """A graph of ``vertices (user_id, name, fans, id)`` and ``edges (src, dst)`` on surrogate ids.

    Surrogate ids are much cheaper to shuffle than user ids, but have no meaning outside this
    graph. Edges are neither symmetrized nor deduplicated, and self-loops are kept.
    """

    vertices: DataFrame
    edges: DataFrame

    @classmethod
    def of(cls, profiles: DataFrame) -> "FriendGraph":
        """Build and materialize the graph so that multiple algorithms can reuse it."""
        vertices = with_surrogate_ids(members(profiles), "id")
        edges = _build_indexed_edges(profiles, vertices.select("user_id", "id"))
        return cls(vertices, materialize(edges, "edges"))

    def with_profiles(self, metric: DataFrame) -> DataFrame:
        """Left-join vertex profiles to a metric on ``id``, leaving nulls for unmatched vertices."""
        return self.vertices.join(metric, "id", "left").drop("id")


def members(profiles: DataFrame) -> DataFrame:
    """Deduplicate to one ``(user_id, name, fans)`` per user, by most fans and then smallest name."""
    sort_key = struct(isnull("fans"), bitwise_not("fans"), isnull("name"), "name")
    top_profile = min_by(struct("name", "fans"), sort_key)
    return (
        profiles.groupBy("user_id")
        .agg(top_profile.alias("best"))
        .select("user_id", "best.*")
    )


def explode_friend_lists(profiles: DataFrame) -> DataFrame:
    """Return one ``(src_id, dst_id)`` row per friend list entry, including unknown users."""
    return profiles.select("user_id", explode(parse_friend_list())).toDF(
        "src_id", "dst_id"
    )


def _build_indexed_edges(profiles: DataFrame, id_mapping: DataFrame) -> DataFrame:
    """Build ``(src, dst)`` edges between known users, given a ``(user_id, id)`` mapping."""
    # Map the source ids before exploding the lists, so only one join processes every edge.
    indexed_profiles = skew_join(
        profiles.select("user_id", "friends"), id_mapping, "user_id"
    )
    edges = indexed_profiles.select("id", explode(parse_friend_list())).toDF(
        "src", "dst_id"
    )
    salting = Salting.measure(
        edges, "dst_id", dimension=id_mapping, sizes=_estimate_hub_in_degrees(profiles)
    )
    return salting.join(edges, id_mapping.toDF("dst_id", "dst")).select("src", "dst")


def _estimate_hub_in_degrees(profiles: DataFrame) -> DataFrame:
    """Estimate hub in-degrees from a sample of profiles. The estimate only affects join salting."""
    fraction = min(1.0, _SAMPLES_PER_HUB / ROWS_PER_TASK.of(profiles.sparkSession))
    sampled_edges = explode_friend_lists(profiles.sample(fraction, seed=0))
    return sampled_edges.groupBy("dst_id").agg(count("*") / fraction)


def resolve_friends(profiles: DataFrame, vertices: DataFrame) -> DataFrame:
    """Return the edges whose destination is in ``vertices``, with its fan count as ``dst_fans``."""
    dst_vertices = vertices.select("user_id", "fans").toDF("dst_id", "dst_fans")
    return skew_join(explode_friend_lists(profiles), dst_vertices, "dst_id").select(
        "src_id", "dst_id", "dst_fans"
    )


def build_undirected_edges(
    profiles: DataFrame, id_mapping: DataFrame | None = None
) -> DataFrame:
    """Return one row per pair of distinct adjacent users, with a flag for each edge direction.

    If a ``(user_id, idx)`` ``id_mapping`` covering all users is given, its indices replace user ids.
    """
    if id_mapping is None:
        known_users = profiles.select(col("user_id").alias("dst_id")).distinct()
        edges = skew_join(
            explode_friend_lists(profiles), known_users, "dst_id", "left_semi"
        )
    else:
        edges = _build_indexed_edges(profiles, id_mapping.toDF("user_id", "id")).toDF(
            "src_id", "dst_id"
        )
    edges = edges.filter("src_id != dst_id")
    is_ascending = col("src_id") < col("dst_id")
    return edges.groupBy(
        least("src_id", "dst_id").alias("low"),
        greatest("src_id", "dst_id").alias("high"),
    ).agg(
        bool_or(is_ascending).alias("low_lists"),
        bool_or(~is_ascending).alias("high_lists"),
    )


def acquaintances(
    profiles: DataFrame, id_mapping: DataFrame | None = None
) -> DataFrame:
    """Return symmetrized edges, flagged as outgoing (``lists``) and/or incoming (``is_listed``)."""
    both_directions = stack(
        lit(2),
        "low",
        "high",
        "low_lists",
        "high_lists",
        "high",
        "low",
        "high_lists",
        "low_lists",
    )
    return build_undirected_edges(profiles, id_mapping).select(
        both_directions.alias("user_id", "other_id", "lists", "is_listed")
    )


def degrees(profiles: DataFrame) -> DataFrame:
    """Compute each user's out-degree, in-degree, and counts of mutual and unresolved friends."""
    user_ids = profiles.select("user_id").distinct()
    known_users = user_ids.select(
        col("user_id").alias("dst_id"), lit(True).alias("is_known")
    )
    edges = skew_join(explode_friend_lists(profiles), known_users, "dst_id", "left")
    # Group unresolved edges under the pair (src, src), so one shuffle computes all the counts.
    resolved_dst = when(col("is_known"), col("dst_id"))
    pairs = edges.groupBy(
        least("src_id", resolved_dst).alias("low"),
        greatest("src_id", resolved_dst).alias("high"),
    ).agg(
        expr("count_if(is_known AND src_id <= dst_id)").alias("up"),
        expr("count_if(is_known AND src_id > dst_id)").alias("down"),
        expr("count_if(is_known IS NULL AND dst_id != '')").alias("unresolved"),
    )
    count_cols = ["out_degree", "in_degree", "n_mutual", "n_unresolved"]
    mutual = expr("bigint(up > 0 AND down > 0)")
    zero = lit(0).cast("bigint")
    endpoint_counts = stack(
        lit(2),
        "low",
        "up",
        "down",
        mutual,
        "unresolved",
        "high",
        "down",
        "up",
        mutual,
        zero,
    )
    partial_counts = pairs.select(endpoint_counts.alias("user_id", *count_cols))
    totals = (
        partial_counts.unionByName(profiles.select("user_id"), allowMissingColumns=True)
        .groupBy("user_id")
        .agg(*[F.sum(name).alias(name) for name in count_cols])
    )
    return totals.fillna(0, count_cols)
