"""Friend graph analytics: friend suggestions, business recommendations, influence and reach."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
)

from venuelens.functions.hashing import hash_to_fraction
from venuelens.graph.friends import FriendGraph, acquaintances
from venuelens.graph.pagerank import quick_pagerank
from venuelens.graph.triangles import Neighborhoods
from venuelens.graph.two_hop import top_k_two_hop
from venuelens.operators.labels import fill_missing_labels
from venuelens.operators.numbering import number_rows
from venuelens.operators.ranking import rounded_score_desc, top_k_per_group
from venuelens.operators.ratings import aggregate_pair_ratings
from venuelens.operators.sampling import SAMPLE_SALT
from venuelens.operators.skew import skew_join, skew_join_dimensions
from venuelens.sources.scratch import materialize

# 2**12 registers give a standard error of 1.6%; small sets are counted almost exactly.
_SKETCH_PRECISION = 12


def suggest_friends(profiles: DataFrame, k: int) -> DataFrame:
    """Return, for each user, the ``k`` unconnected users with the most mutual friends.

    Paths far outnumber users, so they use numeric ids, assigned in ``user_id`` order to break ties.
    """
    user_index = number_rows(profiles.select("user_id").distinct(), ["user_id"]).rows
    connections = materialize(acquaintances(profiles, user_index), "acquaintances")
    mutual_edges = connections.filter("lists AND is_listed").select(
        "user_id", "other_id"
    )
    self_pairs = mutual_edges.select("user_id").distinct().select("user_id", "user_id")
    suggestions = top_k_two_hop(
        first=mutual_edges.toDF("subject", "via"),
        second=mutual_edges.toDF("via", "target").withColumn("weight", lit(0.0)),
        excluded=connections.select("user_id", "other_id")
        .union(self_pairs)
        .toDF("subject", "target"),
        k=k,
    )
    id_lookups = {
        "target": user_index.toDF("candidate_id", "target"),
        "subject": user_index.toDF("user_id", "subject"),
    }
    with_user_ids = skew_join_dimensions(
        materialize(suggestions.drop("weight"), "suggestions"), id_lookups
    )
    return with_user_ids.select(
        "user_id", "rank", "candidate_id", col("n_paths").alias("n_common")
    )


def recommend_from_friends(
    profiles: DataFrame, ratings: DataFrame, k: int
) -> DataFrame:
    """Return each user's top ``k`` unrated businesses, by friends' rating count and then mean."""
    friends = acquaintances(profiles).filter("lists").select("user_id", "other_id")
    pair_ratings = materialize(
        aggregate_pair_ratings(ratings).drop("n_reviews"), "rated"
    )
    recommendations = top_k_two_hop(
        first=materialize(friends.toDF("subject", "via"), "friends"),
        second=pair_ratings.toDF("via", "target", "weight"),
        excluded=pair_ratings.drop("rating").toDF("subject", "target"),
        k=k,
    )
    return recommendations.toDF(
        "user_id", "rank", "business_id", "n_friends", "friend_rating"
    )


def influential_raters(graph: FriendGraph, ratings: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` raters of each business by PageRank, with their ratings."""
    user_ranks = graph.with_profiles(quick_pagerank(graph)).select(
        "user_id", "pagerank"
    )
    raters = skew_join(aggregate_pair_ratings(ratings), user_ranks, "user_id")
    top_raters = top_k_per_group(
        raters, "business_id", [rounded_score_desc("pagerank"), "user_id"], k
    )
    return top_raters.select("business_id", "rank", "user_id", "pagerank", "rating")


def estimate_reach(graph: FriendGraph) -> DataFrame:
    """Return each user's exact ``n_friends`` and estimated ``reach`` within two hops.

    Each neighbor set is summarized in a HyperLogLog sketch of at most a few kilobytes, and these
    are merged over a user's friends. This avoids expanding a hub's neighbors for every follower.
    """
    self_loops = graph.vertices.select("id", "id").toDF("src", "dst")
    edges = graph.edges.unionByName(self_loops).distinct()
    sketches = edges.groupBy("src").agg(hll_sketch_agg("dst", _SKETCH_PRECISION))
    n_friends = count("*") - 1
    estimated_reach = hll_sketch_estimate(hll_union_agg("circle")) - 1
    reach = (
        skew_join(edges, sketches.toDF("dst", "circle"), "dst")
        .groupBy(col("src").alias("id"))
        .agg(
            n_friends.alias("n_friends"),
            greatest(n_friends, estimated_reach).alias("reach"),
        )
    )
    return graph.with_profiles(reach).select("user_id", "n_friends", "reach")


def summarize_samples(graph: FriendGraph, percents: Sequence[int]) -> DataFrame:
    """Count the users, edges and triangles retained by hash-based user samples of several sizes.

    Hash-based samples are nested, so the graph is analyzed once. Each vertex id also encodes the
    smallest integer percentage that retains the vertex, and an edge or triangle requires the
    maximum over its vertices. This avoids any join on the triangles.
    """
    min_percent = floor(hash_to_fraction(SAMPLE_SALT, "user_id") * 100) + 1
    encoded_ids = graph.vertices.select(
        "id", (col("id") * 128 + min_percent).alias("marked")
    )
    id_lookups = {
        endpoint: encoded_ids.toDF(endpoint, f"marked_{endpoint}")
        for endpoint in ("src", "dst")
    }
    edges = (
        skew_join_dimensions(graph.edges, id_lookups)
        .select("marked_src", "marked_dst")
        .toDF("src", "dst")
    )
    elements_by_metric = {
        "n_users": encoded_ids.select(array("marked")),
        "n_edges": edges.select(array("src", "dst")),
        "n_triangles": Neighborhoods.of(edges).triangles(),
    }
    required_percent = expr(
        "greatest(corners[0] % 128, get(corners, 1) % 128, get(corners, 2) % 128)"
    )
    counts = [
        df.toDF("corners")
        .groupBy(lit(name).alias("shape"), required_percent.alias("needed"))
        .count()
        for name, df in elements_by_metric.items()
    ]
    summary = (
        reduce(DataFrame.union, counts)
        .withColumn("sample_percent", explode(lit(list(percents))))
        .filter("needed <= sample_percent")
        .groupBy("sample_percent")
        .pivot("shape", list(elements_by_metric))
        .sum("count")
    )
    return fill_missing_labels(
        summary, "sample_percent", percents, zeros=list(elements_by_metric)
    )
