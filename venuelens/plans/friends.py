"""Queries on the friend graph."""

from pyspark.sql import DataFrame, SparkSession

from venuelens.graph import components, friends, pagerank, social
from venuelens.graph.triangles import Neighborhoods
from venuelens.operators.ranking import LONG_LIST_SIZE, SHORT_LIST_SIZE
from venuelens.plans.inputs import output_path, read_graph, read_ratings
from venuelens.plans.shared_sql import (
    GRAPH_CTE,
    QUICK_PAGERANK_CTE,
    RATINGS_CTE,
    key_fraction_sql,
)
from venuelens.sources.tables import read_table, write_table


def friend_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the friend graph as vertex and edge tables, and return the edges."""
    profiles = read_table(spark, data_dir, "user_profiles")
    path = output_path(spark, "graph")
    vertices = write_table(friends.members(profiles), f"{path}/vertices")
    return write_table(friends.resolve_friends(profiles, vertices), f"{path}/edges")


FRIEND_EDGES_SQL = f"""
WITH {GRAPH_CTE}
SELECT src AS src_id, dst AS dst_id, fans AS dst_fans FROM edges JOIN vertices ON user_id = dst"""


def friend_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's outgoing, incoming and mutual edges and unresolved friend ids."""
    return friends.degrees(read_table(spark, data_dir, "user_profiles"))


FRIEND_DEGREES_SQL = f"""
WITH {GRAPH_CTE}
SELECT user_id,
       (SELECT count(*) FROM edges WHERE src = v.user_id) AS out_degree,
       (SELECT count(*) FROM edges WHERE dst = v.user_id) AS in_degree,
       (SELECT count(*) FROM mutual WHERE src = v.user_id) AS n_mutual,
       (SELECT count(*) FROM entries ANTI JOIN vertices known ON dst = known.user_id
        WHERE src = v.user_id AND dst != '') AS n_unresolved
FROM vertices v"""


def friend_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each user's influence with the fast approximate PageRank of the influence report."""
    graph = read_graph(spark, data_dir)
    return graph.with_profiles(pagerank.quick_pagerank(graph)).select(
        "user_id", "pagerank"
    )


FRIEND_PAGERANK_SQL = (
    f"WITH RECURSIVE {GRAPH_CTE}, {QUICK_PAGERANK_CTE} SELECT * FROM pageranks"
)


def friend_pagerank_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank to a 0.1% tolerance, for rankings beyond the top few users."""
    graph = read_graph(spark, data_dir)
    return graph.with_profiles(pagerank.converged_pagerank(graph)).select(
        "user_id", "pagerank"
    )


def fan_weighted_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weighted PageRank, giving more weight to edges to friends with more fans."""
    graph = read_graph(spark, data_dir)
    ranks = pagerank.converged_pagerank(graph, pagerank.fan_weighted_edges(graph))
    return graph.with_profiles(ranks).select("user_id", "pagerank")


def friend_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's triangle count and local clustering coefficient."""
    graph = read_graph(spark, data_dir)
    clustering = graph.with_profiles(Neighborhoods.of(graph.edges).clustering())
    return clustering.drop("name", "fans").fillna(0)


FRIEND_TRIANGLES_SQL = f"""
WITH {GRAPH_CTE}
SELECT *, if(n_neighbors < 2, 0, 2 * n_triangles / (n_neighbors * (n_neighbors - 1))) AS clustering
FROM (SELECT user_id,
             (SELECT count(*) FROM neighbors WHERE src = user_id) AS n_neighbors,
             (SELECT count(*) FROM corners WHERE a = user_id) AS n_triangles
      FROM vertices)"""


def approx_triangle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the triangle count by wedge sampling, without enumerating triangles."""
    return Neighborhoods.of(read_graph(spark, data_dir).edges).estimated_totals()


def approx_friend_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of users reachable within two hops of each user."""
    return social.estimate_reach(read_graph(spark, data_dir))


def strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each user with their strongly connected component."""
    return components.find_strong_components(read_graph(spark, data_dir)).drop("id")


def strong_component_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size of each strongly connected component and its edges to other components."""
    graph = read_graph(spark, data_dir)
    return components.summarize_components(
        graph, components.find_strong_components(graph)
    )


def sampled_graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the subgraph at several user sampling rates, to choose the report's fraction."""
    return social.summarize_samples(
        read_graph(spark, data_dir), percents=(1, 10, 50, 100)
    )


SAMPLED_GRAPH_SUMMARY_SQL = f"""
WITH {GRAPH_CTE},
triangles AS MATERIALIZED (FROM corners WHERE a < b),
percents(p) AS (VALUES (1), (10), (50), (100)),
kept AS (
    SELECT p, user_id FROM percents, vertices
    WHERE {key_fraction_sql("'sample:' || user_id")} < p / 100)
SELECT s.p AS sample_percent,
       (SELECT count(*) FROM kept WHERE p = s.p) AS n_users,
       (SELECT count(*) FROM edges
        JOIN kept x ON x.user_id = src JOIN kept y ON y.user_id = dst AND y.p = x.p
        WHERE x.p = s.p) AS n_edges,
       (SELECT count(*) FROM triangles
        JOIN kept x ON x.user_id = a JOIN kept y ON y.user_id = b AND y.p = x.p
        JOIN kept z ON z.user_id = c AND z.p = x.p
        WHERE x.p = s.p) AS n_triangles
FROM percents s"""


def friend_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest to each user the ten non-neighbors with the most friends in common."""
    return social.suggest_friends(
        read_table(spark, data_dir, "user_profiles"), LONG_LIST_SIZE
    )


FRIEND_SUGGESTIONS_SQL = f"""
WITH {GRAPH_CTE},
strangers AS (
    SELECT x.src, y.dst, count(*) AS n_common
    FROM mutual x JOIN mutual y ON y.src = x.dst AND y.dst != x.src GROUP BY ALL)
SELECT src AS user_id,
       row_number() OVER (PARTITION BY src ORDER BY n_common DESC, dst)::INT AS rank,
       dst AS candidate_id, n_common
FROM strangers ANTI JOIN neighbors USING (src, dst) QUALIFY rank <= 10"""


def friend_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend to each user ten unseen businesses, ranked by how many friends rated them."""
    profiles = read_table(spark, data_dir, "user_profiles")
    return social.recommend_from_friends(
        profiles, read_ratings(spark, data_dir), LONG_LIST_SIZE
    )


FRIEND_RECOMMENDATIONS_SQL = f"""
WITH {GRAPH_CTE}, {RATINGS_CTE},
candidates AS (
    SELECT src AS user_id, business_id, count(*) AS n_friends, avg(rating) AS friend_rating
    FROM friends JOIN cells ON cells.user_id = dst GROUP BY src, business_id)
SELECT user_id,
       row_number() OVER (PARTITION BY user_id
           ORDER BY n_friends DESC, round(friend_rating, 6) DESC, business_id)::INT AS rank,
       business_id, n_friends, friend_rating
FROM candidates ANTI JOIN cells USING (user_id, business_id) QUALIFY rank <= 10"""


def business_influencers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top seven reviewers of each business by PageRank."""
    graph = read_graph(spark, data_dir)
    return social.influential_raters(
        graph, read_ratings(spark, data_dir), SHORT_LIST_SIZE
    )


BUSINESS_INFLUENCERS_SQL = f"""
WITH RECURSIVE {GRAPH_CTE}, {QUICK_PAGERANK_CTE}, {RATINGS_CTE}
SELECT business_id,
       row_number() OVER (PARTITION BY business_id
           ORDER BY round(pagerank, 6) DESC, user_id)::INT AS rank,
       user_id, pagerank, rating
FROM cells JOIN pageranks USING (user_id) QUALIFY rank <= 7"""
