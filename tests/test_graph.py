"""Tests for graph algorithms, checked against known results and brute-force implementations."""

import random
from collections import Counter
from itertools import combinations

import pytest

from tests import brute_force
from tests.support import (
    assert_close,
    get_physical_plan,
    make_profiles,
    rows,
    fetch_sql_rows,
    table,
)
from venuelens.graph import two_hop
from venuelens.graph.components import kosaraju, find_strong_components
from venuelens.graph.friends import FriendGraph, members
from venuelens.graph.pagerank import converged_pagerank, quick_pagerank
from venuelens.graph.propagation import sending_along
from venuelens.graph.social import estimate_reach, suggest_friends
from venuelens.graph.triangles import Neighborhoods
from venuelens.graph.two_hop import top_k_two_hop
from venuelens.limits import HUB_DEGREE, ROWS_PER_TASK
from venuelens.plans import friends
from venuelens.plans.shared_sql import GRAPH_CTE
from venuelens.session import settings
from venuelens.sources.scratch import materialize_measured
from venuelens.sources.tables import create_small_df

EXAMPLE_FRIEND_LISTS = {
    1: [2, 3, 4],
    2: [1, 3, "ghost"],
    3: [1, 2, 4],
    4: [5, 5],
    5: [],
    6: [6, 1],
    7: [],
}


def make_graph(spark, friend_lists) -> FriendGraph:
    return FriendGraph.of(table(spark, "user_profiles", make_profiles(friend_lists)))


def make_edges(friend_lists) -> list[tuple[str, str]]:
    return [
        (str(src), str(dst))
        for src, dsts in friend_lists.items()
        for dst in dsts
        if dst in friend_lists
    ]


def collect_user_metric(graph, metric_df) -> list[tuple]:
    return rows(graph.with_profiles(metric_df).drop("name", "fans"))


@pytest.fixture(scope="module")
def vertices(data_dir) -> list[str]:
    return [
        user
        for (user,) in fetch_sql_rows(
            data_dir, "SELECT DISTINCT user_id FROM user_profiles"
        )
    ]


@pytest.fixture(scope="module")
def edges(data_dir) -> list[tuple]:
    return fetch_sql_rows(data_dir, f"WITH {GRAPH_CTE} FROM edges")


def test_member_deduplication_keeps_profile_with_most_fans(spark):
    duplicates = {
        "a": [("Z", 5), ("B", 5), (None, 5), ("A", 4)],
        "b": [("A", None), ("Z", -(2**63))],
    }
    profiles = [
        {"user_id": user, "name": name, "fans": fans}
        for user, records in duplicates.items()
        for name, fans in records
    ]
    actual = rows(members(table(spark, "user_profiles", profiles)))
    assert actual == [("a", "B", 5), ("b", "Z", -(2**63))]


def test_message_passing_does_not_reshuffle_edges(spark, any_size):
    edges_df = spark.range(100).selectExpr("if(id < 60, 0L, id) AS src", "id AS dst")
    with sending_along(edges_df) as send:
        messages_df = send(spark.range(100).selectExpr("id", "id AS value"))
        assert messages_df.count() == 100
        plan_above_scan, cache_scan, _ = get_physical_plan(messages_df).partition(
            "InMemoryTableScan"
        )
    assert (
        cache_scan
        and "Exchange" not in plan_above_scan
        and "Sort [" not in plan_above_scan
    )


class TestPageRank:
    def test_quick_pagerank_matches_graphx(self, spark):
        graph = make_graph(spark, EXAMPLE_FRIEND_LISTS)
        expected = [
            1.274886,
            1.140759,
            1.108517,
            1.140759,
            1.010502,
            0.778359,
            0.546217,
        ]
        assert_close(
            collect_user_metric(graph, quick_pagerank(graph)),
            zip("1234567", expected),
            1e-6,
        )

    def test_cache_eviction_does_not_change_ranks(self, spark, monkeypatch):
        graph = make_graph(spark, EXAMPLE_FRIEND_LISTS)
        baseline = collect_user_metric(graph, quick_pagerank(graph))
        evicted = []

        def evict_and_materialize(*args, **kwargs):
            for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
                evicted.append(rdd.unpersist(True))
            return materialize_measured(*args, **kwargs)

        monkeypatch.setattr(
            "venuelens.graph.pagerank.materialize_measured", evict_and_materialize
        )
        assert_close(collect_user_metric(graph, quick_pagerank(graph)), baseline)
        assert evicted

    def test_converges_with_cycles_hubs_and_dangling_vertices(self, spark, any_size):
        ring = {f"r{i}": [f"r{(i + 1) % 7}"] for i in range(7)}
        star = {f"s{i}": ["hub"] for i in range(50)}
        friend_lists = EXAMPLE_FRIEND_LISTS | ring | star | {"hub": [*star, "r0", 5]}
        graph = make_graph(spark, friend_lists)
        expected = brute_force.pagerank(
            [*map(str, friend_lists)], [(*edge, 1) for edge in make_edges(friend_lists)]
        )
        assert dict(
            collect_user_metric(graph, converged_pagerank(graph))
        ) == pytest.approx(expected, rel=1e-3)

    @pytest.mark.parametrize(
        ("query", "weight"),
        [
            (friends.friend_pagerank_converged, "1"),
            (friends.fan_weighted_pagerank, "fans"),
        ],
    )
    def test_named_queries_match_brute_force_within_tolerance(
        self, spark, data_dir, vertices, query, weight
    ):
        sql = f"SELECT src, dst, coalesce({weight}, 0) FROM edges JOIN vertices ON user_id = dst"
        expected = brute_force.pagerank(
            vertices, fetch_sql_rows(data_dir, f"WITH {GRAPH_CTE} {sql}")
        )
        assert dict(rows(query(spark, data_dir))) == pytest.approx(expected, rel=1e-3)


class TestTriangles:
    def test_ignores_direction_duplicate_edges_and_self_loops(self, spark):
        graph = make_graph(spark, EXAMPLE_FRIEND_LISTS)
        counts = dict(
            collect_user_metric(graph, Neighborhoods.of(graph.edges).triangle_counts())
        )
        assert counts == {
            "1": 2,
            "2": 1,
            "3": 2,
            "4": 1,
            "5": None,
            "6": None,
            "7": None,
        }

    def test_star_graph_has_no_forward_wedges(self, spark):
        edges_df = spark.range(1, 5_001).selectExpr("0L AS src", "id AS dst")
        neighborhoods = Neighborhoods.of(edges_df)
        assert neighborhoods.n_forward_wedges == 0
        assert rows(neighborhoods.estimated_totals()) == [
            (5_000, 5_000 * 4_999 // 2, 0)
        ]

    @pytest.mark.parametrize("n_inner_links", [0, 3, 3_000])
    def test_estimate_is_accurate_for_rare_and_common_triangles(
        self, spark, n_inner_links
    ):
        # Start from a complete bipartite graph, so each edge added within one side closes 150 triangles.
        bipartite_edges = [(a, b) for a in range(150) for b in range(150, 300)]
        inner_edges = [(a, b) for a, b in combinations(range(150), 2) if (a + b) % 2]
        edge_list = bipartite_edges + random.Random(0).sample(
            inner_edges, n_inner_links
        )
        edges_df = create_small_df(spark, edge_list, "src long, dst long")
        totals_df = Neighborhoods.of(edges_df).estimated_totals()
        assert totals_df.first().n_triangles == pytest.approx(
            150 * n_inner_links, rel=0.06
        )

    def test_approx_triangle_count_matches_sql_within_tolerance(self, spark, data_dir):
        ((n_edges, n_wedges, n_triangles),) = fetch_sql_rows(
            data_dir,
            f"""SELECT sum(n_neighbors) / 2, sum(n_neighbors * (n_neighbors - 1)) / 2,
                       sum(n_triangles) / 3 FROM ({friends.FRIEND_TRIANGLES_SQL})""",
        )
        (actual,) = rows(friends.approx_triangle_count(spark, data_dir))
        assert actual == (n_edges, n_wedges, pytest.approx(n_triangles, rel=0.1))


class TestStrongComponents:
    def test_handles_long_cycles_chains_and_one_way_edges(self, spark, any_size):
        rng = random.Random(0)
        ring = {f"r{i}": [f"r{(i + 1) % 150}"] for i in range(150)}
        cycles = {
            f"c{i}": [f"c{i - i % 3 + (i + 1) % 3}", f"c{i + 3}"] for i in range(45)
        }
        sparse = {
            f"s{i}": [f"s{rng.randrange(40)}" for _ in range(i % 3)] for i in range(40)
        }
        friend_lists = (
            EXAMPLE_FRIEND_LISTS | ring | cycles | sparse | {"bridge": ["r0", "c0"]}
        )
        actual = dict(
            rows(find_strong_components(make_graph(spark, friend_lists)).drop("id"))
        )
        assert actual == brute_force.strong_components(
            map(str, friend_lists), make_edges(friend_lists)
        )

    def test_long_paths_converge_in_few_passes(self, spark):
        n = 3_001
        bidirectional_path = {f"p{i}": [f"p{i - 1}", f"p{i + 1}"] for i in range(n)}
        # Only every tenth vertex has a back edge, so reaching an earlier vertex can take several hops.
        back_edge_path = {
            f"d{i}": [f"d{i + 1}"] + [f"d{i - 15}"] * (i % 10 == 0) for i in range(n)
        }
        with settings(spark, {ROWS_PER_TASK.setting: 2_000}):
            components_df = find_strong_components(
                make_graph(spark, bidirectional_path | back_edge_path), max_passes=3
            )
        sizes = dict(rows(components_df.groupBy("component_id").count()))
        assert sizes == {"p0": n, "d10": n - 5} | {f"d{i}": 1 for i in range(5)}

    def test_kosaraju_matches_brute_force(self):
        rng = random.Random(0)
        for _ in range(500):
            edges = [
                (rng.randrange(12), rng.randrange(12)) for _ in range(rng.randrange(30))
            ]
            roots = kosaraju(edges)
            expected = brute_force.strong_components(range(12), edges)
            for a, b in combinations(range(12), 2):
                assert (roots.get(a, a) == roots.get(b, b)) == (
                    expected[a] == expected[b]
                )

    def test_raises_if_not_converged_within_max_passes(self, spark):
        with pytest.raises(RuntimeError, match="not settled"):
            find_strong_components(
                make_graph(spark, EXAMPLE_FRIEND_LISTS), max_passes=0
            )

    def test_named_queries_match_brute_force(self, spark, data_dir, vertices, edges):
        labels = brute_force.strong_components(vertices, edges)
        assert dict(rows(friends.strong_components(spark, data_dir))) == labels
        cross_edges = {
            (labels[src], labels[dst])
            for src, dst in edges
            if labels[src] != labels[dst]
        }
        out_degree = Counter(src for src, _ in cross_edges)
        in_degree = Counter(dst for _, dst in cross_edges)
        sizes = Counter(labels.values())
        expected = sorted(
            (label, n, out_degree[label], in_degree[label])
            for label, n in sizes.items()
        )
        assert rows(friends.strong_component_sizes(spark, data_dir)) == expected


class TestTwoHops:
    @pytest.mark.parametrize("hub_degree", [0, 12, 1_000])
    def test_matches_brute_force_for_any_hub_threshold(self, spark, hub_degree):
        rng = random.Random(hub_degree)
        degrees = [150, 120, 90, 60, 40, 20, 13] + [
            rng.randint(0, 12) for _ in range(25)
        ]
        second_hop = [
            (f"v{via}", f"t{target}", rng.choice([1.0, 1.0, 2.5, 4.0]))
            for via, degree in enumerate(degrees)
            for target in rng.sample(range(200), degree)
        ]
        first_hop = {
            (f"s{subject}", f"v{rng.randrange(7 if rng.random() < 0.6 else 35)}")
            for subject in range(120)
            for _ in range(subject % 7)
        }
        excluded = {
            (f"s{subject}", f"t{target}")
            for subject in range(120)
            for target in rng.sample(range(200), rng.choice([0, 3, 100, 198]))
        }
        with settings(spark, {HUB_DEGREE.setting: hub_degree}):
            actual_df = top_k_two_hop(
                create_small_df(spark, first_hop, "subject string, via string"),
                create_small_df(
                    spark, second_hop, "via string, target string, weight double"
                ),
                create_small_df(spark, excluded, "subject string, target string"),
                k=4,
            )
        assert_close(
            rows(actual_df), brute_force.two_hop(first_hop, second_hop, excluded, k=4)
        )

    def test_matches_brute_force_with_many_overlapping_hubs(self, spark):
        rng, hubs = random.Random(0), range(200)
        popularity = [1 / (10 + hub) for hub in hubs]

        def sample_hubs() -> set[int]:
            return set(
                rng.choices(hubs, popularity, k=rng.choice([1, 3, 5, 6, 6, 7, 30]))
            )

        second_hop = {
            (hub, t): 1.0 + t % 3 for t in range(1_500) for hub in sample_hubs()
        }
        # Give each hub its own extra targets so that all of them exceed the hub degree threshold.
        second_hop |= {
            (hub, -1 - 200 * hub - n): 1.0 for hub in hubs for n in range(200)
        }
        second_hop = [(*edge, weight) for edge, weight in second_hop.items()]
        first_hop = [(subject, hub) for subject in range(60) for hub in sample_hubs()]
        excluded = {
            (subject, t) for subject in range(0, 60, 7) for t in range(0, 1_500, 9)
        }
        with settings(spark, {HUB_DEGREE.setting: 100}):
            actual_df = top_k_two_hop(
                create_small_df(spark, first_hop, "subject long, via long"),
                create_small_df(
                    spark, second_hop, "via long, target long, weight double"
                ),
                create_small_df(spark, excluded, "subject long, target long"),
                k=150,
            )
        assert_close(
            rows(actual_df), brute_force.two_hop(first_hop, second_hop, excluded, k=150)
        )

    def test_scales_to_hub_with_a_billion_paths(self, spark):
        leaves = [f"u{i:05d}" for i in range(32_000)]
        star = {"hub": leaves} | {leaf: ["hub"] for leaf in leaves}
        profiles_df = table(spark, "user_profiles", make_profiles(star))
        expected = [
            (user, rank, candidate, 1)
            for user in leaves
            for rank, candidate in enumerate(
                [leaf for leaf in leaves[:3] if leaf != user][:2], start=1
            )
        ]
        assert rows(suggest_friends(profiles_df, k=2)) == expected
        reach = rows(
            estimate_reach(FriendGraph.of(profiles_df)).select("reach").distinct()
        )
        assert all(estimate == pytest.approx(32_000, rel=0.06) for (estimate,) in reach)

    def test_aggregates_paths_on_integer_ids_in_bounded_partitions(
        self, spark, monkeypatch
    ):
        original_merge, merged_dfs = two_hop._merged, []

        def spy_merge(*args):
            merged_dfs.append(original_merge(*args))
            return merged_dfs[-1]

        monkeypatch.setattr(two_hop, "_merged", spy_merge)
        leaves = sorted(f"u{i}" for i in range(500))
        star = {"host": leaves} | {leaf: ["host"] for leaf in leaves}
        with settings(spark, {ROWS_PER_TASK.setting: 50_000}):
            actual = rows(
                suggest_friends(table(spark, "user_profiles", make_profiles(star)), k=1)
            )
        assert actual == [(leaf, 1, leaves[leaf == leaves[0]], 1) for leaf in leaves]
        assert merged_dfs[0].dtypes[:2] == [("subject", "bigint"), ("target", "bigint")]
        assert merged_dfs[0].rdd.getNumPartitions() >= 500 * 500 / 50_000

    def test_reach_estimate_is_within_tolerance_for_every_user(
        self, spark, data_dir, vertices, edges
    ):
        adjacency = brute_force.build_adjacency_sets(edges)
        estimates = rows(friends.approx_friend_reach(spark, data_dir))
        assert [user for user, _, _ in estimates] == vertices
        for user, n_friends, reach in estimates:
            reachable = adjacency[user].union(
                *(adjacency[friend] for friend in adjacency[user])
            ) - {user}
            assert n_friends == len(adjacency[user] - {user}) <= reach
            assert reach == pytest.approx(len(reachable), rel=0.1)
