"""Tests for embedding deduplication, using all-pairs cosine similarity as the reference."""

from dataclasses import replace

import numpy as np
import pytest

from tests.llm.support import run_corpus_sql, compute_component_ids, sort_rows
from venuelens.llm import embedding_dedup, queries
from venuelens.llm.embedding_dedup import group_embeddings
from venuelens.llm.proximity_graph import build_graph, find_medoid, range_search
from venuelens.llm.vector_links import GraphOptions, graph_links
from venuelens.sources.tables import create_small_df

SMALL_SHARDS = GraphOptions(shard_rows=200)


def normalize_rows(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def rotate_to_cosine(rows: np.ndarray, cosine: float, seed: int) -> np.ndarray:
    """Return unit vectors with exactly the given cosine similarity to the input rows."""
    noise = np.random.default_rng(seed).normal(size=rows.shape)
    orthogonal = normalize_rows(
        noise - rows * (noise * rows).sum(axis=1, keepdims=True)
    )
    return cosine * rows + (1 - cosine**2) ** 0.5 * orthogonal


def random_unit_vectors(seed: int, count: int) -> np.ndarray:
    return normalize_rows(np.random.default_rng(seed).normal(size=(count, 48)))


def embeddings(spark, records):
    rows = [(vec_id, vector, 7, "own") for vec_id, vector in records]
    return create_small_df(
        spark, rows, "vec_id long, embedding array<double>, node int, kept string"
    )


def measure_recall(spark, vectors: np.ndarray, **options) -> tuple[float, float]:
    """Assert that there are no false positives, then return the audited and the true recall."""
    groups = group_embeddings(embeddings(spark, enumerate(vectors.tolist())), **options)
    ids, n_links, component_ids, is_kept = np.array(
        groups.rows.orderBy("vec_id").collect()
    ).T
    adjacency = normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.9
    true_component_ids = np.array(
        compute_component_ids(ids, lambda a, b: adjacency[a, b])
    )
    assert (n_links <= adjacency.sum(axis=1) - 1).all() and n_links.sum() % 2 == 0
    assert (true_component_ids[component_ids] == true_component_ids).all() and (
        is_kept == (ids == component_ids)
    ).all()
    assert ((n_links > 0) == (np.bincount(component_ids)[component_ids] > 1)).all()
    has_links = adjacency.sum(axis=1) > 1
    vector_recall = np.mean(n_links[has_links] / (adjacency.sum(axis=1) - 1)[has_links])
    sizes = np.maximum(
        np.bincount(component_ids)[component_ids], adjacency.sum(axis=1)
    )[has_links]
    recalls = n_links[has_links] / (adjacency.sum(axis=1) - 1)[has_links]
    group_recall = np.average(recalls, weights=1 / sizes)
    return groups.recall, min(
        vector_recall, group_recall, n_links.sum() / (adjacency.sum() - len(ids))
    )


def test_finds_pairs_chains_and_groups_larger_than_a_shard(spark):
    base = random_unit_vectors(0, 500)
    chain = [random_unit_vectors(1, 1)]
    for step in range(12):
        chain.append(rotate_to_cosine(chain[-1], 0.93, 100 + step))
    vectors = [
        base,
        rotate_to_cosine(base[:100], 0.900001, 2) * 7,
        rotate_to_cosine(base[100:200], 0.899999, 3),
        rotate_to_cosine(base[[200] * 450], 0.995, 4),
        rotate_to_cosine(base[[201] * 250], 0.95, 5),
        base[[200, 202] * 20],
        *chain,
    ]
    audited_recall, true_recall = measure_recall(
        spark, np.vstack(vectors), options=SMALL_SHARDS
    )
    assert audited_recall == pytest.approx(true_recall) and true_recall >= 0.95


def test_search_widens_until_min_recall_is_reached(spark):
    vectors = np.vstack(
        [
            random_unit_vectors(0, 300),
            rotate_to_cosine(random_unit_vectors(0, 300), 0.901, 1),
        ]
    )
    narrow_options = replace(SMALL_SHARDS, overlap=1, probes=1)
    assert measure_recall(spark, vectors, min_recall=0, options=narrow_options)[1] < 0.9
    assert measure_recall(spark, vectors, options=narrow_options)[1] >= 0.95


@pytest.mark.parametrize("n_hot", [0, 1_500], ids=["rare pairs", "beside a hot group"])
def test_recall_audit_detects_rare_missed_pairs(spark, n_hot):
    base = random_unit_vectors(0, 600)
    vectors = [
        rotate_to_cosine(base[:12], 0.901, 1),
        base,
        rotate_to_cosine(base[[-1] * n_hot], 0.999, 2),
    ]
    df = embeddings(spark, enumerate(np.vstack(vectors).tolist()))
    narrow_options = replace(SMALL_SHARDS, overlap=1, probes=1)
    groups = group_embeddings(df, audit_rows=10, options=narrow_options)
    pairs = groups.rows.filter("vec_id < 24").orderBy("vec_id").collect()
    assert ([row.component_id for row in pairs], groups.recall) == ([*range(12)] * 2, 1)


def test_probe_count_scales_with_cell_count(spark, monkeypatch):
    def spy_graph_links(points, min_cosine, options):
        probes.append(options.probes)
        return graph_links(points, min_cosine, options)

    probes = []
    monkeypatch.setattr(embedding_dedup, "graph_links", spy_graph_links)
    df = embeddings(spark, enumerate(random_unit_vectors(0, 2_000).tolist()))
    assert group_embeddings(df, options=SMALL_SHARDS).recall == 1
    assert probes == [5]


def test_hierarchical_cell_assignment_preserves_recall(spark):
    vectors = np.vstack(
        [
            random_unit_vectors(0, 400),
            rotate_to_cosine(random_unit_vectors(0, 400), 0.93, 1),
        ]
    )
    assert (
        measure_recall(
            spark, vectors, min_recall=0, options=replace(SMALL_SHARDS, fan_out=3)
        )[1]
        > 0.9
    )


def test_range_search_from_medoid_finds_near_duplicates_despite_dense_cluster():
    points = np.vstack(
        [
            random_unit_vectors(0, 1_500),
            rotate_to_cosine(random_unit_vectors(1, 1)[[0] * 500], 0.99, 2),
        ]
    )
    query_vectors = rotate_to_cosine(points[::10], 0.92, 3).astype(np.float32)
    points = points.astype(np.float32)
    graph = build_graph(points, degree=24, alpha=1.2)
    assert graph.shape == (2_000, 24) and (graph != np.arange(2_000)[:, None]).all()
    match_mask = range_search(
        points,
        graph,
        query_vectors,
        np.full((200, 1), find_medoid(points)),
        0.9,
        beam=16,
    )
    assert match_mask[np.arange(200), np.arange(0, 2_000, 10)].mean() >= 0.9
    assert (query_vectors @ points.T)[match_mask].min() > 0.899


def test_handles_edge_case_vectors_and_ids(spark, any_layout):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    records = [
        *enumerate(invalid_vectors * 2),
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [1e300, 1e299]),
        (None, [1e-300, 0.0]),
        (20, [0.0, 1.0]),
        (None, [-1.0, 0.0]),
        (22, [1.0, 0.0, 0.0]),
        (23, [2.0, 0.1, 0.0]),
        (24, [1.0]),
    ]
    assert sort_rows(group_embeddings(embeddings(spark, records)).rows) == sort_rows(
        [
            *((vec_id, 0, vec_id, True) for vec_id in (*range(12), 20, 24)),
            *[(20, 3, 20, True)] * 2,
            (21, 3, 20, False),
            (None, 3, 20, False),
            (None, 0, None, False),
            (22, 1, 22, True),
            (23, 1, 22, False),
        ]
    )


def test_handles_empty_input(spark):
    groups = group_embeddings(embeddings(spark, []))
    assert (groups.rows.collect(), groups.recall) == ([], 1)


def test_embedding_components_query_matches_brute_force(spark, data_dir):
    ids, vectors = zip(
        *run_corpus_sql(data_dir, "SELECT vec_id, embedding FROM embeddings")
    )
    adjacency = (
        normalize_rows(np.array(vectors)) @ normalize_rows(np.array(vectors)).T >= 0.9
    )
    component_ids = compute_component_ids(ids, lambda a, b: adjacency[a, b])
    expected = zip(ids, (adjacency.sum(axis=1) - 1).tolist(), component_ids)
    actual = queries.embedding_components(spark, data_dir)
    assert sort_rows(actual.select("vec_id", "n_links", "component_id")) == sort_rows(
        expected
    )
