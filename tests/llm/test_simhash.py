"""Tests for SimHash clustering, checked against an all-pairs fingerprint comparison."""

import random
from itertools import pairwise, product

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_DOCUMENTS,
    DISTRIBUTED_CONF,
    ascii_lower,
    run_corpus_sql,
    documents,
    generate_text,
    compute_component_ids,
    split_on_whitespace,
    sort_rows,
)
from venuelens.limits import ROWS_PER_TASK
from venuelens.llm import queries
from venuelens.llm.components import LINK_SCHEMA, add_component_ids
from venuelens.llm.pigeonhole import allocate_thresholds, find_hamming_links
from venuelens.llm.simhash import drop_near_duplicates, cluster_by_simhash
from venuelens.session import settings
from venuelens.sources.tables import create_small_df

NEAR_DUPLICATES = [
    *((n, f"{generate_text(0, 300)} {generate_text(n, n)}") for n in range(1, 30)),
    *((n, generate_text(1, 50).upper()) for n in range(100, 400)),
    *EDGE_CASE_DOCUMENTS,
]


def reference_simhash(text: str | None) -> int:
    words = split_on_whitespace(ascii_lower(text))
    starts = range(max(len(words) - 3, 1)) if words else []
    hashes = [
        xxh64_intdigest(" ".join(words[start : start + 4]).encode(), 42)
        for start in starts
    ]
    hashes = np.array(hashes, np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def expected_groups(records: list[tuple]) -> list[tuple]:
    doc_ids = [doc_id for doc_id, _ in records]
    fingerprints = [reference_simhash(text) for _, text in records]
    component_ids = compute_component_ids(
        doc_ids, lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    )
    return list(
        zip(doc_ids, (f"{value:016x}" for value in fingerprints), component_ids)
    )


def test_clusters_near_duplicates_and_edge_cases(spark, any_layout):
    clustered = cluster_by_simhash(documents(spark, NEAR_DUPLICATES)).collect()
    actual = [
        (row.doc_id, f"{row.fingerprint % 2**64:016x}", row.component_id)
        for row in clustered
    ]
    assert sort_rows(actual) == sort_rows(expected_groups(NEAR_DUPLICATES))
    assert (
        len(
            {
                fingerprint
                for _, fingerprint, component_id in actual
                if component_id == 1
            }
        )
        > 3
    )


@pytest.mark.parametrize(
    ("distance", "n_partitions"), [(4, 5), (4, 3), (3, 2), (0, None)]
)
def test_hamming_link_components_match_brute_force(spark, distance, n_partitions):
    rng, fingerprints = random.Random(distance), set()
    for _ in range(40):
        value = rng.getrandbits(64) & rng.choice([2**64 - 1, 2**24 - 1])
        for _ in range(8):
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(3, 5)))
            fingerprints.add(value)
    fingerprints = [*fingerprints, *(rng.getrandbits(14) << 50 for _ in range(500))]
    nodes = np.unique(np.array(fingerprints, np.uint64)).view(np.int64).tolist()
    with settings(spark, {ROWS_PER_TASK.setting: 200}):
        nodes_df = create_small_df(spark, zip(nodes), "node long")
        links = set(
            sort_rows(find_hamming_links(nodes_df, len(nodes), distance, n_partitions))
        )

    def are_within_distance(a: int, b: int) -> bool:
        return ((nodes[a] ^ nodes[b]) % 2**64).bit_count() <= distance

    def are_linked(a: int, b: int) -> bool:
        return (nodes[a], nodes[b]) in links or (nodes[b], nodes[a]) in links

    assert compute_component_ids(nodes, are_linked) == compute_component_ids(
        nodes, are_within_distance
    )


def test_allocate_thresholds_picks_lowest_cost_feasible_allocation():
    marginal_costs = np.random.default_rng(0).exponential(size=(3, 40, 5)) ** 3
    costs = np.pad(marginal_costs.cumsum(axis=2), ((0, 0), (0, 0), (1, 0)))
    feasible = [
        allocation
        for allocation in product(range(-1, 5), repeat=3)
        if sum(allocation) == 2
    ]
    for node_costs, thresholds in zip(
        costs.swapaxes(0, 1), allocate_thresholds(list(costs), 4).T
    ):
        assert tuple(thresholds) == min(
            feasible,
            key=lambda allocation: node_costs[range(3), np.add(allocation, 1)].sum(),
        )


def test_connected_components_handle_long_chains_and_hubs_across_tasks(spark):
    links = [*pairwise(range(600)), *((1_000, leaf) for leaf in range(700, 1_000))]
    random.Random(0).shuffle(links)
    nodes_df = create_small_df(
        spark, ((n, -n) for n in range(1_001)), "node long, first_id long"
    )
    with settings(spark, DISTRIBUTED_CONF):
        components_df = add_component_ids(
            nodes_df, create_small_df(spark, links, LINK_SCHEMA)
        )
        actual = dict(components_df.select("node", "component_id").collect())
    assert actual == {
        n: -599 if n < 600 else -n if n < 700 else -1_000 for n in range(1_001)
    }


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    deduped_df = drop_near_duplicates(
        documents(spark, [*NEAR_DUPLICATES, (None, "no id"), (None, "No id")])
    )
    representatives = {
        (doc_id, fingerprint)
        for doc_id, fingerprint, component_id in expected_groups(NEAR_DUPLICATES)
        if doc_id == component_id
    }
    representatives.add((None, f"{reference_simhash('no id'):016x}"))
    actual = [
        (row[0], f"{reference_simhash(row.text):016x}", *row[2:])
        for row in deduped_df.collect()
    ]
    assert sort_rows(actual) == sort_rows(
        (*row, *CONFLICTING_COLUMNS) for row in representatives
    )


def test_clustering_handles_empty_input(spark):
    assert cluster_by_simhash(documents(spark, [])).collect() == []


def test_simhash_components_query_matches_brute_force(spark, data_dir):
    expected = expected_groups(
        run_corpus_sql(data_dir, "SELECT doc_id, text FROM documents")
    )
    assert sort_rows(queries.simhash_components(spark, data_dir)) == sort_rows(expected)
