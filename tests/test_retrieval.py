"""Tests for top-k dot-product search, checked against a brute-force reference."""

import weakref
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from tests import brute_force
from tests.support import (
    assert_close,
    get_physical_plan,
    collect_ranked_lists,
    rows,
    fetch_sql_rows,
    write_tables,
)
from venuelens.functions.vectors import to_vectors
from venuelens.limits import ROWS_PER_TASK
from venuelens.models.factors import FactorModel
from venuelens.operators.ranking import pack_lists, explode_lists
from venuelens.plans import stored_factors
from venuelens.retrieval import best, renewal
from venuelens.retrieval.best import best_targets, top_targets_per_group
from venuelens.retrieval.blocks import top_k_in_block
from venuelens.retrieval.shelves import Shelf
from venuelens.session import settings
from venuelens.sources.tables import create_small_df


def random_integer_vectors(seed: int, count: int, dim: int = 3) -> np.ndarray:
    """Generate integer-valued vectors with widely varying norms, exact ties and zero vectors."""
    rng = np.random.default_rng(seed)
    return rng.integers(-2, 3, (count, dim)) * 2.0 ** rng.integers(0, 6, (count, 1))


def clustered_vectors(seed: int, count: int) -> np.ndarray:
    centers = np.random.default_rng(0).normal(size=(12, 8))
    rng = np.random.default_rng(seed)
    return centers[rng.integers(0, 12, count)] + rng.normal(scale=0.15, size=(count, 8))


def frame(spark, vectors: np.ndarray):
    return create_small_df(
        spark, enumerate(vectors.tolist()), "id long, features array<double>"
    )


def pack_vectors(
    id_column: str, vectors: np.ndarray, depth: int = 10
) -> pa.StructArray:
    columns = [
        np.arange(len(vectors)),
        to_vectors(vectors),
        np.full(len(vectors), depth),
    ]
    return pa.StructArray.from_arrays(columns, [id_column, "features", "depth"])


def collect_scores(subjects: pa.StructArray, targets: pa.StructArray) -> list[tuple]:
    batches = top_k_in_block(
        subjects, np.full(len(subjects), -np.inf), targets, rounded=False
    )
    return [tuple(row.values()) for batch in batches for row in batch.to_pylist()]


def index_by_id(vectors: np.ndarray) -> dict:
    return dict(enumerate(vectors))


@hypothesis_settings(max_examples=25, deadline=None, database=None, derandomize=True)
@given(
    st.integers(0, 999), st.integers(1, 700), st.integers(1, 4_000), st.integers(1, 12)
)
def test_block_top_k_matches_brute_force(seed, n_subjects, n_targets, k):
    subjects = random_integer_vectors(seed, n_subjects)
    targets = random_integer_vectors(seed + 1, n_targets)
    actual = collect_scores(
        pack_vectors("subject_id", subjects, k), pack_vectors("target_id", targets)
    )
    expected = brute_force.best_targets(index_by_id(subjects), index_by_id(targets), k)
    assert actual == [
        (subject, target, score) for subject, _, target, score in expected
    ]


def test_top_k_is_exact_with_ties_and_exclusions(spark, any_size):
    subjects = random_integer_vectors(1, 20)
    targets = random_integer_vectors(2, 60)
    subjects[3] = targets[5] = 0
    excluded = {
        (s, t) for s in range(20) for t in range(60) if (s + t) % 3 == 0 or s == 7
    }
    excluded |= {(8, target) for target in range(58)}
    actual = best_targets(
        frame(spark, subjects),
        frame(spark, targets),
        k=4,
        excluded=create_small_df(
            spark, [*excluded, *excluded], "subject long, target long"
        ),
    )
    assert rows(actual) == brute_force.best_targets(
        index_by_id(subjects), index_by_id(targets), 4, excluded
    )
    assert "CartesianProduct" not in get_physical_plan(
        actual
    ) and "NestedLoop" not in get_physical_plan(actual)


def test_rounded_score_ties_are_broken_by_id(spark, any_size):
    targets = np.array([[0.5], [1.0], [1.0000004], [1.0000002], [1.0000006]])
    ranked_df = best_targets(
        frame(spark, np.array([[1.0]])), frame(spark, targets), k=3, rounded=True
    )
    assert rows(ranked_df) == [
        (0, 1, 4, 1.0000006),
        (0, 2, 1, 1.0),
        (0, 3, 2, 1.0000004),
    ]


@pytest.fixture
def work(monkeypatch) -> list[tuple]:
    """Record the number of joined blocks and scored pairs for each search."""
    original_visits, metrics = best.visits, []

    def visits_spy(subject_batches, cells, *args):
        routed_df = original_visits(subject_batches, cells, *args)
        joined_df = routed_df.join(cells.blocks, ["group", "cell"])
        metrics.append(
            joined_df.selectExpr("count(*)", "sum(size(subjects) * size)").first()
        )
        return routed_df

    monkeypatch.setattr(best, "visits", visits_spy)
    return metrics


def test_search_batches_subjects_and_prunes_most_pairs(spark, work):
    subjects = clustered_vectors(1, 200)
    targets = clustered_vectors(2, 20_000)
    actual = rows(best_targets(frame(spark, subjects), frame(spark, targets), k=10))
    assert_close(
        actual,
        brute_force.best_targets(index_by_id(subjects), index_by_id(targets), 10),
    )
    n_joined, n_scored = work[-1]
    assert n_joined < len(subjects) / 2 and n_scored < 0.2 * len(subjects) * len(
        targets
    )


@pytest.mark.parametrize("n_shelves", [1, 4])
def test_subject_is_sent_once_per_shard_and_returns_at_most_k_rows(
    spark, monkeypatch, n_shelves
):
    original_scored = best._scored
    transfer_counts = []

    def scored_spy(joined_df, *args):
        scored_df = original_scored(joined_df, *args)
        transfer_counts.extend(
            [
                joined_df.selectExpr("sum(array_size(travelers))").first()[0],
                scored_df.count(),
            ]
        )
        return scored_df

    monkeypatch.setattr(best, "_scored", scored_spy)
    rng = np.random.default_rng(0)
    subjects = rng.normal(size=(100, 32))
    targets = rng.normal(size=(4_000, 32))
    with settings(spark, {ROWS_PER_TASK.setting: len(targets) // n_shelves}):
        actual = rows(best_targets(frame(spark, subjects), frame(spark, targets), k=5))
    assert_close(
        actual, brute_force.best_targets(index_by_id(subjects), index_by_id(targets), 5)
    )
    n_sent, n_returned = transfer_counts
    assert n_sent <= n_shelves * len(subjects) and n_returned <= 5 * n_sent


def test_grouped_search_prunes_large_groups(spark, work):
    subjects, targets = (
        frame(spark, vectors).selectExpr("IF(id < 20, 'rare', 'common')", "*")
        for vectors in (clustered_vectors(1, 200), clustered_vectors(2, 20_000))
    )
    assert top_targets_per_group(subjects, targets, k=7).count() == 7 * 200
    assert work[-1][1] < 0.2 * 180 * 20_000


@pytest.mark.parametrize(
    ("draw", "share"),
    [
        (clustered_vectors, 0.1),
        (lambda seed, count: np.random.default_rng(seed).normal(size=(count, 32)), 0.5),
    ],
)
def test_approximate_search_scores_only_a_fraction_of_pairs(spark, work, draw, share):
    best_targets(
        frame(spark, draw(2, 500)), frame(spark, draw(1, 40_000)), 10, recall=0.9
    )
    assert work[-1][1] < share * 500 * 40_000


def test_approximate_search_is_independent_of_partitioning(spark):
    subjects, targets = np.random.default_rng(0).normal(size=(2, 600, 16))
    subjects = frame(spark, subjects)
    targets = frame(spark, targets)
    expected = rows(best_targets(subjects, targets, 10, recall=0.8))
    repartitioned = subjects.repartition(5), targets.repartition(4)
    with settings(
        spark, {ROWS_PER_TASK.setting: 250, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        assert rows(best_targets(*repartitioned, 10, recall=0.8)) == expected


def test_top_k_is_independent_of_subject_batching():
    rng = np.random.default_rng(0)
    subjects = pack_vectors("subject_id", rng.normal(size=(100, 25)))
    targets = pack_vectors("target_id", np.tile(rng.normal(size=(301, 25)), (7, 1)))
    batched = collect_scores(subjects, targets)
    assert batched == [
        row for i in range(100) for row in collect_scores(subjects.slice(i, 1), targets)
    ]
    tied_top_ids = np.array([target for _, target, _ in batched]).reshape(-1, 10)[:, :7]
    assert (np.diff(tied_top_ids) == 301).all()


def test_groups_are_ranked_independently(spark, any_size):
    subjects = index_by_id(random_integer_vectors(3, 12))
    targets = index_by_id(random_integer_vectors(4, 30))
    subject_groups = {"big": range(12), "small": range(3), "no targets": range(2)}
    target_groups = {"big": range(30), "small": range(28, 30), "no subjects": range(5)}

    def create_grouped_df(groups, vectors):
        records = [
            (group, i, list(vectors[i])) for group, ids in groups.items() for i in ids
        ]
        return create_small_df(
            spark, records, "group string, id long, features array<double>"
        )

    expected = [
        (group, *row)
        for group in ("big", "small")
        for row in brute_force.best_targets(
            {i: subjects[i] for i in subject_groups[group]},
            {i: targets[i] for i in target_groups[group]},
            3,
        )
    ]
    actual = top_targets_per_group(
        create_grouped_df(subject_groups, subjects),
        create_grouped_df(target_groups, targets),
        k=3,
    )
    assert rows(actual) == expected


def assert_recall(actual: list[tuple], exact: list[tuple], min_recall: float) -> None:
    actual, exact = collect_ranked_lists(actual), collect_ranked_lists(exact)
    assert {key: len(entries) for key, entries in actual.items()} == {
        key: len(entries) for key, entries in exact.items()
    }
    hits = [
        score >= exact[key][-1][1] - 1e-9 for key in actual for _, score in actual[key]
    ]
    assert np.mean(hits) >= min_recall


@pytest.mark.parametrize("n_targets", [7, 11, 2_000, 4_000])
def test_approximate_search_returns_full_lists_with_high_recall(spark, n_targets):
    subjects = clustered_vectors(1, 600)
    targets = clustered_vectors(2, n_targets)
    with settings(spark, {ROWS_PER_TASK.setting: 100}):
        actual = rows(
            best_targets(frame(spark, subjects), frame(spark, targets), 10, recall=0.9)
        )
    assert all(
        score == pytest.approx(subjects[s] @ targets[t]) for s, _, t, score in actual
    )
    assert_recall(
        actual,
        brute_force.best_targets(index_by_id(subjects), index_by_id(targets), 10),
        0.85,
    )


def test_approximate_search_returns_full_lists_when_top_targets_are_excluded(
    spark, any_size
):
    subjects = clustered_vectors(1, 4)
    targets = clustered_vectors(2, 40)
    ranking = brute_force.best_targets(index_by_id(subjects), index_by_id(targets), 37)
    excluded = [(subject, target) for subject, _, target, _ in ranking if subject == 0]
    excluded_df = create_small_df(spark, excluded, "subject long, target long")
    ranked_df = best_targets(
        frame(spark, subjects), frame(spark, targets), 3, excluded_df, recall=0.3
    )
    actual = rows(ranked_df)
    assert not {(subject, target) for subject, _, target, _ in actual} & set(excluded)
    exact = brute_force.best_targets(
        index_by_id(subjects), index_by_id(targets), 3, excluded
    )
    assert_recall(actual, exact, 0.3)


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_approximate_named_query_meets_min_recall(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    actual = rows(stored_factors.stored_factor_top_businesses_approx(spark, data_dir))
    assert_recall(
        actual,
        fetch_sql_rows(data_dir, stored_factors.STORED_FACTOR_TOP_BUSINESSES_SQL),
        0.85,
    )


@pytest.mark.parametrize("k", [5, 70])
def test_incremental_refresh_matches_full_search_with_fewer_pairs(
    spark, monkeypatch, k
):
    def create_factors_df(vectors: dict):
        return create_small_df(
            spark, vectors.items(), "id long, features array<double>"
        )

    def search_spy(subjects, targets, depth):
        pair_counts.append(subjects.count() * targets.count())
        return best_targets(subjects, targets, depth)

    users = dict(enumerate(random_integer_vectors(1, 200).tolist()))
    businesses = dict(enumerate(random_integer_vectors(2, 60).tolist()))
    previous_rows = brute_force.best_targets(users, businesses, k)
    previous_df = create_small_df(
        spark, previous_rows, "user long, rank int, shop long, score double"
    )
    del users[0], businesses[3]
    users |= {1: [4.0, -1.0, 0.0], 500: [1.0, 1.0, 1.0]}
    businesses |= {
        7: [-x for x in businesses[7]],
        20: [x / 2 for x in businesses[20]],
        99: [16.0, 0.0, -16.0],
    }
    changed_id_dfs = (
        create_small_df(spark, zip(ids), "id long")
        for ids in ([0, 1, 500], [3, 7, 20, 99])
    )

    pair_counts = []
    monkeypatch.setattr(renewal, "best_targets", search_spy)
    refreshed_df = renewal.refresh_top_k_lists(
        previous_df,
        create_factors_df(users),
        create_factors_df(businesses),
        *changed_id_dfs,
        k,
    )
    assert_close(rows(refreshed_df), brute_force.best_targets(users, businesses, k))
    assert sum(pair_counts) < len(users) * len(businesses) / 2


def count_shuffles_after_scoring(df) -> int:
    return (
        get_physical_plan(df)
        .split("MapInArrow score")[0]
        .count("Exchange hashpartitioning")
    )


def test_search_with_exclusions_shuffles_once_after_scoring(spark):
    subjects = random_integer_vectors(1, 20)
    targets = random_integer_vectors(2, 30)
    excluded = [(s, t) for s in range(20) for t in range(30) if (s + t) % 3 == 0]
    excluded_df = create_small_df(
        spark, [*excluded * 2, (1, None), (None, 1)], "subject long, target long"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        actual = best_targets(
            frame(spark, subjects), frame(spark, targets), 4, excluded_df
        )
        assert count_shuffles_after_scoring(actual) == 1
    assert rows(actual) == brute_force.best_targets(
        index_by_id(subjects), index_by_id(targets), 4, excluded
    )


def test_pack_lists_adds_no_shuffle_after_ranking(spark):
    subjects = random_integer_vectors(1, 20)
    targets = random_integer_vectors(2, 30)
    with settings(spark, {ROWS_PER_TASK.setting: 10}):
        ranked_df = best_targets(frame(spark, subjects), frame(spark, targets), k=4)
    packed_df = pack_lists(ranked_df, "subject_id", "target_id")
    assert count_shuffles_after_scoring(packed_df) == 1
    assert rows(explode_lists(packed_df)) == brute_force.best_targets(
        index_by_id(subjects), index_by_id(targets), 4
    )


def test_similar_businesses_omits_self_matches_without_exclusion_table(spark):
    unit_vectors = np.array([[1.0, 0.0]] * 5 + [[0.0, 1.0], [0.0, 0.0], [-1.0, 0.0]])
    factors_df = frame(spark, 2 * unit_vectors).selectExpr(
        "'business' kind", "id entity_id", "features"
    )
    with settings(spark, {ROWS_PER_TASK.setting: 4}):
        similar_df = FactorModel(factors_df, 2).similar_businesses(3)
    assert (
        "LocalTableScan" not in get_physical_plan(similar_df)
        and count_shuffles_after_scoring(similar_df) == 1
    )
    self_pairs = {(key, key) for key in index_by_id(unit_vectors)}
    assert rows(similar_df) == brute_force.best_targets(
        index_by_id(unit_vectors), index_by_id(unit_vectors), 3, self_pairs
    )


def test_float_vectors_are_transferred_as_floats_and_scored_as_doubles(
    spark, tmp_path, monkeypatch
):
    original_scored, dtypes = best._scored, {}

    def scored_spy(joined_df, *args):
        dtypes.update(joined_df.dtypes)
        return original_scored(joined_df, *args)

    monkeypatch.setattr(best, "_scored", scored_spy)
    vectors = np.random.default_rng(0).normal(size=(60, 64)).astype(np.float32).tolist()
    records = [
        {"vec_id": key, "embedding": vector} for key, vector in enumerate(vectors)
    ]
    data_dir = write_tables(tmp_path, embeddings=records)
    actual = rows(stored_factors.stored_factor_top_businesses(spark, data_dir))
    assert all("array<float>" in dtypes[column] for column in ("travelers", "targets"))
    users, businesses = (
        dict(list(enumerate(np.array(vectors)))[offset::2]) for offset in (0, 1)
    )
    assert_close(actual, brute_force.best_targets(users, businesses, 10), 1e-12)


def test_search_with_few_subjects_loads_only_probed_cells(spark, monkeypatch):
    original_scored = best._scored
    loaded_target_counts = []

    def scored_spy(joined_df, *args):
        loaded_target_counts.append(
            joined_df.selectExpr("sum(array_size(targets))").first()[0]
        )
        return original_scored(joined_df, *args)

    monkeypatch.setattr(best, "_scored", scored_spy)
    subjects = clustered_vectors(1, 3)
    targets = clustered_vectors(2, 10_000)
    actual = rows(best_targets(frame(spark, subjects), frame(spark, targets), k=7))
    assert_close(
        actual, brute_force.best_targets(index_by_id(subjects), index_by_id(targets), 7)
    )
    assert loaded_target_counts[0] < len(targets) / 2


def test_task_releases_each_shard_before_loading_the_next(spark, monkeypatch):
    original_scored = best._scored
    live_shards = weakref.WeakSet()
    live_counts = []

    def create_tracked_shard(*args):
        live_shards.add(shard := Shelf(*args))
        live_counts.append(len(live_shards))
        return shard

    def score_on_driver(joined_df, *args):
        def map_in_arrow(func, _):
            batches = func(joined_df.toArrow().to_batches(5))
            return spark.createDataFrame(pa.Table.from_batches(batches))

        return original_scored(SimpleNamespace(mapInArrow=map_in_arrow), *args)

    monkeypatch.setattr(best, "Shelf", create_tracked_shard)
    monkeypatch.setattr(best, "_scored", score_on_driver)
    subjects = random_integer_vectors(1, 30)
    targets = random_integer_vectors(2, 400)
    with settings(spark, {ROWS_PER_TASK.setting: 100}):
        actual = rows(best_targets(frame(spark, subjects), frame(spark, targets), k=5))
    assert actual == brute_force.best_targets(
        index_by_id(subjects), index_by_id(targets), 5
    )
    assert live_counts == [1] * 4
