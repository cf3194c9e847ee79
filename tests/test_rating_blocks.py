"""Tests for memory usage and data movement when building rating blocks and running update steps."""

import numpy as np
import pyarrow as pa

from tests.support import (
    LARGE_INPUT_CONF,
    get_physical_plan,
    make_reviews,
    table,
    measure_peak_memory,
)
from venuelens.models import rating_blocks
from venuelens.models.rating_blocks import (
    RatingBlocks,
    UpdateStep,
    _Block,
    _build_layout,
    _SidePartitioning,
)
from venuelens.operators import skew
from venuelens.operators.dictionaries import build_frequency_dictionary
from venuelens.session import settings

N_PAIRS, N_BLOCKS = 400_000, 4
OWN = _SidePartitioning(1_000, 0, 1)
OTHER = _SidePartitioning(N_PAIRS, 0, N_BLOCKS)


def pairs_with_distinct_partners() -> pa.Table:
    partners = np.random.default_rng(0).permutation(N_PAIRS)
    ones = np.ones(N_PAIRS, int)
    columns = {
        "own": partners % OWN.n_ids,
        "partner": partners,
        "n": ones,
        "total": 2.0 * ones,
    }
    return pa.Table.from_batches(pa.table(columns).to_batches(10_000))


def test_build_layout_peak_memory_is_under_twice_the_output_size():
    pairs = pairs_with_distinct_partners()
    layout = _build_layout(pairs, OWN, OTHER)
    incoming_ids = np.arange(N_PAIRS).reshape(-1, N_BLOCKS).T.ravel()
    assert np.array_equal(incoming_ids[layout.sources] % OWN.n_ids, layout.slots)
    _, peak_bytes = measure_peak_memory(lambda: _build_layout(pairs, OWN, OTHER))
    bytes_per_pair = 24
    assert peak_bytes < 2 * bytes_per_pair * N_PAIRS


def test_pairs_are_aggregated_before_replication_to_both_blocks(spark, monkeypatch):
    ratings_df = table(
        spark, "reviews", make_reviews([("u1", "b", 2.0), ("u1", "b", 3.0)])
    )
    monkeypatch.setattr(rating_blocks, "materialize", lambda df, _: df)
    blocks_df = RatingBlocks.of(
        ratings_df, "stars", build_frequency_dictionary(ratings_df)
    ).table
    plan = get_physical_plan(blocks_df)
    assert plan.index("Generate inline") < plan.index("HashAggregate")
    assert [np.frombuffer(block.totals).tolist() for block in blocks_df.collect()] == [
        [5.0],
        [5.0],
    ]


def test_update_reads_incoming_vectors_zero_copy_in_any_order():
    block = _Block(
        0, _build_layout(pairs_with_distinct_partners(), OWN, OTHER), OWN, OTHER
    )
    vectors = np.arange(10.0 * N_PAIRS).reshape(-1, 10)
    senders = [2, 0, 3, 1]
    payload = {
        "sender": senders,
        "vectors": [vectors[i::N_BLOCKS].tobytes() for i in senders],
    }
    unused_columns = dict.fromkeys(("gram", "heavy", "parts"), [b""] * N_BLOCKS)
    messages = pa.table(payload | unused_columns | {"width": [10] * N_BLOCKS})
    update = UpdateStep(lambda partners, *_: partners, lambda sums, _: sums)
    expected = vectors.reshape(-1, OWN.n_ids, 10).sum(axis=0)
    chunked_messages = pa.Table.from_batches(messages.to_batches(3))
    assert np.array_equal(block.updated(chunked_messages, update), expected)
    sums, peak_bytes = measure_peak_memory(lambda: block.updated(messages, update))
    assert np.array_equal(sums, expected) and peak_bytes < vectors.nbytes / 2


def test_update_does_not_copy_vectors_split_across_batches():
    block = _Block(
        0, _build_layout(pairs_with_distinct_partners(), OWN, OTHER), OWN, OTHER
    )
    vectors = np.arange(10.0 * N_PAIRS).reshape(-1, 10)
    senders = [3, 1, 0, 2]
    payload = {
        "sender": senders,
        "vectors": [vectors[i::N_BLOCKS].tobytes() for i in senders],
    }
    unused_columns = dict.fromkeys(("gram", "heavy", "parts"), [b""] * N_BLOCKS)
    batches = pa.table(
        payload | unused_columns | {"width": [10] * N_BLOCKS}
    ).to_batches(3)
    baseline_bytes = pa.total_allocated_bytes()
    arrow_bytes = []

    def record_arrow_allocation(partners, *_):
        arrow_bytes.append(pa.total_allocated_bytes() - baseline_bytes)
        return partners

    update = UpdateStep(record_arrow_allocation, lambda sums, _: sums)
    sums, numpy_bytes = measure_peak_memory(
        lambda: block.updated(pa.Table.from_batches(batches), update)
    )
    assert np.array_equal(sums, vectors.reshape(-1, OWN.n_ids, 10).sum(axis=0))
    assert max(arrow_bytes) + numpy_bytes < vectors.nbytes / 2


def test_unpack_arrays_is_zero_copy():
    values = np.arange(6, dtype=np.int32)
    packed = rating_blocks._pack_rows(values[:, None], [1, 2, 0, 3])
    arrays = rating_blocks._unpack_arrays(
        pa.chunked_array([packed[:1], packed[1:]]), np.int32
    )
    assert [array.tolist() for array in arrays] == [[0], [1, 2], [], [3, 4, 5]]
    assert all(np.shares_memory(array, values) for array in arrays if len(array))


def test_hot_keys_are_detected_from_dictionary_counts(spark, monkeypatch):
    original_materialize = skew.materialize_for_join
    calls = []

    def spy_materialize(hot_keys_df, label):
        calls.append((bool(hot_keys_df.inputFiles()), hot_keys_df.count()))
        return original_materialize(hot_keys_df, label)

    monkeypatch.setattr(skew, "materialize_for_join", spy_materialize)
    ratings_df = table(
        spark, "reviews", make_reviews((f"u{n}", "busy", 4.0) for n in range(50))
    )
    with settings(spark, LARGE_INPUT_CONF):
        blocks = RatingBlocks.of(
            ratings_df, "stars", build_frequency_dictionary(ratings_df)
        )
    assert calls == [(True, 0), (True, 1)]
    assert (
        sum(np.frombuffer(block.counts).sum() for block in blocks.table.collect()) == 50
    )
