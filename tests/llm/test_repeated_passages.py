"""Tests for repeated passage removal, checked against a brute-force index of all windows."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    run_corpus_sql,
    documents,
    generate_text,
    split_on_whitespace,
    sort_rows,
)
from venuelens.llm import queries
from venuelens.llm.recompression import compute_window_anchors, hash_windows
from venuelens.llm.repeated_passages import remove_repeated_passages

WORD_HASHES = np.random.default_rng(0).integers(0, 2**64, 50_000, np.uint64)
PASSAGE = [f"w{n}" for n in range(120)]
RECORDS = [
    *EDGE_CASE_DOCUMENTS,
    (5, " ".join(PASSAGE)),
    (1, f"{generate_text(1, 30)} {'\n'.join(PASSAGE[10:60])} {generate_text(2, 30)}"),
    (2, " ".join(PASSAGE[60:109])),
    (3, " ".join(PASSAGE[60:110]).upper()),
    (6, " ".join(PASSAGE[:50] + PASSAGE[70:] + ["own"] + PASSAGE[5:58])),
    (7, f"{generate_text(7, 60)} " * 2),
    (8, "la " * 70),
    (9, "do " + "la " * 200 + "re"),
    (10, "tick tock " * 40),
    (11, "tock tick " * 25),
    *(
        (
            n,
            f"{generate_text(n, n % 9)} {generate_text(0, 55)} {generate_text(-n - 1, 3)}",
        )
        for n in range(100, 160)
    ),
]

repetitive_sequences = st.lists(
    st.tuples(st.lists(st.integers(0, 3), max_size=4), st.integers(1, 9))
).map(lambda parts: [word for pattern, repeats in parts for word in pattern * repeats])


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    repetitive_sequences,
    repetitive_sequences,
    repetitive_sequences,
    st.sampled_from([1, 2, 7, 16, 50]),
)
def test_equal_windows_have_equal_anchors_and_hashes(
    shared, first_gap, second_gap, width
):
    words = shared + first_gap + shared + second_gap + shared
    anchors = compute_window_anchors(WORD_HASHES[words], width)
    hashes = hash_windows(WORD_HASHES[words], width)
    windows = [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]
    assert (
        len(set(zip(windows, anchors, hashes))) == len(set(windows)) == len(set(hashes))
    )


def test_anchors_are_sparse_and_context_independent():
    anchors = compute_window_anchors(WORD_HASHES, 50)[:-49]
    assert len(set(anchors)) < len(WORD_HASHES) / 8
    concatenated_windows = np.concatenate(
        [WORD_HASHES[start : start + 50] for start in range(0, 49_000, 7)]
    )
    assert np.array_equal(
        compute_window_anchors(concatenated_windows, 50)[::50], anchors[:49_000:7]
    )


def assert_removals_match(spark, width: int) -> None:
    tokenized = [(doc_id, split_on_whitespace(text)) for doc_id, text in RECORDS]
    first_ids = {}
    for doc_id, words in sorted(
        record for record in tokenized if record[0] is not None
    ):
        for start in range(len(words) - width + 1):
            first_ids.setdefault(tuple(words[start : start + width]), doc_id)
    expected = []
    for doc_id, words in tokenized:
        starts = range(0 if doc_id is None else len(words) - width + 1)
        repeated_starts = [
            start
            for start in starts
            if first_ids[tuple(words[start : start + width])] < doc_id
        ]
        removed_positions = {
            start + offset for start in repeated_starts for offset in range(width)
        }
        remaining_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        expected.append((doc_id, len(words), sorted(removed_positions), remaining_text))
    actual = [
        (doc_id, n_words, [pos for span in spans for pos in range(*span)], text)
        for doc_id, n_words, spans, text in remove_repeated_passages(
            documents(spark, RECORDS), width
        ).collect()
    ]
    assert sort_rows(actual) == sort_rows(expected)


def test_removes_repeated_fifty_word_passages(spark, any_layout):
    assert_removals_match(spark, 50)


def test_removes_repeated_three_word_passages(spark):
    assert_removals_match(spark, 3)


@pytest.mark.parametrize(
    "records", [[], [(1, None)], [(1, "too short"), (2, "too short")]]
)
def test_removes_nothing_when_input_has_no_full_window(spark, records):
    expected = [
        (doc_id, len(split_on_whitespace(text)), [], text or "")
        for doc_id, text in records
    ]
    assert sort_rows(remove_repeated_passages(documents(spark, records))) == expected


def test_repeated_passage_removal_query_matches_sql(spark, data_dir):
    actual = sort_rows(queries.repeated_passage_removal(spark, data_dir))
    assert actual == run_corpus_sql(data_dir, queries.REPEATED_PASSAGE_REMOVAL_SQL)
    assert any(0 < n_removed < n_words for _, n_words, n_removed, _ in actual)
