"""Tests for the interpolated n-gram language model, using an in-memory model as the reference."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit, pmod

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    ascii_lower,
    run_corpus_sql,
    documents,
    generate_text,
    split_on_whitespace,
    sort_rows,
)
from venuelens.llm import queries
from venuelens.llm.language_model import score_documents

START, END = " start", " end"


def ngrams(text: str | None, order: int) -> list[tuple]:
    tokens = [*[START] * (order - 1), *split_on_whitespace(ascii_lower(text)), END]
    return list(zip(*(tokens[offset:] for offset in range(order))))


class NgramCounts:
    def __init__(self, texts: list[str | None], order: int):
        all_grams = [gram for text in texts for gram in ngrams(text, order)]
        self.grams = Counter(
            gram[start:] for gram in all_grams for start in range(order)
        )
        self.contexts = Counter(
            gram[start:-1] for gram in all_grams for start in range(order)
        )
        self.n_tokens = len(all_grams)
        self.n_types = len({gram[-1] for gram in all_grams})

    def estimates(self, gram: tuple) -> tuple[tuple, np.ndarray]:
        """Return the context-count bucket and the estimates: uniform first, then one per order."""
        suffixes = [gram[start:] for start in reversed(range(len(gram)))]
        bucket = tuple(
            (self.contexts[suffix[:-1]].bit_length() + 1) // 2
            for suffix in suffixes[1:]
        )
        ratios = [
            self.grams[suffix] / max(self.contexts[suffix[:-1]], 1)
            for suffix in suffixes
        ]
        return bucket, np.array([1 / (self.n_types + 1), *ratios])


def expected_scores(
    texts: list, retained: list, tuning: list, order: int
) -> list[tuple]:
    retained_counts = NgramCounts(retained, order)
    full_counts = NgramCounts(retained + tuning, order)
    events = defaultdict(list)
    weights = defaultdict(lambda: np.ones(order + 1))
    for gram in (gram for text in tuning for gram in ngrams(text, order)):
        bucket, (_, *ratios) = retained_counts.estimates(gram)
        quantized_ratios = (p and 2 ** (round(2 * math.log2(p)) / 2) for p in ratios)
        events[bucket].append([1 / (full_counts.n_types + 1), *quantized_ratios])
    for bucket, estimates in events.items():
        estimates = np.array(estimates)
        for _ in range(200):
            joint = weights[bucket] * estimates
            weights[bucket] = 1 + (joint / joint.sum(axis=1, keepdims=True)).sum(axis=0)

    def compute_probability(gram: tuple) -> float:
        bucket, estimates = full_counts.estimates(gram)
        active_weights = weights[bucket] * np.sign([1, 1, *bucket])
        return active_weights @ estimates / active_weights.sum()

    def score_text(text: str | None) -> tuple:
        counts = np.array([full_counts.grams[gram] for gram in ngrams(text, 1)])
        base_score = np.log10(
            (counts + 0.1) / (full_counts.n_tokens + 0.1 * (full_counts.n_types + 1))
        ).sum()
        model_score = sum(
            math.log10(compute_probability(gram)) for gram in ngrams(text, order)
        )
        return (
            len(counts),
            int(np.count_nonzero(counts)),
            full_counts.n_tokens,
            float(base_score),
            model_score,
        )

    return [score_text(text) for text in texts]


def assert_scores_match(spark, order: int) -> None:
    records = [
        (n, f"{generate_text(n, 40, 60)} The Same Last Words") for n in range(60)
    ] + EDGE_CASE_DOCUMENTS
    folds = [None if doc_id is None else doc_id % 5 for doc_id, _ in records]
    texts = [text for _, text in records]
    retained = [text for text, fold in zip(texts, folds) if fold in (2, 3, 4)]
    tuning = [text for text, fold in zip(texts, folds) if fold == 0]
    reference_scores = expected_scores(texts, retained, tuning, order)
    expected = [
        (doc_id, fold not in (None, 1), *scores)
        for (doc_id, _), fold, scores in zip(records, folds, reference_scores)
    ]
    fold = pmod("doc_id", lit(5))
    actual = score_documents(documents(spark, records), fold != 1, fold == 0, order)
    for actual_row, expected_row in zip(
        sort_rows(actual), sort_rows(expected), strict=True
    ):
        assert actual_row[:5] == expected_row[:5]
        assert actual_row[5] == pytest.approx(expected_row[5], rel=1e-12)
        assert actual_row[6] == pytest.approx(expected_row[6], rel=1e-4)


def test_trigram_scores_match_reference(spark, any_layout):
    assert_scores_match(spark, 3)


@pytest.mark.parametrize("order", [1, 5])
def test_other_ngram_orders_match_reference(spark, order):
    assert_scores_match(spark, order)


def test_text_probabilities_sum_to_one(spark):
    training = [
        (-n, text) for n, text in enumerate(["", "", "", "", "", "a", "a a"] * 30, 1)
    ]
    texts = frontier = [""]
    for _ in range(9):
        frontier = [f"{text} {word}" for text in frontier for word in ("a", "unknown")]
        texts = texts + frontier
    docs = documents(spark, [*training, *enumerate(texts)])
    scored_df = score_documents(docs, expr("doc_id < 0"), expr("doc_id % 4 = 0"))
    total = sum(10**row.score for row in scored_df.filter("NOT is_training").collect())
    assert 0.999 < total <= 1


def test_handles_empty_training_set_and_empty_input(spark):
    untrained_df = score_documents(
        documents(spark, [(1, "two words")]), lit(False), lit(False)
    )
    assert sort_rows(untrained_df) == [(1, False, 3, 0, 0, 0.0, 0.0)]
    assert score_documents(documents(spark, []), lit(True), lit(False)).collect() == []


def test_language_model_query_beats_unigram_baseline_on_held_out_texts(spark, data_dir):
    texts = dict(run_corpus_sql(data_dir, "SELECT doc_id, text FROM documents"))
    is_training = {doc_id: zlib.crc32(b"%d" % doc_id) % 10 != 0 for doc_id in texts}
    training = [text for doc_id, text in texts.items() if is_training[doc_id]]
    expected = dict(zip(texts, expected_scores([*texts.values()], training, [], 1)))
    scored_rows = queries.language_model_scores(spark, data_dir).collect()
    assert len(scored_rows) == len(texts)
    for row in scored_rows:
        assert row.held_out != is_training[row.doc_id]
        assert row[2:6] == pytest.approx(expected[row.doc_id][:4], rel=1e-12)
    held_out = [row for row in scored_rows if row.held_out]
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)
