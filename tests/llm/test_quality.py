"""Tests for the quality classifier: boosted trees, training data and held-out accuracy."""

import zlib

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    run_corpus_sql,
    documents,
    generate_text,
    sort_rows,
)
from venuelens.llm import queries
from venuelens.llm.boosted_trees import BoostingParams, fit_forest
from venuelens.llm.quality import fit_quality_model, keep_good_documents, score_quality
from venuelens.sources.tables import create_small_df

# Every third text is deliberately corrupted to serve as a low-quality example.
TEXTS = [
    (n, generate_text(n, 40 + n).replace(" ", " " if n % 3 else "$$$ "))
    for n in range(90)
]
LABELS = [(n, int(n % 3 > 0)) for n in range(60)]


def labels(spark, records):
    return create_small_df(spark, records, "doc_id long, quality int")


def test_forest_learns_xor_and_matches_reference_traversal():
    samples = np.random.default_rng(0).normal(size=(3_000, 4))
    targets = ((samples[:, 0] > 0.3) ^ (samples[:, 1] > -0.2)).astype(float)
    forest = fit_forest(
        samples[:2_000], targets[:2_000], BoostingParams(feature_share=1)
    )
    assert (
        np.mean((forest.probabilities(samples[2_000:]) > 0.5) == targets[2_000:]) > 0.97
    )

    def predict_row(row: np.ndarray) -> float:
        logit = forest.prior
        for features, thresholds, leaves in zip(
            forest.features, forest.thresholds, forest.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            logit += leaves[node - len(features)]
        return 1 / (1 + np.exp(-logit))

    assert forest.probabilities(samples[:50]) == pytest.approx(
        [predict_row(row) for row in samples[:50]]
    )


def test_scores_unseen_and_edge_case_documents(spark):
    docs_df = documents(spark, TEXTS + EDGE_CASE_DOCUMENTS)
    model = fit_quality_model(docs_df, labels(spark, LABELS))
    scored = score_quality(docs_df, model).select("doc_id", "score").collect()
    assert len(scored) == docs_df.count() and all(
        0 <= score <= 1 for _, score in scored
    )
    assert dict(scored)[900] == dict(scored)[901]
    filtered_df = keep_good_documents(docs_df, model).filter("doc_id BETWEEN 0 AND 89")
    assert sort_rows(filtered_df) == sort_rows(
        docs_df.filter("doc_id BETWEEN 0 AND 89 AND doc_id % 3 > 0")
    )


def test_model_ignores_invalid_labels_duplicates_and_row_order(spark):
    ignored_labels = [
        (None, 1),
        (70, None),
        (71, 7),
        (72, 0),
        (72, 1),
        (5_000, 0),
        *LABELS[:9],
    ]
    baseline_model = fit_quality_model(documents(spark, TEXTS), labels(spark, LABELS))
    noisy_model = fit_quality_model(
        documents(spark, TEXTS[::-1] * 2), labels(spark, ignored_labels + LABELS)
    )
    assert np.array_equal(baseline_model.leaves, noisy_model.leaves)


def test_training_sample_respects_max_rows(spark):
    positive_labels_df = labels(spark, [(n, 1) for n in range(90)])
    model = fit_quality_model(documents(spark, TEXTS), positive_labels_df, max_rows=20)
    n_examples = round(np.exp(model.prior)) - 1
    assert 10 <= n_examples <= 20


def test_handles_empty_labels_or_documents(spark):
    model = fit_quality_model(documents(spark, TEXTS), labels(spark, []))
    assert {
        row.score for row in score_quality(documents(spark, TEXTS), model).collect()
    } == {0.5}
    empty_df = documents(spark, [])
    assert (
        score_quality(
            empty_df, fit_quality_model(empty_df, labels(spark, LABELS))
        ).collect()
        == []
    )


def test_quality_scores_query_is_accurate_on_held_out_labels(spark, data_dir):
    scored = queries.quality_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in scored
    )
    assert all(row.predicted == (row.score >= 0.5) for row in scored)
    true_labels = dict(run_corpus_sql(data_dir, "SELECT doc_id, quality FROM labels"))
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in scored
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    held_out = [record for record in LABELS if zlib.crc32(b"%d" % record[0]) % 3 == 1]
    documents(spark, TEXTS).write.parquet(f"{tmp_path}/documents.parquet")
    labels(spark, held_out).write.parquet(f"{tmp_path}/labels.parquet")
    assert {
        row.score for row in queries.quality_scores(spark, str(tmp_path)).collect()
    } == {0.5}
