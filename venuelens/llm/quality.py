"""A document quality classifier that uses gradient-boosted trees on text statistics."""

import math
import string
from collections import Counter
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from venuelens.llm.batches import map_slices, map_texts, text_bytes
from venuelens.llm.boosted_trees import BoostingParams, Forest, fit_forest
from venuelens.llm.corpus import bounded_sample
from venuelens.sources.scratch import release_scratch_tables, materialize_measured

# The fraction of a text's bytes in each of these classes is used as a feature.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    string.whitespace.encode(),
    b".",
    b",;:",
    b"!?",
    b"|\\/<>[]{}",
    b"#$%&*+=@^_~",
    b"!?|\\/<>[]{}#$%&*+=@^_~",
    bytes(range(128, 256)),
)
_BYTE_CLASS_MATRIX = np.array(
    [[byte in chars for byte in range(256)] for chars in _BYTE_CLASSES], float
)


def text_statistics(text: bytes) -> list[float]:
    """Compute features for length, byte class ratios, and word, bigram and line repetition."""
    words = text.lower().split()
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    n_bytes, n_words, n_lines = (max(len(parts), 1) for parts in (text, words, lines))
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    word_counts = Counter(words)
    line_counts = Counter(lines)
    return [
        math.log1p(len(words)),
        math.log1p(len(lines)),
        math.log1p(len(words) / n_lines),
        *(
            _BYTE_CLASS_MATRIX
            @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            / n_bytes
        ),
        word_lengths.sum() / n_words,
        math.log1p(word_lengths.max(initial=0)),
        np.count_nonzero(word_lengths <= 3) / n_words,
        len(word_counts) / n_words,
        max(word_counts.values(), default=0) / n_words,
        sum(map(eq, words, words[1:])) / n_words,
        (n_words - 1 - len(set(zip(words, words[1:])))) / n_words,
        (len(lines) - len(line_counts)) / n_lines,
        sum(len(line) * (count - 1) for line, count in line_counts.items()) / n_bytes,
        sum(line.endswith((b".", b"!", b"?", b'"')) for line in lines) / n_lines,
        sum(len(line) < 30 for line in lines) / n_lines,
    ]


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 100_000,
    params: BoostingParams = BoostingParams(),
) -> Forest:
    """Train a classifier that predicts ``labels.quality`` (0 or 1) from the text alone.

    Training runs on the driver, using at most ``max_rows`` labeled documents sampled by a hash of
    ``doc_id``. Null IDs, invalid labels and IDs with conflicting labels are ignored, and duplicate
    rows count once. If there are no labels, every text scores 0.5.
    """
    valid_labels = (
        labels.select("doc_id", col("quality").cast("double"))
        .filter("doc_id IS NOT NULL AND quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("quality").alias("quality"))
        .filter("quality IN (0, 1)")
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    valid_labels, metrics = materialize_measured(valid_labels, "quality-labels")
    sampled_labels = bounded_sample(
        valid_labels, xxhash64("doc_id"), metrics["n_rows"], max_rows
    )
    examples = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select(
            "doc_id",
            "quality",
            map_texts(text_statistics, "array<double>").alias("features"),
        )
        .distinct()
        .orderBy(xxhash64("doc_id", "features"))
        .limit(max_rows)
        .toArrow()
    )
    release_scratch_tables(valid_labels)
    features = examples["features"].combine_chunks().flatten().to_numpy()
    features = features.reshape(-1, len(text_statistics(b"")))
    return fit_forest(features, examples["quality"].to_numpy(), params)


def quality_score(model: Forest) -> Column:
    """Return the probability that the full ``text`` is high quality. Null is treated as empty."""

    def score_batch(texts: pa.Array) -> pa.Array:
        features = np.array([text_statistics(text) for text in texts.to_pylist()])
        return pa.array(model.probabilities(features))

    return map_slices(text_bytes(), lambda: score_batch, "double")


def score_quality(docs: DataFrame, model: Forest) -> DataFrame:
    """Add or replace the ``score`` column on every row, including duplicates, without a shuffle."""
    return docs.withColumn("score", quality_score(model))


def keep_good_documents(
    docs: DataFrame, model: Forest, min_score: float = 0.5
) -> DataFrame:
    """Filter to rows that score at least ``min_score``, leaving the schema unchanged."""
    return docs.filter(quality_score(model) >= min_score)
