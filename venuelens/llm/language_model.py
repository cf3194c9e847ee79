"""Scores documents with an n-gram model smoothed by deleted interpolation (Jelinek-Mercer).

All n-grams in the training documents are counted, without pruning. To learn the weight of each
order, a tuning split of those documents is held out from the counts and predicted from the rest.
The learned weights are then used to interpolate the estimates from the full training set.

The counts are never collected in one place: each block receives only those of its own n-grams.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from venuelens.llm.corpus import text_or_empty
from venuelens.llm.key_totals import (
    Entries,
    key_totals,
    pack,
    decode_sorted_totals,
    unpack,
    map_blocks_with_responses,
)
from venuelens.llm.mixture_weights import (
    EVENT_SCHEMA,
    count_held_out_events,
    learn_weights,
    interpolate_probabilities,
)
from venuelens.llm.word_blocks import (
    Words,
    read_block_documents,
    hash_pairs,
    store_blocks,
)
from venuelens.sources.scratch import materialize_for_join

# Each n-gram has two counts: one over all training documents, one over the held-out tuning split.
_ALL, _DELETED = 0, 1
_SCORED_ONLY, _TUNING, _COUNTED = 0, 1, 2
_COUNT_INCREMENTS = {_SCORED_ONLY: [0, 0], _TUNING: [1, 1], _COUNTED: [1, 0]}

# Reserved hash values for the start-of-text and end-of-text tokens.
_START, _END = 1, 2
_MAX_ORDER = 5
_TOKENS_PER_BATCH = 1 << 15


def score_documents(
    docs: DataFrame,
    is_training: Column,
    is_tuning: Column,
    order: int = 3,
    smoothing: float = 0.1,
) -> DataFrame:
    """Compute the log10 probability of each row's full text under a model fit on the training rows.

    Text is split on ASCII whitespace, A-Z is lowercased, and one end token is appended. All
    out-of-vocabulary words share one vocabulary entry. Returns ``doc_id``, ``is_training``,
    ``n_tokens``, ``n_known``, ``train_tokens``, the model's ``score``, and the ``base_score`` of
    a baseline unigram model that adds ``smoothing`` to every count.

    Null or empty text consists of only the end token. Every row is counted and scored, regardless
    of its id and including duplicates. Null conditions are treated as false, and other columns are
    ignored. Without tuning rows all orders have equal weight; without training rows all scores are 0.
    """
    if not 1 <= order <= _MAX_ORDER:
        raise ValueError(f"The order must lie between 1 and {_MAX_ORDER}.")
    split = when(is_training & is_tuning, _TUNING).when(is_training, _COUNTED)
    split = split.otherwise(_SCORED_ONLY).alias("part")
    texts = docs.select("doc_id", text_or_empty().alias("text"), split)
    blocks, n_words = store_blocks(texts, _encode_tokens, keep_text=False)
    responses_by_order = [
        key_totals(
            blocks, partial(_build_ngram_entries, n), np.add, n_words
        ).withColumn("order", lit(n))
        for n in range(1, order + 1)
    ]
    responses = reduce(DataFrame.union, responses_by_order).drop("n_keys", "sums")
    n_tokens, n_held_out, vocab_size = _get_corpus_sizes(responses_by_order[0])
    uniform_prob = 1 / (vocab_size + 1)

    def predict_held_out(block: pa.Table, block_responses: pa.Table) -> pa.Table:
        counts = _TokenBlock(block).counts(
            block_responses, order, n_tokens - n_held_out, deleting=True
        )
        return count_held_out_events(*_estimate_probabilities(*counts))

    tuning_blocks = blocks.filter(col("part") == _TUNING)
    tuning_block_ids = materialize_for_join(
        tuning_blocks.select("block"), "tuning-blocks"
    )
    tuning_responses = responses.join(tuning_block_ids, "block", "left_semi")
    events = map_blocks_with_responses(
        tuning_blocks, tuning_responses, predict_held_out, EVENT_SCHEMA
    )
    weights = learn_weights(events, order, uniform_prob)

    def score_block(block: pa.Table, block_responses: pa.Table) -> pa.Table:
        tokens = _TokenBlock(block)
        ngram_counts, _ = counts = tokens.counts(
            block_responses, order, n_tokens, deleting=False
        )
        base_probs = (ngram_counts[0] + smoothing) / (
            n_tokens + smoothing * (vocab_size + 1)
        )
        chunks = np.array_split(
            counts, len(base_probs) // _TOKENS_PER_BATCH + 1, axis=-1
        )
        model_probs = np.concatenate(
            [
                interpolate_probabilities(
                    *_estimate_probabilities(*chunk), uniform_prob, weights
                )
                for chunk in chunks
            ]
        )
        return pa.table(
            {
                "doc_id": tokens.docs["doc_id"],
                "is_training": pc.not_equal(tokens.docs["part"], _SCORED_ONLY),
                "n_tokens": np.diff(tokens.starts, append=len(base_probs)),
                "n_known": np.add.reduceat(ngram_counts[0] > 0, tokens.starts),
                "train_tokens": np.full(len(tokens.docs), n_tokens),
                "base_score": np.add.reduceat(np.log10(base_probs), tokens.starts),
                "score": np.add.reduceat(np.log10(model_probs), tokens.starts),
            }
        )

    schema = f"""doc_id {dict(docs.dtypes)["doc_id"]}, is_training boolean, n_tokens long,
        n_known long, train_tokens long, base_score double, score double"""
    return map_blocks_with_responses(blocks, responses, score_block, schema)


def _encode_tokens(_: pa.RecordBatch, words: Words) -> list[bytes]:
    """Dictionary-encode a block's tokens as a vocabulary (end token first) and indices into it."""
    vocabulary, codes = Words(pc.ascii_lower(words.strings), words.bounds).coded()
    vocabulary = np.insert(vocabulary, 0, _END)
    codes = np.insert(codes + 1, words.bounds[1:], 0)
    return [pack([vocabulary]), pack([codes])]


class _TokenBlock:
    """A block's token hashes as a flat array, with the start offset of each document."""

    def __init__(self, block: pa.Table | pa.RecordBatch):
        self.docs = read_block_documents(block)
        [vocabulary], [codes] = map(unpack, block["summary"][0].as_py())
        self.names = vocabulary.view(np.uint64).take(codes)
        self.starts = np.append(0, np.flatnonzero(codes[:-1] == 0) + 1)

    def ngrams(self) -> Iterator[np.ndarray]:
        """Yield the hashes of the n-grams ending at each token, for order 1, 2 and so on."""
        hashes = self.names
        while True:
            yield hashes
            hashes = hash_pairs(self._preceding(hashes, _START), self.names)

    def counts(
        self, responses: pa.Table, order: int, n_tokens: int, deleting: bool
    ) -> np.ndarray:
        """Return the n-gram counts and context counts, each indexed by order and token."""
        ngram_counts, context_counts = counts = np.empty(
            (2, order, len(self.names)), np.int64
        )
        for n, hashes in zip(range(order), self.ngrams()):
            totals = decode_sorted_totals(
                responses.filter(pc.equal(responses["order"], n + 1)), 2
            )
            totals = totals[_ALL] - totals[_DELETED] if deleting else totals[_ALL]
            ngram_counts[n][hashes.argsort()] = totals.repeat(
                np.unique(hashes, return_counts=True)[1]
            )
            # Every word is followed by a token, so a context's count equals that of the preceding
            # lower-order n-gram. The start token has the same count as the end token.
            context_counts[n] = (
                self._preceding(ngram_counts[n - 1], ngram_counts[0, -1])
                if n
                else n_tokens
            )
        return counts

    def _preceding(self, values: np.ndarray, start_value: int) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[self.starts] = start_value
        return shifted


def _build_ngram_entries(order: int, block: pa.RecordBatch) -> Entries:
    hashes = next(islice(_TokenBlock(block).ngrams(), order - 1, None))
    distinct_hashes, counts = np.unique(hashes, return_counts=True)
    return distinct_hashes, np.outer(
        _COUNT_INCREMENTS[block["part"][0].as_py()], counts
    )


def _estimate_probabilities(
    ngram_counts: np.ndarray, context_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return ngram_counts / np.maximum(context_counts, 1), context_counts


def _get_corpus_sizes(unigram_responses: DataFrame) -> list[int]:
    """Return the training token count, how many of those are held out, and the vocabulary size."""
    sum_exprs = f"sum(sums[{_ALL}])", f"sum(sums[{_DELETED}])", f"sum(n_keys[{_ALL}])"
    return [total or 0 for total in unigram_responses.selectExpr(*sum_exprs).first()]
