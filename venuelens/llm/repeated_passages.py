"""Exact substring deduplication: remove long passages that also occur in an earlier document.

Recompression assigns every window of words an anchor, a high-level symbol shared by all of its
occurrences. The first shuffle, of about one anchor per nine words, finds the anchors that occur in
multiple documents. The second verifies only the windows with those anchors by their full content
hash, and finds the first document containing each. Both shuffles are aggregations, so even a
million duplicates generate no candidate pairs.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from venuelens.llm.corpus import text_or_empty
from venuelens.llm.key_totals import (
    Entries,
    follow_up_key_totals,
    key_totals,
    pack,
    lookup_totals,
    unpack,
    map_blocks_with_responses,
)
from venuelens.llm.recompression import compute_window_anchors, hash_windows
from venuelens.llm.word_blocks import Words, read_block_documents, store_blocks

_RESULT_SCHEMA = "doc_id long, n_words long, removed array<struct<start: long, end: long>>, text string"


def remove_repeated_passages(docs: DataFrame, window_words: int = 50) -> DataFrame:
    """Remove each word inside a window that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared exactly. Windows are matched against the
    original input, not the deduplicated text. Returns one row per input row with ``doc_id``,
    ``n_words``, the ``removed`` word spans (zero-based, end-exclusive), and ``text``, the remaining
    words joined by single spaces.

    Null or empty text has no words. Repeats within a document or between rows with the same id
    are kept. Rows with a null id neither lose words nor cause removals from other rows. Other
    columns are ignored.
    """
    if window_words < 1:
        raise ValueError("A window must hold at least one word.")
    input_df = docs.select(
        col("doc_id").cast("long"), text_or_empty().alias("text"), lit(0).alias("part")
    )
    blocks, n_words = store_blocks(
        input_df, partial(_encode_anchor_runs, window_words), keep_text=True
    )
    anchors = key_totals(
        blocks.select("block", "summary"), _anchor_doc_id_bounds, np.minimum, n_words
    )

    def get_candidate_entries(block: pa.Table, responses: pa.Table) -> Entries:
        candidates = _CandidateWindows(block, responses, window_words)
        return candidates.names, candidates.doc_ids[None]

    def deduplicate_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        is_anchor = responses["is_anchor"].to_numpy()
        candidates = _CandidateWindows(block, responses.filter(is_anchor), window_words)
        min_doc_ids = lookup_totals(candidates.names, responses.filter(~is_anchor), 1)[
            0
        ]
        duplicate_starts = candidates.starts[min_doc_ids < candidates.doc_ids]
        return _remove_windows(
            candidates.docs, candidates.words, duplicate_starts, window_words
        )

    windows = follow_up_key_totals(
        blocks, anchors, get_candidate_entries, np.minimum, n_words
    )
    responses = anchors.withColumn("is_anchor", lit(True))
    responses = responses.union(windows.withColumn("is_anchor", lit(False)))
    return map_blocks_with_responses(
        blocks, responses, deduplicate_block, _RESULT_SCHEMA
    )


class _CandidateWindows:
    """The windows in a block whose anchor also occurs in another document.

    Holds their start offsets, document ids and content hashes (``names``).
    """

    def __init__(self, block: pa.Table, anchor_responses: pa.Table, width: int):
        self.docs = read_block_documents(block)
        self.words = Words.of(self.docs["text"])
        anchors, doc_ids, run_lengths = unpack(block["summary"][0][0].as_py())
        min_ids, inverted_max_ids = lookup_totals(
            anchors.view(np.uint64), anchor_responses, 2
        )
        is_shared = (min_ids != ~inverted_max_ids).repeat(run_lengths)
        self.starts = _window_starts(self.docs, self.words, width)[is_shared]
        self.doc_ids = doc_ids.repeat(run_lengths)[is_shared]
        self.names = hash_windows(self.words.names(), width)[self.starts]


def _window_starts(docs: pa.RecordBatch, words: Words, width: int) -> np.ndarray:
    """Return the start offsets of the windows that fit within one document with a non-null id."""
    has_id = docs["doc_id"].is_valid().to_numpy(zero_copy_only=False)
    last_start = np.where(has_id, words.bounds[1:] - width, -1)
    return np.flatnonzero(np.arange(len(words.strings)) <= last_start[words.owners()])


def _encode_anchor_runs(width: int, docs: pa.RecordBatch, words: Words) -> list[bytes]:
    """Run-length encode the windows as packed arrays of anchor, document id and run length."""
    starts = _window_starts(docs, words, width)
    anchors = compute_window_anchors(words.names(), width)[starts].view(np.int64)
    doc_ids = docs["doc_id"].fill_null(0).to_numpy()[words.owners()[starts]]
    is_run_start = np.ones(len(starts), bool)
    is_run_start[1:] = (anchors[1:] != anchors[:-1]) | (doc_ids[1:] != doc_ids[:-1])
    run_starts = np.flatnonzero(is_run_start)
    return [
        pack(
            [
                anchors[run_starts],
                doc_ids[run_starts],
                np.diff(run_starts, append=len(starts)),
            ]
        )
    ]


def _anchor_doc_id_bounds(block: pa.RecordBatch) -> Entries:
    """Return each anchor with its document id and the id's bitwise complement.

    The complement reverses the order of ids, so one min aggregation finds both the min and max.
    """
    anchors, doc_ids, _ = unpack(block["summary"][0][0].as_py())
    return anchors.view(np.uint64), np.array([doc_ids, ~doc_ids])


def _remove_windows(
    docs: pa.RecordBatch, words: Words, starts: np.ndarray, width: int
) -> pa.Table:
    """Merge the duplicate windows into spans and remove those spans from the text."""
    doc_indices = words.owners()[starts]
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = (np.diff(starts) > width) | (np.diff(doc_indices) > 0)
    span_starts = starts[is_span_start]
    span_ends = starts[np.roll(is_span_start, -1)] + width
    doc_indices = doc_indices[is_span_start]
    coverage_deltas = np.zeros(len(words.strings) + 1, np.int8)
    coverage_deltas[span_starts] += 1
    coverage_deltas[span_ends] -= 1
    doc_offsets = words.bounds[doc_indices]
    spans = pa.StructArray.from_arrays(
        [span_starts - doc_offsets, span_ends - doc_offsets], ["start", "end"]
    )
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "n_words": np.diff(words.bounds),
            "removed": pa.ListArray.from_arrays(
                doc_indices.searchsorted(range(len(docs) + 1)), spans
            ),
            "text": words.only(coverage_deltas[:-1].cumsum() == 0).joined(),
        }
    )
