"""Aggregates values by key across all blocks of a corpus and returns the totals to each block.

Equivalent to a group-by followed by a join back, for key cardinalities close to the word count.
Each block pre-aggregates its keys, so frequent keys cause no skew. Keys are shuffled as sorted,
compressed arrays, one row per block and key range. Totals come back in the same order, so no
position or id is ever shuffled: about seven bytes per key, versus thirty with one row per key.

When there are too many ranges for those arrays to stay long, keys are routed through relays. Each
relay partially aggregates a coarse range from many blocks, then requests totals like a block does.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from venuelens.limits import ROWS_PER_TASK, Limit
from venuelens.session import settings
from venuelens.sources.scratch import release_scratch_tables, materialize

# A block or relay fans out to at most 2 ** FAN_OUT_BITS key ranges.
FAN_OUT_BITS = Limit("spark.venuelens.llm.fanOutBits", 10)

_MESSAGE_SCHEMA = "block long, range long, numbers binary"
_RESPONSE_SCHEMA = f"{_MESSAGE_SCHEMA}, n_keys array<long>, sums array<long>"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Unsigned 64-bit keys and an integer value matrix with one column per key.
Entries = tuple[np.ndarray, np.ndarray]


def key_totals(
    blocks: DataFrame,
    entries_fn: Callable[[pa.RecordBatch], Entries],
    agg_func: np.ufunc,
    n_keys: int,
) -> DataFrame:
    """Aggregate each block's entries by key and return the materialized responses.

    ``agg_func`` is a ufunc such as ``np.add``. ``n_keys`` is an upper bound on the number of
    entries, used to size the tasks. Some responses also carry range statistics for each value
    row: ``sums`` is the sum of the totals, and ``n_keys`` counts the keys with a nonzero total.
    """
    stage = _first_routing_stage(blocks.sparkSession, agg_func, n_keys)

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            batch.slice(row, 1) for batch in batches for row in range(len(batch))
        ):
            yield from _build_requests(stage, block, *entries_fn(block)).to_batches()

    return _aggregate_requests(stage, blocks.mapInArrow(emit_requests, _MESSAGE_SCHEMA))


def follow_up_key_totals(
    blocks: DataFrame,
    responses: DataFrame,
    entries_fn: Callable[[pa.Table, pa.Table], Entries],
    agg_func: np.ufunc,
    n_keys: int,
) -> DataFrame:
    """Like ``key_totals``, but for entries that depend on a block's previous responses."""
    stage = _first_routing_stage(blocks.sparkSession, agg_func, n_keys)

    def emit_requests(block: pa.Table, previous_responses: pa.Table) -> pa.Table:
        return _build_requests(stage, block, *entries_fn(block, previous_responses))

    return _aggregate_requests(
        stage,
        map_blocks_with_responses(blocks, responses, emit_requests, _MESSAGE_SCHEMA),
    )


def map_blocks_with_responses(
    blocks: DataFrame,
    responses: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Cogroup each block with its responses and apply ``func`` to the pair."""
    return (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(func, schema)
    )


def decode_sorted_totals(responses: pa.Table, n_values: int) -> np.ndarray:
    """Decode a block's totals, with one column per distinct key in ascending key order."""
    parts = [
        unpack(packed) for packed in responses.sort_by("range")["numbers"].to_pylist()
    ]
    return np.hstack([np.empty((n_values, 0), np.int64), *parts])


def lookup_totals(keys: np.ndarray, responses: pa.Table, n_values: int) -> np.ndarray:
    """Return one column of totals per key. ``keys`` must be exactly the keys the block sent."""
    return decode_sorted_totals(responses, n_values).take(
        np.unique(keys, return_inverse=True)[1], axis=1
    )


def pack(rows: Iterable[np.ndarray]) -> bytes:
    """Serialize equal-length rows of 64-bit integers as compressed byte planes, omitting unused ones."""
    rows = [row.astype(np.uint64) for row in rows]
    widths = [(int(row.max(initial=1)).bit_length() + 7) // 8 for row in rows]
    planes = (_to_byte_planes(row)[:width].copy() for row, width in zip(rows, widths))
    return bytes([len(rows), *widths]) + zstandard.compress(b"".join(planes), 1)


def unpack(packed: bytes) -> np.ndarray:
    """Deserialize the output of ``pack`` into a matrix."""
    widths = packed[1 : 1 + packed[0]]
    planes = np.frombuffer(zstandard.decompress(packed[1 + len(widths) :]), np.uint8)
    rows = np.zeros((len(widths), len(planes) // sum(widths)), np.int64)
    planes = iter(planes.reshape(sum(widths), -1))
    for row, width in zip(rows, widths):
        for target, plane in zip(_to_byte_planes(row)[:width], planes):
            target[:] = plane
    return rows


def _to_byte_planes(row: np.ndarray) -> np.ndarray:
    return row.view(np.uint8).reshape(-1, 8).T


@dataclass(frozen=True)
class _RoutingStage:
    """A shuffle stage that partitions keys by their top ``bits``. The last one uses ``final_bits``."""

    total: np.ufunc
    bits: int
    final_bits: int


def _first_routing_stage(
    spark: SparkSession, agg_func: np.ufunc, n_keys: int
) -> _RoutingStage:
    return _next_routing_stage(
        spark,
        _RoutingStage(agg_func, 0, (n_keys // ROWS_PER_TASK.of(spark)).bit_length()),
    )


def _next_routing_stage(spark: SparkSession, stage: _RoutingStage) -> _RoutingStage:
    return replace(
        stage, bits=min(stage.bits + FAN_OUT_BITS.of(spark), stage.final_bits)
    )


def _build_requests(
    stage: _RoutingStage, sender: pa.Table, keys: np.ndarray, values: np.ndarray
) -> pa.Table:
    """Pre-aggregate a block's or relay's entries and build one request per non-empty key range."""
    if (keys[1:] <= keys[:-1]).any():
        keys, values, _ = _aggregate_by_key(stage.total, keys, values)
    ranges = (keys >> 1 >> 63 - stage.bits).view(np.int64)
    starts = np.flatnonzero(np.diff(ranges, prepend=-1))
    deltas = np.diff(keys, prepend=np.uint64(0))
    deltas[starts] = keys[starts]
    spans = pairwise([*starts, len(keys)])
    packed = [pack([deltas[start:end], *values[:, start:end]]) for start, end in spans]
    senders = np.full(len(starts), sender["block"][0].as_py())
    columns = [senders, ranges[starts], pa.array(packed, pa.binary())]
    return pa.table(columns, ["block", "range", "numbers"])


def _aggregate_requests(stage: _RoutingStage, requests: DataFrame) -> DataFrame:
    if stage.bits < stage.final_bits:
        return _aggregate_via_relays(stage, requests)

    def aggregate_range(messages: pa.Table) -> pa.Table:
        keys, values, end_offsets = _decode_requests(messages)
        _, totals, inverse = _aggregate_by_key(stage.total, keys, values)
        range_stats = np.count_nonzero(totals, axis=1), totals.sum(axis=1)
        return _build_responses(
            messages["block"],
            messages["range"],
            totals.take(inverse, 1),
            end_offsets,
            *range_stats,
        )

    return _materialize_messages(
        requests.groupBy("range").applyInArrow(aggregate_range, _RESPONSE_SCHEMA)
    )


def _aggregate_via_relays(stage: _RoutingStage, requests: DataFrame) -> DataFrame:
    relays_per_range = 1 << stage.final_bits - stage.bits
    relay_id = col("range") * relays_per_range + pmod(
        xxhash64("block"), lit(relays_per_range)
    )
    relay_inputs = _materialize_messages(
        requests.withColumn("sender", col("block")).withColumn("block", relay_id)
    )
    next_stage = _next_routing_stage(requests.sparkSession, stage)

    def forward_requests(messages: pa.Table) -> pa.Table:
        return _build_requests(next_stage, messages, *_decode_requests(messages)[:2])

    def respond_to_senders(messages: pa.Table, relay_responses: pa.Table) -> pa.Table:
        keys, values, end_offsets = _decode_requests(messages)
        range_stats = [
            np.sum(
                relay_responses[name].drop_null().to_pylist() or [[0] * len(values)],
                axis=0,
            )
            for name in ("n_keys", "sums")
        ]
        totals = lookup_totals(keys, relay_responses, len(values))
        return _build_responses(
            messages["sender"], messages["range"], totals, end_offsets, *range_stats
        )

    relay_responses = _aggregate_requests(
        next_stage,
        relay_inputs.groupBy("block").applyInArrow(forward_requests, _MESSAGE_SCHEMA),
    )
    responses = _materialize_messages(
        map_blocks_with_responses(
            relay_inputs, relay_responses, respond_to_senders, _RESPONSE_SCHEMA
        )
    )
    release_scratch_tables(relay_inputs, relay_responses)
    return responses


def _aggregate_by_key(
    agg_func: np.ufunc, keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct keys, their totals, and each entry's index into those keys."""
    order = np.argsort(keys)
    keys, is_first = keys[order], np.ones(len(keys), bool)
    is_first[1:] = keys[1:] != keys[:-1]
    inverse = np.empty_like(order)
    inverse[order] = is_first.cumsum() - 1
    totals = agg_func.reduceat(
        values.take(order, axis=1), np.flatnonzero(is_first), axis=1
    )
    return keys[is_first], totals, inverse


def _decode_requests(messages: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated keys and values of all requests, and each request's end offset."""
    parts = [unpack(packed) for packed in messages["numbers"].to_pylist()]
    keys = np.concatenate([part[0].cumsum() for part in parts]).view(np.uint64)
    return (
        keys,
        np.hstack([part[1:] for part in parts]),
        np.cumsum([len(p[0]) for p in parts]),
    )


def _build_responses(
    senders: pa.ChunkedArray,
    ranges: pa.ChunkedArray,
    totals: np.ndarray,
    end_offsets: np.ndarray,
    n_keys: np.ndarray,
    sums: np.ndarray,
) -> pa.Table:
    """Build one response per request. Only the first carries the statistics of the whole range."""
    packed = [pack(totals[:, start:end]) for start, end in pairwise([0, *end_offsets])]
    null_padding = [None] * (len(packed) - 1)
    columns = [senders, ranges, packed, [n_keys, *null_padding], [sums, *null_padding]]
    return pa.table(columns, ["block", "range", "numbers", "n_keys", "sums"])


def _materialize_messages(messages: DataFrame) -> DataFrame:
    """Materialize the messages and clean up their shuffle files immediately."""
    with settings(messages.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(messages, "key-totals")
