"""Partition ratings once by user and once by business, so that iterations shuffle only vectors.

Each id is assigned to a block, which holds its ratings. In each step, a block sums terms of the
partner vectors (those of the opposite kind) over the ratings of each of its ids, computes new
vectors from the sums, and sends each vector once to every block that needs it. This takes one
shuffle, which does not include the ratings. Sender and receiver both know in advance which vectors
a message holds and in what order, so the vectors are sent as raw numbers without ids.

A *heavy* id is a hot key with too many ratings for one block. Its partners' blocks, which already
hold those ratings, compute partial sums, and its own block only merges them.
"""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, inline, lit, struct, when

from venuelens.functions.vectors import to_matrix, to_vectors
from venuelens.limits import ROWS_PER_TASK, compute_task_count
from venuelens.operators.dictionaries import ENTITY_KINDS, OPPOSITE_KIND, IdDictionary
from venuelens.session import cached
from venuelens.sources.scratch import materialize
from venuelens.sources.tables import create_small_df

_SMALLEST_BLOCK = 50_000
# Batch sizes for the ids and pairs processed in a step, regardless of the block size.
_IDS_AT_ONCE, _PAIRS_AT_ONCE = 4_096, 32_768
_MESSAGES = "block int, sender int, width int, gram binary, vectors binary, heavy binary, parts binary"


class UpdateStep(NamedTuple):
    """The callbacks that define one factor update.

    ``terms(components, n_ratings, totals)`` yields the values to sum for each pair.
    ``finish(sums, gram)`` computes each id's vector from its sums and the opposite kind's Gram
    matrix. The Gram matrix is only computed and sent if ``uses_gram`` is set.
    """

    terms: Callable[[np.ndarray, np.ndarray, np.ndarray], Iterable[np.ndarray]]
    finish: Callable[[np.ndarray, np.ndarray], np.ndarray]
    uses_gram: bool = False


class _SidePartitioning(NamedTuple):
    """Round-robin assignment of ids to blocks, by descending frequency so heavy ids come first."""

    n_ids: int
    n_heavy: int
    n_blocks: int


class _BlockLayout(NamedTuple):
    """A block's precomputed ratings and routing data. A slot is an id's index within its block.

    Pairs are sorted by ``slots``. ``sources`` holds the index of each partner's vector among the
    incoming vectors. The pairs in ``for_heavy`` produce partial sums for their ``heavy_partners``.
    ``outgoing`` lists the slots to send, and ``ends`` holds each receiver's end offset in it.
    """

    slots: np.ndarray
    sources: np.ndarray
    counts: np.ndarray
    totals: np.ndarray
    for_heavy: np.ndarray
    heavy_partners: np.ndarray
    outgoing: np.ndarray
    ends: np.ndarray


_STORED_AS = dict.fromkeys(_BlockLayout._fields, np.int32) | {
    "counts": float,
    "totals": float,
}
_BLOCKS = ", ".join(
    ["kind string", "block int", *(f"{name} binary" for name in _STORED_AS)]
)


@dataclass(frozen=True)
class RatingBlocks:
    """The materialized blocks, one per row, and the partitioning of user and business ids."""

    table: DataFrame
    sides: dict[str, _SidePartitioning]

    @classmethod
    def of(
        cls, ratings: DataFrame, value: str, dictionary: IdDictionary
    ) -> "RatingBlocks":
        """Build blocks of per-pair rating counts and ``value`` sums from a frequency dictionary."""
        spark = ratings.sparkSession
        min_block_size = min(_SMALLEST_BLOCK, ROWS_PER_TASK.of(spark))
        n_heavy = count_if(col("n_rows") > min_block_size)
        sides = dict.fromkeys(ENTITY_KINDS, _SidePartitioning(0, 0, 1))
        for row in (
            dictionary.entries.groupBy("kind").agg(F.sum("n_rows"), n_heavy).collect()
        ):
            n_ids = dictionary.sizes[row.kind]
            n_tasks = compute_task_count(spark, row[1], min_block_size)
            sides[row.kind] = _SidePartitioning(n_ids, row[2], min(n_ids, n_tasks))

        def assign_block(kind: str) -> Column:
            own = col(f"{kind}_idx")
            partner = col(f"{OPPOSITE_KIND[kind]}_idx")
            is_local = (own >= sides[kind].n_heavy) | (
                partner < sides[OPPOSITE_KIND[kind]].n_heavy
            )
            block_key = lit(kind).alias("kind"), _block_id(own, sides[kind])
            return struct(
                *block_key, own.alias("own"), when(is_local, partner).alias("partner")
            )

        def pack_block(key: tuple[pa.Scalar, ...], pairs: pa.Table) -> pa.Table:
            kind = key[0].as_py()
            layout = _build_layout(
                pairs, sides[kind], sides[OPPOSITE_KIND[kind]]
            )._asdict()
            arrays = {
                name: np.asarray(layout[name], dtype)
                for name, dtype in _STORED_AS.items()
            }
            packed = {
                name: _pack_rows(values[None], [1]) for name, values in arrays.items()
            }
            return pa.table({"kind": [kind], "block": [key[1]], **packed})

        pairs = dictionary.encode_counted(ratings).groupBy("user_idx", "business_idx")
        pairs = pairs.agg(count("*").alias("n"), F.sum(value).alias("total"))
        assigned = pairs.select(
            inline(F.array(*map(assign_block, ENTITY_KINDS))), "n", "total"
        )
        # A placeholder row with a null partner ensures a block exists even if all its ids are heavy.
        placeholders = [
            (kind, block, block, None, 0, 0)
            for kind, side in sides.items()
            for block in range(min(side.n_heavy, side.n_blocks))
        ]
        assigned = assigned.filter("partner IS NOT NULL").union(
            create_small_df(spark, placeholders, assigned.schema)
        )
        blocks = (
            _repartition_by_block(assigned, sides)
            .groupBy("kind", "block")
            .applyInArrow(pack_block, _BLOCKS)
        )
        return cls(materialize(blocks, "rating-blocks"), sides)

    @contextmanager
    def placed(self) -> Iterator["RatingBlocks"]:
        """Cache the blocks, partitioned by block id. Lost partitions are reread from storage."""
        with cached(_repartition_by_block(self.table, self.sides)) as table:
            table.count()
            yield RatingBlocks(table, self.sides)

    def send(self, kind: str, vectors: DataFrame, update: UpdateStep) -> DataFrame:
        """Build messages to the opposite kind from ``(idx, features)`` for every id of ``kind``."""
        vectors = vectors.toDF("idx", "features")
        keyed_vectors = vectors.select(_block_id(col("idx"), self.sides[kind]), "*")

        def step(block: _Block, own: pa.Table) -> pa.Table:
            return block.messages(
                to_matrix(own["features"])[np.argsort(own["idx"])], update
            )

        return self._each_block(kind, keyed_vectors, step, _MESSAGES)

    def relay(self, kind: str, messages: DataFrame, update: UpdateStep) -> DataFrame:
        """Update this kind's vectors from the messages and return the outgoing messages."""

        def step(block: _Block, incoming: pa.Table) -> pa.Table:
            return block.messages(block.updated(incoming, update), update)

        return self._each_block(kind, messages, step, _MESSAGES)

    def receive(self, kind: str, messages: DataFrame, update: UpdateStep) -> DataFrame:
        """Update this kind's vectors from the messages and return them as ``(idx, features)``."""

        def step(block: _Block, incoming: pa.Table) -> pa.Table:
            features = to_vectors(block.updated(incoming, update))
            return pa.table({"idx": block.ids, "features": features})

        return self._each_block(
            kind, messages, step, "idx bigint, features array<double>"
        )

    def _each_block(
        self, kind: str, df: DataFrame, step: Callable, schema: str
    ) -> DataFrame:
        own = self.sides[kind]
        other = self.sides[OPPOSITE_KIND[kind]]

        def apply_step(packed: pa.Table, incoming: pa.Table) -> pa.Table:
            arrays = (
                _unpack_arrays(packed[name], dtype)[0]
                for name, dtype in _STORED_AS.items()
            )
            return step(
                _Block(packed["block"][0].as_py(), _BlockLayout(*arrays), own, other),
                incoming,
            )

        blocks = self.table.filter(col("kind") == kind).toDF(*self.table.columns)
        grouped_inputs = _repartition_by_block(df, self.sides).groupBy("block")
        return (
            blocks.groupBy("block")
            .cogroup(grouped_inputs)
            .applyInArrow(apply_step, schema)
        )


def _block_id(idx: Column, side: _SidePartitioning) -> Column:
    return (idx % side.n_blocks).cast("int").alias("block")


def _repartition_by_block(
    df: DataFrame, sides: dict[str, _SidePartitioning]
) -> DataFrame:
    return df.repartitionById(max(side.n_blocks for side in sides.values()), "block")


def _build_layout(
    pairs: pa.Table, own: _SidePartitioning, other: _SidePartitioning
) -> _BlockLayout:
    """Build a block's layout, converting one column at a time to limit peak memory."""
    order = np.lexsort(
        (_column_to_numpy(pairs, "partner"), _column_to_numpy(pairs, "own"))
    ).astype(np.int32)
    order = order[_column_to_numpy(pairs, "partner")[order] >= 0]
    partners = _column_to_numpy(pairs, "partner")[order]
    sources = _build_source_indices(partners, other)
    slots = (_column_to_numpy(pairs, "own") // own.n_blocks).astype(np.int32)[order]

    is_light = (_column_to_numpy(pairs, "own") >= own.n_heavy)[order]
    for_heavy = np.flatnonzero(is_light & (partners < other.n_heavy))
    is_routed = is_light & (partners >= other.n_heavy)
    outgoing, ends = _build_routing_table(
        slots[is_routed], partners[is_routed] % other.n_blocks, own, other
    )
    counts, totals = (
        _column_to_numpy(pairs, name, float)[order] for name in ("n", "total")
    )
    return _BlockLayout(
        slots, sources, counts, totals, for_heavy, partners[for_heavy], outgoing, ends
    )


def _column_to_numpy(table: pa.Table, name: str, dtype: type = np.int64) -> np.ndarray:
    """Copy a column into a single NumPy array, replacing nulls with -1."""
    return np.concatenate(
        [chunk.fill_null(-1) for chunk in table[name].chunks], dtype=dtype
    )


def _build_source_indices(partners: np.ndarray, other: _SidePartitioning) -> np.ndarray:
    """Return the index of each partner's vector among the incoming vectors.

    Incoming vectors cover all partners and all heavy ids, ordered by sender and then by id.
    """
    sort_keys = np.concatenate([partners, np.arange(other.n_heavy)])
    sort_keys += sort_keys % other.n_blocks * other.n_ids
    return (
        _unique_in_place(sort_keys.copy())
        .searchsorted(sort_keys[: len(partners)])
        .astype(np.int32)
    )


def _build_routing_table(
    slots: np.ndarray,
    receivers: np.ndarray,
    own: _SidePartitioning,
    other: _SidePartitioning,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the slots to send, deduplicated per receiver, and each receiver's end offset."""
    routes = _unique_in_place(receivers * own.n_ids + slots)
    ends = routes.searchsorted(np.arange(1, other.n_blocks + 1) * own.n_ids)
    return (routes % own.n_ids).astype(np.int32), ends


def _unique_in_place(values: np.ndarray) -> np.ndarray:
    """Like ``np.unique``, but sorts the given array in place."""
    values.sort()
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] > values[:-1]
    return values[is_first]


class _Block:
    """A deserialized rating block within a Spark task."""

    def __init__(
        self,
        block_id: int,
        layout: _BlockLayout,
        own: _SidePartitioning,
        other: _SidePartitioning,
    ):
        self.ids = np.arange(block_id, own.n_ids, own.n_blocks)
        self._number = block_id
        self._layout = layout
        self._own = own
        self._other = other

    def updated(self, incoming: pa.Table, update: UpdateStep) -> np.ndarray:
        """Compute the new vector for each id in the block from the incoming messages."""
        layout = self._layout
        width = incoming["width"][0].as_py()
        sender_order = np.argsort(incoming["sender"]).tolist()

        def unpack_column(name: str, dtype: type = float) -> list[np.ndarray]:
            arrays = _unpack_arrays(incoming[name], dtype)
            return [arrays[i] for i in sender_order]

        gram = np.sum(unpack_column("gram"), axis=0).reshape(-1, width)
        vectors = [array.reshape(-1, width) for array in unpack_column("vectors")]
        heavy_slots = (
            np.concatenate(unpack_column("heavy", np.int32)) // self._own.n_blocks
        )
        partial_sums = np.concatenate(unpack_column("parts"))
        batch_starts = np.arange(0, len(self.ids), _IDS_AT_ONCE)
        bounds = [*layout.slots.searchsorted(batch_starts), len(layout.slots)]
        results = []
        for start, pairs in zip(batch_starts, map(slice, bounds, bounds[1:])):
            n_ids = min(_IDS_AT_ONCE, len(self.ids) - start)
            slots = layout.slots[pairs] - start
            sums = self._sums(
                update, pairs, vectors, layout.sources[pairs], slots, n_ids
            )
            in_batch = (heavy_slots >= start) & (heavy_slots < start + n_ids)
            np.add.at(
                sums,
                heavy_slots[in_batch] - start,
                partial_sums.reshape(-1, sums.shape[1])[in_batch],
            )
            results.append(update.finish(sums, gram))
        return np.vstack(results)

    def messages(self, vectors: np.ndarray, update: UpdateStep) -> pa.Table:
        """Build a message per opposite block: the vectors it needs and heavy-id partial sums."""
        layout = self._layout
        n_blocks = self._other.n_blocks
        heavy_ids, groups = np.unique(layout.heavy_partners, return_inverse=True)
        source_slots = layout.slots[layout.for_heavy]
        partial_sums = self._sums(
            update, layout.for_heavy, [vectors], source_slots, groups, len(heavy_ids)
        )
        receiver_order = np.argsort(heavy_ids % n_blocks, kind="stable")
        heavy_counts = np.bincount(heavy_ids % n_blocks, minlength=n_blocks)
        broadcast_slots = np.flatnonzero(self.ids < self._own.n_heavy)
        routes = [
            np.append(broadcast_slots, slots)
            for slots in np.split(layout.outgoing, layout.ends[:-1])
        ]
        gram = (vectors.T @ vectors).tobytes() if update.uses_gram else b""
        return pa.table(
            {
                "block": np.arange(n_blocks, dtype=np.int32),
                "sender": np.full(n_blocks, self._number, np.int32),
                "width": np.full(n_blocks, vectors.shape[1], np.int32),
                "gram": [gram] * n_blocks,
                "vectors": _pack_rows(
                    vectors[np.concatenate(routes)], list(map(len, routes))
                ),
                "heavy": _pack_rows(heavy_ids[receiver_order, None], heavy_counts),
                "parts": _pack_rows(partial_sums[receiver_order], heavy_counts),
            }
        )

    def _sums(
        self,
        update: UpdateStep,
        pairs: slice | np.ndarray,
        vectors: list[np.ndarray],
        sources: np.ndarray,
        groups: np.ndarray,
        n_groups: int,
    ) -> np.ndarray:
        """Sum the terms of the selected pairs by group, looking up their vectors by ``sources``."""
        counts = self._layout.counts[pairs]
        totals = self._layout.totals[pairs]
        sums = 0.0
        for start in range(0, max(len(groups), 1), _PAIRS_AT_ONCE):
            batch = slice(start, start + _PAIRS_AT_ONCE)
            terms = update.terms(
                _gather_rows(vectors, sources[batch]).T.copy(),
                counts[batch],
                totals[batch],
            )
            sums += np.array(
                [np.bincount(groups[batch], term, n_groups) for term in terms], float
            )
        return sums.T


def _pack_rows(rows: np.ndarray, sizes: Iterable[int]) -> pa.Array:
    """Pack consecutive groups of ``sizes`` rows into one binary value each, without copying."""
    offsets = pa.array(
        np.cumsum([0, *sizes]) * rows.shape[1] * rows.itemsize, pa.int32()
    )
    buffers = [None, offsets.buffers()[1], pa.py_buffer(rows.ravel())]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _unpack_arrays(values: pa.ChunkedArray, dtype: type) -> list[np.ndarray]:
    """Return a zero-copy NumPy view of each binary value. Making Arrow scalars would copy them."""
    arrays = []
    for chunk in values.cast(pa.large_binary()).chunks:
        _, offsets_buffer, data = chunk.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(chunk) + 1, 8 * chunk.offset
        )
        data = np.frombuffer(data or b"", np.uint8)
        arrays += [data[start:end].view(dtype) for start, end in pairwise(offsets)]
    return arrays


def _gather_rows(chunks: list[np.ndarray], indices: np.ndarray) -> np.ndarray:
    """Like ``np.vstack(chunks)[indices]``, but copies only the selected rows."""
    starts = np.cumsum([0, *map(len, chunks[:-1])])
    order = np.argsort(indices)
    rows = np.empty((len(indices), chunks[0].shape[1]))
    positions_by_chunk = np.split(order, indices[order].searchsorted(starts[1:]))
    for chunk, start, positions in zip(chunks, starts, positions_by_chunk):
        rows[positions] = chunk[indices[positions] - start]
    return rows
