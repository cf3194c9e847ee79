"""Hamming-distance self-join of 64-bit fingerprints using the general pigeonhole principle.

Split the bits into m partitions and assign them thresholds of at least -1 that sum to
``distance - m + 1``. Any two fingerprints within the distance are then within the threshold in some
partition (Qin et al., "GPH: Similarity Search in Hamming Space", 2018). Thresholds are chosen per
fingerprint to minimize its estimated number of candidates, which avoids hot buckets. The
statistics affect only performance, never which links are found.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from venuelens.limits import ROWS_PER_TASK
from venuelens.llm.batches import slices
from venuelens.llm.components import LINK_SCHEMA, union_sets, build_star_links
from venuelens.operators.skew import skew_join
from venuelens.sources.scratch import materialize_for_join

# Shuffling one probe costs about as much as verifying this many candidates.
_PROBE_COST = 30
_HISTOGRAM_BITS = 11
_TILE_ROWS = 16_384
_PAIRS_PER_BATCH = 1 << 19


@dataclass(frozen=True)
class _BitPartition:
    """A subset of bit positions, split into slices.

    ``shares[s][v, d]`` is the fraction of fingerprints whose slice ``s`` is at Hamming distance
    ``d`` from value ``v``.
    """

    slices: list[np.ndarray]
    shares: list[np.ndarray]

    @property
    def bits(self) -> list[int]:
        return np.concatenate(self.slices).tolist()

    def costs(
        self, fingerprints: np.ndarray, n_fingerprints: int, distance: int
    ) -> np.ndarray:
        """Estimate the search cost of each fingerprint at thresholds -1 to ``distance``."""
        distance_pmf = np.eye(1, distance + 1)
        for bits, shares in zip(self.slices, self.shares):
            slice_pmf = shares[_project_bits(fingerprints, bits)]
            sums = [
                (distance_pmf[:, : d + 1] * slice_pmf[:, d::-1]).sum(1)
                for d in range(distance + 1)
            ]
            distance_pmf = np.column_stack(sums)
        n_probes = np.array(
            [math.comb(len(self.bits), d) for d in range(distance + 1)], float
        )
        cumulative_cost = (
            n_fingerprints * distance_pmf + _PROBE_COST * n_probes
        ).cumsum(axis=1)
        return np.pad(cumulative_cost, ((0, 0), (1, 0)))

    def buckets(self, fingerprints: np.ndarray, threshold: int) -> np.ndarray:
        """Enumerate this partition's bucket values within ``threshold`` bits of each fingerprint."""
        bit_masks = [1 << bit for bit in self.bits]
        flip_masks = [
            sum(combo)
            for n in range(threshold + 1)
            for combo in combinations(bit_masks, n)
        ]
        return (fingerprints[:, None] & np.uint64(sum(bit_masks))) ^ np.array(
            flip_masks, np.uint64
        )


def find_hamming_links(
    fingerprints: DataFrame,
    n_fingerprints: int,
    distance: int,
    n_partitions: int | None = None,
) -> DataFrame:
    """Return links with the same connected components as all pairs within ``distance``.

    The ``node`` column must hold distinct fingerprints. Each task reduces its verified pairs to
    star graphs, so a dense cluster yields only a few links per member. ``n_partitions`` defaults
    to the count with the lowest estimated cost for ``n_fingerprints``.
    """
    fingerprints = fingerprints.select("node")
    n_partitions = n_partitions or _choose_partition_count(n_fingerprints, distance)
    if not 1 <= n_partitions <= distance + 1 <= 64:
        raise ValueError(
            "The distance must be 0 to 63, with at most one partition more than that."
        )
    partitions = _measure(
        fingerprints,
        _group_correlated_bits(fingerprints, n_fingerprints, n_partitions),
        distance,
    )
    fanout = n_partitions + sum(_distribute_probes_evenly(n_partitions, distance))

    def emit_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slices(batch, 8 * _PAIRS_PER_BATCH // fanout):
                yield from _emit_bucket_entries(
                    _to_uint64(chunk), partitions, n_fingerprints, distance
                )

    entries = fingerprints.mapInArrow(
        emit_entries, "node long, part int, value long, is_probe boolean"
    )
    entries = entries.select(
        "node", "is_probe", xxhash64("part", "value").alias("bucket")
    )
    tiles = _assign_tiles(entries, n_fingerprints * fanout).groupBy("cell", "tile")
    return tiles.applyInArrow(
        lambda tile: _verify_candidate_pairs(tile, distance), LINK_SCHEMA
    )


def allocate_thresholds(costs: list[np.ndarray], distance: int) -> np.ndarray:
    """Find the minimum-cost valid thresholds per partition and fingerprint by dynamic programming.

    ``costs[p][f, t + 1]`` is the cost of threshold ``t``, which uses ``t + 1`` units of a budget
    of ``distance + 1``. The entire budget must be allocated.
    """
    min_cost, backpointers = costs[0], []
    for cost in costs[1:]:
        options = [
            min_cost[:, total::-1] + cost[:, : total + 1]
            for total in range(distance + 2)
        ]
        backpointers.append(
            np.column_stack([option.argmin(axis=1) for option in options])
        )
        min_cost = np.column_stack([option.min(axis=1) for option in options])
    remaining = np.full(len(min_cost), distance + 1)
    allocated = []
    for backpointer in reversed(backpointers):
        allocated.append(backpointer[np.arange(len(min_cost)), remaining])
        remaining = remaining - allocated[-1]
    return np.array([remaining, *reversed(allocated)]) - 1


def _distribute_probes_evenly(n_partitions: int, distance: int) -> list[int]:
    """Return the probe count per partition when thresholds are allocated as evenly as possible."""
    budgets = map(len, np.array_split(range(distance + 1), n_partitions))
    return [
        sum(math.comb(64 // n_partitions, flips) for flips in range(budget))
        for budget in budgets
    ]


def _choose_partition_count(n_fingerprints: int, distance: int) -> int:
    def estimate_cost(count: int) -> float:
        return sum(_distribute_probes_evenly(count, distance)) * (
            _PROBE_COST + n_fingerprints / 2 ** (64 / count)
        )

    return min(range(1, distance + 2), key=estimate_cost, default=1)


def _group_correlated_bits(
    fingerprints: DataFrame, n_fingerprints: int, n_groups: int
) -> list[np.ndarray]:
    """Group bit positions by greedily adding the bit most correlated with the current group."""

    def count_cooccurrences(values: np.ndarray) -> np.ndarray:
        bits = _bits(values, np.arange(64)).astype(float)
        return bits.T @ bits

    joint_prob = _sum_counts(fingerprints, count_cooccurrences, (64, 64)) / max(
        n_fingerprints, 1
    )
    covariance = joint_prob - np.outer(joint_prob.diagonal(), joint_prob.diagonal())
    stddev = np.sqrt(covariance.diagonal() + 1e-12)
    correlation = np.abs(covariance) / np.outer(stddev, stddev)
    unassigned, groups = list(range(64)), []
    for size in map(len, np.array_split(range(64), n_groups)):
        group = []
        while len(group) < size:
            scores = correlation[np.ix_(unassigned, group or unassigned)].sum(axis=1)
            group.append(unassigned.pop(scores.argmax()))
        groups.append(np.array(group))
    return groups


def _measure(
    fingerprints: DataFrame, groups: list[np.ndarray], distance: int
) -> list[_BitPartition]:
    """Build a partition for each bit group from histograms of the fingerprints' slice values."""
    group_slices = [
        np.array_split(group, math.ceil(len(group) / _HISTOGRAM_BITS))
        for group in groups
    ]
    all_slices = sum(group_slices, [])
    values = np.arange(1 << _HISTOGRAM_BITS, dtype=np.uint16)

    def build_histograms(batch: np.ndarray) -> np.ndarray:
        return np.array(
            [
                np.bincount(_project_bits(batch, s), minlength=len(values))
                for s in all_slices
            ]
        )

    counts = _sum_counts(fingerprints, build_histograms, (len(all_slices), len(values)))
    frequencies = (counts / max(counts[0].sum(), 1)).astype(np.float32)
    distances = np.bitwise_count(values[:, None] ^ values)
    shares = iter(
        np.stack([frequencies @ (distances == d) for d in range(distance + 1)], axis=-1)
    )
    return [
        _BitPartition(bit_slices, [next(shares) for _ in bit_slices])
        for bit_slices in group_slices
    ]


def _sum_counts(
    fingerprints: DataFrame,
    count_fn: Callable[[np.ndarray], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Sum the fixed-shape count matrices that ``count_fn`` returns for each fingerprint batch."""

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            (count_fn(_to_uint64(batch)) for batch in batches), np.zeros(shape)
        ).ravel()
        nonzero_idx = np.flatnonzero(total)
        yield pa.record_batch(
            {"slot": nonzero_idx, "n": total[nonzero_idx].astype(np.int64)}
        )

    sums = (
        fingerprints.mapInArrow(sum_batches, "slot long, n long")
        .groupBy("slot")
        .sum("n")
        .toArrow()
    )
    total = np.zeros(shape)
    total.flat[sums[0].to_numpy()] = sums[1].to_numpy()
    return total


def _emit_bucket_entries(
    fingerprints: np.ndarray,
    partitions: list[_BitPartition],
    n_fingerprints: int,
    distance: int,
) -> Iterator[pa.RecordBatch]:
    """Yield an index entry per fingerprint and partition, and a probe entry per bucket to search."""
    costs = [
        partition.costs(fingerprints, n_fingerprints, distance)
        for partition in partitions
    ]
    for partition_idx, thresholds in enumerate(allocate_thresholds(costs, distance)):
        probes = [
            (True, fingerprints[thresholds == t], t)
            for t in np.unique(thresholds)
            if t >= 0
        ]
        for is_probe, nodes, threshold in [(False, fingerprints, 0), *probes]:
            values = partitions[partition_idx].buckets(nodes, threshold).view(np.int64)
            yield pa.record_batch(
                {
                    "node": nodes.view(np.int64).repeat(values.shape[1]),
                    "part": np.full(values.size, partition_idx, np.int32),
                    "value": values.ravel(),
                    "is_probe": np.full(values.size, is_probe),
                }
            )


def _assign_tiles(entries: DataFrame, n_entries: int) -> DataFrame:
    """Hash-partition buckets into cells and split each skewed cell into a grid of bounded tiles."""
    tile_rows = min(_TILE_ROWS, ROWS_PER_TASK.of(entries.sparkSession))
    entries = entries.withColumn(
        "cell", pmod("bucket", lit(2 * n_entries // tile_rows + 1))
    )
    is_probe = col("is_probe")
    grids = entries.groupBy("cell").agg(
        ceil(count_if(is_probe) / tile_rows).alias("height"),
        ceil(count_if(~is_probe) / tile_rows).alias("width"),
    )
    skewed_cells = materialize_for_join(
        grids.filter("height * width > 1"), "crowded-cells"
    )
    height = coalesce("height", lit(1))
    width = coalesce("width", lit(1))
    row_start = pmod(xxhash64("node"), height) * width
    column = pmod(F.hash("node"), width)
    tiles_in_row = sequence(row_start, row_start + width - 1)
    tiles_in_column = sequence(column, height * width - 1, width)
    tile = explode(when(is_probe, tiles_in_row).otherwise(tiles_in_column)).alias(
        "tile"
    )
    return skew_join(entries, skewed_cells, "cell", "left").select(
        *entries.columns, tile
    )


def _verify_candidate_pairs(tile: pa.Table, distance: int) -> pa.Table:
    nodes, node_idx = np.unique(tile["node"].to_numpy(), return_inverse=True)
    fingerprints = nodes.view(np.uint64)
    roots = np.arange(len(nodes))
    buckets = tile["bucket"].to_numpy()
    is_probe = tile["is_probe"].to_numpy()
    probe_rows = np.flatnonzero(is_probe)
    index_rows = np.flatnonzero(~is_probe)
    index_rows = index_rows[np.argsort(buckets[index_rows])]
    offsets = np.searchsorted(buckets[index_rows], buckets[probe_rows], "left")
    counts = (
        np.searchsorted(buckets[index_rows], buckets[probe_rows], "right") - offsets
    )
    batch_size = max(1, _PAIRS_PER_BATCH // counts.max(initial=1))
    for start in range(0, len(probe_rows), batch_size):
        batch = slice(start, start + batch_size)
        n = counts[batch]
        left = node_idx[probe_rows[batch]].repeat(n)
        right = node_idx[
            index_rows[
                (offsets[batch] - n.cumsum() + n).repeat(n) + np.arange(len(left))
            ]
        ]
        is_match = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= distance
        )
        union_sets(roots, left[is_match], right[is_match])
    return build_star_links(nodes, roots)


def _to_uint64(batch: pa.RecordBatch) -> np.ndarray:
    return batch["node"].to_numpy().view(np.uint64)


def _bits(fingerprints: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.int64)[:, None] >> positions & 1


def _project_bits(fingerprints: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return _bits(fingerprints, positions) @ (1 << np.arange(len(positions)))
