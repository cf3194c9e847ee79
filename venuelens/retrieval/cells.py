"""Search index that partitions targets into cells and is materialized once as two tables."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    lit,
    min_by,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from venuelens.functions.vectors import to_matrix
from venuelens.limits import ROWS_PER_TASK
from venuelens.operators.skew import skew_join
from venuelens.retrieval.geometry import SpaceTransform, find_best_split
from venuelens.sources.scratch import (
    release_scratch_tables,
    materialize,
    materialize_for_join,
)

BLOCK_KEY = ["group", "cell", "piece"]

# Caps the sample and per-group directory sizes. Past the cap, cells grow and span more blocks.
_MAX_CELLS = 1_024
_SAMPLES_PER_CELL = 32
_REPRESENTATIVES_PER_CELL = 16
_ROWS_PER_PACK = 4_096
# Approximate size of the target vectors searched by one task.
_SHARD_BYTES = 32 << 20
_CELL_SUMMARY_COLUMNS = ("low", "high", "center", "leaders")


@dataclass(frozen=True)
class Cells:
    """Index of each group's targets, partitioned into cells.

    ``blocks`` has one row per ``(group, cell, piece)``, where ``piece`` is a chunk of the cell.
    Each row holds a bounded array of ``targets`` sorted by id, their bounding box and centroid,
    and a few of the highest-norm vectors as representatives (``leaders``). Blocks of neighboring
    cells share a shard (``shelf``) of about ``shelf_size`` targets.
    """

    blocks: DataFrame
    frame: SpaceTransform
    shelf_size: int

    @classmethod
    def of(cls, targets: DataFrame, n_targets: int) -> "Cells":
        """Build the index from ``(group, target_id, features)`` rows.

        Splits are chosen from a sample, as in a range partitioner. All groups share one sequence
        of splits, and larger groups apply more of them.
        """
        n_cells = int(_cell_count(n_targets))
        sample = sample_rows(
            targets, "target_id", n_targets, n_cells * _SAMPLES_PER_CELL
        )
        sample_vectors = to_matrix(sample.toArrow()["features"])
        transform = SpaceTransform(sample_vectors)
        splits = _choose_splits(transform.place_targets(sample_vectors), n_cells)
        max_rows = ROWS_PER_TASK.of(targets.sparkSession)
        shard_size = min(max_rows, _SHARD_BYTES // max(1, sample_vectors[0].nbytes))

        def assign_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                coords = transform.place_targets(to_matrix(batch["features"]))
                cell_ids = np.zeros(len(coords), np.int64)
                cell_limits = _cell_count(batch["count"])
                for new_cell, (cell, axis, split_value) in enumerate(splits, start=1):
                    in_new_cell = (
                        (cell_ids == cell)
                        & (coords[:, axis] > split_value)
                        & (new_cell < cell_limits)
                    )
                    cell_ids[in_new_cell] = new_cell
                yield batch.drop_columns("count").append_column("cell", cell_ids)

        def build_block(block: pa.Table) -> pa.Table:
            block = block.sort_by("target_id")
            records = (
                block.select(["target_id", "features"])
                .to_struct_array()
                .combine_chunks()
            )
            vectors = to_matrix(block["features"])
            coords = transform.place_targets(vectors)
            representatives = vectors[
                np.argsort(-coords[:, vectors.shape[1]])[:_REPRESENTATIVES_PER_CELL]
            ]
            summary = (
                coords.min(axis=0),
                coords.max(axis=0),
                vectors.mean(axis=0),
                representatives.ravel(),
            )
            columns = {name: block[name][:1] for name in (*BLOCK_KEY, "shelf")}
            columns["size"] = [len(block)]
            columns["targets"] = pa.ListArray.from_arrays([0, len(block)], records)
            return pa.table(
                columns
                | {
                    name: [values]
                    for name, values in zip(_CELL_SUMMARY_COLUMNS, summary)
                }
            )

        with_group_sizes = skew_join(targets, targets.groupBy("group").count(), "group")
        assigned = with_group_sizes.mapInArrow(
            assign_cells, f"{targets.schema.toDDL()}, cell bigint"
        )
        assigned = materialize(assigned, "cells")
        dtypes = dict(targets.dtypes)
        schema = f"""group {dtypes["group"]}, cell bigint, piece bigint, shelf bigint, size bigint,
            targets array<struct<target_id: {dtypes["target_id"]}, features: {dtypes["features"]}>>,
            {", ".join(f"{name} array<double>" for name in _CELL_SUMMARY_COLUMNS)}"""
        counts = _with_cell_offsets(
            compute_chunk_counts(assigned, ["group", "cell"]), splits
        )
        shard = expr(
            f"(n_before + piece * n_rows DIV n_pieces) DIV {shard_size} AS shelf"
        )
        chunks = assign_chunks(assigned, counts, ["group", "cell"], "target_id")
        chunks = chunks.select(*assigned.columns, "piece", shard).groupBy(*BLOCK_KEY)
        blocks = materialize(chunks.applyInArrow(build_block, schema), "target-blocks")
        release_scratch_tables(assigned)
        return cls(blocks, transform, shard_size)

    def visited_by(self, probes: DataFrame) -> "Cells":
        """Return the index filtered to the ``(group, cell)`` keys present in ``probes``."""
        probed_cells = materialize_for_join(
            probes.select("group", "cell").distinct(), "visited-cells"
        )
        return replace(
            self,
            blocks=skew_join(
                self.blocks, probed_cells, probed_cells.columns, "left_semi"
            ),
        )

    def directories(self) -> DataFrame:
        """Return one row per group with a ``cells`` array of the metadata needed for routing.

        A cell's bounding box is exact. Its centroid and representatives come from its first
        chunk, which is a random subset of the cell.
        """
        cells = self.blocks.groupBy("group", "cell").agg(
            F.sum("size").alias("size"),
            collect_set("shelf").alias("shelves"),
            _elementwise_extreme("low", "least"),
            _elementwise_extreme("high", "greatest"),
            *(min_by(name, "piece").alias(name) for name in ("center", "leaders")),
        )
        sorted_cells = sort_array(collect_list(struct(*cells.columns[1:])))
        return cells.groupBy("group").agg(sorted_cells.alias("cells"))


def compute_chunk_counts(df: DataFrame, keys: list[str]) -> DataFrame:
    """Return ``n_rows`` per key and the chunk count (``n_pieces``) that keeps arrays bounded."""
    max_rows = min(_ROWS_PER_PACK, ROWS_PER_TASK.of(df.sparkSession))
    counts = df.groupBy(*keys).agg(count("*").alias("n_rows"))
    return counts.withColumn("n_pieces", ceil(col("n_rows") / max_rows))


def assign_chunks(
    df: DataFrame, counts: DataFrame, keys: list[str], id_column: str
) -> DataFrame:
    """Join the ``compute_chunk_counts`` output and hash each row into a chunk (``piece``)."""
    return skew_join(df, counts, keys).withColumn(
        "piece", pmod(xxhash64(id_column), "n_pieces")
    )


def sample_rows(df: DataFrame, key: str, n_rows: int, sample_size: int) -> DataFrame:
    """Sample at most ``sample_size`` of the ``n_rows`` rows by key hash, for tuning the search."""
    hash_bucket = pmod(xxhash64(lit("examples"), "group", key), lit(n_rows))
    return (
        df.filter(hash_bucket < 2 * sample_size)
        .orderBy(hash_bucket, key)
        .limit(sample_size)
    )


def _cell_count(n_targets: int | pa.Array) -> np.ndarray:
    return np.minimum(np.ceil(np.sqrt(n_targets) / 2), _MAX_CELLS)


def _with_cell_offsets(
    counts: DataFrame, splits: list[tuple[int, int, float]]
) -> DataFrame:
    """Add each cell's row offset (``n_before``), ordering cells after the cell they split from."""
    cell_order = [0]
    for new_cell, (cell, _, _) in enumerate(splits, start=1):
        cell_order.insert(cell_order.index(cell) + 1, new_cell)
    position = expr(f"array({', '.join(map(str, np.argsort(cell_order)))})[cell]")
    running_total = F.sum("n_rows").over(Window.partitionBy("group").orderBy(position))
    return materialize_for_join(
        counts.withColumn("n_before", running_total - col("n_rows")), "shelved"
    )


def _elementwise_extreme(column: str, func_name: str) -> Column:
    """Aggregate an array column element-wise with ``least`` or ``greatest``."""
    merge_expr = f"(a, b) -> zip_with(a, b, (x, y) -> {func_name}(x, y))"
    return expr(f"reduce(collect_list({column}), first({column}), {merge_expr})").alias(
        column
    )


def _choose_splits(coords: np.ndarray, n_cells: int) -> list[tuple[int, int, float]]:
    """Return ``(cell, axis, value)`` splits, each dividing the largest splittable cell.

    Points above the split value move to a new cell.
    """
    cell_ids = np.zeros(len(coords), dtype=np.int64)
    splits = []
    splittable_sizes = {0: len(coords)}
    while len(splits) + 1 < n_cells and max(splittable_sizes.values(), default=0) > 1:
        largest = max(splittable_sizes, key=splittable_sizes.get)
        axis, split_value = find_best_split(coords[cell_ids == largest])
        moved = np.flatnonzero((cell_ids == largest) & (coords[:, axis] > split_value))
        if 0 < len(moved) < splittable_sizes[largest]:
            splits.append((largest, axis, split_value))
            cell_ids[moved] = len(splits)
            splittable_sizes |= {
                largest: splittable_sizes[largest] - len(moved),
                len(splits): len(moved),
            }
        else:
            del splittable_sizes[largest]
    return splits
