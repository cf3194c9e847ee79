"""Connected components of the near-duplicate graph, computed by iterative contraction.

In each iteration, every task contracts its links to star graphs, every node is mapped to its
smallest neighbor, and the links are relabeled to match. Node ids are rehashed each time, so the
number of iterations is logarithmic in the component size, even for long chains.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, struct, xxhash64

from venuelens.limits import ROWS_PER_TASK, compute_task_count
from venuelens.operators.skew import skew_join, skew_join_dimensions
from venuelens.sources.scratch import (
    release_scratch_tables,
    materialize,
    materialize_measured,
)

LINK_SCHEMA = "node long, other long"


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's sets in place. ``roots`` maps each element to its set's smallest member."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def build_star_links(nodes: np.ndarray, roots: np.ndarray) -> pa.Table:
    """Return one link from each non-root node to its root, which preserves connectivity."""
    is_non_root = nodes != nodes[roots]
    return pa.table({"node": nodes[is_non_root], "other": nodes[roots][is_non_root]})


def add_component_ids(nodes_df: DataFrame, links_df: DataFrame) -> DataFrame:
    """Add ``component_id``, the smallest ``first_id`` in each node's connected component.

    Also adds ``first_node``, the node with that id. Null ids sort last.
    """
    labels_df = _compute_component_labels(links_df)
    sort_key = struct(col("first_id").isNull(), "first_id", "node")
    members_df = labels_df.join(nodes_df.select("node", "first_id"), "node")
    representatives_df = materialize(
        members_df.groupBy("label").agg(F.min(sort_key).alias("first")), "first-members"
    )
    assignments_df = skew_join(labels_df, representatives_df, "label").drop("label")
    component_columns = {
        "component_id": coalesce("first.first_id", "first_id"),
        "first_node": coalesce("first.node", "node"),
    }
    return (
        nodes_df.join(assignments_df, "node", "left")
        .withColumns(component_columns)
        .drop("first")
    )


def _compute_component_labels(links_df: DataFrame) -> DataFrame:
    """Return a component label for every node that appears in a link."""
    spark = links_df.sparkSession
    max_links = ROWS_PER_TASK.of(spark)
    links_df, stats = materialize_measured(links_df, "links")
    labels_df = links_df.select(
        explode(array("node", "other")).alias("node")
    ).distinct()
    labels_df = labels_df.withColumn("label", col("node"))
    while stats["n_rows"]:
        # XXH64 is a bijection on 64-bit integers, so it reorders the nodes without collisions.
        hashed_df = links_df.select(
            *(xxhash64(name).alias(name) for name in ("node", "other"))
        )
        coalesced_df = hashed_df.coalesce(
            compute_task_count(spark, stats["n_rows"], smallest_task=max_links)
        )
        stars_df = coalesced_df.mapInArrow(
            lambda batches: _contract_partition_links(batches, max_links), LINK_SCHEMA
        )
        stars_df = materialize(stars_df, "stars")
        mapping_df = materialize(stars_df.groupBy("node").agg(F.min("other")), "moves")
        stale_dfs = (links_df, labels_df, stars_df, mapping_df)
        labels_df = labels_df.withColumn("label", xxhash64("label"))
        labels_df = materialize(_remap_nodes(labels_df, mapping_df, "label"), "labels")
        remaining_df = (
            _remap_nodes(stars_df, mapping_df, "node", "other")
            .filter("node != other")
            .distinct()
        )
        links_df, stats = materialize_measured(remaining_df, "links")
        release_scratch_tables(*stale_dfs)
    return labels_df


def _remap_nodes(df: DataFrame, mapping_df: DataFrame, *columns: str) -> DataFrame:
    joined_df = skew_join_dimensions(
        df, {name: mapping_df.toDF(name, f"new_{name}") for name in columns}, "left"
    )
    remapped_columns = {name: coalesce(f"new_{name}", name) for name in columns}
    return joined_df.withColumns(remapped_columns).select(df.columns)


def _contract_partition_links(
    batches: Iterator[pa.RecordBatch], max_links: int
) -> Iterator[pa.RecordBatch]:
    buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack(
            [buffer, [batch["node"].to_numpy(), batch["other"].to_numpy()]]
        )
        while buffer.shape[1] >= max_links:
            yield from _contract_to_stars(buffer[:, :max_links])
            buffer = buffer[:, max_links:]
    yield from _contract_to_stars(buffer)


def _contract_to_stars(links: np.ndarray) -> list[pa.RecordBatch]:
    nodes, endpoint_indices = np.unique(links, return_inverse=True)
    roots = np.arange(len(nodes))
    union_sets(roots, *endpoint_indices.reshape(links.shape))
    return build_star_links(nodes, roots).to_batches()
