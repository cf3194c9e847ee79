"""Strongly connected components, computed by divide and conquer.

Each vertex is labeled with the minimum id among its ancestors and among its descendants. If the
two labels are equal, it belongs to that id's component; this usually removes the giant component
in the first pass. No component spans two different label pairs, so the remaining graph splits into
independent partitions. Those that fit in one task are solved locally, and larger ones are split
again. Ids are hashed, so a long chain of components is split at random and needs few passes.

If the labels converge slowly, the cycles found so far are contracted to single vertices and the
search restarts on the smaller graph, so very long paths do not cost one iteration per edge.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, pmod, struct, xxhash64

from venuelens.graph.friends import FriendGraph
from venuelens.graph.propagation import sending_along
from venuelens.limits import ROWS_PER_TASK, compute_task_count
from venuelens.operators.skew import skew_join, skew_join_dimensions
from venuelens.sources.scratch import (
    release_scratch_tables,
    materialize,
    materialize_measured,
)

_LABELS = ("ancestor", "descendant")
_HOPS_PER_CHECKPOINT = 5
# Maximum number of label checkpoints in the first pass. The limit doubles with each later pass.
_INITIAL_MAX_CHECKPOINTS = 3


def find_strong_components(
    graph: FriendGraph, max_passes: int | None = None
) -> DataFrame:
    """Return ``(id, user_id, component_id)`` for every vertex.

    A component is identified by its minimum user id. Raises ``RuntimeError`` rather than
    returning partial results if the algorithm does not converge within ``max_passes``.
    """
    # Hashing a single 64-bit value is a bijection, so the hashed ids cannot collide.
    edges = graph.edges.filter("src != dst").selectExpr(
        "xxhash64(src) src", "xxhash64(dst) dst"
    )
    vertex_roots = graph.vertices.select("id", "user_id", xxhash64("id").alias("root"))
    for merges in _iter_merge_passes(edges, max_passes):
        merged = skew_join(vertex_roots, merges.toDF("root", "merged"), "root", "left")
        vertex_roots = materialize(
            merged.selectExpr("id", "user_id", "nvl(merged, root) root"), "roots"
        )
    component_ids = vertex_roots.groupBy("root").agg(
        F.min("user_id").alias("component_id")
    )
    return skew_join(vertex_roots, component_ids, "root").select(
        "id", "user_id", "component_id"
    )


def summarize_components(graph: FriendGraph, components: DataFrame) -> DataFrame:
    """Return each component's size and its out-degree and in-degree in the condensation graph."""
    labels = materialize(components.select("id", "component_id"), "component-ids")
    lookups = {
        endpoint: labels.toDF(endpoint, f"{endpoint}_component")
        for endpoint in ("src", "dst")
    }
    cross_edges = skew_join_dimensions(graph.edges, lookups).filter(
        "src_component != dst_component"
    )
    component_edges = cross_edges.drop("src", "dst").distinct()
    count_cols = ["n_users", "n_links_out", "n_links_in"]
    edge_counts = component_edges.selectExpr(
        "stack(2, src_component, 0, 1, 0, dst_component, 0, 0, 1)"
    )
    partial_counts = labels.selectExpr("component_id", "1", "0", "0").union(edge_counts)
    return (
        partial_counts.toDF("component_id", *count_cols)
        .groupBy("component_id")
        .agg(*[F.sum(name).alias(name) for name in count_cols])
    )


def _iter_merge_passes(edges: DataFrame, max_passes: int | None) -> Iterator[DataFrame]:
    """Yield ``(id, root)`` mappings that, applied in order, leave one root per component."""
    is_small = col("n_edges") <= ROWS_PER_TASK.of(edges.sparkSession)
    for pass_index in islice(count(), max_passes):
        labels, converged = _propagate_labels(
            edges, _INITIAL_MAX_CHECKPOINTS << pass_index
        )
        partition_edges, metrics = materialize_measured(
            _filter_intra_partition_edges(edges, labels),
            "parts",
            n_small=count_if(is_small),
        )
        merges = labels.filter("ancestor = descendant").select("id", "ancestor")
        merges = merges.union(
            _solve_partitions_locally(
                partition_edges.filter(is_small), metrics["n_small"]
            )
        )
        if converged:
            edges = partition_edges.filter(~is_small).select("src", "dst")
            n_edges = metrics["n_rows"] - metrics["n_small"]
        else:
            merges = materialize(merges, "merges")
            edges, metrics = materialize_measured(
                _contract_edges(edges, merges), "contracted"
            )
            n_edges = metrics["n_rows"]
        yield merges
        if not n_edges:
            return
    raise RuntimeError(f"The components were not settled after {max_passes} passes.")


def _propagate_labels(edges: DataFrame, max_checkpoints: int) -> tuple[DataFrame, bool]:
    """Return each vertex's minimum known ``ancestor`` and ``descendant``, and a convergence flag."""
    # Ancestor labels propagate forward (1), descendant labels backward (-1), both on self-loops (0).
    arcs = edges.selectExpr(
        "stack(4, src, dst, 1, dst, src, -1, src, src, 0, dst, dst, 0) AS (src, dst, way)"
    ).distinct()
    labels = arcs.filter("way = 0").select("src", "src", "src").toDF("id", *_LABELS)
    min_aggs = [
        expr("min(if(way >= 0, ancestor, NULL))").alias("ancestor"),
        expr("min(if(way <= 0, descendant, NULL))").alias("descendant"),
        expr("min(if(way = 0, ancestor, NULL))").alias("old_ancestor"),
        expr("min(if(way = 0, descendant, NULL))").alias("old_descendant"),
    ]
    is_changed = expr("ancestor < old_ancestor OR descendant < old_descendant")
    checkpoint = labels
    with sending_along(arcs) as send_messages:
        for _ in range(max_checkpoints):
            for _ in range(_HOPS_PER_CHECKPOINT):
                labels = (
                    send_messages(labels)
                    .groupBy("dst")
                    .agg(*min_aggs)
                    .withColumnRenamed("dst", "id")
                )
            previous_checkpoint = checkpoint
            checkpoint, metrics = materialize_measured(
                labels, "labels", n_changed=count_if(is_changed)
            )
            release_scratch_tables(previous_checkpoint)
            if not metrics["n_changed"]:
                break
            labels = _shortcut_labels(checkpoint, checkpoint.filter(is_changed))
    return checkpoint.select("id", *_LABELS), not metrics["n_changed"]


def _shortcut_labels(labels: DataFrame, changed_labels: DataFrame) -> DataFrame:
    """Apply pointer jumping so that labels traverse long paths in a few iterations.

    A changed vertex sends its new ancestor to its previous descendant, and vice versa. Every vertex
    then takes its ancestor's ancestor and its descendant's descendant as its labels.
    """
    labels = labels.select("id", *_LABELS)
    messages = changed_labels.selectExpr(
        "stack(2, old_descendant, ancestor, NULL, old_ancestor, NULL, descendant)"
    )
    min_labels = (
        labels.union(messages)
        .groupBy("id")
        .agg(*[F.min(name).alias(name) for name in _LABELS])
    )
    lookups = {
        name: min_labels.select("id", name).toDF(name, f"next_{name}")
        for name in _LABELS
    }
    next_labels = skew_join_dimensions(labels, lookups).select(
        "id", "next_ancestor", "next_descendant"
    )
    return next_labels.toDF("id", *_LABELS)


def _filter_intra_partition_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Keep edges between unassigned vertices with equal labels, adding ``part`` and its edge count."""
    partitions = labels.filter("ancestor != descendant").select("id", struct(*_LABELS))
    out_edges = skew_join(edges, partitions.toDF("src", "part"), "src")
    intra_edges = skew_join(
        out_edges, partitions.toDF("dst", "part"), ["dst", "part"], "left_semi"
    )
    return skew_join(
        intra_edges,
        intra_edges.groupBy("part").agg(F.count("*").alias("n_edges")),
        "part",
    )


def _contract_edges(edges: DataFrame, merges: DataFrame) -> DataFrame:
    """Replace merged vertices with their roots, then drop self-loops and duplicate edges."""
    roots = {
        endpoint: merges.toDF(endpoint, f"{endpoint}_root")
        for endpoint in ("src", "dst")
    }
    remapped = skew_join_dimensions(edges, roots, "left").selectExpr(
        "nvl(src_root, src)", "nvl(dst_root, dst)"
    )
    return remapped.toDF("src", "dst").filter("src != dst").distinct()


def _solve_partitions_locally(edges: DataFrame, n_edges: int) -> DataFrame:
    """Compute ``(id, root)`` for partitions that each fit in a task, bucketing small ones together."""
    bucket = pmod(
        xxhash64("part"), lit(compute_task_count(edges.sparkSession, n_edges, 20_000))
    )
    buckets = edges.select(bucket.alias("bundle"), "src", "dst").groupBy("bundle")
    return buckets.applyInArrow(_compute_local_roots, "id long, root long")


def _compute_local_roots(edges: pa.Table) -> pa.Table:
    roots = kosaraju(zip(edges["src"].to_pylist(), edges["dst"].to_pylist()))
    return pa.table({"id": list(roots), "root": list(roots.values())})


def kosaraju(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    """Map each vertex of an in-memory graph to its component's root, using iterative DFS."""
    unvisited = defaultdict(list)
    predecessors = defaultdict(list)
    for src, dst in edges:
        unvisited[src].append(dst)
        predecessors[dst].append(src)

    postorder = []
    stack = [(vertex, False) for vertex in unvisited]
    while stack:
        vertex, is_expanded = stack.pop()
        if is_expanded:
            postorder.append(vertex)
        elif vertex in unvisited:
            stack.append((vertex, True))
            stack.extend((successor, False) for successor in unvisited.pop(vertex))

    roots = {}
    for root in reversed(postorder):
        reverse_stack = [root]
        while reverse_stack:
            vertex = reverse_stack.pop()
            if vertex not in roots:
                roots[vertex] = root
                reverse_stack.extend(predecessors[vertex])
    return roots
