"""Find near-duplicate embeddings with a sharded proximity graph and a brute-force recall audit."""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
)

from venuelens.limits import BROADCAST_BYTES
from venuelens.llm.components import add_component_ids
from venuelens.llm.proximity_graph import chunk_row_indices
from venuelens.llm.vector_cells import to_unit_vectors, assign_cells
from venuelens.llm.vector_links import GraphOptions, graph_links
from venuelens.operators.skew import skew_join
from venuelens.sources.scratch import (
    release_scratch_tables,
    materialize,
    materialize_for_join,
    materialize_measured,
)

# Two content hashes identify a vector. The first doubles as a deterministic random number.
_CONTENT = ["draw", "check"]
_IS_USABLE = """exists(vector, x -> x != 0)
    AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('Infinity'))"""

# The audit sample grows until its linked vectors, each weighted by 1 / group size, sum to this
# many groups. That requires at least 1,000 vectors, and even a large group contributes at most 1.
_AUDITED_GROUPS = 500

# The configured probe count is not scaled until the number of cells exceeds this.
_FEW_CELLS = 16


@dataclass(frozen=True)
class VectorGroups:
    """Grouping result with one row per vector, and the link recall measured on the audit sample."""

    rows: DataFrame
    recall: float


def group_embeddings(
    embeddings: DataFrame,
    min_cosine: float = 0.9,
    min_recall: float = 0.95,
    audit_rows: int = 2000,
    options: GraphOptions = GraphOptions(),
) -> VectorGroups:
    """Group vectors by linking pairs whose float64 cosine similarity is at least ``min_cosine``.

    Every vector is indexed and queried, with a probe count that scales with the number of cells,
    and every link is verified. A recall audit compares blocks of about ``audit_rows`` vectors with
    all others until it covers enough linked groups or every vector, so it costs more when links
    are rare. While per-link, per-vector or per-group recall is below ``min_recall``, the search is
    retried with double the probe count and beam width.

    Each output row has ``vec_id``, ``n_links`` (links to other rows), ``component_id`` (the
    smallest id in its connected component) and ``kept`` (whether it has that id). Null, empty and
    zero vectors, and vectors with a null or non-finite element, are never linked. Vectors only
    link within the same dimension. Duplicate rows link to each other. A row with a null id can be
    linked but is never kept. Other columns are ignored.
    """
    if not -1 < min_cosine < 1:
        raise ValueError(
            "The least cosine of a link must lie strictly between -1 and 1."
        )
    hashed_df = embeddings.selectExpr(
        "vec_id",
        "embedding AS vector",
        "xxhash64(embedding) draw",
        "xxhash64(1, embedding) check",
    )
    distinct_df = hashed_df.filter(_IS_USABLE).groupBy(*_CONTENT, "vector")
    distinct_df = distinct_df.agg(
        F.min("vec_id").alias("first_id"), count("*").alias("copies")
    )
    distinct_df = distinct_df.withColumn("node", monotonically_increasing_id())
    distinct_df, stats = materialize_measured(
        distinct_df, "distinct-vectors", n_numbers=F.sum(size("vector"))
    )
    # Target half a shard per cell so that few cells need to be split.
    n_points = stats["n_rows"]
    rows_per_cell = options.shard_rows / options.overlap / 2
    options = replace(
        options, probes=_scale_probes(options.probes, n_points / rows_per_cell)
    )
    audit = _RecallAudit(
        distinct_df, n_points, stats["n_numbers"] or 0, audit_rows, min_cosine
    )

    while True:
        n_cells = max(options.probes, options.overlap)
        points_df = assign_cells(
            distinct_df, n_points, rows_per_cell, options.fan_out, n_cells, min_cosine
        )
        links_df = _count_core_links(points_df).unionByName(
            graph_links(points_df, min_cosine, options)
        )
        link_counts_df = links_df.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        links_df = links_df.filter("node != other").drop("n_links")
        nodes_df = add_component_ids(distinct_df.drop("vector"), links_df)
        nodes_df = materialize(
            nodes_df.join(link_counts_df, "node", "left"), "vector-groups"
        )
        recall = audit.recall(nodes_df)
        is_exhaustive = (
            n_cells * rows_per_cell >= 2 * n_points
            and options.beam >= options.shard_rows
        )
        if recall >= min_recall or is_exhaustive:
            break
        release_scratch_tables(points_df, nodes_df)
        options = replace(options, probes=2 * n_cells, beam=2 * options.beam)

    release_scratch_tables(distinct_df, audit.linked, points_df)
    keys_df = hashed_df.selectExpr(
        "vec_id", f"IF({_IS_USABLE}, draw, NULL) AS draw", "check"
    )
    grouped_df = skew_join(keys_df, nodes_df, _CONTENT, "left").selectExpr(
        "vec_id",
        "coalesce(copies - 1, 0) + coalesce(n_links, 0) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
    )
    is_representative = expr("coalesce(vec_id = component_id, false)")
    return VectorGroups(grouped_df.withColumn("kept", is_representative), recall)


def _count_core_links(points_df: DataFrame) -> DataFrame:
    """Count the links within each core. A core is a clique, so no comparisons are needed."""
    members_df = points_df.filter("core >= 0").select("core", "node", "copies")
    cores_df = members_df.groupBy("core").agg(
        F.sum("copies").alias("size"), F.min("node").alias("other")
    )
    members_df = skew_join(members_df, materialize_for_join(cores_df, "cores"), "core")
    return members_df.selectExpr("node", "size - copies AS n_links", "other")


def _scale_probes(probes: int, n_cells: float) -> int:
    """Scale the probe count with log(``n_cells``), since smaller cells split more close pairs."""
    return math.ceil(probes * math.log(max(n_cells, _FEW_CELLS), _FEW_CELLS))


class _RecallAudit:
    """Estimates search recall from the exact links of random vector blocks, sampled as needed."""

    def __init__(
        self,
        points_df: DataFrame,
        n_points: int,
        n_numbers: int,
        rows_per_block: int,
        min_cosine: float,
    ):
        self._points = points_df
        self._min_cosine = min_cosine
        self._n_blocks = max(1, math.ceil(n_points / rows_per_block))
        self._n_done = 1
        broadcast_fraction = BROADCAST_BYTES.of(points_df.sparkSession) / max(
            1, 8 * (n_numbers + n_points)
        )
        self._blocks_at_once = max(1, int(broadcast_fraction * self._n_blocks))
        self.linked = self._compare(0, 1)

    def recall(self, nodes_df: DataFrame) -> float:
        """Estimate the recall of a search from its ``n_links`` and ``first_node`` results."""
        sizes = nodes_df.groupBy("first_node").agg(count("*").alias("n_members"))
        sizes = materialize(sizes.filter("n_members > 1"), "group-sizes")
        metrics = self._measure(nodes_df, sizes)
        while metrics.n_groups < _AUDITED_GROUPS and self._n_done < self._n_blocks:
            self._enlarge()
            metrics = self._measure(nodes_df, sizes)
        release_scratch_tables(sizes)
        # If the audit found no links, it has covered every vector, so there were none to miss.
        return metrics.recall if metrics.n_groups else 1.0

    def _measure(self, nodes_df: DataFrame, sizes: DataFrame) -> Row:
        """Return the minimum of per-link, per-vector and per-group recall, and the group count."""
        comparison_df = skew_join(
            self.linked.join(nodes_df, "node"), sizes, "first_node", "left"
        )
        # Even if the search split a group, its true size is at least a vector plus its neighbors.
        comparison_df = comparison_df.withColumn(
            "share", expr("1 / greatest(n_members, n_near + 1)")
        )
        link_recall_expr = "sum(n_links) / sum(n_true)"
        vector_recall_expr = "avg(n_links / n_true)"
        group_recall_expr = "sum(n_links / n_true * share) / sum(share)"
        recall_expr = f"least({link_recall_expr}, {vector_recall_expr}, {group_recall_expr}) AS recall"
        n_groups_expr = "coalesce(sum(share), 0) AS n_groups"
        return (
            comparison_df.fillna({"n_links": 0})
            .selectExpr(recall_expr, n_groups_expr)
            .first()
        )

    def _enlarge(self) -> None:
        """Double the audit sample, adding no more blocks than fit in one broadcast."""
        end = min(2 * self._n_done, self._n_done + self._blocks_at_once, self._n_blocks)
        previous_df = self.linked
        new_df = self._compare(self._n_done, end)
        self.linked, self._n_done = materialize(previous_df.union(new_df), "audit"), end
        release_scratch_tables(previous_df, new_df)

    def _compare(self, start: int, end: int) -> DataFrame:
        is_sampled = pmod("check", lit(self._n_blocks)).between(start, end - 1)
        return _count_exact_links(
            self._points.filter(is_sampled), self._points, self._min_cosine
        )


def _count_exact_links(
    sample_df: DataFrame, points_df: DataFrame, min_cosine: float
) -> DataFrame:
    """Materialize each sampled point's count of linked rows (``n_true``) and points (``n_near``)."""
    sample_by_dimension = dict(
        _group_by_dimension(sample_df.select("node", "vector").toArrow())
    )
    sample_broadcast = points_df.sparkSession.sparkContext.broadcast(
        sample_by_dimension
    )

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for dimension, (rows, vectors) in (
            group for batch in batches for group in _group_by_dimension(batch)
        ):
            if dimension not in sample_broadcast.value:
                continue
            query_rows, query_vectors = sample_broadcast.value[dimension]
            for chunk in chunk_row_indices(len(query_vectors)):
                nodes = query_rows["node"].to_numpy()[chunk]
                match_indices = np.flatnonzero(
                    query_vectors[chunk] @ vectors.T >= min_cosine
                )
                query_indices, neighbor_indices = np.divmod(match_indices, len(vectors))
                is_not_self = (
                    nodes[query_indices] != rows["node"].to_numpy()[neighbor_indices]
                )
                query_indices = query_indices[is_not_self]
                neighbor_indices = neighbor_indices[is_not_self]
                n_true = np.bincount(
                    query_indices,
                    rows["copies"].to_numpy()[neighbor_indices],
                    len(chunk),
                ).astype(int)
                n_near = np.bincount(query_indices, minlength=len(chunk))
                counts_batch = pa.record_batch(
                    {"node": nodes, "n_true": n_true, "n_near": n_near}
                )
                yield counts_batch.filter(n_true > 0)

    counts_df = points_df.select("node", "copies", "vector")
    counts_df = counts_df.mapInArrow(count_links, "node long, n_true long, n_near long")
    aggregations = (F.sum(name).alias(name) for name in ("n_true", "n_near"))
    counts_df = materialize(counts_df.groupBy("node").agg(*aggregations), "audit")
    sample_broadcast.destroy()
    return counts_df


def _group_by_dimension(rows: pa.Table | pa.RecordBatch) -> Iterator[tuple[int, tuple]]:
    """Yield each vector dimension with the non-vector columns and unit vectors of its rows."""
    dimensions = pc.list_value_length(rows["vector"]).to_numpy()
    for dimension in np.unique(dimensions).tolist():
        group = rows.filter(dimensions == dimension)
        yield dimension, (
            group.drop_columns("vector"),
            to_unit_vectors(group["vector"]),
        )
