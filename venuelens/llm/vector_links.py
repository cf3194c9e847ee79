"""Find links between similar vectors by building and searching a sharded proximity graph.

Every vector is indexed in the shards of its few nearest centroids. Each shard builds a
robust-pruned graph, and each vector's adjacency lists are merged across shards. Every vector then
queries the shards of its nearest centroids, using as entry points the medoid and, if it is in the
shard, itself. Tasks return link counts and star edges instead of all pairs, and both inputs of a
task are bounded in size.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    col,
    collect_list,
    count,
    expr,
    flatten,
    floor,
    pmod,
    posexplode,
)

from venuelens.llm.components import union_sets
from venuelens.llm.proximity_graph import (
    build_graph,
    find_medoid,
    build_padded_adjacency,
    range_search,
    chunk_row_indices,
)
from venuelens.llm.vector_cells import to_unit_vectors
from venuelens.operators.skew import skew_join
from venuelens.sources.scratch import (
    release_scratch_tables,
    materialize,
    materialize_for_join,
)

# Each cell is partitioned into one zone per core, and large zones are split further into parts.
_ZONE_KEY = ["cell", "zone"]
_SHARD_KEY = [*_ZONE_KEY, "part"]


@dataclass(frozen=True)
class GraphOptions:
    """Build and search parameters for the graph index.

    Each vector is indexed in ``overlap`` cells and searches ``probes`` cells with beam width
    ``beam``. A shard holds up to roughly ``shard_rows`` vectors, each with at most ``degree``
    edges, pruned with factor ``alpha``. Cells are split at most ``fan_out`` ways per level, using
    a sample of about 64 vectors per new cell. ``probes`` applies to up to 16 cells;
    ``group_embeddings`` adds that many again for each further 16-fold increase in the cell count.
    """

    overlap: int = 3
    probes: int = 3
    beam: int = 16
    shard_rows: int = 4096
    degree: int = 24
    alpha: float = 1.2
    fan_out: int = 1024


def graph_links(
    points: DataFrame, min_cosine: float, options: GraphOptions
) -> DataFrame:
    """Return rows of ``node``, its ``n_links`` found in one task, and a connected ``other`` node.

    ``points`` must have a unique ``node``, its ``vector``, a random ``draw``, a ``copies`` count
    and the columns added by ``assign_cells``. Each pair is counted once, weighted by the other
    node's ``copies``. Pairs within a core are skipped, as they are already known to be linked.
    """
    probes = points.select("*", posexplode("cells").alias("rank", "cell"))
    members = probes.filter(col("rank") < options.overlap).withColumn(
        "zone", col("core")
    )
    zones = materialize_for_join(
        _zone_split_counts(members, probes, options.shard_rows), "zones"
    )
    members = skew_join(members, zones, _ZONE_KEY).withColumn(
        "part", pmod("draw", "n_parts")
    )
    edges = members.select(*_SHARD_KEY, "node", "draw", "vector").groupBy(_SHARD_KEY)
    edges = edges.applyInArrow(
        lambda shard: _build_shard_graph(shard, options), "node long, near array<long>"
    )
    merged_neighbors = array_distinct(flatten(collect_list("near"))).alias("near")
    graph = materialize(edges.groupBy("node").agg(merged_neighbors), "proximity-graph")

    common_cols = [*_SHARD_KEY, "tile", "node", "draw", "copies", "cells", "vector"]
    index_side = members.join(graph, "node").withColumn(
        "tile", expr("explode(sequence(1, n_tiles))")
    )
    query_side = (
        skew_join(probes, zones, "cell")
        .filter("core < 0 OR core != zone")
        .withColumn("part", expr("explode(sequence(0, n_parts - 1))"))
        .withColumn("tile", pmod("draw", "n_tiles") + 1)
    )
    # Both sides derive from the same DataFrame, so re-alias the columns to avoid ambiguity.
    index_side = (
        index_side.select(*common_cols, "near")
        .toDF(*common_cols, "near")
        .groupBy(*_SHARD_KEY, "tile")
    )
    links = index_side.cogroup(
        query_side.select(common_cols).toDF(*common_cols).groupBy(*_SHARD_KEY, "tile")
    )
    links = links.applyInArrow(
        lambda shard, queries: _search_shard(shard, queries, min_cosine, options),
        "node long, n_links long, other long",
    )
    links = materialize(links, "vector-links")
    release_scratch_tables(zones, graph)
    return links


def _zone_split_counts(
    members: DataFrame, probes: DataFrame, shard_rows: int
) -> DataFrame:
    """Compute the number of member parts and query tiles that each zone is split into."""
    part_counts = members.groupBy(_ZONE_KEY).agg(
        ceil(count("*") / shard_rows).alias("n_parts")
    )
    query_counts = probes.groupBy("cell", "core").count()
    n_queries = F.sum(expr("IF(core < 0 OR core != zone, count, 0)"))
    n_tiles = (floor(n_queries / (2 * shard_rows)) + 1).alias("n_tiles")
    return (
        part_counts.join(query_counts, "cell")
        .groupBy(*_ZONE_KEY, "n_parts")
        .agg(n_tiles)
    )


def _build_shard_graph(shard: pa.Table, options: GraphOptions) -> pa.Table:
    shard = shard.sort_by("draw")
    nodes = shard["node"].to_numpy()
    points = to_unit_vectors(shard["vector"]).astype(np.float32)
    adjacency = build_graph(points, options.degree, options.alpha)
    is_edge = adjacency < len(nodes)
    offsets = np.append(0, is_edge.sum(axis=1).cumsum())
    neighbors = pa.ListArray.from_arrays(offsets, nodes[adjacency[is_edge]])
    return pa.table({"node": nodes, "near": neighbors})


def _search_shard(
    shard: pa.Table, queries: pa.Table, min_cosine: float, options: GraphOptions
) -> pa.Table:
    shard = shard.sort_by("draw")
    combined = pa.concat_tables(
        [side.select(["node", "draw", "copies"]) for side in (shard, queries)]
    )
    nodes, sort_keys, copies = (column.to_numpy() for column in combined.columns)
    n_links = np.zeros(len(combined), np.int64)
    roots = np.arange(len(combined))
    for query_idx, member_idx in _verified_pairs(shard, queries, min_cosine, options):
        query_idx = query_idx + len(shard)
        is_tie = sort_keys[query_idx] == sort_keys[member_idx]
        is_canonical = np.where(
            is_tie,
            nodes[query_idx] < nodes[member_idx],
            sort_keys[query_idx] < sort_keys[member_idx],
        )
        query_idx = query_idx[is_canonical]
        member_idx = member_idx[is_canonical]
        np.add.at(n_links, query_idx, copies[member_idx])
        np.add.at(n_links, member_idx, copies[query_idx])
        union_sets(roots, query_idx, member_idx)
    return pa.table({"node": nodes, "n_links": n_links, "other": nodes[roots]}).filter(
        n_links > 0
    )


def _verified_pairs(
    shard: pa.Table, queries: pa.Table, min_cosine: float, options: GraphOptions
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the query and shard row indices of linked pairs, verified in double precision.

    A pair that occurs in several cells is emitted only by the one whose centroid is nearest to
    the shard member.
    """
    if not len(shard) or not len(queries):
        return
    member_vectors = to_unit_vectors(shard["vector"])
    query_vectors = to_unit_vectors(queries["vector"])
    points = member_vectors.astype(np.float32)
    adjacency = _shard_adjacency(shard)
    index_in_shard = (
        pc.index_in(queries["node"], shard["node"]).fill_null(len(shard)).to_numpy()
    )
    entry_points = np.column_stack(
        [np.full(len(queries), find_medoid(points)), index_in_shard]
    )
    member_cells, probed_cells = (
        _to_matrix(side["cells"]) for side in (shard, queries)
    )
    is_nearer_cell = (member_cells == shard["cell"][0].as_py()).cumsum(axis=1) == 0
    for chunk in chunk_row_indices(len(queries)):
        chunk_vectors = query_vectors[chunk].astype(np.float32)
        hits = range_search(
            points,
            adjacency,
            chunk_vectors,
            entry_points[chunk],
            min_cosine,
            options.beam,
        )
        candidates = np.flatnonzero(hits.any(axis=0))
        is_linked = hits[:, candidates] & (
            query_vectors[chunk] @ member_vectors[candidates].T >= min_cosine
        )
        for cell_ids, is_nearer in zip(
            member_cells[candidates, : options.overlap].T, is_nearer_cell[candidates].T
        ):
            is_linked &= ~(
                is_nearer & (probed_cells[chunk, :, None] == cell_ids).any(axis=1)
            )
        rows, columns = np.nonzero(is_linked)
        yield chunk[rows], candidates[columns]


def _shard_adjacency(shard: pa.Table) -> np.ndarray:
    """Return the padded adjacency lists of the merged graph, limited to edges within this shard."""
    targets = (
        pc.index_in(pc.list_flatten(shard["near"]), shard["node"])
        .fill_null(-1)
        .to_numpy()
    )
    sources = np.arange(len(shard)).repeat(
        pc.list_value_length(shard["near"]).to_numpy()
    )
    return np.sort(
        build_padded_adjacency(sources[targets >= 0], targets[targets >= 0], len(shard))
    )


def _to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)
