"""Top-k targets per subject by dot product, implemented as a block join.

Subjects (the query vectors) are grouped into chunks of a few thousand. Each chunk is joined to its
group's cell directory, whose representative vectors give each subject a score threshold. Subjects
are then routed to the cells whose upper bound reaches that threshold. A chunk is shuffled once to
each shard that holds any of those cells, and each shard returns one top-k list per subject. The
same plan is used for all input sizes. If no cell can be pruned, exact search does score all pairs,
but one block at a time.

In column names, ``shelf`` is a target shard, ``piece`` is a chunk, ``pack`` is a subject chunk and
``crew`` is a bucket of subject chunks. ``depth`` is the number of candidates a subject needs.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, expr, isnull, lit, struct

from venuelens.functions.vectors import to_matrix
from venuelens.limits import get_shuffle_partitions
from venuelens.operators.ranking import rounded_score_desc, top_k_per_group
from venuelens.operators.skew import Salting, skew_join
from venuelens.retrieval.blocks import compute_score_thresholds
from venuelens.retrieval.cells import (
    Cells,
    sample_rows,
    assign_chunks,
    compute_chunk_counts,
)
from venuelens.retrieval.geometry import score_upper_bounds
from venuelens.retrieval.shelves import Shelf
from venuelens.sources.scratch import (
    materialize,
    materialize_for_join,
    materialize_measured,
)
from venuelens.sources.tables import create_small_df

# This sample size estimates recall to within about one percent.
_CALIBRATION_SUBJECTS = 256
_PAIRS_PER_TASK = 5_000_000
# Below this ratio, it is cheaper to materialize the routing table and prune unprobed cells.
_FEW_SUBJECTS_PER_TARGET = 0.001
_PAIR = ["subject_id", "target_id"]
# Chunks in a bucket share one copy of each shard. Its blocks have a null pack, so they sort first.
_MEETING = ["group", "shelf", "crew"]


def best_targets(
    subjects: DataFrame,
    targets: DataFrame,
    k: int,
    excluded: DataFrame | None = None,
    rounded: bool = False,
    recall: float = 1.0,
) -> DataFrame:
    """Return each subject's top ``k`` targets as ``(subject_id, rank, target_id, score)``.

    Both inputs have the schema ``(id, features)``. Float vectors are shuffled without upcasting,
    but scoring always uses double precision. ``excluded`` holds subject-target pairs to omit,
    whose targets must be in ``targets``. Scores are compared at six decimals if ``rounded``, and
    ties are broken by the smaller target id. A ``recall`` below 1 enables a faster approximate
    search in which about that fraction of the results are in the true top k; scores remain exact
    and the number of results per subject is unchanged.
    """
    subjects, targets = (df.select(lit(0), "*") for df in (subjects, targets))
    return _search(
        subjects, targets, ["subject_id"], k, excluded, rounded, recall
    ).drop("group")


def top_targets_per_group(subjects: DataFrame, targets: DataFrame, k: int) -> DataFrame:
    """Return each subject's top ``k`` targets within its group.

    Both inputs have the schema ``(group, id, features)``. The output has the schema
    ``(group, subject_id, rank, target_id, score)``.
    """
    rank_keys = ["group", "subject_id"]
    return _search(
        subjects, targets, rank_keys, k, excluded=None, rounded=False, recall=1.0
    )


def visits(
    packs: DataFrame, cells: Cells, rounded: bool, n_probes: int | None
) -> DataFrame:
    """Route subjects to the cells they must probe, returning one row per chunk, shard and cell.

    The ``subjects`` column holds indices into the subject records (``travelers``) and their score
    thresholds (``floors``), which are stored only in the first row of each chunk and shard.
    With ``n_probes``, a subject probes that many cells in descending order of mean score, or
    more if needed to reach ``depth`` candidates.
    """
    transform = cells.frame

    def select_cells(
        subjects: pa.StructArray, directory: pa.StructArray
    ) -> tuple[np.ndarray, ...]:
        queries = to_matrix(subjects.field("features"))
        depths = subjects.field("depth").to_numpy()
        if n_probes:
            order, cell_ranks = _rank_cells_by_mean_score(queries, directory)
            cumulative_sizes = directory.field("size").to_numpy()[order].cumsum(axis=1)
            probe_counts = np.maximum(
                n_probes, 1 + (cumulative_sizes < depths[:, None]).sum(axis=1)
            )
            return cell_ranks.T < probe_counts, np.full(len(queries), -np.inf)
        representatives = (
            directory.field("leaders")
            .flatten()
            .to_numpy()
            .reshape(-1, queries.shape[1])
        )
        thresholds = compute_score_thresholds(queries, depths, representatives, rounded)
        coords = transform.place_queries(queries)
        boxes = zip(
            to_matrix(directory.field("low")), to_matrix(directory.field("high"))
        )
        return (
            np.array(
                [
                    score_upper_bounds(coords, low, high) >= thresholds
                    for low, high in boxes
                ]
            ),
            thresholds,
        )

    def route_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_rows(batches):
            subjects = chunk["subjects"].values
            directory = chunk["cells"].values
            probe_mask, thresholds = select_cells(subjects, directory)
            cell_shards = directory.field("shelves")
            cell_indices = np.repeat(
                np.arange(len(directory)), cell_shards.value_lengths()
            )
            is_probed = probe_mask.any(axis=1)[cell_indices]
            cell_indices = cell_indices[is_probed]
            shards = cell_shards.flatten().to_numpy()[is_probed]
            for shard in np.unique(shards):
                probed_cells = cell_indices[shards == shard]
                is_routed = probe_mask[probed_cells].any(axis=0)
                shard_mask = probe_mask[probed_cells][:, is_routed]
                offsets = np.cumsum([0, *shard_mask.sum(axis=1)])
                first_row_offsets = [0] + [is_routed.sum()] * len(probed_cells)
                columns = [
                    *(
                        pa.repeat(chunk[name], len(probed_cells))
                        for name in ("group", "crew", "piece")
                    ),
                    np.full(len(probed_cells), shard),
                    directory.field("cell").take(probed_cells),
                    pa.ListArray.from_arrays(
                        offsets, pa.array(shard_mask.nonzero()[1], pa.int16())
                    ),
                    pa.ListArray.from_arrays(
                        first_row_offsets, subjects.filter(is_routed)
                    ),
                    pa.ListArray.from_arrays(first_row_offsets, thresholds[is_routed]),
                ]
                yield pa.record_batch(columns, list(fields))

    dtypes = dict(packs.dtypes)
    fields = {"group": dtypes["group"]} | dict.fromkeys(
        ("crew", "pack", "shelf", "cell"), "bigint"
    )
    fields |= {"subjects": "array<smallint>", "travelers": dtypes["subjects"]}
    fields |= {"floors": "array<double>"}
    with_directories = packs.join(
        materialize_for_join(cells.directories(), "cell-directories"), "group"
    )
    return with_directories.mapInArrow(
        route_chunks, ", ".join(map(" ".join, fields.items()))
    )


def _search(
    subjects: DataFrame,
    targets: DataFrame,
    rank_keys: list[str],
    k: int,
    excluded: DataFrame | None,
    rounded: bool,
    recall: float,
) -> DataFrame:
    if k < 1 or not 0 < recall <= 1:
        raise ValueError(
            "Lists need a positive length and a recall above 0 and up to 1."
        )
    spark = subjects.sparkSession
    subjects = subjects.toDF("group", "subject_id", "features").withColumn(
        "depth", lit(k)
    )
    if excluded is not None:
        # Over-fetch one candidate per excluded pair, since those may be filtered out later.
        excluded = excluded.toDF(*_PAIR)
        exclusion_counts = excluded.distinct().groupBy("subject_id").count()
        with_counts = subjects.join(exclusion_counts, "subject_id", "left")
        subjects = with_counts.withColumn("depth", expr("depth + nvl(count, 0)")).drop(
            "count"
        )
    subjects, subject_stats = materialize_measured(subjects, "subjects")
    targets = targets.toDF("group", "target_id", "features")
    targets, target_stats = materialize_measured(targets, "targets")
    n_subjects = subject_stats["n_rows"]
    n_targets = target_stats["n_rows"]
    schema = _scored_schema(subjects, targets)
    if not n_subjects or not n_targets:
        return _rank_top_k(
            create_small_df(spark, [], schema), rank_keys, k, rounded
        ).drop("cell")
    cells = Cells.of(targets, n_targets)
    n_cores = spark.sparkContext.defaultParallelism
    n_shards = math.ceil(n_targets / cells.shelf_size)

    def search_top_k(
        queries: DataFrame, n_queries: int, n_probes: int | None
    ) -> DataFrame:
        n_tasks = min(
            get_shuffle_partitions(spark), 1 + n_queries * n_targets // _PAIRS_PER_TASK
        )
        subjects_agg = collect_list(struct("subject_id", "features", "depth")).alias(
            "subjects"
        )
        counts = compute_chunk_counts(queries, ["group"])
        n_buckets = _subject_bucket_count(
            n_queries, n_targets, cells.shelf_size, min(n_tasks, n_cores)
        )
        bucket = expr(
            f"explode(sequence(0L, least(n_pieces, {n_buckets}) - 1)) AS crew"
        )
        chunks = assign_chunks(queries, counts, ["group"], "subject_id")
        chunks = (
            chunks.repartition(n_tasks, "group", "piece")
            .groupBy("group", "piece")
            .agg(subjects_agg)
        )
        chunks = chunks.withColumn("crew", col("piece") % n_buckets)
        routed = visits(chunks, cells, rounded, n_probes)
        n_shard_copies = n_buckets * n_shards
        required_cells = cells
        if n_queries < _FEW_SUBJECTS_PER_TARGET * n_targets:
            routed = materialize(routed, "visits")
            required_cells = cells.visited_by(routed)
        colocated = _colocate_with_shards(
            routed,
            required_cells,
            counts.select("group", bucket),
            n_buckets,
            n_shard_copies,
        )
        scored = _scored(colocated, cells, rounded, schema)
        candidates = (
            scored
            if excluded is None
            else _drop_excluded_pairs(scored, excluded, n_shards)
        )
        return _rank_top_k(candidates, rank_keys, k, rounded)

    if recall == 1:
        return search_top_k(subjects, n_subjects, None).drop("cell")
    sample = sample_rows(subjects, "subject_id", n_subjects, _CALIBRATION_SUBJECTS)
    ground_truth = search_top_k(sample, _CALIBRATION_SUBJECTS, None).join(
        sample, "subject_id"
    )
    return search_top_k(
        subjects, n_subjects, _estimate_probe_count(recall, ground_truth, cells)
    ).drop("cell")


def _subject_bucket_count(
    n_subjects: int, n_targets: int, shard_size: int, n_tasks: int
) -> int:
    """Return a bucket count that keeps buckets within the shard size and all ``n_tasks`` busy."""
    n_shards = math.ceil(n_targets / shard_size)
    return max(math.ceil(n_subjects / shard_size), math.ceil(n_tasks / n_shards))


def _colocate_with_shards(
    routed: DataFrame,
    cells: Cells,
    buckets: DataFrame,
    n_buckets: int,
    n_shard_copies: int,
) -> DataFrame:
    """Partition by shard and bucket, with target blocks first and then routed rows by chunk."""
    blocks = cells.blocks.select("group", "shelf", "cell", "targets", "low", "high")
    replicated = skew_join(blocks, materialize_for_join(buckets, "crews"), "group")
    n_tasks = min(n_shard_copies, get_shuffle_partitions(routed.sparkSession))
    partition_id = expr(
        f"int(pmod(hash(group) + shelf * {n_buckets} + crew, {n_tasks}))"
    )
    colocated = replicated.unionByName(
        routed, allowMissingColumns=True
    ).repartitionById(n_tasks, partition_id)
    return colocated.sortWithinPartitions(*_MEETING, "pack", "cell")


def _scored(met: DataFrame, cells: Cells, rounded: bool, schema: str) -> DataFrame:
    """Return each subject's top targets in every shard it was colocated with in ``met``."""
    transform = cells.frame

    def search_shard(
        shard_rows: Iterable[dict[str, pa.Scalar]],
    ) -> Iterator[pa.RecordBatch]:
        """Search one shard for one bucket.

        The shard retains its input Arrow batches in memory, so it must not outlive this call.
        """
        chunks = (list(rows) for _, rows in groupby(shard_rows, itemgetter("pack")))
        shard = Shelf(next(chunks), transform, rounded)
        for rows in chunks:
            probes = (
                (row["cell"].as_py(), row["subjects"].values.to_numpy()) for row in rows
            )
            subjects = rows[0]["travelers"].values
            thresholds = rows[0]["floors"].values.to_numpy()
            top_k = shard.best(subjects, thresholds, probes)
            yield top_k.append_column("group", pa.repeat(rows[0]["group"], len(top_k)))

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, shard_rows in groupby(_iter_rows(batches), itemgetter(*_MEETING)):
            yield from search_shard(shard_rows)

    return met.mapInArrow(score_partition, schema)


def _drop_excluded_pairs(
    scored: DataFrame, excluded: DataFrame, n_shards: int
) -> DataFrame:
    """Drop excluded pairs, reusing the shuffle by subject that ranking already requires.

    If any subject is a skewed key, fall back to an anti join on the subject-target pair.
    """
    salting = Salting.measure(excluded, "subject_id", matches_per_row=n_shards)
    if salting.heavy_keys is not None:
        return scored.join(excluded.distinct(), _PAIR, "left_anti")
    exclusions = excluded.na.drop().withColumn("is_barred", lit(True))
    combined = scored.unionByName(exclusions, allowMissingColumns=True).repartition(
        "subject_id"
    )
    flagged = combined.withColumn(
        "is_barred", F.max("is_barred").over(Window.partitionBy(*_PAIR))
    )
    return flagged.filter(isnull("is_barred")).drop("is_barred")


def _scored_schema(subjects: DataFrame, targets: DataFrame) -> str:
    dtypes = dict(subjects.dtypes + targets.dtypes) | {
        "score": "double",
        "cell": "bigint",
    }
    return ", ".join(
        f"{name} {dtypes[name]}" for name in (*_PAIR, "score", "cell", "group")
    )


def _rank_top_k(
    scored: DataFrame, rank_keys: list[str], k: int, rounded: bool
) -> DataFrame:
    order = [rounded_score_desc("score") if rounded else desc("score"), "target_id"]
    top_k = top_k_per_group(scored, rank_keys, order, k)
    return top_k.select("group", "subject_id", "rank", "target_id", "score", "cell")


def _estimate_probe_count(recall: float, ground_truth: DataFrame, cells: Cells) -> int:
    """Estimate the probes per subject needed to reach ``recall`` from a sample's exact results."""
    ground_truth = ground_truth.select("features", "cell").toArrow()
    if not ground_truth.num_rows:
        return 1
    directory = cells.directories().toArrow()["cells"][0].values
    _, cell_ranks = _rank_cells_by_mean_score(
        to_matrix(ground_truth["features"]), directory
    )
    hit_ranks = cell_ranks[
        np.arange(len(ground_truth)),
        np.searchsorted(directory.field("cell"), ground_truth["cell"]),
    ]
    return 1 + int(np.quantile(hit_ranks, recall, method="higher"))


def _rank_cells_by_mean_score(
    queries: np.ndarray, directory: pa.StructArray
) -> tuple[np.ndarray, np.ndarray]:
    """For each query, return the cell indices by descending mean score and each cell's rank."""
    order = np.argsort(-queries @ to_matrix(directory.field("center")).T, kind="stable")
    return order, np.argsort(order)


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict[str, pa.Scalar]]:
    for batch in batches:
        names = batch.schema.names
        yield from (dict(zip(names, values)) for values in zip(*batch.columns))
