"""Task-local search of a shard of target blocks, so only each subject's top rows are shuffled."""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from venuelens.functions.vectors import to_matrix
from venuelens.operators.ranking import RANKING_SCALE
from venuelens.retrieval.blocks import top_k_in_block, tie_safe_thresholds
from venuelens.retrieval.geometry import SpaceTransform, score_upper_bounds

_RESULT_SCHEMA = pa.schema(
    {"subject_id": pa.int64(), "target_id": pa.int64(), "score": pa.float64()}
)


class Shelf:
    """A shard of blocks whose targets are indexed in id order, so ties can be broken by index."""

    def __init__(
        self,
        blocks: Sequence[Mapping[str, pa.Scalar]],
        transform: SpaceTransform,
        rounded: bool,
    ):
        self._frame, self._rounded = transform, rounded
        block_targets = [block["targets"].values for block in blocks]
        sizes = list(map(len, block_targets))
        ids = pa.concat_arrays(
            [targets.field("target_id") for targets in block_targets]
        )
        order = pc.sort_indices(ids).to_numpy()
        self._ids = ids.take(order)
        self._cells = np.repeat([block["cell"].as_py() for block in blocks], sizes)[
            order
        ]
        self._blocks = defaultdict(list)
        block_indices = np.split(np.argsort(order), np.cumsum(sizes))
        for block, targets, indices in zip(blocks, block_targets, block_indices):
            box = [block[bound].values.to_numpy() for bound in ("low", "high")]
            self._blocks[block["cell"].as_py()].append(
                (_replace_ids_with_indices(targets, indices), box)
            )

    def best(
        self,
        subjects: pa.StructArray,
        thresholds: np.ndarray,
        probes: Iterable[tuple[int, np.ndarray]],
    ) -> pa.RecordBatch:
        """Return each subject's top ``depth`` targets that meet its threshold in the probed cells.

        Each probe is a cell id and the indices of the subjects that search it. Thresholds are
        raised as the top-k lists fill up, which prunes more of the later blocks.
        """
        coords = self._frame.place_queries(to_matrix(subjects.field("features")))
        depths = subjects.field("depth").to_numpy()
        thresholds = thresholds.copy()
        indexed_subjects = _replace_ids_with_indices(subjects, np.arange(len(subjects)))
        candidates = []
        n_new = 0
        total_depth = depths.sum()
        for cell, subject_indices in probes:
            for targets, box in self._blocks[cell]:
                active = subject_indices[
                    score_upper_bounds(coords[subject_indices], *box)
                    >= thresholds[subject_indices]
                ]
                if not len(active):
                    continue
                active_subjects = indexed_subjects.take(active)
                for batch in top_k_in_block(
                    active_subjects, thresholds[active], targets, self._rounded
                ):
                    candidates.append(batch)
                    n_new += len(batch)
                if n_new >= total_depth:
                    candidates = [self._leading(candidates, depths, thresholds)]
                    n_new = 0
        subject_idx, target_idx, scores = self._leading(
            candidates, depths, thresholds
        ).columns
        return pa.record_batch(
            {
                "subject_id": subjects.field("subject_id").take(subject_idx),
                "target_id": self._ids.take(target_idx),
                "score": scores,
                "cell": self._cells[target_idx.to_numpy()],
            }
        )

    def _leading(
        self,
        candidates: list[pa.RecordBatch],
        depths: np.ndarray,
        thresholds: np.ndarray,
    ) -> pa.RecordBatch:
        """Keep each subject's top ``depth`` rows, raising ``thresholds`` in place for full lists."""
        subjects, targets, scores = (
            c.to_numpy()
            for c in pa.Table.from_batches(candidates, _RESULT_SCHEMA).columns
        )
        sort_scores = np.rint(scores * RANKING_SCALE) if self._rounded else scores
        order = np.lexsort((targets, -sort_scores, subjects))
        counts = np.bincount(subjects)
        sorted_subjects = subjects[order]
        slots_left = (
            depths[sorted_subjects]
            - np.arange(len(subjects))
            + (np.cumsum(counts) - counts)[sorted_subjects]
        )
        kth_idx = order[slots_left == 1]
        top_idx = order[slots_left > 0]
        np.maximum.at(
            thresholds,
            subjects[kth_idx],
            tie_safe_thresholds(scores[kth_idx], self._rounded),
        )
        return pa.record_batch(
            [subjects[top_idx], targets[top_idx], scores[top_idx]],
            schema=_RESULT_SCHEMA,
        )


def _replace_ids_with_indices(
    records: pa.StructArray, indices: np.ndarray
) -> pa.StructArray:
    """Return ``records`` with the first field (the id) replaced by ``indices``."""
    names = [field.name for field in records.type]
    return pa.StructArray.from_arrays([indices, *records.flatten()[1:]], names)
