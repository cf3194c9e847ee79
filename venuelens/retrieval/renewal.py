"""Incremental refresh of exact top-k lists after a small number of vectors have changed.

An unchanged target outside a subject's previous top k still ranks below the previous k-th entry.
An unchanged subject therefore only needs to be scored against the changed targets, provided its
merged list has k entries ranking at or above that cutoff. All other subjects are fully recomputed.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, struct

from venuelens.operators.ranking import top_k_per_group
from venuelens.operators.skew import skew_join
from venuelens.retrieval.best import best_targets
from venuelens.sources.scratch import materialize, materialize_for_join

# Above this fraction of changed targets, one full search is cheaper than two partial ones.
_MOST_MOVED = 0.25


def refresh_top_k_lists(
    previous_top_k: DataFrame,
    subjects: DataFrame,
    targets: DataFrame,
    changed_subjects: DataFrame,
    changed_targets: DataFrame,
    k: int,
) -> DataFrame:
    """Compute ``best_targets(subjects, targets, k)`` incrementally from its previous result.

    ``changed_subjects`` and ``changed_targets`` must contain every id whose vector was inserted,
    updated or deleted since ``previous_top_k`` was computed.
    """
    subjects = subjects.toDF("subject_id", "features")
    targets = targets.toDF("target_id", "features")
    changed_subjects = changed_subjects.toDF("subject_id")
    changed_targets = changed_targets.toDF("target_id")
    if changed_targets.count() > _MOST_MOVED * targets.count():
        return best_targets(subjects, targets, k)

    previous_top_k = previous_top_k.toDF("subject_id", "rank", "target_id", "score")
    retained = previous_top_k.join(changed_subjects, "subject_id", "left_anti")
    new_candidates = best_targets(
        subjects.join(changed_subjects, "subject_id", "left_anti"),
        targets.join(changed_targets, "target_id", "left_semi"),
        k,
    )
    candidates = new_candidates.unionByName(
        skew_join(retained, changed_targets, "target_id", "left_anti")
    )
    merged = top_k_per_group(candidates, "subject_id", [desc("score"), "target_id"], k)
    merged = materialize(merged, "merged-lists")
    stale_ids = materialize_for_join(
        _find_subjects_to_recompute(retained, merged, k), "unsure-subjects"
    )
    to_recompute = subjects.join(
        changed_subjects.union(stale_ids), "subject_id", "left_semi"
    )
    return merged.join(stale_ids, "subject_id", "left_anti").union(
        best_targets(to_recompute, targets, k)
    )


def _find_subjects_to_recompute(
    previous: DataFrame, merged: DataFrame, k: int
) -> DataFrame:
    """Return subjects that had k results and now have fewer, or a lower-ranking k-th entry."""
    sort_key = struct((-col("score")).alias("loss"), "target_id")
    before, after = (
        df.filter(col("rank") == k).select("subject_id", sort_key.alias(name))
        for name, df in (("before", previous), ("after", merged))
    )
    cutoffs = before.join(after, "subject_id", "left")
    return cutoffs.filter("after IS NULL OR after > before").select("subject_id")
