"""Top-k two-hop targets, such as friends of friends or businesses rated by friends.

Targets rank by the number of paths ``subject -> via -> target``, then by the mean weight of the
second-hop edges, then by id. The number of paths through a hub is the product of its in-degree and
out-degree, so only paths through non-hub vertices are enumerated. Hubs are still fully counted:

* The hub contribution to a candidate pair is computed from the short hub lists of its endpoints.
* A target reached only through one set of hubs can be in the top k only if it is near the top of
  that set's own ranking. Subjects and targets with few hubs are therefore indexed by every subset
  of their hubs, and are never compared pairwise.
* That leaves the rare subjects and targets with many hubs. Those with the same hubs form an
  equivalence class, so they are compared once per combination of hubs.

The result is exact for any hub threshold.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_union,
    arrays_overlap,
    asc,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    getbit,
    isnull,
    lit,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    unhex,
    when,
)

from venuelens.limits import HUB_DEGREE, compute_task_count
from venuelens.operators.ranking import rounded_score_desc, join_top_n, top_k_per_group
from venuelens.operators.skew import Salting, skew_join, skew_join_dimensions
from venuelens.sources.scratch import materialize, materialize_measured

_ENDS = ["subject", "target"]

# Up to this many hubs, enumerating all their subsets is cheaper than pairwise comparison.
_FEW_HUBS = 6
_FEWEST_PATHS_PER_TASK = 50_000


def top_k_two_hop(
    first: DataFrame, second: DataFrame, excluded: DataFrame, k: int
) -> DataFrame:
    """Return each subject's top ``k`` targets as ``(subject, rank, target, n_paths, weight)``.

    ``first`` holds distinct ``(subject, via)`` edges and ``second`` distinct ``(via, target)``
    edges with a ``weight``. The ``(subject, target)`` pairs in ``excluded`` are never returned.
    """
    fan_out = second.groupBy("via").agg(count("*").alias("fan_out"))
    if hub_threshold := _find_hub_threshold(fan_out):
        hubs = materialize(fan_out.filter(col("fan_out") >= hub_threshold), "hubs")
        n_listed = _count_paths(first, fan_out.filter(col("fan_out") < hub_threshold))
        candidates = _candidates_with_hubs(first, second, excluded, hubs, n_listed, k)
    else:
        candidates = _merged(
            _join_paths(first, second), _count_paths(first, fan_out), excluded
        )
    scored = candidates.withColumn("weight", expr("weight / n_paths"))
    top_targets = top_k_per_group(scored, "subject", _ranking_order(), k)
    return top_targets.select("subject", "rank", "target", "n_paths", "weight")


def _find_hub_threshold(fan_out: DataFrame) -> int | None:
    """Return the minimum degree of a hub, or None if there are no hubs.

    Vertices above the configured degree become hubs in descending order of degree, until the hub
    count would exceed that degree. With ``m`` edges, hub lists and non-hub adjacency lists are then
    bounded by that setting or ``sqrt(m)``. At most ``sqrt(2m)`` distinct degrees are collected.
    """
    high_degree = fan_out.filter(col("fan_out") > HUB_DEGREE.of(fan_out.sparkSession))
    threshold, n_hubs = None, 0
    for degree, n_vertices in sorted(
        high_degree.groupBy("fan_out").count().collect(), reverse=True
    ):
        n_hubs += n_vertices
        if n_hubs > degree:
            break
        threshold = degree
    return threshold


def _ranking_order() -> list[Column]:
    return [desc("n_paths"), rounded_score_desc("weight"), asc("target")]


def _count_paths(first: DataFrame, fan_out: DataFrame) -> int:
    via_degrees = first.groupBy("via").count().join(fan_out, "via")
    return via_degrees.agg(expr("nvl(sum(count * fan_out), 0)")).first()[0]


def _join_paths(first: DataFrame, second: DataFrame) -> DataFrame:
    """Enumerate all paths with the other columns of both edges. Assumes no ``via`` is a hub."""
    out_edges = collect_list(struct(*second.drop("via").columns)).alias("onward")
    joined = skew_join(first, second.groupBy("via").agg(out_edges), "via")
    return joined.selectExpr(
        *first.drop("via").columns, "inline(onward)", "1L AS n_paths"
    )


def _merged(
    paths: DataFrame, n_listed: int, excluded: DataFrame, *of_pair: str
) -> DataFrame:
    """Aggregate the path count and total weight of each pair that is not excluded.

    The ``of_pair`` columns are constant across all paths of a pair, and are preserved.
    """
    exclusions = excluded.select(*_ENDS, lit(True).alias("is_excluded"))
    n_tasks = compute_task_count(
        paths.sparkSession, n_listed + exclusions.count(), _FEWEST_PATHS_PER_TASK
    )
    pairs = (
        paths.unionByName(exclusions, allowMissingColumns=True)
        # A pair's paths rarely start in the same task, so map-side aggregation would only spill.
        .repartition(n_tasks, *_ENDS)
        .groupBy(*_ENDS)
        .agg(
            F.sum("n_paths").alias("n_paths"),
            F.sum("weight").alias("weight"),
            bool_or("is_excluded").alias("is_excluded"),
            *(F.max(name).alias(name) for name in of_pair),
        )
    )
    return pairs.filter(isnull("is_excluded")).drop("is_excluded")


def _candidates_with_hubs(
    first: DataFrame,
    second: DataFrame,
    excluded: DataFrame,
    hubs: DataFrame,
    n_listed: int,
    k: int,
) -> DataFrame:
    """Return a superset of every subject's top ``k`` pairs, with their full path totals.

    The hub lists of both endpoints are joined to the edges, which are far fewer than the paths.
    """
    to_hubs = skew_join(first, hubs, "via")
    from_hubs = skew_join(second, hubs, "via")
    subjects = _collect_subject_hubs(to_hubs, excluded, k)
    targets = _collect_target_hub_steps(from_hubs)
    hub_lookups = {
        "subject": subjects.select("subject", "hubs"),
        "target": targets.select("target", "steps"),
    }
    candidates = _select_hub_candidates(subjects, targets, from_hubs).selectExpr(
        *_ENDS, "0L n_paths", "0D weight"
    )
    candidates, metrics = materialize_measured(candidates, "nominees")
    non_hub_paths = _join_paths(
        skew_join(first, hub_lookups["subject"], "subject", "left"),
        skew_join(
            skew_join(second, hubs, "via", "left_anti"),
            hub_lookups["target"],
            "target",
            "left",
        ),
    )
    paths = _add_shared_hub_totals(
        non_hub_paths.unionByName(skew_join_dimensions(candidates, hub_lookups, "left"))
    )
    paths = paths.drop("hubs", "steps")
    n_listed = n_listed + metrics["n_rows"]
    return _merged(paths, n_listed, excluded, "n_shared", "shared_weight").selectExpr(
        *_ENDS, "n_paths + n_shared AS n_paths", "weight + shared_weight AS weight"
    )


def _collect_subject_hubs(to_hubs: DataFrame, excluded: DataFrame, k: int) -> DataFrame:
    """Collect each subject's ``hubs``, largest first, and a ``depth`` of ``k`` plus exclusions."""
    sorted_hubs = sort_array(collect_list(struct("fan_out", "via")), asc=False)
    subjects = to_hubs.groupBy("subject").agg(sorted_hubs["via"].alias("hubs"))
    with_counts = subjects.join(excluded.groupBy("subject").count(), "subject", "left")
    depth = (coalesce("count", lit(0)) + k).alias("depth")
    subject_hubs = with_counts.select(
        "subject", "hubs", _hash_column("hubs").alias("subject_class"), depth
    )
    return materialize(subject_hubs, "hub-subjects")


def _collect_target_hub_steps(from_hubs: DataFrame) -> DataFrame:
    """Collect each target's incoming ``(via, weight)`` edges from hubs into ``steps``."""
    hub_edges = sort_array(collect_list(struct("via", "weight")))
    targets = from_hubs.groupBy("target").agg(hub_edges.alias("steps"))
    return materialize(
        targets.withColumn("target_class", _hash_column("steps")), "hub-targets"
    )


def _hash_column(column: Column | str) -> Column:
    return unhex(sha2(to_json(column), 256))


def _add_shared_hub_totals(pairs: DataFrame) -> DataFrame:
    """Add the count and total weight of the ``steps`` that start at one of the ``hubs``."""
    # Most pairs share no hub, so this cheap check skips both array traversals for them.
    has_shared_hub = arrays_overlap("hubs", "steps.via")
    n_shared = size(array_intersect("hubs", "steps.via"))
    shared_weight = expr(
        "aggregate(steps, 0D, (total, s) -> total + if(array_contains(hubs, s.via), s.weight, 0))"
    )
    return pairs.withColumns(
        {
            "n_shared": when(has_shared_hub, n_shared).otherwise(0),
            "shared_weight": when(has_shared_hub, shared_weight).otherwise(0.0),
        }
    )


def _select_hub_candidates(
    subjects: DataFrame, targets: DataFrame, from_hubs: DataFrame
) -> DataFrame:
    """Select, for each subject, the top targets from the rankings of its hub subsets and class."""
    single_hub = from_hubs.select(
        _hash_column(array("via")).alias("ranking"),
        "target",
        lit(1).alias("n_paths"),
        "weight",
    )
    multi_hub = (
        targets.filter(size("steps").between(2, _FEW_HUBS))
        .select("target", explode(_non_empty_subsets(col("steps"))).alias("shared"))
        .filter("size(shared) > 1")
        .select(
            _hash_column("shared.via"),
            "target",
            size("shared"),
            expr(
                "aggregate(shared.weight, 0D, (total, w) -> total + w) / size(shared)"
            ),
        )
    )
    rankings = single_hub.union(multi_hub).union(
        _rank_targets_by_hub_combination(subjects, targets)
    )
    hub_sets = when(size("hubs") <= _FEW_HUBS, _non_empty_subsets(sort_array("hubs")))
    hub_sets = hub_sets.otherwise(transform("hubs", lambda hub: array(hub)))
    ranking_keys = array_union(
        transform(hub_sets, _hash_column), array("subject_class")
    )
    requests = subjects.select(
        "subject", "depth", explode(ranking_keys).alias("ranking")
    )
    return join_top_n(
        requests, materialize(rankings, "hub-rankings"), "ranking", _ranking_order()
    )


def _non_empty_subsets(items: Column) -> Column:
    """Return all non-empty subsets of a short array, preserving element order."""
    masks = sequence(lit(1), F.pow(lit(2), size(items)).cast("int") - 1)
    return transform(
        masks, lambda mask: F.filter(items, lambda _, i: getbit(mask, i) == 1)
    )


def _rank_targets_by_hub_combination(
    subjects: DataFrame, targets: DataFrame
) -> DataFrame:
    """Return, per hub combination, the top targets of each class sharing two or more of its hubs.

    Only pairs in which at least one side has more than ``_FEW_HUBS`` hubs are generated.
    """
    combinations = (
        subjects.filter("size(hubs) > 1")
        .groupBy(col("subject_class").alias("ranking"), "hubs")
        .agg(F.max("depth").alias("depth"))
    )
    multi_hub_targets = targets.filter("size(steps) > 1")
    target_classes = multi_hub_targets.select("target_class", "steps").distinct()
    # Skip the combination's largest hub: any pair sharing two hubs also matches on a smaller one.
    probes = combinations.withColumn("via", expr("explode(slice(hubs, 2, size(hubs)))"))
    has_many_expr = (
        f"explode(IF(size(hubs) > {_FEW_HUBS}, array(true, false), array(true)))"
    )
    probes = probes.withColumn("has_many", expr(has_many_expr))
    target_classes = target_classes.withColumn("has_many", size("steps") > _FEW_HUBS)
    fan_out = HUB_DEGREE.of(probes.sparkSession)
    salting = Salting.measure(probes, "via", "has_many", matches_per_row=fan_out)
    matches = salting.join(
        probes, target_classes.withColumn("via", explode("steps.via"))
    )
    class_scores = (
        _add_shared_hub_totals(matches)
        .filter("n_shared > 1")
        .groupBy("ranking", "target_class", "depth")
        .agg(
            F.max("n_shared").alias("n_paths"),
            expr("max(shared_weight / n_shared) AS weight"),
        )
    )
    top_targets = join_top_n(
        class_scores, multi_hub_targets.drop("steps"), "target_class", ["target"]
    )
    return top_targets.select("ranking", "target", "n_paths", "weight")
