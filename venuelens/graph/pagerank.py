"""Two PageRank variants: a quick approximation for leaderboards, and a fully converged one.

Both return ``(id, pagerank)`` for all vertices, normalized to a mean of 1.
"""

from collections.abc import Callable
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, expr, lit

from venuelens.graph.friends import FriendGraph
from venuelens.graph.propagation import sending_along
from venuelens.operators.skew import Salting, skew_join
from venuelens.sources.scratch import (
    release_scratch_tables,
    materialize,
    materialize_measured,
)

RESET_PROBABILITY = 0.15

# Prevents a delta that equals the tolerance, up to floating-point error, from being propagated.
_EPSILON = 1e-12
_STEPS_PER_CHECKPOINT = 8


def quick_pagerank(
    graph: FriendGraph, tolerance: float = 0.1, reset: float = RESET_PROBABILITY
) -> DataFrame:
    """Approximate PageRank by propagating only deltas above ``tolerance``, as GraphX does.

    Propagation stops after a few iterations. That is accurate enough to find the top users, but
    not to rank ordinary users against each other.
    """
    if tolerance <= 0:
        raise ValueError("The tolerance must be positive.")
    is_active = col("delta") > tolerance + _EPSILON
    incoming_delta = (F.sum(col("delta") * col("share")) * (1 - reset)).alias("delta")
    deltas = [graph.vertices.select("id", lit(reset).alias("delta"))]
    n_vertices = graph.vertices.count()
    total_rank = reset * n_vertices
    degrees = materialize(graph.edges.groupBy("src").count(), "out-degrees")
    salting = Salting.measure(graph.edges, "src", sizes=degrees)
    normalized_edges = salting.join(graph.edges, degrees).selectExpr(
        "src", "dst", "1D / count AS share"
    )
    with sending_along(normalized_edges, salting) as send_messages:
        while True:
            messages = send_messages(deltas[-1].filter(is_active))
            next_delta = (
                messages.groupBy("dst")
                .agg(incoming_delta)
                .withColumnRenamed("dst", "id")
            )
            delta, metrics = materialize_measured(
                next_delta, "deltas", n_active=count_if(is_active), total=F.sum("delta")
            )
            deltas.append(delta)
            total_rank += metrics["total"] or 0.0
            if not metrics["n_active"]:
                break
    pagerank = F.sum("delta") * n_vertices / total_rank
    return reduce(DataFrame.union, deltas).groupBy("id").agg(pagerank.alias("pagerank"))


def fan_weighted_edges(graph: FriendGraph) -> DataFrame:
    """Return the edges with the destination user's fan count as ``weight``."""
    fans = graph.vertices.select("id", col("fans").cast("double")).toDF("dst", "weight")
    return skew_join(graph.edges, fans, "dst")


def converged_pagerank(
    graph: FriendGraph,
    weighted_edges: DataFrame | None = None,
    max_error: float = 1e-3,
    reset: float = RESET_PROBABILITY,
) -> DataFrame:
    """Compute PageRank to within the relative error ``max_error`` for every vertex.

    If one more iteration would change no value by more than ``e * reset``, each value is within
    the relative error ``e`` of the solution. This bound is the stopping criterion, with a margin
    for the final normalization. Reduced-rank extrapolation is applied every few iterations, which
    saves more than half of the iterations on friend graphs.
    """
    if max_error <= 0:
        raise ValueError("The allowed error must be positive.")
    if weighted_edges is None:
        weighted_edges = graph.edges.withColumn("weight", lit(1.0))
    # Self-loops with a null share keep every vertex in each iteration and carry its earlier values.
    self_loops = graph.vertices.select("id", "id").toDF("src", "dst")
    edges = _shares(weighted_edges).unionByName(self_loops, allowMissingColumns=True)
    delta_threshold = reset * max_error / (2 + max_error)

    checkpoint = ranks = graph.vertices.select("id", lit(1.0).alias("value"))
    with sending_along(edges) as send_messages:
        while True:
            iterates, gram_matrix = _iterate(send_messages, ranks, reset)
            release_scratch_tables(checkpoint)
            checkpoint = iterates
            ranks, max_delta = _extrapolate(iterates, gram_matrix)
            if max_delta <= delta_threshold:
                mean = ranks.agg(avg("value")).scalar()
                return ranks.select("id", (col("value") / mean).alias("pagerank"))


def _shares(edges: DataFrame) -> DataFrame:
    """Normalize weights by each source's total, dropping edges without a positive weight."""
    positive_edges = edges.filter("weight > 0")
    totals = positive_edges.groupBy("src").agg(F.sum("weight").alias("total"))
    return skew_join(positive_edges, totals, "src").selectExpr(
        "src", "dst", "weight / total AS share"
    )


def _delta_expr(step: int) -> str:
    return f"(x{step + 1} - x{step})"


def _iterate(
    send_messages: Callable[[DataFrame], DataFrame], ranks: DataFrame, reset: float
) -> tuple[DataFrame, np.ndarray]:
    """Return the materialized iterates ``x0, x1, ...`` and the Gram matrix of their deltas."""
    steps = range(_STEPS_PER_CHECKPOINT)
    state = ranks.withColumnRenamed("value", "x0")
    for step in steps:
        previous_exprs = [
            f"max(if(share IS NULL, x{i}, NULL)) AS x{i}" for i in range(step + 1)
        ]
        next_expr = f"{reset}D + {1 - reset}D * coalesce(sum(x{step} * share), 0) AS x{step + 1}"
        aggregated = (
            send_messages(state)
            .groupBy("dst")
            .agg(*map(expr, [*previous_exprs, next_expr]))
        )
        state = aggregated.withColumnRenamed("dst", "id")
    lower_indices = np.tril_indices(_STEPS_PER_CHECKPOINT)
    products = ", ".join(
        f"coalesce(sum({_delta_expr(i)} * {_delta_expr(j)}), 0)"
        for i, j in zip(*lower_indices)
    )
    iterates, metrics = materialize_measured(
        state, "ranks", products=expr(f"array({products})")
    )
    gram_matrix = np.zeros((_STEPS_PER_CHECKPOINT, _STEPS_PER_CHECKPOINT))
    gram_matrix[lower_indices] = gram_matrix.T[lower_indices] = metrics["products"]
    return iterates, gram_matrix


def _extrapolate(
    iterates: DataFrame, gram_matrix: np.ndarray
) -> tuple[DataFrame, float]:
    """Return the combination of iterates with the smallest residual, and its largest vertex delta.

    Falls back to the last iterate if its total absolute delta is smaller, so extrapolation never
    converges more slowly than plain iteration.
    """
    identity = np.eye(len(gram_matrix))
    coeffs = np.linalg.solve(
        gram_matrix / (gram_matrix.trace() or 1) + 1e-12 * identity, identity.sum(0)
    )
    candidate_weights = [coeffs / coeffs.sum(), identity[-1]]
    residual_exprs = [
        " + ".join(
            f"{float(weight)!r}D * {_delta_expr(step)}"
            for step, weight in enumerate(weights)
        )
        for weights in candidate_weights
    ]
    norms = iterates.selectExpr(
        *[
            f"array(nvl(sum(abs({residual})), 0), nvl(max(abs({residual})), 0))"
            for residual in residual_exprs
        ]
    ).first()
    (_, max_delta), weights = min(
        zip(norms, candidate_weights), key=lambda candidate: candidate[0]
    )
    value_expr = " + ".join(
        f"{float(weight)!r}D * x{step + 1}" for step, weight in enumerate(weights)
    )
    return iterates.selectExpr("id", f"{value_expr} AS value"), max_delta
