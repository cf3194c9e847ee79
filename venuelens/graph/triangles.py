"""Triangle counting on the friend graph, ignoring direction, duplicate edges and self-loops.

Each edge is oriented from its lower-degree to its higher-degree endpoint (Schank and Wagner,
2005; Suri and Vassilvitskii, 2011). With ``m`` edges, no vertex then has more than ``sqrt(2m)``
forward neighbors, regardless of its degree, and each triangle is found from exactly one vertex.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    collect_list,
    count,
    explode,
    explode_outer,
    expr,
    greatest,
    least,
    sort_array,
)

from venuelens.operators.sampling import DEFAULT_SEED
from venuelens.operators.skew import Salting, skew_join
from venuelens.sources.scratch import materialize, materialize_measured

# With this many closed wedges in a sample, the estimate's standard error is at most 2%.
_MIN_CLOSED_WEDGES = 2_500


@dataclass(frozen=True)
class Neighborhoods:
    """Vertex degrees ``(id, n_neighbors)`` and sorted forward adjacency lists ``(id, ahead)``."""

    degrees: DataFrame
    forward: DataFrame
    n_forward_wedges: int
    hubs: Salting

    @classmethod
    def of(cls, edges: DataFrame) -> "Neighborhoods":
        """Deduplicate ``(src, dst)`` edges as undirected pairs and orient them by degree."""
        endpoints = [least("src", "dst").alias("a"), greatest("src", "dst").alias("b")]
        undirected = materialize(
            edges.filter("src != dst").select(*endpoints).distinct(), "links"
        )
        degrees = (
            undirected.select(explode(array("a", "b")).alias("id"))
            .groupBy("id")
            .agg(count("*").alias("n_neighbors"))
        )
        degrees = materialize(degrees, "degrees")
        with_degrees = undirected
        salting = Salting.measure(undirected, "id", sizes=degrees)
        for endpoint in "ab":
            with_degrees = salting.keyed_by(endpoint).join(
                with_degrees, degrees.toDF(endpoint, f"degree_{endpoint}")
            )
        oriented = with_degrees.selectExpr(
            "if(degree_a <= degree_b, a, b) AS id",
            "if(degree_a <= degree_b, b, a) AS other",
        )
        forward, metrics = materialize_measured(
            oriented.groupBy("id").agg(
                sort_array(collect_list("other")).alias("ahead")
            ),
            "neighbors",
            n_wedges=F.sum(expr(_pair_count_expr("size(ahead)"))),
        )
        return cls(degrees, forward, metrics["n_wedges"] or 0, salting)

    def triangles(self) -> DataFrame:
        """Return one row per triangle, with its three vertices in the array ``corners``."""
        triples = (
            self._closed_links()
            .select("id", "second", explode_outer("thirds"))
            .dropna()
        )
        return triples.select(array(*triples.columns).alias("corners"))

    def triangle_counts(self) -> DataFrame:
        """Return ``n_triangles`` for each vertex that belongs to at least one triangle."""
        # Both endpoints count all of an edge's triangles at once; each third vertex counts one.
        edge_triangles = self._closed_links().selectExpr(
            "size(thirds) AS n_closed", "concat(array(id, second), thirds) AS corners"
        )
        vertices = edge_triangles.selectExpr(
            "n_closed", "posexplode_outer(corners) AS (position, id)"
        )
        n_triangles = expr("sum(if(position < 2, n_closed, 1)) AS n_triangles")
        return vertices.groupBy("id").agg(n_triangles).filter("n_triangles > 0")

    def clustering(self) -> DataFrame:
        """Return the degree, triangle count and clustering coefficient of non-isolated vertices."""
        counts = self.degrees.join(self.triangle_counts(), "id", "left").fillna(0)
        coefficient = expr(
            f"coalesce(try_divide(n_triangles, {_pair_count_expr('n_neighbors')}), 0D)"
        )
        return counts.withColumn("clustering", coefficient)

    def estimated_totals(self, seed: int = DEFAULT_SEED) -> DataFrame:
        """Return one row with exact ``n_links`` and ``n_wedges`` and estimated ``n_triangles``.

        Every triangle is exactly one closed forward wedge. The sample of these wedges grows until
        it contains enough closed ones, so a graph with few triangles ends up counted exactly.
        """
        stride = max(1, self.n_forward_wedges // (20 * _MIN_CLOSED_WEDGES))
        while (
            n_closed := self._closed_wedges(stride, seed)
        ) < _MIN_CLOSED_WEDGES and stride > 1:
            stride = max(1, stride * max(n_closed, 25) // (2 * _MIN_CLOSED_WEDGES))
        return self.degrees.selectExpr(
            "coalesce(sum(n_neighbors) DIV 2, 0) AS n_links",
            f"coalesce(sum({_pair_count_expr('n_neighbors')}), 0) AS n_wedges",
            f"{n_closed * stride}L AS n_triangles",
        )

    def _closed_links(self) -> DataFrame:
        """Return forward edges ``(id, second)`` with their common forward neighbors, ``thirds``."""
        wedge_centers = self.forward.filter("size(ahead) > 1")
        edges = wedge_centers.withColumn("second", explode("ahead"))
        joined = self.hubs.keyed_by("second").join(
            edges, self.forward.toDF("second", "beyond")
        )
        return joined.select(
            "id", "second", array_intersect("ahead", "beyond").alias("thirds")
        )

    def _closed_wedges(self, stride: int, seed: int) -> int:
        """Sample one in every ``stride`` forward wedges by index, and count the closed ones."""
        sampled = (
            self.forward.withColumn("n_wedges", expr(_pair_count_expr("size(ahead)")))
            .filter("n_wedges > 0")
            .withColumn(
                "wedge", expr(f"explode(sequence(0L, n_wedges - 1, {stride}L))")
            )
            .withColumn(
                "wedge", expr(f"wedge + pmod(xxhash64({seed}, id, wedge), {stride})")
            )
            .filter("wedge < n_wedges")
        )
        # Wedge index j * (j - 1) / 2 + i corresponds to neighbors i and j, for i < j.
        indexed = sampled.withColumn("j", expr("int((1 + sqrt(1 + 8 * wedge)) / 2)"))
        endpoints = indexed.selectExpr(
            f"ahead[int(wedge - {_pair_count_expr('j')})] AS a", "ahead[j] AS b"
        )
        edges = self.forward.select("id", explode("ahead").alias("other"))
        edges = edges.selectExpr("least(id, other) AS a", "greatest(id, other) AS b")
        return skew_join(endpoints, edges, ["a", "b"], "left_semi").count()


def _pair_count_expr(count_expr: str) -> str:
    return f"(bigint({count_expr}) * ({count_expr} - 1) DIV 2)"
