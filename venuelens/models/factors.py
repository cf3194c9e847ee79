"""Latent-factor model with one vector per user and business, keyed by their original ids."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, desc, expr, lit, size

from venuelens.functions.vectors import dot, normalize_vector
from venuelens.limits import will_broadcast
from venuelens.operators.dictionaries import ENTITY_KINDS, OPPOSITE_KIND
from venuelens.operators.ranking import top_k_per_group
from venuelens.operators.skew import skew_join_dimensions
from venuelens.retrieval.best import best_targets
from venuelens.sources.stored import VersionedTable

USER_LISTS_SCHEMA = (
    "user_id string, recommendations array<struct<business_id string, score double>>"
)


def factor_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table for a saved model. ``idx`` holds the id encoding used in training."""
    schema = "kind string, entity_id string, idx bigint, n_ratings bigint, features array<double>"
    return VersionedTable(spark, path, schema, key=("kind", "entity_id"))


def union_entities(users: DataFrame, businesses: DataFrame) -> DataFrame:
    """Union both inputs, adding ``kind`` and renaming each one's first column to ``entity_id``."""
    users, businesses = (
        df.withColumnRenamed(df.columns[0], "entity_id").withColumn("kind", lit(kind))
        for kind, df in (("user", users), ("business", businesses))
    )
    return users.unionByName(businesses, allowMissingColumns=True)


@dataclass(frozen=True)
class FactorModel:
    """Scores user-business pairs by dot product, using ``factors (kind, entity_id, features)``."""

    factors: DataFrame
    rank: int

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, version: int | None = None
    ) -> "FactorModel":
        """Load a saved model, defaulting to the latest version."""
        table = factor_table(spark, path)
        if not table.exists():
            raise FileNotFoundError(f"No model has been saved at {path}.")
        factors = table.read(version)
        first_row = factors.select(size("features")).first()
        return cls(factors, first_row[0] if first_row else 0)

    def save(self, path: str, version: int | None = None) -> None:
        """Save the factors and their id dictionaries as a new version."""
        factor_table(self.factors.sparkSession, path).replace(self.factors, version)

    def vectors(self, kind: str, *columns: str) -> DataFrame:
        """Select ``<kind>_id``, ``features`` and any extra columns for users or businesses."""
        factors = self.factors.filter(col("kind") == kind)
        return factors.select(
            col("entity_id").alias(f"{kind}_id"), "features", *columns
        )

    def with_vectors(self, pairs: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``user_features`` and ``business_features`` onto user-business pairs."""
        # Shuffle rows that already carry a vector by user, as popular businesses would cause skew.
        kinds = (
            ENTITY_KINDS
            if will_broadcast(self.vectors("business"))
            else reversed(ENTITY_KINDS)
        )
        vectors = {
            f"{kind}_id": self.vectors(kind).withColumnRenamed(
                "features", f"{kind}_features"
            )
            for kind in kinds
        }
        return skew_join_dimensions(pairs, vectors, how)

    def predict(self, pairs: DataFrame, unknown: float | None = None) -> DataFrame:
        """Add ``prediction``. Cold-start pairs get ``unknown``, or are dropped if it is None."""
        joined = self.with_vectors(pairs, "inner" if unknown is None else "left")
        score = coalesce(
            dot("user_features", "business_features", self.rank), lit(unknown)
        )
        return joined.select(*pairs.columns, score.alias("prediction"))

    def recommend(
        self, k: int, users: DataFrame | None = None, excluded: DataFrame | None = None
    ) -> DataFrame:
        """Return the top ``k`` businesses per user as ``(user_id, rank, business_id, score)``.

        Covers all users unless ``users`` is given. Pairs in ``excluded`` are skipped.
        """
        return self._best_partners("user", k, users, excluded)

    def audiences(self, k: int, businesses: DataFrame | None = None) -> DataFrame:
        """Return the top ``k`` users per business as ``(business_id, rank, user_id, score)``.

        Covers all businesses unless ``businesses`` is given.
        """
        return self._best_partners("business", k, businesses, None)

    def similar_businesses(self, k: int) -> DataFrame:
        """Return each business's ``k`` nearest neighbors by cosine similarity, excluding itself."""
        if k < 1:
            raise ValueError("Lists need a positive length.")
        normalized = self.vectors("business").withColumn(
            "features", normalize_vector("features")
        )
        neighbors = best_targets(normalized, normalized, k + 1).filter(
            "subject_id != target_id"
        )
        nearest = top_k_per_group(
            neighbors, "subject_id", [desc("score"), "target_id"], k
        )
        clipped = nearest.withColumn("score", expr("greatest(-1D, least(1D, score))"))
        return clipped.toDF("business_id", "rank", "similar_id", "similarity")

    def _best_partners(
        self, kind: str, k: int, subset: DataFrame | None, excluded: DataFrame | None
    ) -> DataFrame:
        subject_id = f"{kind}_id"
        target_id = f"{OPPOSITE_KIND[kind]}_id"
        subjects = self.vectors(kind)
        if subset is not None:
            subjects = subjects.join(
                subset.select(subject_id).distinct(), subject_id, "left_semi"
            )
        if excluded is not None:
            excluded = excluded.select(subject_id, target_id)
        top_k = best_targets(subjects, self.vectors(OPPOSITE_KIND[kind]), k, excluded)
        return top_k.toDF(subject_id, "rank", target_id, "score")
