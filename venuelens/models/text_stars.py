"""Predict star ratings from review text, without requiring any user or business history."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, greatest, least, lit

from venuelens.functions.text import remove_words, split_words
from venuelens.operators.ratings import HIGHEST_STARS, LOWEST_STARS
from venuelens.sources.scratch import release_scratch_tables, materialize_measured

# Ridge penalty in units of reviews: it shrinks rare-term weights and weakens as the data grows.
_PRIOR_REVIEWS = 1.0


@dataclass(frozen=True)
class TextStarsModel:
    """Ridge regression on hashed term counts. ``regression`` is None without training data."""

    stop_words: frozenset[str]
    regression: LinearRegressionModel | None

    @classmethod
    def fit(
        cls,
        reviews: DataFrame,
        stop_words: Collection[str],
        n_features: int = 1 << 16,
        iterations: int = 15,
    ) -> "TextStarsModel":
        """Fit on the ``text`` and ``stars`` of all reviews, in up to ``iterations`` L-BFGS steps.

        Terms are hashed, so the model has ``n_features`` weights regardless of vocabulary size.
        """
        examples = _with_features(reviews, stop_words, n_features).select(
            "features", "stars"
        )
        examples, metrics = materialize_measured(examples, "text-features")
        regression = None
        if metrics["n_rows"]:
            regression = LinearRegression(
                labelCol="stars",
                solver="l-bfgs",
                maxIter=iterations,
                regParam=_PRIOR_REVIEWS / metrics["n_rows"],
                standardization=False,
            ).fit(examples)
        release_scratch_tables(examples)
        return cls(frozenset(stop_words), regression)

    def predict(self, reviews: DataFrame) -> DataFrame:
        """Add a ``prediction`` clipped to the rating scale, even for empty text or unseen terms."""
        if self.regression is None:
            return reviews.withColumn(
                "prediction", lit((LOWEST_STARS + HIGHEST_STARS) / 2)
            )
        examples = _with_features(reviews, self.stop_words, self.regression.numFeatures)
        predictions = self.regression.transform(examples)
        clipped = greatest(lit(LOWEST_STARS), least(lit(HIGHEST_STARS), "prediction"))
        return predictions.select(*reviews.columns, clipped.alias("prediction"))


def _with_features(
    reviews: DataFrame, stop_words: Collection[str], n_features: int
) -> DataFrame:
    terms = coalesce(remove_words(split_words("text"), stop_words), array())
    hashing_tf = HashingTF(inputCol="terms", outputCol="counts", numFeatures=n_features)
    term_counts = hashing_tf.transform(reviews.withColumn("terms", terms))
    return Normalizer(inputCol="counts", outputCol="features").transform(term_counts)
