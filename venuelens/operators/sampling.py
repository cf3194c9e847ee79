"""Sampling and train/test splits.

The hash-based variants depend only on a row's key. They are deterministic across clusters and
file layouts, and adding rows never reassigns existing ones. Samples and splits use different
salts; otherwise a small sample would fall entirely within the training set.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, lit, rand, when

from venuelens.functions.hashing import hash_to_fraction, hash_keys

SAMPLE_SALT = "sample"
SPLIT_SALT = "split"

# Training fractions: reviews for the recommender, and matrix cells for the factorization.
REVIEW_TRAIN_FRACTION = 0.8
CELL_TRAIN_FRACTION = 0.9

DEFAULT_SEED = 42


def _check_fraction(fraction: float) -> None:
    if not 0 <= fraction <= 1:
        raise ValueError(f"A fraction must lie from 0 to 1, got {fraction}.")


def random_sample(
    df: DataFrame, fraction: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Take a Bernoulli sample of the rows. The result depends on the seed and the file layout."""
    _check_fraction(fraction)
    return df if fraction == 1 else df.sample(False, float(fraction), seed)


def random_split(
    df: DataFrame, weights: Mapping[str, float], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each row independently to a random ``subset``, in proportion to the weights.

    Unlike ``randomSplit``, this needs one scan and no sort. Materialize the result before using
    its subsets separately, because the assignment depends on row order.
    """
    if not weights or min(weights.values()) <= 0:
        raise ValueError("Every subset needs a positive weight.")
    *bounds, total = accumulate(weights.values())
    subset_idx = sum(
        ((col("subset") >= bound / total).cast("int") for bound in bounds), lit(0)
    )
    with_rand = df.withColumn("subset", rand(seed))
    return with_rand.withColumn("subset", get(lit(list(weights)), subset_idx))


def sample_by_key(df: DataFrame, key: str, fraction: float) -> DataFrame:
    """Keep all rows for a fraction of the keys. A larger fraction yields a superset."""
    _check_fraction(fraction)
    return (
        df
        if fraction == 1
        else df.filter(hash_to_fraction(SAMPLE_SALT, key) < fraction)
    )


def is_in_training_set(
    keys: Sequence[str] = ("review_id",), fraction: float = REVIEW_TRAIN_FRACTION
) -> Column:
    """Check whether a row's key hashes into the training set."""
    _check_fraction(fraction)
    return hash_to_fraction(SPLIT_SALT, *keys) < fraction


def with_split_label(reviews: DataFrame) -> DataFrame:
    """Label each review ``train`` or ``test`` in a ``subset`` column."""
    return reviews.withColumn(
        "subset", when(is_in_training_set(), "train").otherwise("test")
    )


def split_reviews(reviews: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split reviews into training and test sets. Duplicates of a review stay in the same set."""
    is_train = is_in_training_set()
    return reviews.filter(is_train), reviews.filter(~is_train)


def split_cells(cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the rating matrix cells into training and test sets."""
    is_train = is_in_training_set(("user_id", "business_id"), CELL_TRAIN_FRACTION)
    return cells.filter(is_train), cells.filter(~is_train)


def review_fold(n_folds: int) -> Column:
    """Return a review's 0-based cross-validation fold."""
    return (hash_keys(SPLIT_SALT, "review_id") % n_folds).cast("int")
