"""Queries that generate recommendations from pretrained factor vectors.

In the ``embeddings`` table, users have even ids and businesses have odd ids.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from venuelens.functions.vectors import is_finite_vector
from venuelens.operators.ranking import LONG_LIST_SIZE
from venuelens.retrieval.best import best_targets
from venuelens.sources.tables import read_table

VECTOR_DIM = 64
_OUTPUT_COLUMNS = ("user_idx", "rank", "business_idx", "score")


def _read_user_and_business_vectors(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    embeddings = read_table(spark, data_dir, "embeddings")
    valid_embeddings = embeddings.filter(is_finite_vector("embedding", VECTOR_DIM))
    vectors = valid_embeddings.select("vec_id", "embedding")
    is_user = col("vec_id") % 2 == 0
    return vectors.filter(is_user), vectors.filter(~is_user)


def stored_factor_top_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top 10 businesses for each user from the stored vectors."""
    users, businesses = _read_user_and_business_vectors(spark, data_dir)
    return best_targets(users, businesses, LONG_LIST_SIZE, rounded=True).toDF(
        *_OUTPUT_COLUMNS
    )


STORED_FACTOR_TOP_BUSINESSES_SQL = """
WITH vectors AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64),
scores AS (
    SELECT u.vec_id AS user_idx, b.vec_id AS business_idx, list_dot_product(u.v, b.v) AS score
    FROM vectors u, vectors b WHERE u.vec_id % 2 = 0 AND b.vec_id % 2 != 0)
SELECT user_idx,
       row_number() OVER (PARTITION BY user_idx
           ORDER BY round(score, 6) DESC, business_idx)::INT AS rank,
       business_idx, score
FROM scores QUALIFY rank <= 10"""


def stored_factor_top_businesses_approx(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return the approximate top 10 businesses for each user, scoring only likely candidates."""
    users, businesses = _read_user_and_business_vectors(spark, data_dir)
    return best_targets(users, businesses, LONG_LIST_SIZE, recall=0.9).toDF(
        *_OUTPUT_COLUMNS
    )
