"""Top-k reports and ranked lists."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    isnotnull,
    posexplode_outer,
    rint,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
)

from venuelens.operators.numbering import number_rows
from venuelens.operators.skew import skew_join

# Scores are compared at six decimals, so floating-point summation order cannot change a ranking.
# The epsilon makes exact halves round away from zero.
RANKING_SCALE = 1e6 * (1 + 1e-15)

# Sizes of published lists and leaderboards, per-request lists, and result pages.
LONG_LIST_SIZE = 10
SHORT_LIST_SIZE = 7
PAGE_SIZE = 20

# Requests with a large depth are split into buckets of this many rows to spread them across tasks.
_RANK_BUCKET_SIZE = 10_000


def rounded_score_desc(score_col: str) -> Column:
    """Order by rounded score, descending with nulls last. ``rint`` is far faster than ``round``."""
    return rint(col(score_col) * RANKING_SCALE).desc_nulls_last()


def top_k(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the top ``k`` rows with a 1-based ``rank``. Each task emits at most ``k`` rows."""
    top_df = df.orderBy(*order_by).limit(k)
    return top_df.withColumn("rank", row_number().over(Window.orderBy(*order_by)))


def top_k_per_group(
    df: DataFrame, group_by: str | list[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with a 1-based ``rank``.

    Spark also applies the limit before the shuffle, so even the largest group shuffles only ``k``
    rows from each task.
    """
    rank = row_number().over(Window.partitionBy(group_by).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= k)


def join_top_n(
    requests: DataFrame, lists: DataFrame, on: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Join each request to the top N rows of its list, where N is the request's ``depth`` column.

    Lists may be of any length and requested any number of times: rows are numbered once and
    then joined by index, so the cost is proportional to the output size.
    """
    numbered = number_rows(lists, [on, *order_by]).rows
    index_bounds = numbered.groupBy(on).agg(
        F.min("idx").alias("_first"), F.max("idx").alias("_last")
    )
    positions = (
        skew_join(requests.filter("depth > 0"), index_bounds, on)
        .withColumn("_last", expr("least(_last, _first + depth - 1)"))
        .withColumn(
            "_first", expr(f"explode(sequence(_first, _last, {_RANK_BUCKET_SIZE}))")
        )
        .repartition(*requests.columns, "_first")
        .withColumn("_last", expr(f"least(_last, _first + {_RANK_BUCKET_SIZE - 1})"))
        .select(*requests.columns, explode(sequence("_first", "_last")).alias("idx"))
    )
    return skew_join(positions, numbered.drop(on), "idx").drop("idx")


def pack_lists(ranked_df: DataFrame, subject_col: str, target_col: str) -> DataFrame:
    """Collect each subject's ``(target, score)`` pairs into ``recommendations``, in rank order."""
    sorted_entries = sort_array(collect_list(struct("rank", target_col, "score")))
    entries = transform(sorted_entries, lambda entry: entry.dropFields("rank"))
    return ranked_df.groupBy(subject_col).agg(entries.alias("recommendations"))


def explode_lists(lists: DataFrame, array_col: str = "recommendations") -> DataFrame:
    """Explode an array of structs into one row per element, with its fields and 1-based ``rank``."""
    other_cols = [name for name in lists.columns if name != array_col]
    # For an inner explode, Spark adds a filter that would evaluate the array two more times.
    exploded = lists.select(
        *other_cols, posexplode_outer(array_col).alias("_position", "_entry")
    )
    exploded = exploded.filter(isnotnull("_position"))
    return exploded.select(
        *other_cols, (col("_position") + 1).alias("rank"), "_entry.*"
    )
