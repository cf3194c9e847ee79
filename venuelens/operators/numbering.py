"""Distributed row numbering for tables of any size."""

from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    shiftright,
    when,
)

from venuelens.sources.scratch import materialize

# monotonically_increasing_id stores the row position in these low bits and the partition id above.
_POSITION_BITS = 33


class NumberedRows(NamedTuple):
    """Rows with an ``idx`` column, and the row count of each independently numbered group."""

    rows: DataFrame
    sizes: Counter


def with_surrogate_ids(df: DataFrame, id_col: str) -> DataFrame:
    """Add a unique 64-bit id to each row, materialized so that ids are stable across reads."""
    return materialize(df.withColumn(id_col, monotonically_increasing_id()), "numbered")


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], within: str | None = None
) -> NumberedRows:
    """Number rows from 0 in a total order, restarting for each value of ``within``.

    Range partitions are sorted in parallel, and each is offset by the row count of the preceding
    ones. Only the counts are collected to the driver, so ``within`` should have low cardinality.
    """
    order_by = [within, *order_by] if within else order_by
    sorted_df = with_surrogate_ids(
        df.repartitionByRange(*order_by).sortWithinPartitions(*order_by), "idx"
    )
    group_col = col(within) if within else lit("")
    partition_col = shiftright("idx", _POSITION_BITS).cast("int")
    partition_sizes = Counter()
    group_sizes = Counter()
    for partition_id, group, size in (
        sorted_df.groupBy(partition_col, group_col).count().collect()
    ):
        partition_sizes[partition_id] += size
        group_sizes[group] += size

    offsets, n_preceding = [], 0
    for partition_id in range(max(partition_sizes, default=0) + 1):
        offsets.append(f"{n_preceding - (partition_id << _POSITION_BITS)}L")
        n_preceding += partition_sizes[partition_id]
    idx = col("idx") + get(expr(f"array({', '.join(offsets)})"), partition_col)
    for group in sorted(group_sizes)[:-1]:
        idx -= when(group_col > group, group_sizes[group]).otherwise(0)
    return NumberedRows(sorted_df.withColumn("idx", idx), group_sizes)
