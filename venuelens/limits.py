"""Size thresholds for choosing between a cheap execution plan and a scalable one.

Each limit is a Spark session config. It controls how a result is computed and does not affect
the result itself, apart from floating-point rounding in sums.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Limit:
    """An integer session config and its default value."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the effective value for this session."""
        return int(spark.conf.get(self.setting, str(self.default)))


# Maximum rows per key in a single task. Hot keys above this limit are split across tasks.
ROWS_PER_TASK = Limit("spark.venuelens.rowsPerTask", 1_000_000)

# Inputs up to this size cannot overload a task, so skew detection is skipped.
SMALL_INPUT_BYTES = Limit("spark.venuelens.smallInputBytes", 32 << 20)

# Maximum size of a broadcast vector matrix. Larger matrices are joined instead.
BROADCAST_BYTES = Limit("spark.venuelens.broadcastBytes", 64 << 20)

# Maximum measured, uncompressed table size for using a broadcast join instead of a shuffle join.
JOIN_BROADCAST_BYTES = Limit("spark.venuelens.joinBroadcastBytes", 32 << 20)

# Paths through a user whose out-degree exceeds this may be counted without being enumerated.
HUB_DEGREE = Limit("spark.venuelens.hubDegree", 1_000)


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of a DataFrame's source tables. Unknown sizes count as very large."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def will_broadcast(df: DataFrame) -> bool:
    """Return whether a join will broadcast ``df``, due to a hint or Spark's size threshold."""
    plan = df._jdf.queryExecution().analyzed()
    if plan.nodeName() == "ResolvedHint" and "broadcast" in plan.hints().toString():
        return True
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compute_task_count(spark: SparkSession, n_rows: int, smallest_task: int) -> int:
    """Return a task count that caps rows per task and fills the cluster without tiny tasks."""
    required_tasks = math.ceil(n_rows / max(ROWS_PER_TASK.of(spark), smallest_task))
    parallel_tasks = min(spark.sparkContext.defaultParallelism, n_rows // smallest_task)
    return max(1, required_tasks, parallel_tasks)
