"""Salted joins that keep partitions balanced when join keys are skewed.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle and
no downstream operator reuses the join's partitioning. A join with an aggregate of the same rows
rarely qualifies, so this module detects and salts hot keys explicitly.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    col,
    expr,
    lit,
    pmod,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import NumericType, StringType

from venuelens.limits import (
    JOIN_BROADCAST_BYTES,
    ROWS_PER_TASK,
    SMALL_INPUT_BYTES,
    estimate_input_bytes,
    will_broadcast,
)
from venuelens.sources.scratch import release_scratch_tables, materialize_for_join

# Size of the broadcast row that holds one 64-bit Bloom filter word.
_FILTER_ROW_BYTES = 32


@dataclass(frozen=True)
class Salting:
    """The number of shards for each hot key of a table. Salting is a no-op without hot keys."""

    on: tuple[str, ...]
    heavy_keys: DataFrame | None = None

    @classmethod
    def measure(
        cls,
        df: DataFrame,
        *on: str,
        dimension: DataFrame | None = None,
        matches_per_row: int = 1,
        sizes: DataFrame | None = None,
    ) -> "Salting":
        """Detect keys that exceed the per-task row limit, in one scan of the key columns.

        The scan is skipped if the input is small or ``dimension`` will be broadcast. The limit
        is divided by ``matches_per_row`` to account for join fan-out. If precomputed row counts
        per key are passed as ``sizes``, they are read instead of ``df``.
        """
        spark = df.sparkSession
        is_small = estimate_input_bytes(df) * matches_per_row <= SMALL_INPUT_BYTES.of(
            spark
        )
        if is_small or (dimension is not None and will_broadcast(dimension)):
            return cls(on)
        sizes = (df.groupBy(*on).count() if sizes is None else sizes).toDF(
            *on, "_n_rows"
        )
        n_shards = ceil(col("_n_rows") * matches_per_row / ROWS_PER_TASK.of(spark))
        heavy_keys = (
            sizes.select(xxhash64(*on).alias("_key"), n_shards.alias("_shards"))
            .filter("_shards > 1")
            .groupBy("_key")
            .agg(F.max("_shards").alias("_shards"))
        )
        heavy_keys = materialize_for_join(heavy_keys, "heavy-keys")
        if heavy_keys.isEmpty():
            release_scratch_tables(heavy_keys)
            return cls(on)
        return cls(on, heavy_keys)

    def keyed_by(self, *on: str) -> "Salting":
        """Return a copy with the same hot keys but different key column names."""
        return Salting(on, self.heavy_keys)

    @property
    def keys(self) -> list[str]:
        """The columns to join or partition by."""
        return [*self.on] if self.heavy_keys is None else [*self.on, "_salt"]

    def spread(self, df: DataFrame) -> DataFrame:
        """Add a salt that assigns each row to one shard of its key.

        The salt depends on the row's values and partition id but not on row order, so it is
        stable across task retries and duplicate rows are still distributed across shards.
        """
        if self.heavy_keys is None:
            return df
        hash_cols = [
            f.name
            for f in df.schema
            if isinstance(f.dataType, NumericType | StringType)
        ]
        hashed_df = df.withColumn("_salt", xxhash64(spark_partition_id(), *hash_cols))
        salt = pmod("_salt", "_shards")
        return self._with_shards(hashed_df).withColumn("_salt", salt).drop("_shards")

    def replicate(self, dimension: DataFrame) -> DataFrame:
        """Replicate each row to every shard of its key. Key types must match the measured table."""
        if self.heavy_keys is None:
            return dimension
        salts = expr("explode(sequence(0L, _shards - 1))")
        return self._with_shards(dimension).withColumn("_salt", salts).drop("_shards")

    def join(
        self, df: DataFrame, dimension: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join the measured table to a dimension. Supports inner, left, semi and anti joins."""
        if self.heavy_keys is None:
            return df.join(dimension, self.keys, how)
        key_casts = {key: col(key).cast(dict(df.dtypes)[key]) for key in self.on}
        replicated_df = self.replicate(dimension.withColumns(key_casts))
        return self.spread(df).join(replicated_df, self.keys, how).drop("_salt")

    def _with_shards(self, df: DataFrame) -> DataFrame:
        keyed_df = df.withColumn("_key", xxhash64(*self.on))
        joined_df = keyed_df.join(self.heavy_keys, "_key", "left")
        return joined_df.drop("_key").fillna({"_shards": 1})


def skew_join(
    df: DataFrame, dimension: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a table whose keys may be skewed to a dimension that has few rows per key."""
    keys = [on] if isinstance(on, str) else on
    return Salting.measure(df, *keys, dimension=dimension).join(df, dimension, how)


def skew_join_dimensions(
    df: DataFrame, dimensions: Mapping[str, DataFrame], how: str = "inner"
) -> DataFrame:
    """Join one dimension per key column. Skew is measured up front, so no join is recomputed."""
    saltings = [
        Salting.measure(df, key, dimension=table) for key, table in dimensions.items()
    ]
    for salting, table in zip(saltings, dimensions.values()):
        df = salting.join(df, table, how)
    return df


def prefilter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep the rows that match ``keys``, plus some false positives, without shuffling ``df``.

    Use this to shrink a large table before an exact join. The keys are broadcast as a blocked
    Bloom filter of bounded size, so more keys only increase the false positive rate.
    Matching is null-safe, and the key columns must have the same types on both sides.
    """
    n_words = max(1, JOIN_BROADCAST_BYTES.of(df.sparkSession) // _FILTER_ROW_BYTES)
    key_hash = xxhash64(*keys.columns)
    word_idx = shiftrightunsigned(key_hash, 12) % n_words
    bit_positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6)
    )
    first_bit, second_bit = (
        call_function("shiftleft", lit(1).cast("long"), pos) for pos in bit_positions
    )
    mask = first_bit.bitwiseOR(second_bit)
    bloom_filter = keys.groupBy(word_idx.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (word_idx == col("_word")) & (col("_bits").bitwiseAND(mask) == mask)
    return df.join(broadcast(bloom_filter), might_contain, "left_semi")
