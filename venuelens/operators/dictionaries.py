"""Dictionaries that encode user and business ids as indices for rating matrices and blocks.

A dictionary is a DataFrame that is never collected to the driver, so it scales to any number of ids.
"""

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    isnull,
    lit,
    struct,
)

from venuelens.limits import will_broadcast
from venuelens.operators.numbering import number_rows
from venuelens.operators.skew import Salting, skew_join_dimensions
from venuelens.sources.stored import VersionedTable

ENTITY_KINDS = ("user", "business")
OPPOSITE_KIND = {"user": "business", "business": "user"}


@dataclass(frozen=True)
class IdDictionary:
    """``(kind, entity_id, n_rows, idx)`` entries, indexed from 0 per kind, and each kind's size."""

    entries: DataFrame
    sizes: Counter

    def of(self, kind: str) -> DataFrame:
        """Return the entries of one kind as ``<kind>_id`` and ``<kind>_idx`` columns."""
        entries = self.entries.filter(col("kind") == kind)
        return entries.select("entity_id", "idx").toDF(f"{kind}_id", f"{kind}_idx")

    def encode(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Add ``user_idx`` and ``business_idx``. A left join keeps null and unknown ids."""
        return skew_join_dimensions(
            df, {f"{kind}_id": self.of(kind) for kind in ENTITY_KINDS}, how
        )

    def encode_counted(self, df: DataFrame) -> DataFrame:
        """Encode the rows this dictionary was built from, reusing its counts to detect skew."""
        saltings = {
            kind: self._salting(df, kind)
            for kind in ENTITY_KINDS
            if not will_broadcast(self.of(kind))
        }
        for kind in ENTITY_KINDS:
            df = saltings.get(kind, Salting((f"{kind}_id",))).join(df, self.of(kind))
        return df

    def encode_wide(self, df: DataFrame) -> DataFrame:
        """Encode the rows this dictionary was built from, keeping null and unknown ids.

        Wide columns such as text are shuffled at most once.
        """
        if any(will_broadcast(self.of(kind)) for kind in ENTITY_KINDS):
            return self.encode(df, "left")
        saltings = {kind: self._salting(df, kind) for kind in ENTITY_KINDS}
        pairs = df.select("user_id", "business_id")
        for kind, salting in saltings.items():
            pairs = salting.join(pairs, self.of(kind), "left")
        pair_key = struct("user_id", "business_id").alias("_pair")
        index_aggs = (
            F.max(f"{kind}_idx").alias(f"{kind}_idx") for kind in ENTITY_KINDS
        )
        pair_indices = pairs.groupBy(pair_key).agg(*index_aggs)
        keyed_df = df.select("*", pair_key)
        # A pair can only be a hot key if both of its ids are.
        may_be_skewed = all(
            salting.heavy_keys is not None for salting in saltings.values()
        )
        pair_salting = (
            Salting.measure(keyed_df, "_pair") if may_be_skewed else Salting(("_pair",))
        )
        return pair_salting.join(keyed_df, pair_indices).drop("_pair")

    def _salting(self, df: DataFrame, kind: str) -> Salting:
        """Detect hot ids from the dictionary's row counts. Only null ids need to be counted."""
        key = f"{kind}_id"
        id_counts = self.entries.filter(col("kind") == kind).select(
            "entity_id", "n_rows"
        )
        sizes = id_counts.union(df.filter(isnull(key)).groupBy(key).count())
        return Salting.measure(df, key, sizes=sizes)


def explode_entity_ids(df: DataFrame, *keep_cols: str) -> DataFrame:
    """Unpivot the non-null user and business ids into ``(kind, entity_id)`` rows."""
    id_cols = [col(f"{kind}_id").alias(kind) for kind in ENTITY_KINDS]
    return df.unpivot(list(keep_cols), id_cols, "kind", "entity_id").filter(
        "entity_id IS NOT NULL"
    )


def count_rows_per_entity(df: DataFrame) -> DataFrame:
    """Count the rows for each user and each business."""
    return (
        explode_entity_ids(df)
        .groupBy("kind", "entity_id")
        .agg(count("*").alias("n_rows"))
    )


def build_dense_dictionary(df: DataFrame) -> IdDictionary:
    """Build a dictionary that indexes ids in code-point order."""
    return IdDictionary(
        *number_rows(count_rows_per_entity(df), ["entity_id"], within="kind")
    )


def build_frequency_dictionary(df: DataFrame) -> IdDictionary:
    """Build a dictionary that indexes ids by descending row count, then in code-point order."""
    order_by = [desc("n_rows"), "entity_id"]
    return IdDictionary(
        *number_rows(count_rows_per_entity(df), order_by, within="kind")
    )


def dictionary_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the dictionary table. ``is_new`` flags ids appended after the initial load."""
    schema = "kind string, entity_id string, idx bigint, is_new boolean"
    return VersionedTable(spark, path, schema)


def extend_dictionary(
    table: VersionedTable, incoming_df: DataFrame, arrival_order: str
) -> None:
    """Append the new ids in ``incoming_df`` in order of first appearance.

    Existing ids keep their indices, so models trained on them stay valid. Reruns are idempotent.
    """
    existing_ids = table.read()
    new_ids = (
        explode_entity_ids(incoming_df, arrival_order)
        .groupBy("kind", "entity_id")
        .agg(F.min(arrival_order).alias("first_seen"))
        .join(existing_ids, ["kind", "entity_id"], "left_anti")
    )
    new_entries, sizes = number_rows(
        new_ids, ["first_seen", "entity_id"], within="kind"
    )
    if sizes:
        # The counts are safe to broadcast: there is only one row per kind.
        new_entries = new_entries.join(
            broadcast(existing_ids.groupBy("kind").count()), "kind", "left"
        )
        idx = col("idx") + coalesce("count", lit(0))
        table.append(new_entries.withColumns({"idx": idx, "is_new": lit(True)}))
