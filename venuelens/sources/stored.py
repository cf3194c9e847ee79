"""Versioned Parquet tables that can be replaced or updated while other jobs read them.

Each write goes to a new directory under ``data/`` and becomes visible only once an empty commit
marker of the same name exists under ``commits/``. Writes are therefore atomic on any file system,
and an interrupted write leaves the table unchanged. Nothing is overwritten or deleted.
Concurrent writers are not supported.
"""

import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit
from pyspark.sql.types import BooleanType, LongType, StructType

from venuelens.limits import SMALL_INPUT_BYTES, estimate_input_bytes
from venuelens.sources.files import SharedPath
from venuelens.sources.schemas import extend_schema
from venuelens.sources.tables import prefilter_by_keys

# Commit kinds: a full snapshot, appended rows, a single change set, or a compaction of all change
# sets since the last snapshot.
_FULL = "full"
_ADDED = "added"
_CHANGED = "changed"
_FOLDED = "folded"

# Compaction rewrites the table once its change sets reach this fraction of the base size.
_COMPACTION_RATIO = 0.25


class _Commit(NamedTuple):
    version: int
    kind: str
    name: str


class VersionedTable:
    """A versioned table. ``key`` lists the non-null primary key columns.

    A write may specify its version, such as a stream's batch number. Writing an existing version
    is a no-op, which makes retries idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str] = (),
        max_change_sets: int = 64,
    ):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.columns = self.schema.names
        self._max_change_sets = max_change_sets

    @property
    def version(self) -> int:
        """The latest version, starting at 0, or -1 before the first commit."""
        return max((commit.version for commit in self._commits()), default=-1)

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self.version >= 0

    def read(self, version: int | None = None) -> DataFrame:
        """Read a snapshot as of ``version`` (default: latest). Later writes do not affect it."""
        base_commits, change_sets = self._in_force(version)
        if not change_sets:
            return self._scan(base_commits).select(*self.columns)
        return self._changed(self._scan(base_commits), self._scan(change_sets))

    def rows_for(self, keys_df: DataFrame, version: int | None = None) -> DataFrame:
        """Look up the stored rows whose key occurs in ``keys_df``.

        A small key set does not shuffle the table. It is also pushed down to the Parquet reader,
        which can skip non-matching pages because the table is sorted by key.
        """
        base_commits, change_sets = self._in_force(version)
        stored_df = self._scan(base_commits + change_sets)
        lookup_df = keys_df.select(*self.key).distinct()
        if estimate_input_bytes(stored_df) > SMALL_INPUT_BYTES.of(self.spark):
            stored_df = prefilter_by_keys(stored_df, lookup_df)
        return self._current(stored_df.join(lookup_df, self.key, "left_semi"))

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Replace the table's contents with ``df``."""
        if (version := self._due(version)) is not None:
            self._commit(df.select(*self.columns), version, _FULL)

    def append(self, df: DataFrame, version: int | None = None) -> None:
        """Append rows. Their keys must never have existed in the table."""
        if (version := self._due(version)) is not None:
            self._commit(df.select(*self.columns), version, _ADDED)

    def upsert(
        self, df: DataFrame, version: int | None = None, delete_if: Column | None = None
    ) -> None:
        """Upsert rows, deleting those that match ``delete_if``. Keys must be unique in ``df``.

        Only the changed rows are written. Accumulated change sets are compacted into one, so
        write cost scales with the size of the changes rather than the size of the table.
        """
        if (version := self._due(version)) is None:
            return
        changes_df = df.select(
            *self.columns,
            lit(version).cast("bigint").alias("_version"),
            (lit(False) if delete_if is None else delete_if).alias("_deleted"),
        )
        base_commits, change_sets = self._in_force(None)
        if len(change_sets) < self._max_change_sets:
            self._commit(changes_df, version, _CHANGED)
            return
        base_df = self._scan(base_commits)
        prior_changes_df = self._scan(change_sets)
        if estimate_input_bytes(
            prior_changes_df
        ) < _COMPACTION_RATIO * estimate_input_bytes(base_df):
            self._commit(
                self._newest(prior_changes_df.union(changes_df)), version, _FOLDED
            )
        else:
            self._commit(
                self._changed(base_df, prior_changes_df.union(changes_df)),
                version,
                _FULL,
            )

    def _due(self, version: int | None) -> int | None:
        latest_version = self.version
        if version is None:
            return latest_version + 1
        return version if version > latest_version else None

    def _commit(self, df: DataFrame, version: int, kind: str) -> None:
        name = f"{version:010d}-{kind}-{uuid.uuid4().hex}"
        output_df = (
            df.orderBy(*self.key) if self.key and kind in (_FULL, _FOLDED) else df
        )
        output_df.write.parquet(f"{self.path}/data/{name}")
        SharedPath(self.spark, f"{self.path}/commits/{name}").create_empty()

    def _commits(self) -> list[_Commit]:
        names = sorted(SharedPath(self.spark, f"{self.path}/commits").child_names())
        return [
            _Commit(int(name.split("-")[0]), name.split("-")[1], name) for name in names
        ]

    def _in_force(self, version: int | None) -> tuple[list[_Commit], list[_Commit]]:
        """Return the base commits (snapshot and appends) and change sets that make up a version."""
        base_commits, change_sets = [], []
        for commit in self._commits():
            if version is not None and commit.version > version:
                break
            if commit.kind == _FULL:
                base_commits, change_sets = [commit], []
            elif commit.kind == _FOLDED:
                change_sets = [commit]
            else:
                (base_commits if commit.kind == _ADDED else change_sets).append(commit)
        return base_commits, change_sets

    def _scan(self, commits: list[_Commit]) -> DataFrame:
        """Read the given commits. ``_version`` and ``_deleted`` are null outside change sets."""
        schema = extend_schema(self.schema, _version=LongType(), _deleted=BooleanType())
        paths = [f"{self.path}/data/{commit.name}" for commit in commits]
        return self.spark.read.schema(schema).parquet(*paths)

    def _newest(self, df: DataFrame) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*self.key).orderBy(desc("_version"))
        )
        return df.withColumn("_age", row_number).filter("_age = 1").drop("_age")

    def _current(self, df: DataFrame) -> DataFrame:
        return self._newest(df).filter("_deleted IS NOT TRUE").select(*self.columns)

    def _changed(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        unchanged_df = base_df.join(changes_df.select(*self.key), self.key, "left_anti")
        return unchanged_df.select(*self.columns).union(self._current(changes_df))
