"""Intermediate tables in the cluster's shared folder, ``spark.checkpoint.dir``.

A written table cuts lineage and outlives any executor. It also tells the optimizer its true
size and lets later steps read only the columns they need. Every table lies in a uniquely named
folder that this application creates, and only such folders are ever removed.
"""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, octet_length, struct, to_json

from venuelens.limits import JOIN_BROADCAST_BYTES
from venuelens.sources.files import SharedPath
from venuelens.sources.tables import write_table


class _ScratchDir(SharedPath):
    """A directory with a unique random name. This module cannot delete any other path."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.path = _make_unique_path(parent, label)
        super().__init__(spark, self.path)

    def create_until_exit(self) -> None:
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        self._files.delete(self._path, True)


_lock = threading.Lock()
_application_dirs: dict[tuple[str, str], _ScratchDir] = {}
_scope_dir: ContextVar[_ScratchDir | None] = ContextVar("scope_folder", default=None)
_table_dirs: WeakKeyDictionary[DataFrame, _ScratchDir] = WeakKeyDictionary()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, setting it as the checkpoint dir if needed.

    ``spark.checkpoint.dir`` is optional only in local mode, which defaults to a temp directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="venuelens-"))
    return configured_dir or sc.getCheckpointDir()


def _make_unique_path(parent: str, label: str) -> str:
    return f"{parent}/{label}-{uuid.uuid4().hex}"


def _get_current_scratch_dir(spark: SparkSession) -> str:
    """Return the enclosing scope's scratch directory, falling back to the application's."""
    if scope_dir := _scope_dir.get():
        return scope_dir.path
    with _lock:
        root = get_shared_dir(spark)
        app_key = (spark.sparkContext.applicationId, root)
        if app_key not in _application_dirs:
            _application_dirs[app_key] = _ScratchDir(spark, root, "venuelens")
            _application_dirs[app_key].create_until_exit()
        return _application_dirs[app_key].path


def make_scratch_path(spark: SparkSession, label: str) -> str:
    """Return an unused path that is cleaned up when the current scope or application ends."""
    return _make_unique_path(_get_current_scratch_dir(spark), label)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit, so long-running streams don't accumulate them."""
    scratch_dir = _ScratchDir(spark, _get_current_scratch_dir(spark), "scope")
    token = _scope_dir.set(scratch_dir)
    try:
        yield
    finally:
        _scope_dir.reset(token)
        scratch_dir.remove()


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a scratch table and return that table, avoiding recomputation."""
    scratch_dir = _ScratchDir(
        rows.sparkSession, _get_current_scratch_dir(rows.sparkSession), label
    )
    table_df = write_table(rows, scratch_dir.path)
    _table_dirs[table_df] = scratch_dir
    return table_df


def materialize_measured(
    rows: DataFrame, label: str, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows``, collecting ``n_rows`` and the given metrics in the same pass."""
    observation = Observation()
    aggregates = [metric.alias(name) for name, metric in metrics.items()]
    table_df = materialize(
        rows.observe(observation, count("*").alias("n_rows"), *aggregates), label
    )
    return table_df, observation.get


def materialize_for_join(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` and add a broadcast hint if the size is within the broadcast limit.

    Size is measured as serialized JSON, since compressed file size is a poor proxy for memory use.
    """
    json_bytes = F.sum(octet_length(to_json(struct("*"))))
    table_df, metrics = materialize_measured(rows, label, n_bytes=json_bytes)
    if (metrics["n_bytes"] or 0) > JOIN_BROADCAST_BYTES.of(rows.sparkSession):
        return table_df
    broadcast_df = broadcast(table_df)
    _table_dirs[broadcast_df] = _table_dirs.pop(table_df)
    return broadcast_df


def release_scratch_tables(*dfs: DataFrame) -> None:
    """Delete scratch tables returned by ``materialize``. Other DataFrames are ignored."""
    for df in dfs:
        if df in _table_dirs:
            _table_dirs.pop(df).remove()
