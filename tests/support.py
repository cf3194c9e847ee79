"""Helpers for building test inputs and comparing results."""

import json
import math
import tracemalloc
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from venuelens import limits
from venuelens.sources.schemas import SCHEMAS

LARGE_INPUT_CONF = {
    limits.ROWS_PER_TASK.setting: 20,
    limits.SMALL_INPUT_BYTES.setting: -1,
    limits.BROADCAST_BYTES.setting: 0,
    limits.HUB_DEGREE.setting: 3,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def make_arrow_table(name: str, records: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the named table's schema. Missing fields are null."""
    return pa.Table.from_pylist(list(records), to_arrow_schema(SCHEMAS[name]))


def table(spark: SparkSession, name: str, records: Iterable[dict]) -> DataFrame:
    """Like ``make_arrow_table``, but return a DataFrame."""
    return spark.createDataFrame(make_arrow_table(name, records), SCHEMAS[name])


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write every table to ``folder`` as Parquet. Tables not provided are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def write_json_lines(path: Path, records: Iterable[dict | str]) -> str:
    """Write records as JSON Lines. Strings are written verbatim."""
    lines = [
        record if isinstance(record, str) else json.dumps(record) for record in records
    ]
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    return str(path)


def make_reviews(ratings: Iterable[tuple]) -> list[dict]:
    """Review records for ``(user_id, business_id, stars)`` triples."""
    return [
        {"review_id": f"r{i}", "user_id": user, "business_id": business, "stars": stars}
        for i, (user, business, stars) in enumerate(ratings)
    ]


def make_profiles(friends_by_user: Mapping[object, Iterable]) -> list[dict]:
    """Build profile records from a mapping of user ID to friend IDs."""
    return [
        {"user_id": str(user), "friends": ", ".join(map(str, friends)) or "None"}
        for user, friends in friends_by_user.items()
    ]


def make_feed(lines: Iterable[dict | str]) -> list[dict]:
    """Build feed records numbered from 1. Dicts are serialized as JSON; strings are unchanged."""
    return [
        {"line_id": i, "line": line if isinstance(line, str) else json.dumps(line)}
        for i, line in enumerate(lines, start=1)
    ]


def rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as a sorted list of tuples."""
    return _sorted_rows(df.toArrow())


def read_text_lines(folder: Path | str) -> list[str]:
    """Read the lines of all part files under ``folder``, recursively."""
    part_files = sorted(Path(folder).rglob("part-*"))
    return [
        line for path in part_files for line in path.read_text("utf-8").split("\n")[:-1]
    ]


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def measure_peak_memory(func: Callable[[], object]) -> tuple[object, int]:
    """Call ``func`` and return its result and its peak Python and NumPy memory usage in bytes."""
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query with each table in ``data_dir`` registered as a view."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return conn.sql(sql).to_arrow_table()


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    """Like ``run_sql``, but return a sorted list of tuples."""
    return _sorted_rows(run_sql(data_dir, sql))


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that a DataFrame has the same column names, types and rows as a SQL query result."""
    expected = run_sql(data_dir, sql)
    assert df.schema.simpleString() == from_arrow_schema(expected.schema).simpleString()
    assert_close(rows(df), _sorted_rows(expected))


def assert_close(
    actual: Iterable[tuple], expected: Iterable[tuple], tolerance=1e-9
) -> None:
    """Assert that rows are equal within a floating-point tolerance, ignoring row order."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def collect_ranked_lists(ranked_rows: Iterable[tuple]) -> dict[object, list[tuple]]:
    """Group ``(subject, rank, target, score)`` rows into ``(target, score)`` lists by subject.

    Asserts that ranks are consecutive, targets are unique, and scores are finite and descending.
    """
    ranked_lists = defaultdict(list)
    for subject, rank, target, score in sorted(ranked_rows, key=lambda row: row[:2]):
        entries = ranked_lists[subject]
        assert rank == len(entries) + 1 and math.isfinite(score)
        assert all(
            target != prev_target and score <= prev_score + 1e-6
            for prev_target, prev_score in entries
        )
        entries.append((target, score))
    return dict(ranked_lists)


def beats_popularity_baseline(
    ranked_lists: Mapping[object, list[tuple]], rated_pairs: list[tuple]
) -> bool:
    """Return whether the lists hit at least as many rated pairs as a top-k popularity baseline."""
    k = max(map(len, ranked_lists.values()))
    popular = dict(Counter(target for _, target in rated_pairs).most_common(k))
    recommended = {
        (subject, target)
        for subject in ranked_lists
        for target, _ in ranked_lists[subject]
    }
    return len(recommended & set(rated_pairs)) >= sum(
        target in popular for _, target in set(rated_pairs)
    )


def _sorted_rows(arrow_table: pa.Table) -> list[tuple]:
    return sorted(
        zip(*(column.to_pylist() for column in arrow_table.columns)), key=_sort_key
    )


def _sort_key(row: tuple) -> list:
    def value_key(value: object) -> tuple:
        if value is None or value != value:
            return (0, repr(value))
        if isinstance(value, int | float):
            return (1, round(value, 6))
        return (2, value if isinstance(value, str) else repr(value))

    return [value_key(value) for value in row]


def _is_close(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, tuple | list) and isinstance(expected, tuple | list):
        pairs = zip(actual, expected)
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in pairs
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected
