"""Small test corpora, reference implementations, and settings that force large-input plans."""

import random
import re
import string
from collections.abc import Callable, Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame, SparkSession

from venuelens import limits
from venuelens.llm.key_totals import FAN_OUT_BITS
from venuelens.llm.word_blocks import BLOCK_BYTES
from venuelens.sources.tables import create_small_df

# Force many blocks, intermediate fan-out stages, split keys and non-broadcast joins on small input.
DISTRIBUTED_CONF = {
    limits.ROWS_PER_TASK.setting: 200,
    limits.SMALL_INPUT_BYTES.setting: -1,
    limits.JOIN_BROADCAST_BYTES.setting: -1,
    BLOCK_BYTES.setting: 1_000,
    FAN_OUT_BITS.setting: 4,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}

# Column names that collide with the operators' internal or output columns.
CONFLICTING_COLUMNS = (
    "score record edit listed node part words term text_hash position place a.b".split()
)

_ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed: int, n_words: int, vocab_size: int = 5_000) -> str:
    """Generate synthetic text with a skewed word frequency distribution."""
    rng = random.Random(seed)
    word_ids = (str(int(vocab_size ** rng.random())) for _ in range(n_words))
    return " ".join(word_ids).translate(str.maketrans(string.digits, "aeioubdklm"))


EDGE_CASE_DOCUMENTS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\x0b\x0c"),
    (903, "One"),
    (904, "ÉCOLE École KK İ 中文 😀 \x00 nul\x1fl it's  _under_ 3.14 x"),
    (905, generate_text(905, 70)),
    (905, generate_text(905, 70)),
    (905, generate_text(906, 70)),
    (None, generate_text(905, 70)),
    (None, None),
    (-(2**63), generate_text(907, 60)),
    (2**63 - 1, generate_text(907, 60)),
    (908, "x" * 20_000),
    (909, generate_text(909, 12_000)),
]


def documents(spark: SparkSession, records: Iterable[Sequence]) -> DataFrame:
    """Build a multi-partition DataFrame of ``(doc_id, text)`` plus ``CONFLICTING_COLUMNS``."""
    extra_schema = ", ".join(f"`{name}` string" for name in CONFLICTING_COLUMNS)
    rows = [(*record, *CONFLICTING_COLUMNS) for record in records]
    return create_small_df(
        spark, rows, f"doc_id long, text string, {extra_schema}"
    ).repartition(3)


def sort_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Return the rows as deterministically sorted tuples, for order-independent comparison."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(map(tuple, rows), key=repr)


def run_corpus_sql(data_dir: str, query: str) -> list[tuple]:
    """Run a DuckDB query over the corpus tables and return the sorted rows."""
    with duckdb.connect(config={"threads": 2}) as conn:
        for name in ("documents", "benchmark", "labels", "pages", "embeddings"):
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return sort_rows(conn.sql(query).fetchall())


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER_TABLE)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_normalized_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def compute_component_ids(
    ids: Sequence, are_linked: Callable[[int, int], bool]
) -> list:
    """Return the smallest non-null id in each row's connected component."""
    component_ids, unvisited = [None] * len(ids), set(range(len(ids)))
    while unvisited:
        component = [unvisited.pop()]
        for row in component:
            neighbors = {other for other in unvisited if are_linked(row, other)}
            unvisited -= neighbors
            component += neighbors
        min_id = min(
            (ids[row] for row in component if ids[row] is not None), default=None
        )
        for row in component:
            component_ids[row] = min_id
    return component_ids


def collect_python_operators(
    spark: SparkSession, action: Callable[[], object]
) -> set[str]:
    """Run ``action`` and return the Python and RDD operators in the physical plans it executes."""
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    store = spark._jsparkSession.sharedState().statusStore()
    spark.range(1).collect()
    listener_bus.waitUntilEmpty()
    first_id = store.executionsList().last().executionId() + 1
    action()
    listener_bus.waitUntilEmpty()
    exec_ids = range(first_id, store.executionsList().last().executionId() + 1)
    plans = " ".join(
        store.execution(exec_id).get().physicalPlanDescription() for exec_id in exec_ids
    )
    assert "Scan parquet" in plans
    return set(re.findall(r"\w*(?:Python|Pandas|Arrow|ExistingRDD)\w*", plans))
