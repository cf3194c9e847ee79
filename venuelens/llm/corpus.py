"""Helpers for reading corpus tables and joining results to them, using only DataFrame functions.

Ids may be null or duplicated, so the document key combines the id with a hash of the text.
Rows with the same key are treated as the same document and get the same result.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, pmod, struct, xxhash64

from venuelens.limits import SMALL_INPUT_BYTES, estimate_input_bytes
from venuelens.sources.tables import table_path

DOCUMENT_KEY = ("doc_id", "text_hash")

_MIN_TASK_BYTES = 1 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, name))


def read_texts(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, repartitioning it if it is small and has too few files for the cores.

    Text costs far more to process than to shuffle, and a small file is often a single row group.
    """
    df = read_corpus_table(spark, data_dir, name)
    n_bytes = estimate_input_bytes(df)
    n_tasks = min(spark.sparkContext.defaultParallelism, n_bytes // _MIN_TASK_BYTES)
    should_repartition = (
        n_bytes <= SMALL_INPUT_BYTES.of(spark) and 2 * len(df.inputFiles()) < n_tasks
    )
    return df.repartition(n_tasks) if should_repartition else df


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string and replace nulls with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def text_hash() -> Column:
    """Return the hash that distinguishes texts with the same id in the document key."""
    return xxhash64(text_or_empty())


def select_with_document_key(docs_df: DataFrame, *columns: Column) -> DataFrame:
    """Select the document key, followed by the given columns."""
    return docs_df.select("doc_id", text_hash().alias("text_hash"), *columns)


def assign_fold(n_folds: int) -> Column:
    """Return the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``. Null ids get a null fold."""
    return crc32(col("doc_id").cast("string")) % n_folds


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def expand_struct(df: DataFrame, struct_column: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any column of the same name."""
    temp_name = unique_column_name(df, "record")
    df = df.withColumn(temp_name, struct_column)
    fields = df.schema[temp_name].dataType.names
    return df.withColumns({field: col(temp_name)[field] for field in fields}).drop(
        temp_name
    )


def join_document_results(
    docs_df: DataFrame, results_df: DataFrame, struct_name: str, how: str = "left"
) -> DataFrame:
    """Join documents to results with one row per document key, nested under ``struct_name``."""
    result_struct = col(struct_name)
    join_condition = col("doc_id").eqNullSafe(result_struct["doc_id"]) & (
        text_hash() == result_struct["text_hash"]
    )
    return docs_df.join(
        results_df.select(struct("*").alias(struct_name)), join_condition, how
    )


def semi_join_documents(docs_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows whose document key is in ``keys_df``."""
    return join_document_results(
        docs_df, keys_df, unique_column_name(docs_df, "listed"), "left_semi"
    )


def anti_join_documents(docs_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows whose document key is not in ``keys_df``."""
    return join_document_results(
        docs_df, keys_df, unique_column_name(docs_df, "listed"), "left_anti"
    )


def bounded_sample(
    df: DataFrame, sample_hash: Column, n_rows: int, max_rows: int
) -> DataFrame:
    """Sample at most ``max_rows`` of ``n_rows`` rows, selected and ordered by ``sample_hash``.

    Rows are filtered first, so the sort never processes many more than ``max_rows`` rows.
    """
    return (
        df.filter(pmod(sample_hash, lit(max(n_rows, 1))) < max_rows)
        .orderBy(sample_hash)
        .limit(max_rows)
    )
