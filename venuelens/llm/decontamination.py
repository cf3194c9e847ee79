"""Detect benchmark contamination in a training corpus using a positional inverted index.

Uses only DataFrame functions. Words are runs of ASCII letters, digits and non-ASCII characters,
and matching is case-insensitive for A-Z only.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    collect_list,
    collect_set,
    explode,
    flatten,
    greatest,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from venuelens.llm.corpus import (
    DOCUMENT_KEY,
    select_with_document_key,
    text_or_empty,
    anti_join_documents,
)
from venuelens.llm.phrase_index import (
    PhraseIndex,
    word_count,
    build_postings,
    extract_terms,
)
from venuelens.operators.skew import skew_join
from venuelens.sources.scratch import (
    release_scratch_tables,
    materialize,
    materialize_for_join,
)


def benchmark_windows(benchmark_df: DataFrame, window_words: int) -> DataFrame:
    """Return the distinct sliding windows: ``phrase_id``, ``words`` and the source ``items``.

    An item shorter than the window size yields one window. A null or wordless item yields none.
    """
    if window_words < 1:
        raise ValueError("A window must hold at least one word.")
    items_df = benchmark_df.select(
        "item_id", extract_terms(text_or_empty()).alias("item")
    )
    start_positions = sequence(
        lit(1), greatest(size("item") - window_words + 1, lit(1))
    )
    ngrams = transform(
        start_positions, lambda start: F.slice("item", start, window_words)
    )
    windows_df = (
        items_df.select("item_id", explode(ngrams).alias("words"))
        .filter("size(words) > 0")
        .groupBy("words")
        .agg(collect_set("item_id").alias("items"))
        .withColumn("phrase_id", monotonically_increasing_id())
    )
    return materialize(windows_df, "benchmark-windows")


def find_benchmark_matches(
    docs_df: DataFrame, benchmark_df: DataFrame, window_words: int = 10, slop: int = 0
) -> DataFrame:
    """Return one row per window match: document key, ``positions``, ``is_exact`` and ``items``."""
    windows_df = benchmark_windows(benchmark_df, window_words)
    terms_df = windows_df.select(explode("words").alias("term")).distinct()
    vocabulary_df = materialize_for_join(terms_df, "benchmark-terms")
    postings_df = materialize(build_postings(docs_df, vocabulary_df), "postings")
    matches_df = PhraseIndex(postings_df).find(windows_df, slop)
    release_scratch_tables(vocabulary_df, postings_df)
    items_df = materialize_for_join(windows_df.drop("words"), "window-items")
    return skew_join(matches_df, items_df, "phrase_id").drop("phrase_id")


def build_contamination_report(
    docs_df: DataFrame, benchmark_df: DataFrame, window_words: int = 10, slop: int = 0
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, sorted ``hit_positions`` and matched ``items`` for each row.

    Null or empty text has no words and no hits. Duplicate rows get the same result, and different
    texts with the same id or a null id are evaluated independently. Other columns are ignored. A
    benchmark item with a null id contributes to ``hit_positions`` but is omitted from ``items``.
    """
    hits_df = find_benchmark_matches(docs_df, benchmark_df, window_words, slop).groupBy(
        *DOCUMENT_KEY
    )
    hits_df = hits_df.agg(
        _union_arrays("positions").alias("hit_positions"),
        _union_arrays("items").alias("items"),
    )
    join_key = struct(*DOCUMENT_KEY).alias("key")
    word_counts_df = select_with_document_key(
        docs_df, word_count(text_or_empty()).alias("n_words")
    ).select(join_key, "n_words")
    report_df = word_counts_df.join(
        hits_df.select(join_key, "hit_positions", "items"), "key", "left"
    )
    hit_columns = (
        coalesce(name, array()).alias(name) for name in ("hit_positions", "items")
    )
    return report_df.select("key.doc_id", "n_words", *hit_columns)


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, window_words: int = 10, slop: int = 0
) -> DataFrame:
    """Drop the rows that contain a benchmark window, leaving the columns unchanged."""
    matches_df = find_benchmark_matches(docs_df, benchmark_df, window_words, slop)
    contaminated_df = matches_df.select(*DOCUMENT_KEY).distinct()
    return anti_join_documents(
        docs_df, materialize_for_join(contaminated_df, "contaminated")
    )


def _union_arrays(column: str) -> Column:
    return sort_array(array_distinct(flatten(collect_list(column))))
