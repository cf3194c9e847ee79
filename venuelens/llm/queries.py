"""Named queries that run each corpus operator on a full table in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    expr,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
)

from venuelens.llm.boosted_trees import Forest
from venuelens.llm.byte_bpe import Tokenizer, round_trip
from venuelens.llm.corpus import assign_fold, read_corpus_table, read_texts
from venuelens.llm.decontamination import build_contamination_report
from venuelens.llm.embedding_dedup import group_embeddings
from venuelens.llm.language_model import score_documents
from venuelens.llm.licenses import scan_licenses
from venuelens.llm.main_text import extract_main_text
from venuelens.llm.quality import fit_quality_model, score_quality
from venuelens.llm.repeated_passages import remove_repeated_passages
from venuelens.llm.simhash import cluster_by_simhash
from venuelens.llm.surrogates import replace_personal_data

SURROGATE_KEY_SETTING = "spark.venuelens.llm.surrogateSecret"


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the licenses it names or quotes, and locate the four base names."""
    scanned = scan_licenses(_read_documents(spark, data_dir))
    matches = col("licenses")
    base_matches = F.filter(matches, lambda match: match["is_base"])
    return scanned.select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["start"]).alias("first_word"),
        array_max(base_matches["start"]).alias("last_word"),
        _to_sorted_distinct_csv(base_matches["label"]).alias("base_labels"),
        _to_sorted_distinct_csv(matches["label"]).alias("labels"),
        coalesce(array_max(matches["score"]), lit(0.0)).alias("score"),
    )


def load_multilingual_tokenizer(tokenizer_dir: str | None = None) -> Tokenizer:
    """Load the 50,000-token multilingual tokenizer. The directory defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return Tokenizer.from_rank_file(
        os.path.join(tokenizer_dir, "byte_bpe_multi_50k.tiktoken")
    )


def token_checksum_columns() -> list[Column]:
    """Return columns for the token count and the checksums of ``token_ids`` and ``decoded``."""
    return [
        size("token_ids").cast("long").alias("n_tokens"),
        _sha256(array_join(col("token_ids").cast("array<string>"), ",")).alias(
            "ids_sha256"
        ),
        _sha256(col("decoded")).alias("decoded_sha256"),
    ]


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, and return its token count and checksums of both forms."""
    tokenized = round_trip(
        _read_documents(spark, data_dir), load_multilingual_tokenizer()
    )
    return tokenized.select("doc_id", *token_checksum_columns())


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each web page."""
    pages = extract_main_text(read_texts(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def train_quality_classifier(spark: SparkSession, data_dir: str) -> Forest:
    """Train the quality classifier on a data directory, holding out a third of the labels."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out_label())
    return fit_quality_model(_read_documents(spark, data_dir), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and flag whether its label was held out from training."""
    scored = score_quality(
        _read_documents(spark, data_dir), train_quality_classifier(spark, data_dir)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select(
        "doc_id", _is_held_out_label().alias("held_out"), "score", predicted
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose SimHashes of four-word shingles are within Hamming distance 4."""
    clusters = cluster_by_simhash(
        _read_documents(spark, data_dir), shingle_words=4, max_distance=4
    )
    fingerprint_hex = lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    return clusters.select("doc_id", fingerprint_hex, "component_id")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a 10-gram from a benchmark item."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    report = build_contamination_report(
        _read_documents(spark, data_dir), benchmark, window_words=10
    )
    return report.select(
        "doc_id",
        "n_words",
        size("hit_positions").cast("long").alias("n_hit"),
        size("items").cast("long").alias("n_items"),
        _sha256(_to_sorted_distinct_csv(col("items"))).alias("items_sha256"),
        (size("hit_positions") > 0).alias("contaminated"),
    )


BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT 'document' AS side, doc_id, NULL AS item, text FROM documents
    UNION ALL SELECT 'item', NULL, item_id::VARCHAR, text FROM benchmark),
split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, side, doc_id, item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts),
widths AS (SELECT DISTINCT least(len(words), 10) AS n FROM split WHERE side = 'item' AND n > 0),
windows AS MATERIALIZED (
    SELECT row_no, side, item, n, unnest(range(len(words) - n + 1)) AS start,
           unnest([array_to_string(words[i + 1:i + n], ' ')
                   FOR i IN range(len(words) - n + 1)]) AS phrase
    FROM split, widths),
hits AS (
    SELECT found.row_no, sought.item, unnest(range(found.start, found.start + found.n)) AS place
    FROM windows found JOIN windows sought USING (phrase)
    WHERE found.side = 'document' AND sought.side = 'item')
SELECT doc_id, len(words) AS n_words, count(DISTINCT place) AS n_hit,
       count(DISTINCT hits.item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT hits.item, ',' ORDER BY hits.item), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM split LEFT JOIN hits USING (row_no) WHERE side = 'document' GROUP BY row_no, doc_id, n_words"""


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model fitted on nine of ten folds, one used for tuning."""
    fold = assign_fold(10)
    scored = score_documents(
        _read_documents(spark, data_dir), fold != 0, fold == 1, order=3
    )
    metric_columns = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    return scored.select(
        "doc_id", fold.eqNullSafe(0).alias("held_out"), *metric_columns
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50+ words that appear in an earlier document, and checksum the rest."""
    deduplicated = remove_repeated_passages(
        _read_documents(spark, data_dir), window_words=50
    )
    n_removed = expr("aggregate(removed, 0L, (n, span) -> n + span.end - span.start)")
    checksum = _sha256(col("text")).alias("kept_sha256")
    return deduplicated.select(
        "doc_id", "n_words", n_removed.alias("n_removed"), checksum
    )


REPEATED_PASSAGE_REMOVAL_SQL = r"""
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
placed AS (
    SELECT row_no, doc_id, unnest(range(len(words))) AS place, unnest(words) AS word FROM split),
windows AS (
    SELECT *, if(count(*) OVER ahead = 50, md5(string_agg(word, ' ') OVER ahead), NULL) AS passage
    FROM placed
    WINDOW ahead AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)),
judged AS (
    SELECT *, passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeats
    FROM windows),
kept AS (
    SELECT row_no, place, word FROM judged
    WINDOW behind AS (PARTITION BY row_no ORDER BY place ROWS 49 PRECEDING)
    QUALIFY bool_or(repeats) OVER behind IS NOT TRUE)
SELECT doc_id, len(words) AS n_words, n_words - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN (
    SELECT row_no, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM kept GROUP BY row_no) USING (row_no)"""


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings linked by cosine similarity >= 0.9, and keep the first in each cluster."""
    clusters = group_embeddings(
        read_corpus_table(spark, data_dir, "embeddings"), min_cosine=0.9
    )
    return clusters.rows.withColumn("audited_recall", lit(clusters.recall))


def get_surrogate_key(spark: SparkSession) -> str:
    """Return the session's secret key for PII surrogates. The default is public and for demos only."""
    return spark.conf.get(SURROGATE_KEY_SETTING, "public demonstration key")


def personal_data_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with surrogates, and report the count and types replaced."""
    replaced = replace_personal_data(
        _read_documents(spark, data_dir), get_surrogate_key(spark), "changes"
    )
    n_replaced = size("changes").cast("long").alias("n_replaced")
    pii_types = _to_sorted_distinct_csv(col("changes.kind")).alias("kinds")
    return replaced.select("doc_id", "text", n_replaced, pii_types)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_texts(spark, data_dir, "documents").select("doc_id", "text")


def _is_held_out_label() -> Column:
    return assign_fold(3).eqNullSafe(1)


def _to_sorted_distinct_csv(values: Column) -> Column:
    return array_join(sort_array(array_distinct(values.cast("array<string>"))), ",")


def _sha256(value: Column) -> Column:
    return sha2(value, 256)
