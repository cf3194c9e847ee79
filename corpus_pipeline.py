"""Pipeline from raw documents to token ids: filter, deduplicate, decontaminate, anonymize, encode.

Each stage takes the session, the output of the previous stage and the data directory. All stages
except the last preserve their input columns. Each operator documents how it handles null and empty
texts, null and duplicate ids, and duplicate rows. Every stage accepts an empty table.
"""

from pyspark.sql import DataFrame, SparkSession

from venuelens.llm.byte_bpe import round_trip
from venuelens.llm.corpus import read_corpus_table, read_texts
from venuelens.llm.decontamination import drop_contaminated
from venuelens.llm.quality import keep_good_documents
from venuelens.llm.queries import (
    train_quality_classifier,
    load_multilingual_tokenizer,
    get_surrogate_key,
    token_checksum_columns,
)
from venuelens.llm.simhash import drop_near_duplicates
from venuelens.llm.surrogates import replace_personal_data
from venuelens.sources.scratch import release_scratch_tables, materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labeled data in ``sf_dir``."""
    return keep_good_documents(docs, train_quality_classifier(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each group of exact and near duplicates."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a 10-gram of a benchmark item, or a shorter item in full."""
    return drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark"), window_words=10
    )


def anonymize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogate values and update ``n_chars`` if the column is present."""
    length_col = "n_chars" if "n_chars" in docs.columns else None
    return replace_personal_data(docs, get_surrogate_key(spark), length=length_col)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text, then decode it for a checksum that shows the round trip is lossless."""
    encoded_df = round_trip(
        docs.select("doc_id", "text"), load_multilingual_tokenizer()
    )
    return encoded_df.select("doc_id", *token_checksum_columns(), "token_ids")


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("pii_surrogates", anonymize),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output for the next."""
    docs = read_texts(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs, previous_docs = materialize(stage(spark, docs, sf_dir), name), docs
        release_scratch_tables(previous_docs)
    return docs
