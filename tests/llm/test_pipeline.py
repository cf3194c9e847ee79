"""Tests for the corpus pipeline on a small dataset with one synthetic case per stage."""

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, generate_text
from venuelens.llm.__main__ import main
from venuelens.llm.byte_bpe import decode
from venuelens.llm.queries import load_multilingual_tokenizer
from venuelens.sources.tables import create_small_df

CLEAN_TEXTS = {n: generate_text(n, 60 + 9 * n) for n in range(40)}
LOW_QUALITY_TEXTS = {
    n: generate_text(n, n).upper().replace(" ", "!! ") for n in range(100, 130)
}
BENCHMARK_ITEM = generate_text(77, 14)
CASES = {
    200: CLEAN_TEXTS[3],
    201: f"{CLEAN_TEXTS[39]} more",
    202: f"{generate_text(202, 80)} {BENCHMARK_ITEM}",
    203: f"{generate_text(203, 200)} Mary Quillfeather kim@example.org",
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    docs_df = documents(
        spark, [*(CLEAN_TEXTS | LOW_QUALITY_TEXTS | CASES).items(), (5, CLEAN_TEXTS[5])]
    )
    labels = [
        (n, int(n in CLEAN_TEXTS)) for n in CLEAN_TEXTS | LOW_QUALITY_TEXTS if n % 4
    ]
    docs_df.withColumn("n_chars", length("text")).write.parquet(
        f"{path}/documents.parquet"
    )
    create_small_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{path}/labels.parquet"
    )
    benchmark_df = create_small_df(
        spark, [(0, BENCHMARK_ITEM)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_pipeline_applies_all_stages(spark, folder):
    rows = decode(
        corpus_pipeline.run(spark, folder), load_multilingual_tokenizer()
    ).collect()
    assert sorted(row.doc_id for row in rows) == [*CLEAN_TEXTS, 203]
    texts = {row.doc_id: row.decoded.decode() for row in rows}
    anonymized_text = texts.pop(203)
    assert texts == CLEAN_TEXTS
    assert (
        anonymized_text.startswith(generate_text(203, 200)) and "@" in anonymized_text
    )
    assert not any(word in anonymized_text for word in ("Mary", "Quillfeather", "kim@"))


def test_anonymize_updates_n_chars(spark, folder):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    assert (
        corpus_pipeline.anonymize(spark, docs_df, folder)
        .filter("n_chars != length(text)")
        .isEmpty()
    )


@pytest.mark.parametrize("records", [EDGE_CASE_DOCUMENTS, []], ids=["odd", "empty"])
@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stages_handle_edge_cases_and_empty_input(spark, folder, stage, records):
    docs_df = documents(spark, records)
    result_df = stage(spark, docs_df, folder)
    assert {row.doc_id for row in result_df.collect()} <= {
        doc_id for doc_id, _ in records
    }
    assert stage is corpus_pipeline.tokenize or result_df.dtypes == docs_df.dtypes


def test_cli_writes_query_output_and_refuses_to_overwrite(spark, folder, tmp_path):
    argv = ["license_scan", folder, f"{tmp_path}/out"]
    main(argv)
    assert (
        spark.read.parquet(argv[-1]).count()
        == len(CLEAN_TEXTS | LOW_QUALITY_TEXTS | CASES) + 1
    )
    with pytest.raises(FileExistsError):
        main(argv)
