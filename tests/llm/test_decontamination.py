"""Tests for positional-index benchmark search, using a sliding-window scan as the reference."""

from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_DOCUMENTS,
    run_corpus_sql,
    documents,
    split_normalized_words,
    generate_text,
    collect_python_operators,
    sort_rows,
)
from venuelens.llm import queries
from venuelens.llm.decontamination import build_contamination_report, drop_contaminated
from venuelens.llm.phrase_index import PhraseIndex, build_postings
from venuelens.sources.tables import create_small_df

QUESTION = "Which of the twelve made-up rivers of Élan flows north past the old mill"
BENCHMARK_ITEMS = [
    (2, QUESTION),
    (10, QUESTION),
    (10, "la " * 12),
    (3, "ONE"),
    (4, "École k"),
    (5, None),
    (6, "?!"),
    (7, "words that no document has"),
    (None, "nameless item"),
    (8, generate_text(909, 12_000)[-200:]),
]
RECORDS = [
    *EDGE_CASE_DOCUMENTS,
    (
        1,
        f"{generate_text(1, 20)} {QUESTION.replace(' ', ',\n').replace('old', 'OLD')}! {generate_text(2, 9)}",
    ),
    (2, " ".join(QUESTION.split()[:9])),
    (2, " ".join(QUESTION.split()[:10])),
    (3, QUESTION.replace("É", "é")),
    (4, QUESTION.replace("rivers of", "rivers in")),
    (5, "la " * 9 + "x " + "la " * 25),
    (None, "a nameless item"),
    *((n, f"{QUESTION} {n}") for n in range(1_000, 1_250)),
]


def benchmark(spark, items):
    return create_small_df(spark, items, "item_id long, text string")


def expected_report(doc_id: int | None, text: str | None) -> tuple:
    words = split_normalized_words(text)
    matched_positions = set()
    matched_items = set()
    for item_id, item in (
        (item_id, split_normalized_words(item)) for item_id, item in BENCHMARK_ITEMS
    ):
        width = min(len(item), 10)
        windows = {tuple(item[i : i + width]) for i in range(len(item) - width + 1)} - {
            ()
        }
        for start in range(len(words)):
            if tuple(words[start : start + width]) in windows:
                matched_positions.update(range(start, start + width))
                matched_items.add(item_id)
    return doc_id, len(words), sorted(matched_positions), sorted(matched_items - {None})


def test_reports_all_matched_positions_and_items(spark, any_layout):
    report_df = build_contamination_report(
        documents(spark, RECORDS), benchmark(spark, BENCHMARK_ITEMS)
    )
    assert sort_rows(report_df) == sort_rows(
        expected_report(*record) for record in RECORDS
    )


def test_drops_contaminated_rows(spark):
    expected = [
        (*record, *CONFLICTING_COLUMNS)
        for record in RECORDS
        if not expected_report(*record)[2]
    ]
    clean_df = drop_contaminated(
        documents(spark, RECORDS), benchmark(spark, BENCHMARK_ITEMS)
    )
    assert sort_rows(clean_df) == sort_rows(expected)


def test_finds_proximity_matches_within_slop(spark):
    texts = [
        "a b rare c",
        "a b rare x c",
        "b a rare c",
        "a b rare x x c",
        "a rare c",
        "a b c " * 9,
    ]
    index = PhraseIndex(build_postings(documents(spark, enumerate(texts))))
    phrases = [(1, ["a", "b", "rare", "c"]), (2, [])]
    matches_df = index.find(
        create_small_df(spark, phrases, "phrase_id int, words array<string>"), slop=1
    )
    assert sort_rows(matches_df.select("doc_id", "positions", "is_exact")) == [
        (0, [0, 1, 2, 3], True),
        (1, [0, 1, 2, 4], False),
        (2, [0, 1, 2, 3], False),
    ]


def test_handles_empty_inputs(spark):
    assert (
        build_contamination_report(
            documents(spark, []), benchmark(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
    report_df = build_contamination_report(
        documents(spark, [(1, "two words")]), benchmark(spark, [])
    )
    assert sort_rows(report_df) == [(1, 2, [], [])]


def test_contamination_query_matches_sql_without_python_operators(spark, data_dir):
    def assert_matches_sql() -> None:
        actual = sort_rows(queries.benchmark_contamination(spark, data_dir))
        assert actual == run_corpus_sql(data_dir, queries.BENCHMARK_CONTAMINATION_SQL)
        assert {row[-1] for row in actual} == {True, False}

    assert collect_python_operators(spark, assert_matches_sql) == set()
