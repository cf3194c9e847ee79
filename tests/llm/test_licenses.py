"""Tests for license scanning, using brute-force phrase matching as the reference."""

import math

import pytest

from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_DOCUMENTS,
    run_corpus_sql,
    documents,
    split_normalized_words,
    generate_text,
    sort_rows,
)
from venuelens.llm import queries
from venuelens.llm.license_templates import BASE_NAMES, NOTICES, Template
from venuelens.llm.licenses import inverse_document_frequencies, scan_licenses


def find_base_name_positions(text: str | None) -> list[tuple[int, str]]:
    words = split_normalized_words(text)
    names = [(split_normalized_words(name.text), name.label) for name in BASE_NAMES]
    starts = range(len(words))
    return [
        (i, label)
        for i in starts
        for phrase, label in names
        if words[i : i + len(phrase)] == phrase
    ]


def test_matches_base_names_as_consecutive_words(spark):
    records = [
        *EDGE_CASE_DOCUMENTS,
        (1, "MIT-License; mit\nLICENSE, the Apache  License"),
        (2, "cc cc by by cc by CC_BY-NC cc"),
        (
            3,
            "GNU General Public Licence, GNU Lesser General Public License, license mit",
        ),
        (4, "submit license, mit licenses, mit license, MİT license"),
        (5, f"{generate_text(5, 9_000)} gnu general public license"),
        (6, "apache license " * 500),
    ]
    scanned_df = scan_licenses(documents(spark, records))
    assert scanned_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
        "n_words",
        "licenses",
    ]
    actual = [
        (
            row.doc_id,
            row.n_words,
            [(m.start, m.label) for m in row.licenses if m.is_base],
        )
        for row in scanned_df.collect()
    ]
    expected = [
        (doc_id, len(split_normalized_words(text)), find_base_name_positions(text))
        for doc_id, text in records
    ]
    assert sort_rows(actual) == sort_rows(expected)


def test_notice_matching_tolerates_rewording_but_requires_key_phrases(spark):
    mit_text = next(notice.text for notice in NOTICES if notice.label == "mit")
    # The last three are license texts that were deliberately altered for this test.
    texts = [
        *(
            f"{generate_text(1, 30)}\n# {notice.text}\n{generate_text(2, 30)}"
            for notice in NOTICES
        ),
        mit_text.replace("any person obtaining", "anyone at all who obtains"),
        mit_text.replace("free of charge", "for a charge"),
        " ".join(reversed(mit_text.split())),
    ]
    scanned_rows = (
        scan_licenses(documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    )
    *unmodified, reworded, missing_key_phrase, reordered = (
        row.licenses for row in scanned_rows
    )
    for notice, matches in zip(NOTICES, unmodified, strict=True):
        assert (
            notice.label,
            False,
            30,
            30 + len(split_normalized_words(notice.text)),
            1.0,
        ) in matches
        assert not {"gpl-2.0", "gpl-3.0"} <= {match.label for match in matches}
    assert [match.label for match in reworded] == ["mit"] and 0.7 < reworded[
        0
    ].score < 1
    assert missing_key_phrase == reordered == []


def test_computes_idf_from_corpus(spark):
    docs = documents(spark, [(1, "the the MIT"), (2, "The"), (3, None)])
    idf = inverse_document_frequencies(docs, frozenset([b"the", b"mit", b"gnu"]))
    doc_counts = {b"the": 2, b"mit": 1, b"gnu": 0}
    assert idf == {
        word: 1 + math.log(4 / (1 + count)) for word, count in doc_counts.items()
    }


def test_handles_empty_input_and_rejects_invalid_template(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="key phrases"):
        scan_licenses(
            documents(spark, []), [Template("own", "some words", ("other words",))]
        )


def test_license_scan_query_matches_brute_force(spark, data_dir):
    expected = []
    for doc_id, text in run_corpus_sql(data_dir, "SELECT doc_id, text FROM documents"):
        label_by_position = dict(find_base_name_positions(text))
        position_bounds = min(label_by_position, default=None), max(
            label_by_position, default=None
        )
        labels = ",".join(sorted(set(label_by_position.values())))
        expected.append(
            (
                doc_id,
                len(split_normalized_words(text)),
                len(label_by_position),
                *position_bounds,
                labels,
            )
        )
    actual = queries.license_scan(spark, data_dir).collect()
    assert sort_rows(row[:6] for row in actual) == sort_rows(expected)
    assert all(
        {*row.base_labels.split(",")} <= {"", *row.labels.split(",")} for row in actual
    )
    assert all((row.score > 0) == bool(row.labels) for row in actual)
    assert "cc-by,cc-by-nc" in {row.labels for row in actual}
