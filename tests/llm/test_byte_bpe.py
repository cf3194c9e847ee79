"""Tests for SentencePiece-based byte-level BPE, using tiktoken as the reference."""

import os
import random
import unicodedata
from hashlib import sha256

import pytest
import tiktoken

from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_DOCUMENTS,
    run_corpus_sql,
    documents,
    sort_rows,
)
from venuelens.llm import queries
from venuelens.llm.byte_bpe import Tokenizer, decode, encode, round_trip
from venuelens.llm.pre_tokens import SPLIT_PATTERN, make_splitter
from venuelens.llm.sentencepiece_model import read_ranks, serialize_model
from venuelens.sources.tables import create_small_df

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def make_reference_encoder(ranks: dict[bytes, int]):
    options = {"pat_str": SPLIT_PATTERN, "mergeable_ranks": ranks, "special_tokens": {}}
    return tiktoken.Encoding("expected", **options).encode_ordinary


@pytest.fixture(scope="module")
def expected_ids():
    return make_reference_encoder(
        read_ranks(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken")
    )


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, expected_ids):
    rng = random.Random(0)
    chars = [
        chr(c)
        for c in range(0x20000)
        if unicodedata.category(chr(c)) not in ("Cn", "Cs")
    ]
    pieces = [*" \t\n\r\x0b\x1c\x85  　▁aeé1½!", "'s", "'LL", "  ", "<unk>"]
    texts = [
        "<|endoftext|> <free 3>",
        " " * 3_000 + "\n" * 700 + "=" * 5_001,
        "a".join(chars[::7]),
        "\U000323b0's \ua7ce't 1\U00011de0'll",
        *("".join(rng.choices(pieces, k=60)) for _ in range(200)),
    ]
    records = [*EDGE_CASE_DOCUMENTS, *enumerate(texts)]
    tokenizer = queries.load_multilingual_tokenizer()
    expected = [
        (doc_id, expected_ids(text or ""), (text or "").encode())
        for doc_id, text in records
    ]
    decoded_df = decode(encode(documents(spark, records), tokenizer), tokenizer)
    assert decoded_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
        "token_ids",
        "decoded",
    ]
    assert sort_rows(decoded_df.select("doc_id", "token_ids", "decoded")) == sort_rows(
        expected
    )


@pytest.mark.parametrize("neighbour", ["a", "1", "!"])
def test_character_classes_match_tiktoken(neighbour):
    # The neighbour merges with the next byte unless a pre-token boundary separates them.
    ranks = BYTE_RANKS | {
        neighbour.encode() + byte: 256 + rank for byte, rank in BYTE_RANKS.items()
    }
    chars = [chr(code) for code in range(0x80, 0x40000) if not 0xD800 <= code < 0xE000]
    text = "".join(f"{neighbour}{char}\n" for char in chars)
    ids = make_reference_encoder(ranks)(text)
    expected = [
        token_id > 255
        for token_id in ids
        if token_id > 255 or token_id == ord(neighbour)
    ]
    pre_tokens = make_splitter()(text.encode())
    actual = [len(piece) > 1 for piece in pre_tokens if piece.startswith(neighbour)]
    assert "".join(pre_tokens) == text
    assert [
        char for char, a, b in zip(chars, actual, expected, strict=True) if a != b
    ] == []


def test_handles_unreachable_tokens_rank_gaps_and_ties(spark):
    ranks = BYTE_RANKS | {b"aa": 300, b"xyz": 302, b"bc": 303, b"ab": 304, b"aaa": 310}
    texts = ["xyz", "xyzz", "aaaaa", "abc", "aaabc ab"]
    encoded_df = encode(
        documents(spark, enumerate(texts)), Tokenizer(serialize_model(ranks))
    )
    expected = list(enumerate(map(make_reference_encoder(ranks), texts)))
    assert sort_rows(encoded_df.select("doc_id", "token_ids")) == expected


def test_invalid_token_ids_decode_to_null(spark):
    id_lists = [
        [104, 300],
        [],
        [255],
        None,
        [104, None],
        [-1],
        [256],
        [301],
        [2**31 - 1],
    ]
    df = create_small_df(spark, enumerate(id_lists), "n int, token_ids array<int>")
    decoded_df = decode(
        df, Tokenizer(serialize_model(BYTE_RANKS | {b"ey": 300}))
    ).orderBy("n")
    assert [row.decoded for row in decoded_df.collect()] == [
        b"hey",
        b"",
        b"\xff",
        *[None] * 6,
    ]


def test_handles_empty_input_and_rejects_invalid_vocabularies(spark):
    assert (
        round_trip(
            documents(spark, []), Tokenizer(serialize_model(BYTE_RANKS))
        ).collect()
        == []
    )
    for ranks in ({b"a": 0}, BYTE_RANKS | {b"ab": 7}):
        with pytest.raises(ValueError):
            serialize_model(ranks)


def test_round_trip_query_matches_tiktoken(spark, data_dir, expected_ids):
    expected = []
    for doc_id, text in run_corpus_sql(data_dir, "SELECT doc_id, text FROM documents"):
        ids = expected_ids(text)
        digests = (
            sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests))
    assert sort_rows(queries.byte_bpe_round_trip(spark, data_dir)) == sort_rows(
        expected
    )
