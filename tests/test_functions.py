"""Edge-case tests for column expressions."""

import hashlib
import random

import pytest
from pyspark.ml.feature import StopWordsRemover, Tokenizer

from tests.support import assert_close, rows
from venuelens.functions import saved_lists, vectors
from venuelens.functions.hashing import hash_keys
from venuelens.functions.lists import parse_friend_list, split_list
from venuelens.functions.text import tokenize, remove_words, split_words
from venuelens.sources.tables import create_small_df


def apply(spark, expression, values, data_type="string"):
    input_df = create_small_df(
        spark, enumerate(values), f"position int, value {data_type}"
    )
    return [result for _, result in rows(input_df.select("position", expression))]


def test_lists_split_on_comma_space_only(spark):
    values = ["A, B", "A,B", "", None, "A, A, ", "None"]
    expected = [["A", "B"], ["A,B"], [""], None, ["A", "A", ""]]
    assert apply(spark, split_list("value"), values) == [*expected, ["None"]]
    assert apply(spark, parse_friend_list("value"), values) == [*expected, None]


def test_key_hash_matches_md5_prefix(spark):
    keys = ["r1", "", "é😀"]
    expected = [
        int(hashlib.md5(f"split:{key}".encode()).hexdigest()[:8], 16) for key in keys
    ]
    assert apply(spark, hash_keys("split", "value"), keys) == expected


def test_tokenize_keeps_punctuation_and_inner_empty_tokens(spark):
    cases = {
        "The  Food, was GREAT! ": ["the", "", "food,", "was", "great!"],
        " a b": ["", "a b"],
        "": [""],
        " \t\r\n": [],
        "a  ": ["a", " "],
        None: None,
    }
    assert apply(spark, tokenize("value"), cases) == list(cases.values())
    assert apply(spark, split_words("value"), [" A\x0b\fb, ", ""]) == [["a", "b,"], []]


def test_tokens_match_spark_ml_transformers(spark):
    rng = random.Random(0)
    fragments = [
        " ",
        " ",
        "\t",
        "\n",
        "\r",
        "\x0b",
        "\f",
        " ",
        "The",
        "it's",
        "É",
        "x,",
        "😀",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(7))) for _ in range(300)]
    remover = StopWordsRemover(inputCol="words", outputCol="filtered")
    input_df = create_small_df(spark, zip(texts), "text string")
    expected_df = remover.transform(
        Tokenizer(inputCol="text", outputCol="words").transform(input_df)
    )
    words = tokenize("text")
    actual_df = input_df.select(
        "text", words, remove_words(words, remover.getStopWords())
    )
    assert rows(actual_df) == rows(expected_df)


def test_empty_stop_word_list_removes_nothing(spark):
    assert apply(spark, remove_words(tokenize("value"), []), ["the end"]) == [
        ["the", "end"]
    ]


def test_strip_decorations_applies_each_replacement_once(spark):
    cases = {
        "[12,WrappedArray([3,0.91], [7,0.5])]": "12,(3,0.91, 7,0.5)",
        "\x00[4,WrappedArray()]\t": "4,",
        "(())": "()",
        "x WrappedArray": "x ",
        "": "",
    }
    assert apply(spark, saved_lists.strip_decorations("value"), cases) == list(
        cases.values()
    )


def test_parses_long_saved_list_without_truncation(spark):
    line = f"[1,WrappedArray({', '.join(f'[{i},0.5]' for i in range(20_000))})]"
    assert apply(spark, saved_lists.is_saved_list("value"), [line, line[:-1]]) == [
        True,
        False,
    ]
    (targets,) = apply(spark, saved_lists.parse_list_targets("value"), [line])
    assert targets == [{"target": i, "rating": 0.5} for i in range(20_000)]


def test_normalize_vector_leaves_zero_vector_unchanged(spark):
    actual = apply(
        spark,
        vectors.normalize_vector("value"),
        [[3.0, -4.0], [0.0, 0.0]],
        "array<double>",
    )
    assert_close(actual, [[0.6, -0.8], [0.0, 0.0]])


@pytest.mark.parametrize("last", [None, float("nan"), float("inf"), float("-inf")])
def test_is_finite_vector_rejects_invalid_or_missing_components(spark, last):
    values = [[1.0, 2.0], [1.0, last], [1.0]]
    actual = apply(spark, vectors.is_finite_vector("value", 2), values, "array<float>")
    assert actual == [True, False, False]
