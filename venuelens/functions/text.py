"""Tokenization of review text."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    lit,
    lower,
    regexp_replace,
    rtrim,
    split,
    when,
)

ASCII_WHITE_SPACE = " \t\n\x0b\f\r"


def tokenize(column: str) -> Column:
    """Lowercase text and split it on each ASCII whitespace character.

    Like Spark ML's ``Tokenizer``, this keeps leading and inner empty tokens and drops trailing
    ones: blank text returns ``[]`` and empty text ``['']``. Unlike it, null text returns null.
    """
    trimmed = rtrim(column, lit(ASCII_WHITE_SPACE))
    is_blank = (trimmed == "") & (col(column) != "")
    return when(is_blank, array()).otherwise(_lower_and_split(trimmed))


def remove_words(tokens: Column | str, words: Collection[str]) -> Column:
    """Remove the given words from a token array, preserving order and duplicates in the rest."""
    return F.filter(tokens, lambda token: ~token.isin(sorted(words)))


def split_words(column: str) -> Column:
    """Split text into non-empty lowercase tokens without stripping punctuation."""
    return array_remove(_lower_and_split(column), "")


def _lower_and_split(text: Column | str) -> Column:
    # Splitting on a single literal character is twice as fast as splitting on a regex.
    return split(regexp_replace(lower(text), r"[\t-\r]", " "), " ")
