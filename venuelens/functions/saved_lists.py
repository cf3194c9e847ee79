"""Text lines saved by an earlier recommender, such as ``[12,WrappedArray([3,0.91], [7,0.5])]``."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    arrays_zip,
    btrim,
    col,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
)

# Line format: a subject index, the wrapper name and the ranked [target,score] pairs.
WRAPPER = "WrappedArray"
_INDEX = r"[0-9]{1,18}"
_SCORE = r"-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?"
_PAIR = rf"\[({_INDEX}),({_SCORE})\]"
# The possessive quantifier matches lists of any length without deep recursion.
_LINE = rf"\A[ \t]*\[{_INDEX},{WRAPPER}\((?:{_PAIR}(?:, {_PAIR})*+)?\)\][ \t]*\z"

# Patterns to remove, in this order: square brackets, empty parentheses, the wrapper name.
_DECORATION_PATTERNS = (r"[\[\]]", r"\(\)", WRAPPER)
_TRIM_CHARS = "".join(map(chr, range(0x21)))


def strip_decorations(line: Column | str) -> Column:
    """Remove brackets and the wrapper name, trimming spaces and control characters before each step."""
    for pattern in _DECORATION_PATTERNS:
        line = regexp_replace(btrim(line, lit(_TRIM_CHARS)), pattern, "")
    return line


def is_saved_list(line: str) -> Column:
    """Check whether a line is exactly one well-formed saved list."""
    return col(line).rlike(_LINE)


def parse_list_subject(line: str) -> Column:
    """Extract the subject index from a well-formed list."""
    return regexp_extract(line, _INDEX, 0).try_cast("bigint")


def parse_list_targets(line: str) -> Column:
    """Extract the ``(target, rating)`` pairs from a well-formed list, preserving their order."""
    targets = regexp_extract_all(line, lit(_PAIR), 1).cast("array<bigint>")
    ratings = regexp_extract_all(line, lit(_PAIR), 2).cast("array<double>")
    return arrays_zip(targets.alias("target"), ratings.alias("rating"))
