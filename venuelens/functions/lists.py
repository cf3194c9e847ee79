"""Parsing of the dump's delimited list fields."""

from pyspark.sql import Column
from pyspark.sql.functions import col, split, when

# The dump's list delimiter, and its sentinel value for a user with no friends.
LIST_DELIMITER = ", "
NO_FRIENDS = "None"


def split_list(column: Column | str) -> Column:
    """Split on the list delimiter, preserving order, duplicates, whitespace and empty elements."""
    return split(column, LIST_DELIMITER)


def parse_friend_list(column: str = "friends") -> Column:
    """Parse a friend list into an array, returning null for the ``NO_FRIENDS`` sentinel."""
    return when(col(column) != NO_FRIENDS, split_list(column))
