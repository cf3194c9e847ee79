"""Deterministic pseudo-random numbers derived from a row's key columns.

They are based on MD5, so other tools can reproduce a sample or a split from the keys alone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, conv, lit, md5, substring


def hash_keys(salt: str, *keys: str) -> Column:
    """Return the first 32 bits of the MD5 of ``salt:key[:key...]`` as a non-negative bigint."""
    digest = md5(concat_ws(":", lit(salt), *keys))
    return conv(substring(digest, 1, 8), 16, 10).cast("bigint")


def hash_to_fraction(salt: str, *keys: str) -> Column:
    """Hash the keys to a uniform value in [0, 1). Different salts give independent values."""
    return hash_keys(salt, *keys) / float(2**32)
