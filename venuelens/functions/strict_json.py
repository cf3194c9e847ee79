"""Strict parsing of lines that should each contain exactly one JSON object.

Spark's parsers stop at the end of the first value and ignore trailing content, so two
concatenated records would be accepted as one. These expressions reject such lines.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    concat,
    explode_outer,
    format_string,
    from_json,
    get,
    json_array_length,
    lit,
    map_from_arrays,
    md5,
    regexp_replace,
    schema_of_variant,
    substring_index,
    try_element_at,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Captures the text before the next numeric literal outside a string, then the literal itself.
_NEXT_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)(-?\d[\d.eE+-]*+)'
# Matches a number, array or object that Spark has coerced into a string field.
_NON_STRING_PATTERN = r'^(?:-?\d[\d.E-]*+(?<!-\d\d-\d\d)\z|"-?Infinity"\z|[\[{])'


def is_blank(line: str) -> Column:
    """Check whether a line is empty or contains only spaces and tabs."""
    return btrim(line, lit(" \t")) == ""


def evaluate_once(value: Column) -> Column:
    """Wrap an expression in a generator so that predicate pushdown cannot duplicate it."""
    return explode_outer(array(value))


def parse_object(line: str, data_type: str) -> Column:
    """Parse a line as the given struct or map type, or return null if it is not exactly one object.

    The line must be valid both as the only element of an array and as the value of a field.
    No trailing text can close both kinds of bracket, so only whitespace may follow the object.
    """
    is_single_value = json_array_length(concat(lit("["), line, lit("]"))) == 1
    wrapped = concat(lit('{"record":'), line, lit("}"))
    parsed = from_json(wrapped, f"record {data_type}", _STRICT_JSON_OPTIONS)
    return when(is_single_value, parsed["record"])


def is_single_json_object(line: str) -> Column:
    """Check whether a line is exactly one object under the lenient rules of Spark's JSON reader.

    The line is parsed inside an array, followed by a sentinel record. The sentinel holds the
    line's hash, so the line itself cannot spoof it.
    """
    checksum = xxhash64(line)
    wrapped = concat(lit("["), line, lit(',{"seal of the line":'), checksum, lit("}]"))
    records = from_json(wrapped, "array<struct<`seal of the line`: bigint>>")
    checksum_matches = get(records, 1)["seal of the line"].eqNullSafe(checksum)
    return col(line).rlike(r"^\s*\{") & checksum_matches


def preserve_number_literals(value: Column, line: str, field: str) -> Column:
    """Return a parsed string field with its numeric literals exactly as written in the raw line.

    Spark coerces numbers to strings via double, so ``1.50`` and ``1.5`` would become equal.
    In the rare lines where this can matter, numbers are quoted with a marker and reparsed.
    """

    def format_with_marker(template: str) -> Column:
        return format_string(template, md5(line))

    quoted = regexp_replace(
        line, lit(_NEXT_NUMBER_PATTERN), format_with_marker('$1"#%s$2"')
    )
    reparsed = from_json(quoted, StructType().add(field, "string"))[field]
    restored = regexp_replace(reparsed, format_with_marker('"?#%s([^"]*)"?'), lit("$1"))
    return coalesce(when(value.rlike(_NON_STRING_PATTERN), restored), value)


def infer_json_type(value: Column | str) -> Column:
    """Return a variant's type (bigint, double, boolean, string, array or struct), or null for null."""
    type_mapping = {
        "BIGINT": "bigint",
        "DECIMAL": "double",
        "DOUBLE": "double",
        "BOOLEAN": "boolean",
        "STRING": "string",
        "ARRAY": "array",
        "OBJECT": "struct",
    }
    type_name = substring_index(
        substring_index(schema_of_variant(value), "<", 1), "(", 1
    )
    type_lookup = map_from_arrays(
        lit(list(type_mapping)), lit(list(type_mapping.values()))
    )
    return try_element_at(type_lookup, type_name)


def json_number(value: Column) -> Column:
    """Cast a variant to double if it is a JSON number. Numeric strings return null."""
    is_number = infer_json_type(value).isin("bigint", "double")
    return when(is_number, try_variant_get(value, "$", "double"))


def json_integer(value: Column) -> Column:
    """Cast a variant to bigint if it is a JSON number with no fraction or exponent."""
    return when(
        schema_of_variant(value) == "BIGINT", try_variant_get(value, "$", "bigint")
    )
