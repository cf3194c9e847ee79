"""Column expressions that generate and render format-preserving surrogate values.

An *identity* is a normalized value, with insignificant case and punctuation removed.
"""

import hmac
import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    concat,
    concat_ws,
    conv,
    encode,
    left,
    length,
    lit,
    lower,
    lpad,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    replace,
    reverse,
    sha2,
    size,
    split,
    str_to_map,
    substr,
    transform,
    translate,
    try_element_at,
    unhex,
    upper,
    when,
    xxhash64,
)

from venuelens.llm.person_names import GIVEN_NAMES, LETTERS

# After this many consecutive collisions, treat the format as exhausted and add one character.
_ATTEMPTS_PER_LENGTH = 8

_SIGN = r"[\p{L}\p{N}]"
_NO_SIGN = r"[^\p{L}\p{N}]"
_FREE_FORMAT_KINDS = ("card", "iban", "name", "phone", "ssn")

# Minimum value and number of values for octets of one, two and three digits.
_LOWEST_OCTET = [0, 10, 100]
_OCTET_COUNT = [10, 90, 156]


def normalize_identity(kind: Column, value: Column) -> Column:
    """Normalize a value to the canonical form shared by all variants of the same entity."""
    return (
        when(kind == "secret", value)
        .when(
            kind.isin(*_FREE_FORMAT_KINDS), regexp_replace(lower(value), _NO_SIGN, "")
        )
        .otherwise(lower(value))
    )


def substitute_given_name(identity: Column, key: str) -> Column:
    """Return the next given name of the same script and gender in a keyed cyclic permutation.

    Returns null if the identity is not a known given name.
    """
    substitutions = {}
    for names in GIVEN_NAMES.values():
        cycle = sorted(
            names, key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256")
        )
        substitutions.update(zip(cycle, cycle[1:] + cycle[:1]))
    serialized_map = ",".join(
        f"{name}:{substitute}" for name, substitute in substitutions.items()
    ).lower()
    return try_element_at(str_to_map(lit(serialized_map)), identity)


def keyed_seed(kind: Column, identity: Column, attempt: int, key: str) -> Column:
    """Derive a seed that cannot be predicted or traced to its input without the key."""
    inner_hash = sha2(concat_ws("\n", lit(key), kind, lit(str(attempt)), identity), 256)
    return xxhash64(sha2(concat(lit(key), inner_hash), 256))


def generate_surrogate(
    kind: Column, identity: Column, seed: Column, attempt: int
) -> Column:
    """Generate a surrogate identity with the same character class at each position."""
    n_extra_chars = attempt // _ATTEMPTS_PER_LENGTH
    template = concat(repeat(left(identity, lit(1)), n_extra_chars), identity)
    is_hex = kind.isin("ipv6", "secret") & identity.rlike(r"\A[\p{XDigit}:-]+\z")

    def randomize_char(char: Column, position: Column) -> Column:
        alphabet = _replacement_alphabet(char, is_hex)
        index = pmod(xxhash64(seed, position), length(alphabet)).cast("int")
        return substr(alphabet, index + 1, lit(1))

    def randomize_octet(octet: Column, position: Column) -> Column:
        min_value, n_values = (
            lit(lookup)[length(octet) - 1] for lookup in (_LOWEST_OCTET, _OCTET_COUNT)
        )
        hash_value = xxhash64(seed, position)
        new_octet = (
            pmod(hash_value, lit(256))
            if n_extra_chars
            else min_value + pmod(hash_value, n_values)
        )
        return new_octet.cast("string")

    randomized = array_join(transform(split(template, ""), randomize_char), "")
    ipv4_address = array_join(transform(split(identity, r"\."), randomize_octet), ".")
    # Card numbers keep the first digit, which identifies the network, and get a valid check digit.
    card_payload = concat(left(identity, lit(1)), substr(randomized, lit(3)))
    return (
        when(kind == "ipv4", ipv4_address)
        .when(kind == "card", concat(card_payload, _luhn_check_digit(card_payload)))
        .otherwise(randomized)
    )


def format_surrogate(mention: Column, surrogate: Column) -> Column:
    """Format a surrogate with the prefix, suffix, punctuation and case of a parsed mention."""
    kind = mention["kind"]
    prefix = mention["lead"]
    value = mention["value"]
    alphanumerics = regexp_replace(surrogate, _NO_SIGN, "")
    slots = regexp_extract_all(value, lit(f"{_NO_SIGN}*{_SIGN}"), 0)

    def fill_slot(slot: Column, position: Column) -> Column:
        char = substr(alphanumerics, position + 1, lit(1))
        cased_char = when(slot.rlike(r"\p{Lu}"), upper(char)).otherwise(char)
        return concat(left(slot, length(slot) - 1), cased_char)

    formatted = concat(
        array_join(transform(slots, fill_slot), ""),
        substr(alphanumerics, size(slots) + 1),
        regexp_extract(value, rf"{_NO_SIGN}*\z", 0),
    )
    return concat(
        when(
            kind == "iban", _iban_prefix(left(prefix, lit(2)), alphanumerics)
        ).otherwise(prefix),
        when(kind.isin("ipv4", "secret"), surrogate).otherwise(formatted),
        mention["tail"],
    )


def _replacement_alphabet(char: Column, is_hex: Column) -> Column:
    """Return the characters that may replace ``char``. Punctuation maps only to itself."""
    lowercase = lower(char)
    alphabet = when(char.rlike(r"\p{N}"), string.digits)
    alphabet = alphabet.when(~char.rlike(r"\p{L}"), char).when(is_hex, "abcdef")
    for script, (consonants, vowels) in LETTERS.items():
        letter_class = when(lit(vowels).contains(lowercase), vowels).otherwise(
            consonants
        )
        alphabet = alphabet.when(char.rlike(rf"\p{{Is{script}}}"), letter_class)
    alphabet = alphabet.otherwise(_same_utf8_prefix_letters(char))
    return when(char != lowercase, upper(alphabet)).otherwise(alphabet)


def _same_utf8_prefix_letters(char: Column) -> Column:
    """Return the letters whose UTF-8 encoding matches that of ``char`` except for the last byte.

    Used as the fallback alphabet for scripts not listed in ``LETTERS``.
    """
    utf8_hex = F.hex(encode(char, "UTF-8"))
    last_bytes = lit(" ".join(["", *(f"{byte:X}" for byte in range(0x80, 0xC0))]))
    candidates = unhex(
        replace(last_bytes, lit(" "), left(utf8_hex, length(utf8_hex) - 2))
    )
    return regexp_replace(candidates.cast("string"), r"\P{L}", "")


def _luhn_check_digit(digits: Column) -> Column:
    def weight_digit(digit: Column, position: Column) -> Column:
        doubled = translate(digit, string.digits, "0246813579")
        return when(position % 2 == 0, doubled).otherwise(digit).cast("int")

    terms = transform(split(reverse(digits), ""), weight_digit)
    return pmod(-aggregate(terms, lit(0), lambda acc, x: acc + x), lit(10)).cast(
        "string"
    )


def _iban_prefix(country: Column, account: Column) -> Column:
    """Return the country code followed by the ISO 7064 MOD 97-10 check digits."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        return concat(remainder.cast("string"), conv(char, 36, 10)).cast("int") % 97

    remainder = aggregate(
        split(concat(account, country, lit("00")), ""), lit(0), update_remainder
    )
    return concat(country, lpad((98 - remainder).cast("string"), 2, "0"))
