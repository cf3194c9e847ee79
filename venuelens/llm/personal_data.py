"""Java regular expressions for detecting personally identifiable information (PII).

A mention has three parts: a preserved prefix (``lead``) that identifies its type, such as a country
code or config key; the ``value`` to replace; and a preserved suffix (``tail``), such as a
top-level domain.
"""

from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_except,
    array_join,
    coalesce,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    when,
)

from venuelens.llm.person_names import GENDERED_ENDINGS, GIVEN_NAMES, TITLES

_WORD_START = r"(?<![\p{L}\p{N}_])"
_WORD_END = r"(?![\p{L}\p{N}_])"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = r"\p{XDigit}{1,4}"
_NAME = r"\p{Lu}(?:['’]\p{Lu}|\p{Ll}{1,2}\p{Lu})?\p{Ll}{1,30}(?:-\p{Lu}\p{Ll}{1,30})?"
_GIVEN = f"(?:{'|'.join(chain.from_iterable(GIVEN_NAMES.values()))})"
_TITLE = rf"(?:{'|'.join(TITLES)})\.?"


@dataclass(frozen=True)
class PiiType:
    """Regex fragments for one PII type. ``after`` is a lookahead and is not part of the match."""

    name: str
    value: str
    lead: str = ""
    tail: str = ""
    after: str = _WORD_END


# Order matters: if two types match at the same position, the first one listed takes precedence.
PII_TYPES = (
    PiiType(
        "email",
        r"[\p{L}\p{N}_][\p{L}\p{N}_.%+-]{0,127}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}",
        tail=r"\p{L}{2,24}",
        after="",
    ),
    PiiType(
        "secret",
        r"(?=[\w+/=~.-]{0,64}\d)[\w+/=~.-]{7,4096}[\w=]",
        lead=r"""\w{0,40}(?i:api[_-]?key|access[_-]?key|secret(?:_key)?|token|passw(?:or)?d)"""
        r"""["']? ?[:=] ?["']?""",
    ),
    PiiType(
        "secret",
        r"\w[\w-]{15,255}",
        lead=r"A[KS]IA|(?i:gh[pousr]_|[ps]k_live_|xox[abp]-)|sk-",
    ),
    PiiType("iban", r"(?: ?[A-Z\d]{4}){3,7}(?: ?\d{1,3})?", lead=r"[A-Z]{2}\d\d"),
    PiiType("card", r"\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}|\d{15,16}"),
    PiiType("ssn", r"\d{3}-\d\d-\d{4}"),
    PiiType(
        "ipv4", rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}", after=_WORD_END + r"(?!\.\d)"
    ),
    PiiType(
        "ipv6",
        rf"(?:{_HEXTET}:){{7}}{_HEXTET}|(?:{_HEXTET}:){{2,6}}(?::{_HEXTET}){{1,5}}",
    ),
    PiiType(
        "phone", r"(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}", lead=r"(?:\+?1[ .-]?)?"
    ),
    PiiType(
        "phone", r"\(?\d(?:\)?[ .-]?\(?\d){6,11}", lead=r"\+(?:[17]|\d{2,3}?)[ .-]?"
    ),
)

_ANY_PII_PATTERN = "|".join(
    f"(?:{t.lead})(?:{t.value})(?:{t.tail}){t.after}" for t in PII_TYPES
)

# Every PII type has a digit or one of these symbols in or right after its first word. Checking
# that first avoids evaluating the full alternation on ordinary words.
_TECHNICAL_LOOKAHEAD = r"""(?=[\p{L}.]{0,128}+(?:[\d@_%+(:="'-]| [:=])|A[KS]IA)"""

# A known given name or a title, followed by a family name. Repeated words are excluded.
_FULL_NAME = (
    rf"(?=\p{{Lu}}\p{{Ll}}++\.? \p{{Lu}}){_WORD_START}(?!(\p{{L}}++) \1{_WORD_END})"
    rf"(?:(?:{_TITLE} ){{1,3}}+(?:{_NAME} )?|(?:{_GIVEN} ){{1,3}}(?:\p{{Lu}}\. )?)"
    rf"{_NAME}{_WORD_END}"
)


def extract_names(text: Column) -> Column:
    """Extract the distinct given and family names from the full names in a text."""
    full_names = array_join(regexp_extract_all(text, lit(_FULL_NAME), 0), " ")
    return array_except(regexp_extract_all(full_names, lit(_NAME), 0), lit(TITLES))


def build_mention_pattern(names: Column) -> Column:
    """Build a regex matching every PII type and any of ``names``, even outside a full name."""
    base_pattern = f"{_WORD_START}{_TECHNICAL_LOOKAHEAD}(?:{_ANY_PII_PATTERN})"
    # Sort descending so that a hyphenated name is tried before its first half.
    name_pattern = array_join(sort_array(names, asc=False), "|")
    combined = concat(
        lit(f"{base_pattern}|{_WORD_START}(?:"), name_pattern, lit(f"){_WORD_END}")
    )
    return when(size(names) > 0, combined).otherwise(base_pattern)


def parse_mention(mention: Column) -> Column:
    """Parse a mention into a struct of ``kind``, ``lead``, ``value`` and ``tail``."""
    name_type = PiiType(
        "name", rf"{_GIVEN}\z|.{{2,}}?", tail=f"(?:{'|'.join(GENDERED_ENDINGS)})?"
    )
    candidates = []
    for pii_type in (*PII_TYPES, name_type):
        pattern = rf"\A({pii_type.lead})({pii_type.value})({pii_type.tail})\z"
        parts = [
            regexp_extract(mention, pattern, group).alias(part)
            for group, part in enumerate(("lead", "value", "tail"), 1)
        ]
        parsed = struct(lit(pii_type.name).alias("kind"), *parts)
        candidates.append(when(mention.rlike(pattern), parsed))
    return coalesce(*candidates)
