"""Pre-tokenization for byte-pair encoding (BPE). Merges never cross pre-token boundaries."""

import re
from collections.abc import Callable
from itertools import accumulate, pairwise

import regex

# The standard GPT-2 split pattern: contractions, words, numbers, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Code point ranges of the letters and numbers added in Unicode 17 and 18.
_POST_UNICODE_16_RANGES = """0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1
    AB6C-AB6D 107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1
    1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA
    18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81
    1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF
    2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F"""
_POST_UNICODE_16_PATTERN = re.compile(
    "["
    + re.sub(r"(\w+)\s*", lambda match: chr(int(match[1], 16)), _POST_UNICODE_16_RANGES)
    + "]"
)
_NONCHARACTER = "\uffff"
_ASCII = bytes(range(128))


def make_splitter(pattern: str = SPLIT_PATTERN) -> Callable[[bytes], list[str]]:
    """Return a function that splits UTF-8 bytes into the matches of ``pattern``.

    The matches must cover any input without gaps. For compatibility with tiktoken 0.14, character
    classes follow Unicode 16 and newer characters are treated as unassigned. Invalid UTF-8 is
    decoded as U+FFFD.
    """
    find_all = regex.compile(pattern).findall

    def split(encoded: bytes) -> list[str]:
        text = encoded.decode(errors="replace")
        if not _POST_UNICODE_16_PATTERN.search(
            encoded.translate(None, _ASCII).decode(errors="ignore")
        ):
            return find_all(text)
        lengths = map(len, find_all(_POST_UNICODE_16_PATTERN.sub(_NONCHARACTER, text)))
        return [
            text[start:end] for start, end in pairwise(accumulate(lengths, initial=0))
        ]

    return split
