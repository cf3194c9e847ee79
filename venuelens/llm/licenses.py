"""Detects licenses using a positional index of rare words.

The first pass over the corpus computes the inverse document frequency (IDF) of each template word.
The second pass uses a template's rarest words in a document as anchors for candidate start
positions. The template's other postings are intersected with the document's by relative position,
and its key phrases are verified. Only the counts of the template words are shuffled.
"""

import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode

from venuelens.llm.batches import map_texts
from venuelens.llm.corpus import expand_struct
from venuelens.llm.license_templates import BASE_NAMES, KNOWN_TEMPLATES, Template

Postings = Mapping[bytes, list[int]]

_SCAN_TYPE = """struct<n_words: long, licenses: array<struct<
    label: string, is_base: boolean, start: long, end: long, score: double>>>"""

# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
).lower()

# Number of rarest words used as anchors, and the maximum offset from a word's expected position.
_ANCHOR_WORDS = 3
_MAX_POSITION_DRIFT = 4


class Match(NamedTuple):
    """A template match spanning word positions ``start`` (inclusive) to ``end`` (exclusive)."""

    label: str
    is_base: bool
    start: int
    end: int
    score: float


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = KNOWN_TEMPLATES,
    min_score: float = 0.7,
) -> DataFrame:
    """Add ``n_words`` and ``licenses``, the matches of the base names and templates in ``text``.

    Each match has a label, a zero-based word range, and a score: the IDF-weighted fraction of
    template words found in position. Names score 1; notices must reach ``min_score``.

    Every row, including duplicates, is scanned in full. Other columns are preserved unless they
    share a name with an output column. Null or empty text has no words and no matches.
    """
    templates = tuple(dict.fromkeys((*BASE_NAMES, *templates)))
    vocabulary = frozenset(
        word for entry in templates for word in _tokenize(entry.text.encode())
    )
    idf = inverse_document_frequencies(docs, vocabulary)
    templates_by_rarest_word = defaultdict(list)
    for template in templates:
        indexed = _IndexedTemplate(template, idf, min_score)
        templates_by_rarest_word[indexed.rarest_required_word].append(indexed)

    def scan_text(text: bytes) -> tuple[int, list[Match]]:
        words = _tokenize(text)
        rare_words = templates_by_rarest_word.keys() & words
        postings = _build_postings(words, vocabulary) if rare_words else {}
        candidates = (
            entry for word in rare_words for entry in templates_by_rarest_word[word]
        )
        matches = [
            match for entry in candidates for match in entry.matches(words, postings)
        ]
        return len(words), sorted(matches, key=lambda match: (match.start, match))

    return expand_struct(docs, map_texts(scan_text, _SCAN_TYPE))


def inverse_document_frequencies(
    docs: DataFrame, vocabulary: frozenset[bytes]
) -> dict[bytes, float]:
    """Compute the smoothed IDF of each vocabulary word over all documents."""
    # Emit an empty sentinel word for every document, so its count is the number of documents.
    doc_words = map_texts(
        lambda text: [b"", *vocabulary.intersection(_tokenize(text))], "array<binary>"
    )
    counts_df = docs.select(explode(doc_words).alias("word")).groupBy("word").count()
    doc_freqs = {bytes(word): count for word, count in counts_df.collect()}
    n_docs = doc_freqs.get(b"", 0)
    return {
        word: 1 + math.log((1 + n_docs) / (1 + doc_freqs.get(word, 0)))
        for word in vocabulary
    }


class _IndexedTemplate:
    """A template's positional index, with its words ranked by descending IDF."""

    def __init__(
        self, template: Template, idf: Mapping[bytes, float], min_score: float
    ):
        self.label = template.label
        self.is_base = template in BASE_NAMES
        self.words = _tokenize(template.text.encode())
        self.key_phrases = [
            _tokenize(phrase.encode()) for phrase in template.key_phrases
        ] or [self.words]
        self.postings = _build_postings(self.words, frozenset(self.words))
        if not all(self.key_phrases) or not self._has_key_phrases(self.words):
            raise ValueError(
                f"The template of {self.label} lacks words or one of its key phrases."
            )
        self.weights = [idf[word] for word in self.words]
        self.by_rarity = sorted(self.postings, key=lambda word: (-idf[word], word))
        required_words = {word for phrase in self.key_phrases for word in phrase}
        self.rarest_required_word = next(
            word for word in self.by_rarity if word in required_words
        )
        self.drift = _MAX_POSITION_DRIFT if template.key_phrases else 0
        self.min_score = min_score

    def matches(self, words: list[bytes], postings: Postings) -> Iterator[Match]:
        """Yield this template's matches in a document. Overlapping notices keep only the best score."""
        anchors = [word for word in self.by_rarity if word in postings][:_ANCHOR_WORDS]
        starts = {
            position - offset
            for w in anchors
            for position in postings[w]
            for offset in self.postings[w]
        }
        alignments = (self._align(start, words, postings) for start in sorted(starts))
        best = None
        for match in filter(None, alignments):
            if best and self.drift and match.start < best.end:
                best = max(best, match, key=lambda candidate: candidate.score)
                continue
            if best:
                yield best
            best = match
        if best:
            yield best

    def _align(
        self, start: int, words: list[bytes], postings: Postings
    ) -> Match | None:
        positions, weights = [], []
        for expected, (word, weight) in enumerate(zip(self.words, self.weights), start):
            position = _find_nearest_position(postings.get(word, []), expected)
            if abs(position - expected) <= self.drift:
                positions.append(position)
                weights.append(weight)
        score = math.fsum(weights) / math.fsum(self.weights)
        match_start = min(positions)
        match_end = max(positions) + 1
        if score < self.min_score or not self._has_key_phrases(
            words[match_start:match_end]
        ):
            return None
        return Match(self.label, self.is_base, match_start, match_end, score)

    def _has_key_phrases(self, words: list[bytes]) -> bool:
        padded_text = b" %b " % b" ".join(words)
        return all(
            b" %b " % b" ".join(phrase) in padded_text for phrase in self.key_phrases
        )


def _tokenize(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


def _build_postings(words: list[bytes], vocabulary: frozenset[bytes]) -> Postings:
    postings = {}
    for position, word in enumerate(words):
        if word in vocabulary:
            postings.setdefault(word, []).append(position)
    return postings


def _find_nearest_position(positions: list[int], expected: int) -> float:
    index = bisect_left(positions, expected)
    neighbors = positions[max(index - 1, 0) : index + 1]
    return min(
        neighbors, key=lambda position: abs(position - expected), default=math.inf
    )
