"""A positional inverted index stored as a table, with batched exact and proximity phrase search.

The postings of a phrase's two rarest terms are aligned by offset and intersected first. Only the
resulting candidate documents are checked for the remaining terms, so the long posting lists of
common terms are scanned but barely shuffled. Uses only built-in DataFrame functions.
"""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    get,
    lit,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    translate,
    when,
    xxhash64,
)

from venuelens.llm.corpus import DOCUMENT_KEY, select_with_document_key, text_or_empty
from venuelens.operators.skew import skew_join, prefilter_by_keys
from venuelens.sources.scratch import (
    release_scratch_tables,
    materialize,
    materialize_for_join,
)

# A word is a run of ASCII letters, digits and non-ASCII characters. Separators are listed one by
# one because Java then uses a lookup table, which is ten times faster than the equivalent ranges.
_SEPARATORS = "".join(
    f"\\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD = f"[^{_SEPARATORS}]+"


def extract_terms(text: Column) -> Column:
    """Tokenize a text into index terms, in order. Only A-Z are lowercased."""
    return _extract_raw_words(translate(text, ascii_uppercase, ascii_lowercase))


def word_count(text: Column) -> Column:
    """Count the index terms in a text."""
    return size(_extract_raw_words(text)).cast("long")


def build_postings(docs: DataFrame, vocabulary: DataFrame | None = None) -> DataFrame:
    """Return one row per word with the document key, zero-based ``position`` and ``term``.

    If the queries are known in advance, pass their distinct terms as ``vocabulary`` to index only
    those terms.
    """
    # Exploding a named column would make Spark add a filter that tokenizes every text again.
    words = posexplode(extract_terms(text_or_empty())).alias("position", "term")
    postings = select_with_document_key(docs, col("text")).select(*DOCUMENT_KEY, words)
    return (
        postings
        if vocabulary is None
        else skew_join(postings, vocabulary, "term", "left_semi")
    )


@dataclass(frozen=True)
class PhraseIndex:
    """A phrase search index over the materialized output of ``build_postings``."""

    postings: DataFrame

    def find(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find all occurrences of ``phrases``, which must have a unique ``phrase_id`` and ``words``.

        Returns the document key, ``phrase_id``, the sorted ``positions`` of the matched words and
        ``is_exact``. Each word may be up to ``slop`` positions from its expected position relative
        to the phrase's rarest term. Duplicate documents count once; empty phrases never match.
        """
        if slop < 0:
            raise ValueError("The slop cannot be negative.")
        shifts = explode(lit(list(range(-slop, slop + 1)))).alias("shift")
        seeds = materialize_for_join(self._rarest_pairs(phrases), "phrase-seeds")
        starts = materialize(self._possible_starts(seeds, shifts), "phrase-starts")
        candidate_postings = prefilter_by_keys(
            self.postings, starts.select(*DOCUMENT_KEY)
        )
        match_keys = [*DOCUMENT_KEY, "phrase_id", "start", "length"]
        expected_terms = (
            starts.withColumn("length", size("words"))
            .select(*match_keys, posexplode("words").alias("offset", "term"))
            .select("*", shifts)
            .withColumn("position", expr("start + offset + shift"))
        )
        matched_terms = _semi_join_in_document(
            expected_terms, candidate_postings, "position", "term"
        )
        exact_offset = when(col("shift") == 0, col("offset"))
        matches = matched_terms.groupBy(*match_keys).agg(
            sort_array(collect_set("position")).alias("positions"),
            size(collect_set("offset")).alias("n_found"),
            (size(collect_set(exact_offset)) == col("length")).alias("is_exact"),
        )
        full_matches = matches.filter("n_found = length AND size(positions) >= length")
        full_matches = materialize(
            full_matches.drop("start", "length", "n_found"), "phrase-matches"
        )
        release_scratch_tables(seeds, starts)
        return full_matches

    def _rarest_pairs(self, phrases: DataFrame) -> DataFrame:
        """Return each phrase with its two rarest terms, dropping phrases with an unindexed term."""
        counts = self.postings.groupBy("term").count()
        phrase_terms = phrases.select(
            "phrase_id", posexplode("words").alias("offset", "term")
        )
        counts = counts.join(
            phrase_terms.select("term").distinct(), "term", "left_semi"
        )
        counts = materialize_for_join(counts, "term-counts")
        sort_key = struct(coalesce("count", lit(0)).alias("count"), "term", "offset")
        ranked = skew_join(phrase_terms, counts, "term", "left").groupBy("phrase_id")
        ranked = ranked.agg(sort_array(collect_list(sort_key)).alias("ranked"))
        rarest = col("ranked")[0]
        second_rarest = coalesce(get("ranked", 1), rarest)
        gap = second_rarest["offset"] - rarest["offset"]
        return (
            ranked.filter(rarest["count"] > 0)
            .select(
                "phrase_id",
                rarest["offset"].alias("lead_offset"),
                rarest["term"].alias("lead"),
                second_rarest["term"].alias("second"),
                gap.alias("gap"),
                xxhash64(rarest["term"], second_rarest["term"], gap).alias("pair"),
            )
            .join(phrases.select("phrase_id", "words"), "phrase_id")
        )

    def _possible_starts(self, seeds: DataFrame, shifts: Column) -> DataFrame:
        """Find candidate start positions by intersecting the postings of the two rarest terms.

        Phrases that share the same term pair and gap reuse a single intersection.
        """
        lead_terms = seeds.selectExpr("lead AS term", "pair")
        second_terms = seeds.select("*", shifts).selectExpr(
            "second AS term", "pair", "gap + shift gap"
        )
        lead_postings, second_postings = (
            skew_join(
                self.postings,
                materialize_for_join(terms.distinct(), "rare-terms"),
                "term",
            )
            for terms in (lead_terms, second_terms)
        )
        aligned = second_postings.withColumn("position", col("position") - col("gap"))
        hits = _semi_join_in_document(
            lead_postings.drop("term"), aligned, "pair", "position"
        ).distinct()
        start = (col("position") - col("lead_offset")).alias("start")
        return skew_join(hits, seeds, "pair").select(
            *DOCUMENT_KEY, "phrase_id", "words", start
        )


def _semi_join_in_document(
    left: DataFrame, right: DataFrame, *columns: str
) -> DataFrame:
    """Left semi join on the document key and ``columns``, with a null-safe match on ``doc_id``."""
    join_keys = [*DOCUMENT_KEY, *columns]
    right = right.select(*(col(key).alias(f"other_{key}") for key in join_keys))
    conditions = [
        expr(f"{key} {'<=>' if key == 'doc_id' else '='} other_{key}")
        for key in join_keys
    ]
    return left.join(right, conditions, "left_semi")


def _extract_raw_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(_WORD), 0)
