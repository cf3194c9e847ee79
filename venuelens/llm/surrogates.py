"""Pseudonymize personal data (PII) with surrogates of the same type, consistently across a corpus.

Mentions are deduplicated into entities before surrogates are generated, so an address that appears
on a third of all pages is processed once. Only built-in DataFrame functions are used.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_if,
    posexplode,
    regexp_extract_all,
    row_number,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from venuelens.llm.corpus import (
    DOCUMENT_KEY,
    join_document_results,
    select_with_document_key,
    text_or_empty,
    unique_column_name,
)
from venuelens.llm.personal_data import (
    build_mention_pattern,
    extract_names,
    parse_mention,
)
from venuelens.llm.surrogate_values import (
    normalize_identity,
    generate_surrogate,
    keyed_seed,
    format_surrogate,
    substitute_given_name,
)
from venuelens.operators.skew import skew_join
from venuelens.sources.scratch import (
    release_scratch_tables,
    materialize,
    materialize_for_join,
    materialize_measured,
)

_ENTITY_KEY = ["kind", "identity"]
_MAX_ATTEMPTS = 64


def replace_personal_data(
    docs: DataFrame, key: str, report: str | None = None, length: str | None = None
) -> DataFrame:
    """Replace names, email and IP addresses, phone, card and account numbers, and secrets.

    An entity gets the same surrogate everywhere, regardless of case or spacing, and no two entities
    share a surrogate. Surrogates preserve the original's format and script, and names preserve
    gender. If a document contains a full name, standalone parts of that name are also replaced.
    ``key`` determines the surrogates; it appears in the query plan, so restrict access to the logs.

    All rows are kept, including duplicates and regardless of id. Only ``text`` is modified, and
    null, empty or PII-free text is unchanged. ``report`` names a column to add or replace, which
    lists the ``kind`` and ``surrogate`` of each replacement in order. Original values are never
    returned. ``length`` names a text length column, which is recomputed where the text changes.
    """
    mentions = materialize(_extract_mentions(docs), "mentions")
    distinct_mentions = mentions.select("mention").distinct()
    distinct_mentions = distinct_mentions.withColumn(
        "parsed", parse_mention(col("mention"))
    )
    distinct_mentions = materialize(distinct_mentions, "spellings")
    kind = col("parsed.kind")
    parsed = col("parsed")
    normalized = distinct_mentions.withColumns(
        {"kind": kind, "identity": normalize_identity(kind, parsed["value"])}
    )
    assignments = assign_surrogates(normalized.select(_ENTITY_KEY).distinct(), key)
    formatted = format_surrogate(parsed, col("surrogate")).alias("surrogate")
    replacements = normalized.join(assignments, _ENTITY_KEY).select(
        "mention", "kind", formatted
    )
    replacements = materialize(replacements, "replacements")
    edits = (
        skew_join(mentions, replacements, "mention")
        .groupBy(*DOCUMENT_KEY)
        .agg(
            sort_array(collect_set(struct("place", "kind", "surrogate"))).alias(
                "changes"
            ),
            collect_set(when(col("kind") == "name", col("mention"))).alias("names"),
        )
    )
    edits = materialize_for_join(edits, "edits")
    # These tables contain raw PII, so release them as soon as they are no longer needed.
    release_scratch_tables(mentions, distinct_mentions, assignments, replacements)
    return _apply_edits(docs, edits, report, length)


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Assign a unique ``surrogate`` to each distinct ``kind`` and ``identity``.

    Known given names are permuted among themselves. All other surrogates are generated, and retried
    if they collide with a real value, an assigned surrogate or the candidate of an entity that
    sorts first.
    """
    kind, identity = col("kind"), col("identity")
    substituted_name = when(kind == "name", substitute_given_name(identity, key))
    current_round = entities.withColumn("surrogate", substituted_name)
    rounds = []
    n_unassigned = count_if(col("surrogate").isNull())
    for attempt in range(_MAX_ATTEMPTS):
        current_round, metrics = materialize_measured(
            current_round, "surrogates", n_open=n_unassigned
        )
        rounds.append(current_round)
        resolved = reduce(DataFrame.union, rounds).filter("surrogate IS NOT NULL")
        if not metrics["n_open"]:
            assignments = materialize(resolved, "surrogates")
            release_scratch_tables(*rounds)
            return assignments
        candidates = (
            current_round.filter("surrogate IS NULL")
            .withColumn("seed", keyed_seed(kind, identity, attempt, key))
            .select(
                *_ENTITY_KEY,
                generate_surrogate(kind, identity, col("seed"), attempt).alias(
                    "surrogate"
                )
            )
        )
        reserved = resolved.select("kind", "surrogate").union(
            rounds[0].select(_ENTITY_KEY)
        )
        # Reserved values have a null identity after the union, so they sort before all candidates.
        collision_window = Window.partitionBy("kind", "surrogate").orderBy(
            identity.asc_nulls_first()
        )
        accepted_surrogate = when(
            row_number().over(collision_window) == 1, col("surrogate")
        )
        current_round = candidates.unionByName(reserved, allowMissingColumns=True)
        current_round = current_round.withColumn(
            "surrogate", accepted_surrogate
        ).filter(identity.isNotNull())
    raise RuntimeError(
        "Nearly every possible value of some kind is in use; none is left to draw."
    )


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Return one row per mention with its document key, ordinal position (``place``) and text."""
    text = col("text")
    matches = regexp_extract_all(text, build_mention_pattern(extract_names(text)), 0)
    texts = select_with_document_key(docs, text_or_empty().alias("text"))
    return texts.select(*DOCUMENT_KEY, posexplode(matches).alias("place", "mention"))


def _apply_edits(
    docs: DataFrame, edits: DataFrame, report: str | None, length: str | None
) -> DataFrame:
    edit_col = unique_column_name(docs, "edit")
    changes = col(edit_col)["changes"]
    segments = split(text_or_empty(), build_mention_pattern(col(edit_col)["names"]))
    pieces = zip_with(
        segments,
        changes["surrogate"],
        lambda segment, surrogate: concat_ws("", segment, surrogate),
    )
    text = when(changes.isNull(), col("text")).otherwise(array_join(pieces, ""))
    edited = join_document_results(docs, edits, edit_col).withColumn("text", text)
    if length:
        text_length = F.length("text").cast(docs.schema[length].dataType)
        updated_length = when(changes.isNull(), col(length)).otherwise(text_length)
        edited = edited.withColumn(length, updated_length)
    if report:
        report_entries = transform(changes, lambda change: change.dropFields("place"))
        edited = edited.withColumn(report, coalesce(report_entries, array()))
    return edited.drop(edit_col)
