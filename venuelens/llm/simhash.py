"""Near-duplicate document detection with SimHash.

Document text is never shuffled. Fingerprints are deduplicated before they are compared, so the
cost of a group of exact duplicates is only linear in its row count.
"""

from itertools import islice, repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, struct, to_json
from xxhash import xxh64_digest

from venuelens.llm.batches import map_texts
from venuelens.llm.components import add_component_ids
from venuelens.llm.corpus import (
    DOCUMENT_KEY,
    select_with_document_key,
    semi_join_documents,
    text_hash,
    anti_join_documents,
)
from venuelens.llm.pigeonhole import find_hamming_links
from venuelens.operators.skew import skew_join
from venuelens.sources.scratch import (
    release_scratch_tables,
    materialize,
    materialize_for_join,
    materialize_measured,
)

_SEED = 42


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the bitwise majority of the shingles' XXH64 hashes as a signed 64-bit integer.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle is
    treated as one shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shifted_words = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    hashes = b"".join(
        map(xxh64_digest, map(b" ".join, zip(*shifted_words)), repeat(_SEED))
    )
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
    majority = bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2
    return int.from_bytes(np.packbits(majority).tobytes(), signed=True)


def cluster_by_simhash(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    n_partitions: int | None = None,
) -> DataFrame:
    """Cluster documents by transitively linking fingerprints at most ``max_distance`` bits apart.

    Returns one row per input row with the document key, ``fingerprint``, ``component_id`` (the
    smallest ``doc_id`` in the cluster) and ``is_first``, which marks the cluster's representative.

    Null texts and texts with no words have fingerprint 0 and are linked like any other. Rows with
    a null id are also linked, and a cluster of only such rows has a null ``component_id``.
    Duplicate rows get the same result, different texts that share an id are clustered
    independently, and other columns are ignored.
    """
    if shingle_words < 1:
        raise ValueError("A shingle must hold at least one word.")
    fingerprint_col = map_texts(
        lambda text: fingerprint(text, shingle_words), "long"
    ).alias("node")
    fingerprints = materialize(
        select_with_document_key(docs, fingerprint_col), "fingerprints"
    )
    sort_key = struct(col("doc_id").isNull(), *DOCUMENT_KEY)
    nodes = fingerprints.groupBy("node").agg(F.min(sort_key).alias("first"))
    nodes = nodes.selectExpr(
        "node", "first.doc_id first_id", "first.text_hash first_hash"
    )
    nodes, metrics = materialize_measured(nodes, "distinct-fingerprints")
    links = find_hamming_links(nodes, metrics["n_rows"], max_distance, n_partitions)
    clusters = materialize(add_component_ids(nodes, links), "fingerprint-groups")
    release_scratch_tables(nodes)
    return skew_join(fingerprints, clusters, "node").selectExpr(
        *DOCUMENT_KEY,
        "node AS fingerprint",
        "component_id",
        "node = first_node AND doc_id <=> first_id AND text_hash = first_hash AS is_first",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per cluster, the one with the smallest id, preserving all columns.

    Ties between rows with the same id and text go to the row whose JSON encoding sorts first.
    """
    clusters = cluster_by_simhash(docs, shingle_words, max_distance)
    duplicate_keys = (
        clusters.groupBy(*DOCUMENT_KEY, "is_first")
        .count()
        .filter("count > 1 OR NOT is_first")
    )
    duplicate_keys = materialize_for_join(duplicate_keys.drop("count"), "duplicates")
    row_struct = struct("*")
    representatives = (
        semi_join_documents(docs, duplicate_keys.filter("is_first"))
        .groupBy("doc_id", text_hash())
        .agg(min_by(row_struct, to_json(row_struct)).alias("row"))
        .select("row.*")
    )
    return anti_join_documents(docs, duplicate_keys).union(representatives)
