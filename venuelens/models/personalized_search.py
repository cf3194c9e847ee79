"""Rank search results by the requesting user's predicted preferences."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, to_json

from venuelens.models.factors import FactorModel
from venuelens.operators.search import deduplicate_requests, build_search_index
from venuelens.operators.skew import skew_join
from venuelens.retrieval.best import top_targets_per_group
from venuelens.sources.scratch import materialize


def rank_personalized_matches(
    requests: DataFrame, businesses: DataFrame, model: FactorModel, k: int
) -> DataFrame:
    """Return the top ``k`` matches per request, skipping users and businesses not in the model.

    Each user is scored once per search, against that search's candidates only. Rows are produced
    only for the top-scoring pairs.
    """
    group = to_json("search").alias("group")
    queries = deduplicate_requests(requests, "user_id").select(
        "request_id", "user_id", group
    )
    queries = materialize(queries, "requests")
    users = skew_join(
        queries.select("group", "user_id").distinct(), model.vectors("user"), "user_id"
    )
    users = materialize(users.select("group", "user_id", "features"), "askers")

    known_businesses = businesses.join(model.vectors("business"), "business_id")
    candidate_cols = ("business_id", "features")
    index = build_search_index(known_businesses, *candidate_cols).select(
        group, *candidate_cols
    )
    candidates = skew_join(
        index, queries.select("group").distinct(), "group", "left_semi"
    )
    candidates = materialize(candidates, "candidates")

    top_k = top_targets_per_group(users, candidates, k)
    top_k = top_k.toDF("group", "user_id", "rank", "business_id", "score")
    candidate_counts = candidates.groupBy("group").agg(count("*").alias("n_candidates"))
    results = skew_join(
        skew_join(queries, candidate_counts, "group"), top_k, ["group", "user_id"]
    )
    return results.select(
        "request_id", "rank", "user_id", "n_candidates", "business_id", "score"
    )
