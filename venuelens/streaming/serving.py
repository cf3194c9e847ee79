"""Serve streams of requests from precomputed tables.

Each micro-batch needs one lookup, and identical requests get identical responses across batches
and restarts. Spark's state store deduplicates redelivered requests, so each response is written once.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, lit
from pyspark.sql.streaming import StreamingQuery

from venuelens.models.als import fit_als
from venuelens.models.factors import USER_LISTS_SCHEMA, FactorModel, factor_table
from venuelens.operators.ranking import SHORT_LIST_SIZE, pack_lists, explode_lists
from venuelens.operators.ratings import select_valid_ratings
from venuelens.operators.search import build_first_pages, search_key
from venuelens.operators.skew import skew_join
from venuelens.sources.scratch import materialize
from venuelens.sources.stored import VersionedTable
from venuelens.streaming.runner import start_foreach_batch


class SearchService:
    """Responds to each search request with the match count and the first page of results."""

    def __init__(self, spark: SparkSession, output_path: str):
        self.output_path = output_path
        search_ddl = "search struct<category: string, city: string, state: string>"
        page_ddl = "n_matches bigint, first_page array<string>"
        self.pages = VersionedTable(
            spark, f"{output_path}/pages", f"{search_ddl}, {page_ddl}", ["search"]
        )
        self.answers = VersionedTable(
            spark, f"{output_path}/answers", f"request_id bigint, {page_ddl}"
        )

    def start(
        self,
        requests_df: DataFrame,
        businesses_df: DataFrame,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Build the search index if it does not exist, then start or resume serving requests."""
        self.pages.replace(build_first_pages(businesses_df), version=0)
        deduplicated_df = requests_df.select("request_id", search_key()).dropDuplicates(
            ["request_id"]
        )
        return start_foreach_batch(
            deduplicated_df, self.apply, self.output_path, interval
        )

    def result(self) -> DataFrame:
        """Return all responses written so far."""
        return self.answers.read()

    def apply(self, batch_df: DataFrame, version: int) -> None:
        """Process a micro-batch of new ``(request_id, search)`` requests."""
        requests_df = materialize(batch_df, "requests")
        responses_df = skew_join(
            requests_df, self.pages.rows_for(requests_df), "search", "left"
        ).select(
            "request_id",
            coalesce("n_matches", lit(0)).alias("n_matches"),
            coalesce("first_page", array()).alias("first_page"),
        )
        self.answers.append(responses_df, version)


class RecommendationService:
    """Responds to each request from a user in the model with their top seven businesses."""

    def __init__(self, spark: SparkSession, output_path: str):
        self.spark, self.output_path = spark, output_path
        self.model_path = f"{output_path}/model"
        response_ddl = "request_id bigint, rank int, user_id string, business_id string, score double"
        self.lists = VersionedTable(
            spark, f"{output_path}/lists", USER_LISTS_SCHEMA, ["user_id"]
        )
        self.answers = VersionedTable(spark, f"{output_path}/answers", response_ddl)

    def start(
        self, requests_df: DataFrame, reviews_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Train and save a model if none exists, then start or resume serving requests."""
        if not factor_table(self.spark, self.model_path).exists():
            fit_als(select_valid_ratings(reviews_df)).save(self.model_path)
        if not self.lists.exists():
            top_k_df = FactorModel.load(self.spark, self.model_path).recommend(
                SHORT_LIST_SIZE
            )
            self.lists.replace(pack_lists(top_k_df, "user_id", "business_id"))
        deduplicated_df = requests_df.select("request_id", "user_id").dropDuplicates(
            ["request_id"]
        )
        return start_foreach_batch(
            deduplicated_df, self.apply, self.output_path, interval
        )

    def result(self) -> DataFrame:
        """Return all responses written so far."""
        return self.answers.read()

    def apply(self, batch_df: DataFrame, version: int) -> None:
        """Process a micro-batch of new ``(request_id, user_id)`` requests."""
        requests_df = materialize(batch_df, "requests")
        responses_df = explode_lists(
            skew_join(requests_df, self.lists.rows_for(requests_df), "user_id")
        )
        self.answers.append(responses_df, version)
