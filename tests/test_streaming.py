"""Test that streams match batch results despite late data, duplicates and mid-batch failures."""

import os
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import brute_force
from tests.odd_tables import EDGE_CASE_TABLES
from tests.support import (
    make_arrow_table,
    assert_close,
    make_feed,
    make_reviews,
    rows,
    fetch_sql_rows,
    table,
    write_tables,
)
from venuelens import cli
from venuelens.models.factors import FactorModel
from venuelens.plans.shared_sql import MATCHES_CTE
from venuelens.sources.stored import VersionedTable
from venuelens.sources.tables import table_path
from venuelens.streaming import serving
from venuelens.streaming.ingest import ReviewIngest
from venuelens.streaming.live_model import LiveRecommender
from venuelens.streaming.means import DailyRatings, LiveRatingMatrix
from venuelens.streaming.runner import read_stream


def version(
    review_id: str, user_id: str, business_id: str, stars: float, day: int | None
) -> dict:
    timestamp = day and f"2024-02-{day:02d} 12:00:00"
    return dict(
        review_id=review_id,
        user_id=user_id,
        business_id=business_id,
        stars=stars,
        date=timestamp,
    )


# Feed lines 1 to 11. The invalid lines are synthetic test cases.
FEED_LINES = make_feed(
    [
        version("a", "u1", "b1", 1.1, 1),
        version("a", "u1", "b1", 1.1, 1),
        version("a", "u1", "b2", 4, 1),
        version("b", "u2", "b1", 2, 1),
        version("b", "u2", "b1", 5, 2),
        version("c", "u2", "b1", 3.3, None),
        version("r0", "u3", "b2", 2, 30),
        version("r1", "u1", "b2", 1, None),
        version("d", "u1", "b1", 6, 1),
        '{"review_id":"cut',
        "",
    ]
)
# Versions arrive out of order, and line 3 moves an already aggregated review to another business.
BATCHES = [
    [FEED_LINES[n - 1] for n in batch]
    for batch in ([1, 5, 9], [3, 4, 7, 10], [2, 6, 8, 11])
]
DUMP_REVIEWS = make_reviews(
    [("u9", "b9", 5.0), (None, "b2", 5.0), ("u1", "b2", 2.0), ("u8", "b1", 4.0)]
)
CURRENT_RATINGS = [
    *[("u1", "b2", stars) for stars in (4, 1, 2)],
    *[("u2", "b1", stars) for stars in (5, 3.3)],
    ("u3", "b2", 2),
    ("u8", "b1", 4),
]


def write_batch_files(
    directory: Path, table_name: str, batches: Sequence[list[dict]]
) -> str:
    """Append one Parquet file per batch to a directory, with increasing modification times."""
    directory.mkdir(exist_ok=True)
    for index, records in enumerate(batches, start=len(list(directory.iterdir()))):
        pq.write_table(
            make_arrow_table(table_name, records), directory / f"{index}.parquet"
        )
        os.utime(directory / f"{index}.parquet", (1e9 + index,) * 2)
    return str(directory)


@pytest.fixture
def feed(spark, tmp_path):
    return read_stream(
        spark,
        write_batch_files(tmp_path / "in", "review_feed", BATCHES),
        "review_feed",
        1,
    )


@pytest.fixture
def run_with_a_stop(monkeypatch) -> Callable:
    """Run a stream, inject a failure after the first commit of its second batch, then restart it."""

    def run(start_query: Callable) -> None:
        original_commit = VersionedTable._commit

        def commit_and_fail(self, written, version_number, kind):
            original_commit(self, written, version_number, kind)
            if version_number == 2:
                raise InterruptedError

        with monkeypatch.context() as patch:
            patch.setattr(VersionedTable, "_commit", commit_and_fail)
            with pytest.raises(StreamingQueryException, match="InterruptedError"):
                start_query().awaitTermination()
        start_query().awaitTermination()

    return run


def test_ingest_keeps_latest_version_and_counts_lines(
    spark, tmp_path, feed, run_with_a_stop
):
    job = ReviewIngest(spark, f"{tmp_path}/out")
    run_with_a_stop(lambda: job.start(feed))
    assert rows(
        job.result().select("review_id", "business_id", "stars", "line_id", "n_lines")
    ) == [
        ("a", "b2", 4.0, 3, 3),
        ("b", "b1", 5.0, 5, 2),
        ("c", "b1", 3.3, 6, 1),
        ("r0", "b2", 2.0, 7, 1),
        ("r1", "b2", 1.0, 8, 1),
    ]
    reasons = rows(job.quarantine.read().drop("line"))
    assert reasons == [(9, "bad_stars"), (10, "malformed"), (11, "blank")]


def test_running_stream_processes_new_files(spark, tmp_path):
    input_dir = write_batch_files(tmp_path / "in", "review_feed", [])
    job = ReviewIngest(spark, f"{tmp_path}/out")
    query = job.start(
        read_stream(spark, input_dir, "review_feed"), interval="100 milliseconds"
    )
    try:
        write_batch_files(tmp_path / "staged", "review_feed", BATCHES[:1])
        (tmp_path / "staged/0.parquet").rename(tmp_path / "in/0.parquet")
        query.processAllAvailable()
        assert query.isActive
        assert rows(job.result().select("review_id")) == [("a",), ("b",)]
    finally:
        query.stop()


def test_rating_matrix_applies_review_updates(spark, tmp_path, feed, run_with_a_stop):
    job = LiveRatingMatrix(spark, f"{tmp_path}/out")
    run_with_a_stop(lambda: job.start(feed, table(spark, "reviews", DUMP_REVIEWS * 2)))
    assert_close(
        rows(job.result()),
        [
            ("u1", "b2", 7 / 3, 3),
            ("u2", "b1", 4.15, 2),
            ("u3", "b2", 2.0, 1),
            ("u8", "b1", 4.0, 1),
        ],
    )


def test_daily_ratings_count_each_dated_version_once(
    spark, tmp_path, feed, run_with_a_stop
):
    job = DailyRatings(spark, f"{tmp_path}/out")
    run_with_a_stop(lambda: job.start(feed))
    assert rows(job.result()) == [
        ("b1", date(2024, 2, 1), 1, 2.0),
        ("b1", date(2024, 2, 2), 1, 5.0),
        ("b2", date(2024, 2, 1), 1, 4.0),
    ]


def test_search_requests_are_processed_exactly_once(
    spark, odd_dir, tmp_path, run_with_a_stop
):
    requests = EDGE_CASE_TABLES["search_requests"]
    input_dir = write_batch_files(
        tmp_path / "in", "search_requests", [requests[:70] * 2, requests[50:100]]
    )
    job = serving.SearchService(spark, f"{tmp_path}/out")
    stream = read_stream(spark, input_dir, "search_requests", 1)
    run_with_a_stop(
        lambda: job.start(
            stream, table(spark, "businesses", EDGE_CASE_TABLES["businesses"])
        )
    )

    write_batch_files(tmp_path / "in", "search_requests", [requests[90:]])
    cli.main(
        [
            "stream",
            "search",
            input_dir,
            f"{tmp_path}/out",
            table_path(odd_dir, "businesses"),
        ]
    )
    matches = fetch_sql_rows(
        odd_dir, f"WITH {MATCHES_CTE} SELECT request_id, business_id FROM matches"
    )
    expected_ids = [
        [business for request, business in matches if request == n] for n in range(150)
    ]
    assert max(map(len, expected_ids)) > 20 and [] in expected_ids
    assert rows(job.result()) == [
        (n, len(ids), ids[:20]) for n, ids in enumerate(expected_ids)
    ]


def test_recommendations_reuse_saved_model_after_restart(
    spark, tmp_path, run_with_a_stop
):
    users = ["u1", "u2", " u1", None, "u1", "stranger", "u3"]
    requests = [{"request_id": n, "user_id": user} for n, user in enumerate(users)]
    table_name = "recommendation_requests"
    input_dir = write_batch_files(
        tmp_path / "in", table_name, [requests[:3], requests[1:5], requests]
    )
    job = serving.RecommendationService(spark, f"{tmp_path}/out")
    # The restarted job gets no reviews, so it can only succeed by loading the saved model.
    reviews = iter([table(spark, "reviews", make_reviews(CURRENT_RATINGS)), None])
    run_with_a_stop(
        lambda: job.start(read_stream(spark, input_dir, table_name, 1), next(reviews))
    )
    recommendations = rows(FactorModel.load(spark, job.model_path).recommend(7))
    assert len(recommendations) == 8
    assert rows(job.result()) == [
        (n, rank, user, business, score)
        for n, request_user in enumerate(users)
        for user, rank, business, score in recommendations
        if user == request_user
    ]


def test_live_model_updates_factors_from_new_ratings(
    spark, tmp_path, feed, run_with_a_stop
):
    job = LiveRecommender(spark, f"{tmp_path}/out")
    run_with_a_stop(lambda: job.start(feed, table(spark, "reviews", DUMP_REVIEWS)))
    users, businesses = (
        dict(rows(job.model().vectors(kind))) for kind in ("user", "business")
    )
    assert (set(users), set(businesses)) == ({"u1", "u2", "u3", "u8"}, {"b1", "b2"})
    assert users["u8"] == dict(rows(job.model(0).vectors("user")))["u8"]
    expected_vectors = brute_force.solve_als_vectors(CURRENT_RATINGS, businesses)
    last_batch_users = ("u1", "u2")
    assert all(
        np.allclose(users[user], expected_vectors[user]) for user in last_batch_users
    )

    assert_close(rows(job.result()), brute_force.best_targets(users, businesses, 10))


def test_new_review_refits_popular_business_and_refreshes_all_recommendations(
    spark, tmp_path
):
    base_ratings = [(f"u{n % 40}", "busy", 4.0) for n in range(3_000)]
    base_ratings += [(f"u{n}", f"b{n % 7}", 1.0 + n % 5) for n in range(40)]
    reviews_path = table_path(
        write_tables(tmp_path, reviews=make_reviews(base_ratings)), "reviews"
    )
    line = '{"review_id": "new", "user_id": "u1", "business_id": "busy", "stars": 5}'
    input_dir = write_batch_files(
        tmp_path / "in", "review_feed", [[{"line_id": 1, "line": line}]]
    )
    cli.main(["stream", "live-model", input_dir, f"{tmp_path}/out", reviews_path])

    job = LiveRecommender(spark, f"{tmp_path}/out")
    (old_users, old_businesses), (users, businesses) = (
        [dict(rows(job.model(version).vectors(kind))) for kind in ("user", "business")]
        for version in (0, 1)
    )
    business_ratings = [
        ("busy", user, stars) for user, _, stars in base_ratings[:3_000]
    ]
    refitted = brute_force.solve_als_vectors(
        [*business_ratings, ("busy", "u1", 5.0)], old_users
    )
    assert businesses["busy"] != old_businesses["busy"] and np.allclose(
        businesses["busy"], refitted["busy"]
    )
    assert rows(
        job.model().factors.filter("entity_id = 'busy'").select("n_ratings")
    ) == [(3_001,)]
    assert_close(rows(job.result()), brute_force.best_targets(users, businesses, 10))
