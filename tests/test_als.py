"""Tests for ALS training, user fold-in and inference."""

import json
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests import brute_force
from tests.support import (
    LARGE_INPUT_CONF,
    assert_close,
    beats_popularity_baseline,
    get_physical_plan,
    collect_ranked_lists,
    make_reviews,
    rows,
    fetch_sql_rows,
    table,
    read_text_lines,
)
from venuelens.models.als import TrainingSet, fit_als, fold_in_users
from venuelens.models.evaluation import evaluate_ranking
from venuelens.models.factors import FactorModel
from venuelens.models.least_squares import AlsSettings
from venuelens.models.rating_blocks import RatingBlocks, UpdateStep
from venuelens.plans import als
from venuelens.plans.inputs import OUTPUT_DIR_SETTING
from venuelens.plans.shared_sql import (
    FEED_CTE,
    MATCHES_CTE,
    MERGED_REVIEWS_CTE,
    RATINGS_CTE,
)
from venuelens.session import settings

# Two clusters of 20 users. Each user gives five stars to eight of their cluster's ten businesses.
CLUSTERED_RATINGS = [
    (f"u{user}", f"b{user // 20 * 10 + (user + offset) % 10}", 5.0)
    for user in range(40)
    for offset in range(8)
]


def collect_vectors(model: FactorModel, kind: str) -> dict[str, np.ndarray]:
    return {key: np.array(vector) for key, vector in rows(model.vectors(kind))}


def assert_same_vectors(actual: dict, expected: dict, tolerance: float) -> None:
    assert actual.keys() == expected.keys()
    for key, vector in expected.items():
        assert (
            np.linalg.norm(actual[key] - vector)
            <= tolerance * np.linalg.norm(vector) + 1e-9
        )


def assert_same_scores(
    actual: list[tuple], expected: list[tuple], tolerance=1e-3
) -> None:
    """Assert that scores match at each rank, ignoring targets.

    Near-tied targets may swap ranks between separately trained models.
    """
    collect_ranked_lists(actual)
    scores = (
        [(subject, rank, score) for subject, rank, _, score in ranked]
        for ranked in (actual, expected)
    )
    assert_close(*scores, tolerance)


class TestSmallModels:
    def test_recovers_synthetic_clusters(self, spark, any_size):
        ratings = CLUSTERED_RATINGS + CLUSTERED_RATINGS[:1] * 10
        reviews_df = table(spark, "reviews", make_reviews(ratings))
        model = fit_als(reviews_df, AlsSettings(rank=2, iterations=4))
        users = collect_vectors(model, "user")
        businesses = collect_vectors(model, "business")
        assert_same_vectors(
            users, brute_force.solve_als_vectors(ratings, businesses), 1e-5
        )
        top_k = brute_force.best_targets(users, businesses, 7)
        assert all(
            int(user[1:]) // 20 == int(business[1:]) // 10
            for user, _, business, _ in top_k
        )

    @pytest.mark.parametrize("implicit", [True, False])
    def test_model_is_invariant_to_partitioning_and_hot_key_splitting(
        self, spark, implicit
    ):
        rng = np.random.default_rng(0)
        samples = zip(
            rng.zipf(1.3, 300) % 60, rng.zipf(1.4, 300) % 30, rng.integers(1, 6, 300)
        )
        ratings = [
            (f"u{user}", f"b{business}", float(stars))
            for user, business, stars in samples
        ]
        reviews_df = table(spark, "reviews", make_reviews(ratings))
        params = AlsSettings(implicit=implicit)
        baseline_model = fit_als(reviews_df, params)
        with settings(spark, LARGE_INPUT_CONF), TrainingSet.of(
            reviews_df.repartition(5)
        ) as training_set:
            assert all(
                s.n_heavy > 1 and s.n_blocks > 9
                for s in training_set.blocks.sides.values()
            )
            partitioned_model = training_set.fit(params)
        for kind in ("user", "business"):
            assert_same_vectors(
                collect_vectors(partitioned_model, kind),
                collect_vectors(baseline_model, kind),
                1e-8,
            )
        expected = brute_force.solve_als_vectors(
            ratings, collect_vectors(partitioned_model, "business"), implicit
        )
        assert_same_vectors(collect_vectors(partitioned_model, "user"), expected, 1e-8)

    def test_update_step_shuffles_only_messages(self, spark):
        reviews_df = table(spark, "reviews", make_reviews(CLUSTERED_RATINGS))
        params = AlsSettings()
        update = UpdateStep(params.terms, params.solve)
        with settings(spark, LARGE_INPUT_CONF), TrainingSet.of(
            reviews_df
        ) as training_set:
            initial_factors_df = spark.range(40).selectExpr("id", "array(1D)")
            messages_df = training_set.blocks.send("user", initial_factors_df, update)
            plan = get_physical_plan(
                training_set.blocks.relay("business", messages_df, update)
            )
        assert "InMemoryTableScan" in plan and "ENSURE_REQUIREMENTS" not in plan

    def test_update_step_sends_packed_vectors_and_solves_in_batches(self, spark):
        def check_batch_size(sums, _):
            assert len(sums) <= 5_000
            return sums

        ratings_df = spark.range(12_000).selectExpr(
            "string(id) user_id", "'b' business_id", "2D stars"
        )
        update = UpdateStep(lambda vectors, _, stars: stars * vectors, check_batch_size)
        with TrainingSet.of(ratings_df) as training_set:
            blocks = training_set.blocks
            messages_df = blocks.send(
                "business", spark.range(1).selectExpr("id", "array(1D, 3D)"), update
            )
            replies_df = blocks.relay("user", messages_df, update)
            assert rows(blocks.receive("business", replies_df, update)) == [
                (0, [48_000, 144_000])
            ]
            assert rows(replies_df.selectExpr("sum(length(vectors))")) == [
                (12_000 * 2 * 8,)
            ]

    def test_fit_stages_reuses_iterations_and_matches_separate_fits(
        self, spark, monkeypatch
    ):
        original_relay = RatingBlocks.relay
        relay_calls = []

        def spy_relay(blocks, kind, *args):
            relay_calls.append(kind)
            return original_relay(blocks, kind, *args)

        with TrainingSet.of(
            table(spark, "reviews", make_reviews(CLUSTERED_RATINGS))
        ) as training_set:
            separate_models = {
                n: training_set.fit(AlsSettings(rank=2, iterations=n)) for n in (2, 4)
            }
            monkeypatch.setattr(RatingBlocks, "relay", spy_relay)
            staged_models = training_set.fit_stages(AlsSettings(rank=2), (4, 2))
        assert relay_calls.count("user") <= 4
        assert all(
            rows(staged_models[n].factors) == rows(separate_models[n].factors)
            for n in (2, 4)
        )

    @pytest.fixture(scope="class")
    @staticmethod
    def model(spark) -> FactorModel:
        return fit_als(
            table(spark, "reviews", make_reviews(CLUSTERED_RATINGS)),
            AlsSettings(rank=3),
        )

    def test_reloaded_model_preserves_scores_and_drops_unknown_ids(
        self, spark, model, tmp_path
    ):
        with pytest.raises(FileNotFoundError):
            FactorModel.load(spark, str(tmp_path))
        model.save(str(tmp_path))
        reloaded = FactorModel.load(spark, str(tmp_path))
        assert rows(reloaded.factors) == rows(model.factors)
        pairs = [
            ("u1", "b1", 1.0),
            ("new", "b1", 1.0),
            ("u1", "new", 1.0),
            (None, None, 1.0),
        ]
        pairs = table(spark, "reviews", make_reviews(pairs)).select(
            "user_id", "business_id"
        )
        score = (
            collect_vectors(model, "user")["u1"]
            @ collect_vectors(model, "business")["b1"]
        )
        assert rows(reloaded.predict(pairs)) == [("u1", "b1", pytest.approx(score))]
        assert (
            reloaded.predict(pairs, unknown=0.0).filter("prediction = 0").count() == 3
        )

    @pytest.mark.parametrize("implicit", [True, False])
    def test_fold_in_solves_least_squares_for_new_users(self, spark, model, implicit):
        new_ratings = [("n1", "b1", 5.0)] * 50 + [
            ("n1", "b12", 1.5),
            ("n2", "b1", 2.0),
            ("n3", "?", 4.0),
        ]
        new_reviews_df = table(
            spark, "reviews", make_reviews([*new_ratings, ("u1", "b19", 5.0)])
        )
        with settings(spark, LARGE_INPUT_CONF):
            fold_in_model = fold_in_users(
                model, new_reviews_df, AlsSettings(rank=3, implicit=implicit)
            )
        expected = brute_force.solve_als_vectors(
            new_ratings, collect_vectors(model, "business"), implicit
        )
        assert_same_vectors(collect_vectors(fold_in_model, "user"), expected, 1e-8)


class TestNamedQueries:
    """Training is seeded, so queries that train on all ratings reproduce ``als_factors``."""

    @pytest.fixture(scope="class")
    @staticmethod
    def ratings(data_dir) -> dict[str, list[tuple]]:
        split_filters = {"all": "true", "train": "trains", "test": "NOT trains"}
        base_query = (
            f"WITH {RATINGS_CTE} SELECT user_id, business_id, stars FROM ratings WHERE"
        )
        return {
            name: fetch_sql_rows(data_dir, f"{base_query} {predicate}")
            for name, predicate in split_filters.items()
        }

    @pytest.fixture(scope="class")
    @staticmethod
    def factors(spark, data_dir) -> list[tuple]:
        return rows(als.als_factors(spark, data_dir))

    @pytest.fixture
    def users(self, factors) -> dict[str, np.ndarray]:
        return {
            key: np.array(vector) for kind, key, _, vector in factors if kind == "user"
        }

    @pytest.fixture
    def businesses(self, factors) -> dict[str, np.ndarray]:
        return {
            key: np.array(vector)
            for kind, key, _, vector in factors
            if kind == "business"
        }

    @pytest.fixture
    def output(self, spark, tmp_path):
        with settings(spark, {OUTPUT_DIR_SETTING: tmp_path}):
            yield tmp_path

    WARM = f"""
        WITH {RATINGS_CTE}, warm AS (
            FROM ratings WHERE user_id IN (SELECT user_id FROM ratings WHERE trains)
                AND business_id IN (SELECT business_id FROM ratings WHERE trains))"""

    def test_factors_satisfy_normal_equations(
        self, factors, users, businesses, ratings
    ):
        counts = Counter(
            key for row in ratings["all"] for key in zip(("user", "business"), row)
        )
        assert {(kind, key): n for kind, key, n, _ in factors} == counts
        assert_same_vectors(
            users, brute_force.solve_als_vectors(ratings["all"], businesses), 1e-4
        )

    def test_business_audiences_match_brute_force(
        self, spark, data_dir, ratings, users, businesses, output
    ):
        actual = rows(als.als_business_audiences(spark, data_dir))
        assert_same_scores(actual, brute_force.best_targets(businesses, users, 10))
        exported = {
            subject: [
                (field.split(":")[0], float(field.split(":")[1])) for field in fields
            ]
            for subject, *fields in (
                line.split("\t") for line in read_text_lines(output)
            )
        }
        assert exported == collect_ranked_lists(actual)
        assert beats_popularity_baseline(
            exported, [(business, user) for user, business, _ in ratings["all"]]
        )

    def test_spot_check_matches_brute_force(self, spark, data_dir, users, businesses):
        actual = rows(als.als_spot_check(spark, data_dir))
        for kind, subjects, targets in (
            ("user", users, businesses),
            ("business", businesses, users),
        ):
            first_subjects = {key: subjects[key] for key in sorted(subjects)[:3]}
            ranked_rows = [row[1:] for row in actual if row[0] == kind]
            assert_same_scores(
                ranked_rows, brute_force.best_targets(first_subjects, targets, 7)
            )

    def test_similar_businesses_are_ranked_by_cosine_similarity(
        self, spark, data_dir, ratings, businesses
    ):
        unit_vectors = {
            key: v / (np.linalg.norm(v) or 1) for key, v in businesses.items()
        }
        expected = brute_force.best_targets(
            unit_vectors, unit_vectors, 10, {(key, key) for key in unit_vectors}
        )
        actual = rows(als.als_similar_businesses(spark, data_dir))
        assert_same_scores(actual, expected)
        assert all(
            business != neighbor and -1 <= score <= 1
            for business, _, neighbor, score in actual
        )
        raters = brute_force.build_adjacency_sets(
            (business, user) for user, business, _ in ratings["all"]
        )
        co_rated_fraction = np.mean(
            [bool(raters[a] & raters[b]) for a, _, b, _ in actual]
        )
        assert co_rated_fraction >= np.mean(
            [bool(a & b) for a, b in combinations(raters.values(), 2)]
        )

    def test_fold_in_recommendations_match_brute_force(
        self, spark, data_dir, users, businesses
    ):
        new_ratings = fetch_sql_rows(
            data_dir,
            f"""WITH {FEED_CTE} SELECT user_id, business_id, stars FROM valid_lines QUALIFY 1 =
                row_number() OVER (PARTITION BY review_id ORDER BY date DESC, line_id DESC)""",
        )
        new_ratings = [
            row for row in new_ratings if row[0] not in users and row[1] in businesses
        ]
        new_user_vectors = brute_force.solve_als_vectors(new_ratings, businesses)
        actual = rows(als.als_fold_in_users(spark, data_dir))
        assert {row[0]: row[2] for row in actual} == Counter(
            row[0] for row in new_ratings
        )
        ranked_rows = [
            (user, rank, business, score) for user, rank, _, business, score in actual
        ]
        assert_same_scores(
            ranked_rows, brute_force.best_targets(new_user_vectors, businesses, 7)
        )
        assert beats_popularity_baseline(
            collect_ranked_lists(ranked_rows), [row[:2] for row in new_ratings]
        )

    def test_personalized_search_matches_brute_force(
        self, spark, data_dir, users, businesses
    ):
        matches = fetch_sql_rows(
            data_dir,
            f"""WITH {MATCHES_CTE} SELECT request_id, user_id, list(DISTINCT business_id)
                FROM matches JOIN search_requests USING (request_id) GROUP BY ALL""",
        )
        expected = []
        for request, user, matched_ids in matches:
            candidates = {
                key: businesses[key] for key in matched_ids if key in businesses
            }
            if user in users and candidates:
                query_vectors = {(request, user, len(candidates)): users[user]}
                expected += brute_force.best_targets(query_vectors, candidates, 7)
        actual = rows(als.search_personalized(spark, data_dir))
        ranked_rows = [
            ((request, user, n), rank, business, score)
            for request, rank, user, n, business, score in actual
        ]
        assert_same_scores(ranked_rows, expected)

    def test_implicit_predictions_cover_warm_start_test_reviews(self, spark, data_dir):
        actual = rows(als.als_test_predictions(spark, data_dir))
        warm_query = "SELECT DISTINCT review_id, user_id, business_id, stars FROM warm WHERE NOT trains"
        assert [row[:4] for row in actual] == fetch_sql_rows(
            data_dir, f"{self.WARM} {warm_query}"
        )
        zero_baseline_rmse = brute_force.rmse((row[3], 0) for row in actual)
        assert brute_force.rmse(row[3:] for row in actual) < zero_baseline_rmse

    def test_explicit_predictions_fit_training_ratings(self, spark, data_dir):
        actual = rows(als.als_explicit_predictions(spark, data_dir))
        select_clause = "SELECT DISTINCT review_id, if(trains, 'train', 'test'), user_id, business_id, stars"
        assert [row[:5] for row in actual] == fetch_sql_rows(
            data_dir, f"{self.WARM} {select_clause} FROM warm"
        )
        train_predictions = [row[4:] for row in actual if row[1] == "train"]
        assert brute_force.rmse(train_predictions) < 0.8 * np.std(
            [stars for stars, _ in train_predictions]
        )

    def test_unseen_recommendations_and_ranking_metrics(
        self, spark, data_dir, ratings, output
    ):
        seen = {row[:2] for row in ratings["train"]}
        n_seen = Counter(user for user, _ in seen)
        popularity = Counter(business for _, business, _ in ratings["train"])
        ranked_lists = collect_ranked_lists(
            rows(als.als_unseen_recommendations(spark, data_dir))
        )
        recommended = {
            (user, business)
            for user in ranked_lists
            for business, _ in ranked_lists[user]
        }
        assert not recommended & seen
        assert {user: len(entries) for user, entries in ranked_lists.items()} == {
            user: min(10, len(popularity) - n) for user, n in n_seen.items()
        }
        assert {
            record["user_id"]: [
                tuple(entry.values()) for entry in record["recommendations"]
            ]
            for record in map(json.loads, read_text_lines(output))
        } == ranked_lists

        relevant = {
            (u, b) for u, b, _ in ratings["test"] if u in n_seen and b in popularity
        } - seen
        eval_users = {user: [1] for user, _ in relevant}
        popular = brute_force.best_targets(
            eval_users, {b: [n] for b, n in popularity.items()}, 10, seen
        )
        hits = {
            "als": len(recommended & relevant),
            "popular": len(
                {(user, business) for user, _, business, _ in popular} & relevant
            ),
        }
        expected = [
            (
                name,
                len(eval_users),
                len(relevant),
                n,
                n / (10 * len(eval_users)),
                n / len(relevant),
            )
            for name, n in hits.items()
        ]
        assert_close(rows(als.als_ranking_quality(spark, data_dir)), expected)
        random_baseline_hits = sum(
            10 / (len(popularity) - n_seen[user]) for user, _ in relevant
        )
        assert hits["als"] > 3 * random_baseline_hits

    def test_tuning_selects_lowest_mean_rmse(self, spark, data_dir):
        folds = fetch_sql_rows(
            data_dir,
            f"""WITH {RATINGS_CTE}, folded AS (
                    SELECT *, ('0x' || md5('split:' || review_id)[:8])::BIGINT % 3 AS fold
                    FROM ratings WHERE trains)
                SELECT fold, count(*), sqrt(avg(stars * stars)) FROM folded a
                WHERE EXISTS (FROM folded WHERE fold != a.fold AND user_id = a.user_id)
                  AND EXISTS (FROM folded WHERE fold != a.fold AND business_id = a.business_id)
                GROUP BY fold""",
        )
        trials = als.als_tuning(spark, data_dir).collect()
        assert sorted(trial[:3] for trial in trials) == [
            (iterations, fold, n) for iterations in (10, 20) for fold, n, _ in folds
        ]
        assert all(trial.rmse < folds[trial.fold][2] for trial in trials)
        best_max_iter = min(
            (10, 20), key=lambda n: sum(t.rmse for t in trials if t.max_iter == n)
        )
        assert all(
            t.chosen == (t.max_iter == best_max_iter) == (t.test_rmse is not None)
            for t in trials
        )

    def test_refresh_beats_popularity_baseline_on_merged_ratings(self, spark, data_dir):
        merged = fetch_sql_rows(
            data_dir,
            f"""WITH {FEED_CTE}, {MERGED_REVIEWS_CTE} SELECT user_id, business_id FROM merged
                WHERE user_id || business_id IS NOT NULL AND stars BETWEEN 1 AND 5""",
        )
        actual = rows(als.als_refresh(spark, data_dir))
        assert {row[0]: row[2] for row in actual} == Counter(user for user, _ in merged)
        assert beats_popularity_baseline(
            collect_ranked_lists((*row[:2], *row[3:]) for row in actual), merged
        )


def test_evaluate_ranking_prefilters_candidates_before_shuffle(spark):
    train_df = table(
        spark, "reviews", make_reviews([("u1", "b1", 5.0)] * 2 + [("u2", "b2", 5.0)])
    )
    test_df = table(
        spark, "reviews", make_reviews([("u1", "b1", 4.0), ("u1", "b2", 4.0)])
    )
    metrics_df = evaluate_ranking(
        fit_als(train_df, AlsSettings(rank=1, iterations=1)), train_df, test_df, 1
    )
    assert "bit_or" in get_physical_plan(metrics_df)
    assert rows(metrics_df) == [
        (name, 1, 1, 1, 1.0, 1.0) for name in ("als", "popular")
    ]
