"""Tests for approximate aggregates, sampling, ID dictionaries and the text model."""

import json
import random

import numpy as np
import pytest
from pyspark.sql.functions import concat, lit

from tests import brute_force
from tests.support import (
    assert_matches_sql,
    get_physical_plan,
    rows,
    fetch_sql_rows,
    table,
)
from venuelens.models.text_stars import TextStarsModel
from venuelens.operators import terms
from venuelens.operators.dictionaries import dictionary_table, extend_dictionary
from venuelens.operators.sampling import (
    sample_by_key,
    random_sample,
    random_split,
    split_reviews,
)
from venuelens.plans import exchange, quality, ratings, text
from venuelens.plans.shared_sql import RATINGS_CTE
from venuelens.sources.tables import create_small_df


@pytest.fixture(params=["data_dir", "odd_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_entity_counts_are_within_tolerance(spark, folder):
    exact = fetch_sql_rows(
        folder,
        f"""WITH {RATINGS_CTE}
            SELECT period, count(*), count(DISTINCT user_id), count(DISTINCT business_id),
                   count(DISTINCT (user_id, business_id))
            FROM (SELECT *, unnest(['all', if(date[:4] ~ '[0-9]{{4}}', date[:4], 'unknown')]) period
                  FROM ratings) GROUP BY period""",
    )
    expected = [
        (*row[:2], *(pytest.approx(n, rel=0.03) for n in row[2:])) for row in exact
    ]
    assert rows(quality.approx_entity_counts(spark, folder)) == expected


def test_approx_quantiles_have_bounded_rank_error(spark, folder):
    metric_queries = {
        "user_reviews": "count(*) FROM ratings GROUP BY user_id",
        "business_reviews": "count(*) FROM ratings GROUP BY business_id",
        "fans": "max(fans) FROM user_profiles WHERE fans IS NOT NULL GROUP BY user_id",
    }
    values = {
        metric: [
            value
            for (value,) in fetch_sql_rows(folder, f"WITH {RATINGS_CTE} SELECT {sql}")
        ]
        for metric, sql in metric_queries.items()
    }
    actual = rows(quality.approx_activity_quantiles(spark, folder))
    assert len(actual) == 12
    for metric, permille, n, max_value, value in actual:
        assert (n, max_value) == (len(values[metric]), values[metric][-1])
        ranks = np.flatnonzero(np.array(values[metric]) == value) + 1
        assert np.abs(ranks - n * permille / 1000).min() <= 1 + 0.0005 * n


def test_each_distinct_profile_gets_a_unique_surrogate_id(spark, folder):
    actual = rows(ratings.profile_surrogate_ids(spark, folder))
    profiles = fetch_sql_rows(
        folder, "SELECT DISTINCT user_id, name, fans FROM user_profiles"
    )
    assert [row[:3] for row in actual] == profiles
    assert len({row[3] for row in actual}) == len(profiles)


def test_json_export_matches_saved_list_entries(spark, folder):
    entries = []
    for line_id, kind, subject, n, line in rows(
        exchange.saved_list_json_export(spark, folder)
    ):
        record = json.loads(line)
        assert record.keys() == {"subject", "recommendations"}
        assert (record["subject"], len(record["recommendations"])) == (subject, n)
        for rank, entry in enumerate(record["recommendations"], start=1):
            entries.append(
                (line_id, kind, subject, rank, entry["target"], entry["rating"])
            )
    assert entries == fetch_sql_rows(folder, exchange.SAVED_LIST_ENTRIES_SQL)


def test_rating_queries_push_down_filters_and_prune_text_column(spark, data_dir):
    plan = get_physical_plan(ratings.rating_matrix_stats(spark, data_dir))
    assert "PushedFilters: [IsNotNull(" in plan
    assert "text" not in plan


class TestSampling:
    @pytest.fixture
    def reviews(self, spark):
        return spark.range(20_000).select(concat(lit("r"), "id").alias("review_id"))

    def test_keyed_samples_are_nested_and_independent_of_partitioning(self, reviews):
        small_sample = rows(sample_by_key(reviews, "review_id", 0.05))
        assert len(small_sample) == pytest.approx(1_000, rel=0.15)
        assert (
            rows(sample_by_key(reviews.repartition(7), "review_id", 0.05))
            == small_sample
        )
        assert set(small_sample) < set(rows(sample_by_key(reviews, "review_id", 0.1)))

    def test_sampling_preserves_train_test_ratio(self, reviews):
        train_df, test_df = split_reviews(sample_by_key(reviews, "review_id", 0.1))
        assert train_df.count() / test_df.count() == pytest.approx(4, rel=0.2)

    def test_random_split_respects_weights_and_seed(self, reviews):
        weights = {"a": 1, "b": 2, "c": 7}
        sizes = dict(rows(random_split(reviews, weights).groupBy("subset").count()))
        assert sizes == pytest.approx({"a": 2_000, "b": 4_000, "c": 14_000}, rel=0.1)
        baseline, same_seed, other_seed = (
            rows(random_split(reviews, weights, seed)) for seed in (1, 1, 2)
        )
        assert baseline == same_seed != other_seed

    def test_review_random_split_contains_every_row_once(self, spark, folder):
        split_df = ratings.review_random_split(spark, folder).drop("subset")
        assert_matches_sql(
            split_df, folder, f"SELECT {', '.join(split_df.columns)} FROM reviews"
        )

    def test_review_random_split_holds_out_20_percent(self, spark, data_dir):
        sizes = dict(
            rows(ratings.review_random_split(spark, data_dir).groupBy("subset").count())
        )
        assert sizes["test"] / (sizes["train"] + sizes["test"]) == pytest.approx(
            0.2, abs=0.03
        )

    @pytest.mark.parametrize("fraction", [-0.1, 1.5])
    def test_rejects_out_of_range_fractions(self, reviews, fraction):
        with pytest.raises(ValueError):
            random_sample(reviews, fraction)


def test_extend_dictionary_is_incremental_and_idempotent(spark, tmp_path):
    dictionary = dictionary_table(spark, str(tmp_path))
    dictionary.replace(
        create_small_df(spark, [("user", "m", 0, False)], dictionary.schema)
    )
    new_reviews = [(1, "z", "b"), (2, "m", "b"), (3, "a", "m"), (4, "z", "a")]
    new_reviews = create_small_df(
        spark, new_reviews, "line_id long, user_id string, business_id string"
    )
    for batch_filter in ("line_id <= 2", "line_id > 2", "true"):
        extend_dictionary(dictionary, new_reviews.filter(batch_filter), "line_id")
    assert rows(dictionary.read()) == [
        ("business", "a", 2, True),
        ("business", "b", 0, True),
        ("business", "m", 1, True),
        ("user", "a", 2, True),
        ("user", "m", 0, False),
        ("user", "z", 1, True),
    ]


class TestStarsFromText:
    def test_beats_mean_baseline_on_held_out_reviews(self, spark, data_dir):
        subset_sql = f"FROM ({ratings.REVIEW_SPLIT_SQL}) WHERE stars BETWEEN 1 AND 5 AND subset ="
        ((mean,),) = fetch_sql_rows(data_dir, f"SELECT avg(stars) {subset_sql} 'train'")
        held_out = fetch_sql_rows(
            data_dir, f"SELECT DISTINCT review_id, stars {subset_sql} 'test'"
        )
        actual = rows(text.stars_from_text(spark, data_dir))
        assert [row[:2] for row in actual] == held_out
        assert all(1 <= prediction <= 5 for _, _, prediction in actual)
        baseline_rmse = brute_force.rmse((stars, mean) for _, stars in held_out)
        assert brute_force.rmse(row[1:] for row in actual) < 0.85 * baseline_rmse

    def test_prediction_depends_only_on_terms(self, spark):
        rng = random.Random(0)
        examples = [
            {"text": f"{sentiment} {rng.choice(['food', 'staff'])}", "stars": stars}
            for sentiment, stars in [("great", 5.0), ("awful", 1.0)] * 40
        ]
        model = TextStarsModel.fit(table(spark, "reviews", examples), {"the"})
        texts = ["great food", " The GREAT\tfood", "awful food", "", None, "unheard"]
        predictions_df = model.predict(
            create_small_df(spark, enumerate(texts), "n int, text string")
        )
        great, great_variant, awful, empty, null, unseen = [
            row[2] for row in rows(predictions_df)
        ]
        assert great == great_variant > 4.5 and awful < 1.5
        assert empty == null == unseen == pytest.approx(3, abs=0.3)

    def test_supports_large_stop_word_lists(self, spark):
        stop_words_df = spark.range(20_000).selectExpr("string(id) AS word")
        reviews_df = table(spark, "reviews", [{"text": "7 19999 20000", "stars": 4.0}])
        assert rows(terms.build_vocabulary(reviews_df, stop_words_df)) == [
            ("20000", 1, 1, 4.0)
        ]
        assert len(terms.collect_stop_words(stop_words_df)) == 20_000
