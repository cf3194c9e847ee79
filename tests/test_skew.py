"""Tests for joins, row numbering and ranking on skewed data."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, lit

from tests.support import LARGE_INPUT_CONF, get_physical_plan, rows
from venuelens.limits import JOIN_BROADCAST_BYTES, ROWS_PER_TASK
from venuelens.operators.dictionaries import build_frequency_dictionary
from venuelens.operators.numbering import number_rows, with_surrogate_ids
from venuelens.operators.ranking import join_top_n, top_k, top_k_per_group
from venuelens.operators.skew import Salting, skew_join, prefilter_by_keys
from venuelens.operators.versions import deduplicate_reviews
from venuelens.session import settings
from venuelens.sources.tables import create_small_df


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with settings(spark, LARGE_INPUT_CONF):
        yield


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 0 and a sixth have a null key."""
    return spark.range(0, 600, 1, 4).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 = 1 THEN NULL ELSE id % 97 END AS key",
        "id",
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, skewed, how):
    dimension_df = spark.range(50).selectExpr("int(id) AS key", "id * 2 AS value")
    salted_df = skew_join(skewed, dimension_df, "key", how)
    assert "_salt" in get_physical_plan(salted_df)
    assert rows(salted_df) == rows(skewed.join(dimension_df, "key", how))


def test_hot_keys_and_nulls_are_split_into_task_sized_buckets(spark, skewed):
    salting = Salting.measure(skewed, "key")
    bucket_sizes = rows(
        salting.spread(skewed).groupBy(*salting.keys).count().select("count")
    )
    assert max(bucket_sizes)[0] <= 2 * ROWS_PER_TASK.of(spark)


def test_salting_handles_many_hot_keys(spark):
    hot_keys_df = spark.range(12_000 * 40).selectExpr("id % 12000 AS key", "id")
    buckets_df = (
        Salting.measure(hot_keys_df, "key")
        .spread(hot_keys_df)
        .select("key", "_salt")
        .distinct()
    )
    assert buckets_df.count() == 12_000 * 2


def test_duplicate_rows_are_spread_across_salt_buckets(spark):
    duplicates_df = spark.range(0, 400, 1, 20).select(lit("same").alias("key"))
    assert (
        Salting.measure(duplicates_df, "key").spread(duplicates_df).distinct().count()
        >= 8
    )


def test_salting_is_skipped_for_unique_keys_and_broadcast_joins(spark, skewed):
    assert Salting.measure(skewed, "id").heavy_keys is None
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        assert "_salt" not in get_physical_plan(
            skew_join(skewed, spark.range(5).toDF("key"), "key")
        )


@pytest.mark.parametrize("user", ["id % 101", "key"])
def test_encode_wide_does_not_recount_ids(skewed, monkeypatch, user):
    original_measure = Salting.measure
    recounted_keys = []

    def measure_spy(table, *on, **kwargs):
        recounted_keys.extend(() if "sizes" in kwargs else on)
        return original_measure(table, *on, **kwargs)

    id_exprs = f"string(nullif({user}, 5)) AS user_id", "string(key) AS business_id"
    reviews_df = skewed.selectExpr(*id_exprs, "id")
    dictionary = build_frequency_dictionary(reviews_df)
    expected = dictionary.encode(reviews_df, "left")
    monkeypatch.setattr(Salting, "measure", measure_spy)
    assert rows(dictionary.encode_wide(reviews_df).select(expected.columns)) == rows(
        expected
    )
    assert recounted_keys == (["_pair"] if user == "key" else [])


def test_row_numbers_are_consecutive_across_range_partitions(spark):
    items_df = spark.range(500).selectExpr(
        "chr(97 + id % 3) AS part", "id % 7 AS weight", "id"
    )
    with settings(spark, {"spark.sql.shuffle.partitions": 11}):
        numbered_df, group_sizes = number_rows(
            items_df, [desc("weight"), "id"], within="part"
        )
    assert len(numbered_df.inputFiles()) == 11
    assert group_sizes == {"a": 167, "b": 167, "c": 166}
    actual = rows(numbered_df)
    for group in group_sizes:
        sorted_rows = sorted(
            (row for row in actual if row[0] == group), key=lambda r: (-r[1], r[2])
        )
        assert [row[3] for row in sorted_rows] == list(range(group_sizes[group]))


def test_surrogate_ids_are_unique_and_stable(skewed):
    numbered_df = with_surrogate_ids(skewed.repartition(5), "number")
    assert len(set(rows(numbered_df.select("number")))) == 600
    assert set(rows(numbered_df.filter("id > 300").coalesce(1))) < set(
        rows(numbered_df)
    )


def test_top_k_limit_is_applied_before_shuffle(skewed):
    pre_shuffle_plan = get_physical_plan(
        top_k_per_group(skewed, "key", ["id"], 3)
    ).split("Exchange")[-1]
    assert "WindowGroupLimit" in pre_shuffle_plan
    assert "TakeOrderedAndProject" in get_physical_plan(top_k(skewed, ["key", "id"], 3))


def test_join_top_n_returns_all_requested_rows_at_any_depth(spark):
    lists_df = spark.range(25_005).selectExpr(
        "if(id < 5, 'short', 'long') AS name", "id"
    )
    requests = [
        ("long", 21_000),
        ("long", 2),
        ("short", 9),
        ("short", 0),
        ("absent", 1),
    ]
    requests = create_small_df(spark, requests, "name string, depth long")
    top_n_df = join_top_n(requests, lists_df, "name", [desc("id")])
    summary_df = top_n_df.groupBy("name", "depth").agg(
        count("*"), F.min("id"), F.max("id")
    )
    assert rows(summary_df) == [
        ("long", 2, 2, 25_003, 25_004),
        ("long", 21_000, 21_000, 4_005, 25_004),
        ("short", 9, 5, 0, 4),
    ]


@pytest.mark.parametrize("limit", [0, 1_000])
def test_removes_duplicates_with_and_without_broadcast(spark, limit):
    records = [("a", "x"), ("a", "x"), ("a", "y"), ("b", "x"), (None, "x"), (None, "x")]
    reviews_df = create_small_df(spark, records, "review_id string, text string")
    with settings(spark, {JOIN_BROADCAST_BYTES.setting: limit}):
        deduplicated_df = deduplicate_reviews(reviews_df)
    assert rows(deduplicated_df) == rows(reviews_df.distinct())
    assert ("Broadcast" in get_physical_plan(deduplicated_df)) == bool(limit)


@pytest.mark.parametrize(
    "filter_bytes, most_passing", [(0, 20_000), (4_096, 600), (1 << 20, 205)]
)
def test_size_limited_prefilter_has_no_false_negatives(
    spark, filter_bytes, most_passing
):
    df = spark.range(20_000).selectExpr(
        "nullif(id, 0) AS key", "string(id % 7) AS tag", "id"
    )
    keys_df = df.filter("id % 100 = 0").select("key", "tag")
    with settings(spark, {JOIN_BROADCAST_BYTES.setting: filter_bytes}):
        filtered_df = prefilter_by_keys(df, keys_df)
        assert prefilter_by_keys(df, keys_df.limit(0)).isEmpty()
    ids = [row.id for row in filtered_df.collect()]
    assert (
        set(range(0, 20_000, 100)) <= set(ids)
        and len(set(ids)) == len(ids) <= most_passing
    )
    assert "BroadcastHashJoin" in get_physical_plan(filtered_df)
