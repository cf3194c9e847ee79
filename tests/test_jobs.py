"""End-to-end job tests, from input to output files. All records and malformed lines are synthetic."""

import csv
import json

import pyarrow.parquet as pq
import pytest

from tests.odd_tables import EDGE_CASE_TABLES
from tests.support import (
    assert_close,
    assert_matches_sql,
    make_feed,
    get_physical_plan,
    collect_ranked_lists,
    make_reviews,
    rows,
    fetch_sql_rows,
    table,
    read_text_lines,
    write_json_lines,
    write_tables,
)
from venuelens import cli
from venuelens.jobs import refresh
from venuelens.jobs.dump import (
    describe_dump,
    load_dump,
    get_loaded_table,
    get_malformed_table,
)
from venuelens.jobs.feed import merge_feed, get_review_table, validate_feed
from venuelens.jobs.sample import export_sample
from venuelens.jobs.search import search_catalog
from venuelens.plans.feed import REVIEW_UPSERT_SQL
from venuelens.session import settings
from venuelens.sources.files import SharedPath
from venuelens.sources.json_lines import read_entity
from venuelens.sources.schemas import DUMP_ENTITIES, REVIEW_COLUMNS
from venuelens.sources.tables import table_path

RECORD = '{"review_id": "g", "user_id": "g", "business_id": "g"}'
MALFORMED_LINES = ["", '{"cut off', "upstream timed out"]
TRAILING_CONTENT_LINES = [
    RECORD + suffix for suffix in (RECORD, f",{RECORD}", " junk", "]")
]
TRAILING_CONTENT_LINES += [f"[{RECORD}]", "null"]
RATING_GRID = [
    (f"u{u}", f"b{b}", 1.0 + (u + b) % 5)
    for u in range(14)
    for b in range(13)
    if u * b % 3
]


def run(*args: object) -> None:
    cli.main([str(arg) for arg in args])


def stop(*_):
    raise InterruptedError


class TestSearch:
    CATALOG = [
        {
            "business_id": business_id,
            "categories": categories,
            "city": city,
            "state": state,
        }
        for business_id, categories, city, state in [
            ("b1", "Pizza, Bars, Bars", "Elm", "AA"),
            ("b2", "Bars", "Elm", "BB"),
            ("b3", "Wine Bars", "Elm", "AA"),
            ("b4", "Pizza,Bars", "Elm", "AA"),
            ("b5", None, "Elm", "AA"),
            ("b6", "Bars", "elm", "AA"),
            ("b7", "Bars, ", "Elm", None),
        ]
    ]

    def test_matches_exactly_with_optional_state_filter(self, spark, tmp_path):
        path = write_json_lines(
            tmp_path / "businesses.json", MALFORMED_LINES + self.CATALOG
        )
        in_state_df = search_catalog(spark, path, "Bars", "Elm", "AA")
        matches = rows(in_state_df.select("business_id", "categories"))
        assert matches == [("b1", ["Pizza", "Bars", "Bars"])]
        any_state_df = search_catalog(spark, path, "Bars", "Elm")
        assert rows(any_state_df.select("business_id")) == [("b1",), ("b2",), ("b7",)]

    def test_all_fields_keeps_undeclared_fields(self, spark, tmp_path):
        with_hours = [
            business | {"hours": {"monday": "9-17"}} for business in self.CATALOG
        ]
        path = write_json_lines(
            tmp_path / "businesses.json", MALFORMED_LINES + with_hours
        )
        matches_df = search_catalog(spark, path, "Bars", "Elm", "AA", all_fields=True)
        assert rows(matches_df.select("business_id", "hours.monday")) == [
            ("b1", "9-17")
        ]

    def test_city_filter_is_pushed_down(self, spark, odd_dir):
        matches_df = search_catalog(
            spark, table_path(odd_dir, "businesses"), "Bars", "Elm"
        )
        assert "EqualTo(city,Elm)" in get_physical_plan(matches_df)


def test_recommendation_job(spark, tmp_path):
    reviews_path = write_json_lines(
        tmp_path / "reviews.json", make_reviews(RATING_GRID) + MALFORMED_LINES
    )
    run(
        "recommend",
        reviews_path,
        tmp_path / "out",
        "--fraction",
        1,
        "--",
        "u1",
        "u1",
        "u2",
        "-unknown",
    )
    results = rows(spark.read.parquet(f"{tmp_path}/out/results"))
    all_users, requested, audience, rmse = (
        collect_ranked_lists(row[1:] for row in results if row[0] == section)
        for section in ("all_users", "requested", "audience", "rmse")
    )
    assert all_users.keys() == {user for user, _, _ in RATING_GRID}
    assert {len(recs) for recs in all_users.values()} == {8}
    assert requested == {user: all_users[user][:7] for user in ("u1", "u2")}
    assert audience.keys() == {business for _, business, _ in RATING_GRID}
    for business, recs in audience.items():
        scores = sorted(
            (dict(all_users[user])[business] for user in all_users), reverse=True
        )
        assert [score for _, score in recs] == pytest.approx(scores[:7])
    assert rmse == {"test": [(None, pytest.approx(2.5, abs=1.5))]}
    for name, ranked_lists in (("requested", requested), ("audience", audience)):
        subjects = [
            line.split("\t")[0] for line in read_text_lines(tmp_path / "out" / name)
        ]
        assert sorted(subjects) == sorted(ranked_lists)


def test_influence_report(spark, tmp_path):
    profiles = [
        {"user_id": "a", "name": "Ann", "fans": 2, "friends": "b, c"},
        {"user_id": "b", "name": "Bo\nB", "fans": 12_000_000, "friends": "c"},
        {"user_id": "c", "friends": "None"},
    ]
    run(
        "influence",
        write_json_lines(tmp_path / "users.json", profiles + MALFORMED_LINES),
        tmp_path / "out",
    )
    lines = read_text_lines(tmp_path / "out")
    assert lines[:10] == [
        "",
        "Top 10 users with most fans",
        "\tUser Bo B has 12000000 fans.",
        "\tUser Ann has 2 fans.",
        "",
        "Top 10 users with most friends",
        "\tUser Ann has 2 friends.",
        "\tUser Bo B has 1 friends.",
        "",
        "Top 10 users that can gain the most fans from their friends (PageRank)",
    ]
    ranks = [line.removesuffix(";").split(" has rank ") for line in lines[10:13]]
    assert [(user_label, float(rank)) for user_label, rank in ranks] == [
        (f"\tUser {name}", pytest.approx(value / 0.235))
        for name, value in (("null", 0.34125), ("Bo B", 0.21375), ("Ann", 0.15))
    ]
    assert lines[13:] == [
        "",
        "Top 10 users with the largest triangle count",
        *[f"\tUser {name} has triangle count 1;" for name in ("Ann", "Bo B", "null")],
    ]


def test_factorization_report(spark, tmp_path):
    reviews_path = write_json_lines(
        tmp_path / "reviews.json", MALFORMED_LINES + make_reviews(RATING_GRID)
    )
    run("factorize", reviews_path, tmp_path / "out")
    *labels, rmse = read_text_lines(tmp_path / "out")
    assert labels == ["Number of users: 9", "Number of businesses: 8", "RMSE result: "]
    assert float(rmse) == pytest.approx(0, abs=1e-9)


def test_sample_export(spark, tmp_path):
    reviews = [{"review_id": f"r{i}", "text": f' "{i}",\r\nend '} for i in range(2_000)]
    path = write_json_lines(tmp_path / "reviews.json", MALFORMED_LINES * 50 + reviews)
    sample = rows(
        export_sample(spark, path, f"{tmp_path}/out", 0.1).select("review_id", "text")
    )
    assert len(set(sample)) == len(sample) == pytest.approx(200, abs=60)
    assert set(sample) <= {tuple(review.values()) for review in reviews}
    (part_file,) = tmp_path.glob("out/part-*")
    with part_file.open(newline="", encoding="utf-8") as file:
        assert (
            sorted((row["review_id"], row["text"]) for row in csv.DictReader(file))
            == sample
        )
    with pytest.raises(FileExistsError):
        run("sample", path, tmp_path / "out", "--fraction", 0.5, "--seed", 1)
    run("sample", path, tmp_path / "none", "--fraction", 0)
    assert read_text_lines(tmp_path / "none") == [",".join(REVIEW_COLUMNS)]


class TestDump:
    @pytest.fixture
    def dump(self, tmp_path) -> str:
        for entity in DUMP_ENTITIES:
            name = {"tips": "tip", "user_profiles": "user"}.get(entity, entity)
            write_json_lines(
                tmp_path / f"{name}.json", MALFORMED_LINES + EDGE_CASE_TABLES[entity]
            )
        return str(tmp_path)

    def test_load_is_lossless_and_idempotent(self, spark, dump):
        run("load-dump", dump, f"{dump}/out")
        report = {
            row[:2]: row[2:] for row in rows(load_dump(spark, dump, f"{dump}/out"))
        }
        for entity in DUMP_ENTITIES:
            loaded_df = get_loaded_table(spark, f"{dump}/out", entity).read()
            assert_close(
                rows(loaded_df), rows(table(spark, entity, EDGE_CASE_TABLES[entity]))
            )
        malformed_rows = rows(get_malformed_table(spark, f"{dump}/out", "tips").read())
        assert malformed_rows == sorted(zip(MALFORMED_LINES[1:]))
        assert report["tips", "text"] == (4, 1, 0)
        assert report["tips", "compliment_count"] == (4, 0, None)
        assert report["businesses", "attributes"] == (
            len(EDGE_CASE_TABLES["businesses"]),
            8,
            None,
        )

    def test_quarantines_lines_that_are_not_a_single_json_object(
        self, spark, dump, tmp_path
    ):
        valid_line = '{"business_id": 1.50, "rank": 7, "attributes": {"wifi": "no", "dogs": "yes"}}'
        path = write_json_lines(
            tmp_path / "business.json", [*TRAILING_CONTENT_LINES, valid_line]
        )
        run("load-dump", dump, f"{dump}/out", "--all-fields")
        malformed_table = get_malformed_table(spark, f"{dump}/out", "businesses")
        assert rows(malformed_table.read()) == sorted(zip(TRAILING_CONTENT_LINES))
        extended_schema = (
            "business_id string, rank bigint, attributes struct<dogs: string>"
        )
        loaded_df = get_loaded_table(
            spark, f"{dump}/out", "businesses", extended_schema
        ).read()
        assert rows(loaded_df.select("business_id", "rank", "attributes.dogs")) == [
            ("1.50", 7, "yes")
        ]
        assert read_entity(spark, path, "businesses").count() == 1

    def test_describe_omits_all_null_fields(self, spark, dump):
        schema_rows = rows(describe_dump(spark, dump))
        assert [row[1:] for row in schema_rows if row[0] == "businesses"][:3] == [
            ("attributes.parking", 1, "string", True),
            ("attributes.wifi", 2, "string", True),
            ("business_id", 3, "string", True),
        ]
        types = {row[1]: row[3] for row in schema_rows if row[0] == "reviews"}
        assert (types["stars"], types["funny"], types["date"]) == (
            "double",
            "bigint",
            "string",
        )
        assert "cool" not in types


class TestFeed:
    def test_each_line_is_accepted_or_quarantined(self, spark, odd_dir, tmp_path):
        quarantine_df = validate_feed(
            spark, table_path(odd_dir, "review_feed"), f"{tmp_path}/out"
        )
        accepted_df = spark.read.parquet(f"{tmp_path}/out/accepted")
        line_ids = rows(
            accepted_df.select("line_id").union(quarantine_df.select("line_id"))
        )
        assert line_ids == [
            (line["line_id"],) for line in EDGE_CASE_TABLES["review_feed"]
        ]

    def test_merge_is_atomic_idempotent_and_independent_of_batching(
        self, spark, odd_dir, tmp_path, monkeypatch
    ):
        reviews_path = table_path(odd_dir, "reviews")
        output_path = f"{tmp_path}/stored"
        lines = EDGE_CASE_TABLES["review_feed"]
        batch_paths = [
            write_json_lines(tmp_path / f"feed{i}.json", lines[i::2]) for i in (0, 1)
        ]
        after_first_merge = rows(
            merge_feed(spark, reviews_path, batch_paths[1], output_path)
        )
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(SharedPath, "create_empty", stop)
            merge_feed(spark, reviews_path, batch_paths[0], output_path)
        assert_close(
            rows(get_review_table(spark, output_path).read()), after_first_merge
        )
        for batch_path in batch_paths:
            assert_matches_sql(
                merge_feed(spark, reviews_path, batch_path, output_path),
                odd_dir,
                REVIEW_UPSERT_SQL,
            )


def test_interrupted_refresh_keeps_published_recommendations_and_resumes(
    spark, tmp_path, monkeypatch
):
    write_tables(tmp_path, reviews=make_reviews(RATING_GRID))
    reviews_path = table_path(tmp_path, "reviews")
    output_path = f"{tmp_path}/out"
    empty_feed_path = table_path(tmp_path, "review_feed")
    old_recs = rows(
        refresh.refresh_recommendations(
            spark, reviews_path, empty_feed_path, output_path
        )
    )

    new_review = {"review_id": "x", "user_id": "new", "business_id": "b1", "stars": 5}
    feed_path = write_json_lines(tmp_path / "feed.json", make_feed([new_review]))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(refresh.FactorModel, "recommend", stop)
        refresh.refresh_recommendations(spark, reviews_path, feed_path, output_path)
    assert rows(refresh.get_published_table(spark, output_path).read()) == old_recs

    monkeypatch.setattr(refresh, "current_ratings", stop)
    monkeypatch.setattr(refresh, "fit_als", stop)
    new_recs = rows(
        refresh.refresh_recommendations(spark, reviews_path, feed_path, output_path)
    )
    assert {row[0] for row in new_recs} == {row[0] for row in old_recs} | {"new"}
    assert rows(refresh.get_published_table(spark, output_path).read()) == new_recs


def test_converts_saved_lists_from_text_directory(spark, tmp_path):
    (tmp_path / "in/users").mkdir(parents=True)
    (tmp_path / "in/users/part-00000").write_text(
        "[12,WrappedArray([3,5.0E-4])]\n\n[4,Wrap\n"
    )
    run("convert-lists", tmp_path / "in", tmp_path / "out")
    cleaned_df = spark.read.parquet(f"{tmp_path}/out/cleaned").select("cleaned")
    assert rows(cleaned_df) == [("",), ("12,(3,5.0E-4)",), ("4,Wrap",)]
    entries_df = spark.read.parquet(f"{tmp_path}/out/entries").drop("line_id")
    assert rows(entries_df) == [("users", 12, 1, 3, 0.0005)]
    (line,) = read_text_lines(tmp_path / "out/json/folder=users")
    assert json.loads(line) == {
        "subject": 12,
        "recommendations": [{"target": 3, "rating": 0.0005}],
    }


def test_cli_shows_and_saves_named_query(spark, odd_dir, tmp_path, capsys):
    run("--save", tmp_path / "out", "--show", 2, "query", "business_preview", odd_dir)
    assert "business_id" in capsys.readouterr().out
    assert spark.read.parquet(f"{tmp_path}/out").count() == 20


def test_sample_with_all_fields_keeps_undeclared_fields(spark, tmp_path):
    path = write_json_lines(
        tmp_path / "in.json", ['{"review_id": "r", "client": {"os": "x"}}']
    )
    sample_df = export_sample(
        spark, path, f"{tmp_path}/out", fraction=1.0, all_fields=True
    )
    assert rows(sample_df.select("review_id", "stars", "client")) == [
        ("r", None, '{"os":"x"}')
    ]


class TestStoredOutputs:
    def test_matrix_is_sorted_within_and_across_part_files(
        self, spark, data_dir, tmp_path
    ):
        with settings(
            spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
        ):
            run("query", "rating_matrix", data_dir, "--output", tmp_path)
        partitions = [
            pq.read_table(path).to_pylist()
            for path in sorted(tmp_path.glob("matrix/part-*"))
        ]
        coordinates = [
            (cell["row_idx"], cell["col_idx"]) for cells in partitions for cell in cells
        ]
        assert len(partitions) > 1 and coordinates == sorted(set(coordinates))

    def test_graph_has_one_vertex_per_user(self, spark, odd_dir, tmp_path):
        run("query", "friend_edges", odd_dir, "--output", tmp_path)
        deduplicated_profiles_sql = """
            SELECT user_id, name, fans FROM user_profiles QUALIFY row_number() OVER (
                PARTITION BY user_id ORDER BY fans DESC NULLS LAST, name NULLS LAST) = 1"""
        vertices_df = spark.read.parquet(f"{tmp_path}/graph/vertices")
        assert rows(vertices_df) == fetch_sql_rows(odd_dir, deduplicated_profiles_sql)
