"""Tests for file formats, versioned tables and scratch storage."""

import csv
import random
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.support import rows, read_text_lines, write_json_lines
from venuelens.limits import SMALL_INPUT_BYTES, estimate_input_bytes
from venuelens.session import settings
from venuelens.sources import scratch
from venuelens.sources.csv_files import read_csv, read_headerless_csv, write_csv
from venuelens.sources.json_lines import infer_fields, read_entity
from venuelens.sources.stored import VersionedTable
from venuelens.sources.tables import create_small_df, write_table
from venuelens.sources.text_files import read_lines, write_ranked_lists


def make_edge_case_texts() -> list[str | None]:
    rng = random.Random(0)
    fragments = [
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "#",
        "null",
        "é😀",
        "\x00",
        "﻿",
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 6))) for _ in range(1_000)
    ]
    return [*random_texts, None, "text", "007", "x" * 100_000]


def get_table_dir(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path).parent


class TestCsv:
    def test_text_round_trips_with_header(self, spark, tmp_path):
        records = [
            (text, i, i / 2, "007", text)
            for i, text in enumerate(make_edge_case_texts())
        ]
        original_df = create_small_df(
            spark, records, "text string, n long, x double, id string, z string"
        )
        write_csv(original_df, f"{tmp_path}/out", files=3)
        reloaded_df = read_csv(
            spark, f"{tmp_path}/out", text_columns=["text", "id", "z"]
        )
        assert reloaded_df.dtypes == original_df.dtypes
        assert rows(reloaded_df) == rows(original_df)

    def test_text_round_trips_without_header(self, spark, tmp_path):
        records = [(text, 1.5) for text in make_edge_case_texts()]
        original_df = create_small_df(spark, records, "id string, stars double")
        write_csv(original_df, f"{tmp_path}/out", header=False, files=20)
        reloaded_df = read_headerless_csv(spark, f"{tmp_path}/out", original_df.schema)
        assert rows(reloaded_df) == rows(original_df)

    def test_infers_types_for_positional_columns(self, spark, tmp_path):
        (tmp_path / "ratings.csv").write_text("007,1,4.5\n-1,2,3\n")
        loaded_df = read_headerless_csv(
            spark, str(tmp_path), ["id", "n", "stars"], ["id"]
        )
        assert loaded_df.dtypes == [
            ("id", "string"),
            ("n", "bigint"),
            ("stars", "double"),
        ]
        assert rows(loaded_df) == [("-1", 2, 3.0), ("007", 1, 4.5)]

    def test_output_is_readable_by_standard_csv_parser(self, spark, tmp_path):
        texts = [text for text in make_edge_case_texts() if text]
        texts_df = create_small_df(spark, enumerate(texts), "n int, text string")
        write_csv(texts_df, f"{tmp_path}/out", files=1)
        (part_file,) = tmp_path.glob("out/part-*")
        with part_file.open(newline="", encoding="utf-8") as file:
            assert sorted(record["text"] for record in csv.DictReader(file)) == sorted(
                texts
            )

    def test_does_not_overwrite_existing_directory(self, spark, tmp_path):
        with pytest.raises(AnalysisException):
            write_csv(spark.range(1), str(tmp_path))


class TestJsonLines:
    def test_malformed_lines_are_skipped_and_mistyped_fields_nulled(
        self, spark, tmp_path
    ):
        # The malformed lines are synthetic test data.
        lines = [
            {"review_id": "a", "stars": 4},
            "",
            "{bad",
            {"review_id": "b", "stars": "five"},
        ]
        reviews_df = read_entity(
            spark, write_json_lines(tmp_path / "r.json", lines), "reviews"
        )
        assert rows(reviews_df.select("review_id", "stars")) == [
            ("a", 4.0),
            ("b", None),
        ]
        assert reviews_df.count() == 2

    def test_schema_inference_scans_all_lines_and_flattens_structs(
        self, spark, tmp_path
    ):
        common_record = {"n": 1, "day": "2020-01-01 00:00:00", "extra": {"b": "True"}}
        lines = [
            *[common_record] * 2_000,
            "{bad",
            {"n": 1.5, "extra": {"a": 1}, "Z": "7"},
        ]
        fields = infer_fields(spark, write_json_lines(tmp_path / "x.json", lines))
        assert [(field.name, field.dataType.simpleString()) for field in fields] == [
            ("Z", "string"),
            ("day", "string"),
            ("extra.a", "bigint"),
            ("extra.b", "string"),
            ("n", "double"),
        ]


class TestText:
    def test_reads_one_row_per_line_with_source_directory(self, spark, tmp_path):
        for dir_name in ("users", "top 5+"):
            (tmp_path / dir_name).mkdir()
            (tmp_path / dir_name / "part-00000").write_text("a\n\n a\n")
        lines = rows(read_lines(spark, str(tmp_path)))
        assert len({line_id for line_id, _, _ in lines}) == 6
        assert sorted(line[1:] for line in lines) == [
            (dir_name, line)
            for dir_name in ("top 5+", "users")
            for line in ("", " a", "a")
        ]

    def test_writes_one_line_per_ranked_list(self, spark, tmp_path):
        entries = [{"id": "b2", "score": 0.5}, {"id": "b1", "score": -1.0}]
        schema = "user string, entries array<struct<id string, score double>>"
        write_ranked_lists(
            create_small_df(spark, [("u\n1", entries)], schema), f"{tmp_path}/out"
        )
        assert read_text_lines(tmp_path) == ["u 1\tb2:0.5\tb1:-1.0"]


class TestStoredTable:
    SCHEMA = "key string, value int"

    def pairs(self, spark, **values):
        return create_small_df(spark, values.items(), self.SCHEMA)

    def test_is_empty_before_first_write(self, spark, tmp_path):
        table = VersionedTable(spark, str(tmp_path), self.SCHEMA, ["key"])
        assert not table.exists()
        assert table.read().columns == ["key", "value"]
        assert rows(table.read()) == rows(table.rows_for(self.pairs(spark, a=1))) == []

    @pytest.mark.parametrize(
        ("n_others", "compaction"), [(0, "full"), (5_000, "folded")]
    )
    def test_upserts_match_reference_dict_at_every_version(
        self, spark, tmp_path, n_others, compaction
    ):
        table = VersionedTable(
            spark, str(tmp_path), self.SCHEMA, ["key"], max_change_sets=2
        )
        rng = random.Random(0)
        snapshots = [
            dict.fromkeys("abcd", 9) | {f"other{i}": i + 1 for i in range(n_others)}
        ]
        table.replace(self.pairs(spark, **snapshots[0]))
        for _ in range(6):
            changes = {key: rng.randrange(4) for key in rng.sample("abcdef", 3)}
            table.upsert(self.pairs(spark, **changes), delete_if=col("value") == 0)
            snapshots.append(
                {
                    key: value
                    for key, value in (snapshots[-1] | changes).items()
                    if value
                }
            )
        assert list(tmp_path.glob(f"commits/*3-{compaction}-*"))
        for version, snapshot in enumerate(snapshots):
            assert dict(rows(table.read(version))) == snapshot
            lookup_result = dict(
                rows(table.rows_for(self.pairs(spark, a=0, c=0, d=0), version))
            )
            assert lookup_result == {
                key: value for key, value in snapshot.items() if key in "acd"
            }

    def test_write_to_committed_version_is_a_no_op(self, spark, tmp_path):
        table = VersionedTable(spark, str(tmp_path), self.SCHEMA, ["key"])
        table.replace(self.pairs(spark, a=1), version=0)
        table.append(self.pairs(spark, b=2), version=1)
        for write in (table.replace, table.append, table.upsert):
            write(self.pairs(spark, b=3), version=1)
        assert rows(table.read()) == [("a", 1), ("b", 2)]

    def test_readers_are_isolated_from_failed_and_later_writes(self, spark, tmp_path):
        table = VersionedTable(spark, str(tmp_path), self.SCHEMA)
        table.replace(self.pairs(spark, a=1))
        snapshot_df = table.read()
        failing_df = spark.range(4).selectExpr(
            "'k' key", "if(id < 3, 1, raise_error('stop')) value"
        )
        with pytest.raises(Exception, match="stop"):
            table.replace(failing_df)
        assert rows(table.read()) == [("a", 1)]
        table.replace(self.pairs(spark, b=2))
        assert (rows(snapshot_df), rows(table.read())) == ([("a", 1)], [("b", 2)])


class TestScratch:
    def test_tables_are_written_under_checkpoint_dir(self, spark, tmp_path):
        allow_core_confs = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
        with settings(spark, allow_core_confs), settings(
            spark, {"spark.checkpoint.dir": tmp_path}
        ):
            assert (
                tmp_path
                in get_table_dir(scratch.materialize(spark.range(3), "numbers")).parents
            )

    def test_cluster_requires_checkpoint_dir(self):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            scratch.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))

    def test_cleanup_deletes_only_released_scratch_tables(self, spark, tmp_path):
        external_df = write_table(spark.range(3), f"{tmp_path}/theirs")
        retained_df, released_df = (
            scratch.materialize(spark.range(3), "numbers") for _ in range(2)
        )
        with scratch.scratch_scope(spark):
            scoped_df = scratch.materialize(spark.range(3), "numbers")
        scratch.release_scratch_tables(external_df, released_df, retained_df.limit(1))
        dfs = (external_df, retained_df, released_df, scoped_df)
        assert [get_table_dir(df).exists() for df in dfs] == [True, True, False, False]

    def test_metrics_are_collected_during_write(self, spark):
        for size, total in ((4, 6), (0, None)):
            _, metrics = scratch.materialize_measured(
                spark.range(size), "numbers", total=F.sum("id")
            )
            assert metrics == {"n_rows": size, "total": total}


def test_key_lookup_reads_small_fraction_of_versioned_table(spark, tmp_path):
    def get_bytes_read() -> int:
        statistics = (
            spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics()
        )
        return statistics.get("file").getLong("bytesRead")

    reviews_df = spark.range(400_000).selectExpr(
        "md5(string(id)) review_id", "sha(string(id)) text"
    )
    table = VersionedTable(spark, str(tmp_path), reviews_df.schema, key=("review_id",))
    with settings(spark, {"parquet.block.size": 100_000}):
        table.replace(reviews_df)
    lookup_rows = reviews_df.take(25)
    # Disable vectored reads because Hadoop does not count their bytes.
    read_conf = {
        SMALL_INPUT_BYTES.setting: 0,
        "parquet.hadoop.vectored.io.enabled": False,
    }
    with settings(spark, read_conf):
        bytes_before = get_bytes_read()
        assert rows(
            table.rows_for(create_small_df(spark, lookup_rows, reviews_df.schema))
        ) == sorted(lookup_rows)
    assert 0 < get_bytes_read() - bytes_before < estimate_input_bytes(table.read()) / 5
