"""Command-line interface, run with ``python -m venuelens <command> ...`` or ``spark-submit``."""

import argparse
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from venuelens import plans
from venuelens.jobs.dump import describe_dump, load_dump
from venuelens.jobs.factorize import report_factorization
from venuelens.jobs.feed import merge_feed, validate_feed
from venuelens.jobs.influence import report_influence
from venuelens.jobs.recommend import deliver_recommendations
from venuelens.jobs.refresh import refresh_recommendations
from venuelens.jobs.sample import export_sample
from venuelens.jobs.saved_lists import convert_saved_lists
from venuelens.jobs.search import search_catalog
from venuelens.plans.inputs import OUTPUT_DIR_SETTING
from venuelens.session import create_session_builder, settings
from venuelens.sources.json_lines import read_entity
from venuelens.sources.tables import write_table
from venuelens.streaming.ingest import ReviewIngest
from venuelens.streaming.live_model import LiveRecommender
from venuelens.streaming.means import DailyRatings, LiveRatingMatrix
from venuelens.streaming.runner import read_stream
from venuelens.streaming.serving import RecommendationService, SearchService

# Stream name -> (job class, streaming source table, optional static base table).
STREAMS = {
    "ingest": (ReviewIngest, "review_feed", None),
    "daily-ratings": (DailyRatings, "review_feed", None),
    "rating-matrix": (LiveRatingMatrix, "review_feed", "reviews"),
    "live-model": (LiveRecommender, "review_feed", "reviews"),
    "search": (SearchService, "search_requests", "businesses"),
    "recommendations": (RecommendationService, "recommendation_requests", "reviews"),
}


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the query functions in ``venuelens.plans``, keyed by name."""
    modules = [
        import_module(f"{plans.__name__}.{module.name}")
        for module in pkgutil.iter_modules(plans.__path__)
        if module.name not in ("inputs", "shared_sql")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def run_query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a named query on a directory of Parquet tables.

    Any tables and models it writes are retained only if an ``output`` directory is given.
    """
    with settings(spark, {OUTPUT_DIR_SETTING: output} if output else {}):
        return get_named_queries()[name](spark, data_dir)


def run_stream(
    spark: SparkSession,
    name: str,
    input_path: str,
    output_path: str,
    base_path: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory, until caught up or on a trigger interval."""
    job_class, source_table, base_table = STREAMS[name]
    job = job_class(spark, output_path)
    base_dfs = [read_entity(spark, base_path, base_table)] if base_table else []
    stream = read_stream(spark, input_path, source_table)
    job.start(stream, *base_dfs, interval=interval).awaitTermination()
    return job.result()


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. Omitted options use the job's own defaults."""
    parser = argparse.ArgumentParser(prog="venuelens")
    parser.add_argument(
        "--save", metavar="PATH", help="also write the result as a Parquet table"
    )
    parser.add_argument(
        "--show", metavar="N", type=int, default=20, help="rows to print"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, job: Callable, *positionals: str, **options: type):
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        subparser.set_defaults(job=job)
        for positional in positionals:
            subparser.add_argument(positional)
        for option, value_type in options.items():
            subparser.add_argument(f"--{option}", type=value_type)
        return subparser

    path_args = ("input_path", "output_path")
    sampling_options = {"fraction": float, "seed": int, "files": int}
    search = add_command(
        "search", search_catalog, "input_path", "category", "city", state=str
    )
    recommend = add_command(
        "recommend", deliver_recommendations, *path_args, **sampling_options
    )
    recommend.add_argument(
        "user_ids", nargs="+", help="put -- first if an id starts with a dash"
    )
    add_command("influence", report_influence, *path_args, fraction=float)
    factorize = add_command(
        "factorize", report_factorization, *path_args, fraction=float, rank=int
    )
    factorize.add_argument("--hold-out", action="store_true")
    sample = add_command("sample", export_sample, *path_args, **sampling_options)
    load = add_command("load-dump", load_dump, "dump_path", "output_path")
    for command_parser in (search, sample, load):
        command_parser.add_argument("--all-fields", action="store_true")
    add_command("describe-dump", describe_dump, "dump_path")
    add_command("validate-feed", validate_feed, "feed_path", "output_path")
    add_command("merge-feed", merge_feed, "reviews_path", "feed_path", "table_path")
    add_command(
        "refresh", refresh_recommendations, "reviews_path", "feed_path", "output_path"
    )
    add_command("convert-lists", convert_saved_lists, *path_args)

    query = add_command("query", run_query, output=str)
    query.add_argument(
        "name", choices=sorted(get_named_queries()), metavar="name", help="%(choices)s"
    )
    query.add_argument("data_dir")

    stream_subparsers = add_command("stream", run_stream).add_subparsers(
        dest="name", required=True
    )
    for name, (job_class, _, base_table) in STREAMS.items():
        stream = stream_subparsers.add_parser(
            name, help=inspect.getdoc(job_class).splitlines()[0]
        )
        for path_arg in path_args:
            stream.add_argument(path_arg)
        if base_table:
            stream.add_argument("base_path", metavar=f"{base_table}_path")
        stream.add_argument("--interval", help='such as "1 minute"')
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print the first rows of its result."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    save_path = options.pop("save")
    n_rows = options.pop("show")
    spark = SparkSession.getActiveSession() or create_session_builder().getOrCreate()
    result = job(spark, **options)
    if save_path:
        result = write_table(result, save_path)
    result.show(n_rows, truncate=40)
