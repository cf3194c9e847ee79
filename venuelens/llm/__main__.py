"""Command-line entry point: ``python -m venuelens.llm QUERY DATA_DIR OUTPUT_PATH``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from venuelens.llm import queries
from venuelens.session import create_session_builder
from venuelens.sources.tables import require_path_absent

_QUERIES = (
    queries.license_scan,
    queries.byte_bpe_round_trip,
    queries.page_main_text,
    queries.quality_scores,
    queries.simhash_components,
    queries.benchmark_contamination,
    queries.language_model_scores,
    queries.repeated_passage_removal,
    queries.embedding_components,
    queries.personal_data_surrogates,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a corpus query on a data directory and write the result as a new Parquet table."""
    parser = argparse.ArgumentParser(prog="venuelens.llm")
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in _QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=query.__doc__)
        subparser.set_defaults(query=query)
        subparser.add_argument("data_dir")
        subparser.add_argument("output_path")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or create_session_builder().getOrCreate()
    require_path_absent(spark, args.output_path)
    args.query(spark, args.data_dir).write.parquet(args.output_path)


if __name__ == "__main__":
    main()
