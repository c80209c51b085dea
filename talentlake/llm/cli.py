"""Command-line interface for the corpus operators: `python -m talentlake.llm <command>`."""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from talentlake.llm import queries, separators
from talentlake.session import build_session

_QUERIES = (
    queries.repeated_passages,
    queries.near_duplicates,
    queries.benchmark_contamination,
    queries.document_languages,
    queries.quality_verdicts,
    queries.quality_scores,
    queries.cross_entropy_scores,
    queries.source_mix,
    queries.stored_tokens,
)


def _count_tokens(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Return each document's position and token count in flat token files."""
    return separators.count_tokens(
        separators.list_token_files(spark, args.files), args.end_id, args.dtype
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand sets `run`, a handler that takes the session and parsed arguments."""
    parser = argparse.ArgumentParser(
        prog="talentlake.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for query in _QUERIES:
        subparser = subparsers.add_parser(
            query.__name__.replace("_", "-"), help=query.__doc__
        )
        subparser.add_argument(
            "--data",
            required=True,
            help="the folder of documents, benchmark and labels",
        )
        subparser.set_defaults(
            query=query, run=lambda spark, args: args.query(spark, args.data)
        )
    subparser = subparsers.add_parser("token-counts", help=_count_tokens.__doc__)
    subparser.add_argument(
        "--files", required=True, help="a folder of token files, or a pattern"
    )
    subparser.add_argument(
        "--end-id", required=True, type=int, help="the id that ends each document"
    )
    subparser.add_argument(
        "--dtype", default="<u2", help="the NumPy type of an id (default: %(default)s)"
    )
    subparser.set_defaults(run=_count_tokens)
    for subparser in subparsers.choices.values():
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result, as Parquet"
        )
    return parser


def execute(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a parsed command and write its result as Parquet."""
    args.run(spark, args).write.parquet(args.output)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` and run the command in its own Spark session."""
    args = build_parser().parse_args(argv)
    with build_session(f"talentlake {args.command}") as spark:
        execute(spark, args)
