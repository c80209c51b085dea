"""Command-line interface: `python -m talentlake <command>`."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from talentlake.cli import analysis, layers, streams, upkeep
from talentlake.cli.options import OPTIONS, SHOWN_ROWS
from talentlake.session import build_session


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subparser for each command."""
    parser = argparse.ArgumentParser(
        prog="talentlake", description="A Spark data lake for the developer job market."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for command in (
        *layers.commands,
        *upkeep.commands,
        *streams.commands,
        *analysis.commands,
    ):
        subparser = subparsers.add_parser(
            command.name, help=command.summary, description=command.run.__doc__
        )
        subparser.set_defaults(run=command.run, output=None)
        for option in (*command.options, "--conf"):
            subparser.add_argument(option, **OPTIONS[option])
    return parser
