"""Shared CLI options and command registration."""

import argparse
from collections.abc import Callable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from talentlake.catalog import QUERIES
from talentlake.models.adverts import ADVERT_MODELS
from talentlake.plans import export
from talentlake.plans.lake import Lake
from talentlake.streaming.live import LIVE_TABLES
from talentlake.views import VIEWS

SHOWN_ROWS = 100

_CommandHandler = Callable[[SparkSession, argparse.Namespace], DataFrame | None]


class Command(NamedTuple):
    """A handler and the `OPTIONS` keys it accepts. The handler provides the command's name and help text."""

    run: _CommandHandler
    options: Sequence[str]

    @property
    def name(self) -> str:
        """The subcommand name, derived from the handler's name."""
        return self.run.__name__.replace("_", "-")

    @property
    def summary(self) -> str:
        """The first line of the handler's docstring, shown in the command list."""
        return (self.run.__doc__ or "").partition("\n")[0]


class CommandRegistry(list[Command]):
    """A module's commands, in the order they appear in the help output."""

    def add(self, *options: str) -> Callable[[_CommandHandler], _CommandHandler]:
        """Return a decorator that registers a function as a command with the given options."""

        def register(handler: _CommandHandler) -> _CommandHandler:
            self.append(Command(handler, options))
            return handler

        return register


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected KEY=VALUE")
    return key, value


_SETTINGS = {
    "type": _setting,
    "action": "append",
    "default": [],
    "metavar": "KEY=VALUE",
}

OPTIONS = {
    "--lake": {"type": Lake, "required": True, "help": "the lake's root folder"},
    "--advert-pages": {
        "required": True,
        "help": "Parquet table of fetched job-board replies",
    },
    "--repository-pages": {
        "required": True,
        "help": "Parquet table of fetched repository-search replies",
    },
    "--survey": {"required": True, "help": "the delivered survey, as headed CSV"},
    "--date": {"help": "the survey's collection date, YYYYMMDD (default: today)"},
    "--first-date": {"help": "the earliest collection date to read, YYYYMMDD"},
    "--last-date": {"help": "the latest collection date to read, YYYYMMDD"},
    "--facts": {
        "required": True,
        "help": "Parquet table of an earlier warehouse's job facts",
    },
    "--members": {
        "required": True,
        "help": "Parquet table of an earlier warehouse's dimension members",
    },
    "--batch": {
        "required": True,
        "help": "a name for this load; the same name is never loaded twice",
    },
    "--mode": {
        "choices": export.MODES,
        "default": "replace",
        "help": "what happens to existing tables",
    },
    "--event-log": {
        "required": True,
        "help": "Parquet table of archived event deliveries",
    },
    "--messages": {"required": True, "help": "Parquet table of the topic's messages"},
    "--polled": {"required": True, "help": "Parquet file or folder of polled events"},
    "--topic": {
        "required": True,
        "help": "kafka://host:port/name, or a folder of messages",
    },
    "--topic-option": {
        **_SETTINGS,
        "help": "an option for Spark's source or sink, such as maxOffsetsPerTrigger",
    },
    "--partitions": {
        "type": int,
        "default": 1,
        "help": "the number of partitions of a folder topic",
    },
    "--archive": {"required": True, "help": "the folder of the event archive"},
    "--cutoff": {
        "type": date.fromisoformat,
        "required": True,
        "help": "the first day that stays, YYYY-MM-DD",
    },
    "--progress": {"required": True, "help": "the folder in which progress is saved"},
    "--every": {
        "help": "an interval such as '30 seconds', or 'once' for one batch (default: catch up and stop)"
    },
    "--data": {"required": True, "help": "the folder of input tables"},
    "--limit": {"type": int, "help": "the page size of jobs and events, 1 to 100"},
    "--output": {
        "help": f"write all rows to this new folder instead of showing the first {SHOWN_ROWS}"
    },
    "--format": {
        "choices": ("parquet", "json"),
        "default": "parquet",
        "help": "the format for --output",
    },
    "--conf": {**_SETTINGS, "help": "a Spark setting"},
    "table": {
        "choices": LIVE_TABLES,
        "metavar": "table",
        "help": "one of: %(choices)s",
    },
    "model": {"choices": ADVERT_MODELS, "help": "what the model predicts"},
    "view": {"choices": VIEWS, "metavar": "view", "help": "one of: %(choices)s"},
    "query": {
        "choices": sorted(QUERIES),
        "metavar": "query",
        "help": "one of: %(choices)s",
    },
}
