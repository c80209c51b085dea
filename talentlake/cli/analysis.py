"""Analysis commands for lake views, built-in queries and advert models."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from talentlake import views
from talentlake.catalog import QUERIES
from talentlake.cli.options import CommandRegistry
from talentlake.extracts import extract_inputs
from talentlake.models.adverts import ADVERT_MODELS
from talentlake.plans.current_adverts import (
    open_advert_table,
    get_latest_fetched_adverts,
)
from talentlake.sources import files
from talentlake.sources.parquet import read_table

commands = CommandRegistry()


@commands.add("view", "--lake", "--limit", "--output", "--format")
def view(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read one of the lake's predefined views."""
    return views.view(spark, args.lake, args.view, args.limit)


@commands.add("--lake", "--data", "--first-date", "--last-date")
def extract(spark: SparkSession, args: Namespace) -> DataFrame:
    """Extract a lake's history to a new directory of input tables for the query command."""
    return extract_inputs(spark, args.lake, args.data, args.first_date, args.last_date)


@commands.add("query", "--data", "--output", "--format")
def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a built-in query on a directory of input tables."""
    return QUERIES[args.query](spark, args.data)


@commands.add("model", "--lake")
def train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train and save an advert model, and report its performance on the held-out test set.

    Training data comes from the current adverts table maintained by merge-adverts.
    """
    files.require_path(spark, args.lake.current_adverts, "Table of current adverts")
    model = ADVERT_MODELS[args.model]
    path = f"{args.lake.models}/{args.model}"
    model.train_and_score(
        open_advert_table(spark, args.lake.current_adverts).read(), path
    )
    return model.read_test_report(spark, path)


@commands.add("model", "--advert-pages", "--lake", "--output", "--format")
def score(spark: SparkSession, args: Namespace) -> DataFrame:
    """Apply a saved advert model to newly fetched pages, without retraining."""
    path = f"{args.lake.models}/{args.model}"
    files.require_path(spark, f"{path}/model", "Trained model")
    model = ADVERT_MODELS[args.model].load(path)
    scored = model.predict(
        get_latest_fetched_adverts(read_table(spark, args.advert_pages))
    )
    return scored.select(
        "advert_id", "job_title", "company", model.target, model.prediction
    )
