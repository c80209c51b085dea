"""Batch commands that move data through the lake's layers, from fetched pages to the serving database."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from talentlake.cli.options import CommandRegistry
from talentlake.operators.shaping import row_counts
from talentlake.plans import advert_pages, repository_pages, warehouse
from talentlake.plans.export import deploy_warehouse, export_tables
from talentlake.plans.gold import silver_to_gold
from talentlake.plans.refresh import refresh_lake
from talentlake.plans.repair import init_repaired_warehouse
from talentlake.plans.silver import bronze_to_silver
from talentlake.plans.survey_snapshots import ingest_delivery
from talentlake.sources import files
from talentlake.sources.database import Database
from talentlake.sources.parquet import read_table

commands = CommandRegistry()


@commands.add("--advert-pages", "--repository-pages", "--survey", "--lake", "--date")
def refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run every batch stage, from fetched pages to the warehouse.

    A failure stops downstream stages. Rerunning the command completes the refresh without creating duplicates.
    """
    adverts = read_table(spark, args.advert_pages)
    repositories = read_table(spark, args.repository_pages)
    return refresh_lake(adverts, repositories, args.survey, args.lake, args.date)


@commands.add("--advert-pages", "--lake")
def collect_adverts(spark: SparkSession, args: Namespace) -> None:
    """Ingest fetched advert pages into raw and bronze.

    Raw retains every collection date. Bronze holds only this run's adverts.
    """
    advert_pages.collect_adverts(
        read_table(spark, args.advert_pages), args.lake.raw, args.lake.bronze
    )


@commands.add("--repository-pages", "--lake")
def collect_repositories(spark: SparkSession, args: Namespace) -> None:
    """Land fetched repository pages in raw and bronze.

    A run that found no repository leaves bronze as it is.
    """
    repository_pages.collect_repositories(
        read_table(spark, args.repository_pages), args.lake.raw, args.lake.bronze
    )


@commands.add("--survey", "--lake", "--date")
def snapshot_survey(spark: SparkSession, args: Namespace) -> None:
    """Store a survey delivery as a dated snapshot and promote the latest snapshot to bronze."""
    ingest_delivery(spark, args.survey, args.lake.raw, args.lake.bronze, args.date)


@commands.add("--lake", "--first-date", "--last-date")
def replay_adverts(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild bronze adverts from the raw zone.

    Reports each day's recovered advert count alongside the count recorded at ingestion.
    """
    return advert_pages.replay_raw(
        spark, args.lake.raw, args.lake.bronze, args.first_date, args.last_date
    )


@commands.add("--lake", "--first-date", "--last-date")
def replay_repositories(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild bronze repositories from the raw zone.

    Reports each search's recovered repository count alongside the count recorded at ingestion.
    """
    return repository_pages.replay_raw(
        spark, args.lake.raw, args.lake.bronze, args.first_date, args.last_date
    )


@commands.add("--lake")
def clean(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild the silver tables from bronze."""
    return bronze_to_silver(spark, args.lake.bronze, args.lake.silver)


@commands.add("--lake")
def aggregate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild the gold tables from silver."""
    return silver_to_gold(spark, args.lake.silver, args.lake.gold)


@commands.add("--lake")
def load_warehouse(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild the warehouse from silver and gold.

    Surrogate keys for facts and dimension members are reassigned starting from 1.
    """
    return warehouse.load_warehouse(
        spark, args.lake.silver, args.lake.gold, args.lake.warehouse
    )


@commands.add("--facts", "--members", "--lake")
def adopt_warehouse(spark: SparkSession, args: Namespace) -> DataFrame:
    """Initialize a new warehouse from a legacy warehouse's files, repairing their keys.

    Removes duplicates, consolidates names with multiple ids under one id, and resolves fact id collisions.
    """
    target = warehouse.Warehouse(spark, args.lake.warehouse)
    if target.facts.batches():
        raise ValueError(f"The warehouse at {target.root} holds facts already")
    init_repaired_warehouse(
        target, read_table(spark, args.facts), read_table(spark, args.members)
    )
    return row_counts(target.star_tables())


@commands.add("--lake", "--batch")
def append_warehouse(spark: SparkSession, args: Namespace) -> DataFrame:
    """Append the silver jobs to the warehouse, preserving existing data.

    Existing dimension members keep their ids, and new fact ids continue from the current maximum.
    """
    target = warehouse.Warehouse(spark, args.lake.warehouse)
    target.append(f"{args.lake.silver}/jobs", args.batch)
    return row_counts(target.star_tables())


def _warehouse_and_database(
    spark: SparkSession, args: Namespace
) -> tuple[warehouse.Warehouse, Database]:
    database = Database.from_settings(spark)
    if database is None:
        raise ValueError("Set spark.talentlake.jdbc.url to the database to write to")
    files.require_path(spark, f"{args.lake.warehouse}/fact_jobs", "Loaded warehouse")
    return warehouse.Warehouse(spark, args.lake.warehouse), database


@commands.add("--lake")
def deploy(spark: SparkSession, args: Namespace) -> DataFrame:
    """Set up and fill the serving database in spark.talentlake.jdbc.url, with enforced keys.

    A row that the database refuses fails the load and changes nothing. Shows the constraints and counts it reports.
    """
    return deploy_warehouse(*_warehouse_and_database(spark, args))


@commands.add("--lake", "--mode")
def export(spark: SparkSession, args: Namespace) -> None:
    """Copy the warehouse into the database in spark.talentlake.jdbc.url, without adding constraints.

    All tables change in one transaction, so its readers never see facts without their members.
    """
    source, database = _warehouse_and_database(spark, args)
    export_tables(source.tables(), database, args.mode)
