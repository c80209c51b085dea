"""Maintenance commands for data quality checks and incremental table updates."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from talentlake import schemas
from talentlake.cli.options import CommandRegistry
from talentlake.operators.shaping import union_with_labels
from talentlake.plans import current_adverts, gold, quality
from talentlake.plans.event_archive import rewrite_archive
from talentlake.plans.event_expiry import EventLog
from talentlake.plans.manifest import write_manifest
from talentlake.plans.silver import read_bronze
from talentlake.plans.warehouse import Warehouse
from talentlake.sources import files
from talentlake.sources.csv import read_csv
from talentlake.sources.parquet import read_table, create_small_df

commands = CommandRegistry()


@commands.add("--advert-pages", "--repository-pages", "--lake")
def manifest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write a manifest of search results and report searches with failed pages or no records."""
    adverts = read_table(spark, args.advert_pages)
    repositories = read_table(spark, args.repository_pages)
    searches = write_manifest(adverts, repositories, args.lake.gold)
    return searches.filter("failed_pages > 0 OR record_count = 0").orderBy(
        *searches.columns
    )


@commands.add("--lake", "--output", "--format")
def profile(spark: SparkSession, args: Namespace) -> DataFrame:
    """Profile every bronze text column to find missing values and cast failures before cleaning."""
    bronze_tables = read_bronze(spark, args.lake.bronze)
    return union_with_labels(
        {name: quality.profile_text_columns(df) for name, df in bronze_tables.items()},
        "table_name",
    )


@commands.add("--lake")
def audit(spark: SparkSession, args: Namespace) -> DataFrame:
    """Quarantine bronze rows rejected from silver and report row counts by outcome."""
    outcomes = quality.quarantine_rejects(
        spark, read_bronze(spark, args.lake.bronze), args.lake.quarantine
    )
    return union_with_labels(outcomes, "table_name")


@commands.add("--lake")
def check_warehouse(spark: SparkSession, args: Namespace) -> None:
    """Fail on duplicate keys, duplicate dimension names, or facts that reference a missing dimension member."""
    files.require_path(spark, args.lake.warehouse, "Warehouse")
    Warehouse(spark, args.lake.warehouse).validate()


@commands.add("--advert-pages", "--lake")
def merge_adverts(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert adverts from fetched pages into the current adverts table.

    Late-arriving pages never overwrite newer data. Reports counts of inserted, updated and stale adverts.
    """
    table = current_adverts.open_advert_table(spark, args.lake.current_adverts)
    updates = current_adverts.get_latest_fetched_adverts(
        read_table(spark, args.advert_pages)
    )
    return current_adverts.merge_adverts(table, updates).groupBy("outcome").count()


@commands.add("--lake")
def update_salaries(spark: SparkSession, args: Namespace) -> DataFrame:
    """Incrementally update the all-time salary indicators from bronze and report the changes.

    Historical collections are not reread, and collections that were already applied are skipped.
    """
    ledger = gold.SalaryLedger(spark, args.lake.salary_ledger)
    previous_indicators = ledger.indicators()
    ledger.apply(read_csv(spark, f"{args.lake.bronze}/jobs", schemas.BRONZE["jobs"]))
    return gold.salary_movement(previous_indicators, ledger.indicators())


@commands.add("--event-log", "--messages", "--lake")
def archive_events(spark: SparkSession, args: Namespace) -> None:
    """Merge topic messages and historical events into a deduplicated archive partitioned by day."""
    archived = read_table(spark, args.event_log)
    messages = read_table(spark, args.messages)
    rewrite_archive(
        archived,
        messages,
        args.lake.event_days,
        f"{args.lake.quarantine}/events_without_id",
    )


@commands.add("--event-log", "--lake", "--batch")
def log_events(spark: SparkSession, args: Namespace) -> None:
    """Append event deliveries to the lake's event log, partitioned by day to support expiry."""
    EventLog(spark, args.lake.event_log, args.lake.expired_events).add(
        read_table(spark, args.event_log), args.batch
    )


@commands.add("--lake", "--cutoff", "--output", "--format")
def expire_events(spark: SparkSession, args: Namespace) -> DataFrame:
    """Replace logged events before the cutoff date with daily totals.

    Lists the directories that are no longer read, for the storage retention job to delete.
    """
    unused_dirs = EventLog(spark, args.lake.event_log, args.lake.expired_events).expire(
        args.cutoff
    )
    return create_small_df(spark, list(zip(unused_dirs)), "unused_folder string")
