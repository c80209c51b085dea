"""Read access to a populated lake: predefined views and table registration for Spark SQL."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from talentlake.operators.ranking import rank_by_count
from talentlake.plans import serving
from talentlake.plans.current_adverts import open_advert_table
from talentlake.plans.event_expiry import EventLog
from talentlake.plans.gold import INDICATORS, SalaryLedger
from talentlake.plans.lake import Lake
from talentlake.plans.warehouse import Warehouse
from talentlake.sources import files
from talentlake.streaming.fanout import COUNT_TABLES, EVENT_TABLE, EventPipeline
from talentlake.streaming.live import LIVE_TABLES, read_live
from talentlake.streaming.repositories import open_repository_table

_DIMENSION_VIEWS = {
    "companies": "company",
    "locations": "location",
    "sources": "source",
    "categories": "category",
}

# These tables' directories contain multiple versions or streaming checkpoints, so they must be read via the library.
_INCREMENTAL_VIEW_READERS: dict[str, Callable[[SparkSession, Lake], DataFrame]] = {
    "current_adverts": lambda spark, lake: open_advert_table(
        spark, lake.current_adverts
    ).read(),
    "current_repositories": lambda spark, lake: open_repository_table(
        spark, lake.current_repositories
    ).read(),
    "all_time_salaries": lambda spark, lake: SalaryLedger(
        spark, lake.salary_ledger
    ).indicators(),
    "daily_events": lambda spark, lake: EventLog(
        spark, lake.event_log, lake.expired_events
    ).counts(),
    **{name: partial(read_live, name=name) for name in LIVE_TABLES},
}

WAREHOUSE_VIEWS = ("jobs", *INDICATORS, EVENT_TABLE, *COUNT_TABLES, *_DIMENSION_VIEWS)
VIEWS = (*WAREHOUSE_VIEWS, *_INCREMENTAL_VIEW_READERS)


def view(
    spark: SparkSession, lake: Lake, name: str, limit: int | None = None
) -> DataFrame:
    """Read one of the `VIEWS`. Warehouse views are sorted; `limit` sets the page size for `jobs` and `events`."""
    if name in WAREHOUSE_VIEWS:
        files.require_path(spark, lake.warehouse, "Warehouse")
        return _read_warehouse_view(spark, lake, name, limit)
    if name in _INCREMENTAL_VIEW_READERS:
        files.require_path(spark, lake.root, "Lake")
        return _INCREMENTAL_VIEW_READERS[name](spark, lake)
    raise ValueError(f"There is no view {name!r}; choose from {', '.join(VIEWS)}")


def _read_warehouse_view(
    spark: SparkSession, lake: Lake, name: str, limit: int | None
) -> DataFrame:
    warehouse = Warehouse(spark, lake.warehouse)
    pipeline = EventPipeline(spark, lake)
    page_options = {} if limit is None else {"limit": limit}
    if name == "jobs":
        return serving.jobs_page(
            warehouse.facts.read(), warehouse.members(), **page_options
        )
    if name == EVENT_TABLE:
        return serving.events_page(pipeline.events(), **page_options)
    if name in INDICATORS:
        return serving.in_rank_order(warehouse.gold_table(name))
    if name in COUNT_TABLES:
        return serving.in_rank_order(
            rank_by_count(pipeline.counts(name), "event_count")
        )
    return serving.list_dimension(warehouse.members(), _DIMENSION_VIEWS[name])


def register_tables(spark: SparkSession, lake: Lake) -> list[str]:
    """Register current snapshots of the warehouse tables as temp views and return their names."""
    tables = {
        **Warehouse(spark, lake.warehouse).tables(),
        **EventPipeline(spark, lake).tables(),
    }
    for name, table in tables.items():
        table.createOrReplaceTempView(name)
    return list(tables)
