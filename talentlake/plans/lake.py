"""Directory layout of the data lake."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from talentlake.sources import files


@dataclass(frozen=True)
class Lake:
    """Layer and table paths under a lake's root directory."""

    root: str

    @classmethod
    def fresh(cls, spark: SparkSession) -> "Lake":
        """Return a new, empty lake in the session's shared directory."""
        return cls(files.new_folder_path(spark, "lake"))

    @property
    def raw(self) -> str:
        """Path to the source data as received, partitioned by collection date."""
        return f"{self.root}/raw"

    @property
    def bronze(self) -> str:
        """Path to the flattened, uncleaned CSV tables."""
        return f"{self.root}/bronze"

    @property
    def silver(self) -> str:
        """Path to the cleaned and typed Parquet tables."""
        return f"{self.root}/silver"

    @property
    def gold(self) -> str:
        """Path to the indicators and other derived tables."""
        return f"{self.root}/gold"

    @property
    def warehouse(self) -> str:
        """Path to the star schema and other serving tables."""
        return f"{self.root}/warehouse"

    @property
    def live(self) -> str:
        """Path to the tables that streaming queries update from the event topic."""
        return f"{self.root}/live"

    @property
    def quarantine(self) -> str:
        """Path to the rejected rows and their rejection reasons."""
        return f"{self.root}/quarantine"

    @property
    def models(self) -> str:
        """Path to the trained models and their evaluation results."""
        return f"{self.root}/models"

    @property
    def current_adverts(self) -> str:
        """Path to the table with one row per advert, upserted from every collection."""
        return f"{self.silver}/current_adverts"

    @property
    def current_repositories(self) -> str:
        """Path to the table with one row per repository, upserted from incoming pages."""
        return f"{self.silver}/current_repositories"

    @property
    def event_days(self) -> str:
        """Path to the deduplicated long-term event archive, partitioned by date."""
        return f"{self.silver}/event_days"

    @property
    def salary_ledger(self) -> str:
        """Path to the totals used to compute the all-time salary indicators."""
        return f"{self.gold}/salary_ledger"

    @property
    def all_time_counts(self) -> str:
        """Path to the event counts seeded from an earlier archive, stored as plain Parquet for other tools."""
        return f"{self.gold}/all_time_counts"

    @property
    def event_log(self) -> str:
        """Path to the log of unexpired event deliveries, partitioned by date."""
        return f"{self.silver}/event_log"

    @property
    def expired_events(self) -> str:
        """Path to the daily totals that replace expired events."""
        return f"{self.gold}/expired_events"
