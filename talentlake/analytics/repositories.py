"""Repository analytics: star rankings, star growth and version history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talentlake.functions.numbers import to_int
from talentlake.functions.text import folded
from talentlake.functions.times import collection_day
from talentlake.operators.ranking import top_k_per_key
from talentlake.operators.shaping import filter_not_null
from talentlake.plans.silver import get_latest_captures
from talentlake.searches import LANGUAGES


def most_starred(
    repositories: DataFrame,
    languages: Sequence[str] = LANGUAGES,
    star_threshold: int = 10,
    k: int = 1000,
) -> DataFrame:
    """Return the top `k` silver repositories by star count for each tracked language."""
    normalized = repositories.replace("c#", "csharp", "language")
    eligible = normalized.filter(
        F.col("language").isin(*languages) & (F.col("stars") > star_threshold)
    )
    ranked = top_k_per_key(
        eligible,
        ["language"],
        [F.desc("stars"), F.asc_nulls_last("repository_id")],
        k,
        "star_rank",
    )
    return ranked.select("language", "star_rank", "repository_id", "full_name", "stars")


def _daily_captures(snapshots: DataFrame) -> DataFrame:
    """Deduplicate snapshots by repository and collection date, which bounds the size of each window partition."""
    return get_latest_captures(
        filter_not_null(snapshots, "id"), ["id", "collection_date"]
    ).withColumnRenamed("id", "repository_id")


def star_growth(snapshots: DataFrame) -> DataFrame:
    """Return each repository's star count per collection date and the change since its previous valid count."""
    typed = snapshots.withColumns(
        {
            "collected_on": collection_day("collection_date"),
            "stars": to_int("stargazers_count"),
        }
    )
    date_window = Window.partitionBy("repository_id").orderBy("collected_on")
    deltas = _daily_captures(filter_not_null(typed, "collected_on", "stars")).select(
        "repository_id",
        "collected_on",
        "stars",
        (F.col("stars").cast("bigint") - F.lag("stars").over(date_window)).alias(
            "stars_gained"
        ),
        F.datediff("collected_on", F.lag("collected_on").over(date_window)).alias(
            "days_between"
        ),
    )
    return deltas.withColumn(
        "stars_per_day", F.col("stars_gained") / F.col("days_between")
    )


def build_version_history(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with a new version whenever a repository's name or language changes."""
    state = F.struct(
        F.trim("full_name").alias("full_name"), folded("language").alias("language")
    )
    states = _daily_captures(snapshots).select(
        "repository_id", "collection_date", state.alias("state")
    )
    repository_window = Window.partitionBy("repository_id")
    date_window = repository_window.orderBy("collection_date")
    changes = states.withColumn(
        "changed", ~F.col("state").eqNullSafe(F.lag("state").over(date_window))
    )
    versioned = changes.withColumn(
        "version_no", F.count_if("changed").over(date_window).cast("int")
    )
    versions = versioned.groupBy(
        "repository_id", "version_no", "state.full_name", "state.language"
    ).agg(
        F.min("collection_date").alias("valid_from"), F.count("*").alias("collections")
    )
    valid_to = (
        F.lead("valid_from")
        .over(repository_window.orderBy("version_no"))
        .alias("valid_to")
    )
    return versions.select(
        "repository_id",
        "version_no",
        "full_name",
        "language",
        "valid_from",
        valid_to,
        "collections",
    )
