"""Repair warehouse files, which have no enforced constraints, so that they satisfy database constraints.

The repair only modifies IDs. Each job resolves to the same names in the listing before and after it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentlake.operators.joins import lookup, anti_join
from talentlake.operators.ranking import asc_nulls_last, first_per_key
from talentlake.operators.sequences import number_rows
from talentlake.operators.shaping import filter_not_null, union_all
from talentlake.plans.star import known_members
from talentlake.plans.warehouse import Warehouse
from talentlake.schemas import DIMENSIONS
from talentlake.sources.parquet import materialize


def _build_canonical_id_map(members: DataFrame) -> DataFrame:
    """Map each named member ID to its minimum name and to that name's minimum ID (`kept_id`)."""
    grouped_by_id = filter_not_null(members, "member_id", "member_name").groupBy(
        "dimension", "member_id"
    )
    named_members = grouped_by_id.agg(F.min("member_name").alias("member_name"))
    canonical_members = known_members(named_members).withColumnRenamed(
        "member_id", "kept_id"
    )
    return materialize(
        lookup(named_members, canonical_members, ["dimension", "member_name"])
    )


def _remap_foreign_keys(facts: DataFrame, id_map: DataFrame) -> DataFrame:
    """Replace foreign keys with canonical member IDs. IDs without a member name become null."""
    for dimension in DIMENSIONS:
        key = f"{dimension}_id"
        dimension_ids = id_map.filter(F.col("dimension") == dimension).select(
            F.col("member_id").alias(key), "kept_id"
        )
        facts = (
            lookup(facts, dimension_ids, [key])
            .withColumn(key, F.col("kept_id"))
            .drop("kept_id")
        )
    return facts


def _assign_unique_ids(facts: DataFrame) -> DataFrame:
    """Deduplicate facts and assign each a unique `job_id`, keeping the original as `previous_id`.

    When facts share an ID, the first in sort order keeps it. The rest, and facts with a null ID, get new IDs
    above the current maximum. Only this small subset is sorted.
    """
    previous_id = F.col("previous_id")
    keys = ["previous_id"]
    df = materialize(facts.distinct().withColumnRenamed("job_id", "previous_id"))
    invalid_ids = materialize(
        df.groupBy(*keys).count().filter((F.col("count") > 1) | previous_id.isNull())
    )
    invalid_df = lookup(df, invalid_ids, keys, "left_semi")
    retained_df = first_per_key(
        filter_not_null(invalid_df, *keys), keys, asc_nulls_last(*df.columns)
    )
    to_renumber_df = anti_join(invalid_df, retained_df, df.columns).orderBy(
        *asc_nulls_last(*df.columns)
    )

    max_id = df.agg(F.max(previous_id)).first()[0] or 0
    unchanged_df = (
        anti_join(df, invalid_ids, keys)
        .union(retained_df)
        .withColumn("job_id", previous_id)
    )
    return union_all(
        [number_rows(to_renumber_df, "job_id", start=max_id + 1), unchanged_df]
    )


def repair_star(facts: DataFrame, members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return facts and members with unique IDs and names, valid foreign keys and no exact duplicates."""
    id_map = _build_canonical_id_map(members)
    repaired_members = id_map.filter(F.col("member_id") == F.col("kept_id")).drop(
        "kept_id"
    )
    return _assign_unique_ids(_remap_foreign_keys(facts, id_map)), repaired_members


def init_repaired_warehouse(
    warehouse: Warehouse, facts: DataFrame, members: DataFrame
) -> DataFrame:
    """Initialize and validate a new warehouse from an earlier one's repaired data. Return the repaired facts."""
    repaired_facts, repaired_members = repair_star(facts, members)
    warehouse.adopt(repaired_members, repaired_facts)
    warehouse.validate()
    return repaired_facts
