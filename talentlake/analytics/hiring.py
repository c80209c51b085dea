"""Reports on the warehouse's job fact table. Facts are aggregated by id before dimension names are joined."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talentlake.functions.numbers import finite_or_null
from talentlake.functions.times import to_instant, utc_date
from talentlake.operators.ranking import top_k_per_key
from talentlake.operators.shaping import filter_not_null
from talentlake.plans.star import with_names


def cube(facts: DataFrame, dim_members: DataFrame) -> DataFrame:
    """Cube job count, company count and mean minimum salary over category, contract type and working time.

    `rolled_up` is the grouping id bitmask: 4, 2 and 1 are set when the respective dimension is rolled up.
    """
    salary = finite_or_null("salary_min")
    partial_aggs = facts.groupBy(
        "category_id", "contract_type", "contract_time", "company_id"
    ).agg(
        F.count("*").alias("jobs"),
        F.sum(salary).alias("pay"),
        F.count(salary).alias("paid_jobs"),
    )
    dimensions = ["category", "contract_type", "contract_time"]
    cubed = with_names(partial_aggs, dim_members, ["category"]).cube(*dimensions)
    return cubed.agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.sum("jobs").alias("job_count"),
        F.count_distinct("company_id").alias("company_count"),
        F.try_divide(F.sum("pay"), F.sum("paid_jobs")).alias("avg_salary_min"),
    ).select("rolled_up", *dimensions, "job_count", "company_count", "avg_salary_min")


def top_employers(facts: DataFrame, dim_members: DataFrame, k: int = 3) -> DataFrame:
    """Return the top `k` companies by job count in each location, with their share of its jobs."""
    counts_by_id = with_names(
        facts.groupBy("location_id", "company_id").count(),
        dim_members,
        ["company", "location"],
    )
    by_employer = filter_not_null(counts_by_id, "location", "company").groupBy(
        "location", "company"
    )
    counts = by_employer.agg(F.sum("count").alias("job_count"))
    location_totals = counts.groupBy("location").agg(
        F.sum("job_count").alias("location_jobs")
    )
    top_companies = top_k_per_key(
        counts,
        ["location"],
        [F.desc("job_count"), F.asc("company")],
        k,
        "employer_rank",
    )
    share = (F.col("job_count") / F.col("location_jobs")).alias("job_share")
    return top_companies.join(location_totals, "location").select(
        "location", "employer_rank", "company", "job_count", share
    )


def monthly_trend(facts: DataFrame, dim_members: DataFrame) -> DataFrame:
    """Count jobs per category and UTC month, zero-filling gaps, with a growth ratio and three-month moving average."""
    month = F.trunc(utc_date(to_instant("created_at")), "month").alias("month")
    counts_by_id = facts.groupBy("category_id", month).count()
    by_month = with_names(
        filter_not_null(counts_by_id, "month"), dim_members, ["category"]
    ).groupBy("category", "month")
    counts = by_month.agg(F.sum("count").alias("count"))

    next_month = F.lead("month").over(Window.partitionBy("category").orderBy("month"))
    month_ranges = counts.withColumn(
        "until", F.coalesce(F.add_months(next_month, -1), "month")
    )
    gap_filled = month_ranges.withColumn(
        "month_start",
        F.explode(F.sequence("month", "until", F.expr("INTERVAL 1 MONTH"))),
    )
    job_count = (
        F.when(F.col("month_start") == F.col("month"), F.col("count"))
        .otherwise(0)
        .alias("job_count")
    )
    category_window = Window.partitionBy("category").orderBy("month_start")
    return gap_filled.select("category", "month_start", job_count).withColumns(
        {
            "growth": F.try_divide(
                "job_count", F.lag("job_count").over(category_window)
            ),
            "avg_3_months": F.avg("job_count").over(category_window.rowsBetween(-2, 0)),
        }
    )
