"""Analytics for advertised and survey-reported salaries. Percentiles are exact unless noted otherwise."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talentlake.functions.numbers import (
    finite_or_null,
    is_valid_amount,
    to_double,
    written_amount,
    years_of_experience,
)
from talentlake.functions.text import answer_list
from talentlake.operators.joins import lookup
from talentlake.operators.percentiles import amount_percentiles, with_median
from talentlake.operators.ranking import asc_nulls_last, first_per_key
from talentlake.operators.shaping import filter_not_null
from talentlake.sources.parquet import materialize

# A salary is an outlier if it is above or below the country median by more than this factor.
OUTLIER_FACTOR = 4
EXPERIENCE_BAND_YEARS = 5

# Candidate salary units, most likely first, mapped to their annualization factors.
PAY_UNITS = {"yearly": 1.0, "day_rate": 220.0, "cents": 0.01}

_MONITORED_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
_QUANTILE_ACCURACY = 1000


def advertised_usd(current_adverts: DataFrame, markets: DataFrame) -> DataFrame:
    """Return adverts with a valid salary in a known market, adding the minimum salary in US dollars as `usd`."""
    with_rates = lookup(
        current_adverts,
        markets.select("search_country", "usd_rate"),
        ["search_country"],
        "inner",
    )
    return with_rates.withColumn("usd", F.col("salary_min") * F.col("usd_rate")).filter(
        is_valid_amount("usd")
    )


def _filter_valid_salaries(survey: DataFrame) -> DataFrame:
    return survey.filter(is_valid_amount("salary_yearly"))


def _with_experience_band(survey: DataFrame) -> DataFrame:
    years = years_of_experience("years_code_pro")
    return survey.withColumn("years_from", years - years % EXPERIENCE_BAND_YEARS)


def usd_by_category(current_adverts: DataFrame, markets: DataFrame) -> DataFrame:
    """Compute the distribution of current adverts' minimum salaries per category, in US dollars."""
    quantiles = {"p25_usd": 0.25, "median_usd": 0.5, "p75_usd": 0.75, "p90_usd": 0.9}
    stats = amount_percentiles(
        advertised_usd(current_adverts, markets), ["category"], "usd", quantiles
    )
    return stats.select(
        "category",
        F.col("count").alias("advert_count"),
        F.col("mean").alias("avg_usd"),
        *quantiles
    )


def find_salary_outliers(current_adverts: DataFrame) -> DataFrame:
    """Return current adverts whose salary looks like a placeholder, day rate or typo, with a `reason` column."""
    salary_min = F.col("salary_min")
    median = F.col("country_median")
    salaries = current_adverts.filter(finite_or_null(salary_min).isNotNull()).select(
        "advert_id", "search_country", "salary_min", "salary_max"
    )
    with_medians = with_median(
        materialize(salaries), ["search_country"], "salary_min", "country_median"
    )
    reason = (
        F.when(salary_min <= 0, "not_positive")
        .when(salary_min < median / OUTLIER_FACTOR, "too_low")
        .when(salary_min > median * OUTLIER_FACTOR, "too_high")
        .when(F.col("salary_max") < salary_min, "inverted")
    )
    return with_medians.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def _last_stated_pay(bronze: DataFrame) -> DataFrame:
    """Return each advert's salary range from the latest collection with a valid minimum."""
    salary_min = F.col("salary_min")
    salary_max = F.col("salary_max")
    parsed = filter_not_null(bronze, "id").withColumns(
        {
            "salary_min": written_amount(salary_min),
            "salary_max": written_amount(salary_max),
        }
    )
    valid_salaries = parsed.filter(is_valid_amount(salary_min)).select(
        F.col("id").alias("advert_id"),
        "search_country",
        "collection_date",
        salary_min.alias("stated_min"),
        F.when(is_valid_amount(salary_max), salary_max).alias("stated_max"),
    )
    order_by = [
        F.desc("collection_date"),
        *asc_nulls_last("stated_min", "stated_max", "search_country"),
    ]
    return materialize(first_per_key(valid_salaries, ["advert_id"], order_by))


def _annualize(amount_col: str) -> Column:
    """Return a struct of `unit` and annualized `pay` for the first unit that is plausible relative to `median`."""
    bounds = (F.col("median") / OUTLIER_FACTOR, F.col("median") * OUTLIER_FACTOR)
    candidates = {
        unit: F.col(amount_col) * factor for unit, factor in PAY_UNITS.items()
    }
    return F.coalesce(
        *[
            F.when(
                pay.between(*bounds),
                F.struct(F.lit(unit).alias("unit"), pay.alias("pay")),
            )
            for unit, pay in candidates.items()
        ]
    )


def yearly_pay(bronze: DataFrame, markets: DataFrame) -> DataFrame:
    """Annualize each advert's salary, recovering values that silver drops or leaves unnormalized.

    Each bound is converted using the first of `PAY_UNITS` that is plausible for its country, or is null if none is.
    Inverted bounds are swapped only after conversion. `stated_as` is the inferred unit of the original minimum.
    """
    salaries = with_median(
        _last_stated_pay(bronze), ["search_country"], "stated_min", "median"
    )
    annualized = salaries.withColumns(
        {"low": _annualize("stated_min"), "high": _annualize("stated_max")}
    )
    low, high = F.col("low.pay"), F.col("high.pay")
    yearly_min = F.when(high < low, high).otherwise(low)
    yearly_max = F.when(high < low, low).otherwise(high)
    return lookup(annualized, markets, ["search_country"]).select(
        "advert_id",
        "search_country",
        "stated_min",
        F.col("low.unit").alias("stated_as"),
        yearly_min.alias("yearly_min"),
        yearly_max.alias("yearly_max"),
        (yearly_min * F.col("usd_rate")).alias("yearly_min_usd"),
    )


def pay_changes(bronze: DataFrame) -> DataFrame:
    """Return each change in an advert's minimum salary since the previous collection with a valid value.

    If a collection has several values for an advert, the lowest is used.
    """
    valid_salaries = (
        filter_not_null(bronze, "id")
        .withColumn("salary_min", to_double("salary_min"))
        .filter(is_valid_amount("salary_min"))
    )
    grouped = valid_salaries.groupBy(F.col("id").alias("advert_id"), "collection_date")
    date_window = Window.partitionBy("advert_id").orderBy("collection_date")
    with_previous = grouped.agg(F.min("salary_min").alias("salary_min")).withColumns(
        {
            "previous_date": F.lag("collection_date").over(date_window),
            "previous_min": F.lag("salary_min").over(date_window),
        }
    )
    changed = with_previous.filter(F.col("salary_min") != F.col("previous_min"))
    return changed.withColumn("change", F.col("salary_min") / F.col("previous_min") - 1)


def compare_advertised_and_reported(
    current_adverts: DataFrame, survey: DataFrame, markets: DataFrame
) -> DataFrame:
    """Compare median advertised and survey-reported salaries per market, in US dollars."""
    advert_stats = amount_percentiles(
        advertised_usd(current_adverts, markets),
        ["search_country"],
        "usd",
        {"median": 0.5},
    )
    survey_stats = amount_percentiles(
        _filter_valid_salaries(survey), ["country"], "salary_yearly", {"median": 0.5}
    )
    advertised = advert_stats.select("search_country", "count", "median")
    reported = survey_stats.select("country", "count", "median")
    joined = (
        markets.join(
            reported.toDF("country_name", "respondent_count", "reported_median"),
            "country_name",
            "left",
        )
        .join(
            advertised.toDF("search_country", "advert_count", "advertised_median"),
            "search_country",
            "left",
        )
        .fillna(0, ["advert_count", "respondent_count"])
    )
    return joined.select(
        "search_country",
        "country_name",
        "advert_count",
        "advertised_median",
        "respondent_count",
        "reported_median",
        (F.col("advertised_median") / F.col("reported_median")).alias("ratio"),
    )


def reported_by_language(survey: DataFrame) -> DataFrame:
    """Aggregate reported salaries by country and language, with each median's ratio to the country median."""
    valid_salaries = _filter_valid_salaries(survey)
    exploded = valid_salaries.withColumn(
        "language", F.explode(answer_list("languages_used"))
    )
    language_stats = amount_percentiles(
        exploded, ["country", "language"], "salary_yearly", {"median_salary": 0.5}
    )
    country_stats = amount_percentiles(
        valid_salaries, ["country"], "salary_yearly", {"country_median": 0.5}
    )
    return lookup(
        language_stats, country_stats.select("country", "country_median"), ["country"]
    ).select(
        "country",
        "language",
        F.col("count").alias("respondent_count"),
        F.col("mean").alias("avg_salary"),
        "median_salary",
        (F.col("median_salary") / F.col("country_median")).alias("versus_country"),
    )


def reported_by_experience(survey: DataFrame) -> DataFrame:
    """Compute reported salary quartiles by country, role and five-year experience band."""
    keys = ["country", "dev_type", "years_from"]
    quantiles = {"p25_salary": 0.25, "median_salary": 0.5, "p75_salary": 0.75}
    stats = amount_percentiles(
        _with_experience_band(_filter_valid_salaries(survey)),
        keys,
        "salary_yearly",
        quantiles,
    )
    return stats.select(*keys, F.col("count").alias("respondent_count"), *quantiles)


def remote_gap(survey: DataFrame) -> DataFrame:
    """Compute quartiles of the ratio of salary to peer median, by country and work arrangement.

    Peers share a country and experience band. This controls for seniority: an arrangement available mostly to
    senior developers would otherwise appear to raise salaries.
    """
    peer_keys = ["country", "years_from"]
    keys = ["country", "remote_work"]
    salaries = with_median(
        _with_experience_band(_filter_valid_salaries(survey)),
        peer_keys,
        "salary_yearly",
        "peer_median",
    )
    ratios = salaries.select(
        *keys, (F.col("salary_yearly") / F.col("peer_median")).alias("ratio")
    )
    quantiles = {"p25_ratio": 0.25, "median_ratio": 0.5, "p75_ratio": 0.75}
    stats = amount_percentiles(
        ratios.filter(is_valid_amount("ratio")), keys, "ratio", quantiles
    )
    return stats.select(*keys, F.col("count").alias("respondent_count"), *quantiles)


def monitored_quantiles(jobs: DataFrame) -> DataFrame:
    """Compute approximate minimum salary quantiles by collection date and country, with at most 0.1% rank error."""
    quantiles = F.percentile_approx(
        "salary_min", list(_MONITORED_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    grouped = jobs.filter(finite_or_null("salary_min").isNotNull()).groupBy(
        "collection_date", "search_country"
    )
    quantile_cols = [
        quantiles[index].alias(name) for index, name in enumerate(_MONITORED_QUANTILES)
    ]
    return grouped.agg(F.count("*").alias("job_count"), *quantile_cols)
