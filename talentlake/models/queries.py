"""Entry points that train each model on a directory of input tables. Every function takes `(spark, data_dir)`."""

from pyspark.sql import DataFrame, SparkSession

from talentlake.inputs import read_cleaned, read_input
from talentlake.models import developers, recommendations
from talentlake.models.adverts import CategoryModel, SalaryModel
from talentlake.models.forecast import forecast_adverts
from talentlake.models.titles import pay_by_occupation, classify_titles
from talentlake.plans.lake import Lake
from talentlake.plans.queries import latest_adverts
from talentlake.sources.parquet import replace_table


def advert_salary_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on adverts that state a salary, and predict a salary for every advert."""
    return SalaryModel.train_and_score(
        latest_adverts(spark, data_dir), f"{Lake.fresh(spark).models}/salary"
    )


def advert_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on advert text, and predict a category for every advert."""
    return CategoryModel.train_and_score(
        latest_adverts(spark, data_dir), f"{Lake.fresh(spark).models}/category"
    )


def language_pay_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how much each language adds to a developer's pay."""
    return developers.pay_premium(read_cleaned(spark, data_dir, "survey"))


def developer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster developers by the languages they use, and save each segment's centroid and size."""
    segmented = developers.segments(read_cleaned(spark, data_dir, "survey"))
    replace_table(
        developers.segment_centres(segmented),
        f"{Lake.fresh(spark).models}/segment_centres",
    )
    return segmented


def hiring_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each search's advert count for the next four collections."""
    return forecast_adverts(read_input(spark, data_dir, "job_adverts"))


def job_title_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify job titles in any language by occupation and seniority."""
    return classify_titles(read_input(spark, data_dir, "job_adverts"))


def salary_by_occupation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate advertised pay by country, occupation and seniority."""
    title_families = job_title_families(spark, data_dir)
    markets = read_input(spark, data_dir, "job_markets")
    return pay_by_occupation(latest_adverts(spark, data_dir), title_families, markets)


def repository_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the item neighbour table, and recommend five new repositories to every developer."""
    interactions = recommendations.first_interactions(
        read_input(spark, data_dir, "event_log")
    )
    neighbours = replace_table(
        recommendations.fit_item_neighbours(interactions),
        f"{Lake.fresh(spark).models}/companions",
    )
    return recommendations.recommend(interactions, neighbours)


def recommendation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the recommender and a popularity baseline on the last two weeks of events."""
    return recommendations.backtest(
        recommendations.first_interactions(read_input(spark, data_dir, "event_log"))
    )
