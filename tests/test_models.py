"""Validate the models on holdout data or against reference solutions."""

import math
import random
from collections import Counter
from datetime import timedelta
from itertools import permutations

import numpy
import pandas
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentlake.catalog import QUERIES
from talentlake.definitions import definition
from talentlake.models import developers, queries, recommendations
from talentlake.models.adverts import CategoryModel, SalaryModel
from talentlake.models.ridge import apply_weights, fit_weights
from talentlake.models.titles import classify_titles
from talentlake.plans.queries import latest_adverts
from talentlake.sources.parquet import read_table, create_small_df
from tests.awkward import START
from tests.support import assert_rows, collect_rows, run_sql

CONTRIBUTOR_SCHEMA = "actor string, repo string, joined_at timestamp, events bigint"


def test_salary_model_beats_country_median_baseline_and_matches_after_reload(
    spark, sample_dir, lake
):
    adverts_df = latest_adverts(spark, sample_dir)
    scored_df = SalaryModel.train_and_score(adverts_df, lake.models)
    scored_pdf = scored_df.join(
        adverts_df.select("advert_id", "search_country"), "advert_id"
    ).toPandas()
    train = scored_pdf[scored_pdf.split == "train"]
    test = scored_pdf[scored_pdf.split == "test"]
    medians = test.search_country.map(
        train.groupby("search_country").salary_min.median()
    )
    model_error, baseline_error = (
        (predicted / test.salary_min - 1).abs().median()
        for predicted in (test.predicted_salary, medians)
    )
    assert model_error < 0.6 * baseline_error
    assert_rows(
        read_table(spark, f"{lake.models}/test_report"),
        [(len(test), float(model_error))],
        tolerance=0.02,
    )

    rescored_df = SalaryModel.load(lake.models).predict(
        adverts_df.drop("salary_min", "salary_max")
    )
    assert_rows(
        rescored_df.select("advert_id", "predicted_salary"),
        collect_rows(scored_df.select("advert_id", "predicted_salary")),
    )


def test_category_model_beats_majority_class_baseline(spark, sample_dir, lake):
    adverts_df = latest_adverts(spark, sample_dir)
    scored_df = CategoryModel.train_and_score(adverts_df, lake.models)
    scored_pdf = scored_df.toPandas()
    train = scored_pdf[scored_pdf.split == "train"]
    test = scored_pdf[scored_pdf.split == "test"]
    assert set(scored_pdf.predicted_category) <= set(train.category)
    assert (test.predicted_category == test.category).mean() > (
        test.category == train.category.mode()[0]
    ).mean() + 0.35
    accuracy = float((test.predicted_category == test.category).mean())
    assert_rows(
        CategoryModel.read_test_report(spark, lake.models), [(len(test), accuracy)]
    )
    rescored_df = (
        CategoryModel.load(lake.models)
        .predict(adverts_df.drop("category"))
        .select("advert_id", "predicted_category")
    )
    assert_rows(rescored_df, collect_rows(scored_df.select(*rescored_df.columns)))


@pytest.mark.parametrize(
    ("model", "wrong_label"), [(SalaryModel, 1e9), (CategoryModel, "nonsense")]
)
def test_holdout_labels_do_not_leak_into_training(
    spark, awkward_dir, lake, model, wrong_label
):
    adverts_df = latest_adverts(spark, awkward_dir)
    expected = collect_rows(
        model.train_and_score(adverts_df, lake.models).select(
            "advert_id", model.prediction
        )
    )
    assert len(expected) == adverts_df.count()
    assert all(prediction and prediction != math.inf for _, prediction in expected)
    label = F.when(F.col("advert_id") % 5 == 0, wrong_label).otherwise(
        F.col(model.target)
    )
    corrupted_df = adverts_df.withColumn(model.target, label)
    assert_rows(
        model.train_and_score(corrupted_df, lake.models).select(
            "advert_id", model.prediction
        ),
        expected,
        1e-6,
    )


@pytest.mark.parametrize("model", [SalaryModel, CategoryModel])
def test_empty_training_set_yields_null_predictions(spark, awkward_dir, lake, model):
    scored_df = model.train_and_score(
        latest_adverts(spark, awkward_dir).where("advert_id = 15"), lake.models
    )
    assert_rows(scored_df.select("split", model.prediction), [("test", None)])


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_language_pay_premium_matches_closed_form_ridge_solution(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    sql = f"SELECT pay, years, country, used FROM ({definition('survey_answers')}) WHERE pay + years NOT NULL"
    responses = [row for row in run_sql(sql, data_dir)[1] if row[2] is not None]
    features = pandas.DataFrame(
        {
            "constant": 1,
            "years": math.log1p(years),
            f"in {country}": 1,
            **{f"uses {name}": 1 for name in languages},
        }
        for _, years, country, languages in responses
    ).fillna(0)
    matrix = features.to_numpy(float)
    penalty = numpy.diag(features.columns != "constant")
    weights = numpy.linalg.solve(
        matrix.T @ matrix + penalty, matrix.T @ numpy.log([row[0] for row in responses])
    )
    expected = [
        (name.removeprefix("uses "), int(features[name].sum()), math.exp(weight))
        for name, weight in zip(features.columns, weights)
        if name.startswith("uses ")
    ]
    assert_rows(queries.language_pay_premium(spark, data_dir), expected, tolerance=1e-8)


def test_segments_are_compact_and_assign_developers_to_nearest_centroid(
    spark, sample_dir
):
    segments_pdf = queries.developer_segments(spark, sample_dir).toPandas()
    points = segments_pdf.languages.str.get_dummies(";").to_numpy()
    weights = segments_pdf.respondent_count.to_numpy()
    centroids = numpy.array(
        [
            numpy.average(
                points[segments_pdf.segment == k], 0, weights[segments_pdf.segment == k]
            )
            for k in range(6)
        ]
    )
    languages = segments_pdf.languages.str.get_dummies(";").columns
    centroids_df = developers.segment_centres(spark.createDataFrame(segments_pdf))
    sizes = [int(weights[segments_pdf.segment == k].sum()) for k in range(6)]
    assert_rows(
        centroids_df,
        [
            (k, sizes[k], language, float(x))
            for k in range(6)
            for language, x in zip(languages, centroids[k])
            if x
        ],
    )
    distances = ((points[:, None] - centroids[None]) ** 2).sum(2)
    assigned_distances = distances[
        numpy.arange(len(segments_pdf)), segments_pdf.segment
    ]
    assert (
        weights[assigned_distances <= distances.min(1) + 1e-9].sum()
        >= 0.99 * weights.sum()
    )
    assert (
        assigned_distances @ weights
        <= 0.65 * ((points - numpy.average(points, 0, weights)) ** 2).sum(1) @ weights
    )


def test_segmentation_handles_fewer_language_sets_than_clusters(spark, awkward_dir):
    sql = f"SELECT array_to_string(used, ';'), count(*) FROM ({definition('survey_answers')})"
    segments_df = queries.developer_segments(spark, awkward_dir)
    assert_rows(
        segments_df.drop("segment"),
        run_sql(f"{sql} WHERE len(used) > 0 GROUP BY 1", awkward_dir)[1],
    )
    assert segments_df.where("segment NOT BETWEEN 0 AND 5").isEmpty()


def test_multilingual_titles_map_to_expected_occupation(spark, sample_dir):
    occupations = {
        "ingénieur données": "data engineer",
        "data platform engineer": "data engineer",
        "softwareentwickler": "software engineer",
        "ingénieur logiciel": "software engineer",
        "datenanalyst": "data analyst",
        "python ontwikkelaar": "python developer",
        "développeur backend": "backend developer",
        "ml engineer": "machine learning engineer",
        "applied scientist": "data scientist",
    }
    titles = queries.job_title_families(spark, sample_dir).collect()
    matches = [
        row.family == family
        for row in titles
        for base_title, family in occupations.items()
        if base_title in row.job_title
    ]
    assert len(matches) > 100
    assert sum(matches) >= 0.98 * len(matches)


def test_single_search_result_yields_low_confidence(spark):
    adverts_df = create_small_df(
        spark,
        [(1, "Nurse", "data analyst")],
        "id int, title string, search_query string",
    )
    assert classify_titles(adverts_df).first().confidence < 0.5


def test_rare_title_is_classified_by_tokens_despite_noisy_search_query(spark):
    search_results = [("Data Analyst", "data analyst")] * 9 + [
        ("Lead Engineer", "software engineer")
    ] * 9
    search_results += [
        (" Sr. Analyst ", "software engineer"),
        ("--", "data analyst"),
        (None, "data analyst"),
    ]
    rows = [(advert_id, *result) for advert_id, result in enumerate(search_results)]
    adverts_df = create_small_df(
        spark, rows, "id int, title string, search_query string"
    )
    expected = [
        ("data analyst", "data analyst", "regular", 9),
        ("lead engineer", "software engineer", "lead", 9),
        ("sr. analyst", "data analyst", "senior", 1),
        ("--", None, "regular", 1),
    ]
    assert_rows(classify_titles(adverts_df).drop("confidence"), expected)


def test_salary_by_occupation_aggregates_titles_by_family(spark, awkward_dir):
    french_row = ("fr", "data engineer", "regular", 7, 31250.0, 50000.0, 50000.0)
    untitled_row = ("gb", None, "regular", 1, 90000.0, 90000.0, 90000.0)
    assert_rows(
        queries.salary_by_occupation(spark, awkward_dir), [french_row, untitled_row]
    )


def test_recommendations_exclude_seen_repos_and_fall_back_to_popularity(spark):
    histories = {"ann": "ab", "bob": "ab", "cy": "a", "di": "z", "ed": "z", "flo": "q"}
    rows = [
        (actor, repo, START, 1) for actor, repos in histories.items() for repo in repos
    ]
    interactions_df = create_small_df(spark, rows, CONTRIBUTOR_SCHEMA)
    recommendations_df = recommendations.recommend(
        interactions_df, recommendations.fit_item_neighbours(interactions_df), k=2
    )
    assert_rows(
        recommendations_df.where("actor_login = 'cy'"),
        [("cy", 1, "b", 2 / 6, "a"), ("cy", 2, "z", 2 / 9, None)],
    )
    assert all(
        row.repo_name not in histories[row.actor_login]
        for row in recommendations_df.collect()
    )
    assert recommendations_df.count() == 2 * len(histories)


def test_recommendations_match_brute_force_including_high_degree_actors(spark):
    rng = random.Random(5)
    repos = [f"r{i:02}" for i in range(60)]
    sizes = [60, 59, 55, 40, 20, 9, *[rng.randint(1, 6) for _ in range(50)]]
    histories = {
        f"p{actor}": rng.sample(repos[: max(size, 25)], size)
        for actor, size in enumerate(sizes)
    }
    primary_repos = {actor: rng.choice(history) for actor, history in histories.items()}
    rows = [
        (actor, repo, START + timedelta(day), 9 if repo == primary_repos[actor] else 1)
        for actor, history in histories.items()
        for day, repo in enumerate(history)
    ]
    interactions_df = create_small_df(spark, rows, CONTRIBUTOR_SCHEMA)

    actor_counts, cooccurrences = Counter(), Counter()
    for actor, history in histories.items():
        actor_counts.update([*history, ""])
        cooccurrences.update(("", repo) for repo in history)
        for (i, source), (j, repo) in permutations(enumerate(history), 2):
            cooccurrences[source, repo] += (i - j).bit_count() == 1 or primary_repos[
                actor
            ] in (source, repo)
    expected = []
    for actor, history in histories.items():
        candidates = {
            repo: max(
                (cooccurrences[seed, repo] / (actor_counts[seed] + 3), seed)
                for seed in [*history, ""]
            )
            for repo in repos
        }
        top_repos = sorted(
            candidates.keys() - history, key=lambda repo: (-candidates[repo][0], repo)
        )[:2]
        expected += [
            (actor, rank, repo, candidates[repo][0], candidates[repo][1] or None)
            for rank, repo in enumerate(top_repos, 1)
        ]
    assert_rows(
        recommendations.recommend(
            interactions_df, recommendations.fit_item_neighbours(interactions_df), k=2
        ),
        expected,
    )


def test_recommendations_beat_popularity_baseline_in_backtest(spark, sample_dir):
    hit_rates = {
        row.method: row.hit_rate
        for row in queries.recommendation_backtest(spark, sample_dir).collect()
    }
    assert hit_rates["companions"] > 1.5 * hit_rates["popularity"] > 0


@pytest.mark.parametrize(
    "name",
    [
        "advert_salary_model",
        "advert_category_model",
        "language_pay_premium",
        "developer_segments",
        "job_title_families",
        "salary_by_occupation",
        "repository_recommendations",
    ],
)
def test_empty_tables_yield_empty_results(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).isEmpty()


def test_rare_company_predicts_category_with_large_vocabulary(spark, lake):
    filler = [" ".join(f"w{i}x{j}" for j in range(27_000)) for i in range(10)]
    rows = [(5 * n + 1, "job", filler[n % 10], "Big", "it") for n in range(20)]
    rows += [
        (201, "job", filler[0], "Rare", "law"),
        (205, "job", None, "Rare", None),
        (210, "job", None, "New", None),
    ]
    schema = "advert_id bigint, job_title string, description string, company string, category string"
    adverts_df = create_small_df(spark, rows, schema).withColumn(
        "search_country", F.lit("fr")
    )
    scored_df = CategoryModel.train_and_score(adverts_df, lake.models).where(
        "split = 'unlabelled'"
    )
    assert_rows(
        scored_df.select("advert_id", "predicted_category"), [(205, "law"), (210, "it")]
    )
    assert (
        CategoryModel.load(lake.models).learnt.select("term").distinct().count() > 2**18
    )


def test_salary_model_has_enough_hash_buckets_and_converges(spark, sample_dir, lake):
    train_df = (
        latest_adverts(spark, sample_dir)
        .where(SalaryModel._is_known())
        .withColumn("terms", SalaryModel._terms())
    )
    hasher, regression = SalaryModel._fit(train_df, lake.models).stages
    assert (
        hasher.getNumFeatures()
        >= 16 * train_df.select(F.explode("terms")).distinct().count()
    )
    *_, previous_loss, final_loss = regression.summary.objectiveHistory
    assert regression.summary.totalIterations < regression.getMaxIter()
    assert previous_loss - final_loss < 1e-4 * final_loss


def make_adverts_df(spark, num_companies: int):
    """Build five adverts with identical features per company, one held out. Odd-numbered companies pay double."""
    company_id = F.floor(F.col("id") / 5)
    constant_columns = (
        "job_title",
        "search_country",
        "location",
        "category",
        "contract_type",
        "contract_time",
    )
    return spark.range(5 * num_companies).select(
        F.col("id").alias("advert_id"),
        company_id.cast("string").alias("company"),
        (30_000.0 * (1 + company_id % 2)).alias("salary_min"),
        *[F.lit("same").alias(name) for name in constant_columns],
    )


def test_salary_model_stores_per_company_weights_in_table_at_high_cardinality(
    spark, lake
):
    adverts_df = make_adverts_df(spark, 20_000)
    scored_df = SalaryModel.train_and_score(adverts_df, lake.models)
    labels = numpy.log([30_000, 60_000] * 40_000)
    shrinkage_estimates = labels.mean() + (labels[:2] - labels.mean()) * 4 / (
        4 + 1 / labels.std(ddof=1)
    )
    low, high = numpy.exp(shrinkage_estimates).tolist()
    ranges_df = scored_df.groupBy("salary_min").agg(
        F.count("*"), F.min("predicted_salary"), F.max("predicted_salary")
    )
    assert_rows(
        ranges_df, [(30_000.0, 50_000, low, low), (60_000.0, 50_000, high, high)]
    )

    loaded_model = SalaryModel.load(lake.models)
    assert loaded_model.learnt.count() == 20_000 + 7
    first_advert_df = adverts_df.where("advert_id = 0").drop("salary_min")
    rescored_df = loaded_model.predict(
        first_advert_df.union(first_advert_df).union(
            first_advert_df.withColumn("company", F.lit("new"))
        )
    )
    expected = [("0", low), ("0", low), ("new", math.exp(labels.mean()))]
    assert_rows(rescored_df.select("company", "predicted_salary"), expected)


def test_vector_and_table_salary_models_match_and_overwrite_each_other(
    spark, lake, monkeypatch
):
    adverts_df = make_adverts_df(spark, 3)
    columns = ("advert_id", "predicted_salary")
    expected = collect_rows(
        SalaryModel.train_and_score(adverts_df, lake.models).select(*columns)
    )
    for vector_slots in (0, SalaryModel._VECTOR_SLOTS):
        monkeypatch.setattr(SalaryModel, "_VECTOR_SLOTS", vector_slots)
        SalaryModel.train_and_score(adverts_df, lake.models)
        loaded_model = SalaryModel.load(lake.models)
        assert isinstance(loaded_model.learnt, DataFrame) == (vector_slots == 0)
        assert_rows(
            loaded_model.predict(adverts_df).select(*columns), expected, tolerance=1e-4
        )


def test_fit_weights_across_blocks_matches_closed_form_ridge_solution(
    spark, as_on_a_cluster
):
    rng, terms = random.Random(3), list("abcdefg")
    rows = [
        (row_id, rng.choices(terms, k=rng.randint(0, 5)), rng.gauss(10, 1))
        for row_id in range(200)
    ]
    train_df = create_small_df(spark, rows, "id int, terms array<string>, label double")
    matrix = numpy.array(
        [[1, *(term in row_terms for term in terms)] for _, row_terms, _ in rows], float
    )
    penalty = numpy.diag([0, *[2.0] * len(terms)])
    weights = numpy.linalg.solve(
        matrix.T @ matrix + penalty, matrix.T @ [label for *_, label in rows]
    )
    scored_df = apply_weights(
        train_df, fit_weights(train_df, penalty=2.0, tolerance=1e-12, block_terms=20)
    )
    assert_rows(
        scored_df.select("id", "prediction"), enumerate((matrix @ weights).tolist())
    )


@pytest.mark.parametrize("labels", [[2.0], [2.0, 2.0], [1.0, 3.0]])
def test_uninformative_features_predict_label_mean(spark, labels):
    train_df = create_small_df(
        spark, [(["a"], label) for label in labels], "terms array<string>, label double"
    )
    scored_df = apply_weights(
        train_df, fit_weights(train_df, penalty=1.0, tolerance=1e-4)
    )
    assert_rows(scored_df, [(label, 2.0) for label in labels])


def test_interactions_with_invalid_timestamps_are_retained(spark):
    rows = [
        ("ann", "a", "soon"),
        ("bob", "a", "2025-05-05"),
        ("bob", "b", None),
        ("cy", "c", "2025-05-05"),
    ]
    events_df = create_small_df(
        spark, rows, "actor_login string, repo_name string, created_at string"
    )
    interactions_df = recommendations.first_interactions(events_df)
    recommendations_df = recommendations.recommend(
        interactions_df, recommendations.fit_item_neighbours(interactions_df)
    ).where("actor_login != 'cy'")
    assert_rows(
        recommendations_df.select(*recommendations_df.columns[:3]),
        [("ann", 1, "b"), ("ann", 2, "c"), ("bob", 1, "c")],
    )
