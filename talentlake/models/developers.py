"""Models of survey responses: pay premium by language and developer segmentation."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentlake.functions.numbers import is_valid_amount, years_of_experience
from talentlake.functions.text import answer_list
from talentlake.operators.shaping import filter_not_null
from talentlake.session import map_concurrently
from talentlake.sources.parquet import (
    cached,
    create_empty_df,
    materialize,
    create_small_df,
)

# Cap the vocabulary size, because a model has one weight per distinct answer and is sent to every task.
MAX_TERMS = 2_000_000

# Language names never contain `;`, so this prefix prevents collisions between country and language terms.
_COUNTRY_MARKER = ";"


def _fit_binary_vectorizer(
    df: DataFrame, input_col: str, output_col: str
) -> CountVectorizerModel:
    """Fit a multi-hot vectorizer on `input_col`. Raise rather than truncate if there are over `MAX_TERMS` terms."""
    model = CountVectorizer(
        inputCol=input_col, outputCol=output_col, binary=True, vocabSize=MAX_TERMS + 1
    ).fit(df)
    if len(model.vocabulary) > MAX_TERMS:
        raise ValueError(
            f"The responses hold more than {MAX_TERMS} different languages and countries"
        )
    return model


def pay_premium(survey: DataFrame) -> DataFrame:
    """Estimate each language's pay multiplier, controlling for country, experience and other languages.

    Fit a ridge regression on log salary with an unpenalised intercept.
    """
    parsed = survey.filter(is_valid_amount("salary_yearly")).select(
        F.log("salary_yearly").alias("label"),
        F.log1p(years_of_experience("years_code_pro")).alias("experience"),
        answer_list("languages_used").alias("languages"),
        F.concat(F.lit(_COUNTRY_MARKER), "country").alias("country"),
    )
    responses = materialize(filter_not_null(parsed, "experience", "country"))
    by_language = responses.select(F.explode("languages").alias("language")).groupBy(
        "language"
    )
    counts = by_language.agg(F.count("*").alias("respondent_count"))
    num_responses, label_stddev = responses.agg(
        F.count("*"), F.stddev_pop("label")
    ).first()
    if not label_stddev:
        return counts.withColumn("pay_factor", F.lit(1.0))

    examples = responses.withColumn(
        "terms", F.array_append("languages", F.col("country"))
    )
    vectorizer = _fit_binary_vectorizer(examples, "terms", "indicators")
    assembler = VectorAssembler(
        inputCols=["indicators", "experience"], outputCol="features"
    )
    # Spark averages the loss and divides the penalty by the label's standard deviation; `regParam` cancels both.
    ridge = LinearRegression(
        regParam=label_stddev / num_responses,
        standardization=False,
        tol=1e-14,
        maxIter=2000,
    )
    model = ridge.fit(assembler.transform(vectorizer.transform(examples)))
    weights = list(zip(vectorizer.vocabulary, model.coefficients.toArray().tolist()))
    weighted = counts.join(
        create_small_df(survey.sparkSession, weights, "language string, weight double"),
        "language",
    )
    return weighted.select(
        "language", "respondent_count", F.exp("weight").alias("pay_factor")
    )


def segments(survey: DataFrame, k: int = 6, num_runs: int = 3) -> DataFrame:
    """Return each distinct language set with its respondent count and k-means `segment`.

    Identical sets form one weighted point. The lowest-cost model of `num_runs` differently seeded runs is used.
    """
    counts = survey.groupBy(answer_list("languages_used").alias("members")).agg(
        F.count("*").alias("respondent_count")
    )
    language_sets = materialize(counts).filter(F.size("members") > 0)
    if language_sets.isEmpty():
        return create_empty_df(
            survey.sparkSession,
            "languages string, respondent_count bigint, segment int",
        )

    points = _fit_binary_vectorizer(language_sets, "members", "features").transform(
        language_sets
    )
    kmeans = KMeans(k=k, weightCol="respondent_count", maxIter=100, tol=0.01)
    with cached(points):
        models = map_concurrently(
            survey.sparkSession,
            range(num_runs),
            lambda seed: kmeans.fit(points, {kmeans.seed: seed}),
        )
    best_model = min(models.values(), key=lambda model: model.summary.trainingCost)
    return best_model.transform(points).select(
        F.array_join("members", ";").alias("languages"),
        "respondent_count",
        F.col("prediction").alias("segment"),
    )


def segment_centres(segmented: DataFrame) -> DataFrame:
    """Return each segment's size and centroid, expressed as the `share` of its respondents using each language."""
    respondent_total = F.sum("respondent_count")
    sizes = segmented.groupBy("segment").agg(respondent_total.alias("segment_size"))
    exploded = segmented.withColumn("language", F.explode(F.split("languages", ";")))
    counts = (
        exploded.groupBy("segment", "language")
        .agg(respondent_total.alias("users"))
        .join(sizes, "segment")
    )
    return counts.select(
        "segment",
        "segment_size",
        "language",
        (F.col("users") / F.col("segment_size")).alias("share"),
    )
