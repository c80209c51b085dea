"""Models that impute an advert's missing salary or category.

Adverts whose id is divisible by five are held out. Their labels are used only for the test report.
"""

import logging
import math
from abc import ABC, abstractmethod
from typing import Self

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlake.functions.numbers import is_valid_amount
from talentlake.functions.text import words
from talentlake.models.ridge import apply_weights, fit_weights
from talentlake.operators.joins import lookup
from talentlake.operators.shaping import repartition_for_expansion
from talentlake.sources import files
from talentlake.sources.parquet import materialize, read_table, replace_table

_log = logging.getLogger(__name__)


def _term(prefix: str, *values: Column | str) -> Column:
    return F.concat_ws("=", F.lit(prefix), *values)


def _title_terms() -> Column:
    return F.transform(
        words(F.coalesce("job_title", F.lit(""))), lambda word: _term("title", word)
    )


class AdvertModel(ABC):
    """Base class for models of current adverts. Without training data, `learnt` is None and predictions are null."""

    target: str
    prediction: str
    prediction_type: str

    def __init__(self, fitted_model: PipelineModel | DataFrame | None):
        self.learnt = fitted_model

    @classmethod
    @abstractmethod
    def load(cls, path: str) -> Self:
        """Load the model that `train_and_score` saved under `path`."""

    @classmethod
    def train_and_score(cls, adverts: DataFrame, path: str) -> DataFrame:
        """Fit on the training split and return every advert's `split`, target and prediction.

        The model, predictions and test report are written under `path`.
        """
        train_or_test = F.when(F.col("advert_id") % 5 == 0, "test").otherwise("train")
        split = (
            F.when(cls._is_known(), train_or_test)
            .otherwise("unlabelled")
            .alias("split")
        )
        labelled = adverts.withColumns(
            {cls.target: cls._target(), "terms": cls._terms()}
        )
        examples = materialize(
            labelled.select("advert_id", split, cls.target, "search_country", "terms")
        )
        train_df = examples.filter(F.col("split") == "train")
        model = cls(None if train_df.isEmpty() else cls._fit(train_df, f"{path}/model"))
        predictions = replace_table(
            model._score(examples).drop("search_country"), f"{path}/predictions"
        )
        report = predictions.filter(F.col("split") == "test").agg(
            F.count("*").alias("test_adverts"), cls._quality()
        )
        _log.info(
            "%s: %s",
            cls.__name__,
            replace_table(report, f"{path}/test_report").first().asDict(),
        )
        return predictions

    @staticmethod
    def read_test_report(spark: SparkSession, path: str) -> DataFrame:
        """Read the test set metrics of the model saved under `path`."""
        return read_table(spark, f"{path}/test_report")

    def predict(self, adverts: DataFrame) -> DataFrame:
        """Add the prediction column. The input must have one row per `advert_id`."""
        return self._score(adverts.withColumn("terms", self._terms()))

    def _score(self, examples: DataFrame) -> DataFrame:
        passthrough_cols = examples.drop("terms").columns
        if self.learnt is None:
            return examples.select(
                *passthrough_cols,
                F.lit(None).cast(self.prediction_type).alias(self.prediction),
            )
        return self._apply(examples).select(*passthrough_cols, self.prediction)

    @staticmethod
    @abstractmethod
    def _target() -> Column:
        """Return the target column expression."""

    @staticmethod
    @abstractmethod
    def _is_known() -> Column:
        """Return a predicate for adverts with a valid label."""

    @staticmethod
    @abstractmethod
    def _terms() -> Column:
        """Return an advert's features as an array of strings."""

    @staticmethod
    @abstractmethod
    def _fit(train_df: DataFrame, path: str) -> PipelineModel | DataFrame:
        """Fit a model that predicts the target from `terms`, and save it to `path`."""

    @abstractmethod
    def _apply(self, examples: DataFrame) -> DataFrame:
        """Add the prediction computed from each row's `terms`."""

    @staticmethod
    @abstractmethod
    def _quality() -> Column:
        """Return the evaluation metric as an aggregate over the test predictions."""


class SalaryModel(AdvertModel):
    """Ridge regression of log minimum salary, in local currency, on title, location, employer and contract.

    MLlib holds dozens of weight-sized vectors in one process, so it only handles small vocabularies. Employer and
    location cardinality grows with the data, so larger vocabularies use the same regression with weights in a table.
    """

    target, prediction, prediction_type = "salary_min", "predicted_salary", "double"

    # Clip training outliers, such as day rates and typos, to within this factor of the country median.
    PLAUSIBLE_FACTOR = 2.5
    _LARGEST_EXPONENT = 700.0

    # Hash buckets per distinct term, which keeps the collision rate constant as the vocabulary grows.
    _SLOTS_PER_TERM = 16
    # Maximum length of a weight vector fitted with MLlib (2 MiB).
    _VECTOR_SLOTS = 2**18
    # Train until the loss converges to this relative tolerance, with no iteration limit.
    _TOLERANCE, _NO_LIMIT = 1e-4, 2**31 - 1

    @classmethod
    def load(cls, path: str) -> Self:
        spark = SparkSession.active()
        model_path = f"{path}/model"
        return cls(
            PipelineModel.load(model_path)
            if files.exists(spark, f"{model_path}/metadata")
            else read_table(spark, model_path)
        )

    @staticmethod
    def _target() -> Column:
        return F.col("salary_min")

    @staticmethod
    def _is_known() -> Column:
        return is_valid_amount("salary_min")

    @staticmethod
    def _terms() -> Column:
        categorical_cols = (
            "search_country",
            "location",
            "company",
            "category",
            "contract_type",
            "contract_time",
        )
        return F.concat(
            _title_terms(),
            F.array(*[_term(name, F.lower(name)) for name in categorical_cols]),
        )

    @staticmethod
    def _fit(train_df: DataFrame, path: str) -> PipelineModel | DataFrame:
        log_salary = F.log("salary_min")
        max_deviation = math.log(SalaryModel.PLAUSIBLE_FACTOR)
        medians = materialize(
            train_df.groupBy("search_country").agg(
                F.percentile_approx(log_salary, 0.5).alias("usual")
            )
        )
        label = F.least(
            F.greatest(log_salary, F.col("usual") - max_deviation),
            F.col("usual") + max_deviation,
        )
        examples = materialize(
            lookup(train_df, medians, ["search_country"]).select(
                "terms", label.alias("label")
            )
        )
        num_features = (
            SalaryModel._SLOTS_PER_TERM
            * examples.select(F.explode("terms")).distinct().count()
        )
        if num_features > SalaryModel._VECTOR_SLOTS:
            # MLlib divides its penalty by the labels' standard deviation, so this is the same loss as below.
            penalty = 1 / (examples.agg(F.stddev("label")).first()[0] or 1)
            return replace_table(
                fit_weights(examples, penalty, SalaryModel._TOLERANCE), path
            )
        hashing_tf = HashingTF(
            inputCol="terms",
            outputCol="features",
            numFeatures=num_features,
            binary=True,
        )
        regression = LinearRegression(
            solver="l-bfgs", regParam=1 / examples.count(), standardization=False
        )
        regression.setTol(SalaryModel._TOLERANCE).setMaxIter(SalaryModel._NO_LIMIT)
        model = Pipeline(stages=[hashing_tf, regression]).fit(examples)
        model.write().overwrite().save(path)
        return model

    def _apply(self, examples: DataFrame) -> DataFrame:
        max_exponent = F.lit(self._LARGEST_EXPONENT)
        salary = F.exp(F.least(F.greatest("prediction", -max_exponent), max_exponent))
        is_table = isinstance(self.learnt, DataFrame)
        scored = (
            apply_weights(examples, self.learnt)
            if is_table
            else self.learnt.transform(examples)
        )
        return scored.withColumn(self.prediction, salary)

    @staticmethod
    def _quality() -> Column:
        relative_error = F.abs(F.col("predicted_salary") / F.col("salary_min") - 1)
        return F.percentile_approx(relative_error, 0.5).alias("median_relative_error")


class CategoryModel(AdvertModel):
    """Naive Bayes classifier over title words, description words and company.

    The model is a table of `term`, `category` and `weight` applied with a join, so it needs no frequency threshold or
    cardinality limit. Each category's term distribution is smoothed with the global one. An unseen term then has the
    same penalty in every category and needs no row. Priors are stored under the empty term, which every advert has.
    """

    target, prediction, prediction_type = "category", "predicted_category", "string"

    # Weight of the global term distribution in each category's smoothed distribution.
    SMOOTHING = 0.05

    @classmethod
    def load(cls, path: str) -> Self:
        return cls(read_table(SparkSession.active(), f"{path}/model"))

    @staticmethod
    def _target() -> Column:
        return F.nullif(F.lower("category"), F.lit(""))

    @staticmethod
    def _is_known() -> Column:
        return F.col("category").isNotNull()

    @staticmethod
    def _terms() -> Column:
        description = words(F.lower(F.coalesce("description", F.lit(""))))
        return F.array_distinct(
            F.concat(
                _title_terms(),
                description,
                F.array(_term("company", F.lower("company"))),
            )
        )

    @staticmethod
    def _fit(train_df: DataFrame, path: str) -> DataFrame:
        counts = materialize(
            train_df.select(F.explode("terms").alias("term"), "category")
            .groupBy(1, 2)
            .count()
        )
        total = counts.agg(F.sum("count")).first()[0]
        with_totals = counts
        for key in ("term", "category"):
            with_totals = lookup(
                with_totals,
                counts.groupBy(key).agg(F.sum("count").alias(f"of_{key}")),
                [key],
            )
        lift = F.col("count") / F.col("of_category") / (F.col("of_term") / total)
        weights = with_totals.select(
            "term",
            "category",
            F.log1p(lift * (1 / CategoryModel.SMOOTHING - 1)).alias("weight"),
        )
        priors = train_df.groupBy(F.lit("").alias("term"), "category").agg(
            F.log(F.count("*"))
        )
        return replace_table(weights.union(priors), path)

    def _apply(self, examples: DataFrame) -> DataFrame:
        terms = repartition_for_expansion(
            examples.select("advert_id", "terms")
        ).withColumn("term", F.explode(F.array_append("terms", "")))
        weighted_terms = lookup(terms.drop("terms"), self.learnt, ["term"], "inner")
        scores = weighted_terms.groupBy("advert_id", "category").agg(
            F.round(F.sum("weight"), 9).alias("score")
        )
        top_category = F.min(F.struct(-F.col("score"), "category"))["category"].alias(
            self.prediction
        )
        return lookup(
            examples, scores.groupBy("advert_id").agg(top_category), ["advert_id"]
        )

    @staticmethod
    def _quality() -> Column:
        return F.avg(
            (F.col("predicted_category") == F.col("category")).cast("double")
        ).alias("accuracy")


ADVERT_MODELS: dict[str, type[AdvertModel]] = {
    "salary": SalaryModel,
    "category": CategoryModel,
}
