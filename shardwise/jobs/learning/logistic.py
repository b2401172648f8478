"""Logistic regression with an L2 penalty on the unscaled weights."""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import aggregate, exp, lit, zip_with

from shardwise.jobs.learning.vectors import load_vectors


@dataclass(frozen=True)
class LogisticModel:
    """A fitted model. Scoring is a column expression, usable in any batch or streaming query."""

    intercept: float
    weights: list[float]

    def probability(self, features: Column | str) -> Column:
        """Return the predicted probability of label 1 for a feature array."""
        terms = zip_with(
            features, lit(self.weights), lambda value, weight: value * weight
        )
        margin = aggregate(terms, lit(self.intercept), lambda acc, term: acc + term)
        return 1 / (1 + exp(-margin))


def fit_logistic(vectors: DataFrame, l2_penalty: float = 0.005) -> LogisticModel | None:
    """Fit a model minimizing mean log loss plus ``l2_penalty`` times the sum of squared weights.

    Trains on records labelled 0 or 1. Returns ``None`` if a class is missing, as no optimum exists.
    """
    labelled = vectors.filter("label IN (0, 1)")
    if labelled.select("label").distinct().count() < 2:
        return None
    # MLlib scales the L2 term by 1/2, so double the penalty to compensate.
    estimator = LogisticRegression(
        regParam=2 * l2_penalty, standardization=False, tol=1e-13, maxIter=1000
    )
    model = estimator.fit(
        labelled.select("label", array_to_vector("v").alias("features"))
    )
    return LogisticModel(model.intercept, model.coefficients.toArray().tolist())


def logistic_regression_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of label 1 per valid ``vector_pairs`` record, labelled or not."""
    vectors = load_vectors(spark, data_dir)
    model = fit_logistic(vectors)
    if model is None:
        return spark.createDataFrame([], "vector_id bigint, probability double")
    return vectors.select("vector_id", model.probability("v").alias("probability"))
