"""Logistic regression that returns the fitted model as a column expression."""

import logging
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.sources.scratch import materialize_and_aggregate

_log = logging.getLogger(__name__)


def fit_logistic_regression(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> Column:
    """Fit the boolean ``label_col`` and return its probability as an expression over ``feature_cols``.

    Duplicate examples are aggregated into one weighted row. If either class is missing from the
    training data, logs a warning and returns a constant probability.
    """
    weighted, stats = materialize_and_aggregate(
        train_df.groupBy(
            *feature_cols, F.col(label_col).cast("int").alias("label")
        ).count(),
        total=F.expr("coalesce(sum(count), 0)"),
        positive=F.expr("coalesce(sum(count * label), 0)"),
    )
    if stats["positive"] in (0, stats["total"]):
        _log.warning(
            "%s does not vary among the examples, so its chance is constant", label_col
        )
        return F.lit(laplace_smoothed_rate(stats["positive"], stats["total"]))
    vectors = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(weighted)
    model = LogisticRegression(weightCol="count", regParam=1e-3, tol=1e-5).fit(vectors)
    terms = [
        F.col(name) * float(coef)
        for name, coef in zip(feature_cols, model.coefficients)
    ]
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))


def laplace_smoothed_rate(num_positive: int, total: int) -> float:
    """Return the positive rate with Laplace (add-one) smoothing, strictly between 0 and 1."""
    return (num_positive + 1) / (total + 2)
