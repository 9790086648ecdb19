"""Logistic regression on scalar feature columns."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, exp, lit


def fit_probability(
    train_df: DataFrame, features: list[str], label: str, reg_param: float = 1e-3
) -> Column:
    """Fit a model for the boolean `label` and return its probability as a column expression.

    The `features` must not be null. If either class is missing from the training data, no model is
    fitted and every row gets the positive label rate, smoothed towards 0.5.
    """
    num_rows, num_positive = train_df.agg(count("*"), count_if(label)).first()
    if num_positive in (0, num_rows):
        return lit((num_positive + 0.5) / (num_rows + 1))
    vectors = VectorAssembler(inputCols=features, outputCol="features").transform(
        train_df
    )
    model = LogisticRegression(regParam=reg_param, maxIter=30, tol=1e-4).fit(
        vectors.select("features", col(label).cast("double").alias("label"))
    )
    terms = (
        float(weight) * col(name) for weight, name in zip(model.coefficients, features)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
