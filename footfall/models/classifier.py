"""Shared helpers for supervised models: a visitor train/test split and logistic regression robust to small samples."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, lit, right

# User ids are random hex strings, so these suffixes select a quarter of the visitors.
HELD_OUT_SUFFIXES = ("0", "1", "2", "3")

# L2 penalty on the standardised coefficients, relative to the loss summed over all examples.
RIDGE_PENALTY = 5

# Round scores so they don't depend on the order in which tasks sum gradients.
SCORE_DIGITS = 6


def is_held_out() -> Column:
    """Return whether a visitor is held out of training for model evaluation."""
    return right("user_id", lit(1)).isin(*HELD_OUT_SUFFIXES)


def fit_probability(
    examples: DataFrame,
    label_col: str,
    features: Sequence[Column],
    weight: Column | None = None,
) -> Column:
    """Fit a logistic regression and return its predicted probability as a column expression.

    The ridge penalty doesn't scale with the number of examples, so it only matters for small training sets. Unless
    both classes are present, no model is fitted and every row gets the same smoothed base rate.
    """
    train_df = examples.select(
        col(label_col).cast("double").alias("label"),
        (lit(1) if weight is None else weight).cast("double").alias("weight"),
        array_to_vector(array(*(feature.cast("double") for feature in features))).alias(
            "features"
        ),
    )
    positive, total = (
        value or 0
        for value in train_df.selectExpr("sum(weight * label)", "sum(weight)").first()
    )
    if positive in (0, total):
        return lit((positive + 1) / (total + 2))
    model = LogisticRegression(
        weightCol="weight", regParam=RIDGE_PENALTY / total, maxIter=40, tol=1e-4
    ).fit(train_df)
    coefficients = model.coefficients.toArray().tolist()
    terms = (
        coef * feature.cast("double")
        for coef, feature in zip(coefficients, features, strict=True)
    )
    return F.round(1 / (1 + exp(-sum(terms, lit(model.intercept)))), SCORE_DIGITS)
