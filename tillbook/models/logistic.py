"""Logistic regression that returns its prediction as a plain column expression."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, greatest, lit, log1p, rint

from tillbook.sources.scratch import materialize


def clipped_log1p(value: Column | str) -> Column:
    """Return ln(1 + value), with negative values clipped to 0."""
    return log1p(greatest(value, lit(0)).cast("double"))


def fit_logistic_regression(
    examples: DataFrame, features: Sequence[Column], label: Column, grid: float = 0.05
) -> Column:
    """Fit a model for a boolean label and return its predicted probability as a column.

    All examples are used, but features are rounded to multiples of `grid` and identical examples
    are merged into one weighted row, so the cost of each optimiser pass grows far more slowly than
    the data. With fewer than two classes, returns the smoothed positive rate as a constant.
    """
    numeric_features = [feature.cast("double") for feature in features]
    quantised = array(*(rint(feature / grid) * grid for feature in numeric_features))
    weighted_examples = materialize(
        examples.groupBy(quantised.alias("point"), label.alias("outcome")).count()
    )
    class_counts = dict(weighted_examples.groupBy("outcome").sum("count").collect())
    if len(class_counts) < 2:
        return lit((class_counts.get(True, 0) + 1) / (sum(class_counts.values()) + 2))

    train_df = weighted_examples.withColumns(
        {"features": array_to_vector("point"), "label": col("outcome").cast("double")}
    )
    estimator = LogisticRegression(
        weightCol="count", regParam=0.001, maxIter=30, tol=1e-4
    )
    model = estimator.fit(train_df)
    weights = model.coefficients.toArray().tolist()
    log_odds = sum(
        (weight * feature for weight, feature in zip(weights, numeric_features)),
        model.intercept,
    )
    return 1 / (1 + exp(-log_odds))
