"""Reproducible model training with MLlib."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, exp, lit

from tallyhouse.session import checkpoint

ROWS_PER_PARTITION = 250_000
MIN_PARTITIONS = 4

# The L2 penalty has the weight of this many examples, so its effect decreases as the data grows.
REGULARIZATION_IN_EXAMPLES = 5


def repartition_deterministically(df: DataFrame, key: str) -> DataFrame:
    """Repartition by the unique ``key``, sort each partition by it and checkpoint the result.

    MLlib samples and sums per partition, so this makes a fit independent of input file order and
    cluster size.
    """
    num_partitions = max(df.count() // ROWS_PER_PARTITION, MIN_PARTITIONS)
    return checkpoint(df.repartition(num_partitions, key).sortWithinPartitions(key))


def feature_vector(features: Sequence[Column | str]) -> Column:
    return array_to_vector(array(*features).cast("array<double>")).alias("features")


def fit_logistic_regression(
    examples: DataFrame, features: Sequence[str], label: str
) -> Column:
    """Fit a logistic regression for a boolean label and return its probability as an expression.

    If either class is missing from the examples, skip training and return the smoothed positive
    rate.
    """
    total, positives = examples.agg(count("*"), count_if(label)).first()
    if positives in (0, total):
        return lit((positives + 1) / (total + 2))
    training = examples.select(
        feature_vector(features), col(label).cast("double").alias("label")
    )
    model = LogisticRegression(
        regParam=REGULARIZATION_IN_EXAMPLES / total, tol=1e-4
    ).fit(training)
    weights = model.coefficients.toArray().tolist()
    terms = (col(name) * weight for name, weight in zip(features, weights))
    return F.round(1 / (1 + exp(-sum(terms, lit(model.intercept)))), 6)
