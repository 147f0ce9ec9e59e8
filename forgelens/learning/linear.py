"""Linear and logistic regression scoring, with group effects for high-cardinality columns."""

import math
import warnings
from collections.abc import Mapping

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    exp,
    isnotnull,
    lit,
    lower,
    regexp_extract_all,
    stddev_pop,
    transform,
    zeroifnull,
)

from forgelens.operators.relational import lookup_join
from forgelens.sources.scratch import materialize

# Spurious feature-label correlation shrinks with the square root of the sample size, so the penalty
# is scaled the same way. The L1 half of the elastic net removes the many uninformative terms.
REGULARIZATION_STRENGTH = 2.5

# Fitting stops at the tolerance. The iteration limit only guards against non-convergence.
TOLERANCE = 1e-4
RUNAWAY_ITERATIONS = 10_000

# Terms are hashed into 2 ** HASH_BITS features. No term is dropped, but collisions are possible.
HASH_BITS = 16


def fit_to_convergence(estimator: Estimator, train_df: DataFrame) -> Model:
    """Fit a regression or k-means estimator, and warn if it does not converge."""
    model = estimator.setTol(TOLERANCE).setMaxIter(RUNAWAY_ITERATIONS).fit(train_df)
    summary = model.summary
    iterations = (
        summary.numIter if isinstance(estimator, KMeans) else summary.totalIterations
    )
    if iterations >= RUNAWAY_ITERATIONS:
        warnings.warn(
            f"the fit has not converged after {iterations} iterations", stacklevel=2
        )
    return model


def tokenize_field(field: str) -> Column:
    """Split a text field into distinct lowercase Unicode tokens, prefixed with the field name."""
    tokens = regexp_extract_all(
        lower(coalesce(field, lit(""))), lit(r"[\p{L}\p{N}]+"), 0
    )
    return transform(
        array_distinct(tokens), lambda token: concat(lit(f"{field}:"), token)
    )


def with_hashed_features(df: DataFrame, hash_bits: int) -> DataFrame:
    """Add ``features``, a sparse term-frequency vector hashed from ``terms``."""
    return HashingTF(
        inputCol="terms", outputCol="features", numFeatures=1 << hash_bits
    ).transform(df)


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + exp(-log_odds))


def get_label_stats(train_df: DataFrame) -> Row:
    """Return the row count and the minimum and maximum ``label``."""
    return train_df.agg(F.count("*"), F.min("label"), F.max("label")).first()


def with_linear_score(examples: DataFrame, logistic: bool) -> DataFrame:
    """Train on the ``features`` of rows with a non-null ``label``, then add ``score`` to all rows.

    For a ``logistic`` model the score is in log-odds. If the label is constant or there are no
    labelled rows, every row gets the same baseline score.
    """
    train_df = examples.where(isnotnull("label"))
    count, min_label, max_label = get_label_stats(train_df)
    if min_label == max_label:
        baseline = min_label or 0.0
        if logistic:
            baseline = math.log((count * baseline + 1) / (count * (1 - baseline) + 1))
        return examples.withColumn("score", lit(baseline))

    estimator_cls = LogisticRegression if logistic else LinearRegression
    label_stddev = train_df.agg(stddev_pop("label")).first()[0]
    estimator = estimator_cls(
        regParam=REGULARIZATION_STRENGTH * label_stddev / math.sqrt(count),
        elasticNetParam=0.5,
    )
    scored_df = fit_to_convergence(estimator, train_df).transform(examples)
    score = vector_to_array(col("rawPrediction"))[1] if logistic else col("prediction")
    return scored_df.select(*examples.columns, score.alias("score"))


def with_group_effects(
    scored_df: DataFrame, shrinkage: Mapping[str, float], logistic: bool
) -> DataFrame:
    """Adjust ``score`` by a per-group offset estimated from the residuals of labelled rows.

    The number of repositories and authors grows with the data, so their effects are aggregated and
    joined back rather than held in memory as coefficients. ``shrinkage`` maps each grouping column,
    in the order applied, to its prior weight: the total observation weight at which a group's
    offset is shrunk by half.
    """
    scored_df = materialize(scored_df)
    prediction = sigmoid(col("score")) if logistic else col("score")
    weight = prediction * (1 - prediction) if logistic else lit(1.0)
    for group_col, prior_weight in shrinkage.items():
        group_offsets = (
            scored_df.dropna(subset=["label", group_col])
            .groupBy(group_col)
            .agg(
                (
                    F.sum(col("label") - prediction) / (F.sum(weight) + prior_weight)
                ).alias("_shift")
            )
        )
        scored_df = (
            lookup_join(scored_df, group_offsets, [group_col])
            .withColumn("score", col("score") + zeroifnull("_shift"))
            .drop("_shift")
        )
    return scored_df
