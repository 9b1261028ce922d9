"""Logistic regression on categorical features."""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat_ws, floor, lit, log

from playhead.functions.columns import ColumnOrName, to_column
from playhead.runtime import materialize


@dataclass(frozen=True)
class LogisticSettings:
    """Hyperparameters: the size of the hashed feature vector and the solver's stopping criteria."""

    hashed_features: int = 4096
    max_iterations: int = 30
    tolerance: float = 1e-4


def categorical_features(**columns: ColumnOrName) -> Column:
    """Encode columns as ``name=value`` tokens. Null is its own category, and unseen tokens have no weight."""
    return array(
        *[
            concat_ws("=", lit(name), to_column(column).cast("string"))
            for name, column in columns.items()
        ]
    )


def log_bucket(column: ColumnOrName) -> Column:
    """Bucket positive numbers on a log scale (a factor of about 1.6 per bucket); return null otherwise."""
    return floor(log(column) * 2)


def fit_logistic(
    train_df: DataFrame, features: Column, label: Column, settings: LogisticSettings
) -> LogisticRegressionModel:
    """Fit a binary logistic regression on the output of :func:`categorical_features`.

    Identical examples are aggregated into one weighted row, so the solver iterates over distinct
    feature combinations instead of the full dataset. One featureless example per class acts as a
    prior and keeps the fit well defined when a class is missing.
    """
    weighted_df = train_df.groupBy(
        features.alias("traits"), label.cast("double").alias("label")
    ).count()
    prior_df = train_df.sparkSession.range(2, numPartitions=1).select(
        array().cast("array<string>"), col("id").cast("double"), lit(1)
    )
    estimator = LogisticRegression(
        weightCol="count",
        regParam=0.001,
        standardization=False,
        maxIter=settings.max_iterations,
        tol=settings.tolerance,
    )
    return estimator.fit(
        _hash_features(
            materialize(weighted_df.union(prior_df)), settings.hashed_features
        )
    )


def with_probability(
    df: DataFrame, model: LogisticRegressionModel, features: Column, output_col: str
) -> DataFrame:
    """Add the predicted probability of the positive class as ``output_col``."""
    scored_df = model.transform(
        _hash_features(df.withColumn("traits", features), model.numFeatures)
    )
    return scored_df.select(
        *df.columns, vector_to_array(col("probability"))[1].alias(output_col)
    )


def _hash_features(df: DataFrame, num_features: int) -> DataFrame:
    return HashingTF(
        inputCol="traits", outputCol="features", numFeatures=num_features
    ).transform(df)
