"""Logistic regression on pre-aggregated label counts, so that training scans the fact data only once."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.storage.scratch import checkpoint


def fit_logistic(
    df: DataFrame,
    feature_columns: Sequence[str],
    label_column: str,
    feature_exprs: Sequence[str],
    **params,
) -> LogisticRegressionModel:
    """Fit a logistic regression that predicts the boolean `label_column`.

    Rows are first grouped by features and label, with the counts used as weights. This yields exactly the
    same model, while the optimiser iterates over a few distinct combinations instead of all rows.

    Args:
        feature_columns: Discrete columns containing all model inputs.
        feature_exprs: The model's features, as SQL expressions over those columns.
        params: Additional parameters passed to `LogisticRegression`.
    """
    counts_df = df.groupBy(*feature_columns, label_column).count()
    observed_df = counts_df.select(
        _build_feature_vector(feature_exprs),
        F.col(label_column).cast("double").alias("label"),
        "count",
    )
    # One pseudo-observation per class keeps the fit defined for empty or single-class input.
    prior_df = df.sparkSession.range(2, numPartitions=1).select(
        _build_feature_vector(["0"] * len(feature_exprs)),
        F.expr("double(id) AS label"),
        F.expr("1L AS count"),
    )
    return LogisticRegression(weightCol="count", **params).fit(
        checkpoint(observed_df.unionByName(prior_df))
    )


def with_probability(
    df: DataFrame,
    model: LogisticRegressionModel,
    feature_exprs: Sequence[str],
    output_column: str,
) -> DataFrame:
    """Add the positive-class probability as `output_column`. `feature_exprs` must match those used in training."""
    scored_df = model.transform(df.select("*", _build_feature_vector(feature_exprs)))
    return scored_df.select(
        *df.columns, vector_to_array("probability")[1].alias(output_column)
    )


def _build_feature_vector(feature_exprs: Sequence[str]) -> Column:
    values = ", ".join(f"double({expr})" for expr in feature_exprs)
    return array_to_vector(F.expr(f"array({values})")).alias("features")
