"""Identify playing styles by clustering players' per-36-minute stats."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.ridge import NotConvergedError
from starmart.schema import BIGINT, DOUBLE, INT, TableSpec, record
from starmart.storage.scratch import checkpoint_with_metrics

RATES = {
    "points_per36": "points",
    "rebounds_per36": "rebounds_total",
    "assists_per36": "assists",
    "blocks_per36": "blocks",
    "threes_per36": "three_pointers_attempted",
}

STYLE_SUMMARY = TableSpec(
    "style_summary",
    record(cluster=INT, players=BIGINT, **dict.fromkeys(RATES, DOUBLE)),
    key=("cluster",),
)


def build_per36_profiles(player_stats: DataFrame, min_minutes: int = 100) -> DataFrame:
    """Compute each player's `RATES` from rows with complete stats, requiring `min_minutes` to limit noise."""
    valid_df = player_stats.filter("minutes > 0").dropna(subset=list(RATES.values()))
    rates = [
        F.expr(f"36 * sum({measure}) / sum(minutes) AS {name}")
        for name, measure in RATES.items()
    ]
    profiles_df = valid_df.groupBy("player_id").agg(
        F.expr("sum(minutes) AS minutes"), *rates
    )
    return profiles_df.filter(F.col("minutes") >= min_minutes)


def assign_styles(
    profiles_df: DataFrame,
    num_clusters: int = 5,
    seed: int = 1,
    max_iterations: int = 1000,
) -> DataFrame:
    """Assign each profile a `cluster` using k-means, standardising the rates to weight them equally."""
    metric_exprs = {
        f"{rate}_{agg}": f"{agg}({rate})"
        for rate in RATES
        for agg in ("avg", "stddev_pop")
    }
    profiles_df, metrics = checkpoint_with_metrics(profiles_df, **metric_exprs)
    if not any(metrics[f"{rate}_stddev_pop"] for rate in RATES):
        return profiles_df.withColumn("cluster", F.lit(0))

    z_scores = [
        (F.col(rate) - metrics[f"{rate}_avg"]) / (metrics[f"{rate}_stddev_pop"] or 1.0)
        for rate in RATES
    ]
    features_df = profiles_df.withColumn(
        "features", array_to_vector(F.array(*z_scores))
    )
    model = KMeans(
        k=num_clusters,
        seed=seed,
        maxIter=max_iterations + 1,
        tol=0.01,
        predictionCol="cluster",
    ).fit(features_df)
    if model.summary.numIter > max_iterations:
        raise NotConvergedError(
            f"The styles have not settled after {max_iterations} iterations"
        )
    return model.transform(features_df).drop("features")


def summarize_styles(clustered_df: DataFrame) -> DataFrame:
    """Return the player count and mean rates for each cluster."""
    means = [F.avg(rate).alias(rate) for rate in RATES]
    return clustered_df.groupBy("cluster").agg(F.count("*").alias("players"), *means)
