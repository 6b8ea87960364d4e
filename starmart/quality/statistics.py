"""Statistical validation: outlier detection, percentiles, and drift between deliveries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.model.lineage import to_feed_column_name
from starmart.model.tables import HEADLINE_STATS, TEAM_MEASURES
from starmart.operators.keys import count_by_key
from starmart.operators.ordered import add_running_totals
from starmart.operators.reshape import unpivot_measures
from starmart.schema import STRING, create_local_df, record
from starmart.storage.scratch import checkpoint

# Tukey's outer fences lie this many interquartile ranges beyond the quartiles.
IQR_MULTIPLIER = 3

PERCENTILES = (1, 25, 50, 75, 95, 99)
# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000


def stat_outliers(
    player_stats: DataFrame, measures: Sequence[str] = HEADLINE_STATS
) -> DataFrame:
    """Return values strictly outside Tukey's outer fences for their measure, e.g. 200 points in a game."""
    values_df = unpivot_measures(
        player_stats, ["game_id", "player_id"], _index_by_feed_name(measures)
    )
    fences_df = exact_quartiles(values_df).selectExpr(
        "measure",
        f"q1 - {IQR_MULTIPLIER} * (bigint(q3) - q1) AS low_fence",
        f"q3 + {IQR_MULTIPLIER} * (bigint(q3) - q1) AS high_fence",
    )
    # The fences have only one row per measure, so they are safe to broadcast.
    return (
        values_df.join(F.broadcast(fences_df), "measure")
        .filter("value NOT BETWEEN low_fence AND high_fence")
        .select(*values_df.columns, "low_fence", "high_fence")
    )


def exact_quartiles(values_df: DataFrame) -> DataFrame:
    """Compute nearest-rank Q1 and Q3 per `measure`, using a histogram to avoid a full sort.

    Assumes a small number of distinct measures.
    """
    histogram_df = checkpoint(
        count_by_key(values_df, ["measure", "value"], "occurrences")
    )
    ranked_df = add_running_totals(
        histogram_df, ["measure"], ["value"], totals={"rank": F.col("occurrences")}
    )
    counts_df = histogram_df.groupBy("measure").agg(F.sum("occurrences").alias("n"))
    return (
        ranked_df.join(F.broadcast(counts_df), "measure")
        .groupBy("measure")
        .agg(
            F.expr("min(value) FILTER (WHERE 4 * rank >= n) AS q1"),
            F.expr("min(value) FILTER (WHERE 4 * rank >= 3 * n) AS q3"),
        )
    )


def stat_percentiles(
    player_stats: DataFrame,
    measures: Sequence[str] = ("minutes", *HEADLINE_STATS),
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Compute approximate percentiles per measure for starters and reserves, using mergeable sketches."""
    quantiles = [percentile / 100 for percentile in percentiles]
    percentiles_df = (
        unpivot_measures(player_stats, ["starter"], _index_by_feed_name(measures))
        .groupBy("starter", "measure")
        .agg(
            F.count("*").alias("n"),
            F.percentile_approx("value", quantiles, PERCENTILE_ACCURACY).alias("all"),
        )
    )
    estimates = F.explode(F.map_from_arrays(F.lit(list(percentiles)), "all")).alias(
        "percentile", "estimate"
    )
    return percentiles_df.select("*", estimates).select(
        "starter", "measure", "percentile", "n", "estimate"
    )


def team_stat_drift(history_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Compute each team measure's drift from its historical mean, in historical standard deviations."""
    measures = {to_feed_column_name(name): f"double({name})" for name in TEAM_MEASURES}
    combined_df = history_df.selectExpr(
        *TEAM_MEASURES, "true AS is_history"
    ).unionByName(current_df.selectExpr(*TEAM_MEASURES, "false AS is_history"))
    values_df = (
        unpivot_measures(combined_df, ["is_history"], measures)
        .filter("abs(value) < double('infinity')")
        .selectExpr(
            "measure",
            "IF(is_history, value, NULL) AS old",
            "IF(is_history, NULL, value) AS new",
        )
    )
    all_measures_df = create_local_df(
        history_df.sparkSession, zip(measures), record(measure=STRING)
    )
    return (
        values_df.unionByName(all_measures_df, allowMissingColumns=True)
        .groupBy("measure")
        .agg(
            F.expr("count(old) AS history_n"),
            F.expr("count(new) AS current_n"),
            F.expr("avg(old) AS history_mean"),
            F.expr("avg(new) AS current_mean"),
            F.expr("stddev_pop(old) AS history_stddev"),
            F.expr(
                "IF(min(old) < max(old), try_divide(avg(new) - avg(old), stddev_pop(old)), NULL) shift"
            ),
        )
    )


def _index_by_feed_name(measures: Sequence[str]) -> dict[str, str]:
    return {to_feed_column_name(measure): measure for measure in measures}
