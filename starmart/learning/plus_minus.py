"""Regularised adjusted plus-minus: each player's effect on the margin, controlling for the others on court."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.reshape import unpivot_home_away
from starmart.operators.ridge import fit_ridge
from starmart.storage.scratch import checkpoint_with_metrics

# Ridge penalty, expressed as extra zero-effect possessions per player. Shrinks small-sample estimates.
PRIOR_POSSESSIONS = 2000.0


def adjusted_plus_minus(
    stints: DataFrame,
    prior_possessions: float = PRIOR_POSSESSIONS,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Regress each five-on-five stint's margin per 100 possessions on the players on court.

    Home players are encoded as 1 and away players as -1, and the overall home advantage is subtracted first.
    For the regression only, each stint has a minimum weight of one possession to keep its rate finite.

    Args:
        stints: Output of `analytics.lineups.stints`.

    Returns:
        One row per `player_id` with `stints`, `possessions`, unadjusted `plus_minus`, and the observed
        (`raw_per_100`) and adjusted (`adjusted_per_100`) margin per 100 possessions.
        `raw_per_100` is null for players with no possessions.
    """
    complete_stints_df = stints.filter(
        "home_lineup IS NOT NULL AND away_lineup IS NOT NULL"
    ).selectExpr(
        "monotonically_increasing_id() AS sample",
        "home_lineup",
        "away_lineup",
        "home_points - away_points AS margin",
        "possessions / 2 AS own_possessions",
        "greatest(possessions / 2, 1) AS weight",
    )
    samples_df, metrics = checkpoint_with_metrics(
        complete_stints_df, home_edge="coalesce(sum(margin) / sum(weight), 0)"
    )
    team_stints_df = unpivot_home_away(
        samples_df,
        {name: name for name in ("sample", "margin", "own_possessions", "weight")}
        | {"lineup": "{side}_lineup", "x": "IF('{side}' = 'home', 1, -1)"},
    )
    player_stints_df = team_stints_df.withColumn("feature", F.explode("lineup"))

    centred_margin_per_100 = 100 * (F.expr("margin / weight") - metrics["home_edge"])
    design_df = player_stints_df.select(
        "sample", "feature", "x", "weight", centred_margin_per_100.alias("y")
    )
    coefficients_df = fit_ridge(design_df, prior_possessions, tolerance)
    totals_df = player_stints_df.groupBy("feature").agg(
        F.expr("count(*) AS stints"),
        F.expr("sum(own_possessions) AS possessions"),
        F.expr("sum(x * margin) AS plus_minus"),
        F.expr(
            "try_divide(100 * sum(x * margin), sum(own_possessions)) AS raw_per_100"
        ),
    )
    column_renames = {"feature": "player_id", "coefficient": "adjusted_per_100"}
    return totals_df.join(coefficients_df, "feature").withColumnsRenamed(column_renames)
