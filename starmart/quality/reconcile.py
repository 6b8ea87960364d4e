"""Reconciliation checks that recompute reported values from the underlying data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.basketball import is_valid_id, points_scored
from starmart.model.lineage import to_feed_column_name
from starmart.operators.keys import join_lookup
from starmart.operators.ordered import add_running_totals

# Team measures that equal the sum over players. Total rebounds are excluded: they include team rebounds.
ADDITIVE_MEASURES = (
    "points",
    "field_goals_made",
    "field_goals_attempted",
    "three_pointers_made",
    "three_pointers_attempted",
    "free_throws_made",
    "free_throws_attempted",
    "rebounds_offensive",
    "rebounds_defensive",
    "assists",
    "turnovers",
    "steals",
    "blocks",
    "fouls_personal",
)

# Shooting ratios are reported to three decimals, so the rounding error can be up to 0.0005.
SHARE_TOLERANCE = 0.00051


def team_totals_vs_players(
    team_stats: DataFrame,
    player_stats: DataFrame,
    side: Sequence[str] = ("game_id", "team_id"),
) -> DataFrame:
    """Return team totals that differ from the sum over the team's players, labelled by feed column name.

    Args:
        side: Join key columns, present in both inputs, that identify one team in one game.
    """
    player_sums = player_stats.groupBy(*side).agg(
        *(F.expr(f"sum({m}) AS sum_{m}") for m in ADDITIVE_MEASURES)
    )
    stack_args = ", ".join(
        f"'{to_feed_column_name(measure)}', {measure}, sum_{measure}"
        for measure in ADDITIVE_MEASURES
    )
    return (
        team_stats.join(player_sums, list(side))
        .selectExpr(
            *side,
            f"stack({len(ADDITIVE_MEASURES)}, {stack_args}) AS (measure, team_value, player_sum)",
        )
        .filter("team_value != player_sum")
        .selectExpr("*", "team_value - player_sum AS difference")
    )


def derived_team_stats(team_stats: DataFrame) -> DataFrame:
    """Return shooting percentages and rebound totals that do not match the counts in the same row."""
    rules = [
        f"'{to_feed_column_name(shot)}s', {shot}_pct, "
        f"IF({shot}s_attempted > 0, {shot}s_made / {shot}s_attempted, NULL), {SHARE_TOLERANCE}D"
        for shot in ("field_goal", "three_pointer", "free_throw")
    ]
    expected_rebounds = (
        "double(rebounds_offensive) + rebounds_defensive + rebounds_team"
    )
    rules.append(f"'rebounds', double(rebounds_total), {expected_rebounds}, 0D")
    stack_sql = f"stack({len(rules)}, {', '.join(rules)}) AS (rule, reported, expected, tolerance)"
    return (
        team_stats.selectExpr("game_id", "is_home_team", stack_sql)
        .filter("abs(reported - expected) > tolerance")
        .drop("tolerance")
    )


def actions_vs_player_stats(actions: DataFrame, player_stats: DataFrame) -> DataFrame:
    """Return points, rebounds and assists that differ between the play-by-play and the box score.

    Only games present in both sources are compared. A player or value missing from a source counts as 0.
    """
    measures = {"points": "points", "rebounds": "rebounds_total", "assists": "assists"}
    action_stats = actions.withColumn("points", points_scored()).selectExpr(
        "game_id",
        """stack(2,
            player_id, points, IF(action_type = 'rebound', 1, 0), 0,
            assist_person_id, 0, 0, 1
        ) AS (player_id, logged_points, logged_rebounds, logged_assists)""",
    )
    boxscore_stats = player_stats.selectExpr(
        "game_id",
        "player_id",
        *(f"coalesce({column}, 0) listed_{name}" for name, column in measures.items()),
    )
    stat_cols = [
        f"{source}_{name}" for source in ("logged", "listed") for name in measures
    ]
    per_player = (
        action_stats.unionByName(boxscore_stats, allowMissingColumns=True)
        .filter(is_valid_id("player_id"))
        .groupBy("game_id", "player_id")
        .agg(*(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in stat_cols))
    )
    stack_args = ", ".join(
        f"'{name}', logged_{name}, listed_{name}" for name in measures
    )
    mismatches = per_player.selectExpr(
        "game_id",
        "player_id",
        f"stack({len(measures)}, {stack_args}) AS (measure, from_actions, from_boxscore)",
    ).filter("from_actions != from_boxscore")
    common_games = (
        actions.select("game_id")
        .distinct()
        .join(player_stats.select("game_id").distinct(), "game_id")
    )
    return join_lookup(mismatches, common_games, ["game_id"])


def leaders_vs_player_stats(leaders: DataFrame, player_stats: DataFrame) -> DataFrame:
    """Return reported points leaders that do not match their game's box score.

    `problem` is `not_listed`, `other_points` or `outscored` (by a teammate). Games without player stats
    are skipped.
    """
    player_points = player_stats.selectExpr(
        "game_id", "player_id", "team_id", "points", "true AS listed"
    )
    team_max_points = player_points.groupBy("game_id", "team_id").agg(
        F.max("points").alias("team_best")
    )
    points_leaders = leaders.filter("stat_type = 'points'").selectExpr(
        "game_id", "player_id", "value AS reported"
    )
    problem_sql = """CASE
        WHEN listed IS NULL THEN 'not_listed'
        WHEN NOT (reported <=> points) THEN 'other_points'
        WHEN points < team_best THEN 'outscored' END AS problem"""
    leaders_to_check = join_lookup(
        points_leaders, player_points.select("game_id").distinct(), ["game_id"]
    )
    leaders_with_stats = leaders_to_check.join(
        player_points, ["game_id", "player_id"], "left"
    )
    return (
        join_lookup(leaders_with_stats, team_max_points, ["game_id", "team_id"], "left")
        .selectExpr(
            "game_id", "player_id", problem_sql, "reported", "points", "team_best"
        )
        .filter("problem IS NOT NULL")
    )


def action_sequence_faults(actions: DataFrame) -> DataFrame:
    """Return games with a duplicate order number, or a score or period that decreases in order of play."""
    state_cols = ["order_number", "score_home", "score_away", "period"]
    action_states = actions.filter("order_number IS NOT NULL").select(
        "game_id", "action_number", *state_cols
    )
    transitions = add_running_totals(
        action_states,
        ["game_id"],
        ["order_number", "action_number"],
        previous={"before": F.struct(*state_cols)},
    )
    return (
        transitions.groupBy("game_id")
        .agg(
            F.expr("count(*) AS actions"),
            F.expr("count_if(order_number = before.order_number) AS repeated_orders"),
            F.expr(
                "count_if(score_home < before.score_home OR score_away < before.score_away) score_drops"
            ),
            F.expr("count_if(period < before.period) AS period_drops"),
        )
        .filter("repeated_orders + score_drops + period_drops > 0")
    )
