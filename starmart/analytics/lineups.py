"""Reconstruct on-court lineups from starters and substitutions.

Instead of looping over each game's events, running totals track each side's on-court player count and
assign a sequence number to every five-player lineup. Each player's time on court maps to a range of
those numbers. Exploding the ranges and grouping by number gives the players in each lineup.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.analytics.plays import PLAY_ORDER, has_skewed_game
from starmart.functions.basketball import PLAYERS_ON_COURT, is_valid_id, points_scored
from starmart.operators.ordered import add_running_totals
from starmart.operators.reshape import union_by_name, unpivot_home_away
from starmart.storage.scratch import checkpoint

SIDES = {"home": "is_home", "away": "NOT is_home"}

# Phases for event ordering: starters enter before the first action, and all players exit after the last.
_BEFORE, _DURING, _AFTER = 0, 1, 2
_EVENT_ORDER = ["phase", *PLAY_ORDER, "is_home", "player_id"]

# Standard possession estimate: field goal attempts + turnovers + 0.44 * free throws - offensive rebounds.
_POSSESSIONS_USED = """CASE
    WHEN action_type IN ('2pt', '3pt', 'turnover') THEN 1D
    WHEN action_type = 'freethrow' THEN 0.44D
    WHEN action_type = 'rebound' AND sub_type = 'offensive' THEN -1D END"""


def stints(
    team_stats: DataFrame, player_stats: DataFrame, actions: DataFrame
) -> DataFrame:
    """Return one row per stint, an interval of a game in which neither lineup changes.

    Substitutions are applied as logged, without correction: a side's lineup is null whenever it does not
    have exactly five players on court. Only games whose box score lists two distinct teams are included.

    Returns:
        `game_id`, the estimated `possessions` of both teams combined and, prefixed with `home_` and `away_`,
        the `team_id`, the `lineup` as a sorted array of player ids, and the `points`.
    """
    is_skewed = has_skewed_game(actions)
    game_teams = _get_game_teams(team_stats)
    plays = actions.filter("order_number IS NOT NULL").join(
        game_teams, ["game_id", "team_id"]
    )
    plays = checkpoint(
        plays.select(
            *game_teams.columns,
            *PLAY_ORDER,
            "player_id",
            F.lit(_DURING).alias("phase"),
            points_scored().alias("points"),
            F.expr(f"{_POSSESSIONS_USED} AS possessions"),
            F.expr(
                "IF(action_type = 'substitution', decode(sub_type, 'in', 1, 'out', 0), NULL) AS on_court"
            ),
        ).filter("possessions IS NOT NULL OR on_court IS NOT NULL")
    )
    game_teams_with_plays = game_teams.join(
        plays.select("game_id").distinct(), "game_id"
    )
    starters = player_stats.filter("starter").join(
        game_teams_with_plays, ["game_id", "team_id"]
    )

    possession_events = plays.filter("possessions IS NOT NULL").drop(
        "team_id", "on_court"
    )
    timeline = checkpoint(
        _assign_lineup_numbers(
            union_by_name(
                [possession_events, _build_lineup_changes(starters, plays, is_skewed)]
            ),
            is_skewed,
        )
    )
    lineup_players = _get_lineup_players(timeline.filter("step IS NOT NULL"), is_skewed)

    lineup_number_exprs = [
        F.expr(f"IF({side}_size = {PLAYERS_ON_COURT}, {side}_no, NULL) {side}_no")
        for side in SIDES
    ]
    result = (
        timeline.filter("step IS NULL")
        .groupBy("game_id", "home_team_id", "away_team_id", *lineup_number_exprs)
        .agg(
            F.expr("sum(possessions) AS possessions"),
            *(
                F.expr(f"sum(IF({predicate}, points, 0)) AS {side}_points")
                for side, predicate in SIDES.items()
            ),
        )
    )
    for side, predicate in SIDES.items():
        lineups = lineup_players.filter(predicate).selectExpr(
            "game_id", f"number AS {side}_no", f"lineup AS {side}_lineup"
        )
        result = result.join(lineups, ["game_id", f"{side}_no"], "left").drop(
            f"{side}_no"
        )
    return result


def lineup_plus_minus(game_stints: DataFrame) -> DataFrame:
    """Sum points for and against each five-player lineup across games, excluding scoreless stints."""
    team_stints = unpivot_home_away(
        game_stints.filter("home_points + away_points > 0"),
        {
            "game_id": "game_id",
            "team_id": "{side}_team_id",
            "lineup": "array_join({side}_lineup, ',')",
            "scored": "{side}_points",
            "conceded": "{other}_points",
        },
    )
    return (
        team_stints.filter("lineup IS NOT NULL")
        .groupBy("team_id", "lineup")
        .agg(
            F.expr("count(DISTINCT game_id) AS games"),
            F.expr("sum(scored) AS points_for"),
            F.expr("sum(conceded) AS points_against"),
        )
    )


def _get_game_teams(team_stats: DataFrame) -> DataFrame:
    """Return one row per game and team, with home and away team ids, for games with two distinct teams."""
    team_id_exprs = [
        F.expr(f"max(team_id) FILTER (WHERE {predicate}) AS {side}_team_id")
        for side, predicate in SIDES.items()
    ]
    games = (
        team_stats.withColumnRenamed("is_home_team", "is_home")
        .groupBy("game_id")
        .agg(*team_id_exprs)
    )
    return games.filter("home_team_id != away_team_id").selectExpr(
        "*", "stack(2, home_team_id, true, away_team_id, false) AS (team_id, is_home)"
    )


def _build_lineup_changes(
    starters: DataFrame, plays: DataFrame, is_skewed: bool
) -> DataFrame:
    """Return the events that change a lineup, with `step` 1 for a player entering and -1 for exiting."""
    partition_cols = ["game_id", "is_home", "player_id"]
    on_court_events = union_by_name(
        [
            starters.selectExpr(
                *partition_cols, f"{_BEFORE} AS phase", "1 AS on_court"
            ),
            plays.filter("on_court IS NOT NULL").select(
                "game_id", *_EVENT_ORDER, "on_court"
            ),
        ]
    ).filter(is_valid_id("player_id"))
    with_exits = on_court_events.selectExpr(
        "*", "explode(array(false, true)) AS is_exit"
    ).withColumns(
        {
            "phase": F.expr(f"IF(is_exit, {_AFTER}, phase)"),
            "on_court": F.expr("IF(is_exit, 0, on_court)"),
        }
    )
    lag_exprs = {"was_on_court": F.col("on_court")}
    with_previous_state = add_running_totals(
        with_exits,
        partition_cols,
        ["phase", *PLAY_ORDER],
        previous=lag_exprs,
        split=is_skewed,
    )
    deltas = with_previous_state.selectExpr(
        "game_id", *_EVENT_ORDER, "on_court - coalesce(was_on_court, 0) AS step"
    )
    return deltas.filter("step != 0")


def _assign_lineup_numbers(events: DataFrame, is_skewed: bool) -> DataFrame:
    """Add each side's on-court player count and its running count of five-player lineups."""
    size_deltas = {
        f"{side}_size": F.expr(f"IF({predicate}, step, 0)")
        for side, predicate in SIDES.items()
    }
    with_sizes = add_running_totals(
        events, ["game_id"], _EVENT_ORDER, totals=size_deltas, split=is_skewed
    )
    size_sql = "IF(is_home, home_size, away_size)"
    flagged_events = with_sizes.withColumn(
        "completes",
        F.expr(f"int(step IS NOT NULL AND {size_sql} = {PLAYERS_ON_COURT})"),
    )
    lineup_increments = {
        f"{side}_no": F.expr(f"IF({predicate}, completes, 0)")
        for side, predicate in SIDES.items()
    }
    return add_running_totals(
        flagged_events,
        ["game_id"],
        _EVENT_ORDER,
        totals=lineup_increments,
        split=is_skewed,
    )


def _get_lineup_players(changes: DataFrame, is_skewed: bool) -> DataFrame:
    """Return the five players who were on court when each numbered lineup was formed."""
    with_lineup_counts = changes.selectExpr(
        "game_id",
        *_EVENT_ORDER,
        "step",
        "IF(is_home, home_no, away_no) - completes AS lineups_before",
    )
    intervals = add_running_totals(
        with_lineup_counts,
        ["game_id", "is_home", "player_id"],
        ["phase", *PLAY_ORDER],
        previous={"lineups_before_entry": F.col("lineups_before")},
        split=is_skewed,
    )
    return (
        intervals.filter("step = -1 AND lineups_before > lineups_before_entry")
        .withColumn(
            "number",
            F.expr("explode(sequence(lineups_before_entry + 1, lineups_before))"),
        )
        .groupBy("game_id", "is_home", "number")
        .agg(F.expr("sort_array(collect_list(player_id)) AS lineup"))
    )
