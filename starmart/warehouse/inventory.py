"""Per-game and per-day summaries of the warehouse contents, for checking the result of a load."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.model.tables import ACTIONS, GAMES, LEADERS, PLAYER_STATS, TEAM_STATS
from starmart.operators.reshape import union_by_name

_CHILD_COUNTS = {
    TEAM_STATS.name: "team_rows",
    PLAYER_STATS.name: "player_rows",
    ACTIONS.name: "action_rows",
    LEADERS.name: "leader_rows",
}
_COUNTS = {GAMES.name: "game_rows"} | _CHILD_COUNTS
_DETAILS = {
    GAMES.name: ["game_date_id", "home_score", "away_score"],
    PLAYER_STATS.name: ["points", "assists"],
}


def game_inventory(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Summarise each game found in any game table, using a single aggregation and no joins.

    Each row has the game's row count in each of the five tables, its date and score if it is scheduled,
    and its total player points and assists.
    """
    combined_df = union_by_name(
        tables[name].selectExpr(
            "game_id", f"1 AS {count_column}", *_DETAILS.get(name, [])
        )
        for name, count_column in _COUNTS.items()
    )
    return combined_df.groupBy("game_id").agg(
        *(
            F.expr(f"count({count_column}) AS {count_column}")
            for count_column in _COUNTS.values()
        ),
        *(F.expr(f"max({name}) AS {name}") for name in _DETAILS[GAMES.name]),
        F.expr("sum(points) AS player_points"),
        F.expr("sum(assists) AS assists"),
    )


def daily_inventory(
    tables: Mapping[str, DataFrame], reloaded_df: DataFrame
) -> DataFrame:
    """Count games, reloaded games and child table rows for each day that has stored games."""
    games_df = game_inventory(tables).filter("game_rows > 0")
    return (
        games_df.join(
            reloaded_df.selectExpr("game_id", "true AS reloaded"), "game_id", "left"
        )
        .groupBy("game_date_id")
        .agg(
            F.expr("count(*) AS games"),
            F.expr("count(reloaded) AS reloaded_games"),
            *(
                F.expr(f"sum({count_column}) AS {count_column}")
                for count_column in _CHILD_COUNTS.values()
            ),
        )
    )
