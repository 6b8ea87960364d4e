"""Builders for the six fact tables.

They reshape and rename but do not clean: duplicate and incomplete rows pass through, so that the load
can quarantine them and the quality checks can count them. Besides its table's columns, each result includes
the source order columns (see `lineage.SOURCE_ORDER`). Only the arena lookup may require a shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.basketball import is_valid_id
from starmart.functions.calendar import date_id
from starmart.model.dimensions import ARENA_NATURAL_KEY
from starmart.model.lineage import map_to_feed_columns
from starmart.model.tables import (
    ACTIONS,
    ARENAS,
    GAMES,
    PLAYER_MEASURES,
    ROSTER,
    TEAM_MEASURES,
)
from starmart.operators.keys import join_null_safe
from starmart.operators.reshape import project, unpivot_home_away

# Maps each player statistics column to its field path within an element of the players array.
_PLAYER_FIELDS = {
    "player_id": "personId",
    **map_to_feed_columns(["jersey_num", "position", "starter"]),
    **map_to_feed_columns(PLAYER_MEASURES, "statistics."),
}


def build_roster(players: DataFrame) -> DataFrame:
    """Build the roster fact of players by team and season, excluding rows with a null season."""
    return project(
        players.filter("season IS NOT NULL"),
        map_to_feed_columns([*ROSTER.columns, "feed_row"]),
    )


def build_games_with_arena_natural_key(schedule: DataFrame) -> DataFrame:
    """Build the game fact with the arena's name, city and state instead of `arena_id`, avoiding a join."""
    direct_columns = [
        name for name in GAMES.columns if name not in ("arena_id", "game_date_id")
    ]
    games = project(
        schedule,
        map_to_feed_columns(
            [*direct_columns, *ARENA_NATURAL_KEY, "game_date_est", "feed_row"]
        ),
    )
    return games.withColumn("game_date_id", date_id(F.col("game_date_est"))).drop(
        "game_date_est"
    )


def look_up_arenas(schedule: DataFrame, arenas: DataFrame) -> DataFrame:
    """Build the game fact for every schedule row, with a null `arena_id` where `arenas` has no match.

    The join is null-safe; otherwise games at an arena with a null state would never match.
    """
    arena_dim = arenas.select(*ARENAS.columns)
    games = join_null_safe(
        build_games_with_arena_natural_key(schedule),
        arena_dim,
        ARENA_NATURAL_KEY,
        "left",
    )
    return games.select(*GAMES.columns, "feed_row")


def build_games(schedule: DataFrame, arenas: DataFrame) -> DataFrame:
    """Build the game fact, dropping games whose arena is not in `arenas`."""
    return look_up_arenas(schedule, arenas).filter("arena_id IS NOT NULL")


def count_games_without_arena(schedule: DataFrame, arenas: DataFrame) -> int:
    """Count the schedule rows that `build_games` drops."""
    return look_up_arenas(schedule, arenas).filter("arena_id IS NULL").count()


def build_team_stats(boxscore: DataFrame) -> DataFrame:
    """Unpivot each box score into a home row and an away row. Percentages are copied, not recomputed."""
    return unpivot_home_away(
        boxscore,
        {
            "game_id": "gameId",
            "team_id": "{side}Team_teamId",
            "is_home_team": "'{side}' = 'home'",
        }
        | map_to_feed_columns(TEAM_MEASURES, "{side}Team_statistics_")
        | {"feed_row": "feedRow"},
    )


def build_player_stats(
    boxscore: DataFrame, details: Sequence[str] | None = None, carry: Sequence[str] = ()
) -> DataFrame:
    """Build one row per listed player with a valid id, including players who did not play.

    Args:
        details: Columns to select in addition to the ids; all by default. Spark reads every field of an
            array that it explodes, so listing columns here is the only way to prune the rest from the scan.
        carry: Additional `boxscore` columns to pass through to each player row.
    """
    players_expr, fields = "{side}Team_players", _PLAYER_FIELDS
    if details is not None:
        paths = {name: fields[name] for name in ["player_id", *details]}
        players_expr = f"arrays_zip({', '.join(f'{players_expr}.{path}' for path in paths.values())})"
        fields = {
            name: path.removeprefix("statistics.") for name, path in paths.items()
        }

    header = (
        map_to_feed_columns(["game_id", "feed_row"])
        | {"team_id": "{side}Team_teamId"}
        | dict(zip(carry, carry))
    )
    unpivoted = unpivot_home_away(boxscore, header | {"players": players_expr})
    exploded = unpivoted.selectExpr(
        *header, "side_no", "posexplode_outer(players) AS (list_position, player)"
    )
    player_columns = {name: f"player.{field}" for name, field in fields.items()}
    if "starter" in player_columns:
        player_columns["starter"] += " <=> '1'"
    passthrough_columns = {name: name for name in [*header, "side_no", "list_position"]}
    return project(exploded, passthrough_columns | player_columns).filter(
        is_valid_id("player_id")
    )


def build_actions(pbp: DataFrame) -> DataFrame:
    """Build one row per play-by-play row. A null location or description becomes an empty string."""
    derived_columns = {
        "player_id": "personId",
        "is_field_goal": "isFieldGoal != 0",
        "location": "coalesce(location, '')",
        "description": "coalesce(description, '')",
    }
    return project(
        pbp, map_to_feed_columns([*ACTIONS.columns, "feed_row"]) | derived_columns
    )


def build_leaders(schedule: DataFrame) -> DataFrame:
    """Build the game leaders fact as reported in the schedule, unranked and including ties."""
    # With a plain explode, Spark would infer a filter for empty arrays and parse each array two more times.
    exploded = schedule.selectExpr(
        "*", "posexplode_outer(pointsLeaders) AS (list_position, leader)"
    )
    return exploded.selectExpr(
        "gameId AS game_id",
        "leader.teamId AS team_id",
        "leader.personId AS player_id",
        "leader.statType AS stat_type",
        "leader.value AS value",
        "feedRow AS feed_row",
        "list_position",
    ).filter(is_valid_id("player_id"))
