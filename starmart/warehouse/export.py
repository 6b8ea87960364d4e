"""A denormalized player stats table, for consumers that should not have to know the star schema."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.model.tables import ARENAS, DATES, GAMES, PLAYER_STATS, PLAYERS, TEAMS
from starmart.operators.keys import KeySet, join_lookup
from starmart.schema import BIGINT, BOOLEAN, DATE, INT, STRING
from starmart.storage.table import StoredTable
from starmart.warehouse.store import Warehouse

PLAYER_GAMES = PLAYER_STATS.extended(
    "player_games",
    player=STRING,
    team_name=STRING,
    full_date=DATE,
    season_type=STRING,
    game_status=INT,
    arena_name=STRING,
    is_home_team=BOOLEAN,
    team_score=INT,
    opponent_team_id=BIGINT,
    opponent_name=STRING,
    opponent_score=INT,
)


def player_games(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each player stats row once, enriched with its player, team, opponent, date, arena and score.

    Unmatched lookups produce nulls. `is_home_team`, the opponent and the scores are also null when a row's
    team matches neither or both of its game's teams.
    """
    teams = tables[TEAMS.name].select("team_id", "team_name")
    if KeySet(teams).is_broadcast:
        teams = F.broadcast(teams)

    # Join game-level dimensions first, so they are looked up once per game rather than once per stats row.
    games = tables[GAMES.name].withColumnRenamed("game_date_id", "date_id")
    for dimension in (
        tables[DATES.name].select("date_id", "full_date"),
        tables[ARENAS.name].select("arena_id", "arena_name"),
        teams.toDF("home_team_id", "home_name"),
        teams.toDF("away_team_id", "away_name"),
    ):
        games = join_lookup(games, dimension, dimension.columns[:1], "left")

    stats = tables[PLAYER_STATS.name]
    players = tables[PLAYERS.name].selectExpr(
        "player_id", "first_name || ' ' || last_name AS player"
    )
    for join_key, dimension in (
        ("player_id", players),
        ("team_id", teams),
        ("game_id", games),
    ):
        stats = join_lookup(stats, dimension, [join_key], "left")

    def select_home_or_away(if_home: str, if_away: str) -> Column:
        return F.expr(
            f"CASE is_home_team WHEN true THEN {if_home} WHEN false THEN {if_away} END"
        )

    flagged_df = stats.withColumn(
        "is_home_team",
        F.expr("nullif(team_id <=> home_team_id, team_id <=> away_team_id)"),
    )
    opponent_cols = {
        f"opponent_{name}": select_home_or_away(f"away_{name}", f"home_{name}")
        for name in ("team_id", "name", "score")
    }
    return flagged_df.withColumns(
        opponent_cols | {"team_score": select_home_or_away("home_score", "away_score")}
    ).select(*PLAYER_GAMES.columns)


def export_player_games(warehouse: Warehouse, path: str) -> StoredTable:
    """Write `player_games` as a table under `path`, without modifying the warehouse.

    Atomically overwrites any previous export with a new version whose files are in one dedicated directory.
    """
    export_table = StoredTable(warehouse.spark, path, PLAYER_GAMES)
    export_table.publish(
        export_table.plan_overwrite(
            export_table.write(player_games(warehouse), arrange=False)
        )
    )
    return export_table
